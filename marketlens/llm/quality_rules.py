"""Quality rules that compare a document's histograms with those of its language.

Two histograms describe a text: how its characters divide into classes, and how
its common words (the most frequent words of a language) divide among
themselves. Their Jensen-Shannon distances to the reference of their language,
built from all documents of that language, tell prose from tables, decorated
or shouted text and word salad. Texts too short for a stable histogram pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import SPACE, let, set_aside
from marketlens.operators.joins import broadcast_if_small
from marketlens.session import written_once

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
#: A text fails when more than this percentage of its words lies in repeated 3-word windows.
MAX_REPEATED_PERCENT = 50

#: Character classes of a histogram: capital letters, other letters, and all else that is no white space.
CLASSES = 3
COMMON_WORDS = 40
#: Letters of scripts that put no spaces between words; each counts as a word. All lie beyond U+0E00,
#: which is far quicker to tell than a letter's script.
UNSPACED = r"(?=[\x{E00}-\x{10FFFF}])[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
MIN_COMMON_WORDS = 30
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.65


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _without(text: Column, characters: str) -> Column:
    """``text`` without the given ASCII characters. Single replacements work on bytes, unlike a translation."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _repeated_words(words: Column) -> Column:
    """Words of the array that lie in 3-word windows occurring twice or more, the first occurrence included."""
    windows = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1))), lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2])
        )
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda p: F.filter(
                p,
                lambda x, i: ((i > 0) & (p[F.greatest(i - 1, F.lit(0))]["h"] == x["h"]))
                | ((i < F.size(p) - 1) & (p[F.least(i + 1, F.size(p) - 1)]["h"] == x["h"])),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # Sorted window starts cover three words each, less what the window before covers already.
        none = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        step = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last"))
        return F.aggregate(starts, none, step, lambda acc: acc["n"])

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the whole text.

    A word is a run of characters other than ASCII white space. A duplicate line
    holds a word and equals an earlier line. All are 0 for a null text. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    words = F.array_remove(F.split(_text(), f"{SPACE}+"), "")
    lines = F.filter(F.split(_text(), "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    counts = let(words, lambda w: F.struct(F.size(w).alias("words"), _repeated_words(w).alias("repeated")))
    return docs.withColumn("_counts", counts).select(
        *docs.columns,
        F.col("_counts.words").cast("long").alias("n_words"),
        F.length(_without(_text(), ASCII_SPACE)).cast("long").alias("word_chars"),
        (F.length(_text()) - F.length(_without(_text(), SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.col("_counts.repeated").cast("long").alias("n_repeat_words"),
    )


def _histogram(words: Column) -> Column:
    """Sorted distinct words with their counts, from the places where a sorted list changes."""

    def runs(ordered: Column) -> Column:
        places = F.transform(ordered, lambda w, i: F.when((i == 0) | (ordered[F.greatest(i - 1, F.lit(0))] != w), i))
        starts = F.array_compact(places)
        return let(
            starts,
            lambda s: F.transform(
                s,
                lambda at, k: F.struct(
                    ordered[at].alias("word"),
                    (F.when(k < F.size(s) - 1, s[F.least(k + 1, F.size(s) - 1)]).otherwise(F.size(ordered)) - at).alias("n"),
                ),
            ),
        )

    return let(F.sort_array(words), runs)


def _letters() -> Column:
    return F.regexp_replace(_text(), r"[^\p{L}]+", " ")


def _words(letters: Column) -> Column:
    """Lower-cased words of a text of letters and spaces, with empty ones between them."""
    apart = F.regexp_replace(letters, UNSPACED, " $0 ")
    return F.split(F.lower(F.when(F.octet_length(letters) > F.length(letters), apart).otherwise(letters)), " ")


def _with_all(by_language: DataFrame, column: str) -> DataFrame:
    """Arrays by ``lang`` as ``_lang``, and all of them together for texts whose language isn't known."""
    every = by_language.agg(F.array_distinct(F.flatten(F.collect_list(column))).alias(column))
    return by_language.select(F.col("lang").alias("_lang"), column).unionByName(every.withColumn("_lang", F.lit(None).cast("string")))


def _common_words(docs: DataFrame) -> DataFrame:
    """The ``COMMON_WORDS`` most frequent words of every language; counts are summed in each map task before the shuffle."""
    words = docs.where("lang IS NOT NULL").select("lang", F.explode(let(_letters(), _words)).alias("word")).where("word <> ''")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    common = words.groupBy("lang", "word").count().withColumn("_rank", rank).where(F.col("_rank") <= COMMON_WORDS)
    return written_once(common.groupBy("lang").agg(F.collect_list("word").alias("_common")), "common-words")


def measured_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with its statistics and two histograms.

    ``classes`` counts the characters of each class and ``common_words`` the
    common words of the text's language, or of all languages where ``lang`` is
    null. The table is written, since both the references and the verdicts read
    it; until the verdicts, the other columns of ``docs`` wait in ``rest``.
    """
    docs, _ = set_aside(docs, "lang", "text")

    def is_common(word: Column) -> Column:
        """Most words are longer than any common one, which spares looking through the list."""
        return (F.octet_length(word) <= F.col("_longest")) & F.array_contains("_common", word)

    def histograms(letters: Column) -> Column:
        capitals = F.length(F.regexp_replace(letters, r"[^\p{Lu}]+", ""))
        return F.struct(
            capitals.alias("capitals"),
            F.length(_without(letters, " ")).alias("letters"),
            _histogram(F.filter(_words(letters), is_common)).alias("common_words"),
        )

    common = _with_all(_common_words(docs), "_common")
    common = broadcast_if_small(common.withColumn("_longest", F.array_max(F.transform("_common", F.octet_length))))
    found = text_statistics(docs.join(common, F.col("lang").eqNullSafe(F.col("_lang")), "left"))
    found = found.withColumn("_found", let(_letters(), histograms))
    capitals, letters = F.col("_found.capitals"), F.col("_found.letters")
    classes = F.array(capitals, letters - capitals, F.greatest(F.col("word_chars").cast("int") - letters, F.lit(0)))
    found = found.withColumn("classes", classes).withColumn("common_words", F.col("_found.common_words"))
    return written_once(found.drop("text", "_found", "_common", "_longest", "_lang"), "text-measures")


def language_references(measured: DataFrame) -> DataFrame:
    """Shares of the character classes and of the common words in every language, over all its rows.

    ``_references`` holds the one of ``_lang``, or those of all languages where ``_lang`` is null.
    """
    known = measured.where("lang IS NOT NULL AND n_words > 0")
    sums = known.groupBy("lang").agg(*[F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(CLASSES)])
    words = known.select("lang", F.inline("common_words")).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = words.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("words"), F.sum("n").alias("total"))
    characters = sum(F.col(f"c{i}") for i in range(CLASSES))
    reference = F.struct(
        *[(F.col(f"c{i}") / characters).alias(f"c{i}") for i in range(CLASSES)],
        F.map_keys("words").alias("words"),
        F.transform(F.map_values("words"), lambda n: n / F.col("total")).alias("shares"),
    )
    return written_once(_with_all(sums.join(words, "lang", "left").select("lang", F.array(reference).alias("_references")), "_references"), "language-references")


def _common_part(p: Column, q: Column) -> Column:
    """What a value with shares ``p`` and ``q`` takes off a Jensen-Shannon divergence of 1."""
    gain = lambda a: F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(0.0)
    return (p + q - gain(p) - gain(q)) / 2


def _class_distance(reference: Column) -> Column:
    total = F.greatest(F.aggregate("classes", F.lit(0), lambda a, b: a + b), F.lit(1))
    shared = sum((_common_part(F.col("classes")[i] / total, reference[f"c{i}"]) for i in range(CLASSES)), F.lit(0.0))
    return F.sqrt(F.greatest(1 - shared, F.lit(0.0)))


def _word_distance(reference: Column) -> Column:
    """Distance over the language's common words; null where a text has too few of them."""
    placed = F.transform("common_words", lambda x: F.struct(x["n"].alias("n"), F.array_position(reference["words"], x["word"]).cast("int").alias("at")))

    def distance(histogram: Column) -> Column:
        total = F.aggregate(histogram, F.lit(0), lambda a, x: a + x["n"])
        shared = let(total, lambda t: F.aggregate(histogram, F.lit(0.0), lambda a, x: a + _common_part(x["n"] / t, reference["shares"][x["at"] - 1])))
        return F.when(total >= MIN_COMMON_WORDS, F.sqrt(F.greatest(1 - shared, F.lit(0.0))))

    return let(F.filter(placed, lambda x: x["at"] > 0), distance)


def with_verdicts(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Measured texts with ``base_failed``, both distances and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    3-word windows. ``class_distance`` and ``word_distance`` are those to the
    reference of the text's language, or to the nearest one where ``lang`` is
    null; ``kept`` is false if the base rules failed or a distance exceeds its
    limit. A text with too few common words has no word distance and is judged
    by its characters.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    nearest = lambda distance: F.array_min(F.transform("_references", distance))
    far = (F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    judged = (
        measured.join(broadcast_if_small(references), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("class_distance", nearest(_class_distance))
        .withColumn("word_distance", nearest(_word_distance))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
        .drop("classes", "common_words", "_lang", "_references")
    )
    others = measured.schema["rest"].dataType
    own = [c for c in judged.columns if c != "rest"]
    names = [n for n in getattr(others, "names", []) if n not in own]
    return judged.select(*[F.col("rest").getField(n).alias(n) for n in names], *own)
