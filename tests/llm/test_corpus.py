"""Corpus operators against brute force, exact round trips and hand-made odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import hilbert, language, mixing, near_duplicates, neighbours, packing, passages
from marketlens.llm import quality_classifier, quality_rules, token_files, tokens
from marketlens.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"
WORDS = "the a red blue green fox dog runs walks over under hill river stone bridge quickly slowly and then again".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, blanks, copies, a repeated row and columns whose names an operator also uses."""
    base = prose(1, 120)
    texts = [None, "", "  \n ", "Hi", base, base, base + " end", prose(2, 400), prose(3, 300) + "\n" + base, "ÄÖ ß é*** 12", "x" * 3000]
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], None, "s", "t") for i, t in enumerate(texts)]
    rows += [rows[7], (None, prose(9, 60), "en", "a", 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_suffix_array_equals_sorting():
    rng = random.Random(5)
    for _ in range(1500):
        data = bytes(rng.randrange(rng.choice([1, 2, 3, 256])) for _ in range(rng.randint(0, 30))) * rng.randint(1, 3)
        assert suffix_array(data).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_passages_equal_brute_force(docs, empty):
    rows = {(r.doc_id, r.text) for r in docs.collect()}
    first: dict[bytes, int] = {}
    for i, text in sorted((i, t) for i, t in rows if i is not None and t):
        data = text.encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    found = passages.without_repeated_passages(docs.select("doc_id", "text")).collect()
    assert len(found) == docs.count()
    for row in found:
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49 if row.doc_id is not None else 0):
            if first[data[p : p + 50]] < row.doc_id:
                gone[p : p + 50] = b"\1" * 50
        assert bytes(row.kept_bytes) == bytes(b for b, g in zip(data, gone) if not g)
        assert row.n_removed == sum(gone)
        assert row.n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert passages.without_repeated_passages(empty).count() == 0


def removed_by_brute_force(rows: list[tuple[int, str]]) -> Counter:
    """Rows of id, text and bytes removed, by looking up every string of 50 bytes."""
    first: dict[str, int] = {}
    for i, text in sorted(rows):
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], i)
    gone = lambda i, text: {q for p in range(len(text) - 49) if first[text[p : p + 50]] < i for q in range(p, p + 50)}
    return Counter((i, text, len(gone(i, text))) for i, text in rows)


def test_passages_with_phrases_that_recur_at_their_edge(spark):
    """Each second text shares a passage with the first that starts between two copies of a phrase."""
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    rows = []
    for i in range(0, 1200, 2):
        phrase = letters(16)
        shared = phrase[1:] + letters(rng.randint(0, 18)) + phrase + letters(rng.randint(4, 30))
        rows += [(i, letters(60) + phrase[0] + shared + letters(60)), (i + 1, letters(61) + shared + letters(60))]
    found = passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text, r.n_removed) for r in found) == removed_by_brute_force(rows)


def test_passages_quoted_again_in_part(spark):
    """The later document of each pair comes first and quotes the shared passage a second time, cut short."""
    rng = random.Random(12)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    rows = []
    for i in range(0, 1200, 2):
        shared = letters(110)
        start = rng.randint(0, 50)
        rows += [(i + 1, letters(60) + shared + letters(60) + shared[start : start + rng.randint(50, 56)] + letters(60)), (i, letters(60) + shared + letters(60))]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = passages.without_repeated_passages(df).collect()
    assert Counter((r.doc_id, r.text, r.n_removed) for r in found) == removed_by_brute_force(rows)


def test_passages_barely_long_enough_and_ids_of_several_texts(spark):
    """Three texts share 47 to 56 bytes at their start, end or middle; every fifth id has two texts."""
    rng = random.Random(13)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    rows = []
    for i in range(0, 1500, 3):
        shared = letters(rng.randint(47, 56))
        around = lambda: letters(rng.choice([0, 3, 20, 60]))
        rows += [(i + j - (i % 5 == 0 and j == 2), around() + shared + around()) for j in range(3)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = passages.without_repeated_passages(df).collect()
    assert Counter((r.doc_id, r.text, r.n_removed) for r in found) == removed_by_brute_force(rows)


def test_passages_of_very_long_texts(spark):
    """Two long texts share short passages around every place where a block of the search ends."""
    rng = random.Random(14)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    first, second = letters(300_000), letters(300_000)
    for end in (passages.BLOCK, 2 * passages.BLOCK):
        for place in range(end - 700, end + 700, 130):
            size = rng.randint(49, 90)
            second = second[:place] + first[place - 31 : place - 31 + size] + second[place + size :]
    rows = [(1, first), (2, second), (3, second[100_000:180_000])]
    found = passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text, r.n_removed) for r in found) == removed_by_brute_force(rows)


def test_near_duplicates_equal_brute_force(spark, empty):
    rng = random.Random(4)
    texts = [None, "", "one two"]
    for group in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(80)]
        texts.append(" ".join(words))
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    sets = [set(zip(w, w[1:], w[2:])) or ({tuple(w)} if w else set()) for w in ((t or "").split() for t in texts)]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.near_duplicates(df, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == {
        i: (len(sets[i]), label[i]) for i in range(len(texts))
    }
    kept = near_duplicates.one_of_each_group(df, groups)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_token_files_round_trip(docs, empty, definition):
    tokenizer = Tokenizer.from_str(definition)
    ids = {
        (r.doc_id, r.text): np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        for r in docs.collect()
    }
    manifest = token_files.write_token_files(docs, definition, file_characters=2000)
    found = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert len(found) == docs.count()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    start = 0
    for row in found:
        options = {zlib.crc32(v.tobytes()): len(v) for k, v in ids.items() if k[0] == row.doc_id}
        assert (row.start, row.n_tokens) == (start, options[row.ids_crc32])
        start += row.n_tokens
    assert token_files.read_token_files(token_files.write_token_files(empty, definition)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_bit_fields_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1003).astype("<u4")
    assert (token_files.unpack_ids(token_files.pack_ids(ids, bits), len(ids), bits) == ids).all()


def test_word_encoder_equals_tokenizer(definition):
    tokenizer, encoder = Tokenizer.from_str(definition), tokens.WordEncoder(definition)
    rng = random.Random(3)
    letters = "abzAZéÜßİΣςǅ09 \n\t ́'`.,!*#<|>_-中あ"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)] + ["it's <|endoftext|> WE'LL don't"]
    for text in texts:
        expected = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(encoder.encode(text, 1), encoder.dtype).tolist() == expected, text


def test_packing_covers_every_token(docs, empty, definition):
    pieces = packing.pack_sources(docs, definition, sequence_tokens=64, rounds_per_range=4).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length and p.start + p.length <= p.doc_tokens
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0
    tokenizer = Tokenizer.from_str(definition)
    total = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(p.length for p in pieces) == total
    assert packing.pack_sources(empty, definition).count() == 0


def leaving_order(pieces: list) -> list[int]:
    return list(dict.fromkeys(p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))))


def test_packing_equals_round_robin(spark, definition):
    rng = random.Random(3)
    rows = [(i, prose(i, rng.choice([3, 20, 150])), rng.choice("aab")) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    pieces = packing.pack_sources(df, definition, sequence_tokens=64, rounds_per_range=10**6).collect()
    size = {p.doc_id: p.doc_tokens for p in pieces}
    queues = {name: [i for i, _, source in rows if source == name] for name in "ab"}
    total = {name: sum(size[i] for i in queue) for name, queue in queues.items()}
    allowance, expected = dict.fromkeys("ab", 0.0), []
    while any(queues.values()):
        for name, queue in queues.items():
            allowance[name] += 64 * total[name] / sum(total.values())
            while queue and size[queue[0]] <= allowance[name] + 1e-6:
                allowance[name] -= size[queue[0]]
                expected.append(queue.pop(0))
    assert leaving_order(pieces) == expected


def test_packing_to_target_proportions(spark, definition):
    """Equal sources at 60, 30 and 10 percent; when the first has run out, the others go on at 3 to 1."""
    rows = [(i, prose(i, 12), ["a", "b", None][i % 3]) for i in range(1800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    source = {i: name for i, _, name in rows}
    pieces = packing.pack_sources(df, definition, sequence_tokens=128, rounds_per_range=7, targets={"a": 0.6, "b": 0.3}).collect()
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    order = [source[i] for i in leaving_order(pieces)]
    assert len(order) == len(rows)
    end = len(order) - order[::-1].index("a")
    for begin in range(0, end - 200, 100):
        part = Counter(order[begin : begin + 200])
        assert abs(part["a"] - 120) <= 12 and abs(part["b"] - 60) <= 12
    after = Counter(order[end : end + 300])
    assert abs(after["b"] - 225) <= 12
    with pytest.raises(ValueError):
        packing.pack_sources(df, definition, targets={"a": 0.6, "b": 0.6})
    last = packing.pack_sources(df, definition, sequence_tokens=128, targets={"a": 0.5, "b": 0.5}).collect()
    assert {source[i] for i in leaving_order(last)[-590:]} == {None}


def test_mixture_meets_targets(spark, empty):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 900), ("a", 0), ("b", 40), ("c", 3000), (None, 500), ("c", 1)] * 5)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.words_taken(mixing.mix_sources(df, block_words=64, shard_slots=8)).collect()
    assert len(found) == len(rows)
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - sum(n for *_, n in rows)) < 1e-6
    assert mixing.words_taken(mixing.mix_sources(empty.withColumn("size", F.lit(0)).drop("score"))).count() == 0


def test_mixed_texts_hold_the_words_taken(docs):
    sized = docs.withColumn("size", F.coalesce(F.size(F.split(F.trim("text"), r"\s+")), F.lit(0)).cast("long")).where("doc_id IN (4, 7, 8)")
    mixture = mixing.mix_sources(sized, block_words=16)
    words = sum(len(r.text.split()) for r in mixing.mixed_documents(mixture).collect())
    assert words == mixture.pieces.agg(F.sum("n_words")).first()[0]


def test_hilbert_curve_steps_to_neighbours():
    for dimensions, bits in ((2, 3), (3, 2), (3, 4)):
        cells = sorted(product(range(1 << bits), repeat=dimensions), key=lambda c: hilbert.hilbert_index(c, bits))
        assert len({hilbert.hilbert_index(c, bits) for c in cells}) == len(cells)
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))


def test_shards_are_equal_and_gapless(docs, empty):
    dimensions = {"source": hilbert.text_rank("source"), "length": F.length("text")}
    facts = docs.withColumn("slot", F.lit("x"))
    slots: dict[int, list[int]] = {}
    for r in hilbert.hilbert_shards(facts, dimensions, 4, ["doc_id", "text"]).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert hilbert.hilbert_shards(empty.drop("shard"), dimensions, 4, ["doc_id"]).count() == 0


def test_neighbours_equal_brute_force_on_few_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 8)))]
    rows += [(60, rows[0][1]), (61, None), (62, [0.0] * 8), (63, [float("nan")] * 8), (64, [1.0]), (None, rows[1][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 5, recall=1.0)
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
    valid = {i: np.array(v) for i, v in rows[:61]}
    for q in (0, 20, 40, 60):
        order = sorted((i for i in valid if i != q), key=lambda i: (-round(float(valid[i] @ valid[q]), 12), i))
        assert got[q] == order[:5]


def test_text_statistics_equal_brute_force(docs, empty):
    for r in quality_rules.text_statistics(docs.select("doc_id", "text")).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
    measured = quality_rules.measured_texts(empty.select("doc_id", "lang", "text"))
    assert quality_rules.with_verdicts(measured, quality_rules.language_references(measured)).count() == 0


def test_every_language_has_its_own_reference(spark):
    """Forty made-up languages of long words and one without spaces; the last text of each holds only its rarer words."""
    rng = random.Random(6)
    languages = {f"l{i}": [" " + "".join(rng.choices("abcdefghijklmnoprstuvwyz", k=7)) for _ in range(30)] for i in range(40)}
    languages["unspaced"] = [chr(0x4E00 + i) for i in range(30)]
    rows = []
    for lang, words in languages.items():
        often = [1 / (k + 1) for k in range(30)]
        texts = ["".join(rng.choices(words, often, k=150)) for _ in range(12)] + ["".join(rng.choices(words[18:], k=150))]
        rows += [(k < 12, lang, text if lang != "unspaced" else text + " ." * 60) for k, text in enumerate(texts)]
    rows += [(clean, None, text) for clean, lang, text in rows if lang == "l7"]
    measured = quality_rules.measured_texts(spark.createDataFrame(rows, "clean boolean, lang string, text string"))
    found = quality_rules.with_verdicts(measured, quality_rules.language_references(measured)).collect()
    assert len(found) == len(rows)
    assert [r for r in found if (r.word_distance <= quality_rules.MAX_WORD_DISTANCE) != r.clean] == []


def test_learned_models_on_odd_rows(docs, empty):
    model = language.fit_languages(docs)
    found = {r.doc_id: r for r in language.with_language(docs, model).collect()}
    assert found[0].lang_pred == found[1].lang_pred == "und" and found[7].lang_pred == "en"
    assert language.fit_languages(empty).languages == ()
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    scored = quality_classifier.with_quality(docs, quality_classifier.fit_quality(docs, labels))
    assert all(0 <= r.score <= 1 for r in scored.collect())
    nothing = quality_classifier.fit_quality(empty, labels.limit(0))
    assert {r.score for r in quality_classifier.with_quality(docs, nothing).collect()} == {0.5}


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").selectExpr("doc_id", "quality AS label")
    train = F.col("doc_id") % 4 != 2
    predicted = language.with_language(docs.where(~train), language.fit_languages(docs.where(train)))
    assert predicted.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = quality_classifier.fit_quality(docs, labels.where(train))
    scored = quality_classifier.with_quality(docs, model).join(labels.where(~train), "doc_id")
    assert scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_columns_with_names_of_results_and_steps(docs):
    """Extra columns keep their values, whatever operators call their own."""
    names = ("spans", "_first", "text_id", "_size", "_copy", "_cut", "at", "source_no", "_words", "epoch", "_start", "size", "rest", "classes", "_lang")
    extra = docs.drop("shard").withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    mixture = mixing.mix_sources(extra, F.coalesce(F.length("text"), F.lit(0)).cast("long"), block_words=64)
    measured = quality_rules.measured_texts(extra)
    results = {
        "passages": passages.without_repeated_passages(extra),
        "mixed rows": mixing.words_taken(mixture),
        "shards": hilbert.hilbert_shards(extra, {"length": F.length("text")}, 3, ["doc_id", "size"]),
        "rules": quality_rules.with_verdicts(measured, quality_rules.language_references(measured)),
    }
    for label, found in results.items():
        assert found.count() == docs.count(), label
        changed = [F.col("doc_id").isNotNull() & ~F.col(f"`{n}`").eqNullSafe(F.concat(F.lit(n), F.col("doc_id").cast("string"))) for n in names]
        assert found.where(F.array_contains(F.array(*changed), True)).count() == 0, label
    assert set(names) <= set(mixing.mixed_documents(mixture).columns)


def test_cuts_leave_whole_characters(spark):
    """Two texts that differ in the second byte of their first and last letter: these letters stay."""
    middle = "東京の天気は晴れです。" * 3
    rows = [(1, f"é{middle}é"), (2, f"è{middle}è"), (3, None), (4, f"é{middle}é")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (bytes(r.kept_bytes).decode(), r.n_removed) for r in passages.without_repeated_passages(df, whole_characters=True).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("èè", len(middle.encode())), 3: ("", 0), 4: ("", len(rows[0][1].encode()))}
    cut = {r.doc_id: r.n_removed for r in passages.without_repeated_passages(df).collect()}
    assert cut[2] == len(middle.encode()) + 1


def test_every_language_is_learned(spark):
    """Three hundred made-up languages, each with words of its own; the last text of each is predicted."""
    rng = random.Random(8)
    rows = []
    for number in range(300):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
        rows += [(5 * number + i, " ".join(rng.choices(words, k=60)), f"l{number}") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(df.where("doc_id % 5 < 4"))
    assert len(model.languages) == 300
    found = language.with_language(df.where("doc_id % 5 = 4"), model)
    assert found.where("lang_pred = lang").count() >= 290
