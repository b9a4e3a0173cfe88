"""Removal of passages that repeat across documents, found with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. To spread this over a cluster, every such string
is owned by the smallest hash among its 16-byte substrings. That depends on
the string alone, so equal strings have one owner wherever they occur, and the
neighbouring strings of a text that share an owner form a run. Wherever a string
has its owner, it covers one of four stretches around it, each shorter than the
string by a quarter of its other bytes. Strings whose stretch no other document
has don't repeat, and runs are cut to the others. What is left of the runs is
brought together by owner, each text once.
Where they first occur in different documents, a suffix array puts equal strings
next to each other, and each string learns the smallest id it starts in.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shingles import mixed
from marketlens.llm.suffix_array import suffix_array
from marketlens.llm.tables import set_aside, small_batches
from marketlens.llm.worker_memory import remember_for
from marketlens.operators.joins import broadcast_if_small
from marketlens.session import written_once

LENGTH = 50
GRAM = 16
STRETCHES = 4
ANY_STRETCH = -1
#: Strings whose runs are looked for at once, so that a very long text needs little memory beside itself.
BLOCK = 1 << 17
#: Text whose runs meet in one bucket, in bytes.
BUCKET_BYTES = 2_000_000
#: Tasks that sort, at most. Each reads its owners one after the other, so its memory doesn't grow with its share.
SORTING_TASKS = 10_000
#: Bytes that are sorted in one suffix array, unless a single owner has more. Small arrays stay in a core's cache.
ARRAY_BYTES = 4_000
#: Runs handed back at once of those that need no sorting.
SETTLED_ROWS = 10_000
#: Distinct runs of one owner beyond which its strings are grouped singly, by their content, so that no task sorts them all.
CROWDED = 2_000


def owned_runs(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """``_block_runs`` of the whole of ``data``; a run may be split where a block ends."""
    found = []
    for begin in range(0, max(len(data) - length + 1, 1), BLOCK):
        runs = _block_runs(data[begin : begin + BLOCK + length - 1], length)
        runs[2] += begin
        found.append(runs)
    return np.concatenate(found, axis=1)


def _block_runs(data: np.ndarray, length: int) -> np.ndarray:
    """Runs of strings of ``length`` bytes in ``data``, one a column.

    Rows: owner, 16-bit hashes of the stretches around the owner, packed in one
    number, first start, number of starts, and place of the owner after the
    first start. A hash is 0 where no string of the run covers the stretch.
    ``ANY_STRETCH`` stands for all stretches where an owner occurs several
    times in one run.
    """
    if len(data) < length:
        return np.zeros((5, 0), np.int64)
    grams, factor, width = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(factor) + grams[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    hashes = mixed(grams)
    smallest, width, window = hashes, 1, length - GRAM + 1
    while width < window:
        step = min(width, window - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    start = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    count, owner = np.diff(np.append(start, len(smallest))), smallest[start]
    # A hash below that of the run before has just come in at the end; the others are looked for.
    place, several = start + window - 1, np.zeros(len(start), dtype=bool)
    sought = np.flatnonzero(np.concatenate([[True], owner[1:] > smallest[start[1:] - 1]]))
    at_owner = np.lib.stride_tricks.sliding_window_view(hashes, window)[start[sought]] == owner[sought, None]
    place[sought] = start[sought] + at_owner.argmax(axis=1)
    several[sought] = at_owner.sum(axis=1) > 1
    # A run that outlives its first owner goes on with another copy of it.
    several |= start + count - 1 > place

    stretches = np.zeros(len(start), dtype=np.uint64)
    for part in range(STRETCHES):
        # Strings with ``least`` to ``most`` bytes before their owner all cover the bytes from ``first`` to ``end``.
        least, most = _bytes_before(part, window)
        first, end = place - least, place + length - most
        covered = (first >= start) & (place - most < start + count)
        first, last = np.where(covered, first, 0), np.where(covered, end, GRAM) - GRAM
        value = hashes[last]
        for offset in range(0, length - most + least - GRAM, GRAM):
            value = mixed(value * np.uint64(3) + hashes[np.minimum(first + offset, last)])
        stretches = stretches << np.uint64(16) | np.where(covered, value % np.uint64(0xFFFE) + np.uint64(1), np.uint64(0))
    # 48 bits tell owners apart well enough; strings are compared in full later.
    owner = (owner >> np.uint64(16)).view(np.int64)
    return np.stack([owner, np.where(several, ANY_STRETCH, stretches.view(np.int64)), start, count, place - start])


def _bytes_before(part: int | np.ndarray, window: int) -> tuple:
    """Fewest and most bytes before the owner in the strings that cover a stretch."""
    return part * window // STRETCHES, (part + 1) * window // STRETCHES - 1


def _planes(numbers: np.ndarray) -> bytes:
    """Rows of numbers, stored as all their first bytes, all their second bytes and so on; zeros then compress well."""
    return numbers.reshape(-1, 1).view(np.uint8).T.tobytes()


def _from_planes(data: bytes, kind: type, rows: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(rows, -1)


def _offers(buckets: int, length: int):
    """Runs of each batch as packed columns by bucket of their owner.

    A run found with equal stretches in several documents of a batch is known to
    repeat: it is only passed on, spread over all buckets, and two witnesses from
    different documents go to its owner's bucket, so that a run of either document
    meets another one there. A frequent passage thus sends little to any one place.
    """

    def home(keys: np.ndarray) -> np.ndarray:
        # Owners are the smallest of many hashes, so as they are, most would fall into the first buckets.
        return (mixed(keys.view(np.uint64)) >> np.uint64(32)).view(np.int64) * buckets >> 32

    def packed(batch: pd.DataFrame) -> pd.DataFrame:
        parts = [np.zeros((7, 0), np.int64)]
        for doc_id, variant, text in zip(batch["doc_id"], batch["variant"], batch["text"]):
            found = owned_runs(np.frombuffer(text, dtype=np.uint8), length)
            same = np.full((2, found.shape[1]), [[doc_id], [variant]], dtype=np.int64)
            parts.append(np.concatenate([found[:1], same, found[1:]]))
        runs = np.concatenate(parts, axis=1)
        del parts
        known = _in_several(runs[0], runs[3], runs[1])
        witness = _witnesses(runs[:, known])
        runs = np.concatenate([runs, witness], axis=1)
        runs[3, : len(known)][known] = 0
        known = np.concatenate([known, np.zeros(witness.shape[1], dtype=bool)])
        group = home(np.where(known, runs[1] * 1_000_003 + runs[4], runs[0])) * 2 + known
        order = np.argsort(group, kind="stable")
        heads = np.flatnonzero(np.diff(group[order], prepend=-1))
        groups = np.split(order, heads)[1:]
        return pd.DataFrame(
            {
                "bucket": group[order][heads] // 2,
                "known": group[order][heads] % 2 == 1,
                "wide": [_planes(runs[:4, g]) for g in groups],
                "narrow": [_planes(runs[4:, g].astype(np.uint32)) for g in groups],
            }
        )

    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        remember_for("passages")
        yield from map(packed, batches)

    return offer


def _witnesses(runs: np.ndarray) -> np.ndarray:
    """For each owner and stretches, a run of the smallest and one of the largest document, without starts."""
    runs = runs[:, np.lexsort((runs[1], runs[3], runs[0]))]
    new = (runs[0, 1:] != runs[0, :-1]) | (runs[3, 1:] != runs[3, :-1])
    edge = np.ones(min(runs.shape[1], 1), dtype=bool)
    witness = runs[:, np.concatenate([edge, new]) | np.concatenate([new, edge])]
    witness[5] = 0
    return witness


def _in_several(owner: np.ndarray, stretch: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Whether each (owner, stretch) occurs in several documents; by a hash of both, so rarely one too many."""
    key = mixed(mixed(owner.view(np.uint64)) + stretch.view(np.uint64))
    order = np.argsort(key)
    key, doc_id = key[order], doc_id[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(order) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(heads, len(order)))
    out = np.zeros(len(order), dtype=bool)
    if len(order):
        out[order] = np.repeat(np.minimum.reduceat(doc_id, heads) != np.maximum.reduceat(doc_id, heads), sizes)
    return out


def _shared(length: int):
    """Runs of a bucket, cut to the strings that have their owner and a stretch around it in common with another document."""
    window = length - GRAM + 1

    def unpacked(rows: pd.DataFrame) -> np.ndarray:
        wide = [_from_planes(x, np.int64, 4) for x in rows["wide"]]
        narrow = [_from_planes(x, np.uint32, 3) for x in rows["narrow"]]
        if not wide:
            return np.zeros((7, 0), np.int64)
        return np.concatenate([np.concatenate(wide, axis=1), np.concatenate(narrow, axis=1).astype(np.int64)])

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        runs = unpacked(group[~group["known"]])
        runs = runs[:, _in_several(runs[0], np.zeros_like(runs[0]), runs[1])]
        owner, doc_id, _, stretches, start, starts, place = runs
        whole = np.isin(owner, owner[stretches == ANY_STRETCH])
        common = np.zeros((STRETCHES, len(owner)), dtype=bool)
        for part in range(STRETCHES):
            stretch = stretches >> 16 * (STRETCHES - 1 - part) & 0xFFFF
            among = np.flatnonzero(stretch)
            common[part, among] = _in_several(owner[among], stretch[among], doc_id[among])
        least, _ = _bytes_before(common.argmax(axis=0), window)
        _, most = _bytes_before(STRETCHES - 1 - common[::-1].argmax(axis=0), window)
        skipped = np.where(whole, 0, np.maximum(place - most, 0))
        left = np.where(whole, starts, np.minimum(place - least + 1, starts)) - skipped
        keep = (whole | common.any(axis=0)) & (starts > 0)
        runs[4], runs[5] = start + skipped, left
        runs = np.concatenate([runs[:, keep], unpacked(group[group["known"]])], axis=1)
        return pd.DataFrame(dict(zip(("owner", "doc_id", "variant", "start", "starts"), runs[[0, 1, 2, 4, 5]])))

    return shared


def _earliest(length: int):
    """For the runs of whole owners, the smallest document that each of their strings starts in."""

    def solve(rows: list[tuple]) -> pd.DataFrame:
        texts = [row[2] for row in rows]
        data = b"".join(texts)
        begin = np.cumsum([0, *map(len, texts)])
        padded = np.frombuffer(data + bytes(8), dtype=np.uint8)
        row_of = np.repeat(np.arange(len(rows)), np.diff(begin))
        order = suffix_array(data)
        # Only strings that end inside their run count; the others were put there by its neighbour.
        order = order[order + length <= begin[row_of[order] + 1]]
        same = np.ones(max(len(order) - 1, 0), dtype=bool)
        words = np.lib.stride_tricks.sliding_window_view(padded, 8)
        for offset in [*range(0, length - 8, 8), length - 8]:
            block = np.ascontiguousarray(words[order + offset]).view(np.uint64).ravel()
            same &= block[1:] == block[:-1]
        heads = np.flatnonzero(np.concatenate([[True], ~same]))
        documents = np.array([row[3] for row in rows], dtype=np.int64)
        smallest = np.minimum.reduceat(documents[row_of[order]], heads)
        first = np.empty(len(data), dtype=np.int64)
        first[order] = np.repeat(smallest, np.diff(np.append(heads, len(order))))
        at = np.sort(order)
        change = np.flatnonzero(np.concatenate([[True], (first[at[1:]] != first[at[:-1]]) | (row_of[at[1:]] != row_of[at[:-1]])]))
        last = at[np.append(change[1:], len(at)) - 1]
        at = at[change]
        row = row_of[at]
        return pd.DataFrame(
            {
                "owner": np.array([r[0] for r in rows], dtype=np.int64)[row],
                "run_id": np.array([r[1] for r in rows], dtype=np.int64)[row],
                "from": at - begin[row],
                "to": last - begin[row] + length,
                "first": first[at],
            }
        )

    def settled(runs: list[tuple]) -> pd.DataFrame:
        """Runs of owners that one document holds first: each of their strings starts there, so there is nothing to sort."""
        owner, run_id, run, first = zip(*runs)
        return pd.DataFrame({"owner": owner, "run_id": run_id, "from": 0, "to": [len(r) for r in run], "first": first})

    def earliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        mixed_rows, size, plain = [], 0, []
        for _, group in groupby(rows, key=lambda row: row[0]):
            group = list(group)
            if all(row[3] == group[0][3] for row in group):
                plain += group
            else:
                mixed_rows += group
                size += sum(len(row[2]) for row in group)
            if size >= ARRAY_BYTES:
                yield solve(mixed_rows)
                mixed_rows, size = [], 0
            if len(plain) >= SETTLED_ROWS:
                yield settled(plain)
                plain = []
        if mixed_rows:
            yield solve(mixed_rows)
        if plain:
            yield settled(plain)

    return earliest


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` without the bytes of UTF-8 characters that are gone in part."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(data)))) if len(data) else gone


def _trimmed(content: pd.Series, begins: pd.Series, ends: pd.Series, whole_characters: bool) -> pd.DataFrame:
    """Each text less its spans, which may overlap; a null text gives nulls."""
    out = []
    for data, begin, end in zip(content, begins, ends):
        if data is None:
            out.append((None, None, None))
            continue
        edges = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
        gone = np.cumsum(edges)[:-1] > 0
        if whole_characters:
            gone = _whole_characters(np.frombuffer(data, dtype=np.uint8), gone)
        kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        out.append((kept, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
    return pd.DataFrame(out, columns=["kept_bytes", "n_removed", "n_spans"]).astype({"n_removed": "Int64", "n_spans": "Int64"})


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``docs`` (doc_id, text and more) with ``kept_bytes, n_removed`` and ``n_spans``.

    ``kept_bytes`` is the UTF-8 text less every byte covered by a string of
    ``length`` bytes (at least 48) that also starts in a document with a smaller
    ``doc_id``; strings are judged on the input, overlaps count, and none
    crosses documents. ``n_spans`` counts the removed stretches. A null text is
    empty. Rows that share an id don't affect each other, and rows with a null
    id neither lose text nor make others lose it. Equal strings may begin or end
    inside a character; with ``whole_characters`` such a character stays, so that
    what is kept is UTF-8. Columns of ``docs`` with the names of results are replaced.
    """
    spark = docs.sparkSession
    results = ("kept_bytes", "n_removed", "n_spans")
    docs, columns = set_aside(docs.drop(*results), "doc_id", "text")
    small_batches(spark)
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.withColumns({"text_id": F.xxhash64(content), "_size": F.length(content)})
    keys = written_once(rows.where("doc_id IS NOT NULL").select("doc_id", "text_id", "_size"), "text-keys")
    # A text that occurs several times is searched once; its later copies go as a whole.
    sizes = keys.where(F.col("_size") >= length).groupBy("text_id", "_size")
    sizes = written_once(sizes.agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")), "text-copies")
    copies = broadcast_if_small(sizes.where("_first < _last").drop("_last"))
    # Rows are told apart by their id and, where one id has several texts, by the text.
    texts = keys.groupBy("doc_id").agg(F.min("text_id").alias("_main"), F.max("text_id").alias("_other"))
    texts = broadcast_if_small(written_once(texts.where("_main < _other").drop("_other"), "texts-of-one-id"))
    rows = rows.join(copies, ["text_id", "_size"], "left").join(texts, "doc_id", "left")
    rows = rows.withColumns(
        {
            "_copy": F.coalesce(F.col("_first") < F.col("doc_id"), F.lit(False)),
            "variant": F.when(F.col("text_id") != F.col("_main"), F.col("text_id")).otherwise(0),
        }
    )
    usable = rows.where((F.col("_size") >= length) & F.col("doc_id").isNotNull() & ~F.col("_copy"))
    usable = usable.select("doc_id", "variant", content.alias("content"))
    buckets = max(1, -(-(sizes.agg(F.sum("_size")).first()[0] or 0) // BUCKET_BYTES))
    offers = usable.withColumnRenamed("content", "text").mapInPandas(_offers(buckets, length), "bucket int, known boolean, wide binary, narrow binary")
    run_schema = "owner long, doc_id long, variant long, start long, starts long"
    runs = offers.groupBy("bucket").applyInPandas(_shared(length), run_schema)
    by_text = runs.groupBy("doc_id", "variant").agg(F.collect_list(F.struct("owner", "start", "starts")).alias("runs"))
    cut = F.substring(F.col("content"), F.col("start").cast("int") + 1, (F.col("starts") + (length - 1)).cast("int"))
    runs = (
        usable.join(by_text, ["doc_id", "variant"])
        .select("doc_id", "variant", "content", F.inline("runs"))
        .select("owner", "doc_id", "variant", "start", cut.alias("run"))
        .withColumn("run_id", F.xxhash64("run"))
    )
    runs = written_once(runs, "passage-runs")
    distinct = runs.groupBy("owner", "run_id", "run").agg(F.min("doc_id").alias("first"))
    crowded = distinct.groupBy("owner").count().where(F.col("count") > CROWDED)
    crowded = broadcast_if_small(written_once(crowded.withColumnRenamed("count", "_runs"), "crowded-owners"))
    marked = written_once(distinct.join(crowded, "owner", "left"), "distinct-runs")
    # Sorting costs far more than its few bytes suggest, so the number of tasks follows the text.
    gathered = marked.where("_runs IS NULL").drop("_runs").repartition(min(buckets, SORTING_TASKS), "owner").sortWithinPartitions("owner")
    earliest = gathered.mapInPandas(_earliest(length), "owner long, run_id long, from long, to long, first long")
    single = marked.where("_runs IS NOT NULL").withColumn("from", F.explode(F.sequence(F.lit(0), F.length("run") - length)))
    single = single.withColumn("string", F.expr(f"substring(run, from + 1, {length})"))
    least = single.groupBy("string").agg(F.min("first").alias("_least"))
    start = F.col("from").cast("long")
    single = single.join(least, "string").select("owner", "run_id", start, (start + length).alias("to"), F.col("_least").alias("first"))
    earliest = earliest.unionByName(single)
    spans = runs.drop("run").join(earliest, ["owner", "run_id"]).where(F.col("first") < F.col("doc_id"))
    span = F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    spans = spans.groupBy("doc_id", "variant").agg(F.collect_list(span).alias("spans"))
    spans = written_once(spans, "repeated-spans")

    found = rows.join(spans, ["doc_id", "variant"], "left")
    ends = [F.transform("spans", lambda span: span[side]) for side in ("from", "to")]

    @F.pandas_udf("kept_bytes binary, n_removed long, n_spans long")
    def trimmed(content: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return _trimmed(content, begins, ends, whole_characters)

    found = found.withColumn("_cut", trimmed(F.when(F.col("spans").isNotNull(), content), *ends))
    cut, copied = F.col("spans").isNotNull(), F.col("_copy")
    return found.select(
        *columns.values(),
        F.when(cut, F.col("_cut.kept_bytes")).when(copied, F.lit(b"")).otherwise(content).alias("kept_bytes"),
        F.when(cut, F.col("_cut.n_removed")).when(copied, F.col("_size")).otherwise(0).cast("long").alias("n_removed"),
        F.when(cut, F.col("_cut.n_spans")).otherwise(copied.cast("long")).alias("n_spans"),
    )
