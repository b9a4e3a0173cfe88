"""Near-duplicate groups by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles, and its signature holds the low
bits of ``CHUNKS * CHUNK`` minimum hashes. Two signatures that differ in fewer
than ``2 * CHUNKS`` positions have, by the pigeonhole principle, a chunk with at
most one difference. Each chunk is therefore indexed once for every position
left out, and such a pair is certain to meet under one key. All sets that meet
are compared in full, so a link never rests on a signature.

At a similarity of 0.85 a pair differs in 6 of the 40 positions on average; the
chance that it meets under no key is below one in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shingles import mixed, shingle_set
from marketlens.llm.tables import small_batches
from marketlens.llm.worker_memory import remember_for
from marketlens.operators.graph import connected_components
from marketlens.operators.joins import broadcast_if_small
from marketlens.session import written_once

CHUNKS, CHUNK = 8, 5
POSITIONS = CHUNKS * CHUNK
SIGNATURE_BITS = 16
#: Documents, and shingles, of one block of a group that is compared as a matrix.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1_000_000
PRODUCT_COLUMNS = 4096

_random = np.random.default_rng(20)
_MULTIPLIERS = _random.integers(0, 1 << 63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low bits of the smallest hash under each of the hash functions; ``shingles`` must not be empty."""
    smallest = np.array([(shingles * m).min() for m in _MULTIPLIERS])
    return mixed(smallest) & np.uint64((1 << SIGNATURE_BITS) - 1)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk and every one of its positions left out."""
    keys = np.empty_like(signatures)
    for left_out in range(POSITIONS):
        chunk = left_out // CHUNK * CHUNK
        key = np.full(len(signatures), left_out, dtype=np.uint64)
        for position in range(chunk, chunk + CHUNK):
            if position != left_out:
                key = mixed((key << np.uint64(SIGNATURE_BITS)) ^ signatures[:, position] ^ (key >> np.uint64(40)))
        keys[:, left_out] = key
    return keys


def _sketches(shingle_words: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        remember_for("shingles")
        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in batch["text"]]
            signatures = np.array([signature(s) if len(s) else np.zeros(POSITIONS, np.uint64) for s in sets])
            keys = index_keys(signatures.reshape(len(sets), POSITIONS)).view(np.int64)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_shingles": [len(s) for s in sets],
                    "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "keys": list(keys),
                }
            )

    return sketch


def _linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index pairs of the sets whose similarity is at least ``percent``, by products of the membership matrix."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        together = np.sort(np.concatenate(sets))
        shared = np.array([[sizes[0], (together[1:] == together[:-1]).sum()]] * 2, dtype=np.int64)
    else:
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        rows = np.repeat(np.arange(len(sets)), sizes)
        frequent = np.bincount(column, minlength=len(values)) > 1
        place = np.cumsum(frequent) - 1
        keep = frequent[column]
        rows, column = rows[keep], place[column[keep]]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        total = np.zeros((len(sets), len(sets)), dtype=np.float64)
        for start in range(0, int(frequent.sum()), PRODUCT_COLUMNS):
            a, b = np.searchsorted(column, [start, start + PRODUCT_COLUMNS])
            member = np.zeros((len(sets), PRODUCT_COLUMNS), dtype=np.float32)
            member[rows[a:b], column[a:b] - start] = 1
            total += member @ member.T
        shared = total.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - shared
    linked = np.triu(100 * shared >= percent * union, 1)
    return np.argwhere(linked)


def _forest(ids: list[int], pairs: np.ndarray) -> list[tuple[int, int]]:
    """Fewest of the links that connect the same ids."""
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in pairs.tolist():
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[ra] = rb
            kept.append((ids[a], ids[b]))
    return kept


def _compare(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, sets = None, [], []

        def links() -> list[tuple[int, int]]:
            return _forest(ids, _linked_pairs(sets, percent)) if len(ids) > 1 else []

        for batch in batches:
            found = []
            for *group, class_id, data in batch[["key", "low", "high", "class_id", "shingles"]].itertuples(index=False, name=None):
                if group != key:
                    found += links()
                    key, ids, sets = group, [], []
                ids.append(class_id)
                sets.append(np.frombuffer(data, dtype=np.uint64))
            yield pd.DataFrame(found, columns=["user_id", "friend_id"])
        yield pd.DataFrame(links(), columns=["user_id", "friend_id"])

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are alike.

    Two documents are linked when the sets share at least ``percent`` percent
    of their union. Returns ``doc_id, n_shingles, component_id`` (the smallest
    id that links reach, itself included) and ``kept`` (the row has that id).
    Letters A to Z are lower-cased. A text shorter than a shingle is one
    shingle; a null or blank text has none and stays alone. A null id is never
    linked: its component is null and it is kept. Rows that repeat an id are
    one document with several texts, and all get its component.

    Equal sets are one class from the start, so copies cost one comparison. A
    group of classes under one key is compared in blocks of bounded size, and a
    block passes on only the links that connect it.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_id binary, keys array<long>"
    rows = written_once(docs.mapInPandas(_sketches(shingle_words), schema), "signatures")
    usable = rows.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    classes = usable.groupBy("set_id").agg(
        F.min("doc_id").alias("class_id"), F.first("keys").alias("keys"), F.first("n_shingles").alias("n_shingles")
    )
    classes = written_once(classes, "shingle-classes")
    indexed = classes.select(F.explode("keys").alias("key"), "class_id", "n_shingles")
    groups = indexed.groupBy("key").agg(
        F.count(F.lit(1)).alias("sets"),
        F.sum("n_shingles").alias("shingles"),
        F.bit_xor(F.xxhash64("class_id")).alias("members"),
    )
    # Many keys gather the same classes; one of them is enough.
    groups = groups.where("sets > 1").groupBy("sets", "shingles", "members").agg(F.min("key").alias("key"))
    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    members = written_once(indexed.join(groups.select("key", blocks.alias("blocks")), "key").drop("n_shingles"), "key-members")

    # Each block of a group meets each other block once.
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    meets = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meets = meets.select("key", "class_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [shingle_set(text, shingle_words).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"class_id": batch["doc_id"], "shingles": shingles})

    compared = broadcast_if_small(members.select(F.col("class_id").alias("doc_id")).distinct())
    full_sets = docs.join(compared, "doc_id").mapInPandas(shingled, "class_id long, shingles binary")
    full_sets = written_once(full_sets.where(F.length("shingles") > 0), "shingle-sets")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    together = meets.join(full_sets, "class_id").repartition(tasks, "key", "low", "high").sortWithinPartitions("key", "low", "high")
    links = written_once(together.mapInPandas(_compare(percent), "user_id long, friend_id long"), "links")
    components = connected_components(links).select(F.col("vertex").alias("class_id"), F.col("component").alias("_component"))
    components = classes.select("set_id", "class_id").join(components, "class_id", "left")
    components = components.select("set_id", F.coalesce("_component", "class_id").alias("_component"))
    out = rows.select("doc_id", "n_shingles", "set_id").join(components, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``groups``, the result of ``near_duplicates``, keeps.

    Of rows that repeat a kept id, one stays; rows with a null id all stay.
    """
    dropped = broadcast_if_small(groups.where("NOT kept").select("doc_id").distinct())
    repeated = groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    repeated = broadcast_if_small(written_once(repeated.select("doc_id"), "repeated-ids"))
    kept = docs.join(dropped, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)
