"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree halves a sample of the vectors again and again at the median of a
random projection; the trees then assign every vector of the table to a leaf.
A query walks all trees through one priority queue, which always yields the
leaf with the smallest violated margin so far, and takes a fixed number of
leaves. Its candidates are ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import written_once

TREES = 6
SAMPLE_ROWS = 20_000
LEAF_ROWS = 800
#: Fewest sampled vectors that a leaf is split down to.
LEAF_SAMPLE = 40
DIRECTIONS = 16
CALIBRATION_QUERIES = 200
#: Rows and queries that are compared in one task, and the queries of them whose products are held at once.
ROW_BLOCK = 8192
QUERY_BLOCK = 4096
QUERY_STEP = 256


def _usable(vector: str, dimension: int) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (F.size(vector) == dimension) & F.coalesce(good, F.lit(False)) & F.exists(vector, lambda x: x != 0)


@dataclass
class Forest:
    """Complete binary trees of one depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    normals: np.ndarray
    limits: np.ndarray
    depth: int
    longest: float
    probes: int = 0

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that brings all to one length, so that the nearest has the largest product."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1, keepdims=True), 0))
        return np.hstack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree, numbered over the whole forest."""
        points = self.extended(vectors)
        trees = len(self.normals)
        out = np.empty((len(points), trees), dtype=np.int64)
        for tree in range(trees):
            side = points @ self.normals[tree].T > self.limits[tree]
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + side[np.arange(len(points)), node]
            out[:, tree] = tree * (1 << self.depth) + node - ((1 << self.depth) - 1)
        return out

    def search(self, vectors: np.ndarray, probes: int) -> list[list[int]]:
        """The first ``probes`` leaves that the shared queue yields for each query vector."""
        points = np.hstack([vectors, np.zeros((len(vectors), 1))])
        points *= self.longest / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)
        inner = (1 << self.depth) - 1
        margins = np.einsum("qd,tnd->qtn", points, self.normals) - self.limits
        found = []
        for own in margins.tolist():
            queue = [(0.0, tree, 0) for tree in range(len(own))]
            leaves: list[int] = []
            while queue and len(leaves) < probes:
                violated, tree, node = heapq.heappop(queue)
                while node < inner:
                    margin = own[tree][node]
                    near = 2 * node + 1 + (margin > 0)
                    heapq.heappush(queue, (max(violated, abs(margin)), tree, 4 * node + 3 - near))
                    node = near
                leaves.append(tree * (inner + 1) + node - inner)
            found.append(leaves)
        return found

    def probed(self, vectors: np.ndarray) -> list[bytes]:
        """The leaves that each query vector takes, as one bit for each leaf of the forest."""
        taken = np.zeros((len(vectors), len(self.normals) << self.depth), dtype=np.uint8)
        for own, leaves in zip(taken, self.search(vectors, self.probes)):
            own[leaves] = 1
        return [bits.tobytes() for bits in np.packbits(taken, axis=1)]


def fit_forest(sample: np.ndarray, rows: int, longest: float, neighbours: int, recall: float, seed: int = 7) -> Forest:
    """Trees over ``sample`` for a table of ``rows`` vectors, and the number of leaves a query must take.

    That number is measured: the least that finds ``recall`` of the true
    neighbours, within the sample, of some sampled queries. The full table is
    denser, which brings neighbours nearer and only raises recall.
    """
    random = np.random.default_rng(seed)
    depth = max(0, min(int(np.log2(max(rows / LEAF_ROWS, 1))), int(np.log2(max(len(sample) / LEAF_SAMPLE, 1)))))
    nodes, width = (1 << depth) - 1, sample.shape[1] + 1
    forest = Forest(np.zeros((TREES, nodes, width)), np.zeros((TREES, nodes)), depth, longest)
    points = forest.extended(sample)
    for tree in range(TREES):
        members = [np.arange(len(points))]
        for node in range(nodes):
            own = members[node]
            ends = points[random.choice(own, (2, DIRECTIONS))] if len(own) else np.zeros((2, DIRECTIONS, width))
            directions = ends[0] - ends[1]
            directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-300)
            projected = points[own] @ directions.T
            widest = int(projected.std(axis=0).argmax()) if len(own) else 0
            forest.normals[tree, node] = directions[widest]
            forest.limits[tree, node] = limit = np.median(projected[:, widest]) if len(own) else 0.0
            right = projected[:, widest] > limit
            members += [own[~right], own[right]]
    chosen = random.choice(len(sample), min(CALIBRATION_QUERIES, len(sample)), replace=False)
    products = sample[chosen] @ sample.T
    nearest = np.argsort(-products, axis=1)[:, : neighbours + 1]
    leaves = forest.leaves(sample)
    needed = []
    for order, near in zip(forest.search(sample[chosen], TREES << depth), nearest):
        place = np.empty(TREES << depth, dtype=np.int64)
        place[order] = np.arange(len(order))
        needed.append(place[leaves[near]].min(axis=1))
    forest.probes = int(np.quantile(np.concatenate(needed), recall, method="higher")) + 1
    return forest


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def best_in_leaves(
    vectors: np.ndarray, leaves: np.ndarray, queries: np.ndarray, probed: np.ndarray, best: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``best`` largest inner products of each query with the vectors in its leaves, as query, vector and product.

    ``leaves`` holds each vector's leaf in every tree and ``probed`` a 1 for
    each leaf that a query takes. Of equal products, earlier vectors win.
    """
    products = np.full((len(queries), len(vectors)), -np.inf)
    for tree in leaves.T:
        order = np.argsort(tree, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(tree[order])) + 1):
            asking = np.flatnonzero(probed[:, tree[members[0]]])
            products[np.ix_(asking, members)] = queries[asking] @ vectors[members].T
    least = np.full(len(queries), -np.inf)
    if len(vectors) > best:
        least = np.partition(products, len(vectors) - best, axis=1)[:, len(vectors) - best]
    query, vector = np.nonzero((products >= least[:, None]) & (products > -np.inf))
    score = products[query, vector]
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.searchsorted(query, np.arange(len(queries)))
    keep = np.arange(len(query)) - first[query] < best
    return query[keep], vector[keep], score[keep]


def nearest_neighbours(
    table: DataFrame, is_query: Column, neighbours: int = 20, recall: float = 0.96
) -> DataFrame:
    """The ``neighbours`` rows of ``table`` (vec_id, embedding) with the largest inner product with each query row.

    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the smaller
    ``vec_id``; a row is no neighbour of its own id. Rows with a null id, a null
    or zero vector, a null or non-finite component, or another dimension than
    most rows take no part. Equal vectors are indexed and searched once; of
    each, only the ``neighbours + 1`` smallest ids can be in a result. Trees are
    fitted on about ``SAMPLE_ROWS`` vectors and index every row. Leaves of any
    size are compared whole; a task holds a block of rows and a block of queries.
    """
    spark = table.sparkSession
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id IS NOT NULL")
    dimension = rows.where(F.size("embedding") > 0).agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 0
    rows = rows.where(_usable("embedding", dimension))
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = rows.distinct().withColumn("_n", F.row_number().over(by_vector)).where(F.col("_n") <= neighbours + 1)
    distinct = smallest.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = written_once(distinct, "distinct-vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = distinct.agg(F.count(F.lit(1)), F.max(length)).first()
    result = "rep long, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    place = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30))
    sampled = distinct.where(place < int(min(1.0, SAMPLE_ROWS / count) * (1 << 30))).select("embedding").toPandas()
    if sampled.empty:
        sampled = distinct.select("embedding").limit(1).toPandas()
    vectors = _vectors(sampled["embedding"])
    vectors = vectors[np.lexsort(vectors.T)]
    forest = spark.sparkContext.broadcast(fit_forest(vectors, count, longest, neighbours, recall))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=list(forest.value.leaves(_vectors(batch["embedding"]))))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaves=forest.value.probed(_vectors(batch["embedding"])))

    queries = rows.where(is_query).distinct()
    reps = written_once(queries.groupBy("embedding").agg(F.min("vec_id").alias("rep")), "query-vectors")
    indexed = distinct.mapInPandas(index, "embedding array<double>, ids array<long>, leaf array<long>")
    probes = reps.mapInPandas(probe, "embedding array<double>, rep long, leaves binary")
    # Each block of rows meets each block of queries once, so a pair is compared in one place, whatever leaves it shares.
    row_blocks, query_blocks = -(-count // ROW_BLOCK), max(1, -(-reps.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own_block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    row_side = indexed.withColumn("rows", own_block("ids", row_blocks)).withColumn("queries", every(query_blocks))
    query_side = probes.withColumn("queries", own_block("rep", query_blocks)).withColumn("rows", every(row_blocks))

    def compare(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if found.empty or asked.empty:
            return pd.DataFrame({"rep": [], "vec_id": [], "score": []})
        # In order of their smallest id, so that of equal products the first columns win.
        found = found.assign(first=found["ids"].str[0]).sort_values("first")
        vectors, leaves, ids = _vectors(found["embedding"]), np.stack(found["leaf"].to_list()), found["ids"].to_numpy()
        parts = []
        for start in range(0, len(asked), QUERY_STEP):
            some = asked.iloc[start : start + QUERY_STEP]
            probed = np.stack([np.unpackbits(np.frombuffer(bits, dtype=np.uint8)) for bits in some["leaves"]])
            query, row, score = best_in_leaves(vectors, leaves, _vectors(some["embedding"]), probed, neighbours + 1)
            parts.append(pd.DataFrame({"rep": some["rep"].to_numpy()[query], "vec_id": ids[row], "score": score}))
        return pd.concat(parts).explode("vec_id").astype({"vec_id": "int64"})

    key = ["rows", "queries"]
    pairs = row_side.groupBy(*key).cogroup(query_side.groupBy(*key)).applyInPandas(compare, result)
    order = [F.desc("score"), F.asc("vec_id")]
    top = pairs.withColumn("_n", F.row_number().over(Window.partitionBy("rep").orderBy(*order))).where(F.col("_n") <= neighbours + 1)
    members = queries.join(reps, "embedding").select(F.col("vec_id").alias("query_id"), "rep")
    own = members.join(top.drop("_n"), "rep").where("vec_id != query_id")
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
