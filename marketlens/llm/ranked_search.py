"""Ranked keyword search that skips documents by what two terms can score together.

A search for many terms only has to look at documents that can still reach the
best scores. MaxScore bounds a document by the largest score each term reaches
anywhere. That bound is loose: rare terms score high, but hardly ever in the
same document. So terms are paired, the index holds for each pair the documents
with both terms and the largest score that they reach together, and the search
adds up one bound for each pair.

The index is cut by documents into blocks; each is searched for all queries,
and the best of all blocks are the best of the whole table. All scores are
whole numbers, so blocks and tasks have no influence on them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import small_batches
from marketlens.session import written_once

#: Queries that are searched for at once; their terms are what tasks are sent.
QUERY_BLOCK = 5000
#: Documents whose best scores set the first thresholds.
SAMPLE_DOCUMENTS = 20_000
#: Documents and postings that one block of the index holds about.
BLOCK_DOCUMENTS = 16_384
BLOCK_POSTINGS = 2_000_000

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_LOWER = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)

FORWARD = "doc_id long, n long, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return (text or "").encode().translate(_LOWER).split()


@dataclass
class Query:
    """The distinct terms of one query, with their repeats."""

    terms: np.ndarray
    repeats: np.ndarray

    def by_weight(self, weights: np.ndarray) -> Query:
        """The same query with its rarest terms first."""
        order = np.lexsort((self.terms, -weights[self.terms]))
        return Query(self.terms[order], self.repeats[order])

    def pairs(self) -> list[tuple[int, ...]]:
        """Neighbouring terms two by two; the last stays alone if their number is odd.

        By weight, rare terms meet rare ones: they score most alone and are least often together.
        """
        return [tuple(self.terms[i : i + 2].tolist()) for i in range(0, len(self.terms), 2)]


@dataclass
class Totals:
    """What scores depend on beyond one document: documents, terms in them, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


def weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Block:
    """Postings of some documents, with what each term scores in each."""

    def __init__(self, doc_ids: np.ndarray, lengths: list[int], places: np.ndarray, terms: np.ndarray, counts: np.ndarray, totals: Totals) -> None:
        self.doc_ids, self.size = doc_ids, len(doc_ids)
        # Python's integers, as the product exceeds 64 bits for very long texts in very large tables.
        damping = np.array([75 + 25 * n * totals.documents // totals.terms for n in lengths], dtype=np.int64)
        counts = counts.astype(np.int64)
        scores = totals.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * damping[places]))
        keys = terms.astype(np.int64) * self.size + places
        order = np.argsort(keys, kind="stable")
        self.keys, self.places, self.scores = keys[order], places[order], scores[order]
        self.starts = np.searchsorted(self.keys, np.arange(len(totals.weights) + 1) * self.size)
        self.largest = np.zeros(len(totals.weights), dtype=np.int64)
        np.maximum.at(self.largest, terms, scores)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.places[own], self.scores[own]

    def scores_at(self, term: int, places: np.ndarray) -> np.ndarray:
        """What ``term`` scores in the documents at ``places``; 0 without it."""
        at = np.searchsorted(self.keys, term * self.size + places)
        at = np.minimum(at, len(self.keys) - 1)
        return np.where(self.keys[at] == term * self.size + places, self.scores[at], 0)

    def both(self, one: int, other: int) -> tuple[np.ndarray, int]:
        """Documents that hold both terms, and the most that the two score together in one of them."""
        if self.starts[one + 1] - self.starts[one] > self.starts[other + 1] - self.starts[other]:
            one, other = other, one
        places, scores = self.postings(one)
        others = self.scores_at(other, places)
        shared = others > 0
        return places[shared], int((scores[shared] + others[shared]).max(initial=0))


@dataclass
class Unit:
    """A pair of a query's terms, or one term, in a block: the most that it adds to a document, and to one without both."""

    terms: list[tuple[int, int]]
    bound: int
    single: int
    both: np.ndarray | None


def units(block: Block, pairs: dict, query: Query) -> list[Unit]:
    """The query's pairs by the most that they add, smallest first; pairs whose terms the block lacks are left out.

    Each repeat beyond a term's first adds the term's own largest score to the pair's joint one.
    """
    found = []
    for pair, repeats in zip(query.pairs(), np.split(query.repeats, range(2, len(query.repeats), 2))):
        largest = block.largest[list(pair)]
        single, both, joint = int((largest * repeats).max()), None, 0
        if len(pair) == 2:
            both, joint = pairs[pair]
            joint += int((largest * (repeats - 1)).sum()) if joint else 0
        if single:
            found.append(Unit(list(zip(pair, repeats.tolist())), max(single, joint), single, both))
    return sorted(found, key=lambda unit: unit.bound)


def search_block(block: Block, pairs: dict, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of ``block`` that score ``least`` or more for ``query``, as places and scores."""
    asked = units(block, pairs, query)
    # What documents outside the marked ones can score stays below the threshold.
    spare, marked = least, np.zeros(block.size, dtype=bool)
    for unit in asked:
        if unit.bound < spare:
            spare -= unit.bound
        elif unit.both is not None and unit.single < spare:
            # Too much for both terms together, not for one of them: only documents with both count.
            spare -= unit.single
            marked[unit.both] = True
        else:
            for term, _ in unit.terms:
                marked[block.postings(term)[0]] = True
    places = np.flatnonzero(marked)
    scores = np.zeros(len(places), dtype=np.int64)
    open_ = sum(unit.bound for unit in asked)
    for unit in reversed(asked):
        if not len(places):
            break
        open_ -= unit.bound
        for term, repeat in unit.terms:
            scores += repeat * block.scores_at(term, places)
        reachable = scores + open_ >= least
        places, scores = places[reachable], scores[reachable]
    return places, scores


def best_first(doc_ids: np.ndarray, scores: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` highest scores, equal ones by document id."""
    return np.lexsort((doc_ids, -scores))[:best]


def search(forward: Iterator[pa.RecordBatch], queries: list[Query], totals: Totals, least: np.ndarray, best: int) -> Iterator[pa.RecordBatch]:
    """The ``best`` documents among ``forward`` rows for each query that reach its threshold in ``least``."""
    least = least.copy()
    queries = [query.by_weight(totals.weights) for query in queries]
    wanted = {pair for query in queries for pair in query.pairs() if len(pair) == 2}
    kept = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries]
    for block in _blocks(forward, totals):
        pairs = {pair: block.both(*pair) for pair in wanted}
        for number, query in enumerate(queries):
            places, scores = search_block(block, pairs, query, int(least[number]))
            if len(places):
                doc_ids = np.concatenate([kept[number][0], block.doc_ids[places]])
                scores = np.concatenate([kept[number][1], scores])
                order = best_first(doc_ids, scores, best)
                kept[number] = doc_ids[order], scores[order]
                if len(order) == best:
                    least[number] = max(least[number], scores[order[-1]])
    for number, (doc_ids, scores) in enumerate(kept):
        if len(doc_ids):
            columns = [pa.array(np.full(len(doc_ids), number), pa.int32()), pa.array(doc_ids), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])


def _blocks(forward: Iterator[pa.RecordBatch], totals: Totals) -> Iterator[Block]:
    waiting, documents, postings = [], 0, 0

    def block() -> Block:
        table = pa.Table.from_batches(waiting).combine_chunks()
        terms = table["terms"].combine_chunks()
        held = np.diff(terms.offsets.to_numpy())
        return Block(
            table["doc_id"].to_numpy(),
            table["n"].to_pylist(),
            np.repeat(np.arange(len(held)), held),
            terms.flatten().to_numpy(),
            table["counts"].combine_chunks().flatten().to_numpy(),
            totals,
        )

    for batch in forward:
        waiting.append(batch)
        documents += len(batch)
        postings += len(batch.column("terms").flatten())
        if documents >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
            yield block()
            waiting, documents, postings = [], 0, 0
    if postings:
        yield block()


def search_documents(docs: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Returns ``item_id, rank, doc_id, score``, highest scores first, equal ones
    by ``doc_id``. With N documents that have a term, L terms in them and df
    documents with a given term, that term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. It adds its weight times
    ``(10^9 * tf) div (1000 * tf + 12 * m)`` where it occurs tf times among n
    terms and m is ``75 + (25 * n * N) div L``; a term that a query repeats
    counts as often. Only documents with a score above 0 are returned.

    Texts that are null or hold no term match nothing. Equal query rows are
    answered once; documents without an id take no part, and each row of a
    repeated one counts as a document. Queries are taken ``QUERY_BLOCK`` at a
    time, each time over all documents. Their first thresholds come from about
    ``SAMPLE_DOCUMENTS`` documents, and change how much is skipped, not what is found.
    """
    asked = written_once(queries.select("item_id", "text").distinct(), "search-queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    small_batches(docs.sparkSession)
    found = _search_block_of_queries(texts, asked.where(block_of == 0), best)
    for number in range(1, blocks):
        found = found.unionByName(_search_block_of_queries(texts, asked.where(block_of == number), best))
    return found


def _search_block_of_queries(docs: DataFrame, asked: DataFrame, best: int) -> DataFrame:
    spark = docs.sparkSession
    rows = sorted(asked.collect(), key=str)
    counted = [Counter(terms_of(row.text)) for row in rows]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*counted)))}
    queries = [Query(np.array([vocabulary[t] for t in c], dtype=np.int64), np.array(list(c.values()), dtype=np.int64)) for c in counted]
    known = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                own = Counter(filter(numbers.__contains__, words))
                lengths.append(len(words))
                terms.append([numbers[term] for term in own])
                counts.append(list(own.values()))
            ints = pa.list_(pa.int32())
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, ints), pa.array(counts, ints)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(known.value), dtype=np.int64)
        for batch in batches:
            holding += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(holding))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(holding[held])], ["term", "documents"])

    forward = written_once(docs.mapInArrow(count, FORWARD), "search-index")
    documents, terms = forward.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    holding = forward.select("terms").mapInArrow(add_up, "term int, documents long").groupBy("term").agg(F.sum("documents"))
    for term, number in holding.collect():
        weights[term] = weight(documents, number)
    totals = Totals(documents, terms or 1, weights)
    indexed = forward.where(F.size("terms") > 0)

    def ranked(part: DataFrame, least: np.ndarray) -> DataFrame:
        found = part.mapInArrow(lambda b: search(b, queries, totals, least, best), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    least = np.ones(len(queries), dtype=np.int64)
    share = min(1.0, SAMPLE_DOCUMENTS / max(documents, 1))
    sample = indexed.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    if share < 1:
        for row in ranked(sample, least).where(F.col("rank") == best).collect():
            least[row["query"]] = row.score
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], "query int, item_id long")
    return ranked(indexed, least).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
