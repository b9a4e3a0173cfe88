"""Packing of documents into training sequences, mixed by deficit round-robin.

Each source is a queue of documents. In every round a source may send as many
tokens as its target share of one sequence; what it can't use, because its next
document is longer, it keeps for later rounds. The others split the share of a
queue that has run empty by their targets. A document therefore leaves in the
round in which its source's allowance reaches the document's end, which follows
from its place in the queue and the sizes of the queues alone. Ranges of rounds are packed
independently, with every deficit carried over from the range before, and the
documents of a range, in order of departure, are cut into full sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import small_batches
from marketlens.llm.tokens import word_encoder
from marketlens.operators.joins import broadcast_if_small
from marketlens.session import written_once

SEQUENCE_TOKENS = 2048
#: Rounds, each of about one sequence, that one task packs together.
ROUNDS_PER_RANGE = 2048

#: Share that sources without a target have together where the targets leave them less.
LEAST_SHARE = 1e-6

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long, ids binary"


def sequence_lengths(tokens: int, sequence_tokens: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths that hold ``tokens`` without padding: full sequences, then falling powers of two."""
    full, rest = divmod(tokens, sequence_tokens)
    return [sequence_tokens] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def tokenized(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id, source``, the ids of each whole text and its place in its source's queue.

    The queue of a source runs through the input's partitions in turn:
    ``before`` counts the source's tokens earlier in the same partition
    ``part``. The table is written, which fixes that order.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sent = word_encoder(shared.value), {}
        part = TaskContext.get().partitionId()
        for batch in batches:
            ids = [encoder.encode(text, end_id) for text in batch["text"]]
            before = []
            for source, data in zip(batch["source"], ids):
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + len(data) // encoder.dtype.itemsize
            sizes = [len(data) // encoder.dtype.itemsize for data in ids]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "source": batch["source"], "part": part, "before": before, "tokens": sizes, "ids": ids}
            )

    schema = "doc_id long, source string, part int, before long, tokens long, ids binary"
    return written_once(docs.select("doc_id", "source", "text").mapInPandas(encode, schema), "tokens")


def _pack(dtype: np.dtype, sequence_tokens: int, ids_per_range: int):
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["round", "source", "end"], na_position="last", ignore_index=True)
        ends = np.cumsum([0, *sequence_lengths(int(group["tokens"].sum()), sequence_tokens)])
        rows, sequence, place = [], 0, 0
        for doc_id, tokens, data in zip(group["doc_id"].astype("Int64"), group["tokens"], group["ids"]):
            ids = np.frombuffer(data, dtype=dtype).astype("<u4")
            start = 0
            while start < tokens:
                length = int(min(tokens - start, ends[sequence + 1] - place))
                piece = ids[start : start + length].tobytes()
                number = key[0] * ids_per_range + sequence
                rows.append((doc_id, start, length, tokens, number, place - ends[sequence], zlib.crc32(piece), piece))
                start, place = start + length, place + length
                sequence += place == ends[sequence + 1]
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
        return out.astype({"doc_id": "Int64"})

    return pack


def _shares(totals: DataFrame, targets: Mapping[str | None, float]) -> tuple[Column, list[tuple[float, float]]]:
    """A source's share of each sequence, from its ``source`` and ``total``; and all shares with the tokens they are for.

    Sources without a target count as one there, since their queues run empty together.
    """
    if any(not share > 0 for share in targets.values()) or sum(targets.values()) > 1 + 1e-9:
        raise ValueError("targets must be above 0 and add up to 1 at most")
    target = F.lit(None).cast("double")
    for source, share in targets.items():
        target = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(share))).otherwise(target)
    named = {r.source: r.total for r in totals.where(target.isNotNull()).collect()}
    rest = totals.where(target.isNull()).agg(F.sum("total")).first()[0] or 0
    left = max(1 - sum(targets.values()), LEAST_SHARE)
    queues = [(float(share), float(named.get(source, 0))) for source, share in targets.items()] + [(left, float(rest))]
    return F.coalesce(target, F.col("total") * F.lit(left / max(rest, 1))), queues


def pack_sources(
    docs: DataFrame,
    definition: str,
    end_id: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    rounds_per_range: int = ROUNDS_PER_RANGE,
    targets: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Pack all ``docs`` (doc_id, source, text) into sequences that each hold the sources in target proportions.

    ``targets`` gives sources their share of the tokens. Sources without one
    split what is left by their sizes; if that is nothing, they follow when the
    others have run out. So without targets every source has its own share of
    the input. No document is left out or repeated: once a source has run out,
    the others fill its place in proportion to their shares.

    ``definition`` is the content of a tokenizer file. Each document is its ids
    and then ``end_id``; a null text has only that one. One row per piece:
    ``doc_id``, ``start`` and ``length`` in the document of ``doc_tokens`` ids,
    ``sequence_id`` and ``offset`` there, the ids as little-endian 32-bit
    integers and their CRC-32. Every sequence is full or, at the end of a range
    of rounds, as long as a power of two, so none needs padding. A null source
    is a source of its own.
    """
    dtype = np.dtype("<u2" if word_encoder(definition).vocabulary <= 1 << 16 else "<u4")
    tokens = tokenized(docs, definition, end_id)
    name = F.struct("source")
    sums = written_once(tokens.groupBy("source", "part").agg(F.sum("tokens").alias("n")), "queue-parts")
    totals = sums.groupBy("source").agg(F.sum("n").alias("total"))
    share, queues = _shares(totals, targets or {})
    earlier = "coalesce(sum(n) over (partition by source order by part rows between unbounded preceding and 1 preceding), 0)"
    starts = sums.select(name.alias("_source"), F.col("part").alias("_part"), F.expr(earlier).alias("_first"))
    totals = totals.select(name.alias("_name"), share.alias("_share"))
    starts = starts.join(broadcast_if_small(totals), F.col("_source") == F.col("_name"))
    queued = tokens.join(
        broadcast_if_small(starts, 100_000), (F.col("part") == F.col("_part")) & (name == F.col("_source"))
    ).withColumn("end", F.col("_first") + F.col("before") + F.col("tokens"))
    # Tokens that would have been sent by then if no queue ever ran empty, and those that all queues really send.
    sent = F.col("end") / F.col("_share")
    sent = reduce(add, [F.least(sent * F.lit(share), F.lit(size)) for share, size in queues])
    queued = queued.withColumn("round", F.ceil(sent / sequence_tokens).cast("long"))
    ranges = queued.select(
        F.expr(f"round div {rounds_per_range}").alias("range"), "round", "source", "end", "doc_id", "tokens", "ids"
    )
    return ranges.groupBy("range").applyInPandas(_pack(dtype, sequence_tokens, 1 << 32), PIECES)
