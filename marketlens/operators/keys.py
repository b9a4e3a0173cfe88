"""Row selection and key assignment: keep-first de-duplication, most frequent
value and gap-free positional keys, all without moving a whole table (or a hot
key) into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.session import materialized

DEFAULT_BUCKET_WIDTH = 1 << 20


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ("row_ord",)) -> DataFrame:
    """The first row of each key in the given order; null key parts group together.

    Planned as ``row_number() = 1`` so that Spark inserts a partial group limit
    before the shuffle: each map task forwards at most one row per key, which
    keeps a key holding a large share of the rows from landing whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_keep_rank", F.row_number().over(w)).where(F.col("_keep_rank") == 1).drop("_keep_rank")


def repeats_apart(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key no other row has, and the rows of repeated keys.

    For keys that seldom repeat. Digests of the keys are all that moves to tell
    the parts apart, and whatever brings the rows of a key together then has
    only the second part to move. Rows whose digests clash count as repeated.
    """
    digest = F.xxhash64(*keys)
    repeated = df.select(digest.alias("_digest")).groupBy("_digest").count().where("count > 1")
    repeated = materialized(repeated.select("_digest", F.lit(True).alias("_repeated")), "repeated-keys")
    marked = df.withColumn("_digest", digest).join(broadcast_if_small(repeated), "_digest", "left").drop("_digest")
    return marked.where("_repeated IS NULL").drop("_repeated"), marked.where("_repeated").drop("_repeated")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The best ``k`` rows of each group, numbered 1..k in ``order``.

    Like ``keep_first`` this plans with a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_index(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``, with no gap.

    ``order`` must be unique per row and its first column integral. Rows are cut
    into buckets by ``first_order_column div bucket_width``, numbered inside each
    bucket, and shifted by the number of rows in all earlier buckets. When the
    first column is itself unique (a line number) a bucket holds at most
    ``bucket_width`` rows; the table of bucket sizes has one row per bucket and
    is the only part ordered in a single task.

    The rows with their numbers inside the buckets are written once, and the
    sizes are read from there, so ``df`` is computed a single time.
    """
    first = order[0]
    bucketed = df.withColumn("_bucket", F.expr(f"`{first}` div {int(bucket_width)}"))
    within = Window.partitionBy("_bucket").orderBy(*_cols(order))
    numbered = materialized(bucketed.withColumn("_in_bucket", F.row_number().over(within)), f"numbered-{name}")
    sizes = numbered.groupBy("_bucket").agg(F.max("_in_bucket").alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_in_bucket") - 1 + F.lit(start)).cast("bigint"))
        .drop("_bucket", "_in_bucket", "_offset")
    )


def representative(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Most frequent non-null value of ``col`` per key; ties go to the smallest value.

    Null when the key has no non-null value. ``mode`` keeps a value-to-count map
    per key and merges partial maps, so the shuffle carries one small map per
    key and map task.
    """
    return df.groupBy(*keys).agg(F.mode(col, deterministic=True).alias(name or col))
