"""Joins by nearness in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, days: int, values: Sequence[str], tie: str
) -> DataFrame:
    """Add to each row of ``left`` the ``values`` of the latest ``right`` row of its key in the ``days`` before.

    Both ends of the interval count. Of rows at the same time, the one with the
    smallest ``tie`` is taken. A row without a match keeps nulls, and no row is
    repeated.

    Rows of both sides are merged in time order and the latest ``right`` row is
    carried along, so no pairs are built. Time is cut into spans of ``days``: a
    match lies in the row's own span or in the one before, whose last row is
    copied over. A key with very many rows is thereby spread over its spans.
    """
    micros = days * 86_400_000_000
    payload = F.struct(F.unix_micros(right_time).alias("at"), *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    span = lambda time: F.floor(F.unix_micros(time) / F.lit(micros))
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), span(right_time).alias("_span"), F.unix_micros(right_time).alias("_at"), F.col(tie).alias("_tie"),
        payload.alias("_match"),
    )
    # The last row of a span: the latest, then the smallest tie.
    last = Window.partitionBy("_key", "_span").orderBy(F.desc("_at"), F.asc("_tie"))
    carried = known.withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n").withColumn("_span", F.col("_span") + 1)
    asked = left.select(
        F.col(key).alias("_key"), span(left_time).alias("_span"), F.unix_micros(left_time).alias("_at"), F.struct("*").alias("_row")
    )
    merged = asked.unionByName(known.unionByName(carried), allowMissingColumns=True)
    # At one time, matches come before the rows that ask, the smallest tie last.
    order: list[Column] = [F.col("_at"), F.col("_row").isNotNull(), F.desc("_tie")]
    earlier = Window.partitionBy("_key", "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("_match", F.last("_match", ignorenulls=True).over(earlier)).where(F.col("_row").isNotNull())
    within = F.col("_at") - F.col("_match.at") <= micros
    return found.select("_row.*", *[F.when(within, F.col(f"_match.v{i}")).alias(v) for i, v in enumerate(values)])
