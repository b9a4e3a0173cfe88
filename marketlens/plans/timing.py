"""Timing report: repeated runs of named queries summarised per query and engine."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMING_SCHEMA = "query string, engine string, run int, seconds double"


def run_stats(runs: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Mean, sample deviation (0 for a single run), minimum and maximum of ``col`` per group."""
    return runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(col).alias("mean"),
        F.coalesce(F.stddev_samp(col), F.lit(0.0)).alias("stddev"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )


def time_queries(
    queries: dict[str, Callable[[], DataFrame]], runs: int = 5, clock: Callable[[], float] = time.perf_counter
) -> list[tuple[str, str, int, float]]:
    """Run each query ``runs`` times to completion (all rows computed, none collected)."""
    rows = []
    for name, build in queries.items():
        for i in range(runs):
            start = clock()
            build().write.format("noop").mode("overwrite").save()
            rows.append((name, "spark", i + 1, clock() - start))
    return rows


def run_time_stats(
    spark: SparkSession,
    queries: dict[str, Callable[[], DataFrame]],
    runs: int = 5,
    clock: Callable[[], float] = time.perf_counter,
) -> DataFrame:
    """(query, engine, runs, mean, stddev, min, max) of repeated run times in seconds."""
    rows = time_queries(queries, runs, clock)
    return run_stats(spark.createDataFrame(rows, TIMING_SCHEMA), ["query", "engine"], "seconds")
