"""Shared steps of the corpus operators: table access, written intermediates
and running totals over a whole ordered table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import written_once

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: White space that separates words, as a character class.
SPACE = r"[\x20\x09-\x0D]"

#: Limits of one Arrow batch. A batch holds whole texts, so its rows and bytes bound a Python worker's memory.
TEXT_BATCH_ROWS = 256
TEXT_BATCH_BYTES = "4m"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH_BYTES)


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often and deep in lambdas ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def set_aside(df: DataFrame, *used: str, **computed: Column) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` with the ``used`` columns and all others in one struct, ``rest``, where their names can't clash with an operator's.

    ``computed`` columns are added under names of the operator's own. Also
    returns, by name, the expressions that give back the columns of ``df`` as they were.
    """
    others = [c for c in df.columns if c not in used]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("int")
    back = {c: F.col(c) if c in used else F.col("rest").getField(c).alias(c) for c in df.columns}
    added = [value.alias(name) for name, value in computed.items()]
    return df.select(*[c for c in df.columns if c in used], *added, rest.alias("rest")), back


def with_running_totals(df: DataFrame, order: Sequence[str], totals: dict[str, str], name: str) -> DataFrame:
    """Add, for each ``output: column`` of ``totals``, the column's sum over all earlier rows.

    "Earlier" is by ``order`` over the whole table. Rows are range-partitioned
    by ``order`` and written, which fixes every row's partition and place;
    sums inside a partition are then shifted by the sums of the partitions
    before it. The table of partition sums has one row per partition and is the
    only thing that one task sees whole. ``order`` should be nearly unique, so
    that a frequent leading value is spread over many partitions.
    """
    placed = written_once(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}),
        name,
    )
    sums = placed.groupBy("_part").agg(*[F.sum(c).alias(f"_sum_{o}") for o, c in totals.items()])
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select("_part", *[F.coalesce(F.sum(f"_sum_{o}").over(before_part), F.lit(0)).alias(f"_shift_{o}") for o in totals])
    before = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumns({o: F.coalesce(F.sum(c).over(before), F.lit(0)) for o, c in totals.items()})
    return inside.join(shifts, "_part").select(
        *df.columns, *[(F.col(o) + F.col(f"_shift_{o}")).cast("long").alias(o) for o in totals]
    )


def class_sample(df: DataFrame, label: str, key: str, per_class: int, total: int = 100_000) -> DataFrame:
    """About ``per_class`` rows of every label, to fit a model on; fewer of each where that would exceed ``total`` rows.

    Rows are chosen by a hash of ``key``, so reruns choose the same ones and no
    sort is needed; a class with fewer rows is taken whole.
    """
    classes = F.count(F.lit(1)).over(Window.partitionBy())
    wanted = F.least(F.lit(float(per_class)), F.lit(float(total)) / classes)
    rates = df.groupBy(label).count().select(label, (wanted / F.col("count")).alias("_rate"))
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.join(F.broadcast(rates), label).where(place < F.col("_rate")).drop("_rate")
