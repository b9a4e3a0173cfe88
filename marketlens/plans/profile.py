"""Exploratory profiling of the raw inputs: schemas and null counts, value
frequencies, misplaced sub-type columns, multi-behaviour rows, attribute
conflicts and table shapes. Each profile is one aggregation pass per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.scalar import flag_count
from marketlens.model import ShopModel
from marketlens.sources.raw import read_stored

RAW_TABLES = ("messages", "campaigns", "shop_events", "first_purchases", "friends")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, position, data_type, null_count, row_count) of one table, one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    stacked = ", ".join(
        f"'{f.name.replace(chr(39), '')}', {i + 1}, '{f.dataType.simpleString()}', `_n{i}`" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"'{table_name}' as table_name",
        f"stack({len(fields)}, {stacked}) as (column_name, position, data_type, null_count)",
        "_rows as row_count",
    ).select(
        "table_name", "column_name", F.col("position").cast("int"), "data_type",
        F.col("null_count").cast("bigint"), F.col("row_count").cast("bigint"),
    )


def raw_schema_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw table's columns with the types its file declares and their null counts."""
    return _union([column_profile(read_stored(spark, raw_dir, t), t) for t in RAW_TABLES])


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) of every value of the given columns, null included, as text.

    All columns are counted in one scan and one shuffle; equal values are added
    up before they are shuffled, so a frequent one costs a row for each task.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def campaign_value_counts(model: ShopModel) -> DataFrame:
    """Frequencies of campaign channel and type over all raw rows and over rows with a topic."""
    c = model.campaigns
    parts = [
        value_frequencies(df, ["channel", "campaign_type"]).where("value IS NOT NULL").withColumn("subset", F.lit(subset))
        for subset, df in (("all", c), ("with_topic", c.where(F.col("topic").isNotNull())))
    ]
    return _union(parts).select("column_name", "subset", "value", "rows").orderBy("column_name", "subset", F.desc("rows"), "value")


# Columns of the raw tables whose values name a category.
CATEGORICAL = {
    "messages": ("message_type", "channel", "platform", "stream"),
    "campaigns": ("campaign_type", "channel"),
    "shop_events": ("event_type", "category_code", "brand"),
}


def category_value_counts(model: ShopModel) -> DataFrame:
    """How often each value of each categorical raw column occurs, as stored, missing values included."""
    parts = [
        value_frequencies(getattr(model, table), columns).select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
        for table, columns in CATEGORICAL.items()
    ]
    return _union(parts)


def column_contents(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, row_count, null_count, distinct_count) of a table's columns, counted exactly.

    Columns of one type are counted together and in that type, which saves
    writing numbers and times as text.
    """
    alike: dict[T.DataType, list[str]] = {}
    for field in df.schema.fields:
        alike.setdefault(T.LongType() if isinstance(field.dataType, T.IntegralType) else field.dataType, []).append(field.name)
    parts = []
    for dtype, columns in alike.items():
        cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast(dtype).alias("value")) for i, c in enumerate(columns)])
        parts.append(
            df.select(F.inline(cells)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")).groupBy("column").agg(
                F.sum("rows").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count"),
            ).select(F.array(*[F.lit(c) for c in columns])[F.col("column")].alias("column_name"), "row_count", "null_count", "distinct_count")
        )
    types = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    every = df.sparkSession.createDataFrame(types, "column_name string, data_type string")
    known = every.join(_union(parts), "column_name", "left").fillna(0)
    return known.select(F.lit(table_name).alias("table_name"), "column_name", "data_type", "row_count", "null_count", "distinct_count")


# Sub-type columns that should be empty under a condition: (check name, column, condition).
LEAK_CHECKS = (
    ("finished_at:not_bulk", "finished_at", "campaign_type <> 'bulk'"),
    ("total_count:not_bulk", "total_count", "campaign_type <> 'bulk'"),
    ("is_test:transactional", "is_test", "campaign_type = 'transactional'"),
    ("position:not_trigger", "position", "campaign_type <> 'trigger'"),
    ("subject_length:multichannel", "subject_length", "channel = 'multichannel'"),
)


def subtype_column_leaks(model: ShopModel) -> DataFrame:
    """Counts of sub-type columns filled on campaigns of the wrong type or channel, one pass."""
    counts = model.campaigns.agg(
        *[F.count_if(F.expr(cond) & F.col(col).isNotNull()).alias(f"_c{i}") for i, (_, col, cond) in enumerate(LEAK_CHECKS)]
    )
    stacked = ", ".join(f"'{name}', `_c{i}`" for i, (name, _, _) in enumerate(LEAK_CHECKS))
    return counts.selectExpr(f"stack({len(LEAK_CHECKS)}, {stacked}) as (check, violations)").select(
        "check", F.col("violations").cast("bigint")
    )


def multi_behavior_messages(model: ShopModel) -> DataFrame:
    """Raw message rows with more than one true behaviour flag (copies give one row)."""
    flags = flag_count([f"is_{b}" for b in schemas.BEHAVIOURS])
    return (
        model.messages.select("row_ord", "message_id", flags.alias("flags"))
        .where(F.col("flags") > 1)
        .dropDuplicates(["row_ord"])
        .select("row_ord", "message_id", F.col("flags").cast("int"))
    )


def client_attribute_conflicts(model: ShopModel) -> DataFrame:
    """Clients with two or more distinct non-null email providers, streams or platforms.

    One pass: the three attributes are stacked into (attribute, value) rows,
    de-duplicated per client and counted.
    """
    m = model.messages.select("client_id", "email_provider", "stream", "platform")
    stacked = m.selectExpr(
        "client_id",
        "stack(3, 'email_provider', email_provider, 'stream', stream, 'platform', platform) as (attribute, value)",
    ).where(F.col("value").isNotNull())
    return (
        stacked.distinct()
        .groupBy("attribute", "client_id")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
    )


def table_shapes(spark: SparkSession, raw_dir: str, model: ShopModel, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Row and column counts of every raw table and every relational model table."""
    parts = []
    for t in RAW_TABLES:
        df = read_stored(spark, raw_dir, t)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit("raw").alias("stage"), F.lit(t).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
        )
    for name, df in (tables or model.relational_tables()).items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit("model").alias("stage"), F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
        )
    return _union(parts).select("stage", "table_name", F.col("row_count").cast("bigint"), F.col("column_count").cast("int"))
