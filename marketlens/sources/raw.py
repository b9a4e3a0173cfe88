"""Scans of the five raw inputs, read by column name with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Columns are found by name, never by position, so a file with another
    column order or extra columns reads the same. A cast that is already of
    the right type is free; a value that does not fit becomes null (try_cast).
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in stored:
            src = stored[field.name]
            col = F.col(field.name)
            cols.append((col if src == field.dataType else col.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read the raw Parquet table ``name`` from ``raw_dir`` with its declared schema."""
    df = spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
    return conform(df, schemas.RAW[name])


def read_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "messages")


def read_campaigns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "campaigns")


def read_shop_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "shop_events")


def read_first_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "first_purchases")


def read_friends(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "friends")


def read_stored(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a raw table exactly as stored, with the types the file declares."""
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
