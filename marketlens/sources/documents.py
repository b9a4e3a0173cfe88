"""JSON document collections: writing with ISO-8601 UTC times and sparse
fields, and loading back with the declared nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# ISO-8601 with microseconds and the zone offset ("Z" in UTC sessions).
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ISO_DATE = "yyyy-MM-dd"


def write_documents(df: DataFrame, path: str, compression: str = "none") -> None:
    """One JSON document per line; null fields are left out, empty arrays kept as []."""
    (
        df.write.mode("errorifexists")
        .option("timestampFormat", ISO_TIMESTAMP)
        .option("dateFormat", ISO_DATE)
        .option("ignoreNullFields", "true")
        .option("compression", compression)
        .json(path)
    )


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a written collection with its nested schema; absent fields read as null."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", ISO_TIMESTAMP)
        .option("dateFormat", ISO_DATE)
        .option("mode", "FAILFAST")
        .json(path)
    )
