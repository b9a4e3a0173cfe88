"""The raw inputs as the CSV files that the source systems export."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.text_values import parse_value
from marketlens.session import setting, written_once

#: File names of the exports, by raw table.
EXPORTS = {
    "messages": "messages.csv",
    "campaigns": "campaigns.csv",
    "shop_events": "events.csv",
    "first_purchases": "client_first_purchase_date.csv",
    "friends": "friends.csv",
}

# Quotes inside quoted text are doubled. Only an empty field without quotes is null: it is read as
# the null mark, a character that no value holds, while "" stays an empty text. Rows with too many or
# too few fields are found only if no column is left out.
OPTIONS = {"header": "true", "escape": '"', "nullValue": "\0", "enforceSchema": "false", "columnPruning": "false"}
BROKEN = "_broken_row"
UNFIT = "row_ord bigint, column_name string, value string"


@dataclass(frozen=True)
class Export:
    """One exported table: its typed rows, and the values that fit no type (``UNFIT``)."""

    rows: DataFrame
    unfit: DataFrame


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether some row of the files goes over several lines.

    Such a row has an odd number of quotes in its first line. Files without one
    can be read in parallel from any line on; others need a task a file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).where(quotes % 2 == 1).limit(1).count())


def _in_file_order(rows: DataFrame) -> DataFrame:
    """Written rows with ``row_ord`` 1, 2, ... in the order of the files' names and of the lines in each.

    The rows of one block of a file are numbered consecutively as they are read
    (``_place``); the table of blocks is all that one task orders.
    """
    blocks = rows.groupBy("_file", "_block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return rows.join(blocks, ["_file", "_block"]).withColumn("row_ord", number.cast("bigint"))


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> Export:
    """Read a CSV file, or a folder of them, into the columns and types of ``schema``.

    Columns are found by their name in the header, in any order and case; one
    that the files lack is null, except ``row_ord``, which then numbers the rows
    in file order. A value that doesn't fit its type becomes null and is listed
    in ``unfit``, as is a row with more or fewer fields than the header (with
    the whole row as value). Blank values of columns other than text are null.
    The files are parsed once and kept as Parquet.
    """
    header = spark.read.options(**OPTIONS).csv(path).columns
    stored = T.StructType([T.StructField(name, T.StringType()) for name in [*header, BROKEN]])
    raw = (
        spark.read.schema(stored)
        .options(**OPTIONS, multiLine=spans_lines(spark, path), columnNameOfCorruptRecord=BROKEN)
        .csv(path)
    )
    found = {name.lstrip("﻿").strip().lower(): F.col(f"`{name}`") for name in header}
    typed, texts, misfits = [], [], {None: (F.col(BROKEN), F.col(BROKEN).isNotNull())}
    for field in schema.fields:
        text = found.get(field.name.lower())
        if text is None:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        typed.append(parse_value(text, field.dataType).alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            kept = f"_text_{field.name}"
            texts.append(text.alias(kept))
            misfits[field.name] = (F.col(kept), F.col(field.name).isNull() & (F.trim(kept) != ""))
    place = [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
    ]
    # Values are parsed once, in a step before the one that looks for misfits; only rows with some get a list.
    values = raw.select(*typed, *texts, BROKEN, *place)
    listed = F.array_compact(F.array(*[_unfit(F.lit(name).cast("string"), *misfit) for name, misfit in misfits.items()]))
    some = reduce(or_, [F.coalesce(condition, F.lit(False)) for _, condition in misfits.values()])
    checked = values.select(*schema.names, F.when(some, listed).alias("_unfit"), "_file", "_block", "_place")
    # Many columns are parsed faster when Spark doesn't generate one long function for all of them.
    with setting(spark, "spark.sql.codegen.wholeStage", "false"):
        rows = written_once(checked, "csv-export")
    if "row_ord" in schema.names and "row_ord" not in found:
        rows = _in_file_order(rows)
    order = F.col("row_ord") if "row_ord" in schema.names else F.lit(None).cast("bigint")
    listed = rows.where(F.size("_unfit") > 0).select(order.alias("row_ord"), F.inline("_unfit"))
    return Export(rows.select(*schema.names), listed)


def _unfit(column: Column, value: Column, condition: Column) -> Column:
    return F.when(condition, F.struct(column.alias("column_name"), value.alias("value")))


def read_exports(spark: SparkSession, folder: str, files: dict[str, str] | None = None) -> dict[str, Export]:
    """The five raw tables from the CSV files of ``folder``; ``files`` names those that aren't called as in ``EXPORTS``."""
    names = {**EXPORTS, **(files or {})}
    return {table: read_export(spark, f"{folder.rstrip('/')}/{names[table]}", schemas.RAW[table]) for table in schemas.RAW}
