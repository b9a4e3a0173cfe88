"""Bulk-import CSV files of a property graph, and loading them back.

Headers follow the bulk-import convention: a node file starts with
``<key>:ID(<label>)`` and ``:LABEL``; an edge file with
``<key>:START_ID(<label>)``, ``<key>:END_ID(<label>)`` and ``:TYPE``; every
property column is ``<name>:<type>``. Loading reads the header markers back, so
a folder describes itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark types and their bulk-import header type names.
HEADER_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "short": T.ShortType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "datetime": T.TimestampType(),
    "date": T.DateType(),
}
_TYPE_NAMES = {type(v): k for k, v in HEADER_TYPES.items()}
_MARKER = re.compile(r"^(?P<name>[^:]*):(?P<kind>ID|START_ID|END_ID)\((?P<label>[^)]*)\)$")


def _prop_header(field: T.StructField) -> str:
    return f"{field.name}:{_TYPE_NAMES[type(field.dataType)]}"


def _as_text(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(c, ISO_TIMESTAMP)
    return c.cast("string")


def node_frame(df: DataFrame, id_col: str, label: str) -> DataFrame:
    """A node set with bulk-import headers: id first, label second, then properties."""
    props = [f for f in df.schema.fields if f.name != id_col]
    return df.select(
        F.col(id_col).cast("string").alias(f"{id_col}:ID({label})"),
        F.lit(label).alias(":LABEL"),
        *[_as_text(f).alias(_prop_header(f)) for f in props],
    )


def edge_frame(df: DataFrame, edge_type: str, start: str, end: str, src_name: str, dst_name: str) -> DataFrame:
    """An edge set (src, dst, properties...) with bulk-import headers."""
    props = [f for f in df.schema.fields if f.name not in ("src", "dst")]
    return df.select(
        F.col("src").cast("string").alias(f"{src_name}:START_ID({start})"),
        F.col("dst").cast("string").alias(f"{dst_name}:END_ID({end})"),
        F.lit(edge_type).alias(":TYPE"),
        *[_as_text(f).alias(_prop_header(f)) for f in props],
    )


# Values keep their leading and trailing spaces (brands and providers may carry them).
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Quoted values may hold line breaks. Only an empty field without quotes is null: it is read as
# the null mark, a character that no value holds, while "" stays an empty string.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "lineSep": "\n", "nullValue": "\0", "inferSchema": "false"}


def write_graph_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS, compression=compression).option("escapeQuotes", "true").csv(path)


def load_graph_csv(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, str]]:
    """Load one node or edge folder by its header markers.

    Returns the frame, with the node id column under its header name, or the
    edge ends as ``src`` and ``dst``, as text, properties cast to their header types, and the
    marker information: kind ('node' or 'edge'), label or type, and end labels.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    cols, info = [], {}
    for name in raw.columns:
        m = _MARKER.match(name)
        c = F.col(f"`{name}`")
        if m:
            kind = m.group("kind")
            target = {"ID": m.group("name"), "START_ID": "src", "END_ID": "dst"}[kind]
            info[{"ID": "id_label", "START_ID": "start", "END_ID": "end"}[kind]] = m.group("label")
            info[f"{target}_name"] = m.group("name")
            cols.append(c.alias(target))
        elif name == ":LABEL":
            info["kind"] = "node"
        elif name == ":TYPE":
            info["kind"] = "edge"
            cols.append(c.alias("_type"))
        else:
            prop, _, type_name = name.rpartition(":")
            dtype = HEADER_TYPES[type_name or "string"]
            if isinstance(dtype, T.TimestampType):
                cols.append(F.to_timestamp(c, ISO_TIMESTAMP).alias(prop))
            else:
                cols.append(c.cast(dtype).alias(prop))
    frame = raw.select(cols)
    if "_type" in frame.columns:
        frame = frame.drop("_type")
    return frame, info
