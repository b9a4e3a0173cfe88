"""Shape validation of written JSON documents.

Each collection is checked against its declared nested schema: required fields
present and not null, every present field of the declared JSON type, and no
field that the schema does not declare, at every nesting level (objects and the
elements of arrays of objects). Each line is parsed once into a VARIANT; every
rule is a boolean column over it, and one aggregation per collection counts the
documents that break each rule. Documents are never shuffled or collected: the
only exchange is the single-row partial aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.sources.documents import ISO_DATE, ISO_TIMESTAMP

# (path, field, rule, violated-in-this-object)
Check = tuple[str, str, str, Column]

_INT_RANGE = {T.ShortType: "smallint", T.IntegerType: "int"}


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _keys(obj: Column) -> Column:
    """Top-level keys of a JSON object variant, null when it is not an object."""
    return F.json_object_keys(F.to_json(obj))


def _is_json_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _kind_ok(value: Column, kind: T.DataType) -> Column:
    """Whether a present, non-null variant has the JSON type that ``kind`` is written as."""
    scalar = F.schema_of_variant(value)
    if isinstance(kind, T.StringType):
        return scalar == "STRING"
    if isinstance(kind, T.BooleanType):
        return scalar == "BOOLEAN"
    if isinstance(kind, T.LongType):
        return scalar == "BIGINT"
    if type(kind) in _INT_RANGE:
        return (scalar == "BIGINT") & F.try_variant_get(value, "$", _INT_RANGE[type(kind)]).isNotNull()
    if isinstance(kind, (T.DoubleType, T.FloatType, T.DecimalType)):
        return (scalar == "BIGINT") | (scalar == "DOUBLE") | scalar.startswith("DECIMAL")
    if isinstance(kind, T.TimestampType):
        text = F.try_variant_get(value, "$", "string")
        return (scalar == "STRING") & F.try_to_timestamp(text, F.lit(ISO_TIMESTAMP)).isNotNull()
    if isinstance(kind, T.DateType):
        text = F.try_variant_get(value, "$", "string")
        return (scalar == "STRING") & F.try_to_date(text, ISO_DATE).isNotNull()
    if isinstance(kind, T.ArrayType):
        return F.try_variant_get(value, "$", "array<variant>").isNotNull()
    if isinstance(kind, T.StructType):
        return _keys(value).isNotNull()
    raise TypeError(f"no JSON form declared for {kind}")


def _object_checks(obj: Column, schema: T.StructType, required: dict[str, tuple[str, ...]], path: str) -> list[Check]:
    """Checks of one object level and, recursively, of the levels nested in it."""
    checks: list[Check] = []
    allowed = F.array(*[F.lit(f.name) for f in schema.fields])
    checks.append((path, "*", "unexpected_field", F.coalesce(F.size(F.array_except(_keys(obj), allowed)) > 0, F.lit(False))))
    needed = set(required.get(path, ()))
    for f in schema.fields:
        value = _field(obj, f.name)
        if f.name in needed:
            checks.append((path, f.name, "missing_required", _is_json_null(value)))
        checks.append((path, f.name, "wrong_type", ~_is_json_null(value) & ~_kind_ok(value, f.dataType)))
        sub = f"{path}.{f.name}" if path else f.name
        if isinstance(f.dataType, T.StructType):
            for p, name, rule, cond in _object_checks(value, f.dataType, required, sub):
                checks.append((p, name, rule, ~_is_json_null(value) & F.coalesce(cond, F.lit(False))))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            checks.extend(_array_checks(value, f.dataType.elementType, required, f"{sub}[]"))
    return checks


def _array_checks(value: Column, element: T.StructType, required: dict[str, tuple[str, ...]], path: str) -> list[Check]:
    """Element-level checks: a document breaks a rule if any element of the array does."""
    items = F.try_variant_get(value, "$", "array<variant>")
    probe = _object_checks(F.lit(None).cast("variant"), element, required, path)

    def element_rule(i: int) -> Callable[[Column], Column]:
        return lambda e: F.coalesce(_object_checks(e, element, required, path)[i][3], F.lit(False))

    not_object = (path, "*", "element_not_object", F.coalesce(F.exists(items, lambda e: _keys(e).isNull()), F.lit(False)))
    return [not_object] + [
        (p, name, rule, F.coalesce(F.exists(items, element_rule(i)), F.lit(False))) for i, (p, name, rule, _) in enumerate(probe)
    ]


def collection_checks(
    lines: DataFrame, schema: T.StructType, required: dict[str, tuple[str, ...]]
) -> DataFrame:
    """(path, field, rule, violations, documents) for one collection of JSON lines.

    ``lines`` has one document per row in a string column ``value``. A line that
    is not a JSON object counts under rule ``not_an_object`` and is skipped by
    the other rules.
    """
    doc = F.try_parse_json(F.col("value"))
    parsed = lines.select(doc.alias("doc"))
    is_object = _keys(F.col("doc")).isNotNull()
    checks = [("", "*", "not_an_object", ~is_object)] + [
        (p, name, rule, is_object & F.coalesce(cond, F.lit(False)))
        for p, name, rule, cond in _object_checks(F.col("doc"), schema, required, "")
    ]
    counted = parsed.agg(
        F.count(F.lit(1)).alias("documents"),
        F.array(
            *[
                F.struct(F.lit(p).alias("path"), F.lit(name).alias("field"), F.lit(rule).alias("rule"), F.count_if(cond).alias("violations"))
                for p, name, rule, cond in checks
            ]
        ).alias("rules"),
    )
    return counted.select(F.inline("rules"), "documents")


def document_shape_violations(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Validate every written collection; ``paths`` maps collection name to its JSON folder.

    One row per (collection, path, field, rule) with the number of documents
    that break it (zero included, so the report lists every rule checked).
    """
    parts = []
    for name, path in paths.items():
        checked = collection_checks(spark.read.text(path), schemas.DOCUMENTS[name], schemas.DOCUMENT_REQUIRED.get(name, {}))
        parts.append(checked.select(F.lit(name).alias("collection"), "path", "field", "rule", "violations", "documents"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
