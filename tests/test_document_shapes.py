"""Document shape validation agrees with a plain-Python validator, on written
collections and on hand-made broken documents."""

from __future__ import annotations

import datetime as dt
import glob
import json
import re

from pyspark.sql import types as T

from marketlens import schemas
from marketlens.plans import jobs as J
from marketlens.model import ShopModel
from marketlens.plans.document_shapes import collection_checks, document_shape_violations
from marketlens.session import run_folder

TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}(Z|[+-]\d{2}:\d{2})$")


def _kind_ok(v, kind) -> bool:
    is_int = isinstance(v, int) and not isinstance(v, bool)
    if isinstance(kind, T.StringType):
        return isinstance(v, str)
    if isinstance(kind, T.BooleanType):
        return isinstance(v, bool)
    if isinstance(kind, T.LongType):
        return is_int
    if isinstance(kind, T.IntegerType):
        return is_int and -(2**31) <= v < 2**31
    if isinstance(kind, T.ShortType):
        return is_int and -(2**15) <= v < 2**15
    if isinstance(kind, T.DoubleType):
        return is_int or isinstance(v, float)
    if isinstance(kind, T.TimestampType):
        return isinstance(v, str) and bool(TS.match(v))
    if isinstance(kind, T.DateType):
        try:
            return isinstance(v, str) and len(v) == 10 and dt.date.fromisoformat(v) is not None
        except ValueError:
            return False
    if isinstance(kind, T.ArrayType):
        return isinstance(v, list)
    return isinstance(v, dict)


def _object_rules(obj: dict, schema: T.StructType, required, path: str, out: set) -> None:
    if set(obj) - set(schema.fieldNames()):
        out.add((path, "*", "unexpected_field"))
    for f in schema.fields:
        v = obj.get(f.name)
        if f.name in required.get(path, ()) and v is None:
            out.add((path, f.name, "missing_required"))
        if v is not None and not _kind_ok(v, f.dataType):
            out.add((path, f.name, "wrong_type"))
        sub = f"{path}.{f.name}" if path else f.name
        if isinstance(f.dataType, T.StructType) and isinstance(v, dict):
            _object_rules(v, f.dataType, required, sub, out)
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType) and isinstance(v, list):
            for e in v:
                if isinstance(e, dict):
                    _object_rules(e, f.dataType.elementType, required, f"{sub}[]", out)
                else:
                    out.add((f"{sub}[]", "*", "element_not_object"))


def brute_force(lines: list[str], schema: T.StructType, required) -> dict[tuple, int]:
    counts: dict[tuple, int] = {}
    for line in lines:
        broken: set = set()
        try:
            doc = json.loads(line)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            broken.add(("", "*", "not_an_object"))
        else:
            _object_rules(doc, schema, required, "", broken)
        for key in broken:
            counts[key] = counts.get(key, 0) + 1
    return counts


def spark_counts(df) -> dict[tuple, int]:
    return {(r.path, r.field, r.rule): r.violations for r in df.collect() if r.violations}


SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("detail", T.StructType([T.StructField("flag", T.BooleanType()), T.StructField("day", T.DateType())])),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())]))),
    ]
)
REQUIRED = {"": ("id", "at"), "items[]": ("k",)}

# Made-up documents for the test: one valid, the rest broken in one or more ways.
LINES = [
    '{"id": 1, "name": "a", "at": "2024-01-02T03:04:05.000000Z", "price": 2, "detail": {"flag": true, "day": "2024-01-02"}, "items": [{"k": 1, "v": "x"}]}',
    '{"id": 2, "at": "2024-01-02T03:04:05.000000Z", "items": []}',
    "not json at all",
    "[1, 2, 3]",
    '{"name": "missing id and at"}',
    '{"id": null, "at": "2024-01-02T03:04:05.000000Z"}',
    '{"id": "3", "at": "yesterday", "price": "cheap"}',
    '{"id": 3000000000, "at": "2024-01-02T03:04:05.000000Z"}',
    '{"id": 4, "at": "2024-01-02T03:04:05.000000Z", "extra": 1}',
    '{"id": 5, "at": "2024-01-02T03:04:05.000000Z", "detail": {"flag": "yes", "day": "2024-13-01", "more": 1}}',
    '{"id": 6, "at": "2024-01-02T03:04:05.000000Z", "detail": "flat"}',
    '{"id": 7, "at": "2024-01-02T03:04:05.000000Z", "items": [{"v": 1}, 5, {"k": 2, "w": 0}]}',
    '{"id": 8, "at": "2024-01-02T03:04:05.000000Z", "items": {"k": 1}}',
    '{"id": 9.5, "at": 12, "price": 1.25, "name": null}',
]


def test_broken_documents_match_brute_force(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "value string")
    got = spark_counts(collection_checks(lines, SCHEMA, REQUIRED))
    assert got == brute_force(LINES, SCHEMA, REQUIRED)
    assert got[("", "*", "not_an_object")] == 2
    assert got[("items[]", "k", "missing_required")] == 1


def test_written_collections_match_brute_force(spark, odd):
    model = ShopModel.from_dir(spark, odd)
    _, version = J.load_document_model(spark, model, run_folder(spark, "document_shape_test"))
    paths = {name: f"{version}/{name}" for name in schemas.DOCUMENTS}
    report = document_shape_violations(spark, paths)
    assert report.columns == ["collection", "path", "field", "rule", "violations", "documents"]
    rows = report.collect()
    for name, path in paths.items():
        lines = [line for f in sorted(glob.glob(f"{path}/part-*")) for line in open(f, encoding="utf-8").read().splitlines() if line]
        got = {(r.path, r.field, r.rule): r.violations for r in rows if r.collection == name and r.violations}
        assert got == brute_force(lines, schemas.DOCUMENTS[name], schemas.DOCUMENT_REQUIRED[name]), name
        assert {r.documents for r in rows if r.collection == name} == {len(lines)}
