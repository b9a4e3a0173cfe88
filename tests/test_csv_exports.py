"""CSV exports read with their types, in file order, and nothing lost on the way.

All rows here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.text_values import parse_value
from marketlens.plans.profile import column_contents
from marketlens.sources.csv_exports import read_export, read_exports, spans_lines

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "kind,values",
    [
        ("int", {"12": 12, "12.0": 12, "-3.000": -3, "1e3": 1000, "12.5": None, "2147483648": None, "x": None, " 7 ": 7}),
        ("smallint", {"4.0": 4, "40000": None}),
        ("bigint", {"1515915625489833514": 1515915625489833514, "9223372036854775807.0": 9223372036854775807, "9223372036854775808": None}),
        ("boolean", {"t": True, "f": False, "True": True, "False": False, "maybe": None}),
        ("double", {"10.25": 10.25, "1e2": 100.0, "ten": None}),
        ("date", {"2023-02-28": dt.date(2023, 2, 28), "2023-02-30": None}),
        ("string", {" padded ": " padded ", "": ""}),
    ],
)
def test_values_take_their_type(spark, kind, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    found = df.select("text", parse_value(F.col("text"), T._parse_datatype_string(kind)).alias("value")).collect()
    assert {r.text: r.value for r in found} == values


def test_times_are_utc_unless_they_say_otherwise(spark):
    texts = {
        "2023-05-01 10:20:30": "2023-05-01 10:20:30",
        "2023-05-01 10:20:30.123456": "2023-05-01 10:20:30.123456",
        "2023-05-01 10:20:30 UTC": "2023-05-01 10:20:30",
        "2023-05-01T12:20:30+02:00": "2023-05-01 10:20:30",
        "2023-05-01": "2023-05-01 00:00:00",
        "yesterday": None,
    }
    df = spark.createDataFrame([(v,) for v in texts], "text string")
    value = parse_value(F.col("text"), T.TimestampType())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        found = df.select("text", F.unix_micros(value).alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    micros = lambda text: text and int(dt.datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1e6 + 0.5)
    assert {r.text: r["at"] for r in found} == {text: micros(at) for text, at in texts.items()}


def test_zones_in_any_spelling(spark):
    texts = ["2023-05-01 10:20:30", "2023-05-01T10:20:30Z", "2023-05-01 10:20:30 UTC", "2023-05-01 10:20:30 GMT ", "2023-05-01 12:20:30+0200", "2023-05-01 08:20:30.0-02:00"]
    df = spark.createDataFrame([(v,) for v in texts], "text string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        found = df.select("text", F.unix_seconds(parse_value(F.col("text"), T.TimestampType())).alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.text: r["at"] for r in found} == dict.fromkeys(texts, int(dt.datetime(2023, 5, 1, 10, 20, 30, tzinfo=UTC).timestamp()))


def test_column_contents_compare_values_in_their_own_type(spark):
    """Numbers and times are counted without being written as text; 0.0 and -0.0 are one value."""
    at = dt.datetime(2023, 5, 1)
    rows = [(0.0, 7, 7, at, "a"), (-0.0, None, 8, at, "A"), (1.5, 7, 9, None, None)]
    df = spark.createDataFrame(rows, "price double, user_id int, product_id bigint, event_time timestamp, brand string")
    found = column_contents(df, "events")
    assert "as string" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.column_name: tuple(r)[2:] for r in found.collect()} == {
        "price": ("double", 3, 0, 2), "user_id": ("int", 3, 1, 1), "product_id": ("bigint", 3, 0, 3),
        "event_time": ("timestamp", 3, 1, 1), "brand": ("string", 3, 1, 2),
    }
    assert {tuple(r)[3:] for r in column_contents(df.where("false"), "events").collect()} == {(0, 0, 0)}


def write_csv(path, header, rows) -> None:
    """A file as Python's csv module writes it: None is an empty field, empty text is quoted."""
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        file.write(",".join(header) + "\n")
        writer.writerows(rows)


def test_text_survives_and_rows_keep_their_order(spark, tmp_path):
    texts = ["plain", "", None, " padded ", 'a "quoted" word', "a,b", "back\\slash\\", "two\nlines", "two\r\nlines", "Ünïcode 漢字", '"', "\n"]
    rows = [(text, i, "9.0") for i, text in enumerate(texts)]
    write_csv(tmp_path / "campaigns.csv", ["topic", "id", "position"], rows)
    assert spans_lines(spark, f"{tmp_path}/campaigns.csv")
    found = read_export(spark, f"{tmp_path}/campaigns.csv", schemas.CAMPAIGNS)
    assert [(r.topic, r.id, r.position) for r in found.rows.orderBy("row_ord").collect()] == [(t, i, 9) for i, t in enumerate(texts)]
    assert [r.row_ord for r in found.rows.orderBy("id").collect()] == list(range(1, len(texts) + 1))
    assert found.rows.schema == schemas.CAMPAIGNS and found.unfit.count() == 0


def test_order_of_files_read_in_blocks(spark, tmp_path):
    """Several files, each cut into many blocks that are read by different tasks in any order."""
    folder = tmp_path / "friends.csv"
    folder.mkdir()
    rng, number = random.Random(1), 0
    for part, size in enumerate([3000, 10, 7000]):
        write_csv(folder / f"part-{part}.csv", ["friend2", "friend1"], [(rng.randrange(10**9), number + i) for i in range(size)])
        number += size
    assert not spans_lines(spark, str(folder))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        rows = read_export(spark, str(folder), schemas.FRIENDS).rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert [(r.row_ord, r.friend1) for r in rows.orderBy("row_ord").collect()] == [(i + 1, i) for i in range(number)]


def test_values_that_do_not_fit_are_reported(spark, tmp_path):
    (tmp_path / "friends.csv").write_text('friend1,friend2,note\n1,2,x\none,3,x\n4,5.5,x\n6,,x\n7,"",x\n8,9\n10,11,x,y\n')
    found = read_export(spark, f"{tmp_path}/friends.csv", schemas.FRIENDS)
    assert [(r.friend1, r.friend2) for r in found.rows.orderBy("row_ord").collect()] == [
        (1, 2), (None, 3), (4, None), (6, None), (7, None), (8, 9), (10, 11),
    ]
    unfit = {(r.row_ord, r.column_name, r.value) for r in found.unfit.collect()}
    assert unfit == {(2, "friend1", "one"), (3, "friend2", "5.5"), (6, None, "8,9"), (7, None, "10,11,x,y")}


def test_exports_of_a_folder(spark, tmp_path):
    headers = {
        "messages.csv": "id,message_id,campaign_id,is_opened,sent_at",
        "campaigns.csv": "id,campaign_type",
        "events.csv": "event_time,event_type,product_id,category_id,price,user_id",
        "client_first_purchase_date.csv": "client_id,first_purchase_date,user_id,user_device_id",
        "pairs.csv": "friend1,friend2",
    }
    for name, header in headers.items():
        (tmp_path / name).write_text(header + "\n")
    with open(tmp_path / "events.csv", "a") as file:
        file.write("2023-10-01 00:00:05 UTC,view,44600062,2103807459595387724,35.79,541312140\n")
    exports = read_exports(spark, str(tmp_path), {"friends": "pairs.csv"})
    assert {name: e.rows.count() for name, e in exports.items()} == {
        "messages": 0, "campaigns": 0, "shop_events": 1, "first_purchases": 0, "friends": 0,
    }
    event = exports["shop_events"].rows.first()
    assert (event.category_id, event.brand, event.row_ord) == (2103807459595387724, None, 1)
