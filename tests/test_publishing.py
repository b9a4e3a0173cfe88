"""Published sets replace each other as a whole, and questions are answered from the newest complete one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import reports
from marketlens.model import RELATIONAL, PublishedModel, ShopModel
from marketlens.operators.keys import dense_index
from marketlens.plans import jobs, published, quality
from tests.conftest import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def model(spark, odd):
    return ShopModel.from_dir(spark, odd)


@pytest.fixture(scope="module")
def root(spark, model, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("published"))
    jobs.load_relational_model(spark, model, folder)
    return folder


def test_published_tables_equal_the_model(spark, model, root):
    newest = PublishedModel.newest(spark, root)
    for name, attribute in RELATIONAL.items():
        assert_same_rows(spark_rows(getattr(newest, attribute)), spark_rows(getattr(model, attribute)), name)
    with pytest.raises(AttributeError, match="has no message_documents"):
        newest.message_documents


def test_answers_equal_those_from_raw_tables(spark, odd, root):
    found = published.ask(PublishedModel.newest(spark, root), k=7)
    rates = {(r.campaign_id, r.campaign_type): r.value for r in found.where("question = 'campaigns'").collect()}
    expected = reports.campaign_effectiveness(spark, odd, k=7).collect()
    assert rates == {(r.campaign_id, r.campaign_type): r.conversion_rate for r in expected} and rates
    scores = {r.product_card_pk: r.value for r in found.where("question = 'recommendations'").collect()}
    assert scores == {r.product_card_pk: r.popularity_score for r in reports.friend_purchase_recs(spark, odd, k=7).collect()}
    cards = found.where("question = 'search'")
    assert cards.count() == reports.match_products(spark, odd).count() == cards.distinct().count()


def test_no_complete_set(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PublishedModel.newest(spark, str(tmp_path))


def test_audit_actions(spark, model, tmp_path):
    warned = quality.data_quality_audit(model, f"{tmp_path}/warn", "warn")
    with pytest.raises(quality.AuditFailed):
        quality.data_quality_audit(model, f"{tmp_path}/fail", "fail")
    assert_same_rows(spark_rows(spark.read.parquet(f"{tmp_path}/fail")), spark_rows(warned), "report of a failed audit")
    assert quality.data_quality_audit(model, f"{tmp_path}/off", "off").count() == 0
    with pytest.raises(ValueError):
        quality.data_quality_audit(model, f"{tmp_path}/other", "stop")


def test_compare_pairs_repeated_rows(spark):
    built = spark.createDataFrame([(1, [1]), (1, [1]), (2, None)], "a int, b array<int>")
    back = spark.createDataFrame([(1, [1]), (2, None), (3, [])], "a int, b array<int>")
    assert tuple(jobs.compare(built, back).first()) == (3, 3, 2)
    assert tuple(jobs.compare(built.limit(0), back.limit(0)).first()) == (0, 0, 0)


def write_first_row(df, path: str) -> None:
    df.write.json(path)


def test_rows_are_numbered_without_gaps(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") * 37 % 5000 * 3 - 100).alias("line")).repartition(7)
    found = dense_index(rows, ["line"], "number", start=0, bucket_width=64).orderBy("line").collect()
    assert [r.number for r in found] == list(range(5000))


def test_comparison_moves_digests_not_rows(spark):
    schema = "id int, at timestamp, text string, parts array<struct<a:string,b:string>>"
    at = lambda micros: dt.datetime(2023, 5, 1, 12, 0, 0, micros)
    built = [(1, at(1), None, [("x", None)]), (1, at(1), None, [("x", None)]), (2, at(1), "", []), (3, None, "n", None)]
    back = [(1, at(1), None, [("x", None)]), (1, at(2), None, [(None, "x")]), (2, at(1), None, []), (3, None, "n", None)]
    found = jobs.compare(spark.createDataFrame(built, schema), spark.createDataFrame(back, schema))
    assert found.first().asDict() == {"rows_written": 4, "rows_read": 4, "mismatched": 4}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and "hashpartitioning(id#" not in plan


def test_written_tables_are_compared_without_moving_rows(spark, tmp_path):
    """Equal files are recognised by what was noted while writing; other files are matched row by row."""
    built = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "a int, b string")
    for rows, expected in ((built, (3, 3, 0)), (built.where("a = 1"), (3, 2, 1)), (built.limit(0), (3, 0, 3))):
        written = jobs.Noted(built, ("a",))
        written.rows.write.mode("overwrite").parquet(f"{tmp_path}/written")
        assert written.compared(rows.withColumn("a", F.col("a").cast("string"))) == expected
