"""Approximate, learned and profiling queries checked against brute-force
answers: exact counts and ranks computed in plain Python or DuckDB, file
schemas read with pyarrow, and accuracy on held-out rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlens import reports
from marketlens.model import ShopModel
from marketlens.plans import affinity
from marketlens.plans.campaigns import campaign_sends
from marketlens.plans.reference_sql import reference_queries
from marketlens.plans.timing import run_time_stats
from tests.conftest import RAW_TABLES
from tests.conftest import norm

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_audience_estimate_within_bound(spark, folder):
    from tests.conftest import data_root

    raw_dir = f"{data_root()}/{folder}"
    got = {(r.campaign_id, r.campaign_type): r.audience_estimate for r in reports.approx_campaign_audience(spark, raw_dir).collect()}
    exact = {
        (int(r.campaign_id), r.campaign_type): r.n
        for r in campaign_sends(ShopModel.from_dir(spark, raw_dir))
        .groupBy("campaign_id", "campaign_type")
        .agg(F.count_distinct("client_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.05 * n), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_rank_error(spark, folder):
    from tests.conftest import data_root

    raw_dir = f"{data_root()}/{folder}"
    docs = ShopModel.from_dir(spark, raw_dir).message_documents.select("sent_at", F.explode("behaviors").alias("b"))
    delays: dict[str, list[float]] = {}
    for r in docs.where(F.col("b.happened_first_time").isNotNull()).collect():
        delays.setdefault(r.b.type, []).append((r.b.happened_first_time - r.sent_at).total_seconds())
    got = {r.type: r for r in reports.behaviour_delay_quantiles(spark, raw_dir).collect()}
    assert set(got) == set(delays)
    for kind, values in delays.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[kind].n == n
        for q, est in ((0.5, got[kind].p50), (0.9, got[kind].p90), (0.99, got[kind].p99)):
            assert est in set(values.tolist())
            lo = np.searchsorted(values, est, side="left") + 1
            hi = np.searchsorted(values, est, side="right")
            target = q * n
            # Ranks are whole numbers, so in small groups the nearest one may be further away.
            slack = max(0.01 * n, abs(q * n - max(round(q * n), 1)))
            assert lo - slack <= target <= hi + slack, (kind, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_schema_report_matches_files(spark, folder):
    from tests.conftest import data_root

    raw_dir = f"{data_root()}/{folder}"
    rows = {(r.table_name, r.column_name): r for r in reports.raw_schema_report(spark, raw_dir).collect()}
    names = {"int64": "bigint", "int32": "int", "int16": "smallint", "string": "string", "large_string": "string",
             "bool": "boolean", "double": "double", "date32[day]": "date"}
    expected = set()
    for t in RAW_TABLES:
        table = pq.read_table(f"{raw_dir}/{t}.parquet")
        for pos, field in enumerate(table.schema, start=1):
            key = (t, field.name)
            expected.add(key)
            kind = "timestamp" if str(field.type).startswith("timestamp") else names[str(field.type)]
            r = rows[key]
            assert (r.position, r.data_type, r.null_count, r.row_count) == (
                pos, kind, table.column(field.name).null_count, table.num_rows), key
    assert set(rows) == expected


def _auc_and_calibration(df):
    scored = df.select(F.col("label").cast("double").alias("label"), "probability").cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    mean_p, mean_y, lo, hi = scored.agg(F.avg("probability"), F.avg("label"), F.min("probability"), F.max("probability")).first()
    return auc, mean_p, mean_y, lo, hi


def test_purchase_propensity_held_out(spark, sf001):
    df = reports.purchase_propensity(spark, sf001)
    assert df.columns == ["message_id", "label", "probability"]
    held_out = df.select("message_id").distinct().count()
    assert held_out == df.count()
    assert df.where(~F.substring("message_id", -1, 1).isin("0", "1", "2")).count() == 0
    auc, mean_p, mean_y, lo, hi = _auc_and_calibration(df)
    assert auc >= 0.60
    assert 0.0 <= lo and hi <= 1.0
    # Calibrated on the training rows: the held-out mean lands near the
    # training purchase rate, which differs from the held-out rate by sampling.
    assert abs(mean_p - mean_y) <= 0.2 * mean_y


def test_product_affinity_recs_shape(spark, sf0001):
    model = ShopModel.from_dir(spark, sf0001)
    recs = reports.product_affinity_recs(spark, sf0001)
    assert recs.columns == ["user_id", "rank", "product_pk", "score"]
    rows = recs.collect()
    per_user: dict[int, list] = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r)
    for user, rs in per_user.items():
        assert sorted(r.rank for r in rs) == list(range(1, len(rs) + 1))
        assert len(rs) <= 10
        scores = [r.score for r in sorted(rs, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)
    bought = {
        (r.user_id, r.product_pk)
        for r in model.event_documents.where(F.col("event_type") == "purchase").select("user_id", "product_pk").collect()
    }
    assert not bought & {(r.user_id, r.product_pk) for r in rows}


def test_run_time_stats_summarises_runs(spark):
    ticks = iter(float(x) for x in (0, 1, 10, 13, 20, 22))
    df = run_time_stats(spark, {"q": lambda: spark.range(3)}, runs=3, clock=lambda: next(ticks))
    r = df.collect()[0]
    assert (r.query, r.engine, r.runs, r.min, r.max) == ("q", "spark", 3, 1.0, 3.0)
    assert math.isclose(r.mean, 2.0) and math.isclose(r.stddev, 1.0)


def test_more_events_make_more_parts(spark, sf0001, monkeypatch):
    events = ShopModel.from_dir(spark, sf0001).event_documents.select(*affinity.EVENTS).cache()
    learned, users = affinity.learn_affinity(events), events.select("user_id")
    whole = affinity.likely_products(events, learned, users)
    monkeypatch.setattr(affinity, "PART_EVENTS", events.count() // 20)
    parts = affinity.likely_products(events, learned, users)
    plan = parts._jdf.queryExecution().executedPlan().toString()
    found = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert len(found) >= 2 and min(found) >= 20
    assert sorted(map(norm, parts.collect()), key=str) == sorted(map(norm, whole.collect()), key=str)
