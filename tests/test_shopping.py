"""Shop questions on hand-worked rows. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketlens.model import ShopModel
from marketlens.operators.intervals import latest_before
from marketlens.plans import search, shopping
from tests.conftest import raw_table

START = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def at(days: float = 0, **more) -> dt.datetime:
    return START + dt.timedelta(days=days, **more)


def test_latest_row_before(spark):
    asked = [("a", at(40)), ("a", at(30)), ("a", at(30, microseconds=1)), ("b", at(5)), ("c", at(1)), ("a", at(0, microseconds=-1)), (None, at(1))]
    known = [("a", at(0), "m2", 1), ("a", at(0), "m1", 2), ("a", at(9), "m0", 3), ("b", at(5), "m9", None), ("b", at(4), "m0", 5), (None, at(1), "m", 6)]
    left = spark.createDataFrame(asked + asked[:1], "k string, t timestamp")
    right = spark.createDataFrame(known, "k string, at timestamp, id string, v int")
    found = latest_before(left, right.where("v IS NULL OR v <> 3"), "k", "t", "at", 30, ["id", "v"], "id").collect()
    assert sorted([(r.k, r.t, r.id, r.v) for r in found], key=str) == sorted(
        [("a", t.replace(tzinfo=None), i, v) for t, i, v in [(at(40), None, None), (at(40), None, None), (at(30), "m1", 2),
         (at(30, microseconds=1), None, None), (at(0, microseconds=-1), None, None)]]
        + [("b", at(5).replace(tzinfo=None), "m9", None), ("c", at(1).replace(tzinfo=None), None, None), (None, at(1).replace(tzinfo=None), None, None)],
        key=str,
    )


def test_revenue_goes_to_the_last_message(spark):
    client = 1515915625500000101
    send = lambda i, campaign, day, **more: {
        "message_id": f"m{i}", "campaign_id": campaign, "message_type": "bulk", "client_id": client, "channel": "email", "user_id": 500000101,
        "user_device_id": 1, "sent_at": at(day), "created_at": at(day), "updated_at": at(day), **more,
    }
    buy = lambda day, price, user=500000101, **more: {
        "event_time": at(day), "event_type": "purchase", "product_id": 1, "category_id": 1, "price": price, "user_id": user, **more,
    }
    campaign = {"campaign_type": "bulk", "channel": "email", "started_at": at(-9), "is_test": False}
    model = ShopModel(
        raw_table(spark, "messages", [send(1, 1, 0), send(2, 2, 10), send(3, 3, 11), send(2, 1, 12)]),
        raw_table(spark, "campaigns", [{"id": i, **campaign} for i in (1, 2, 2)]),
        raw_table(spark, "shop_events", [buy(0, 1.0), buy(9, 2.0), buy(11, 4.0), buy(40, 8.0), buy(41, 16.0), buy(11, 32.0, user=7), buy(5, 64.0, event_type="view")]),
        raw_table(spark, "first_purchases", []),
        raw_table(spark, "friends", []),
    )
    found = {(r.campaign_id, r.campaign_type): (r.buyers, r.purchases, r.revenue) for r in shopping.campaign_revenue(model).collect()}
    # Campaign 3 isn't known, the second copy of m2 doesn't count, and day 41 is too late for all messages.
    assert found == {(1, "bulk"): (1, 2, 3.0), (2, "bulk"): (1, 2, 12.0), (None, None): (2, 2, 48.0)}


@pytest.mark.parametrize("block", [7, 1000])
def test_products_of_a_very_active_buyer(spark, block):
    """One user bought 2,500 products, so there are over six million pairs; none is missing."""
    many = spark.range(2500).selectExpr("1 AS user_id", "CAST(id AS INT) AS product_id")
    few = spark.createDataFrame([(2, 5), (2, 6), (2, 6), (3, 5), (4, 9000)], "user_id int, product_id int")
    size = 2500 if block == 1000 else 60
    events = many.where(F.col("product_id") < size).unionByName(few).withColumn("event_type", F.lit("purchase"))
    events = events.unionByName(spark.createDataFrame([(3, 6, "view"), (3, 6, "Purchase")], "user_id int, product_id int, event_type string"))
    found = shopping.products_bought_together(SimpleNamespace(shop_events=events, spark=spark), block)
    totals = found.agg(F.count(F.lit(1)), F.sum("buyers_of_both"), F.count_distinct("product_id", "other_product_id")).first()
    assert tuple(totals) == (size * (size - 1), size * (size - 1) + 2, size * (size - 1))
    pair = found.where("product_id = 5 AND other_product_id = 6").first()
    assert (pair.buyers_of_both, round(pair.percent, 6)) == (2, round(200 / 3, 6))
    assert found.where("product_id = other_product_id").count() == 0


def test_carts_end_with_a_purchase_or_a_removal(spark):
    rows = [
        (1, 1, "cart", 0), (1, 1, "cart", 2), (1, 1, "purchase", 1),
        (1, 2, "cart", 0), (1, 2, "purchase", 0),
        (1, 3, "cart", 0), (1, 3, "remove_from_cart", 5),
        (2, 3, "cart", 4), (2, 3, "view", 9), (2, 4, "view", 1), (2, 5, "purchase", 1),
    ]
    events = raw_table(spark, "shop_events", [{"user_id": u, "product_id": p, "event_type": k, "event_time": at(d)} for u, p, k, d in rows + rows])
    found = shopping.abandoned_carts(SimpleNamespace(shop_events=events)).collect()
    assert {(r.user_id, r.product_id, r.carted_at) for r in found} == {(1, 1, at(2).replace(tzinfo=None)), (2, 3, at(4).replace(tzinfo=None))}
    assert len(found) == 2


@pytest.mark.parametrize(
    "conditions,expected",
    [
        (("electronics", "headset speaker camera", "action"), [1, 5]),
        (("AUDIO.electronics audio", "", ""), [1, 5]),
        (("", "", "electronics"), [4, 6]),
        (("", "", ""), [1, 2, 3, 4, 5, 6]),
        (("hea", "", ""), []),
    ],
)
def test_cards_by_terms(spark, conditions, expected):
    codes = ["electronics.audio.headset", "electronics.camera.action", "electronics.tablet", "...", "Electronics.AUDIO-speaker", "head_set", None]
    products = spark.createDataFrame([(i, i, c) for i, c in enumerate(codes, 1)], "product_pk bigint, product_id int, category_code string")
    cards = products.select(F.col("product_pk").alias("product_card_pk"), "product_pk", F.lit(None).cast("string").alias("brand"))
    model = SimpleNamespace(relational_products=products, product_cards=cards)
    found = search.match_products_by_terms(model, *conditions)
    assert sorted(r.product_card_pk for r in found.collect()) == expected
