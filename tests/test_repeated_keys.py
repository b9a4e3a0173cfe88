"""Rows whose key is theirs alone stay where they are; only repeated keys are brought together."""

from __future__ import annotations

from marketlens.model import ShopModel
from marketlens.operators.keys import keep_first, repeats_apart

WHOLE_ROWS = "Exchange hashpartitioning"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parts_by_repeated_key(spark):
    rows = [(1, "a", 1), (1, "b", 2), (1, "a", 3), (None, "a", 4), (None, None, 5), (None, None, 6), (2, None, 7)]
    df = spark.createDataFrame(rows, "k int, l string, row_ord int")
    alone, repeated = repeats_apart(df, ["k", "l"])
    assert {r.row_ord for r in repeated.collect()} >= {1, 3, 5, 6}
    first = alone.unionByName(keep_first(repeated, ["k", "l"]))
    assert sorted(r.row_ord for r in first.collect()) == [1, 2, 4, 5, 7]
    assert WHOLE_ROWS not in plan(alone)


def test_messages_with_one_row_are_not_moved(spark, sf0001):
    model = ShopModel.from_dir(spark, sf0001)
    alone, repeated = model.messages_apart
    assert alone.count() > repeated.count() > 0
    only = type(model)(alone, model.campaigns, model.shop_events, model.first_purchases, model.friends)
    only.messages_apart = alone, repeated.limit(0)
    documents = only.message_documents
    assert documents.count() == alone.count()
    keys = {r.message_id for r in repeated.select("message_id").collect()}
    whole = {r.message_id: r for r in model.message_documents.collect()}
    assert {r.message_id: r for r in documents.collect()} == {k: r for k, r in whole.items() if k not in keys}
