"""One small shop, worked through by hand: what every question answers about it.

Four made-up users, A to D, have one client each. B is a friend of A and of C.
Campaign 1 exists twice, as a bulk and as a trigger.
"""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens import schemas
from marketlens.model import ShopModel
from marketlens.plans import campaigns, quality, recommend, search
from tests.conftest import raw_table

A, B, C, D = 500000001, 500000002, 500000003, 500000004


def day(number: int) -> dt.datetime:
    return dt.datetime(2024, 1, number, tzinfo=dt.timezone.utc)


def message(number: int, kind: str, user: int, opened: int | None = None, purchased: int | None = None) -> dict:
    flags = {f"is_{b}": False for b in schemas.BEHAVIOURS}
    return {
        **flags, "message_id": f"00000000-0000-0000-0000-00000000000{number}", "campaign_id": 1, "message_type": kind, "channel": "email",
        "client_id": 10**18 + user * 10 + 1, "user_id": user, "user_device_id": 1, "sent_at": day(2), "created_at": day(2), "updated_at": day(2),
        "is_opened": opened is not None, "opened_first_time_at": opened and day(opened),
        "is_purchased": purchased is not None, "purchased_at": purchased and day(purchased),
    }


def event(on: int, user: int, kind: str, product: int, session: str) -> dict:
    brand, code = {10: ("acme", "electronics.smartphone"), 11: (None, "electronics.audio")}[product]
    return {
        "event_time": day(on), "event_type": kind, "product_id": product, "category_id": 7, "category_code": code, "brand": brand,
        "price": 1.0, "user_id": user, "user_session": session,
    }


@pytest.fixture(scope="module")
def shop(spark) -> ShopModel:
    return ShopModel(
        raw_table(spark, "messages", [message(1, "bulk", A, 3, 4), message(2, "bulk", B, None, 5), message(3, "bulk", C, 3, 15),
                                      message(4, "bulk", D), message(5, "trigger", A)]),
        raw_table(spark, "campaigns", [
            {"id": 1, "campaign_type": "bulk", "channel": "email", "started_at": day(1), "finished_at": day(10)},
            {"id": 2, "campaign_type": "trigger", "channel": "email", "position": 1, "is_test": True},
            {"id": 1, "campaign_type": "trigger", "channel": "sms", "position": 1},
        ]),
        raw_table(spark, "shop_events", [event(1, B, "purchase", 10, "s1"), event(3, B, "purchase", 10, "s2"), event(3, B, "view", 10, "s2"),
                                         event(4, A, "view", 11, "s3"), event(5, A, "view", 11, "s3"), event(6, C, "purchase", 11, "s4")]),
        raw_table(spark, "first_purchases", []),
        raw_table(spark, "friends", [{"friend1": B, "friend2": A}, {"friend1": A, "friend2": B}, {"friend1": B, "friend2": C}]),
    )


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_model(shop):
    keys = lambda df: {row.campaign_pk for row in df.collect()}
    assert [keys(df) for df in (shop.campaign_table, shop.campaign_bulks, shop.campaign_subjects, shop.campaign_triggers)] == [{0, 2}, {0}, {0}, {2}]
    assert {(r.product_card_pk, r.brand) for r in shop.product_cards.collect()} == {(1, "acme"), (2, None)}
    # The view in the second of a purchase is no event of its own.
    assert sorted((r.event_id, r.event_type) for r in shop.relational_events.collect()) == [
        (1, "purchase"), (2, "purchase"), (3, "view"), (4, "view"), (5, "purchase"),
    ]
    assert set(rows(shop.friend_pairs)) == {(A, B), (B, C)}


def test_campaigns(shop):
    assert rows(campaigns.campaign_effectiveness(shop)) == [(1, "trigger", 1, 1, 1, 0, 100.0), (1, "bulk", 4, 2, 2, 1, 50.0)]
    assert rows(campaigns.campaign_effectiveness(shop, corrected=True)) == [(1, "bulk", 4, 2, 2, 2, 50.0), (1, "trigger", 1, 0, 0, 0, 0.0)]
    assert rows(campaigns.social_conversion(shop)) == [(1, "bulk", 3, 3, 3, 1, 100.0)]
    assert rows(campaigns.social_conversion(shop, corrected=True)) == [(1, "bulk", 3, 2, 3, 3, 100.0)]
    assert rows(campaigns.post_campaign_purchases(shop, 1)) == [(B, 1), (C, 1)]


def test_recommendations(shop):
    assert rows(recommend.friend_purchase_recs(shop, A)) == [(1, "acme", 2)]
    assert rows(recommend.friend_purchase_recs(shop, B)) == [(2, None, 1)]
    assert rows(recommend.friend_purchase_recs(shop, C)) == []
    assert rows(recommend.session_views(shop, A, "s3")) == [(11, None, 2)]
    assert rows(recommend.friend_interest_recs(shop, B)) == [(2, None, 3)]


def test_search(shop):
    assert rows(search.match_products(shop, "electronics.smartphone")) == [(10, "acme", "electronics.smartphone")]
    assert rows(search.search_any(shop, "electronics.smartphone")) == [(1, "acme", 1.0), (2, None, 0.5)]


def test_references(shop):
    """No message names the filtered-out campaign, so no template is an orphan."""
    orphans = quality.orphan_references({**shop.relational_tables(), "messages": shop.message_templates})
    assert {r.violations for r in orphans.where("table_name = 'messages'").collect()} == {0}
