"""Recommendation questions: what friends bought or touched, what a user viewed.

Single-user forms filter the user first so the scan and joins only see that
user's friends. Batch forms pre-aggregate events to one row per (user,
product) before joining with friendships, so a user with millions of events
(a crawler) costs one row per product in the shuffle. What users with many
products and many friends add is ranked once for all of these friends
(``top_of_neighbours``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.model import ShopModel
from marketlens.operators.graph import adjacency, top_of_neighbours

DEFAULT_USER_ID = 500000101
DEFAULT_K = 10


def friends_of(model: ShopModel, user_id: int = DEFAULT_USER_ID) -> DataFrame:
    """Stored pairs whose friend1 is the user (friends with a smaller id are not returned)."""
    return model.friend_pairs.where(F.col("friend1") == user_id).select("friend1", "friend2")


def _card_purchases(model: ShopModel) -> DataFrame:
    """Purchase events per (user_id, product_card_pk); a card has the key of its product document."""
    return (
        model.event_documents.where(F.col("event_type") == "purchase")
        .groupBy("user_id", F.col("product_pk").alias("product_card_pk"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def friend_purchase_recs(model: ShopModel, user_id: int = DEFAULT_USER_ID, k: int = DEFAULT_K) -> DataFrame:
    """Product cards most often bought by the user's larger-id friends."""
    friends = friends_of(model, user_id).select(F.col("friend2").alias("user_id"))
    scored = (
        model.events_of(friends)
        .where(F.col("event_type") == "purchase")
        .groupBy(F.col("product_pk").alias("product_card_pk"))
        .agg(F.count(F.lit(1)).alias("popularity_score"))
    )
    cards = model.product_cards.select("product_card_pk", "brand")
    return (
        scored.join(cards, "product_card_pk", "left")
        .orderBy(F.desc("popularity_score"), "product_card_pk")
        .limit(k)
        .select("product_card_pk", "brand", "popularity_score")
    )


def friend_purchase_recs_all_users(model: ShopModel, k: int = DEFAULT_K) -> DataFrame:
    """For every friend1 user, the top ``k`` cards bought by their larger-id friends."""
    pairs = model.friend_pairs.select(F.col("friend1").alias("user_id"), F.col("friend2").alias("friend_id"))
    bought = _card_purchases(model).select(F.col("user_id").alias("friend_id"), F.col("product_card_pk").alias("item"), "n")
    ranked = top_of_neighbours(pairs, bought, k).withColumnsRenamed({"item": "product_card_pk", "score": "popularity_score"})
    cards = model.product_cards.select("product_card_pk", "brand")
    return ranked.join(cards, "product_card_pk", "left").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "product_card_pk", "brand", F.col("popularity_score").cast("bigint")
    )


def _friend_interest_counts(model: ShopModel, user_id: int) -> DataFrame:
    """(user_id, product_pk, friend_interest): events of the user's friends, either direction.

    Only that user's friends are read; the filter reaches the friendship scan
    through both sides of the adjacency union.
    """
    adj = adjacency(model.friend_pairs).where(F.col("user_id") == user_id)
    events = model.events_of(adj.select(F.col("friend_id").alias("user_id")))
    touched = events.groupBy(F.col("user_id").alias("friend_id"), "product_pk").agg(F.count(F.lit(1)).alias("n"))
    return adj.join(touched, "friend_id").groupBy("user_id", "product_pk").agg(F.sum("n").alias("friend_interest"))


def friend_interest_recs(model: ShopModel, user_id: int = DEFAULT_USER_ID, k: int = DEFAULT_K) -> DataFrame:
    """Products the user's friends (either direction) interacted with most, all event types."""
    counts = _friend_interest_counts(model, user_id)
    brands = model.product_documents.select("product_pk", "brand")
    return (
        counts.join(brands, "product_pk", "left")
        .orderBy(F.desc("friend_interest"), "product_pk")
        .limit(k)
        .select("product_pk", "brand", F.col("friend_interest").cast("bigint"))
    )


def friend_interest_recs_all_users(model: ShopModel, k: int = DEFAULT_K) -> DataFrame:
    """For every user with a friend, the top ``k`` products their friends touched."""
    touched = model.event_documents.groupBy(F.col("user_id").alias("friend_id"), F.col("product_pk").alias("item"))
    ranked = top_of_neighbours(adjacency(model.friend_pairs), touched.agg(F.count(F.lit(1)).alias("n")), k)
    ranked = ranked.withColumnsRenamed({"item": "product_pk", "score": "friend_interest"})
    brands = model.product_documents.select("product_pk", "brand")
    return ranked.join(brands, "product_pk", "left").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "product_pk", "brand", F.col("friend_interest").cast("bigint")
    )


def user_product_views(model: ShopModel, user_id: int = DEFAULT_USER_ID) -> DataFrame:
    """The user's views per product over all sessions, null sessions included."""
    return (
        model.event_documents.where((F.col("user_id") == user_id) & (F.col("event_type") == "view"))
        .groupBy("product_pk")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def user_product_views_all_users(model: ShopModel) -> DataFrame:
    """Views of every user on every product they viewed."""
    return (
        model.event_documents.where(F.col("event_type") == "view")
        .groupBy("user_id", "product_pk")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def session_views(model: ShopModel, user_id: int, user_session: str | None = None) -> DataFrame:
    """Products the user viewed most within one session.

    Without an explicit session, the user's session with the most views is
    used (ties to the smallest session id), chosen inside the plan.
    """
    views = model.event_documents.where((F.col("user_id") == user_id) & (F.col("event_type") == "view"))
    if user_session is not None:
        views = views.where(F.col("user_session") == user_session)
    else:
        busiest = (
            views.where(F.col("user_session").isNotNull())
            .groupBy("user_session")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "user_session")
            .limit(1)
            .select("user_session")
        )
        views = views.join(busiest, "user_session", "left_semi")
    products = model.product_documents.select("product_pk", "product_id", "brand")
    return (
        views.join(products, "product_pk")
        .groupBy("product_id")
        .agg(F.min_by("brand", "product_pk").alias("brand"), F.count(F.lit(1)).alias("views"))
        .orderBy(F.desc("views"), "product_id")
    )


def product_purchase_counts(model: ShopModel) -> DataFrame:
    """Purchase events per product document."""
    return (
        model.event_documents.where(F.col("event_type") == "purchase")
        .groupBy("product_pk")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def recommendation_signals(model: ShopModel, user_id: int = DEFAULT_USER_ID) -> DataFrame:
    """The user's stored friends, own views and unlimited friends' interest as one long result."""
    friends = friends_of(model, user_id).select(
        F.lit("friends").alias("signal"),
        F.col("friend2").alias("friend_id"),
        F.lit(None).cast("bigint").alias("product_pk"),
        F.lit(None).cast("bigint").alias("score"),
    )
    views = user_product_views(model, user_id).select(
        F.lit("views").alias("signal"), F.lit(None).cast("int").alias("friend_id"), "product_pk", F.col("views").alias("score")
    )
    interest = _friend_interest_counts(model, user_id).select(
        F.lit("friend_interest").alias("signal"),
        F.lit(None).cast("int").alias("friend_id"),
        "product_pk",
        F.col("friend_interest").cast("bigint").alias("score"),
    )
    return friends.unionByName(views).unionByName(interest)
