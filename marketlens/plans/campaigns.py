"""Campaign questions: attribution, effectiveness, social conversion, funnel and
post-campaign shop purchases.

Every per-campaign metric is a count over a distinct key set, and those sets
are joined by semi joins, so no join multiplies rows before a distinct count
undoes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.scalar import percent, repair_uuid, user_from_client
from marketlens.model import ShopModel
from marketlens.operators.graph import adjacency
from marketlens.plans.documents import message_heads
from marketlens.session import materialized

DEFAULT_AS_OF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
DEFAULT_DAYS = 30
DEFAULT_K = 10
DEFAULT_CAMPAIGN_ID = 1
METRICS = (
    "campaign_id",
    "campaign_type",
    "total_messages",
    "clients_with_interaction",
    "users_purchased",
    "friends_who_also_purchased",
    "conversion_rate",
)


def campaign_keys(model: ShopModel) -> DataFrame:
    """Distinct (campaign_id, campaign_type) of kept campaigns; a key exported twice is one row."""
    return model.campaign_table.select(F.col("id").alias("campaign_id"), "campaign_type").distinct()


def campaign_sends(model: ShopModel) -> DataFrame:
    """message_sent rows of known campaigns with (campaign_id, campaign_type)."""
    templates = model.message_templates.select(
        F.col("id"), "campaign_id", F.col("message_type").alias("campaign_type")
    )
    sends = model.message_sent.join(templates, "id")
    return sends.join(campaign_keys(model), ["campaign_id", "campaign_type"], "left_semi")


def attributed_interactions(model: ShopModel, days: int = DEFAULT_DAYS, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Behaviours within ``days`` of their send and, for bulks, within the campaign's run."""
    templates = model.message_templates.select("id", "campaign_id", F.col("message_type").alias("campaign_type"))
    campaigns = model.campaign_table.select(
        "campaign_pk", F.col("id").alias("campaign_id"), "campaign_type"
    ).join(model.campaign_bulks.select("campaign_pk", "started_at", "finished_at"), "campaign_pk", "left")
    sends = (
        model.message_sent.select("message_id", "id", "client_id", "sent_at")
        .join(templates, "id")
        .join(campaigns, ["campaign_id", "campaign_type"])
    )
    behaviours = model.message_behaviors.where(F.col("happened_first_time").isNotNull()).select(
        "message_id", "type", "happened_first_time"
    )
    t = F.col("happened_first_time")
    in_window = (t >= F.col("sent_at")) & (t <= F.col("sent_at") + F.make_dt_interval(F.lit(days)))
    in_run = (F.col("campaign_type") != "bulk") | (
        (t >= F.col("started_at")) & (t <= F.coalesce(F.col("finished_at"), F.lit(as_of)))
    )
    joined = sends.join(behaviours, "message_id").where(in_window & F.coalesce(in_run, F.lit(False)))
    return joined.select(
        "client_id",
        F.col("campaign_id").cast("bigint").alias("campaign_id"),
        "campaign_type",
        t.alias("interaction_time"),
        F.col("type").alias("interaction_type"),
    ).distinct()


def purchasing_users(interactions: DataFrame) -> DataFrame:
    """Distinct decoded users with a credited purchase per campaign."""
    return (
        interactions.where(F.col("interaction_type") == "purchased")
        .select(user_from_client("client_id").alias("user_id"), "campaign_id", "campaign_type")
        .where(F.col("user_id").isNotNull())
        .distinct()
    )


def friend_purchases(purchasers: DataFrame, pairs: DataFrame) -> DataFrame:
    """The friend2 end of a stored pair whose friend1 bought under a campaign id
    and who bought under the same id, credited with friend1's campaign row."""
    p = purchasers.alias("p")
    linked = p.join(pairs.alias("f"), F.col("p.user_id") == F.col("f.friend1")).select(
        F.col("f.friend2").alias("friend_user_id"), F.col("p.campaign_id"), F.col("p.campaign_type")
    )
    bought = purchasers.select(F.col("user_id").alias("friend_user_id"), "campaign_id").distinct()
    return linked.join(bought, ["friend_user_id", "campaign_id"], "left_semi").distinct()


def _audience(model: ShopModel) -> DataFrame:
    return (
        campaign_sends(model)
        .select(F.col("campaign_id").cast("bigint").alias("campaign_id"), "campaign_type", "client_id")
        .distinct()
    )


def _finish(total: DataFrame, parts: dict[str, DataFrame], k: int) -> DataFrame:
    out = total
    for name, df in parts.items():
        out = out.join(df.withColumnRenamed("n", name), ["campaign_id", "campaign_type"], "left")
    out = out.fillna(0, subset=list(parts))
    out = out.withColumn("conversion_rate", percent("users_purchased", "total_messages"))
    ranked = out.orderBy(F.desc("conversion_rate"), "campaign_id", "campaign_type")
    return (ranked.limit(k) if k is not None else ranked).select(*METRICS)


def _count(df: DataFrame) -> DataFrame:
    return df.groupBy("campaign_id", "campaign_type").agg(F.count(F.lit(1)).alias("n"))


def campaign_effectiveness(
    model: ShopModel,
    days: int = DEFAULT_DAYS,
    as_of: dt.datetime = DEFAULT_AS_OF,
    k: int | None = DEFAULT_K,
    corrected: bool = False,
) -> DataFrame:
    """Audience, engaged clients, purchasing users, social purchasers and
    conversion per campaign, best ``k`` by conversion rate.

    By default behaviours and purchases are credited by campaign id across
    campaign types and friendship is read one way (friend1 to friend2); with
    ``corrected`` every match is on (campaign_id, campaign_type) and friendship
    is read in both directions.
    """
    key = ["campaign_id", "campaign_type"]
    audience = _audience(model).withColumn("user_id", user_from_client("client_id"))
    # Credited behaviours are the result of the large sends-behaviours join and
    # feed engagement, purchasers and friend purchases; write them once.
    interactions = materialized(attributed_interactions(model, days, as_of), "attributed_interactions")
    purchasers = purchasing_users(interactions)
    engaged = interactions.where(F.col("interaction_type").isin("opened", "clicked"))
    flag = F.lit(True)
    if not corrected:
        engaged_keys = engaged.select("campaign_id", "client_id").distinct().withColumn("_engaged", flag)
        bought_keys = purchasers.select("campaign_id", "user_id").distinct().withColumn("_bought", flag)
        social_keys = (
            friend_purchases(purchasers, model.friend_pairs)
            .select("campaign_id", F.col("friend_user_id").alias("user_id"))
            .distinct()
            .withColumn("_social", flag)
        )
        flagged = (
            audience.join(engaged_keys, ["campaign_id", "client_id"], "left")
            .join(bought_keys, ["campaign_id", "user_id"], "left")
            .join(social_keys, ["campaign_id", "user_id"], "left")
        )
        social_part = {}
    else:
        engaged_keys = engaged.select(*key, "client_id").distinct().withColumn("_engaged", flag)
        bought_keys = purchasers.select(*key, "user_id").withColumn("_bought", flag)
        flagged = (
            audience.join(engaged_keys, key + ["client_id"], "left")
            .join(bought_keys, key + ["user_id"], "left")
            .withColumn("_social", F.lit(None).cast("boolean"))
        )
        # Every credited purchaser is a recipient of the campaign, so the users
        # who bought are the purchasers themselves.
        adj = adjacency(model.friend_pairs).where(F.col("user_id") != F.col("friend_id"))
        with_friend = (
            purchasers.join(adj, "user_id")
            .join(purchasers.select(*key, F.col("user_id").alias("friend_id")), key + ["friend_id"], "left_semi")
            .select(*key, "user_id")
            .distinct()
        )
        social_part = {"friends_who_also_purchased": _count(with_friend)}
    # One pass over the audience: per (campaign, user) first, so a campaign
    # holding most sends is combined map-side before its single final row.
    per_user = flagged.groupBy(*key, "user_id").agg(
        F.count(F.lit(1)).alias("_clients"),
        F.count_if(F.col("_engaged").isNotNull()).alias("_engaged"),
        F.max(F.col("_bought").isNotNull()).alias("_bought"),
        F.max(F.col("_social").isNotNull()).alias("_social"),
    )
    known = F.col("user_id").isNotNull()
    totals = per_user.groupBy(*key).agg(
        F.sum("_clients").alias("total_messages"),
        F.sum("_engaged").alias("clients_with_interaction"),
        F.count_if(known & F.col("_bought")).alias("users_purchased"),
        F.count_if(known & F.col("_social")).alias("friends_who_also_purchased"),
    )
    if social_part:
        totals = totals.drop("friends_who_also_purchased")
    return _finish(totals, social_part, k)


def social_conversion(model: ShopModel, k: int | None = DEFAULT_K, corrected: bool = False) -> DataFrame:
    """Document-model campaign metrics over purchasers with a friend who also
    bought under the same campaign; no time window.

    Default counting keeps the source system's quirks: an extra interaction
    when some survivor has neither an open nor a click, and the friend count of
    the survivor with the smallest message id. ``corrected`` drops both.
    """
    key = ["campaign_id", "campaign_type"]
    keys = model.campaign_documents.select(F.col("id").alias("campaign_id"), "campaign_type").distinct()
    # The few messages with a purchase are found by their behaviours first; no document is nested.
    did = lambda *kinds: F.max(F.col("type").isin(*kinds))
    bought = (
        model.message_behaviors.groupBy("message_id")
        .agg(did("opened", "clicked").alias("engaged"), did("purchased").alias("bought"))
        .where("bought")
    )
    buyers = (
        message_heads(model.messages)
        .select(
            F.col("campaign_id").cast("bigint").alias("campaign_id"),
            F.col("message_type").alias("campaign_type"),
            "message_id",
            "client_id",
            user_from_client("client_id").alias("user_id"),
        )
        .join(bought, "message_id")
        .join(keys, key, "left_semi")
    )
    # Purchased messages are a small share of all messages, and every count
    # below reads them; write them once rather than rebuild the documents.
    buyers = materialized(buyers, "social_conversion_buyers")
    buyer_users = buyers.select(*key, "user_id").where(F.col("user_id").isNotNull()).distinct()
    adj = adjacency(model.friend_pairs)
    survivor_friends = materialized(
        buyer_users.join(adj, "user_id")
        .join(buyer_users.select(*key, F.col("user_id").alias("friend_id")), key + ["friend_id"], "left_semi")
        .select(*key, "user_id", "friend_id")
        .distinct(),
        "social_conversion_friend_pairs",
    )
    survivor_users = survivor_friends.select(*key, "user_id").distinct()
    survivors = buyers.join(survivor_users, key + ["user_id"], "left_semi")

    clients = survivors.select(*key, "client_id").distinct()
    engaged = survivors.where("engaged").select(*key, "client_id").distinct()
    users = survivors.select(*key, "user_id").distinct()
    parts = {"clients_with_interaction": _count(engaged), "users_purchased": _count(users)}
    if not corrected:
        quirk = survivors.groupBy(*key).agg(
            F.max((~F.col("engaged")).cast("int")).alias("_extra"),
            F.min_by("user_id", "message_id").alias("_first_user"),
        )
        first_friends = (
            quirk.join(
                survivor_friends.withColumnRenamed("user_id", "_first_user"), key + ["_first_user"], "left"
            )
            .groupBy(*key)
            .agg(F.count_distinct("friend_id").alias("n"), F.max("_extra").alias("_extra"))
        )
        parts["friends_who_also_purchased"] = first_friends.select(*key, "n")
        extra = first_friends.select(*key, F.col("_extra").alias("n"))
        engaged_counts = _count(engaged).unionByName(extra).groupBy(*key).agg(F.sum("n").alias("n"))
        parts["clients_with_interaction"] = engaged_counts
    else:
        parts["friends_who_also_purchased"] = _count(survivor_friends.select(*key, "friend_id").distinct())
    return _finish(_count(clients).withColumnRenamed("n", "total_messages"), parts, k)


def campaign_funnel(model: ShopModel) -> DataFrame:
    """Per campaign, distinct message ids sent and how many reached each behaviour."""
    key = ["campaign_id", "campaign_type"]
    messages = campaign_sends(model).select(
        F.col("campaign_id").cast("bigint").alias("campaign_id"), "campaign_type", "message_id"
    ).distinct()
    reached = model.message_behaviors.groupBy("message_id").agg(
        *[F.max((F.col("type") == b).cast("int")).alias(b) for b in schemas.BEHAVIOURS]
    )
    joined = messages.join(reached, "message_id", "left")
    return joined.groupBy(*key).agg(
        F.count(F.lit(1)).alias("sent_messages"),
        *[F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias(b) for b in schemas.BEHAVIOURS],
    )


def recipients(model: ShopModel, campaign_id: int | None = None) -> DataFrame:
    """(campaign_id, user_id, t0): users owning a client sent a message that belongs
    to a kept campaign of the id, with their earliest send time under that id.

    Follows the graph: a message belongs to a campaign when any of its raw rows
    names it; every send of that message id then reaches its client.
    """
    campaigns = model.campaign_table.select(F.col("id").alias("campaign_id"), F.col("campaign_type").alias("message_type"))
    if campaign_id is not None:
        campaigns = campaigns.where(F.col("campaign_id") == campaign_id)
    belongs = (
        model.messages.select("message_id", "campaign_id", "message_type")
        .withColumn("campaign_id", F.col("campaign_id").cast("bigint"))
        .join(campaigns.distinct(), ["campaign_id", "message_type"], "left_semi")
        .select(repair_uuid("message_id").alias("message_id"), "campaign_id")
        .distinct()
    )
    sends = model.message_sent.select("message_id", "client_id", "sent_at").join(belongs, "message_id")
    owners = model.client_registry.select("client_id", "user_id").where(F.col("user_id").isNotNull())
    return sends.join(owners, "client_id").groupBy("campaign_id", "user_id").agg(F.min("sent_at").alias("t0"))


def _products_bought_after(model: ShopModel, received: DataFrame) -> DataFrame:
    """Per row of ``recipients``, the distinct products its user bought strictly after the first send.

    A product counts if its last purchase came after the send, so a user's
    purchases shrink to one row per product before they meet the campaigns.
    """
    last = (
        model.event_documents.where(F.col("event_type") == "purchase")
        .groupBy("user_id", "product_pk")
        .agg(F.max("event_time").alias("last_at"))
    )
    after = received.join(last, "user_id").where(F.col("last_at") > F.col("t0"))
    return after.groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("purchased_products"))


def post_campaign_purchases_all(model: ShopModel) -> DataFrame:
    """Per campaign id and recipient, distinct products bought strictly after the first send."""
    return _products_bought_after(model, recipients(model))


def post_campaign_purchases(model: ShopModel, campaign_id: int = DEFAULT_CAMPAIGN_ID) -> DataFrame:
    """For one campaign id: distinct products each recipient bought after the first send."""
    found = _products_bought_after(model, recipients(model, campaign_id)).select("user_id", "purchased_products")
    return found.orderBy(F.desc("purchased_products"), "user_id")
