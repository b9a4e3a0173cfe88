"""Builders of the thirteen-table relational model from the raw inputs.

Each function maps raw (or already built) DataFrames to one model table. Keys
that the source systems assign by position (template ids, campaign keys,
product keys, event ids) are computed with ``dense_index`` so no step orders a
whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.scalar import canonical_pair, not_true, repair_uuid
from marketlens.operators.keys import dense_index, keep_first, repeats_apart, representative
from marketlens.operators.reshape import unpivot_flags

TEMPLATE_KEY = ("campaign_id", "message_type", "channel")
BULK_COLUMNS = ("started_at", "finished_at", "total_count", "warmup_mode", "hour_limit", "ab_test")
SUBJECT_COLUMNS = ("subject_length",) + schemas.SUBJECT_FLAGS
NO_SUBJECT_CHANNELS = ("sms", "multichannel")


# --- messages -------------------------------------------------------------------------------


def message_templates(messages: DataFrame) -> DataFrame:
    """One template per (campaign_id, message_type, channel), keyed by first appearance."""
    firsts = messages.groupBy(*TEMPLATE_KEY).agg(
        F.min("row_ord").alias("first_row_ord"),
        F.min_by("created_at", "row_ord").alias("created_at"),
        F.min_by("updated_at", "row_ord").alias("updated_at"),
    )
    keyed = dense_index(firsts, ["first_row_ord"], "id")
    return keyed.select("id", *TEMPLATE_KEY, "created_at", "updated_at")


def message_sent(messages: DataFrame, templates: DataFrame) -> DataFrame:
    """Every send with its repaired message id and its template id (rows may repeat)."""
    return messages.join(templates.select("id", *TEMPLATE_KEY).withColumnRenamed("id", "template_id"), list(TEMPLATE_KEY)).select(
        repair_uuid("message_id").alias("message_id"),
        F.col("template_id").alias("id"),
        "client_id",
        "email_provider",
        "platform",
        "sent_at",
    )


def message_behaviors(messages: DataFrame) -> DataFrame:
    """The eight message flags unpivoted: one row per raw row and behaviour that happened."""
    repaired = messages.withColumn("message_id", repair_uuid("message_id"))
    return unpivot_flags(repaired, ["message_id"], schemas.BEHAVIOURS, schemas.BEHAVIOURS_WITH_LAST_TIME)


# --- campaigns ------------------------------------------------------------------------------


def keyed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Raw campaign rows with ``campaign_pk`` 0, 1, ... in row order and defaults filled.

    The key is assigned before any row is dropped, so dropped rows leave gaps.
    """
    keyed = dense_index(campaigns, ["row_ord"], "campaign_pk", start=0)
    return keyed.fillna(False, subset=["ab_test", "warmup_mode", "is_test"])


def is_valid_campaign(df: DataFrame):
    """Kept unless a test, a bulk without a start or a warm-up bulk without an hour
    limit, or a trigger without a position. Types compare exactly."""
    ctype = F.col("campaign_type")
    dropped = (
        F.col("is_test")
        | ((ctype == "bulk") & (F.col("started_at").isNull() | (F.col("warmup_mode") & F.col("hour_limit").isNull())))
        | ((ctype == "trigger") & F.col("position").isNull())
    )
    return not_true(dropped)


def kept_campaigns(campaigns: DataFrame) -> DataFrame:
    """Valid campaign rows with all raw columns and their ``campaign_pk``."""
    keyed = keyed_campaigns(campaigns)
    return keyed.where(is_valid_campaign(keyed)).drop("is_test")


def campaign_table(kept: DataFrame) -> DataFrame:
    return kept.select("campaign_pk", "id", "campaign_type", "channel", "topic")


def campaign_bulks(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("campaign_type") == "bulk").select("campaign_pk", *BULK_COLUMNS)


def has_subject(channel) -> object:
    """A channel carries a subject unless it is exactly 'sms' or 'multichannel'; null counts as neither."""
    return not_true(channel.isin(*NO_SUBJECT_CHANNELS))


def campaign_subjects(kept: DataFrame) -> DataFrame:
    return kept.where(has_subject(F.col("channel"))).select("campaign_pk", *SUBJECT_COLUMNS)


def campaign_triggers(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("campaign_type") == "trigger").select("campaign_pk", "position")


# --- products and events --------------------------------------------------------------------


def relational_products(events: DataFrame) -> DataFrame:
    """One product per (product_id, category_id) with its most frequent code, keyed in key order."""
    coded = representative(events, ["product_id", "category_id"], "category_code")
    keyed = dense_index(coded, ["product_id", "category_id"], "product_pk")
    return keyed.select("product_pk", "product_id", "category_id", "category_code")


def product_variants(events: DataFrame) -> DataFrame:
    """One row per (product_id, category_id, brand), a null brand being a value, keyed by
    first appearance as ``variant_pk``; also carries the first row's category code.

    This key is both the product card key of the relational model and the
    product key of the document and graph models: both number the same grain
    by first appearance.
    """
    firsts = keep_first(events.select("product_id", "category_id", "brand", "category_code", "row_ord"),
                        ["product_id", "category_id", "brand"])
    return dense_index(firsts, ["row_ord"], "variant_pk").withColumnRenamed("row_ord", "first_row_ord")


def product_cards(variants: DataFrame, products: DataFrame) -> DataFrame:
    """One card per (product_pk, brand); a null brand is a card of its own."""
    return variants.join(products.select("product_pk", "product_id", "category_id"), ["product_id", "category_id"]).select(
        F.col("variant_pk").alias("product_card_pk"), "product_pk", "brand"
    )


def attach_variant(events: DataFrame, variants: DataFrame) -> DataFrame:
    """Add ``variant_pk`` to shop events; a null brand matches the null-brand variant."""
    v = variants.select(
        F.col("product_id").alias("_pid"), F.col("category_id").alias("_cid"), F.col("brand").alias("_brand"), "variant_pk"
    )
    cond = (
        (events["product_id"] == v["_pid"])
        & (events["category_id"] == v["_cid"])
        & events["brand"].eqNullSafe(v["_brand"])
    )
    return events.join(v, cond).drop("_pid", "_cid", "_brand")


def kept_events(events: DataFrame, variants: DataFrame) -> DataFrame:
    """First shop event (smallest row_ord) of each (variant, user, second), with ``variant_pk``.

    The event type is not part of the key, so a twin of another type in the
    same second is dropped.
    """
    key = ["product_id", "category_id", "brand", "user_id", "event_time"]
    alone, repeated = repeats_apart(events, key)
    return attach_variant(alone.unionByName(keep_first(repeated, key)), variants)


def relational_events(kept: DataFrame) -> DataFrame:
    keyed = dense_index(kept, ["row_ord"], "event_id")
    return keyed.select(
        "event_id",
        F.col("variant_pk").alias("product_card_pk"),
        "user_id",
        "event_time",
        "event_type",
        "user_session",
        "price",
    )


# --- clients, friends, users ----------------------------------------------------------------


def client_registry(messages: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Every client of sends and first purchases; send data wins, first purchase date attached."""
    sent = messages.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("m_rows"),
        F.min_by("user_id", "row_ord").alias("m_user_id"),
        F.min_by("user_device_id", "row_ord").alias("m_device"),
    )
    bought = first_purchases.groupBy("client_id").agg(
        F.min_by("user_id", "row_ord").alias("f_user_id"),
        F.min_by("user_device_id", "row_ord").alias("f_device"),
        F.min_by("first_purchase_date", "row_ord").alias("first_purchase_date"),
    )
    both = sent.join(bought, "client_id", "full_outer")
    in_sends = F.col("m_rows").isNotNull()
    return both.select(
        "client_id",
        F.when(in_sends, F.col("m_user_id")).otherwise(F.col("f_user_id")).alias("user_id"),
        F.when(in_sends, F.col("m_device")).otherwise(F.col("f_device")).alias("user_device_id"),
        "first_purchase_date",
    )


def friend_pairs(friends: DataFrame) -> DataFrame:
    """Distinct unordered pairs, smaller id first; self-pairs stay once."""
    lo, hi = canonical_pair("friend1", "friend2")
    return friends.select(lo.alias("friend1"), hi.alias("friend2")).distinct()


def user_ids(messages: DataFrame, events: DataFrame, first_purchases: DataFrame, friends: DataFrame) -> DataFrame:
    """Every user id any raw table mentions (ids decoded from client ids are not added)."""
    parts = [
        messages.select("user_id"),
        events.select("user_id"),
        first_purchases.select("user_id"),
        friends.select(F.col("friend1").alias("user_id")),
        friends.select(F.col("friend2").alias("user_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("user_id").isNotNull()).distinct()
