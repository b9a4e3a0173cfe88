"""Builders of the nested document collections.

Nested arrays are built per key with ``collect_list`` over bounded groups (the
behaviours of one message id, the devices of one user), sorted inside the
group, and attached with a left join so an owner without children gets ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.scalar import repair_uuid
from marketlens.operators.keys import keep_first
from marketlens.operators.reshape import nest, true_flags, with_empty_default
from marketlens.plans.relational import BULK_COLUMNS, SUBJECT_COLUMNS, has_subject, message_behaviors

MESSAGE_FIELDS = (
    "message_id",
    "campaign_id",
    "message_type",
    "client_id",
    "channel",
    "platform",
    "email_provider",
    "sent_at",
    "created_at",
    "updated_at",
)
BEHAVIOUR_TYPE = "struct<type:string,happened_first_time:timestamp,happened_last_time:timestamp>"
DEVICE_TYPE = "struct<client_id:bigint,user_device_id:smallint,first_purchase_date:date>"


def nested_behaviours(behaviors: DataFrame) -> DataFrame:
    """Per message id, its behaviours ordered by first time (nulls last), then type."""
    order = [
        F.col("happened_first_time").isNull(),
        F.col("happened_first_time"),
        F.col("type"),
        F.col("happened_last_time").isNull(),
        F.col("happened_last_time"),
    ]
    return nest(behaviors, ["message_id"], ["type", "happened_first_time", "happened_last_time"], order, "behaviors")


def in_order(behaviours: Column) -> Column:
    """An array of behaviours in the order of ``nested_behaviours``."""
    keyed = F.transform(
        behaviours,
        lambda e: F.struct(
            e["happened_first_time"].isNull().alias("n1"),
            e["happened_first_time"].alias("t1"),
            e["type"].alias("ty"),
            e["happened_last_time"].isNull().alias("n2"),
            e["happened_last_time"].alias("t2"),
        ),
    )
    return F.transform(
        F.sort_array(keyed),
        lambda e: F.struct(e["ty"].alias("type"), e["t1"].alias("happened_first_time"), e["t2"].alias("happened_last_time")),
    )


def message_heads(messages: DataFrame) -> DataFrame:
    """The message documents without their behaviours: the first raw row of each repaired message id."""
    repaired = messages.withColumn("message_id", repair_uuid("message_id"))
    return keep_first(repaired.select(*MESSAGE_FIELDS, "row_ord"), ["message_id"]).drop("row_ord")


def message_documents(alone: DataFrame, repeated: DataFrame) -> DataFrame:
    """One document per repaired message id: scalars from its first raw row,
    behaviours from all its raw rows, repeats included, ``[]`` when none.

    ``alone`` and ``repeated`` are the raw rows by whether others have their id (``keys.repeats_apart``).
    A row that is alone is its document, so it stays where it is.
    """
    happened = true_flags(schemas.BEHAVIOURS, schemas.BEHAVIOURS_WITH_LAST_TIME)
    own = alone.withColumn("behaviors", F.when(F.col("message_id").isNotNull(), in_order(happened)))
    joined = message_heads(repeated).join(nested_behaviours(message_behaviors(repeated)), "message_id", "left")
    docs = own.select(*MESSAGE_FIELDS, "behaviors").unionByName(joined.select(*MESSAGE_FIELDS, "behaviors"))
    return with_empty_default(docs, "behaviors", BEHAVIOUR_TYPE)


def campaign_documents(kept: DataFrame) -> DataFrame:
    """Kept campaigns with optional bulk, trigger and subject sub-documents."""
    ctype, channel = F.col("campaign_type"), F.col("channel")
    bulk = F.when(ctype == "bulk", F.struct(*[F.col(c) for c in BULK_COLUMNS]))
    trigger = F.when(ctype == "trigger", F.struct(F.col("position")))
    subject = F.when(has_subject(channel), F.struct(*[F.col(c) for c in SUBJECT_COLUMNS]))
    return kept.select(
        "id",
        "campaign_type",
        "channel",
        "topic",
        bulk.alias("bulk_details"),
        trigger.alias("trigger_details"),
        subject.alias("subject_details"),
    )


def product_documents(variants: DataFrame) -> DataFrame:
    """One document per (product_id, brand, category_id) with the code of its first row."""
    return variants.select(
        F.col("variant_pk").alias("product_pk"), "product_id", "brand", "category_id", "category_code"
    )


def event_documents(kept: DataFrame) -> DataFrame:
    """Shop events de-duplicated on (event_time, product_pk, user_id)."""
    return kept.select(
        F.col("variant_pk").alias("product_pk"), "user_id", "event_time", "event_type", "user_session", "price"
    )


def user_documents(users: DataFrame, clients: DataFrame) -> DataFrame:
    """Every user with the clients they own, ordered by client id; ``[]`` when none."""
    devices = nest(
        clients.where(F.col("user_id").isNotNull()),
        ["user_id"],
        ["client_id", "user_device_id", "first_purchase_date"],
        [F.col("client_id")],
        "devices",
    )
    docs = users.join(devices, "user_id", "left")
    return with_empty_default(docs, "devices", DEVICE_TYPE).select("user_id", "devices")
