"""Declared types of the raw inputs and of the nested document collections."""

from __future__ import annotations

from pyspark.sql import types as T

BEHAVIOURS = (
    "opened",
    "clicked",
    "unsubscribed",
    "hard_bounced",
    "soft_bounced",
    "complained",
    "blocked",
    "purchased",
)
"""Message behaviours, in the order of their ``is_<behaviour>`` flags."""

# Behaviours whose first time lives in <b>_first_time_at and which also have a last time.
BEHAVIOURS_WITH_LAST_TIME = ("opened", "clicked")

SUBJECT_FLAGS = (
    "subject_with_personalization",
    "subject_with_deadline",
    "subject_with_emoji",
    "subject_with_bonuses",
    "subject_with_discount",
    "subject_with_saleout",
)

TS = T.TimestampType()


_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "smallint": T.ShortType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def _fields(spec: str) -> T.StructType:
    """A flat schema from ``name type, name type, ...`` with simple type names."""
    pairs = [part.strip().split(" ") for part in spec.split(",")]
    return T.StructType([T.StructField(name, _SIMPLE[kind]) for name, kind in pairs])


MESSAGES = _fields(
    "message_id string, campaign_id int, message_type string, client_id bigint, channel string, "
    "category string, platform string, email_provider string, stream string, date string, sent_at timestamp, "
    "is_opened boolean, opened_first_time_at timestamp, opened_last_time_at timestamp, "
    "is_clicked boolean, clicked_first_time_at timestamp, clicked_last_time_at timestamp, "
    "is_unsubscribed boolean, unsubscribed_at timestamp, is_hard_bounced boolean, hard_bounced_at timestamp, "
    "is_soft_bounced boolean, soft_bounced_at timestamp, is_complained boolean, complained_at timestamp, "
    "is_blocked boolean, blocked_at timestamp, is_purchased boolean, purchased_at timestamp, "
    "created_at timestamp, updated_at timestamp, user_device_id smallint, user_id int, id string, row_ord bigint"
)

CAMPAIGNS = _fields(
    "id bigint, campaign_type string, channel string, topic string, started_at timestamp, finished_at timestamp, "
    "total_count int, ab_test boolean, warmup_mode boolean, hour_limit int, subject_length smallint, "
    "subject_with_personalization boolean, subject_with_deadline boolean, subject_with_emoji boolean, "
    "subject_with_bonuses boolean, subject_with_discount boolean, subject_with_saleout boolean, "
    "is_test boolean, position smallint, row_ord bigint"
)

SHOP_EVENTS = _fields(
    "event_time timestamp, event_type string, product_id int, category_id bigint, category_code string, "
    "brand string, price double, user_id int, user_session string, row_ord bigint"
)

FIRST_PURCHASES = _fields(
    "client_id bigint, first_purchase_date date, user_id int, user_device_id smallint, row_ord bigint"
)

FRIENDS = _fields("friend1 int, friend2 int, row_ord bigint")

RAW = {
    "messages": MESSAGES,
    "campaigns": CAMPAIGNS,
    "shop_events": SHOP_EVENTS,
    "first_purchases": FIRST_PURCHASES,
    "friends": FRIENDS,
}
"""The five raw tables by name."""

BEHAVIOUR_ENTRY = _fields("type string, happened_first_time timestamp, happened_last_time timestamp")

MESSAGE_DOCUMENT = T.StructType(
    _fields(
        "message_id string, campaign_id int, message_type string, client_id bigint, channel string, "
        "platform string, email_provider string, sent_at timestamp, created_at timestamp, updated_at timestamp"
    ).fields
    + [T.StructField("behaviors", T.ArrayType(BEHAVIOUR_ENTRY))]
)

BULK_DETAILS = _fields(
    "started_at timestamp, finished_at timestamp, total_count int, warmup_mode boolean, hour_limit int, ab_test boolean"
)
TRIGGER_DETAILS = _fields("position smallint")
SUBJECT_DETAILS = _fields(
    "subject_length smallint, subject_with_personalization boolean, subject_with_deadline boolean, "
    "subject_with_emoji boolean, subject_with_bonuses boolean, subject_with_discount boolean, "
    "subject_with_saleout boolean"
)

CAMPAIGN_DOCUMENT = T.StructType(
    _fields("id bigint, campaign_type string, channel string, topic string").fields
    + [
        T.StructField("bulk_details", BULK_DETAILS),
        T.StructField("trigger_details", TRIGGER_DETAILS),
        T.StructField("subject_details", SUBJECT_DETAILS),
    ]
)

PRODUCT_DOCUMENT = _fields(
    "product_pk bigint, product_id int, brand string, category_id bigint, category_code string"
)

EVENT_DOCUMENT = _fields(
    "product_pk bigint, user_id int, event_time timestamp, event_type string, user_session string, price double"
)

DEVICE_ENTRY = _fields("client_id bigint, user_device_id smallint, first_purchase_date date")

USER_DOCUMENT = T.StructType(
    [T.StructField("user_id", T.IntegerType()), T.StructField("devices", T.ArrayType(DEVICE_ENTRY))]
)

FRIEND_DOCUMENT = _fields("friend1 int, friend2 int")

DOCUMENTS = {
    "messages": MESSAGE_DOCUMENT,
    "campaigns": CAMPAIGN_DOCUMENT,
    "products": PRODUCT_DOCUMENT,
    "events": EVENT_DOCUMENT,
    "users": USER_DOCUMENT,
    "friends": FRIEND_DOCUMENT,
}
"""The six document collections and their nested schemas."""

# Fields each document must carry, per collection and nesting level ("" is the
# document itself, "behaviors[]" an element of its behaviors array). Fields not
# listed are optional; fields not declared in DOCUMENTS are not allowed.
DOCUMENT_REQUIRED = {
    "messages": {
        "": ("message_id", "campaign_id", "message_type", "client_id", "channel", "sent_at", "created_at", "updated_at"),
        "behaviors[]": ("type",),
    },
    "campaigns": {"": ("id", "campaign_type", "channel")},
    "products": {"": ("product_pk", "product_id", "category_id")},
    "events": {"": ("event_time", "event_type", "product_pk", "user_id", "user_session", "price")},
    "users": {"": ("user_id",), "devices[]": ("client_id", "user_device_id")},
    "friends": {"": ("friend1", "friend2")},
}
