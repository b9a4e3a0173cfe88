"""The canonical model: raw tables plus every derived table, built lazily.

``ShopModel`` holds the five raw DataFrames and exposes each model table as a
lazily built DataFrame. Nothing is computed until an action runs; Catalyst then
plans the whole chain, prunes columns down to the Parquet scan and pushes
filters into it. Tables used by several queries are built once per model object.

The dimension tables that most questions join several times (message
templates and kept campaigns, whose size follows the campaign catalogue, and
products and product variants, whose size follows the product catalogue; none
grows with the number of sends or shop events) are written once to the session's shared checkpoint
folder. Every later use reads that copy instead of re-aggregating the raw
sends, and the copy survives the loss of any executor.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.scalar import repair_uuid
from marketlens.operators.keys import repeats_apart
from marketlens.plans import documents as D
from marketlens.plans import relational as R
from marketlens.session import materialized
from marketlens.sources.publish import latest_version, read_parquet
from marketlens.sources.raw import read_raw


#: The thirteen relational tables by their published name, and the model attribute that holds each.
RELATIONAL = {
    "messages": "message_templates",
    "message_sent": "message_sent",
    "message_behaviors": "message_behaviors",
    "campaigns": "campaign_table",
    "campaign_bulks": "campaign_bulks",
    "campaign_subjects": "campaign_subjects",
    "campaign_triggers": "campaign_triggers",
    "products": "relational_products",
    "product_cards": "product_cards",
    "events": "relational_events",
    "clients": "client_registry",
    "friends": "friend_pairs",
    "users": "user_ids",
}


class ShopModel:
    """Raw inputs and the relational, document and graph tables derived from them."""

    def __init__(
        self,
        messages: DataFrame,
        campaigns: DataFrame,
        shop_events: DataFrame,
        first_purchases: DataFrame,
        friends: DataFrame,
    ) -> None:
        self.messages = messages
        self.campaigns = campaigns
        self.shop_events = shop_events
        self.first_purchases = first_purchases
        self.friends = friends

    @classmethod
    def from_dir(cls, spark: SparkSession, raw_dir: str) -> ShopModel:
        """Read the five raw Parquet tables from ``raw_dir`` by column name."""
        return cls(*(read_raw(spark, raw_dir, n) for n in ("messages", "campaigns", "shop_events", "first_purchases", "friends")))

    @property
    def spark(self) -> SparkSession:
        return self.messages.sparkSession

    def write_once(self, *names: str) -> None:
        """Write tables that several others are built from, so that each later use reads the copy."""
        for name in names:
            self.__dict__[name] = materialized(getattr(self, name), name)

    # relational model
    @cached_property
    def message_templates(self) -> DataFrame:
        return materialized(R.message_templates(self.messages), "message_templates")

    @cached_property
    def message_sent(self) -> DataFrame:
        return R.message_sent(self.messages, self.message_templates)

    @cached_property
    def message_behaviors(self) -> DataFrame:
        return R.message_behaviors(self.messages)

    @cached_property
    def kept_campaigns(self) -> DataFrame:
        return materialized(R.kept_campaigns(self.campaigns), "kept_campaigns")

    @cached_property
    def campaign_table(self) -> DataFrame:
        return R.campaign_table(self.kept_campaigns)

    @cached_property
    def campaign_bulks(self) -> DataFrame:
        return R.campaign_bulks(self.kept_campaigns)

    @cached_property
    def campaign_subjects(self) -> DataFrame:
        return R.campaign_subjects(self.kept_campaigns)

    @cached_property
    def campaign_triggers(self) -> DataFrame:
        return R.campaign_triggers(self.kept_campaigns)

    @cached_property
    def relational_products(self) -> DataFrame:
        return materialized(R.relational_products(self.shop_events), "relational_products")

    @cached_property
    def product_variants(self) -> DataFrame:
        return materialized(R.product_variants(self.shop_events), "product_variants")

    @cached_property
    def product_cards(self) -> DataFrame:
        return R.product_cards(self.product_variants, self.relational_products)

    @cached_property
    def kept_events(self) -> DataFrame:
        return R.kept_events(self.shop_events, self.product_variants)

    @cached_property
    def relational_events(self) -> DataFrame:
        return R.relational_events(self.kept_events)

    @cached_property
    def client_registry(self) -> DataFrame:
        return R.client_registry(self.messages, self.first_purchases)

    @cached_property
    def friend_pairs(self) -> DataFrame:
        return R.friend_pairs(self.friends)

    @cached_property
    def user_ids(self) -> DataFrame:
        return R.user_ids(self.messages, self.shop_events, self.first_purchases, self.friends)

    def relational_tables(self) -> dict[str, DataFrame]:
        """The thirteen tables of the relational model, by their model table name."""
        return {name: getattr(self, attribute) for name, attribute in RELATIONAL.items()}

    @cached_property
    def messages_apart(self) -> tuple[DataFrame, DataFrame]:
        """The raw sends with repaired message ids: those whose id is theirs alone, and those that share it."""
        return repeats_apart(self.messages.withColumn("message_id", repair_uuid("message_id")), ["message_id"])

    # document model
    @cached_property
    def message_documents(self) -> DataFrame:
        return D.message_documents(*self.messages_apart)

    @cached_property
    def campaign_documents(self) -> DataFrame:
        return D.campaign_documents(self.kept_campaigns)

    @cached_property
    def product_documents(self) -> DataFrame:
        return D.product_documents(self.product_variants)

    @cached_property
    def event_documents(self) -> DataFrame:
        return D.event_documents(self.kept_events)

    def events_of(self, users: DataFrame) -> DataFrame:
        """Event documents of the given users (user_id).

        The user is part of an event's identity, so others' events go before duplicates are sought.
        """
        events = self.shop_events.join(users, "user_id", "left_semi")
        return D.event_documents(R.kept_events(events, self.product_variants))

    @cached_property
    def user_documents(self) -> DataFrame:
        return D.user_documents(self.user_ids, self.client_registry)

    def document_collections(self) -> dict[str, DataFrame]:
        """The six document collections by collection name."""
        return {
            "messages": self.message_documents,
            "campaigns": self.campaign_documents,
            "products": self.product_documents,
            "events": self.event_documents,
            "users": self.user_documents,
            "friends": self.friend_pairs,
        }


class PublishedModel(ShopModel):
    """The relational tables of a published set, for the questions that need nothing else.

    Questions that read raw rows, or documents built from them, raise AttributeError.
    """

    def __init__(self, spark: SparkSession, version: str) -> None:
        self.version, self._spark = version, spark
        for name, attribute in RELATIONAL.items():
            self.__dict__[attribute] = read_parquet(spark, f"{version}/{name}")
        # A product card has the key of its product document, so events carry over as they are.
        card = F.col("product_card_pk").alias("product_pk")
        self.__dict__["event_documents"] = self.relational_events.select(
            card, "user_id", "event_time", "event_type", "user_session", "price"
        )

    @classmethod
    def newest(cls, spark: SparkSession, root: str) -> PublishedModel:
        """The newest complete set under ``root``; a half-written one is passed over."""
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no complete published set under {root}")
        return cls(spark, version)

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def __getattr__(self, name: str):
        raise AttributeError(f"a published relational model has no {name}")

    def events_of(self, users: DataFrame) -> DataFrame:
        return self.event_documents.join(users, "user_id", "left_semi")
