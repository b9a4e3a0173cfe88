"""Questions about shop behaviour: revenue of campaigns, products bought together and abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scalar import percent
from marketlens.model import ShopModel
from marketlens.operators.intervals import latest_before
from marketlens.plans.campaigns import DEFAULT_DAYS, campaign_keys
from marketlens.plans.documents import message_heads

#: Products of one user that one task pairs with as many others.
PRODUCT_BLOCK = 1000


def campaign_revenue(model: ShopModel, days: int = DEFAULT_DAYS) -> DataFrame:
    """Buyers, purchases and revenue per campaign, each purchase credited to its buyer's last message in the ``days`` before.

    Purchases without such a message form one row without a campaign.
    """
    owners = model.client_registry.select("client_id", "user_id").where(F.col("user_id").isNotNull())
    sends = message_heads(model.messages).select(
        F.col("campaign_id").cast("bigint").alias("campaign_id"), F.col("message_type").alias("campaign_type"),
        "message_id", "client_id", "sent_at",
    )
    sends = sends.join(campaign_keys(model), ["campaign_id", "campaign_type"], "left_semi").join(owners, "client_id")
    purchases = model.event_documents.where(F.col("event_type") == "purchase").select("user_id", "event_time", "price")
    key = ["campaign_id", "campaign_type"]
    credited = latest_before(purchases, sends, "user_id", "event_time", "sent_at", days, key, "message_id")
    # One row per buyer first, so that a campaign with most purchases is added up before its rows meet.
    per_buyer = credited.groupBy(*key, "user_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    return per_buyer.groupBy(*key).agg(
        F.count("user_id").alias("buyers"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )


def products_bought_together(model: ShopModel, block: int = PRODUCT_BLOCK) -> DataFrame:
    """For every ordered pair of products, how many users bought both, and their share of the first one's buyers.

    A user's products are cut into blocks of about ``block``, and each pair of
    blocks is a row of its own, so the many pairs of a very active buyer are
    built and added up in many tasks.
    """
    bought = model.shop_events.where(F.col("event_type") == "purchase").select("user_id", "product_id").distinct()
    active = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).alias("blocks")).where("blocks > 1")
    place = F.pmod(F.xxhash64("product_id"), F.coalesce("blocks", F.lit(1)))
    blocks = (
        bought.join(active, "user_id", "left")
        .groupBy("user_id", place.alias("block"))
        .agg(F.collect_list("product_id").alias("products"))
    )
    others = blocks.select("user_id", F.col("block").alias("other_block"), F.col("products").alias("others"))
    met = blocks.join(others, "user_id").where("block <= other_block")
    # With a number, since adaptive planning would put these small rows, and all their pairs, into few tasks.
    tasks = int(model.spark.conf.get("spark.sql.shuffle.partitions"))
    met = met.repartition(tasks, "user_id", "block", "other_block")
    one = met.select(F.explode("products").alias("one"), "others", (F.col("block") == F.col("other_block")).alias("same"))
    pairs = one.select("one", "same", F.explode("others").alias("other")).where("NOT same OR one < other")
    counts = pairs.groupBy(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).agg(
        F.count(F.lit(1)).alias("buyers_of_both")
    )
    ends = [F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in ("ab", "ba")]
    directed = counts.select("buyers_of_both", F.inline(F.array(*ends)))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_buyers"))
    return directed.join(buyers, "product_id").select(
        "product_id", "other_product_id", "buyers_of_both", percent("buyers_of_both", "_buyers").alias("percent")
    )


def abandoned_carts(model: ShopModel) -> DataFrame:
    """Products that a user put in the cart and neither bought nor removed then or later, with the time of the last cart."""
    last = lambda *kinds: F.max(F.when(F.col("event_type").isin(*kinds), F.col("event_time")))
    latest = model.shop_events.groupBy("user_id", "product_id").agg(
        last("cart").alias("carted_at"), last("purchase", "remove_from_cart").alias("ended_at")
    )
    return latest.where("carted_at IS NOT NULL AND (ended_at IS NULL OR ended_at < carted_at)").drop("ended_at")
