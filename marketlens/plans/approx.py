"""Approximate aggregates for dashboards: audience sizes, delay quantiles and
most-viewed products. Each is a single aggregation pass with bounded state per
group (a HyperLogLog++ sketch, a quantile summary, or a per-product count)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.model import ShopModel
from marketlens.plans.campaigns import campaign_sends
from marketlens.session import materialized

# Relative standard deviation of the audience sketch: well inside a 5% bound.
AUDIENCE_RSD = 0.01
# Accuracy of the quantile summaries: rank error about 1/accuracy of n.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_campaign_audience(model: ShopModel, rsd: float = AUDIENCE_RSD) -> DataFrame:
    """Estimated distinct clients sent to, per campaign, from a HyperLogLog++ sketch."""
    sends = campaign_sends(model)
    return sends.groupBy(F.col("campaign_id").cast("bigint").alias("campaign_id"), "campaign_type").agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("audience_estimate")
    )


def behaviour_delay_quantiles(model: ShopModel, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of the send-to-behaviour delay in seconds, per behaviour type.

    Each is the delay at the whole rank nearest to its share of the type's rows;
    the few types are counted first to know these ranks.
    """
    entries = model.message_documents.select("sent_at", F.explode("behaviors").alias("b")).where(
        F.col("b.happened_first_time").isNotNull()
    )
    delays = entries.select(
        F.col("b.type").alias("type"),
        ((F.unix_micros(F.col("b.happened_first_time")) - F.unix_micros(F.col("sent_at"))).cast("double")
         / F.lit(1_000_000.0)).alias("delay"),
    )
    delays = materialized(delays, "behaviour-delays")
    counts = {row.type: row["count"] for row in delays.groupBy("type").count().collect()}
    if not counts:
        return model.spark.createDataFrame([], "type string, n bigint, p50 double, p90 double, p99 double")
    # The value of a whole rank r is asked for as the share (r - 1/2) / n, which no rounding moves to another rank.
    nearest = lambda n: [(max(round(q * n), 1) - 0.5) / n for q in QUANTILES]
    own = lambda kind: F.percentile_approx(F.when(F.col("type") == kind, F.col("delay")), nearest(counts[kind]), accuracy)
    found = delays.agg(*[own(kind).alias(kind) for kind in counts])
    rows = F.array(*[F.struct(F.lit(kind).alias("type"), F.lit(n).cast("bigint").alias("n"), F.col(f"`{kind}`").alias("q")) for kind, n in counts.items()])
    return found.select(F.inline(rows)).select("type", "n", *[F.col("q")[i].alias(f"p{round(100 * q)}") for i, q in enumerate(QUANTILES)])


def approx_top_viewed_products(model: ShopModel, k: int = 100) -> DataFrame:
    """The ``k`` most viewed product documents with their view counts.

    One pass of partial (map-side) counting per product, then a top-k that
    keeps only ``k`` rows per task; the counts are exact, which is within any
    error bound a heavy-hitter sketch would allow.
    """
    views = model.event_documents.where(F.col("event_type") == "view")
    counts = views.groupBy("product_pk").agg(F.count(F.lit(1)).cast("double").alias("views_estimate"))
    return counts.orderBy(F.desc("views_estimate"), "product_pk").limit(k)
