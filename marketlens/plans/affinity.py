"""Which products a user is likely to buy next, learned from everybody's shop events.

A product's chance is its share of all purchases, times what the user's own
history with it says. How much, for instance, two earlier views raise the
chance is learned by going back to the moment before each buyer's last purchase:
it is how often the product bought had such a history, against how often
products picked by popularity alone would have had it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.session import materialized

#: Most popular products, which are candidates for everybody.
POPULAR = 100
#: Purchases that a product without any counts as.
LEAST_PURCHASES = 0.5
#: Events for each task that ranks products.
PART_EVENTS = 200_000
EVENTS = ("user_id", "product_pk", "event_time", "event_type")


def last_purchases(events: DataFrame) -> DataFrame:
    """Each buyer's last purchase (user_id, held_out_product_pk, held_out_at); of several at once, the smallest product."""
    place = F.struct("event_time", -F.col("product_pk"))
    bought = events.where(F.col("event_type") == "purchase").groupBy("user_id")
    return bought.agg(F.max_by("product_pk", place).alias("held_out_product_pk"), F.max("event_time").alias("held_out_at"))


def before(events: DataFrame, held_out: DataFrame) -> DataFrame:
    """Events strictly before their user's held-out purchase, and all events of users without one."""
    cut = held_out.select("user_id", "held_out_at")
    return events.join(cut, "user_id", "left").where("held_out_at IS NULL OR event_time < held_out_at").drop("held_out_at")


def histories(events: DataFrame) -> DataFrame:
    """(user_id, product_pk, history): the strongest thing that a user did with a product."""
    did = lambda kind: F.count_if(F.col("event_type") == kind)
    history = (
        F.when(did("purchase") > 0, "bought")
        .when(did("cart") > 0, "carted")
        .when(did("view") > 1, "viewed again")
        .when(did("view") > 0, "viewed")
        .otherwise("removed")
    )
    return events.groupBy("user_id", "product_pk").agg(history.alias("history"))


@dataclass(frozen=True)
class Affinity:
    """Each product's share of purchases, the most popular products, and how much each history raises a product's chance."""

    shares: DataFrame
    popular: list[tuple[int, float]]
    lifts: dict[str, float]

    def lift(self, history: str) -> Column:
        known = F.create_map(*[F.lit(x) for pair in self.lifts.items() for x in pair])
        return F.coalesce(known[F.col(history)], F.lit(1.0))


def learn_affinity(events: DataFrame) -> Affinity:
    """Learn from de-duplicated ``events`` (user_id, product_pk, event_time, event_type)."""
    counts = events.groupBy("product_pk").agg((F.count_if(F.col("event_type") == "purchase") + LEAST_PURCHASES).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1.0
    shares = materialized(counts.select("product_pk", (F.col("n") / total).alias("share")), "product-shares")
    popular = [tuple(row) for row in shares.orderBy(F.desc("share"), "product_pk").limit(POPULAR).collect()]
    # One example per buyer, so the many events of one user can't outweigh everybody else.
    examples = last_purchases(events)
    known = before(events, examples).join(examples.select("user_id", "held_out_product_pk"), "user_id")
    seen = histories(known).join(shares, "product_pk").join(examples, "user_id")
    hit = F.col("product_pk") == F.col("held_out_product_pk")
    found = seen.groupBy("history").agg(F.count_if(hit).alias("hits"), F.sum("share").alias("expected")).collect()
    buyers = examples.count()
    unseen_hits, unseen = buyers - sum(r.hits for r in found), buyers - sum(r.expected for r in found)
    base = (unseen_hits + 1) / (max(unseen, 0) + 1)
    return Affinity(shares, popular, {r.history: (r.hits + 1) / (r.expected + 1) / base for r in found})


def likely_products(events: DataFrame, learned: Affinity, users: DataFrame, k: int = 10, again: bool = True) -> DataFrame:
    """For each of ``users`` (user_id), up to ``k`` products by chance: ``user_id, recommended`` (score and product_pk).

    Candidates are the user's own products and the ``POPULAR`` most popular
    ones, which go along as one short list rather than as rows for each user.
    With ``again`` false, products that the user bought are left out, and a user
    who bought nearly all popular ones may get fewer than ``k``.

    Events are taken in parts of about ``PART_EVENTS``, so that more events make
    more parts and not larger ones.
    """
    parts = events.count() // PART_EVENTS + 1
    own = histories(events.repartition(parts, "user_id", "product_pk")).join(broadcast_if_small(learned.shares), "product_pk")
    own = own.select("user_id", "product_pk", (F.col("share") * learned.lift("history")).alias("score"), "history")
    if not again:
        own = own.withColumn("score", F.when(F.col("history") != "bought", F.col("score")))
    own = own.repartition(parts, "user_id")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc_nulls_last("score"), "product_pk"))
    # Popular products that the user knows must not come a second time with the chance of an unknown one.
    listed = F.col("product_pk").isin([pk for pk, _ in learned.popular])
    entry = lambda score, pk: F.struct(score.alias("score"), (-pk).alias("order"), pk.alias("product_pk"))
    known = own.withColumn("_place", place).where((F.col("_place") <= k) | listed).groupBy("user_id").agg(F.collect_set(entry(F.col("score"), F.col("product_pk"))).alias("own"))
    none = F.array().cast("array<struct<score:double,order:bigint,product_pk:bigint>>")
    popular = F.array(*[entry(F.lit(float(share)), F.lit(pk).cast("bigint")) for pk, share in learned.popular]) if learned.popular else none
    mine = F.coalesce("own", none)
    fresh = F.filter(popular, lambda p: ~F.exists(mine, lambda o: o["product_pk"] == p["product_pk"]))
    ranked = F.sort_array(F.filter(F.concat(mine, fresh), lambda c: c["score"].isNotNull()), asc=False)
    return users.distinct().join(known, "user_id", "left").select("user_id", F.slice(ranked, 1, k).alias("recommended"))


def product_affinity_recs(events: DataFrame, k: int = 10) -> DataFrame:
    """Per user of ``events``, the ``k`` products they are likeliest to buy that they haven't bought yet."""
    events = materialized(events.select(*EVENTS), "affinity-events")
    found = likely_products(events, learn_affinity(events), events.select("user_id"), k, again=False)
    return found.select("user_id", F.posexplode("recommended").alias("_place", "_r")).select(
        "user_id", (F.col("_place") + 1).alias("rank"), "_r.product_pk", "_r.score"
    )


def grade_affinity(events: DataFrame, k: int = 10) -> DataFrame:
    """Every buyer's last purchase against ``k`` recommendations that were learned without it.

    Learning sees the events before the graded purchase of their user, and all
    events of users who never bought.
    """
    events = materialized(events.select(*EVENTS), "affinity-events")
    graded = materialized(last_purchases(events), "affinity-held-out")
    learning = materialized(before(events, graded), "affinity-learning")
    found = likely_products(learning, learn_affinity(learning), graded.select("user_id"), k)
    rows = graded.join(found, "user_id").select("user_id", "held_out_product_pk", F.col("recommended.product_pk").alias("recommended"))
    return rows.withColumn("hit", F.array_contains("recommended", F.col("held_out_product_pk")))


def hit_shares(events: DataFrame, grades: DataFrame, k: int = 10) -> DataFrame:
    """One row: graded users, their share of hits, and the share if everybody got the ``k`` products bought most before."""
    learning = before(events, last_purchases(events)).where(F.col("event_type") == "purchase")
    top = learning.groupBy("product_pk").count().orderBy(F.desc("count"), "product_pk").limit(k).collect()
    share = lambda hit: F.avg(hit.cast("double"))
    return grades.agg(
        F.count(F.lit(1)).alias("users"), share(F.col("hit")).alias("hits"),
        share(F.col("held_out_product_pk").isin([row.product_pk for row in top])).alias("baseline_hits"),
    )
