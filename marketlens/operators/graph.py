"""Graph operators over edge DataFrames: undirected adjacency, bounded
breadth-first traversal, connected components and the best items of neighbours.

Traversals are iterated equi-joins; each round's frontier is a DataFrame, and
long loops cut their lineage by writing each round under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.keys import top_k_per_group
from marketlens.session import materialized, written_once

#: Rows that one neighbour may bring to all its neighbours together; those that would bring more are ranked once for them.
CROWD = 100_000


def adjacency(pairs: DataFrame, a: str = "friend1", b: str = "friend2") -> DataFrame:
    """Both directions of every stored pair as (user_id, friend_id); a self-pair gives one row.

    A union of two projections rather than an OR join, which would plan as a
    nested loop.
    """
    forward = pairs.select(F.col(a).alias("user_id"), F.col(b).alias("friend_id"))
    backward = pairs.select(F.col(b).alias("user_id"), F.col(a).alias("friend_id"))
    return forward.unionByName(backward).distinct()


def within_hops(adj: DataFrame, start: int, max_hops: int) -> DataFrame:
    """Users reachable from ``start`` by 1..max_hops edges, with the shortest distance.

    Breadth-first: each round joins the new frontier with the adjacency and
    removes users already reached (anti join), so every user enters once.
    """
    spark = adj.sparkSession
    edges = adj.where(F.col("user_id") != F.col("friend_id"))
    reached = spark.createDataFrame([(int(start), 0)], "user_id int, hops int")
    frontier = reached.select("user_id")
    for hop in range(1, max_hops + 1):
        nxt = (
            frontier.join(edges, "user_id")
            .select(F.col("friend_id").alias("user_id"))
            .distinct()
            .join(reached.select("user_id"), "user_id", "left_anti")
        )
        reached = reached.unionByName(nxt.withColumn("hops", F.lit(hop)))
        frontier = nxt
    return reached.where(F.col("hops") > 0)


def _grown_stars(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every vertex to the smallest vertex of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hung_stars(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them. Edges run from larger to smaller."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    siblings = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    return siblings.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(adj: DataFrame) -> DataFrame:
    """Label every vertex of ``adj`` (user_id, friend_id) with the smallest vertex id of its component.

    Alternating star contraction: each round hangs neighbourhoods onto their
    smallest vertex, first the larger neighbours and then the smaller ones,
    until every component is one star around its minimum. The number of rounds
    grows with the logarithm of the graph, whatever its diameter and the order
    of the ids, and the loop ends only when a round changes no edge. Minima are
    combined in the map tasks, so a vertex with very many neighbours is never
    gathered in one place. Each round is written once to the shared checkpoint
    folder and read from there. Returns (vertex, component).
    """
    vertices = adj.select(F.col("user_id").alias("vertex")).union(adj.select("friend_id")).where("vertex IS NOT NULL").distinct()
    larger, smaller = F.greatest("user_id", "friend_id").alias("u"), F.least("user_id", "friend_id").alias("v")
    edges = adj.where(F.col("user_id") != F.col("friend_id")).select(larger, smaller).distinct()
    edges, before = written_once(edges, "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = written_once(_hung_stars(_grown_stars(edges)), "components")
    stars = edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return vertices.join(stars, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))


def top_of_neighbours(edges: DataFrame, counts: DataFrame, k: int, crowd: int = CROWD) -> DataFrame:
    """For each user, the ``k`` items with the highest sum of ``n`` over their friends: ``user_id, item, score, rank``.

    ``edges`` has (user_id, friend_id), ``counts`` (friend_id, item, n) with an
    item once a friend and no negative n; equal scores rank by item. A friend
    with many items and many friends would bring all its items to each of them. Where that
    is more than ``crowd`` rows, the sums over such friends are taken once for
    every set of them that users have in common. Besides the items of their
    other friends, only the best ``k`` of that set can be among a user's best.
    """
    edges, counts = materialized(edges, "neighbours"), materialized(counts, "neighbour-items")
    degrees = edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("_users"))
    items = counts.groupBy("friend_id").agg(F.count(F.lit(1)).alias("_items"))
    busy = degrees.join(items, "friend_id").where(F.col("_users") * F.col("_items") > crowd).select("friend_id")
    busy = broadcast_if_small(materialized(busy, "busy-neighbours"))

    circles = edges.join(busy, "friend_id", "left_semi").groupBy(F.col("user_id").alias("_user"))
    circles = materialized(circles.agg(F.sort_array(F.collect_list("friend_id")).alias("circle")), "circles")
    members = circles.select("circle").distinct().select("circle", F.explode("circle").alias("friend_id"))
    shared = members.join(counts.join(busy, "friend_id", "left_semi"), "friend_id").groupBy("circle", "item")
    shared = materialized(shared.agg(F.sum("n").alias("_shared")), "circle-items")
    best = top_k_per_group(shared, ["circle"], [F.desc("_shared"), F.col("item")], k).select("circle", "item")

    own = edges.join(counts.join(busy, "friend_id", "left_anti"), "friend_id").select("user_id", "item", "n")
    candidates = circles.join(best, "circle").select(F.col("_user").alias("user_id"), "item", F.lit(0).cast("bigint").alias("n"))
    scored = own.unionByName(candidates).groupBy("user_id", "item").agg(F.sum("n").alias("_own"))
    scored = scored.join(broadcast_if_small(circles), F.col("user_id").eqNullSafe(F.col("_user")), "left").join(shared, ["circle", "item"], "left")
    scored = scored.select("user_id", "item", (F.col("_own") + F.coalesce("_shared", F.lit(0))).alias("score"))
    return top_k_per_group(scored, ["user_id"], [F.desc("score"), F.col("item")], k)
