"""The property graph: node sets and edge sets as DataFrames.

Each node set is a DataFrame keyed by its id column with its properties; each
edge set is a DataFrame of (src, dst, properties) with the labels of both ends.
The graph is a view of the canonical model, so it needs no extra shuffle beyond
the distinct that makes each edge set a set, and that only for rows that could
be the same edge: shop events come de-duplicated, and few messages have several rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.model import ShopModel
from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.keys import keep_first
from marketlens.operators.reshape import unpivot_flags
from marketlens.plans.relational import BULK_COLUMNS, SUBJECT_COLUMNS, message_behaviors, message_sent
from marketlens.session import materialized

NODE_LABELS = ("user", "client", "campaign", "message", "product")
EDGE_TYPES = (
    "SENT_TO",
    "DO_BEHAVIOR",
    "BELONGS_TO",
    "FRIENDSHIP",
    "OWNS",
    "INTERACTED_WITH",
    "HAS_BULK_DETAILS",
    "HAS_SUBJECT_DETAILS",
    "HAS_TRIGGER_DETAILS",
)

#: Edge types whose ends come from other tables than their nodes, so that a node may be missing.
CHECKED_EDGES = EDGE_TYPES[:6]


@dataclass(frozen=True)
class NodeSet:
    label: str
    id_col: str
    frame: DataFrame


@dataclass(frozen=True)
class EdgeSet:
    edge_type: str
    start: str
    end: str
    src_col: str
    dst_col: str
    frame: DataFrame  # columns: src, dst, then properties


def node_sets(model: ShopModel) -> dict[str, NodeSet]:
    """The five node sets, each keyed by its id column with its properties."""
    alone, repeated = (rows.select("message_id", "campaign_id", "message_type", "channel", "row_ord") for rows in model.messages_apart)
    messages = alone.unionByName(keep_first(repeated, ["message_id"])).drop("row_ord")
    return {
        "user": NodeSet("user", "user_id", model.user_ids),
        "client": NodeSet("client", "client_id", model.client_registry.select("client_id", "first_purchase_date")),
        "campaign": NodeSet(
            "campaign", "campaign_pk", model.campaign_table.select("campaign_pk", "id", "campaign_type", "channel", "topic")
        ),
        "message": NodeSet("message", "message_id", messages),
        "product": NodeSet("product", "product_pk", model.product_documents),
    }


def _edge(
    df: DataFrame, src: str, dst: str, identity: list[str], details: list[str] | None = None, alone: DataFrame | None = None
) -> DataFrame:
    """One edge for each pair of ends and values of ``identity``.

    Rows that differ only in ``details`` are one edge; it takes its details from
    the row where they are largest, so that known values win over nulls. Rows of
    ``alone`` are further edges, of which no two can be the same.
    """
    ends = [F.col(src).alias("src"), F.col(dst).alias("dst")]
    if not details:
        return df.select(*ends, *identity).distinct()
    edges = df.groupBy(*ends, *identity).agg(F.max(F.struct(*details)).alias("_details"))
    edges = edges.select("src", "dst", *identity, *[F.col("_details")[c].alias(c) for c in details])
    return edges if alone is None else edges.unionByName(alone.select(*ends, *identity, *details))


def edge_sets(model: ShopModel) -> dict[str, EdgeSet]:
    """The nine edge sets with their end labels; each is a set of rows."""
    # An edge of a message that has one row comes from that row alone.
    alone, raw = model.messages_apart
    alone_sent, sent = (message_sent(rows, model.message_templates) for rows in (alone, raw))
    behaviours = message_behaviors(raw).join(raw.select("message_id", "client_id").distinct(), "message_id")
    alone_behaviours = unpivot_flags(
        alone.where("message_id IS NOT NULL"), ["message_id", "client_id"], schemas.BEHAVIOURS, schemas.BEHAVIOURS_WITH_LAST_TIME
    )
    campaigns = model.campaign_table.select(
        "campaign_pk", F.col("id").alias("campaign_id"), F.col("campaign_type").alias("message_type")
    )
    alone_belongs, belongs = (
        rows.withColumn("campaign_id", F.col("campaign_id").cast("bigint")).join(campaigns, ["campaign_id", "message_type"])
        for rows in (alone, raw)
    )
    events = model.event_documents.withColumnsRenamed({"user_id": "src", "product_pk": "dst"})
    owns = model.client_registry.where(F.col("user_id").isNotNull())
    kept = model.kept_campaigns
    return {
        "SENT_TO": EdgeSet(
            "SENT_TO", "message", "client", "message_id", "client_id",
            _edge(sent, "message_id", "client_id", ["sent_at"], ["email_provider", "platform"], alone_sent),
        ),
        "DO_BEHAVIOR": EdgeSet(
            "DO_BEHAVIOR", "client", "message", "client_id", "message_id",
            _edge(behaviours, "client_id", "message_id", ["type", "happened_first_time"], ["happened_last_time"], alone_behaviours),
        ),
        "BELONGS_TO": EdgeSet(
            "BELONGS_TO", "message", "campaign", "message_id", "campaign_pk",
            _edge(belongs, "message_id", "campaign_pk", ["created_at"], ["updated_at"], alone_belongs),
        ),
        "FRIENDSHIP": EdgeSet(
            "FRIENDSHIP", "user", "user", "friend1", "friend2", _edge(model.friend_pairs, "friend1", "friend2", [])
        ),
        "OWNS": EdgeSet("OWNS", "user", "client", "user_id", "client_id", _edge(owns, "user_id", "client_id", [])),
        "INTERACTED_WITH": EdgeSet(
            "INTERACTED_WITH", "user", "product", "user_id", "product_pk",
            events.select("src", "dst", "event_time", "event_type", "user_session", "price"),
        ),
        "HAS_BULK_DETAILS": EdgeSet(
            "HAS_BULK_DETAILS", "campaign", "campaign", "campaign_pk", "campaign_pk",
            _edge(kept.where(F.col("campaign_type") == "bulk"), "campaign_pk", "campaign_pk", list(BULK_COLUMNS)),
        ),
        "HAS_SUBJECT_DETAILS": EdgeSet(
            "HAS_SUBJECT_DETAILS", "campaign", "campaign", "campaign_pk", "campaign_pk",
            _edge(model.campaign_subjects, "campaign_pk", "campaign_pk", list(SUBJECT_COLUMNS)),
        ),
        "HAS_TRIGGER_DETAILS": EdgeSet(
            "HAS_TRIGGER_DETAILS", "campaign", "campaign", "campaign_pk", "campaign_pk",
            _edge(kept.where(F.col("campaign_type") == "trigger"), "campaign_pk", "campaign_pk", ["position"]),
        ),
    }


def graph_nodes(model: ShopModel) -> DataFrame:
    """(label, node_id) of every node, ids as text."""
    out = None
    for ns in node_sets(model).values():
        part = ns.frame.select(F.lit(ns.label).alias("label"), F.col(ns.id_col).cast("string").alias("node_id"))
        out = part if out is None else out.unionByName(part)
    return out


def _edge_rows(es: EdgeSet, label_col: str, label_value: F.Column, at: F.Column) -> DataFrame:
    return es.frame.select(
        F.lit(es.edge_type).alias("edge_type"),
        F.col("src").cast("string").alias("src"),
        F.col("dst").cast("string").alias("dst"),
        label_value.alias(label_col),
        at.alias("at"),
    )


def message_edges(model: ShopModel) -> DataFrame:
    """SENT_TO, DO_BEHAVIOR and BELONGS_TO as distinct (edge_type, src, dst, behaviour, at)."""
    es = edge_sets(model)
    none = F.lit(None).cast("string")
    parts = [
        _edge_rows(es["SENT_TO"], "behaviour", none, F.col("sent_at")),
        _edge_rows(es["DO_BEHAVIOR"], "behaviour", F.col("type"), F.col("happened_first_time")),
        _edge_rows(es["BELONGS_TO"], "behaviour", none, F.col("created_at")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def user_edges(model: ShopModel) -> DataFrame:
    """FRIENDSHIP, OWNS and INTERACTED_WITH as distinct (edge_type, src, dst, event_type, at)."""
    es = edge_sets(model)
    none_s, none_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    parts = [
        _edge_rows(es["FRIENDSHIP"], "event_type", none_s, none_t),
        _edge_rows(es["OWNS"], "event_type", none_s, none_t),
        _edge_rows(es["INTERACTED_WITH"], "event_type", F.col("event_type"), F.col("event_time")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def detail_edges(model: ShopModel) -> DataFrame:
    """(edge_type, campaign_pk) of the three self-loop detail edge sets."""
    es = edge_sets(model)
    out = None
    for name in ("HAS_BULK_DETAILS", "HAS_SUBJECT_DETAILS", "HAS_TRIGGER_DETAILS"):
        part = es[name].frame.select(F.lit(name).alias("edge_type"), F.col("src").cast("bigint").alias("campaign_pk"))
        out = part if out is None else out.unionByName(part)
    return out


def dangling_edges(model: ShopModel) -> DataFrame:
    """Distinct edges of the message and user edge sets whose start or end is not a node of its label."""
    nodes = {label: ns.frame.select(F.col(ns.id_col).alias("id")) for label, ns in node_sets(model).items()}
    edges = {name: es for name, es in edge_sets(model).items() if name in CHECKED_EDGES}
    ends = {name: materialized(es.frame.select("src", "dst").distinct(), f"ends-{name}") for name, es in edges.items()}
    return edges_without_nodes(nodes, {name: (es.start, es.end, ends[name]) for name, es in edges.items()})


def edges_without_nodes(nodes: dict[str, DataFrame], edges: dict[str, tuple[str, str, DataFrame]]) -> DataFrame:
    """Distinct (edge_type, src, dst, missing) of the edges that lack a node at their start, end or both.

    ``nodes`` has the ids (id) of each label; ``edges`` the labels of both ends
    and the edges (src, dst) of each type. The ids that edges name are compared
    with the nodes first, each once. Few should be missing, so the
    edges themselves needn't move.
    """
    named: dict[str, list[DataFrame]] = {}
    for start, end, frame in edges.values():
        named.setdefault(start, []).append(frame.select(F.col("src").cast("string").alias("id")))
        named.setdefault(end, []).append(frame.select(F.col("dst").cast("string").alias("id")))
    missing = {}
    for label, ids in named.items():
        known = nodes[label].select(F.col("id").cast("string").alias("id"))
        ids = reduce(DataFrame.unionByName, ids).where("id IS NOT NULL").distinct()
        missing[label] = broadcast_if_small(materialized(ids.join(known, "id", "left_anti"), f"missing-{label}"))
    out = []
    for name, (start, end, frame) in edges.items():
        ends = frame.select(F.col("src").cast("string").alias("src"), F.col("dst").cast("string").alias("dst"))
        lost = ends.join(missing[start].select(F.col("id").alias("src"), F.lit(True).alias("_s")), "src", "left")
        lost = lost.join(missing[end].select(F.col("id").alias("dst"), F.lit(True).alias("_e")), "dst", "left")
        no_start, no_end = F.col("src").isNull() | F.col("_s").isNotNull(), F.col("dst").isNull() | F.col("_e").isNotNull()
        what = F.when(no_start & no_end, "both").when(no_start, "start").when(no_end, "end").alias("missing")
        out.append(lost.where(no_start | no_end).select(F.lit(name).alias("edge_type"), "src", "dst", what).distinct())
    return reduce(DataFrame.unionByName, out)
