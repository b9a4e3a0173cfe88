"""Ready-to-run reports: each function reads the five raw tables from
``raw_dir`` and returns its result as a lazy DataFrame.

Jobs that write files put each run in a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``). Published models have one
lasting place there for each raw folder, where a new complete set takes over
from the one before.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import PublishedModel, ShopModel
from marketlens.operators.graph import adjacency, connected_components, within_hops
from marketlens.plans import affinity as AF
from marketlens.plans import approx as AP
from marketlens import schemas
from marketlens.plans import campaigns as C
from marketlens.plans import document_shapes as DS
from marketlens.plans import erasure as E
from marketlens.plans import graph as G
from marketlens.plans import jobs as J
from marketlens.plans import learn as L
from marketlens.plans import profile as P
from marketlens.plans import published as PB
from marketlens.plans import quality as Q
from marketlens.plans import recommend as RC
from marketlens.plans import search as S
from marketlens.plans import shopping as SH
from marketlens.plans.timing import run_time_stats as _run_time_stats
from marketlens.session import materialized, published_root, run_folder
from marketlens.sources.csv_exports import read_exports
from marketlens.streaming import clients as SC

USER_ID = 500000101
CAMPAIGN_ID = 1
KEYWORDS = "electronics.audio.headset"


def _model(spark: SparkSession, raw_dir: str) -> ShopModel:
    return ShopModel.from_dir(spark, raw_dir)


# --- relational model ---


def message_templates(spark, raw_dir):
    return _model(spark, raw_dir).message_templates


def message_sent(spark, raw_dir):
    return _model(spark, raw_dir).message_sent


def message_behaviors(spark, raw_dir):
    return _model(spark, raw_dir).message_behaviors


def campaign_table(spark, raw_dir):
    return _model(spark, raw_dir).campaign_table


def campaign_bulks(spark, raw_dir):
    return _model(spark, raw_dir).campaign_bulks


def campaign_subjects(spark, raw_dir):
    return _model(spark, raw_dir).campaign_subjects


def campaign_triggers(spark, raw_dir):
    return _model(spark, raw_dir).campaign_triggers


def relational_products(spark, raw_dir):
    return _model(spark, raw_dir).relational_products


def product_cards(spark, raw_dir):
    return _model(spark, raw_dir).product_cards


def relational_events(spark, raw_dir):
    return _model(spark, raw_dir).relational_events


def client_registry(spark, raw_dir):
    return _model(spark, raw_dir).client_registry


def friend_pairs(spark, raw_dir):
    return _model(spark, raw_dir).friend_pairs


def user_ids(spark, raw_dir):
    return _model(spark, raw_dir).user_ids


# --- documents and graph ---


def message_documents(spark, raw_dir):
    return _model(spark, raw_dir).message_documents


def product_documents(spark, raw_dir):
    return _model(spark, raw_dir).product_documents


def event_documents(spark, raw_dir):
    return _model(spark, raw_dir).event_documents


def user_documents(spark, raw_dir):
    return _model(spark, raw_dir).user_documents


def graph_nodes(spark, raw_dir):
    return G.graph_nodes(_model(spark, raw_dir))


def message_edges(spark, raw_dir):
    return G.message_edges(_model(spark, raw_dir))


def user_edges(spark, raw_dir):
    return G.user_edges(_model(spark, raw_dir))


def detail_edges(spark, raw_dir):
    return G.detail_edges(_model(spark, raw_dir))


def dangling_edges(spark, raw_dir):
    return G.dangling_edges(_model(spark, raw_dir))


# --- campaigns ---


def attributed_interactions(spark, raw_dir, days: int = C.DEFAULT_DAYS, as_of: dt.datetime = C.DEFAULT_AS_OF):
    return C.attributed_interactions(_model(spark, raw_dir), days, as_of)


def purchasing_users(spark, raw_dir):
    return C.purchasing_users(C.attributed_interactions(_model(spark, raw_dir)))


def friend_purchases(spark, raw_dir):
    m = _model(spark, raw_dir)
    return C.friend_purchases(C.purchasing_users(C.attributed_interactions(m)), m.friend_pairs)


def campaign_effectiveness(spark, raw_dir, days: int = C.DEFAULT_DAYS, as_of: dt.datetime = C.DEFAULT_AS_OF, k: int | None = C.DEFAULT_K):
    return C.campaign_effectiveness(_model(spark, raw_dir), days, as_of, k)


def campaign_effectiveness_corrected(
    spark, raw_dir, days: int = C.DEFAULT_DAYS, as_of: dt.datetime = C.DEFAULT_AS_OF, k: int | None = C.DEFAULT_K
):
    return C.campaign_effectiveness(_model(spark, raw_dir), days, as_of, k, corrected=True)


def social_conversion(spark, raw_dir, k: int | None = C.DEFAULT_K):
    return C.social_conversion(_model(spark, raw_dir), k)


def social_conversion_corrected(spark, raw_dir, k: int | None = C.DEFAULT_K):
    return C.social_conversion(_model(spark, raw_dir), k, corrected=True)


def post_campaign_purchases(spark, raw_dir, campaign_id: int = CAMPAIGN_ID):
    return C.post_campaign_purchases(_model(spark, raw_dir), campaign_id)


def post_campaign_purchases_all(spark, raw_dir):
    return C.post_campaign_purchases_all(_model(spark, raw_dir))


def campaign_funnel(spark, raw_dir):
    return C.campaign_funnel(_model(spark, raw_dir))


def campaign_revenue(spark, raw_dir, days: int = C.DEFAULT_DAYS):
    return SH.campaign_revenue(_model(spark, raw_dir), days)


def campaign_report(spark, raw_dir):
    """Effectiveness, purchases per product and post-campaign purchases as one long result."""
    m = _model(spark, raw_dir)
    null = {"campaign_id": "bigint", "campaign_type": "string", "product_pk": "bigint", "user_id": "int"}

    def part(name: str, df: DataFrame, value: str, cols: list[str]) -> DataFrame:
        return df.select(
            F.lit(name).alias("part"),
            *[(F.col(c) if c in cols else F.lit(None)).cast(t).alias(c) for c, t in null.items()],
            F.col(value).cast("double").alias("value"),
        )

    return (
        part("effectiveness", C.campaign_effectiveness(m), "conversion_rate", ["campaign_id", "campaign_type"])
        .unionByName(part("product_purchases", RC.product_purchase_counts(m), "total", ["product_pk"]))
        .unionByName(part("post_campaign", C.post_campaign_purchases(m, CAMPAIGN_ID), "purchased_products", ["user_id"]))
    )


# --- friends ---


def friend_adjacency(spark, raw_dir):
    return adjacency(_model(spark, raw_dir).friend_pairs)


def friends_within_hops(spark, raw_dir, user_id: int = USER_ID, max_hops: int = 3):
    return within_hops(adjacency(_model(spark, raw_dir).friend_pairs), user_id, max_hops)


def friend_communities(spark, raw_dir):
    labels = connected_components(adjacency(_model(spark, raw_dir).friend_pairs))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def friend_communities_sizes(spark, raw_dir):
    """How many friend communities there are of each size, and how many users they hold."""
    users = friend_communities(spark, raw_dir).groupBy(F.col("component_size").alias("community_size")).agg(F.count(F.lit(1)).alias("users"))
    return users.select("community_size", F.expr("users div community_size").alias("communities"), "users")


# --- shop behaviour ---


def products_bought_together(spark, raw_dir):
    return SH.products_bought_together(_model(spark, raw_dir))


def abandoned_carts(spark, raw_dir):
    return SH.abandoned_carts(_model(spark, raw_dir))


# --- recommendations ---


def friend_purchase_recs(spark, raw_dir, user_id: int = USER_ID, k: int = RC.DEFAULT_K):
    return RC.friend_purchase_recs(_model(spark, raw_dir), user_id, k)


def friend_purchase_recs_all_users(spark, raw_dir, k: int = RC.DEFAULT_K):
    return RC.friend_purchase_recs_all_users(_model(spark, raw_dir), k)


def session_views(spark, raw_dir, user_id: int = USER_ID, user_session: str | None = None):
    return RC.session_views(_model(spark, raw_dir), user_id, user_session)


def friend_interest_recs(spark, raw_dir, user_id: int = USER_ID, k: int = RC.DEFAULT_K):
    return RC.friend_interest_recs(_model(spark, raw_dir), user_id, k)


def friend_interest_recs_all_users(spark, raw_dir, k: int = RC.DEFAULT_K):
    return RC.friend_interest_recs_all_users(_model(spark, raw_dir), k)


def product_purchase_counts(spark, raw_dir):
    return RC.product_purchase_counts(_model(spark, raw_dir))


def friends_of(spark, raw_dir, user_id: int = USER_ID):
    return RC.friends_of(_model(spark, raw_dir), user_id)


def user_product_views(spark, raw_dir, user_id: int = USER_ID):
    return RC.user_product_views(_model(spark, raw_dir), user_id)


def user_product_views_all_users(spark, raw_dir):
    return RC.user_product_views_all_users(_model(spark, raw_dir))


def recommendation_signals(spark, raw_dir, user_id: int = USER_ID):
    return RC.recommendation_signals(_model(spark, raw_dir), user_id)


# --- search ---


def product_text_index(spark, raw_dir):
    return S.product_text_index(_model(spark, raw_dir))


def match_products(spark, raw_dir, code: str = KEYWORDS):
    return S.match_products(_model(spark, raw_dir), code)


def match_products_by_terms(
    spark, raw_dir, all_of: str = "electronics", any_of: str = "headset speaker camera", none_of: str = "action"
):
    return S.match_products_by_terms(_model(spark, raw_dir), all_of, any_of, none_of)


def search_any(spark, raw_dir, keywords: str = KEYWORDS):
    return S.search_any(_model(spark, raw_dir), keywords)


def search_bm25(spark, raw_dir, keywords: str = KEYWORDS):
    return S.search_bm25(_model(spark, raw_dir), keywords)


def full_text_search(spark, raw_dir, keywords: str = KEYWORDS):
    return S.full_text_search(_model(spark, raw_dir), keywords)


# --- profiling and quality ---


def raw_schema_report(spark, raw_dir):
    return P.raw_schema_report(spark, raw_dir)


def campaign_value_counts(spark, raw_dir):
    return P.campaign_value_counts(_model(spark, raw_dir))


def category_value_counts(spark, raw_dir):
    return P.category_value_counts(_model(spark, raw_dir))


def subtype_column_leaks(spark, raw_dir):
    return P.subtype_column_leaks(_model(spark, raw_dir))


def multi_behavior_messages(spark, raw_dir):
    return P.multi_behavior_messages(_model(spark, raw_dir))


def client_attribute_conflicts(spark, raw_dir):
    return P.client_attribute_conflicts(_model(spark, raw_dir))


def table_shapes(spark, raw_dir):
    return P.table_shapes(spark, raw_dir, _model(spark, raw_dir))


def duplicate_keys(spark, raw_dir):
    return Q.duplicate_keys(_model(spark, raw_dir).relational_tables())


def missing_required(spark, raw_dir):
    return Q.missing_required(_model(spark, raw_dir).relational_tables())


def orphan_references(spark, raw_dir):
    return Q.orphan_references(_model(spark, raw_dir).relational_tables())


def domain_violations(spark, raw_dir):
    return Q.domain_violations(_model(spark, raw_dir))


def type_violations(spark, raw_dir):
    return Q.type_violations(_model(spark, raw_dir))


# Model tables that several checks read and that take several shuffles to build.
AUDIT_WRITTEN = ("events",)


def data_quality_audit(spark, raw_dir, action: str = "warn"):
    """The audit report, written as a table in a fresh run folder and read from there.

    Each check reads its tables several times (once per key, reference and
    not-null rule), so the events table is written once first and the checks
    read the written copy instead of rebuilding it from the raw inputs.
    """
    model = _model(spark, raw_dir)
    tables = model.relational_tables()
    for name in AUDIT_WRITTEN:
        tables[name] = materialized(tables[name], f"audit_{name}")
    return Q.data_quality_audit(model, f"{run_folder(spark, 'data_quality_audit')}/report", action, tables=tables)


def device_owner_conflicts(spark, raw_dir):
    return Q.device_owner_conflicts(_model(spark, raw_dir))


# --- whole jobs ---


def load_relational_model(spark, raw_dir):
    counts, _ = J.load_relational_model(spark, _model(spark, raw_dir), published_root(spark, "relational", raw_dir))
    return counts


def ask_published_model(
    spark,
    raw_dir,
    user_id: int = USER_ID,
    code: str = KEYWORDS,
    days: int = C.DEFAULT_DAYS,
    as_of: dt.datetime = C.DEFAULT_AS_OF,
    k: int = C.DEFAULT_K,
):
    """Publish the relational model, then answer campaign, recommendation and search questions from it alone.

    To ask again without publishing, use ``published_answers``.
    """
    load_relational_model(spark, raw_dir)
    return published_answers(spark, raw_dir, user_id, code, days, as_of, k)


def published_answers(spark, raw_dir, *question, **arguments):
    """Answers from the newest complete set that was published for ``raw_dir``; see ``marketlens.plans.published.ask``."""
    return PB.ask(PublishedModel.newest(spark, published_root(spark, "relational", raw_dir)), *question, **arguments)


def load_csv_exports(spark, folder: str, files: dict[str, str] | None = None):
    """Publish the relational model from the CSV exports in ``folder`` and describe each column that was read."""
    contents, _ = J.load_csv_exports(spark, read_exports(spark, folder, files), published_root(spark, "relational", folder))
    return contents


def load_document_model(spark, raw_dir):
    counts, _ = J.load_document_model(spark, _model(spark, raw_dir), published_root(spark, "document", raw_dir))
    return counts


def load_graph_model(spark, raw_dir):
    counts, _ = J.load_graph_model(spark, _model(spark, raw_dir), published_root(spark, "graph", raw_dir))
    return counts


def erase_user(spark, raw_dir, user_id: int = USER_ID):
    """Publish all three models without one person, and report what each of their sets lost."""
    roots = {model: published_root(spark, model, raw_dir) for model in ("relational", "document", "graph")}
    return E.erase_user(spark, _model(spark, raw_dir), user_id, roots)


def documents_round_trip(spark, raw_dir):
    return J.documents_round_trip(spark, _model(spark, raw_dir), run_folder(spark, "documents_round_trip"))


def document_shape_violations(spark, raw_dir):
    """Write the document model, then validate every written document against its collection's shape."""
    _, version = J.load_document_model(spark, _model(spark, raw_dir), published_root(spark, "document", raw_dir))
    return DS.document_shape_violations(spark, {name: f"{version}/{name}" for name in schemas.DOCUMENTS})


def graph_round_trip(spark, raw_dir):
    return J.graph_round_trip(spark, _model(spark, raw_dir), run_folder(spark, "graph_round_trip"))


def cascade_delete_campaigns(spark, raw_dir, channel: str = "sms"):
    return J.cascade_delete_campaigns(spark, _model(spark, raw_dir), run_folder(spark, "cascade_delete"), channel)


def write_clustered_events(spark, raw_dir, user_id: int = USER_ID):
    path = J.write_clustered_events(spark, _model(spark, raw_dir), run_folder(spark, "clustered_events"))
    return J.lookup_user_events(spark, path, user_id)


def merge_clients_incremental(spark, raw_dir, batch_rows: int = 2000):
    """Apply sends and first purchases in row_ord batches to a fresh clients table; return the final table."""
    m = _model(spark, raw_dir)
    root = run_folder(spark, "clients_incremental")
    SC.merge_in_batches(spark, m.messages, m.first_purchases, root, batch_rows)
    return SC.clients_view(SC.read_state(spark, root))


# --- approximate and learned ---


def approx_campaign_audience(spark, raw_dir):
    return AP.approx_campaign_audience(_model(spark, raw_dir))


def behaviour_delay_quantiles(spark, raw_dir):
    return AP.behaviour_delay_quantiles(_model(spark, raw_dir))


def approx_top_viewed_products(spark, raw_dir):
    return AP.approx_top_viewed_products(_model(spark, raw_dir))


def purchase_propensity(spark, raw_dir):
    return L.purchase_propensity(_model(spark, raw_dir))


def product_affinity_recs(spark, raw_dir):
    return AF.product_affinity_recs(_model(spark, raw_dir).event_documents)


def product_affinity_recs_eval(spark, raw_dir, k: int = 10):
    """Each buyer's last purchase against recommendations learned without it.

    The grades are written to a fresh run folder and read from there; beside them lies
    ``hit_shares``, the share of hits and that of recommending the same best sellers to everybody.
    """
    events, folder = _model(spark, raw_dir).event_documents, run_folder(spark, "affinity_grades")
    AF.grade_affinity(events, k).write.parquet(f"{folder}/grades")
    grades = spark.read.parquet(f"{folder}/grades")
    AF.hit_shares(events, grades, k).write.parquet(f"{folder}/hit_shares")
    return grades


def run_time_stats(spark, raw_dir, runs: int = 3):
    """Timing report of the flagship and the recommendation and search questions."""
    return _run_time_stats(
        spark,
        {
            "campaign_effectiveness": lambda: campaign_effectiveness(spark, raw_dir),
            "friend_purchase_recs": lambda: friend_purchase_recs(spark, raw_dir),
            "session_views": lambda: session_views(spark, raw_dir),
            "friend_interest_recs": lambda: friend_interest_recs(spark, raw_dir),
            "full_text_search": lambda: full_text_search(spark, raw_dir),
        },
        runs=runs,
        clock=time.perf_counter,
    )
