"""Whole jobs: publish the relational, document and graph models, check that
written files load back unchanged, lay out events for user lookups, and delete
campaigns with everything that depends on them.

Jobs take their output root as an argument and write each run into a fresh
version folder (see ``marketlens.sources.publish``), so a rerun, or a rerun
after a stop, never mixes old and new files and never deletes anything.
Tables that later tables are built from are written first and read back, which
cuts the lineage and keeps executors from recomputing them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.model import RELATIONAL, ShopModel
from marketlens.plans import graph as G
from marketlens.plans import quality as Q
from marketlens.plans.profile import column_contents
from marketlens.sources import documents as docs_io
from marketlens.sources import graph_files as graph_io
from marketlens.sources.csv_exports import Export
from marketlens.sources.publish import counts_frame, publish, read_parquet, write_parquet
from marketlens.session import materialized, new_run_id

class ReadBackError(RuntimeError):
    """Raised when written files don't hold what they were written from."""


def load_relational_model(
    spark: SparkSession, model: ShopModel, root: str, reports: dict[str, DataFrame] | None = None
) -> tuple[DataFrame, str]:
    """Write the thirteen model tables and the audit report as one version under ``root``.

    Returns (table_name, row_count) per model table and the version path. The
    constraint audit runs with action 'warn': violations are reported in the
    ``data_quality_audit`` table of the same version and never stop the job.
    Further ``reports`` are written beside it.
    """

    def audit(version: str) -> None:
        tables = {name: read_parquet(spark, f"{version}/{name}") for name in RELATIONAL}
        Q.data_quality_audit(model, f"{version}/_reports/data_quality_audit", "warn", tables=tables)
        for name, report in (reports or {}).items():
            write_parquet(report, f"{version}/_reports/{name}")

    version, counts = publish(spark, model.relational_tables(), root, check=audit)
    return counts_frame(spark, counts, "table_name"), version


def load_csv_exports(spark: SparkSession, exports: dict[str, Export], root: str) -> tuple[DataFrame, str]:
    """Publish the relational model of exported CSV tables under ``root`` and describe what was read.

    Returns the contents of each raw column (``profile.column_contents``) and
    the version path. Values that fit no type are listed in the version's
    ``unfit_values`` report.
    """
    tables = {name: export.rows for name, export in exports.items()}
    unfit = _union([export.unfit.select(F.lit(name).alias("table_name"), "*") for name, export in exports.items()])
    _, version = load_relational_model(spark, ShopModel(**tables), root, {"unfit_values": unfit})
    return _union([column_contents(df, name) for name, df in tables.items()]), version


def _row_text(df: DataFrame, texts: tuple[str, ...] = ()) -> Column:
    """Each row as JSON, with the columns ``texts`` as text."""
    columns = [F.col(f"`{c}`").cast("string").alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns]
    return F.to_json(F.struct(*columns), {"timestampFormat": docs_io.ISO_TIMESTAMP})


def _contents(df: DataFrame, texts: tuple[str, ...] = ()) -> list[Column]:
    """What equal rows have in common in any order: their number, and the sum of their digests."""
    digests = F.sum(F.xxhash64(_row_text(df, texts)).cast("decimal(38,0)"))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(digests, F.lit(0).cast("decimal(38,0)")).alias("digests")]


class Noted:
    """A table whose contents are noted while it is written, so that they needn't be built again to be compared.

    Write ``rows``, once. The columns ``texts`` are read back as text.
    """

    def __init__(self, built: DataFrame, texts: tuple[str, ...] = ()) -> None:
        self.built, self.texts, self._noted = built, texts, Observation()
        self.rows = built.observe(self._noted, *_contents(built, texts))

    def compared(self, back: DataFrame) -> tuple[int, int, int]:
        """``compare`` with what was read back; rows are only matched one by one if the contents differ."""
        found, noted = back.agg(*_contents(back)).first(), self._noted.get
        if (found.rows, found.digests) == (noted["rows"], noted["digests"]):
            return found.rows, found.rows, 0
        return tuple(compare(self.built.withColumns({c: F.col(c).cast("string") for c in self.texts}), back).first())


def compare(built: DataFrame, back: DataFrame) -> DataFrame:
    """One row: ``rows_written, rows_read`` and ``mismatched``, the rows of either side without an equal partner.

    Repeated rows pair off one to one. Both sides are counted in a single aggregation, by a digest
    of each row as JSON, so that whole rows are never shuffled.
    """
    sides = built.withColumn("_written", F.lit(1)).unionByName(back.withColumn("_written", F.lit(0)))
    counts = sides.groupBy(F.unhex(F.md5(_row_text(built))).alias("_row")).agg(F.sum("_written").alias("_w"), F.sum(1 - F.col("_written")).alias("_r"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    return counts.agg(
        total(F.col("_w"), "rows_written"), total(F.col("_r"), "rows_read"), total(F.abs(F.col("_w") - F.col("_r")), "mismatched")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _refuse_mismatches(report: DataFrame, path: str) -> None:
    """Write the comparison of a version's files with what was built, then raise if they differ."""
    write_parquet(report, path)
    if read_parquet(report.sparkSession, path).where("mismatched > 0").count():
        raise ReadBackError(f"written files differ from the built model; see {path}")


def _compare_documents(spark: SparkSession, written: dict[str, Noted], version: str) -> DataFrame:
    found = []
    for name, own in written.items():
        back = docs_io.read_documents(spark, f"{version}/{name}", schemas.DOCUMENTS[name]).select(*own.built.columns)
        found.append((name, *own.compared(back)))
    return spark.createDataFrame(found, "collection string, rows_written bigint, rows_read bigint, mismatched bigint")


def load_document_model(spark: SparkSession, model: ShopModel, root: str) -> tuple[DataFrame, str]:
    """Write the six document collections as JSON folders of one version under ``root``.

    The version counts only once its documents, read back, equal the built ones;
    otherwise ReadBackError is raised and readers keep the version before.
    """
    written = {name: Noted(df) for name, df in model.document_collections().items()}
    version, counts = publish(
        spark,
        {name: own.rows for name, own in written.items()},
        root,
        writer=docs_io.write_documents,
        reader=lambda s, p: s.read.text(p),
        check=lambda v: _refuse_mismatches(_compare_documents(spark, written, v), f"{v}/_reports/documents_round_trip"),
    )
    return counts_frame(spark, counts, "collection"), version


def documents_round_trip(spark: SparkSession, model: ShopModel, root: str) -> DataFrame:
    """Write every collection to a fresh folder, read it back with its schema, compare."""
    written = {name: Noted(df) for name, df in model.document_collections().items()}
    version = f"{root.rstrip('/')}/v-{new_run_id()}"
    for name, own in written.items():
        docs_io.write_documents(own.rows, f"{version}/{name}")
    return _compare_documents(spark, written, version)


@dataclass(frozen=True)
class GraphFrame:
    """One node or edge set, its id columns, and the label of the nodes that each of them names."""

    kind: str
    ids: tuple[str, ...]
    labels: tuple[str, ...]
    frame: DataFrame
    with_headers: Callable[[DataFrame], DataFrame]


def graph_frames(model: ShopModel, keep: Callable[[DataFrame, str], DataFrame] = materialized) -> dict[str, GraphFrame]:
    """The five node and nine edge sets by label or type, each written once unless ``keep`` does otherwise."""
    frames = {}
    for label, ns in G.node_sets(model).items():
        headers = partial(graph_io.node_frame, id_col=ns.id_col, label=label)
        frames[label] = GraphFrame("node", (ns.id_col,), (label,), keep(ns.frame, f"graph-{label}"), headers)
    for etype, es in G.edge_sets(model).items():
        names = {"edge_type": etype, "start": es.start, "end": es.end, "src_name": es.src_col, "dst_name": es.dst_col}
        frame = keep(es.frame, f"graph-{etype}")
        frames[etype] = GraphFrame("edge", ("src", "dst"), (es.start, es.end), frame, partial(graph_io.edge_frame, **names))
    return frames


def _noted_graph(model: ShopModel) -> tuple[dict[str, GraphFrame], dict[str, Noted]]:
    """The node and edge sets, each to be written once as it is built; ids are read back as text."""
    frames = graph_frames(model, keep=lambda frame, _: frame)
    return frames, {name: Noted(own.frame, own.ids) for name, own in frames.items()}


def _compare_graph(spark: SparkSession, written: dict[str, Noted], version: str) -> DataFrame:
    found = []
    for name, own in written.items():
        back, _ = graph_io.load_graph_csv(spark, f"{version}/{name}")
        found.append((name, *own.compared(back.select(*own.built.columns))))
    return spark.createDataFrame(found, "name string, rows_written bigint, rows_read bigint, mismatched bigint")


def load_graph_model(spark: SparkSession, model: ShopModel, root: str) -> tuple[DataFrame, str]:
    """Write 5 node and 9 edge CSV folders with bulk-import headers and the dangling-edge report.

    As for the documents, the version counts only once its files read back as they were built.
    """
    frames, written = _noted_graph(model)

    def check(version: str) -> None:
        files = {name: graph_io.load_graph_csv(spark, f"{version}/{name}")[0] for name in frames}
        nodes = {name: files[name].select(F.col(own.ids[0]).alias("id")) for name, own in frames.items() if own.kind == "node"}
        edges = {name: (*frames[name].labels, files[name].select("src", "dst")) for name in G.CHECKED_EDGES}
        write_parquet(G.edges_without_nodes(nodes, edges), f"{version}/_reports/dangling_edges")
        _refuse_mismatches(_compare_graph(spark, written, version), f"{version}/_reports/graph_round_trip")

    version, counts = publish(
        spark,
        {name: own.with_headers(written[name].rows) for name, own in frames.items()},
        root,
        writer=graph_io.write_graph_csv,
        reader=lambda s, p: graph_io.load_graph_csv(s, p)[0],
        check=check,
    )
    kinds = {name: own.kind for name, own in frames.items()}
    return counts_frame(spark, counts, "name", extra={"kind": kinds}).select("name", "kind", "row_count"), version


def graph_round_trip(spark: SparkSession, model: ShopModel, root: str) -> DataFrame:
    """Write every node and edge set, load it back from its header markers, compare."""
    frames, written = _noted_graph(model)
    version = f"{root.rstrip('/')}/v-{new_run_id()}"
    for name, own in frames.items():
        graph_io.write_graph_csv(own.with_headers(written[name].rows), f"{version}/{name}")
    return _compare_graph(spark, written, version)


def cascade_delete_campaigns(spark: SparkSession, model: ShopModel, root: str, channel: str = "sms") -> DataFrame:
    """Delete campaigns of a channel and their dependants; write the reduced model as new tables.

    Deleted: the campaigns, their bulk, subject and trigger rows, templates that
    named a deleted campaign and no remaining one, sends of deleted templates,
    and behaviours whose message id has no send left. Rows that were orphans
    before stay. The original tables are left intact.
    """
    campaigns = model.campaign_table
    doomed = campaigns.where(F.col("channel") == channel)
    remaining = campaigns.join(doomed.select("campaign_pk"), "campaign_pk", "left_anti")

    def after_subtype(df: DataFrame) -> DataFrame:
        return df.join(doomed.select("campaign_pk"), "campaign_pk", "left_anti")

    templates = model.message_templates
    doomed_keys = doomed.select(F.col("id").alias("campaign_id"), F.col("campaign_type").alias("message_type")).distinct()
    kept_keys = remaining.select(F.col("id").alias("campaign_id"), F.col("campaign_type").alias("message_type")).distinct()
    t = templates.withColumn("_cid", F.col("campaign_id").cast("bigint"))
    dropped_templates = (
        t.join(doomed_keys.withColumnRenamed("campaign_id", "_cid"), ["_cid", "message_type"], "left_semi")
        .join(kept_keys.withColumnRenamed("campaign_id", "_cid"), ["_cid", "message_type"], "left_anti")
        .select("id")
    )
    templates_after = templates.join(dropped_templates, "id", "left_anti")
    sent_after = model.message_sent.join(dropped_templates, "id", "left_anti")
    lost_ids = (
        model.message_sent.select("message_id").distinct().join(sent_after.select("message_id").distinct(), "message_id", "left_anti")
    )
    behaviours_after = model.message_behaviors.join(lost_ids, "message_id", "left_anti")
    before = {
        "campaigns": campaigns,
        "campaign_bulks": model.campaign_bulks,
        "campaign_subjects": model.campaign_subjects,
        "campaign_triggers": model.campaign_triggers,
        "messages": templates,
        "message_sent": model.message_sent,
        "message_behaviors": model.message_behaviors,
    }
    after = {
        "campaigns": remaining,
        "campaign_bulks": after_subtype(model.campaign_bulks),
        "campaign_subjects": after_subtype(model.campaign_subjects),
        "campaign_triggers": after_subtype(model.campaign_triggers),
        "messages": templates_after,
        "message_sent": sent_after,
        "message_behaviors": behaviours_after,
    }
    _, counts_after = publish(spark, after, root)
    parts = []
    for name, df in before.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_before")).select(
                F.lit(name).alias("table_name"), "rows_before", F.lit(counts_after[name]).cast("bigint").alias("rows_after")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_clustered_events(spark: SparkSession, model: ShopModel, root: str, files_per_range: int = 1,
                           ranges: int | None = None) -> str:
    """Write relational events range-partitioned by user and sorted by (user_id, event_time).

    Range partitioning splits a user holding many rows over several files
    (the sampled boundaries may fall inside one user's rows), while each file
    covers a narrow user range, so a lookup of one user reads few files:
    Parquet min/max statistics on user_id let the scan skip the rest.
    """
    path = f"{root.rstrip('/')}/v-{new_run_id()}/events"
    events = model.relational_events
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        events.repartitionByRange(n, "user_id", "event_time")
        .sortWithinPartitions("user_id", "event_time")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return path


def lookup_user_events(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    """The clustered events of one user; the filter is pushed into the Parquet scan."""
    return spark.read.parquet(path).where(F.col("user_id") == user_id)
