"""Data-quality checks of the raw inputs and the relational model.

The source databases reject bad rows at load time; here each constraint is a
query that returns its violations, and the audit turns them into one count per
rule. Every check is an aggregation or an anti join, so it runs distributed and
returns small results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scalar import is_canonical_uuid, repair_uuid
from marketlens.model import ShopModel

# Primary and unique keys of each model table.
KEYS = (
    ("products", ("product_pk",)),
    ("products", ("product_id", "category_id")),
    ("product_cards", ("product_card_pk",)),
    ("product_cards", ("brand", "product_pk")),
    ("users", ("user_id",)),
    ("events", ("event_id",)),
    ("events", ("user_id", "event_time", "product_card_pk")),
    ("campaigns", ("campaign_pk",)),
    ("campaigns", ("id", "campaign_type")),
    ("messages", ("id",)),
    ("messages", ("campaign_id", "message_type", "channel")),
    ("clients", ("client_id",)),
    ("friends", ("friend1", "friend2")),
    ("campaign_bulks", ("campaign_pk",)),
    ("campaign_subjects", ("campaign_pk",)),
    ("campaign_triggers", ("campaign_pk",)),
    ("message_sent", ("message_id",)),
    ("message_behaviors", ("message_id", "type")),
)

# Columns that may not be null, by model table.
REQUIRED = (
    ("products", ("product_pk", "product_id", "category_id")),
    ("product_cards", ("product_card_pk", "product_pk")),
    ("users", ("user_id",)),
    ("events", ("event_id", "product_card_pk", "user_id", "event_time", "event_type", "user_session", "price")),
    ("campaigns", ("campaign_pk", "id", "campaign_type", "channel")),
    ("messages", ("id", "campaign_id", "message_type", "channel", "created_at", "updated_at")),
    ("clients", ("client_id",)),
    ("friends", ("friend1", "friend2")),
    ("campaign_bulks", ("campaign_pk", "started_at", "total_count", "warmup_mode", "ab_test")),
    (
        "campaign_subjects",
        (
            "campaign_pk",
            "subject_length",
            "subject_with_personalization",
            "subject_with_deadline",
            "subject_with_emoji",
            "subject_with_bonuses",
            "subject_with_discount",
            "subject_with_saleout",
        ),
    ),
    ("campaign_triggers", ("campaign_pk", "position")),
    ("message_sent", ("message_id", "id", "client_id", "sent_at")),
    ("message_behaviors", ("message_id", "type", "happened_first_time")),
)

# Foreign keys: (child table, child columns, parent table, parent columns).
REFERENCES = (
    ("product_cards", ("product_pk",), "products", ("product_pk",)),
    ("events", ("product_card_pk",), "product_cards", ("product_card_pk",)),
    ("events", ("user_id",), "users", ("user_id",)),
    ("messages", ("campaign_id", "message_type"), "campaigns", ("id", "campaign_type")),
    ("friends", ("friend1",), "users", ("user_id",)),
    ("friends", ("friend2",), "users", ("user_id",)),
    ("campaign_bulks", ("campaign_pk",), "campaigns", ("campaign_pk",)),
    ("campaign_subjects", ("campaign_pk",), "campaigns", ("campaign_pk",)),
    ("campaign_triggers", ("campaign_pk",), "campaigns", ("campaign_pk",)),
    ("message_sent", ("client_id",), "clients", ("client_id",)),
    ("message_sent", ("id",), "messages", ("id",)),
    ("message_behaviors", ("message_id",), "message_sent", ("message_id",)),
)

CAMPAIGN_TYPES = ("bulk", "trigger", "transactional")
TYPE_MAX_LEN = 52
CHANNEL_MAX_LEN = 48
DOMAIN_RULES = (("campaigns", "campaign_type"), ("campaigns", "channel"), ("messages", "message_type"), ("messages", "channel"))
TYPE_RULES = (("messages", "message_id"), ("shop_events", "user_session"), ("messages", "client_id"))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_present(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Surplus rows of a key: rows with no null key part minus their distinct key values."""
    return (
        df.where(_all_present(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
    )


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            check_unique(tables[t], k).select(F.lit(t).alias("table_name"), F.lit(",".join(k)).alias("rule"), "violations")
            for t, k in KEYS
        ]
    )


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(rule, violations): nulls per column, in one aggregation over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) as (rule, violations)")


def missing_required(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            check_not_null(tables[t], cols).select(F.lit(t).alias("table_name"), "rule", F.col("violations").cast("bigint"))
            for t, cols in REQUIRED
        ]
    )


def check_references(child: DataFrame, child_cols: Sequence[str], parent: DataFrame, parent_cols: Sequence[str]) -> DataFrame:
    """Child rows with no null key part and no parent row with equal values."""
    keys = [f"_k{i}" for i in range(len(child_cols))]
    c = child.where(_all_present(child_cols)).select(*[F.col(a).alias(k) for a, k in zip(child_cols, keys)])
    p = parent.select(*[F.col(a).alias(k) for a, k in zip(parent_cols, keys)]).distinct()
    return c.join(p, keys, "left_anti")


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, ccols, parent, pcols in REFERENCES:
        orphans = check_references(tables[child], ccols, tables[parent], pcols)
        rule = f"{child}({','.join(ccols)})>{parent}"
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(child).alias("table_name"), F.lit(rule).alias("rule"), F.col("violations").cast("bigint")
            )
        )
    return _union(parts)


def domain_violations(model: ShopModel) -> DataFrame:
    """Campaign types outside the domain and over-long types and channels."""
    c, t = model.campaign_table, model.message_templates
    parts = [
        c.where(~F.col("campaign_type").isin(*CAMPAIGN_TYPES) | (F.char_length("campaign_type") > TYPE_MAX_LEN)).select(
            F.lit("campaigns").alias("table_name"), F.col("campaign_pk").alias("row_id"),
            F.lit("campaign_type").alias("column_name"), F.col("campaign_type").alias("value"),
        ),
        c.where(F.char_length("channel") > CHANNEL_MAX_LEN).select(
            F.lit("campaigns").alias("table_name"), F.col("campaign_pk").alias("row_id"),
            F.lit("channel").alias("column_name"), F.col("channel").alias("value"),
        ),
        t.where(F.char_length("message_type") > TYPE_MAX_LEN).select(
            F.lit("messages").alias("table_name"), F.col("id").alias("row_id"),
            F.lit("message_type").alias("column_name"), F.col("message_type").alias("value"),
        ),
        t.where(F.char_length("channel") > CHANNEL_MAX_LEN).select(
            F.lit("messages").alias("table_name"), F.col("id").alias("row_id"),
            F.lit("channel").alias("column_name"), F.col("channel").alias("value"),
        ),
    ]
    return _union(parts)


def type_violations(model: ShopModel) -> DataFrame:
    """Raw values that do not fit their target type, one row per raw row and rule."""
    m, e = model.messages, model.shop_events
    parts = [
        m.where(~is_canonical_uuid(repair_uuid("message_id"))).select(
            F.lit("messages").alias("table_name"), "row_ord", F.lit("message_id").alias("column_name"),
            F.col("message_id").alias("value"),
        ),
        e.where(F.col("user_session").isNotNull() & ~is_canonical_uuid("user_session")).select(
            F.lit("shop_events").alias("table_name"), "row_ord", F.lit("user_session").alias("column_name"),
            F.col("user_session").alias("value"),
        ),
        m.where(F.char_length(F.col("client_id").cast("string")) < 10).select(
            F.lit("messages").alias("table_name"), "row_ord", F.lit("client_id").alias("column_name"),
            F.col("client_id").cast("string").alias("value"),
        ),
    ]
    return _union(parts).distinct()


def _rule_counts(check: str, listed: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    spark = listed.sparkSession
    all_rules = spark.createDataFrame(list(rules), "table_name string, rule string")
    counts = listed.groupBy("table_name", F.col("column_name").alias("rule")).agg(F.count(F.lit(1)).alias("violations"))
    return all_rules.join(counts, ["table_name", "rule"], "left").select(
        F.lit(check).alias("check"), "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


class AuditFailed(RuntimeError):
    """Raised by an audit with action 'fail' when some rule has violations."""


def data_quality_audit(
    model: ShopModel, path: str, action: str = "warn", tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """One violation count per rule of the key, not-null, reference, domain and type checks.

    The report is written to ``path`` and returned from there. ``action`` is
    'off' (no checks, no rows), 'warn' (report only) or 'fail' (write the same
    report, then raise ``AuditFailed`` if any count is above zero).
    """
    if action not in ("off", "warn", "fail"):
        raise ValueError(f"unknown audit action {action!r}")
    spark = model.spark
    if action == "off":
        report = spark.createDataFrame([], "check string, table_name string, rule string, violations bigint")
    else:
        tables = tables or model.relational_tables()
        listed = {"duplicate_keys": duplicate_keys, "missing_required": missing_required, "orphan_references": orphan_references}
        report = _union(
            [rules(tables).select(F.lit(check).alias("check"), "table_name", "rule", "violations") for check, rules in listed.items()]
            + [
                _rule_counts("domain_violations", domain_violations(model), DOMAIN_RULES),
                _rule_counts("type_violations", type_violations(model), TYPE_RULES),
            ]
        )
    report.write.parquet(path)
    report = spark.read.parquet(path)
    if action == "fail" and report.where("violations > 0").count():
        raise AuditFailed(f"the model breaks rules that are counted in {path}")
    return report


def device_owner_conflicts(model: ShopModel) -> DataFrame:
    """Clients that sends and first purchases together assign to more than one user."""
    owners = model.messages.select("client_id", "user_id").unionByName(model.first_purchases.select("client_id", "user_id"))
    return (
        owners.where(F.col("user_id").isNotNull())
        .distinct()
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("owners"), F.min("user_id").alias("min_user_id"), F.max("user_id").alias("max_user_id"))
        .where(F.col("owners") > 1)
    )
