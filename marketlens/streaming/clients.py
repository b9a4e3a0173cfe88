"""Incremental upsert of the clients table as batches of sends and first
purchases arrive.

The table keeps, per client, the earliest sends row and the earliest first
purchase row seen so far (by row_ord). Merging a batch takes the smaller of the
stored and the new row for each side, which is idempotent (a batch applied
twice changes nothing) and independent of how the two inputs interleave. The
clients view takes user and device from the sends side once it exists, else
from the first purchase side, and the date from the first purchase side.

A batch costs what it holds, not what the table holds: its rows are written
beside the table, readers merge them in, and every so many batches all are
written as one table. A restart resumes after the last complete batch. Batches
that have piled up are applied many at a time, which gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_run_id
from marketlens.sources.publish import list_children, path_exists

#: Batches after which they are merged into one table.
MERGE_EVERY = 32
#: Steps in which waiting batches are applied, at most, so that a long history isn't read once a batch.
CATCH_UP_STEPS = 8

STATE_COLUMNS = (
    "client_id",
    "m_ord",
    "m_user_id",
    "m_device",
    "f_ord",
    "f_user_id",
    "f_device",
    "f_date",
)
EMPTY_STATE = (
    "client_id bigint, m_ord bigint, m_user_id int, m_device smallint, "
    "f_ord bigint, f_user_id int, f_device smallint, f_date date"
)


def batch_state(messages: DataFrame | None, first_purchases: DataFrame | None) -> DataFrame:
    """The earliest rows of one batch per client, in the state layout."""
    spark = (messages if messages is not None else first_purchases).sparkSession
    parts = []
    if messages is not None:
        parts.append(
            messages.groupBy("client_id").agg(
                F.min("row_ord").alias("m_ord"),
                F.min_by("user_id", "row_ord").alias("m_user_id"),
                F.min_by("user_device_id", "row_ord").alias("m_device"),
            ).select(
                "client_id", "m_ord", "m_user_id", "m_device",
                F.lit(None).cast("bigint").alias("f_ord"), F.lit(None).cast("int").alias("f_user_id"),
                F.lit(None).cast("smallint").alias("f_device"), F.lit(None).cast("date").alias("f_date"),
            )
        )
    if first_purchases is not None:
        parts.append(
            first_purchases.groupBy("client_id").agg(
                F.min("row_ord").alias("f_ord"),
                F.min_by("user_id", "row_ord").alias("f_user_id"),
                F.min_by("user_device_id", "row_ord").alias("f_device"),
                F.min_by("first_purchase_date", "row_ord").alias("f_date"),
            ).select(
                "client_id", F.lit(None).cast("bigint").alias("m_ord"), F.lit(None).cast("int").alias("m_user_id"),
                F.lit(None).cast("smallint").alias("m_device"), "f_ord", "f_user_id", "f_device", "f_date",
            )
        )
    out = spark.createDataFrame([], EMPTY_STATE)
    for p in parts:
        out = out.unionByName(p)
    return out


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the state: per client and side, the row with the smaller row_ord wins."""
    both = state.select(*STATE_COLUMNS).unionByName(batch.select(*STATE_COLUMNS))
    m = F.struct("m_ord", "m_user_id", "m_device")
    f = F.struct("f_ord", "f_user_id", "f_device", "f_date")
    merged = both.groupBy("client_id").agg(
        F.min(F.when(F.col("m_ord").isNotNull(), m)).alias("m"),
        F.min(F.when(F.col("f_ord").isNotNull(), f)).alias("f"),
    )
    return merged.select(
        "client_id",
        F.col("m.m_ord").alias("m_ord"), F.col("m.m_user_id").alias("m_user_id"), F.col("m.m_device").alias("m_device"),
        F.col("f.f_ord").alias("f_ord"), F.col("f.f_user_id").alias("f_user_id"), F.col("f.f_device").alias("f_device"),
        F.col("f.f_date").alias("f_date"),
    )


def clients_view(state: DataFrame) -> DataFrame:
    """The clients table of a state: sends data wins, first purchase date attached."""
    from_sends = F.col("m_ord").isNotNull()
    return state.select(
        "client_id",
        F.when(from_sends, F.col("m_user_id")).otherwise(F.col("f_user_id")).alias("user_id"),
        F.when(from_sends, F.col("m_device")).otherwise(F.col("f_device")).alias("user_device_id"),
        F.col("f_date").alias("first_purchase_date"),
    )


def _complete(spark: SparkSession, root: str, kind: str) -> dict[int, str]:
    """The finished folders of one kind ('batch' or 'merged') by the number of their last batch.

    Every attempt has a folder of its own, so one that was stopped half way is
    passed over and blocks nobody. Finished attempts of one batch are equal.
    """
    found = {}
    for name in list_children(spark, root):
        if name.startswith(f"{kind}-") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            found[int(name.split("-")[1])] = f"{root}/{name}"
    return found


def _write(df: DataFrame, root: str, kind: str, batch_no: int) -> None:
    df.write.mode("errorifexists").parquet(f"{root}/{kind}-{batch_no:09d}-{new_run_id()}")


def last_applied(spark: SparkSession, root: str) -> int:
    """Number of the last batch that was written completely, or -1."""
    return max([-1, *_complete(spark, root, "batch")])


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The table after the last applied batch: what was merged so far, and the batches since."""
    merged = _complete(spark, root, "merged")
    base = max([-1, *merged])
    later = [path for number, path in _complete(spark, root, "batch").items() if number > base]
    state = spark.read.schema(EMPTY_STATE).parquet(merged[base]) if merged else spark.createDataFrame([], EMPTY_STATE)
    return merge_state(state, spark.read.schema(EMPTY_STATE).parquet(*later)) if later else state


def apply_batch(spark: SparkSession, root: str, batch_no: int, messages: DataFrame | None,
                first_purchases: DataFrame | None, merge_every: int = MERGE_EVERY) -> bool:
    """Add batch ``batch_no`` to the table under ``root``; skip it if already applied.

    Only the batch's own clients are written. After ``merge_every`` writes, all are merged into one table.
    The rows may be those of several batches up to ``batch_no`` that none was applied of yet.
    """
    if batch_no <= last_applied(spark, root):
        return False
    _write(batch_state(messages, first_purchases), root, "batch", batch_no)
    merged = max([-1, *_complete(spark, root, "merged")])
    if sum(number > merged for number in _complete(spark, root, "batch")) >= merge_every:
        _write(read_state(spark, root), root, "merged", batch_no)
    return True


def merge_in_batches(
    spark: SparkSession, messages: DataFrame, first_purchases: DataFrame, root: str, batch_rows: int
) -> int:
    """Apply both tables in row_ord order, ``batch_rows`` line numbers per batch, resuming after
    the last applied batch. Returns the number of batches.

    Waiting batches are applied in at most ``CATCH_UP_STEPS`` steps of whole batches; a stop loses one step.
    """
    top = messages.agg(F.max("row_ord")).unionByName(first_purchases.agg(F.max("row_ord"))).agg(F.max("max(row_ord)")).first()[0]
    batches = 0 if top is None else int(top) // batch_rows + 1
    done = last_applied(spark, root) + 1
    step = max(1, -(-(batches - done) // CATCH_UP_STEPS))
    for first in range(done, batches, step):
        end = min(first + step, batches)
        waiting = (F.col("row_ord") >= first * batch_rows) & (F.col("row_ord") < end * batch_rows)
        apply_batch(spark, root, end - 1, messages.where(waiting), first_purchases.where(waiting))
    return batches
