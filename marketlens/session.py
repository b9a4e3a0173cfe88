"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive planning with skew-join
# splitting and partition coalescing, Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "marketlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs put their written tables and streaming checkpoints under it, so that
    every executor sees them. Raises when the session names no such folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # getCheckpointDir() appends a per-context folder; its parent is the shared root.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique name for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/marketlens/{job}/{new_run_id()}"


def published_root(spark: SparkSession, model: str, raw_dir: str) -> str:
    """The folder that holds every published version of one model of one raw folder."""
    source = hashlib.sha256(raw_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/marketlens/published/{model}-{source}"


#: Whether Spark drops the shuffle files of a query when it ends, rather than when the driver collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | None) -> Iterator[None]:
    """Inside the block the session has another value for a setting; None leaves it as it is."""
    before = spark.conf.get(name)
    spark.conf.set(name, before if value is None else str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that end inside the block leave no shuffle files on the executors' disks."""
    return setting(spark, DROP_SHUFFLES, "true")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written under the shared checkpoint root and read back.

    Readers see a plain file scan with no lineage behind it, which survives the
    loss of any executor. Nobody needs the shuffle files behind it any more.
    """
    path = run_folder(df.sparkSession, f"materialized/{name}")
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once (see ``written_once``), or left lazy when the session names no shared folder."""
    try:
        checkpoint_root(df.sparkSession)
    except RuntimeError:
        return df
    return written_once(df, name)
