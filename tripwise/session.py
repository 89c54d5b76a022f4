"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# State of streams in RocksDB, for state that grows with the data (deduplication keys).
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Settings the jobs are designed for: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast), UTC clocks, no web UI, and RocksDB
# state for streams whose state grows with the data (deduplication keys).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    **DISK_STATE,
}


def build_session(master: str | None = None, app_name: str = "tripwise", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory).  Only a local session without one gets a fresh temporary
    folder; on a cluster a machine-local folder would not survive the loss of
    an executor, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripwise-checkpoints-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/tripwise-{name}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later uses neither compute it again nor depend on executors that may be lost,
    and Spark knows its real size when it plans joins.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def placed(df: DataFrame, name: str, tasks: int, *keys: str) -> Iterator[DataFrame]:
    """``df``, dealt to ``tasks`` tasks by ``keys``, written once to the shared folder in as many buckets and read back.

    Joins on just these keys leave its rows where they are, so it suits a table that is joined
    again and again; with fewer tasks than the session's shuffle partitions Spark moves them all
    the same.  It can be read within the ``with`` block only.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, name)
    table = f"tripwise_{uuid.uuid4().hex}"
    df.write.bucketBy(tasks, *keys).option("path", path).format("parquet").saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
