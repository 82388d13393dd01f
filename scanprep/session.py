"""Session settings and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from
# measured shuffle sizes (broadcast only when the measured side is small) and
# splits skewed partitions, e.g. the follow-up patient that owns a tenth of
# all scans.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows per Arrow batch handed to Python: pixel buffers are large, so keep
    # a batch to a few hundred images rather than the default 10,000 rows.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # Streaming state (e.g. the catalog's seen object keys) grows with the
    # archive: keep it in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "scanprep") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables, as a full URI.

    It is read from ``spark.checkpoint.dir``, else from the context's
    checkpoint folder. A path without a scheme means what it means to Spark:
    a folder of the default file system. Only a local-mode session without
    either setting gets a fresh temporary folder; on a cluster a machine-local
    folder would not be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = f"file://{tempfile.mkdtemp(prefix='scanprep-')}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return qualified(spark, folder)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, resolved against Spark's default file system (``file:///...`` when local)."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return re.sub("^file:/+", "file:///", full)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one job run; the first write creates it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand rows to Python in Arrow batches of about ``size`` for the jobs run inside, unless the session sets a size.

    The default is 10,000 rows whatever their length; with texts or images each
    task then holds a large batch several times over, in the JVM and in Python.
    """
    if spark.conf.get(BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the table read back.

    Used where a plan reads the same intermediate result several times: the
    rows are computed once, and the lineage behind them is cut, so a lost
    executor recomputes nothing upstream of the written table.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with small_batches(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    Only a missing folder or one without data files counts as absent; any
    other error is raised.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
