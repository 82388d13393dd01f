"""Upsert into a stored Parquet table by key, as snapshots that switch in one step.

Rows lie in buckets by ``pmod(xxhash64(key), buckets)``. An upsert reads only
the buckets its updates hash to, merges old and new rows with a caller's
reduction and writes the result to a folder of its own, never over live files.
Then a small version file names the folder that each bucket is now in. It is
written under another name and renamed, which a file system does at once, so a
reader sees the table before the merge or after it, and a merge that stops
midway changes nothing. If two merges run at the same time, the second to
finish fails instead of undoing the first.

Reductions should be idempotent (merging the same updates twice gives the same
rows), so that a replayed micro-batch is harmless. Folders of earlier versions
stay, for readers that still use them and to go back to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
VERSIONS = "_versions"  # Spark doesn't take folders with a leading underscore for data


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []


def versions(spark: SparkSession, path: str) -> list[int]:
    """The versions of a stored table, oldest first."""
    return sorted(int(n.removesuffix(".json")) for n in _names(spark, f"{path}/{VERSIONS}") if n.endswith(".json"))


def _snapshot(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(spark.read.text(f"{path}/{VERSIONS}/{version:08d}.json", wholetext=True).head()[0])


def _publish(spark: SparkSession, path: str, version: int, snapshot: dict) -> None:
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    folder = f"{path}/{VERSIONS}"
    staged = hadoop.Path(f"{folder}/.{uuid.uuid4().hex}")
    out = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(staged, False)
    out.write(json.dumps(snapshot).encode())
    out.close()
    files = hadoop.FileContext.getFileContext(staged.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwriting = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files.rename(staged, hadoop.Path(f"{folder}/{version:08d}.json"), no_overwriting)


def _rows(spark: SparkSession, path: str, snapshot: dict, buckets: list[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(snapshot["schema"])
    folders = {int(b): f for b, f in snapshot["folders"].items()}
    wanted = [f"{path}/{folders[b]}/{BUCKET}={b}" for b in (folders if buckets is None else buckets) if b in folders]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The stored table, or one of its earlier versions; None before the first upsert."""
    known = versions(spark, path)
    return _rows(spark, path, _snapshot(spark, path, known[-1] if version is None else version)) if known else None


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
    buckets: int = 64,
) -> None:
    """Merge ``updates`` into the table at ``path``; ``merge`` reduces rows to one per key.

    The first upsert fixes the number of buckets.
    """
    known = versions(spark, path)
    old = _snapshot(spark, path, known[-1]) if known else {"buckets": buckets, "folders": {}}
    bucket = bucket_of(key, old["buckets"])
    # At most ``buckets`` small integers.
    touched = [r[0] for r in updates.select(bucket).distinct().collect()]
    if known and not touched:
        return
    merged = merge(_rows(spark, path, old, touched).unionByName(updates) if known else updates)
    folder = f"merge-{uuid.uuid4().hex[:12]}"
    # One writer per bucket: each bucket folder gets one file, not one per task.
    merged.withColumn(BUCKET, bucket).repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    written = [n.removeprefix(f"{BUCKET}=") for n in _names(spark, f"{path}/{folder}") if n.startswith(BUCKET)]
    kept = {b: f for b, f in old["folders"].items() if int(b) not in touched}
    new = {"buckets": old["buckets"], "schema": merged.schema.jsonValue(), "folders": kept | dict.fromkeys(written, folder)}
    _publish(spark, path, known[-1] + 1 if known else 1, new)
