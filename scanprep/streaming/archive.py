"""Structured Streaming jobs over newly listed archive objects.

The archive listing is read with the file stream source: each Parquet file of
the listing folder is taken once, and the checkpoint records which files have
been processed, so a restart resumes with new files only. Sinks are
idempotent per micro-batch, which makes the end-to-end result exactly-once:

* the catalog keeps each batch's new rows in a folder named after the batch id,
  in buckets by object key, where later batches look up what is known;
* modality counts live in the streaming aggregation's checkpointed state;
  each batch's updated totals are upserted by modality;
* labelled files go to a merge-on-read table: each micro-batch writes its
  pairs (one per file name) into a folder named after the batch id, and
  readers keep, per file name, the pair with the smallest (line, key); the
  order in which objects arrive does not matter and a batch's write costs
  only its own rows;
* the export writes images, then the batch's manifest rows into a folder named
  after the batch id, which a replayed batch simply rewrites.

All jobs run with ``trigger(availableNow=True)`` by default: process what is
listed now, in bounded micro-batches, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanprep.functions import patients as P
from scanprep.functions.paths import basename, export_path
from scanprep.operators import catalog as C
from scanprep.operators import dataset as D
from scanprep.operators import export as E
from scanprep.operators import upsert as U
from scanprep.operators.joins import skew_safe_join
from scanprep.session import materialize, read_parquet_or_none, run_dir
from scanprep.sources.tables import SCAN_OBJECTS


def archive_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming DataFrame of archive listing rows from Parquet files appearing in ``folder``."""
    reader = spark.readStream.schema(SCAN_OBJECTS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def catalog_stream(stream: DataFrame, out_path: str, checkpoint: str, wait: bool = True, key_buckets: int = 64) -> StreamingQuery:
    """Append each new DICOM object's catalog row to the Parquet table at ``out_path``.

    An object listed again in a later file is not catalogued twice: a batch
    looks its keys up in the stored catalog, in the buckets that they hash to.
    So the stream holds no state that would grow with the archive.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = C.catalog(batch).dropDuplicates(["object_key"]).withColumn(U.BUCKET, U.bucket_of("object_key", key_buckets))
        earlier = read_parquet_or_none(spark, out_path)
        if earlier is not None:
            # At most key_buckets small integers.
            touched = [r[0] for r in rows.select(U.BUCKET).distinct().collect()]
            known = earlier.where((F.col("batch_id") < batch_id) & F.col(U.BUCKET).isin(touched))
            rows = rows.join(known.select("object_key"), "object_key", "left_anti")
        rows.repartition(U.BUCKET).write.mode("overwrite").partitionBy(U.BUCKET).parquet(f"{out_path}/batch_id={batch_id}")

    q = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _finish(q, wait)


def modality_counts_stream(
    spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, wait: bool = True
) -> StreamingQuery:
    """Running files, bytes and latest modification time per modality, kept in streaming state."""
    counts = (
        C.dicom_objects(stream)
        .groupBy(P.or_unknown("modality").alias("modality"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes"),
            F.max("last_modified").alias("latest"),
        )
    )

    def merge(rows: DataFrame) -> DataFrame:
        # The newest batch's totals win; replaying a batch gives the same rows.
        return rows.groupBy("modality").agg(F.max_by(F.struct("files", "bytes", "latest", "batch_id"), "batch_id").alias("r")).select(
            "modality", "r.files", "r.bytes", "r.latest", "r.batch_id"
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        U.upsert(spark, table, batch.withColumn("batch_id", F.lit(batch_id)), "modality", merge, buckets=8)

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _finish(q, wait)


def read_modality_counts(spark: SparkSession, table: str) -> DataFrame:
    return U.read_table(spark, table).select("modality", "files", "bytes", "latest")


def _earliest_pair(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("filename").agg(F.min(F.struct(*[c for c in _PAIR_ORDER])).alias("b"))
    return best.select("filename", *[F.col(f"b.{c}").alias(c) for c in _PAIR_ORDER])


_PAIR_ORDER = ["label_ord", "object_key", "studyid", "label", "subdiscipline", "sop_class_uid", "modality", "laterality"]


def labelled_files_stream(
    spark: SparkSession,
    stream: DataFrame,
    labels: DataFrame,
    table: str,
    checkpoint: str,
    wait: bool = True,
    join_options: dict | None = None,
) -> StreamingQuery:
    """Attach each arriving tomography file's earliest diagnosis; one current row per file name.

    ``labels`` is the parsed diagnosis sheet (a static table). Each batch's
    best pair per file name is written under ``batch_id=<id>`` (a replayed
    batch rewrites its own folder); ``read_labelled_files`` reduces all
    batches to the pair with the smallest (label_ord, object_key), so the
    table equals the batch result whatever order objects arrive in.
    ``compact_labelled_files`` folds the batches into one reduced table.
    A batch's files are joined so that a patient with very many of them is
    spread over tasks; ``join_options`` tune that join.
    """
    first = D.earliest_label(labels).select(F.col("studyid").alias("patient_id"), "first.*")
    first = materialize(first, "first-labels")  # every batch reads it

    def write(batch: DataFrame, batch_id: int) -> None:
        files = D.volume_files(batch).where(F.col("patient_id").isNotNull())
        pairs = skew_safe_join(files, first, ["patient_id"], "inner", ["object_key"], **(join_options or {}))
        pairs = _earliest_pair(pairs.withColumnRenamed("patient_id", "studyid"))
        pairs.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    q = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _finish(q, wait)


def read_labelled_files(spark: SparkSession, table: str) -> DataFrame:
    """The current labelled row of every file name: the smallest pair over all batches."""
    return _earliest_pair(spark.read.parquet(table).drop("batch_id")).select(*D.LABELLED_COLUMNS)


def compact_labelled_files(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Write the reduced labelled table to ``out`` (one row per file name) and return it."""
    read_labelled_files(spark, table).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def export_stream(
    spark: SparkSession,
    stream: DataFrame,
    listing: DataFrame,
    out_root: str,
    checkpoint: str,
    wait: bool = True,
    name_buckets: int = 64,
) -> StreamingQuery:
    """Middle-frame export over newly listed objects, each object handled once.

    A batch counts as done the images listed in ``listing`` and those saved
    by earlier batches (read from the manifest, not from the output folder,
    so a replayed batch sees exactly what it saw the first time). Manifest
    rows are partitioned by a hash bucket of the file name, and a batch reads
    only the buckets of its own file names, so what it reads from the history
    shrinks with the batch instead of growing with every batch before it. The
    listing is stored in the same buckets when the stream starts.
    Images are written before the batch's manifest rows.
    """
    manifest = f"{out_root}/manifest"
    finished = run_dir(spark, "finished")
    names = E.done_names(listing.where(F.col("size_bytes") > 0).select(F.col("path").alias("output_path")))
    listed = names.select(export_path("filename").alias("output_path"), U.bucket_of("filename", name_buckets).alias(U.BUCKET))
    listed.repartition(U.BUCKET).write.partitionBy(U.BUCKET).parquet(finished)

    def write(batch: DataFrame, batch_id: int) -> None:
        # At most name_buckets small integers.
        names = batch.select(basename("object_key").alias("filename"))
        touched = [r[0] for r in names.select(U.bucket_of("filename", name_buckets)).distinct().collect()]
        done = spark.read.schema(listed.schema).parquet(finished)
        done = done.where(F.col(U.BUCKET).isin(touched)).select("output_path")
        earlier = read_parquet_or_none(spark, manifest)
        if earlier is not None:
            earlier = earlier.where((F.col("batch_id") < batch_id) & F.col(U.BUCKET).isin(touched))
            done = done.unionByName(earlier.where(F.col("status") == "saved").select("output_path"))
            batch = batch.join(earlier.select("object_key"), "object_key", "left_anti")
        rows = E.export_middle_frames(batch, done)
        stage = f"{out_root}/stage/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(stage)
        staged = spark.read.parquet(stage)
        E.write_images(staged, out_root).count()
        (
            staged.select(*E.MANIFEST_COLUMNS)
            .withColumn(U.BUCKET, U.bucket_of("filename", name_buckets))
            .write.mode("overwrite")
            .partitionBy(U.BUCKET)
            .parquet(f"{manifest}/batch_id={batch_id}")
        )

    q = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _finish(q, wait)


def read_export_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/manifest").select(*E.MANIFEST_COLUMNS)
