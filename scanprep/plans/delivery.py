"""Jobs on a new delivery of raw DICOM files: catalog, extension of the dataset, and pseudonyms."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.functions.paths import basename, is_dicom, split_name, tree_path
from scanprep.functions.patients import patient_id
from scanprep.functions.pseudonyms import pseudonym, replace_patient
from scanprep.operators import catalog as C
from scanprep.operators import dataset as D
from scanprep.operators import export as E
from scanprep.operators import labels as L
from scanprep.operators import split as S
from scanprep.session import materialize, qualified, read_parquet_or_none, run_dir
from scanprep.sources import tables
from scanprep.sources.dicom import content_headers

log = logging.getLogger(__name__)


def catalog_delivery(headers: DataFrame) -> DataFrame:
    """Catalog columns of each file in ``headers``; unreadable ones have their ``error`` and nothing else."""
    readable = C.catalog(headers.where("error IS NULL").withColumnRenamed("path", "object_key"))
    readable = readable.withColumnRenamed("object_key", "path").withColumn("error", F.lit(None).cast("string"))
    rejected = headers.where("error IS NOT NULL").select("path", basename("path").alias("filename"), "error")
    return readable.unionByName(rejected, allowMissingColumns=True)


def ingest_dicom_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Catalog the delivered files named '.dcm' from their headers alone.

    Readable files are written to the folder ``catalog`` under ``out`` (a new
    one by default), one part per route, and unreadable ones with the reason to
    ``quarantine``. Returns both.
    """
    out = qualified(spark, out) if out else run_dir(spark, "delivery")
    files = tables.dicom_files(spark, root).where(is_dicom("path"))
    found = catalog_delivery(content_headers(files))
    found.where("error IS NULL").drop("error").write.partitionBy("route").parquet(f"{out}/catalog")
    found.where("error IS NOT NULL").select("path", "filename", "error").write.parquet(f"{out}/quarantine")
    stored = spark.read.schema(found.drop("error").schema).parquet(f"{out}/catalog")
    rejected = spark.read.schema("path string, filename string, error string").parquet(f"{out}/quarantine")
    return stored.unionByName(rejected, allowMissingColumns=True).select(found.columns)


def extend_dataset(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Add the delivered tomography volumes to the labelled image dataset and return what was added.

    Earlier files stay where they are, and a patient's new files go to the
    split that has the patient. Images are written under ``out`` (a new folder
    by default), in one folder per split and label. Then their rows are added
    to the stored split tables: ``splits`` under ``out``, which continue the
    table ``split_rows``. The same delivery given again with the same ``out``
    adds nothing.
    """
    out = qualified(spark, out) if out else run_dir(spark, "extended")
    splits = tables.split_rows(spark, root)
    added = read_parquet_or_none(spark, f"{out}/splits")
    if added is not None:
        splits = splits.unionByName(added)
    files = tables.dicom_files(spark, root).where(is_dicom("path"))
    volumes = E.delivered_volumes(content_headers(files))
    volumes = volumes.withColumns({"filename": basename("path"), "studyid": patient_id("patient_name")}).drop("attributes")
    labels = L.parse_label_sheet(tables.label_sheet(spark, root))
    new = materialize(D.new_labelled_files(volumes, labels, splits), "new-files")
    placed = materialize(S.extend_split(new, splits.select("studyid", split_name("split_file").alias("split")), seed=seed), "new-splits")
    found = materialize(E.delivered_frames(files, placed), "new-images")

    images = {"object_key": F.col("path"), "status": F.lit("saved"), "output_path": tree_path("split", "label", "filename")}
    E.write_images(found.withColumns(images), out).count()
    rows = found.withColumns({"disease_en": F.col("label"), "split_file": F.concat("split", F.lit(".csv"))})
    rows.select(tables.split_rows(spark, root).columns).write.mode("append").parquet(f"{out}/splits")
    height, width = F.col("pixel_rows").alias("height"), F.col("pixel_columns").alias("width")
    return found.select("filename", "path", "studyid", "label", "split", height, width, "image")


def deidentify_files(spark: SparkSession, root: str, secret: str, out: str | None = None) -> DataFrame:
    """Write the delivered files with pseudonyms for patient names and ids, nested ones included.

    A pseudonym depends on the patient's id and ``secret`` alone, so it is the
    same in every delivery. The new files lie under their old paths in
    ``files`` under ``out`` (a new folder by default), the pairs of id and
    pseudonym apart from them in ``patients``, and the files held back because
    they cannot be read in ``quarantine``.
    """
    out = qualified(spark, out) if out else run_dir(spark, "deidentified")
    files = tables.dicom_files(spark, root).where(is_dicom("path"))
    headers = content_headers(files)
    headers.where("error IS NOT NULL").select("path", "error").write.parquet(f"{out}/quarantine")
    readable = headers.where("error IS NULL").select("path", patient_id("patient_name").alias("patient_id"))

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        fs, base = pafs.FileSystem.from_uri(f"{out}/files")
        for batch in batches:
            for path, content, patient in zip(*(c.to_pylist() for c in batch.columns)):
                name = pseudonym(patient, secret)
                content, count = replace_patient(content, name)
                fs.create_dir(os.path.dirname(f"{base}/{path}"), recursive=True)
                with fs.open_output_stream(f"{base}/{path}") as file:
                    file.write(content)
                row = {"path": path, "patient_id": patient, "pseudonym": name, "replaced": count, "content": content}
                yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema({"path": pa.string(), "patient_id": pa.string(), "pseudonym": pa.string()})
    schema = schema.append(pa.field("replaced", pa.int32())).append(pa.field("content", pa.binary()))
    kind = "path string, patient_id string, pseudonym string, replaced int, content binary"
    files.join(readable, "path").select("path", "content", "patient_id").mapInArrow(replaced, kind).write.parquet(f"{out}/rows")
    stored = spark.read.schema(kind).parquet(f"{out}/rows")
    stored.where("pseudonym IS NOT NULL").select("patient_id", "pseudonym").distinct().write.parquet(f"{out}/patients")
    return stored.select("path", "pseudonym", "replaced", "content")
