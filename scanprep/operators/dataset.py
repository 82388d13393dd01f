"""Joining diagnoses to tomography files, and the coverage checks around it.

Diagnoses join to files on the patient id. A patient's label rows are first
reduced to the earliest one (``min`` over a struct led by ``label_ord``), which
is all the "earliest diagnosis per file" rule needs; the join then carries one
label per patient instead of multiplying every file by every label. The
reduced label table is small, so adaptive execution broadcasts it from its
measured size; if it is not, the sort-merge join's hot patient (a follow-up
patient can own a tenth of all scans) is split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.functions import patients as P
from scanprep.operators.catalog import dicom_objects
from scanprep.operators.joins import skew_safe_join
from scanprep.operators.ranking import broadcast_if_small

LABELLED_COLUMNS = [
    "filename",
    "studyid",
    "label",
    "subdiscipline",
    "label_ord",
    "object_key",
    "sop_class_uid",
    "modality",
    "laterality",
]


def volume_files(objects: DataFrame) -> DataFrame:
    """DICOM tomography-volume objects with ``filename`` and untrimmed ``patient_id``."""
    return (
        dicom_objects(objects)
        .where(P.is_opt_volume("modality", "sop_class_uid"))
        .select(
            "object_key",
            "filename",
            P.patient_id("patient_name").alias("patient_id"),
            "sop_class_uid",
            "modality",
            "laterality",
        )
    )


def earliest_label(labels: DataFrame) -> DataFrame:
    """One row per study id: its label row with the smallest ``label_ord``."""
    return labels.groupBy("studyid").agg(
        F.min(F.struct("label_ord", "label", "subdiscipline")).alias("first")
    )


def new_labelled_files(files: DataFrame, labels: DataFrame, splits: DataFrame) -> DataFrame:
    """Files that can join a dataset: named as none in it, with a diagnosis, and one that the dataset has.

    ``files`` has ``path``, ``filename`` and ``studyid``; of those that share a
    name only the one with the smallest path counts. ``splits`` are the rows of
    the stored split tables. Adds the patient's first ``label`` and its
    ``subdiscipline``.
    """
    one = files.groupBy("filename").agg(F.min_by(F.struct(*files.drop("filename").columns), "path").alias("f"))
    new = skew_safe_join(one.select("filename", "f.*"), splits.select("filename").distinct(), ["filename"], "left_anti")
    first = earliest_label(labels).select("studyid", "first.label", "first.subdiscipline")
    labelled = skew_safe_join(new, first, ["studyid"], "inner", ["filename"])
    classes = splits.select(F.col("disease_en").alias("label")).distinct()
    return labelled.join(broadcast_if_small(classes), "label", "left_semi")


def build_labelled_dataset(objects: DataFrame, labels: DataFrame, join_options: dict | None = None) -> DataFrame:
    """One row per labelled file name: earliest diagnosis, then smallest object key.

    NULL ids match nothing (SQL join semantics). Files without a label are absent.
    ``join_options`` tune the skew-safe join of files to labels.
    """
    files = volume_files(objects).where(F.col("patient_id").isNotNull())
    first = earliest_label(labels).withColumnRenamed("studyid", "patient_id")
    pairs = skew_safe_join(files, first, ["patient_id"], "inner", salt_cols=["object_key"], **(join_options or {}))
    best = pairs.groupBy("filename").agg(
        F.min(
            F.struct(
                F.col("first.label_ord").alias("label_ord"),
                F.col("object_key"),
                F.col("patient_id").alias("studyid"),
                F.col("first.label").alias("label"),
                F.col("first.subdiscipline").alias("subdiscipline"),
                F.col("sop_class_uid"),
                F.col("modality"),
                F.col("laterality"),
            )
        ).alias("b")
    )
    return best.select(
        "filename",
        "b.studyid",
        "b.label",
        "b.subdiscipline",
        "b.label_ord",
        "b.object_key",
        "b.sop_class_uid",
        "b.modality",
        "b.laterality",
    )


def join_coverage(objects: DataFrame, labels: DataFrame) -> DataFrame:
    """Joined (label, file) pairs, file rows, label rows and distinct labelled base names.

    Pairs are counted without being formed: per patient, files x label rows.
    """
    files = volume_files(objects)
    per_patient_files = (
        files.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("nf"))
    )
    per_patient_labels = labels.groupBy("studyid").agg(F.count(F.lit(1)).alias("nl"))
    joined = per_patient_files.join(
        per_patient_labels, per_patient_files["patient_id"] == per_patient_labels["studyid"], "inner"
    ).agg(F.coalesce(F.sum(F.col("nf") * F.col("nl")), F.lit(0)))
    labelled = skew_safe_join(
        files, per_patient_labels.select(F.col("studyid").alias("patient_id")), ["patient_id"], "left_semi",
        salt_cols=["object_key"],
    ).agg(F.count_distinct("filename"))
    # Four independent one-row aggregates, each a scalar subquery.
    return files.sparkSession.range(1).select(
        joined.scalar().cast("long").alias("joined_rows"),
        files.agg(F.count(F.lit(1))).scalar().alias("catalog_rows"),
        labels.agg(F.count(F.lit(1))).scalar().alias("label_rows"),
        labelled.scalar().alias("labelled_files"),
    )


def label_coverage(objects: DataFrame, labels: DataFrame) -> DataFrame:
    """Per patient id on either side: DICOM files, tomography files, label rows, labels."""
    files = (
        dicom_objects(objects)
        .select(
            P.patient_id("patient_name").alias("patient_id"),
            P.is_opt_volume("modality", "sop_class_uid").alias("vol"),
        )
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("files"), F.count_if("vol").alias("tomography_files"))
    )
    lab = (
        labels.where(F.col("studyid").isNotNull())
        .groupBy(F.col("studyid").alias("patient_id"))
        .agg(
            F.count(F.lit(1)).alias("label_rows"),
            F.sort_array(F.collect_set("label")).alias("labels"),
        )
    )
    return files.join(lab, "patient_id", "full_outer").select(
        "patient_id",
        F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("tomography_files", F.lit(0)).alias("tomography_files"),
        F.coalesce("label_rows", F.lit(0)).alias("label_rows"),
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
    )


def split_label_mismatch(split_rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Stored split rows whose file is now unlabelled or carries another label."""
    cur = labelled.select("filename", F.col("label").alias("current_label"))
    j = skew_safe_join(split_rows, cur, ["filename"], "left")
    status = F.when(F.col("current_label").isNull(), F.lit("unlabelled")).when(
        F.col("disease_en") != F.col("current_label"), F.lit("changed")
    )
    return (
        j.select(
            "filename",
            "split_file",
            F.col("disease_en").alias("stored_label"),
            "current_label",
            status.alias("status"),
        )
        .where(F.col("status").isNotNull())
    )
