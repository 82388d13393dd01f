"""Catalog of the DICOM archive and the reports built on it.

The catalog is one row of header fields per DICOM object with derived patient
ids and a modality route. Reports over it (counts, summaries, duplicates) are
single-pass aggregations: each shuffles only partial aggregates, never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions import patients as P
from scanprep.functions.paths import basename, is_dicom

CATALOG_COLUMNS = [
    "object_key",
    "filename",
    "patient_id",
    "doctor_id",
    "record_name",
    "sop_class_uid",
    "modality",
    "laterality",
    "route",
]
ROUTES = ("op", "opt_volume", "opt_other")


def dicom_objects(objects: DataFrame) -> DataFrame:
    """Archive objects whose base name ends in '.dcm' (any case), with ``filename``."""
    return objects.where(is_dicom("object_key")).withColumn("filename", basename("object_key"))


def catalog(objects: DataFrame) -> DataFrame:
    """One catalog row per DICOM object; repeated base names stay separate rows."""
    pid = P.patient_id("patient_name")
    return dicom_objects(objects).select(
        "object_key",
        "filename",
        pid.alias("patient_id"),
        P.doctor_id("patient_name").alias("doctor_id"),
        P.record_name(pid, "laterality").alias("record_name"),
        P.or_unknown("sop_class_uid").alias("sop_class_uid"),
        P.or_unknown("modality").alias("modality"),
        P.or_unknown("laterality").alias("laterality"),
        P.route("modality", "sop_class_uid").alias("route"),
    )


def write_catalog(cat: DataFrame, path: str) -> None:
    """Write the catalog once, partitioned by route: each route folder is one route table."""
    cat.write.mode("overwrite").partitionBy("route").parquet(path)


def route_counts(cat: DataFrame) -> DataFrame:
    """Rows per route (NULL route for objects outside the three)."""
    return cat.groupBy("route").agg(F.count(F.lit(1)).alias("n"))


def archive_summary(objects: DataFrame) -> DataFrame:
    """Totals, eye sides and distinct patients by modality and SOP class in one rollup.

    Rows: level 'pair' per (modality, sop_class_uid), 'modality' per modality
    and one 'total'. NULL header values group as 'Unknown'.
    """
    d = dicom_objects(objects).select(
        P.or_unknown("modality").alias("modality"),
        P.or_unknown("sop_class_uid").alias("sop_class_uid"),
        F.col("laterality"),
        P.patient_id("patient_name").alias("patient_id"),
    )
    side = P.eye_side("laterality")
    out = d.rollup("modality", "sop_class_uid").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(side == "Left").alias("left"),
        F.count_if(side == "Right").alias("right"),
        F.count_distinct("patient_id").alias("patients"),
    )
    level = F.when(F.col("gid") == 0, "pair").when(F.col("gid") == 1, "modality").otherwise("total")
    return out.select(level.alias("level"), "modality", "sop_class_uid", "files", "left", "right", "patients")


def value_counts(objects: DataFrame, column: str = "laterality") -> DataFrame:
    """Frequency of each catalog value, most frequent first ('Unknown' for NULL)."""
    if column not in ("laterality", "modality", "sop_class_uid"):
        raise ValueError(f"value_counts column must be laterality, modality or sop_class_uid, not {column!r}")
    counts = (
        dicom_objects(objects)
        .select(P.or_unknown(column).alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per distinct value: a class-sized table, so a global window is cheap.
    w = Window.orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def duplicate_filenames(objects: DataFrame) -> DataFrame:
    """Per DICOM base name: objects holding it, whether it collides, distinct patients."""
    return (
        dicom_objects(objects)
        .groupBy("filename")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count_distinct(P.patient_id("patient_name")).alias("patients"),
        )
        .select("filename", "objects", (F.col("objects") > 1).alias("duplicated"), "patients")
    )


def approx_distinct_patients(objects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per modality plus an 'ALL' row.

    Each group keeps a fixed-size sketch (about 16 KB at 1% error), so memory
    does not grow with the number of patients.
    """
    d = dicom_objects(objects).select(
        P.or_unknown("modality").alias("modality"), P.patient_id("patient_name").alias("patient_id")
    )
    out = d.rollup("modality").agg(
        F.approx_count_distinct("patient_id", rsd).alias("patients"),
        F.count(F.lit(1)).alias("files"),
        F.grouping_id().alias("gid"),
    )
    return out.select(
        F.when(F.col("gid") == 1, F.lit("ALL")).otherwise(F.col("modality")).alias("modality"),
        F.col("patients").cast("long").alias("patients"),
        "files",
    )


def bucket_object_counts(objects: DataFrame) -> DataFrame:
    """Objects and bytes in the whole archive, DICOM or not, in one pass."""
    dcm = is_dicom("object_key")
    return objects.agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(dcm).alias("dicom_objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes"),
        F.coalesce(F.sum(F.when(dcm, F.col("size_bytes"))), F.lit(0)).alias("dicom_bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
    ).select(
        "objects",
        "dicom_objects",
        (F.col("objects") - F.col("dicom_objects")).alias("other_objects"),
        "total_bytes",
        "dicom_bytes",
        "empty_objects",
    )


def largest_folder(objects: DataFrame) -> str:
    """The folder with the most objects directly inside, the first in code-point order on ties; '' without any."""
    folder = F.regexp_extract("object_key", "^(?s:(.*))/", 1).alias("folder")
    counts = objects.where(F.contains("object_key", F.lit("/"))).groupBy(folder).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "folder").first()
    return top["folder"] if top else ""


def scan_directory(objects: DataFrame, directory: str, cnt: int | None = None) -> DataFrame:
    """Objects directly inside one folder; optionally the first ``cnt`` by key, then '.dcm' exactly.

    The limit is applied before the suffix filter, over keys in ascending
    code-point order, so a listing page may hold fewer DICOM names than ``cnt``.
    """
    prefix = directory.removesuffix("/") + "/"
    rest = F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30)
    cand = objects.where(F.col("object_key").startswith(prefix) & (F.instr(rest, "/") == 0)).select(
        "object_key", rest.alias("filename"), "size_bytes", "last_modified"
    )
    if cnt is not None:
        cand = cand.orderBy("object_key").limit(int(cnt))
    return cand.where(F.col("filename").endswith(".dcm"))


def object_attributes(objects: DataFrame) -> DataFrame:
    """Every header attribute of every DICOM object as (object_key, name, value) rows."""
    fixed = {
        "PatientName": "patient_name",
        "Modality": "modality",
        "SOPClassUID": "sop_class_uid",
        "Laterality": "laterality",
        "PhotometricInterpretation": "photometric",
        "TransferSyntaxUID": "transfer_syntax_uid",
    }
    d = dicom_objects(objects)
    named = F.array(*[F.struct(F.lit(k).alias("name"), F.col(v).alias("value")) for k, v in fixed.items()])
    from_map = F.coalesce(
        F.transform(F.map_entries("attributes"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))),
        F.array(),
    )
    entries = F.concat(F.filter(named, lambda e: e["value"].isNotNull()), from_map)
    return d.select("object_key", F.explode(entries).alias("e")).select("object_key", "e.name", "e.value")


def attribute_lookup(objects: DataFrame, name: str = "Manufacturer", default: str = "Unknown") -> DataFrame:
    """One header attribute per DICOM object, ``default`` when the map lacks the key."""
    has = F.coalesce(F.map_contains_key("attributes", F.lit(name)), F.lit(False))
    value = F.when(has, F.col("attributes")[name]).otherwise(F.lit(default))
    return dicom_objects(objects).select("object_key", value.alias("value"))
