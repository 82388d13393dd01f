"""Archive, manifest, split and training-log reports as ``(spark, root)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.functions import patients as P
from scanprep.operators import audit as A
from scanprep.operators import balance as B
from scanprep.operators import catalog as C
from scanprep.operators import labels as L
from scanprep.operators import manifest as M
from scanprep.operators import training_log as TL
from scanprep.operators import upsert as U
from scanprep.plans.dataset import LABELLED_FILES_SQL, PARSED_LABELS_SQL
from scanprep.session import run_dir
from scanprep.sources import tables


def archive_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.archive_summary(tables.scan_objects(spark, root))


def value_counts(spark: SparkSession, root: str, column: str = "laterality") -> DataFrame:
    return C.value_counts(tables.scan_objects(spark, root), column)


def duplicate_filenames(spark: SparkSession, root: str) -> DataFrame:
    return C.duplicate_filenames(tables.scan_objects(spark, root))


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    return C.approx_distinct_patients(tables.scan_objects(spark, root))


def bucket_object_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.bucket_object_counts(tables.scan_objects(spark, root))


def scan_directory(spark: SparkSession, root: str, directory: str | None = None, cnt: int | None = None) -> DataFrame:
    """DICOM objects directly inside ``directory``, by default the folder that holds the most objects."""
    objects = tables.scan_objects(spark, root)
    return C.scan_directory(objects, C.largest_folder(objects) if directory is None else directory, cnt)


def object_attributes(spark: SparkSession, root: str) -> DataFrame:
    return C.object_attributes(tables.scan_objects(spark, root))


def attribute_lookup(spark: SparkSession, root: str, name: str = "Manufacturer", default: str = "Unknown") -> DataFrame:
    return C.attribute_lookup(tables.scan_objects(spark, root), name, default)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.route_and_split_counts(tables.scan_objects(spark, root), tables.split_rows(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Objects, distinct patients and base names against parsed label rows and study ids."""
    d = C.dicom_objects(tables.scan_objects(spark, root)).select(
        "filename", P.patient_id("patient_name").alias("patient_id")
    )
    labels = L.parse_label_sheet(tables.label_sheet(spark, root))
    objects = d.agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("filename").alias("filenames"),
    )
    lab = labels.agg(F.count(F.lit(1)).alias("label_rows"), F.count_distinct("studyid").alias("label_studyids"))
    return objects.select(
        "objects",
        "patients",
        "filenames",
        lab.select("label_rows").scalar().alias("label_rows"),
        lab.select("label_studyids").scalar().alias("label_studyids"),
    )


def find_file(spark: SparkSession, root: str, name: str) -> DataFrame:
    return A.find_file(
        tables.scan_objects(spark, root),
        tables.work_list(spark, root),
        tables.export_manifest(spark, root),
        tables.split_rows(spark, root),
        name,
    )


def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    return A.validate_inputs(
        tables.scan_objects(spark, root), tables.split_rows(spark, root), tables.loss_history(spark, root)
    )


def resolve_work_list(spark: SparkSession, root: str) -> DataFrame:
    return A.resolve_work_list(tables.work_list(spark, root), tables.scan_objects(spark, root))


def allow_list(spark: SparkSession, root: str) -> DataFrame:
    return A.allow_list(tables.scan_objects(spark, root), tables.work_list(spark, root))


def pending_exports(spark: SparkSession, root: str) -> DataFrame:
    return A.pending_exports(tables.scan_objects(spark, root), tables.image_listing(spark, root))


def group_sizes(spark: SparkSession, root: str) -> DataFrame:
    return M.group_sizes(tables.export_manifest(spark, root))


def export_tally(spark: SparkSession, root: str) -> DataFrame:
    return M.export_tally(tables.export_manifest(spark, root))


def manifest_upsert(spark: SparkSession, root: str, table: str | None = None, run: str = "first") -> DataFrame:
    """Consolidate all manifest rows and merge them into the stored manifest at ``table`` by file name.

    The table keeps each run's consolidated rows in a folder of their own and
    is reduced when read, so storing a run again replaces it and changes
    nothing. Without ``table`` a new one is made.
    """
    current = M.consolidate_manifest(tables.export_manifest(spark, root)).withColumn("run", F.lit(run))
    table = table or run_dir(spark, "manifest")
    current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(table)
    return M.reduce_manifest(spark.read.schema(current.schema).parquet(table)).drop("_order")


def manifest_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the manifest of a later export run into the stored one, whose headers it replaces where it has any.

    ``table`` is a stored manifest that earlier calls made; without it one is
    made from the earlier runs' rows first. Only the buckets of file names
    that the run touches are written anew, and readers see them all at once.
    """
    if table is None:
        table = run_dir(spark, "merged-manifest")
        stored = M.run_headers(tables.export_manifest(spark, root), new=False)
        U.upsert(spark, table, stored, "filename", M.merge_run)
    rerun = M.run_headers(tables.rerun_manifest(spark, root), new=True)
    U.upsert(spark, table, rerun, "filename", M.merge_run)
    merged = U.read_table(spark, table)
    return merged.select("filename", "exported", *M.HEADER_COLUMNS, "header_from", "first_written", "last_written")


def output_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return M.output_reconcile(
        tables.image_listing(spark, root), tables.scan_objects(spark, root), tables.export_manifest(spark, root)
    )


def read_splits(spark: SparkSession, root: str) -> DataFrame:
    return B.read_splits(tables.split_rows(spark, root))


def split_balance_report(spark: SparkSession, root: str) -> DataFrame:
    return B.split_balance_report(tables.split_rows(spark, root), tables.label_aliases(spark, root))


def stacked_share(spark: SparkSession, root: str) -> DataFrame:
    return B.stacked_share(tables.split_rows(spark, root))


def class_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    return B.class_counts_wide(tables.split_rows(spark, root))


def class_index(spark: SparkSession, root: str) -> DataFrame:
    return B.class_index(tables.split_rows(spark, root))


def duplicate_file_rows(spark: SparkSession, root: str) -> DataFrame:
    return B.duplicate_file_rows(tables.split_rows(spark, root))


def patient_split_leakage(spark: SparkSession, root: str) -> DataFrame:
    return B.patient_split_leakage(tables.split_rows(spark, root))


def loss_curves(spark: SparkSession, root: str) -> DataFrame:
    return TL.loss_curves(tables.loss_history(spark, root))


def model_runs_overview(spark: SparkSession, root: str) -> DataFrame:
    return TL.model_runs_overview(tables.model_scores(spark, root), tables.loss_history(spark, root))


# DuckDB SQL over the same tables, stating what the jobs above return.

_DICOM = """
(SELECT *, regexp_extract(object_key, '[^/]*$') AS filename, split_part(patient_name, '^', 1) AS patient_id
 FROM scan_objects WHERE lower(regexp_extract(object_key, '[^/]*$')) LIKE '%.dcm')
"""

ARCHIVE_SUMMARY_SQL = f"""
SELECT CASE WHEN GROUPING(m, s) = 0 THEN 'pair' WHEN GROUPING(m, s) = 1 THEN 'modality' ELSE 'total' END AS level,
       m AS modality, s AS sop_class_uid, count(*) AS files,
       count(*) FILTER (WHERE contains(laterality, 'L')) AS "left",
       count(*) FILTER (WHERE NOT contains(laterality, 'L') AND contains(laterality, 'R')) AS "right",
       count(DISTINCT patient_id) AS patients
FROM (SELECT coalesce(modality, 'Unknown') AS m, coalesce(sop_class_uid, 'Unknown') AS s, laterality, patient_id
      FROM {_DICOM})
GROUP BY ROLLUP (m, s)
"""

VALUE_COUNTS_SQL = f"""
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank
FROM (SELECT coalesce(laterality, 'Unknown') AS value, count(*) AS n FROM {_DICOM} GROUP BY 1)
"""

ROW_COUNTS_SQL = f"""
SELECT 'route' AS source,
       CASE WHEN modality = 'OP' THEN 'op'
            WHEN modality = 'OPT' AND sop_class_uid = '1.2.840.10008.5.1.4.1.1.77.1.5.4' THEN 'opt_volume'
            WHEN modality = 'OPT' THEN 'opt_other' ELSE 'none' END AS grp, count(*) AS n
FROM {_DICOM} GROUP BY 2
UNION ALL
SELECT 'split', regexp_replace(split_file, '\\.csv$', ''), count(*) FROM split_rows GROUP BY 2
"""

DUPLICATE_FILENAMES_SQL = f"""
SELECT filename, count(*) AS objects, count(*) > 1 AS duplicated, count(DISTINCT patient_id) AS patients
FROM {_DICOM} GROUP BY filename
"""

BUCKET_OBJECT_COUNTS_SQL = """
SELECT count(*) AS objects,
       count(*) FILTER (WHERE lower(object_key) LIKE '%.dcm') AS dicom_objects,
       count(*) FILTER (WHERE NOT lower(object_key) LIKE '%.dcm') AS other_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes) FILTER (WHERE lower(object_key) LIKE '%.dcm'), 0)::BIGINT AS dicom_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects
FROM scan_objects
"""

SCAN_DIRECTORY_SQL = """
WITH o AS (SELECT *, regexp_extract(object_key, '^(?s:(.*))/', 1) AS folder FROM scan_objects WHERE contains(object_key, '/')),
pick AS (SELECT folder FROM o GROUP BY folder ORDER BY count(*) DESC, folder LIMIT 1)
SELECT object_key, substring(object_key, length(folder) + 2), size_bytes, last_modified
FROM o JOIN pick USING (folder) WHERE suffix(object_key, '.dcm')
"""

OBJECT_ATTRIBUTES_SQL = f"""
SELECT object_key, name, value FROM (
  SELECT object_key, unnest(map_keys(attributes)) AS name, unnest(map_values(attributes)) AS value
  FROM {_DICOM} WHERE attributes IS NOT NULL
  UNION ALL SELECT object_key, 'PatientName', patient_name FROM {_DICOM} WHERE patient_name IS NOT NULL
  UNION ALL SELECT object_key, 'Modality', modality FROM {_DICOM} WHERE modality IS NOT NULL
  UNION ALL SELECT object_key, 'SOPClassUID', sop_class_uid FROM {_DICOM} WHERE sop_class_uid IS NOT NULL
  UNION ALL SELECT object_key, 'Laterality', laterality FROM {_DICOM} WHERE laterality IS NOT NULL
  UNION ALL SELECT object_key, 'PhotometricInterpretation', photometric FROM {_DICOM} WHERE photometric IS NOT NULL
  UNION ALL SELECT object_key, 'TransferSyntaxUID', transfer_syntax_uid FROM {_DICOM} WHERE transfer_syntax_uid IS NOT NULL
)
"""

ATTRIBUTE_SHORTCUTS_SQL = f"""
WITH f AS MATERIALIZED (
  SELECT a.name, a.value, l.studyid, l.label FROM ({LABELLED_FILES_SQL}) l JOIN ({OBJECT_ATTRIBUTES_SQL}) a USING (object_key)
  WHERE a.value IS NOT NULL),
g AS (SELECT name, value, studyid, label FROM f UNION ALL SELECT name, NULL, studyid, label FROM f),
own AS (SELECT *, count(*) AS n FROM g GROUP BY ALL),
other AS (
  SELECT p.name, p.value, p.studyid, o.label,
         row_number() OVER (PARTITION BY p.name, p.value, p.studyid ORDER BY sum(o.n) DESC, o.label) AS rn
  FROM (SELECT DISTINCT name, value, studyid FROM own) p
  JOIN own o ON o.name = p.name AND o.value IS NOT DISTINCT FROM p.value AND o.studyid <> p.studyid
  GROUP BY p.name, p.value, p.studyid, o.label),
hits AS (
  SELECT own.name, own.value IS NULL AS at_all, sum(n) AS hits
  FROM own JOIN other o ON rn = 1 AND own.name = o.name AND own.value IS NOT DISTINCT FROM o.value
                       AND own.studyid = o.studyid AND own.label = o.label
  GROUP BY ALL)
SELECT f.name, count(*), count(DISTINCT value),
       coalesce((SELECT hits FROM hits h WHERE h.name = f.name AND NOT at_all), 0) / count(*),
       coalesce((SELECT hits FROM hits h WHERE h.name = f.name AND at_all), 0) / count(*)
FROM f GROUP BY f.name
"""

ATTRIBUTE_LOOKUP_SQL = f"""
SELECT object_key,
       CASE WHEN attributes IS NOT NULL AND list_contains(map_keys(attributes), 'Manufacturer')
            THEN attributes['Manufacturer'] ELSE 'Unknown' END AS value
FROM {_DICOM}
"""

DISTINCT_COUNTS_SQL = f"""
SELECT count(*) AS objects, count(DISTINCT patient_id) AS patients, count(DISTINCT filename) AS filenames,
       (SELECT count(*) FROM ({PARSED_LABELS_SQL})) AS label_rows,
       (SELECT count(DISTINCT studyid) FROM ({PARSED_LABELS_SQL})) AS label_studyids
FROM {_DICOM}
"""

VALIDATE_INPUTS_SQL = f"""
SELECT 'volume_not_3d' AS rule, object_key AS subject FROM {_DICOM}
WHERE modality = 'OPT' AND sop_class_uid = '1.2.840.10008.5.1.4.1.1.77.1.5.4'
  AND (pixel_data IS NULL
       OR coalesce(transfer_syntax_uid = '1.2.840.10008.1.2.4.50', false)
       OR coalesce(octet_length(pixel_data) <> coalesce(number_of_frames, 1)::BIGINT * pixel_rows * pixel_columns
                   * samples_per_pixel * bits_allocated / 8, true)
       OR coalesce(samples_per_pixel <> 1, true)
       OR number_of_frames IS NULL OR number_of_frames = 1)
UNION ALL
SELECT DISTINCT 'label_missing', filename FROM split_rows
WHERE disease_en IS NULL OR regexp_replace(disease_en, '^\\s+|\\s+$', '', 'g') = ''
UNION ALL
SELECT 'loss_series_missing', CAST(run_id AS VARCHAR) FROM loss_history GROUP BY run_id
HAVING count(*) FILTER (WHERE series = 'train') = 0 OR count(*) FILTER (WHERE series = 'val') = 0
"""

RESOLVE_WORK_LIST_SQL = """
SELECT w.row_index, w.filename, o.object_key, CASE WHEN o.object_key IS NULL THEN 'missing' ELSE 'found' END AS status
FROM work_list w LEFT JOIN scan_objects o ON w.filename = regexp_extract(o.object_key, '[^/]*$')
"""

ALLOW_LIST_SQL = f"""
SELECT object_key, filename FROM {_DICOM} WHERE filename IN (SELECT filename FROM work_list)
"""

PENDING_EXPORTS_SQL = f"""
SELECT object_key, filename, 'exports/middle/' || filename || '_middle_slice_rgb.jpg' AS output_path FROM {_DICOM}
WHERE 'exports/middle/' || filename || '_middle_slice_rgb.jpg' NOT IN
      (SELECT path FROM image_listing WHERE size_bytes > 0)
"""

GROUP_SIZES_SQL = """
SELECT modality, sop_class_uid, has_pixel_array, count(*) AS n FROM export_manifest
WHERE manifest_file = 'all.csv' AND modality IS NOT NULL AND sop_class_uid IS NOT NULL AND has_pixel_array IS NOT NULL
GROUP BY ALL
"""

EXPORT_TALLY_SQL = """
SELECT page, saved, not_saved,
       sum(saved) OVER (ORDER BY page)::BIGINT AS cum_saved, sum(not_saved) OVER (ORDER BY page)::BIGINT AS cum_not_saved
FROM (SELECT page, count(*) FILTER (WHERE manifest_file = 'meta.csv') AS saved,
             count(*) FILTER (WHERE manifest_file = 'others.csv') AS not_saved
      FROM export_manifest WHERE page IS NOT NULL GROUP BY page)
"""

MANIFEST_UPSERT_SQL = """
WITH h AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY written_at DESC, manifest_file) AS rn
    FROM export_manifest WHERE modality IS NOT NULL) WHERE rn = 1),
a AS (
  SELECT filename, bool_or(manifest_file = 'meta.csv') AS exported, min(written_at) AS first_written,
         max(written_at) AS last_written, count(*) AS rows
  FROM export_manifest GROUP BY filename)
SELECT a.filename, a.exported, h.modality, h.sop_class_uid, h.laterality, h.patient_name, h.has_pixel_array,
       h.ndim, h.page, a.first_written, a.last_written, a.rows
FROM a LEFT JOIN h ON a.filename = h.filename
"""

def _manifest_sql(table: str) -> str:
    return f"({MANIFEST_UPSERT_SQL.replace('export_manifest', table)})"


MANIFEST_MERGE_SQL = f"""
SELECT filename, coalesce(o.exported, false) OR coalesce(n.exported, false) AS exported,
       {", ".join(f"CASE WHEN n.modality IS NOT NULL THEN n.{c} ELSE o.{c} END AS {c}" for c in M.HEADER_COLUMNS)},
       CASE WHEN n.modality IS NOT NULL THEN 'new' WHEN o.modality IS NOT NULL THEN 'stored' END AS header_from,
       least(o.first_written, n.first_written) AS first_written, greatest(o.last_written, n.last_written) AS last_written
FROM {_manifest_sql("export_manifest")} o FULL JOIN {_manifest_sql("rerun_manifest")} n USING (filename)
"""

OUTPUT_RECONCILE_SQL = """
WITH ex AS (
  SELECT path, size_bytes,
         CASE WHEN regexp_extract(path, '[^/]*$') LIKE '%\\_middle\\_slice\\_rgb.jpg' ESCAPE '\\'
              THEN left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 21)
              ELSE regexp_extract(path, '[^/]*$') END AS filename
  FROM image_listing WHERE starts_with(path, 'exports/middle/'))
SELECT path, filename,
       CASE WHEN filename NOT IN (SELECT regexp_extract(object_key, '[^/]*$') FROM scan_objects) THEN 'orphan'
            WHEN size_bytes = 0 THEN 'empty' ELSE 'ok' END AS status
FROM ex
UNION ALL
SELECT DISTINCT 'exports/middle/' || filename || '_middle_slice_rgb.jpg', filename, 'lost'
FROM export_manifest
WHERE manifest_file = 'meta.csv'
  AND 'exports/middle/' || filename || '_middle_slice_rgb.jpg' NOT IN (SELECT path FROM image_listing)
"""

READ_SPLITS_SQL = """
SELECT regexp_replace(split_file, '\\.csv$', '') AS split, studyid, disease_en AS label, subdiscipline, filename,
       sop_class_uid, modality, laterality
FROM split_rows WHERE split_file IN ('train.csv', 'val.csv', 'test.csv')
"""

_GRID = """
WITH s AS (SELECT regexp_replace(split_file, '\\.csv$', '') AS split, disease_en AS label FROM split_rows),
grid AS (
  SELECT sp.split, lb.label, count(s.label) AS n
  FROM (SELECT DISTINCT split FROM s) sp CROSS JOIN (SELECT DISTINCT label FROM s) lb
  LEFT JOIN s ON s.split = sp.split AND s.label IS NOT DISTINCT FROM lb.label
  GROUP BY sp.split, lb.label),
shares AS (
  SELECT *, sum(n) OVER (PARTITION BY split)::BIGINT AS split_total,
         CASE WHEN sum(n) OVER (PARTITION BY split) > 0 THEN 100.0 * n / sum(n) OVER (PARTITION BY split) ELSE 0.0 END AS pct
  FROM grid)
"""

SPLIT_BALANCE_REPORT_SQL = _GRID + """
, ranks AS (
  SELECT label, CAST(row_number() OVER (ORDER BY tn DESC NULLS LAST, label) AS INTEGER) AS r FROM (
    SELECT label, max(CASE WHEN split = 'train' THEN n END) AS tn FROM grid GROUP BY label))
SELECT g.split, g.label, coalesce(a.short_label, g.label) AS short_label, g.n, g.split_total, g.pct,
       CAST(g.n AS VARCHAR) || ' (' || printf('%.1f', round_even(g.pct, 1)) || '%)' AS caption,
       CASE WHEN (SELECT count(*) FROM grid WHERE split = 'train') > 0 THEN r.r END AS train_rank
FROM shares g LEFT JOIN label_aliases a ON a.label = g.label LEFT JOIN ranks r ON r.label IS NOT DISTINCT FROM g.label
"""

STACKED_SHARE_SQL = _GRID + """
SELECT split, label, pct,
       coalesce(sum(pct) OVER (PARTITION BY split ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start,
       coalesce(sum(pct) OVER (PARTITION BY split ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + pct / 2 AS mid
FROM shares
"""

CLASS_COUNTS_WIDE_SQL = """
SELECT disease_en AS label,
       count(*) FILTER (WHERE split_file = 'train.csv') AS train,
       count(*) FILTER (WHERE split_file = 'val.csv') AS val,
       count(*) FILTER (WHERE split_file = 'test.csv') AS test,
       count(*) FILTER (WHERE split_file IN ('train.csv', 'val.csv', 'test.csv')) AS total
FROM split_rows GROUP BY disease_en
"""

CLASS_INDEX_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_id
FROM (SELECT DISTINCT disease_en AS label FROM split_rows WHERE disease_en IS NOT NULL)
"""

DUPLICATE_FILE_ROWS_SQL = """
SELECT s.*, c.n FROM split_rows s
JOIN (SELECT filename, count(*) AS n FROM split_rows GROUP BY filename HAVING count(*) > 1) c ON s.filename = c.filename
"""

PATIENT_SPLIT_LEAKAGE_SQL = """
SELECT studyid, list_sort(list(DISTINCT split)) AS splits, count(DISTINCT filename) AS files,
       count(DISTINCT filename) FILTER (WHERE split = 'train') AS train_files,
       count(DISTINCT filename) FILTER (WHERE split = 'test') AS test_files
FROM (SELECT *, regexp_replace(split_file, '\\.csv$', '') AS split FROM split_rows)
GROUP BY studyid HAVING count(DISTINCT split) > 1
"""

LOSS_CURVES_SQL = """
WITH latest AS (
  SELECT run_id, series, epoch, loss FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, series, epoch ORDER BY logged_at DESC, loss DESC) AS rn
    FROM loss_history WHERE series IN ('train', 'val')) WHERE rn = 1)
SELECT run_id, epoch, max(loss) FILTER (WHERE series = 'train') AS train_loss,
       max(loss) FILTER (WHERE series = 'val') AS val_loss
FROM latest GROUP BY run_id, epoch
"""

MODEL_RUNS_OVERVIEW_SQL = """
WITH sc AS (SELECT run_id, count(*) AS scored, count(*) FILTER (WHERE logits IS NULL) AS failed
            FROM model_scores GROUP BY run_id),
latest AS (
  SELECT run_id, series, epoch, loss, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, series, epoch ORDER BY logged_at DESC, loss DESC) AS rn,
           count(*) OVER (PARTITION BY run_id, series, epoch) AS cnt
    FROM loss_history) WHERE rn = 1),
fin AS (
  SELECT run_id,
         count(*) FILTER (WHERE cnt > 1) AS relogged,
         arg_max(loss, epoch) FILTER (WHERE series = 'train') AS final_train_loss,
         arg_max(loss, epoch) FILTER (WHERE series = 'val') AS final_val_loss
  FROM latest GROUP BY run_id),
ep AS (SELECT run_id, count(DISTINCT epoch) AS epochs FROM loss_history GROUP BY run_id)
SELECT coalesce(sc.run_id, fin.run_id) AS run_id, coalesce(scored, 0) AS scored, coalesce(failed, 0) AS failed,
       coalesce(epochs, 0) AS epochs, coalesce(relogged, 0) AS relogged, final_train_loss, final_val_loss
FROM sc FULL OUTER JOIN (fin JOIN ep USING (run_id)) ON sc.run_id = fin.run_id
"""
