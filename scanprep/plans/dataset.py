"""Jobs that build the labelled dataset: catalog, label parsing, join and split.

Each function takes ``(spark, root)``, ``root`` being the folder that holds
the Parquet tables, and returns a DataFrame. Jobs whose output is a stored
table write it once under the session's shared folder and return the table
read back, which also cuts the lineage for anything built on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from scanprep.operators import catalog as C
from scanprep.operators import dataset as D
from scanprep.operators import label_checks as Lc
from scanprep.operators import labels as L
from scanprep.operators import split as S
from scanprep.session import materialize, run_dir
from scanprep.sources import tables

log = logging.getLogger(__name__)


def parsed_labels(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_label_sheet(tables.label_sheet(spark, root))


def labelled_files(spark: SparkSession, root: str) -> DataFrame:
    return D.build_labelled_dataset(tables.scan_objects(spark, root), parsed_labels(spark, root))


def catalog_archive(spark: SparkSession, root: str) -> DataFrame:
    """Catalog every DICOM object, write it partitioned by route, report counts, return it.

    The route folders ('route=op', 'route=opt_volume', 'route=opt_other') are
    the per-route tables; objects with no route sit in the NULL partition.
    """
    cat = C.catalog(tables.scan_objects(spark, root))
    out = run_dir(spark, "catalog")
    C.write_catalog(cat, out)
    stored = spark.read.schema(cat.schema).parquet(out)
    counts = {r["route"]: r["n"] for r in C.route_counts(stored).collect()}  # one row per route
    log.info("catalog written to %s; rows per route: %s", out, counts)
    return stored.select(*C.CATALOG_COLUMNS)


def parse_label_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Parse the diagnosis sheet; write the labels and the quarantined lines once."""
    sheet = tables.label_sheet(spark, root)
    parsed = L.parse_label_sheet(sheet)
    out = run_dir(spark, "labels")
    parsed.write.mode("overwrite").parquet(f"{out}/labels")
    L.label_sheet_rejects(sheet).write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.schema(parsed.schema).parquet(f"{out}/labels")


def label_sheet_rejects(spark: SparkSession, root: str) -> DataFrame:
    return L.label_sheet_rejects(tables.label_sheet(spark, root))


def build_labelled_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Earliest diagnosis per tomography file, written once and read back."""
    labelled = labelled_files(spark, root)
    out = run_dir(spark, "labelled")
    labelled.write.mode("overwrite").parquet(out)
    return spark.read.schema(labelled.schema).parquet(out)


def stratified_split(
    spark: SparkSession,
    root: str,
    train_ratio: float = 0.7,
    val_ratio: float = 0.15,
    test_ratio: float = 0.15,
    min_samples: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Split labelled files; write one table per split (partitioned by split)."""
    S.check_ratios(train_ratio, val_ratio, test_ratio)
    # Quotas, bucket counts and ranks all read the labelled files: compute them once.
    labelled = materialize(labelled_files(spark, root), "labelled")
    split = S.stratified_split(labelled, "label", "filename", train_ratio, val_ratio, test_ratio, min_samples, seed)
    split = split.select("filename", "studyid", "label", "subdiscipline", "split")
    out = run_dir(spark, "splits")
    split.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.schema(split.schema).parquet(out).select(
        "filename", "studyid", "label", "subdiscipline", "split"
    )


def split_by_patient(
    spark: SparkSession,
    root: str,
    train_ratio: float = 0.7,
    val_ratio: float = 0.15,
    test_ratio: float = 0.15,
    min_samples: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Split labelled files so that no patient is in two splits; write one table per split."""
    S.check_ratios(train_ratio, val_ratio, test_ratio)
    labelled = materialize(labelled_files(spark, root), "labelled")
    ratios = {"train_ratio": train_ratio, "val_ratio": val_ratio, "test_ratio": test_ratio}
    split = S.split_by_group(labelled, **ratios, min_samples=min_samples, seed=seed)
    split = split.select("filename", "studyid", "label", "subdiscipline", "split")
    out = run_dir(spark, "patient-splits")
    split.write.partitionBy("split").parquet(out)
    return spark.read.schema(split.schema).parquet(out).select(*split.columns)


def diagnosis_split_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Files of each kept diagnosis per split and their share, from the split's sizing rule."""
    quotas = S.split_quotas(labelled_files(spark, root), "label")
    return S.split_distribution(quotas, "label")


def attribute_shortcuts(spark: SparkSession, root: str) -> DataFrame:
    """How well each header attribute, such as device or clinic, gives the diagnosis away by itself."""
    return Lc.attribute_shortcuts(labelled_files(spark, root), C.object_attributes(tables.scan_objects(spark, root)))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    return D.join_coverage(tables.scan_objects(spark, root), parsed_labels(spark, root))


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    return D.label_coverage(tables.scan_objects(spark, root), parsed_labels(spark, root))


def split_label_mismatch(spark: SparkSession, root: str) -> DataFrame:
    # The labelled files are counted, then joined: compute them once.
    labelled = materialize(labelled_files(spark, root), "labelled")
    return D.split_label_mismatch(tables.split_rows(spark, root), labelled)


def multi_label_patients(spark: SparkSession, root: str) -> DataFrame:
    return L.multi_label_patients(parsed_labels(spark, root))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return L.distinct_values(parsed_labels(spark, root))


def head_rows(spark: SparkSession, root: str, k: int = 0, n: int = 5) -> DataFrame:
    return L.head_rows(tables.label_sheet(spark, root), k, n)


def route_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.route_counts(C.catalog(tables.scan_objects(spark, root)))


# DuckDB SQL over the same tables (views named like the tables), stating what
# the jobs above return. The tests compare each job with its statement.

DICOM_OBJECTS_SQL = """
SELECT *, regexp_extract(object_key, '[^/]*$') AS filename,
       split_part(patient_name, '^', 1) AS patient_id
FROM scan_objects
WHERE lower(regexp_extract(object_key, '[^/]*$')) LIKE '%.dcm'
"""

PARSED_LABELS_SQL = r"""
SELECT line_no AS label_ord, f[2] AS studyid,
       regexp_replace(split_part(replace(term, '(disorder)', ''), '|', 2),
                      '^[\s\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
                      '', 'g') AS label,
       f[len(f)] AS subdiscipline
FROM (SELECT line_no, f, CASE WHEN len(f) >= 5 THEN array_to_string(f[4:len(f) - 1], ',') END AS term
      FROM (SELECT line_no, string_split(line, ',') AS f FROM label_sheet))
WHERE len(f) >= 5 AND strpos(term, '|') > 0
"""

LABELLED_FILES_SQL = f"""
SELECT filename, studyid, label, subdiscipline, label_ord, object_key, sop_class_uid, modality, laterality
FROM (
  SELECT d.filename, l.studyid, l.label, l.subdiscipline, l.label_ord, d.object_key,
         d.sop_class_uid, d.modality, d.laterality,
         row_number() OVER (PARTITION BY d.filename ORDER BY l.label_ord, d.object_key) AS rn
  FROM ({PARSED_LABELS_SQL}) l
  JOIN ({DICOM_OBJECTS_SQL}) d ON l.studyid = d.patient_id
  WHERE d.modality = 'OPT' AND d.sop_class_uid = '1.2.840.10008.5.1.4.1.1.77.1.5.4'
) WHERE rn = 1
"""

CATALOG_ARCHIVE_SQL = f"""
SELECT object_key, filename, patient_id, split_part(patient_name, '^', 2) AS doctor_id,
       patient_id || '-' || coalesce(laterality, '') AS record_name,
       coalesce(sop_class_uid, 'Unknown') AS sop_class_uid,
       coalesce(modality, 'Unknown') AS modality,
       coalesce(laterality, 'Unknown') AS laterality,
       CASE WHEN modality = 'OP' THEN 'op'
            WHEN modality = 'OPT' AND sop_class_uid = '1.2.840.10008.5.1.4.1.1.77.1.5.4' THEN 'opt_volume'
            WHEN modality = 'OPT' THEN 'opt_other' END AS route
FROM ({DICOM_OBJECTS_SQL})
"""

LABEL_SHEET_REJECTS_SQL = """
SELECT line_no, line,
       CASE WHEN len(f) < 5 THEN 'too_few_fields' ELSE 'no_coded_term' END AS reason
FROM (SELECT line_no, line, string_split(line, ',') AS f FROM label_sheet)
WHERE len(f) < 5 OR strpos(array_to_string(f[4:len(f) - 1], ','), '|') = 0
"""

MULTI_LABEL_PATIENTS_SQL = f"""
SELECT studyid, list(label ORDER BY label_ord) AS labels, count(*) AS n
FROM ({PARSED_LABELS_SQL}) GROUP BY studyid HAVING count(*) > 1
"""

DISTINCT_VALUES_SQL = f"""
SELECT label, count(*) AS rows, count(DISTINCT studyid) AS patients
FROM ({PARSED_LABELS_SQL}) GROUP BY label
"""

HEAD_ROWS_SQL = """
SELECT pos, line_no, line FROM (
  SELECT row_number() OVER (ORDER BY line_no) - 1 AS pos, line_no, line FROM label_sheet
) WHERE pos BETWEEN 0 AND 4
"""

JOIN_COVERAGE_SQL = f"""
WITH files AS (SELECT * FROM ({DICOM_OBJECTS_SQL})
               WHERE modality = 'OPT' AND sop_class_uid = '1.2.840.10008.5.1.4.1.1.77.1.5.4'),
     labels AS ({PARSED_LABELS_SQL})
SELECT (SELECT count(*) FROM labels l JOIN files f ON l.studyid = f.patient_id) AS joined_rows,
       (SELECT count(*) FROM files) AS catalog_rows,
       (SELECT count(*) FROM labels) AS label_rows,
       (SELECT count(DISTINCT f.filename) FROM labels l JOIN files f ON l.studyid = f.patient_id) AS labelled_files
"""

LABEL_COVERAGE_SQL = f"""
WITH files AS (
  SELECT patient_id, count(*) AS files,
         count(*) FILTER (WHERE modality = 'OPT' AND sop_class_uid = '1.2.840.10008.5.1.4.1.1.77.1.5.4') AS tomography_files
  FROM ({DICOM_OBJECTS_SQL}) WHERE patient_id IS NOT NULL GROUP BY patient_id),
labs AS (
  SELECT studyid AS patient_id, count(*) AS label_rows, list_sort(list(DISTINCT label)) AS labels
  FROM ({PARSED_LABELS_SQL}) WHERE studyid IS NOT NULL GROUP BY studyid)
SELECT coalesce(f.patient_id, l.patient_id) AS patient_id,
       coalesce(f.files, 0) AS files, coalesce(f.tomography_files, 0) AS tomography_files,
       coalesce(l.label_rows, 0) AS label_rows, coalesce(l.labels, []::VARCHAR[]) AS labels
FROM files f FULL OUTER JOIN labs l ON f.patient_id = l.patient_id
"""

SPLIT_LABEL_MISMATCH_SQL = f"""
SELECT s.filename, s.split_file, s.disease_en AS stored_label, c.label AS current_label,
       CASE WHEN c.label IS NULL THEN 'unlabelled' ELSE 'changed' END AS status
FROM split_rows s LEFT JOIN ({LABELLED_FILES_SQL}) c ON s.filename = c.filename
WHERE c.label IS NULL OR s.disease_en <> c.label
"""

_SPLIT_QUOTAS_SQL = f"""
counts AS (SELECT label, count(*) AS n_c FROM ({LABELLED_FILES_SQL}) GROUP BY label HAVING count(*) >= 30),
sizes AS (
  SELECT N, H, N - H AS T, S, H - S AS V FROM (
    SELECT N, H, CAST(ceil((1.0::DOUBLE - 0.15::DOUBLE / (0.15::DOUBLE + 0.15::DOUBLE)) * H) AS BIGINT) AS S
    FROM (SELECT N, CAST(ceil((1.0::DOUBLE - 0.7::DOUBLE) * N) AS BIGINT) AS H
          FROM (SELECT sum(n_c)::BIGINT AS N FROM counts)))),
t1 AS (
  SELECT c.label, c.n_c, s.*, (c.n_c * s.T) // s.N AS tb, (c.n_c * s.T) % s.N AS tr FROM counts c, sizes s),
t2 AS (
  SELECT *, tb + CASE WHEN row_number() OVER (ORDER BY tr DESC, label) <= T - sum(tb) OVER () THEN 1 ELSE 0 END AS t_c
  FROM t1),
v1 AS (
  SELECT *, n_c - t_c AS m_c,
         CASE WHEN H > 0 THEN ((n_c - t_c) * V) // H ELSE 0 END AS vb,
         CASE WHEN H > 0 THEN ((n_c - t_c) * V) % H ELSE 0 END AS vr FROM t2),
q AS (
  SELECT *, vb + CASE WHEN row_number() OVER (ORDER BY vr DESC, label) <= V - sum(vb) OVER () THEN 1 ELSE 0 END AS v_c
  FROM v1)
"""

DIAGNOSIS_SPLIT_DISTRIBUTION_SQL = f"""
WITH {_SPLIT_QUOTAS_SQL}
SELECT split, label, n, CASE WHEN tot > 0 THEN 100.0 * n / tot ELSE 0.0 END AS pct FROM (
  SELECT 'train' AS split, label, t_c AS n, T AS tot FROM q
  UNION ALL SELECT 'val', label, v_c, V FROM q
  UNION ALL SELECT 'test', label, n_c - t_c - v_c, S FROM q)
"""

# Rows are ranked inside each label by md5('<seed>:<file name>'), seed 42.
STRATIFIED_SPLIT_SQL = f"""
WITH {_SPLIT_QUOTAS_SQL},
r AS (
  SELECT f.filename, f.studyid, f.label, f.subdiscipline, q.t_c, q.v_c,
         row_number() OVER (PARTITION BY f.label ORDER BY md5('42:' || f.filename), f.filename) AS rk
  FROM ({LABELLED_FILES_SQL}) f JOIN q ON f.label = q.label)
SELECT filename, studyid, label, subdiscipline,
       CASE WHEN rk <= t_c THEN 'train' WHEN rk <= t_c + v_c THEN 'val' ELSE 'test' END AS split
FROM r
"""
