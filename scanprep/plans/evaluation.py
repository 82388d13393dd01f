"""Model evaluation jobs over the scored samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.operators import label_checks as Lc
from scanprep.operators import labels as L
from scanprep.operators import metrics as Me
from scanprep.operators import patient_metrics as Pm
from scanprep.plans.dataset import PARSED_LABELS_SQL
from scanprep.session import materialize
from scanprep.sources import tables


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return tables.model_scores(spark, root)


def predict_class(spark: SparkSession, root: str) -> DataFrame:
    return Me.predict_class(_scores(spark, root))


def one_hot(spark: SparkSession, root: str, num_classes: int = Me.NUM_CLASSES) -> DataFrame:
    return Me.one_hot(_scores(spark, root), num_classes)


def cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    return Me.cross_entropy(_scores(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return Me.confusion_matrix(_scores(spark, root))


def one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    return Me.one_vs_rest(_scores(spark, root))


def class_measures(spark: SparkSession, root: str) -> DataFrame:
    return Me.class_measures(_scores(spark, root))


def accuracy_summary(spark: SparkSession, root: str) -> DataFrame:
    return Me.accuracy_summary(_scores(spark, root))


def sample_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return Me.sample_accuracy(_scores(spark, root))


def top_k_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return Me.top_k_accuracy(_scores(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return Me.roc_auc(_scores(spark, root))


def predicted_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return Me.predicted_class_counts(_scores(spark, root))


def class_members(spark: SparkSession, root: str) -> DataFrame:
    return Me.class_members(_scores(spark, root))


def _scores_with_patients(spark: SparkSession, root: str) -> DataFrame:
    scores = _scores(spark, root)
    patients = materialize(Pm.file_patients(tables.scan_objects(spark, root), scores), "file-patients")
    return Pm.with_patients(scores, patients)


def leakage_effect(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy on files and patients that the training split holds, against that on unseen patients."""
    training = tables.split_rows(spark, root).where(F.col("split_file") == "train.csv")
    return Pm.leakage_effect(_scores_with_patients(spark, root), training)


def any_diagnosis_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy accepting every diagnosis that the sheet gives a patient."""
    labels = L.parse_label_sheet(tables.label_sheet(spark, root))
    return Pm.any_diagnosis_accuracy(_scores_with_patients(spark, root), labels, tables.label_aliases(spark, root))


def patient_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses of patients from all their images."""
    return Pm.patient_predictions(_scores_with_patients(spark, root))


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Scored images whose given diagnosis the model confidently contradicts, for clinicians to check first."""
    return Lc.suspect_labels(_scores(spark, root))


def accuracy_intervals(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Accuracy per run and split with a 95 % interval that allows for images of one patient being alike."""
    return Lc.accuracy_intervals(_scores_with_patients(spark, root), seed)


# DuckDB SQL over the same tables, stating what the jobs above return.

_SCORED = """
(SELECT *, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred
 FROM model_scores WHERE logits IS NOT NULL)
"""

_OVR = f"""
WITH s AS {_SCORED},
g AS (SELECT run_id, split, count(*) AS total FROM s GROUP BY run_id, split),
grid AS (SELECT g.*, CAST(k AS INTEGER) AS class_id FROM g, range(20) t(k))
SELECT grid.run_id, grid.split, grid.class_id,
       (SELECT count(*) FROM s WHERE s.run_id = grid.run_id AND s.split = grid.split
                                 AND s.target = grid.class_id AND s.pred = grid.class_id) AS tp,
       (SELECT count(*) FROM s WHERE s.run_id = grid.run_id AND s.split = grid.split
                                 AND s.target <> grid.class_id AND s.pred = grid.class_id) AS fp,
       (SELECT count(*) FROM s WHERE s.run_id = grid.run_id AND s.split = grid.split
                                 AND s.target = grid.class_id AND s.pred <> grid.class_id) AS fn,
       (SELECT count(*) FROM s WHERE s.run_id = grid.run_id AND s.split = grid.split
                                 AND s.target <> grid.class_id AND s.pred <> grid.class_id) AS tn
FROM grid
"""

PREDICT_CLASS_SQL = """
SELECT sample_id, run_id, split, target,
       list_transform(logits, lambda x: exp(x::DOUBLE) / list_sum(list_transform(logits, lambda y: exp(y::DOUBLE)))) AS probs,
       CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred
FROM model_scores
"""

ONE_HOT_SQL = """
SELECT sample_id,
       list_transform(range(20), lambda i: CASE WHEN i = target THEN 1 ELSE 0 END)::INTEGER[] AS target_one_hot,
       CASE WHEN logits IS NOT NULL THEN list_transform(range(20), lambda i:
            CASE WHEN i = list_position(logits, list_max(logits)) - 1 THEN 1 ELSE 0 END)::INTEGER[] END AS pred_one_hot,
       CASE WHEN target BETWEEN 0 AND 19 THEN target END AS target_decoded
FROM model_scores
"""

CROSS_ENTROPY_SQL = """
SELECT run_id, split,
       avg(ln(list_sum(list_transform(logits, lambda x: exp(x::DOUBLE)))) - logits[target + 1]::DOUBLE) AS loss,
       count(*) AS n
FROM model_scores WHERE logits IS NOT NULL AND target >= 0 AND target < len(logits)
GROUP BY run_id, split
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS {_SCORED},
grid AS (SELECT DISTINCT run_id, split, CAST(t.k AS INTEGER) AS target, CAST(p.k AS INTEGER) AS pred
         FROM s, range(20) t(k), range(20) p(k)),
c AS (SELECT run_id, split, target, pred, count(*) AS n FROM s GROUP BY ALL),
d AS (SELECT grid.*, coalesce(c.n, 0) AS n FROM grid LEFT JOIN c USING (run_id, split, target, pred))
SELECT run_id, split, target, pred, n,
       CASE WHEN sum(n) OVER (PARTITION BY run_id, split, target) > 0
            THEN n / sum(n) OVER (PARTITION BY run_id, split, target) ELSE 0.0 END AS share
FROM d
"""

ONE_VS_REST_SQL = _OVR

PREDICTED_CLASS_COUNTS_SQL = f"""
SELECT run_id, split, class_id, tp + fp AS predicted, tp + fn AS actual FROM ({_OVR})
"""

CLASS_MEASURES_SQL = f"""
WITH o AS ({_OVR}),
m AS (
  SELECT run_id, split, class_id,
         CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS sensitivity,
         CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END AS specificity,
         CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
              THEN (tp::DOUBLE * tn - fp::DOUBLE * fn) / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
  FROM o),
m2 AS (
  SELECT *, sqrt(sensitivity * specificity) AS g,
         CASE WHEN precision + sensitivity > 0 THEN 2 * precision * sensitivity / (precision + sensitivity) END AS f1
  FROM m)
SELECT run_id, split, class_id, accuracy, sensitivity, specificity, precision, g, f1, mcc FROM m2
UNION ALL
SELECT run_id, split, NULL, avg(accuracy), avg(sensitivity), avg(specificity), avg(precision), avg(g), avg(f1), avg(mcc)
FROM m2 GROUP BY run_id, split
"""

ACCURACY_SUMMARY_SQL = f"""
SELECT run_id, split, avg(CASE WHEN pred = target THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN pred = target THEN 1.0 ELSE 0.0 END) AS subset_accuracy,
       avg(CASE WHEN pred <> target THEN 1.0 ELSE 0.0 END) AS hamming_loss,
       1 - avg(CASE WHEN pred <> target THEN 1.0 ELSE 0.0 END) AS hamming_accuracy,
       count(*) AS n
FROM {_SCORED} GROUP BY run_id, split
"""

SAMPLE_ACCURACY_SQL = f"""
SELECT run_id, split, avg(CASE WHEN pred = target THEN 1.0 ELSE 0.0 END) AS set_accuracy,
       avg(CASE WHEN target <> 0 OR pred <> 0 THEN CASE WHEN target <> 0 AND pred <> 0 THEN 1.0 ELSE 0.0 END END)
         AS truthy_accuracy,
       count(*) FILTER (WHERE target = 0 AND pred = 0) AS truthy_nulls
FROM {_SCORED} GROUP BY run_id, split
"""

TOP_K_ACCURACY_SQL = """
SELECT run_id, split, avg(CASE WHEN r < 1 THEN 1.0 ELSE 0.0 END) AS top1, avg(CASE WHEN r < 2 THEN 1.0 ELSE 0.0 END) AS top2,
       count(*) AS n
FROM (SELECT run_id, split, len(list_filter(logits, lambda x: x > logits[target + 1])) AS r
      FROM model_scores WHERE logits IS NOT NULL)
GROUP BY run_id, split
"""

ROC_AUC_SQL = """
WITH p AS (
  SELECT run_id, split, target,
         list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE)
                                          / list_sum(list_transform(logits, lambda y: exp(y::DOUBLE - list_max(logits)::DOUBLE)))) AS probs
  FROM model_scores WHERE logits IS NOT NULL),
e AS (SELECT run_id, split, CAST(k AS INTEGER) AS class_id, probs[k + 1] AS s, target = k AS pos
      FROM p, range(20) t(k)),
r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, split, class_id, s) - 1) / 2.0 AS rk
      FROM e WINDOW w AS (PARTITION BY run_id, split, class_id ORDER BY s)),
c AS (SELECT run_id, split, class_id, count(*) FILTER (WHERE pos) AS positives,
             count(*) FILTER (WHERE NOT pos) AS negatives, sum(rk) FILTER (WHERE pos) AS rs
      FROM r GROUP BY ALL),
a AS (SELECT run_id, split, class_id,
             CASE WHEN positives > 0 AND negatives > 0
                  THEN (rs - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc,
             positives, negatives FROM c)
SELECT * FROM a
UNION ALL SELECT run_id, split, NULL, avg(auc), NULL, NULL FROM a GROUP BY run_id, split
"""

CLASS_MEMBERS_SQL = """
SELECT target, list(sample_id ORDER BY sample_id) AS sample_ids, count(*) AS n FROM model_scores GROUP BY target
"""

_FILE_PATIENTS = f"""
fp AS (SELECT regexp_extract(object_key, '[^/]*$') AS filename, split_part(arg_min(ROW(patient_name), object_key)[1], '^', 1) AS patient
       FROM scan_objects GROUP BY 1),
s AS (SELECT x.*, fp.patient FROM {_SCORED} x LEFT JOIN fp ON fp.filename = x.filename)
"""

SUSPECT_LABELS_SQL = f"""
WITH s AS (
  SELECT *, list_transform(logits, lambda x: exp(x::DOUBLE) / list_sum(list_transform(logits, lambda y: exp(y::DOUBLE)))) AS probs
  FROM {_SCORED}),
t AS (SELECT run_id, split, target AS k, avg(probs[target + 1]) AS least FROM s GROUP BY ALL),
c AS (
  SELECT s.*, k, row_number() OVER (PARTITION BY sample_id ORDER BY round(probs[k + 1], 12) DESC, k) AS rn
  FROM s JOIN t ON s.run_id = t.run_id AND s.split = t.split AND probs[k + 1] >= least - 1e-9)
SELECT sample_id, run_id, split, filename, target, k, probs[target + 1], probs[k + 1] FROM c WHERE rn = 1 AND k <> target
"""

LEAKAGE_EFFECT_SQL = f"""
WITH {_FILE_PATIENTS},
t AS (SELECT * FROM split_rows WHERE split_file = 'train.csv'),
seen AS (
  SELECT s.*, CASE WHEN filename IN (SELECT filename FROM t WHERE filename IS NOT NULL) THEN 'file'
                   WHEN patient IS NULL THEN 'unknown'
                   WHEN patient IN (SELECT studyid FROM t WHERE studyid IS NOT NULL) THEN 'patient' ELSE 'unseen' END AS seen
  FROM s)
SELECT run_id, split, seen, count(*), count(*) FILTER (pred = target), count(*) FILTER (pred = target) / count(*)
FROM seen GROUP BY run_id, split, seen
"""

ANY_DIAGNOSIS_ACCURACY_SQL = f"""
WITH {_FILE_PATIENTS},
sheet AS ({PARSED_LABELS_SQL}),
known AS (SELECT DISTINCT studyid, class_id FROM sheet JOIN label_aliases USING (label) WHERE class_id IS NOT NULL),
c AS (
  SELECT s.*, coalesce(pred = target, false) AS hit,
         coalesce(pred <> target, false) AND EXISTS (SELECT 1 FROM known WHERE studyid = patient AND class_id = pred) AS near
  FROM s)
SELECT run_id, split, count(*), count(*) FILTER (hit), count(*) FILTER (near), count(*) FILTER (hit) / count(*),
       count(*) FILTER (hit OR near) / count(*)
FROM c GROUP BY run_id, split
"""

PATIENT_PREDICTIONS_SQL = f"""
WITH {_FILE_PATIENTS},
p AS (
  SELECT run_id, split, patient, k,
         avg(exp(logits[k + 1]::DOUBLE) / list_sum(list_transform(logits, lambda y: exp(y::DOUBLE)))) AS mean
  FROM s, range(20) t(k) WHERE patient IS NOT NULL GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY run_id, split, patient ORDER BY round(mean, 12) DESC, k) AS rn FROM p),
targets AS (
  SELECT run_id, split, patient, target, sum(count(*)) OVER (PARTITION BY run_id, split, patient) AS images,
         row_number() OVER (PARTITION BY run_id, split, patient ORDER BY count(*) DESC, target) AS rn
  FROM s WHERE patient IS NOT NULL GROUP BY run_id, split, patient, target)
SELECT b.run_id, b.split, b.patient, CAST(images AS BIGINT), CAST(k AS INTEGER), mean, target
FROM best b JOIN targets t ON b.run_id = t.run_id AND b.split = t.split AND b.patient = t.patient AND b.rn = 1 AND t.rn = 1
"""
