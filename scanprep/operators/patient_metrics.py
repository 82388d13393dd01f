"""Classifier evaluation by patient: whose images a model saw in training, and diagnoses of whole patients.

Scores name files; the archive tells whose they are. Each file name is reduced
to one patient before it meets the scores, so copies of a file in the archive
multiply no scored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.functions import patients as P
from scanprep.functions import scores as Sc
from scanprep.functions.paths import basename
from scanprep.operators.joins import skew_safe_join
from scanprep.operators.metrics import GROUP, NUM_CLASSES, scored


def file_patients(objects: DataFrame, names: DataFrame) -> DataFrame:
    """(filename, patient) of the files in ``names`` that the archive holds.

    Of several objects with the name, the one with the smallest key counts;
    ``patient`` is NULL when that one has no patient name.
    """
    files = objects.select("object_key", "patient_name", basename("object_key").alias("filename"))
    wanted = skew_safe_join(files, names.select("filename").distinct(), ["filename"], "left_semi", ["object_key"])
    first = F.min(F.struct("object_key", "patient_name"))["patient_name"]
    return wanted.groupBy("filename").agg(P.patient_id(first).alias("patient"))


def with_patients(scores: DataFrame, patients: DataFrame) -> DataFrame:
    """Scored rows with ``pred`` and ``patient``; NULL where the file or its patient is unknown."""
    return skew_safe_join(scored(scores), patients, ["filename"], "left", ["sample_id"])


def _accuracy(rows: DataFrame, by: list[str], *more: Column) -> DataFrame:
    correct = F.count_if(F.col("pred") == F.col("target"))
    found = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), correct.alias("correct"), *more)
    return found.withColumn("accuracy", F.col("correct") / F.col("n"))


def leakage_effect(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Accuracy by what training had seen: the 'file', its 'patient', neither ('unseen'), or 'unknown' patients.

    ``rows`` come from ``with_patients``; ``training`` has the ``filename`` and
    ``studyid`` of the images that the model was trained on.
    """
    files = training.select("filename").distinct().withColumn("_file", F.lit(True))
    people = training.select(F.col("studyid").alias("patient")).distinct().withColumn("_patient", F.lit(True))
    met = skew_safe_join(rows, files, ["filename"], "left", ["sample_id"])
    met = skew_safe_join(met, people, ["patient"], "left", ["sample_id"])
    seen = (
        F.when(F.col("_file"), "file")
        .when(F.col("patient").isNull(), "unknown")
        .when(F.col("_patient"), "patient")
        .otherwise("unseen")
    )
    return _accuracy(met.withColumn("seen", seen), [*GROUP, "seen"])


def any_diagnosis_accuracy(rows: DataFrame, labels: DataFrame, aliases: DataFrame) -> DataFrame:
    """Accuracy when any diagnosis of the patient counts, beside that on the target alone.

    ``other`` counts wrong predictions that name another diagnosis of the
    patient on the sheet (``labels``); ``aliases`` gives the labels' class ids.
    """
    classes = aliases.where(F.col("class_id").isNotNull()).select("label", "class_id").distinct()
    known = labels.select("label", F.col("studyid").alias("patient")).join(classes, "label")
    known = known.groupBy("patient").agg(F.collect_set("class_id").alias("classes"))  # at most all class ids
    met = skew_safe_join(rows, known, ["patient"], "left", ["sample_id"])
    other = (F.col("pred") != F.col("target")) & F.array_contains("classes", F.col("pred"))
    found = _accuracy(met, GROUP, F.count_if(other).alias("other"))
    any_accuracy = (F.col("correct") + F.col("other")) / F.col("n")
    return found.select(*GROUP, "n", "correct", "other", "accuracy", any_accuracy.alias("any_accuracy"))


def patient_predictions(rows: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """One diagnosis per patient: the class with the highest mean probability over the patient's images.

    ``target`` is the patient's most frequent one. Ties go to the lower class
    id. Sums combine map-side, so a patient with many images costs no more
    than others.
    """
    known = rows.where(F.col("patient").isNotNull()).withColumn("probs", Sc.softmax("logits"))
    means = F.array(*(F.avg(F.get("probs", F.lit(i))) for i in range(num_classes)))
    found = known.groupBy(*GROUP, F.col("patient").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("images"), means.alias("means"), F.mode("target", True).alias("target")
    )
    return found.select(
        *GROUP, "patient_id", "images", Sc.argmax("means").alias("pred"), F.array_max("means").alias("probability"), "target"
    )
