"""Checks of labels and images before a classifier is trusted: shortcuts, doubtful labels, hidden copies, intervals."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.functions import scores as Sc
from scanprep.operators.joins import skew_safe_join
from scanprep.operators.metrics import GROUP, NUM_CLASSES, scored
from scanprep.operators.ranking import broadcast_if_small
from scanprep.session import materialize

REDRAWS = 10_000


def _guessed(files: DataFrame, by: list[str]) -> DataFrame:
    """Files and right guesses per ``name``, guessing each patient's labels from other patients' in the same group ``by``.

    A group's labels are counted once, and a patient's own are taken off, so no
    two files are ever compared. There are no more labels than diagnoses.
    """
    own = files.groupBy(*by, "studyid", "label").agg(F.count(F.lit(1)).alias("n"))
    counts = F.collect_list(F.struct("label", "n"))
    patients = own.groupBy(*by, "studyid").agg(F.map_from_entries(counts).alias("own"))
    every = own.groupBy(*by, "label").agg(F.sum("n").alias("n")).groupBy(*by).agg(counts.alias("every"))
    met = skew_safe_join(patients, materialize(every, "label-counts"), by, salt_cols=["studyid"])

    def left(entry: Column) -> Column:
        return F.coalesce(F.try_element_at("own", entry["label"]), F.lit(0)) - entry["n"]

    others = F.transform("every", lambda e: F.struct(left(e).alias("less"), e["label"].alias("label")))
    guess = F.array_min(F.filter(others, lambda e: e["less"] < 0))["label"]
    right = F.coalesce(F.try_element_at("own", guess), F.lit(0))
    files_of = F.aggregate(F.map_values("own"), F.lit(0).cast("long"), lambda total, n: total + n)
    return met.groupBy("name").agg(F.sum(files_of).alias("files"), F.sum(right).alias("right"))


def attribute_shortcuts(labelled: DataFrame, attributes: DataFrame) -> DataFrame:
    """How well each header attribute alone gives the diagnosis away, per attribute ``name``.

    A file's guess is the most frequent label of other patients' files with the
    same value (the first in code-point order on ties). ``accuracy`` is the
    share of right guesses, ``baseline`` the same if the value is disregarded.
    """
    known = attributes.where(F.col("value").isNotNull())
    files = labelled.select("object_key", "studyid", "label").join(known, "object_key")
    files = materialize(files.select("name", "value", "studyid", "label"), "labelled-attributes")
    by_value, at_all = _guessed(files, ["name", "value"]), _guessed(files, ["name"])
    values = files.groupBy("name").agg(F.count_distinct("value").alias("value_count"))
    found = by_value.join(values, "name").join(at_all.select("name", F.col("right").alias("base")), "name")
    share = (F.col("right") / F.col("files")).alias("accuracy"), (F.col("base") / F.col("files")).alias("baseline")
    return found.select("name", "files", "value_count", *share)


def suspect_labels(scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Scored rows whose label a model confidently contradicts, with the class it suggests.

    A class is confident for a row that gives it at least the probability that
    the rows labelled with it get on average, per run and split.
    """
    rows = scored(scores).withColumn("probs", Sc.softmax("logits"))
    own = F.avg(F.get("probs", F.col("target")))
    means = rows.groupBy(*GROUP, "target").agg(own.alias("mean"))
    means = means.groupBy(*GROUP).agg(F.map_from_entries(F.collect_list(F.struct("target", "mean"))).alias("means"))
    rows = rows.join(broadcast_if_small(means), GROUP)  # one row per run and split

    def rank(k: int) -> Column:
        p, least = F.get("probs", F.lit(k)), F.try_element_at("means", F.lit(k))
        return F.when(p >= least - 1e-9, F.struct((-p).alias("less"), F.lit(k).alias("k")))

    best = F.array_min(F.array_compact(F.array(*(rank(k) for k in range(num_classes)))))
    rows = rows.withColumn("suggested", best["k"]).where("suggested <> target")
    probs = (F.get("probs", F.col(c)).alias(f"{name}_prob") for c, name in (("target", "target"), ("suggested", "suggested")))
    return rows.select("sample_id", *GROUP, "filename", "target", "suggested", *probs)


def _interval(seed: int, redraws: int):
    def interval(key: tuple, shapes: pd.DataFrame) -> pd.DataFrame:
        shapes = shapes.sort_values(["rows", "right"])
        rows, right, groups = (shapes[c].to_numpy() for c in ("rows", "right", "groups"))
        rng = np.random.default_rng([seed, crc32(repr(tuple(map(str, key))).encode())])
        drawn = np.concatenate(
            [(lambda n: (n @ right) / (n @ rows))(rng.multinomial(groups.sum(), groups / groups.sum(), 100)) for _ in range(redraws // 100)]
        )
        low, high = np.quantile(drawn, [0.025, 0.975], method="inverted_cdf")
        n = int(groups @ rows)
        return pd.DataFrame([(*key, n, int(groups.sum()), groups @ right / n, low, high)])

    return interval


def accuracy_intervals(rows: DataFrame, seed: int = 42, redraws: int = REDRAWS) -> DataFrame:
    """Accuracy per run and split with a 95 % interval from redrawing whole patients.

    ``rows`` come from ``with_patients``; a row without a patient stands for
    itself. Patients with equally many images and right predictions are alike
    in a redraw, so only the counts of such kinds are drawn from.
    """
    alone = F.when(F.col("patient").isNull(), F.col("sample_id"))
    right = F.count_if(F.col("pred") == F.col("target"))
    groups = rows.groupBy(*GROUP, "patient", alone.alias("alone")).agg(F.count(F.lit(1)).alias("rows"), right.alias("right"))
    kinds = groups.groupBy(*GROUP, "rows", "right").agg(F.count(F.lit(1)).alias("groups"))
    schema = "run_id long, split string, n long, patients long, accuracy double, low double, high double"
    return kinds.groupBy(*GROUP).applyInPandas(_interval(seed, redraws), schema)


def duplicate_images(images: DataFrame, splits: DataFrame) -> DataFrame:
    """Images of the same size and bytes under several file names, with what their group reaches.

    ``images`` has one row per ``filename``; ``splits`` the files' patients,
    labels and split files. One row per such file name, its group named after
    the smallest one.
    """
    same = ["pixel_rows", "pixel_columns", "digest"]
    known = images.select("filename", "pixel_rows", "pixel_columns", F.sha2("image", 256).alias("digest"))
    known = materialize(known.join(splits.select("filename").distinct(), "filename", "left_semi"), "image-digests")
    groups = known.groupBy(same).agg(F.min("filename").alias("first_filename"), F.count(F.lit(1)).alias("files"))
    groups = materialize(groups.where("files > 1"), "same-images")
    members = skew_safe_join(known, groups, same, salt_cols=["filename"]).select("filename", "first_filename", "files")
    members = materialize(members, "image-copies")
    rows = splits.select("filename", "studyid", "disease_en", "split_file").join(members, "filename")
    reach = rows.groupBy("first_filename").agg(
        F.count_distinct("studyid").alias("patients"),
        F.count_distinct("disease_en").alias("labels"),
        F.sort_array(F.collect_set(F.regexp_replace("split_file", r"\.csv$", ""))).alias("splits"),
    )
    found = skew_safe_join(members, materialize(reach, "image-reach"), ["first_filename"], salt_cols=["filename"])
    return found.select("filename", "first_filename", "files", "patients", "labels", "splits")
