"""The organised image tree ``tree/<split>/<label>/<image>`` read from an output listing.

Class ids number each split's distinct labels from 0 in code-point order. They
are computed on the distinct (split, label) table, which has one row per class,
and attached with a size-checked broadcast; the image rows are never funnelled
through a per-split window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions.paths import TREE_FOLDER, basename, strip_image_suffix
from scanprep.operators.ranking import broadcast_if_small


def read_image_tree(listing: DataFrame) -> DataFrame:
    """Tree images with split, label, class id and source file name."""
    prefix = TREE_FOLDER + "/"
    t = listing.where(F.col("path").startswith(prefix) & (F.size(F.split("path", "/", -1)) >= 4))
    split = F.split_part(F.col("path"), F.lit("/"), F.lit(2))
    image = basename("path")
    label_start = F.lit(len(prefix) + 2) + F.length(split)
    label_len = F.length("path") - F.length(image) - label_start
    t = t.select(
        "path",
        split.alias("split"),
        F.substring(F.col("path"), label_start, label_len).alias("label"),
        strip_image_suffix(image).alias("filename"),
        "size_bytes",
    )
    return with_class_ids(t)


def class_ids(images: DataFrame) -> DataFrame:
    """(split, label, class_id) for every class of every split."""
    classes = images.select("split", "label").distinct()
    w = Window.partitionBy("split").orderBy("label")
    return classes.withColumn("class_id", (F.row_number().over(w) - 1).cast("int"))


def with_class_ids(images: DataFrame) -> DataFrame:
    ids = broadcast_if_small(class_ids(images))
    return images.join(ids, ["split", "label"], "inner").select(
        "path", "split", "label", "class_id", "filename", "size_bytes"
    )


def class_range(images: DataFrame, start: int = 0, end: int = 4) -> DataFrame:
    """Images whose class id lies in [start, end], both ends included."""
    return images.where(F.col("class_id").between(int(start), int(end))).select("path", "split", "label", "class_id")


def class_id_drift(images: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per (split, label) of the tree: its folder-order class id against the model's class id.

    Tree class ids number the labels present in one split, so a split that
    lacks a class shifts the ids after it. ``status`` is 'match', 'shifted'
    (both known, different) or 'unknown' (the model has no id for the label).
    """
    ids = images.select("split", "label", "class_id").distinct()
    model = aliases.select("label", F.col("class_id").alias("model_class_id"))
    j = ids.join(broadcast_if_small(model), "label", "left")
    status = (
        F.when(F.col("model_class_id").isNull(), F.lit("unknown"))
        .when(F.col("model_class_id") == F.col("class_id"), F.lit("match"))
        .otherwise(F.lit("shifted"))
    )
    return j.select(
        "split", "label", F.col("class_id").alias("tree_class_id"), "model_class_id", status.alias("status")
    )


def tree_paths(listing: DataFrame) -> DataFrame:
    """Every listed path under ``tree/`` with its split and label, no class ids.

    Unlike ``read_image_tree`` it keeps paths without a label folder
    (``tree/<split>/<image>``); their label is ''.
    """
    prefix = TREE_FOLDER + "/"
    return listing.where(F.col("path").startswith(prefix)).select(
        "path",
        F.split_part(F.col("path"), F.lit("/"), F.lit(2)).alias("split"),
        F.regexp_extract(F.col("path"), r"^[^/]*/[^/]*/(.*)/[^/]*$", 1).alias("label"),
        "size_bytes",
    )
