"""Model jobs: train a classifier on the split's images, score images, preview transforms."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.functions.hashing import seeded_hash
from scanprep.operators import augment as Au
from scanprep.operators import balance as B
from scanprep.operators import model as Mo
from scanprep.operators import sampling as Sa
from scanprep.operators.joins import skew_safe_join
from scanprep.operators.ranking import rank_within
from scanprep.plans import images as PI
from scanprep.session import materialize, run_dir
from scanprep.sources import tables


def score_images(
    spark: SparkSession,
    root: str,
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None,
    batch_size: int = 16,
    model_dir: str | None = None,
) -> DataFrame:
    """Class scores of every exported middle frame from a trained model (batches of ``batch_size``).

    The model is the caller's ``make_predict_fn``, or the classifier that
    training stored in ``model_dir``. Without either, one is trained first on
    the images of the training split.
    """
    if make_predict_fn is None:
        if model_dir is None:
            model_dir = f"{run_dir(spark, 'train')}/model"
            train_image_classifier(spark, root, model_dir=model_dir)
        trained = MultilayerPerceptronClassificationModel.load(model_dir)
        make_predict_fn = Mo.linear_predict_fn(Mo.linear_weights(trained))
    saved = PI.frames(spark, root).select("object_key", "filename", "image", "pixel_rows", "pixel_columns")
    return Mo.score_images(saved, make_predict_fn, batch_size=batch_size).select("object_key", "filename", "logits")


def training_samples(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """``split``, ``class_id`` and ``features`` of the stored training and validation rows that have an image.

    Rows that repeat a file stay apart. They are written once; returns them and the number of classes.
    """
    splits = B.read_splits(tables.split_rows(spark, root))
    ids = B.class_index(tables.split_rows(spark, root))
    saved = PI.frames(spark, root, splits).select("filename", "image", "pixel_rows", "pixel_columns")
    images = Mo.image_features(saved).select("filename", array_to_vector("features").alias("features"))
    rows = splits.where(F.col("split").isin("train", "val")).join(ids, "label").join(images, "filename")
    return materialize(rows.select("split", "class_id", "features"), "samples"), ids.count()


def _has_training_rows(samples: DataFrame) -> bool:
    return not samples.where("split = 'train'").isEmpty()


def train_image_classifier(
    spark: SparkSession, root: str, epochs: int = 5, start_dir: str | None = None, model_dir: str | None = None, run_id: int = 0
) -> DataFrame:
    """Train a classifier on the training split's images; log its training and validation loss after each epoch.

    It starts from the model in ``start_dir``, if given, to fine-tune that one.
    The trained model is stored in ``model_dir`` (a new folder by default),
    ready for ``score_images`` and for more training. Without training images
    the log is empty and there is no model.
    """
    samples, classes = training_samples(spark, root)
    start = MultilayerPerceptronClassificationModel.load(start_dir) if start_dir else None
    log, model = [], None
    for epoch, (model, _, after) in enumerate(Mo.train_epochs(samples, classes, epochs * _has_training_rows(samples), start)):
        log += [(run_id, split, epoch, loss, datetime.now(timezone.utc)) for split, loss in sorted(after.items())]
    if model:
        model.write().overwrite().save(model_dir or f"{run_dir(spark, 'train')}/model")
    return spark.createDataFrame(log, "run_id long, series string, epoch int, loss double, logged_at timestamp")


def resume_training(
    spark: SparkSession, root: str, epochs: int = 4, stop_after: int = 2, seed: int = 42, model_dir: str | None = None
) -> DataFrame:
    """Train for ``stop_after`` epochs, store the model, and train the other epochs from what was stored.

    One row per epoch with the mean cross-entropy of all training samples
    before and after it and that of the validation samples after it; ``session``
    is 2 for the epochs after the stop. Without training samples there are none.
    """
    model_dir = model_dir or f"{run_dir(spark, 'train')}/model"
    samples, classes = training_samples(spark, root)
    count = samples.where("split = 'train'").count()
    rows, start = [], None
    for session, some in ((1, min(stop_after, epochs)), (2, max(epochs - stop_after, 0))):
        if not count or not some:
            continue
        for model, before, after in Mo.train_epochs(samples, classes, some, start, seed):
            rows.append((len(rows), session, count, before["train"], after["train"], after.get("val")))
        model.write().overwrite().save(model_dir)
        start = MultilayerPerceptronClassificationModel.load(model_dir)
    schema = "epoch int, session int, samples long, start_loss double, end_loss double, val_loss double"
    return spark.createDataFrame(rows, schema)


def cross_validate_classifier(spark: SparkSession, root: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Score every labelled image with a classifier that never saw its patient.

    Patients are dealt over ``folds`` by seeded hash, as evenly as possible; each
    fold is scored by a classifier trained on the others.
    """
    found = PI.labelled_images(spark, root)
    patients = found.select("studyid", F.lit(0).alias("all")).distinct().withColumn("_h", seeded_hash(seed, "studyid"))
    placed = rank_within(patients, ["all"], "_h", "studyid").select("studyid", (F.col("rank") % folds).cast("int").alias("fold"))
    samples = Mo.image_features(skew_safe_join(found, materialize(placed, "folds"), ["studyid"], salt_cols=["filename"]))
    columns = ["filename", "studyid", F.col("class_id").cast("int").alias("class_id"), "fold"]
    samples = materialize(samples.select(*columns, array_to_vector("features").alias("features")), "samples")
    classes = samples.agg(F.max("class_id")).first()[0]
    scored = Mo.cross_validate(samples, 1 if classes is None else classes + 1, folds, seed=seed)
    return scored.select("filename", "studyid", "class_id", "fold", "probs", "pred", "train_loss")


def augment_samples(
    spark: SparkSession,
    root: str,
    i: int = 3,
    j: int = 5,
    augmentation: Au.Augmentation = Au.flip_and_jitter,
    seed: int = 42,
    split: str = "train",
) -> DataFrame:
    """``j`` augmented copies of each of ``i`` sampled tree images (matched to exported frames)."""
    tree = PI.image_tree(spark, root).withColumn("filename", PI.source_name())
    usable = tree.join(PI.frame_names(spark, root), "filename", "left_semi").drop("filename")
    samples = Sa.sample_rows(usable, split, i, seed)
    paired = PI.sampled_images(spark, root, samples)
    return Au.augment(paired, j, augmentation, seed).select("path", "label", "rep", "image", "pixel_rows", "pixel_columns")


def transform_grid(
    spark: SparkSession,
    root: str,
    transforms: dict[str, Au.Transform | None] | None = None,
    max_classes: int = 10,
    seed: int = 42,
    split: str = "train",
) -> DataFrame:
    """Each named transform applied to one sampled image per chosen class."""
    samples = Sa.sample_classes(PI.image_tree(spark, root), split, max_classes, seed)
    paired = PI.sampled_images(spark, root, samples, only_new=True)
    return Au.transform_grid(paired, transforms).select("path", "class_id", "name", "image")
