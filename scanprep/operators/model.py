"""Image classifier scoring and training on Spark.

Scoring runs a caller's model through ``predict_batch_udf``: Arrow batches of
fixed-size inputs are handed to the model's predict function a batch at a
time, on every executor, with no driver round trip per image.

Training fits Spark ML's perceptron classifier without hidden layers (softmax
regression) on the same inputs. An epoch is one short fit that starts from the
weights of the one before, so training can stop after any epoch and go on later
from a stored model, or from one that was trained on other images.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanprep.functions.scores import argmax
from scanprep.operators.pixels import with_arrays

INPUT_SIZE = 32


def _resize_grey(img: bytes, rows: int, cols: int, size: int) -> np.ndarray:
    """Nearest-neighbour resize of the grey channel of an RGB image to size x size, in [0, 1]."""
    grey = np.frombuffer(img, dtype=np.uint8)[0::3].reshape(rows, cols)
    ri = (np.arange(size) * rows) // size
    ci = (np.arange(size) * cols) // size
    return (grey[np.ix_(ri, ci)].astype(np.float32) / np.float32(255.0)).ravel()


def image_features(images: DataFrame, size: int = INPUT_SIZE) -> DataFrame:
    """Adds ``features``: the image resized to ``size`` x ``size`` grey values in [0, 1]."""
    return with_arrays(images, "features", partial(_resize_grey, size=size))


def linear_predict_fn(weights: np.ndarray) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """Model factory for ``predict_batch_udf``: logits = [x, 1] @ weights.T."""

    def make() -> Callable[[np.ndarray], np.ndarray]:
        w = np.asarray(weights, dtype=np.float64)

        def predict(x: np.ndarray) -> np.ndarray:
            xb = np.concatenate([x.astype(np.float64), np.ones((x.shape[0], 1))], axis=1)
            return (xb @ w.T).astype(np.float32)

        return predict

    return make


def linear_weights(model: MultilayerPerceptronClassificationModel) -> np.ndarray:
    """A trained classifier's weights as ``linear_predict_fn`` takes them, one row per class."""
    _, classes = model.getLayers()
    weights = model.weights.toArray()
    return weights.reshape(-1, classes).T


def score_images(
    images: DataFrame,
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
    size: int = INPUT_SIZE,
    batch_size: int = 16,
) -> DataFrame:
    """Raw class scores (``logits``) per image from a model run in Arrow batches."""
    model = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[[size * size]],
    )
    feats = image_features(images, size)
    return feats.withColumn("logits", model(F.col("features"))).drop("features")


def fit_epoch(
    train: DataFrame, classes: int, start: DenseVector | None = None, steps: int = 5, seed: int = 42, size: int = INPUT_SIZE
) -> MultilayerPerceptronClassificationModel:
    """One epoch: ``steps`` passes over ``train`` (``features`` vectors, ``class_id``), beginning with the weights ``start``.

    Without ``start`` they begin at small random values that ``seed`` fixes. No
    steps give a model with the weights it starts from.
    """
    fitter = MultilayerPerceptronClassifier(labelCol="class_id", layers=[size * size, classes], maxIter=steps, seed=seed)
    return (fitter.setInitialWeights(start) if start else fitter).fit(train)


def share_weights(train: DataFrame, classes: int, size: int = INPUT_SIZE) -> DenseVector:
    """Weights that give every image the classes' shares of ``train``, whatever it shows."""
    counts = dict(train.groupBy("class_id").count().collect())  # one row per class
    shares = np.array([counts.get(k, 0) for k in range(classes)]) / max(1, sum(counts.values()))
    return DenseVector(np.concatenate([np.zeros(size * size * classes), np.log(np.maximum(shares, 1e-9))]))


def mean_losses(model: MultilayerPerceptronClassificationModel, samples: DataFrame) -> dict[str, float]:
    """Mean cross-entropy of ``model`` over the samples of each ``split``."""
    right = F.element_at(vector_to_array("probability"), F.col("class_id").cast("int") + 1)
    loss = F.avg(-F.log(F.greatest(right, F.lit(1e-300))))
    rows = model.transform(samples).groupBy("split").agg(loss.alias("loss")).collect()  # one row per split
    # Sums differ in their last digits from run to run, as tasks end in another order.
    return {r["split"]: round(r["loss"], 12) for r in rows}


def train_epochs(
    samples: DataFrame,
    classes: int,
    epochs: int,
    start: MultilayerPerceptronClassificationModel | None = None,
    seed: int = 42,
) -> Iterator[tuple[MultilayerPerceptronClassificationModel, dict[str, float], dict[str, float]]]:
    """Train on the samples whose ``split`` is 'train'; after each epoch the model and the losses before and after it."""
    train = samples.where("split = 'train'")
    model = fit_epoch(train, classes, start and start.weights, 0, seed)
    before = mean_losses(model, samples)
    for _ in range(epochs):
        model = fit_epoch(train, classes, model.weights, seed=seed)
        after = mean_losses(model, samples)
        yield model, before, after
        before = after


def cross_validate(samples: DataFrame, classes: int, folds: int, steps: int = 10, seed: int = 42) -> DataFrame:
    """Class probabilities of every sample from a classifier that was trained without the sample's ``fold``.

    Each classifier starts from the class shares of its own training samples.
    Adds ``probs``, ``pred`` (the first of the likeliest classes) and
    ``train_loss``, the mean cross-entropy over those training samples. A fold
    with nothing outside to train on gives no rows.
    """
    found = []
    for fold in range(folds):
        train = samples.where(F.col("fold") != fold).withColumn("split", F.lit("train"))
        if not train.isEmpty():
            model = fit_epoch(train, classes, share_weights(train, classes), steps, seed)
            loss = F.lit(mean_losses(model, train)["train"]).alias("train_loss")
            scored = model.transform(samples.where(F.col("fold") == fold))
            found.append(scored.select(*samples.columns, vector_to_array("probability").alias("probs"), loss))
    none = samples.limit(0).select("*", F.lit(None).cast("array<double>").alias("probs"), F.lit(0.0).alias("train_loss"))
    return reduce(DataFrame.unionAll, found, none).withColumn("pred", argmax("probs"))
