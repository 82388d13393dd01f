"""Model jobs: training lowers the loss, scoring gives one score vector per image, previews are seeded."""

import os

import numpy as np
from pyspark.ml.linalg import Vectors

from scanprep.operators import augment as Au
from scanprep.operators import model as Mo
from scanprep.plans import model


def test_training_lowers_the_loss_and_goes_on_from_a_stored_model(spark, data_dir, tmp_path):
    root, stored = os.path.join(data_dir, "sf0.001"), f"file://{tmp_path}/model"
    log = model.train_image_classifier(spark, root, epochs=3, model_dir=stored).collect()
    train = [r.loss for r in sorted(log, key=lambda r: r.epoch) if r.series == "train"]
    assert len(train) == 3 and train[2] < train[1] < train[0]
    assert sum(r.series == "val" for r in log) == 3
    further = model.train_image_classifier(spark, root, epochs=1, start_dir=stored).collect()
    assert [r.loss for r in further if r.series == "train"] < train[2:]


def test_resumed_training_starts_where_it_stopped(spark, data_dir):
    rows = model.resume_training(spark, os.path.join(data_dir, "odd"), epochs=3, stop_after=2).collect()
    assert [(r.epoch, r.session) for r in rows] == [(0, 1), (1, 1), (2, 2)] and rows[0].samples > 0
    assert all(abs(a.end_loss - b.start_loss) < 1e-9 for a, b in zip(rows, rows[1:]))
    assert rows[-1].end_loss < rows[0].start_loss


def test_one_epoch_on_made_up_samples(spark):
    rng = np.random.default_rng(1)
    rows = [("train", k % 3, Vectors.dense(rng.normal(k % 3, 0.1, 4))) for k in range(60)]
    samples = spark.createDataFrame([*rows, ("val", 1, Vectors.dense([1.0] * 4))], ["split", "class_id", "features"])
    start = Mo.share_weights(samples.where("split = 'train'"), 3, size=2)
    first = Mo.fit_epoch(samples, 3, start, 0, size=2)
    assert abs(Mo.mean_losses(first, samples)["train"] - np.log(3)) < 1e-9
    last = Mo.fit_epoch(samples.where("split = 'train'"), 3, start, 60, size=2)
    x = np.array([r[2].toArray() for r in rows])
    logits = Mo.linear_predict_fn(Mo.linear_weights(last))()(x)
    p = np.exp(logits - logits.max(1, keepdims=True))
    loss = -np.log(p[np.arange(60), [r[1] for r in rows]] / p.sum(1)).mean()
    assert abs(loss - Mo.mean_losses(last, samples)["train"]) < 1e-5 and loss < 0.5


def test_cross_validation_never_sees_the_patient(spark, data_dir):
    rows = model.cross_validate_classifier(spark, os.path.join(data_dir, "sf0.01"), folds=3).collect()
    folds = {}
    for r in rows:
        folds.setdefault(r.fold, set()).add(r.studyid)
    sizes = [len(own) for own in folds.values()]
    assert len(set.union(*folds.values())) == sum(sizes) and max(sizes) - min(sizes) <= 1
    classes = [r.class_id for r in rows]
    for r in rows:
        assert abs(sum(r.probs) - 1) < 1e-6 and min(r.probs) >= 0 and r.pred == int(np.argmax(r.probs))
        assert len(r.probs) == max(classes) + 1
    for fold in folds:
        others = np.bincount([r.class_id for r in rows if r.fold != fold])
        shares = others[others > 0] / others.sum()
        assert next(r.train_loss for r in rows if r.fold == fold) <= -(shares * np.log(shares)).sum() + 0.01


def test_own_classes_leave_a_fold_as_it_is(spark):
    rng = np.random.default_rng(4)
    rows = [(i % 2, i % 3, Vectors.dense(rng.random(Mo.INPUT_SIZE**2))) for i in range(24)]
    changed = [(fold, 0 if fold else k, v) for fold, k, v in rows]
    found = [Mo.cross_validate(spark.createDataFrame(r, ["fold", "class_id", "features"]).coalesce(1), 3, 2, 3)
             .where("fold = 1").select("probs").collect() for r in (rows, changed)]
    assert np.allclose([r.probs for r in found[0]], [r.probs for r in found[1]], atol=1e-9)


def test_scores_match_the_linear_model(spark, data_dir):
    root, w = os.path.join(data_dir, "sf0.001"), np.random.default_rng(0).normal(0, 0.05, (20, Mo.INPUT_SIZE**2 + 1))
    rows = model.score_images(spark, root, Mo.linear_predict_fn(w)).collect()
    assert rows and all(len(r.logits) == 20 for r in rows)
    from scanprep.plans import images

    saved = {r.object_key: r for r in images.frames(spark, root).collect()}
    for r in rows[:10]:
        s = saved[r.object_key]
        x = Mo._resize_grey(bytes(s.image), s.pixel_rows, s.pixel_columns, Mo.INPUT_SIZE)
        want = np.concatenate([x.astype(np.float64), [1.0]]) @ w.T
        assert np.allclose(r.logits, want, atol=1e-4)
    trained = model.score_images(spark, root).collect()  # trains first
    assert len(trained) == len(rows) and len({tuple(r.logits) for r in trained}) > 1


def test_augmentation_is_seeded_and_identity_grid_keeps_bytes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    a = {(r.path, r.rep): bytes(r.image) for r in model.augment_samples(spark, root, i=3, j=2).collect()}
    b = {(r.path, r.rep): bytes(r.image) for r in model.augment_samples(spark, root, i=3, j=2).collect()}
    assert a == b and a
    grid = model.transform_grid(spark, root, {"Original": None, "Flip": lambda im: im[:, ::-1]}).collect()
    assert {r.name for r in grid} == {"Original", "Flip"}
    from scanprep.plans import images

    saved = {r.filename + "_middle_slice_rgb.jpg": r for r in images.frames(spark, root).collect()}
    for r in grid:
        s = saved[r.path.rsplit("/", 1)[-1]]
        img = np.frombuffer(bytes(s.image), dtype=np.uint8).reshape(s.pixel_rows, s.pixel_columns, 3)
        want = img if r.name == "Original" else img[:, ::-1]
        assert bytes(r.image) == np.ascontiguousarray(want).tobytes()


def test_default_augmentation_keeps_shape_and_range():
    img = np.arange(2 * 5 * 3, dtype=np.uint8).reshape(2, 5, 3)
    out = Au.flip_and_jitter(img, np.random.default_rng(0))
    assert out.shape == img.shape and out.dtype == np.uint8
