"""Accuracy intervals against a plain redraw, image copies against comparing every two images."""

import os

import numpy as np

from scanprep.operators import label_checks as Lc
from scanprep.plans import evaluation, images
from scanprep.sources import tables


def test_interval_matches_redrawing_patients_one_by_one(spark):
    rng = np.random.default_rng(3)
    # Made-up scores: 30 patients with one to nine images each, alike within a patient, and 15 images of nobody.
    rows, patients = [], []
    for p in range(45):
        size, share = (int(rng.integers(1, 10)), rng.random()) if p < 30 else (1, 0.5)
        right = (rng.random(size) < share).tolist()
        patients.append(right)
        rows += [(len(rows) + i, 1, "test", 0, int(not r), f"p{p}" if p < 30 else None) for i, r in enumerate(right)]
    table = spark.createDataFrame(rows, "sample_id long, run_id long, split string, target int, pred int, patient string")
    (found,) = Lc.accuracy_intervals(table).collect()
    size, right = np.array([len(p) for p in patients]), np.array([sum(p) for p in patients])
    drawn = rng.integers(0, 45, (40_000, 45))
    every = right[drawn].sum(1) / size[drawn].sum(1)
    assert (found.n, found.patients, found.accuracy) == (size.sum(), 45, right.sum() / size.sum())
    assert (every < found.low).mean() <= 0.035 and (every <= found.low).mean() >= 0.015
    assert (every > found.high).mean() <= 0.035 and (every >= found.high).mean() >= 0.015
    assert Lc.accuracy_intervals(table.repartition(7)).collect() == [found]


def test_intervals_of_stored_runs(spark, data_dir):
    rows = evaluation.accuracy_intervals(spark, os.path.join(data_dir, "odd")).collect()
    assert rows and all(r.low <= r.accuracy <= r.high and r.patients <= r.n for r in rows)


def test_duplicate_images_equal_comparing_all(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    splits = tables.split_rows(spark, root)
    rows = splits.collect()
    # A few images under further names, made up for the test.
    saved = images.frames(spark, root, splits).select("filename", "image", "pixel_rows", "pixel_columns").collect()
    names = sorted({r.filename for r in saved})
    pixels = {r.filename: (bytes(r.image), r.pixel_rows, r.pixel_columns) for r in saved}
    pixels |= {name: pixels[names[0]] for name in names[5:9]} | {names[12]: pixels[names[11]]}
    table = spark.createDataFrame([(k, *v) for k, v in pixels.items()], "filename string, image binary, pixel_rows int, pixel_columns int")
    expected = {}
    for name, own in pixels.items():
        group = sorted(other for other, image in pixels.items() if image == own)
        if len(group) > 1:
            of = [r for r in rows if r.filename in group]
            counts = (len({r.studyid for r in of}), len({r.disease_en for r in of}))
            expected[name] = (group[0], len(group), *counts, sorted({r.split_file[:-4] for r in of}))
    found = {r["filename"]: tuple(r)[1:] for r in Lc.duplicate_images(table, splits).collect()}
    assert found == expected and len(found) >= 7
    assert images.duplicate_images(spark, root).count() <= len(found)
