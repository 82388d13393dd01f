"""Image jobs see every exportable image, and streams read tables of several part files."""

import os

import pytest
from pyspark.sql import functions as F

from scanprep.operators import balance
from scanprep.plans import dataset, images, model, streaming


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_scores_cover_images_exported_earlier(spark, root):
    names = {r[0] for r in images.frame_names(spark, root).collect()}
    scored = {r["filename"] for r in model.score_images(spark, root).collect()}
    assert scored == names
    assert len(images.frames(spark, root, only_new=True).collect()) < len(names)


def test_every_sample_is_augmented(spark, root):
    assert model.augment_samples(spark, root, i=3, j=5).count() == 15


def test_stream_reads_a_table_of_part_files(spark, root, tmp_path):
    table = spark.read.parquet(f"{root}/scan_objects.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/scan_objects.parquet")
    found = streaming.streaming_catalog(spark, str(tmp_path)).select("filename").collect()
    assert sorted(found) == sorted(dataset.catalog_archive(spark, root).select("filename").collect())


def test_grid_takes_any_split_name(spark):
    rows = spark.createDataFrame([("train", "a"), ("Train", "b"), ("fold.1", "a")], "split string, label string")
    found = balance.split_label_counts(rows)
    assert found.count() == 6 and found.agg(F.sum("n")).first()[0] == 3
