"""Patient-level splits, the written training set, copies into the tree, resumed exports and folder listings."""

import os
from collections import Counter, defaultdict

import pytest

from oracle import rows_of_spark
from scanprep.operators import split as S
from scanprep.plans import dataset, images, reports
from scanprep.sources import tables
from scanprep.sources.files import list_files


def test_no_patient_is_in_two_splits(spark, data_dir):
    rows = dataset.split_by_patient(spark, os.path.join(data_dir, "sf0.01")).collect()
    splits, sizes, largest = defaultdict(set), Counter(), Counter()
    for r in rows:
        splits[r.studyid].add(r.split)
        sizes[r.label, r.split] += 1
    assert rows and all(len(s) == 1 for s in splits.values())
    for (_, label), n in Counter((r.studyid, r.label) for r in rows).items():
        largest[label] = max(largest[label], n)
    for label in largest:
        total = sum(sizes[label, s] for s in S.SPLITS)
        for split, ratio in zip(S.SPLITS, (0.7, 0.15, 0.15)):
            assert abs(sizes[label, split] - ratio * total) <= largest[label]


def test_patient_split_ignores_partitioning(spark):
    rows = [(f"f{i}", f"p{i % 37}", "a" if i % 37 < 20 else "b") for i in range(500)]
    df = spark.createDataFrame(rows, "filename string, studyid string, label string")
    assert rows_of_spark(S.split_by_group(df)) == rows_of_spark(S.split_by_group(df.repartition(7)))


def test_bad_ratios_are_rejected(spark, data_dir):
    with pytest.raises(ValueError):
        dataset.split_by_patient(spark, data_dir, train_ratio=0.9)


def test_training_set_holds_every_labelled_image(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    rows = images.build_training_set(spark, root, str(tmp_path)).collect()
    split = {r.filename: r for r in dataset.stratified_split(spark, root).collect()}
    saved = {r.filename: r for r in images.frames(spark, root).collect()}
    ids = {label: i for i, label in enumerate(sorted({r.label for r in split.values()}))}
    assert {r.filename for r in rows} == split.keys() & saved.keys() and len(rows) == len({r.filename for r in rows})
    for r in rows:
        assert (r.split, r.class_id) == (split[r.filename].split, ids[r.label])
        assert r.image == saved[r.filename].image and len(r.image) == 3 * r.height * r.width
    assert list_files(spark, f"file://{tmp_path}").where("path LIKE '%.jpg'").count() == len(rows)


def test_images_are_copied_and_lost_ones_reported(spark, data_dir, tmp_path, caplog):
    root = os.path.join(data_dir, "sf0.001")
    plan = images.organize_images(spark, root).where("status = 'copied'").collect()
    wanted = sorted({r.source_path for r in plan})
    for path in wanted[1:]:  # the first one is listed but gone
        os.makedirs(os.path.dirname(tmp_path / "from" / path), exist_ok=True)
        (tmp_path / "from" / path).write_bytes(path.encode())
    images.organize_images(spark, root, str(tmp_path / "from"), str(tmp_path / "to"))
    assert "gone" in caplog.text
    for r in plan:
        copy = tmp_path / "to" / r.target_path
        assert copy.read_bytes() == r.source_path.encode() if r.source_path != wanted[0] else not copy.exists()


def test_export_goes_on_in_the_same_folder(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    first = images.export_middle_frames(spark, root, str(tmp_path)).collect()
    written = {r.path: r.last_modified for r in list_files(spark, f"file://{tmp_path}").where("path LIKE '%.jpg'").collect()}
    again = images.export_middle_frames(spark, root, str(tmp_path)).collect()
    assert sorted(first) == sorted(again) and written
    assert written == {
        r.path: r.last_modified for r in list_files(spark, f"file://{tmp_path}").where("path LIKE '%.jpg'").collect()
    }


def test_storing_or_merging_a_run_again_changes_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    once = rows_of_spark(reports.manifest_upsert(spark, root, str(tmp_path / "runs")))
    assert once == rows_of_spark(reports.manifest_upsert(spark, root, str(tmp_path / "runs")))
    from scanprep.operators import manifest as M
    from scanprep.operators import upsert as U

    table = str(tmp_path / "merged")
    stored = M.run_headers(tables.export_manifest(spark, root), new=False)
    U.upsert(spark, table, stored, "filename", M.merge_run)
    once = rows_of_spark(reports.manifest_merge(spark, root, table))
    assert once == rows_of_spark(reports.manifest_merge(spark, root, table))
    assert once == rows_of_spark(reports.manifest_merge(spark, root))


def test_listing_keeps_odd_names_and_empty_files(spark, tmp_path):
    names = ["a b,c.jpg", "sub/.hidden", "sub/_made%2Fup", "sub/deep/é.txt", "empty"]
    for name in names:
        os.makedirs(os.path.dirname(tmp_path / name), exist_ok=True)
        (tmp_path / name).write_bytes(b"" if name == "empty" else b"xy")
    os.makedirs(tmp_path / "no files")
    rows = images.refresh_listing(spark, str(tmp_path)).collect()
    assert {r.path: r.size_bytes for r in rows} == {n: 0 if n == "empty" else 2 for n in names}
