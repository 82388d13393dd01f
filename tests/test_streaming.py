"""Streaming jobs survive stops and restarts: the final tables equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from oracle import rows_of_spark
from scanprep.operators import catalog as C
from scanprep.operators import labels as L
from scanprep.plans import dataset, images
from scanprep.sources import tables
from scanprep.streaming import archive as S


@pytest.fixture()
def listing_parts(data_dir, tmp_path):
    """The archive listing cut into 4 files, landed in two waves, with late rows in the first wave."""
    src = pq.read_table(os.path.join(data_dir, "sf0.01", "scan_objects.parquet"))
    src = src.sort_by("last_modified")
    n = src.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [src.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    parts = [parts[2], parts[0], parts[3], parts[1]]  # arrival order differs from modification order
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(indexes):
        for i in indexes:
            pq.write_table(parts[i], str(landing / f"part-{i}.parquet"))

    return str(landing), land


def test_catalog_stream_restarts_without_loss_or_repeats(spark, data_dir, listing_parts, tmp_path):
    landing, land = listing_parts
    out, ck = str(tmp_path / "catalog"), str(tmp_path / "ck")
    land([0, 1])
    S.catalog_stream(S.archive_stream(spark, landing, max_files_per_trigger=1), out, ck)
    land([2, 3])
    S.catalog_stream(S.archive_stream(spark, landing, max_files_per_trigger=1), out, ck)
    S.catalog_stream(S.archive_stream(spark, landing, max_files_per_trigger=1), out, ck)  # nothing new
    got = rows_of_spark(spark.read.parquet(out).select(*C.CATALOG_COLUMNS))
    want = rows_of_spark(C.catalog(tables.scan_objects(spark, os.path.join(data_dir, "sf0.01"))))
    assert got == want


def test_modality_counts_stream_restarts(spark, data_dir, listing_parts, tmp_path):
    landing, land = listing_parts
    table, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    land([0])
    S.modality_counts_stream(spark, S.archive_stream(spark, landing, max_files_per_trigger=1), table, ck)
    land([1, 2, 3])
    S.modality_counts_stream(spark, S.archive_stream(spark, landing, max_files_per_trigger=1), table, ck)
    got = {r.modality: (r.files, r.bytes) for r in S.read_modality_counts(spark, table).collect()}
    objects = C.dicom_objects(tables.scan_objects(spark, os.path.join(data_dir, "sf0.01"))).toPandas()
    objects["modality"] = objects["modality"].fillna("Unknown")
    want = {m: (len(g), int(g["size_bytes"].sum())) for m, g in objects.groupby("modality")}
    assert got == want


def test_labelled_stream_equals_batch_whatever_the_arrival_order(spark, data_dir, listing_parts, tmp_path):
    landing, land = listing_parts
    root = os.path.join(data_dir, "sf0.01")
    labels = L.parse_label_sheet(tables.label_sheet(spark, root))
    table, ck = str(tmp_path / "lab"), str(tmp_path / "ck")
    land([0, 1])
    S.labelled_files_stream(spark, S.archive_stream(spark, landing, max_files_per_trigger=1), labels, table, ck)
    land([2, 3])
    S.labelled_files_stream(spark, S.archive_stream(spark, landing, max_files_per_trigger=1), labels, table, ck)
    want = rows_of_spark(dataset.labelled_files(spark, root))
    assert rows_of_spark(S.read_labelled_files(spark, table)) == want
    compacted = S.compact_labelled_files(spark, table, str(tmp_path / "compacted"))
    assert rows_of_spark(compacted) == want


def test_export_stream_one_row_per_object_and_one_saved_per_name(spark, data_dir, listing_parts, tmp_path):
    landing, land = listing_parts
    root = os.path.join(data_dir, "sf0.01")
    listing = tables.image_listing(spark, root)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    land([0, 1])
    S.export_stream(spark, S.archive_stream(spark, landing, max_files_per_trigger=1), listing, out, ck)
    land([2, 3])
    S.export_stream(spark, S.archive_stream(spark, landing, max_files_per_trigger=1), listing, out, ck)
    got = S.read_export_manifest(spark, out).collect()
    batch = {r.object_key: r for r in images.run_export(spark, tables.scan_objects(spark, root), listing, str(tmp_path / "b")).collect()}
    assert sorted(r.object_key for r in got) == sorted(batch)
    saved_names = [r.filename for r in got if r.status == "saved"]
    assert len(saved_names) == len(set(saved_names))
    # An output saved by an earlier micro-batch counts as existing, so such an
    # object is 'skipped' first; every other outcome matches the batch export.
    saved_paths = {r.output_path for r in got if r.status == "saved"}
    for r in got:
        b = batch[r.object_key]
        assert (r.ndim, r.output_path) == (b.ndim, b.output_path)
        if r.status == "skipped":
            assert r.reason is None and (b.status in ("saved", "skipped") or r.output_path in saved_paths)
        else:
            assert (r.status, r.reason) == (b.status, b.reason) or (r.status, b.status) == ("saved", "skipped")
    assert len(saved_names) == sum(1 for b in batch.values() if b.status == "saved")


def test_resent_copies_in_a_later_batch_are_not_saved_again(spark, data_dir, tmp_path):
    import pyarrow as pa

    root = os.path.join(data_dir, "sf0.01")
    src = pq.read_table(os.path.join(root, "scan_objects.parquet"))
    base = [k.rsplit("/", 1)[-1] for k in src["object_key"].to_pylist()]
    # Made-up re-sent copies: same base name and bytes under another folder, arriving later.
    copies = src.set_column(0, "object_key", pa.array([f"archive/resent-test/{b}" for b in base]))
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(src, str(landing / "part-0.parquet"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    listing = tables.image_listing(spark, root)
    S.export_stream(spark, S.archive_stream(spark, str(landing), max_files_per_trigger=1), listing, out, ck)
    pq.write_table(copies, str(landing / "part-1.parquet"))
    S.export_stream(spark, S.archive_stream(spark, str(landing), max_files_per_trigger=1), listing, out, ck)
    got = S.read_export_manifest(spark, out).collect()
    saved = [r.filename for r in got if r.status == "saved"]
    assert saved and len(saved) == len(set(saved))
    assert all(r.status != "saved" for r in got if r.object_key.startswith("archive/resent-test/"))
    assert len(got) == 2 * sum(1 for b in base if b.lower().endswith(".dcm"))


def test_known_objects_are_looked_up_without_growing_state(spark, data_dir, tmp_path):
    src = pq.read_table(os.path.join(data_dir, "sf0.001", "scan_objects.parquet"))
    landing, out, ck = tmp_path / "landing", str(tmp_path / "catalog"), str(tmp_path / "ck")
    landing.mkdir()
    for i in range(3):  # every file lists all earlier objects again
        pq.write_table(src.slice(0, (i + 1) * src.num_rows // 3), str(landing / f"part-{i}.parquet"))
        query = S.catalog_stream(S.archive_stream(spark, str(landing)), out, ck)
        assert not query.lastProgress["stateOperators"]
    keys = [r[0] for r in spark.read.parquet(out).select("object_key").collect()]
    assert sorted(keys) == sorted(k for k in src["object_key"].to_pylist() if k.lower().endswith(".dcm"))


def test_hot_patient_in_the_labelled_stream_is_spread(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F
    from test_skew import conf, expected, skewed_archive

    from scanprep.sources.tables import SCAN_OBJECTS

    objects, labels = skewed_archive(spark)
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCAN_OBJECTS if f.name not in objects.columns]
    objects.select("*", *absent).select(SCAN_OBJECTS.fieldNames()).coalesce(1).write.parquet(str(tmp_path / "landing"))
    per_task, reduced = [], S._earliest_pair

    def counted(pairs):
        if "studyid" in pairs.columns and not per_task:
            per_task.extend(r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect())
        return reduced(pairs)

    monkeypatch.setattr(S, "_earliest_pair", counted)
    options = {"max_broadcast_rows": 0, "hot_rows": 500, "salts": 16}
    shuffled = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with conf(spark, **shuffled):
        stream = S.archive_stream(spark, str(tmp_path / "landing"))
        S.labelled_files_stream(spark, stream, labels, str(tmp_path / "out"), str(tmp_path / "ck"), join_options=options)
    assert sum(per_task) == 6000 and max(per_task) < 1000
    got = {r.filename: (r.studyid, r.label) for r in S.read_labelled_files(spark, str(tmp_path / "out")).collect()}
    assert got == {f"obj{i}.dcm": expected(i) for i in range(6000)}
