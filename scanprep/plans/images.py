"""Image jobs: pixel probes, middle-frame export, folder tree, sampling and batching."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanprep.functions.paths import basename, tree_path
from scanprep.operators import export as E
from scanprep.operators import images as I
from scanprep.operators import label_checks as Lc
from scanprep.operators import layout as Lo
from scanprep.operators import pixels as Px
from scanprep.operators import sampling as Sa
from scanprep.operators.ranking import broadcast_if_small
from scanprep.plans import dataset
from scanprep.session import materialize, qualified, read_parquet_or_none, run_dir
from scanprep.sources import tables
from scanprep.sources.files import list_files

log = logging.getLogger(__name__)


def probe_pixels(spark: SparkSession, root: str) -> DataFrame:
    return Px.probe_pixels(tables.scan_objects(spark, root))


def pixel_stats(spark: SparkSession, root: str) -> DataFrame:
    return Px.pixel_stats(tables.scan_objects(spark, root))


def volume_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Px.volume_candidates(tables.scan_objects(spark, root))


def _done_paths(listing: DataFrame) -> DataFrame:
    return listing.where(F.col("size_bytes") > 0).select(F.col("path").alias("output_path"))


def run_export(spark: SparkSession, objects: DataFrame, listing: DataFrame, out_root: str) -> DataFrame:
    """Export middle frames under ``out_root`` and keep a manifest there.

    Outputs already listed, or saved by an earlier run into the same folder,
    count as done. The run's rows are staged once (images included), the
    images are written from the staged table, and only then are the rows of
    objects not yet in the manifest appended: a rerun saves nothing new and
    earlier manifest rows are kept.
    """
    manifest_dir = f"{out_root}/manifest"
    earlier = _read_manifest(spark, manifest_dir)
    done = _done_paths(listing)
    if earlier is not None:
        done = done.unionByName(earlier.where(F.col("status") == "saved").select("output_path"))
        # What the manifest has is settled: it is neither read for pixels nor decoded again.
        objects = objects.join(earlier.select("object_key"), "object_key", "left_anti")
    staged = E.export_middle_frames(objects, done)
    stage_dir = run_dir(spark, "export-stage")
    staged.write.mode("overwrite").parquet(stage_dir)
    staged = spark.read.parquet(stage_dir)
    E.write_images(staged, out_root).count()
    staged.select(*E.MANIFEST_COLUMNS).write.mode("append").parquet(manifest_dir)
    return spark.read.parquet(manifest_dir).select(*E.MANIFEST_COLUMNS)


def _read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame | None:
    return read_parquet_or_none(spark, manifest_dir)


def export_middle_frames(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export into the folder ``out``, going on where earlier runs into it stopped; by default into a new one."""
    out = qualified(spark, out) if out else run_dir(spark, "export")
    return run_export(spark, tables.scan_objects(spark, root), tables.image_listing(spark, root), out)


def export_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Export outcomes by status and reason (planned from metadata; no image is decoded)."""
    stage = materialize(E.header_stage(tables.scan_objects(spark, root)), "export-headers")
    plan = E.export_plan(stage, _done_paths(tables.image_listing(spark, root)))
    return plan.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n"))


def _objects(spark: SparkSession, root: str, names: DataFrame | None) -> DataFrame:
    """The archive's objects, or only those whose file name is in the column ``filename`` of ``names``."""
    objects = tables.scan_objects(spark, root)
    if names is None:
        return objects
    wanted = names.select(F.col("filename").alias("_wanted")).distinct()
    return objects.join(wanted, basename("object_key") == F.col("_wanted"), "left_semi")


def frames(spark: SparkSession, root: str, names: DataFrame | None = None, only_new: bool = False) -> DataFrame:
    """Every exportable object's RGB middle frame and its size, built without writing image files.

    ``names`` restricts decoding to some file names; ``only_new`` leaves out
    images that earlier exports have already written.
    """
    done = _done_paths(tables.image_listing(spark, root))
    return E.export_middle_frames(_objects(spark, root, names), done if only_new else done.limit(0)).where(F.col("status") == "saved")


def frame_names(spark: SparkSession, root: str) -> DataFrame:
    """File names of the objects that have an exportable frame, planned from headers; no image is decoded."""
    stage = materialize(E.header_stage(tables.scan_objects(spark, root)), "export-headers")
    plan = E.export_plan(stage, _done_paths(tables.image_listing(spark, root)).limit(0))
    return plan.where(F.col("status") == "saved").select("filename")


def to_tensor(spark: SparkSession, root: str) -> DataFrame:
    return Px.to_tensor(frames(spark, root, only_new=True))


def organize_images(spark: SparkSession, root: str, source: str | None = None, target: str | None = None) -> DataFrame:
    """Lay exported images out by split and label, and warn about missing sources (the job goes on).

    Images are copied from the folder ``source`` to the folder ``target``, in
    both of which the plan's paths are relative; without them it is a plan only.
    """
    plan = materialize(Lo.organize_plan(tables.split_rows(spark, root), tables.image_listing(spark, root)), "organize")
    missing = plan.where(F.col("status") == "missing").count()
    if missing:
        log.warning("%d split rows have no exported source image; they are reported as 'missing'", missing)
    if source and target:
        copies = materialize(Lo.copy_images(plan, qualified(spark, source), qualified(spark, target)), "copies")
        gone = copies.where(F.col("copied_bytes") < 0).count()
        if gone:
            log.warning("%d listed images are gone from %s and were not copied", gone, source)
    return plan


def labelled_images(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled tomography file that has an image, with its patient, split, class and image; written once.

    Labelled files without an image are counted in the log.
    """
    split = dataset.stratified_split(spark, root)
    every = split.select("label").distinct()
    ids = every.withColumn("class_id", F.row_number().over(Window.orderBy("label")) - 1)  # one row per class
    images = frames(spark, root, split).select("filename", "object_key", "image", "pixel_rows", "pixel_columns")
    found = split.join(broadcast_if_small(ids), "label").join(images, "filename")
    found = materialize(found, "training-set")
    log.info("%d labelled files have no image", split.count() - found.count())
    return found


def build_training_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every labelled tomography file that has an image, with its split, class and image.

    The images are also written under ``out`` (default: a new folder), in one
    folder per split and label.
    """
    found = labelled_images(spark, root)
    placed = found.withColumns({"status": F.lit("saved"), "output_path": tree_path("split", "label", "filename")})
    E.write_images(placed, qualified(spark, out) if out else run_dir(spark, "training-images")).count()
    height, width = F.col("pixel_rows").alias("height"), F.col("pixel_columns").alias("width")
    return found.select("filename", "split", "label", "class_id", "object_key", height, width, "image")


def duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    """Images of the stored splits that occur under several file names, with the splits and patients they reach."""
    splits = tables.split_rows(spark, root)
    return Lc.duplicate_images(frames(spark, root, splits), splits)


def refresh_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The files really in an output folder, stored and returned in the form of ``image_listing``."""
    return materialize(list_files(spark, qualified(spark, folder)), "image-listing")


def image_tree(spark: SparkSession, root: str) -> DataFrame:
    return I.read_image_tree(tables.image_listing(spark, root))


def read_image_tree(spark: SparkSession, root: str) -> DataFrame:
    return image_tree(spark, root)


def class_range(spark: SparkSession, root: str, start: int = 0, end: int = 4) -> DataFrame:
    return I.class_range(image_tree(spark, root), start, end)


def sample_per_class(
    spark: SparkSession,
    root: str,
    split: str = "train",
    i: int = 1,
    start: int | None = None,
    end: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """``i`` images of each class of ``split`` with ids from ``start`` to ``end``, both included; all classes by default."""
    return Sa.sample_per_class(image_tree(spark, root), split, i, start, end, seed)


def sample_classes(spark: SparkSession, root: str, split: str = "train", max_classes: int = 10, seed: int = 42) -> DataFrame:
    return Sa.sample_classes(image_tree(spark, root), split, max_classes, seed)


def sample_rows(spark: SparkSession, root: str, split: str = "train", i: int = 3, seed: int = 42) -> DataFrame:
    return Sa.sample_rows(I.tree_paths(tables.image_listing(spark, root)), split, i, seed)


def _stored_tree(spark: SparkSession, root: str) -> DataFrame:
    # Ranked draws read the tree several times (counts, offsets, rows): write it once.
    return materialize(image_tree(spark, root), "image-tree")


def balanced_resample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return Sa.balanced_resample(_stored_tree(spark, root), "train", seed)


def assign_batches(spark: SparkSession, root: str, split: str = "train", batch_size: int = 16, seed: int = 42) -> DataFrame:
    paths = materialize(I.tree_paths(tables.image_listing(spark, root)), "tree-paths")
    return Sa.assign_batches(paths, split, batch_size, seed)


def epoch_batches(spark: SparkSession, root: str, epochs: int = 3, batch_size: int = 16, seed: int = 42) -> DataFrame:
    return Sa.epoch_batches(_stored_tree(spark, root), epochs, batch_size, seed)


IMAGE_ENDING = "_middle_slice_rgb.jpg"


def source_name(path: str = "path") -> F.Column:
    """File name of the object that a tree image was made from."""
    return F.regexp_replace(basename(path), f"{IMAGE_ENDING}$", "")


def sampled_images(spark: SparkSession, root: str, samples: DataFrame, only_new: bool = False) -> DataFrame:
    """Sampled tree paths paired with the frame of the same file name; only these frames are decoded."""
    samples = materialize(samples.withColumn("filename", source_name()), "samples")
    found = frames(spark, root, samples, only_new).select("filename", "image", "pixel_rows", "pixel_columns")
    return samples.join(found, "filename").drop("filename")


# DuckDB SQL over the same tables, stating what the jobs above return.

_DICOM = """
(SELECT *, regexp_extract(object_key, '[^/]*$') AS filename, coalesce(number_of_frames, 1) AS frames,
        pixel_data IS NOT NULL
        AND coalesce(transfer_syntax_uid <> '1.2.840.10008.1.2.4.50', true)
        AND coalesce(octet_length(pixel_data) = coalesce(number_of_frames, 1)::BIGINT * pixel_rows * pixel_columns
                     * samples_per_pixel * bits_allocated / 8, false) AS decodable
 FROM scan_objects WHERE lower(regexp_extract(object_key, '[^/]*$')) LIKE '%.dcm')
"""

_SHAPE = """
CASE WHEN frames > 1 THEN [frames, pixel_rows, pixel_columns] ELSE [pixel_rows, pixel_columns] END
  || CASE WHEN samples_per_pixel > 1 THEN [samples_per_pixel] ELSE []::INTEGER[] END
"""

PROBE_PIXELS_SQL = f"""
SELECT object_key, pixel_data IS NOT NULL AS has_pixel_array,
       CASE WHEN pixel_data IS NULL THEN NULL WHEN NOT decodable THEN -1 ELSE len({_SHAPE}) END::INTEGER AS ndim,
       CASE WHEN decodable THEN {_SHAPE} END AS shape
FROM {_DICOM}
"""

VOLUME_CANDIDATES_SQL = f"""
SELECT object_key, frames, pixel_rows, pixel_columns, samples_per_pixel, CAST(frames // 2 AS INTEGER) AS middle_frame
FROM {_DICOM} WHERE modality = 'OPT' AND decodable AND len({_SHAPE}) = 3
"""

EXPORT_STATUS_COUNTS_SQL = f"""
WITH d AS (
  SELECT object_key, filename,
         CASE WHEN 'exports/middle/' || filename || '_middle_slice_rgb.jpg' IN
                   (SELECT path FROM image_listing WHERE size_bytes > 0) THEN 'skipped'
              WHEN pixel_data IS NULL THEN 'rejected'
              WHEN modality IS NULL OR modality NOT IN ('OPT', 'OP') THEN 'rejected'
              WHEN NOT decodable THEN 'error'
              WHEN NOT coalesce(samples_per_pixel = 1 AND ((modality = 'OPT' AND frames > 1)
                                OR (modality = 'OP' AND frames = 1)), false) THEN 'rejected'
              ELSE 'saved' END AS s,
         CASE WHEN 'exports/middle/' || filename || '_middle_slice_rgb.jpg' IN
                   (SELECT path FROM image_listing WHERE size_bytes > 0) THEN NULL
              WHEN pixel_data IS NULL THEN 'no_pixels'
              WHEN modality IS NULL OR modality NOT IN ('OPT', 'OP') THEN 'modality'
              WHEN NOT decodable THEN 'undecodable'
              WHEN NOT coalesce(samples_per_pixel = 1 AND ((modality = 'OPT' AND frames > 1)
                                OR (modality = 'OP' AND frames = 1)), false) THEN 'rank'
              END AS reason
  FROM {_DICOM}),
f AS (
  SELECT CASE WHEN s = 'saved' AND object_key <> min(object_key) FILTER (WHERE s = 'saved') OVER (PARTITION BY filename)
              THEN 'skipped' ELSE s END AS status, reason
  FROM d)
SELECT status, reason, count(*) AS n FROM f GROUP BY ALL
"""

ORGANIZE_IMAGES_SQL = """
SELECT regexp_replace(split_file, '\\.csv$', '') AS split, disease_en AS label, filename,
       'exports/middle/' || filename || '_middle_slice_rgb.jpg' AS source_path,
       'tree/' || regexp_replace(split_file, '\\.csv$', '') || '/'
         || regexp_replace(replace(replace(disease_en, '%', '%25'), '/', '%2F'), '^\\.', '%2E') || '/'
         || filename || '_middle_slice_rgb.jpg' AS target_path,
       CASE WHEN 'exports/middle/' || filename || '_middle_slice_rgb.jpg' IN
                 (SELECT path FROM image_listing WHERE size_bytes > 0) THEN 'copied' ELSE 'missing' END AS status
FROM split_rows
"""

_TREE = """
WITH t AS (
  SELECT path, size_bytes, split_part(path, '/', 2) AS split, regexp_extract(path, '[^/]*$') AS image
  FROM image_listing WHERE starts_with(path, 'tree/') AND len(string_split(path, '/')) >= 4),
l AS (
  SELECT *, substring(path, length(split) + 7, length(path) - length(image) - length(split) - 7) AS label FROM t),
c AS (
  SELECT split, label, CAST(row_number() OVER (PARTITION BY split ORDER BY label) - 1 AS INTEGER) AS class_id
  FROM (SELECT DISTINCT split, label FROM l))
"""

READ_IMAGE_TREE_SQL = _TREE + """
SELECT l.path, l.split, l.label, c.class_id,
       CASE WHEN suffix(l.image, '_middle_slice_rgb.jpg') THEN left(l.image, length(l.image) - 21) ELSE l.image END
         AS filename,
       l.size_bytes
FROM l JOIN c USING (split, label)
"""

CLASS_RANGE_SQL = _TREE + """
SELECT l.path, l.split, l.label, c.class_id FROM l JOIN c USING (split, label) WHERE c.class_id BETWEEN 0 AND 4
"""

_TRAIN = _TREE + """
, tr AS (SELECT l.path, l.label, c.class_id FROM l JOIN c USING (split, label) WHERE l.split = 'train')
"""

# Seeded draws order rows by md5('<seed>:<key>'), then by the key itself.
SAMPLE_PER_CLASS_SQL = _TRAIN + """
SELECT class_id, label, path FROM (
  SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY md5('42:' || path), path) AS r FROM tr)
WHERE r <= 1
"""

SAMPLE_CLASSES_SQL = _TRAIN + """
, chosen AS (SELECT class_id, label FROM (SELECT DISTINCT class_id, label FROM tr)
             ORDER BY md5('42:' || label), label LIMIT 10)
SELECT class_id, label, path FROM (
  SELECT tr.*, row_number() OVER (PARTITION BY tr.class_id ORDER BY md5('42:' || tr.path), tr.path) AS r
  FROM tr JOIN chosen USING (class_id, label))
WHERE r = 1
"""

_TREE_PATHS = """
WITH p AS (SELECT path, regexp_extract(path, '^[^/]*/[^/]*/(.*)/[^/]*$', 1) AS label FROM image_listing
           WHERE starts_with(path, 'tree/') AND split_part(path, '/', 2) = 'train')
"""

SAMPLE_ROWS_SQL = _TREE_PATHS + """
SELECT path, label FROM p ORDER BY md5('42:' || path), path LIMIT 3
"""

_BALANCED = """
, m AS (SELECT class_id, count(*) AS m FROM tr GROUP BY class_id),
quota AS (
  SELECT class_id, m, n // k + CASE WHEN i < n % k THEN 1 ELSE 0 END AS q FROM (
    SELECT class_id, m, sum(m) OVER () AS n, count(*) OVER () AS k, row_number() OVER (ORDER BY class_id) - 1 AS i
    FROM m)),
ranked AS (
  SELECT tr.path, tr.class_id, quota.m, quota.q,
         row_number() OVER (PARTITION BY tr.class_id ORDER BY md5('{seed}:' || tr.path), tr.path) AS r
  FROM tr JOIN quota USING (class_id)),
copies AS (
  SELECT path, class_id, CAST(q // m + CASE WHEN r <= q % m THEN 1 ELSE 0 END AS INTEGER) AS copies FROM ranked)
"""

BALANCED_RESAMPLE_SQL = _TRAIN + _BALANCED.format(seed=42) + """
SELECT path, class_id, copies FROM copies WHERE copies > 0
"""

ASSIGN_BATCHES_SQL = _TREE_PATHS + """
, o AS (SELECT path, row_number() OVER (ORDER BY md5('42:' || path), path) - 1 AS p, count(*) OVER () AS n FROM p)
SELECT path, CAST(p // 16 AS BIGINT) AS batch, CAST(p % 16 AS INTEGER) AS pos FROM o WHERE p < (n // 16) * 16
"""

EPOCH_BATCHES_SQL = " UNION ALL ".join(
    "(" + _TRAIN + _BALANCED.format(seed=42 + e) + f"""
, draws AS (SELECT path, class_id, unnest(range(1, copies + 1)) AS copy FROM copies WHERE copies > 0),
o AS (SELECT path, class_id,
             row_number() OVER (ORDER BY md5('{42 + e}:' || path || ':' || copy), path || '#' || copy) - 1 AS p,
             count(*) OVER () AS n
      FROM draws)
SELECT {e} AS epoch, CAST(p // 16 AS BIGINT) AS batch, CAST(p % 16 AS INTEGER) AS pos, path, class_id
FROM o WHERE p < (n // 16) * 16)"""
    for e in range(3)
)


def class_id_drift(spark: SparkSession, root: str) -> DataFrame:
    """Tree class ids per split against the model's class ids, to catch shifted labels."""
    return I.class_id_drift(image_tree(spark, root), tables.label_aliases(spark, root))


CLASS_ID_DRIFT_SQL = _TREE + """
SELECT c.split, c.label, c.class_id AS tree_class_id, a.class_id AS model_class_id,
       CASE WHEN a.class_id IS NULL THEN 'unknown' WHEN a.class_id = c.class_id THEN 'match' ELSE 'shifted' END
         AS status
FROM c LEFT JOIN label_aliases a ON a.label = c.label
"""


def split_image_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many split rows of each split and label have an exported image to train on."""
    return Lo.split_image_coverage(Lo.organize_plan(tables.split_rows(spark, root), tables.image_listing(spark, root)))


SPLIT_IMAGE_COVERAGE_SQL = """
WITH r AS (
  SELECT regexp_replace(split_file, '\\.csv$', '') AS split, disease_en AS label,
         'exports/middle/' || filename || '_middle_slice_rgb.jpg' IN
           (SELECT path FROM image_listing WHERE size_bytes > 0) AS found
  FROM split_rows)
SELECT split, label, count(*) AS rows, count(*) FILTER (WHERE found) AS with_image,
       count(*) FILTER (WHERE NOT found) AS missing, (count(*) FILTER (WHERE found))::DOUBLE / count(*) AS share_found
FROM r GROUP BY split, label
"""
