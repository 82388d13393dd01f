"""Lay exported images out as a ``tree/<split>/<label>/`` folder tree.

The plan (which image goes where, and which sources are missing) is a join of
split rows with the output listing. Copies run on the executors, each to a
temporary name renamed into place, so a retried task never leaves half a file.
A missing source is reported in the plan and does not stop the job.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanprep.functions.paths import EXPORT_FOLDER, IMAGE_SUFFIX, TREE_FOLDER, escape_label, split_name
from scanprep.operators.joins import skew_safe_join


def organize_plan(split_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Source and target path of each split row, 'copied' when the source is listed non-empty."""
    image = F.concat(F.col("filename"), F.lit(IMAGE_SUFFIX))
    rows = split_rows.select(
        split_name("split_file").alias("split"),
        F.col("disease_en").alias("label"),
        "filename",
        F.concat(F.lit(EXPORT_FOLDER + "/"), image).alias("source_path"),
    )
    rows = rows.withColumn(
        "target_path",
        F.concat_ws("/", F.lit(TREE_FOLDER), F.col("split"), escape_label("label"), F.concat(F.col("filename"), F.lit(IMAGE_SUFFIX))),
    )
    found = listing.where(F.col("size_bytes") > 0).select(F.col("path").alias("source_path")).distinct()
    j = skew_safe_join(rows, found.withColumn("_ok", F.lit(True)), ["source_path"], "left")
    status = F.when(F.col("_ok").isNotNull(), F.lit("copied")).otherwise(F.lit("missing"))
    return j.select("split", "label", "filename", "source_path", "target_path", status.alias("status"))


_COPIED = T.StructType([T.StructField("target_path", T.StringType()), T.StructField("copied_bytes", T.LongType())])


def _copier(src_root: str, dst_root: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        def resolve(root: str):
            return pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)

        sfs, sbase = resolve(src_root)
        dfs, dbase = resolve(dst_root)
        made: set[str] = set()
        for pdf in batches:
            sizes = []
            for src, dst in zip(pdf["source_path"], pdf["target_path"]):
                source = f"{sbase.rstrip('/')}/{src}"
                target = f"{dbase.rstrip('/')}/{dst}"
                if sfs.get_file_info(source).type != pafs.FileType.File:
                    sizes.append(-1)  # listed but gone: reported, not fatal
                    continue
                folder = os.path.dirname(target)
                if folder not in made:
                    dfs.create_dir(folder, recursive=True)
                    made.add(folder)
                tmp = f"{folder}/.tmp-{uuid.uuid4().hex}"
                with sfs.open_input_stream(source) as fin, dfs.open_output_stream(tmp) as fout:
                    data = fin.read()
                    fout.write(data)
                dfs.move(tmp, target)
                sizes.append(len(data))
            yield pd.DataFrame({"target_path": pdf["target_path"], "copied_bytes": pd.Series(sizes, dtype="int64")})

    return copy


def copy_images(plan: DataFrame, src_root: str, dst_root: str) -> DataFrame:
    """Copy every 'copied' row's source image to its target path; returns bytes per target, -1 for a source that is gone."""
    todo = plan.where(F.col("status") == "copied").select("source_path", "target_path").distinct()
    return todo.mapInPandas(_copier(src_root, dst_root), _COPIED)


def split_image_coverage(plan: DataFrame) -> DataFrame:
    """Per (split, label) of an ``organize_plan``: rows, rows with a source image, missing, share found."""
    out = plan.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "copied").alias("with_image"),
    )
    return out.select(
        "split",
        "label",
        "rows",
        "with_image",
        (F.col("rows") - F.col("with_image")).alias("missing"),
        (F.col("with_image") / F.col("rows")).alias("share_found"),
    )
