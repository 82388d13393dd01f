"""Pixel probes and conversions.

Layout checks (presence, decodability, shape, rank) are header arithmetic in
the JVM. Only value-level work (sample min/max, picking and normalising a
frame, channel-first tensors) runs in Python on Arrow batches, and only on
rows the layout checks let through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from scanprep.functions import imaging
from scanprep.functions import pixels as X
from scanprep.operators.catalog import dicom_objects

# Bytes of images turned into arrays at a time.
IMAGE_BYTES = 1 << 18


@pandas_udf(T.StructType([T.StructField("min_value", T.IntegerType()), T.StructField("max_value", T.IntegerType())]))
def _sample_range(data: pd.Series, bits: pd.Series, signed: pd.Series) -> pd.DataFrame:
    lo, hi = [], []
    for buf, b, s in zip(data, bits, signed):
        v = imaging.decode_samples(buf, int(b), bool(s == 1))
        if v.size == 0:
            lo.append(None)
            hi.append(None)
        else:
            lo.append(int(v.min()))
            hi.append(int(v.max()))
    return pd.DataFrame({"min_value": pd.array(lo, dtype="Int32"), "max_value": pd.array(hi, dtype="Int32")})


@pandas_udf(T.BinaryType())
def rgb_frame(frame: pd.Series, rows: pd.Series, cols: pd.Series, bits: pd.Series, signed: pd.Series) -> pd.Series:
    """Normalised RGB bytes of one frame of raw samples, one sample per pixel."""
    columns = zip(frame, rows, cols, bits, signed)
    return pd.Series([imaging.middle_frame_rgb(f, 1, int(r), int(c), int(b), s == 1) for f, r, c, b, s in columns], dtype=object)


def with_arrays(images: DataFrame, column: str, convert: Callable[[bytes, int, int], np.ndarray]) -> DataFrame:
    """Adds ``column``: the float array that ``convert`` makes of each row's ``image``, ``pixel_rows`` and ``pixel_columns``.

    An array is several times as large as its image, so the images of a batch
    are converted and handed on a few at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("image")).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // IMAGE_BYTES)) + 1
            for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                inputs = (part.column(c).to_pylist() for c in ("image", "pixel_rows", "pixel_columns"))
                arrays = [convert(*row) for row in zip(*inputs)]
                if arrays:
                    edges = pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32())
                    values = pa.ListArray.from_arrays(edges, pa.array(np.concatenate(arrays), pa.float32()))
                    yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, column])

    return images.mapInArrow(run, T.StructType([*images.schema.fields, T.StructField(column, T.ArrayType(T.FloatType()))]))


def probe_pixels(objects: DataFrame) -> DataFrame:
    """Pixel presence, rank and shape per DICOM object from header fields only."""
    d = dicom_objects(objects)
    dec = X.is_decodable()
    return d.select(
        "object_key",
        X.has_pixels().alias("has_pixel_array"),
        X.probe_ndim().alias("ndim"),
        F.when(dec, X.shape()).alias("shape"),
    )


def pixel_stats(objects: DataFrame) -> DataFrame:
    """Shape and sample min/max of every decodable DICOM image."""
    d = dicom_objects(objects).where(X.is_decodable())
    r = _sample_range(F.col("pixel_data"), F.col("bits_allocated"), F.col("pixel_representation"))
    return d.select("object_key", X.shape().alias("shape"), r.alias("r")).select(
        "object_key", "shape", "r.min_value", "r.max_value"
    )


def volume_candidates(objects: DataFrame) -> DataFrame:
    """Decodable 'OPT' objects of rank 3, the older export rule, with their middle frame."""
    d = dicom_objects(objects).where((F.col("modality") == "OPT") & X.is_decodable() & (X.rank() == 3))
    return d.select(
        "object_key",
        X.frames().alias("frames"),
        "pixel_rows",
        "pixel_columns",
        "samples_per_pixel",
        X.middle_frame().alias("middle_frame"),
    )


def to_tensor(saved: DataFrame) -> DataFrame:
    """Channel-first float tensors in [0, 1] from exported RGB images (h x w x 3 bytes)."""
    images = saved.select("object_key", "image", "pixel_rows", "pixel_columns")
    shape = F.array(F.lit(3), F.col("pixel_rows"), F.col("pixel_columns")).alias("shape")
    return with_arrays(images, "values", imaging.to_channel_first).select("object_key", shape, "values")
