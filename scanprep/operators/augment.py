"""Image augmentation previews and named-transform grids.

Transforms are NumPy functions on one (h, w, 3) uint8 image, applied inside
Arrow-batched Pandas UDFs. Random augmentations draw from a generator seeded
by (seed, path, repetition), so a preview is reproducible and independent of
partitioning.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

Transform = Callable[[np.ndarray], np.ndarray]
Augmentation = Callable[[np.ndarray, np.random.Generator], np.ndarray]


def flip_and_jitter(img: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Default augmentation: random horizontal flip, then brightness and contrast jitter."""
    out = img[:, ::-1] if rng.random() < 0.5 else img
    gain = rng.uniform(0.8, 1.2)
    shift = rng.uniform(-20.0, 20.0)
    mean = out.mean()
    return np.clip((out.astype(np.float64) - mean) * gain + mean + shift, 0, 255).astype(np.uint8)


def _as_image(buf: bytes, rows: int, cols: int) -> np.ndarray:
    return np.frombuffer(buf, dtype=np.uint8).reshape(rows, cols, 3)


def augment(samples: DataFrame, j: int, augmentation: Augmentation = flip_and_jitter, seed: int = 42) -> DataFrame:
    """Each sampled image ``j`` times through ``augmentation``; one row per (path, rep)."""

    @pandas_udf(T.BinaryType())
    def run(img: pd.Series, rows: pd.Series, cols: pd.Series, path: pd.Series, rep: pd.Series) -> pd.Series:
        out = []
        for buf, r, c, p, k in zip(img, rows, cols, path, rep):
            rng = np.random.default_rng([seed, zlib.crc32(p.encode("utf-8")), int(k)])
            res = augmentation(_as_image(buf, int(r), int(c)), rng)
            out.append(np.ascontiguousarray(res, dtype=np.uint8).tobytes())
        return pd.Series(out, dtype=object)

    reps = samples.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(int(j) - 1))))
    return reps.withColumn(
        "image", run(F.col("image"), F.col("pixel_rows"), F.col("pixel_columns"), F.col("path"), F.col("rep"))
    )


def transform_grid(samples: DataFrame, transforms: dict[str, Transform | None] | None = None) -> DataFrame:
    """One row per (sample, transform name); a transform of None is the identity."""
    transforms = transforms or {"Original": None}
    parts = []
    for name, fn in transforms.items():
        if fn is None:
            img = F.col("image")
        else:

            def make(f: Transform):
                @pandas_udf(T.BinaryType())
                def apply(buf: pd.Series, rows: pd.Series, cols: pd.Series) -> pd.Series:
                    return pd.Series(
                        [
                            np.ascontiguousarray(f(_as_image(b, int(r), int(c))), dtype=np.uint8).tobytes()
                            for b, r, c in zip(buf, rows, cols)
                        ],
                        dtype=object,
                    )

                return apply

            img = make(fn)(F.col("image"), F.col("pixel_rows"), F.col("pixel_columns"))
        parts.append(samples.select("path", "class_id", F.lit(name).alias("name"), img.alias("image")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
