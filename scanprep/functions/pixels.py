"""Pixel layout expressions over the parsed DICOM header columns.

These read only header integers and the byte length of ``pixel_data`` (no
decoding), so eligibility and shape checks stay in the JVM and run before any
Python sees a pixel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transfer syntax of JPEG-compressed pixel data, which is not raw samples.
JPEG_BASELINE_SYNTAX = "1.2.840.10008.1.2.4.50"
# Transfer syntaxes of uncompressed little-endian files, with implicit and explicit value types.
PLAIN_SYNTAXES = ("1.2.840.10008.1.2", "1.2.840.10008.1.2.1")


def frames() -> Column:
    """Number of frames, 1 when the header has none."""
    return F.coalesce(F.col("number_of_frames"), F.lit(1))


def expected_bytes() -> Column:
    """Byte length the header promises: frames*rows*columns*samples*bits/8, as long."""
    return (
        frames().cast("long")
        * F.col("pixel_rows").cast("long")
        * F.col("pixel_columns").cast("long")
        * F.col("samples_per_pixel").cast("long")
        * F.col("bits_allocated").cast("long")
        / F.lit(8)
    )


def pixel_length() -> Column:
    """Byte length of ``pixel_data`` (NULL when absent)."""
    return F.octet_length(F.col("pixel_data")).cast("long")


def has_pixels(length: Column | None = None) -> Column:
    """Pixel data present; ``length`` may stand in for the bytes once they are projected away."""
    return (length if length is not None else F.col("pixel_data")).isNotNull()


def is_decodable(length: Column | None = None) -> Column:
    """Raw little-endian samples whose length matches the header (False when absent)."""
    n = length if length is not None else pixel_length()
    syntax_ok = F.coalesce(F.col("transfer_syntax_uid") != F.lit(JPEG_BASELINE_SYNTAX), F.lit(True))
    length_ok = F.coalesce(n == expected_bytes(), F.lit(False))
    return n.isNotNull() & syntax_ok & length_ok


def shape() -> Column:
    """[frames, rows, columns] when frames > 1 else [rows, columns], plus samples when > 1."""
    f = frames()
    base = F.when(f > 1, F.array(f, F.col("pixel_rows"), F.col("pixel_columns"))).otherwise(
        F.array(F.col("pixel_rows"), F.col("pixel_columns"))
    )
    return F.when(F.col("samples_per_pixel") > 1, F.concat(base, F.array(F.col("samples_per_pixel")))).otherwise(base)


def rank() -> Column:
    """Rank of the decoded array: 2, plus one for several frames, plus one for colour."""
    return (
        F.lit(2)
        + F.when(frames() > 1, 1).otherwise(0)
        + F.when(F.col("samples_per_pixel") > 1, 1).otherwise(0)
    ).cast("int")


def probe_ndim(length: Column | None = None) -> Column:
    """NULL without pixels, -1 when undecodable, else the rank."""
    return (
        F.when(~has_pixels(length), F.lit(None).cast("int"))
        .when(~is_decodable(length), F.lit(-1))
        .otherwise(rank())
    )


def middle_frame() -> Column:
    """Zero-based index of the middle frame, floor(frames / 2)."""
    return (frames() / 2).cast("int")
