"""Column expressions over object keys, file names and output paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix appended to a DICOM base name (which keeps its own ".dcm") to name
# the exported middle-frame image.
IMAGE_SUFFIX = "_middle_slice_rgb.jpg"
# Folder of exported middle frames and root of the organised split/label tree.
EXPORT_FOLDER = "exports/middle"
TREE_FOLDER = "tree"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(path: Column | str) -> Column:
    """Text after the last '/', the whole string when there is none."""
    return F.substring_index(_col(path), "/", -1)


def is_dicom(name: Column | str, case_sensitive: bool = False) -> Column:
    """Whether a key or base name ends in '.dcm' (any case by default)."""
    c = _col(name)
    return c.endswith(".dcm") if case_sensitive else F.lower(c).endswith(".dcm")


def image_name(filename: Column | str) -> Column:
    """Name of the exported image of a DICOM file, e.g. 'a.dcm_middle_slice_rgb.jpg'."""
    return F.concat(basename(filename), F.lit(IMAGE_SUFFIX))


def export_path(filename: Column | str) -> Column:
    """Relative path of a file's exported middle frame."""
    return F.concat(F.lit(EXPORT_FOLDER + "/"), image_name(filename))


def escape_label(label: Column | str) -> Column:
    """A label made safe as one folder name.

    '%' becomes '%25' (first, so later escapes are not doubled), '/' becomes
    '%2F' and a leading '.' becomes '%2E'; blanks, commas and Unicode stay.
    """
    c = F.replace(_col(label), F.lit("%"), F.lit("%25"))
    c = F.replace(c, F.lit("/"), F.lit("%2F"))
    return F.regexp_replace(c, r"^\.", "%2E")


def tree_path(split: Column | str, label: Column | str, filename: Column | str) -> Column:
    """'tree/<split>/<escaped label>/<image name>'."""
    return F.concat_ws("/", F.lit(TREE_FOLDER), _col(split), escape_label(label), image_name(filename))


def split_name(split_file: Column | str) -> Column:
    """Split name from a split table's file name: 'train.csv' -> 'train'."""
    return F.regexp_replace(_col(split_file), r"\.csv$", "")


def strip_image_suffix(image: Column | str) -> Column:
    """Source file name of an exported image: drops a trailing image suffix."""
    c = _col(image)
    return F.when(c.endswith(IMAGE_SUFFIX), F.left(c, F.length(c) - F.lit(len(IMAGE_SUFFIX)))).otherwise(c)
