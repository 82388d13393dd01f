"""Column expressions over DICOM patient names and header fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header values that are missing are shown as this word in the catalog.
UNKNOWN = "Unknown"
# SOP class of the tomography volumes the dataset is built from.
OPT_VOLUME_SOP_CLASS = "1.2.840.10008.5.1.4.1.1.77.1.5.4"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def patient_id(patient_name: Column | str) -> Column:
    """Text of a 'patient^doctor' name up to the first '^' (all of it when none).

    Literal split (``split`` would read '^' as a regex anchor); no trimming or
    case change; NULL stays NULL.
    """
    return F.split_part(_col(patient_name), F.lit("^"), F.lit(1))


def doctor_id(patient_name: Column | str) -> Column:
    """Text between the first and second '^', '' when absent, NULL for a NULL name."""
    return F.split_part(_col(patient_name), F.lit("^"), F.lit(2))


def record_name(pid: Column | str, laterality: Column | str) -> Column:
    """'<patient id>-<laterality>', keeping the dash when laterality is NULL."""
    return F.concat(_col(pid), F.lit("-"), F.coalesce(_col(laterality), F.lit("")))


def or_unknown(c: Column | str) -> Column:
    """Missing header value shown as 'Unknown'."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))


def eye_side(laterality: Column | str) -> Column:
    """'Left' when laterality contains 'L', else 'Right' when it contains 'R', else NULL."""
    c = _col(laterality)
    return F.when(c.contains("L"), F.lit("Left")).when(c.contains("R"), F.lit("Right"))


def route(modality: Column | str, sop_class_uid: Column | str, other: str | None = None) -> Column:
    """Modality route: 'op', 'opt_volume', 'opt_other', else ``other``.

    Comparisons are exact and case-sensitive; a NULL SOP class of an 'OPT'
    object lands in 'opt_other'.
    """
    m, s = _col(modality), _col(sop_class_uid)
    out = (
        F.when(m == "OP", F.lit("op"))
        .when((m == "OPT") & s.eqNullSafe(F.lit(OPT_VOLUME_SOP_CLASS)), F.lit("opt_volume"))
        .when(m == "OPT", F.lit("opt_other"))
    )
    return out.otherwise(F.lit(other)) if other is not None else out


def is_opt_volume(modality: Column | str, sop_class_uid: Column | str) -> Column:
    """Tomography-volume objects: modality 'OPT' with the volume SOP class."""
    return (_col(modality) == "OPT") & (_col(sop_class_uid) == OPT_VOLUME_SOP_CLASS)
