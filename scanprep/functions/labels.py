"""Parsing of diagnosis-sheet lines with built-in column expressions.

A sheet line is ``<row no>,<study id>,<date>,<code> |<term> (disorder)|,<subdiscipline>``.
It is split on every comma, quotes ignored, into fields f0..fk:

* ``studyid`` is f1 and ``subdiscipline`` is fk, both verbatim;
* the term text is f3..f(k-1) joined back with commas, so commas inside a
  term survive;
* in the term every '(disorder)' is deleted, then the text between the first
  and second '|' (to the end if there is no second) is kept and stripped of
  surrounding white space. Other tags such as '(finding)' stay.

A line parses when it has at least five fields and its term holds a '|'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag removed from diagnosis terms.
DISORDER_TAG = "(disorder)"
# Leading/trailing white space as Python's str.strip sees it (Unicode spaces
# and the ASCII separators 0x1c-0x1f included).
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_NO_CODED_TERM = "no_coded_term"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode blanks included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def line_fields(line: Column | str) -> Column:
    """All comma-separated fields of a line, empty ones kept."""
    return F.split(_col(line), ",", -1)


def term_text(fields: Column) -> Column:
    """Fields 3 through second-last rejoined with commas (needs >= 5 fields)."""
    return F.array_join(F.slice(fields, F.lit(4), F.size(fields) - F.lit(4)), ",")


def clean_term(term: Column) -> Column:
    """Diagnosis label of a term: drop '(disorder)', keep the first '|...|' group, strip."""
    no_tag = F.replace(term, F.lit(DISORDER_TAG), F.lit(""))
    return strip(F.split_part(no_tag, F.lit("|"), F.lit(2)))


def parse_line(line: Column | str) -> Column:
    """Struct ``(studyid, label, subdiscipline, reason)``; reason NULL when the line parses."""
    fields = line_fields(line)
    n = F.size(fields)
    term = term_text(fields)
    reason = F.when(n < 5, F.lit(REASON_TOO_FEW_FIELDS)).when(
        ~term.contains("|"), F.lit(REASON_NO_CODED_TERM)
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, F.get(fields, 1)).alias("studyid"),
        F.when(ok, clean_term(term)).alias("label"),
        F.when(ok, F.element_at(fields, -1)).alias("subdiscipline"),
        reason.alias("reason"),
    )
