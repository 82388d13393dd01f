"""Array expressions over classifier logits.

All run inside whole-stage code generation's projection as Catalyst
higher-order functions; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(logits: Column | str) -> Column:
    return F.transform(_col(logits), lambda x: x.cast("double"))


def softmax(logits: Column | str) -> Column:
    """exp(l_i) / sum_j exp(l_j) in double; the max is subtracted first for stability."""
    lg = as_double(logits)
    m = F.array_max(lg)
    ex = F.transform(lg, lambda x: F.exp(x - m))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / total)


def log_sum_exp(logits: Column | str) -> Column:
    """ln(sum_j exp(l_j)) in double, computed around the max."""
    lg = as_double(logits)
    m = F.array_max(lg)
    return m + F.log(F.aggregate(lg, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def argmax(logits: Column | str) -> Column:
    """Zero-based index of the first largest value; NULL for a NULL array."""
    c = _col(logits)
    return (F.array_position(c, F.array_max(c)) - F.lit(1)).cast("int")


def one_hot(cls: Column | str, num_classes: int) -> Column:
    """Indicator vector of length ``num_classes``; all zeros when out of range, NULL for NULL."""
    c = _col(cls)
    vec = F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)), lambda i: F.when(i == c, 1).otherwise(0))
    return F.when(c.isNotNull(), vec)


def decode_one_hot(vec: Column | str) -> Column:
    """Position of the first 1, NULL when there is none."""
    pos = F.array_position(_col(vec), 1)
    return F.when(pos > 0, (pos - 1).cast("int"))


def target_rank(logits: Column | str, target: Column | str) -> Column:
    """Number of logits strictly greater than the target's logit (ties favour the target)."""
    lg = _col(logits)
    t = F.get(lg, _col(target))
    return F.size(F.filter(lg, lambda x: x > t))
