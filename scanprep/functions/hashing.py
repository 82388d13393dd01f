"""Seeded, partition-independent ordering keys.

Random draws (splits, samples, batches) order rows by ``h(seed, key)``, the
MD5 hex digest of ``'<seed>:<key>'``. It depends only on the seed and the
row's key, never on partitioning or task order, so reruns and retries give the
same rows. The first hex digits of the digest give an order-preserving bucket
used to spread one large group's ranking over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | Column, *keys: Column | str) -> Column:
    """32-char hex MD5 of '<seed>:<key1>:<key2>...'; its string order is the draw order."""
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    s = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat_ws(":", s.cast("string"), *[p.cast("string") for p in parts]))


def hash_bucket(h: Column, digits: int = 3) -> Column:
    """Integer bucket from the first ``digits`` hex digits; buckets order like the hash."""
    return F.conv(F.substring(h, 1, digits), 16, 10).cast("int")
