"""Mixing sources to target weights by apportioning blocks of equal size.

Words are handed out in blocks. Sainte-Laguë's method gives the next block to
the party with the highest quotient votes / (2 * blocks + 1); after all blocks
are out, a party holds its votes divided by a common divisor, rounded to the
nearest whole number. The divisor is found by halving, so the result is the
same as handing blocks out one by one, at any number of blocks. Blocks go to
sources by their targets and, within a source, to shards by their sizes. Each
shard then takes its quota from its own documents in a seeded order, starting
over when all are taken.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 16
SHARD_ROWS = 50_000
MAX_REPEATS = 3
WEIGHTS = (5, 2, 1)


def n_words(text: Column) -> Column:
    """Number of stretches without ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MAX_REPEATS) -> list[float]:
    """Split the total size by weight; a part stops at ``most`` times its size and the others share its excess."""
    out, open_parts, rest = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}, Fraction(sum(sizes))
    while open_parts:
        total = sum(Fraction(weights[i]) for i in open_parts)
        full = {i for i in open_parts if rest * Fraction(weights[i]) / total > Fraction(most) * sizes[i]}
        for i in full or open_parts:
            out[i] = float(most * sizes[i] if full else rest * Fraction(weights[i]) / total)
        if not full:
            break
        rest -= sum(Fraction(most) * sizes[i] for i in full)
        open_parts -= full
    return out


def sainte_lague(votes: Sequence[float], seats: int, most: Sequence[int] | None = None) -> list[int]:
    """Seats per party by highest quotients, none above ``most``; ties go to the earlier party."""
    most = most or [seats] * len(votes)
    seats = min(seats, sum(m for v, m in zip(votes, most) if v > 0))
    if not seats:
        return [0] * len(votes)
    exact = [Fraction(v) for v in votes]

    def held(divisor: Fraction) -> list[int]:
        """Seats whose quotient v / (2k + 1) is above ``divisor``."""
        return [min(m, max(0, -((-(v / divisor + 1)) // 2) - 1)) if v > 0 else 0 for v, m in zip(exact, most)]

    low, high = Fraction(0), max(exact) + 1
    for _ in range(200):
        middle = (low + high) / 2
        if sum(held(middle)) > seats:
            low = middle
        else:
            high = middle
        if sum(found := held(high)) == seats or seats - sum(found) < len(votes) and high - low < high / 2**60:
            break
    while sum(found) < seats:  # the next highest quotients, at most one round of ties
        best = max((i for i in range(len(votes)) if found[i] < most[i]), key=lambda i: (exact[i] / (2 * found[i] + 1), -i))
        found[best] += 1
    return found


def mix(docs: DataFrame, seed: int = 0, key: str = "doc_id", weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents with the columns ``key``, ``source`` and ``size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size. ``taken`` is the number of words the mix takes from a row:
    whole passes over the source first, then part of a pass in an order that
    the seed and the row's key fix. A source's taken words miss its target by
    about a block, a row's never exceed three times its size, and the same
    rows give the same mix. Sizes of null count as 0; rows of size 0 are taken
    0 times. Sources are few: their totals are gathered on the driver.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col(key))
    sized = docs.withColumn("size", F.coalesce(F.col("size"), F.lit(0)).cast("long"))
    total = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    total.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in total]
    target = targets(sizes, [weights[i % len(weights)] for i in range(len(total))])
    blocks = sainte_lague(target, sum(sizes) // BLOCK_WORDS, [MAX_REPEATS * s // BLOCK_WORDS for s in sizes])
    rows = [(r["source"], s, t, b, -(-r["rows"] // SHARD_ROWS)) for r, s, t, b in zip(total, sizes, target, blocks)]
    quotas = spark.createDataFrame(rows, "source string, source_size long, target double, blocks long, shards long")
    sized = sized.join(F.broadcast(quotas.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
    sized = sized.withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.col("shards"))).drop("_source")

    shards = sized.groupBy("source", "_shard").agg(F.sum("size").alias("size"), F.first("blocks").alias("blocks"))
    dealt = []
    by_source: dict = {}
    for r in sorted(shards.collect(), key=lambda r: r["_shard"]):
        by_source.setdefault(r["source"], []).append(r)
    for source, own in by_source.items():
        most = [MAX_REPEATS * r["size"] // BLOCK_WORDS for r in own]
        for r, n in zip(own, sainte_lague([float(r["size"]) for r in own], own[0]["blocks"], most)):
            dealt.append((source, r["_shard"], r["size"], n * BLOCK_WORDS))
    quota = spark.createDataFrame(dealt, "_source string, _number long, _size long, _quota long")
    on = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_number"))
    sized = sized.join(quota, on)

    within = Window.partitionBy("source", "_shard").orderBy(order, key).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(within), F.lit(0))
    passes, part = F.expr("_quota div greatest(_size, 1)"), F.expr("_quota % greatest(_size, 1)")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part - before))
    return sized.withColumn("taken", taken.cast("long")).select(*docs.columns, "source_size", "target", "taken")
