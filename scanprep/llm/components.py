"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _joined_to_smallest(edges: DataFrame) -> DataFrame:
    """Each link (a, b) with ``least``, the smallest of a and all its partners b."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(smallest.withColumn("least", F.least("a", "least")), "a")


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b): the smallest id it is linked with over any number of steps.

    Links turn into stars around the smallest id by joining, in alternation,
    larger and smaller partners to a node's smallest one (large-star and
    small-star steps); no step gathers a component in one place. Every round
    is written, so lost tasks repeat one round only. Links of an id with
    itself and repeated links change nothing. Ids without links don't appear.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "links")
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _joined_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _joined_to_smallest(large)
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        edges = materialize(small, "links")
        before, now = now, _state(edges)
    roots = edges.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component_id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(roots)
