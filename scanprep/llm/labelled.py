"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, seed: int = 0) -> DataFrame:
    """(text, label) of at most ``per_class`` documents of each label 0 and 1, the same ones at each call.

    ``labels`` has ``doc_id`` and ``label``; rows without a label are ignored,
    and so are labels without a document.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    chosen = [labels.where(F.col("label") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    ids = reduce(DataFrame.unionAll, chosen).select("doc_id", "label")
    # Broadcast: twice `per_class` rows at most.
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")
