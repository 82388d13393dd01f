"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the columns of ``documents``; the last returns the packed pieces.
``run`` writes the result of every stage and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.llm import exact, minhash, mixing, quality, queries
from scanprep.session import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly good; null and empty texts are scored like others.

    Repeated rows stay or go together, and an empty table stays empty.
    """
    score = max(docs.columns, key=len) + "_quality"  # no column of the documents has this name
    known = queries.labels(spark, sf_dir).select("doc_id", F.col("quality").alias("label"))
    return quality.score(docs, quality.fit(docs, known), score).where(F.col(score) >= 0.5).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text, blanks aside: that with the smallest id.

    Null counts as an empty text; of repeated rows one stays.
    """
    return exact.distinct_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles that agree to 80 percent: that with the smallest id.

    Texts without words are nobody's copies.
    """
    groups = minhash.near_groups(docs)
    copies = groups.where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources brought to their target weights with whole documents, some of them up to three times.

    A document is repeated as often as its words go into those that the mix
    takes from it, rounded to the nearest whole number; one without words goes.
    """
    # The document travels as one column, so its own columns never meet those of the mix.
    sized = docs.select(F.struct("*").alias("document"), "doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    mix = mixing.mix(sized).withColumn("_copies", copies).where("_copies > 0")
    return mix.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of sequences of at most 4096 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` under ``sf_dir``; returns the packed pieces."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
