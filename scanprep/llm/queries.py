"""Corpus jobs by name: each takes (spark, root) and applies one operator to its whole table.

``root`` is the folder of the Parquet tables ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding, label). ``TOKENIZER_DIR`` names the folder of the public
tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.llm import exact, filter_audit, minhash, mixing, packing, pieces, pii, quality, repeats, token_store
from scanprep.llm import toxicity, vectors
from scanprep.session import materialize, run_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_places(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as a store and return where each document lies in it, read from the store."""
    path = run_dir(spark, "tokens")
    token_store.write_store(documents(spark, root), path, tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_store.read_documents(spark, path)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row per piece with its place."""
    return pack_documents(documents(spark, root))


def pack_documents(docs: DataFrame) -> DataFrame:
    return packing.pack(packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), end_id=1))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document: counts by kind, a digest of the basic kinds, and all spans."""
    found = pii.find_spans(documents(spark, root).select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(k.name) for k in pii.KINDS if k.basic),
        F.sha2(joined(F.filter("pii", lambda s: s["basic"])), 256).alias("base_sha256"),
        joined(F.col("pii")).alias("spans"),
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group with the same text, blanks aside."""
    return exact.exact_groups(documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document gives to a mix of its sources weighted 5, 2, 1 in turn."""
    sized = documents(spark, root).select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    return mixing.mix(materialize(sized, "sizes")).select("doc_id", "size", "source_size", "target", "taken")


def _scores(docs: DataFrame, labels: DataFrame, held_out: Column, column: str, operator) -> DataFrame:
    """Fit ``operator`` on the labels of documents that aren't held out and score every document."""
    known = labels.where(~held_out).select("doc_id", F.col(column).alias("label"))
    scored = operator.score(docs.select("doc_id", "text"), operator.fit(docs, known))
    found = scored.select("doc_id", held_out.alias("held_out"), "score")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fold(n: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from 0 to 1; a third of the ids are held out of the labels for evaluation."""
    return _scores(documents(spark, root), labels(spark, root), _fold(3) == 1, "quality", quality)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document from 0 to 1; a fifth of the ids are held out of the labels for evaluation."""
    return _scores(documents(spark, root), labels(spark, root), _fold(5) == 0, "toxic", toxicity)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 80 percent or more."""
    return minhash.near_groups(documents(spark, root), words=4)


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return vectors.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document has left without the 50-byte strings that documents with smaller ids hold too."""
    found = repeats.repeated_passages(documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def piece_codes(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again; digests of the ids and of the text."""
    model = tokenizer("piece_bpe_32k.model")
    found = pieces.decode(pieces.encode(documents(spark, root), model), model)
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in every order, per source, and how many good and toxic documents go with it."""
    return filter_audit.audit_documents(documents(spark, root), labels(spark, root))
