"""Every stage of the corpus pipeline on small made-up rows: odd texts, repeated rows, clashing names, empty tables."""

import os

import pytest

import corpus_pipeline

EXTRA = "size string, target string, source_size int, taken int, _quality string, id string, bucket int, kept boolean"
PROSE = " ".join(f"word{i % 37} and more{i}." for i in range(80))
JUNK = "@@## $$$$ %%%% |||| &&&& **** " * 30


@pytest.fixture
def folder(spark, tmp_path):
    """Tables of documents and their quality labels."""
    texts = [None, "", " \n ", PROSE, PROSE, PROSE.replace("more7.", "less"), JUNK, "short text", "é" * 3000]
    rows = [(i, t, "en", (None, "a", "b")[i % 3], 0) for i, t in enumerate(texts)]
    rows += [(100 + i, f"{PROSE[i:]} {i} " + " ".join(f"own{i}x{k}" for k in range(90)), "en", "a", 0) for i in range(12)]
    rows += [(200 + i, f"{JUNK[i:]} {i}", "en", "b", 0) for i in range(12)] + [rows[7]]
    table = [(*r, "s", "t", 1, 2, "q", "i", 3, True) for r in rows]
    docs = spark.createDataFrame(table, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], int("@@" not in (r[1] or "")), 0) for r in rows[9:-1]] + [(999, 1, 0), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema.simpleString() == docs.schema.simpleString(), name
        rows = found.collect()
        assert all((r["size"], r["target"], r["source_size"], r["_quality"]) == ("s", "t", 1, "q") for r in rows), name
        kept[name] = sorted(r["doc_id"] for r in rows)
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    every = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
    assert set(range(100, 112)) <= set(kept["quality classifier"]) and not set(range(200, 212)) & set(kept["quality classifier"])
    assert kept["exact dedup"] == sorted(set(every) - {1, 4})
    assert not {4, 5} & set(kept["near dedup"]) and {0, 1, 2, 3, 7, 8} <= set(kept["near dedup"])
    assert not {0, 1, 2} & set(kept["source mixing"])


def test_packed_pieces(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty() and pieces.count()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.packed(spark, docs.limit(0), folder).count() == 0
