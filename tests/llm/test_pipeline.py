"""Stages of the corpus pipeline on odd rows and on columns named like those that stages add."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

OWN = {"size": "s", "target": "t", "source_size": "z", "copies": "c", "copy": "o", "quality score": "q", "redacted text": "r", "whole": "w"}


def test_columns_of_documents_keep_their_values(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    docs = docs.withColumns({name: F.concat(F.lit(value), F.col("doc_id").cast("string")) for name, value in OWN.items()})
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        if name in ("quality", "personal_data", "source_mix"):
            kept = stage(spark, kept, small_tables).checkpoint()
            assert kept.columns == docs.columns + (["copy_"] if name == "source_mix" else [])
    rows = kept.collect()
    assert len(rows) > 100 and all(r[name] == f"{value}{r['doc_id']}" for r in rows for name, value in OWN.items())


def test_odd_rows_in_each_stage(spark, small_tables):
    """Made up: NULL, empty and repeated rows."""
    text = "The harbour was quiet that morning and the boats lay still beside the old stone wall."
    rows = [(1, None, "a"), (2, "", "a"), (3, text, None), (3, text, None), (None, text + " Gulls slept.", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda name: Counter(r["doc_id"] for r in stages[name](spark, docs, small_tables).collect())
    assert ids("benchmark_leaks") == ids("personal_data") == Counter([1, 2, 3, 3, None])
    assert ids("near_duplicates") == Counter([1, 2, 3])
    mixed = ids("source_mix")
    assert set(mixed) <= {3, None} and mixed[3] % 2 == 0 and mixed[None] <= 2
