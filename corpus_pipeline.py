"""From raw documents to a training mix: five stages, each on what the one before kept.

Every stage is a function of (spark, docs, tables), where `tables` is the folder of the other
tables, and returns a DataFrame. `run` applies them in order and writes each result as Parquet
under the cluster's shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulpline.llm import decontamination, minhash, mixing, pii, quality
from pulpline.llm.expressions import unused_name
from pulpline.llm.queries import GOOD_SCORE, MIX_SHARE, SOURCE_WEIGHTS
from pulpline.session import fresh_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject.

    NULL and empty texts score the share of good labels and stay if that is enough. Repeated rows share a fate.
    """
    column = unused_name(docs, "quality score")
    model = quality.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.score(docs, model, score_col=column).where(f"`{column}` >= {GOOD_SCORE}").select(*[f"`{c}`" for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles.

    NULL and empty texts stay; of repeated rows with words one stays.
    """
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any passage of a benchmark item. NULL, empty and repeated rows stay."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind. NULL and empty texts stay as they are."""
    return pii.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, numbered in `copy`.

    Texts without words, NULL ones too, are not taken. Repeated rows are taken equally often.
    """
    return mixing.draw_mix(docs, SOURCE_WEIGHTS, MIX_SHARE)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix of the folder's `documents`."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
