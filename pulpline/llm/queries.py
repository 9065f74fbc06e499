"""The operators applied to the tables of a folder: texts, their labels, pages and vectors.

Each query takes the folder that holds `<table>.parquet`. It returns one row per document, page or
vector; the one on spelling, one per word.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.llm import decontamination, fingerprints, language, lm_scoring, minhash, mixing, pii, quality, repeats, spelling, toxicity, url_filters, vector_codes
from pulpline.llm.samples import crc_remainder

#: Weights that sources take in turn, and the words of the mix as a share of all words.
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
#: From this score on a document counts as good.
GOOD_SCORE = 0.3
#: Host, start of the path, and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in passages of ten words of a benchmark item."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def toxic_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    docs = _table(spark, tables, "documents")
    return toxicity.grade(docs, toxicity.train(docs, _table(spark, tables, "labels")), keep=["doc_id"])


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of personal data in each document."""
    return pii.spans_digest(_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return minhash.near_duplicate_groups(_table(spark, tables, "documents"), shingle_words=3, percent=85)


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited version and to the next document, and its group of near copies."""
    docs = _table(spark, tables, "documents")
    return fingerprints.add_groups(fingerprints.compare_with_edits(docs), docs)


def domain_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How much likelier each document is under a model of good documents than of all documents."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    targets = lm_scoring.pick_targets(labels.where("quality = 1")).checkpoint()
    return lm_scoring.score(docs, lm_scoring.train(docs, targets), targets, keep=["doc_id"])


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    docs = _table(spark, tables, "documents")
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, base_rate=mixing.prose_share(F.col("text")), keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of each document; a fifth of the ids is held out from learning."""
    docs = _table(spark, tables, "documents")
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    model = quality.train(docs, _table(spark, tables, "labels").where(~held_out))
    scored = quality.score(docs, model, score_col="score", keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes of each document that repeat a passage of 50 bytes of an earlier one."""
    return repeats.remove_repeats(_table(spark, tables, "documents")).drop("kept")


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document; a third of the ids is held out from learning."""
    docs = _table(spark, tables, "documents")
    held_out: Column = crc_remainder(F.col("doc_id"), 3) == 1
    found = language.identify(docs, language.train(docs.where(~held_out)), score_col="score", keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The rule that allows or blocks each page's URL."""
    rules = url_filters.rule_table(spark, URL_RULES)
    return url_filters.judge_urls(_table(spark, tables, "pages"), rules, keep=["page_id"])


def vector_codes_with_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's code of eight bytes, its error, and the error summed over vectors of its label."""
    coded, books = vector_codes.compress(_table(spark, tables, "embeddings"), keep=["vec_id", "label"])
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", digest)


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Words of all documents that differ by one letter, and the common form of the rare ones."""
    words = spelling.group_variants(spelling.count_words(_table(spark, tables, "documents")))
    return words.select("word", "form", "root", "n", "n_near", "form_n")
