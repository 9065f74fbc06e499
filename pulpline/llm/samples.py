"""Bounded, repeatable samples of labelled text to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points taken of each sampled text, from a place that a hash picks.
SAMPLE_CHARS = 8000


def crc_remainder(id_col: Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text; NULL ids count as empty text."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows_per_label: int, chars: int = SAMPLE_CHARS
) -> tuple[list[tuple[object, str]], dict[object, int]]:
    """(label, text) rows for fitting, and the number of rows of each label in `labels`.

    Takes at most `rows_per_label` rows of each label, those with the smallest hash of their id,
    and of a long text `chars` code points from a place that the hash picks. So the sample that
    reaches the driver is bounded by rows_per_label x labels x chars. Rows whose id, label or
    text is NULL, and ids that `docs` lacks, are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("id", F.lit(17))
    picked = None
    for label in sorted(sizes, key=str):
        part = known.where(F.col("label") == F.lit(label)).orderBy(order, "id").limit(rows_per_label)
        picked = part if picked is None else picked.unionAll(part)
    if picked is None:
        return [], {}
    length = F.length("text")
    start = F.pmod(order, F.greatest(length - chars, F.lit(0)) + 1) + 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    rows = (
        texts.join(F.broadcast(picked.distinct()), "id")  # at most rows_per_label rows of each label
        .select("id", "label", F.substring("text", start.cast("int"), F.lit(chars)).alias("text"))
        .collect()
    )
    return [(r["label"], r["text"]) for r in sorted(rows, key=lambda r: (str(r["label"]), str(r["id"]), r["text"]))], sizes
