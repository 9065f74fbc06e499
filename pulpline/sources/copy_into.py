"""Load-once batch copies from a landing folder into a table (``COPY INTO`` semantics).

Every loaded row keeps the path of its source file, so the table itself is the ledger of
loaded files: a load reads the candidate files, anti-joins their paths against the paths
already in the table and appends only the rest.  Data and ledger cannot disagree, a retry
after a failed load reloads exactly the files that did not commit, and repeating a load
adds nothing.

Each load is appended as its own ``_load=<id>`` folder through Spark's commit protocol, so a
failed load leaves no visible rows.  Columns that new files bring are adopted: the table is
read with ``mergeSchema``, and older rows show NULL for them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


FILE_COLUMN = "source_file"


def read_target(spark: SparkSession, target: str) -> DataFrame | None:
    """The table at ``target`` with every load's columns, or None before the first load."""
    try:
        return spark.read.option("mergeSchema", True).parquet(target).drop("_load")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Files under ``source``, listed by the executors; no file is read.

    ``path`` is the plain path to load; FILE_COLUMN has it as loaded rows name their file, with
    blanks and non-ASCII letters encoded.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source)
        .select("path", F.col("_metadata.file_path").alias(FILE_COLUMN))
    )


def copy_into(spark: SparkSession, target: str, source: str, fmt: str = "json",
              schema: T.StructType | str | None = None, options: dict | None = None) -> DataFrame:
    """Append the rows of files under ``source`` that the table has not loaded yet.

    ``schema`` declares the columns to load (others are ignored); without it the schema is
    inferred from the new files only, and the first load sets the table's columns.
    """
    candidates = list_files(spark, source)
    existing = read_target(spark, target)
    if existing is not None:
        loaded = existing.select(FILE_COLUMN).distinct()
        candidates = candidates.join(loaded, FILE_COLUMN, "left_anti")
    # The new files' names (not their rows) come to the driver to plan the read.
    new_files = [r["path"] for r in candidates.select("path").collect()]
    if not new_files:
        return existing
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    incoming = reader.load(new_files).withColumn(FILE_COLUMN, F.col("_metadata.file_path"))
    incoming.write.mode("append").parquet(f"{target}/_load={uuid.uuid4().hex}")
    return read_target(spark, target)
