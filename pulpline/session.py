"""Where jobs keep their state, and small plan helpers shared by every module.

Jobs never pick a machine-local folder.  Tables, checkpoints and models live under the shared
folder the cluster names in ``spark.checkpoint.dir``; each Spark application gets its own
sub-folder so concurrent applications never write over each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: pulpline keeps tables, checkpoints and models "
            "under the shared folder it names"
        )
    return root.rstrip("/")


def app_root(spark: SparkSession) -> str:
    """This application's folder under the shared root."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/pulpline/{app_id}"


def lake_path(spark: SparkSession, *parts: str) -> str:
    """Stable location of a named table or artefact for this application."""
    return "/".join([app_root(spark), "lake", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A location no earlier call has used: for scratch outputs of one run."""
    return f"{app_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write under the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{app_root(spark)}/rdd-checkpoints")


def ship_code_with_tasks() -> None:
    """Serialise this package's functions by value into Python tasks.

    Per-group and per-batch Python functions then run on executors that do not have the
    package installed; where it is installed, nothing changes.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["pulpline"])


def write_table(df: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Overwrite a Parquet table at ``path`` and return it read back from storage."""
    out = df if n_files is None else df.repartition(n_files)
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
