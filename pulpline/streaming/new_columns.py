"""File streams whose columns are learned from the files and grow with them.

The columns are kept beside the checkpoint as a list of schema versions. Each batch of JSON lines is
first searched for fields that the last version lacks. They become columns in a new version before
the batch is parsed, so the records that brought a field have its value too, and no restart is needed
to adopt it. Files written earlier stay as they are and read as NULL in columns that came later.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulpline.functions.parsing import WHOLE_PARSE
from pulpline.streaming.incremental import append_batch
from pulpline.streaming.ingest import MALFORMED, rescued

PROVENANCE = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("_rescued_data", T.StringType())])


def learned_schema(spark: SparkSession, path: str) -> tuple[int, T.StructType]:
    """The number and the columns of the last schema version; (0, no columns) if there is none."""
    try:
        last = spark.read.text(path).agg(F.max("version").alias("version"), F.max_by("value", "version").alias("value")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return 0, T.StructType()
        raise
    return int(last["version"]), T.StructType.fromJson(json.loads(last["value"]))


def _field_types(lines: DataFrame, known: list[str]) -> T.StructType:
    """Fields of JSON lines that `known` lacks, with types that fit all their values.

    Names that differ only in case from a known one stay out. Values that have no common type are
    texts, and so are fields that are always null.
    """
    fields = lines.select(F.explode(F.from_json("value", "map<string,variant>")).alias("name", "field"))
    new = fields.where(~F.lower("name").isin([c.lower() for c in known] or [""]))
    # A row per new field reaches the driver.
    types = new.groupBy("name").agg(F.schema_of_variant_agg("field")).orderBy("name").collect()
    columns: dict[str, T.StructField] = {}
    for name, found in types:
        ddl = found.replace("OBJECT<", "STRUCT<")
        simple = "double" if ddl.startswith("DECIMAL") else "string" if ddl in ("VOID", "VARIANT") or "VARIANT" in ddl or "VOID" in ddl else ddl
        columns.setdefault(name.lower(), T.StructField(name, T.StructType.fromDDL(f"x {simple}")["x"].dataType))
    return T.StructType(list(columns.values()))


def adopt_new_fields(lines: DataFrame, path: str) -> T.StructType:
    """The columns for a batch of JSON lines; new fields make a new schema version at `path` first."""
    version, schema = learned_schema(lines.sparkSession, path)
    new = _field_types(lines, [*schema.fieldNames(), *PROVENANCE.fieldNames()])
    if new.fields:
        schema = T.StructType([*schema.fields, *new.fields])
        text = lines.sparkSession.range(1).select(F.lit(schema.json()))
        text.write.mode("overwrite").text(f"{path}/version={version + 1}")
    return schema


def _parsed(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Lines as typed columns; a line that is malformed or doesn't fit is kept whole in `_rescued_data`."""
    whole = T.StructType([*schema.fields, T.StructField(MALFORMED, T.StringType())])
    record = F.from_json("value", whole, {**WHOLE_PARSE, "columnNameOfCorruptRecord": MALFORMED})
    rows = lines.select("value", "source_file", record.alias("record"))
    rest = F.coalesce(F.col("record")[MALFORMED], rescued(F.col("value"), schema.fieldNames() or [""]))
    return rows.select(*[F.col("record")[c].alias(c) for c in schema.fieldNames()], "source_file", rest.alias("_rescued_data"))


def ingest_growing(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Load the JSON-lines files under `source` that no earlier call has loaded, new fields included.

    Returns the whole table: a column per field ever seen, `source_file`, and `_rescued_data` for
    lines that don't parse. Each file is loaded once, whether or not an earlier call was stopped.
    """
    schemas = f"{checkpoint}/schemas"
    files = spark.readStream.option("recursiveFileLookup", True).text(source)

    def load(lines: DataFrame, batch_id: int) -> None:
        append_batch(_parsed(lines, adopt_new_fields(lines, schemas)), table, batch_id)

    lines = files.select("value", F.col("_metadata.file_path").alias("source_file"))
    query = lines.writeStream.foreachBatch(load).option("checkpointLocation", f"{checkpoint}/stream").trigger(availableNow=True).start()
    query.awaitTermination()
    schema = T.StructType([*learned_schema(spark, schemas)[1].fields, *PROVENANCE.fields])
    try:
        return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
