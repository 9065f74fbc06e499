"""Arrow batches of a mapped DataFrame: what the text operators that run Python share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from pulpline.session import ship_code_with_tasks

#: Rows that a Python worker works on at a time, so that its arrays stay small for long texts.
ROWS_AT_ONCE = 1024


def pieces(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most `rows` rows each; empty ones are left out."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def append_columns(
    docs: DataFrame, text_col: str, fields: list[StructField], compute: Callable[[list], dict[str, list]], keep: list[str] | None = None
) -> DataFrame:
    """`docs` (or its columns `keep`) with columns that `compute` makes from lists of texts.

    `compute` gets the texts of a batch and returns a list per new column. A column of `docs`
    that has the name of a new one is replaced.
    """
    new = [f.name for f in fields]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    schema = StructType([docs.schema[c] for c in kept] + fields)
    source = docs.select(*[docs[f"`{c}`"] for c in dict.fromkeys([*kept, text_col])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in pieces(batches):
            made = compute(batch.column(text_col).to_pylist())
            columns = [batch.column(c) for c in kept] + [pa.array(made[n], t) for n, t in zip(new, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *new])

    ship_code_with_tasks()
    return source.mapInArrow(run, schema)
