"""Column expressions and join helpers shared by the text operators that run as SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables of up to so many narrow rows are sent to every task; larger ones are joined by shuffling.
BROADCAST_ROWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: All ASCII characters but digits and lower-case letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """The table with a broadcast hint if a count shows that it has at most so many rows; else as it is."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def unused_name(table: DataFrame, name: str) -> str:
    """The name, with as many `_` at its end as it takes to clash with no column of the table."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def letter_words(text: Column) -> Column:
    """Words of digits and letters (any character beyond ASCII counts), A-Z in lower case; none for NULL."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(folded, NOT_WORD), lambda w: w != "")
