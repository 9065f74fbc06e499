"""Column helpers for the raw retail data: times held as text, costs and store countries.

All helpers return ``Column`` expressions so they stay inside whole-stage code generation.
Wall-clock times are parsed into ``TIMESTAMP`` in the session time zone; run jobs with
``spark.sql.session.timeZone=UTC`` so that the stored value equals the written clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
CHANGE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
WEATHER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
MEMBER_CREATED_FORMAT = "MM-dd-yyyy HH:mm:ss"

# Store ids of each store country (ISO alpha-3), as the store dimension assigns them.
AUS_STORES = ["BRK01", "BRK02", "DNM01", "CLV01", "CLV02", "WRN01", "ASH01", "TLM01"]
NZL_STORES = ["KRI01", "KRI02", "MTH01", "WKP01"]

# Holiday calendars exist for two countries; stores outside New Zealand trade on AU holidays.
NZ_HOLIDAY_STORES = ["KRI01", "KRI02", "MTH01", "WKP01"]


def parse_ts(col: Column | str, fmt: str = ORDER_TS_FORMAT) -> Column:
    """Text to TIMESTAMP by ``fmt``; NULL when absent or unparsable (never raises)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(fmt))


def to_double(col: Column | str) -> Column:
    """A JSON number or numeric string to DOUBLE, anything else to NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double")


def store_country_code(store_id: Column | str) -> Column:
    """'AUS' or 'NZL' for known store ids, exact match; NULL otherwise."""
    c = F.col(store_id) if isinstance(store_id, str) else store_id
    return (
        F.when(c.isin(AUS_STORES), F.lit("AUS"))
        .when(c.isin(NZL_STORES), F.lit("NZL"))
        .otherwise(F.lit(None).cast("string"))
    )


def holiday_country(store_id: Column | str) -> Column:
    """Holiday calendar of a store: 'NZ' for New Zealand stores, 'AU' for every other value."""
    c = F.col(store_id) if isinstance(store_id, str) else store_id
    return F.when(c.isin(NZ_HOLIDAY_STORES), F.lit("NZ")).otherwise(F.lit("AU"))


def sha1_hex(col: Column | str) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sha1(c.cast("binary"))


# Stands after a text that is parsed as the first element of an array.
END_MARK = "~end~"


def json_array(text: Column | str) -> Column:
    """Elements of a text that is one valid JSON array, each as text; NULL for anything else.

    ``from_json`` alone ignores what follows the array.  Here the text is an element of an
    outer array that must have exactly one more, so a truncated text or one with a tail fails.
    """
    c = F.col(text) if isinstance(text, str) else text
    outer = F.from_json(F.concat(F.lit("["), c, F.lit(f',"{END_MARK}"]')), "array<string>")
    whole = F.transform(F.array(outer), lambda x: F.when((F.size(x) == 2) & (F.get(x, F.lit(1)) == END_MARK), F.get(x, F.lit(0))))
    return F.from_json(F.get(whole, F.lit(0)), "array<string>")


# Spelling out the default parse mode keeps the optimizer from replacing one ``from_json`` by
# one parse per extracted field, so each JSON text is parsed once however many fields are read.
WHOLE_PARSE = {"mode": "PERMISSIVE"}
