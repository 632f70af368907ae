"""Column functions that turn raw arrival-record fields into analysable values.

Every function maps Columns to a Column built from Spark's native expressions, so
the conversions stay inside whole-stage code generation instead of crossing into
Python for each row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival and departure dates are stored as day numbers counted from this date.
DAY_NUMBER_EPOCH = "1960-01-01"

# Day numbers of 0001-01-01 and 9999-12-31 relative to the epoch: the span a
# calendar date can hold. Day numbers outside it have no date.
MIN_DAY_NUMBER = -715509
MAX_DAY_NUMBER = 2936549

# White space as Python's str.strip() understands it: Unicode White_Space plus
# the four information separators U+001C..U+001F.
_EDGE_WHITESPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Truncate a number toward zero as an int; NULL when it is NULL, NaN or out of range."""
    return _col(c).try_cast("int")


def to_code(c: Column | str) -> Column:
    """Render a numeric code as the integer text a code list uses: 101.0 becomes '101'."""
    return _col(c).try_cast("int").cast("string")


def days_stayed(arrival: Column | str, departure: Column | str) -> Column:
    """Departure day number minus arrival day number, truncated; NULL if either is NULL."""
    return (_col(departure) - _col(arrival)).try_cast("int")


def day_number_to_date(c: Column | str) -> Column:
    """Date of a day number counted from 1960-01-01, truncated toward zero.

    Accepts numbers or numeric text. NULL, NaN, infinity, junk and day numbers
    whose date falls outside years 1-9999 give NULL.
    """
    days = _col(c).try_cast("double").try_cast("int")
    return F.when(
        days.between(MIN_DAY_NUMBER, MAX_DAY_NUMBER),
        F.date_add(F.lit(DAY_NUMBER_EPOCH).cast("date"), days),
    )


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and other Unicode spaces included."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def port_city(c: Column | str) -> Column:
    """Text before the first comma, unstripped; the whole text when there is no comma."""
    return F.substring_index(_col(c), ",", 1)


def port_state(c: Column | str) -> Column:
    """Second comma-separated field, stripped of white space; NULL when there is none."""
    return strip_whitespace(F.get(F.split(_col(c), ",", -1), 1))


def fill_from(c: Column | str, fallback: Column | str) -> Column:
    """The value, or the fallback where the value is NULL."""
    return F.coalesce(_col(c), _col(fallback))


# SQL names under which the three record conversions can be called.
SQL_FUNCTION_NAMES = ("udf_datetime_from_sas", "udf_city", "udf_state")


def register_sql_functions(spark) -> tuple[str, ...]:
    """Register the day-number, port-city and port-state conversions as SQL functions.

    They are SQL-bodied temporary functions, so queries that call them keep
    running inside the JVM. Returns the registered names.
    """
    date_name, city_name, state_name = SQL_FUNCTION_NAMES
    bounds = f"BETWEEN {MIN_DAY_NUMBER} AND {MAX_DAY_NUMBER}"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {date_name}(x DOUBLE) RETURNS DATE
        RETURN CASE WHEN try_cast(x AS INT) {bounds}
                    THEN date_add(DATE'{DAY_NUMBER_EPOCH}', try_cast(x AS INT)) END"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {city_name}(x STRING) RETURNS STRING
        RETURN substring_index(x, ',', 1)"""
    )
    pattern = _EDGE_WHITESPACE.replace("\\", "\\\\")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {state_name}(x STRING) RETURNS STRING
        RETURN regexp_replace(get(split(x, ',', -1), 1), '{pattern}', '')"""
    )
    return SQL_FUNCTION_NAMES
