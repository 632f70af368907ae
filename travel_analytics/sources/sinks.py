"""Writers for built tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from travel_analytics.operators.staging import session_setting

#: Keep surrounding blanks, and tell NULL from empty text.
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
    "escape": '"',
}


#: Partition folders that one task writes side by side.
FOLDERS_AT_ONCE = 32


def folders_side_by_side(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, a partitioned write keeps a file open per folder instead of sorting all rows by folder first.

    Only a task that meets more than ``FOLDERS_AT_ONCE`` folders sorts the rows left.
    """
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", FOLDERS_AT_ONCE)


def on_one_line(text: Column) -> Column:
    """``text`` with line breaks as ``\\n`` and ``\\r`` and each backslash doubled, so that ``\\N`` can mark NULL alone."""
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def as_it_was(text: Column) -> Column:
    """What ``on_one_line`` was given."""
    between = F.transform(
        F.split(text, r"\\\\", -1), lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    )
    return F.when(F.contains(text, F.lit("\\")), F.array_join(between, "\\")).otherwise(text)


def _text_columns(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*(change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV parts with a header, replacing earlier output.

    Every row takes one line, so large parts can be read in pieces. ``read_csv`` gives
    the same values back, whatever characters they hold. NULL is written as ``\\N``.
    """
    _text_columns(df, on_one_line).write.mode("overwrite").csv(path, **CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by ``write_csv``, with its column names and types."""
    return _text_columns(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path), as_it_was)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)
