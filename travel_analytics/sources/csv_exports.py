"""CSV exports of other systems, read without losing a value.

Exports quote a field that holds commas, quotes (doubled) or line breaks. An empty
field is NULL, a quoted empty one is empty text. Every field is read as text first and
then turned into its column's type, so a field that cannot be read is known with the
text it had.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What the parser is told to return for an empty field: text that no export holds (private-use characters).
_EMPTY_FIELD = "\ue000NULL\ue000"
_WHOLE_ROW = "_corrupt_record"

EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": _EMPTY_FIELD,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _WHOLE_ROW,
}


class MissingColumn(RuntimeError):
    """An export lacks a column that the import needs."""


def read_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The export's ``columns`` as text, found by their names in its header, and ``_corrupt_record``.

    ``_corrupt_record`` is the raw text of a row with too few or too many fields, else
    NULL. Quoted line breaks keep Spark from splitting a file, so large exports should
    come as folders of files.
    """
    header = spark.read.options(**EXPORT_OPTIONS).csv(path).columns
    if missing := [c for c in columns if c not in header]:
        raise MissingColumn(f"{path} has no column {', '.join(missing)}")
    schema = ", ".join(f"`{name}` string" for name in [*header, _WHOLE_ROW])
    return spark.read.schema(schema).options(**EXPORT_OPTIONS).csv(path).select(*columns, _WHOLE_ROW)


def typed(text: DataFrame, parsers: Mapping[str, Column]) -> DataFrame:
    """``text`` of ``read_text`` with each column as its parser gives it; unreadable fields are NULL."""
    return text.select(*(parser.alias(name) for name, parser in parsers.items()))


def malformed_fields(text: DataFrame, parsers: Mapping[str, Column]) -> DataFrame:
    """(column_name, value): every field whose text its parser could not read, with that text.

    A row with too few or too many fields is listed too, as its whole text without a column name.
    """
    fields = [F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), parser.isNull().alias("unread")) for name, parser in parsers.items()]
    fields.append(F.struct(F.lit(None).cast("string").alias("column_name"), F.col(_WHOLE_ROW).alias("value"), F.lit(True).alias("unread")))
    bad = F.filter(F.array(*fields), lambda f: f["unread"] & f["value"].isNotNull())
    return text.select(F.explode(bad).alias("field")).select("field.column_name", "field.value")
