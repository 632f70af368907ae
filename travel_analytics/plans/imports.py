"""Turn the original files into the raw tables that all other jobs read.

The monthly record files become one table through a single scan; the CSV exports are
parsed under their declared columns. No row is dropped: a field that cannot be read
becomes NULL and is listed, with its text, in a table of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from travel_analytics.plans.audits import monthly_file_names
from travel_analytics.plans.temperatures import strict_date
from travel_analytics.sources import csv_exports, tables
from travel_analytics.sources.code_labels import read_label_file
from travel_analytics.sources.sinks import write_table

MALFORMED_FIELDS = "malformed_fields"

#: CSV exports: file name, the table it becomes, the columns and their types.
EXPORTS = (
    (
        "city_temperatures.csv",
        tables.CITY_TEMPERATURES,
        {"dt": "date", "AverageTemperature": "double", "AverageTemperatureUncertainty": "double"}
        | dict.fromkeys(("City", "Country", "Latitude", "Longitude"), "string"),
    ),
    (
        "airline_directory.csv",
        tables.AIRLINE_DIRECTORY,
        {"id": "bigint"} | dict.fromkeys(("full_name", "alias", "code", "icao", "callsign", "country", "active", "finantial"), "string"),
    ),
)


def parser(name: str, kind: str) -> Column:
    """The text column ``name`` as ``kind``; NULL where it cannot be read. Dates must be real days, written ``yyyy-MM-dd``."""
    return strict_date(name) if kind == "date" else F.col(name).try_cast(kind)


def import_records(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet") -> None:
    """Import the twelve monthly record files; a missing one fails before anything is written."""
    write_table(tables.read_monthly_files(spark, input_dir, monthly_file_names(), fmt), tables.table_path(output_dir, tables.ARRIVAL_RECORDS))


def import_exports(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Import the CSV exports, and list all fields that could not be read as ``malformed_fields``."""
    unread = []
    for file_name, table, columns in EXPORTS:
        parsers = {name: parser(name, kind) for name, kind in columns.items()}
        text = csv_exports.read_text(spark, f"{input_dir}/{file_name}", list(parsers))
        write_table(csv_exports.typed(text, parsers), tables.table_path(output_dir, table))
        unread.append(csv_exports.malformed_fields(text, parsers).select(F.lit(table).alias("table"), "column_name", "value"))
    write_table(reduce(DataFrame.unionByName, unread), tables.table_path(output_dir, MALFORMED_FIELDS))


def import_files(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet") -> None:
    """Import all original files, replacing earlier tables in ``output_dir``.

    ``input_dir`` holds the twelve monthly record files by name (files or folders of
    Parquet or ORC, as ``fmt`` says), ``label_lines.txt``, ``city_temperatures.csv`` and
    ``airline_directory.csv``. A missing file fails the import.
    """
    import_records(spark, input_dir, output_dir, fmt)
    import_exports(spark, input_dir, output_dir)
    write_table(read_label_file(spark, f"{input_dir}/label_lines.txt"), tables.table_path(output_dir, tables.LABEL_LINES))


def column_profile(table: DataFrame) -> DataFrame:
    """(column_name, rows, nulls, distinct_values, characters) for each column of ``table``.

    ``characters`` is the length of all values of a text column together, NULL for other
    types. Each column is read and grouped on its own, in its own type. Equal values are
    counted in each task first, so a frequent one is shuffled once a task.
    """

    def total(number: Column) -> Column:
        return F.coalesce(F.sum(number), F.lit(0)).cast("long")

    def profile(name: str, is_text: bool) -> DataFrame:
        values = table.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            total(F.col("n")).alias("rows"),
            total(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            F.count("value").alias("distinct_values"),
            (total(F.length("value") * F.col("n")) if is_text else F.lit(None).cast("long")).alias("characters"),
        ).select(F.lit(name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, [profile(f.name, isinstance(f.dataType, StringType)) for f in table.schema])


def imported_columns(spark: SparkSession, output_dir: str) -> DataFrame:
    """What an import wrote, column by column: its rows, NULLs, fields that could not be read, different values and characters."""
    unread = tables.read_table(spark, output_dir, MALFORMED_FIELDS).groupBy("table", "column_name").agg(F.count(F.lit(1)).alias("malformed"))
    targets = {"arrivals": tables.ARRIVAL_RECORDS, "temperatures": tables.CITY_TEMPERATURES, "airlines": tables.AIRLINE_DIRECTORY}
    profiles = [column_profile(tables.read_table(spark, output_dir, table)).select(F.lit(target).alias("target"), F.lit(table).alias("table"), "*") for target, table in targets.items()]
    return reduce(DataFrame.unionByName, profiles).join(unread, ["table", "column_name"], "left").select(
        "target", "column_name", "rows", "nulls", F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"), "distinct_values", "characters"
    )
