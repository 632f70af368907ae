"""Readers for the raw inputs of the travel star schema.

Raw inputs live in a data directory as Parquet tables named after their content:
``arrival_records``, ``label_lines``, ``city_temperatures`` and
``airline_directory``. Reading Parquet lets Spark prune columns and push filters
into the scan. The monthly record files can be read as they are delivered, too.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_analytics.sources.csv_exports import EXPORT_OPTIONS

ARRIVAL_RECORDS = "arrival_records"
LABEL_LINES = "label_lines"
CITY_TEMPERATURES = "city_temperatures"
AIRLINE_DIRECTORY = "airline_directory"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARRIVAL_RECORDS)


def label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABEL_LINES)


def city_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CITY_TEMPERATURES)


def airline_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIRLINE_DIRECTORY)


def read_temperature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw temperature CSV export under its declared seven-column schema.

    Permissive parsing: a malformed number becomes NULL and the row is kept. The
    date stays text here; the temperature build parses it strictly.
    """
    from travel_analytics.plans.temperatures import RAW_TEMPERATURE_SCHEMA

    return spark.read.schema(RAW_TEMPERATURE_SCHEMA).options(**EXPORT_OPTIONS).csv(path)


def read_monthly_files(spark: SparkSession, folder: str, names: list[str], fmt: str = "parquet") -> DataFrame:
    """Read monthly record files ``folder/<name>`` as one table with a ``src_file`` column.

    A name stands for a file or for a folder of part files; ``fmt`` is parquet or orc.
    All of them are one scan, in which Spark itself knows the file of each row. Every
    named file must exist; a missing one fails the read. Columns are matched by name,
    and a column missing from some files is NULL there.
    """
    rows = spark.read.format(fmt).option("mergeSchema", True).load([os.path.join(folder, name) for name in names])
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    known = "|".join(map(re.escape, names))
    return rows.select("*", F.regexp_extract(path, f"/({known})(/[^/]*)?$", 1).alias("src_file"))
