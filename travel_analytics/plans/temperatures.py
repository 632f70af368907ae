"""The US temperature table: monthly city means since 2000.

Raw rows carry the measurement date as text. A date counts only when it is
exactly ``yyyy-MM-dd`` and a real calendar day; anything else becomes NULL and
the row then fails the date filter. Nothing is deduplicated: same-named cities
and repeated rows stay separate rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPERATURE_COLUMNS = ("year", "month", "City", "AverageTemperature")
TEMPERATURE_SCHEMA = "year int, month int, City string, AverageTemperature double"

# The raw export's seven columns; dt is read as text and parsed by strict_date.
RAW_TEMPERATURE_SCHEMA = (
    "dt string, AverageTemperature double, AverageTemperatureUncertainty double, "
    "City string, Country string, Latitude string, Longitude string"
)

DEFAULT_COUNTRY = "United States"
DEFAULT_SINCE = datetime.date(2000, 1, 1)


def strict_date(c: Column | str) -> Column:
    """Date of text that is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_raw_temperatures(raw: DataFrame) -> DataFrame:
    """Raw rows with ``dt`` parsed to a date (NULL when unreadable), other columns as declared."""
    return raw.select(
        strict_date(F.col("dt").cast("string")).alias("dt"),
        F.col("AverageTemperature").try_cast("double").alias("AverageTemperature"),
        F.col("AverageTemperatureUncertainty").try_cast("double").alias("AverageTemperatureUncertainty"),
        F.col("City").cast("string").alias("City"),
        F.col("Country").cast("string").alias("Country"),
        F.col("Latitude").cast("string").alias("Latitude"),
        F.col("Longitude").cast("string").alias("Longitude"),
    )


def build_temperatures(
    raw: DataFrame, country: str = DEFAULT_COUNTRY, since: datetime.date = DEFAULT_SINCE
) -> DataFrame:
    """Keep one country's rows dated on or after ``since``; output year, month, City, AverageTemperature.

    The country is matched exactly (case and spaces count); the equality reaches
    the Parquet scan as a pushed filter.
    """
    parsed = parse_raw_temperatures(raw.where(F.col("Country") == country))
    return parsed.where(F.col("dt") >= F.lit(since)).select(
        F.year("dt").alias("year"),
        F.month("dt").alias("month"),
        "City",
        "AverageTemperature",
    )
