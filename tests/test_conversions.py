import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from travel_analytics.functions import conversions as cv


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"x {schema}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "value, expected",
    [
        (20545.0, dt.date(2016, 4, 1)),
        (20545.9, dt.date(2016, 4, 1)),
        (-0.5, dt.date(1960, 1, 1)),
        (-1.0, dt.date(1959, 12, 31)),
        (-715509.0, dt.date(1, 1, 1)),
        (-715510.0, None),
        (2936549.0, dt.date(9999, 12, 31)),
        (2936550.0, None),
        (3000000.0, None),
        (1e20, None),
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
    ],
)
def test_day_number_to_date(spark, value, expected):
    assert _one(spark, cv.day_number_to_date, value, "double") == expected


@pytest.mark.parametrize("value, expected", [("20545", dt.date(2016, 4, 1)), ("20545.7", dt.date(2016, 4, 1)),
                                             ("junk", None), ("", None), (None, None)])
def test_day_number_text_to_date(spark, value, expected):
    assert _one(spark, cv.day_number_to_date, value, "string") == expected


@pytest.mark.parametrize(
    "value, expected",
    [(101.0, "101"), (101.7, "101"), (-3.2, "-3"), (math.nan, None), (1e12, None), (None, None)],
)
def test_to_code(spark, value, expected):
    assert _one(spark, cv.to_code, value, "double") == expected


@pytest.mark.parametrize(
    "value, expected",
    [("RENO , NV", "RENO "), ("ABC", "ABC"), ("", ""), ("A,B,C", "A"), (None, None)],
)
def test_port_city(spark, value, expected):
    assert _one(spark, cv.port_city, value, "string") == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("LAS VEGAS, NV   ", "NV"),
        ("PIER 4, HARBOR, NY", "HARBOR"),
        ("X,\tNV\t", "NV"),
        ("X, NV ", "NV"),
        ("A,", ""),
        ("UNKNOWN", None),
        (None, None),
    ],
)
def test_port_state(spark, value, expected):
    assert _one(spark, cv.port_state, value, "string") == expected


def test_days_stayed_truncates_after_subtracting(spark):
    df = spark.createDataFrame([(20454.9, 20456.1), (10.0, None), (5.0, 3.5)], "a double, d double")
    got = [r[0] for r in df.select(cv.days_stayed("a", "d")).collect()]
    assert got == [1, None, -1]


def test_sql_functions_match_column_functions(spark):
    names = cv.register_sql_functions(spark)
    assert names == ("udf_datetime_from_sas", "udf_city", "udf_state")
    row = spark.sql(
        "SELECT udf_datetime_from_sas(20545.5D) AS d, udf_datetime_from_sas(3000000D) AS far, "
        "udf_city('RENO , NV') AS c, udf_state('PIER 4, HARBOR, NY') AS s, udf_state('X,\\tNV\\t') AS t, "
        "udf_state('NONE') AS n"
    ).first()
    assert row["d"] == dt.date(2016, 4, 1)
    assert row["far"] is None
    assert row["c"] == "RENO "
    assert row["s"] == "HARBOR"
    assert row["t"] == "NV"
    assert row["n"] is None
