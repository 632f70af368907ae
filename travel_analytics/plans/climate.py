"""Temperature analytics and how tourism follows the weather.

Temperature functions take the US temperature table (``plans.temperatures``):
``year, month, City, AverageTemperature``. City names compare exactly unless a
function says otherwise. Repeated (year, month, City) rows are averaged into one
value where a function works on a monthly series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.functions.conversions import strip_whitespace
from travel_analytics.operators.stats import ols_slope, pearson
from travel_analytics.plans.tourism import (
    DEFAULT_CITY,
    DEFAULT_STATE,
    DEFAULT_VISA,
    tourists,
    tourists_vs_temperature,
)


def _measured() -> Column:
    return F.col("AverageTemperature").isNotNull()


def city_climatology(temperatures: DataFrame) -> DataFrame:
    """Every city's mean, minimum and maximum temperature per calendar month, and the years behind it."""
    return temperatures.groupBy("City", "month").agg(
        F.avg("AverageTemperature").alias("avg_temperature"),
        F.min("AverageTemperature").alias("min_temperature"),
        F.max("AverageTemperature").alias("max_temperature"),
        F.count_distinct(F.when(_measured(), F.col("year"))).alias("years"),
    )


def city_yearly_mean(temperatures: DataFrame) -> DataFrame:
    """Every city's annual mean temperature, the months behind it and whether all twelve are there."""
    return (
        temperatures.groupBy("City", "year")
        .agg(
            F.avg("AverageTemperature").alias("avg_temperature"),
            F.count_distinct(F.when(_measured(), F.col("month"))).alias("months"),
        )
        .withColumn("complete", F.col("months") == 12)
    )


def _monthly_values(temperatures: DataFrame) -> DataFrame:
    """One value per (City, year, month): the mean of its measured rows, with their sum and count."""
    return (
        temperatures.where(F.col("City").isNotNull() & _measured())
        .groupBy("City", "year", "month")
        .agg(
            F.avg("AverageTemperature").alias("temperature"),
            F.sum("AverageTemperature").alias("total"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def temperature_anomaly(temperatures: DataFrame) -> DataFrame:
    """Each month's temperature against the city's normal for that calendar month.

    The normal is the mean over all measured rows of the city and month, repeats
    counted; it is rebuilt from the per-month sums and counts in a window
    partitioned by (City, month), so no second aggregate or join is needed.
    """
    w = Window.partitionBy("City", "month")
    return (
        _monthly_values(temperatures)
        .withColumn("normal", F.sum("total").over(w) / F.sum("n").over(w))
        .select(
            "City",
            "year",
            "month",
            "temperature",
            "normal",
            (F.col("temperature") - F.col("normal")).alias("anomaly"),
        )
    )


def warmest_month_per_city(temperatures: DataFrame) -> DataFrame:
    """Each city's warmest and coldest calendar month by long-run mean; ties go to the smaller month."""
    normals = city_climatology(temperatures).where(F.col("City").isNotNull() & F.col("avg_temperature").isNotNull())
    warmest = F.max(F.struct(F.col("avg_temperature").alias("t"), (-F.col("month")).alias("neg_month")))
    coldest = F.min(F.struct(F.col("avg_temperature").alias("t"), F.col("month").alias("month")))
    return (
        normals.groupBy("City")
        .agg(warmest.alias("w"), coldest.alias("c"))
        .select(
            "City",
            (-F.col("w.neg_month")).alias("warmest_month"),
            F.col("w.t").alias("warmest_avg"),
            F.col("c.month").alias("coldest_month"),
            F.col("c.t").alias("coldest_avg"),
            (F.col("w.t") - F.col("c.t")).alias("range"),
        )
    )


def temperature_rolling_12m(temperatures: DataFrame) -> DataFrame:
    """Trailing twelve-calendar-month mean of each city's monthly series; missing months are skipped."""
    index = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("City").orderBy(index).rangeBetween(-11, 0)
    return _monthly_values(temperatures).select(
        "City",
        "year",
        "month",
        "temperature",
        F.avg("temperature").over(w).alias("rolling_mean"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
    )


def temperature_coverage_gaps(temperatures: DataFrame) -> DataFrame:
    """Calendar months inside each city's span with no measured temperature.

    A city's span runs from its first to its last month among all its rows. The
    span is expanded with ``sequence`` per city (one row per month), then the
    measured months are removed with an anti join on (City, month index).
    """
    index = (F.col("year") * 12 + F.col("month") - 1).alias("ym")
    rows = temperatures.where(F.col("City").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    spans = rows.groupBy("City").agg(F.min(index).alias("first"), F.max(index).alias("last"))
    months = spans.select("City", F.explode(F.sequence("first", "last")).alias("ym"))
    measured = rows.where(_measured()).select("City", index).distinct()
    return months.join(measured, ["City", "ym"], "left_anti").select(
        "City",
        F.floor(F.col("ym") / 12).cast("int").alias("year"),
        (F.col("ym") % 12 + 1).cast("int").alias("month"),
    )


def city_key(c: Column) -> Column:
    """City name as compared across sources: stripped of white space, case ignored."""
    return F.lower(strip_whitespace(c))


def port_temperature_at_arrival(fact: DataFrame, temperatures: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Tourists per port and arrival month, paired with the port city's temperature that month.

    Both sides are aggregated to one row per (city, year, month) before the join.
    Cities match ignoring case and surrounding white space; the temperature is
    the mean of all measured rows of the matching name that month.
    """
    arrivals = (
        tourists(fact, visa)
        .where(F.col("port_city").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy(
            "port_city",
            "port_state",
            F.year("arrival_date").alias("year"),
            F.month("arrival_date").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("tourists"))
        .withColumn("city_key", city_key(F.col("port_city")))
    )
    weather = (
        temperatures.where(_measured() & F.col("City").isNotNull())
        .groupBy(city_key(F.col("City")).alias("city_key"), "year", "month")
        .agg(F.avg("AverageTemperature").alias("temperature"))
    )
    return arrivals.join(weather, ["city_key", "year", "month"], "inner").select(
        "port_city", "port_state", "year", "month", "tourists", "temperature"
    )


def _mean_rank(df: DataFrame, column: str) -> Column:
    """Rank of ``column`` with ties given their mean rank (over a small, bounded table)."""
    order = Window.orderBy(column)
    ties = Window.partitionBy(column)
    return F.rank().over(order) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def tourists_temperature_correlation(
    fact: DataFrame,
    temperatures: DataFrame,
    state: str = DEFAULT_STATE,
    city: str = DEFAULT_CITY,
    visa: str = DEFAULT_VISA,
) -> DataFrame:
    """Pearson and Spearman correlation of a state's monthly tourists with a city's monthly mean.

    The input is the month-paired table, at most one row per calendar month, so
    ranking it in a single window is bounded.
    """
    pairs = tourists_vs_temperature(fact, temperatures, state, city, visa).where(
        F.col("avg_temperature").isNotNull()
    )
    ranked = pairs.select(
        "avg_temperature",
        F.col("count").cast("double").alias("count"),
        _mean_rank(pairs, "avg_temperature").alias("r_temp"),
        _mean_rank(pairs, "count").alias("r_count"),
    )
    out = ranked.agg(
        F.count(F.lit(1)).alias("months"),
        pearson("avg_temperature", "count").alias("pearson"),
        pearson("r_temp", "r_count").alias("spearman"),
        (F.min("avg_temperature") < F.max("avg_temperature")).alias("temp_varies"),
        (F.min("count") < F.max("count")).alias("count_varies"),
    )
    defined = (F.col("months") >= 2) & F.col("temp_varies") & F.col("count_varies")
    return out.select(
        "months",
        F.when(defined, F.col("pearson")).alias("pearson"),
        F.when(defined, F.col("spearman")).alias("spearman"),
    )


def temperature_effect_regression(fact: DataFrame, temperatures: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Least-squares line ``tourists = intercept + slope * temperature`` per port state.

    Fitted from moments gathered in one aggregate per state: population
    covariance over variance gives the slope, the means give the intercept and
    the squared correlation is the share of label variance explained (NULL when
    the label does not vary). States with fewer
    than three rows or a single temperature are left out.
    """
    rows = port_temperature_at_arrival(fact, temperatures, visa).select(
        "port_state", F.col("temperature").alias("x"), F.col("tourists").cast("double").alias("y")
    )
    fits = rows.groupBy("port_state").agg(
        F.count(F.lit(1)).alias("rows"),
        ols_slope("x", "y").alias("slope"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        pearson("x", "y").alias("r"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )
    slope = F.col("slope")
    return (
        fits.where((F.col("rows") >= 3) & (F.col("min_x") < F.col("max_x")))
        .select(
            "port_state",
            "rows",
            slope.alias("slope"),
            (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
            F.when(F.col("min_y") < F.col("max_y"), F.col("r") * F.col("r")).alias("r2"),
        )
    )
