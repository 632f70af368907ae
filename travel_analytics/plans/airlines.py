"""The airline dimension and its joins to the arrivals fact.

The directory is small and fixed in size, so it is broadcast after a bounded
row count; the fact side is aggregated first wherever the result is per carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.operators.lookup import bounded_broadcast
from travel_analytics.plans.arrivals import FACT_COLUMNS
from travel_analytics.plans.tourism import DEFAULT_VISA, tourists

AIRLINE_COLUMNS = ("id", "full_name", "code", "country", "finantial")
AIRLINE_SCHEMA = "id bigint, full_name string, code string, country string, finantial string"


def airline_dimension(directory: DataFrame) -> DataFrame:
    """The five-column airline dimension, values unchanged and every directory row kept."""
    return directory.select(
        F.col("id").cast("bigint"),
        F.col("full_name").cast("string"),
        F.col("code").cast("string"),
        F.col("country").cast("string"),
        F.col("finantial").cast("string"),
    )


def preferred_airline_per_code(directory: DataFrame) -> DataFrame:
    """One airline per carrier code: active ones first, then the smallest id."""
    inactive = F.coalesce(F.col("active") != "Y", F.lit(True))
    pick = F.min(
        F.struct(
            inactive.alias("inactive"),
            F.col("id").alias("id"),
            F.col("full_name").alias("full_name"),
            F.col("country").alias("country"),
        )
    )
    return (
        directory.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(pick.alias("p"))
        .select(
            "code",
            F.col("p.full_name").alias("airline_name"),
            F.col("p.country").alias("airline_country"),
        )
    )


def fact_airline_enriched(fact: DataFrame, directory: DataFrame) -> DataFrame:
    """Every fact row with its carrier's name and home country (NULL when unknown).

    The directory is first reduced to one airline per code, so the left join
    keeps exactly one output row per fact row.
    """
    names = bounded_broadcast(preferred_airline_per_code(directory))
    return fact.join(names, fact["airline"] == names["code"], "left").select(
        *[fact[c] for c in FACT_COLUMNS], "airline_name", "airline_country"
    )


def names_per_code(directory: DataFrame) -> DataFrame:
    """(airline, names): all different names of a carrier code's airlines, so a shared code multiplies no row."""
    return bounded_broadcast(
        directory.where(F.col("code").isNotNull())
        .groupBy(F.col("code").alias("airline"))
        .agg(F.array_sort(F.collect_set("full_name")).alias("names"))
    )


def new_route_candidates(fact: DataFrame, directory: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Home countries whose air travellers reach the state they visit through another state.

    Per country and state: how many land in the state itself and how many elsewhere,
    the state that most of the latter land in, and the carrier that brings most of them,
    to be asked for a direct route. Ties go to the first name. Tourists are counted per
    country, state, landing state and carrier before anything else.
    """
    flown = tourists(fact, visa).where((F.col("model") == "Air") & F.col("resident").isNotNull() & F.col("address").isNotNull() & F.col("port_state").isNotNull())
    counts = flown.groupBy("resident", "address", "port_state", "airline").agg(F.count(F.lit(1)).alias("n"))
    views = F.array(
        F.struct(F.lit("gateway").alias("view"), F.col("port_state").alias("name")),
        F.struct(F.lit("carrier").alias("view"), F.when(F.col("port_state") != F.col("address"), F.col("airline")).alias("name")),
    )
    summed = counts.select("resident", "address", "n", F.inline(views)).groupBy("resident", "address", "view", "name").agg(F.sum("n").alias("n"))
    is_gateway, direct = F.col("view") == "gateway", F.col("name") == F.col("address")
    largest = F.struct((-F.col("n")).alias("n"), "name")
    routes = summed.groupBy("resident", "address").agg(
        F.coalesce(F.sum(F.when(is_gateway & direct, F.col("n"))), F.lit(0)).alias("direct"),
        F.coalesce(F.sum(F.when(is_gateway & ~direct, F.col("n"))), F.lit(0)).alias("indirect"),
        F.min(F.when(is_gateway & ~direct, largest)).alias("gateway"),
        F.min(F.when(~is_gateway & F.col("name").isNotNull(), largest)).alias("carrier"),
    )
    routes = routes.where("indirect > 0").select(
        "resident",
        "address",
        "direct",
        "indirect",
        (F.col("indirect") / (F.col("direct") + F.col("indirect"))).alias("indirect_share"),
        F.col("gateway.name").alias("gateway"),
        (-F.col("gateway.n")).alias("gateway_tourists"),
        F.col("carrier.name").alias("airline"),
        F.coalesce(-F.col("carrier.n"), F.lit(0)).alias("carrier_tourists"),
    )
    return routes.join(names_per_code(directory), "airline", "left").select(
        *routes.columns[:7],
        F.col("airline").alias("carrier"),
        "carrier_tourists",
        F.coalesce("names", F.array().cast("array<string>")).alias("carrier_names"),
    )


def airline_share_by_state(fact: DataFrame, directory: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Each carrier's share of the tourists entering through each state, with its directory names."""
    counts = (
        tourists(fact, visa)
        .where(F.col("port_state").isNotNull() & F.col("airline").isNotNull())
        .groupBy("port_state", "airline")
        .agg(F.count(F.lit(1)).alias("tourists"))
        .withColumn("share", F.col("tourists") / F.sum("tourists").over(Window.partitionBy("port_state")))
    )
    return counts.join(names_per_code(directory), "airline", "left").select(
        "port_state",
        "airline",
        "tourists",
        "share",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
    )
