"""Where tourists come from, where they enter and which carriers bring them.

Every function takes the arrivals fact (see ``plans.arrivals``) and returns a
DataFrame. A tourist is a fact row whose ``visa`` equals the visa parameter,
'Pleasure' by default; states, visas and cities compare exactly (case and spaces
count). Counts are aggregated before anything is joined or ranked, so joins and
rankings see one row per group, not raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.operators.ranking import ranked_top_k, top_k, top_k_per_group

DEFAULT_STATE = "NEVADA"
DEFAULT_VISA = "Pleasure"
DEFAULT_CITY = "Las Vegas"


def tourists(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    return fact.where(F.col("visa") == visa)


def top_airlines_by_port_state(
    fact: DataFrame, airlines: DataFrame, state: str = DEFAULT_STATE, visa: str = DEFAULT_VISA, k: int = 20
) -> DataFrame:
    """Carriers bringing the most tourists in through ``state``'s ports, with directory details.

    The ``k`` largest carrier groups (ties by code, NULL last) are chosen before
    the directory join, so unknown or NULL carriers can take places and then drop
    out, and a code shared by several airlines gives several rows.
    """
    counts = (
        tourists(fact, visa)
        .where(F.col("port_state") == state)
        .groupBy("airline")
        .agg(F.count("id").alias("count"))
    )
    best = top_k(counts, [F.desc("count"), F.asc_nulls_last("airline")], k)
    directory = airlines.select("code", "full_name", "country")
    # At most k rows, so broadcasting them is bounded by the parameter.
    return (
        F.broadcast(best)
        .join(directory, best["airline"] == directory["code"], "inner")
        .select("airline", "count", "full_name", "country")
        .orderBy(F.desc("count"), F.asc("airline"), F.asc("full_name"), F.asc("country"))
    )


def _top_origins(fact: DataFrame, column: str, state: str, visa: str, k: int) -> DataFrame:
    counts = (
        tourists(fact, visa)
        .where(F.col(column) == state)
        .groupBy("resident")
        .agg(F.count("id").alias("count"))
    )
    return top_k(counts, [F.desc("count"), F.asc_nulls_last("resident")], k)


def top_origins_by_address(fact: DataFrame, state: str = DEFAULT_STATE, visa: str = DEFAULT_VISA, k: int = 10) -> DataFrame:
    """Home countries sending the most tourists whose address is in ``state`` (imputed ones too)."""
    return _top_origins(fact, "address", state, visa, k)


def top_origins_by_port_state(fact: DataFrame, state: str = DEFAULT_STATE, visa: str = DEFAULT_VISA, k: int = 10) -> DataFrame:
    """Home countries sending the most tourists who enter through a port in ``state``."""
    return _top_origins(fact, "port_state", state, visa, k)


def city_monthly_temperature(temperatures: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """A city's plain mean temperature per calendar month over all kept years."""
    return (
        temperatures.where(F.col("City") == city)
        .groupBy("month")
        .agg(F.avg("AverageTemperature").alias("avg_temperature"))
    )


def tourists_vs_temperature(
    fact: DataFrame,
    temperatures: DataFrame,
    state: str = DEFAULT_STATE,
    city: str = DEFAULT_CITY,
    visa: str = DEFAULT_VISA,
) -> DataFrame:
    """Monthly tourists staying in ``state`` paired on month with ``city``'s monthly mean.

    Both sides are aggregated to at most one row per month before the join.
    """
    monthly = (
        tourists(fact, visa).where(F.col("address") == state).groupBy("month").agg(F.count("id").alias("count"))
    )
    climate = city_monthly_temperature(temperatures, city)
    # One row per calendar month of a date: at most twelve rows to broadcast.
    return (
        monthly.join(F.broadcast(climate), "month", "inner")
        .select("avg_temperature", "count")
        .orderBy(F.asc_nulls_first("avg_temperature"), F.asc("count"))
    )


def route_gap_by_country(fact: DataFrame, state: str = DEFAULT_STATE, visa: str = DEFAULT_VISA) -> DataFrame:
    """Per home country, tourists staying in ``state`` against tourists entering through it.

    A large positive gap marks a country whose travellers come to the state but
    land elsewhere: a candidate for a direct route. One pass, one aggregate.
    """
    staying = F.col("address") == state
    entering = F.col("port_state") == state
    return (
        tourists(fact, visa)
        .where(staying | entering)
        .groupBy("resident")
        .agg(F.count_if(staying).alias("staying"), F.count_if(entering).alias("entering"))
        .withColumn("gap", F.col("staying") - F.col("entering"))
    )


def indirect_arrivals_by_country(fact: DataFrame, state: str = DEFAULT_STATE, visa: str = DEFAULT_VISA) -> DataFrame:
    """Tourists staying in ``state`` who entered through another state's port, per home country.

    An address imputed from the port's state equals that state, so such rows
    never qualify.
    """
    return (
        tourists(fact, visa)
        .where((F.col("address") == state) & F.col("port_state").isNotNull() & (F.col("port_state") != state))
        .groupBy("resident")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def route_gap_all_states(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """The staying-versus-entering gap for every state and home country at once.

    Each tourist contributes to the state it stays in and the state it enters
    through; both sides are counted in the same aggregate, with no join.
    """
    sides = F.array(
        F.struct(F.col("address").alias("state"), F.lit(True).alias("stays")),
        F.struct(F.col("port_state").alias("state"), F.lit(False).alias("stays")),
    )
    return (
        tourists(fact, visa)
        .select("resident", F.inline(sides))
        .where(F.col("state").isNotNull())
        .groupBy("state", "resident")
        .agg(F.count_if("stays").alias("staying"), F.count_if(~F.col("stays")).alias("entering"))
        .withColumn("gap", F.col("staying") - F.col("entering"))
        .select("state", "resident", "staying", "entering", "gap")
    )


def top_airlines_per_state(fact: DataFrame, visa: str = DEFAULT_VISA, k: int = 20) -> DataFrame:
    """For every port state, the ``k`` carriers bringing in the most tourists, ranked."""
    counts = (
        tourists(fact, visa)
        .where(F.col("port_state").isNotNull() & F.col("airline").isNotNull())
        .groupBy("port_state", "airline")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k_per_group(counts, ["port_state"], [F.desc("count"), F.asc("airline")], k)


def top_origins_per_state(fact: DataFrame, visa: str = DEFAULT_VISA, k: int = 10) -> DataFrame:
    """For every destination state, the ``k`` home countries sending the most tourists, ranked."""
    counts = (
        tourists(fact, visa)
        .where(F.col("address").isNotNull() & F.col("resident").isNotNull())
        .groupBy("address", "resident")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k_per_group(counts, ["address"], [F.desc("count"), F.asc("resident")], k)


def route_demand_ranking(fact: DataFrame, visa: str = DEFAULT_VISA, k: int = 50) -> DataFrame:
    """The ``k`` busiest air routes from home country to port, with how many carriers fly them."""
    routes = (
        tourists(fact, visa)
        .where((F.col("model") == "Air") & F.col("resident").isNotNull() & F.col("port_city").isNotNull())
        .groupBy("resident", "port_city", "port_state")
        .agg(F.count(F.lit(1)).alias("tourists"), F.count_distinct("airline").alias("carriers"))
    )
    order = [
        F.desc("tourists"),
        F.asc_nulls_last("resident"),
        F.asc_nulls_last("port_city"),
        F.asc_nulls_last("port_state"),
    ]
    return ranked_top_k(routes, order, k).select(
        "resident", "port_city", "port_state", "tourists", "carriers", "rank"
    )


def top_carrier_per_country(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Per home country, the carrier bringing most of its tourists and that carrier's share.

    Counted per (country, carrier) first; the second aggregate sees one row per
    carrier, so a country that sends a large share of all tourists costs no more
    than any other.
    """
    per_carrier = (
        tourists(fact, visa)
        .where(F.col("airline").isNotNull())
        .groupBy("resident", "airline")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("airline").alias("airline")))
    return (
        per_carrier.groupBy("resident")
        .agg(F.sum("n").alias("tourists"), best.alias("best"), F.count(F.lit(1)).alias("carriers"))
        .select(
            "resident",
            "tourists",
            F.col("best.airline").alias("top_airline"),
            (-F.col("best.neg")).alias("top_count"),
            ((-F.col("best.neg")) / F.col("tourists")).alias("top_share"),
            "carriers",
        )
    )
