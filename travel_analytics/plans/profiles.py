"""Volume, seasonality, stay-length and demographic profiles of the arrivals fact.

All of these are grouped counts over the fact. Spark aggregates them partially
inside each scan task (map-side combine), so the shuffle carries one row per
group and task however skewed the keys are; windows then run over the small
aggregated tables, partitioned by their group key.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.operators.staging import stage
from travel_analytics.plans.tourism import DEFAULT_VISA, tourists

# Stay-length bins as (label, lowest day, highest day); None means unbounded.
STAY_BINS = (
    ("negative", None, -1),
    ("0", 0, 0),
    ("1-3", 1, 3),
    ("4-7", 4, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181-365", 181, 365),
    ("over_365", 366, None),
)


def _is_tourist(visa: str) -> Column:
    return F.col("visa") == visa


def _rows() -> Column:
    return F.count(F.lit(1))


def arrivals_by_month_mode(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Arrivals and tourists per month and travel mode."""
    return fact.groupBy("month", "model").agg(
        _rows().alias("arrivals"), F.count_if(_is_tourist(visa)).alias("tourists")
    )


def monthly_tourists_by_state(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Tourists per destination state and month."""
    return tourists(fact, visa).groupBy("address", "month").agg(_rows().alias("tourists"))


def _state_month_counts(fact: DataFrame, visa: str) -> DataFrame:
    return (
        tourists(fact, visa)
        .where(F.col("address").isNotNull() & F.col("month").isNotNull())
        .groupBy("address", "month")
        .agg(_rows().alias("tourists"))
    )


def month_over_month_change_by_state(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Each state's tourists per month with the previous month's count and the change; the first month has no previous one."""
    counts = _state_month_counts(fact, visa)
    w = Window.partitionBy("address").orderBy("month")
    prior_month = F.lag("month").over(w)
    prior_count = F.lag("tourists").over(w)
    previous = F.when((prior_month == F.col("month") - 1) & (F.col("month") > 1), prior_count)
    return (
        counts.withColumn("previous", previous)
        .withColumn("change", F.col("tourists") - F.col("previous"))
        .select("address", "month", "tourists", "previous", "change")
    )


def cumulative_tourists_by_state(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Each state's running total of tourists through the year and its share of the year's total."""
    counts = _state_month_counts(fact, visa)
    running = Window.partitionBy("address").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("address")
    return (
        counts.withColumn("cumulative", F.sum("tourists").over(running))
        .withColumn("year_share", F.col("cumulative") / F.sum("tourists").over(whole))
        .select("address", "month", "tourists", "cumulative", "year_share")
    )


def entry_to_address_flows(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Origin-destination matrix from entry state to stay state, with each flow's share of its entry state."""
    flows = fact.groupBy("port_state", "address").agg(
        _rows().alias("arrivals"), F.count_if(_is_tourist(visa)).alias("tourists")
    )
    return flows.withColumn(
        "share_of_entry", F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy("port_state"))
    )


def daily_arrivals_by_port(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Arrivals and tourists per port of entry and arrival day."""
    return (
        fact.where(F.col("arrival_date").isNotNull())
        .groupBy("port_city", "port_state", "arrival_date")
        .agg(_rows().alias("arrivals"), F.count_if(_is_tourist(visa)).alias("tourists"))
    )


def peak_day_per_port(fact: DataFrame) -> DataFrame:
    """Each port's busiest arrival day (earliest on ties), its count, active days and daily mean."""
    daily = (
        fact.where(F.col("arrival_date").isNotNull())
        .groupBy("port_city", "port_state", "arrival_date")
        .agg(_rows().alias("n"))
    )
    peak = F.min(F.struct((-F.col("n")).alias("neg"), F.col("arrival_date").alias("day")))
    return daily.groupBy("port_city", "port_state").agg(
        peak.alias("peak"), F.count(F.lit(1)).alias("days"), F.sum("n").alias("dated")
    ).select(
        "port_city",
        "port_state",
        F.col("peak.day").alias("peak_date"),
        (-F.col("peak.neg")).alias("peak_arrivals"),
        "days",
        (F.col("dated") / F.col("days")).alias("mean_daily"),
    )


def top_ports_by_arrivals(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest ports of entry and their share of all fact rows.

    Port counts are staged once; the grand total and the ranking both read the
    staged counts, so the fact is scanned a single time.
    """
    ports = stage(fact.groupBy("port_city", "port_state").agg(_rows().alias("arrivals")))
    total = ports.agg(F.sum("arrivals")).first()[0] or 0
    order = [F.desc("arrivals"), F.asc_nulls_last("port_city"), F.asc_nulls_last("port_state")]
    share = (F.col("arrivals") / F.lit(total)) if total else F.lit(None).cast("double")
    return ports.orderBy(*order).limit(k).withColumn("share", share)


def arrivals_cube_month_visa_mode(fact: DataFrame) -> DataFrame:
    """Arrival counts for all eight groupings of month, visa and mode, with subtotals and total.

    The records are counted once; only the counts are repeated for the eight groupings.
    """
    counts = fact.groupBy("month", "visa", "model").agg(_rows().alias("n"))
    cube = counts.cube("month", "visa", "model").agg(
        F.sum("n").alias("arrivals"),
        F.grouping("month").alias("g_month"),
        F.grouping("visa").alias("g_visa"),
        F.grouping("model").alias("g_model"),
    )
    flags = [F.col("g_month"), F.col("g_visa"), F.col("g_model")]

    def mark(flag: Column) -> Column:
        return F.when(flag == 1, "*").otherwise("x")

    return cube.select(
        "month",
        "visa",
        "model",
        (flags[0] + flags[1] + flags[2]).cast("int").alias("level"),
        F.concat(*[mark(f) for f in flags]).alias("rolled"),
        "arrivals",
    )


def resident_month_pivot(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """One row per home country with its tourists in each month m01..m12 and in total.

    Written as conditional counts in one aggregate, so no pass is needed to find
    the pivot values.
    """
    months = [F.count_if(F.col("month") == m).alias(f"m{m:02d}") for m in range(1, 13)]
    return tourists(fact, visa).groupBy("resident").agg(*months, _rows().alias("total"))


def weekday_arrival_profile(fact: DataFrame) -> DataFrame:
    """Arrivals per visa and weekday (1 = Monday .. 7 = Sunday), with the weekday's share of the visa."""
    counts = (
        fact.where(F.col("arrival_date").isNotNull())
        .groupBy("visa", (F.weekday("arrival_date") + 1).alias("weekday"))
        .agg(_rows().alias("arrivals"))
    )
    return counts.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy("visa")))


def stay_bin(days: Column) -> Column:
    """The stay-length bin label of a day count."""
    out = None
    for label, low, high in STAY_BINS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def stay_length_histogram(fact: DataFrame) -> DataFrame:
    """Stays per visa and stay-length bin."""
    return (
        fact.where(F.col("day_stayed").isNotNull())
        .groupBy("visa", stay_bin(F.col("day_stayed")).alias("bin"))
        .agg(_rows().alias("stays"))
    )


def _valid_stays(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("day_stayed").isNotNull() & (F.col("day_stayed") >= 0))


def stay_length_stats_by_visa(fact: DataFrame) -> DataFrame:
    """Count, mean, extremes and exact lower median of stay length per visa.

    The median is ``percentile_disc(0.5)``, the value at position ceil(n/2). Its
    aggregation buffer is a value-to-frequency map merged across tasks, so it is
    bounded by the number of distinct stay lengths, not by rows.
    """
    return _valid_stays(fact).groupBy("visa").agg(
        _rows().alias("stays"),
        F.avg("day_stayed").alias("mean_days"),
        F.min("day_stayed").alias("min_days"),
        F.max("day_stayed").alias("max_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY day_stayed)").cast("int").alias("median_days"),
    )


def stay_by_destination_state(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """How long tourists stay, per destination state."""
    return _valid_stays(tourists(fact, visa)).groupBy("address").agg(
        _rows().alias("stays"),
        F.avg("day_stayed").alias("mean_days"),
        F.sum(F.col("day_stayed").cast("long")).alias("total_days"),
        F.avg((F.col("day_stayed") > 30).cast("double")).alias("share_over_30"),
    )


def age_band_profile_by_country(fact: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Tourists per home country in ten-year age bands, with each band's share of the country."""
    counts = (
        tourists(fact, visa)
        .where(F.col("age").between(0, 119))
        .groupBy("resident", (F.floor(F.col("age") / 10) * 10).cast("int").alias("band"))
        .agg(_rows().alias("tourists"))
    )
    return counts.withColumn("share", F.col("tourists") / F.sum("tourists").over(Window.partitionBy("resident")))


def gender_share_by_resident(fact: DataFrame) -> DataFrame:
    """Gender mix of arrivals per home country; gender compares exactly."""
    g = F.col("gender")
    return fact.groupBy("resident").agg(
        _rows().alias("arrivals"),
        F.count_if(g == "F").alias("female"),
        F.count_if(g == "M").alias("male"),
        F.count_if(g.isNotNull() & (g != "F") & (g != "M")).alias("other"),
        F.count_if(g.isNull()).alias("unknown"),
    )


DEFAULT_AS_OF = datetime.date(2016, 12, 31)


def open_stays_by_country(fact: DataFrame, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Arrivals with no recorded departure per home country, as a view of possible overstays."""
    open_stay = F.col("departure_date").isNull()
    long_ago = F.datediff(F.lit(as_of), F.col("arrival_date")) > 90
    return (
        fact.where(F.col("arrival_date").isNotNull() & (F.col("arrival_date") <= F.lit(as_of)))
        .groupBy("resident")
        .agg(
            _rows().alias("arrivals"),
            F.count_if(open_stay).alias("open_stays"),
            F.count_if(open_stay & long_ago).alias("open_over_90"),
        )
        .select(
            "resident",
            "arrivals",
            "open_stays",
            (F.col("open_stays") / F.col("arrivals")).alias("open_share"),
            "open_over_90",
        )
    )


def stay_anomaly_kinds() -> list[tuple[str, Column]]:
    """Implausible stays or dates, as (kind, condition on a fact row)."""
    return [
        ("negative_stay", F.col("day_stayed") < 0),
        ("open_stay", F.col("departure_date").isNull() & F.col("day_stayed").isNull()),
        ("undated_departure", F.col("day_stayed").isNotNull() & F.col("departure_date").isNull()),
        ("long_stay", F.col("day_stayed") > 365),
    ]


def stay_anomalies(fact: DataFrame) -> DataFrame:
    """Rows with implausible stays or dates, per kind and month; a row may count for several kinds."""
    kinds = F.array(*[F.when(cond, F.lit(kind)) for kind, cond in stay_anomaly_kinds()])
    return (
        fact.select("month", F.explode(F.array_compact(kinds)).alias("kind"))
        .groupBy("kind", "month")
        .agg(_rows().alias("records"))
    )
