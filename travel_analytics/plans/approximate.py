"""Estimates that stay cheap at full scale.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both keep a
bounded sketch per group that merges across tasks, so a group holding a third
of all rows costs the same memory as a small one. The HLL sketch keeps exact
hash lists while a group is small, so small groups are counted exactly, and its
serialized form can be stored and merged later with ``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.operators.staging import stage
from travel_analytics.plans.tourism import DEFAULT_VISA, tourists

# log2 of the HLL sketch's register count: 2^14 registers give a relative
# standard error of about 0.8%, far inside the 5% allowed, in at most 16 KiB per group.
DISTINCT_LG_K = 14

# Rank accuracy of the quantile summaries: relative rank error is 1/accuracy,
# a hundred times tighter than the 1% allowed.
QUANTILE_ACCURACY = 10_000


def approx_distinct_residents_per_port(fact: DataFrame) -> DataFrame:
    """Estimated number of distinct home countries served by each port, with its exact row count.

    Records are counted per port and country first, so the sketches take in few rows.
    """
    counts = fact.groupBy("port_city", "port_state", "resident").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("port_city", "port_state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("resident", DISTINCT_LG_K)).cast("double").alias("distinct_residents"),
        F.sum("n").alias("exact_rows"),
    )


def approx_stay_quantiles_by_visa(fact: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of stay length per visa."""
    q = F.percentile_approx("day_stayed", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        fact.where(F.col("day_stayed").isNotNull() & (F.col("day_stayed") >= 0))
        .groupBy("visa")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
        .select(
            "visa",
            "stays",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_heavy_origins(fact: DataFrame, visa: str = DEFAULT_VISA, threshold: float = 0.01) -> DataFrame:
    """Home countries sending at least ``threshold`` of all tourists, with their counts.

    Countries are few, so a grouped count with map-side combine is both exact
    and cheaper than a frequency sketch: every task sends one row per country it
    saw. The counts are staged once and the grand total is read from them.
    """
    counts = stage(
        tourists(fact, visa).groupBy("resident").agg(F.count(F.lit(1)).cast("double").alias("tourists"))
    )
    total = counts.agg(F.sum("tourists")).first()[0] or 0.0
    return (
        counts.where(F.col("resident").isNotNull() & (F.col("tourists") >= F.lit(threshold * total)))
        .orderBy(F.desc("tourists"), F.asc("resident"))
    )
