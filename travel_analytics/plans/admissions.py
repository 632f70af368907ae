"""Admission terms of arrivals: visa classes and admitted-until dates.

These use raw admission fields that the fact does not keep (``visatype``,
``dtaddto``), carried alongside the fact columns by the fact build.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.plans.arrivals import build_arrivals

DEFAULT_AS_OF = datetime.date(2016, 12, 31)


def fact_with_admission(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """The arrivals fact with the raw visa class and admitted-until date text alongside."""
    return build_arrivals(raw, labels, keep=("visatype", "dtaddto"))


def admitted_until(c: Column | str) -> Column:
    """Date of admitted-until text ``MMddyyyy``; NULL for 'D/S' (duration of status) and junk."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))


def visa_class_mix_by_country(fact: DataFrame) -> DataFrame:
    """Arrivals per home country and visa class, with each class's share of the country's arrivals."""
    counts = fact.groupBy("resident", "visatype").agg(F.count(F.lit(1)).alias("arrivals"))
    return counts.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy("resident")))


def admitted_until_overstays(fact: DataFrame, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Per home country, stays that ran past the admitted-until date.

    Over rows with a readable admitted-until date: ``overstayed`` left after that
    date, ``open_past_due`` have no departure while the date lies before
    ``as_of``; ``mean_overstay_days`` averages the days past the date of those
    who left late.
    """
    until = admitted_until("dtaddto")
    late = F.col("departure_date") > F.col("until")
    past_due = F.col("departure_date").isNull() & (F.col("until") < F.lit(as_of))
    return (
        fact.withColumn("until", until)
        .where(F.col("until").isNotNull())
        .groupBy("resident")
        .agg(
            F.count(F.lit(1)).alias("admitted"),
            F.count_if(late).alias("overstayed"),
            F.count_if(past_due).alias("open_past_due"),
            F.avg(F.when(late, F.datediff("departure_date", "until"))).alias("mean_overstay_days"),
        )
        .withColumn("overstay_share", (F.col("overstayed") + F.col("open_past_due")) / F.col("admitted"))
        .select("resident", "admitted", "overstayed", "open_past_due", "overstay_share", "mean_overstay_days")
    )
