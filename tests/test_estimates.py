"""Estimating queries checked against brute-force exact answers."""

import math

import numpy as np
import pandas as pd
import pytest

from travel_analytics import catalog
from travel_analytics.plans import approximate, climate, tourism


@pytest.fixture(scope="module")
def data_dir():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def fact_pd(spark, data_dir):
    return catalog.arrivals_fact(spark, data_dir).toPandas()


def test_distinct_residents_within_five_percent(spark, data_dir, fact_pd):
    got = catalog.approx_distinct_residents_per_port(spark, data_dir).toPandas()
    exact = (
        fact_pd.groupby(["port_city", "port_state"], dropna=False)
        .agg(exact_distinct=("resident", "nunique"), rows=("id", "size"))
        .reset_index()
    )
    merged = got.merge(exact, on=["port_city", "port_state"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["exact_rows"] == merged["rows"]).all()
    err = (merged["distinct_residents"] - merged["exact_distinct"]).abs()
    assert (err <= 0.05 * merged["exact_distinct"]).all()


def test_stay_quantiles_within_rank_error(spark, data_dir, fact_pd):
    got = catalog.approx_stay_quantiles_by_visa(spark, data_dir).toPandas()
    valid = fact_pd[fact_pd["day_stayed"].notna() & (fact_pd["day_stayed"] >= 0)]
    for _, row in got.iterrows():
        group = valid[valid["visa"].isna()] if row["visa"] is None else valid[valid["visa"] == row["visa"]]
        values = np.sort(group["day_stayed"].to_numpy())
        n = len(values)
        assert row["stays"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            below = np.searchsorted(values, v, side="left")
            at_most = np.searchsorted(values, v, side="right")
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n, (row["visa"], col)


def test_heavy_origins_bounds(spark, data_dir, fact_pd):
    got = catalog.approx_heavy_origins(spark, data_dir).toPandas()
    tourists = fact_pd[fact_pd["visa"] == "Pleasure"]
    n = len(tourists)
    counts = tourists.groupby("resident").size()
    must = set(counts[counts >= 0.01 * n].index)
    never = set(counts[counts < 0.009 * n].index)
    found = dict(zip(got["resident"], got["tourists"]))
    assert must <= set(found) and not (never & set(found))
    for r, est in found.items():
        assert abs(est - counts[r]) <= 0.001 * n
    assert list(got["tourists"]) == sorted(got["tourists"], reverse=True)


def test_correlation_against_pandas(spark, data_dir):
    pairs = catalog.tourists_vs_temperature(spark, data_dir).toPandas().dropna(subset=["avg_temperature"])
    got = catalog.tourists_temperature_correlation(spark, data_dir).first()
    assert got["months"] == len(pairs)
    pearson = pairs["avg_temperature"].corr(pairs["count"].astype(float))
    spearman = pairs["avg_temperature"].rank().corr(pairs["count"].astype(float).rank())
    assert got["pearson"] == pytest.approx(pearson, rel=1e-9)
    assert got["spearman"] == pytest.approx(spearman, rel=1e-9)


def test_correlation_is_null_for_constant_series(spark):
    fact = spark.createDataFrame(
        [(m, "NEVADA", "Pleasure") for m in (1, 2, 3) for _ in range(2)], "month int, address string, visa string"
    ).withColumn("id", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1))
    temps = spark.createDataFrame([(2001, m, "Las Vegas", float(m)) for m in (1, 2, 3)],
                                  "year int, month int, City string, AverageTemperature double")
    row = climate.tourists_temperature_correlation(fact, temps).first()
    assert row["months"] == 3 and row["pearson"] is None and row["spearman"] is None


def test_regression_against_numpy(spark, data_dir):
    training = catalog.port_temperature_at_arrival(spark, data_dir).toPandas()
    fits = catalog.temperature_effect_regression(spark, data_dir).toPandas().set_index("port_state")
    for state, group in training.groupby("port_state"):
        x, y = group["temperature"].to_numpy(), group["tourists"].to_numpy(dtype=float)
        if len(group) < 3 or x.min() == x.max():
            assert state not in fits.index
            continue
        slope, intercept = np.polyfit(x, y, 1)
        fit = fits.loc[state]
        assert fit["rows"] == len(group)
        assert fit["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert fit["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-9)
        resid = y - (intercept + slope * x)
        r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert fit["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)
