"""The physical plans have the shape the library promises."""

import contextlib
import io
import os

import pytest

from travel_analytics import catalog
from travel_analytics.plans import tourism


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _plan(df):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _final_plan(df):
    """The adaptive plan as it ran; collecting runs this DataFrame's own execution."""
    df.collect()
    return _plan(df)


def test_fact_build_has_no_shuffle_and_no_python(spark, data_dir):
    plan = _final_plan(catalog.arrivals_fact(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_every_decode_is_a_broadcast_join_probing_the_code_directly(spark, data_dir):
    plan = _final_plan(catalog.arrivals_fact(spark, data_dir)).split("== Initial Plan ==")[0]
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "LeftOuter" in line]
    # Six decodes on the records, plus the small join that prepares the port table.
    assert len(joins) == 7
    assert not any("concat(" in line for line in joins)


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = catalog.top_origins_by_address(spark, data_dir)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "arrival_records" in line and "ReadSchema" in line][0]
    assert "cicid" in scan and "i94res" in scan
    for unused in ("admnum", "fltno", "biryear", "occup", "gender", "airline", "arrdate"):
        assert unused not in scan


def test_country_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(catalog.us_temperatures(spark, data_dir))
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,United States)]" in plan


def test_top_k_uses_take_ordered(spark, data_dir):
    fact = catalog.arrivals_fact(spark, data_dir)
    plan = _plan(tourism.top_origins_by_port_state(fact))
    assert "TakeOrderedAndProject" in plan


def test_aggregations_combine_before_the_shuffle(spark, data_dir):
    fact = catalog.arrivals_fact(spark, data_dir)
    plan = _final_plan(tourism.route_gap_all_states(fact))
    assert "partial_count" in plan


def test_temperature_build_has_no_shuffle_and_no_python(spark, data_dir):
    plan = _final_plan(catalog.us_temperatures(spark, data_dir))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_record_merge_trims_each_id_before_its_one_shuffle(spark, data_dir):
    from travel_analytics.plans.arrivals import build_arrivals
    from travel_analytics.plans.audits import file_month
    from travel_analytics.plans.jobs import latest_per_id, load_code_labels
    from travel_analytics.sources import tables

    raw = tables.arrival_records(spark, data_dir)
    rows = build_arrivals(raw, load_code_labels(spark, data_dir), keep=("src_file",))
    plan = _plan(latest_per_id(rows.withColumn("file_no", file_month("src_file")).drop("src_file")))
    assert plan.count("Exchange hashpartitioning(id") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_unused_decodes_are_not_joined(spark, data_dir):
    plan = _final_plan(catalog.gender_share_by_resident(spark, data_dir)).split("== Initial Plan ==")[0]
    assert plan.count("LeftOuter") == 1


def test_hot_id_merges_to_one_row(spark):
    from pyspark.sql import functions as F

    from travel_analytics.plans.arrivals import FACT_COLUMNS
    from travel_analytics.plans.jobs import latest_per_id

    # Made-up rows: a third of them share id 7, spread over files 1-12.
    base = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id").cast("int") + 100).alias("id"),
        (F.col("id") % 12 + 1).cast("int").alias("file_no"),
        F.col("id").cast("int").alias("age"),
    )
    full = base.select(
        *[F.col(c) if c in ("id", "age") else F.lit(None).cast("string").alias(c) for c in FACT_COLUMNS],
        "file_no",
    )
    for c, t in (("year", "int"), ("month", "int"), ("day_stayed", "int"), ("arrival_date", "date"), ("departure_date", "date")):
        full = full.withColumn(c, F.col(c).cast(t))
    merged = latest_per_id(full)
    hot = merged.where("id = 7").collect()
    assert len(hot) == 1
    # Id 7 sits in files 1, 4, 7 and 10; file 10 wins, then the least remaining columns (smallest age).
    expected_file = max(i % 12 + 1 for i in range(0, 3000, 3))
    expected_age = min(i for i in range(0, 3000, 3) if i % 12 + 1 == expected_file)
    assert (hot[0]["file_no"], hot[0]["age"]) == (expected_file, expected_age)
    assert merged.count() == 1 + 2000
