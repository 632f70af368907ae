import pytest

from tests import golden
from travel_analytics.plans import audits, tourism
from travel_analytics.plans.arrivals import FACT_COLUMNS, build_arrivals
from travel_analytics.plans.temperatures import build_temperatures
from travel_analytics.sources.code_labels import extract_code_labels
from travel_analytics.sources.tables import read_temperature_csv


@pytest.fixture(scope="module")
def labels(spark):
    return extract_code_labels(golden.label_lines(spark))


@pytest.fixture(scope="module")
def fact(spark, labels):
    return build_arrivals(golden.raw_records(spark), labels)


@pytest.fixture(scope="module")
def temps(spark, tmp_path_factory):
    path = golden.temperature_rows(spark, str(tmp_path_factory.mktemp("temps")))
    return build_temperatures(read_temperature_csv(spark, path))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fact_rows(fact):
    assert tuple(fact.columns) == FACT_COLUMNS
    assert _bag(fact) == sorted(golden.EXPECTED_FACT, key=repr)


def test_fact_types(fact):
    types = dict(fact.dtypes)
    assert types["id"] == "int" and types["day_stayed"] == "int" and types["arrival_date"] == "date"
    assert types["resident"] == "string" and types["age"] == "int"


def test_temperature_rows(temps):
    assert _bag(temps) == sorted(golden.EXPECTED_TEMPERATURES, key=repr)
    assert dict(temps.dtypes) == {"year": "int", "month": "int", "City": "string", "AverageTemperature": "double"}


def test_top_airlines_by_port_state(spark, fact):
    rows = [tuple(r) for r in tourism.top_airlines_by_port_state(fact, golden.airline_directory(spark)).collect()]
    assert rows == [("A1", 1, "Alpha Air", "NORTHLAND"), ("A1", 1, "Alpha Cargo", "SOUTHLAND")]


def test_top_origins(fact):
    assert [tuple(r) for r in tourism.top_origins_by_address(fact).collect()] == [("NORTHLAND", 2), ("SOUTHLAND", 1)]
    assert [tuple(r) for r in tourism.top_origins_by_port_state(fact).collect()] == [("SOUTHLAND", 2), ("NORTHLAND", 1)]


def test_top_k_ties_break_by_key_with_null_last(spark):
    df = spark.createDataFrame(
        [("B", 5), (None, 5), ("A", 5), ("C", 9)], "resident string, n int"
    )
    from pyspark.sql import functions as F

    from travel_analytics.operators.ranking import top_k

    rows = [r[0] for r in top_k(df, [F.desc("n"), F.asc_nulls_last("resident")], 3).collect()]
    assert rows == ["C", "A", "B"]


def test_city_monthly_temperature(temps):
    assert _bag(tourism.city_monthly_temperature(temps)) == [(1, 8.0), (2, 10.0), (4, 20.0)]


def test_tourists_vs_temperature(fact, temps):
    rows = [tuple(r) for r in tourism.tourists_vs_temperature(fact, temps).collect()]
    assert rows == [(10.0, 1), (20.0, 2)]


def test_route_gap_and_indirect(fact):
    assert _bag(tourism.route_gap_by_country(fact)) == [("NORTHLAND", 2, 1, 1), ("SOUTHLAND", 1, 2, -1)]
    assert _bag(tourism.indirect_arrivals_by_country(fact)) == [("NORTHLAND", 1)]


def test_route_gap_all_states_agrees_for_nevada(fact):
    all_states = tourism.route_gap_all_states(fact).where("state = 'NEVADA'").drop("state")
    assert _bag(all_states) == _bag(tourism.route_gap_by_country(fact))


def test_duplicate_keys(fact, temps):
    assert _bag(audits.fact_duplicate_ids(fact)) == [(1, 2)]
    assert _bag(audits.temperature_duplicate_keys(temps)) == [(2000, 4, "Twin City", 2)]


def test_address_missing_rate(spark, labels):
    row = audits.address_missing_rate(golden.raw_records(spark), labels).first()
    assert (row["records"], row["missing_before"], row["missing_after"]) == (9, 4, 1)
    assert row["rate_before"] == pytest.approx(4 / 9)
    assert row["rate_after"] == pytest.approx(1 / 9)


def test_malformed_csv_field_becomes_null_and_the_row_stays(spark, tmp_path):
    # Made-up export rows: a non-numeric temperature and an impossible date.
    path = tmp_path / "t.csv"
    path.write_text(
        "dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude\n"
        "2001-05-01,warm,0.1,Reno,United States,39.5N,119.8W\n"
        "2005-02-30,11.0,0.1,Reno,United States,39.5N,119.8W\n"
    )
    raw = read_temperature_csv(spark, str(path))
    assert raw.count() == 2
    assert _bag(build_temperatures(raw)) == [(2001, 5, "Reno", None)]
