"""Original files come in without losing a value; what cannot be read is listed."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import golden
from tests.test_jobs import ODD_TEXTS, _all_months
from travel_analytics.plans import imports, jobs
from travel_analytics.plans.audits import monthly_file_names
from travel_analytics.sources import csv_exports, tables
from travel_analytics.sources.sinks import read_csv

TEMPERATURES = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"]
AIRLINES = ["id", "full_name", "alias", "code", "icao", "callsign", "country", "active", "finantial"]


def _write_export(path, header, rows):
    """An export as other systems write it: NULL is an empty field, empty text a quoted one."""
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(",".join(header) + "\n")
        for row in rows:
            out.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v) for v in row) + "\n")


def _files(spark, folder, temperatures, airlines):
    raw = _all_months(spark)
    for name in monthly_file_names():
        raw.where(F.col("src_file") == name).drop("src_file").write.parquet(f"{folder}/{name}")
    with open(f"{folder}/label_lines.txt", "w") as out:
        out.write("\n".join(r.text for r in golden.label_lines(spark).orderBy("line_no").collect()))
    _write_export(f"{folder}/city_temperatures.csv", TEMPERATURES, temperatures)
    _write_export(f"{folder}/airline_directory.csv", AIRLINES, airlines)


def test_every_value_survives(spark, workdir):
    # Made-up rows: every odd text in every place, fields that cannot be read, and a repeated row.
    temperatures = [("2001-02-30", "warm", 0.1, "Reno", "United States", "1N", "1W"), ("2001-02-28", 3.5, None, "Reno", "United States", "1N", "1W")] * 2
    airlines = [(i, *[text] * 8) for i, text in enumerate(ODD_TEXTS)] + [("x7", *["plain"] * 8)]
    _files(spark, workdir, temperatures, airlines)
    imports.import_files(spark, workdir, f"{workdir}/in")
    got = tables.airline_directory(spark, f"{workdir}/in").collect()
    assert {tuple(r) for r in got} == {(i if isinstance(i, int) else None, *rest) for i, *rest in airlines} and len(got) == len(airlines)
    assert sorted(map(tuple, tables.read_table(spark, f"{workdir}/in", imports.MALFORMED_FIELDS).collect())) == [
        ("airline_directory", "id", "x7"),
        *[("city_temperatures", "AverageTemperature", "warm")] * 2,
        *[("city_temperatures", "dt", "2001-02-30")] * 2,
    ]
    profile = {(r.target, r.column_name): tuple(r)[2:] for r in imports.imported_columns(spark, f"{workdir}/in").collect()}
    assert profile["temperatures", "dt"] == (4, 2, 2, 1, None) and profile["temperatures", "AverageTemperature"] == (4, 2, 2, 1, None)
    texts = [t for t in ODD_TEXTS if t is not None] + ["plain"]
    assert profile["airlines", "alias"] == (len(airlines), 1, 0, len(texts), sum(map(len, texts)))
    assert profile["arrivals", "src_file"] == (21, 0, 0, 12, 21 * len("i94_jan16_sub.sas7bdat"))


def test_rows_of_the_wrong_length_are_listed(spark, workdir):
    with open(f"{workdir}/some.csv", "w") as out:
        out.write("b,a\n1,2\n3\n4,5,6\n")
    text = csv_exports.read_text(spark, f"{workdir}/some.csv", ["a"])
    found = csv_exports.malformed_fields(text, {"a": F.col("a").try_cast("int")}).collect()
    assert text.count() == 3 and sorted(r.value for r in found) == ["3", "4,5,6"] and {r.column_name for r in found} == {None}
    with pytest.raises(csv_exports.MissingColumn):
        csv_exports.read_text(spark, f"{workdir}/some.csv", ["a", "c"])


def test_star_schema_from_original_files(spark, workdir):
    temperatures = [("2001-01-01", "warm", 0.1, "Reno", "United States", "1N", "1W"), ("2001-02-01", 3.5, 0.1, "Reno,\nNV", "United States", "1N", "1W")]
    _files(spark, workdir, temperatures, [(1, 'The "Blue", Inc', "", "B7", None, None, "Peru", "Y", None)])
    imports.import_files(spark, workdir, f"{workdir}/in")
    written = {w.target: w.rows for w in jobs.star_schema_build(spark, f"{workdir}/in", f"{workdir}/out")}
    assert written["arrivals"] == 21 and written["temperatures"] == 2
    back = read_csv(spark, f"{workdir}/out/temperatures", "year int, month int, City string, AverageTemperature double")
    assert sorted(map(tuple, back.collect())) == [(2001, 1, "Reno", None), (2001, 2, "Reno,\nNV", 3.5)]
    assert spark.read.parquet(f"{workdir}/out/airlines").first()["full_name"] == 'The "Blue", Inc'
    with pytest.raises(AnalysisException):
        tables.read_monthly_files(spark, workdir, ["i94_none16_sub.sas7bdat"])


def test_monthly_files_are_one_scan(spark, workdir):
    names = monthly_file_names()
    for i, name in enumerate(names):
        spark.range(i + 1).write.parquet(f"{workdir}/a b+c%/{name}")
    rows = tables.read_monthly_files(spark, f"{workdir}/a b+c%", names)
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.src_file: r["count"] for r in rows.groupBy("src_file").count().collect()} == {name: i + 1 for i, name in enumerate(names)}


def test_profile_groups_each_column_in_its_own_type(spark):
    rows = [(0.0, "é"), (-0.0, "é"), (None, ""), (2.5, None)]
    profile = imports.column_profile(spark.createDataFrame(rows, "a double, `b.c` string"))
    assert sorted(map(tuple, profile.collect())) == [("a", 4, 1, 2, None), ("b.c", 4, 1, 2, 2)]
    # No row is multiplied by the number of columns.
    assert "Generate" not in profile._jdf.queryExecution().executedPlan().toString()
