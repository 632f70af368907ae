import contextlib
import io
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import golden
from travel_analytics.operators.buckets import bucket_count, read_buckets
from travel_analytics.operators.quality import QualityCheckFailed
from travel_analytics.plans import jobs
from travel_analytics.plans.arrivals import FACT_COLUMNS, build_arrivals
from travel_analytics.plans.audits import monthly_file_names
from travel_analytics.sources.code_labels import extract_code_labels
from travel_analytics.sources.sinks import folders_side_by_side, read_csv, write_csv


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write_inputs(spark, folder, raw=None):
    """Write the golden inputs as raw Parquet tables in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    (raw if raw is not None else golden.raw_records(spark)).write.mode("overwrite").parquet(f"{folder}/arrival_records.parquet")
    golden.label_lines(spark).write.mode("overwrite").parquet(f"{folder}/label_lines.parquet")
    golden.airline_directory(spark).write.mode("overwrite").parquet(f"{folder}/airline_directory.parquet")
    from travel_analytics.sources.tables import read_temperature_csv

    csv = golden.temperature_rows(spark, folder)
    read_temperature_csv(spark, csv).write.mode("overwrite").parquet(f"{folder}/city_temperatures.parquet")


def _all_months(spark):
    """Golden records spread so that every monthly file has rows."""
    rows = golden.RAW_ROWS[:9]
    names = [f"i94_{m}16_sub.sas7bdat" for m in
             ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")]
    full = [(*rows[i % len(rows)], name) for i, name in enumerate(names)] + [(*r, names[3]) for r in rows]
    return spark.createDataFrame(full, golden.RAW_SCHEMA)


def test_arrivals_etl_requires_all_months(spark, workdir):
    _write_inputs(spark, f"{workdir}/in")
    with pytest.raises(jobs.MissingMonthlyFile):
        jobs.arrivals_etl(spark, f"{workdir}/in", f"{workdir}/out")


def test_arrivals_etl_writes_checked_csv(spark, workdir):
    _write_inputs(spark, f"{workdir}/in", _all_months(spark))
    fact, written = jobs.arrivals_etl(spark, f"{workdir}/in", f"{workdir}/out")
    assert written.rows == fact.count() == 21
    back = spark.read.csv(written.path, header=True)
    assert tuple(back.columns) == FACT_COLUMNS and back.count() == 21


def test_failed_gate_leaves_previous_output(spark, workdir):
    _write_inputs(spark, f"{workdir}/in", _all_months(spark))
    _, first = jobs.arrivals_etl(spark, f"{workdir}/in", f"{workdir}/out")
    before = _bag(spark.read.csv(first.path, header=True))
    # Every id is made unrepresentable as an int, so the key check fails.
    broken = _all_months(spark).withColumn("cicid", F.lit(1e12))
    _write_inputs(spark, f"{workdir}/in", broken)
    with pytest.raises(QualityCheckFailed, match="key_not_null"):
        jobs.arrivals_etl(spark, f"{workdir}/in", f"{workdir}/out")
    assert _bag(spark.read.csv(first.path, header=True)) == before


def test_gates_directly(spark):
    from travel_analytics.operators import quality

    months = spark.createDataFrame([(13,), (0,), (None,), (12,)], "month int")
    assert quality.evaluate(months, jobs.temperature_checks())["month_at_most_12"] == 1
    with pytest.raises(QualityCheckFailed):
        quality.enforce(months, jobs.temperature_checks())
    empty = spark.createDataFrame([], "id int")
    with pytest.raises(QualityCheckFailed, match="non_empty"):
        quality.enforce(empty, jobs.arrival_checks())
    nulls = spark.createDataFrame([(None,), (1,)], "id int")
    assert quality.evaluate(nulls, jobs.arrival_checks()) == {"non_empty": 0, "key_not_null": 1}


def test_temperature_etl_and_empty_gate(spark, workdir):
    _write_inputs(spark, f"{workdir}/in")
    temps, written = jobs.temperature_etl(spark, f"{workdir}/in", f"{workdir}/out")
    assert written.rows == 7
    with pytest.raises(QualityCheckFailed, match="non_empty"):
        jobs.temperature_etl(spark, f"{workdir}/in", f"{workdir}/out", country="Nowhere")
    assert spark.read.csv(written.path, header=True).count() == 7


def test_star_schema_build(spark, workdir):
    _write_inputs(spark, f"{workdir}/in", _all_months(spark))
    written = {w.target: w.rows for w in jobs.star_schema_build(spark, f"{workdir}/in", f"{workdir}/out")}
    assert written == {"code_labels": 19, "arrivals": 21, "temperatures": 7, "airlines": 4}
    assert spark.read.parquet(f"{workdir}/out/airlines").count() == 4


def test_partitioned_write_laws(spark, workdir):
    fact = build_arrivals(golden.raw_records(spark), extract_code_labels(golden.label_lines(spark)))
    path = f"{workdir}/by_month"
    jobs.write_partitioned_by_month(fact, path)
    back = jobs.read_fact_table(spark, path)
    assert _bag(back) == _bag(fact)
    assert sorted(d for d in os.listdir(path) if d.startswith("month=")) == ["month=1", "month=12", "month=2", "month=4"]
    april = spark.read.parquet(f"{path}/month=4")
    assert april.count() == fact.where("month = 4").count()
    pruned = back.where("month = 4")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        pruned.explain()
    assert "PartitionFilters: [isnotnull(month" in out.getvalue()
    for name in os.listdir(f"{path}/month=4"):
        if name.endswith(".parquet"):
            addresses = [r[0] for r in spark.read.parquet(f"{path}/month=4/{name}").select("address").collect()]
            keyed = [(a is not None, a or "") for a in addresses]
            assert keyed == sorted(keyed)


def test_month_replace_touches_only_chosen_files(spark, workdir):
    _write_inputs(spark, f"{workdir}/in", _all_months(spark))
    table = f"{workdir}/fact_by_file"
    first = _bag(jobs.arrivals_month_replace(spark, f"{workdir}/in", table, files=[]))
    # Change the raw rows of two files; only those files are reloaded.
    changed = _all_months(spark).withColumn(
        "i94bir", F.when(F.col("src_file").isin("i94_jan16_sub.sas7bdat", "i94_feb16_sub.sas7bdat"), F.lit(99.0)).otherwise(F.col("i94bir"))
    ).withColumn("gender", F.when(F.col("src_file") == "i94_mar16_sub.sas7bdat", F.lit("Z")).otherwise(F.col("gender")))
    _write_inputs(spark, f"{workdir}/in", changed)
    chosen = ["i94_jan16_sub.sas7bdat", "i94_feb16_sub.sas7bdat"]
    after = jobs.arrivals_month_replace(spark, f"{workdir}/in", table, files=chosen)
    assert after.where("age = 99").count() == 2
    assert after.where("gender = 'Z'").count() == 0
    after_rows = _bag(after)
    assert len(after_rows) == len(first)
    again = jobs.arrivals_month_replace(spark, f"{workdir}/in", table, files=chosen)
    assert _bag(again) == after_rows


def test_rows_are_not_sorted_to_write_a_folder_per_file(spark):
    spark.sql("CREATE TABLE by_file (id INT, src_file STRING) USING parquet PARTITIONED BY (src_file)")
    try:
        with folders_side_by_side(spark):
            plan = spark.sql("EXPLAIN INSERT INTO by_file SELECT CAST(id AS INT), CAST(id % 3 AS STRING) FROM range(9)").first()[0]
        assert "WriteFiles" in plan and "Sort" not in plan
        assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
    finally:
        spark.sql("DROP TABLE by_file")


def test_upsert_one_by_one_equals_merge(spark, workdir):
    _write_inputs(spark, f"{workdir}/in", _all_months(spark))
    merged = jobs.fact_upsert_latest(spark, f"{workdir}/in", f"{workdir}/at_once")
    assert merged.select("id").distinct().count() == merged.count()
    earlier = None
    for month in (4, 1, 12, 2, 3, 10, 5, 6, 7, 8, 9, 11):
        table = f"{workdir}/after_{month}"
        name = monthly_file_names()[month - 1]
        one_by_one = jobs.fact_upsert_latest(spark, f"{workdir}/in", table, [name], earlier)
        earlier = table
    assert _bag(one_by_one) == _bag(merged)
    # id 1 appears in the jan, apr, sep and oct files; the October copy must win.
    assert spark.read.parquet(earlier).where("id = 1").first()["file_no"] == 10


def test_merge_shuffles_new_rows_only(spark, workdir):
    _write_inputs(spark, f"{workdir}/in", _all_months(spark))
    table = f"{workdir}/it's stored"
    jobs.fact_upsert_latest(spark, f"{workdir}/in", table)
    with pytest.raises(AnalysisException):  # a stored table is never replaced in place
        jobs.fact_upsert_latest(spark, f"{workdir}/in", table)
    stored, buckets = read_buckets(spark, table, "id"), bucket_count(spark, table, "id")
    merged = jobs.merge_latest(stored, spark.read.parquet(table).withColumn("file_no", F.lit(13)), buckets)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Bucketed: true") == 1
    assert merged.count() == stored.count() and {r[0] for r in merged.select("file_no").collect()} == {13}


def test_merge_into_a_table_without_buckets(spark, workdir):
    _write_inputs(spark, f"{workdir}/in", _all_months(spark))
    merged = jobs.fact_upsert_latest(spark, f"{workdir}/in", f"{workdir}/table")
    spark.read.parquet(f"{workdir}/table").write.parquet(f"{workdir}/plain")
    assert bucket_count(spark, f"{workdir}/plain", "id") is None
    again = jobs.fact_upsert_latest(spark, f"{workdir}/in", f"{workdir}/again", monthly_file_names()[:2], f"{workdir}/plain")
    assert _bag(again) == _bag(merged)


# Made-up values that CSV readers and writers like to change.
ODD_TEXTS = [" padded ", "", None, 'say "hi", twice', "back\\slash", "\\N ", "\\N", "\\\\N", "two\nlines", "\r\n", "\r", "\\n", "\\\n", '"', '""', "a,b", "#no comment", "é\u2028漢"]


def test_written_csv_gives_the_same_values_back(spark, workdir):
    rows = list(enumerate(ODD_TEXTS))
    write_csv(spark.createDataFrame(rows, "id int, text string"), f"{workdir}/csv")
    back = read_csv(spark, f"{workdir}/csv", "id int, text string")
    assert sorted(map(tuple, back.collect())) == rows and back.count() == len(rows)


def test_month_replace_empties_a_vanished_file(spark, workdir):
    _write_inputs(spark, f"{workdir}/in", _all_months(spark))
    table = f"{workdir}/fact_by_file"
    full = jobs.arrivals_month_replace(spark, f"{workdir}/in", table, files=[]).count()
    gone = "i94_jan16_sub.sas7bdat"
    _write_inputs(spark, f"{workdir}/in", _all_months(spark).where(F.col("src_file") != gone))
    after = jobs.arrivals_month_replace(spark, f"{workdir}/in", table, files=[gone])
    assert after.count() == full - 1
    assert spark.read.parquet(table).where(F.col("src_file") == gone).count() == 0


def test_command_line_runs_a_job(spark, workdir, capsys):
    from travel_analytics.__main__ import main

    _write_inputs(spark, f"{workdir}/in")
    assert main(["temperature_etl", f"{workdir}/in", f"{workdir}/out"]) == 0
    assert "temperatures\t7\t" in capsys.readouterr().out


def test_fact_written_as_parquet_feeds_the_analyses(spark, workdir):
    from travel_analytics.plans import tourism

    _write_inputs(spark, f"{workdir}/in", _all_months(spark))
    fact, written = jobs.arrivals_etl(spark, f"{workdir}/in", f"{workdir}/out", fmt="parquet")
    stored = jobs.read_fact_table(spark, written.path)
    assert _bag(stored) == _bag(fact)
    assert _bag(tourism.route_gap_by_country(stored)) == _bag(tourism.route_gap_by_country(fact))
