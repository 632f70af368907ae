"""Streams over landed monthly files end with the batch answer, across stops and restarts."""

import os

from pyspark.sql import functions as F

from tests import golden
from travel_analytics.plans.arrivals import build_arrivals
from travel_analytics.plans.profiles import monthly_tourists_by_state
from travel_analytics.sources.code_labels import extract_code_labels
from travel_analytics.streaming import arrivals as streams


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(raw, landing, files):
    for name in files:
        raw.where(F.col("src_file") == name).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def test_ingest_resumes_without_loss_or_repeats(spark, workdir):
    raw = golden.raw_records(spark)
    labels = extract_code_labels(golden.label_lines(spark))
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    landing, out, ckpt = (os.path.join(workdir, p) for p in ("landing", "out", "ckpt"))
    _land(raw, landing, files[:2])
    streams.ingest_arrivals(spark, f"{landing}/*", raw.schema, labels, out, ckpt)
    first = spark.read.parquet(out).count()
    _land(raw, landing, files[2:])
    streams.ingest_arrivals(spark, f"{landing}/*", raw.schema, labels, out, ckpt)
    # A restart with nothing new commits nothing.
    streams.ingest_arrivals(spark, f"{landing}/*", raw.schema, labels, out, ckpt)
    batch = build_arrivals(raw, labels)
    assert 0 < first < batch.count()
    assert _bag(spark.read.parquet(out).select(*batch.columns)) == _bag(batch)


def test_running_counts_equal_batch_counts(spark, workdir):
    raw = golden.raw_records(spark)
    labels = extract_code_labels(golden.label_lines(spark))
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    landing, out, ckpt = (os.path.join(workdir, p) for p in ("landing", "out", "ckpt"))
    for part in (files[:1], files[1:]):
        _land(raw, landing, part)
        streams.update_state_tourist_counts(spark, f"{landing}/*", raw.schema, labels, out, ckpt)
    expected = monthly_tourists_by_state(build_arrivals(raw, labels))
    assert _bag(spark.read.parquet(out)) == _bag(expected)
    # The state has its own number of parts, whatever the session's shuffles have.
    parts = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert len(parts) == streams.STATE_PARTS != int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_windowed_counts_drop_records_behind_the_watermark(spark, workdir):
    labels = extract_code_labels(golden.label_lines(spark))
    base = golden.RAW_ROWS[0]

    def record(cicid, day):
        return (float(cicid), *base[1:6], float(day), *base[7:])

    # Made-up records: file one arrives on day 20000, file two jumps to day 20100,
    # file three carries a straggler from day 20050 and moves time on again.
    batches = {
        "f1": [record(1, 20000), record(2, 20000)],
        "f2": [record(3, 20100)],
        "f3": [record(4, 20050), record(5, 20200)],
    }
    landing, out, ckpt = (os.path.join(workdir, p) for p in ("landing", "out", "ckpt"))
    schema = golden.raw_records(spark).schema
    for name, rows in batches.items():
        df = spark.createDataFrame([(*r, name) for r in rows], schema)
        df.coalesce(1).write.parquet(os.path.join(landing, name))
        streams.windowed_port_arrivals(spark, f"{landing}/*", schema, labels, out, ckpt)
    got = {(r["window_start"].date().isoformat(), r["arrivals"]) for r in streams.latest_window_counts(spark, out).collect()}
    assert ("2014-10-04", 2) in got  # day 20000
    assert ("2015-04-22", 1) in got  # day 20200, the last one, still open
    assert all(start != "2014-11-23" for start, _ in got)  # the straggler of day 20050 was dropped
