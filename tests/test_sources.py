import pytest
from pyspark.sql import functions as F

from tests import golden
from travel_analytics.plans.arrivals import build_arrivals
from travel_analytics.sources.code_labels import extract_code_labels
from travel_analytics.sources.tables import read_monthly_files


def _write_months(spark, folder, names, extra_in=None):
    raw = golden.raw_records(spark).drop("src_file")
    for i, name in enumerate(names):
        part = raw.where(F.col("i94mon") == raw.select("i94mon").distinct().orderBy("i94mon").collect()[i % 4][0])
        if name == extra_in:
            part = part.withColumn("insnum", F.lit("X1"))
        part.write.mode("overwrite").parquet(f"{folder}/{name}")


def test_monthly_files_union_by_name(spark, workdir):
    names = ["i94_jan16_sub.sas7bdat", "i94_feb16_sub.sas7bdat", "i94_apr16_sub.sas7bdat", "i94_dec16_sub.sas7bdat"]
    _write_months(spark, workdir, names, extra_in="i94_feb16_sub.sas7bdat")
    raw = read_monthly_files(spark, workdir, names)
    assert set(r[0] for r in raw.select("src_file").distinct().collect()) == set(names)
    assert "insnum" in raw.columns and raw.where("insnum IS NOT NULL").count() > 0
    labels = extract_code_labels(golden.label_lines(spark))
    # Extra raw columns in one file do no harm to the fact.
    assert build_arrivals(raw, labels).count() == 9


def test_missing_monthly_file_fails(spark, workdir):
    names = ["i94_jan16_sub.sas7bdat"]
    _write_months(spark, workdir, names)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_monthly_files(spark, workdir, names + ["i94_feb16_sub.sas7bdat"]).collect()
