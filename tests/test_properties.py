"""Properties of decoding and of the fact build, over generated inputs."""

from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import golden
from travel_analytics.operators.lookup import decode_codes, decode_numeric_codes
from travel_analytics.plans.arrivals import build_arrivals
from travel_analytics.sources.code_labels import extract_code_labels

codes = st.text(alphabet="AB C", min_size=0, max_size=3)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(mapping=st.dictionaries(codes, codes, max_size=6), values=st.lists(st.one_of(st.none(), codes), max_size=12))
def test_decoding_agrees_with_replace_and_keeps_rows(spark, mapping, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    labels = spark.createDataFrame([("S", k, v) for k, v in mapping.items()], "section string, code string, label string")
    joined, decoded = decode_codes(df, [("S", F.col("v"), "out")], labels)
    got = sorted((r[0], r[1]) for r in joined.select("i", decoded["out"]).collect())
    expected = sorted((i, mapping.get(v, v) if v is not None else None) for i, v in enumerate(values))
    assert got == expected
    if mapping:
        replaced = df.replace(mapping, subset=["v"])
        assert sorted(tuple(r) for r in replaced.collect()) == expected


def test_fact_of_union_is_union_of_facts(spark):
    raw = golden.raw_records(spark)
    labels = extract_code_labels(golden.label_lines(spark))
    files = [r[0] for r in raw.select("src_file").distinct().collect()]
    parts = [build_arrivals(raw.where(F.col("src_file") == f), labels) for f in files]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    whole = build_arrivals(raw, labels)
    assert sorted(map(tuple, union.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


numeric_codes = st.sampled_from(["1", "5", "-5", "05", "+5", "5.0", " 5", "101", "0", "-0"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    mapping=st.dictionaries(numeric_codes, st.text(alphabet="XYZ", min_size=1, max_size=2), max_size=6),
    values=st.lists(
        st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-7, max_value=120)), max_size=12
    ),
)
def test_integer_decoding_equals_exact_text_matching(spark, mapping, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    labels = spark.createDataFrame([("N", k, v) for k, v in mapping.items()], "section string, code string, label string")
    key = F.col("v").try_cast("int")
    joined, decoded = decode_numeric_codes(df, [("N", key, "out")], labels)
    got = sorted((r[0], r[1]) for r in joined.select("i", decoded["out"]).collect())

    def as_text(v):
        if v is None or v != v:
            return None
        return str(int(v))

    expected = sorted((i, mapping.get(as_text(v), as_text(v)) if as_text(v) is not None else None) for i, v in enumerate(values))
    assert got == expected
