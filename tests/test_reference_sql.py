"""Each query with reference SQL returns the same multiset of rows as DuckDB does."""

import math
import os

import duckdb
import pytest

from travel_analytics import catalog
from travel_analytics.plans import reference_sql

RAW_TABLES = ("arrival_records", "label_lines", "city_temperatures", "airline_directory")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _data_dirs():
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.fixture(scope="module", params=_data_dirs(), ids=os.path.basename)
def duck(request):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{request.param}/{t}.parquet')")
    yield request.param, con
    con.close()


@pytest.mark.parametrize("name", reference_sql.query_names())
def test_query_matches_reference(spark, duck, name):
    data_dir, con = duck
    got = getattr(catalog, name)(spark, data_dir)
    want = con.execute(reference_sql.query_sql(name))
    assert got.columns == [d[0] for d in want.description]
    assert _bag(got.collect()) == _bag(want.fetchall())
