"""Exact copies, ranked search and clusters against their reference SQL and brute force, on small made-up rows."""

import hashlib
import random

import duckdb
import numpy as np
import pandas as pd

from travel_analytics.llm import exact_copies, lexical_search, vector_clusters
from travel_analytics.llm.queries import reference_sql


def _expected(name, **tables):
    with duckdb.connect() as db:
        for table, frame in tables.items():
            db.register(table, frame)
        return sorted(map(tuple, db.sql(reference_sql(name)).fetchall()), key=str)


def _texts():
    draw = random.Random(4)
    words = ["The", "the", "river", "Éclair", "éclair", "漢字", "x1", "o'clock", "a-b", "\x0b", "\x1c", " "]
    rows = [" ".join(draw.choices(words, k=draw.randint(0, 5))) for _ in range(300)]
    return [*rows, None, "", " \t\n", "river " * 400, *["one copy of many"] * 150]


def test_exact_copies(spark):
    rows = [*enumerate(_texts())]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string").repartition(40)
    got = sorted(map(tuple, exact_copies.exact_copies(docs, fan_in=3).collect()), key=str)
    assert got == _expected("exact_copies", documents=pd.DataFrame(rows, columns=["doc_id", "text"]))


def test_exact_copies_with_repeated_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a  b"), (2, "a  b"), (None, "ab"), (None, "c")]
    got = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((str(r.doc_id), r.keep_id, r.group_size) for r in got), key=str) == [("1", 2, 5)] * 2 + [("2", 2, 5)] * 2 + [("None", 2, 5), ("None", None, 1)]
    assert sorted(str(r.doc_id) for r in got if r.kept) == ["2", "None"]


def test_ranked_documents(spark, monkeypatch):
    docs = [*enumerate(_texts())]
    draw = random.Random(6)
    items = [(i, " ".join(draw.choices(["the", "RIVER", "éclair", "Éclair", "漢字", "o", "clock", "b", "none"], k=draw.randint(0, 12)))) for i in range(30)]
    items += [(40, None), (41, "the the river")]
    want = _expected("documents_for_items", documents=pd.DataFrame(docs, columns=["doc_id", "text"]), benchmark=pd.DataFrame(items, columns=["item_id", "text"]))
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(7), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.rank_documents(*frames).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 8)
    assert sorted(map(tuple, lexical_search.rank_documents(*frames).collect()), key=str) == want


def _clustered(rows, clusters, rounds):
    """Plain rounds over all vectors, in Python integers."""
    own = [[int(np.floor(1024 * x)) for x in v] for _, v in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), own[i]))
    centroids = [own[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        places = [nearest(v)[1] for v in own]
        for k in set(places):
            members = [v for v, p in zip(own, places, strict=True) if p == k]
            centroids[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for (i, _), v in zip(rows, own, strict=True)), centroids


def test_clusters(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 1, (5, 6))
    rows = [(i, [float(x) for x in np.float32(centres[i % 5] + draw.normal(0, 0.4, 6))]) for i in range(700)]
    rows += [(900 + i, rows[7][1]) for i in range(60)] + [(5, rows[5][1])]
    odd = [(2000, None), (2001, [None] * 6), (2002, [float("inf")] * 6), (2003, [1.0]), (None, [0.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found, centroids = vector_clusters.cluster(vectors, clusters=4, rounds=7, components=6)
    want, means = _clustered(rows, 4, 7)
    assert sorted(map(tuple, found.collect())) == want and centroids.tolist() == means


def test_clusters_decided_by_cells_are_right():
    draw = np.random.default_rng(3)
    vectors, centroids = draw.integers(-500, 500, (400, 5)), draw.integers(-500, 500, (6, 5))
    edges = np.sort(draw.integers(-500, 500, (5, vector_clusters.CELLS - 1)), axis=1)
    cells = np.stack([np.searchsorted(e, v, "right") for e, v in zip(edges, vectors.T, strict=True)], axis=1)
    low, high = np.full((5, 1), -500), np.full((5, 1), 500)
    tables = vector_clusters.lookup_tables(centroids, np.hstack([low, edges]), np.hstack([np.maximum(edges - 1, low), high]))
    found = vector_clusters.decided(cells, tables)
    assert (found >= 0).mean() > 0.8
    assert ((found < 0) | (found == vector_clusters.nearest(vectors, centroids))).all()


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert exact_copies.exact_copies(docs).count() == 0
    assert lexical_search.rank_documents(docs, items).count() == 0
    one = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, one).count() == 0
    vectors = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert vector_clusters.cluster(vectors)[0].count() == 0
