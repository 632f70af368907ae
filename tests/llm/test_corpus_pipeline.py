"""The corpus pipeline on small made-up documents: each stage's decisions take effect, all else passes through."""

import random

import pytest

import corpus_pipeline
from travel_analytics.llm import queries

OWN = ["n_removed", "kept", "quality_score", "others", "n.spans"]
SCHEMA = "doc_id long, text string, lang string, n_chars int, " + ", ".join(f"`{c}` string" for c in OWN)


def _prose(draw, n=80):
    return " ".join(draw.choice(["calm", "river", "under", "stone", "bridge"]) + str(draw.randrange(500)) for _ in range(n))


def _documents():
    draw = random.Random(9)
    good = {i: _prose(draw) for i in range(100)}
    bad = {i: " ".join(draw.choice(["$$", "%%", "||"]) + str(draw.randrange(500)) for _ in range(80)) for i in range(100, 200)}
    passage, question = _prose(draw, 30), "how many stones does the calm river carry under the old bridge in a single year"
    planted = {300: good[3] + " more", 301: _prose(draw) + " " + passage, 302: _prose(draw) + " " + passage, 303: _prose(draw) + " " + question, 304: _prose(draw), 305: None}
    return good, bad, planted, passage, question


def _tables(spark, folder, docs, labels, items):
    spark.createDataFrame([(i, t, "en", len(t or ""), *OWN) for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages(spark, workdir):
    good, bad, planted, passage, question = _documents()
    docs = [*good.items(), *bad.items(), *planted.items(), (7, good[7])]
    _tables(spark, workdir, docs, [(i, int(i < 100)) for i in range(200)], [(1, question)])
    now, left = queries.table(spark, workdir, "documents"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, now, workdir).write.parquet(f"{workdir}/{number}")
        now = spark.read.parquet(f"{workdir}/{number}")
        rows = now.collect()
        assert now.columns == ["doc_id", "text", "lang", "n_chars", *OWN]
        assert all(r.lang == "en" and [r[c] for c in OWN] == OWN for r in rows)
        left.append({r.doc_id: r.text or "" for r in rows})
    quality, near, cut, clean = left
    assert not bad.keys() & quality.keys() and good.keys() | planted.keys() - {305} <= quality.keys()
    assert quality.keys() - near.keys() == {300}
    assert near.keys() == cut.keys() and passage in cut[301] and passage[10:-10] not in cut[302] and cut[304] == planted[304]
    assert cut.keys() - clean.keys() == {303}
    tokens = corpus_pipeline.encode_tokens(spark, now, workdir).collect()
    assert len(tokens) == now.count() and all(len(r.ids) == 4 * r.n_tokens for r in tokens)


@pytest.mark.parametrize("docs", [[], [(1, "some text"), (2, None), (None, "no id"), (None, None)]])
def test_pipeline_without_labels_or_questions(spark, workdir, docs):
    _tables(spark, workdir, docs, [], [])
    assert sorted(map(str, (r.doc_id for r in corpus_pipeline.run(spark, workdir).collect()))) == sorted(str(i) for i, _ in docs)
