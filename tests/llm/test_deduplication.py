"""Duplicate removal against brute force, on small made-up rows with odd ones among them."""

import random
import re

import pytest

from travel_analytics.llm.near_duplicates import near_duplicate_groups, prefix_pairs, sketches
from travel_analytics.llm.substring_dedup import remove_repeated_passages
from travel_analytics.llm.suffix_dedup import remove_repeated_strings


def _texts(seed=3):
    draw = random.Random(seed)
    words = [draw.choice("abcdéß") * draw.randint(1, 4) + str(i) for i in range(300)]
    passage = [" ".join(draw.choices(words, k=40)) for _ in range(4)]
    rows = [(i, " ".join([*draw.choices(words, k=draw.randint(0, 60)), draw.choice(passage), *draw.choices(words, k=draw.randint(0, 30))])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "one"), (104, "ab " * 400), (105, "ab " * 400), (106, "x" * 5000), (107, passage[0])]
    return rows


def _frame(spark, rows):
    # Extra columns with the names that the operators use themselves.
    return spark.createDataFrame([(d, t, "k", 1) for d, t in rows], "doc_id long, text string, doc string, start int").repartition(5)


def test_passages(spark):
    rows, seen, want = _texts(), {}, {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), doc) != doc:
                gone[i : i + 13] = [True] * 13
        want[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    got = remove_repeated_passages(_frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want and len(got) == len(rows)


def test_strings(spark):
    rows, seen, want = _texts(), set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\x01" * 100
            seen.add(data[i : i + 100])
        want[doc] = (len(data), sum(gone), len(re.findall(b"\x01+", bytes(gone))), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    got = remove_repeated_strings(_frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_near_duplicates(spark):
    draw = random.Random(5)
    base = [f"w{i}" for i in draw.choices(range(500), k=200)]
    near = [*base[:100], "changed", *base[101:]]
    other = [f"v{i}" for i in draw.choices(range(500), k=200)]
    rows = [(9, base), (4, near), (7, base), (5, other), (6, other[:90] + base[:90])]
    rows = [(i, " ".join(w)) for i, w in rows] + [(1, None), (2, ""), (3, "a b"), (8, "a b")]
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(_frame(spark, rows)).collect()}
    assert got == {9: 4, 4: 4, 7: 4, 5: 5, 6: 6, 1: 1, 2: 2, 3: 3, 8: 3}


def test_near_duplicates_with_repeated_phrases(spark):
    # Made-up pairs whose shared or own shingles repeat, at a set similarity just over and well under the limit.
    draw, rows, want = random.Random(8), [], {}
    for n in range(0, 120, 2):
        words = [f"{n}w{i}" for i in draw.choices(range(900), k=100)]
        changed = [*words[:90], *(f"{n}x{i}" for i in range(10))] if n % 4 else [*words[:40], *(f"{n}x{i}" for i in range(60))]
        rows += [(n, " ".join(words[:12] * 6 + words)), (n + 1, " ".join(words[:12] * 6 + changed))]
        want |= {n: n, n + 1: n if n % 4 else n + 1}
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(_frame(spark, rows)).collect()} == want


def test_near_duplicates_among_texts_of_one_template(spark):
    # Made-up texts that share a template and stay under the limit (0.77); pairs share 12 further words (0.82).
    template = " ".join(f"t{i}" for i in range(348))
    rows, want = [], {}
    for n in range(1200):
        pair = n - n % 2 if n < 200 else n
        rows.append((n, " ".join([template, *(f"{pair}p{i}" for i in range(12)), *(f"{n}w{i}" for i in range(40))])))
        want[n] = pair
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(_frame(spark, rows)).collect()} == want


def _similar_pairs(rows, least=0.8):
    """All pairs whose sets of five-word shingles are that similar, by comparing every two texts."""
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in rows if (w := (t or "").split())}
    return {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}


def _edited_texts(seed=11):
    # Made-up families of texts, each a few edits away from another one, that also share frequent passages.
    draw = random.Random(seed)
    common = [" ".join(f"c{i}x{j}" for j in range(30)) for i in range(3)]
    texts = [[f"w{draw.randrange(4000)}" for _ in range(draw.randint(3, 120))] + draw.choice(common).split() for _ in range(60)]
    for _ in range(340):
        words = list(draw.choice(texts))
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = f"w{draw.randrange(4000)}"
        texts.append(words[draw.randint(0, 8) :])
    return [(i, " ".join(w)) for i, w in enumerate(texts)]


def test_rarest_shingles_meet_in_every_similar_pair(spark):
    rows = _edited_texts()
    docs = spark.createDataFrame([(i, i, t) for i, t in rows], "doc long, doc_id long, text string")
    texts = sketches(docs).selectExpr("doc", "doc % 7 as `group`", "shingles")
    met = {tuple(sorted(r)) for r in prefix_pairs(texts, 0.8).collect()}
    want = {(a, b) for a, b in _similar_pairs(rows) if a % 7 != b % 7}
    assert want <= met and len(met) < 5 * len(want) and all(a % 7 != b % 7 for a, b in met)


def test_near_duplicates_against_all_pairs(spark):
    rows = _edited_texts(12)
    name = {i: i for i, _ in rows}
    for a, b in _similar_pairs(rows):
        old, new = max(name[a], name[b]), min(name[a], name[b])
        name = {i: new if n == old else n for i, n in name.items()}
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(_frame(spark, rows)).collect()} == name


def test_near_duplicates_with_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(4, text), (4, text), (2, text + " more"), (2, "another text"), (None, text), (None, None)]
    got = near_duplicate_groups(_frame(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == [(2, 2), (2, 2), (4, 2), (4, 2), (None, None), (None, None)]


def test_repeated_rows_leave_the_first_whole(spark):
    # Made-up text; one of its rows comes three times, and a later document holds it too.
    text = " ".join(f"w{i}" for i in range(60))
    docs = _frame(spark, [(5, text), (5, text), (5, text), (2, "short"), (9, text), (None, text)])
    for operator in (remove_repeated_passages, remove_repeated_strings):
        got = sorted(((r.doc_id or 0, bool(r.n_removed)) for r in operator(docs).collect()))
        assert got == [(0, False), (2, False), (5, False), (5, True), (5, True), (9, True)]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, near_duplicate_groups])
def test_empty_table_and_missing_ids(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert operator(empty).count() == 0
    rows = spark.createDataFrame([(None, "word " * 200), (None, "word " * 200), (1, None)], "doc_id long, text string")
    assert operator(rows).count() == 3
