"""Rank all documents for many items at once, sharing the sums that items have in common.

A document's score for an item is the sum of what each of the item's terms adds. Items
share terms, and often the same ones together. Those shared sets are mined first: terms
that many items hold together become one node, nodes that many items hold together
become the next one, and so on. Each document then gets every node's partial sum once,
and an item adds up the few nodes that are left of it. All sums are exact integers.

Items are taken in blocks of about ITEMS_AT_ONCE, so the plan that tasks receive is
bounded however many items there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from travel_analytics.llm.stages import stored
from travel_analytics.llm.tokenizers_cache import slices

ITEMS_AT_ONCE = 256
#: Symbols among which one round looks for pairs that items hold together.
PAIRED_AT_ONCE = 1024
DOCS_AT_ONCE = 256
PIECE = 1 << 20
#: ASCII letters in lower case, digits and all bytes of other characters belong to terms; the rest separates them.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of about PIECE bytes."""
    text, begin = text.translate(TERM_BYTES), 0
    while begin < len(text):
        end = text.find(b" ", begin + PIECE)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def counted(text: bytes) -> Counter:
    found: Counter = Counter()
    for some in terms(text):
        found.update(some)
    return found


@dataclass(frozen=True)
class SharingPlan:
    """Sums for one block of items. Symbols are leaves (a term taken ``times`` times), then the nodes of each level."""

    items: np.ndarray
    vocabulary: dict[bytes, int]
    leaf_term: np.ndarray
    leaf_times: np.ndarray
    #: Per level, the two symbols that each new node adds up.
    levels: list[tuple[np.ndarray, np.ndarray]]
    #: The symbols left of each item, one item after another, and where each item's begin.
    parts: np.ndarray
    starts: np.ndarray

    def sums(self, added: np.ndarray) -> np.ndarray:
        """The score of each item (rows) and document (columns), from what each term adds to each document."""
        size = len(self.leaf_term) + sum(len(a) for a, _ in self.levels)
        partial, done = np.empty((size, added.shape[1]), np.int64), len(self.leaf_term)
        np.multiply(added[self.leaf_term], self.leaf_times[:, None], out=partial[:done])
        for a, b in self.levels:
            np.add(partial[a], partial[b], out=partial[done : done + len(a)])
            done += len(a)
        return np.add.reduceat(partial[self.parts], self.starts, axis=0)


def shared_pairs(held: list[set[int]]) -> list[tuple[int, int]]:
    """Disjoint pairs of symbols that two or more items hold together, those of most items first."""
    common = [s for s, n in Counter(s for symbols in held for s in symbols).most_common(PAIRED_AT_ONCE) if n > 1]
    place = {s: i for i, s in enumerate(common)}
    holds = np.zeros((len(held), len(common)), np.float32)
    for row, symbols in enumerate(held):
        holds[row, [place[s] for s in symbols if s in place]] = 1
    together = np.triu(holds.T @ holds, 1)
    first, second = np.nonzero(together > 1)
    taken, pairs = set(), []
    for k in np.argsort(-together[first, second], kind="stable"):
        a, b = common[first[k]], common[second[k]]
        if a not in taken and b not in taken:
            taken |= {a, b}
            pairs.append((a, b))
    return pairs


def sharing_plan(items: list[tuple[int, Counter]]) -> SharingPlan:
    """The sums of ``items`` (id, count of each term; none empty) with shared ones made once."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, found in items for t in found}))}
    leaves = {leaf: i for i, leaf in enumerate(sorted({(vocabulary[t], n) for _, found in items for t, n in found.items()}))}
    held = [{leaves[vocabulary[t], n] for t, n in found.items()} for _, found in items]
    levels, size = [], len(leaves)
    while pairs := shared_pairs(held):
        used = []
        for a, b in pairs:
            holders = [symbols for symbols in held if a in symbols and b in symbols]
            for symbols in holders:
                symbols -= {a, b}
                symbols.add(size + len(used))
            used.append((a, b))
        levels.append(tuple(np.array(x) for x in zip(*used, strict=True)))
        size += len(used)
    parts = [np.array(sorted(symbols)) for symbols in held]
    leaf_term, leaf_times = np.array(list(leaves), np.int64).T
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
    return SharingPlan(np.array([i for i, _ in items], np.int64), vocabulary, leaf_term, leaf_times, levels, np.concatenate(parts), starts)


def accumulators(docs: DataFrame, vocabulary) -> DataFrame:
    """(doc, n, found, times) per text with terms: their number, and those of the broadcast ``vocabulary`` with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text"), strict=True):
                here = counted(text.as_buffer().to_pybytes())
                if here:
                    met = [(known[t], here[t]) for t in known.keys() & here.keys()]
                    which, times = np.array(sorted(met), "<i8").reshape(-1, 2).T
                    rows.append((doc, here.total(), which.astype("<i4").tobytes(), times.astype("<i4").tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc", "n", "found", "times"])

    return docs.mapInArrow(run, "doc long, n long, found binary, times binary")


def numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64)


def documents_holding(rows: DataFrame, size: int) -> np.ndarray:
    """The number of rows that hold each of ``size`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(numbers(batch.column(0)), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int64()), pa.array(held)], names=["term", "held"])

    out = np.zeros(size, np.int64)
    for row in rows.select("found").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        out[row.term] = row.held
    return out


def best_of_each_task(rows: DataFrame, plan, weight: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's ``k`` best documents per item of the broadcast ``plan``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared: SharingPlan = plan.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(shared.items)
        least = np.ones(len(shared.items), np.int64)
        for batch in slices(batches, DOCS_AT_ONCE):
            doc, n = (batch.column(c).to_numpy() for c in ("doc", "n"))
            which, times = numbers(batch.column("found")), numbers(batch.column("times"))
            owner = np.repeat(np.arange(len(doc)), [len(x.as_buffer()) // 4 for x in batch.column("found")])
            m = 75 + 25 * n * documents // length
            added = np.zeros((len(shared.vocabulary), len(doc)), np.int64)
            added[which, owner] = weight[which] * (1_000_000_000 * times // (1000 * times + 12 * m[owner]))
            scores = shared.sums(added)
            for i in np.flatnonzero((scores >= least[:, None]).any(1)):
                better = scores[i] >= least[i]
                score, who = np.concatenate([best[i][0], scores[i][better]]), np.concatenate([best[i][1], doc[better]])
                top = np.lexsort((who, -score))[:k]
                best[i] = score[top], who[top]
                least[i] = score[top[-1]] if len(top) == k else 1
        item = np.repeat(shared.items, [len(who) for _, who in best])
        columns = [item, np.concatenate([who for _, who in best]), np.concatenate([score for score, _ in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item_id", "doc_id", "score"])

    return rows.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame | None:
    """The best documents of each task for one block of items; None where no item or no document has a term."""
    spark = docs.sparkSession
    asked = [(r.item_id, found) for r in items if (found := counted((r.text or "").encode()))]
    if not asked:
        return None
    plan = sharing_plan(asked)
    rows = stored(accumulators(docs, spark.sparkContext.broadcast(plan.vocabulary)))
    documents, length = rows.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    held = documents_holding(rows, len(plan.vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(h) + 1))) for h in held], np.int64)
    return best_of_each_task(rows, spark.sparkContext.broadcast(plan), weight, documents, length, k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are left
    out. Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
    A-Z in lower case. A term counts more the fewer documents hold it, and less in
    longer documents; a term that an item repeats counts as often. Equal scores come by
    doc_id; documents without any term of an item are not among its results.

    Rows without an id take no part, null and empty texts have no terms. Documents that
    repeat an id are ranked one by one. Of items that repeat one, the least text counts.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc"), F.encode("text", "UTF-8").alias("text"))
    items = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [ranked_block(docs, items.where(block == b).orderBy("item_id").collect(), k) for b in range(blocks)]
    found = [f for f in found if f is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
