"""Find windows of text that occur earlier in a collection, exactly and in few bytes.

A window is a fixed number of consecutive symbols (words or bytes) of one document.
Shipping every window would cost many times the input, so neighbouring windows
travel together:

1. Each window is led by its *anchor*, the short stretch inside it with the least
   fingerprint. Equal windows have equal anchors. The windows led by one anchor
   follow one another and form a *span*; a span is one row of the shuffle.
2. Rows meet by anchor. Most anchors occur once and leave. Where all spans of an
   anchor are equal, the earliest stays and the others are repeats as a whole.
3. Where spans of one anchor differ, an anchor may have recurred by chance, or a
   copied passage begins or ends there. A window reaches at least half of its other
   symbols to the left or to the right of its anchor, so spans whose anchor recurs
   with neither of these *sides* leave. The windows of the rest are compared one by
   one in a second shuffle.

Every batch first settles its own repeats, so that a passage which fills a third
of the table sends one row per batch and not one per copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from travel_analytics.llm.stages import stored
from travel_analytics.llm.text_arrays import (
    BASE_INVERSE,
    BLOCK,
    BYTE_VALUES,
    INVERSES,
    POWERS,
    mix,
    power,
    sliding_minimum,
    utf8,
    window_fingerprints,
)

#: One row: the fingerprint rows meet by, that of the whole span, the document, the
#: first window's start, the number of windows, the anchor's place in the span with
#: short fingerprints of its two sides, and what is known of them.
ROW = "anchor long, span long, doc long, start int, windows int, sides long, state byte"
UNDECIDED, REPEATED, OPEN = 0, 1, 2
NO_ID = -(2**63)
LOW = np.uint64((1 << 22) - 1)
#: Bits of each side's fingerprint within ``sides``; 0 stands for a side that no window of the span reaches.
SIDE = 24


@dataclass(frozen=True)
class Windows:
    """What counts as a window, and which of several equal ones are repeats.

    ``symbols`` turns the bytes and text starts of a batch into symbols and their
    text starts. With ``within_document``, every equal window after the first (by
    document, then start) is a repeat; without it, only those of later documents.
    """

    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    width: int
    anchor: int
    within_document: bool

    @property
    def reach(self) -> int:
        """Each window extends its anchor by at least so many symbols on one side."""
        return (self.width - self.anchor + 1) // 2

    def repeats(self, new: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Which rows, sorted by group, document and start, repeat their group's first; ``new`` marks the first ones."""
        if self.within_document:
            return ~new
        first = np.flatnonzero(new)
        return doc != doc[first][np.cumsum(new) - 1]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the one before."""
    out = np.ones(len(columns[0]), bool)
    if len(out):
        out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def numbers(symbols: np.ndarray) -> np.ndarray:
    """Random values of byte symbols; words have theirs already."""
    return BYTE_VALUES[symbols] if symbols.dtype == np.uint8 else symbols


def spans_of(values: np.ndarray, starts: np.ndarray, kind: Windows) -> tuple[np.ndarray, ...]:
    """Anchor, span, text number, first window, window count and sides of each span of a batch."""
    out = []
    for a in range(0, len(values), BLOCK):
        part = numbers(values[a : a + BLOCK + kind.width - 1])
        n = len(part) - kind.width + 1
        if n <= 0:
            break
        grams = mix(window_fingerprints(part, kind.anchor))
        place = sliding_minimum((grams & ~LOW) | np.arange(len(grams), dtype=np.uint64), kind.width - kind.anchor + 1) & LOW
        whole = np.zeros(n + 2, np.int8)
        texts = slice(max(0, np.searchsorted(starts, a, "right") - 1), np.searchsorted(starts, a + n))
        low = np.clip(starts[:-1][texts] - a, 0, n)
        high = np.clip(starts[1:][texts] - kind.width + 1 - a, low, n)
        np.add.at(whole, low, 1)
        np.add.at(whole, high, -1)
        whole = np.cumsum(whole[:n], dtype=np.int8).astype(bool)
        edge = changes(place, whole)
        first = np.flatnonzero(edge & whole)
        last = np.flatnonzero(np.append(edge[1:], True) & whole)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * POWERS[: len(part)], out=sums[1:])
        span = (sums[last + kind.width] - sums[first]) * INVERSES[first]
        lead = place[first].astype(np.int64)
        span = mix(span + (lead - first).astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
        text = np.searchsorted(starts, first + a, "right") - 1
        sides = (lead - first).astype(np.uint64) << np.uint64(2 * SIDE)
        for shift, low, high in ((SIDE, lead - kind.reach, lead), (0, lead + kind.anchor, lead + kind.anchor + kind.reach)):
            there = (low >= first) & (high <= last + kind.width)
            low, high = np.where(there, low, 0), np.where(there, high, 0)
            short = mix((sums[high] - sums[low]) * INVERSES[low]) >> np.uint64(64 - SIDE)
            sides |= np.where(there, np.maximum(short, np.uint64(1)), np.uint64(0)) << np.uint64(shift)
        out.append((grams[lead], span, text, first + a - starts[text], last - first + 1, sides.astype(np.int64)))
    if not out:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def joined(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge stretches of windows that follow one another."""
    order = np.lexsort((start, doc))
    doc, start, windows = doc[order], start[order], windows[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + windows[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], np.add.reduceat(windows, first) if len(first) else windows


def rows(anchor, span, doc, start, windows, sides, state) -> pa.RecordBatch:
    cast = (np.int64, np.int64, np.int64, np.int32, np.int32, np.int64, np.int8)
    given = (anchor, span, doc, start, windows, np.broadcast_to(sides, doc.shape), np.broadcast_to(state, doc.shape))
    columns = [np.ascontiguousarray(x).view(np.int64) if x.dtype == np.uint64 else x.astype(t) for x, t in zip(given, cast, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[c.split()[0] for c in ROW.split(", ")])


def settle(anchor, span, doc, start, windows, sides, kind: Windows) -> Iterator[pa.RecordBatch]:
    """A batch's rows for the shuffle: its own repeats are decided, all others are left."""
    order = np.lexsort((start, doc, mix(anchor + span)))
    anchor, span, doc, start, windows, sides = (x[order] for x in (anchor, span, doc, start, windows, sides))
    again = kind.repeats(changes(anchor, span), doc)
    if again.any():
        d, s, w = joined(doc[again], start[again], windows[again])
        spread = mix(d.astype(np.uint64) + s.astype(np.uint64))
        yield rows(spread, np.zeros_like(spread), d, s, w, 0, REPEATED)
    left = ~again
    yield rows(*(x[left] for x in (anchor, span, doc, start, windows, sides)), UNDECIDED)


def span_rows(kind: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            values, starts = kind.symbols(data, starts)
            anchor, span, text, start, windows, sides = spans_of(values, starts, kind)
            yield from settle(anchor, span, batch.column("doc").to_numpy()[text], start, windows, sides, kind)

    return run


def recurring(anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Which rows share their anchor and this side with another row."""
    order = np.lexsort((side, anchor))
    new = changes(anchor[order], side[order])
    out = np.empty(len(new), bool)
    out[order] = ~(new & np.append(new[1:], True))
    return out & (side > 0)


def narrowed(anchor, doc, start, windows, sides, kind: Windows) -> pa.RecordBatch:
    """The windows of differing spans that reach a side which recurs with their anchor."""
    mask = (1 << SIDE) - 1
    lead = sides >> (2 * SIDE)
    left, right = recurring(anchor, (sides >> SIDE) & mask), recurring(anchor, sides & mask)
    spare = kind.width - kind.anchor - kind.reach
    first = np.where(left, 0, np.maximum(lead - spare, 0))
    last = np.where(right, windows, np.minimum(lead - kind.reach + 1, windows))
    keep = (left | right) & (last > first)
    anchor, doc = anchor[keep], doc[keep]
    return rows(anchor, anchor, doc, (start + first)[keep], (last - first)[keep], 0, OPEN)


def decide(kind: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of one shuffle partition, which holds all rows of each of its anchors: what repeats and what stays open."""

    def run(batches):
        parts = []
        for batch in batches:
            *columns, state = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            known = state == REPEATED
            if known.any():
                yield rows(*(x[known] for x in columns), REPEATED)
            parts.append([x[~known] for x in columns])
        if not parts:
            return
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
        order = np.argsort(columns[0])
        new = changes(columns[0][order])
        order = order[~(new & np.append(new[1:], True))]
        if not len(order):
            return
        anchor, span, doc, start = (x[order] for x in columns[:4])
        order = order[np.lexsort((start, doc, span, anchor))]
        anchor, span, doc, start, windows, sides = (x[order] for x in columns)
        by_anchor, by_span = changes(anchor), changes(anchor, span)
        again = kind.repeats(by_span, doc)
        if again.any():
            d, s, w = joined(doc[again], start[again], windows[again])
            yield rows(d, d, d, s, w, 0, REPEATED)
        kinds = np.add.reduceat(by_span.astype(np.int64), np.flatnonzero(by_anchor))[np.cumsum(by_anchor) - 1]
        left = ~again & (kinds > 1)
        yield narrowed(*(x[left] for x in (anchor, doc, start, windows, sides)), kind)

    return run


def window_rows(kind: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The single windows of open spans: each pairs the fingerprints of its first and second half."""
    half = kind.width // 2

    def run(batches):
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            values, starts = kind.symbols(data, starts)
            lists = batch.column("stretches")
            count = np.diff(lists.offsets.to_numpy())
            start, windows = (lists.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "windows"))
            text = np.repeat(np.arange(len(batch)), count)
            place = np.repeat(start, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            text = np.repeat(text, windows)
            first, second = stretch_fingerprints(values, starts[text] + place, (0, half, kind.width))
            yield from settle(first, second, batch.column("doc").to_numpy()[text], place, np.ones_like(place), np.zeros_like(place), kind)

    return run


def stretch_fingerprints(values: np.ndarray, at: np.ndarray, cuts: tuple[int, ...]) -> list[np.ndarray]:
    """For each position in ``at`` (ascending or not), fingerprints of the stretches between neighbouring cuts."""
    out = [np.zeros(len(at), np.uint64) for _ in cuts[1:]]
    order = np.argsort(at, kind="stable")
    where = at[order]
    for a in range(0, len(values), BLOCK):
        rows_here = slice(np.searchsorted(where, a), np.searchsorted(where, a + BLOCK))
        if rows_here.start == rows_here.stop:
            continue
        part, here = numbers(values[a : a + BLOCK + cuts[-1]]), where[rows_here] - a
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * POWERS[: len(part)], out=sums[1:])
        for k, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)):
            out[k][order[rows_here]] = mix((sums[here + y] - sums[here + x]) * INVERSES[here] * power(BASE_INVERSE, x))
    return out


def stretches(found: DataFrame) -> DataFrame:
    """All stretches of windows of each document in one row."""
    return found.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))


def numbered_apart(docs: DataFrame) -> DataFrame:
    """``docs`` (doc, text, rest) with a number of its own for each row in place of ``doc``, if any ``doc`` is repeated.

    Numbers follow the old ones, so rows keep their order; rows that repeat one come one after another, by text.
    """
    named = F.col("doc") != NO_ID
    if docs.where(named).groupBy("doc").count().where("count > 1").isEmpty():
        return docs
    numbers = F.when(named, F.monotonically_increasing_id()).otherwise(F.lit(NO_ID))
    # After a sort of the whole table, numbers rise from row to row and from partition to partition.
    return stored(docs.orderBy("doc", "text").withColumn("doc", numbers))


def with_repeats(docs: DataFrame, kind: Windows, replaced: list[str]) -> DataFrame:
    """``docs`` as (doc, text, rest, stretches): the windows that repeat earlier ones, null where there are none.

    ``rest`` holds all columns but the text and those named in ``replaced``. Rows
    without a doc_id take no part. Rows that repeat one are documents of their own, one
    after another.
    """
    rest = F.struct(*(c for c in docs.columns if c not in {"text", *replaced}))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text", rest.alias("rest"))
    docs = numbered_apart(docs)
    known = docs.where(F.col("doc") != NO_ID).select("doc", "text")
    first = stored(known.mapInArrow(span_rows(kind), ROW).repartition("anchor").mapInArrow(decide(kind), ROW).select("doc", "start", "windows", "state"))
    undecided = stretches(first.where(F.col("state") == OPEN)).hint("shuffle_hash")
    singles = docs.join(undecided, "doc").mapInArrow(window_rows(kind), ROW).repartition("anchor", "span").mapInArrow(decide(kind), ROW)
    found = first.unionByName(singles.select(*first.columns)).where(F.col("state") == REPEATED)
    return docs.join(stretches(found).hint("shuffle_hash"), "doc", "left")


def applied(found: DataFrame, cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], columns: str) -> DataFrame:
    """The rows of ``with_repeats`` with ``columns``, which ``cut`` makes after ``rest``, in place of the text."""
    kind = StructType([found.schema["rest"]])
    for column in columns.split(", "):
        kind = kind.add(*column.split())
    return found.mapInArrow(cut, kind).select("rest.*", *(c.split()[0] for c in columns.split(", ")))
