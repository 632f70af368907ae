"""Remove byte strings that already occurred earlier, by fingerprints of chosen positions.

A first shuffle holds only positions chosen by content (at least one in each window of
``width`` bytes). It pairs the fingerprint of a position's first bytes with that of all
windows around it. Where such pairs differ under one first fingerprint, a second shuffle
compares each single window by the fingerprints of its two halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from travel_analytics.llm.repeated_windows import Windows, applied, with_repeats
from travel_analytics.llm.text_arrays import utf8

BYTES_PER_WINDOW = 100
COLUMNS = "n_bytes long, n_removed long, n_spans long, kept binary"
FIRST_PREFIX = 32


def as_bytes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, starts


def remove_repeated_strings(docs: DataFrame, width: int = BYTES_PER_WINDOW) -> DataFrame:
    """Cut every byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same one;
    overlapping strings count. ``docs`` has doc_id (integer) and text; other
    columns stay as they are. Strings never cross documents and are judged on the input.
    In place of the text come n_bytes, n_removed, n_spans (maximal removed runs) and
    kept (binary: the remaining bytes, which may begin or end inside a character).

    A null text counts as empty. Texts shorter than ``width`` lose nothing. Rows
    without a doc_id have no place in the order: they lose nothing and take nothing.
    Rows that repeat a doc_id are documents one after another, so the first one stays whole.
    """
    kind = Windows(as_bytes, width, min(FIRST_PREFIX, width), within_document=True)
    return applied(with_repeats(docs, kind, [c.split()[0] for c in COLUMNS.split(", ")]), cut_bytes(width), COLUMNS)


def cut_bytes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            counts, kept = np.zeros((3, len(batch)), np.int64), []
            for row, found in enumerate(batch.column("stretches")):
                text = data[starts[row] : starts[row + 1]]
                counts[0, row] = len(text)
                if found.is_valid:
                    cover = np.zeros(len(text) + 1, np.int32)
                    start = found.values.field("start").to_numpy()
                    np.add.at(cover, start, 1)
                    np.add.at(cover, start + found.values.field("windows").to_numpy() + width - 1, -1)
                    gone = np.cumsum(cover[:-1]) > 0
                    counts[1:, row] = gone.sum(), gone[0] + (gone[1:] & ~gone[:-1]).sum()
                    text = text[~gone]
                kept.append(text.tobytes())
            columns = [batch.column("rest"), *map(pa.array, counts), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["rest", "n_bytes", "n_removed", "n_spans", "kept"])

    return run
