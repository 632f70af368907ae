"""Remove word passages that an earlier document already holds.

Neighbouring windows of ``width`` words whose least fingerprint of a few words is the
same form a span. Spans meet by that fingerprint; equal ones are settled as a whole,
and single windows are compared only where spans differ, as at the ends of copied
passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from travel_analytics.llm.repeated_windows import Windows, applied, with_repeats
from travel_analytics.llm.text_arrays import word_fingerprints

WORDS_PER_WINDOW = 13
COLUMNS = "n_words long, n_removed long, kept string"
NODE_WORDS = 5


def remove_repeated_passages(docs: DataFrame, width: int = WORDS_PER_WINDOW) -> DataFrame:
    """Cut the words of every window that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id (integer) and text; other columns stay as they are.
    Words are runs of characters other than ASCII white space, compared unchanged.
    Windows are judged on the input. In place of the text come n_words, n_removed,
    kept (the words that stay, joined by one space).

    A null text has no words and an empty ``kept``. Texts shorter than a window lose
    nothing. Rows without a doc_id have no place in the order: they lose nothing and
    take nothing from others. Windows repeated inside one document stay. Rows that repeat
    a doc_id are documents one after another, so the first one stays whole.
    """
    kind = Windows(word_fingerprints, width, min(NODE_WORDS, width), within_document=False)
    return applied(with_repeats(docs, kind, [c.split()[0] for c in COLUMNS.split(", ")]), cut_words(width), COLUMNS)


def cut_words(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("stretches"), strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                total.append(len(words))
                if found.is_valid:
                    stay = np.ones(len(words), bool)
                    for start, windows in zip(found.values.field("start").to_numpy(), found.values.field("windows").to_numpy(), strict=True):
                        stay[start : start + windows + width - 1] = False
                    words = [words[i] for i in np.flatnonzero(stay)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("rest"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["rest", "n_words", "n_removed", "kept"])

    return run
