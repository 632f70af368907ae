"""Encode texts to token ids and back, splitting long texts over tasks by tree concatenation.

A text beyond ``leaf`` characters is halved until its parts are short enough, at
whatever character that falls on, so text without any white space can be split too.
Spark encodes the parts in parallel. Going up the tree, the ids of two neighbours
are joined: a window around the cut is encoded anew and grows until its ids agree
with those of the left part before the cut and with those of the right part after
it. From there on both parts hold the ids that the whole text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.tokenizers_cache import as_bytes, ids, known_words, load, portions, sized_slices, slices, splits_words

LEAF = 32_768
FIRST_WINDOW = 64
#: Tokens in a row that must agree on each side of a cut.
AGREEING = 4


def halves(text: str, leaf: int) -> list[str]:
    if len(text) <= leaf:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], leaf) + halves(text[middle:], leaf)


def common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def common_suffix(a: np.ndarray, b: np.ndarray) -> int:
    return common_prefix(a[::-1], b[::-1])


def join_ids(left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray, tokenizer) -> np.ndarray:
    """The ids of ``left + right``, from those of both and of a window around the cut."""
    reach = FIRST_WINDOW
    while True:
        before, after = left[-reach:], right[:reach]
        tail, head, middle = (np.array(x, np.uint32) for x in ids(tokenizer, [before, after, before + after]))
        # Tokens of the window that both the left part and the joined window hold, and likewise on the right.
        first, stop = len(tail) - common_suffix(left_ids, tail), common_prefix(tail, middle)
        begin, last = len(head) - common_suffix(head, middle), common_prefix(head, right_ids)
        i = 0 if len(before) == len(left) else (first + stop) // 2 if stop - first >= AGREEING else None
        j = len(head) if len(after) == len(right) else (begin + last) // 2 if last - begin >= AGREEING else None
        if i is not None and j is not None and i <= len(middle) - len(head) + j:
            return np.concatenate([left_ids[: max(0, len(left_ids) - len(tail) + i) if i else 0], middle[i : len(middle) - len(head) + j], right_ids[j:] if j < len(head) else right_ids[:0]])
        reach *= 2


def join_all(parts: list[tuple[str, np.ndarray]], tokenizer) -> np.ndarray:
    """The ids of all parts together, joined pairwise up the tree."""
    while len(parts) > 1:
        pairs = [(a[0] + b[0], join_ids(*a, *b, tokenizer)) for a, b in zip(parts[::2], parts[1::2], strict=False)]
        parts = pairs + parts[len(parts) & ~1 :]
    return parts[0][1]


def encoded(texts: pa.Array, tokenizer_path: str) -> pa.Array:
    """Token ids of each text as little-endian unsigned 32-bit integers."""
    if not splits_words(tokenizer_path):
        return pa.array((as_bytes(x) for some in portions(texts.to_pylist()) for x in ids(load(tokenizer_path), some)), pa.binary())
    begins, numbers, found = known_words(tokenizer_path).of_texts(texts, {})
    _, ends, data = pa.array(found, pa.binary()).take(pa.array(numbers)).buffers()
    # The ids of all words lie in a row, so a text's ids reach from its first word to the next text's.
    ends = np.frombuffer(ends, np.int32)[begins]
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])


def encode(docs: DataFrame, tokenizer_path: str, leaf: int = LEAF) -> DataFrame:
    """``docs`` (doc_id, text) with ``ids`` (binary: little-endian unsigned 32-bit integers) in place of the text.

    No special tokens are added; special strings inside a text are handled as the
    tokenizer does by default. A null text counts as empty and has no ids. Rows that
    repeat a doc_id are encoded one by one. Other columns are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), encoded(batch.column("text"), tokenizer_path)], names=["doc_id", "ids"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, row in zip(*batch.columns, strict=True):
                parts = halves(text.as_py(), leaf)
                n = len(parts)
                yield pa.RecordBatch.from_arrays([pa.array([x] * n, t) for x, t in ((doc.as_py(), doc.type), (row.as_py(), pa.int64()))] + [pa.array(range(n), pa.int32()), pa.array(parts, pa.string())], names=["doc_id", "row", "part", "text"])

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches):
            yield batch.append_column("ids", encoded(batch.column("text"), tokenizer_path))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_path)
        for batch in batches:
            for doc, parts in zip(*batch.columns, strict=True):
                parts = [(p["text"], np.frombuffer(p["ids"], "<u4")) for p in sorted(parts.as_py(), key=lambda p: p["part"])]
                yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()], doc.type), pa.array([join_all(parts, tokenizer).tobytes()], pa.binary())], names=["doc_id", "ids"])

    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    short = docs.where(F.length("text") <= leaf).mapInArrow(whole, f"{key}, ids binary")
    long = docs.where(F.length("text") > leaf).withColumn("row", F.monotonically_increasing_id())
    parts = long.mapInArrow(split, f"{key}, row long, part int, text string").repartition("row", "part")
    parts = parts.mapInArrow(encode_parts, f"{key}, row long, part int, text string, ids binary")
    grouped = parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.collect_list(F.struct("part", "text", "ids")).alias("parts"))
    return short.unionByName(grouped.select("doc_id", "parts").mapInArrow(join, f"{key}, ids binary"))


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded_docs`` (doc_id, ids) with ``decoded``, the text of the ids, special tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_path)
        for batch in slices(batches):
            texts = [tokenizer.decode(np.frombuffer(x.as_buffer() or b"", "<u4").tolist(), skip_special_tokens=False) for x in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    columns = encoded_docs.select("doc_id", "ids")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
