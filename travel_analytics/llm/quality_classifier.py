"""Score text quality with a small convolutional network over raw bytes, in numpy.

Every byte has a learned vector; learned filters slide over the whole document. It
is cut into chunks that overlap by a filter's width, each filter keeps its strongest
response per chunk (max-pooling), and the mean and the maximum over all chunks are
combined into one probability. Cost grows with the text's length only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.llm.held_out import sample_per_class
from travel_analytics.llm.text_arrays import blocks, utf8

WIDTH, DEPTH, FILTERS, CHUNK = 6, 4, 16, 128
#: The fit takes about so many labelled documents of each class, or as many as have this many bytes together.
FIT_ROWS, FIT_BYTES = 1500, 24 << 20
EPOCHS, BATCH, RATE = 8, 32, 0.01
CHUNKS_AT_ONCE = 256


@dataclass
class Network:
    """Byte vectors (byte 0 pads and stays zero), filters, and the weights of pooled responses."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @staticmethod
    def fresh(seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)
        vectors = draw.normal(0, 1, (256, DEPTH)).astype(np.float32)
        vectors[0] = 0
        filters = draw.normal(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)).astype(np.float32)
        return Network(vectors, filters, np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.weights, self.offset]


def chunked(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts padded with zeros to whole chunks, and the first chunk of each text."""
    length = np.diff(starts)
    chunks = (length + WIDTH - 1 + CHUNK - 1) // CHUNK
    first = np.concatenate([[0], np.cumsum(chunks)])
    out = np.zeros(first[-1] * CHUNK + WIDTH - 1, np.uint8)
    for text, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
        out[first[text] * CHUNK : first[text] * CHUNK + b - a] = data[a:b]
    return out, first


def patches(net: Network, padded: np.ndarray) -> np.ndarray:
    """What the filters see at each position: the vectors of WIDTH bytes in a row."""
    flat = net.vectors[padded].reshape(-1)
    n = len(padded) - WIDTH + 1
    view = np.lib.stride_tricks.as_strided(flat, (n, WIDTH * DEPTH), (DEPTH * flat.itemsize, flat.itemsize))
    return np.ascontiguousarray(view)


def pooled(net: Network, padded: np.ndarray) -> np.ndarray:
    """Each filter's strongest response in each chunk."""
    out = []
    for a in range(0, len(padded) - WIDTH + 1, CHUNKS_AT_ONCE * CHUNK):
        response = patches(net, padded[a : a + CHUNKS_AT_ONCE * CHUNK + WIDTH - 1]) @ net.filters
        out.append(response.reshape(-1, CHUNK, FILTERS).max(1))
    return np.maximum(np.concatenate(out) + net.bias, 0)


def combined(chunks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and maximum over the chunks of each text."""
    mean = np.add.reduceat(chunks, first[:-1]) / np.diff(first)[:, None]
    return np.hstack([mean, np.maximum.reduceat(chunks, first[:-1])])


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def scores(net: Network, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = [np.zeros(0)]
    for a, b in blocks(starts):
        padded, first = chunked(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        out.append(probability(combined(pooled(net, padded), first).astype(np.float64) @ net.weights + net.offset))
    return np.concatenate(out)


def gradients(net: Network, data: np.ndarray, starts: np.ndarray, label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Of the weighted log loss; only each chunk's strongest position passes it back to a filter.

    Responses are made for some chunks at a time, so long texts take little more memory than their bytes.
    """
    padded, first = chunked(data, starts)
    best, strongest = [], []
    for a in range(0, len(padded) - WIDTH + 1, CHUNKS_AT_ONCE * CHUNK):
        response = (patches(net, padded[a : a + CHUNKS_AT_ONCE * CHUNK + WIDTH - 1]) @ net.filters).reshape(-1, CHUNK, FILTERS)
        best.append(response.argmax(1))
        strongest.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0])
    best, chunks = np.concatenate(best), np.maximum(np.concatenate(strongest) + net.bias, 0)
    features = combined(chunks, first)
    error = ((probability(features @ net.weights + net.offset) - label) * weight / len(label)).astype(np.float32)
    back = error[:, None] * net.weights
    text = np.repeat(np.arange(len(label)), np.diff(first))
    top = chunks == features[text, FILTERS:]
    back = (back[:, :FILTERS] / np.diff(first)[:, None])[text] + top * back[text, FILTERS:]
    back = np.where(chunks > 0, back, 0)
    place = best + np.arange(len(best))[:, None] * CHUNK
    filters, vectors = np.zeros_like(net.filters), np.zeros_like(net.vectors)
    for k in range(FILTERS):
        seen = net.vectors[padded[place[:, k, None] + np.arange(WIDTH)]].reshape(-1, WIDTH * DEPTH)
        filters[:, k] = seen.T @ back[:, k]
        for p in range(WIDTH):
            np.add.at(vectors, padded[place[:, k] + p], back[:, k, None] * net.filters[p * DEPTH : (p + 1) * DEPTH, k])
    vectors[0] = 0
    return [vectors, filters, back.sum(0), features.T @ error, error.sum(keepdims=True)]


def fit(texts: list[bytes], label: np.ndarray, weight: np.ndarray, seed: int = 7) -> Network:
    """Train with Adam in small batches. Without texts, or with one class, scores stay near that class's share."""
    net, draw = Network.fresh(seed), np.random.default_rng(seed)
    if not texts:
        return net
    share = np.clip(np.average(label, weights=weight), 0.01, 0.99)
    net.offset[:] = np.log(share / (1 - share))
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step = 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(texts))
        for a in range(0, len(order), BATCH):
            some = order[a : a + BATCH]
            joined = np.frombuffer(b"".join(texts[i] for i in some), np.uint8)
            starts = np.concatenate([[0], np.cumsum([len(texts[i]) for i in some])])
            step += 1
            rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, (m, v) in zip(net.parameters(), gradients(net, joined, starts, label[some], weight[some]), state, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


def train(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Network:
    """Fit on about ``rows`` documents of each class of ``labels`` (doc_id, quality 0 or 1).

    Null labels are ignored. Classes count as often as they do among all labels. Texts of
    any length take part; when they are long, fewer of them do, but at least one of each class.
    Without any labelled document nothing is learned, and every score is 0.5.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1) and doc_id is not null")
    some, counts = sample_per_class(known, "quality", rows)
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")).join(F.broadcast(some), "doc_id")
    sizes = sizes.groupBy("doc_id", "quality").agg(F.sum("bytes").alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")) - F.col("bytes")
    # About ``rows`` sizes of each class at most.
    chosen = sizes.withColumn("before", before).where(F.col("before") < FIT_BYTES).select("doc_id", "quality")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: r["doc_id"])
        label = np.array([r["quality"] for r in rows], np.float32)
        taken = {k: max(1, int((label == k).sum())) for k in counts}
        weight = np.array([counts[r["quality"]] / taken[r["quality"]] for r in rows], np.float32)
        net = fit([(r["text"] or "").encode() for r in rows], label, weight / weight.mean() if len(weight) else weight)
        yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in net.parameters()], pa.binary()), pa.array(range(len(net.parameters())))], names=["values", "place"])

    # The sample is bounded, so one task can hold it; the driver gets the weights only.
    learned = sorted(sample.repartition(1).mapInArrow(learn, "values binary, place long").collect(), key=lambda r: r["place"])
    if not learned:
        return Network.fresh()
    shapes = [p.shape for p in Network.fresh().parameters()]
    return Network(*(np.frombuffer(r["values"], np.float32).reshape(shape) for r, shape in zip(learned, shapes, strict=True)))


def score(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with ``quality_score``: the probability, 0 to 1, that a text is of good quality.

    Every row is scored over its whole text; null and empty texts get one score. All
    other columns stay as they are; an own ``quality_score`` column is replaced.
    """
    docs = docs.drop("quality_score")
    kind = docs.select("*", F.lit(0.0).alias("quality_score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("quality_score", pa.array(scores(net, *utf8(batch.column("text"))), pa.float64()))

    return docs.mapInArrow(run, kind)
