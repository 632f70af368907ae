"""Text columns of Arrow batches as numpy arrays of bytes, words and fingerprints.

A batch's texts lie one after another in one UTF-8 buffer; ``starts`` holds where
each begins, with the end of the last one appended. Fingerprints are polynomials
modulo 2**64 over random symbol values, so those of any stretch come from two
prefix sums, and equal stretches have equal fingerprints wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C17)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS, INVERSES = powers(BASE, 2 * BLOCK), powers(BASE_INVERSE, 2 * BLOCK)


def power(base: np.uint64, exponent: int) -> np.uint64:
    return np.uint64(pow(int(base), exponent, 2**64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, starts) of a string or binary column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def word_fingerprints(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint per word (run of bytes other than ASCII white space), and where each text's words start."""
    ends_here = np.zeros(len(data) + 1, bool)
    ends_here[starts] = True
    at, begins, finishes, scale = [], [], [], []
    total = np.uint64(0)
    for a in range(0, len(data), BLOCK):
        b = min(a + BLOCK, len(data))
        inside = np.zeros(b - a + 2, bool)
        inside[1:-1] = ~SEPARATOR[data[a:b]]
        inside[0] = a > 0 and not SEPARATOR[data[a - 1]]
        inside[-1] = b < len(data) and not SEPARATOR[data[b]]
        sums = np.empty(b - a + 1, np.uint64)
        sums[0] = total
        np.cumsum(BYTE_VALUES[data[a:b]] * POWERS[: b - a], out=sums[1:])
        sums[1:] *= power(BASE, a)
        sums[1:] += total
        total = sums[-1]
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | ends_here[a:b]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | ends_here[a + 1 : b + 1]))
        at.append(first + a)
        begins.append(sums[first])
        scale.append(INVERSES[first] * power(BASE_INVERSE, a))
        finishes.append(sums[last + 1])
    if not at:
        return np.zeros(0, np.uint64), np.zeros_like(starts)
    words = mix((np.concatenate(finishes) - np.concatenate(begins)) * np.concatenate(scale))
    return words, np.searchsorted(np.concatenate(at), starts)


def window_fingerprints(values: np.ndarray, width: int) -> np.ndarray:
    """The fingerprint of ``values[i : i + width]`` for each i, by doubling the length."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    done, out, step, size = 0, None, values, 1
    while True:
        if width & size:
            n = len(values) - done - size + 1
            out = step[:n].copy() if out is None else out[:n] + step[done : done + n] * power(BASE, done)
            done += size
        if done == width:
            return out
        step = step[: len(step) - size] + step[size:] * power(BASE, size)
        size *= 2


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of ``x[i : i + width]`` for each i."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def blocks(starts: np.ndarray, most: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together; a longer text has a range of its own."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, last
        first = last
