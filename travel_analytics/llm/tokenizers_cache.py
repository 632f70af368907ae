"""Tokenizer files on the workers, and words whose tokens they know already.

A tokenizer that drops white space encodes each word on its own, so a text's tokens
are those of its words in a row. Words recur: of many texts at once only the distinct
words are looked up, and a worker keeps what it has encoded from one task to the next.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A worker keeps the words used since it last had so many, and those of the time before.
WORDS_KEPT = 100_000
LONGEST_WORD_KEPT = 64
TEXT_AT_ONCE = 1 << 20
#: Bytes of text whose distinct words are looked up together.
BYTES_AT_ONCE = 1 << 23
#: Words encoded as one text, and such texts encoded together.
WORDS_AT_ONCE, GROUPS_AT_ONCE = 64, 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load(path: str):
    """The tokenizer of a .json file, read once per worker, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids(tokenizer, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def splits_words(path: str) -> bool:
    """Whether white space only separates words: it has no tokens and changes none beside it."""
    one, two, both, wide = ids(load(path), ["ab", "cd.", "ab cd.", "\n ab\t\r\n\v\f  cd. "])
    return both == one + two == wide


def ids_of_words(tokenizer, words: list[str]) -> Iterator[bytes]:
    """The token ids of each word, for a tokenizer that ``splits_words``.

    Some words at a time are encoded as one text, which costs about half as much as one
    by one; each token's place in that text tells its word.
    """
    groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
    for i in range(0, len(groups), GROUPS_AT_ONCE):
        some = groups[i : i + GROUPS_AT_ONCE]
        for group, found in zip(some, tokenizer.encode_batch([" ".join(g) for g in some], add_special_tokens=False), strict=True):
            begins = np.cumsum([0, *(len(w) + 1 for w in group)])
            tokens = as_bytes(found.ids)
            cuts = (4 * np.searchsorted([begin for begin, _ in found.offsets], begins)).tolist()
            yield from (tokens[a:b] for a, b in zip(cuts, cuts[1:], strict=False))


def portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in lists of about a million characters, so that little is held at once."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= TEXT_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def sized_slices(batches: Iterable[pa.RecordBatch], size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about ``size`` bytes of ``text``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def words(texts: pa.Array) -> pa.ListArray:
    """Each text's stretches between blanks, tabs and line breaks; some may be empty."""
    return pc.ascii_split_whitespace(texts)


class KnownWords:
    """Words and their token ids (little-endian unsigned 32-bit integers), for one tokenizer."""

    def __init__(self, path: str):
        self.path, self.lately, self.before = path, {}, {}

    def look_up(self, words: list[str], first: Mapping[str, bytes]) -> list[bytes]:
        """The ids of each of the distinct ``words``: from ``first``, as kept, or encoded now."""
        found = {w: first.get(w) or self.lately.get(w) or self.before.get(w) for w in words}
        missing = [w for w, x in found.items() if x is None]
        found.update(zip(missing, ids_of_words(load(self.path), missing), strict=True))
        self.lately.update((w, x) for w, x in found.items() if len(w) <= LONGEST_WORD_KEPT and w not in first)
        if len(self.lately) > WORDS_KEPT:
            self.lately, self.before = {}, self.lately
        return list(found.values())

    def of_texts(self, texts: pa.Array, first: Mapping[str, bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Where the words of each text begin among all words, the number of each word, and the ids by that number."""
        split = words(texts)
        each = split.values.dictionary_encode()
        return split.offsets.to_numpy(), each.indices.to_numpy(), self.look_up(each.dictionary.to_numpy(zero_copy_only=False).tolist(), first)


@lru_cache(maxsize=2)
def known_words(path: str) -> KnownWords:
    """The words that this worker knows, whichever task it met them in."""
    return KnownWords(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in small pieces, so that results are passed on early."""
    for batch in batches:
        for a in range(0, batch.num_rows, rows):
            yield batch.slice(a, rows)


def as_bytes(tokens: list[int]) -> bytes:
    return np.array(tokens, "<u4").tobytes()
