"""Find benchmark questions in training texts, also with other numbers, names or units.

Words become a template: numbers, units of measure and names (words with a capital
inside a sentence) turn into typed placeholders, all others lose case and punctuation. Template windows of texts and
questions meet in a hash join. Along one alignment each value that a question has in a
placeholder must always stand for the same value of the text; an alignment that mixes
them up is a chance match of templates and does not count.

A capital at the start of a sentence may belong to a name or to any other word, so
windows with one have a second template, in which that word is a name. A window is found
by either template; by the second one only if its values agree with all the others.

Questions that have no such window, since they are short, hold little but numbers or are
written without blanks, are looked for as a whole: every stretch of a text with as many
tokens meets them in a hash join, too.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from travel_analytics.llm.stages import stored
from travel_analytics.llm.text_arrays import mix, window_fingerprints
from travel_analytics.llm.tokenizers_cache import portions, slices

WINDOW, LITERALS, COVERAGE = 5, 3, 0.8
#: Units of measure, singular and plural.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds"
    " ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months"
    " year years cent cents dollar dollars euro euros percent degree degrees".split()
)
#: Templates of the placeholders; those of literal words are larger. The two lowest bits of a
#: word's entry say whether it has a capital like a name's, and whether it ends a sentence.
NUMBER, NAME, UNIT = 4, 8, 12
CAPITAL, ENDS = 1, 2
#: The filter that texts are tried against before the join has a fixed size, whatever the benchmark's.
FILTER_BITS = 22
#: For whole questions: ASCII words and numbers are tokens, and so is every other character but white space.
TOKEN = re.compile(r"[0-9a-z]+|[^\s0-9a-z]")
KIND = "id long, window long, place long, slots array<string>, named boolean"


class Templates(dict):
    """Word to its template with the two marks; 0 for words without letters or digits."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        core = word.strip(string.punctuation)
        lower = core.lower()
        if not core.isalpha() and any(map(str.isdigit, core)):
            value = NUMBER
        elif lower in UNITS:
            value = UNIT
        elif core.isalpha() or any(map(str.isalpha, core)):
            value = (xxh3_64_intdigest(lower) | 1 << 63) & ~3
            value |= CAPITAL if core[0].isupper() and not core.isupper() else 0
        else:
            value = 0
        if value and word[-1] in ".!?:":
            value |= ENDS
        self[word] = value
        return value

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Templates of a text's words: capitals at the start of a sentence make no names in the first, and do in the second."""
        value = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        starts = np.ones(len(value), bool)
        starts[1:] = (value[:-1] & np.uint64(ENDS)) > 0
        capital, value = (value & np.uint64(CAPITAL)) > 0, value & ~np.uint64(3)
        return np.where(capital & ~starts, np.uint64(NAME), value), np.where(capital, np.uint64(NAME), value)


def filter_places(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return windows >> np.uint64(64 - FILTER_BITS), windows & np.uint64((1 << FILTER_BITS) - 1)


def template_windows(rows: DataFrame, wanted=None) -> DataFrame:
    """``KIND`` rows of (id, text): each window of WINDOW template words with enough literal ones, and its placeholders' values.

    A window with a capital at the start of a sentence comes again as ``named``, with that word as a name.
    With ``wanted``, a broadcast filter, only windows that it may hold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in slices(batches):
            done = 0
            for some in portions(t.as_py() or "" for t in batch.column("text")):
                ids = batch.column("id").slice(done, len(some))
                done += len(some)
                out = [[], [], [], [], []]
                for key, text in zip(ids, some, strict=True):
                    words = text.split()
                    plain, named = templates.of(words)
                    there = np.flatnonzero(plain)
                    if len(there) < WINDOW:
                        continue
                    plain, named = plain[there], named[there]
                    literal = np.concatenate([[0], np.cumsum(plain > UNIT)])
                    enough = literal[WINDOW:] - literal[:-WINDOW] >= LITERALS
                    differs = np.concatenate([[0], np.cumsum(plain != named)])
                    differs = differs[WINDOW:] > differs[:-WINDOW]
                    for value, keep in ((plain, enough), (named, enough & differs)):
                        window = mix(window_fingerprints(mix(value), WINDOW))
                        if wanted is not None:
                            a, b = filter_places(window)
                            keep = keep & wanted.value[a] & wanted.value[b]
                        for i in np.flatnonzero(keep):
                            slots = [words[there[j]].strip(string.punctuation).lower() for j in range(i, i + WINDOW) if value[j] <= UNIT]
                            for column, x in zip(out, (key.as_py(), int(window[i].view(np.int64)), int(i), slots, value is named), strict=True):
                                column.append(x)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, types, strict=True)], names=["id", "window", "place", "slots", "named"])

    return rows.mapInArrow(run, KIND)


def whole_stretches(rows: DataFrame, sizes: list[int] | None = None, wanted=None) -> DataFrame:
    """(id, whole, size): a fingerprint of all tokens of each text, or with ``sizes`` of every stretch of so many tokens that ``wanted`` may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = [[], [], []]
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                values = np.array([xxh3_64_intdigest(t) for t in TOKEN.findall(text.as_py().lower())], np.uint64)
                for size in sizes if wanted else [len(values)]:
                    if not 0 < size <= len(values):
                        continue
                    found = np.unique(mix(window_fingerprints(values, size)))
                    if wanted:
                        x, y = filter_places(found)
                        found = found[wanted.value[x] & wanted.value[y]]
                    for column, values_here in zip(out, ([key] * len(found), found.view(np.int64).tolist(), [size] * len(found)), strict=True):
                        column += values_here
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.int64(), pa.int32()), strict=True)], names=["id", "whole", "size"])

    return rows.mapInArrow(run, "id long, whole long, size int")


def may_hold(fingerprints: DataFrame):
    """A broadcast filter of fixed size that holds all of ``fingerprints`` (one column)."""
    (name,) = fingerprints.columns
    bits = F.array(F.shiftrightunsigned(name, 64 - FILTER_BITS), F.col(name).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))
    wanted = np.zeros(1 << FILTER_BITS, bool)
    # At most 2 ** FILTER_BITS distinct numbers, however large the benchmark.
    wanted[[r.bit for r in fingerprints.select(F.explode(bits).alias("bit")).distinct().collect()]] = True
    return fingerprints.sparkSession.sparkContext.broadcast(wanted)


def find_whole(texts: DataFrame, questions: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage) of each of the ``questions`` (id, text) that a text holds as a whole, whatever its case and white space."""
    asked = whole_stretches(questions)
    sizes = [r["size"] for r in asked.select("size").distinct().collect()]
    found = whole_stretches(texts, sizes, may_hold(asked.select("whole"))).withColumnRenamed("id", "doc_id")
    return found.join(asked.withColumnRenamed("id", "item_id"), ["whole", "size"]).select("doc_id", "item_id", F.lit(1.0).alias("coverage")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per text and question found in it: doc_id, item_id, coverage.

    ``coverage`` is the share of the question's windows that the text holds, at least
    the given one. ``docs`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are left out. Null ids and texts take no part, and neither do empty questions.
    Questions with fewer than WINDOW words, or without a window of LITERALS literal words,
    are found only as they are written, whole. Repeated rows of one id count as one text.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("id"), "text")
    questions = stored(template_windows(items))
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    found = template_windows(texts, may_hold(questions.select("window"))).withColumnsRenamed({"id": "doc_id", "slots": "values", "named": "text_named"})
    asked = questions.select(F.col("id").alias("item_id"), "window", F.col("place").alias("item_place"), "slots", "named")
    size = asked.groupBy("item_id").agg(F.countDistinct("item_place").alias("windows"))
    matches = found.join(asked, "window").withColumn("shift", F.col("place") - F.col("item_place"))
    window = F.struct(F.col("item_place").alias("place"), (F.col("named") | F.col("text_named")).alias("named"), F.arrays_zip("slots", "values").alias("pairs"))
    aligned = matches.groupBy("doc_id", "item_id", "shift").agg(F.collect_set(window).alias("met"))
    plain = F.filter("met", lambda w: ~w["named"])
    aligned = aligned.withColumn("sure", F.array_distinct(F.flatten(plain["pairs"]))).withColumn("pairs", F.array_distinct(F.flatten("met.pairs")))
    consistent = aligned.where(F.size("sure") == F.size(F.array_distinct(F.col("sure.slots"))))
    mixed = F.filter("pairs", lambda p: F.exists("pairs", lambda q: (q["slots"] == p["slots"]) & (q["values"] != p["values"])))
    consistent = consistent.withColumn("mixed", mixed["slots"])
    held = F.filter("met", lambda w: ~w["named"] | ~F.arrays_overlap(w["pairs"]["slots"], F.col("mixed")))
    places = consistent.select("doc_id", "item_id", held["place"].alias("places"))
    covered = places.groupBy("doc_id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
    share = covered.join(size, "item_id").select("doc_id", "item_id", (F.col("found") / F.col("windows")).alias("coverage"))
    leaks = share.where(F.col("coverage") >= coverage)
    others = stored(items.where(F.trim("text") != "").join(questions.select("id").distinct(), "id", "left_anti"))
    return leaks if others.isEmpty() else leaks.unionByName(find_whole(texts, others))


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark question; rows without a doc_id stay."""
    return docs.join(find_leaks(docs, benchmark, coverage).select("doc_id").distinct(), "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
