"""Group near-duplicate texts with ProbMinHash sketches, banding and exact verification.

A text is a set of five-word shingles whose weights grow slowly with their number, so
that the estimate stays close to the plain similarity that is verified. Every shingle
arrives at the registers as a Poisson process with its weight as the rate; a register
keeps the shingle that reaches it first. Shingles that can no longer be first anywhere
stop early. Two registers agree with the probability Jaccard similarity of the texts.

Texts whose registers agree over a whole band are candidates. Each band compares its
members with a few leaders, so pairs grow with the band and not with its square, and
links found this way join most groups. Texts in bands that still hold several groups
then meet by their rarest shingles, which finds every link between those groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.stages import stored
from travel_analytics.llm.text_arrays import blocks, mix, utf8, window_fingerprints, word_fingerprints

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_ROWS = 40, 8
REGISTERS = BANDS * BAND_ROWS
#: Members that every other one of a band is compared with.
LEADERS = 4
#: Pairs are verified when their registers suggest at least this part of the wanted similarity.
MARGIN = 0.8


def weighted_shingles(words: np.ndarray, starts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of each distinct shingle; a text of fewer words is one shingle of all its words."""
    length = np.diff(starts)
    shingle = window_fingerprints(words, size)
    text = np.searchsorted(starts, np.arange(len(shingle)), "right") - 1
    inside = np.arange(len(shingle)) + size <= starts[text + 1]
    short = np.flatnonzero((length > 0) & (length < size))
    whole = [window_fingerprints(words[starts[t] : starts[t + 1]], int(length[t]))[0] for t in short]
    text, shingle = np.concatenate([text[inside], short]), mix(np.concatenate([shingle[inside], np.array(whole, np.uint64)]))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    first = np.flatnonzero(new)
    return text[first], shingle[first], np.diff(np.append(first, len(text)))


def first_arrivals(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """The shingle that reaches each register of each text first (texts x registers)."""
    best = np.full(texts * registers, np.inf)
    owner = np.zeros(texts * registers, np.uint64)
    time, turn = np.zeros(len(text)), 0
    while len(text):
        turn += 1
        chance = mix(shingle + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        time = time - np.log((np.right_shift(chance, np.uint64(20)) + np.uint64(1)) * 2.0**-44) / weight
        slot = text * registers + ((chance & np.uint64(0xFFFFF)) * np.uint64(registers) >> np.uint64(20)).astype(np.int64)
        np.minimum.at(best, slot, time)
        won = best[slot] == time
        owner[slot[won]] = shingle[won]
        active = time < best.reshape(texts, registers).max(1)[text]
        text, shingle, weight, time = text[active], shingle[active], weight[active], time[active]
    return owner.reshape(texts, registers)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc, doc_id, text): doc, doc_id, same (equal for equal weighted shingles), bands, bits (one per register), shingles (sorted 32-bit fingerprints).

    Texts without words have NULL in all but the first two.
    """
    names = ["doc", "doc_id", "same", "bands", "bits", "shingles"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            for a, b in blocks(starts):
                words, at = word_fingerprints(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                text, shingle, count = weighted_shingles(words, at)
                there, text = np.unique(text, return_inverse=True)
                ids = batch.select(["doc", "doc_id"]).slice(a, b - a)
                wordless = ids.take(pa.array(np.setdiff1d(np.arange(b - a), there)))
                yield pa.RecordBatch.from_arrays([*wordless.columns, *(pa.nulls(len(wordless), t) for t in types[2:])], names=names)
                if not len(there):
                    continue
                first = np.append(np.searchsorted(text, np.arange(len(there))), len(text))
                owner = first_arrivals(text, shingle, 1 + np.log(count) / 10, len(there)).reshape(len(there), BANDS, BAND_ROWS)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(there), BANDS))
                for k in range(BAND_ROWS):
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + owner[:, :, k])
                same = np.add.reduceat(mix(shingle + count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first[:-1])
                short = (shingle >> np.uint64(32)).astype("<u4")
                bits = np.packbits(((owner.reshape(len(there), -1) >> np.uint64(13)) & np.uint64(1)).astype(np.uint8), axis=1)
                columns = [
                    *ids.take(pa.array(there)).columns,
                    pa.array(same.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(there) + 1, dtype=np.int32) * BANDS, pa.array(band.reshape(-1).view(np.int64))),
                    pa.ListArray.from_arrays(np.arange(len(there) + 1, dtype=np.int32) * (REGISTERS // 64), pa.array(bits.view(np.int64).reshape(-1))),
                    pa.array([short[x:y].tobytes() for x, y in zip(first, first[1:], strict=False)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, "doc long, doc_id long, same long, bands array<long>, bits array<long>, shingles binary")


def plausible(x: Column, y: Column, least: float) -> Column:
    """Whether so many bits agree as texts of MARGIN times this similarity have; others agree in half of them."""
    apart = sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(REGISTERS // 64)), F.lit(0))
    return apart <= REGISTERS * (1 - MARGIN * least) / 2


def similar(pairs: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least this Jaccard similarity."""
    left = shingles.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    right = shingles.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), "<u4") for v in (x, y))
                both = len(np.intersect1d(x, y)) if min(len(x), len(y)) >= least * max(len(x), len(y)) else 0
                keep.append(both >= least * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (doc, group) after joining the groups that ``links`` (a, b) connect; a group is named by its least doc.

    Names spread along the links, and every round also follows the names' own names,
    so chains of links take few rounds.
    """
    ends = groups.select(F.col("doc").alias("a"), F.col("group").alias("x"))
    others = groups.select(F.col("doc").alias("b"), F.col("group").alias("y"))
    edges = links.join(ends, "a").join(others, "b").where("x <> y").select("x", "y")
    edges = stored(edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y"))).distinct())
    names = edges.groupBy("x").agg(F.least("x", F.min("y")).alias("name"))
    while True:
        renamed = names.select(F.col("x").alias("y"), F.col("name").alias("near"))
        heard = edges.join(renamed, "y").groupBy("x").agg(F.min("near").alias("near"))
        closer = names.join(heard, "x").select("x", F.col("name").alias("old"), F.least("name", "near").alias("name"))
        further = names.select(F.col("x").alias("name"), F.col("name").alias("next"))
        step = stored(closer.join(further, "name").select("x", "old", F.least("name", "next").alias("name")))
        names = step.select("x", "name")
        if step.where("name <> old").isEmpty():
            break
    names = names.select(F.col("x").alias("group"), "name")
    return stored(groups.join(names, "group", "left").select("doc", F.coalesce("name", "group").alias("group")))


def leaders(rows: DataFrame) -> DataFrame:
    """Per band of ``rows`` (band, doc, bits) with several texts: the first one in each of LEADERS orders.

    All bands share the orders, so texts that share many bands meet few different leaders.
    """
    first = F.array(*(F.min(F.struct(F.xxhash64("doc", F.lit(k)).alias("order"), "doc", "bits")) for k in range(LEADERS)))
    return rows.groupBy("band").agg(F.array_distinct(F.transform(first, lambda x: F.struct(x["doc"].alias("doc"), x["bits"].alias("bits")))).alias("leaders"))


def meetings(rows: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of a leader and a member of its band that may be similar, each once."""

    def worth(x: Column) -> Column:
        both_lead = F.array_contains("leaders.doc", F.col("doc"))
        return (x["doc"] != F.col("doc")) & (~both_lead | (x["doc"] < F.col("doc"))) & plausible(F.col("bits"), x["bits"], least)

    met = rows.join(leaders(rows), "band").select("doc", F.transform(F.filter("leaders", worth), lambda x: x["doc"]).alias("met")).where(F.size("met") > 0)
    # A text has at most BANDS * LEADERS leaders.
    return met.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met")).select(F.explode("met").alias("a"), F.col("doc").alias("b"))


def rarest_shingles(texts: DataFrame, least: float) -> DataFrame:
    """(shingle, doc, group, size, place, leads) of the shingles by which ``texts`` (doc, group, shingles) can meet.

    All shingles are ordered from the rarest to the most frequent one. The first shingle
    that two similar texts share lies so early in that order that enough others can
    follow: in any text among its ``(1 - least)`` part, and in the smaller text of a pair
    already among a part about half as long, which ``leads`` marks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array([len(x.as_buffer()) // 4 for x in batch.column("shingles")], np.int64)
            found = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), "<u4").astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.repeat(batch.column("doc").to_numpy(), size))], names=["shingle", "doc"])

    held = texts.select("doc", "shingles").mapInArrow(run, "shingle long, doc long")
    frequent = held.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    # A text's shingles that no other one has come first; their number is what the others leave of its size.
    shared = held.join(frequent, "shingle").groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
    size = (F.octet_length("shingles") / 4).cast("int")
    placed = texts.select("doc", "group", size.alias("size")).join(shared, "doc")
    within = placed.withColumn("alone", F.col("size") - F.size("shared")).withColumn("last", F.col("size") - F.ceil(F.col("size") * least - 1e-9).cast("int"))
    within = within.withColumn("shared", F.slice("shared", 1, F.greatest(F.col("last") - F.col("alone") + 1, F.lit(0)))).select("doc", "group", "size", "alone", F.posexplode("shared").alias("turn", "met"))
    place = F.col("alone") + F.col("turn")
    leads = place <= F.col("size") - F.ceil(F.col("size") * (2 * least / (1 + least)) - 1e-9)
    return within.select(F.col("met.shingle").alias("shingle"), "doc", "group", "size", place.alias("place"), leads.alias("leads"))


def prefix_pairs(texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of different groups among which are all that are similar; ``texts`` has doc, group and shingles.

    Texts meet by their rarest shingles. Groups meet first: members of one group that
    share a shingle are never paired with each other, however many they are.
    """
    rows = rarest_shingles(texts, least)
    mixed = rows.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("leads").alias("leads")).where("low < high and leads").select("shingle")
    rows = stored(rows.join(mixed, "shingle").withColumn("rest", F.col("size") - F.col("place")))

    def possible(size_a: str, size_b: str, rest_a: str, rest_b: str, most_a: str) -> Column:
        """Whether texts of these sizes, with so many shingles left, can be similar."""
        needed = least / (1 + least) * (F.col(size_a) + F.col(size_b)) - 1e-9
        return (F.least(rest_a, rest_b) >= needed) & (F.col(most_a) >= least * F.col(size_b) - 1e-9)

    def side(texts: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The texts of one side of all pairs, and for each of their groups the bounds that its texts keep."""
        texts = texts.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("doc", "group", "size", "rest")))
        bounds = (f(f"{c}_{name}").alias(f"{b}_{name}") for f, c, b in ((F.min, "size", "least"), (F.max, "size", "most"), (F.max, "rest", "rest")))
        return texts, texts.groupBy("shingle", f"group_{name}").agg(*bounds)

    (smaller, groups_a), (larger, groups_b) = side(rows.where("leads"), "a"), side(rows, "b")
    groups = groups_a.join(groups_b, "shingle").where((F.col("group_a") != F.col("group_b")) & (F.col("least_a") <= F.col("most_b")) & possible("least_a", "least_b", "rest_a", "rest_b", "most_a"))
    groups = groups.select("shingle", "group_a", "group_b")
    met = smaller.join(groups, ["shingle", "group_a"]).join(larger, ["shingle", "group_b"])
    in_order = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("doc_a") < F.col("doc_b")))
    return met.where(in_order & possible("size_a", "size_b", "rest_a", "rest_b", "size_a")).select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and group_id, the least doc_id of its near-duplicate group.

    Texts are linked when the Jaccard similarity of their five-word shingles is at
    least ``least``; groups are the connected texts. Words are separated by ASCII white
    space and compared unchanged. Texts without words (null, empty, blank) are alone in
    their group. Rows that repeat a doc_id are texts of their own. Rows without a doc_id
    take no part and get a null group. Other columns are left out.
    """
    doc_id = F.col("doc_id").cast("long")
    # Rows are numbered and stored, so that repeated ids stay apart in the joins below.
    numbered = docs.select(F.monotonically_increasing_id().alias("doc"), doc_id.alias("doc_id"), F.when(doc_id.isNotNull(), F.col("text")).alias("text"))
    sketch = stored(sketches(numbered))
    # Stored, so that Spark can split the join of a text with very many copies.
    copies = stored(sketch.where("same is not null").groupBy("same").agg(F.min("doc").alias("first"), F.min("doc_id").alias("name")))
    texts = sketch.join(copies.select(F.col("first").alias("doc")), "doc", "left_semi")
    rows = texts.select("doc", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    rows = stored(rows.join(shared, "band").join(texts.select("doc", "bits"), "doc"))
    shingles = stored(texts.join(rows.select("doc").distinct(), "doc", "left_semi").select("doc", "shingles"))
    groups = merged(shingles.select("doc", F.col("doc").alias("group")), stored(similar(meetings(rows, least), shingles, least)))
    # Only texts of bands that still hold several groups can have a link that no leader showed.
    placed = rows.select("band", "doc").join(groups, "doc")
    mixed = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("band")
    open_texts = stored(groups.join(placed.join(mixed, "band").select("doc").distinct(), "doc").join(shingles, "doc"))
    groups = merged(groups, stored(similar(prefix_pairs(open_texts, least), open_texts, least)))
    classes = copies.join(groups.withColumnRenamed("doc", "first"), "first", "left").select("same", "name", F.coalesce("group", "first").alias("group"))
    named = stored(classes.join(classes.groupBy("group").agg(F.min("name").alias("group_id")), "group").select("same", "group_id"))
    return sketch.select("doc_id", "same").join(named, "same", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
