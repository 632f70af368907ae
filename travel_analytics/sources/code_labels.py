"""Code lists: the code-to-label tables that decode raw arrival records.

The code-list file is a text file of sections such as::

    value i94cntyl
       101 = 'NORTHLAND'
       102 = 'SOUTHLAND' ;

Extraction rules (they decide which codes exist, so they are kept exactly):

* a section starts at the first case-sensitive occurrence of its name anywhere in
  the file and ends at the next ``;`` after it, even one inside quotes;
* the rest of the line holding the name is skipped;
* every apostrophe is deleted, also inside labels;
* a line counts only when it holds exactly one ``=``; code and label are the two
  sides, stripped of white space (tabs included);
* when a code repeats within a section, the later line wins.

The extraction runs as Spark jobs over the lines, keyed by line number: two
small global aggregates find each section's first and last line, and one pass
cuts the lines into entries. Nothing but the per-section bounds (a handful of
numbers) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_analytics.functions.conversions import strip_whitespace

# Names of the five code lists the arrival records need, as they appear in the file:
# residence and citizenship countries, ports of entry, travel modes, states, visa categories.
SECTIONS = ("i94cntyl", "i94prtl", "i94model", "i94addrl", "I94VISA")

CODE_LABELS_SCHEMA = "section string, code string, label string"


class CodeListError(ValueError):
    """The code-list file lacks a section or the ';' that closes it."""


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text code-list file as ``(line_no, text)`` rows.

    ``line_no`` follows the file order; it is increasing but not necessarily
    contiguous, which is all the extraction needs.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("text")
    )


def _section_starts(lines: DataFrame, sections: Sequence[str]) -> dict[str, tuple[int, int]]:
    """First (line_no, 1-based position) at which each section name occurs."""
    aggs = [
        F.min(
            F.when(F.instr("text", name) > 0, F.struct(F.col("line_no"), F.instr("text", name).alias("pos")))
        ).alias(f"s{i}")
        for i, name in enumerate(sections)
    ]
    row = lines.agg(*aggs).first()
    starts = {}
    for i, name in enumerate(sections):
        hit = row[f"s{i}"]
        if hit is None:
            raise CodeListError(f"code list section {name!r} not found")
        starts[name] = (hit["line_no"], hit["pos"])
    return starts


def _section_ends(
    lines: DataFrame, starts: dict[str, tuple[int, int]], sections: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """(line_no, 1-based position) of the first ';' at or after each section's name."""
    aggs = []
    for i, name in enumerate(sections):
        line_no, pos = starts[name]
        same_line = F.locate(";", F.col("text"), pos)
        later = F.instr("text", ";")
        hit = (
            F.when((F.col("line_no") == line_no) & (same_line > 0), F.struct(F.col("line_no"), same_line.alias("pos")))
            .when((F.col("line_no") > line_no) & (later > 0), F.struct(F.col("line_no"), later.alias("pos")))
        )
        aggs.append(F.min(hit).alias(f"e{i}"))
    row = lines.where(F.col("line_no") >= min(s[0] for s in starts.values())).agg(*aggs).first()
    ends = {}
    for i, name in enumerate(sections):
        hit = row[f"e{i}"]
        if hit is None:
            raise CodeListError(f"code list section {name!r} has no closing ';'")
        ends[name] = (hit["line_no"], hit["pos"])
    return ends


def extract_code_labels(lines: DataFrame, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """Extract ``(section, code, label)`` rows, one per section and code.

    ``lines`` holds the file as ``(line_no, text)``. Raises CodeListError when a
    section name or its closing ';' is missing.
    """
    lines = lines.select(F.col("line_no").cast("long").alias("line_no"), F.col("text").cast("string").alias("text"))
    starts = _section_starts(lines, sections)
    ends = _section_ends(lines, starts, sections)

    # Each line becomes one body per section it lies in: whole lines strictly
    # inside the section, and the part before ';' on the closing line.
    bodies = []
    for name in sections:
        first, _ = starts[name]
        last, end_pos = ends[name]
        if last == first:
            continue
        body = F.when((F.col("line_no") > first) & (F.col("line_no") < last), F.col("text")).when(
            F.col("line_no") == last, F.substring(F.col("text"), 1, end_pos - 1)
        )
        bodies.append(F.struct(F.lit(name).alias("section"), body.alias("body")))
    if not bodies:
        return lines.sparkSession.createDataFrame([], CODE_LABELS_SCHEMA)

    low = min(starts[n][0] for n in sections)
    high = max(ends[n][0] for n in sections)
    entries = (
        lines.where(F.col("line_no").between(low, high))
        .select("line_no", F.explode(F.array(*bodies)).alias("e"))
        .where(F.col("e.body").isNotNull())
        .select(
            "line_no",
            F.col("e.section").alias("section"),
            F.split(F.regexp_replace("e.body", "'", ""), "=", -1).alias("parts"),
        )
        .where(F.size("parts") == 2)
        .select(
            "section",
            "line_no",
            strip_whitespace(F.col("parts")[0]).alias("code"),
            strip_whitespace(F.col("parts")[1]).alias("label"),
        )
    )
    return entries.groupBy("section", "code").agg(F.max_by("label", "line_no").alias("label"))


def section_lookup(labels: DataFrame, section: str, code: str = "code", label: str = "label") -> DataFrame:
    """The ``(code, label)`` pairs of one section, renamed as asked."""
    return labels.where(F.col("section") == section).select(F.col("code").alias(code), F.col("label").alias(label))
