"""The arrivals fact: one row per raw admission record, decoded and cleaned.

Columns, in order::

    id, year, month, port_city, port_state, model, address, resident, age,
    gender, visa, airline, day_stayed, arrival_date, departure_date

The plan is a filter, six broadcast hash joins against the code lists and one
projection. It has no shuffle, so it streams through the scan at any input size
and splits into as many tasks as the input has file splits. Port labels are
split into city and state once on the code list, not per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.functions import conversions as cv
from travel_analytics.operators.lookup import MAX_BROADCAST_ROWS, decode_codes, decode_numeric_codes, one_row_per_key
from travel_analytics.sources.code_labels import section_lookup

# Raw columns the fact is built from.
RAW_COLUMNS = (
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "depdate",
    "i94mode", "i94addr", "i94bir", "i94visa", "gender", "airline",
)

FACT_COLUMNS = (
    "id", "year", "month", "port_city", "port_state", "model", "address", "resident", "age",
    "gender", "visa", "airline", "day_stayed", "arrival_date", "departure_date",
)

FACT_SCHEMA = (
    "id int, year int, month int, port_city string, port_state string, model string, "
    "address string, resident string, age int, gender string, visa string, airline string, "
    "day_stayed int, arrival_date date, departure_date date"
)


def labels_fit_broadcast(labels: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether the code lists are small enough to broadcast to every task."""
    return labels.limit(max_rows + 1).count() <= max_rows


def port_book(labels: DataFrame) -> DataFrame:
    """Port codes with their city and decoded state, worked out once on the code list.

    The port label is split here, on a few hundred code-list rows, instead of on
    every record: ``port_city`` is the label up to its first comma and
    ``port_state`` the stripped second field decoded as a state.
    """
    ports = section_lookup(labels, "i94prtl", code="port_code", label="port_label")
    states = section_lookup(labels, "i94addrl", code="state_code", label="state_name")
    parts = ports.select(
        "port_code",
        "port_label",
        cv.port_city(F.col("port_label")).alias("port_city"),
        cv.port_state(F.col("port_label")).alias("state_code"),
    )
    return parts.join(states, "state_code", "left").select(
        "port_code", "port_label", "port_city", F.coalesce("state_name", "state_code").alias("port_state")
    )


def decode_records(raw: DataFrame, labels: DataFrame, *, broadcast: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw records with their decoded fields, before the fact's final projection.

    Adds ``resident``, ``model``, ``visa``, ``port_label`` (the decoded port),
    ``port_city``, ``port_state`` (the port label's state part, decoded) and
    ``address_label`` (the decoded address, before the fallback). ``keep`` names
    raw columns to carry along.

    Mapped ports take city and state from ``port_book``; only a raw port code
    missing from the code list is split per record, and only then is its state
    part looked up.
    """
    carried = [c for c in keep if c not in RAW_COLUMNS]
    recs = raw.where(F.col("cicid").isNotNull()).select(*RAW_COLUMNS, *carried)
    book = port_book(labels).toDF("__port_code", "__port_label", "__port_city", "__port_state")
    book = one_row_per_key(book, "__port_code", broadcast=broadcast)
    recs = recs.join(book, recs["i94port"] == book["__port_code"], "left")
    mapped = F.col("__port_code").isNotNull()
    unmapped_state = F.when(~mapped, cv.port_state(F.col("i94port")))
    numeric = [
        ("i94cntyl", cv.to_int("i94res"), "resident"),
        ("i94model", cv.to_int("i94mode"), "model"),
        ("I94VISA", cv.to_int("i94visa"), "visa"),
    ]
    joined, decoded = decode_numeric_codes(recs, numeric, labels, broadcast=broadcast)
    text = [
        ("i94addrl", F.col("i94addr"), "address_label"),
        ("i94addrl", unmapped_state, "unmapped_state"),
    ]
    joined, decoded_text = decode_codes(joined, text, labels, broadcast=broadcast)
    decoded.update(decoded_text)
    return joined.select(
        *RAW_COLUMNS,
        *carried,
        decoded["resident"].alias("resident"),
        decoded["model"].alias("model"),
        decoded["visa"].alias("visa"),
        F.when(mapped, F.col("__port_label")).otherwise(F.col("i94port")).alias("port_label"),
        F.when(mapped, F.col("__port_city")).otherwise(cv.port_city(F.col("i94port"))).alias("port_city"),
        F.when(mapped, F.col("__port_state")).otherwise(decoded["unmapped_state"]).alias("port_state"),
        decoded["address_label"].alias("address_label"),
    )


def fact_projection(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact's 15 columns (plus ``keep``) from decoded records."""
    return recs.select(
        cv.to_int("cicid").alias("id"),
        cv.to_int("i94yr").alias("year"),
        cv.to_int("i94mon").alias("month"),
        F.col("port_city"),
        F.col("port_state"),
        F.col("model"),
        cv.fill_from("address_label", "port_state").alias("address"),
        F.col("resident"),
        cv.to_int("i94bir").alias("age"),
        F.col("gender").cast("string"),
        F.col("visa"),
        F.col("airline").cast("string"),
        cv.days_stayed("arrdate", "depdate").alias("day_stayed"),
        cv.day_number_to_date("arrdate").alias("arrival_date"),
        cv.day_number_to_date("depdate").alias("departure_date"),
        *keep,
    )


def build_arrivals(raw: DataFrame, labels: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Build the 15-column arrivals fact from raw records and the code lists.

    Rows with a NULL ``cicid`` are dropped; every other row, repeats included,
    gives one fact row. ``keep`` appends raw columns (such as ``src_file``) after
    the fact columns, for jobs that track where a row came from.
    """
    recs = decode_records(raw, labels, broadcast=labels_fit_broadcast(labels), keep=keep)
    return fact_projection(recs, keep)


def fact_ids(raw: DataFrame) -> DataFrame:
    """The fact's ``id`` column alone, one row per fact row.

    The fact keeps exactly the raw rows with a record id and decoding never adds
    or drops rows, so checks on ids and row counts can read this projection: a
    scan of one column, without the code-list joins.
    """
    return raw.where(F.col("cicid").isNotNull()).select(cv.to_int("cicid").alias("id"))
