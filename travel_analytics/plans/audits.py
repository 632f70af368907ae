"""Audits of raw inputs and built tables: keys, completeness, codes and validity.

These report problems instead of failing on them. Lookups against the code
lists and the airline directory are aggregated first and then joined, so a join
sees one row per distinct value rather than one per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_analytics.functions import conversions as cv
from travel_analytics.operators import quality
from travel_analytics.operators.lookup import bounded_broadcast
from travel_analytics.plans.arrivals import FACT_COLUMNS, decode_records, labels_fit_broadcast
from travel_analytics.plans.temperatures import strict_date
from travel_analytics.plans.tourism import DEFAULT_VISA
from travel_analytics.sources.code_labels import section_lookup

# The monthly record files of a load, in month order.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
MONTHLY_FILE_PATTERN = "i94_{mon}16_sub.sas7bdat"


def monthly_file_names(pattern: str = MONTHLY_FILE_PATTERN) -> list[str]:
    return [pattern.format(mon=m) for m in MONTH_ABBREVIATIONS]


def file_month(src_file: Column | str, pattern: str = MONTHLY_FILE_PATTERN) -> Column:
    """Month number 1-12 of a monthly file name, NULL for any other name."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    names = F.array(*[F.lit(n) for n in monthly_file_names(pattern)])
    pos = F.array_position(names, c).cast("int")
    return F.when(pos > 0, pos)


def _rows() -> Column:
    return F.count(F.lit(1))


def fact_duplicate_ids(fact: DataFrame) -> DataFrame:
    """Ids of the arrivals fact held by two or more rows."""
    return quality.duplicate_keys(fact, ["id"])


def temperature_duplicate_keys(temperatures: DataFrame) -> DataFrame:
    """(year, month, City) keys of the temperature table held by two or more rows."""
    return quality.duplicate_keys(temperatures, ["year", "month", "City"])


def airline_code_conflicts(directory: DataFrame) -> DataFrame:
    """Carrier codes held by more than one airline, with how many of them are active."""
    return (
        directory.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(_rows().alias("airlines"), F.count_if(F.col("active") == "Y").alias("active_airlines"))
        .where(F.col("airlines") >= 2)
    )


def address_missing_rate(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Records lacking a contact address before and after the port-state fallback."""
    recs = decode_records(raw, labels, broadcast=labels_fit_broadcast(labels))
    after = cv.fill_from("address_label", "port_state")
    out = recs.agg(
        _rows().alias("records"),
        F.count_if(F.col("i94addr").isNull()).alias("missing_before"),
        F.count_if(after.isNull()).alias("missing_after"),
    )
    return out.select(
        "records",
        "missing_before",
        "missing_after",
        F.when(F.col("records") > 0, F.col("missing_before") / F.col("records")).alias("rate_before"),
        F.when(F.col("records") > 0, F.col("missing_after") / F.col("records")).alias("rate_after"),
    )


def fact_null_profile(fact: DataFrame) -> DataFrame:
    """Missing values per fact column, from one aggregate over the fact."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls"))
        for c in FACT_COLUMNS
    ]
    return (
        fact.agg(_rows().alias("rows"), F.array(*entries).alias("cols"))
        .select("rows", F.inline("cols"))
        .select(
            "column_name",
            "rows",
            "nulls",
            F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("null_share"),
        )
    )


# Raw fields decoded by a code list: (field, section, whether it is a numeric code).
CODED_FIELDS = (
    ("i94res", "i94cntyl", True),
    ("i94cit", "i94cntyl", True),
    ("i94mode", "i94model", True),
    ("i94visa", "I94VISA", True),
    ("i94port", "i94prtl", False),
    ("i94addr", "i94addrl", False),
)


def unmapped_codes_report(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Raw codes no code list can decode, per field, with how often each occurs."""
    entries = [
        F.struct(
            F.lit(field).alias("field"),
            F.lit(section).alias("section"),
            (cv.to_code(field) if numeric else F.col(field).cast("string")).alias("code"),
        )
        for field, section, numeric in CODED_FIELDS
    ]
    codes = (
        raw.where(F.col("cicid").isNotNull())
        .select(F.inline(F.array(*entries)))
        .where(F.col("code").isNotNull())
        .groupBy("field", "section", "code")
        .agg(_rows().alias("occurrences"))
    )
    known = bounded_broadcast(labels.select("section", "code"))
    return codes.join(known, ["section", "code"], "left_anti").select("field", "code", "occurrences")


def unknown_carriers(fact: DataFrame, directory: DataFrame, visa: str = DEFAULT_VISA) -> DataFrame:
    """Carrier codes on arrival records with no airline in the directory, with arrivals and tourists."""
    carriers = (
        fact.where(F.col("airline").isNotNull())
        .groupBy("airline")
        .agg(_rows().alias("arrivals"), F.count_if(F.col("visa") == visa).alias("tourists"))
    )
    codes = bounded_broadcast(directory.where(F.col("code").isNotNull()).select(F.col("code").alias("airline")).distinct())
    return carriers.join(codes, "airline", "left_anti")


def late_file_records(raw: DataFrame) -> DataFrame:
    """Records whose arrival month lies before the month of the file carrying them."""
    arrival = cv.day_number_to_date("arrdate")
    file_year, file_month_no = cv.to_int("i94yr"), cv.to_int("i94mon")
    arrival_index = F.year(arrival) * 12 + F.month(arrival)
    file_index = file_year * 12 + file_month_no
    return (
        raw.where(F.col("cicid").isNotNull() & F.col("arrdate").isNotNull())
        .where(file_month_no.between(1, 12) & (arrival_index < file_index))
        .groupBy("src_file", F.year(arrival).alias("arrival_year"), F.month(arrival).alias("arrival_month"))
        .agg(_rows().alias("records"))
    )


def cross_file_repeated_ids(raw: DataFrame) -> DataFrame:
    """Record ids found in more than one file, with their first and last file.

    Files follow one another by month; those with other names come after the monthly
    ones, by name. Each task gathers an id's different files before the one shuffle.
    """
    place = F.struct(F.coalesce(file_month("src_file"), F.lit(13)).alias("month"), "src_file")
    return (
        raw.where(F.col("cicid").isNotNull())
        .select("cicid", F.when(F.col("src_file").isNotNull(), place).alias("file"))
        .groupBy("cicid")
        .agg(F.array_sort(F.collect_set("file")).alias("found"), _rows().alias("rows"))
        .where(F.size("found") >= 2)
        .select(
            "cicid",
            F.size("found").cast("long").alias("files"),
            "rows",
            F.element_at("found", 1)["src_file"].alias("first_file"),
            F.element_at("found", -1)["src_file"].alias("last_file"),
        )
    )


def monthly_file_completeness(raw: DataFrame) -> DataFrame:
    """Each expected monthly file with its row count, NULL ids and presence."""
    spark = raw.sparkSession
    expected = spark.createDataFrame(
        [(name, i + 1) for i, name in enumerate(monthly_file_names())], "src_file string, month int"
    )
    sizes = raw.groupBy("src_file").agg(
        _rows().alias("rows"), F.count_if(F.col("cicid").isNull()).alias("null_ids")
    )
    return (
        expected.join(sizes, "src_file", "left")
        .select(
            "src_file",
            "month",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("null_ids", F.lit(0)).alias("null_ids"),
        )
        .withColumn("present", F.col("rows") > 0)
    )


def city_name_collisions(raw_temperatures: DataFrame) -> DataFrame:
    """City names that stand for two or more distinct places (coordinate pairs)."""
    country = F.lower(cv.strip_whitespace("Country"))
    return (
        raw_temperatures.where(F.col("City").isNotNull())
        .groupBy("City")
        .agg(
            F.count_distinct(F.struct("Latitude", "Longitude")).alias("places"),
            F.count_distinct(country).alias("countries"),
        )
        .where(F.col("places") >= 2)
    )


def temperature_csv_quarantine(raw_temperatures: DataFrame) -> DataFrame:
    """Raw temperature rows whose date cannot be read, with the reason."""
    dt = F.col("dt").cast("string")
    return raw_temperatures.where(strict_date(dt).isNull()).select(
        dt.alias("dt"),
        "City",
        "Country",
        F.when(dt.isNull(), "missing_date").otherwise("bad_date").alias("reason"),
    )


def validation_rules(known_port: Column, known_state: Column) -> list[tuple[str, Column]]:
    """Validity rules for raw arrival records, as (name, condition that breaks it)."""
    arrival = cv.day_number_to_date("arrdate")
    departure = cv.day_number_to_date("depdate")
    month = F.col("i94mon")
    return [
        ("null_id", F.col("cicid").isNull()),
        ("month_range", ~month.isin(*range(1, 13))),
        (
            "late_arrival",
            arrival.isNotNull()
            & ((F.year(arrival) != F.col("i94yr")) | (F.month(arrival) != month)),
        ),
        ("no_arrival", F.col("arrdate").isNull()),
        ("departure_before_arrival", F.col("depdate") < F.col("arrdate")),
        (
            "date_range",
            (F.col("arrdate").isNotNull() & arrival.isNull()) | (F.col("depdate").isNotNull() & departure.isNull()),
        ),
        ("age_range", (F.col("i94bir") < 0) | (F.col("i94bir") > 120)),
        ("unknown_port", F.col("i94port").isNotNull() & ~known_port),
        ("unknown_state", F.col("i94addr").isNotNull() & ~known_state),
    ]


def raw_arrivals_validation(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per raw record and validity rule it breaks: (cicid, src_file, rule)."""
    ports = bounded_broadcast(
        section_lookup(labels, "i94prtl").select(F.col("code").alias("_port"), F.lit(True).alias("_port_known"))
    )
    states = bounded_broadcast(
        section_lookup(labels, "i94addrl").select(F.col("code").alias("_state"), F.lit(True).alias("_state_known"))
    )
    flagged = raw.join(ports, raw["i94port"] == ports["_port"], "left").join(
        states, raw["i94addr"] == states["_state"], "left"
    )
    rules = validation_rules(F.col("_port_known").isNotNull(), F.col("_state_known").isNotNull())
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return flagged.select("cicid", "src_file", F.explode(F.array_compact(broken)).alias("rule"))


def departure_match_audit(raw: DataFrame) -> DataFrame:
    """Per monthly file, how the departure match flag agrees with the departure date.

    ``matflag`` is 'M' when arrival and departure records were matched; a flag
    without a departure date, or a departure date without the flag, marks a
    record whose departure side needs review.
    """
    matched = F.col("matflag") == "M"
    departed = F.col("depdate").isNotNull()
    return (
        raw.where(F.col("cicid").isNotNull())
        .groupBy("src_file")
        .agg(
            _rows().alias("records"),
            F.count_if(matched).alias("matched"),
            F.count_if(departed).alias("departed"),
            F.count_if(matched & ~departed).alias("matched_without_departure"),
            F.count_if(departed & F.coalesce(~matched, F.lit(True))).alias("departed_without_match"),
        )
    )
