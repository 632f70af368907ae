"""Ready-to-run queries over a data directory of raw inputs.

Every function takes a SparkSession and the directory holding the raw Parquet
tables (``arrival_records``, ``label_lines``, ``city_temperatures``,
``airline_directory``), builds the tables it needs from them and returns the
result as a DataFrame. Jobs that write output put it in a fresh folder under
the cluster's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_analytics.functions.conversions import register_sql_functions
from travel_analytics.operators.lookup import bounded_broadcast
from travel_analytics.operators.quality import violations_table
from travel_analytics.operators.staging import scratch_path
from travel_analytics.plans import airlines as air
from travel_analytics.plans import admissions, approximate, audits, climate, jobs, profiles, tourism
from travel_analytics.plans.arrivals import build_arrivals, fact_ids
from travel_analytics.plans.temperatures import build_temperatures
from travel_analytics.sources import tables
from travel_analytics.sources.code_labels import extract_code_labels


def arrivals_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrivals fact built from the raw records and the staged code lists."""
    return build_arrivals(tables.arrival_records(spark, data_dir), jobs.load_code_labels(spark, data_dir))


def us_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The US temperature table since 2000."""
    return build_temperatures(tables.city_temperatures(spark, data_dir))


def airlines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.airline_dimension(tables.airline_directory(spark, data_dir))


# ---- Questions the star schema was built for -------------------------------------------


def top_airlines_by_port_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.top_airlines_by_port_state(arrivals_fact(spark, data_dir), airlines_table(spark, data_dir))


def top_origins_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.top_origins_by_address(arrivals_fact(spark, data_dir))


def top_origins_by_port_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.top_origins_by_port_state(arrivals_fact(spark, data_dir))


def city_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.city_monthly_temperature(us_temperatures(spark, data_dir))


def tourists_vs_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.tourists_vs_temperature(arrivals_fact(spark, data_dir), us_temperatures(spark, data_dir))


def route_gap_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.route_gap_by_country(arrivals_fact(spark, data_dir))


def indirect_arrivals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.indirect_arrivals_by_country(arrivals_fact(spark, data_dir))


def route_gap_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.route_gap_all_states(arrivals_fact(spark, data_dir))


def top_airlines_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.top_airlines_per_state(arrivals_fact(spark, data_dir))


def top_origins_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.top_origins_per_state(arrivals_fact(spark, data_dir))


def route_demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.route_demand_ranking(arrivals_fact(spark, data_dir))


def top_carrier_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism.top_carrier_per_country(arrivals_fact(spark, data_dir))


# ---- Airline dimension ------------------------------------------------------------------


def fact_airline_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.fact_airline_enriched(arrivals_fact(spark, data_dir), tables.airline_directory(spark, data_dir))


def airline_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.airline_share_by_state(arrivals_fact(spark, data_dir), tables.airline_directory(spark, data_dir))


def new_route_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.new_route_candidates(arrivals_fact(spark, data_dir), tables.airline_directory(spark, data_dir))


def unknown_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unknown_carriers(arrivals_fact(spark, data_dir), tables.airline_directory(spark, data_dir))


def airline_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.airline_code_conflicts(tables.airline_directory(spark, data_dir))


# ---- Profiles of the fact ---------------------------------------------------------------


def arrivals_by_month_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.arrivals_by_month_mode(arrivals_fact(spark, data_dir))


def monthly_tourists_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_tourists_by_state(arrivals_fact(spark, data_dir))


def month_over_month_change_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.month_over_month_change_by_state(arrivals_fact(spark, data_dir))


def cumulative_tourists_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cumulative_tourists_by_state(arrivals_fact(spark, data_dir))


def entry_to_address_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.entry_to_address_flows(arrivals_fact(spark, data_dir))


def daily_arrivals_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.daily_arrivals_by_port(arrivals_fact(spark, data_dir))


def peak_day_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.peak_day_per_port(arrivals_fact(spark, data_dir))


def top_ports_by_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_ports_by_arrivals(arrivals_fact(spark, data_dir))


def arrivals_cube_month_visa_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.arrivals_cube_month_visa_mode(arrivals_fact(spark, data_dir))


def resident_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.resident_month_pivot(arrivals_fact(spark, data_dir))


def weekday_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekday_arrival_profile(arrivals_fact(spark, data_dir))


def stay_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.stay_length_histogram(arrivals_fact(spark, data_dir))


def stay_length_stats_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.stay_length_stats_by_visa(arrivals_fact(spark, data_dir))


def stay_by_destination_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.stay_by_destination_state(arrivals_fact(spark, data_dir))


def age_band_profile_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.age_band_profile_by_country(arrivals_fact(spark, data_dir))


def gender_share_by_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.gender_share_by_resident(arrivals_fact(spark, data_dir))


def open_stays_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.open_stays_by_country(arrivals_fact(spark, data_dir))


def stay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.stay_anomalies(arrivals_fact(spark, data_dir))


# ---- Estimates --------------------------------------------------------------------------


def approx_distinct_residents_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_residents_per_port(arrivals_fact(spark, data_dir))


def approx_stay_quantiles_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_stay_quantiles_by_visa(arrivals_fact(spark, data_dir))


def approx_heavy_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_heavy_origins(arrivals_fact(spark, data_dir))


# ---- Audits -----------------------------------------------------------------------------


def fact_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.fact_duplicate_ids(fact_ids(tables.arrival_records(spark, data_dir)))


def temperature_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.temperature_duplicate_keys(us_temperatures(spark, data_dir))


def address_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.address_missing_rate(tables.arrival_records(spark, data_dir), jobs.load_code_labels(spark, data_dir))


def fact_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.fact_null_profile(arrivals_fact(spark, data_dir))


def unmapped_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unmapped_codes_report(tables.arrival_records(spark, data_dir), jobs.load_code_labels(spark, data_dir))


def late_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_file_records(tables.arrival_records(spark, data_dir))


def cross_file_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.cross_file_repeated_ids(tables.arrival_records(spark, data_dir))


def monthly_file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.monthly_file_completeness(tables.arrival_records(spark, data_dir))


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.city_name_collisions(tables.city_temperatures(spark, data_dir))


def fact_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-write checks of both ETL jobs as violation counts and pass flags.

    The arrivals checks read only the fact's ids, which come straight from the
    raw record ids; see ``plans.arrivals.fact_ids``.
    """
    ids = fact_ids(tables.arrival_records(spark, data_dir))
    temps = us_temperatures(spark, data_dir)
    arrival_gates = violations_table(ids, "arrivals", jobs.arrival_checks())
    temperature_gates = violations_table(temps, "temperatures", jobs.temperature_checks())
    return arrival_gates.unionByName(temperature_gates)


def raw_arrivals_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows breaking validity rules; written apart, the raw input untouched."""
    out = scratch_path(spark, "raw_arrivals_validation")
    found = audits.raw_arrivals_validation(
        tables.arrival_records(spark, data_dir), jobs.load_code_labels(spark, data_dir)
    )
    found.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def temperature_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside raw temperature rows with unreadable dates; written apart from the loaded table."""
    out = scratch_path(spark, "temperature_csv_quarantine")
    audits.temperature_csv_quarantine(tables.city_temperatures(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---- Climate ----------------------------------------------------------------------------


def city_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.city_climatology(us_temperatures(spark, data_dir))


def city_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.city_yearly_mean(us_temperatures(spark, data_dir))


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_anomaly(us_temperatures(spark, data_dir))


def warmest_month_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.warmest_month_per_city(us_temperatures(spark, data_dir))


def temperature_rolling_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_rolling_12m(us_temperatures(spark, data_dir))


def temperature_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_coverage_gaps(us_temperatures(spark, data_dir))


def port_temperature_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.port_temperature_at_arrival(arrivals_fact(spark, data_dir), us_temperatures(spark, data_dir))


def tourists_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.tourists_temperature_correlation(arrivals_fact(spark, data_dir), us_temperatures(spark, data_dir))


def temperature_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_effect_regression(arrivals_fact(spark, data_dir), us_temperatures(spark, data_dir))


# ---- Loads and writes -------------------------------------------------------------------


def code_labels_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_code_labels(tables.label_lines(spark, data_dir))


def airline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "airline_load")
    jobs.airline_load(spark, data_dir, out)
    return spark.read.parquet(f"{out}/airlines")


def arrivals_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, _ = jobs.arrivals_etl(spark, data_dir, scratch_path(spark, "arrivals_etl"))
    return fact


def temperature_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    temps, _ = jobs.temperature_etl(spark, data_dir, scratch_path(spark, "temperature_etl"))
    return temps


def temperature_sorted_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The US temperature table written and returned in (month, City) order."""
    out = scratch_path(spark, "temperature_sorted_output")
    temps = us_temperatures(spark, data_dir)
    jobs.write_sorted_temperatures(temps, out)
    return spark.read.parquet(out).orderBy(F.asc("month"), F.asc_nulls_first("City"))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    written = jobs.star_schema_build(spark, data_dir, scratch_path(spark, "star_schema_build"))
    return spark.createDataFrame([(w.target, w.rows) for w in written], "target string, rows bigint")


def arrivals_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "arrivals_partitioned_write")
    jobs.write_partitioned_by_month(arrivals_fact(spark, data_dir), out)
    return jobs.read_fact_table(spark, out)


def arrivals_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.arrivals_month_replace(spark, data_dir, scratch_path(spark, "arrivals_month_replace"))


def fact_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.fact_upsert_latest(spark, data_dir, scratch_path(spark, "fact_upsert_latest"))


def sas_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records converted by the three SQL functions, called by name."""
    date_fn, city_fn, state_fn = register_sql_functions(spark)
    raw = tables.arrival_records(spark, data_dir).where(F.col("cicid").isNotNull())
    ports = jobs.load_code_labels(spark, data_dir).where(F.col("section") == "i94prtl")
    port = F.coalesce(F.col("label"), F.col("i94port"))
    ports = bounded_broadcast(ports)
    joined = raw.join(ports, raw["i94port"] == ports["code"], "left").select(
        "cicid", "arrdate", "depdate", port.alias("port")
    )
    return joined.selectExpr(
        "cicid",
        f"{date_fn}(arrdate) AS arrival_date",
        f"{date_fn}(depdate) AS departure_date",
        f"{city_fn}(port) AS port_city",
        f"{state_fn}(port) AS port_state_code",
    )


# ---- Admission terms --------------------------------------------------------------------


def visa_class_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = admissions.fact_with_admission(tables.arrival_records(spark, data_dir), jobs.load_code_labels(spark, data_dir))
    return admissions.visa_class_mix_by_country(fact)


def admitted_until_overstays(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = admissions.fact_with_admission(tables.arrival_records(spark, data_dir), jobs.load_code_labels(spark, data_dir))
    return admissions.admitted_until_overstays(fact)


def departure_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.departure_match_audit(tables.arrival_records(spark, data_dir))
