"""Command-line entry point for the load jobs.

    python -m travel_analytics star_schema_build <input_dir> <output_dir>
    spark-submit --py-files travel_analytics.zip travel_analytics/__main__.py arrivals_etl <input_dir> <output_dir>

Jobs: import_files (original files to raw tables), arrivals_etl, temperature_etl, airline_load, star_schema_build. The session
comes from the launcher (master, resources and spark.checkpoint.dir included).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from travel_analytics.plans import imports, jobs


def import_files(spark: SparkSession, input_dir: str, output_dir: str) -> list[jobs.WriteResult]:
    imports.import_files(spark, input_dir, output_dir)
    return []


JOBS = {
    "import_files": import_files,
    "arrivals_etl": lambda s, i, o: [jobs.arrivals_etl(s, i, o)[1]],
    "temperature_etl": lambda s, i, o: [jobs.temperature_etl(s, i, o)[1]],
    "airline_load": lambda s, i, o: [jobs.airline_load(s, i, o)[1]],
    "star_schema_build": jobs.star_schema_build,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="travel_analytics", description="Build and check the travel star schema.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_dir", help="folder holding the raw Parquet tables")
    parser.add_argument("output_dir", help="folder to write the checked tables into")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"travel_analytics {args.job}").getOrCreate()
    for written in JOBS[args.job](spark, args.input_dir, args.output_dir):
        print(f"{written.target}\t{written.rows}\t{written.path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
