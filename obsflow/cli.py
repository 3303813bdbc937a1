"""Command line: run one layer with table names given as arguments.

    python -m obsflow.cli --layer poll --locations /tables/locations --base-url https://... --run-id 7 \
        --responses /landing/responses --raw-table weather_raw --failures /landing/failures
    python -m obsflow.cli --layer raw --responses /landing/responses --raw-table weather_raw \
        --failures /landing/failures
    python -m obsflow.cli --layer curated --raw-table weather_raw --curated-table weather_curated
    python -m obsflow.cli --layer summary --curated-table weather_curated \
        --summary-table daily_summary --staging /shared/staging

Tables are catalog tables; ``--*-location`` registers a table at a folder when it is
not in the catalog yet. Prints the step's row counts as JSON.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from obsflow.plans import layers
from obsflow.schemas import LOCATIONS, RESPONSES
from obsflow.session import configure, shared_dir
from obsflow.sources import tables
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT

LAYERS = ("poll", "raw", "curated", "summary")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="obsflow", description="Run one layer of the weather tables.")
    p.add_argument("--layer", required=True, choices=LAYERS)
    p.add_argument("--responses", help="folder of landed responses (raw layer), or where to land them (poll layer)")
    p.add_argument("--failures", help="folder for failed responses (raw layer)")
    p.add_argument("--source", default=layers.DEFAULT_SOURCE, help="ingestion source label (raw layer)")
    p.add_argument("--raw-table")
    p.add_argument("--raw-location")
    p.add_argument("--curated-table")
    p.add_argument("--curated-location")
    p.add_argument("--summary-table")
    p.add_argument("--summary-location")
    p.add_argument("--staging", help="folder for staged rewrites (summary layer)")
    p.add_argument("--locations", help="folder of places to ask (poll layer)")
    p.add_argument("--base-url", help="address of the weather service (poll layer)")
    p.add_argument("--run-id", type=int, help="number of this poll, a new one for each (poll layer)")
    return p


def _require(args, *names):
    missing = [n for n in names if getattr(args, n) is None]
    if missing:
        raise SystemExit(f"--layer {args.layer} needs: " + ", ".join("--" + n.replace("_", "-") for n in missing))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"obsflow-{args.layer}").getOrCreate()
    configure(spark)
    if args.layer == "poll":
        _require(args, "locations", "base_url", "run_id", "responses", "failures", "raw_table")
        tables.create_table(spark, args.raw_table, RAW_LAYOUT, args.raw_location)
        report = layers.poll_into_raw(spark, spark.read.schema(LOCATIONS).parquet(args.locations), args.base_url,
                                      args.run_id, args.responses, args.raw_table, args.failures, args.source)
    elif args.layer == "raw":
        _require(args, "responses", "failures", "raw_table")
        tables.create_table(spark, args.raw_table, RAW_LAYOUT, args.raw_location)
        responses = spark.read.schema(RESPONSES).parquet(args.responses)
        report = layers.ingest_raw(spark, responses, args.raw_table, args.failures, args.source)
    elif args.layer == "curated":
        _require(args, "raw_table", "curated_table")
        if args.raw_location:
            tables.create_table(spark, args.raw_table, RAW_LAYOUT, args.raw_location)
        report = layers.curate_incremental(spark, args.raw_table, args.curated_table,
                                           curated_location=args.curated_location)
    else:
        _require(args, "curated_table", "summary_table")
        if args.curated_location:
            tables.create_table(spark, args.curated_table, CURATED_LAYOUT, args.curated_location)
        staging = args.staging or f"{shared_dir(spark)}/obsflow-staging"
        report = layers.refresh_summary(spark, args.curated_table, args.summary_table, staging,
                                        summary_location=args.summary_location)
    out = report.as_dict()
    print(json.dumps(out, default=str))
    return out


if __name__ == "__main__":
    main()
