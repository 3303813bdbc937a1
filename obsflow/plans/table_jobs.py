"""Jobs that write: each seeds its own tables from the input folder's snapshots, runs a
layer step on them and returns the resulting table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.curate import unprocessed_rows
from obsflow.operators.quality import split_invalid
from obsflow.plans import archive, layers, repairs
from obsflow.plans.relabel import LOCATIONS_LAYOUT, unify_labels
from obsflow.plans.workspace import Workspace
from obsflow.schemas import CURATED, RAW
from obsflow.sources import tables
from obsflow.sources.folder import read
from obsflow.sources.responses import decode_bodies, dedup_responses, is_success
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT

RAW_OUTPUT = [f.name for f in RAW.fields]
# Body fields beyond the declared ones; a table that never met one lacks its column.
LATER_FIELDS = ["elevation_source", "notice"]


def raw_output(df: DataFrame) -> DataFrame:
    """The declared raw columns and the later body fields, NULL where the table lacks them."""
    return df.select(*RAW_OUTPUT, *[
        F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in LATER_FIELDS])


def run_ingest_raw(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "ingest")
    raw = ws.table("raw", RAW_LAYOUT, read(spark, root, "weather_raw"))
    report = layers.ingest_raw(spark, read(spark, root, "responses"), raw, ws.path("failures"))
    print(report.as_dict())
    return raw_output(tables.read_table(spark, raw, RAW_LAYOUT))


def run_curate_incremental(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "curate")
    raw = ws.view("raw", read(spark, root, "weather_raw"))
    cur = ws.table("curated", CURATED_LAYOUT, read(spark, root, "weather_curated"))
    report = layers.curate_incremental(spark, raw, cur)
    print(report.as_dict())
    return tables.read_table(spark, cur, CURATED_LAYOUT).select(*[f.name for f in CURATED.fields])


def run_refresh_summary(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "refresh")
    cur = ws.view("curated", read(spark, root, "weather_curated"))
    summ = ws.table("summary", SUMMARY_LAYOUT, read(spark, root, "daily_summary"))
    layers.refresh_summary(spark, cur, summ, ws.path("staging"))
    return tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns)


def run_backfill_summary(spark: SparkSession, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    ws = Workspace(spark, "backfill")
    cur = ws.view("curated", read(spark, root, "weather_curated"))
    summ = ws.table("summary", SUMMARY_LAYOUT, read(spark, root, "daily_summary"))
    layers.backfill_summary(spark, cur, summ, ws.path("staging"), dates=dates)
    return tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns)


def run_top_up_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored summary up to date from partial figures kept by curated data file;
    ``updated`` marks the rows that this run wrote."""
    ws = Workspace(spark, "top-up")
    cur = ws.table("curated", CURATED_LAYOUT, read(spark, root, "weather_curated"))
    summ = ws.table("summary", SUMMARY_LAYOUT, read(spark, root, "daily_summary"))
    stamp = layers.run_start()
    layers.top_up_summary(spark, cur, summ, ws.path("staging"), stamp)
    updated = F.col("gold_processed_timestamp") == F.lit(stamp).cast("timestamp")
    return tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns[:-1], updated.alias("updated"))


def run_summary_backfill_report(spark: SparkSession, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """How many city-days a backfill of the stored summary changes, adds and leaves alone."""
    ws = Workspace(spark, "backfill-report")
    cur = ws.view("curated", read(spark, root, "weather_curated"))
    summ = ws.table("summary", SUMMARY_LAYOUT, read(spark, root, "daily_summary"))
    layers.backfill_summary(spark, cur, summ, ws.path("staging"), dates=dates, report_path=ws.path("report"))
    return spark.read.parquet(ws.path("report"))


def run_archive_raw(spark: SparkSession, root: str, keep_days: int = 30) -> DataFrame:
    """Move old curated rows out of raw; returns all rows with where they lie now."""
    ws = Workspace(spark, "archive")
    raw = ws.table("raw", RAW_LAYOUT, read(spark, root, "weather_raw"))
    cur = ws.view("curated", read(spark, root, "weather_curated"))
    report = archive.archive_raw(spark, raw, cur, ws.path("archive"), ws.path("staging"), keep_days)
    print(report.as_dict())
    return archive.raw_with_archive(spark, raw, ws.path("archive")).select(*RAW_OUTPUT, "archived")


def run_repair_double_appends(spark: SparkSession, root: str) -> DataFrame:
    """Remove batches appended twice from raw and curated; returns the corrected summary."""
    ws = Workspace(spark, "repair")
    raw = ws.table("raw", RAW_LAYOUT, read(spark, root, "weather_raw"))
    cur = ws.table("curated", CURATED_LAYOUT, read(spark, root, "weather_curated"))
    summ = ws.table("summary", SUMMARY_LAYOUT, read(spark, root, "daily_summary"))
    print(repairs.repair_double_appends(spark, raw, cur, summ, ws.path("journal")).as_dict())
    return tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns)


def run_unify_labels(spark: SparkSession, root: str) -> DataFrame:
    """Give each city one spelling in all tables; returns curated."""
    ws = Workspace(spark, "labels")
    raw = ws.table("raw", RAW_LAYOUT, read(spark, root, "weather_raw"))
    cur = ws.table("curated", CURATED_LAYOUT, read(spark, root, "weather_curated"))
    summ = ws.table("summary", SUMMARY_LAYOUT, read(spark, root, "daily_summary"))
    places = ws.table("locations", LOCATIONS_LAYOUT, read(spark, root, "locations"))
    unify_labels(spark, raw, cur, summ, places, ws.path("journal"))
    return tables.read_table(spark, cur).select(*CURATED_LAYOUT.columns)


def run_rebuild_curated(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "rebuild")
    raw = ws.view("raw", read(spark, root, "weather_raw"))
    cur = ws.table("curated", CURATED_LAYOUT, read(spark, root, "weather_curated"))
    layers.rebuild_curated(spark, raw, cur, ws.path("staging"))
    return tables.read_table(spark, cur, CURATED_LAYOUT).select(*[f.name for f in CURATED.fields])


def run_export_summary_files(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "export")
    return layers.export_summary_files(spark, read(spark, root, "daily_summary"), ws.path("export"))


def run_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "end-to-end")
    raw = ws.table("raw", RAW_LAYOUT, read(spark, root, "weather_raw"))
    cur = ws.table("curated", CURATED_LAYOUT, read(spark, root, "weather_curated"))
    summ = ws.table("summary", SUMMARY_LAYOUT, read(spark, root, "daily_summary"))
    reports = layers.end_to_end(
        spark, read(spark, root, "responses"), raw, cur, summ, ws.path("failures"), ws.path("staging")
    )
    print([r.as_dict() for r in reports])
    return tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns)


def run_quarantine_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write quarantined and clean curated rows to their own tables; return the quarantine."""
    ws = Workspace(spark, "quarantine")
    quarantine, clean = split_invalid(read(spark, root, "weather_curated"))
    quarantine.write.parquet(ws.path("quarantine"))
    clean.write.parquet(ws.path("clean"))
    return spark.read.parquet(ws.path("quarantine")).select(
        "city", "weather_time", "ingestion_timestamp", "temperature", "humidity", "wind_speed", "reasons"
    )


def load_counts(responses: DataFrame, raw: DataFrame, curated: DataFrame) -> DataFrame:
    """One row: successful and failed attempts, raw rows after appending the successes,
    and raw rows (old and new) still without a curated key. Nothing is written."""
    attempts = dedup_responses(responses).withColumn("ok", is_success())
    ok = attempts.where("ok")
    decoded = decode_bodies(ok).select(
        "city", F.col("fetched_at").alias("ingestion_timestamp")
    )
    all_raw = raw.select("city", "ingestion_timestamp").unionByName(decoded)
    new = unprocessed_rows(all_raw, curated.select("city", "ingestion_timestamp"))
    counts = attempts.agg(F.count_if("ok").alias("fetched"), F.count_if(~F.col("ok")).alias("failed"))
    return counts.select(
        "fetched", "failed",
        (raw.select(F.count(F.lit(1))).scalar() + F.col("fetched")).alias("raw_rows"),
        new.select(F.count(F.lit(1))).scalar().alias("new_rows"),
    )


def run_load_counts(spark: SparkSession, root: str) -> DataFrame:
    return load_counts(read(spark, root, "responses"), read(spark, root, "weather_raw"),
                       read(spark, root, "weather_curated"))


def run_layers_from_command_line(spark: SparkSession, root: str) -> DataFrame:
    """Run the curated and summary layers through the command-line entry point, with table
    names and locations as arguments, and return the summary table."""
    from obsflow import cli

    ws = Workspace(spark, "cli")
    raw = ws.view("raw", read(spark, root, "weather_raw"))
    cur = ws.table("curated", CURATED_LAYOUT, read(spark, root, "weather_curated"))
    summ = ws.table("summary", SUMMARY_LAYOUT, read(spark, root, "daily_summary"))
    cli.main(["--layer", "curated", "--raw-table", raw, "--curated-table", cur], spark=spark)
    cli.main(["--layer", "summary", "--curated-table", cur, "--summary-table", summ,
              "--staging", ws.path("staging")], spark=spark)
    return tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns)
