"""Streaming jobs run over the input folder's tables as their landing locations.

Each job is started twice on the same checkpoint: the second start finds nothing new
and must leave the result unchanged, which is what a restart after a stop looks like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.plans.workspace import Workspace
from obsflow.schemas import CURATED
from obsflow.sources import tables
from obsflow.sources.folder import read, table_path
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT
from obsflow.streaming import jobs
from obsflow.plans.table_jobs import raw_output

RESTARTS = 2


def run_stream_ingest_raw(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "stream-ingest")
    raw = ws.table("raw", RAW_LAYOUT, read(spark, root, "weather_raw"))
    for _ in range(RESTARTS):
        jobs.stream_ingest_raw(spark, table_path(root, "responses"), raw, ws.path("failures"), ws.path("checkpoint"))
    return raw_output(tables.read_table(spark, raw, RAW_LAYOUT))


def run_stream_curate(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "stream-curate")
    cur = ws.name("curated")
    tables.create_table(spark, cur, CURATED_LAYOUT, ws.path("curated"))
    landing = table_path(root, "weather_raw")
    schema = spark.read.parquet(landing).schema
    for _ in range(RESTARTS):
        jobs.stream_curate(spark, landing, schema, cur, ws.path("checkpoint"))
    return tables.read_table(spark, cur, CURATED_LAYOUT).select(*[f.name for f in CURATED.fields])


def run_stream_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "stream-daily")
    figures = ws.name("figures")
    tables.create_table(spark, figures, jobs.DAILY_FIGURES_LAYOUT, ws.path("figures"))
    for _ in range(RESTARTS):
        jobs.stream_daily_summary(
            spark, table_path(root, "weather_curated"), figures, ws.path("checkpoint"), ws.path("staging")
        )
    return tables.read_table(spark, figures).select(*jobs.DAILY_FIGURES_LAYOUT.columns)


def run_stream_refresh_summary(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "stream-refresh")
    summ = ws.table("summary", SUMMARY_LAYOUT, read(spark, root, "daily_summary"))
    for _ in range(RESTARTS):
        jobs.stream_refresh_summary(
            spark, table_path(root, "weather_curated"), summ, ws.path("checkpoint"), ws.path("staging")
        )
    return tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns)


def run_stream_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "stream-failures")
    counts = ws.name("failure_counts")
    tables.create_table(spark, counts, jobs.FAILURE_WINDOWS_LAYOUT, ws.path("failure_counts"))
    for _ in range(RESTARTS):
        jobs.stream_failure_counts(
            spark, table_path(root, "responses"), counts, ws.path("checkpoint"), ws.path("staging")
        )
    return tables.read_table(spark, counts).select("location_id", "hour", "attempts", "failures", "timeouts")


def run_stream_latest_conditions(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "stream-latest")
    for _ in range(RESTARTS):
        jobs.stream_latest_conditions(
            spark, table_path(root, "weather_curated"), ws.path("latest"), ws.path("checkpoint")
        )
    return tables.read_versioned(spark, ws.path("latest"), jobs.LATEST_LAYOUT)


def run_stream_dedup_responses(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "stream-dedup")
    for _ in range(RESTARTS):
        jobs.stream_dedup_responses(spark, table_path(root, "responses"), ws.path("out"), ws.path("checkpoint"))
    return spark.read.parquet(ws.path("out")).select(
        "response_id", "run_id", "location_id", "city", "latitude", "longitude", "status", "body", "error",
        "fetched_at",
    )


def run_stream_outage_alerts(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "stream-outages")
    for _ in range(RESTARTS):
        jobs.stream_outage_alerts(spark, table_path(root, "responses"), ws.path("alerts"), ws.path("checkpoint"))
    return jobs.outage_alerts(spark, ws.path("alerts"))
