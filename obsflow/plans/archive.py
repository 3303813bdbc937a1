"""Retention of the raw table: old rows that have been curated move to an archive.

Each run writes its rows to a folder of its own below the archive, removes them from raw and
then marks the folder. Until it is marked, its rows count as raw rows; a run that stopped in
between is finished by the next one, so no row is lost or stored twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.plans.layers import StepReport
from obsflow.session import configure
from obsflow.sources import tables
from obsflow.sources.paths import children, path_exists, remove_own, touch
from obsflow.sources.tables import RAW_LAYOUT

KEY = ["city", "ingestion_timestamp"]
REMOVED = "_removed_from_raw"


def archive_raw(
    spark: SparkSession, raw_table: str, curated_table: str, archive: str, staging_root: str, keep_days: int = 30
) -> StepReport:
    """Move raw rows ingested more than ``keep_days`` days before the newest ingestion date to
    ``archive``, if their (city, ingestion_timestamp) has reached the curated table.

    Rows without a city and rows never curated stay. Reports the rows moved and the old
    rows held back. Assumes one writer per table.
    """
    configure(spark)
    for run in _runs(spark, archive, removed=False):
        _remove_from_raw(spark, raw_table, run, staging_root)
    raw = tables.read_table(spark, raw_table)
    newest = raw.select(F.max("ingestion_date")).first()[0]
    if newest is None:
        return StepReport("archive_raw", {"moved": 0, "held_back": 0})
    limit = newest - dt.timedelta(days=keep_days)
    curated = tables.read_table(spark, curated_table).where(F.col("ingestion_timestamp") < F.lit(limit).cast("timestamp"))
    run = f"{archive.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    raw.where(F.col("ingestion_date") < F.lit(limit)).join(curated.select(*KEY), KEY, "left_semi").select(
        *[tables.quoted(c) for c in raw.columns]).write.parquet(run)
    moved = _remove_from_raw(spark, raw_table, run, staging_root)
    held = tables.read_table(spark, raw_table).where(F.col("ingestion_date") < F.lit(limit)).count()
    return StepReport("archive_raw", {"moved": moved, "held_back": held})


def raw_with_archive(spark: SparkSession, raw_table: str, archive: str) -> DataFrame:
    """All raw rows, wherever they lie, with ``archived``; for rebuilds and audits."""
    raw = tables.read_table(spark, raw_table)
    runs = _runs(spark, archive, removed=True)
    rows = raw.withColumn("archived", F.lit(False))
    if runs:
        rows = rows.unionByName(spark.read.schema(raw.schema).parquet(*runs).withColumn("archived", F.lit(True)))
    return rows.drop(RAW_LAYOUT.partition_column)


def _runs(spark: SparkSession, archive: str, removed: bool) -> list[str]:
    """Completely written folders of the archive whose rows have, or haven't yet, left raw."""
    folders = [f"{archive.rstrip('/')}/{name}" for name in children(spark, archive) if name.startswith("run-")]
    return [f for f in folders if path_exists(spark, f"{f}/_SUCCESS") and path_exists(spark, f"{f}/{REMOVED}") == removed]


def _remove_from_raw(spark: SparkSession, raw_table: str, run: str, staging_root: str) -> int:
    """Rewrite the raw days that ``run`` took rows from without those rows, then mark it."""
    raw = tables.read_table(spark, raw_table)
    moved = spark.read.schema(raw.schema).parquet(run)
    per_day = {r["ingestion_date"]: r["count"] for r in moved.groupBy("ingestion_date").count().collect()}
    if per_day:
        left = raw.where(F.col("ingestion_date").isin(list(per_day))).join(moved.select(*KEY), KEY, "left_anti")
        staging = f"{staging_root.rstrip('/')}/kept-{uuid.uuid4().hex[:12]}"
        left.select(*[tables.quoted(c) for c in raw.columns]).write.parquet(staging)
        kept = spark.read.schema(raw.schema).parquet(staging)
        tables.overwrite_partitions(spark, kept, raw_table, RAW_LAYOUT)
        for day in set(per_day) - {r[0] for r in kept.select("ingestion_date").distinct().collect()}:
            tables.empty_partition(spark, raw_table, RAW_LAYOUT, day)
        remove_own(spark, staging)
    touch(spark, f"{run}/{REMOVED}")
    return sum(per_day.values())
