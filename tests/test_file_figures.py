"""Figures kept by data file: what repeated jobs read, and that old gaps are still found."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsflow.operators.curate import unprocessed_rows
from obsflow.plans import layers
from obsflow.plans.workspace import Workspace
from obsflow.sources import tables
from obsflow.sources.file_figures import file_figures, table_location
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT
from tests.builders import curated_frame, curated_row, raw_frame, raw_row


def polled(city, day, n, **extra):
    return [raw_row(city, f"2024-03-{day:02d}T{h:02d}:00:05", f"2024-03-{day:02d}T{h:02d}:00", str(h), "50", "2", **extra) for h in range(n)]


def days_read(df, location):
    return {part for f in df.inputFiles() if location.split(":")[-1] in f for part in f.split("/") if part.startswith("ingestion_date=")}


@pytest.fixture()
def history(spark):
    """Five days of made-up readings, all curated."""
    ws = Workspace(spark, "digests")
    rows = [r for day in range(1, 6) for city in ("Alder", "Birch") for r in polled(city, day, 6)]
    raw, cur = ws.table("raw", RAW_LAYOUT, raw_frame(spark, rows)), ws.table("curated", CURATED_LAYOUT)
    assert layers.curate_incremental(spark, raw, cur).counts == {"raw_rows": 60, "new_rows": 60}
    return raw, cur


def test_only_days_that_differ_are_compared(spark, history):
    raw, cur = history
    assert layers.rows_to_curate(spark, raw, cur).isEmpty()
    late = polled("Cedar", 2, 3) + polled("Alder", 6, 2) + polled(None, 4, 1)
    tables.append(spark, raw_frame(spark, late), raw, RAW_LAYOUT)
    found = layers.rows_to_curate(spark, raw, cur)
    assert days_read(found, table_location(spark, raw)) == {f"ingestion_date=2024-03-0{d}" for d in (2, 4, 6)}
    whole = unprocessed_rows(tables.read_table(spark, raw, RAW_LAYOUT), tables.read_table(spark, cur, CURATED_LAYOUT))
    order = lambda df: sorted(map(repr, df.select("city", "ingestion_timestamp").collect()))
    assert order(found) == order(whole) and found.count() == 6
    assert layers.curate_incremental(spark, raw, cur).counts["new_rows"] == 6
    assert layers.curate_incremental(spark, raw, cur).counts["new_rows"] == 1  # a row without a key never counts as curated


def test_rows_lost_from_curated_are_found_again(spark, history):
    raw, cur = history
    kept = tables.read_table(spark, cur).where("weather_date = '2024-03-03' and city = 'Birch'").checkpoint()
    tables.overwrite_partitions(spark, kept, cur, CURATED_LAYOUT)
    found = layers.rows_to_curate(spark, raw, cur)
    assert {(r.city, r.ingestion_timestamp.date()) for r in found.collect()} == {("Alder", dt.date(2024, 3, 3))}
    assert days_read(found, table_location(spark, raw)) == {"ingestion_date=2024-03-03"}


def test_each_file_is_read_once(spark, history):
    raw, _ = history
    count = lambda: file_figures(spark, raw, RAW_LAYOUT, "row_counts", {"city": F.col("city")}, [F.count(F.lit(1)).alias("n")])
    store = f"{table_location(spark, raw)}/_row_counts"
    assert count().agg(F.sum("n")).first()[0] == 60
    stored = spark.read.parquet(store).count()
    count()
    assert spark.read.parquet(store).count() == stored
    spark.read.parquet(store).limit(3).checkpoint().write.mode("append").parquet(store)  # a job that ran twice
    assert count().agg(F.sum("n")).first()[0] == 60
    tables.append(spark, raw_frame(spark, polled("Elder", 1, 4)), raw, RAW_LAYOUT)
    assert count().agg(F.sum("n")).first()[0] == 64
    assert tables.read_table(spark, raw).count() == 64


def test_late_rows_reach_the_summary_without_reading_the_rest(spark):
    ws = Workspace(spark, "top-up")
    rows = [curated_row(c, f"2024-03-0{d}T0{h}:00:00", h + d / 3, 40 + h, None if c == "Alder" else 0.005 * h)
            for c in ("Alder", "Birch", None) for d in (1, 2, 3) for h in range(5)]
    cur, summ, full = ws.table("curated", CURATED_LAYOUT, curated_frame(spark, rows)), ws.table("summary", SUMMARY_LAYOUT), ws.table("full", SUMMARY_LAYOUT)
    top_up = lambda at: layers.top_up_summary(spark, cur, summ, ws.path("staging"), at).counts["upserted"]
    first, second = dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 5)
    assert top_up(first) == 9 and top_up(first) == 0

    store = f"{table_location(spark, cur)}/_daily_partials"
    before = spark.read.parquet(store).count()
    late = [curated_row("Alder", "2024-03-01T09:00:00", 31.337, 99, 7.0), curated_row(None, "2024-03-02T09:00:00", -1.0), curated_row("Cedar", None, 5.0)]
    tables.append(spark, curated_frame(spark, late), cur, CURATED_LAYOUT)
    assert top_up(second) == 2
    assert spark.read.parquet(store).count() == before + 3  # one for each late row, none for older files
    layers.backfill_summary(spark, cur, full, ws.path("staging"))
    figures = lambda name: sorted(map(repr, tables.read_table(spark, name).drop("gold_processed_timestamp").collect()))
    assert figures(summ) == figures(full)
    assert tables.read_table(spark, summ).where(F.col("gold_processed_timestamp") == F.lit(second)).count() == 2
