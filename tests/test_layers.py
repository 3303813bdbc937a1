"""Raw to curated to summary over catalog tables: the golden case, reruns and upserts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsflow.plans import layers
from obsflow.plans.workspace import Workspace
from obsflow.sources import tables
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT, DuplicateKeys
from tests.builders import curated_frame, curated_row, raw_frame, raw_row, summary_frame

GOLDEN_RAW = [
    raw_row("Alder", "2024-03-01T06:00:05", "2024-03-01T06:00", "10.0", "80", "5.0"),
    raw_row("Alder", "2024-03-02T06:00:05", "2024-03-02T06:00", "20.1", "60", "4.0"),
    raw_row("Alder", "2024-03-02T18:30:05", "2024-03-02T18:30", "25.4", "71", "6.5"),
    raw_row("Alder", "2024-03-02T18:31:00", "2024-03-02T18:30", "25.4", "71", "6.5"),
    raw_row("Birch", "2024-03-02T18:30:06", "2024-03-02T18:30", "-3.5", "40", None, elevation=-2.7),
    raw_row("Cedar", "2024-03-02T18:30:07", "2024-03-01T23:45", "15.0", "55", "2.0", elevation=100.0),
    raw_row("Birch", "2024-03-02T18:31:01", None, "1.0", "41", "3.0", elevation=-2.7),
]


def _golden(spark):
    ws = Workspace(spark, "golden")
    raw = ws.table("raw", RAW_LAYOUT, raw_frame(spark, GOLDEN_RAW))
    cur = ws.table("curated", CURATED_LAYOUT)
    first = tables.read_table(spark, raw, RAW_LAYOUT).where(F.col("ingestion_timestamp") < "2024-03-02 12:00:00")
    from obsflow.operators.curate import flatten_observations

    tables.append(spark, flatten_observations(first), cur, CURATED_LAYOUT)
    stamp = dt.datetime(2024, 3, 2, 0, 0)
    summary = summary_frame(spark, [
        ("Alder", dt.date(2024, 3, 1), 10.0, 10.0, 10.0, 80.0, 5.0, stamp),
        ("Alder", dt.date(2024, 3, 2), 20.1, 20.1, 20.1, 60.0, 4.0, stamp),
        ("Dogwood", dt.date(2024, 3, 2), 7.0, 7.0, 7.0, 50.0, 1.0, stamp),
    ])
    summ = ws.table("summary", SUMMARY_LAYOUT, summary)
    return ws, raw, cur, summ


def test_golden_case(spark):
    ws, raw, cur, summ = _golden(spark)
    report = layers.curate_incremental(spark, raw, cur)
    assert report.counts == {"raw_rows": 7, "new_rows": 5}
    assert layers.curate_incremental(spark, raw, cur).counts["new_rows"] == 0
    elevations = {r.elevation for r in tables.read_table(spark, cur, CURATED_LAYOUT).collect()}
    assert elevations == {9, -2, 100}
    layers.refresh_summary(spark, cur, summ, ws.path("staging"))
    got = {
        (r.city, r.weather_date.isoformat()): (r.avg_temperature, r.max_temperature, r.min_temperature,
                                               r.avg_humidity, r.avg_wind_speed)
        for r in tables.read_table(spark, summ).collect()
    }
    assert got == {
        ("Alder", "2024-03-01"): (10.0, 10.0, 10.0, 80.0, 5.0),
        ("Alder", "2024-03-02"): (23.63, 25.4, 20.1, 67.33, 5.67),
        ("Birch", "2024-03-02"): (-3.5, -3.5, -3.5, 40.0, None),
        ("Dogwood", "2024-03-02"): (7.0, 7.0, 7.0, 50.0, 1.0),
    }


def test_refresh_twice_changes_only_audit_time(spark):
    ws, raw, cur, summ = _golden(spark)
    layers.curate_incremental(spark, raw, cur)
    layers.refresh_summary(spark, cur, summ, ws.path("staging"), processed_at=dt.datetime(2024, 3, 3))
    once = sorted(tuple(r)[:7] for r in tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns).collect())
    layers.refresh_summary(spark, cur, summ, ws.path("staging"), processed_at=dt.datetime(2024, 3, 4))
    rows = tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns).collect()
    assert sorted(tuple(r)[:7] for r in rows) == once
    stamps = {r.city: r.gold_processed_timestamp for r in rows if r.weather_date == dt.date(2024, 3, 2)}
    assert stamps["Alder"] == dt.datetime(2024, 3, 4)
    assert stamps["Dogwood"] == dt.datetime(2024, 3, 2)


def test_null_key_raw_rows_are_added_every_run(spark):
    ws = Workspace(spark, "nullkey")
    raw = ws.table("raw", RAW_LAYOUT, raw_frame(spark, [
        raw_row(None, "2024-03-01T06:00:05", "2024-03-01T06:00", "1.0", "1", "1.0"),
        raw_row("Elm", "2024-03-01T06:00:06", "2024-03-01T06:00", "1.0", "1", "1.0"),
        raw_row("Elm", "2024-03-01T06:00:06", "2024-03-01T06:00", "1.0", "1", "1.0"),
    ]))
    cur = ws.table("curated", CURATED_LAYOUT)
    assert layers.curate_incremental(spark, raw, cur).counts["new_rows"] == 3
    assert layers.curate_incremental(spark, raw, cur).counts["new_rows"] == 1


def test_upsert_rejects_duplicate_source_keys_before_writing(spark):
    ws = Workspace(spark, "dupkeys")
    summ = ws.table("summary", SUMMARY_LAYOUT)
    stamp = dt.datetime(2024, 3, 2)
    dup = summary_frame(spark, [
        ("Alder", dt.date(2024, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, stamp),
        ("Alder", dt.date(2024, 3, 1), 2.0, 2.0, 2.0, 2.0, 2.0, stamp),
    ])
    with pytest.raises(DuplicateKeys):
        tables.upsert_by_key(spark, dup, summ, SUMMARY_LAYOUT, ["city", "weather_date"], ws.path("staging"))
    assert tables.read_table(spark, summ).count() == 0


def test_backfill_reaches_late_rows_and_is_idempotent(spark):
    ws = Workspace(spark, "backfill")
    cur = ws.table("curated", CURATED_LAYOUT, curated_frame(spark, [
        curated_row("Alder", "2024-03-01T06:00:00", 10.0, 80, 5.0),
        curated_row("Alder", "2024-03-01T23:00:00", 12.0, 70, 3.0, ingested="2024-03-02T18:00:00"),
        curated_row("Alder", "2024-03-02T06:00:00", 20.0, 60, 4.0),
    ]))
    stamp = dt.datetime(2024, 3, 2)
    summ = ws.table("summary", SUMMARY_LAYOUT, summary_frame(spark, [
        ("Alder", dt.date(2024, 3, 1), 10.0, 10.0, 10.0, 80.0, 5.0, stamp),
        ("Oak", dt.date(2024, 2, 1), 1.0, 1.0, 1.0, 1.0, 1.0, stamp),
    ]))
    layers.backfill_summary(spark, cur, summ, ws.path("staging"))
    first = sorted(tuple(r)[:7] for r in tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns).collect())
    layers.backfill_summary(spark, cur, summ, ws.path("staging"))
    second = sorted(tuple(r)[:7] for r in tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns).collect())
    assert first == second
    assert ("Alder", dt.date(2024, 3, 1), 11.0, 12.0, 10.0, 75.0, 4.0) in first
    assert ("Oak", dt.date(2024, 2, 1), 1.0, 1.0, 1.0, 1.0, 1.0) in first


def test_rebuild_then_incremental_adds_only_null_keys(spark):
    ws = Workspace(spark, "rebuild")
    raw = ws.table("raw", RAW_LAYOUT, raw_frame(spark, GOLDEN_RAW + [raw_row(None, "2024-03-02T19:00:00", "x")]))
    cur = ws.table("curated", CURATED_LAYOUT)
    layers.rebuild_curated(spark, raw, cur, ws.path("staging"))
    assert tables.read_table(spark, cur, CURATED_LAYOUT).count() == 8
    assert layers.curate_incremental(spark, raw, cur).counts["new_rows"] == 1


def test_export_replaces_only_written_days(spark, scratch_dir):
    stamp = dt.datetime(2024, 3, 2)
    folder = f"{scratch_dir}/export"
    old = summary_frame(spark, [
        ("Alder", dt.date(2024, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, stamp),
        ("Alder", dt.date(2024, 3, 2), 2.0, 2.0, 2.0, 2.0, 2.0, stamp),
    ])
    layers.export_summary_files(spark, old, folder)
    new = summary_frame(spark, [("Birch", dt.date(2024, 3, 2), 3.0, 3.0, 3.0, 3.0, 3.0, stamp)])
    back = layers.export_summary_files(spark, new, folder)
    got = sorted((r.city, r.weather_date.isoformat()) for r in back.collect())
    assert got == [("Alder", "2024-03-01"), ("Birch", "2024-03-02")]


def test_append_resolves_columns_by_name_and_rejects_bad_types(spark):
    from obsflow.sources.tables import SchemaMismatch

    ws = Workspace(spark, "append")
    cur = ws.table("curated", CURATED_LAYOUT)
    frame = curated_frame(spark, [curated_row("Alder", "2024-03-01T06:00:00", 10.0, 80, 5.0)])
    reordered = frame.select(*reversed(frame.columns)).drop("humidity_unit")
    tables.append(spark, reordered, cur, CURATED_LAYOUT)
    row = tables.read_table(spark, cur, CURATED_LAYOUT).first()
    assert row.city == "Alder" and row.temperature == 10.0 and row.humidity_unit is None
    wrong = frame.withColumn("temperature", F.lit("warm"))
    with pytest.raises(SchemaMismatch):
        tables.append(spark, wrong, cur, CURATED_LAYOUT)
    assert tables.read_table(spark, cur).count() == 1


def test_refresh_without_timed_rows_leaves_summary_unchanged(spark):
    ws = Workspace(spark, "untimed")
    cur = ws.table("curated", CURATED_LAYOUT, curated_frame(spark, [curated_row("Alder", None, 10.0, 80, 5.0)]))
    stamp = dt.datetime(2024, 3, 2)
    summ = ws.table("summary", SUMMARY_LAYOUT, summary_frame(spark, [
        ("Alder", dt.date(2024, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, stamp)]))
    report = layers.refresh_summary(spark, cur, summ, ws.path("staging"))
    assert report.counts["upserted"] == 0
    rows = tables.read_table(spark, summ).collect()
    assert len(rows) == 1 and rows[0].gold_processed_timestamp == stamp
