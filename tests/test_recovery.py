"""Reruns, stops at any point and odd inputs leave every table as one clean run would.

All places, bodies and readings here are made up for the tests.
"""

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from obsflow.operators.curate import flatten_observations
from obsflow.operators.models import climate_clusters, forecast_next_day_temperature
from obsflow.plans import layers, table_jobs
from obsflow.plans.workspace import Workspace
from obsflow.sources import tables
from obsflow.sources.locations import split_locations
from obsflow.sources.responses import decode_payloads
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT, SchemaMismatch
from obsflow.streaming import jobs
from tests.builders import body, curated_frame, curated_row, raw_frame, raw_row, responses_frame

cloudpickle.register_pickle_by_value(sys.modules[__name__])
AT = "2024-10-30T13:00:00"


def test_two_responses_of_one_city_and_time_stay_two_rows(spark):
    one, two = ([(i, i, "Alder", 200, body(elevation=i), None, AT)] for i in (1, 2))
    for batches in ([one + two], [one, two], [one, two, one + two]):
        ws = Workspace(spark, "same-time")
        raw = ws.table("raw", RAW_LAYOUT)
        for batch in batches:
            layers.ingest_raw(spark, responses_frame(spark, batch), raw, ws.path("failures"))
        assert sorted(r.elevation for r in tables.read_table(spark, raw).collect()) == [1.0, 2.0]


def test_any_field_name_becomes_a_column(spark):
    ws = Workspace(spark, "names")
    raw = ws.table("raw", RAW_LAYOUT)
    first = {"wind.gust": 3.5, "Elevation": 7, "tick`ed": "x", "Note": "a"}
    text = json.loads(body(**first))
    del text["elevation"]
    layers.ingest_raw(spark, responses_frame(spark, [(1, 1, "Alder", 200, json.dumps(text), None, AT)]), raw, ws.path("failures"))
    layers.ingest_raw(spark, responses_frame(spark, [(2, 2, "Birch", 200, body(note="b"), None, AT)]), raw, ws.path("failures"))
    rows = {r.city: r for r in tables.read_table(spark, raw).collect()}
    assert (rows["Alder"]["wind.gust"], rows["Alder"]["elevation"], rows["Alder"]["tick`ed"]) == (3.5, 7.0, "x")
    assert (rows["Alder"]["Note"], rows["Birch"]["Note"]) == ("a", "b")


def test_a_changed_type_of_an_added_column_leaves_everything_untouched(spark):
    ws = Workspace(spark, "types")
    raw = ws.table("raw", RAW_LAYOUT)
    layers.ingest_raw(spark, responses_frame(spark, [(1, 1, "Alder", 200, body(extra="text"), None, AT),
                                                     (2, 2, "Birch", 503, None, "x", AT)]), raw, ws.path("failures"))
    with pytest.raises(SchemaMismatch):
        layers.ingest_raw(spark, responses_frame(spark, [(3, 1, "Alder", 200, body(extra={"a": 1}), None, AT),
                                                         (4, 2, "Birch", 503, None, "x", AT)]), raw, ws.path("failures"))
    assert tables.read_table(spark, raw).count() == 1
    assert spark.read.parquet(ws.path("failures")).count() == 1


def test_numbers_offsets_and_labels_are_read_strictly(spark):
    texts = ["21.4", " 5 ", "NaN", "21.4f", "21.4d", "Infinity", "n/a", "1e1"]
    raw = raw_frame(spark, [raw_row(f"c{i}", AT, temp=t, hum=t) for i, t in enumerate(texts)])
    got = {r.city: (r.temperature, r.humidity) for r in flatten_observations(raw).collect()}
    assert [got[f"c{i}"] for i in range(len(texts))] == [(21.4, 21), (5.0, 5), *[(None, None)] * 5, (10.0, 10)]
    landed = responses_frame(spark, [(1, 1, "Alder", 200, body(utc_offset_seconds=18000.0), None, AT)])
    assert decode_payloads(landed).first().utc_offset_seconds == 18000
    places = spark.createDataFrame([(1, "\t", 1.0, 1.0), (2, "Elm", 1.0, 1.0)], "location_id long, city string, latitude double, longitude double")
    valid, rejected = split_locations(places)
    assert [r.location_id for r in valid.collect()] == [2] and rejected.first().reason == "no_city"


def test_stopped_curation_stream_repeats_no_row(spark, scratch_dir, monkeypatch):
    ws = Workspace(spark, "stopped")
    cur = ws.table("curated", CURATED_LAYOUT)
    rows = raw_frame(spark, [raw_row("A", AT, "2024-10-30T13:00", "1.0"), raw_row("A", AT, "2024-10-30T13:00", "1.0")])
    rows.write.parquet(f"{scratch_dir}/landing/f1")
    append = tables.append

    def stops_after_writing(*args, **kwargs):
        append(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "append", stops_after_writing)
    with pytest.raises(Exception, match="stopped"):
        jobs.stream_curate(spark, f"{scratch_dir}/landing", rows.schema, cur, ws.path("ck"))
    monkeypatch.setattr(tables, "append", append)
    jobs.stream_curate(spark, f"{scratch_dir}/landing", rows.schema, cur, ws.path("ck"))
    assert tables.read_table(spark, cur).count() == 2


def test_an_incomplete_version_is_ignored(spark, scratch_dir):
    row = lambda city, t: (city, dt.date(2024, 1, 1), t, t, t, t, t, dt.datetime(2024, 1, 1))
    frame = lambda *rows: spark.createDataFrame(list(rows), SUMMARY_LAYOUT.schema)
    path = f"{scratch_dir}/latest"
    tables.merge_small_table(spark, frame(row("A", 1.0), row("B", 1.0)), path, SUMMARY_LAYOUT, ["city"])
    frame(row("A", 9.0)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v-000000000002")
    tables.merge_small_table(spark, frame(row("A", 2.0)), path, SUMMARY_LAYOUT, ["city"])
    got = {r.city: r.avg_temperature for r in tables.read_versioned(spark, path, SUMMARY_LAYOUT).collect()}
    assert got == {"A": 2.0, "B": 1.0}


def test_rebuild_replaces_all_days_in_dynamic_mode(spark):
    ws = Workspace(spark, "rebuild-mode")
    raw = ws.table("raw", RAW_LAYOUT, raw_frame(spark, [raw_row("A", AT, "2024-10-30T13:00", "1.0")]))
    cur = ws.table("curated", CURATED_LAYOUT, curated_frame(spark, [curated_row("old", "2024-01-01T00:00:00", 1.0)]))
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    try:
        report = layers.rebuild_curated(spark, raw, cur, ws.path("staging"))
    finally:
        spark.conf.unset(key)
    assert [r.city for r in tables.read_table(spark, cur).collect()] == ["A"] and report.counts == {"rows": 1}


def test_models_on_little_data(spark):
    rows = [curated_row(f"c{i}", f"2024-03-01T{h:02d}:00:00", 5.0 + i % 2, 50, 3.0) for i in range(12) for h in range(12)]
    frame = curated_frame(spark, rows)
    assert climate_clusters(frame).select("cluster").distinct().count() == 2
    assert forecast_next_day_temperature(frame).predictions.count() == 0


def test_curation_reads_only_days_with_unprocessed_rows(spark):
    ws = Workspace(spark, "pruned")
    days = [raw_row("A", f"2024-03-{d:02d}T06:00:00", f"2024-03-{d:02d}T06:00", "1.0") for d in range(1, 6)]
    raw = ws.table("raw", RAW_LAYOUT, raw_frame(spark, days))
    cur = ws.table("curated", CURATED_LAYOUT, flatten_observations(raw_frame(spark, [days[0], days[2], days[3]])))
    from obsflow.operators.curate import unprocessed_rows

    fresh = unprocessed_rows(spark.table(raw), spark.table(cur), partition="ingestion_date")
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [ingestion_date" in plan.replace("isnotnull", "")
    assert layers.curate_incremental(spark, raw, cur).counts == {"raw_rows": 5, "new_rows": 2}
    assert layers.curate_incremental(spark, raw, cur).counts == {"raw_rows": 5, "new_rows": 0}


def test_quarantine_leaves_the_clean_rows_in_their_own_table(spark, scratch_dir, monkeypatch):
    rows = [curated_row("Ash", "2024-03-01T00:00:00", 5.0, 50, 3.0), curated_row("Ash", "2024-03-01T01:00:00", 500.0, 50, 3.0)]
    curated_frame(spark, rows).write.parquet(f"{scratch_dir}/weather_curated.parquet")
    made = []
    monkeypatch.setattr(table_jobs, "Workspace", lambda *a: made.append(Workspace(*a)) or made[-1])
    assert [r.temperature for r in table_jobs.run_quarantine_tables(spark, scratch_dir).collect()] == [500.0]
    assert [r.temperature for r in spark.read.parquet(made[0].path("clean")).collect()] == [5.0]


def answer(url, timeout):
    return (503, None, "busy") if "latitude=-" in url else (200, body(), None)


def test_polling_into_raw(spark):
    ws = Workspace(spark, "poll")
    raw = ws.table("raw", RAW_LAYOUT)
    places = spark.createDataFrame([(1, "Alder", 10.0, 20.0), (2, "Birch", -10.0, 20.0), (3, None, 5.0, 5.0)],
                                   "location_id long, city string, latitude double, longitude double")
    report = layers.poll_into_raw(spark, places, "http://weather.invalid", 7, ws.path("landing"), raw, ws.path("failures"), transport=answer)
    assert report.counts == {"requests": 2, "fetched": 2, "succeeded": 1, "failed": 1, "raw_rows_added": 1}
    assert [r.city for r in tables.read_table(spark, raw).collect()] == ["Alder"]
    assert spark.read.parquet(ws.path("failures")).first().city == "Birch"
