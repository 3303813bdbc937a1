"""Landed responses to raw rows: failures, decoding, schema evolution and type checks.

All bodies here are made up for the tests, including the broken ones.
"""

import pytest
from pyspark.sql import functions as F

from obsflow.plans import layers
from obsflow.plans.workspace import Workspace
from obsflow.sources import responses as resp
from obsflow.sources import tables
from obsflow.sources.tables import RAW_LAYOUT, SchemaMismatch
from tests.builders import body, responses_frame

AT = "2024-10-30T13:00:00"


def _landed(spark):
    return responses_frame(spark, [
        (1, 1, "Alder", 200, body(), None, AT),
        (1, 1, "Alder", 200, body(), None, AT),  # the same attempt landed twice
        (2, 2, "Birch", 200, body(city="Somewhere Else", latitude=11.0), None, AT),
        (3, 3, "Cedar", 204, None, None, AT),
        (4, 4, "Dogwood", None, None, "request timed out after 30 s", AT),
        (5, 5, "Elm", 200, "[]", None, AT),
        (6, 6, "Fir", 200, "null", None, AT),
        (7, 7, "Gum", 200, "<html><body>busy</body></html>", None, AT),
        (8, 8, "Hazel", 200, '{"latitude": 1.0, "current": {', None, AT),
        (9, 9, None, 200, body(), None, AT),
        (10, 10, "Ivy", 500, '{"error": true}', "HTTP 500", AT),
        (11, 11, "Juniper", 200, body(elevation=9, elevation_source="dem90"), None, AT),
    ])


def test_failures_have_the_first_reason(spark):
    got = {r.response_id: r.reason for r in resp.isolate_failures(_landed(spark)).collect()}
    assert got == {3: "http_status", 4: "no_response", 5: "bad_body", 6: "bad_body", 7: "bad_body",
                   8: "bad_body", 9: "no_city", 10: "http_status"}


def test_decode_keeps_requested_city_and_every_map_key(spark):
    rows = {r.response_id: r for r in resp.decode_payloads(_landed(spark)).collect()}
    assert set(rows) == {1, 2, 11}
    assert rows[2].city == "Birch" and rows[2].latitude == 11.0
    assert rows[1].current["temperature_2m"] == "10.0" or float(rows[1].current["temperature_2m"]) == 10.0
    assert rows[11].elevation == 9.0


def test_payload_schema_kinds(spark):
    kinds = {r.field: r.kind for r in resp.infer_payload_schema(_landed(spark)).collect()}
    assert kinds["current"] == "object" and kinds["elevation"] == "number"
    assert kinds["city"] == "string" and kinds["elevation_source"] == "string"


def test_ingest_appends_successes_and_evolves_schema(spark):
    ws = Workspace(spark, "ingest")
    raw = ws.table("raw", RAW_LAYOUT)
    report = layers.ingest_raw(spark, _landed(spark), raw, ws.path("failures"))
    assert report.counts["succeeded"] == 3 and report.counts["failed"] == 8
    table = tables.read_table(spark, raw, RAW_LAYOUT)
    assert "elevation_source" in table.columns
    got = {r.city: r.elevation_source for r in table.collect()}
    assert got == {"Alder": None, "Birch": None, "Juniper": "dem90"}
    assert spark.read.parquet(ws.path("failures")).count() == 8


def test_ingest_with_no_success_writes_nothing(spark):
    ws = Workspace(spark, "nothing")
    raw = ws.table("raw", RAW_LAYOUT)
    bad = responses_frame(spark, [(1, 1, "Alder", 503, None, "HTTP 503", AT)])
    report = layers.ingest_raw(spark, bad, raw, ws.path("failures"))
    assert report.counts["raw_rows_added"] == 0
    assert tables.read_table(spark, raw).count() == 0


def test_incompatible_known_field_is_rejected_before_writing(spark):
    ws = Workspace(spark, "reject")
    raw = ws.table("raw", RAW_LAYOUT)
    landed = responses_frame(spark, [
        (1, 1, "Alder", 200, body(), None, AT),
        (2, 2, "Birch", 200, body(latitude="north"), None, AT),
    ])
    with pytest.raises(SchemaMismatch):
        layers.ingest_raw(spark, landed, raw, ws.path("failures"))
    assert tables.read_table(spark, raw).count() == 0


def test_dedup_responses_keeps_retries(spark):
    landed = _landed(spark).unionByName(responses_frame(spark, [(12, 4, "Dogwood", 200, body(), None, AT)]))
    assert resp.dedup_responses(landed).count() == 12
    assert resp.dedup_responses(landed).where(F.col("location_id") == 4).count() == 2


def test_rerunning_a_batch_adds_nothing(spark):
    ws = Workspace(spark, "rerun")
    raw = ws.table("raw", RAW_LAYOUT)
    landed = _landed(spark)
    layers.ingest_raw(spark, landed, raw, ws.path("failures"))
    again = layers.ingest_raw(spark, landed, raw, ws.path("failures"))
    assert again.counts["raw_rows_added"] == 0 and again.counts["failed"] == 0
    assert tables.read_table(spark, raw).count() == 3
    assert spark.read.parquet(ws.path("failures")).count() == 8


def test_every_valid_place_is_asked_once_a_run(spark):
    ws = Workspace(spark, "poll-runs")
    raw = ws.table("raw", RAW_LAYOUT)
    places = spark.createDataFrame([(1, "Alder", 10.0, 20.0), (2, "Alder", 10.0, 21.0), (3, "\t", 0.0, 0.0), (4, "Elm", 95.0, 0.0)],
                                   "location_id bigint, city string, latitude double, longitude double")

    def service(requests):  # made-up answers; the second place times out in run 8
        late = (F.col("location_id") == 2) & (F.col("run_id") == 8)
        return requests.select(
            (F.col("run_id") * 10 + F.col("location_id")).alias("response_id"), "*", F.when(~late, 200).alias("status"),
            F.when(~late, F.lit(body())).alias("body"), F.when(late, "timed out").alias("error"),
            F.lit("2024-03-01 06:00:00").cast("timestamp").alias("fetched_at"))

    report = layers.poll_runs_into_raw(spark, places, [7, 8], service, ws.path("landing"), raw, ws.path("failures"))
    assert report.counts == {"requests": 4, "fetched": 4, "succeeded": 3, "failed": 1, "raw_rows_added": 3}
    assert tables.read_table(spark, raw).count() == 3
    assert [r.response_id for r in spark.read.parquet(ws.path("failures")).collect()] == [82]


def test_every_body_field_reaches_raw(spark):
    ws = Workspace(spark, "fields")
    raw = ws.table("raw", RAW_LAYOUT)
    twice = body()[:-1] + ', "elevation": 7.5, "current": {"temperature_2m": 1.5, "temperature_2m": 2.5}}'
    first = responses_frame(spark, [
        (1, 1, "Alder", 200, body(sensor=None, fetched_at="noon"), None, AT),
        (2, 2, "Birch", 200, twice, None, AT)])
    assert layers.ingest_raw(spark, first, raw, ws.path("failures")).counts["succeeded"] == 2
    rows = {r.city: r for r in tables.read_table(spark, raw, RAW_LAYOUT).collect()}
    assert (rows["Alder"].sensor, rows["Alder"].body_fetched_at) == (None, "noon")
    assert rows["Birch"].elevation == 7.5 and rows["Birch"].current == {"temperature_2m": "2.5"}
    # A field without a value so far was stored as text, and takes whatever comes.
    later = responses_frame(spark, [(3, 3, "Cedar", 200, body(sensor=4, fetched_at=None), None, AT)])
    layers.ingest_raw(spark, later, raw, ws.path("failures"))
    assert {r.city: r.sensor for r in tables.read_table(spark, raw, RAW_LAYOUT).collect()} == {"Alder": None, "Birch": None, "Cedar": "4"}
