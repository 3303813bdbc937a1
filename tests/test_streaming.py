"""Streaming jobs over a landing folder that receives files between restarts.

Response bodies are made up for the tests.
"""

import datetime as dt
import os

from obsflow.operators.curate import flatten_observations
from obsflow.operators.summarise import daily_summary
from obsflow.plans import layers
from obsflow.plans.workspace import Workspace
from obsflow.sources import tables
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT
from obsflow.streaming import jobs
from tests.builders import body, curated_frame, curated_row, responses_frame

AT = "2024-10-30T13:%02d:00"


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def _batch(spark, ids, status=200):
    return responses_frame(spark, [
        (i, i % 5, f"city{i % 5}", status, body(current={"time": "2024-10-30T13:00", "temperature_2m": float(i)}), None,
         AT % (i % 60)) for i in ids
    ])


def test_dedup_across_batches_and_restarts(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _batch(spark, range(0, 10)).write.parquet(f"{landing}/f1")
    jobs.stream_dedup_responses(spark, landing, out, ck, max_files_per_trigger=1)
    _batch(spark, range(5, 15)).write.parquet(f"{landing}/f2")  # ids 5-9 arrive again
    jobs.stream_dedup_responses(spark, landing, out, ck, max_files_per_trigger=1)
    jobs.stream_dedup_responses(spark, landing, out, ck)
    ids = sorted(r.response_id for r in spark.read.parquet(out).collect())
    assert ids == list(range(15))


def test_stream_ingest_equals_batch_ingest(spark, scratch_dir):
    ws = Workspace(spark, "stream-ingest")
    raw = ws.table("raw", RAW_LAYOUT)
    landing = f"{scratch_dir}/landing"
    _batch(spark, range(0, 8)).write.parquet(f"{landing}/f1")
    jobs.stream_ingest_raw(spark, landing, raw, ws.path("failures"), ws.path("ck"))
    _batch(spark, range(4, 12)).write.parquet(f"{landing}/f2")
    _batch(spark, range(20, 23), status=503).write.parquet(f"{landing}/f3")
    jobs.stream_ingest_raw(spark, landing, raw, ws.path("failures"), ws.path("ck"))
    jobs.stream_ingest_raw(spark, landing, raw, ws.path("failures"), ws.path("ck"))
    streamed = tables.read_table(spark, raw, RAW_LAYOUT)
    assert streamed.count() == 12
    batch_ws = Workspace(spark, "batch-ingest")
    braw = batch_ws.table("raw", RAW_LAYOUT)
    layers.ingest_raw(spark, spark.read.option("recursiveFileLookup", "true").parquet(landing), braw, batch_ws.path("failures"))
    def key(r):
        return (r.city, r.ingestion_timestamp, r.current["temperature_2m"])

    assert sorted(map(key, streamed.collect())) == sorted(map(key, tables.read_table(spark, braw).collect()))
    assert spark.read.parquet(ws.path("failures")).count() == 3


def _curated_batches(spark):
    first = [curated_row("A", "2024-03-01T06:00:00", 10.0, 80, 5.0), curated_row("B", "2024-03-01T07:00:00", 1.0, 1, 1.0)]
    late = [curated_row("A", "2024-03-01T05:00:00", 14.0, 60, None, ingested="2024-03-02T00:00:00"),
            curated_row(None, "2024-03-02T07:00:00", 3.0, 3, 3.0),
            curated_row("A", "2024-03-02T06:00:00", 20.0, 70, 2.0)]
    return curated_frame(spark, first), curated_frame(spark, late)


def test_stream_daily_summary_updates_days_with_late_rows(spark, scratch_dir):
    ws = Workspace(spark, "stream-daily")
    figures = ws.table("figures", jobs.DAILY_FIGURES_LAYOUT)
    landing = f"{scratch_dir}/curated"
    first, late = _curated_batches(spark)
    first.write.parquet(f"{landing}/f1")
    jobs.stream_daily_summary(spark, landing, figures, ws.path("ck"), ws.path("staging"))
    late.write.parquet(f"{landing}/f2")
    jobs.stream_daily_summary(spark, landing, figures, ws.path("ck"), ws.path("staging"))
    got = _sorted(tuple(r) for r in tables.read_table(spark, figures).select(*jobs.DAILY_FIGURES_LAYOUT.columns).collect())
    want = _sorted(tuple(r) for r in daily_summary(first.unionByName(late)).collect())
    assert got == want


def test_stream_latest_conditions_ignores_older_late_rows(spark, scratch_dir):
    ws = Workspace(spark, "stream-latest")
    landing = f"{scratch_dir}/curated"
    first, late = _curated_batches(spark)
    late.write.parquet(f"{landing}/f2")
    jobs.stream_latest_conditions(spark, landing, ws.path("latest"), ws.path("ck"))
    first.write.parquet(f"{landing}/f1")
    jobs.stream_latest_conditions(spark, landing, ws.path("latest"), ws.path("ck"))
    got = {r.city: r.weather_time for r in tables.read_versioned(spark, ws.path("latest"), jobs.LATEST_LAYOUT).collect()}
    assert got == {"A": dt.datetime(2024, 3, 2, 6, 0), "B": dt.datetime(2024, 3, 1, 7, 0)}


def test_stream_curate_produces_each_raw_row_once(spark, scratch_dir):
    from tests.builders import raw_frame, raw_row

    ws = Workspace(spark, "stream-curate")
    cur = ws.table("curated", CURATED_LAYOUT)
    landing = f"{scratch_dir}/raw"
    a = raw_frame(spark, [raw_row("A", "2024-03-01T06:00:05", "2024-03-01T06:00", "1.0", "1", "1.0")] * 2)
    b = raw_frame(spark, [raw_row("B", "2024-03-01T07:00:05", "junk", "n/a", "2", "2.0")])
    a.write.parquet(f"{landing}/f1")
    jobs.stream_curate(spark, landing, a.schema, cur, ws.path("ck"))
    b.write.parquet(f"{landing}/f2")
    jobs.stream_curate(spark, landing, a.schema, cur, ws.path("ck"))
    jobs.stream_curate(spark, landing, a.schema, cur, ws.path("ck"))
    cols = ["city", "temperature", "humidity", "weather_time"]
    got = _sorted(tuple(r) for r in tables.read_table(spark, cur, CURATED_LAYOUT).select(*cols).collect())
    want = _sorted(tuple(r) for r in flatten_observations(a.unionByName(b)).select(*cols).collect())
    assert got == want


def test_dedup_across_micro_batches(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _batch(spark, range(0, 10)).write.parquet(f"{landing}/f1")
    _batch(spark, range(5, 12)).write.parquet(f"{landing}/f2")
    jobs.stream_dedup_responses(spark, landing, out, ck, max_files_per_trigger=1)
    ids = sorted(r.response_id for r in spark.read.parquet(out).collect())
    assert ids == list(range(12))


def test_outage_alerts_in_any_order_and_across_restarts(spark, scratch_dir):
    ok = body()
    at = lambda hour: (dt.datetime(2024, 10, 30) + dt.timedelta(hours=hour)).isoformat()
    # (location, hour, status): location 1 falls silent for 9 hours, 2 never answers, 3 is no longer polled.
    landed = [[(1, 0, 200), (1, 12, 200), (2, 1, 503), (3, 0, 200), (3, 2, 200)], [(1, 3, 200), (1, 5, 500), (2, 4, None), (1, 12, 429)], [(1, 13, 200), (1, 15, 200)]]
    ids = iter(range(100))
    files = [responses_frame(spark, [(next(ids), loc, "x", status, ok if status == 200 else None, None, at(h)) for loc, h, status in f]) for f in landed]
    files.append(files[0].unionByName(files[1]))  # all landed a second time
    alerts, ck = f"{scratch_dir}/alerts", f"{scratch_dir}/ck"

    def after(n):
        files[n].coalesce(1).write.parquet(f"{scratch_dir}/landing/f{n}")
        jobs.stream_outage_alerts(spark, f"{scratch_dir}/landing", alerts, ck, max_files_per_trigger=1)
        hours = lambda t: t and (t - dt.datetime(2024, 10, 30)).total_seconds() / 3600
        return {(r.location_id, hours(r.silent_since), hours(r.alert_at), hours(r.recovered_at), r.failures) for r in jobs.outage_alerts(spark, alerts).collect()}

    assert after(0) == {(1, 0, 3, 12, 0), (2, 1, 4, None, 1), (3, 2, 5, None, 0)}
    # A success that arrives late shortens the silence it falls into.
    second = {(1, 3, 6, 12, 2), (2, 1, 4, None, 2), (3, 2, 5, None, 0)}
    assert after(1) == second
    assert after(2) == second and after(3) == second
    # A batch repeated after a stop starts from the version before it.
    last = max(int(b) for b in os.listdir(f"{ck}/commits") if b.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{ck}/commits/{name}")
    jobs.stream_outage_alerts(spark, f"{scratch_dir}/landing", alerts, ck)
    assert {r.location_id: r.failures for r in jobs.outage_alerts(spark, alerts).collect()} == {1: 2, 2: 2, 3: 0}
