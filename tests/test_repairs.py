"""Repairs of doubled batches and compaction keep every other row, also when a run stops part-way."""

from collections import Counter

import pytest

from obsflow.operators.summarise import daily_summary
from obsflow.plans import repairs
from obsflow.plans.compaction import compact_table
from obsflow.plans.workspace import Workspace
from obsflow.sources import rewrites, tables
from obsflow.sources.file_figures import data_files, table_location
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT
from tests.builders import curated_frame, curated_row, raw_frame, raw_row, summary_frame, ts
from tests.jobs import plans_of_overwrites

RAW_ROWS = [
    raw_row("Alder", "2024-01-01T06:00:05", "2024-01-01T06:00", "1.0"),
    raw_row("Alder", "2024-01-01T06:00:05", "2024-01-01T06:00", "1.0"),
    raw_row("Alder", "2024-01-01T06:00:05", "2024-01-01T06:00", "1.5"),
    raw_row("Alder", "2024-01-01T06:09:05", "2024-01-01T06:00", "1.0"),
    raw_row(None, "2024-01-02T06:00:05", current=None),
    raw_row(None, "2024-01-02T06:00:05", current=None),
    raw_row(None, "2024-01-02T06:00:05", current=None),
    raw_row("Birch", "2024-01-03T06:00:05", "2024-01-03T06:00", "2.0"),
]
LATER = {"silver_processed_timestamp": ts("2024-04-04T00:00:00")}
CURATED_ROWS = [
    curated_row("Alder", "2024-01-01T06:00:00", 1.0),
    curated_row("Alder", "2024-01-01T06:00:00", 1.0, **LATER),
    curated_row("Alder", "2024-01-01T09:00:00", 4.0),
    curated_row("alder", "2024-01-01T09:00:00", 9.0),
    curated_row("Birch", None, 5.0),
    curated_row("Birch", None, 5.0, **LATER),
    curated_row("Cedar", "2024-01-02T06:00:00", 6.0),
    curated_row("Cedar", "2024-01-02T06:00:00", 6.0),
    curated_row(None, "2024-01-02T06:00:00", 7.0),
    curated_row(None, "2024-01-02T06:00:00", 7.0),
]
OLD, NEW = ts("2024-05-05T00:00:00"), ts("2024-06-06T00:00:00")
DAY = ts("2024-01-01T00:00:00").date()
SUMMARY_ROWS = [
    ("Alder", DAY, 2.0, 4.0, 1.0, None, None, OLD), ("Alder", DAY, 2.1, 4.0, 1.0, None, None, OLD),
    ("alder", DAY, 8.0, 9.0, 9.0, None, None, OLD), (None, DAY, 1.0, 1.0, 1.0, 1.0, 1.0, OLD),
]


@pytest.fixture()
def job(spark):
    ws = Workspace(spark, "repair-test")
    return (ws.table("raw", RAW_LAYOUT, raw_frame(spark, RAW_ROWS)), ws.table("curated", CURATED_LAYOUT, curated_frame(spark, CURATED_ROWS)),
            ws.table("summary", SUMMARY_LAYOUT, summary_frame(spark, SUMMARY_ROWS)), ws.path("journal"))


def _texts(df):
    return Counter(str(r) for r in df.collect())


def _check(spark, job):
    raw, curated, summary, _ = job
    wanted_raw = [RAW_ROWS[i] for i in (0, 2, 3, 4, 7)]
    assert _texts(tables.read_table(spark, raw, RAW_LAYOUT)) == _texts(raw_frame(spark, wanted_raw))
    wanted = [CURATED_ROWS[i] for i in (0, 2, 3, 4, 6, 8)]
    assert _texts(tables.read_table(spark, curated, CURATED_LAYOUT)) == _texts(curated_frame(spark, wanted))
    new = ("Alder", DAY, 2.5, 4.0, 1.0, None, None, NEW)
    columns = SUMMARY_LAYOUT.columns
    assert _texts(spark.table(summary).select(columns)) == _texts(summary_frame(spark, [new, new, *SUMMARY_ROWS[2:]]))


def test_copies_go_and_only_distorted_days_are_corrected(spark, job):
    report = repairs.repair_double_appends(spark, *job, processed_at=NEW)
    assert report.counts == {"raw_removed": 3, "curated_removed": 4, "city_days_corrected": 1}
    _check(spark, job)
    again = repairs.repair_double_appends(spark, *job)
    assert set(again.counts.values()) == {0}
    _check(spark, job)


@pytest.mark.parametrize("writes_before_stop", [1, 2, 4])
def test_a_stopped_repair_is_completed_by_the_next(spark, job, monkeypatch, writes_before_stop):
    """Stops just after raw is overwritten, and before curated and the summary are."""
    overwrite, done = tables.overwrite_partitions, []

    def stopping(*arguments):
        if len(done) == writes_before_stop // 2:
            if writes_before_stop % 2:
                overwrite(*arguments)
            raise KeyboardInterrupt
        overwrite(*arguments)
        done.append(1)

    with monkeypatch.context() as broken:
        broken.setattr(tables, "overwrite_partitions", stopping)
        with pytest.raises(KeyboardInterrupt):
            repairs.repair_double_appends(spark, *job, processed_at=NEW)
    repairs.repair_double_appends(spark, *job, processed_at=NEW)
    _check(spark, job)


def test_only_possible_copies_are_shuffled_whole(spark, job, monkeypatch):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)  # as if the fingerprints were too many to broadcast
    try:
        plan = repairs.repeated_rows(spark.table(job[0]))._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set(key, before)
    for at in [i for i, line in enumerate(plan) if "Exchange hashpartitioning(__print" in line]:
        scan = next(i for i in range(at, len(plan)) if "Scan" in plan[i])
        assert any("Filter" in line for line in plan[at:scan])
    replacing = plans_of_overwrites(monkeypatch)
    repairs.repair_double_appends(spark, *job)
    assert len(replacing) == 3 and not any("Exchange" in p for p in replacing)


def test_each_rewrite_reads_its_table_once(spark, job, monkeypatch):
    replace, scans = repairs.replace_days, []

    def seen(session, name, layout, rows, *others):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        scans.append(sum("Scan" in line and name in line for line in plan.splitlines()))
        replace(session, name, layout, rows, *others)

    monkeypatch.setattr(repairs, "replace_days", seen)
    repairs.repair_double_appends(spark, *job, processed_at=NEW)
    assert scans == [1, 1, 1]
    _check(spark, job)


def test_tables_without_a_row_stay_empty(spark):
    ws = Workspace(spark, "repair-empty")
    made = [ws.table(kind, layout) for kind, layout in (("raw", RAW_LAYOUT), ("curated", CURATED_LAYOUT), ("summary", SUMMARY_LAYOUT))]
    report = repairs.repair_double_appends(spark, *made, ws.path("journal"))
    assert set(report.counts.values()) == {0} and all(spark.table(name).isEmpty() for name in made)


def test_unfinished_rewrites_leave_days_written_to_since(spark, job, monkeypatch):
    raw, journal = job[0], job[3]
    table = spark.table(raw)
    with monkeypatch.context() as broken:
        broken.setattr(rewrites, "_apply", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rewrites.replace_days(spark, raw, RAW_LAYOUT, table.dropDuplicates(["city", "ingestion_date"]),
                                  [r[0] for r in table.select("ingestion_date").distinct().collect()], journal)
    tables.append(spark, raw_frame(spark, [RAW_ROWS[3]]), raw, RAW_LAYOUT)
    rewrites.finish_rewrites(spark, raw, RAW_LAYOUT, journal)
    per_day = {str(r[0]): r[1] for r in spark.table(raw).groupBy("ingestion_date").count().collect()}
    assert per_day == {"2024-01-01": 5, "2024-01-02": 1, "2024-01-03": 1}


def test_repaired_tables_agree_with_their_summary(spark, data_dir):
    """On tables with batches appended twice, repaired days hold the figures of the rows left."""
    ws = Workspace(spark, "repair-data")
    names = {"raw": ("weather_raw", RAW_LAYOUT), "curated": ("weather_curated", CURATED_LAYOUT), "summary": ("daily_summary", SUMMARY_LAYOUT)}
    seeds = {k: spark.read.parquet(f"{data_dir}/sf0.001/{file}.parquet") for k, (file, _) in names.items()}
    made = [ws.table(k, layout, seeds[k]) for k, (_, layout) in names.items()]
    repairs.repair_double_appends(spark, *made, ws.path("journal"), processed_at=NEW)
    columns = [c for c in CURATED_LAYOUT.columns if c != "silver_processed_timestamp"]
    left = tables.read_table(spark, made[1], CURATED_LAYOUT)
    assert left.count() == seeds["curated"].select(columns).distinct().count()
    assert spark.table(made[0]).count() == seeds["raw"].groupBy(*seeds["raw"].columns).count().count()
    summary = spark.table(made[2])
    fixed = summary.where(summary.gold_processed_timestamp == NEW)
    measures = SUMMARY_LAYOUT.columns[:-1]
    assert fixed.count() > 0
    assert fixed.select(measures).exceptAll(daily_summary(left).select(measures)).count() == 0
    untouched = summary.where(summary.gold_processed_timestamp != NEW).select(SUMMARY_LAYOUT.columns)
    assert untouched.exceptAll(seeds["summary"].select(SUMMARY_LAYOUT.columns)).count() == 0


def _files(spark, table):
    return {r["file"] for r in data_files(spark, table_location(spark, table)).collect()}


def test_compaction_merges_files_and_changes_no_row(spark):
    ws = Workspace(spark, "compact-test")
    raw = ws.table("raw", RAW_LAYOUT)
    for rows in (RAW_ROWS[:2], RAW_ROWS[2:5], RAW_ROWS[5:]):
        tables.append(spark, raw_frame(spark, rows).coalesce(1), raw, RAW_LAYOUT)
    single = {f for f in _files(spark, raw) if "2024-01-03" in f}
    report = {str(r[0]): (r[1], r[2]) for r in compact_table(spark, raw, RAW_LAYOUT, ws.path("journal")).collect()}
    assert report == {"2024-01-01": (2, 1), "2024-01-02": (2, 1), "2024-01-03": (1, 1)}
    assert _texts(tables.read_table(spark, raw, RAW_LAYOUT)) == _texts(raw_frame(spark, RAW_ROWS))
    files = _files(spark, raw)
    assert single < files
    compact_table(spark, raw, RAW_LAYOUT, ws.path("journal"))
    assert _files(spark, raw) == files


def test_large_dates_are_split_by_size(spark):
    ws = Workspace(spark, "split-test")
    raw = ws.table("raw", RAW_LAYOUT)
    row = raw_frame(spark, RAW_ROWS[-1:])
    many = spark.range(60_000).crossJoin(row.drop("api_version")).selectExpr("*", "sha2(string(id), 512) AS api_version").drop("id")
    tables.append(spark, many.repartition(12), raw, RAW_LAYOUT)
    size = data_files(spark, table_location(spark, raw)).selectExpr("sum(bytes)").first()[0]
    compact_table(spark, raw, RAW_LAYOUT, ws.path("journal"), max_mb=1)
    sizes = [r["bytes"] for r in data_files(spark, table_location(spark, raw)).collect()]
    assert 1 < len(sizes) <= size // 2**20 + 1 and max(sizes) < 1.2 * 2**20
    assert spark.table(raw).select("api_version").distinct().count() == 60_000
    files = _files(spark, raw)
    compact_table(spark, raw, RAW_LAYOUT, ws.path("journal"), max_mb=1)
    assert _files(spark, raw) == files
    tables.append(spark, many.limit(1), raw, RAW_LAYOUT)
    compact_table(spark, raw, RAW_LAYOUT, ws.path("journal"), max_mb=1)
    assert len(_files(spark, raw)) == len(files) and spark.table(raw).count() == 60_001
