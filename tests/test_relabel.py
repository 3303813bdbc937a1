"""Cities get one spelling everywhere, and their figures come together."""

from collections import Counter

import pytest

from obsflow.operators.curate import unprocessed_rows
from obsflow.plans import relabel
from obsflow.plans.relabel import LOCATIONS_LAYOUT, unify_labels
from obsflow.plans.workspace import Workspace
from obsflow.sources import tables
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT
from tests.builders import curated_frame, curated_row, raw_frame, raw_row, summary_frame, ts
from tests.jobs import plans_of_overwrites

OLD, NEW = ts("2024-05-05T00:00:00"), ts("2024-06-06T00:00:00")
FIRST, SECOND = ts("2024-01-01T00:00:00").date(), ts("2024-01-02T00:00:00").date()
# "Ély" is written in composed and in decomposed form; "Fern" and "fern" tie.
SEEN = [(" Ély", "01"), (" Ély", "01"), ("ÉLY", "01"), ("ély ", "02"), ("Ely", "01"), (None, "01"),
        ("fern", "02"), ("Fern", "02"), ("Gorse", "02")]
KEPT = [" Ély", " Ély", " Ély", " Ély", "Ely", None, "Fern", "Fern", "Gorse"]


@pytest.fixture()
def job(spark):
    ws = Workspace(spark, "relabel-test")
    at = [f"2024-01-{day}T06:0{i}:00" for i, (_, day) in enumerate(SEEN)]
    raw = [raw_row(city, t, t[:16], "1.0") for (city, _), t in zip(SEEN, at)]
    curated = [curated_row(city, t, float(i), ingested=t) for i, ((city, _), t) in enumerate(zip(SEEN, at))]
    summary = [(" Ély", FIRST, 9.0, 9.0, 9.0, None, None, OLD), ("ÉLY", FIRST, 8.0, 8.0, 8.0, None, None, OLD),
               ("ély ", SECOND, 3.0, 3.0, 3.0, None, None, OLD), ("fern", SECOND, 7.0, 7.0, 7.0, None, None, OLD),
               ("Gorse", SECOND, 5.0, 5.0, 5.0, None, None, OLD)]
    places = spark.createDataFrame([(1, "ÉLY", 1.0, 2.0), (2, None, 1.0, 2.0), (3, "GORSE", 1.0, 2.0), (4, "HEATH", 1.0, 2.0)],
                                   LOCATIONS_LAYOUT.schema)
    return (ws.table("raw", RAW_LAYOUT, raw_frame(spark, raw)), ws.table("curated", CURATED_LAYOUT, curated_frame(spark, curated)),
            ws.table("summary", SUMMARY_LAYOUT, summary_frame(spark, summary)), ws.table("locations", LOCATIONS_LAYOUT, places), ws.path("journal"))


def _check(spark, job):
    raw, curated, summary, locations, _ = job
    got = {r.temperature: r.city for r in spark.table(curated).collect()}
    assert got == dict(enumerate(KEPT))
    assert Counter(r.city for r in spark.table(raw).collect()) == Counter(KEPT)
    assert {r.location_id: r.city for r in spark.table(locations).collect()} == {1: " Ély", 2: None, 3: "Gorse", 4: "HEATH"}
    figures = sorted((r.city, r.weather_date, r.avg_temperature) for r in spark.table(summary).collect())
    assert figures == sorted([(" Ély", FIRST, 1.0), (" Ély", SECOND, 3.0), ("Fern", SECOND, 6.5), ("Gorse", SECOND, 5.0)])
    waiting = unprocessed_rows(tables.read_table(spark, raw, RAW_LAYOUT).where("city is not null"), spark.table(curated))
    assert waiting.count() == 0


def test_spellings_come_together_once(spark, job):
    report = {r.spelling: (r.kept, r.curated_rows, r.locations_rows) for r in unify_labels(spark, *job, processed_at=NEW).collect()}
    assert report == {"ÉLY": (" Ély", 1, 1), "ély ": (" Ély", 1, 0), "fern": ("Fern", 1, 0), "GORSE": ("Gorse", 0, 1)}
    _check(spark, job)
    assert unify_labels(spark, *job).isEmpty()


def test_large_tables_are_shuffled_once(spark, job, monkeypatch):
    """Rows are dealt by date when they get their labels, and not again when days are replaced."""
    plans, relabelled = [], relabel.relabelled

    def seen(*arguments):
        rows = relabelled(*arguments)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(relabel, "relabelled", seen)
    replacing = plans_of_overwrites(monkeypatch)
    unify_labels(spark, *job)
    assert len(plans) == 5 and not any("Exchange hashpartitioning" in p for p in plans)
    assert len(replacing) == 4 and not any("Exchange" in p for p in replacing)


def test_each_rewrite_reads_one_table_once(spark, job, monkeypatch):
    """What to change is told from stored counts, and new figures are computed once."""
    replace, scans = relabel.replace_days, []

    def seen(session, name, layout, rows, *others):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        scans.append(sum("Scan" in line and any(table in line for table in job[:4]) for line in plan.splitlines()))
        replace(session, name, layout, rows, *others)

    monkeypatch.setattr(relabel, "replace_days", seen)
    unify_labels(spark, *job, processed_at=NEW)
    assert scans == [1, 1, 1, 1]
    _check(spark, job)


def test_rows_without_a_label_or_date_and_equal_rows_stay(spark):
    ws = Workspace(spark, "relabel-odd")
    rows = [curated_row("Alder", None, 1.0), curated_row("Alder", None, 1.0), curated_row("ALDER", None, 2.0), curated_row(None, None, 3.0),
            curated_row("", "2024-01-01T06:00:00", 4.0), curated_row(" ", "2024-01-01T06:00:00", 5.0)]
    summary = [("ALDER", FIRST, 2.0, 2.0, 2.0, None, None, OLD), (None, FIRST, 3.0, 3.0, 3.0, None, None, OLD)]
    curated = ws.table("curated", CURATED_LAYOUT, curated_frame(spark, rows))
    stored = ws.table("summary", SUMMARY_LAYOUT, summary_frame(spark, summary))
    unify_labels(spark, ws.table("raw", RAW_LAYOUT), curated, stored, ws.table("locations", LOCATIONS_LAYOUT), ws.path("journal"))
    assert Counter((r.city, r.temperature) for r in spark.table(curated).collect()) == Counter(
        [("Alder", 1.0), ("Alder", 1.0), ("Alder", 2.0), (None, 3.0), ("", 4.0), ("", 5.0)])
    assert {(r.city, r.avg_temperature) for r in spark.table(stored).collect()} == {("Alder", 2.0), (None, 3.0)}


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_a_stopped_run_is_completed_by_the_next(spark, job, monkeypatch, writes_before_stop):
    overwrite, done = tables.overwrite_partitions, []

    def stopping(*arguments):
        if len(done) == writes_before_stop:
            raise KeyboardInterrupt
        overwrite(*arguments)
        done.append(1)

    with monkeypatch.context() as broken:
        broken.setattr(tables, "overwrite_partitions", stopping)
        with pytest.raises(KeyboardInterrupt):
            unify_labels(spark, *job, processed_at=NEW)
    unify_labels(spark, *job, processed_at=NEW)
    _check(spark, job)
