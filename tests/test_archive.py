"""The raw archive loses and doubles no row, also when a run stops part-way."""

import pytest

from obsflow.operators.curate import flatten_observations, unprocessed_rows
from obsflow.plans import archive
from obsflow.plans.workspace import Workspace
from obsflow.sources import tables
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT
from tests.builders import raw_frame, raw_row

CURATED_ROWS = [
    raw_row("Alder", "2024-01-01T06:00:05", "2024-01-01T06:00", "1.0"),
    raw_row("Alder", "2024-01-01T06:00:05", "2024-01-01T06:00", "1.0"),
    raw_row("Birch", "2024-01-02T06:00:05", "2024-01-02T06:00", "2.0"),
    raw_row("Birch", "2024-03-01T06:00:05", "2024-03-01T06:00", "3.0"),
    raw_row(None, "2024-01-02T06:00:05", "2024-01-02T06:00", "4.0"),
]
WAITING = [raw_row("Cedar", "2024-01-02T07:00:05", "2024-01-02T07:00", "5.0")]


@pytest.fixture()
def job(spark):
    ws = Workspace(spark, "archive-test")
    raw = ws.table("raw", RAW_LAYOUT, raw_frame(spark, CURATED_ROWS + WAITING))
    cur = ws.table("curated", CURATED_LAYOUT, flatten_observations(raw_frame(spark, CURATED_ROWS)))
    return ws, raw, cur, (raw, cur, ws.path("archive"), ws.path("staging"))


def _where(spark, ws, raw):
    return sorted((r.city or "", r.ingestion_timestamp.isoformat()[:10], r.archived)
                  for r in archive.raw_with_archive(spark, raw, ws.path("archive")).collect())


WANTED = [("", "2024-01-02", False), ("Alder", "2024-01-01", True), ("Alder", "2024-01-01", True),
          ("Birch", "2024-01-02", True), ("Birch", "2024-03-01", False), ("Cedar", "2024-01-02", False)]


def test_only_old_curated_rows_move_and_once(spark, job):
    ws, raw, cur, arguments = job

    def waiting():
        return unprocessed_rows(tables.read_table(spark, raw, RAW_LAYOUT), tables.read_table(spark, cur)).count()

    before = waiting()
    assert archive.archive_raw(spark, *arguments).counts == {"moved": 3, "held_back": 2}
    assert _where(spark, ws, raw) == WANTED
    assert archive.archive_raw(spark, *arguments).counts == {"moved": 0, "held_back": 2}
    assert _where(spark, ws, raw) == WANTED
    assert waiting() == before


@pytest.mark.parametrize("step", ["_remove_from_raw", "touch"])
def test_a_stopped_run_is_finished_by_the_next(spark, job, monkeypatch, step):
    ws, raw, _, arguments = job

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(archive, step, stop)
        with pytest.raises(KeyboardInterrupt):
            archive.archive_raw(spark, *arguments)
    archive.archive_raw(spark, *arguments)
    assert _where(spark, ws, raw) == WANTED
