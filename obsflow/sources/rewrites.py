"""Rewriting whole days of a table so that a stop at any point loses and doubles no row.

The new contents are first written in full to a folder of their own, next to the names of the
data files they replace; only then are the days overwritten. A run that stopped in between is
completed by ``finish_rewrites``, which every job that rewrites days calls first. Days that
another job has written to since are left alone. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.sources import tables
from obsflow.sources.file_figures import data_files, on_days, table_location
from obsflow.sources.paths import children, path_exists, remove_own, touch
from obsflow.sources.tables import TableLayout

DONE = "_done"


def replace_days(
    spark: SparkSession, name: str, layout: TableLayout, rows: DataFrame, days: list[dt.date | None], journal: str,
    arrange: Callable[[DataFrame, str], DataFrame] | None = None,
) -> None:
    """Replace the contents of ``days`` in table ``name`` by ``rows``, which may be read from the
    table itself and must hold a row for each of these days.

    ``journal`` is a folder for this table's rewrites. ``arrange`` gets the written copy and its
    folder and deals its rows over the tasks that write the table's files; by default, each day
    gets as many as its size asks for.
    """
    run, part = f"{journal.rstrip('/')}/rewrite-{uuid.uuid4().hex[:12]}", layout.partition_column
    files = data_files(spark, table_location(spark, name))
    (files.where(on_days("day", days)) if part else files).write.parquet(f"{run}/replaced")
    rows = rows.select(*[tables.quoted(c) for c in spark.table(name).columns])
    if part:
        rows.hint("rebalance", F.col(part)).sortWithinPartitions(part).write.partitionBy(part).parquet(f"{run}/rows")
    else:
        rows.write.parquet(f"{run}/rows")
    _apply(spark, name, layout, run, arrange)
    remove_own(spark, run)


def finish_rewrites(spark: SparkSession, name: str, layout: TableLayout, journal: str) -> None:
    """Apply the rewrites of table ``name`` that stopped after their contents were written."""
    for child in children(spark, journal):
        run = f"{journal.rstrip('/')}/{child}"
        if child.startswith("rewrite-") and path_exists(spark, f"{run}/rows/_SUCCESS") and not path_exists(spark, f"{run}/{DONE}"):
            _apply(spark, name, layout, run)
            touch(spark, f"{run}/{DONE}")


def _apply(
    spark: SparkSession, name: str, layout: TableLayout, run: str, arrange: Callable[[DataFrame, str], DataFrame] | None = None,
) -> None:
    """Overwrite those days whose present files are all among the replaced ones, or gone."""
    part = layout.partition_column
    replaced = spark.read.parquet(f"{run}/replaced")
    changed = data_files(spark, table_location(spark, name)).join(replaced, "file", "left_anti")
    changed_days = {r[0] for r in changed.select("day").distinct().collect()}
    days = [r[0] for r in replaced.select("day").distinct().collect() if not part or r[0] not in changed_days]
    if not days or (not part and changed_days):
        return
    written = spark.read.schema(spark.table(name).schema).parquet(f"{run}/rows").where(on_days(part, days))
    if arrange:
        written = arrange(written, f"{run}/rows")
    # The copy lies in files of one day each, so its rows need neither shuffle nor sort.
    tables.overwrite_partitions(spark, written, name, layout, True)
