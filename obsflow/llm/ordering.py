"""Places of rows within their groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.frames import written


def in_order(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """``df`` stored in the order of ``keys`` (nulls first), with ``__at``, a number that grows
    in that order. Rows are dealt by ranges of all keys, so equal first keys spread over tasks."""
    at = F.monotonically_increasing_id()
    return written(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", at), label)


def spans(rows: DataFrame, group: list[str]) -> DataFrame:
    """Where each group lies in rows from ``in_order``, whose keys start with ``group``: one row
    for each task that wrote some of it, with ``n`` rows, ``before`` in earlier tasks, ``total``."""
    part = F.shiftright("__at", 33).alias("__part")
    found = rows.groupBy(*group, part).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumns({"before": F.coalesce(F.sum("n").over(upto), F.lit(0)), "total": F.sum("n").over(whole)})


def with_places(rows: DataFrame, found: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each group, and all that ``found`` (``spans``,
    perhaps with more columns) says of the group."""
    found = written(found, "spans")  # its size is then known to the planner, which decides on a broadcast
    added = [c for c in found.columns if c not in [*group, "__part", "__first", "n", "before"]]
    side = found.withColumnsRenamed({c: f"__g_{c}" for c in group})
    same = F.shiftright("__at", 33) == F.col("__part")
    for c in group:
        same = same & rows[c].eqNullSafe(side[f"__g_{c}"])
    place = F.col("__at") - F.col("__first") + F.col("before")
    return rows.join(side, same).select(*[rows[c] for c in rows.columns if c != "__at"], place.alias("place"), *added)
