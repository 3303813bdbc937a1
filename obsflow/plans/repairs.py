"""Repair of batches that a repeated run appended twice: the extra copies leave raw and curated,
and the daily figures that they distorted are computed again."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.rounding import summary_measures
from obsflow.operators.few_matches import with_hint, written
from obsflow.operators.summarise import SUMMARY_MEASURES
from obsflow.plans.layers import StepReport, run_start
from obsflow.session import configure, shared_dir
from obsflow.sources.file_figures import on_days
from obsflow.sources.paths import children, path_exists, touch
from obsflow.sources.rewrites import finish_rewrites, replace_days
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT, TableLayout, quoted

CITY_DAY = ["city", "weather_date"]
CORRECTED = "_corrected"


@dataclass(frozen=True)
class Suspects:
    """The fingerprints that several rows of a table share, and the rows that may have one of them."""

    prints: DataFrame
    rows: DataFrame


def suspects(rows: DataFrame, apart: str | None = None, part: str | None = None) -> Suspects:
    """Rows that may be held more than once, with a fingerprint ``__print``, stored apart from the
    many that can't be, so that later steps needn't look for them again.

    Equal rows share their date ``part``, so only dates with shared fingerprints are read whole.
    """
    marked = with_fingerprint(rows, apart)
    shared = marked.groupBy("__print", *[part] if part else []).count().where("count > 1").drop("count")
    prints = written(shared, "repeated-prints")
    if part:
        marked = marked.where(on_days(part, [r[0] for r in prints.select(part).distinct().collect()]))
    likely = with_hint(marked, prints, {"__print": "__print"}).where("__may").drop("__may")
    return Suspects(prints, written(likely, "possible-copies"))


def repeated_rows(rows: DataFrame, apart: str | None = None, among: Suspects | None = None) -> DataFrame:
    """Rows held more than once: one of each set, with ``__copies`` and a fingerprint ``__print``.

    Rows are equal if all columns but ``apart`` are, NULLs and maps included; of ``apart``, the
    smallest value is given. Only fingerprints of the whole table are shuffled; full rows are
    shuffled and compared where several may share one. ``among`` are the table's ``suspects``,
    if they are known already.
    """
    compared = [c for c in rows.columns if c != apart]
    among = among or suspects(rows, apart)
    first = [F.min(apart).alias(apart)] if apart else []
    return among.rows.join(among.prints, "__print", "left_semi").groupBy("__print", *[quoted(c) for c in compared]).agg(
        F.count(F.lit(1)).alias("__copies"), *first).where("__copies > 1")


def with_fingerprint(rows: DataFrame, apart: str | None = None) -> DataFrame:
    """Adds ``__print``, a hash of all columns but ``apart`` and maps, which Spark can't hash."""
    hashed = [quoted(f.name) for f in rows.schema.fields if f.name != apart and not isinstance(f.dataType, T.MapType)]
    return rows.withColumn("__print", F.xxhash64(*hashed))


def repair_double_appends(
    spark: SparkSession, raw_table: str, curated_table: str, summary_table: str, journal: str,
    processed_at: dt.datetime | None = None,
) -> StepReport:
    """Keep one row of each set of copies in raw and curated, and correct the stored summary.

    Raw rows are copies if equal in every column, curated rows if equal in all but their
    processing time, of which the earliest stays; readings polled again have another ingestion
    time and stay. Where a city and date lost a curated row, their stored summary rows get new
    measures; no summary row is added or removed. Only dates with copies are rewritten.

    The distorted city-days are noted below ``journal`` before their copies go, so a run that
    stopped at any point is completed by the next one. Reports the rows removed from each table
    and the city-days corrected.
    """
    configure(spark)
    shared_dir(spark)
    root = journal.rstrip("/")
    for table, layout, kind in ((raw_table, RAW_LAYOUT, "raw"), (curated_table, CURATED_LAYOUT, "curated"),
                                (summary_table, SUMMARY_LAYOUT, "summary")):
        finish_rewrites(spark, table, layout, f"{root}/{kind}")
    raw = spark.table(raw_table)
    among = suspects(raw, part=RAW_LAYOUT.partition_column)
    raw_copies = repeated_rows(raw, among=among).checkpoint(eager=True)
    raw_removed = _keep_one(spark, raw_table, RAW_LAYOUT, raw_copies, among, f"{root}/raw")
    processed, curated = "silver_processed_timestamp", spark.table(curated_table)
    among = suspects(curated, processed, CURATED_LAYOUT.partition_column)
    copies = repeated_rows(curated, processed, among).checkpoint(eager=True)
    distorted = copies.where("city is not null and weather_date is not null").select(*CITY_DAY).distinct()
    distorted.write.parquet(f"{root}/distorted/run-{uuid.uuid4().hex[:12]}")
    curated_removed = _keep_one(spark, curated_table, CURATED_LAYOUT, copies, among, f"{root}/curated", processed)
    waiting = [f"{root}/distorted/{run}" for run in children(spark, f"{root}/distorted")
               if path_exists(spark, f"{root}/distorted/{run}/_SUCCESS") and not path_exists(spark, f"{root}/distorted/{run}/{CORRECTED}")]
    corrected = _correct(spark, curated_table, summary_table, spark.read.schema("city string, weather_date date").parquet(*waiting).distinct(),
                         f"{root}/summary", processed_at or run_start())
    for run in waiting:
        touch(spark, f"{run}/{CORRECTED}")
    return StepReport("repair_double_appends", {
        "raw_removed": raw_removed, "curated_removed": curated_removed, "city_days_corrected": corrected})


def _keep_one(
    spark: SparkSession, table: str, layout: TableLayout, copies: DataFrame, among: Suspects, journal: str, apart: str | None = None
) -> int:
    """Rewrite the dates of ``copies`` (see ``repeated_rows``) with one row of each set.

    The table is read once, for the rows that can't be copies; the rest come from ``among``.
    """
    part = layout.partition_column
    per_day = copies.groupBy(part).agg(F.sum(F.col("__copies") - 1).alias("extra")).collect()
    if not per_day:
        return 0
    days = [r[part] for r in per_day]
    rows = spark.table(table)
    prints = written(copies.select("__print").distinct(), "copied-prints")
    marked = with_hint(with_fingerprint(rows.where(on_days(part, days)), apart), among.prints, {"__print": "__print"})
    likely = among.rows.where(on_days(part, days))
    others = marked.where("not __may").drop("__may").unionByName(likely.join(prints, "__print", "left_anti"))
    # Rows that only share a fingerprint are told apart here.
    compared = [quoted(c) for c in rows.columns if c != apart]
    first = F.min(apart).alias(apart) if apart else F.first(F.lit(0)).alias("__any")
    once = likely.join(prints, "__print", "left_semi").groupBy(*compared).agg(first)
    columns = [quoted(c) for c in rows.columns]
    replace_days(spark, table, layout, others.select(*columns).unionByName(once.select(*columns)), days, journal)
    return sum(r["extra"] for r in per_day)


def _correct(
    spark: SparkSession, curated_table: str, summary_table: str, city_days: DataFrame, journal: str, stamp: dt.datetime
) -> int:
    """New measures for the stored summary rows of ``city_days``; returns how many have any."""
    stored = spark.table(summary_table)
    wanted = city_days.join(stored, CITY_DAY, "left_semi").checkpoint(eager=True)
    per_day = wanted.groupBy("weather_date").count().collect()
    if not per_day:
        return 0
    days = [r["weather_date"] for r in per_day]
    fresh = spark.table(curated_table).where(on_days("weather_date", days)).join(wanted, CITY_DAY, "left_semi").groupBy(
        *CITY_DAY).agg(*summary_measures()).withColumn("gold_processed_timestamp", F.lit(stamp).cast("timestamp"))
    figures = [*SUMMARY_MEASURES, "gold_processed_timestamp"]
    new = fresh.select(*CITY_DAY, F.struct(*figures).alias("__new"))
    rows = stored.where(on_days("weather_date", days)).join(new, CITY_DAY, "left").select(*CITY_DAY, *[
        F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) for c in figures])
    replace_days(spark, summary_table, SUMMARY_LAYOUT, rows, days, journal)
    return sum(r["count"] for r in per_day)
