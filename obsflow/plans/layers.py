"""The three layers as jobs over catalog tables: ingest to raw, curate, refresh the summary.

Each job takes table names (and a staging folder where it needs one), writes only
what its step owns, and returns a report of row counts. Tables are created on first
use. A step that fails raises before the next one starts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.operators.curate import compare_digests, flatten_observations, key_digest, unprocessed_in_days, unprocessed_rows
from obsflow.operators.summarise import (compare_with_stored, latest_day_summary, merge_partials, out_of_date,
                                         partial_figures, summary_for_dates)
from obsflow.session import configure, shared_dir
from obsflow.sources import tables
from obsflow.sources.file_figures import file_figures
from obsflow.sources.fetch import fetch_observations, land_answers
from obsflow.sources.responses import (
    DECLARED_KINDS,
    KIND_TYPES,
    column_for,
    decode_bodies,
    dedup_responses,
    body_field_kinds,
    is_success,
    with_reason,
)
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT, SchemaMismatch
from obsflow.schemas import BODY_FIELDS

# Marks text columns of raw whose body field may hold values of any kind.
ANY_KIND = {"comment": "values of any kind, as text"}

DEFAULT_SOURCE = "conditions-api-v2"


@dataclass
class StepReport:
    step: str
    counts: dict = field(default_factory=dict)

    def as_dict(self) -> dict:
        return asdict(self)


def run_start() -> dt.datetime:
    """The run's start instant, shared by every row a run writes."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _stamp(ts: dt.datetime):
    return F.lit(ts).cast("timestamp")


def discover_body_fields(successes: DataFrame, stored: T.StructType | None = None) -> T.StructType:
    """New top-level body fields and their Spark types, checked against the declared ones.

    A declared field seen with a kind it cannot take raises ``SchemaMismatch``. A new field of
    mixed kinds, or without any value yet, is text, and its column is marked as taking values of
    any kind; fields with such a mark in ``stored``, the table's columns, stay so. The result is
    one row per distinct field name, so it is small.
    """
    declared = {f.name.lower(): f for f in BODY_FIELDS.fields}
    open_columns = {f.name.lower() for f in stored.fields if f.metadata.get("comment") == ANY_KIND["comment"]} if stored else set()
    fields = sorted(body_field_kinds(successes).collect(), key=lambda r: r["field"])
    kinds: dict[str, set[str]] = {}
    for row in fields:
        kinds.setdefault(row["field"].lower(), set()).update({row["kind"]} - {"null"})
    extra = []
    for row in fields:
        name, key = row["field"], row["field"].lower()
        if key == "city":
            continue  # the requested label wins over the body's
        if key in declared:
            kind = declared[key].dataType.simpleString()
            if row["kind"] not in DECLARED_KINDS[kind]:
                raise SchemaMismatch(f"body field {name!r} has kind {row['kind']}, expected {kind}")
            if name != declared[key].name:
                extra.append(T.StructField(name, declared[key].dataType))
        else:
            kind = next(iter(kinds[key])) if len(kinds[key]) == 1 and column_for(key) not in open_columns else "mixed"
            extra.append(T.StructField(name, KIND_TYPES[kind], metadata=ANY_KIND if kind == "mixed" else None))
    return T.StructType(extra)


def ingest_raw(
    spark: SparkSession,
    responses: DataFrame,
    raw_table: str,
    failures_path: str,
    source: str = DEFAULT_SOURCE,
    raw_location: str | None = None,
) -> StepReport:
    """Landed responses to raw rows appended to ``raw_table``; failures set aside.

    Copies of one response_id count once. Failed attempts (with status and error)
    are appended to the Parquet folder ``failures_path``. When nothing succeeded,
    nothing is written to raw and the job succeeds. New top-level body fields are
    added to the raw table as columns before the append, under ``body_<name>`` where ingestion
    has a column of that name itself; a known field of an incompatible kind fails the batch
    before any write. Each raw row keeps its
    ``response_id``, by which a rerun of the same batch finds what it has stored.
    """
    configure(spark)
    tables.create_table(spark, raw_table, RAW_LAYOUT, raw_location)
    attempts = _materialized(dedup_responses(responses).withColumn("ok", is_success()))
    failures = with_reason(attempts.where(~F.col("ok")))
    successes = attempts.where(F.col("ok")).drop("ok")
    report = StepReport("ingest_raw")
    if successes.isEmpty():
        failures = _materialized(_not_yet_recorded(spark, failures, failures_path))
        failed = failures.count()
        if failed:
            failures.write.mode("append").parquet(failures_path)
        report.counts = {"fetched": 0, "succeeded": 0, "failed": failed, "raw_rows_added": 0}
        return report
    extra = discover_body_fields(successes, spark.table(raw_table).schema)
    decoded = decode_bodies(successes, extra)
    known = {f.name.lower() for f in BODY_FIELDS.fields}
    rows = decoded.select(
        "response_id", "city", "current", "current_units", "elevation", "generationtime_ms",
        F.lit(source).alias("ingestion_source"),
        F.col("fetched_at").alias("ingestion_timestamp"),
        "latitude", "longitude", "timezone", "timezone_abbreviation", "utc_offset_seconds", "api_version",
        *[F.col(tables.quoted(c)) for c in decoded.columns if c.lower() in {column_for(f.name).lower() for f in extra.fields} - known],
    )
    # Types are checked, and new columns added, before anything is written.
    rows = tables.align_to_table(spark, rows, raw_table, RAW_LAYOUT, evolve=True)
    # A rerun of the same landed batch (after a failure part-way) must not add its rows twice.
    rows = _not_yet_ingested(spark, rows, raw_table)
    failures = _not_yet_recorded(spark, failures, failures_path)
    failed_obs = Observation("failures")
    failures.observe(failed_obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(failures_path)
    added = Observation("raw_added")
    tables.append(spark, rows.observe(added, F.count(F.lit(1)).alias("n")), raw_table, RAW_LAYOUT, evolve=True)
    n_added = added.get["n"]
    n_failed = failed_obs.get["n"]
    report.counts = {
        "fetched": n_added + n_failed,
        "succeeded": n_added,
        "failed": n_failed,
        "raw_rows_added": n_added,
    }
    return report


def _not_yet_ingested(spark: SparkSession, rows: DataFrame, raw_table: str) -> DataFrame:
    """Rows whose ``response_id`` is not in the raw table yet; only the raw partitions of
    the batch's ingestion dates are read."""
    keys = tables.read_table(spark, raw_table)
    if "ingestion_date" in keys.columns:
        dates = rows.select(F.to_date("ingestion_timestamp").alias("ingestion_date")).distinct()
        keys = keys.join(dates, "ingestion_date", "left_semi")
    return rows.join(keys.select("response_id").where("response_id is not null"), "response_id", "left_anti").select(*[
        F.col(tables.quoted(c)) for c in rows.columns])


def _not_yet_recorded(spark: SparkSession, failures: DataFrame, failures_path: str) -> DataFrame:
    """Failed attempts whose response_id is not in the failures output yet. Of that, only the
    batch's span of fetch times is read."""
    from obsflow.sources.paths import path_exists

    if not path_exists(spark, failures_path):
        return failures
    first, last = failures.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    seen = spark.read.parquet(failures_path).where(F.col("fetched_at").between(F.lit(first), F.lit(last))).select(
        F.col("response_id").alias("seen_id"))
    return failures.join(seen, failures["response_id"] == seen["seen_id"], "left_anti")


def _materialized(df: DataFrame) -> DataFrame:
    """Compute a batch once for the several writes that use it (a reliable checkpoint in
    the shared folder when the session has one)."""
    return df.checkpoint(eager=True) if df.sparkSession.sparkContext.getCheckpointDir() else df


def rows_to_curate(spark: SparkSession, raw_table: str, curated_table: str) -> DataFrame:
    """Raw rows whose key has not reached curated, wherever in history they lie.

    Each table keeps digests of its keys by data file and ingestion day. A run reads the keys
    of files added since the last one, and compares keys only on days whose digests differ.
    Where raw is a view, whose files aren't known, all keys are compared.
    """
    raw = tables.read_table(spark, raw_table)
    curated = tables.read_table(spark, curated_table, CURATED_LAYOUT)
    day = {"day": F.to_date("ingestion_timestamp")}
    raw_digests = file_figures(spark, raw_table, RAW_LAYOUT, "key_digests", day, key_digest())
    if raw_digests is None:
        shared_dir(spark)  # missing keys are checkpointed to the shared folder
        return unprocessed_rows(raw, curated, partition=RAW_LAYOUT.partition_column)
    curated_digests = file_figures(spark, curated_table, CURATED_LAYOUT, "key_digests", day, key_digest())
    return unprocessed_in_days(raw, curated, RAW_LAYOUT.partition_column, compare_digests(raw_digests, curated_digests))


def curate_incremental(
    spark: SparkSession,
    raw_table: str,
    curated_table: str,
    processed_at: dt.datetime | None = None,
    curated_location: str | None = None,
) -> StepReport:
    """Flatten raw rows whose key has not reached curated and append them by name.

    Re-running at once adds nothing when keys are non-NULL. The raw row count and the
    new row count are gathered on the way. See ``rows_to_curate`` for what is read.
    """
    configure(spark)
    stamp = processed_at or run_start()
    tables.create_table(spark, curated_table, CURATED_LAYOUT, curated_location)
    new_obs = Observation("new_rows")
    flat = flatten_observations(rows_to_curate(spark, raw_table, curated_table), _stamp(stamp)).observe(new_obs, F.count(F.lit(1)).alias("n"))
    tables.append(spark, flat, curated_table, CURATED_LAYOUT)
    return StepReport("curate_incremental", {"raw_rows": tables.read_table(spark, raw_table).count(), "new_rows": new_obs.get["n"]})


def _write_summary(
    spark: SparkSession, source: DataFrame, summary_table: str, staging_root: str, stamp: dt.datetime,
    summary_location: str | None, null_safe: bool = False,
) -> int:
    tables.create_table(spark, summary_table, SUMMARY_LAYOUT, summary_location)
    stamped = source.withColumn("gold_processed_timestamp", _stamp(stamp))
    return tables.upsert_by_key(spark, stamped, summary_table, SUMMARY_LAYOUT, ["city", "weather_date"], staging_root, null_safe)


def refresh_summary(
    spark: SparkSession,
    curated_table: str,
    summary_table: str,
    staging_root: str,
    processed_at: dt.datetime | None = None,
    summary_location: str | None = None,
) -> StepReport:
    """Recompute the newest observation day per city and upsert it into the summary.

    Only that day's partition is rewritten. When curated has no timed row, the summary
    is left unchanged.
    """
    configure(spark)
    stamp = processed_at or run_start()
    # Keep the partition column: the newest day and its slice then come from partitions.
    curated = tables.read_table(spark, curated_table)
    source = latest_day_summary(curated)
    n = _write_summary(spark, source, summary_table, staging_root, stamp, summary_location)
    return StepReport("refresh_summary", {"upserted": n})


def top_up_summary(
    spark: SparkSession,
    curated_table: str,
    summary_table: str,
    staging_root: str,
    processed_at: dt.datetime | None = None,
    summary_location: str | None = None,
) -> StepReport:
    """Bring every day of the summary up to date, reading only curated rows added since the last run.

    The curated table keeps exact sums and counts per data file, city and day. They are put
    together for all days, and city-days whose stored figures differ, or that have none, are
    upserted; all others keep their rows and timestamps. A run that stopped is made up for by
    the next one. The figures equal those of ``backfill_summary``.
    """
    configure(spark)
    stamp = processed_at or run_start()
    partials = file_figures(spark, curated_table, CURATED_LAYOUT, "daily_partials", {
        "city": F.col("city"), "weather_date": F.to_date("weather_time")}, partial_figures())
    if partials is None:
        raise ValueError(f"{curated_table} must be a table, not a view")
    tables.create_table(spark, summary_table, SUMMARY_LAYOUT, summary_location)
    stale = out_of_date(merge_partials(partials), tables.read_table(spark, summary_table))
    n = _write_summary(spark, stale, summary_table, staging_root, stamp, summary_location, null_safe=True)
    return StepReport("top_up_summary", {"upserted": n})


def backfill_summary(
    spark: SparkSession,
    curated_table: str,
    summary_table: str,
    staging_root: str,
    dates: list[dt.date] | None = None,
    processed_at: dt.datetime | None = None,
    summary_location: str | None = None,
    report_path: str | None = None,
) -> StepReport:
    """Recompute and upsert the summary for the given dates (default: every date in curated),
    so late rows reach it. Rows of other dates are kept.

    With ``report_path``, a row telling how many city-days changed value is appended to that
    Parquet folder, which keeps the rows of earlier runs.
    """
    configure(spark)
    stamp = processed_at or run_start()
    curated = tables.read_table(spark, curated_table)
    wanted = None
    if dates is not None:
        if "weather_date" in curated.columns:
            curated = curated.where(F.col("weather_date").isin(dates))
        wanted = spark.createDataFrame([(d,) for d in dates], "weather_date date")
    source = summary_for_dates(curated.drop("weather_date"), wanted)
    tables.create_table(spark, summary_table, SUMMARY_LAYOUT, summary_location)
    changes = None
    if report_path is not None:
        shared_dir(spark)
        source = source.checkpoint(eager=True)
        # Counted before the upsert, which overwrites what is compared.
        changes = compare_with_stored(source, tables.read_table(spark, summary_table)).select(
            _stamp(stamp).alias("run_timestamp"), "*").checkpoint(eager=True)
    n = _write_summary(spark, source, summary_table, staging_root, stamp, summary_location)
    if changes is not None:
        changes.write.mode("append").parquet(report_path)
    return StepReport("backfill_summary", {"upserted": n})


def rebuild_curated(
    spark: SparkSession,
    raw_table: str,
    curated_table: str,
    staging_root: str,
    processed_at: dt.datetime | None = None,
    curated_location: str | None = None,
) -> StepReport:
    """Replace curated with the flattening of the whole raw table.

    The new contents are fully written to a staging folder first; the table is
    overwritten only from that complete copy.
    """
    configure(spark)
    stamp = processed_at or run_start()
    tables.create_table(spark, curated_table, CURATED_LAYOUT, curated_location)
    raw = tables.read_table(spark, raw_table, RAW_LAYOUT)
    flat = flatten_observations(raw, _stamp(stamp))
    staging = f"{staging_root.rstrip('/')}/rebuild-{stamp.strftime('%Y%m%dT%H%M%S%f')}"
    rows = tables.replace_contents(spark, flat, curated_table, CURATED_LAYOUT, staging)
    return StepReport("rebuild_curated", {"rows": rows})


def poll_into_raw(
    spark: SparkSession,
    locations: DataFrame,
    base_url: str,
    run_id: int,
    landing: str,
    raw_table: str,
    failures_path: str,
    source: str = DEFAULT_SOURCE,
    **fetching,
) -> StepReport:
    """Request every valid location once, land the answers and ingest them into raw.

    ``fetching`` goes to ``fetch_observations`` (transport, partitions, timeout, attempts).
    Answers are landed before they are ingested, so a run that stops in between is finished
    by ingesting its landing folder, without asking the service again.
    """
    landed = fetch_observations(spark, locations, base_url, run_id, landing, **fetching)
    report = ingest_raw(spark, landed, raw_table, failures_path, source)
    return StepReport("poll_into_raw", {"requests": landed.count(), **report.counts})


def poll_runs_into_raw(
    spark: SparkSession,
    locations: DataFrame,
    runs: list[int],
    service: Callable[[DataFrame], DataFrame],
    landing: str,
    raw_table: str,
    failures_path: str,
    source: str = DEFAULT_SOURCE,
) -> StepReport:
    """Ask ``service`` for every valid location once in each of ``runs`` and ingest the answers,
    which are landed first; see ``land_answers``."""
    landed = land_answers(spark, locations, runs, service, landing)
    report = ingest_raw(spark, landed, raw_table, failures_path, source)
    return StepReport("poll_runs_into_raw", {"requests": landed.count(), **report.counts})


def export_summary_files(spark: SparkSession, summary: DataFrame, folder: str) -> DataFrame:
    """Write the summary to a Parquet folder partitioned by ``weather_date``.

    Only the days present in ``summary`` are replaced (dynamic partition overwrite);
    other days' folders are left untouched. Returns the folder read back.
    """
    configure(spark)
    (
        summary.select(*SUMMARY_LAYOUT.columns)
        .sortWithinPartitions("weather_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("weather_date")
        .parquet(folder)
    )
    return read_export(spark, folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType([f for f in SUMMARY_LAYOUT.schema.fields if f.name != "weather_date"]
                          + [T.StructField("weather_date", T.DateType())])
    return spark.read.schema(schema).parquet(folder).select(*SUMMARY_LAYOUT.columns)


def end_to_end(
    spark: SparkSession,
    responses: DataFrame,
    raw_table: str,
    curated_table: str,
    summary_table: str,
    failures_path: str,
    staging_root: str,
    source: str = DEFAULT_SOURCE,
) -> list[StepReport]:
    """Ingest, curate and refresh the summary in order on one session.

    Each step commits its own table before the next starts, so a failed run is resumed
    by running again: curation only picks up raw rows without a curated key, and the
    summary refresh is an idempotent upsert.
    """
    reports = [ingest_raw(spark, responses, raw_table, failures_path, source)]
    reports.append(curate_incremental(spark, raw_table, curated_table))
    reports.append(refresh_summary(spark, curated_table, summary_table, staging_root))
    return reports
