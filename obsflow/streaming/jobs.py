"""Streaming jobs: ingestion, curation, daily figures, failure windows, latest conditions,
response de-duplication and the per-micro-batch summary refresh."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.rounding import summary_measures
from obsflow.operators import outages
from obsflow.operators.curate import flatten_observations
from obsflow.plans import layers
from obsflow.schemas import CURATED, RESPONSES
from obsflow.sources import tables
from obsflow.sources.responses import is_success
from obsflow.sources.tables import CURATED_LAYOUT, SUMMARY_LAYOUT, TableLayout
from obsflow.sources.paths import children, remove_own, touch
from obsflow.streaming.common import once_per_batch, read_landing, run_to_end

DAILY_FIGURES_LAYOUT = TableLayout(
    T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("weather_date", T.DateType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("min_temperature", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("avg_wind_speed", T.DoubleType()),
        T.StructField("observations", T.LongType()),
    ]),
    "weather_date",
    None,
)

FAILURE_WINDOWS_LAYOUT = TableLayout(
    T.StructType([
        T.StructField("location_id", T.LongType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("failures", T.LongType()),
        T.StructField("timeouts", T.LongType()),
        T.StructField("day", T.DateType()),
    ]),
    "day",
    None,
)

LATEST_LAYOUT = TableLayout(
    T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("weather_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("temperature_unit", T.StringType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_speed_unit", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ])
)


def dedup_attempts(stream: DataFrame) -> DataFrame:
    """Drop copies of a response_id across micro-batches. Every seen id stays in the state
    store, since copies may land long after the original."""
    return stream.dropDuplicates(["response_id"])


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint) unless
    the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def stream_ingest_raw(
    spark: SparkSession,
    landing: str,
    raw_table: str,
    failures_path: str,
    checkpoint: str,
    source: str = layers.DEFAULT_SOURCE,
    max_files_per_trigger: int | None = None,
) -> None:
    """Landed responses to the raw table as they arrive.

    Copies of a response_id are dropped across micro-batches by streaming state kept in
    the checkpoint; each micro-batch runs the batch ingestion step (schema evolution,
    failures output, append by name) exactly once.
    """
    use_disk_backed_state(spark)
    stream = dedup_attempts(read_landing(spark, landing, RESPONSES, max_files_per_trigger))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        layers.ingest_raw(batch.sparkSession, batch, raw_table, failures_path, source)

    run_to_end(stream.writeStream.foreachBatch(once_per_batch(f"{checkpoint}/obsflow-commits", ingest)), checkpoint)


def stream_curate(
    spark: SparkSession,
    raw_landing: str,
    raw_schema: T.StructType,
    curated_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Flatten raw files as they are appended and append the rows to the curated table.

    A batch's processing time is noted before it is written. If the job stops before the
    batch is marked as done, its replay takes the same time and adds only the rows that the
    table doesn't hold yet.
    """
    tables.create_table(spark, curated_table, CURATED_LAYOUT)
    stream = read_landing(spark, raw_landing, raw_schema, max_files_per_trigger)

    def curate(batch: DataFrame, batch_id: int) -> None:
        spark, notes = batch.sparkSession, f"{checkpoint}/obsflow-started"
        started = [n for n in children(spark, notes) if n.startswith(f"{batch_id:012d}-")]
        micros = int(started[0].split("-")[1]) if started else time.time_ns() // 1000
        rows = flatten_observations(batch, F.timestamp_micros(F.lit(micros)))
        if started:
            stored = tables.read_table(spark, curated_table, CURATED_LAYOUT).select(*rows.columns)
            rows = rows.exceptAll(stored.where(F.col("silver_processed_timestamp") == F.timestamp_micros(F.lit(micros))))
        else:
            touch(spark, f"{notes}/{batch_id:012d}-{micros}")
        tables.append(spark, rows, curated_table, CURATED_LAYOUT)

    run_to_end(stream.writeStream.foreachBatch(once_per_batch(f"{checkpoint}/obsflow-commits", curate)), checkpoint)


def _daily_figures(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("weather_time").isNotNull())
        .groupBy("city", F.to_date("weather_time").alias("weather_date"))
        .agg(*summary_measures(), F.count(F.lit(1)).alias("observations"))
    )


def stream_daily_summary(
    spark: SparkSession,
    curated_landing: str,
    figures_table: str,
    checkpoint: str,
    staging_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Daily figures per city maintained from curated rows as they arrive.

    No watermark: a late row updates its day whenever it comes. Exact sums and counts
    live in the streaming state; each micro-batch upserts only the days it changed.
    """
    use_disk_backed_state(spark)
    tables.create_table(spark, figures_table, DAILY_FIGURES_LAYOUT)
    stream = read_landing(spark, curated_landing, CURATED, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        tables.upsert_by_key(
            batch.sparkSession, batch, figures_table, DAILY_FIGURES_LAYOUT, ["city", "weather_date"], staging_root,
            null_safe=True,
        )

    writer = _daily_figures(stream).writeStream.outputMode("update").foreachBatch(
        once_per_batch(f"{checkpoint}/obsflow-commits", upsert)
    )
    run_to_end(writer, checkpoint)


def stream_refresh_summary(
    spark: SparkSession,
    curated_landing: str,
    summary_table: str,
    checkpoint: str,
    staging_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """After each micro-batch, recompute every touched (city, day) over all rows seen so far
    (held in streaming state) and upsert it into the daily summary. Rows without a city
    are left out; only touched dates are rewritten."""
    use_disk_backed_state(spark)
    tables.create_table(spark, summary_table, SUMMARY_LAYOUT)
    stream = read_landing(spark, curated_landing, CURATED, max_files_per_trigger).where(F.col("city").isNotNull())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.drop("observations").withColumn(
            "gold_processed_timestamp", F.lit(layers.run_start()).cast("timestamp")
        )
        tables.upsert_by_key(
            batch.sparkSession, stamped, summary_table, SUMMARY_LAYOUT, ["city", "weather_date"], staging_root
        )

    writer = _daily_figures(stream).writeStream.outputMode("update").foreachBatch(
        once_per_batch(f"{checkpoint}/obsflow-commits", upsert)
    )
    run_to_end(writer, checkpoint)


def stream_failure_counts(
    spark: SparkSession,
    landing: str,
    counts_table: str,
    checkpoint: str,
    staging_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Attempts, failures and timeouts per location and clock hour of fetch time.

    Copies of a response_id are ignored; no attempt is dropped as late (no watermark),
    and each micro-batch upserts the windows it changed.
    """
    use_disk_backed_state(spark)
    tables.create_table(spark, counts_table, FAILURE_WINDOWS_LAYOUT)
    stream = dedup_attempts(read_landing(spark, landing, RESPONSES, max_files_per_trigger))
    counted = (
        stream.withColumn("ok", is_success())
        .groupBy("location_id", F.window("fetched_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(~F.col("ok")).alias("failures"),
            F.count_if(F.col("status").isNull()).alias("timeouts"),
        )
        .select("location_id", F.col("w.start").alias("hour"), "attempts", "failures", "timeouts")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("day", F.to_date("hour"))
        tables.upsert_by_key(
            batch.sparkSession, keyed, counts_table, FAILURE_WINDOWS_LAYOUT, ["location_id", "hour", "day"],
            staging_root,
        )

    writer = counted.writeStream.outputMode("update").foreachBatch(
        once_per_batch(f"{checkpoint}/obsflow-commits", upsert)
    )
    run_to_end(writer, checkpoint)


def stream_latest_conditions(
    spark: SparkSession,
    curated_landing: str,
    latest_table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """The most recent reading per city, kept in streaming state and merged into a
    per-city table after each micro-batch. An older reading never replaces a newer one."""
    use_disk_backed_state(spark)
    stream = read_landing(spark, curated_landing, CURATED, max_files_per_trigger)
    rest = ["temperature", "temperature_unit", "humidity", "wind_speed", "wind_speed_unit"]
    latest = (
        stream.where(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
        .groupBy("city")
        .agg(F.max(F.struct("weather_time", "ingestion_timestamp", *rest)).alias("r"))
        .select("city", "r.*")
        .select(*LATEST_LAYOUT.columns)
    )

    made: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        made.append(tables.merge_small_table(batch.sparkSession, batch, latest_table_path, LATEST_LAYOUT, ["city"]))
        if len(made) > 2:  # readers may still use the version before the newest
            remove_own(batch.sparkSession, made.pop(0))

    writer = latest.writeStream.outputMode("update").foreachBatch(
        once_per_batch(f"{checkpoint}/obsflow-commits", merge)
    )
    run_to_end(writer, checkpoint)


def stream_dedup_responses(
    spark: SparkSession, landing: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Landed responses passed on once per response_id into a Parquet folder.

    Seen ids live in the checkpointed state, and the file sink commits each micro-batch
    exactly once, so copies in later micro-batches or after a restart are not emitted.
    """
    use_disk_backed_state(spark)
    stream = dedup_attempts(read_landing(spark, landing, RESPONSES, max_files_per_trigger))
    run_to_end(stream.writeStream.format("parquet").option("path", out_path), checkpoint)


def stream_outage_alerts(
    spark: SparkSession, landing: str, alerts_path: str, checkpoint: str, silence: str = outages.SILENCE,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep a table of silent locations up to date while responses stream in; see ``outage_alerts``.

    Each micro-batch adds to what is remembered of earlier ones and writes it as a version of
    its own, from which all alerts follow. A batch repeated after a stop starts from the
    version before it, so no alert is lost or raised twice. No response is dropped as late.
    """
    stream = read_landing(spark, landing, RESPONSES, max_files_per_trigger)
    made: list[str] = []

    def remember(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{alerts_path.rstrip('/')}/v-{batch_id:012d}"
        state = tables.read_versioned(session, alerts_path, TableLayout(outages.STATE), before=f"v-{batch_id:012d}")
        outages.add_attempts(state, batch, silence).write.mode("overwrite").parquet(path)
        made.append(path)
        if len(made) > 2:  # readers may still use the version before the newest
            remove_own(session, made.pop(0))

    run_to_end(stream.writeStream.foreachBatch(remember), checkpoint)


def outage_alerts(spark: SparkSession, alerts_path: str, silence: str = outages.SILENCE) -> DataFrame:
    """The alerts by all responses streamed so far, with the recovery where there was one."""
    return outages.silent_locations(tables.read_versioned(spark, alerts_path, TableLayout(outages.STATE)), silence)
