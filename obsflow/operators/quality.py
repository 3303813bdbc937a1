"""Data-quality checks, inventories, duplicate detection and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.labels import normalize_label, trim_lower_label
from obsflow.functions.parsing import observation_time, reading_double, wall_time_pattern

# Data-quality checks on raw rows, in report order.
RAW_CHECKS = (
    "no_current",
    "no_time",
    "bad_time",
    "bad_temperature",
    "missing_wind",
    "fractional_humidity",
    "non_metric_unit",
    "late",
)

# Checks on curated rows, in the order they are listed on a quarantined row.
CURATED_CHECKS = (
    "no_city",
    "no_time",
    "no_temperature",
    "temperature_range",
    "humidity_range",
    "wind_range",
    "time_after_ingestion",
)


def validation_report(raw: DataFrame) -> DataFrame:
    """Per UTC ingestion day, the raw rows failing each check and their share of the day."""
    cur, units = F.col("current"), F.col("current_units")
    time_txt = cur["time"]
    temp_txt = cur["temperature_2m"]
    hum_txt = cur["relative_humidity_2m"]
    parsed = observation_time(time_txt)
    hum_num = reading_double(hum_txt)
    flags = {
        "no_current": cur.isNull(),
        "no_time": time_txt.isNull(),
        "bad_time": time_txt.isNotNull() & ~wall_time_pattern(time_txt),
        "bad_temperature": temp_txt.isNotNull() & reading_double(temp_txt).isNull(),
        "missing_wind": cur.isNull() | cur["wind_speed_10m"].isNull(),
        "fractional_humidity": hum_num.isNotNull() & ((hum_num != F.floor(hum_num)) | hum_txt.contains(".")),
        "non_metric_unit": F.coalesce(units["temperature_2m"] != "°C", F.lit(False))
        | F.coalesce(units["wind_speed_10m"] != "km/h", F.lit(False)),
        "late": F.coalesce(
            F.unix_micros("ingestion_timestamp") - F.unix_micros(parsed) > F.lit(3600 * 1_000_000), F.lit(False)
        ),
    }
    per_day = raw.select(
        F.to_date("ingestion_timestamp").alias("ingestion_date"),
        *[F.coalesce(flags[c], F.lit(False)).alias(c) for c in RAW_CHECKS],
    )
    counts = per_day.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(c) for c in RAW_CHECKS]
    )
    stacked = counts.select(
        "ingestion_date",
        "total",
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in RAW_CHECKS])).alias("x"),
    )
    return stacked.select(
        "ingestion_date",
        F.col("x.check").alias("check"),
        F.col("x.rows").alias("rows"),
        (F.col("x.rows") / F.col("total")).alias("share"),
    ).where(F.col("rows") > 0)


def curated_check_flags(curated: DataFrame) -> dict:
    t, u = F.col("temperature"), F.col("temperature_unit")
    h = F.col("humidity")
    return {
        "no_city": F.col("city").isNull() | ~F.col("city").rlike("\\S"),
        "no_time": F.col("weather_time").isNull(),
        "no_temperature": t.isNull(),
        "temperature_range": ((u == "°C") & ((t < -90) | (t > 60))) | ((u == "°F") & ((t < -130) | (t > 140))),
        "humidity_range": h.isNull() | (h < 0) | (h > 100),
        "wind_range": F.col("wind_speed") < 0,
        "time_after_ingestion": F.unix_micros("weather_time") - F.unix_micros("ingestion_timestamp")
        > F.lit(3600 * 1_000_000),
    }


def split_invalid(curated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine, clean): rows failing any check with the failed checks listed, and the rest."""
    flags = curated_check_flags(curated)
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(flags[c], F.lit(False)), F.lit(c)) for c in CURATED_CHECKS]),
        lambda x: x.isNotNull(),
    )
    tagged = curated.withColumn("reasons", reasons)
    quarantine = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return quarantine, clean


def quarantine_invalid_observations(curated: DataFrame) -> DataFrame:
    quarantine, _ = split_invalid(curated)
    return quarantine.select(
        "city", "weather_time", "ingestion_timestamp", "temperature", "humidity", "wind_speed", "reasons"
    )


def current_key_inventory(raw: DataFrame) -> DataFrame:
    """Reading keys of the ``current`` map: rows carrying them, NULL values, first/last seen, usual unit."""
    entries = raw.select(
        F.explode("current").alias("key", "value"), "current_units", "ingestion_timestamp"
    ).select("key", "value", F.col("current_units")[F.col("key")].alias("unit"), "ingestion_timestamp")
    stats = entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )
    unit_counts = entries.where(F.col("unit").isNotNull()).groupBy("key", "unit").count()
    # Most frequent unit; ties go to the smallest string.
    best = unit_counts.groupBy("key").agg(
        F.min(F.struct(-F.col("count"), F.col("unit"))).alias("b")
    ).select("key", F.col("b.unit").alias("unit"))
    return stats.join(best, "key", "left").select("key", "rows", "null_values", "first_seen", "last_seen", "unit")


def unit_inventory(curated: DataFrame) -> DataFrame:
    return curated.groupBy("city", "temperature_unit", "humidity_unit", "wind_speed_unit").agg(
        F.count(F.lit(1)).alias("rows")
    )


def repoll_duplicates(curated: DataFrame) -> DataFrame:
    """Observations (city, weather_time) recorded more than once, with their copies and ingestions.

    Distinct full rows are counted in two aggregation steps (rows, then groups), so
    no group's rows are ever gathered in one place.
    """
    cols = [c for c in curated.columns if c != "silver_processed_timestamp"]
    timed = curated.where(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
    distinct_rows = timed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_obs = distinct_rows.groupBy("city", "weather_time").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("ingestion_timestamp").alias("ingestions"),
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )
    return per_obs.where(F.col("copies") > 1).select(
        "city", "weather_time", F.col("copies").cast("bigint").alias("copies"), "ingestions",
        (F.col("copies") - F.col("distinct_rows")).cast("bigint").alias("identical_rows"),
        "first_ingestion", "last_ingestion",
    )


DEDUP_COLUMNS = [
    "city", "weather_time", "latitude", "longitude", "elevation", "temperature", "temperature_unit",
    "humidity", "wind_speed", "wind_speed_unit", "ingestion_timestamp",
]


def dedup_observations(curated: DataFrame) -> DataFrame:
    """One row per (city, weather_time): the last ingested, then the last processed.

    Rows still tied are copies of one raw row; should they differ anyway, the greatest
    remaining values win, so the choice never depends on partitioning.
    """
    rest = [c for c in DEDUP_COLUMNS if c not in ("city", "weather_time", "ingestion_timestamp")]
    picked = (
        curated.where(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
        .groupBy("city", "weather_time")
        .agg(F.max(F.struct("ingestion_timestamp", "silver_processed_timestamp", *rest)).alias("r"))
    )
    keep = [c for c in DEDUP_COLUMNS if c not in ("city", "weather_time")]
    return picked.select("city", "weather_time", *[F.col(f"r.{c}").alias(c) for c in keep]).select(*DEDUP_COLUMNS)


def orphan_observations(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Raw labels that match no location label after NFC, trimming and lower-casing.

    Labels are counted first, so normalisation runs once per distinct label.
    """
    per_label = raw.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    known = (
        locations.where(F.col("city").isNotNull()).select("city").distinct()
        .select(trim_lower_label("city").alias("norm")).distinct()
    )
    labelled = per_label.withColumn("norm", trim_lower_label("city"))
    return labelled.join(known, "norm", "left_anti").select("city", "rows")


def reconcile_raw_curated(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Per UTC ingestion day: raw rows, curated rows, raw rows missing from curated, curated rows without raw.

    Each table's keys are read once and counted together by key, then by day. A NULL city
    matches nothing.
    """
    keys = ["city", "ingestion_timestamp"]
    both = raw.select(*keys, F.lit(1).alias("r"), F.lit(0).alias("c")).unionByName(
        curated.select(*keys, F.lit(0).alias("r"), F.lit(1).alias("c")))
    per_key = both.groupBy(*keys).agg(F.sum("r").alias("r"), F.sum("c").alias("c"))
    alone = F.col("city").isNull() | F.col("ingestion_timestamp").isNull() | (F.col("r") == 0) | (F.col("c") == 0)
    return per_key.groupBy(F.to_date("ingestion_timestamp").alias("ingestion_date")).agg(
        F.sum("r").alias("raw_rows"),
        F.sum("c").alias("curated_rows"),
        F.sum(F.when(alone, F.col("r")).otherwise(0)).alias("missing"),
        F.sum(F.when(alone, F.col("c")).otherwise(0)).alias("extra"),
    )


def raw_batch_audit(raw: DataFrame) -> DataFrame:
    """Per UTC ingestion day and source label: rows, cities and use of the newer columns."""
    api = F.col("api_version") if "api_version" in raw.columns else F.lit(None).cast("string")
    return raw.groupBy(F.to_date("ingestion_timestamp").alias("ingestion_date"), "ingestion_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city").alias("cities"),
        F.count(api).alias("with_api_version"),
        F.count_if(F.col("current").isNull()).alias("without_current"),
        F.count_if(F.col("utc_offset_seconds").isNotNull() & (F.col("utc_offset_seconds") != 0)).alias(
            "local_zone_rows"
        ),
    )


def elevation_inconsistency(raw: DataFrame) -> DataFrame:
    """Labels whose raw rows report two or more distinct elevations."""
    return (
        raw.where(F.col("city").isNotNull() & F.col("elevation").isNotNull())
        .groupBy("city")
        .agg(
            F.count_distinct("elevation").alias("distinct_elevations"),
            F.min("elevation").alias("min_elevation"),
            F.max("elevation").alias("max_elevation"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("distinct_elevations") >= 2)
    )


def label_variants(locations: DataFrame) -> DataFrame:
    """Normalised place names written in two or more distinct ways, with those spellings."""
    per_label = locations.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    normed = per_label.withColumn("normalized", normalize_label("city"))
    return (
        normed.groupBy("normalized")
        .agg(F.array_sort(F.collect_list("city")).alias("variants"), F.sum("n").alias("locations"))
        .where(F.size("variants") >= 2)
        .select("normalized", "variants", F.col("locations").cast("bigint").alias("locations"))
    )


def city_coverage(curated: DataFrame) -> DataFrame:
    """Per label: observations, timed rows, first and last time, days observed and coverage of its span."""
    d = F.to_date("weather_time")
    out = curated.groupBy("city").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("weather_time").alias("timed"),
        F.min("weather_time").alias("first_time"),
        F.max("weather_time").alias("last_time"),
        F.count_distinct(d).cast("int").alias("days_observed"),
    )
    span = (F.datediff(F.to_date("last_time"), F.to_date("first_time")) + 1).cast("int")
    return out.select(
        "city", "observations", "timed", "first_time", "last_time", "days_observed",
        span.alias("days_in_range"),
        (F.col("days_observed") / span).cast("double").alias("coverage"),
    )


def curated_freshness(curated: DataFrame, stale_hours: float = 6.0) -> DataFrame:
    """Per label: newest observation and ingestion, and how many hours the label lags the
    newest observation of the whole table; stale when it lags more than ``stale_hours``."""
    newest = curated.select(F.max("weather_time")).scalar()
    per = curated.where(F.col("weather_time").isNotNull()).groupBy("city").agg(
        F.max("weather_time").alias("last_observation"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
        F.count(F.lit(1)).alias("observations"),
    )
    behind = (F.unix_micros(newest) - F.unix_micros("last_observation")) / F.lit(3.6e9)
    return per.select(
        "city", "last_observation", "last_ingestion", "observations",
        behind.alias("hours_behind"), (behind > F.lit(stale_hours)).alias("stale"),
    )
