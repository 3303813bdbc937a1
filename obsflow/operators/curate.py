"""Raw to curated: flattening and the incremental anti-join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.parsing import observation_time, reading_double, reading_int
from obsflow.schemas import CURATED, OBSERVATION_KEY


def flatten_observations(raw: DataFrame, processed_at: Column | None = None, strict: bool = False) -> DataFrame:
    """Project every raw row to the fifteen typed curated columns; no row is dropped.

    Readings come from the ``current`` map and units from ``current_units``; a
    missing key, NULL value or non-numeric text gives NULL (with ``strict``, malformed
    text fails the query instead, under ANSI mode). Elevation and humidity are
    truncated toward zero. ``weather_time`` is the written wall time read as UTC.
    ``processed_at`` defaults to the query start time, shared by all rows.
    """
    cur, units = F.col("current"), F.col("current_units")
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return raw.select(
        F.col("city"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        (F.col("elevation").cast("int") if strict else F.col("elevation").try_cast("int")).alias("elevation"),
        reading_double(cur["temperature_2m"], strict).alias("temperature"),
        units["temperature_2m"].alias("temperature_unit"),
        reading_int(cur["relative_humidity_2m"], strict).alias("humidity"),
        units["relative_humidity_2m"].alias("humidity_unit"),
        reading_double(cur["wind_speed_10m"], strict).alias("wind_speed"),
        units["wind_speed_10m"].alias("wind_speed_unit"),
        observation_time(cur["time"], strict).alias("weather_time"),
        F.col("timezone"),
        F.col("ingestion_timestamp").cast("timestamp").alias("ingestion_timestamp"),
        F.col("ingestion_source"),
        stamp.cast("timestamp").alias("silver_processed_timestamp"),
    )


def unprocessed_rows(raw: DataFrame, curated: DataFrame, partition: str | None = None) -> DataFrame:
    """Raw rows whose (city, ingestion_timestamp) has no equal curated pair.

    Identical raw rows are all kept and a NULL key part never matches, so such rows
    are returned on every run.

    Only key columns are shuffled to find the missing keys; the wide raw rows are then
    kept by a semi-join with that (normally small) key set, which adaptive execution
    can broadcast once its size is known. The key side grows with history, so no
    broadcast is forced. With ``partition``, the column of raw that holds the ingestion
    date, wide rows are read only from the days with a missing key; that column is dropped.
    """
    keys = list(OBSERVATION_KEY)
    done = curated.select(*keys)
    has_key = F.col("city").isNotNull() & F.col("ingestion_timestamp").isNotNull()
    raw_keys = raw.where(has_key).select(*keys).distinct()
    missing = raw_keys.join(done, [raw_keys[k] == done[k] for k in keys], "left_anti")
    if partition in raw.columns:
        missing = missing.checkpoint(eager=True)
        found = missing.select("ingestion_timestamp").unionByName(raw.where(~has_key).select("ingestion_timestamp"))
        days = [r[0] for r in found.select(F.to_date("ingestion_timestamp")).distinct().collect()]
        raw = raw.where(F.col(partition).isin([d for d in days if d]) | (F.col(partition).isNull() if None in days else F.lit(False)))
        raw = raw.drop(partition)
        has_key = F.col("city").isNotNull() & F.col("ingestion_timestamp").isNotNull()
    keyed = raw.where(has_key).join(missing, keys, "left_semi")
    return raw.where(~has_key).unionByName(keyed).select(*raw.columns)


def key_digest() -> list[Column]:
    """Aggregates that describe a set of rows by their observation keys, whatever their order:
    how many have a key, the sum of the keys' hashes, and how many have none."""
    city, time = (F.col(k) for k in OBSERVATION_KEY)
    has_key = city.isNotNull() & time.isNotNull()
    return [
        F.count_if(has_key).alias("keys"),
        F.sum(F.when(has_key, F.xxhash64(*OBSERVATION_KEY)).cast("decimal(20,0)")).alias("hashes"),
        F.count_if(~has_key).alias("keyless"),
    ]


def compare_digests(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Per ingestion day, whether raw and curated hold the same observation keys, equally often.

    Both take rows of (day, keys, hashes, keyless), any number for a day. Returns ``day``,
    ``raw_keys``, ``curated_keys``, ``keyless_raw`` and ``same_keys``.
    """
    def summed(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("day").agg(F.sum("keys").alias(f"{name}_keys"), F.sum("hashes").alias(f"{name}_hashes"),
                                       F.sum("keyless").alias(f"keyless_{name}"))

    days = summed(raw, "raw").join(summed(curated, "curated"), "day", "full")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    same = (count("raw_keys") == count("curated_keys")) & F.col("raw_hashes").eqNullSafe(F.col("curated_hashes"))
    return days.select("day", count("raw_keys").alias("raw_keys"), count("curated_keys").alias("curated_keys"),
                       count("keyless_raw").alias("keyless_raw"), same.alias("same_keys"))


def unprocessed_in_days(raw: DataFrame, curated: DataFrame, partition: str, compared: DataFrame) -> DataFrame:
    """``unprocessed_rows`` by ``compared``, a result of ``compare_digests``: keys are read only
    of the days on which the two tables differ, and other days only for rows without a key.
    ``partition`` is the column of raw that holds the ingestion date; it is dropped."""
    found = compared.where("(not same_keys and raw_keys > 0) or keyless_raw > 0").collect()
    differ = sorted(r["day"] for r in found if not r["same_keys"] and r["raw_keys"])
    keyless = [r["day"] for r in found if r["keyless_raw"]]
    spans: list[list[dt.date]] = []
    for day in differ:
        if spans and day - spans[-1][1] == dt.timedelta(1):
            spans[-1][1] = day
        else:
            spans.append([day, day])
    # Curated rows lie by observation date, so their ingestion days are ranges for the scan to skip by.
    time, inside = F.col("ingestion_timestamp"), F.lit(False)
    for first, last in spans:
        inside = inside | ((time >= F.lit(first).cast("timestamp")) & (time < F.lit(last + dt.timedelta(1)).cast("timestamp")))
    has_key = F.col("city").isNotNull() & time.isNotNull()
    keyed = raw.where(F.col(partition).isin(differ) & has_key).drop(partition)
    return unprocessed_rows(keyed, curated.where(inside)).unionByName(raw.where(F.col(partition).isin(keyless) & ~has_key).drop(partition))


CURATED_COLUMNS = [f.name for f in CURATED.fields]
