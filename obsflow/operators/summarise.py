"""Daily, monthly and rolled-up summaries of curated observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.parsing import observation_time, reading_double, reading_int
from obsflow.functions.rounding import combined_mean, exact_mean, mean_parts, round2, summary_measures

SUMMARY_MEASURES = ["avg_temperature", "max_temperature", "min_temperature", "avg_humidity", "avg_wind_speed"]


def with_weather_date(curated: DataFrame) -> DataFrame:
    return curated.withColumn("weather_date", F.to_date("weather_time"))


def daily_summary(curated: DataFrame) -> DataFrame:
    """Per exact city label and UTC day: rounded mean/max/min temperature, mean humidity and wind.

    Rows without an observation time are left out; every other row counts, copies
    and re-polls included. One partial aggregate, one shuffle on (city, day).
    """
    return (
        curated.where(F.col("weather_time").isNotNull())
        .groupBy("city", F.to_date("weather_time").alias("weather_date"))
        .agg(*summary_measures(), F.count(F.lit(1)).alias("observations"))
    )


def latest_date(curated: DataFrame) -> DataFrame:
    """One row: the newest UTC observation date and the number of curated rows on it."""
    days = curated.where(F.col("weather_time").isNotNull()).select(F.to_date("weather_time").alias("d"))
    per_day = days.groupBy("d").agg(F.count(F.lit(1)).alias("n"))
    newest = per_day.agg(F.max_by("n", "d").alias("rows_on_date"), F.max("d").alias("latest_date"))
    return newest.select("latest_date", F.coalesce("rows_on_date", F.lit(0)).cast("bigint").alias("rows_on_date"))


def latest_day(curated: DataFrame) -> Column:
    """The newest UTC observation date (NULL when there is none), read at once: as a literal
    it lets the scan skip files and row groups, which a subquery's value doesn't."""
    return F.lit(curated.select(F.to_date(F.max("weather_time"))).first()[0]).cast("date")


def day_slice(curated: DataFrame, day: Column) -> DataFrame:
    """Curated rows whose observation falls on ``day``, as a half-open time range so
    the predicate reaches the Parquet scan."""
    start = F.to_timestamp(day)
    return curated.where(
        (F.col("weather_time") >= start) & (F.col("weather_time") < start + F.expr("INTERVAL 1 DAY"))
    )


def latest_day_summary(curated: DataFrame) -> DataFrame:
    """Figures per city for the newest observation day only (the refresh source).

    On a curated table partitioned by ``weather_date`` (the UTC date of
    ``weather_time``), the newest day is read from the partition column and the slice
    is a partition filter; otherwise the day is a time range pushed to the scan.
    """
    if "weather_date" in curated.columns:
        day = curated.select(F.max("weather_date")).scalar()
        rows = curated.where(F.col("weather_date") == day)
        return rows.groupBy("city", "weather_date").agg(*summary_measures())
    day = latest_day(curated)
    return (
        day_slice(curated, day)
        .groupBy("city", F.to_date("weather_time").alias("weather_date"))
        .agg(*summary_measures())
    )


def summary_for_dates(curated: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Daily summary restricted to the given set of dates (a one-column ``weather_date`` frame)."""
    timed = with_weather_date(curated.where(F.col("weather_time").isNotNull()))
    if dates is not None:
        timed = timed.join(dates.select("weather_date").distinct(), "weather_date", "left_semi")
    return timed.groupBy("city", "weather_date").agg(*summary_measures())


def partial_figures() -> list[Column]:
    """Aggregates from which ``merge_partials`` gives a day's figures over several sets of rows."""
    parts = [p for c in ("temperature", "humidity", "wind_speed") for p in mean_parts(c)]
    return [*parts, F.max("temperature").alias("highest"), F.min("temperature").alias("lowest")]


def merge_partials(partials: DataFrame) -> DataFrame:
    """Figures per city and day from rows of (city, weather_date, ``partial_figures``), equal to
    those computed from all readings at once."""
    return partials.where("weather_date is not null").groupBy("city", "weather_date").agg(
        combined_mean("temperature").alias("avg_temperature"), round2(F.max("highest")).alias("max_temperature"),
        round2(F.min("lowest")).alias("min_temperature"), combined_mean("humidity").alias("avg_humidity"),
        combined_mean("wind_speed").alias("avg_wind_speed"))


def out_of_date(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``fresh`` (one for each city and day) without a stored row, or with one of other
    measures. A NULL city counts as a city."""
    found = F.struct(*SUMMARY_MEASURES)
    keys = stored.groupBy(F.col("city").alias("__city"), F.col("weather_date").alias("__date")).agg(
        F.min(found).alias("__least"), F.max(found).alias("__most"))
    pairs = fresh.join(keys, F.col("city").eqNullSafe(F.col("__city")) & (F.col("weather_date") == F.col("__date")), "left")
    same = found.eqNullSafe(F.col("__least")) & found.eqNullSafe(F.col("__most"))
    return pairs.where(~same).select(*fresh.columns)


def daily_summary_dedup(curated: DataFrame) -> DataFrame:
    """Daily figures counting each (city, weather_time) once: the last-ingested copy
    (remaining ties go to the greatest measures, so the result never depends on partitioning)."""
    latest = (
        curated.where(F.col("weather_time").isNotNull())
        .groupBy("city", "weather_time")
        .agg(F.max(F.struct("ingestion_timestamp", "temperature", "humidity", "wind_speed")).alias("r"))
        .select("city", "weather_time", "r.temperature", "r.humidity", "r.wind_speed")
    )
    return daily_summary(latest)


def to_celsius(temp: Column, unit: Column) -> Column:
    return F.when(unit == "°C", temp).when(unit == "°F", (temp - 32) * 5 / 9)


def to_kmh(speed: Column, unit: Column) -> Column:
    return F.when(unit == "km/h", speed).when(unit == "m/s", speed * 3.6)


def metric_daily_summary(curated: DataFrame) -> DataFrame:
    """Daily figures after converting °F to °C and m/s to km/h; other units give NULL."""
    t, w = F.col("temperature"), F.col("wind_speed")
    converted = (
        curated.where(F.col("weather_time").isNotNull())
        .select(
            "city",
            F.to_date("weather_time").alias("weather_date"),
            to_celsius(t, F.col("temperature_unit")).alias("t_c"),
            "humidity",
            to_kmh(w, F.col("wind_speed_unit")).alias("w_kmh"),
            (
                (t.isNotNull() & (F.col("temperature_unit") == "°F"))
                | (w.isNotNull() & (F.col("wind_speed_unit") == "m/s"))
            ).alias("converted"),
        )
    )
    return converted.groupBy("city", "weather_date").agg(
        exact_mean("t_c").alias("avg_temperature_c"),
        round2(F.max("t_c")).alias("max_temperature_c"),
        round2(F.min("t_c")).alias("min_temperature_c"),
        exact_mean("humidity").alias("avg_humidity"),
        exact_mean("w_kmh").alias("avg_wind_speed_kmh"),
        F.count_if(F.coalesce("converted", F.lit(False))).alias("converted_rows"),
    )


def local_day_summary(raw: DataFrame) -> DataFrame:
    """Daily figures per city dated by the place's local day (the written wall time).

    The written time is local wall time at ``utc_offset_seconds``; the instant is the
    wall time minus the offset.
    """
    wall = observation_time(F.col("current")["time"])
    offset = F.coalesce(F.col("utc_offset_seconds"), F.lit(0))
    rows = raw.select(
        "city",
        wall.alias("wall"),
        reading_double(F.col("current")["temperature_2m"]).alias("temperature"),
        reading_int(F.col("current")["relative_humidity_2m"]).alias("humidity"),
        offset.alias("offset"),
    ).where(F.col("wall").isNotNull())
    rows = rows.select(
        "city",
        "temperature",
        "humidity",
        F.to_date("wall").alias("local_date"),
        F.timestamp_micros(F.unix_micros("wall") - F.col("offset") * 1_000_000).alias("utc_time"),
    )
    return rows.groupBy("city", "local_date").agg(
        exact_mean("temperature").alias("avg_temperature"),
        round2(F.max("temperature")).alias("max_temperature"),
        round2(F.min("temperature")).alias("min_temperature"),
        exact_mean("humidity").alias("avg_humidity"),
        F.min("utc_time").alias("first_utc"),
        F.max("utc_time").alias("last_utc"),
    )


def monthly_summary(curated: DataFrame) -> DataFrame:
    """Monthly figures per city over all rows of the month, plus distinct days observed."""
    timed = curated.where(F.col("weather_time").isNotNull()).withColumn("d", F.to_date("weather_time"))
    return timed.groupBy("city", F.trunc("d", "month").alias("month")).agg(
        *summary_measures(),
        F.count_distinct("d").cast("int").alias("days_observed"),
        F.count(F.lit(1)).alias("observations"),
    )


def summary_rollup(curated: DataFrame) -> DataFrame:
    """Figures per (city, day), per city, per day and overall. Readings are first reduced to
    one row per city and day, so only those are expanded into the four levels."""
    timed = curated.where(F.col("weather_time").isNotNull()).withColumn("weather_date", F.to_date("weather_time"))
    city_days = timed.groupBy("city", "weather_date").agg(
        F.count(F.lit(1)).alias("readings"), *mean_parts("temperature"),
        F.max("temperature").alias("hottest"), F.min("temperature").alias("coldest"),
    )
    rolled = city_days.cube("city", "weather_date").agg(
        F.grouping_id().alias("gid"),
        F.sum("readings").alias("observations"),
        combined_mean("temperature").alias("avg_temperature"),
        round2(F.max("hottest")).alias("max_temperature"),
        round2(F.min("coldest")).alias("min_temperature"),
    )
    level = (
        F.when(F.col("gid") == 0, "city_day")
        .when(F.col("gid") == 1, "city")
        .when(F.col("gid") == 2, "day")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"), "city", "weather_date", "observations",
        "avg_temperature", "max_temperature", "min_temperature",
    )


def summary_revisions(curated: DataFrame) -> DataFrame:
    """Every version of each city's daily figures, one for each curation run that added rows
    to the day: the figures over all rows processed in that run or before.

    A version holds from ``known_from`` (when its run processed the rows) until
    ``known_until`` (NULL for the last one), so a report can use what was known at any
    instant. Readings are reduced to one row per city, day and run before versions are
    added up.
    """
    readings = ["temperature", "humidity", "wind_speed"]
    runs = (
        curated.where(F.col("weather_time").isNotNull())
        .groupBy("city", F.to_date("weather_time").alias("weather_date"), F.col("silver_processed_timestamp").alias("known_from"))
        .agg(
            F.count(F.lit(1)).alias("readings"), *[part for name in readings for part in mean_parts(name)],
            F.max("temperature").alias("hottest"), F.min("temperature").alias("coldest"),
        )
    )
    in_order = Window.partitionBy("city", "weather_date").orderBy("known_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select(
        "city", "weather_date",
        F.row_number().over(in_order).cast("int").alias("version"),
        "known_from",
        F.lead("known_from").over(in_order).alias("known_until"),
        combined_mean("temperature", so_far).alias("avg_temperature"),
        round2(F.max("hottest").over(so_far)).alias("max_temperature"),
        round2(F.min("coldest").over(so_far)).alias("min_temperature"),
        combined_mean("humidity", so_far).alias("avg_humidity"),
        combined_mean("wind_speed", so_far).alias("avg_wind_speed"),
        F.sum("readings").over(so_far).alias("observations"),
    )


def compare_with_stored(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """One row counting how freshly computed city-days relate to the stored summary: their
    distinct ``dates``, all of them (``recomputed``), those whose stored row has other
    measures (``changed``), those without a stored row (``added``) and the rest.

    A city-day counts once, however many stored rows share its key; a NULL city matches none.
    """
    old = stored.select(F.col("city").alias("old_city"), F.col("weather_date").alias("old_date"),
                        *[F.col(m).alias(f"old_{m}") for m in SUMMARY_MEASURES])
    same = F.lit(True)
    for m in SUMMARY_MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"old_{m}"))
    pairs = fresh.join(old, (F.col("city") == F.col("old_city")) & (F.col("weather_date") == F.col("old_date")), "left")
    found = F.col("old_date").isNotNull()
    days = pairs.groupBy("city", "weather_date").agg(
        F.bool_or(found).alias("stored"), F.bool_or(found & ~same).alias("differs"))
    return days.agg(
        F.count_distinct("weather_date").alias("dates"),
        F.count(F.lit(1)).alias("recomputed"),
        F.count_if("differs").alias("changed"),
        F.count_if(~F.col("stored")).alias("added"),
        F.count_if(F.col("stored") & ~F.col("differs")).alias("unchanged"),
    )


def summary_drift(stored: DataFrame, curated: DataFrame) -> DataFrame:
    """Stored summary rows that are stale, missing or orphaned against a fresh recomputation."""
    fresh = daily_summary(curated).select("city", "weather_date", *SUMMARY_MEASURES)
    s = stored.select("city", "weather_date", *[F.col(m).alias(f"s_{m}") for m in SUMMARY_MEASURES]).alias("s")
    f = fresh.select(
        F.col("city").alias("f_city"), F.col("weather_date").alias("f_date"),
        *[F.col(m).alias(f"f_{m}") for m in SUMMARY_MEASURES],
    )
    joined = s.join(f, (F.col("city") == F.col("f_city")) & (F.col("weather_date") == F.col("f_date")), "full_outer")
    in_s = F.col("weather_date").isNotNull()
    in_f = F.col("f_date").isNotNull()
    differs = F.lit(False)
    for m in SUMMARY_MEASURES:
        differs = differs | ~F.col(f"s_{m}").eqNullSafe(F.col(f"f_{m}"))
    status = (
        F.when(in_s & in_f, F.when(differs, "stale"))
        .when(in_f, "missing")
        .otherwise("orphan")
    )
    return joined.select(
        F.coalesce(F.col("city"), F.col("f_city")).alias("city"),
        F.coalesce(F.col("weather_date"), F.col("f_date")).alias("weather_date"),
        status.alias("status"),
        F.col("s_avg_temperature").alias("stored_avg_temperature"),
        F.col("f_avg_temperature").alias("fresh_avg_temperature"),
    ).where(F.col("status").isNotNull())


def unit_normalized_observations(curated: DataFrame) -> DataFrame:
    """Curated readings with temperature in °C and wind in km/h (NULL for unknown units),
    flagging the rows whose values were converted."""
    t, w = F.col("temperature"), F.col("wind_speed")
    return curated.select(
        "city", "weather_time", "ingestion_timestamp", "latitude", "longitude",
        to_celsius(t, F.col("temperature_unit")).alias("temperature_c"),
        "humidity",
        to_kmh(w, F.col("wind_speed_unit")).alias("wind_speed_kmh"),
        F.coalesce(t.isNotNull() & (F.col("temperature_unit") == "°F"), F.lit(False)).alias("temperature_converted"),
        F.coalesce(w.isNotNull() & (F.col("wind_speed_unit") == "m/s"), F.lit(False)).alias("wind_converted"),
    )
