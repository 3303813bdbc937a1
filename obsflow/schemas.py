"""Table schemas of the weather layers and the curated field specification."""

from __future__ import annotations

from pyspark.sql import types as T

STRING_MAP = T.MapType(T.StringType(), T.StringType())

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# One landed HTTP response per request attempt.
RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Raw layer: one row per successful fetch. Columns beyond these are added as
# new top-level body fields appear (schema evolution).
RAW = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("current", STRING_MAP),
    T.StructField("current_units", STRING_MAP),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("generationtime_ms", T.DoubleType()),
    T.StructField("ingestion_source", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_abbreviation", T.StringType()),
    T.StructField("utc_offset_seconds", T.LongType()),
    T.StructField("api_version", T.StringType()),
])

# Body fields decoded into raw columns, with their declared types. Fields not
# listed here are discovered from the data and added as new columns.
BODY_FIELDS = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("generationtime_ms", T.DoubleType()),
    T.StructField("utc_offset_seconds", T.LongType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_abbreviation", T.StringType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("api_version", T.StringType()),
    T.StructField("current_units", STRING_MAP),
    T.StructField("current", STRING_MAP),
])

CURATED = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("temperature_unit", T.StringType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("humidity_unit", T.StringType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_speed_unit", T.StringType()),
    T.StructField("weather_time", T.TimestampType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("ingestion_source", T.StringType()),
    T.StructField("silver_processed_timestamp", T.TimestampType()),
])

SUMMARY = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("weather_date", T.DateType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("max_temperature", T.DoubleType()),
    T.StructField("min_temperature", T.DoubleType()),
    T.StructField("avg_humidity", T.DoubleType()),
    T.StructField("avg_wind_speed", T.DoubleType()),
    T.StructField("gold_processed_timestamp", T.TimestampType()),
])

# Implied key of raw and curated rows.
OBSERVATION_KEY = ("city", "ingestion_timestamp")
