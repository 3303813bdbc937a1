"""Small raw, curated, summary and response tables built row by row for tests.

All places, readings and bodies built here are made up for the tests."""

import datetime as dt
import json

from obsflow.schemas import CURATED, RAW, RESPONSES, SUMMARY

UNITS = {"time": "iso8601", "temperature_2m": "°C", "relative_humidity_2m": "%", "wind_speed_10m": "km/h"}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def raw_row(city, ingested, time=None, temp=None, hum=None, wind=None, elevation=9.9, **extra):
    current = {}
    for key, value in (("time", time), ("temperature_2m", temp), ("relative_humidity_2m", hum), ("wind_speed_10m", wind)):
        if value is not None:
            current[key] = value
    row = {
        "city": city, "current": current, "current_units": dict(UNITS), "elevation": elevation,
        "generationtime_ms": 0.05, "ingestion_source": "conditions-api-v2", "ingestion_timestamp": ts(ingested),
        "latitude": 10.5, "longitude": 70.25, "timezone": "GMT", "timezone_abbreviation": "GMT",
        "utc_offset_seconds": 0, "api_version": None,
    }
    row.update(extra)
    return row


def raw_frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RAW.fields) for r in rows], RAW)


def curated_row(city, time, temp=None, hum=None, wind=None, ingested=None, **extra):
    t = ts(time) if time else None
    row = {
        "city": city, "latitude": 10.5, "longitude": 70.25, "elevation": 9, "temperature": temp,
        "temperature_unit": "°C", "humidity": hum, "humidity_unit": "%", "wind_speed": wind,
        "wind_speed_unit": "km/h", "weather_time": t, "timezone": "GMT",
        "ingestion_timestamp": ts(ingested) if ingested else (t or ts("2024-01-01T00:00:00")),
        "ingestion_source": "conditions-api-v2", "silver_processed_timestamp": ts("2024-03-03T00:00:00"),
    }
    row.update(extra)
    return row


def curated_frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in CURATED.fields) for r in rows], CURATED)


def summary_frame(spark, rows):
    return spark.createDataFrame(rows, SUMMARY)


def body(**fields) -> str:
    base = {
        "latitude": 10.5, "longitude": 70.25, "generationtime_ms": 0.05, "utc_offset_seconds": 0,
        "timezone": "GMT", "timezone_abbreviation": "GMT", "elevation": 9.9,
        "current_units": dict(UNITS),
        "current": {"time": "2024-03-01T06:00", "temperature_2m": 10.0, "relative_humidity_2m": 80, "wind_speed_10m": 5.0},
    }
    base.update(fields)
    return json.dumps(base)


def responses_frame(spark, rows):
    """rows: (response_id, location_id, city, status, body, error, fetched_at text)."""
    full = [
        (rid, 1, loc, city, 10.5, 70.25, status, text, err, ts(at)) for rid, loc, city, status, text, err, at in rows
    ]
    return spark.createDataFrame(full, RESPONSES)
