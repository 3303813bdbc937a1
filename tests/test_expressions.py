"""Parsing, exact rounding and the flattening projection."""

import math

from pyspark.sql import functions as F

from obsflow.functions.rounding import exact_mean
from obsflow.operators.curate import flatten_observations
from obsflow.operators.summarise import daily_summary
from tests.builders import curated_frame, curated_row, raw_frame, raw_row


def _mean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return df.agg(exact_mean("x").alias("m"), F.max("x").alias("hi"), F.min("x").alias("lo")).first()


def test_ties_round_away_from_zero(spark):
    assert _mean(spark, [1.0, 1.01]).m == 1.01
    assert _mean(spark, [-1.0, -1.01]).m == -1.01
    assert _mean(spark, [1.005]).m == 1.01
    assert _mean(spark, [0.125, 0.125, 0.125, 0.125]).m == 0.13


def test_nan_propagates_to_mean_and_max(spark):
    r = _mean(spark, [1.0, float("nan")])
    assert math.isnan(r.m) and math.isnan(r.hi) and r.lo == 1.0


def test_all_null_gives_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert df.agg(exact_mean("x").alias("m")).first().m is None


def test_rounding_does_not_depend_on_partitioning(spark):
    rows = [curated_row("A", "2024-03-01T%02d:00:00" % (i % 24), round(i * 0.005 + 0.001, 3), i % 100, 1.005 * i)
            for i in range(500)]
    df = curated_frame(spark, rows)
    one = sorted(daily_summary(df.coalesce(1)).collect())
    many = sorted(daily_summary(df.repartition(13)).collect())
    assert one == many


def test_flatten_is_lenient(spark):
    # Made-up raw rows with deliberately malformed readings ('n/a', 'junk', 'x').
    raw = raw_frame(spark, [
        raw_row("A", "2024-03-01T06:00:05", "2024-03-01T06:00", "n/a", "65.0", None, elevation=-9.9),
        raw_row("B", "2024-03-01T06:00:05", "junk", "21.4", "65.7", "3", elevation=9.9),
        raw_row("C", "2024-03-01T06:00:05", "2024-03-01T06:00:30", "1e1", "x", "2.5"),
    ])
    rows = {r.city: r for r in flatten_observations(raw).collect()}
    assert rows["A"].temperature is None and rows["A"].humidity == 65 and rows["A"].elevation == -9
    assert rows["B"].weather_time is None and rows["B"].humidity == 65 and rows["B"].elevation == 9
    assert rows["C"].temperature == 10.0 and rows["C"].humidity is None
    assert rows["C"].weather_time.isoformat() == "2024-03-01T06:00:30"


def test_strict_mode_fails_on_malformed_readings(spark):
    import pytest

    # Made-up rows; the malformed values are deliberate.
    spark.conf.set("spark.sql.ansi.enabled", "true")
    good = raw_frame(spark, [raw_row("A", "2024-03-01T06:00:05", "2024-03-01T06:00", "21.4", "65", "3.0")])
    assert flatten_observations(good, strict=True).first().humidity == 65
    for temp, hum, time in (("x", "65", "2024-03-01T06:00"), ("1.0", "65.0", "2024-03-01T06:00"),
                            ("1.0", "65", "junk")):
        bad = raw_frame(spark, [raw_row("A", "2024-03-01T06:00:05", time, temp, hum, "3.0")])
        with pytest.raises(Exception):
            flatten_observations(bad, strict=True).collect()


def test_freshness_flags_labels_behind_the_newest_observation(spark):
    from obsflow.operators.quality import curated_freshness

    # Made-up readings: one label current, one eight hours behind, one without a time.
    cur = curated_frame(spark, [
        curated_row("A", "2024-03-02T12:00:00", 1.0, 1, 1.0),
        curated_row("B", "2024-03-02T04:00:00", 1.0, 1, 1.0),
        curated_row("B", "2024-03-01T04:00:00", 1.0, 1, 1.0),
        curated_row("C", None, 1.0, 1, 1.0),
    ])
    got = {r.city: (r.hours_behind, r.stale, r.observations) for r in curated_freshness(cur).collect()}
    assert got == {"A": (0.0, False, 1), "B": (8.0, True, 2)}
