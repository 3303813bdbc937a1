"""Monitoring of the poller from landed responses: per run, per location, outages, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.geo import haversine_km
from obsflow.functions.labels import trim_lower_label
from obsflow.functions.parsing import is_json_object
from obsflow.sources.locations import valid_locations
from obsflow.sources.responses import dedup_responses, is_success


def _attempts(responses: DataFrame) -> DataFrame:
    return dedup_responses(responses).withColumn("ok", is_success())


def run_fetch_report(responses: DataFrame) -> DataFrame:
    """Per scheduled run: attempts, locations, successes, failures, timeouts, retried locations."""
    per_loc = _attempts(responses).groupBy("run_id", "location_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("ok").alias("succeeded"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    per_run = per_loc.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"),
        F.count("location_id").alias("locations"),
        F.sum("succeeded").alias("succeeded"),
        F.sum("timeouts").alias("timeouts"),
        F.count_if(F.col("attempts") > 1).alias("retried_locations"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )
    return per_run.select(
        "run_id",
        F.col("attempts").cast("bigint").alias("attempts"),
        "locations",
        F.col("succeeded").cast("bigint").alias("succeeded"),
        (F.col("attempts") - F.col("succeeded")).cast("bigint").alias("failed"),
        F.col("timeouts").cast("bigint").alias("timeouts"),
        "retried_locations", "first_fetch", "last_fetch",
        (F.col("succeeded") / F.col("attempts")).cast("double").alias("success_rate"),
    )


def location_failure_report(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location (all of them): attempts, successes, failures, last success, last status."""
    per = _attempts(responses).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("ok").alias("succeeded"),
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_success"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
    )
    out = locations.select("location_id", "city").join(per, "location_id", "left")
    return out.select(
        "location_id", "city",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("succeeded", F.lit(0)).cast("bigint").alias("succeeded"),
        (F.coalesce("attempts", F.lit(0)) - F.coalesce("succeeded", F.lit(0))).cast("bigint").alias("failed"),
        "last_success", "last_status",
    )


def locations_never_fetched(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Locations with no successful fetch, with their number of attempts."""
    per = _attempts(responses).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("ok").alias("succeeded")
    )
    out = locations.join(per, "location_id", "left").where(F.coalesce("succeeded", F.lit(0)) == 0)
    return out.select(
        "location_id", "city", "latitude", "longitude",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
    )


def outage_periods(responses: DataFrame) -> DataFrame:
    """Maximal streaks of consecutive runs in which a location failed on every attempt.

    Reduced to one row per (location, run) first; runs without an attempt break a streak.
    """
    per_run = _attempts(responses).groupBy("location_id", "run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("ok").alias("succeeded"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    failed = per_run.where(F.col("succeeded") == 0)
    w = Window.partitionBy("location_id").orderBy("run_id")
    islands = failed.withColumn("grp", F.col("run_id") - F.row_number().over(w))
    return islands.groupBy("location_id", "grp").agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.min("first_at").alias("from"),
        F.max("last_at").alias("until"),
    ).drop("grp")


def poll_plan(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Which valid location to ask for each valid location, so that places answered from one
    grid point share a request: the one with the smallest id (``polled_by``), and how many
    it serves.

    A place's grid point is the pair of coordinates most of its successful answers carry
    (ties go to the smaller latitude, then longitude). A place without an answer is asked for
    itself. Bodies are reduced to their coordinates before anything is shuffled.
    """
    answered = F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_object("body")
    finite = (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    answers = responses.where(answered).select(
        "response_id", "location_id", F.from_json("body", "latitude double, longitude double").alias("at")
    ).select("response_id", "location_id", "at.latitude", "at.longitude").where(finite).dropDuplicates(["response_id"])
    counted = answers.groupBy("location_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy("location_id").agg(F.max_by(
        F.struct("latitude", "longitude"),
        F.struct("n", (-F.col("latitude")).alias("south"), (-F.col("longitude")).alias("west"))).alias("grid"))
    places = valid_locations(locations).select("location_id").join(usual, "location_id", "left").select(
        "location_id", F.col("grid.latitude").alias("grid_latitude"), F.col("grid.longitude").alias("grid_longitude"))
    shared = places.where("grid_latitude is not null").groupBy("grid_latitude", "grid_longitude").agg(
        F.min("location_id").alias("first"), F.count(F.lit(1)).alias("places"))
    return places.join(shared, ["grid_latitude", "grid_longitude"], "left").select(
        "location_id", "grid_latitude", "grid_longitude",
        F.coalesce("first", "location_id").alias("polled_by"), F.coalesce("places", F.lit(1)).cast("bigint").alias("served"))


def _successes_with_body(responses: DataFrame) -> DataFrame:
    return dedup_responses(responses).where(is_success()).withColumn("v", F.try_parse_json("body"))


def coordinate_drift(responses: DataFrame, shift_km: float = 25.0) -> DataFrame:
    """Distance between requested and answered coordinates of each successful response."""
    ok = _successes_with_body(responses).select(
        "response_id", "location_id", "city", "latitude", "longitude",
        F.try_variant_get("v", "$.latitude", "double").alias("body_latitude"),
        F.try_variant_get("v", "$.longitude", "double").alias("body_longitude"),
    )
    ok = ok.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("body_latitude").isNotNull() & F.col("body_longitude").isNotNull()
    )
    dist = haversine_km("latitude", "longitude", "body_latitude", "body_longitude")
    return ok.select(
        "response_id", "location_id", "city", "body_latitude", "body_longitude", dist.alias("distance_km"),
    ).withColumn("shifted", F.col("distance_km") > shift_km)


def body_city_conflicts(responses: DataFrame) -> DataFrame:
    """Successful bodies naming a city of their own that differs from the requested one
    (after NFC, trimming and ignoring case)."""
    ok = _successes_with_body(responses)
    named = ok.select(
        "response_id", "location_id", "city",
        F.try_variant_get("v", "$.city", "variant").alias("bc"),
    ).where(F.schema_of_variant("bc") == "STRING")
    named = named.withColumn("body_city", F.try_variant_get("bc", "$", "string")).drop("bc")
    return named.where(trim_lower_label("city") != trim_lower_label("body_city")).select(
        "response_id", "location_id", "city", "body_city"
    )
