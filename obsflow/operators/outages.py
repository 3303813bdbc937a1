"""Silent locations: alerts for places without a reading for hours, kept up to date as
responses arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.session import shared_dir
from obsflow.sources.responses import is_success

SILENCE = "3 hours"

# What is remembered of the attempts seen so far. ``kind`` is one of
#   polled    a location's first and last attempt
#   up        a stretch of successes with no silence in it: its first and last one
#   failure   a failed attempt outside such stretches, with its response_id
STATE = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("first", T.TimestampType()),
    T.StructField("last", T.TimestampType()),
])


def add_attempts(state: DataFrame, attempts: DataFrame, silence: str = SILENCE) -> DataFrame:
    """The state (see ``STATE``) after ``attempts``, rows of landed responses.

    Neither their order nor copies of them matter, so adding the same rows again changes
    nothing. A success joins the stretches around it if no silence is left between them. What
    lies inside a stretch can never become part of a silence and is forgotten, so the state
    grows with the outages, not with the attempts.
    """
    at = F.col("fetched_at")
    new = attempts.select("location_id", F.when(is_success(), "up").otherwise("failure").alias("kind"), "response_id",
                          at.alias("first"), at.alias("last"))
    shared_dir(new.sparkSession)
    new = new.checkpoint()  # bodies are parsed once for all that follows
    rows = state.unionByName(new)
    polled = rows.groupBy("location_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    order = Window.partitionBy("location_id").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ups = rows.where("kind = 'up'").select("location_id", "first", "last").distinct()
    ups = ups.withColumn("starts", F.coalesce(F.col("first") > before + F.expr(f"INTERVAL {silence}"), F.lit(True)))
    ups = ups.withColumn("stretch", F.count_if("starts").over(order)).groupBy("location_id", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch")

    failures = rows.where("kind = 'failure'").select("location_id", "response_id", "first").distinct().alias("f")
    inside = (F.col("f.location_id") == F.col("u.location_id")) & (F.col("f.first") > F.col("u.first")) & (F.col("f.first") < F.col("u.last"))
    failures = failures.join(ups.alias("u"), inside, "left_anti").withColumn("last", F.col("first"))
    parts = {"polled": polled, "up": ups, "failure": failures}
    parts = [df.select("location_id", F.lit(kind).alias("kind"), (F.col("response_id") if kind == "failure" else F.lit(None).cast("bigint")).alias("response_id"),
                       "first", "last") for kind, df in parts.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def silent_locations(state: DataFrame, silence: str = SILENCE) -> DataFrame:
    """One row for each time a location gave no reading for longer than ``silence``.

    A silence starts at the location's first attempt and anew at each success. It ends at the
    next success, ``recovered_at``, or else lasts until the newest attempt anywhere, so a
    location that is no longer polled is noticed too. ``failures`` counts the failed attempts
    from its start to its end, both included.
    """
    # The first attempt stands for a stretch of its own, from which the first silence is measured.
    stretches = state.where("kind = 'up'").select("location_id", "first", "last").unionByName(
        state.where("kind = 'polled'").select("location_id", "first", F.col("first").alias("last")))
    following = F.lead("first").over(Window.partitionBy("location_id").orderBy("first", "last"))
    newest = state.select(F.max("last")).scalar()
    gaps = stretches.select("location_id", F.col("last").alias("silent_since"), following.alias("recovered_at")).withColumn(
        "until", F.coalesce("recovered_at", newest)).withColumn("alert_at", F.col("silent_since") + F.expr(f"INTERVAL {silence}"))
    gaps = gaps.where("until > alert_at").alias("g")
    failures = state.where("kind = 'failure'").alias("f")
    within = (F.col("g.location_id") == F.col("f.location_id")) & F.col("f.first").between(F.col("g.silent_since"), F.col("g.until"))
    return gaps.join(failures, within, "left").groupBy("g.location_id", "silent_since", "alert_at", "recovered_at").agg(
        F.count("f.response_id").alias("failures"))
