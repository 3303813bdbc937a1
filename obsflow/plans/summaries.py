"""Summary jobs over the curated table (and the stored summary)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import summarise
from obsflow.sources.folder import read


def run_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarise.daily_summary(read(spark, root, "weather_curated"))


def run_latest_date(spark: SparkSession, root: str) -> DataFrame:
    return summarise.latest_date(read(spark, root, "weather_curated"))


def run_latest_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarise.latest_day_summary(read(spark, root, "weather_curated"))


def run_daily_summary_dedup(spark: SparkSession, root: str) -> DataFrame:
    return summarise.daily_summary_dedup(read(spark, root, "weather_curated"))


def run_metric_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarise.metric_daily_summary(read(spark, root, "weather_curated"))


def run_local_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarise.local_day_summary(read(spark, root, "weather_raw"))


def run_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarise.monthly_summary(read(spark, root, "weather_curated"))


def run_summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    return summarise.summary_rollup(read(spark, root, "weather_curated"))


def run_summary_revisions(spark: SparkSession, root: str) -> DataFrame:
    return summarise.summary_revisions(read(spark, root, "weather_curated"))


def run_summary_drift(spark: SparkSession, root: str) -> DataFrame:
    return summarise.summary_drift(read(spark, root, "daily_summary"), read(spark, root, "weather_curated"))


def run_unit_normalized_observations(spark: SparkSession, root: str) -> DataFrame:
    return summarise.unit_normalized_observations(read(spark, root, "weather_curated"))
