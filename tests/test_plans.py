"""Physical plan shape of the core queries: JVM-only expressions, one shuffle, pushed filters."""

import os

from obsflow.operators.curate import flatten_observations, unprocessed_rows
from obsflow.operators.summarise import daily_summary, latest_day_summary
from obsflow.sources.folder import read


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_summary_is_one_partial_aggregate_and_one_exchange(spark, data_dir):
    cur = read(spark, os.path.join(data_dir, "sf0.001"), "weather_curated")
    plan = _plan(daily_summary(cur))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "partial_" in plan


def test_flatten_runs_without_python(spark, data_dir):
    raw = read(spark, os.path.join(data_dir, "sf0.001"), "weather_raw")
    plan = _plan(flatten_observations(raw))
    assert "Python" not in plan and "Exchange" not in plan


def test_latest_day_filter_reaches_the_scan(spark, data_dir):
    cur = read(spark, os.path.join(data_dir, "sf0.001"), "weather_curated")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    df = latest_day_summary(cur)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(weather_time,20" in plan and "LessThan(weather_time,20" in plan


def test_unprocessed_rows_reads_only_keys_of_curated(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = unprocessed_rows(read(spark, root, "weather_raw"), read(spark, root, "weather_curated"))
    plan = _plan(df)
    assert "ReadSchema: struct<city:string,ingestion_timestamp:timestamp>" in plan


def test_refresh_on_partitioned_curated_reads_one_partition(spark, data_dir):
    from obsflow.plans.workspace import Workspace
    from obsflow.sources import tables
    from obsflow.sources.tables import CURATED_LAYOUT

    ws = Workspace(spark, "plan-refresh")
    cur = ws.table("curated", CURATED_LAYOUT, read(spark, os.path.join(data_dir, "sf0.001"), "weather_curated"))
    df = latest_day_summary(tables.read_table(spark, cur))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(weather_date" in plan
    assert "ReadSchema: struct<>" in plan or "ReadSchema: struct<city" in plan
