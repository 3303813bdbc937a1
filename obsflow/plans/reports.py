"""Read-only analysis jobs over the curated, raw, response and location tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import curate, fetch_reports, quality, rankings, sketches, stats, timeseries
from obsflow.operators.payload_changes import payload_changes
from obsflow.sources import responses as resp
from obsflow.sources.folder import read


def _curated(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "weather_curated")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "weather_raw")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "responses")


def _locations(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "locations")


# Curated time series and rankings.
def run_missing_days(spark, root):
    return timeseries.missing_days(_curated(spark, root))


def run_late_observations(spark, root, threshold_minutes: float = 60.0):
    return timeseries.late_observations(_curated(spark, root), threshold_minutes)


def run_ingestion_lag_by_city(spark, root):
    return timeseries.ingestion_lag_by_city(_curated(spark, root))


def run_daily_extremes(spark, root):
    return rankings.daily_extremes(_curated(spark, root))


def run_top_hot_days(spark, root):
    return rankings.top_hot_days(_curated(spark, root))


def run_rolling_7day_temperature(spark, root):
    return timeseries.rolling_7day_temperature(_curated(spark, root))


def run_day_over_day_change(spark, root):
    return timeseries.day_over_day_change(_curated(spark, root))


def run_hourly_profile(spark, root):
    return timeseries.hourly_profile(_curated(spark, root))


def run_temperature_anomalies(spark, root):
    return stats.temperature_anomalies(_curated(spark, root))


def run_grid_cell_summary(spark, root):
    return rankings.grid_cell_summary(_curated(spark, root))


def run_approx_distinct_cities_per_day(spark, root):
    return sketches.approx_distinct_cities_per_day(_curated(spark, root))


def run_approx_temperature_quantiles(spark, root):
    return sketches.approx_temperature_quantiles(_curated(spark, root))


def run_approx_heavy_labels(spark, root):
    return sketches.approx_heavy_labels(_raw(spark, root))


def run_stratified_sample_observations(spark, root, seed: int = 42):
    return sketches.stratified_sample(_curated(spark, root), per_group=100, seed=seed)


def run_temperature_trend(spark, root):
    return timeseries.temperature_trend(_curated(spark, root))


def run_hourly_conditions_asof(spark, root):
    return timeseries.hourly_conditions_asof(_curated(spark, root))


def run_impute_missing_readings(spark, root):
    return timeseries.impute_missing_readings(_curated(spark, root))


def run_temperature_humidity_correlation(spark, root):
    return stats.temperature_humidity_correlation(_curated(spark, root))


def run_temperature_histogram(spark, root):
    return rankings.temperature_histogram(_curated(spark, root))


def run_daily_city_ranking(spark, root):
    return rankings.daily_city_ranking(_curated(spark, root))


# Raw to curated, without writing.
def run_unprocessed_rows(spark, root):
    return curate.unprocessed_rows(_raw(spark, root), _curated(spark, root))


def run_flatten_observations(spark, root):
    return curate.flatten_observations(_raw(spark, root))


# Quality and inventories.
def run_quarantine_invalid_observations(spark, root):
    return quality.quarantine_invalid_observations(_curated(spark, root))


def run_validation_report(spark, root):
    return quality.validation_report(_raw(spark, root))


def run_current_key_inventory(spark, root):
    return quality.current_key_inventory(_raw(spark, root))


def run_unit_inventory(spark, root):
    return quality.unit_inventory(_curated(spark, root))


def run_repoll_duplicates(spark, root):
    return quality.repoll_duplicates(_curated(spark, root))


def run_dedup_observations(spark, root):
    return quality.dedup_observations(_curated(spark, root))


def run_orphan_observations(spark, root):
    return quality.orphan_observations(_raw(spark, root), _locations(spark, root))


def run_reconcile_raw_curated(spark, root):
    return quality.reconcile_raw_curated(_raw(spark, root), _curated(spark, root))


def run_raw_batch_audit(spark, root):
    return quality.raw_batch_audit(_raw(spark, root))


def run_elevation_inconsistency(spark, root):
    return quality.elevation_inconsistency(_raw(spark, root))


def run_label_variants(spark, root):
    return quality.label_variants(_locations(spark, root))


def run_city_coverage(spark, root):
    return quality.city_coverage(_curated(spark, root))


# Responses and locations.
def run_location_table(spark, root):
    """Pollable locations; the rejected ones are written, with their reason, to a run folder."""
    from obsflow.session import run_dir
    from obsflow.sources.locations import split_locations

    valid, rejected = split_locations(_locations(spark, root))
    folder = run_dir(spark, "rejected-locations")
    rejected.write.parquet(folder)
    counts = {r.reason: r["count"] for r in spark.read.parquet(folder).groupBy("reason").count().collect()}
    print({"rejected_locations": counts, "folder": folder})
    return valid


def run_dedup_responses(spark, root):
    return resp.dedup_responses(_responses(spark, root))


def run_payload_changes(spark, root):
    return payload_changes(_responses(spark, root))


def run_isolate_failures(spark, root):
    return resp.isolate_failures(_responses(spark, root))


def run_decode_payloads(spark, root):
    return resp.decode_payloads(_responses(spark, root))


def run_infer_payload_schema(spark, root):
    return resp.infer_payload_schema(_responses(spark, root))


def run_run_fetch_report(spark, root):
    return fetch_reports.run_fetch_report(_responses(spark, root))


def run_location_failure_report(spark, root):
    return fetch_reports.location_failure_report(_responses(spark, root), _locations(spark, root))


def run_locations_never_fetched(spark, root):
    return fetch_reports.locations_never_fetched(_responses(spark, root), _locations(spark, root))


def run_coordinate_drift(spark, root):
    return fetch_reports.coordinate_drift(_responses(spark, root))


def run_body_city_conflicts(spark, root):
    return fetch_reports.body_city_conflicts(_responses(spark, root))


def run_poll_plan(spark, root):
    return fetch_reports.poll_plan(_responses(spark, root), _locations(spark, root))


def run_outage_periods(spark, root):
    return fetch_reports.outage_periods(_responses(spark, root))


# Spatial.
def run_nearest_locations(spark, root):
    from obsflow.operators.geo import nearest_locations
    from obsflow.session import shared_dir

    shared_dir(spark)
    return nearest_locations(_locations(spark, root))


def run_merge_nearby_locations(spark, root):
    from obsflow.operators.geo import merge_nearby_locations
    from obsflow.session import shared_dir

    shared_dir(spark)
    return merge_nearby_locations(_locations(spark, root))


def run_neighbour_check(spark, root):
    from obsflow.operators.geo import neighbour_check
    from obsflow.session import shared_dir

    shared_dir(spark)
    return neighbour_check(_curated(spark, root))


# Models.
def run_climate_clusters(spark, root):
    from obsflow.operators.models import climate_clusters

    return climate_clusters(_curated(spark, root))


def run_forecast_next_day_temperature(spark, root):
    from obsflow.operators.models import forecast_next_day_temperature
    from obsflow.session import run_dir

    result = forecast_next_day_temperature(_curated(spark, root), model_path=run_dir(spark, "forecast") + "/model")
    print({"model_mae": result.model_mae, "persistence_mae": result.persistence_mae})
    return result.predictions


def run_reading_anomaly_model(spark, root):
    from obsflow.operators.models import fit_anomaly_model, score_readings
    from obsflow.session import run_dir

    curated = _curated(spark, root)
    path = run_dir(spark, "anomaly-model") + "/model"
    fit_anomaly_model(curated).write.parquet(path)
    return score_readings(curated, spark.read.parquet(path))


def run_curated_freshness(spark, root):
    return quality.curated_freshness(_curated(spark, root))


def run_heat_waves(spark, root):
    return timeseries.heat_waves(_curated(spark, root))
