"""Models: k-means fixed point, forecast quality against persistence, anomaly ranking."""

import datetime as dt
import os

from pyspark.sql import functions as F

from obsflow.operators.models import climate_clusters, fit_anomaly_model, forecast_next_day_temperature, score_readings
from obsflow.sources.folder import read
from tests.builders import curated_frame, curated_row


def test_climate_clusters_are_a_kmeans_fixed_point(spark, data_dir):
    cur = read(spark, os.path.join(data_dir, "sf0.01"), "weather_curated")
    rows = climate_clusters(cur).toPandas()
    feats = rows[["mean_temperature", "mean_humidity", "mean_wind_speed"]]
    z = (feats - feats.mean()) / feats.std(ddof=0)
    k = rows.cluster.nunique()
    assert k == min(8, len(rows))
    centroids = z.groupby(rows.cluster).mean()
    for i, point in z.iterrows():
        d = ((centroids - point) ** 2).sum(axis=1)
        assert d[rows.cluster[i]] <= d.min() + 1e-9


def test_forecast_beats_persistence(spark, data_dir, scratch_dir):
    cur = read(spark, os.path.join(data_dir, "sf0.01"), "weather_curated")
    result = forecast_next_day_temperature(cur, model_path=f"{scratch_dir}/model")
    assert result.model_mae <= result.persistence_mae
    dates = sorted({r.weather_date for r in result.predictions.select("weather_date").distinct().collect()})
    assert len(dates) <= 7
    assert os.path.isdir(f"{scratch_dir}/model")


def test_anomaly_model_ranks_injected_readings_first(spark):
    # Made-up readings: a steady daily cycle with two injected outliers.
    rows = []
    for day in range(1, 21):
        for hour in (0, 6, 12, 18):
            t = f"2024-09-{day:02d}T{hour:02d}:00:00"
            rows.append(curated_row("A", t, 15.0 + hour / 3 + (day % 3) * 0.3, 60 + day % 5, 5.0 + day % 4))
    rows.append(curated_row("A", "2024-09-21T06:00:00", 45.0, 62, 5.0))
    rows.append(curated_row("A", "2024-09-22T12:00:00", 19.0, 3, 80.0))
    cur = curated_frame(spark, rows)
    scored = score_readings(cur, fit_anomaly_model(cur.where(F.col("weather_time") < F.lit(dt.datetime(2024, 9, 21)))))
    top = [r.weather_time for r in scored.orderBy(F.col("score").desc()).limit(2).collect()]
    assert set(top) == {dt.datetime(2024, 9, 21, 6), dt.datetime(2024, 9, 22, 12)}
    assert scored.where("is_anomaly").count() == 2
