"""Models over daily and per-reading figures: climate clusters, next-day forecast and
an unsupervised reading-anomaly model. Training data is aggregated by Spark first, so
models see one row per city or per city-day, never every reading in one place."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLIMATE_FEATURES = ("mean_temperature", "mean_humidity", "mean_wind_speed")


def climate_features(curated: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per city: mean temperature, humidity and wind over complete °C / km/h rows."""
    rows = curated.where(
        F.col("city").isNotNull() & F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
        & F.col("wind_speed").isNotNull() & (F.col("temperature_unit") == "°C") & (F.col("wind_speed_unit") == "km/h")
    )
    per = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("temperature").alias("mean_temperature"),
        F.avg(F.col("humidity").cast("double")).alias("mean_humidity"),
        F.avg("wind_speed").alias("mean_wind_speed"),
    )
    return per.where(F.col("n") >= min_rows).drop("n")


def _standardized(features: DataFrame) -> DataFrame:
    stats = features.agg(*[F.avg(c).alias(f"m_{c}") for c in CLIMATE_FEATURES],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in CLIMATE_FEATURES])
    row = stats.first()
    cols = []
    for c in CLIMATE_FEATURES:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        cols.append(((F.col(c) - F.lit(m)) / F.lit(s if s else 1.0)).alias(f"z_{c}"))
    return features.select("*", *cols)


def _assign(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    zs = [F.col(f"z_{c}") for c in CLIMATE_FEATURES]
    dists = [
        sum(((z - F.lit(v)) ** 2 for z, v in zip(zs, cen)), F.lit(0.0)).alias(f"d{i}")
        for i, cen in enumerate(centroids)
    ]
    best = F.array_sort(F.array(*[F.struct(F.col(f"d{i}").alias("d"), F.lit(i).alias("k")) for i in range(len(centroids))]))
    return points.select("*", *dists).withColumn("cluster", best[0]["k"]).drop(*[f"d{i}" for i in range(len(centroids))])


def climate_clusters(curated: DataFrame, k: int = 8, seed: int = 7, max_rounds: int = 100) -> DataFrame:
    """k-means over standardised per-city climate means, refined by Lloyd steps until the
    assignment is a fixed point (each city nearest to its own cluster's centroid)."""
    feats = _standardized(climate_features(curated)).cache()
    n = feats.count()
    k = min(k, n)
    if k == 0:
        return feats.select("city", F.lit(None).cast("int").alias("cluster"), *CLIMATE_FEATURES)
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in CLIMATE_FEATURES], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0).fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    k = len(centroids)  # fewer than asked for when cities share their figures
    assigned = _assign(feats, centroids)
    for _ in range(max_rounds):
        means = assigned.groupBy("cluster").agg(*[F.avg(f"z_{c}").alias(c) for c in CLIMATE_FEATURES]).collect()
        by = {r["cluster"]: [r[c] for c in CLIMATE_FEATURES] for r in means}
        new_centroids = [by.get(i, centroids[i]) for i in range(k)]
        nxt = _assign(feats, new_centroids).cache()
        moved = nxt.join(assigned.select("city", F.col("cluster").alias("prev")), "city").where(
            F.col("cluster") != F.col("prev")
        ).limit(1).count()
        assigned, centroids = nxt, new_centroids
        if moved == 0:
            break
    else:
        raise RuntimeError(f"cluster assignments still changed after {max_rounds} rounds")
    return assigned.select("city", F.col("cluster").cast("int").alias("cluster"), *CLIMATE_FEATURES)


# Next-day mean temperature.

FORECAST_FEATURES = ("lag1", "lag2_gap", "mean7_gap", "hist_gap", "global_change", "global_gap")


def daily_celsius_means(curated: DataFrame) -> DataFrame:
    return (
        curated.where(F.col("city").isNotNull() & F.col("weather_time").isNotNull() & F.col("temperature").isNotNull()
                      & (F.col("temperature_unit") == "°C"))
        .groupBy("city", F.to_date("weather_time").alias("weather_date"))
        .agg(F.avg("temperature").alias("actual"))
    )


def forecast_frame(daily: DataFrame) -> DataFrame:
    """Features for predicting (city, d) from figures dated before d only: the value on
    d-1, the gaps between it and the values of d-2, the last 7 days and the city's whole
    history, and the change of the all-city mean from d-2 to d-1."""
    x = daily.withColumn("day_no", F.unix_date("weather_date"))
    w = Window.partitionBy("city").orderBy("day_no")
    prior = Window.partitionBy("city").orderBy("day_no")
    allcity = daily.groupBy("weather_date").agg(F.avg("actual").alias("g")).withColumn(
        "day_no", F.unix_date("weather_date")
    )
    gw = Window.orderBy("day_no")
    allcity = allcity.select(
        "day_no",
        F.lag("g").over(gw).alias("g1"), F.lag("day_no").over(gw).alias("g1_day"),
        F.lag("g", 2).over(gw).alias("g2"),
    )
    f = x.select(
        "city", "weather_date", "day_no", "actual",
        F.max("actual").over(w.rangeBetween(-1, -1)).alias("lag1"),
        F.max(F.col("actual")).over(w.rangeBetween(-2, -2)).alias("lag2"),
        F.avg("actual").over(w.rangeBetween(-7, -1)).alias("mean7"),
        F.avg("actual").over(prior.rangeBetween(Window.unboundedPreceding, -1)).alias("hist"),
    ).join(allcity, "day_no", "left")
    return f.select(
        "city", "weather_date", "day_no", "actual", "lag1",
        (F.coalesce("lag2", "lag1") - F.col("lag1")).alias("lag2_gap"),
        (F.coalesce("mean7", "lag1") - F.col("lag1")).alias("mean7_gap"),
        (F.coalesce("hist", "lag1") - F.col("lag1")).alias("hist_gap"),
        F.when(F.col("g1_day") == F.col("day_no") - 1, F.coalesce(F.col("g1") - F.col("g2"), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("global_change"),
        F.when(F.col("g1_day") == F.col("day_no") - 1, F.coalesce(F.col("g1") - F.col("lag1"), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("global_gap"),
    ).where(F.col("lag1").isNotNull())


@dataclass
class ForecastResult:
    predictions: DataFrame
    model: LinearRegressionModel | None
    model_mae: float | None
    persistence_mae: float | None


def forecast_next_day_temperature(curated: DataFrame, model_path: str | None = None,
                                  test_days: int = 7) -> ForecastResult:
    """Linear model of the day-to-day change of a city's mean temperature.

    Trained on target dates before the last ``test_days`` dates; predicts the last
    ``test_days`` dates. The prediction is the value on d-1 plus the modelled change.
    """
    daily = daily_celsius_means(curated)
    frame = forecast_frame(daily).withColumn("change", F.col("actual") - F.col("lag1")).cache()
    latest = daily.agg(F.max(F.unix_date("weather_date"))).first()[0]
    cutoff = (latest or 0) - (test_days - 1)
    if frame.where(F.col("day_no") < cutoff).isEmpty():
        # Too little history to learn from: nothing is predicted.
        none = frame.limit(0).select("city", "weather_date", "actual", F.col("actual").alias("predicted"))
        return ForecastResult(none, None, None, None)
    assembler = VectorAssembler(inputCols=[c for c in FORECAST_FEATURES if c != "lag1"], outputCol="features")
    train = assembler.transform(frame.where(F.col("day_no") < cutoff))
    test = assembler.transform(frame.where(F.col("day_no") >= cutoff))
    model = LinearRegression(featuresCol="features", labelCol="change", regParam=0.01, elasticNetParam=0.0).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    pred = model.transform(test).select(
        "city", "weather_date", "actual", (F.col("lag1") + F.col("prediction")).alias("predicted"), "lag1"
    )
    pred = pred.cache()
    m = pred.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("lag1") - F.col("actual"))).alias("persistence"),
    ).first()
    return ForecastResult(pred.drop("lag1"), model, m["model"], m["persistence"])


# Unsupervised anomaly scoring.

ANOMALY_READINGS = ("temperature", "humidity", "wind_speed")


def _season(month, latitude):
    # Meteorological seasons (0 = Dec-Feb, 1 = Mar-May, 2 = Jun-Aug, 3 = Sep-Nov), flipped south of the equator.
    north = F.floor((month % 12) / 3)
    return F.when(latitude < 0, (north + 2) % 4).otherwise(north).cast("int")


def anomaly_context(curated: DataFrame) -> DataFrame:
    rows = curated.where(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
    return rows.withColumns({
        "hour": F.hour("weather_time"),
        "season": _season(F.month("weather_time"), F.coalesce(F.col("latitude"), F.lit(0.0))),
        "humidity_d": F.col("humidity").cast("double"),
    })


def fit_anomaly_model(curated: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Per (city, season, hour of day): mean and spread of each reading, shrunk toward the
    (city, season) figures where a group has few readings. The model is this table."""
    ctx = anomaly_context(curated)
    cols = {"temperature": "temperature", "humidity": "humidity_d", "wind_speed": "wind_speed"}
    fine = ctx.groupBy("city", "season", "hour").agg(
        *[F.count(c).alias(f"n_{r}") for r, c in cols.items()],
        *[F.avg(c).alias(f"m_{r}") for r, c in cols.items()],
        *[F.var_pop(c).alias(f"v_{r}") for r, c in cols.items()],
    )
    coarse = ctx.groupBy("city", "season").agg(
        *[F.avg(c).alias(f"cm_{r}") for r, c in cols.items()],
        *[F.var_pop(c).alias(f"cv_{r}") for r, c in cols.items()],
    )
    joined = fine.join(coarse, ["city", "season"])
    out = [F.col("city"), F.col("season"), F.col("hour")]
    for r in ANOMALY_READINGS:
        n = F.coalesce(F.col(f"n_{r}"), F.lit(0))
        wgt = n / (n + F.lit(prior_weight))
        mean = F.coalesce(wgt * F.col(f"m_{r}") + (1 - wgt) * F.col(f"cm_{r}"), F.col(f"cm_{r}"))
        var = F.coalesce(wgt * F.col(f"v_{r}") + (1 - wgt) * F.col(f"cv_{r}"), F.col(f"cv_{r}"))
        out += [mean.alias(f"mean_{r}"), F.sqrt(F.greatest(var, F.lit(1e-6))).alias(f"sd_{r}")]
    return joined.select(*out)


def score_readings(curated: DataFrame, model: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Each reading's abnormality: root mean square of its readings' z-scores against the
    model's figures for its city, season and hour; flagged above ``threshold``."""
    ctx = anomaly_context(curated)
    scored = ctx.join(model, ["city", "season", "hour"], "left")
    cols = {"temperature": "temperature", "humidity": "humidity_d", "wind_speed": "wind_speed"}
    zs = [((F.col(c) - F.col(f"mean_{r}")) / F.col(f"sd_{r}")) for r, c in cols.items()]
    sq = [F.when(z.isNotNull(), z * z) for z in zs]
    present = sum((F.when(z.isNotNull(), 1).otherwise(0) for z in zs), F.lit(0))
    total = sum((F.coalesce(s, F.lit(0.0)) for s in sq), F.lit(0.0))
    score = F.when(present > 0, F.sqrt(total / present))
    return scored.select(
        "city", "weather_time", "ingestion_timestamp", "temperature", "humidity", "wind_speed",
        "season", "hour", score.alias("score"),
    ).withColumn("is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False)))
