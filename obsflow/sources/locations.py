"""The location list: which places can be polled, and why the others cannot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rejection_reason() -> Column:
    """First reason a location cannot be polled, or NULL when it can."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(F.col("city").isNull() | ~F.col("city").rlike("\\S"), "no_city")
        .when(lat.isNull() | lon.isNull(), "no_coordinates")
        .when((lat < -90) | (lat > 90), "latitude_out_of_range")
        .when((lon < -180) | (lon > 180), "longitude_out_of_range")
    )


def valid_coordinates() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def split_locations(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): pollable places with coordinates, and the rest with a reason."""
    tagged = locations.select("location_id", "city", "latitude", "longitude").withColumn(
        "reason", rejection_reason()
    )
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def valid_locations(locations: DataFrame) -> DataFrame:
    valid, _ = split_locations(locations)
    return valid


def rejected_locations(locations: DataFrame) -> DataFrame:
    _, rejected = split_locations(locations)
    return rejected
