"""A folder of Parquet tables, one ``<name>.parquet`` per table, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.schemas import CURATED, LOCATIONS, RESPONSES, SUMMARY
from obsflow.session import configure

DECLARED = {
    "locations": LOCATIONS,
    "responses": RESPONSES,
    "weather_curated": CURATED,
    "daily_summary": SUMMARY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder; known tables use their declared schema.

    The raw table is read with its stored schema, since it gains columns over time.
    """
    configure(spark)
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))
