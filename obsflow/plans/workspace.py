"""A run's own tables, created under a fresh folder of the shared checkpoint location
and optionally seeded from existing table snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from obsflow.session import configure, run_dir
from obsflow.sources import tables
from obsflow.sources.tables import TableLayout


class Workspace:
    def __init__(self, spark: SparkSession, label: str):
        configure(spark)
        self.spark = spark
        self.dir = run_dir(spark, label)
        self.tag = uuid.uuid4().hex[:10]

    def name(self, kind: str) -> str:
        return f"obsflow_{kind}_{self.tag}"

    def path(self, kind: str) -> str:
        return f"{self.dir}/{kind}"

    def view(self, kind: str, df: DataFrame) -> str:
        """Register a read-only input under a table name of this run (no copy is made)."""
        name = self.name(kind)
        df.createOrReplaceTempView(name)
        return name

    def table(self, kind: str, layout: TableLayout, seed: DataFrame | None = None) -> str:
        """Create the ``kind`` table at its own location, filled from ``seed`` when given."""
        name = self.name(kind)
        tables.create_table(self.spark, name, layout, self.path(kind))
        if seed is not None:
            tables.append(self.spark, seed, name, layout, bulk=True)
        return name
