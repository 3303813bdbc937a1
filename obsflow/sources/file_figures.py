"""Figures kept for each data file of a table, so that a repeated job reads only new files.

Data files never change once written: an append adds files, and a rewrite replaces them. What
was computed from a file therefore stays right for as long as the file exists, whoever wrote
it, and a table's figures are those of its present files put together. They are stored below
the table's own location, in a folder that readers of the table ignore.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.session import shared_dir
from obsflow.sources.paths import path_exists
from obsflow.sources.tables import TableLayout, quote

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder of a catalog table; None for a view."""
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").where("col_name = 'Location'").select("data_type").collect()
    return found[0][0] if found else None


def data_files(spark: SparkSession, location: str) -> DataFrame:
    """One row per Parquet file below a table's folder: ``file`` (its name and its folder's),
    ``day`` (its partition's date, if it has one) and ``bytes``. File contents aren't read."""
    if not path_exists(spark, location):  # a table without a row yet
        return spark.createDataFrame([], "file string, day date, bytes bigint")
    found = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(location)
    return found.select(F.regexp_extract("path", "[^/]+/[^/]+$", 0).alias("file"), F.col("length").alias("bytes")).select(
        "file", F.regexp_extract("file", "=([0-9]+-[0-9]+-[0-9]+)/", 1).try_cast("date").alias("day"), "bytes")


def on_days(part: str | None, days: list[dt.date | None]) -> Column:
    """True for rows whose partition date is among ``days`` (None: rows without a date). Without
    a partition column, all rows are."""
    if part is None:
        return F.lit(True)
    return F.col(part).isin([d for d in days if d]) | (F.col(part).isNull() if None in days else F.lit(False))


def file_figures(
    spark: SparkSession, name: str, layout: TableLayout, label: str, keys: dict[str, Column], figures: list[Column],
) -> DataFrame | None:
    """``figures`` (aggregates) of each data file of table ``name``, grouped by ``keys``.

    Only files that have none yet are read, and of their columns only those that the figures
    need. ``label`` names the set of figures; another set needs another label. A stop at any
    point costs at most the work on new files. None for a view, whose files aren't known.
    """
    location = table_location(spark, name)
    if location is None:
        return None
    store, part = f"{location.rstrip('/')}/_{label}", layout.partition_column
    present = data_files(spark, location).select("file", "day")
    known = spark.read.parquet(store) if path_exists(spark, f"{store}/_SUCCESS") else None
    shared_dir(spark)
    new = (present.join(known, "file", "left_anti") if known is not None else present).checkpoint(eager=True)
    days = [r[0] for r in new.select("day").distinct().collect()]
    if days:
        # The dates prune folders; within them, rows of files that are known already are left out.
        folder = F.concat(F.lit(f"{part}="), F.coalesce(F.col(part).cast("string"), F.lit(_NO_VALUE)), F.lit("/"), F.col("_metadata.file_name"))
        rows = spark.table(name).where(on_days(part, days)).withColumn("file", folder).join(new, "file", "left_semi")
        rows.groupBy("file", *[c.alias(k) for k, c in keys.items()]).agg(*figures).write.mode("append").parquet(store)
        known = spark.read.parquet(store)
    if known is None:
        known = spark.table(name).limit(0).groupBy(F.lit("").alias("file"), *[c.alias(k) for k, c in keys.items()]).agg(*figures)
    # A job that stopped after writing, or two at once, may have stored a file's figures twice.
    return known.join(present, "file", "left_semi").dropDuplicates(["file", *keys])
