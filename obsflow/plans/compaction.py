"""Compaction: frequent polling leaves many small files in a table, which slow down every read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.session import configure, shared_dir
from obsflow.sources.file_figures import data_files, on_days, table_location
from obsflow.sources.paths import path_exists
from obsflow.sources.rewrites import finish_rewrites, replace_days
from obsflow.sources.tables import TableLayout

# Dates are merged in steps of about this many output files, which bounds a step's shuffle
# and the copy it keeps until its dates are replaced. Up to 200 receiving tasks, Spark shuffles
# rows without gathering them in memory first.
FILES_A_STEP = 200


def compact_table(spark: SparkSession, name: str, layout: TableLayout, journal: str, max_mb: int = 128) -> DataFrame:
    """Merge the files of each date into one, or into several of about ``max_mb`` if they take up
    more than that. No row changes, and dates that need no merging keep their files.

    Returns the number of files per date before and after. A stop at any point loses and
    doubles no row; ``journal`` is the table's folder for rewrites, see ``replace_days``.
    """
    configure(spark)
    shared_dir(spark)
    finish_rewrites(spark, name, layout, journal)
    limit = max_mb * 1024 * 1024
    before = _files_per_day(spark, name).checkpoint(eager=True)
    wanted = F.ceil(F.col("bytes") / F.lit(limit))
    many = before.where(F.col("files") > wanted)
    merged = _merged(journal, limit)
    if path_exists(spark, f"{merged}/_SUCCESS"):
        # Splitting a date can change its size a little; files made here aren't merged again by themselves.
        new = data_files(spark, table_location(spark, name)).join(spark.read.parquet(merged), "file", "left_anti")
        many = many.join(new.select(F.col("day").alias("__day")).distinct(), F.col("day").eqNullSafe(F.col("__day")), "left_semi")
    step, size = [], 0
    for row in many.select("day", wanted.alias("wanted")).orderBy("day").collect():
        if step and size + row["wanted"] > FILES_A_STEP:
            _merge(spark, name, layout, step, journal, limit)
            step, size = [], 0
        step.append(row["day"])
        size += row["wanted"]
    if step:
        _merge(spark, name, layout, step, journal, limit)
    after = _files_per_day(spark, name).select(F.col("day").alias("__day"), F.col("files").alias("files_after"))
    return before.join(after, F.col("day").eqNullSafe(F.col("__day"))).select(
        F.col("day").alias(layout.partition_column), F.col("files").alias("files_before"), "files_after")


def _files_per_day(spark: SparkSession, name: str) -> DataFrame:
    return data_files(spark, table_location(spark, name)).groupBy("day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def _merged(journal: str, limit: int) -> str:
    """Where the names of files merged for this limit are kept."""
    return f"{journal.rstrip('/')}/merged-{limit}"


def _merge(spark: SparkSession, name: str, layout: TableLayout, days: list, journal: str, limit: int) -> None:
    part = layout.partition_column

    def arrange(written: DataFrame, folder: str) -> DataFrame:
        """One task per output file; a date's number of files follows from its merged size."""
        sizes = data_files(spark, folder).groupBy("day").agg(F.sum("bytes").alias("bytes")).collect()
        places, first = [], 0
        for row in sizes:
            files = -(-row["bytes"] // limit)
            places.append((row["day"], first, files))
            first += files
        # One row per date of the step.
        places = F.broadcast(spark.createDataFrame(places, "__day date, __first int, __files int"))
        numbered = written.withColumn("__row", F.col("_metadata.row_index"))
        dealt = numbered.join(places, F.col(part).eqNullSafe(F.col("__day")))
        task = (F.col("__first") + F.pmod("__row", "__files")).cast("int")
        return dealt.repartitionById(first, task).drop("__row", "__day", "__first", "__files")

    replace_days(spark, name, layout, spark.table(name).where(on_days(part, days)), days, journal, arrange)
    made = data_files(spark, table_location(spark, name)).where(on_days("day", days))
    made.select("file").write.mode("append").parquet(_merged(journal, limit))
