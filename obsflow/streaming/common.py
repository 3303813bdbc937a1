"""Stream sources over landing folders and exactly-once guards for foreachBatch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from obsflow.session import configure
from obsflow.sources.paths import path_exists, path_is_file, touch


def stream_source_path(spark: SparkSession, path: str) -> str:
    """The file stream source takes folders; a single landed file is matched by a glob
    that selects exactly that file."""
    if path_is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_landing(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing anywhere under ``path`` (per-run sub-folders
    included), read with a declared schema."""
    configure(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def once_per_batch(marker_dir: str, fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a foreachBatch function so a micro-batch replayed after a restart is skipped
    when its writes were already committed (a marker file per committed batch)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{marker_dir.rstrip('/')}/batch-{batch_id:012d}"
        if path_exists(spark, marker):
            return
        fn(batch, batch_id)
        touch(spark, marker)

    return run


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a restart resumes from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
