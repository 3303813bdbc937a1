"""Joins of a large table with keys that few of its rows have: the other rows aren't shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.session import run_dir

# Rows of 64 bits in the bitmap that ``with_hint`` broadcasts: a few megabytes, whatever the data.
BITMAP_ROWS = 1 << 18


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored as Parquet in a new folder under the cluster's shared checkpoint
    location and read back, so that later steps never recompute it."""
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_hint(df: DataFrame, side: DataFrame, on: dict[str, str]) -> DataFrame:
    """Add ``__may``: false where no row of ``side`` has the row's key, true where one has it
    (and for some others). ``on`` maps key columns of ``df`` to those of ``side``.

    The keys of ``side`` are folded into a bitmap of fixed size, so it can be broadcast
    however many they are; with very many, more rows are true.
    """
    def place(columns):
        h = F.xxhash64(*columns)
        return F.pmod(h, F.lit(BITMAP_ROWS)), F.pmod(F.shiftrightunsigned(h, 32), F.lit(64)).cast("int")

    slot, bit = place(on.values())
    bitmap = side.select(slot.alias("__slot"), bit.alias("__bit")).groupBy("__slot").agg(
        F.expr("bit_or(shiftleft(1L, __bit))").alias("__bits"))
    slot, bit = place(on)
    joined = df.withColumns({"__slot": slot, "__bit": bit}).join(F.broadcast(bitmap), "__slot", "left")
    may = F.expr("coalesce(shiftrightunsigned(__bits, __bit) & 1L, 0L) = 1L")
    return joined.withColumn("__may", may).drop("__slot", "__bit", "__bits")
