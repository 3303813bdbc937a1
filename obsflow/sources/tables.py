"""Parquet tables in the session catalog: create, append by name with schema
evolution, partition overwrite and keyed upsert.

Tables are ordinary ``USING parquet`` tables with an explicit location, partitioned
by a date derived from one of their timestamps, so date filters prune folders and
rewrites touch only the dates they must. Writes resolve columns by name.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.schemas import CURATED, RAW, SUMMARY
from obsflow.session import shared_dir


@dataclass(frozen=True)
class TableLayout:
    """Logical schema plus the storage partition column and how it is derived."""

    schema: T.StructType
    partition_column: str | None = None
    derive_from: str | None = None  # timestamp column whose UTC date is the partition

    def partition_value(self) -> Column | None:
        if self.partition_column is None:
            return None
        if self.derive_from is None:
            return F.col(self.partition_column)
        return F.to_date(F.col(self.derive_from))

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


RAW_LAYOUT = TableLayout(RAW, "ingestion_date", "ingestion_timestamp")
CURATED_LAYOUT = TableLayout(CURATED, "weather_date", "weather_time")
SUMMARY_LAYOUT = TableLayout(SUMMARY, "weather_date", None)


# Files that a task may write side by side: as many small ones as Spark reads in one task.
OPEN_FILES = 32


class SchemaMismatch(ValueError):
    """A batch column has a type the table cannot take."""


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def quoted(column: str) -> str:
    """A column name as one identifier, whatever characters it holds."""
    return "`" + column.replace("`", "``") + "`"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, name: str, layout: TableLayout, location: str | None = None) -> None:
    """Create the table if absent (``CREATE TABLE IF NOT EXISTS``)."""
    fields = [f for f in layout.schema.fields if f.name != layout.partition_column]
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    parts = ""
    if layout.partition_column:
        cols.append(f"`{layout.partition_column}` date")
        parts = f" PARTITIONED BY (`{layout.partition_column}`)"
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({', '.join(cols)}) USING parquet{parts}{loc}")


def read_table(spark: SparkSession, name: str, layout: TableLayout | None = None) -> DataFrame:
    """The table's rows; with a layout, the storage partition column is dropped when derived."""
    df = spark.table(name)
    if layout is not None and layout.derive_from is not None and layout.partition_column in df.columns:
        df = df.drop(layout.partition_column)
    return df


def _compatible(have: T.DataType, want: T.DataType) -> bool:
    if have == want or isinstance(have, T.NullType):
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    if isinstance(want, (T.DoubleType, T.FloatType)) and isinstance(have, numeric):
        return True
    if isinstance(want, T.LongType) and isinstance(have, (T.ByteType, T.ShortType, T.IntegerType)):
        return True
    if isinstance(want, T.TimestampType) and isinstance(have, (T.TimestampType, T.TimestampNTZType)):
        return True
    return False


def align_to_table(
    spark: SparkSession, df: DataFrame, name: str, layout: TableLayout, evolve: bool = False
) -> DataFrame:
    """Match the batch to the table by column name, in table order.

    Absent columns become NULL; a column of an incompatible type raises before
    anything is written. With ``evolve``, new batch columns are first added to the
    table (``ALTER TABLE ADD COLUMNS``); without it they raise.
    """
    target = spark.table(name).schema
    # Column names ignore case: a batch column fills the table's column of either spelling.
    spelled = {f.name.lower(): f.name for f in target.fields}
    df = df.toDF(*[spelled.get(c.lower(), c) for c in df.columns])
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in target.fields}
    bad = [c for c in have if c in want and not _compatible(have[c], want[c])]
    if bad:
        raise SchemaMismatch(f"incompatible column types for {name}: " + ", ".join(
            f"{c} {have[c].simpleString()} (table {want[c].simpleString()})" for c in bad))
    new = [c for c in have if c not in want and c != layout.partition_column]
    if new and not evolve:
        raise SchemaMismatch(f"columns not in {name}: {', '.join(new)}")
    if new:
        notes = {f.name: f.metadata.get("comment") for f in df.schema.fields}
        added = ", ".join(
            f"{quoted(c)} {(T.StringType() if isinstance(have[c], T.NullType) else have[c]).simpleString()}"
            + (f" COMMENT '{notes[c]}'" if notes[c] else "") for c in new
        )
        spark.sql(f"ALTER TABLE {quote(name)} ADD COLUMNS ({added})")
        spark.catalog.refreshTable(name)
        target = spark.table(name).schema
    part = layout.partition_value()
    exprs = []
    for f in target.fields:
        if f.name == layout.partition_column and part is not None and f.name not in have:
            exprs.append(part.cast(f.dataType).alias(f.name))
        elif f.name in have:
            exprs.append(F.col(quoted(f.name)).cast(f.dataType).alias(f.name))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def _sorted_for_write(df: DataFrame, layout: TableLayout) -> DataFrame:
    # Each task writes its dates one after another instead of keeping a writer open per date.
    if layout.partition_column:
        return df.sortWithinPartitions(layout.partition_column)
    return df


def append(
    spark: SparkSession, df: DataFrame, name: str, layout: TableLayout, evolve: bool = False, bulk: bool = False,
) -> None:
    """Append a batch by column name (``INSERT INTO``), adding new columns when ``evolve``.

    ``bulk`` is for large loads covering many dates (a backfill or a table copy): rows are
    brought together by date, and adaptive execution gives each date as many writer tasks
    as its size asks for.
    """
    aligned = align_to_table(spark, df, name, layout, evolve=evolve)
    if bulk and layout.partition_column:
        aligned = aligned.hint("rebalance", F.col(layout.partition_column))
    _sorted_for_write(aligned, layout).write.insertInto(name, overwrite=False)


def overwrite_partitions(spark: SparkSession, df: DataFrame, name: str, layout: TableLayout, few_dates: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; all other partitions are kept.

    ``few_dates`` tells that each task holds rows of few dates. It then writes their files side by
    side, without a sort, which would hold all rows of the task in memory.

    Dynamic overwrite mode is set on the session for the write (the writer option is
    ignored by ``insertInto``) and restored afterwards.
    """
    aligned = align_to_table(spark, df, name, layout)
    wanted = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    if few_dates:
        wanted["spark.sql.maxConcurrentOutputFileWriters"] = str(OPEN_FILES)
    else:
        aligned = _sorted_for_write(aligned, layout)
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        aligned.write.insertInto(name, overwrite=True)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def empty_partition(spark: SparkSession, name: str, layout: TableLayout, day: dt.date) -> None:
    """Remove all rows of one date, which a dynamic overwrite can't do: it only replaces the
    dates it has rows for."""
    view = f"nothing_{uuid.uuid4().hex[:12]}"
    fields = [f for f in spark.table(name).schema.fields if f.name != layout.partition_column]
    spark.createDataFrame([], T.StructType(fields)).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {quote(name)} PARTITION ({layout.partition_column} = DATE '{day}') SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def replace_contents(spark: SparkSession, df: DataFrame, name: str, layout: TableLayout, staging: str) -> int:
    """Replace the whole table only after the new contents are fully written to the new
    folder ``staging``, which is removed afterwards. Returns the number of rows.

    Static overwrite mode is set for the write: in dynamic mode, dates that the new contents
    lack would survive.
    """
    from obsflow.sources.paths import remove_own

    aligned = align_to_table(spark, df, name, layout)
    _sorted_for_write(aligned, layout).write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(aligned.schema).parquet(staging)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "static")
    try:
        staged.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)
    rows = staged.count()
    remove_own(spark, staging)
    return rows


class DuplicateKeys(ValueError):
    """An upsert source holds a key more than once."""


def assert_unique_keys(df: DataFrame, keys: list[str], null_safe: bool = False) -> None:
    """Raise when a key combination occurs twice. Unless ``null_safe``, rows with a NULL
    key part are ignored, since they never match."""
    not_null = F.lit(True)
    if not null_safe:
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
    dup = df.where(not_null).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeys(f"duplicate source keys on {keys}: {dup[0].asDict()}")


def upsert_by_key(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    layout: TableLayout,
    keys: list[str],
    staging_root: str,
    null_safe: bool = False,
) -> int:
    """Keyed upsert: matched rows replaced in all columns, unmatched source rows inserted.

    The partition column must be part of the key, so only the source's partitions
    change. The source is materialised once (a reliable checkpoint) and checked for
    duplicate keys before anything is written. The target's touched partitions are
    outer-joined with it (NULL never matches): each matched target row takes the
    source values, as a MERGE would, and unmatched source rows are added. The result
    is staged as Parquet and swapped in by a dynamic partition overwrite. The staged copy is kept
    until that write succeeds. Returns the number of source rows. Not atomic;
    assumes one writer per table.
    """
    part = layout.partition_column
    if part not in keys:
        raise ValueError("the partition column must be part of the upsert key")
    shared_dir(spark)  # the source is checkpointed to the shared folder
    src = source.select(*layout.columns).checkpoint(eager=True)
    if src.isEmpty():
        return 0
    assert_unique_keys(src, keys, null_safe)
    touched = src.select(part).distinct()
    target = read_table(spark, name).select(*layout.columns)
    current = target.join(touched, part, "left_semi").alias("t")
    marked = src.withColumn("_from_source", F.lit(True)).alias("s")

    def same(k):
        return F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) if null_safe else F.col(f"t.{k}") == F.col(f"s.{k}")

    cond = same(keys[0])
    for k in keys[1:]:
        cond = cond & same(k)
    # Like MERGE: every matched target row takes the source row's values; other rows stay.
    hit = F.col("s._from_source").isNotNull()
    updated = current.join(marked, cond, "left").select(
        *[F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in layout.columns]
    )
    inserted = src.alias("s").join(current, cond, "left_anti").select(*layout.columns)
    merged = updated.unionByName(inserted)
    staging = f"{staging_root.rstrip('/')}/staged-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(merged.schema).parquet(staging)
    overwrite_partitions(spark, staged, name, layout)
    rows = src.count()
    from obsflow.sources.paths import remove_own

    remove_own(spark, staging)
    return rows


def merge_small_table(
    spark: SparkSession, source: DataFrame, path: str, layout: TableLayout, keys: list[str]
) -> str:
    """Keyed merge into a small, unpartitioned Parquet folder (one row per key, such as
    one row per city): rows of ``source`` replace rows with the same key.

    The merged contents become a new numbered version below ``path``, which counts once it
    is complete; a stop at any point leaves the version before it in force. Returns the new
    version's folder.
    """
    from obsflow.sources.paths import children

    src = source.select(*layout.columns)
    current = read_versioned(spark, path, layout)
    merged = current.join(src, [current[k].eqNullSafe(src[k]) for k in keys], "left_anti").unionByName(src)
    last = max([int(v[2:]) for v in children(spark, path) if v.startswith("v-")], default=0)
    version = f"{path.rstrip('/')}/v-{last + 1:012d}"
    merged.write.mode("errorifexists").parquet(version)
    return version


def read_versioned(spark: SparkSession, path: str, layout: TableLayout, before: str | None = None) -> DataFrame:
    """The newest complete version of a folder that holds versions ``v-<number>``, such as those
    written by ``merge_small_table`` (empty if none); with ``before``, the newest one older than that."""
    from obsflow.sources.paths import children, path_exists

    for version in sorted((v for v in children(spark, path) if v.startswith("v-") and (before is None or v < before)), reverse=True):
        if path_exists(spark, f"{path.rstrip('/')}/{version}/_SUCCESS"):
            return spark.read.schema(layout.schema).parquet(f"{path.rstrip('/')}/{version}")
    return spark.createDataFrame([], layout.schema)
