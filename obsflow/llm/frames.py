"""Helpers the corpus operators share: reading tables, adding columns computed from a text
column in Arrow batches, and tables written once to the shared folder."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.few_matches import with_hint, written
from obsflow.session import configure
from obsflow.sources.folder import table_path

# Rows handed to Python at once: with texts of a megabyte a batch still fits a worker.
BATCH_ROWS = 400

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<struct<first:bigint,last:bigint>>": pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for text work: small Arrow batches, the package on the executors."""
    configure(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) != BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)
    return spark


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(root, name))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name``, a number of its own for each row that stays the same however often
    the rows are read. For a table read from files it is made of file and place in the file;
    other rows are stored first."""
    try:
        rows = df.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.row_index").alias("__index"))
    except AnalysisException:
        return written(df.withColumn(name, F.monotonically_increasing_id()), "numbered")
    # One task numbers the files, of which it sees only the names.
    files = written(rows.select("__path").distinct().repartition(1).withColumn("__file", F.monotonically_increasing_id()), "files")
    return rows.join(files, "__path").select(*df.columns, F.expr("(__file << 32) + __index").alias(name))


def map_text(df: DataFrame, text: str, start: Callable[[], Callable], columns: dict[str, str]) -> DataFrame:
    """Replace column ``text`` by ``columns`` (name: SQL type) computed from each text.

    ``start`` runs once per task and returns a function from the text's UTF-8 bytes (None
    for null) to one value per new column. Input columns that carry the name of a new one
    are replaced; the others pass through.
    """
    prepare(df.sparkSession)
    taken = {c.lower() for c in columns}
    kept = [c for c in df.columns if c != text and c.lower() not in taken]
    source = df.select(*[df[c] for c in kept], df[text].cast("string").alias("__text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
                       + [f"`{name}` {kind}" for name, kind in columns.items()])
    types = [ARROW_TYPES[kind] for kind in columns.values()]
    names = [*kept, *columns]

    def run(batches):
        compute = start()
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(batch.num_columns - 1).cast(pa.binary())
            rows = [compute(t.as_py()) for t in texts]
            new = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=names)
        # Workers outlive their task: what long texts took goes back to the system.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)


def join_few(df: DataFrame, side: DataFrame, on: dict[str, str]) -> DataFrame:
    """Left join of ``df``, whose rows are wide, with ``side``, which few of them match.

    Only rows that may have a match are shuffled. Null keys match null keys. The key columns
    of ``side`` are dropped.
    """
    marked = with_hint(df, side, on)
    added = [f for f in side.schema.fields if f.name not in on.values()]
    alone = marked.where("not __may").drop("__may").withColumns({f.name: F.lit(None).cast(f.dataType) for f in added})
    match = marked.where("__may").drop("__may")
    renamed = side.withColumnsRenamed({b: f"__key_{b}" for b in on.values()})
    match = match.join(renamed, [match[a].eqNullSafe(renamed[f"__key_{b}"]) for a, b in on.items()], "left")
    return alone.unionByName(match.select(*df.columns, *[f.name for f in added]))
