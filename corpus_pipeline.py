"""The corpus pipeline: from raw documents to token ids, in stages that are each written and
read again, so that a lost executor never costs more than one stage.

A stage takes the session, the documents its predecessor kept and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import byte_bpe, decontaminate, language_id, line_dedup, near_dup
from obsflow.llm.frames import join_few, numbered, prepare, read, written


def _packed(docs: DataFrame, *names: str) -> DataFrame:
    """All columns in one, ``__doc``, beside copies of those in ``names``: whatever operators add
    or replace, the documents' own columns stay as they are."""
    return docs.select(F.struct("*").alias("__doc"), *names)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told; a model
    learned from the labelled documents decides."""
    prepare(spark)
    model = language_id.train(docs)
    return language_id.identify(_packed(docs, "text"), model).where("accepted").select("__doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated passages; documents of which nothing is left go."""
    cleaned = line_dedup.remove_repeated_lines(docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("__doc")))
    changed = F.col("n_removed") > 0
    own = {c: F.col("__doc").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in own:
        own["n_chars"] = F.when(changed, F.length("text")).otherwise(own["n_chars"])
    return cleaned.where(~changed | F.col("text").rlike("\\S")).select(*[own[c].alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, linked by a similarity of 0.8 or more: the
    one with the smallest id, rows without an id last; the text's hash decides between equal ids."""
    prepare(spark)
    # Ids can be missing or repeated, so rows are judged under a number of their own.
    rows = numbered(docs, "__row")
    groups = near_dup.near_duplicates(rows, "__row", percent=80).select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "__row").alias("place")
    groups = written(groups.join(rows.select("__row", order), "__row"), "near-groups")
    first = groups.groupBy("component_id").agg(F.min("place").alias("place")).select("place.__row")
    others = written(groups.select("__row").join(first, "__row", "left_anti"), "near-copies").withColumn("__copy", F.lit(True))
    return join_few(rows, others, {"__row": "__row"}).where("__copy is null").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str,
                          max_chars: int = decontaminate.MAX_CHARS) -> DataFrame:
    """Drop documents that hold a sizeable part of a benchmark question or answer."""
    found = decontaminate.find_items(_packed(docs, "text"), read(spark, sf_dir, "benchmark"), max_chars=max_chars)
    return decontaminate.verdicts(found).where(~F.col("contaminated")).select("__doc.*")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    source = docs.select("doc_id", "lang", "source", size.alias("n_bytes"), digest.alias("text_sha256"), "text")
    decoded = byte_bpe.round_trip(source, byte_bpe.rank_file())
    return decoded.withColumn("exact", F.sha2("decoded", 256) == F.col("text_sha256")).drop("decoded", "text_sha256")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
