"""Corpus jobs over a folder of tables: each reads its table, applies one operator to all of
it and returns one row for each input row, with digests in place of long results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import (byte_bpe, decontaminate, html_text, language_id, licenses, line_dedup, mixing,
                         near_dup, quality_rules, repeated_bytes, warc)
from obsflow.llm.frames import read
from obsflow.session import run_dir


def run_html_text(spark: SparkSession, root: str) -> DataFrame:
    """Title and visible text of every page."""
    return html_text.extract(read(spark, root, "pages").select("page_id", "url", "html"))


def run_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in a benchmark question or answer."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.verdicts(decontaminate.find_items(docs, read(spark, root, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def run_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(docs, byte_bpe.rank_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records read back."""
    path = run_dir(spark, "archives")
    warc.write_archives(read(spark, root, "pages"), path, date="2024-11-01T00:00:00Z")
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates every document belongs to."""
    return near_dup.near_duplicates(read(spark, root, "documents"))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fold."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~language_id.held_out()))
    return language_id.identify(docs.select("doc_id", "text", language_id.held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.scan(read(spark, root, "documents").select("doc_id", "text"))


def run_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without long repeated strings."""
    return repeated_bytes.remove_repeated_bytes(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the verdict of learned rules on every document."""
    statistics = quality_rules.add_statistics(read(spark, root, "documents").select("doc_id", "text"))
    rules = quality_rules.learn(statistics, read(spark, root, "labels"))
    return quality_rules.judge(statistics, rules)


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return line_dedup.remove_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document enter a mix of all sources by weight."""
    return mixing.mix(read(spark, root, "documents").select("doc_id", "source", "text")).drop("copies")
