"""One spelling for each city in the location list and all three layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.labels import normalize_label
from obsflow.functions.rounding import summary_measures
from obsflow.operators.few_matches import written
from obsflow.plans.layers import run_start
from obsflow.schemas import LOCATIONS
from obsflow.session import configure, shared_dir
from obsflow.sources.file_figures import on_days
from obsflow.sources.rewrites import finish_rewrites, replace_days
from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT, SUMMARY_LAYOUT, TableLayout, quoted

LOCATIONS_LAYOUT = TableLayout(LOCATIONS)


def label_days(spark: SparkSession, layers: dict[str, tuple[str, TableLayout]]) -> DataFrame:
    """How many rows (``count``) each table (``kind``) has per label (``city``) and partition date
    (``day``), stored: which labels, dates and city-days to change is told from these counts alone."""
    found = None
    for kind, (name, layout) in layers.items():
        day = F.col(layout.partition_column) if layout.partition_column else F.lit(None).cast("date")
        counts = spark.table(name).where("city is not null").groupBy("city", day.alias("day")).count().withColumn("kind", F.lit(kind))
        found = counts if found is None else found.unionByName(counts)
    return written(found, "label-days")


def replaced_spellings(counts: DataFrame, kinds: list[str], leading: str) -> DataFrame:
    """Each spelling to replace (``spelling``) with the one kept (``kept``), and the number of
    its rows in the table of each of ``kinds``, from ``label_days``.

    Labels are spellings of one city if they differ only in case, white space and Unicode form.
    The one with the most rows in the ``leading`` table is kept (ties: the smallest in binary
    order); a city that this table lacks keeps all its spellings.
    """
    labels = counts.groupBy(F.col("city").alias("spelling")).agg(*[
        F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(f"{k}_rows") for k in kinds])
    labels = labels.withColumn("__city", normalize_label("spelling")).checkpoint(eager=True)
    rows = F.col(f"{leading}_rows")
    kept = labels.where(rows > 0).groupBy("__city").agg(F.min_by("spelling", F.struct(-rows, "spelling")).alias("kept"))
    return labels.join(kept, "__city").where("spelling != kept").select("spelling", "kept", *[f"{k}_rows" for k in kinds])


def unify_labels(
    spark: SparkSession, raw_table: str, curated_table: str, summary_table: str, locations_table: str, journal: str,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """Give each city the spelling that most curated rows have, in all four tables.

    Summary days on which spellings of one city meet are computed again from curated, and their
    rows become one. Only dates with a replaced spelling are rewritten. Raw and curated labels
    change alike, so curated raw rows still count as curated; curate waiting raw rows first,
    since a row under another spelling could share its new key with a curated one.

    The summary comes first and curated next: until curated is complete, its counts still lead to the
    same spellings, and from then on all other tables follow it. A run that stopped is thus
    completed by the next. Returns the replaced spellings with their row counts per table.
    """
    configure(spark)
    shared_dir(spark)
    root = journal.rstrip("/")
    layers = {"curated": (curated_table, CURATED_LAYOUT), "raw": (raw_table, RAW_LAYOUT),
              "summary": (summary_table, SUMMARY_LAYOUT), "locations": (locations_table, LOCATIONS_LAYOUT)}
    for kind, (table, layout) in layers.items():
        finish_rewrites(spark, table, layout, f"{root}/{kind}")
    counts = label_days(spark, layers)
    # Read back from files, whose size tells Spark that it can broadcast them to the large tables.
    changes = written(replaced_spellings(counts, [*layers], "curated"), "replaced-spellings")
    if changes.isEmpty():
        return changes
    found = counts.join(changes, counts["city"] == changes["spelling"], "left_semi").select("kind", "day").distinct().collect()
    days = {kind: [r["day"] for r in found if r["kind"] == kind] for kind in layers}
    _unify_summary(spark, curated_table, summary_table, changes, counts, days["summary"], f"{root}/summary", processed_at or run_start())
    for kind in ("curated", "raw", "locations"):
        table, layout = layers[kind]
        if days[kind]:
            touched = relabelled(spark.table(table).where(on_days(layout.partition_column, days[kind])), changes)
            replace_days(spark, table, layout, touched, days[kind], f"{root}/{kind}")
    return changes


def relabelled(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` with each replaced spelling in ``city`` changed to the kept one."""
    new = changes.select(F.col("spelling").alias("__spelling"), F.col("kept").alias("__kept"))
    city = F.coalesce("__kept", "city").alias("city")
    return rows.join(new, F.col("city") == F.col("__spelling"), "left").select(
        *[city if c == "city" else F.col(quoted(c)) for c in rows.columns])


def _unify_summary(
    spark: SparkSession, curated_table: str, summary_table: str, changes: DataFrame, counts: DataFrame,
    days: list[dt.date | None], journal: str, stamp: dt.datetime,
) -> None:
    """Relabel the summary, whose ``days`` have replaced spellings; where a city's spellings meet
    on a day, one row of new figures stays."""
    key = ["city", "weather_date"]
    seen = counts.where("kind in ('summary', 'curated') and day is not null").select(
        "city", F.col("day").alias("weather_date"), F.col("city").alias("__before"), (F.col("kind") == "summary").alias("stored"))
    changed = changes.select(F.col("kept").alias("city"))
    meeting = relabelled(seen, changes).join(changed, "city", "left_semi").groupBy(*key).agg(
        F.collect_set("__before").alias("spellings"), F.bool_or("stored").alias("stored")).where("stored and size(spellings) > 1")
    meeting = written(meeting.select(F.col("city").alias("__kept"), "weather_date", F.explode("spellings").alias("city")), "meeting-spellings")
    met = [r[0] for r in meeting.select("weather_date").distinct().collect()]
    days = [*{*days, *met}]
    if not days:
        return
    fresh = spark.table(curated_table).where(on_days("weather_date", met)).join(meeting, key).groupBy(
        F.col("__kept").alias("city"), "weather_date").agg(*summary_measures())
    fresh = written(fresh.withColumn("gold_processed_timestamp", F.lit(stamp).cast("timestamp")), "fresh-figures")
    stored = relabelled(spark.table(summary_table).where(on_days("weather_date", days)), changes)
    replace_days(spark, summary_table, SUMMARY_LAYOUT, stored.join(fresh, key, "left_anti").unionByName(fresh), days, journal)
