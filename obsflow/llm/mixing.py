"""Mixing sources to target weights: how often each document enters a training mix, so that
every source supplies the words its weight asks for."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.frames import prepare, written
from obsflow.llm.ordering import in_order, spans, with_places

WEIGHTS = (5.0, 2.0, 1.0)

# What is left for the exact fit, in words; more than this is first filled from lengths at random.
REST = 1 << 15


def fit(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or
    come as near to it as they can.

    Each length first gives the budget's share of its documents, rounded down, so the choice
    keeps the source's mix of short and long texts. Bounded-knapsack dynamic programming over
    the documents still free then finds the sum nearest to what remains.
    """
    total = int(lengths @ counts)
    taken = np.array([int(c) * int(budget) // total for c in counts], np.int64) if total else np.zeros(len(counts), np.int64)
    rest = int(budget) - int(lengths @ taken)
    for i in np.random.default_rng(seed).permutation(len(lengths)):
        if taken[i] < counts[i] and lengths[i] and rest - lengths[i] >= REST:
            taken[i] += 1
            rest -= int(lengths[i])
    # An overshoot beyond twice the rest is worse than taking nothing more.
    limit = 2 * rest
    reached = np.zeros(limit + 1, bool)
    reached[0] = True
    last = np.full(limit + 1, -1, np.int64)
    steps: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        length, free, lot = int(lengths[i]), int(counts[i] - taken[i]), 1
        free = min(free, limit // length) if length else 0
        while free and not reached[rest]:
            lot = min(lot, free)
            gain = np.zeros(limit + 1, bool)
            gain[lot * length:] = reached[: limit + 1 - lot * length]
            gain &= ~reached
            last[gain] = len(steps)
            steps.append((int(i), lot))
            reached |= gain
            free, lot = free - lot, lot * 2
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - rest))])
    while at:
        i, lot = steps[last[at]]
        taken[i] += lot
        at -= lot * int(lengths[i])
    return taken


def _targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Add ``target``: ``share`` times all words, dealt by weight; what a source can't give, at
    ``most`` times its words, goes to the others by weight until none is above."""
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    room = most * F.col("source_size")
    level = 0.0
    while True:
        full = room < level * F.col("weight")
        row = sources.agg(F.sum(F.when(full, room)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        new = (total - (row["given"] or 0)) / row["weights"] if row["weights"] else level
        if new <= level:
            break
        level = new
    return sources.withColumn("target", F.least(room.cast("double"), level * F.col("weight")))


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", weights: tuple = WEIGHTS,
        share: float = 1.5, most: int = 2, seed: int = 1) -> DataFrame:
    """How often to take each document: (doc_id, source, size, source_size, target, copies, taken).

    ``size`` counts words, stretches free of ASCII white space; a null text has none. Sources
    in code-point order, null last, weigh ``weights``, repeating. Together they are to give
    ``share`` times all words (at most ``most``), and none more than ``most`` times its own.
    A source is taken whole as often as its target allows; the rest of its target is fitted by
    text length (see ``fit``), and within a length documents are chosen by a seeded hash of id
    and text. ``taken`` is ``copies`` times ``size``. The same input gives the same mix. Rows
    equal in all these columns are told apart by nothing, so which of them is taken is open.
    """
    if not 0 < share <= most:
        raise ValueError("share must be positive and at most the number of copies allowed")
    prepare(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    draw = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    rows = written(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(source).isNull().alias("nameless"),
                               size.alias("size"), draw.alias("draw")), "sizes")
    group = ["nameless", "source", "size"]
    rows = in_order(rows, [*group, "draw", "doc_id"], "sizes-in-order")
    found = written(spans(rows, group), "size-spans")

    lengths = found.groupBy(*group).agg(F.sum("n").alias("docs"))
    sources = lengths.groupBy("nameless", "source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    sources = in_order(sources, ["nameless", "source"], "sources")
    sources = with_places(sources.withColumn("all", F.lit(1)), spans(sources.withColumn("all", F.lit(1)), ["all"]), ["all"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    targets = _targets(written(sources.withColumn("weight", weight), "weights"), share, most)
    targets = targets.select(F.col("nameless").alias("__none"), F.col("source").alias("__source"), "source_size", "target")

    def fits(table: pd.DataFrame) -> pd.DataFrame:
        words, target = int(table["source_size"].iloc[0]), float(table["target"].iloc[0])
        whole = int(target // words) if words else 0
        table = table.sort_values("size", ignore_index=True)
        extra = fit(table["size"].to_numpy(np.int64), table["docs"].to_numpy(np.int64), round(target) - whole * words, seed) if words else 0
        return table.assign(whole=whole, extra=extra)

    # A source's table holds its distinct lengths: fewer than the root of twice its words.
    same = (lengths["nameless"] == targets["__none"]) & lengths["source"].eqNullSafe(targets["__source"])
    plan = lengths.join(targets, same).drop("__none", "__source").groupBy("nameless", "source").applyInPandas(
        fits, "nameless boolean, source string, size bigint, docs bigint, source_size bigint, target double, whole bigint, extra bigint")
    plan = written(plan.withColumnsRenamed({c: f"__{c}" for c in group}).drop("docs"), "mix-plan")
    same = (found["nameless"] == plan["__nameless"]) & found["source"].eqNullSafe(plan["__source"]) & (found["size"] == plan["__size"])
    rows = with_places(rows, found.join(plan, same).drop("__nameless", "__source", "__size"), group)
    copies = F.col("whole") + F.when(F.col("place") < F.col("extra"), 1).otherwise(0)
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
