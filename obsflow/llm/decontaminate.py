"""Benchmark decontamination: find test questions and answers inside corpus texts."""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.frames import join_few, map_text, prepare, written
from obsflow.llm.words import ALNUM

WINDOW = 13
# Characters of benchmark text in one automaton: about 500 MB of a worker's memory at most.
MAX_CHARS = 500_000

MATCHES = {"n_words": "bigint", "hits": "array<struct<first:bigint,last:bigint>>",
           "spans": "array<struct<first:bigint,last:bigint>>", "items": "array<string>"}


# The automaton a worker used last.
_latest: dict = {}


def _automaton(items: tuple[tuple[str, bytes], ...], window: int):
    """The automaton of ``items``, kept for the worker's next task. Another one is let go
    before it is built, so that a worker never holds two."""
    if (items, window) not in _latest:
        _latest.clear()
        _latest[items, window] = _build(items, window)
    return _latest[items, window]


def _build(items: tuple[tuple[str, bytes], ...], window: int):
    """One Aho-Corasick automaton over every window of every item; equal windows are one
    entry that names all their items."""
    owners: dict[bytes, set[str]] = defaultdict(set)
    for name, text in items:
        words = text.translate(ALNUM).split()
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners[b" ".join(words[i : i + size])].add(name)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
    for phrase, names in owners.items():
        automaton.add_word(f" {phrase.decode('latin-1')} ", (phrase.count(b" ") + 1, tuple(names)))
    automaton.make_automaton()
    return automaton if len(automaton) else None


def _merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unions of overlapping or touching stretches, both ends included."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    fresh = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1] + 1]))
    return first[fresh], reach[np.concatenate([fresh[1:] - 1, [len(first) - 1]])]


def _scan(automaton, text: bytes | None):
    """Words of the text, stretches of hit words, the same as character spans of the
    original text (end excluded), and the items found."""
    normal = (text or b"").translate(ALNUM)
    words = normal.split()
    if automaton is None or not words:
        return len(words), [], [], []
    joined = b" %b " % b" ".join(words)
    found = [(end, *hit) for end, hit in automaton.iter(joined.decode("latin-1"))]
    if not found:
        return len(words), [], [], []
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    after = np.searchsorted(gaps, [end for end, _, _ in found])
    first, last = _merged(after - [size for _, size, _ in found], after - 1)
    inside = np.concatenate([[False], np.frombuffer(normal, np.uint8) != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    pairs = lambda a, b: [{"first": int(x), "last": int(y)} for x, y in zip(a, b)]
    return (len(words), pairs(first, last), pairs(chars[edges[::2][first]], chars[edges[1::2][last]]),
            sorted({name for _, _, names in found for name in names}))


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW, max_chars: int = MAX_CHARS) -> DataFrame:
    """Replace ``text`` by what was found of ``items`` in it.

    Both sides are lower-cased (A-Z) and cut into words of letters, digits and characters
    outside ASCII. Every ``window`` consecutive words of an item are searched for; a shorter
    item as a whole. New columns: ``n_words``; ``hits``, stretches of words inside any
    occurrence (both ends included, from 0); ``spans``, the same as character positions in
    the original text (end excluded); ``items``, ids with an occurrence, sorted as strings.
    A null text has no words; items that are null or without words match nothing.

    The benchmark is sent to the workers only below ``max_chars`` characters. A larger one
    is divided by item into parts of about that size. The texts are scanned for one part after
    the other, and each part's matches are stored before the next begins.
    """
    spark = prepare(docs.sparkSession)
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("item")
                         ).where("item is not null").distinct()
    total = named.agg(F.sum(F.length("item"))).first()[0] or 0
    parts = -(-total // max_chars) or 1

    def send(chosen: DataFrame):
        return spark.sparkContext.broadcast(tuple((r[0], r[1].encode()) for r in chosen.collect()))

    def search(source: DataFrame, sent) -> DataFrame:
        def start():
            automaton = _automaton(sent.value, window)
            return lambda value: _scan(automaton, value)

        return map_text(source, text, start, MATCHES)

    if parts == 1:
        return search(docs, send(named))
    # Ids can be missing or repeated: matches are brought back to their row by a number.
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-texts")
    found = None
    for part in range(parts):
        sent = send(named.where(F.pmod(F.xxhash64("name", "item"), F.lit(parts)) == part))
        matches = written(search(rows.select("__row", text), sent).where(F.size("hits") > 0).drop("n_words"), "benchmark-matches")
        sent.unpersist()
        found = matches if found is None else found.unionByName(matches)
    counted = map_text(rows, text, lambda: lambda value: _scan(None, value), MATCHES)
    result = join_few(counted, written(_united(found), "benchmark-hits"), {"__row": "__row"})
    pick = lambda first, last: F.transform("__all", lambda s: F.struct(s[first].alias("first"), s[last].alias("last")))
    return result.withColumns({
        "hits": F.coalesce(pick("first", "last"), "hits"), "spans": F.coalesce(pick("begin", "end"), "spans"),
        "items": F.coalesce("__items", "items"),
    }).drop("__row", "__all", "__items")


def _united(found: DataFrame) -> DataFrame:
    """One row for each ``__row``: ``__all``, the unions of overlapping or touching stretches of
    words with their character spans, and ``__items``."""
    both = F.transform(F.arrays_zip("hits", "spans"), lambda z: F.struct(
        z["hits"]["first"].alias("first"), z["hits"]["last"].alias("last"),
        z["spans"]["first"].alias("begin"), z["spans"]["last"].alias("end")))
    rows = found.select("__row", both.alias("both"), "items").groupBy("__row").agg(
        F.array_sort(F.flatten(F.collect_list("both"))).alias("both"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("__items"))

    def grown(done, s):
        top = F.element_at(done, -1)
        return F.when((F.size(done) > 0) & (s["first"] <= top["last"] + 1), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                top["first"].alias("first"), F.greatest(top["last"], s["last"]).alias("last"),
                top["begin"].alias("begin"), F.greatest(top["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(s)))

    return rows.select("__row", F.aggregate("both", F.slice("both", 1, 0), grown).alias("__all"), "__items")


def verdicts(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` (words inside an occurrence), ``n_items`` and ``contaminated``: at least
    one word in twenty is hit."""
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.withColumns({"n_hit": n_hit, "n_items": F.size("items").cast("bigint")}).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
