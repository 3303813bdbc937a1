"""Spelling variants: words one letter apart, found with FM-indexes over the vocabulary.

Two words that differ by one letter agree in one half. A word is looked up by matching one half
exactly and going on over the other with one error allowed, which a backward search in a suffix
array does one letter at a time. The other direction is the same search among reversed words.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.frames import prepare, written

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10

# Words a task counts before it passes them on, and words in one index.
HELD_WORDS = 200_000
INDEX_WORDS = 20_000

# An error is looked for in stretches of at most this many letters, the rest being known.
OPEN_LETTERS = 5

_EDGE = 10  # the line feed stands before, between and after the words of an index


class WordIndex:
    """An FM-index over distinct Latin-1 words, each between two delimiters."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\n" + b"\n".join(words) + b"\n\0", np.uint8)
        n = len(text)
        # Suffix ranks by prefix doubling, from the first eight letters on.
        padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
        key = np.zeros(n, np.uint64)
        for i in range(8):
            key = (key << np.uint64(8)) | padded[i : i + n]
        width = 8
        while True:
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if rank[order[-1]] == n - 1:
                break
            key = rank * (n + 1)
            key[: n - width] += rank[width:] + 1
            width *= 2
        before = text[order - 1].astype(np.int64)
        # Row i of the suffix array continues leftwards with before[i]. All such pairs, sorted,
        # stand in the order of the suffixes they lead to, so one search gives the next row.
        self._size = n + 1
        self._pairs = np.sort(before * self._size + np.arange(n))
        self._before = before
        self._row_of_pair = np.searchsorted(self._pairs, before * self._size + np.arange(n))
        self._letters = np.unique(text[text > _EDGE]).astype(np.int64)
        self.rows = n
        starts = np.zeros(n, np.int64)
        starts[np.flatnonzero(text == _EDGE)[: len(words)]] = np.arange(len(words))
        self.word_at = starts[order]  # for rows whose suffix starts with the delimiter before a word

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes made by putting ``letter`` before those in rows low to high."""
        return np.searchsorted(self._pairs, letter * self._size + low), np.searchsorted(self._pairs, letter * self._size + high)

    def branch(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every letter that stands before a suffix in rows low to high: (index of the
        interval, letter, low, high). Short intervals are followed row by row."""
        size = high - low
        few = size <= len(self._letters)
        at = np.repeat(np.flatnonzero(few), size[few])
        first = np.cumsum(size[few]) - size[few]
        row = np.arange(len(at)) - np.repeat(first, size[few]) + low[at]
        letter, next_row = self._before[row], self._row_of_pair[row]
        many = np.repeat(np.flatnonzero(~few), len(self._letters))
        letters = np.tile(self._letters, int((~few).sum()))
        a, b = self.extend(low[many], high[many], letters)
        keep, some = letter > _EDGE, b > a
        return (np.concatenate([at[keep], many[some]]), np.concatenate([letter[keep], letters[some]]),
                np.concatenate([next_row[keep], a[some]]), np.concatenate([next_row[keep] + 1, b[some]]))


def neighbours(words: list[bytes], asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of ``words`` where j is word i with one letter replaced, or with one more,
    outside the last ``exact`` letters of i. ``asked`` lists the i to look up."""
    index = WordIndex(words)
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    length = np.array([len(w) for w in words], np.int64)
    start = np.cumsum(length) - length
    word, left, known = asked, length[asked], exact
    edge = np.full(len(asked), _EDGE, np.int64)
    low, high = index.extend(np.zeros(len(asked), np.int64), np.full(len(asked), index.rows, np.int64), edge)
    waiting = [(word[:0], word[:0], low[:0], high[:0])]
    while len(word):
        # An interval of one row holds only the word itself.
        keep = high - low > 1
        word, left, known, low, high = word[keep], left[keep], known[keep], low[keep], high[keep]
        open_now = np.flatnonzero(known <= 0)
        at, letter, a, b = index.branch(low[open_now], high[open_now])
        at = open_now[at]
        waiting.append((word[at], left[at], a, b))
        other = left[at] > 0
        other[other] = letters[start[word[at[other]]] + left[at[other]] - 1] != letter[other]
        waiting.append((word[at[other]], left[at[other]] - 1, a[other], b[other]))
        more = left > 0
        word, left, known, low, high = word[more], left[more] - 1, known[more] - 1, low[more], high[more]
        low, high = index.extend(low, high, letters[start[word] + left])
    word, left, low, high = (np.concatenate([w[k] for w in waiting]) for k in range(4))
    found = [(word[:0], word[:0])]
    while len(word):
        done = left == 0
        a, b = index.extend(low[done], high[done], np.full(int(done.sum()), _EDGE, np.int64))
        hit = b > a  # words are distinct, so one row is left
        found.append((word[done][hit], index.word_at[a[hit]]))
        word, left, low, high = word[~done], left[~done] - 1, low[~done], high[~done]
        low, high = index.extend(low, high, letters[start[word] + left])
        keep = high > low
        word, left, low, high = word[keep], left[keep], low[keep], high[keep]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def count_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): every run of letters of at least ``min_length`` that occurs ``min_count`` times
    or more in all texts, with A-Z taken as a-z. Null texts have no words."""
    prepare(docs.sparkSession)

    def count(batches):
        pattern, held = re.compile(f"[{LETTERS}]{{{min_length},}}"), Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    held.update(pattern.findall(value.as_py().encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    counts = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _dealt(words: DataFrame, min_length: int) -> DataFrame:
    """Rows that bring words one letter apart together under a common ``key``.

    Of two such words let m be the shorter one's length. All their letters agree outside some
    short stretch of one half, so each word is dealt once for each stretch, as the shorter word
    (``asked``) and as the longer one. Where the first half is known, words are reversed.
    """
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("m")).where(F.col("m") >= min_length)
    half = F.floor(F.col("m") / 2).cast("int")
    part = lambda flip, first, end: F.struct(F.lit(flip).alias("flip"), first.cast("int").alias("first"), end.cast("int").alias("end"))
    rows = rows.select("*", F.inline(F.array(part(False, F.lit(0), half), part(True, half, F.col("m")))))
    width, pieces = F.col("end") - F.col("first"), F.ceil((F.col("end") - F.col("first")) / OPEN_LETTERS).cast("int")
    rows = rows.select("*", pieces.alias("pieces"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("i"))
    border = lambda i: (F.col("first") + F.floor(i * width / F.col("pieces"))).cast("int")
    rows = rows.withColumns({"a": border(F.col("i")), "rest": F.col("m") - border(F.col("i") + 1)})
    head, tail = F.substring("word", F.lit(1), F.col("a")), F.substring("word", F.length("word") - F.col("rest") + 1, F.col("rest"))
    spelled = F.when(F.col("flip"), F.reverse("word")).otherwise(F.col("word"))
    return rows.select(F.xxhash64("m", "flip", "a", head, tail).alias("key"), "flip", F.encode(spelled, "ISO-8859-1").alias("spelled"),
                       F.when(F.col("flip"), F.col("a")).otherwise(F.col("rest")).alias("exact"), (F.length("word") == F.col("m")).alias("asked"), "n")


def _search(batches):
    """Near words within each key's rows, which come together: one index for many keys."""
    def pairs(rows):
        keys, flips, spelled, exact, asked, n = (np.array(c, object if i == 2 else None) for i, c in enumerate(rows))
        _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
        for flip in (False, True):
            mine = np.flatnonzero((flips == flip) & (size[group] > 1))
            if not len(mine):
                continue
            words, number = np.unique(spelled[mine], return_inverse=True)
            count = np.zeros(len(words), np.int64)
            count[number] = n[mine]
            known = np.full(len(words), np.iinfo(np.int64).max)
            np.minimum.at(known, number[asked[mine]], exact[mine][asked[mine]])
            looked_up = np.flatnonzero(known < np.iinfo(np.int64).max)
            a, b = neighbours(list(words), looked_up, known[looked_up])
            text = np.array([w.decode("latin-1")[::-1] if flip else w.decode("latin-1") for w in words], object)
            length = np.array([len(w) for w in words])
            # A longer word isn't looked up for the shorter one, so that pair is turned around here.
            turned = length[a] != length[b]
            a, b = np.concatenate([a, b[turned]]), np.concatenate([b, a[turned]])
            both = np.unique(a * len(words) + b)
            a, b = both // len(words), both % len(words)
            yield pa.RecordBatch.from_arrays([pa.array(text[a], pa.string()), pa.array(text[b], pa.string()), pa.array(count[b], pa.int64())],
                                             names=["word", "near", "near_n"])

    held = [[] for _ in range(6)]
    for batch in batches:
        for column, values in zip(held, batch.columns):
            column.extend(values.to_pylist())
        if len(held[0]) >= INDEX_WORDS and held[0][0] != held[0][-1]:
            end = len(held[0]) - 1
            while held[0][end - 1] == held[0][-1]:
                end -= 1
            yield from pairs([c[:end] for c in held])
            held = [c[end:] for c in held]
    if held[0]:
        yield from pairs(held)


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) that differ by exactly one inserted,
    deleted or replaced letter, in both directions. A pair may come more than once."""
    prepare(words.sparkSession)
    rows = _dealt(words, min_length).repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(_search, "word string, near string, near_n bigint")


def group_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of all texts (see ``count_words``), each with the spelling it seems to mean.

    Returns (word, form, root, n, n_near, form_n). ``n_near`` counts the words one letter away.
    ``form`` is the most frequent of them, the first in code-point order among equals, if it is
    at least ``ratio`` times as frequent as the word; else null, as is ``form_n``, its count.
    ``root`` is where forms lead from the word on; the word itself without a form. Lengths
    are at least six letters, so that both halves of a word tell it from most others.
    """
    if min_length < 6 or ratio < 2:
        raise ValueError("words need six letters or more, and a form must be at least twice as frequent")
    words = written(count_words(docs, text, min_length, min_count), "words")
    near = near_words(words, min_length).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("order"), "near")).alias("all"))
    near = near.select(F.col("word").alias("__word"), F.size("all").cast("bigint").alias("n_near"), F.array_min("all").alias("best"))
    rows = words.join(near, words["word"] == near["__word"], "left")
    meant = F.col("n") * ratio <= -F.col("best.order")
    rows = written(rows.select("word", F.when(meant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                               F.when(meant, -F.col("best.order")).alias("form_n")), "variants")

    # Counts grow by the ratio from form to form, so chains are short; each round doubles the step.
    steps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    roots = steps.select(F.col("word").alias("__word"), "root")
    return rows.join(roots, rows["word"] == roots["__word"], "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
