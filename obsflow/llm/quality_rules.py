"""Quality rules: text statistics, and a decision list learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.frames import map_text
from obsflow.llm.words import window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
STATISTICS = {name: "bigint" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}

# Shares and means the rules may test; each is a Spark expression over the statistics.
FEATURES = {
    "n_words": "cast(n_words as double)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines that repeat an earlier one, and words
    inside a five-word window that the text holds twice or more."""
    if not text:
        return 0, 0, 0, 0, 0
    hashes = word_hashes(text)
    words = len(hashes)
    data = np.frombuffer(text, np.uint8)
    spaces = sum(text.count(c) for c in (b" ", b"\t", b"\n", b"\r", b"\x0b", b"\x0c"))
    chars = int(np.count_nonzero((data & 0xC0) != 0x80)) - spaces
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if words > 5:
        _, which, counts = np.unique(window_hashes(hashes), return_inverse=True, return_counts=True)
        at = np.flatnonzero(counts[which] > 1)
        cover = np.zeros(words + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + 5, -1)
        repeated = int(np.count_nonzero(np.cumsum(cover[:-1])))
    return words, chars, sum(text.count(bytes([s])) for s in SYMBOLS), len(lines) - len(set(lines)), repeated


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its statistics (see ``measure``); a null text has none of anything."""
    return map_text(docs, text, lambda: measure, STATISTICS)


def base_failure() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Reject where every test holds: (feature, at_least, threshold)."""

    tests: tuple[tuple[str, bool, float], ...]
    precision: float

    def condition(self) -> Column:
        out = F.lit(True)
        for name, at_least, value in self.tests:
            feature = F.expr(FEATURES[name])
            out = out & ((feature >= value) if at_least else (feature <= value))
        return out


def _holds(tests, x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for i, at_least, value in tests:
        out &= (x[:, i] >= value) if at_least else (x[:, i] <= value)
    return out


def _grow(x: np.ndarray, bad: np.ndarray, most: int) -> list:
    """Add the test with the highest gain (covered bad rows times the growth in log
    precision) until the rule covers bad rows only or nothing helps."""
    tests, inside = [], np.ones(len(x), bool)
    while len(tests) < most and 0 < (p := bad[inside].sum()) < inside.sum():
        before, best = np.log2(p / inside.sum()), (1e-9, None)
        for i in range(x.shape[1]):
            values = x[inside, i]
            order = np.argsort(values, kind="stable")
            v, b = values[order], bad[inside][order]
            ends = np.flatnonzero(np.concatenate([v[1:] != v[:-1], [True]]))
            below, hit = ends + 1, np.cumsum(b)[ends]
            for at_least, n, k, limit in (
                (False, below, hit, v[ends]),
                (True, len(v) - below[:-1], b.sum() - hit[:-1], v[ends[:-1] + 1]),
            ):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(k > 0, k * (np.log2(k / n) - before), 0)
                if len(gain) and gain.max() > best[0]:
                    j = int(gain.argmax())
                    best = (gain[j], (i, at_least, float(limit[j])))
        if best[1] is None:
            break
        tests.append(best[1])
        inside &= _holds([best[1]], x)
    return tests


def _prune(tests: list, x: np.ndarray, bad: np.ndarray) -> list:
    """Drop final tests while that doesn't lower (bad - good) / covered on unseen rows."""
    def worth(t):
        inside = _holds(t, x)
        return (2 * bad[inside].sum() - inside.sum()) / max(inside.sum(), 1)
    return max((tests[:k] for k in range(len(tests), 0, -1)), key=worth)


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str], min_precision: float = 0.9,
                min_covered: int = 5, most_rules: int = 12, most_tests: int = 3) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows left, prune it on the
    rest, keep it if enough of what it covers is bad, remove what it covers, and repeat."""
    rules, left = [], np.arange(len(x))
    while len(rules) < most_rules and bad[left].sum() >= min_covered:
        held = np.arange(len(left)) % 3 == 2
        grow, test = left[~held], left[held]
        tests = _grow(x[grow], bad[grow], most_tests)
        if not tests:
            break
        tests = _prune(tests, x[test], bad[test])
        inside = _holds(tests, x[left])
        covered, hit = inside.sum(), bad[left][inside].sum()
        if covered < min_covered or hit < min_precision * covered:
            break
        rules.append(Rule(tuple((names[i], a, v) for i, a, v in tests), float(hit / covered)))
        left = left[~inside]
    return rules


def learn(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id", quality: str = "quality",
          most_rows: int = 20_000) -> list[Rule]:
    """Rules that reject documents labelled 0, learned from at most about ``most_rows``
    labelled documents, chosen by a hash of their id.

    Documents that already fail the base test, and labels that are null, teach nothing. With
    too few labels there are no rules.
    """
    known = labels.where(F.col(quality).isNotNull()).groupBy(F.col(doc_id).alias("__id")).agg(F.min(quality).alias("__good"))
    share = min(1.0, most_rows / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = statistics.where(~base_failure()).join(known, F.col(doc_id) == F.col("__id")).select(
        F.xxhash64("__id").alias("turn"), "__good", *[F.expr(e).alias(f"f_{n}") for n, e in FEATURES.items()]).toPandas()
    rows = rows.sort_values(list(rows.columns), kind="stable")
    x = rows[[f"f_{n}" for n in FEATURES]].to_numpy(float)
    return learn_rules(x, (rows["__good"] == 0).to_numpy(bool), list(FEATURES))


def decision(rules: list[Rule]) -> Column:
    """The ordered rules as one conditional expression: the 1-based number of the first rule
    that rejects the document, 0 where none does."""
    out = F
    for number, rule in enumerate(rules, 1):
        out = out.when(rule.condition(), F.lit(number))
    return out.otherwise(F.lit(0)) if rules else F.lit(0)


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (see ``decision``) and ``kept``."""
    return statistics.withColumns({"base_failed": base_failure(), "rule": decision(rules)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))
