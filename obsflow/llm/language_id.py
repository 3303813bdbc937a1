"""Language identification: averaged hashed subword embeddings under a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.frames import map_text
from obsflow.llm.words import mix

BUCKETS = 1 << 14
DIMENSIONS = 16
UNKNOWN = "und"


def subwords(text: str) -> np.ndarray:
    """How often each bucket's subwords occur: stretches of one to three letters, hashed,
    with word edges marked and everything that isn't a letter taken as an edge."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    # Digits and ASCII punctuation carry no language; so a text's symbols don't sway it.
    plain = (codes < 128) & ~((codes >= 97) & (codes <= 122))
    codes = np.concatenate([[32], np.where(plain, 32, codes), [32]]).astype(np.uint64)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(codes), 1 << 18):
        part = codes[at : at + (1 << 18) + 2]
        letter = part != 32
        one = part * np.uint64(0x9E3779B1)
        two = one[:-1] * np.uint64(31) + part[1:]
        three = two[:-1] * np.uint64(131) + part[2:]
        for grams, inside in ((one, letter), (two, letter[:-1] | letter[1:]), (three, letter[1:-1])):
            last = len(grams) if at + (1 << 18) >= len(codes) else 1 << 18
            hashed = mix(grams[:last][inside[:last]] + np.uint64(len(part) - len(grams)))
            counts += np.bincount((hashed & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds every bucket's embedding times the output layer, so a text's scores
    are one product with its subword counts."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` with 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = subwords(text)
        logits = (counts @ self.table / max(counts.sum(), 1) + self.bias) * self.sharpness
        p = np.exp(logits - logits.max())
        best = int(p.argmax())
        return self.languages[best], float(p[best] / p.sum())


def fit(texts: list[str], langs: list[str], epochs: int = 15, rate: float = 2.0, seed: int = 7,
        rejected_share: float = 0.001) -> LanguageModel:
    """Train by stochastic gradient descent over small batches; every fifth text is kept
    out to calibrate.

    Calibration scales the scores to the best likelihood on those texts. The rejection
    threshold is the probability that all but ``rejected_share`` of their right answers
    reach, one half at most.
    """
    languages = tuple(sorted(set(langs)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.5)
    y = np.searchsorted(languages, langs)
    shares = []
    for text in texts:
        counts = subwords(text)
        at = np.flatnonzero(counts)
        shares.append((at, (counts[at] / max(counts.sum(), 1)).astype(np.float32)))
    held = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), bool)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    weights += rng.normal(0, 0.1, weights.shape)
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            used = np.unique(np.concatenate([shares[r][0] for r in rows]))
            x = np.zeros((len(rows), len(used)), np.float32)
            for i, r in enumerate(rows):
                x[i, np.searchsorted(used, shares[r][0])] = shares[r][1]
            hidden = x @ embed[used]
            p = np.exp((z := hidden @ weights + bias) - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            back = p @ weights.T
            weights -= step * hidden.T @ p
            bias -= step * p.sum(0)
            # Averages over many subwords are small: their embeddings take longer steps.
            embed[used] -= 50 * step * x.T @ back
    table = embed.astype(np.float64) @ weights
    check = np.flatnonzero(held) if held.any() else train
    logits, truth = np.stack([shares[r][1] @ table[shares[r][0]] for r in check]) + bias, y[check]

    def chances(sharpness: float) -> np.ndarray:
        e = np.exp(sharpness * (logits - logits.max(1, keepdims=True)))
        return e / e.sum(1, keepdims=True)

    at = np.arange(len(check))
    sharpness = min((0.1, 0.2, 0.4, 0.7, 1.0, 1.5, 2.0, 3.0, 5.0),
                    key=lambda s: -np.log(np.maximum(chances(s)[at, truth], 1e-12)).sum())
    p = chances(sharpness)
    right = p.argmax(1) == truth
    reached = float(np.quantile(p.max(1)[right], rejected_share)) if right.any() else 0.5
    return LanguageModel(languages, table, bias.astype(float), sharpness, min(0.5, reached))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 1000,
          longest: int = 20_000) -> LanguageModel:
    """Learn from about ``per_language`` labelled texts of each language, whole texts of at
    most ``longest`` characters, chosen by a hash of ``key``.

    Rows without text or label teach nothing. Without any there are no languages, and
    every text is unknown.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) <= longest) & F.col(text).rlike("\\p{L}"))
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, int(min(1, per_language / n) * 1_000_000))])
    rows = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share[F.col(lang)]).select(text, lang).collect()
    rows.sort(key=lambda r: (hash_order(r[0]), r[1]))
    return fit([r[0] for r in rows], [r[1] for r in rows])


def hash_order(text: str) -> bytes:
    """A fixed shuffle of texts, whatever order Spark returns them in."""
    import hashlib

    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred``, its calibrated probability ``score`` and
    ``accepted``: false for unknown languages and for scores under the model's threshold."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = sent.value

        def one(value: bytes | None):
            lang, score = model.predict(value.decode("utf-8", "replace") if value is not None else None)
            return lang, score, lang != UNKNOWN and score >= model.threshold
        return one

    return map_text(docs, text, start, {"lang_pred": "string", "score": "double", "accepted": "boolean"})


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(False))
