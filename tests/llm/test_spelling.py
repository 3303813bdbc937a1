"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from obsflow.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", (t or "").encode().lower().decode()))
    count = {w: n for w, n in found.items() if n > 1}
    close = {w: [u for u in count if near(w, u)] for w in count}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda u: (-count[u], u), default=None)
        form[w] = best if best and count[best] >= 10 * count[w] else None
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, count[w], len(close[w]), count.get(form[w])


def test_variants_equal_a_comparison_of_all_words(spark):
    pick = random.Random(4)
    # Words made up for this test: few letters, so that many are one edit apart.
    words = ["".join(pick.choices("abÉé", k=pick.randint(6, 13))) for _ in range(400)] + ["a" * n for n in range(6, 40)]
    words += ["Kestrels", "kestrel", "kestrals", "kastrals", "ÿÿÿÿÿÿÿ", "abcdefg" * 30, "abcdefg" * 30 + "x"]
    texts = [" ".join(pick.choices(words, k=30)) for _ in range(300)] + ["kestrels " * 900, "kestrals-" * 90, "kastrals " * 9, None, "", "1 2"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    result = sorted(map(repr, map(tuple, spelling.group_variants(df).collect())))
    assert result == sorted(map(repr, expected(texts)))
    assert spelling.group_variants(df.where("text = ''")).count() == 0


def test_words_near_each_other_in_many_small_indexes(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 50)
    monkeypatch.setattr(spelling, "HELD_WORDS", 20)
    texts = [f"{a}{b}stone {a}{b}stone" for a in ("lime", "sand", "lima", "sandy") for b in ("", "x", "xy", "é")]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted(map(repr, map(tuple, spelling.group_variants(df).collect()))) == sorted(map(repr, expected(texts)))
