"""Mixes of sources: word counts, targets and exact fits."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm import mixing


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9), st.data())
def test_small_budgets_are_fitted_as_near_as_any_choice(sizes, data):
    lengths, counts = np.unique(sizes, return_counts=True)
    budget = data.draw(st.integers(0, sum(sizes)))
    taken = mixing.fit(lengths, counts, budget, 3)
    assert (0 <= taken).all() and (taken <= counts).all()
    # The first share is fixed by length, so compare with the best choice that contains it.
    first = counts * budget // sum(sizes)
    best = min(abs(budget - int(np.dot(lengths, pick))) for pick in itertools.product(*[range(a, b + 1) for a, b in zip(first, counts)]))
    assert abs(budget - int(lengths @ taken)) == best


def test_large_budgets_are_met_exactly():
    lengths, counts = np.arange(1, 2000), np.full(1999, 7)
    assert int(lengths @ mixing.fit(lengths, counts, 5_432_101, 1)) == 5_432_101


def test_mix_of_sources(spark):
    # Texts made up for this test; the first source is the largest, one has no name, one no words.
    rows = [(i, "big", "w " * (i % 40 + 1), "x") for i in range(600)] + [(i, None, "a\tb\x0bc", "x") for i in range(30)]
    rows += [(i, "mid", "one two three four" if i % 2 else "one", "x") for i in range(400)] + [(None, "none", None, "x"), (7, "none", "", "x")]
    rows += [(1, "long", "word " * 50_000, "x"), (1, "long", "word " * 50_000, "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string, target string").repartition(4)
    result = mixing.mix(df).collect()
    assert len(result) == len(rows)
    words = {s: sum(len((t or "").split()) for _, q, t, _ in rows if q == s) for s in {r[1] for r in rows}}
    assert {r.source: r.source_size for r in result} == words
    targets, taken = {r.source: r.target for r in result}, {s: sum(r.taken for r in result if r.source == s) for s in words}
    assert abs(sum(targets.values()) - 1.5 * sum(words.values())) < 1e-6
    assert all(targets[s] <= 2 * words[s] for s in words) and targets["none"] == 0
    longest = {"long": 50_000, None: 3}
    assert all(abs(taken[s] - targets[s]) <= longest.get(s, 1) for s in words)
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in result)
    again = mixing.mix(df.repartition(2)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, result))
    assert mixing.mix(df.where("false")).count() == 0
