"""Every corpus operator against a direct version, on small odd rows and on empty tables."""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from obsflow.llm import (byte_bpe, decontaminate, html_text, language_id, licenses, line_dedup, near_dup,
                         quality_rules, repeated_bytes, warc)
from tests.llm import plain


def counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_overlap_with_benchmark(spark, odd_docs):
    docs, rows = odd_docs
    items = [(1, "passage3 PASSAGE4, passage5"), (2, None), (3, " ".join(f"passage{i}" for i in range(10, 30))),
             (4, "..."), (4, "漢字"), (5, "nowhere to be found")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.verdicts(decontaminate.find_items(docs, bench))
    want = Counter((i, *plain.overlap(t, items)[:2], ",".join(plain.overlap(t, items)[2]), plain.overlap(t, items)[3]) for i, t in rows)
    got = Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"]), r.contaminated) for r in found.collect())
    assert got == want
    parts = decontaminate.verdicts(decontaminate.find_items(docs, bench, max_chars=40))
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"]), r.contaminated) for r in parts.collect()) == want
    stretches = lambda result: Counter((r.doc_id, str(r.hits), str(r.spans)) for r in result.collect())
    assert stretches(parts) == stretches(found)
    row = found.where("doc_id = 10").first()
    assert rows[9][1][row.spans[0]["first"]: row.spans[0]["last"]].startswith("passage3 passage4")


def test_token_ids_match_the_library_and_decode_exactly(odd_docs, ranks):
    docs, rows = odd_docs
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks, "rb"))}
    plain_encoding = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=table, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks)
    got = {r.doc_id: (r.token_ids, r.decoded) for r in byte_bpe.decode(encoded, ranks).where("doc_id is not null").collect()}
    for i, text in rows:
        if i is not None:
            ids = plain_encoding.encode_ordinary(text or "")
            assert bytes(got[i][0]) == np.array(ids, "<u4").tobytes()
            assert bytes(got[i][1]) == (text or "").encode()
    both = byte_bpe.round_trip(docs, ranks)
    assert counted(both, *both.columns) == counted(byte_bpe.decode(encoded, ranks), *both.columns)


def test_long_texts_encode_as_in_one_piece(ranks):
    encoding = byte_bpe._encoding(open(ranks, "rb").read())
    random.seed(3)
    for _ in range(30):
        text = "".join(random.choice(["ab", "'s", "  ", " ", "\n", "12", "é", "!?", " ", "\x1c"]) for _ in range(300))
        whole = encoding.encode_ordinary(text)
        assert [i for p in byte_bpe.pieces(text, 20) for i in encoding.encode_ordinary(p)] == whole
    assert encoding.decode_bytes(byte_bpe.encode_text(encoding, "a" + " " * 1_500_000 + "b").tolist()) == b"a" + b" " * 1_500_000 + b"b"


def test_archives_return_what_was_written(spark, scratch_dir):
    big = "<p>line\r\n\r\nWARC/1.1\r\n" + "x" * 1200
    rows = [(1, "http://a", big), (2, "http://b c\n", big), (3, None, big), (4, "u", "small"), (5, "u", "small"), (6, "u", None),
            (7, "u", ""), (8, "u", "é" * 600 + "\n"), (9, "u", "é" * 600 + "\n"), (10, "u", "y" * 999), (11, "u", "y" * 999)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")
    warc.write_archives(pages, f"{scratch_dir}/out", "2024-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/out").collect()}
    assert len(got) == len(rows)
    largest = {h: i for i, _, h in rows}
    for i, _, html in rows:
        data = (html or "").encode()
        original = largest[html] if len(data) >= 1000 and largest[html] != i else None
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].refers_to) == (len(data), hashlib.sha1(data).hexdigest(), original)
        assert got[i].record_type == ("response" if original is None else "revisit")


def test_near_duplicate_groups(odd_docs, monkeypatch):
    docs, rows = odd_docs
    want = plain.components([(i, t) for i, t in rows if i is not None])
    for block in (1000, 2):  # lists of more than two documents are divided
        monkeypatch.setattr(near_dup, "BLOCK", block)
        got = near_dup.near_duplicates(docs).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
        assert all(r.kept == (r.component_id == r.doc_id) for r in got if r.doc_id is not None)


def test_language_model_on_held_out_texts(spark):
    random.seed(5)
    # Made-up languages: each has its own syllables.
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "pfe", "ung"], "cc": ["ção", "lhe", "nho"]}
    text = lambda lang, n: " ".join("".join(random.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 20), lang) for i in range(300) for lang in [random.choice(list(parts))]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 -- 34", None), (None, "kalomi", None)], "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where(~language_id.held_out()))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows]) > 0.98
    assert got[900].lang_pred == got[901].lang_pred == "und" and not got[900].accepted
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_license_phrases_and_signatures(odd_docs):
    docs, rows = odd_docs
    assert counted(licenses.scan(docs), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == Counter(
        (i, *plain.phrases(t)) for i, t in rows)
    labels = lambda text: licenses.scan_text(text.encode())[5].split(",")
    assert labels("GNU Lesser General Public License version 2.1") == ["lgpl-2.1"]
    assert labels("Licensed under CC-BY-SA 4.0") == ["cc-by", "cc-by-sa-4.0"]
    assert labels("a permit licensee") == [""]
    notice = "the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    assert labels(notice.format("", 3)) == ["gpl", "gpl-3"]
    assert labels(notice.format("Lesser ", 2.1)) == ["lgpl-2.1"]
    assert labels("GPL version 3") == ["gpl-3"]


def matched(parsed) -> list[str]:
    """Texts a parsed pattern matches: every branch, with and without each optional part."""
    texts = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "BRANCH":
            parts = [text for branch in value[1] for text in matched(branch)]
        elif kind == "SUBPATTERN":
            parts = matched(value[3])
        elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
            parts = [text * n for text in matched(value[2]) for n in {value[0], max(value[0], 1)}]
        elif kind == "IN":
            parts = [chr(letter) for _, letter in value]
        else:
            parts = {"LITERAL": lambda: [chr(value)], "ANY": lambda: ["x"], "ASSERT": lambda: [""]}[kind]()
        texts = [a + b for a in texts for b in parts]
    return texts


def test_license_keywords_occur_in_all_that_their_rules_match():
    for rule in licenses.signatures():
        assert all(rule.keyword.decode() in text for text in matched(re._parser.parse(rule.pattern.pattern.decode()))), rule
    notice = b"All advertising materials mentioning features or use of this software must display the following"
    assert licenses.scan_text(notice)[5] == "bsd-4-clause"


def test_repeated_bytes(odd_docs, monkeypatch):
    docs, rows = odd_docs
    want = Counter((i, *w) for (i, _), w in zip(rows, plain.without_repeats([t for _, t in rows])))
    for batch in (20_000, 1):  # anchors with more than one context are divided
        monkeypatch.setattr(repeated_bytes, "BATCH", batch)
        got = repeated_bytes.remove_repeated_bytes(docs).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got) == want


def test_strings_around_a_common_anchor_are_found_across_suffix_arrays(spark):
    random.seed(4)
    noise = lambda n: bytes(random.choices(range(97, 123), k=n))
    # Made-up contexts: 8 bytes in the middle are common to all, 40 and more to some.
    shared = [noise(32) + b"ANCHORED" + noise(32) for _ in range(6)]
    cut = [(random.choice(shared), random.randrange(33), random.randrange(33)) for _ in range(60)]
    texts = [noise(a) + c[a : 72 - b] + noise(b) for c, a, b in cut]
    rows = [(str(i).encode(), 7, 32, [32], t) for i, t in enumerate(texts)]
    contexts = spark.createDataFrame(rows, "text_key binary, anchor bigint, offset bigint, places array<bigint>, context binary")
    dealt = repeated_bytes.deal(contexts, 10)
    assert max(r["count"] for r in dealt.groupBy("anchor", "piece").count().collect()) < 30
    matches = dealt.repartition("anchor", "piece").sortWithinPartitions("anchor", "piece").mapInArrow(
        lambda b: repeated_bytes._match(b, 40, 8), repeated_bytes.MATCHES)
    spans = matches.where("context is null").select("text_key", "first", "last").union(repeated_bytes.repeated_across(matches, 40, 8))
    found = {(bytes(r.text_key), at) for r in spans.collect() for at in range(r.first, r.last - 39)}
    counts = Counter((t[i : i + 40]) for t in texts for i in range(33))
    assert found == {(str(n).encode(), i) for n, t in enumerate(texts) for i in range(33) if counts[t[i : i + 40]] > 1}


def test_strings_around_a_common_anchor_take_few_rows(spark, monkeypatch):
    random.seed(5)
    noise = lambda n: bytes(random.choices(range(97, 123), k=n))
    # Made-up contexts: 40 passages of 72 bytes, each twice and in different suffix arrays.
    shared = [noise(32) + b"ANCHORED" + noise(32) for _ in range(40)]
    rows = [(f"{piece} {i}".encode(), 7, 32, [32], t, piece, True) for i, t in enumerate(shared) for piece in (0, 1)]
    dealt = spark.createDataFrame(rows, "text_key binary, anchor bigint, offset bigint, places array<bigint>, context binary, "
                                        "piece bigint, divided boolean")
    match = lambda piece: dealt.where(dealt["piece"] == piece).coalesce(1).mapInArrow(
        lambda b: repeated_bytes._match(b, 40, 8), repeated_bytes.MATCHES)
    matches = match(0).union(match(1))
    stored, write = [], repeated_bytes.written

    def counted_write(df, label):
        stored.append(write(df, label))
        return stored[-1]

    monkeypatch.setattr(repeated_bytes, "written", counted_write)
    spans = repeated_bytes.repeated_across(matches, 40, 8).collect()
    assert {(bytes(r.text_key), at) for r in spans for at in range(r.first, r.last - 39)} == {(r[0], at) for r in rows for at in range(33)}
    # Each context has 33 strings, but is stored in at most 8 slices.
    assert max(df.count() for df in stored) <= 8 * len(rows)


@pytest.mark.parametrize("letters", [b"ab", b"abcdefgh"])
def test_suffix_array_finds_every_repeated_start(letters):
    random.seed(len(letters))
    base = bytes(random.choices(letters, k=200))
    texts = [base[(a := random.randrange(100)) : a + random.randrange(40, 100)] + bytes(random.choices(letters, k=9)) for _ in range(25)]
    counts = Counter(t[i : i + 40] for t in texts for i in range(len(t) - 39))
    places = [(n, int(at)) for n, t in enumerate(texts) for at in repeated_bytes.anchors(t, 40, 8)[0]]
    found = repeated_bytes.repeated_starts([texts[n][max(0, at - 32) : at + 40] for n, at in places],
                                           np.array([min(at, 32) for _, at in places]), 40, 8)
    got = {(n, at - 32 + int(c)) for (n, at), row in zip(places, found) for c in np.flatnonzero(row)}
    assert got == {(n, i) for n, t in enumerate(texts) for i in range(len(t) - 39) if counts[t[i : i + 40]] > 1}


def test_quality_statistics_and_rules(spark, odd_docs):
    docs, rows = odd_docs
    measured = quality_rules.add_statistics(docs)
    assert counted(measured, "doc_id", *quality_rules.STATISTICS) == Counter((i, *plain.statistics(t)) for i, t in rows)
    labels = spark.createDataFrame([(1, None)], "doc_id bigint, quality int")
    assert quality_rules.judge(measured, quality_rules.learn(measured, labels)).where("rule > 0").count() == 0


def test_learned_rules_hold_on_unseen_rows():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 3))
    bad = (x[:, 0] > 0.8) & (x[:, 1] < 0.5)
    rules = quality_rules.learn_rules(x[:2000], bad[:2000], ["n_words", "mean_word_chars", "repeat_share"])
    names = {"n_words": 0, "mean_word_chars": 1, "repeat_share": 2}
    hit = np.zeros(2000, bool)
    for rule in rules:
        hit |= quality_rules._holds([(names[n], a, v) for n, a, v in rule.tests], x[2000:])
    assert (hit == bad[2000:]).mean() > 0.97


def test_repeated_lines(odd_docs):
    docs, rows = odd_docs
    want = plain.kept_lines(rows)
    got = line_dedup.remove_repeated_lines(docs.withColumn("copy", docs["text"]))
    assert Counter((r.doc_id, r.copy, r.text) for r in got.collect()) == Counter((i, t, want.get((i, t))) for i, t in rows)


def test_visible_text():
    page = ("<title>T &amp; t</title><style>no</style><p>One<p>Two <b>bold</b><ul><li>a<li>b<ol><li>i<li>j</ol></ul>"
            "<table><tr><th>k<th>value<tr><td>long key<td>1</table><p hidden>no</p><i style='display: none'>no</i>end")
    title, text = html_text.page_text(page)
    assert title == "T & t"
    assert text == "One\n\nTwo bold\n\n- a\n- b\n  1. i\n  2. j\n\nk         value\nlong key  1\n\nend"
    assert html_text.page_text("<div>" * 5000 + "deep")[1] == "deep"
    assert html_text.page_text("</p><td>x</td><!-- c --><br>y & z <")[1].split() == ["x", "y", "&", "z", "<"]


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (None, "<p>x")], "page_id bigint, html string")
    assert counted(html_text.extract(pages), "page_id", "title", "text") == Counter([(1, None, None), (2, None, ""), (None, None, "x")])


def test_empty_tables(spark, odd_docs, ranks, scratch_dir):
    docs = odd_docs[0].limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    for result in (decontaminate.find_items(docs, items), byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks),
                   near_dup.near_duplicates(docs), licenses.scan(docs), repeated_bytes.remove_repeated_bytes(docs),
                   quality_rules.add_statistics(docs), line_dedup.remove_repeated_lines(docs), html_text.extract(docs, "text")):
        assert result.count() == 0
    warc.write_archives(docs.selectExpr("doc_id page_id", "text url", "text html"), f"{scratch_dir}/none", "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0
