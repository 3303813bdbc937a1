"""Stages of the corpus pipeline on small made-up documents."""

from collections import Counter

import corpus_pipeline
from obsflow.llm.frames import written


def words(name: str, n: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def test_large_benchmark_is_searched_in_parts(spark, scratch_dir):
    items = [(i, words(f"item{i}x", 20)) for i in range(8)]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, items[0][1]), (None, words("free")), (3, f"{items[4][1]} {items[5][1]}"), (3, words("own")), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole, parts = [corpus_pipeline.drop_benchmark_copies(spark, docs, str(scratch_dir), max_chars=n) for n in (500_000, 300)]
    assert {tuple(r) for r in parts.collect()} == {tuple(r) for r in whole.collect()} == {rows[1], rows[3], rows[4]}
    assert parts.columns == docs.columns


def test_one_row_of_each_near_duplicate_group_stays(spark, scratch_dir):
    shared, twice = words("shared"), words("twice")
    rows = [(None, shared), (7, shared), (None, words("alone")), (None, None), (8, twice), (8, twice), (8, words("other")),
            (9, shared), (9, words("ninth")), (None, words("bare")), (None, words("bare"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(scratch_dir)).collect()
    assert Counter(map(tuple, kept)) == Counter([
        (7, shared), (None, words("alone")), (None, None), (8, twice), (8, words("other")), (9, words("ninth")), (None, words("bare"))])


def test_near_duplicates_from_four_fifths_on(spark, scratch_dir):
    # Of 100 and 100 shingles, 90 are shared: a similarity of 90 / 110. With 86 it is 86 / 114.
    text = words("word", 104)
    near, far = [" ".join([*text.split()[:n], *words("end", 104 - n).split()]) for n in (94, 90)]
    docs = spark.createDataFrame([(1, text), (2, near), (3, words("q", 104)), (4, far.replace("end", "far"))], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(scratch_dir))
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4}


def test_a_whole_run_keeps_columns_that_operators_also_write(spark, scratch_dir):
    # Documents made up for this test: two languages, a long passage repeated, a near copy, a benchmark item.
    passage = "\n".join(words(f"line{i}n", 12) for i in range(6))
    english = [f"the quick {i} fox and the lazy dog went over the hill to see what the river had to say {words(f'e{i}x', 30)}" for i in range(40)]
    german = [f"der schnelle {i} fuchs und der faule hund gingen über den hügel um zu sehen was der fluss sagt {words(f'g{i}x', 30)}" for i in range(40)]
    texts = [(t, "en") for t in english] + [(t, "de") for t in german] + [
        (f"the start\n{passage}", "en"), (f"{passage}\nthe other end of the river and the hill", "en"),
        (english[3] + " more", "en"), (words("question", 30), "en"), (None, "en"), ("12 34", "en")]
    rows = [(i, t, lang, "src", -5, 0.25 * i, 7, ["x"], 9, 11) for i, (t, lang) in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, n_words int, items array<string>, n_lines int, n_removed int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, words("question", 30))], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r for r in docs.collect()}
        docs = written(stage(spark, docs, str(scratch_dir)), name)
        assert docs.schema.names == schema.replace(",", "").split()[::2]
        for r in docs.collect():
            changed = {c for c in docs.columns if r[c] != before[r.doc_id][c]}
            assert changed <= ({"text", "n_chars"} if name == "line_dedup" else set())
        gone = set(before) - {r.doc_id for r in docs.collect()}
        assert gone == {"language_id": {84, 85}, "line_dedup": set(), "near_dedup": {82}, "decontamination": {83}}[name]
    tokens = corpus_pipeline.run(spark, str(scratch_dir))
    assert {r.doc_id for r in tokens.collect()} == {r.doc_id for r in docs.collect()}
    assert tokens.where("not exact").isEmpty()
