"""Line de-duplication: later copies of repeated runs of lines, found by prefix doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.frames import join_few, prepare, written

# Repeated runs with fewer words are left alone: headings, greetings and short phrases.
MIN_WORDS = 50
PLACE = ["doc_id", "text_key", "line"]


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row a line: its place, a number ``at`` that grows by one within a text, a 128-bit
    line id, and the lengths of the shortest runs of ``min_words`` words that start here
    (``ahead``) and that end here (``back``); null where the text has too few words."""
    split = docs.where("text is not null").select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line", "body"))
    rows = split.select(
        *PLACE, F.monotonically_increasing_id().alias("at"), F.xxhash64("body").alias("id1"),
        F.xxhash64(F.lit("line"), "body").alias("id2"), F.regexp_count("body", F.lit("\\S+")).cast("bigint").alias("words"))
    # ``at`` sets rows apart that repeat a whole document, as each starts at another one.
    text = Window.partitionBy("doc_id", "text_key", "start")
    rows = rows.withColumn("start", F.col("at") - F.col("line"))
    upto = F.sum("words").over(text.orderBy("line"))
    rows = rows.withColumns({"upto": upto, "before": upto - F.col("words")})
    rows = rows.withColumns({"lines": F.count(F.lit(1)).over(text), "all": F.sum("words").over(text)})
    next_start = F.min("line").over(text.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing))
    last_before = F.max("line").over(text.orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words))
    rows = rows.withColumns({
        "ahead": F.when(F.col("all") - F.col("before") >= min_words, F.coalesce(next_start, "lines") - F.col("line")),
        "back": F.when(F.col("upto") >= min_words, F.col("line") - F.coalesce(last_before, F.lit(-1))),
    })
    return rows.select(*PLACE, "at", "id1", "id2", "lines", "ahead", "back")


def _classes(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose ``key`` occurs more than once, with ``name``: one number for each value of
    the key, the ``at`` of its first place."""
    first = rows.groupBy(*key).agg(F.min(F.struct(*PLACE, "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    return rows.join(first.where("n > 1").select(*key, "first"), key).withColumn("name", F.col("first.at"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> tuple[DataFrame, DataFrame]:
    """All lines, and the runs of lines that repeat an earlier one: (doc_id, text_key, line,
    length, first), ``first`` being the place of the earliest copy.

    Prefix doubling, as for a suffix array: a run of 2^(k+1) lines is named by the names of
    its two halves. Suffixes that share their first lines form one interval of common
    prefixes; here the interval is named by its first place, so no global sort is needed.
    Runs that occur once leave each round, and rounds end when no wanted run is longer.
    """
    lines = written(_lines(docs, min_words), "lines")
    size = lambda name: F.col(name).cast("bigint")
    wanted = lines.select(*PLACE, "at", size("ahead").alias("length")).unionByName(lines.select(
        "doc_id", "text_key", (F.col("line") - F.col("back") + 1).alias("line"),
        (F.col("at") - F.col("back") + 1).alias("at"), size("back").alias("length"))).where("length > 0").distinct()
    wanted = wanted.withColumn("level", F.floor(F.log2("length")).cast("int"))
    longest = wanted.agg(F.max("level")).first()[0]

    level = written(_classes(lines.select(*PLACE, "at", "id1", "id2", "lines"), ["id1", "id2"]).select(*PLACE, "at", "lines", "name"), "runs")
    found = None
    for k in range((longest if longest is not None else -1) + 1):
        names = level.select("at", "name")
        runs = wanted.where(F.col("level") == k).join(names.withColumnRenamed("name", "head"), "at").withColumn(
            "end", F.col("at") + F.col("length") - (1 << k))
        runs = runs.join(names.select(F.col("at").alias("end"), F.col("name").alias("tail")), "end")
        later = _classes(runs.select(*PLACE, "at", "length", "head", "tail"), ["length", "head", "tail"]).where(
            F.struct(*PLACE) > F.struct(*[F.col(f"first.{c}") for c in PLACE])).select(*PLACE, "length", "first")
        later = written(later, "later-copies")  # else the final plan holds every round's joins
        found = later if found is None else found.unionByName(later)
        if k == longest:
            break
        halves = level.where(F.col("line") + (2 << k) <= F.col("lines")).withColumns(
            {"half": F.col("at") + (1 << k), "head": F.col("name")}).drop("name")
        halves = halves.join(names.select(F.col("at").alias("half"), F.col("name").alias("tail")), "half")
        level = written(_classes(halves, ["head", "tail"]).select(*PLACE, "at", "lines", "name"), "runs")
        if level.isEmpty():
            break
    if found is None:
        found = lines.limit(0).select(*PLACE, F.lit(0).cast("bigint").alias("length"), F.struct(*PLACE, "at").alias("first"))
    return lines, found


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of repeated lines from ``text``; add ``n_lines`` and ``n_removed``.

    A line goes if it lies in a run of consecutive lines with at least ``min_words`` words
    in all that also stands earlier: in a document with a smaller id, or further up. The
    first copy stays. Lines are equal if all their characters are. A null text stays null,
    with no lines. Rows equal in id and text count as one document, and each is returned.
    Other columns pass through.
    """
    prepare(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    keyed = docs.select(*kept, F.xxhash64(text).alias("__key"))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    lines, runs = repeated_runs(source, min_words)
    gone = runs.select("doc_id", "text_key", F.explode(F.sequence("line", (F.col("line") + F.col("length") - 1).cast("int"))).alias("line")).distinct()
    gone = written(gone.withColumn("gone", F.lit(True)), "repeated-lines")
    same = lambda a, b, names: [a[x].eqNullSafe(b[y]) for x, y in names]

    touched = gone.select("doc_id", "text_key").distinct()
    places = lines.select(*PLACE).distinct()
    places = places.join(touched, same(places, touched, [("doc_id", "doc_id"), ("text_key", "text_key")]), "left_semi")
    flags = places.join(gone, same(places, gone, [(c, c) for c in PLACE]), "left").select(
        places["doc_id"].alias("__doc"), places["text_key"].alias("__text"), places["line"], F.col("gone").isNull().alias("stays"))
    flags = flags.groupBy("__doc", "__text").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("line", "stays"))), lambda x: x["stays"]).alias("__stays"))
    joined = join_few(keyed, written(flags, "line-flags"), {doc_id: "__doc", "__key": "__text"})
    rest = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda line, i: F.get("__stays", i)), "\n")
    return joined.select(
        *[F.when(F.col("__stays").isNull(), F.col(c)).otherwise(rest).alias(c) if c == text else F.col(c) for c in kept],
        F.when(F.col(text).isNull(), 0).otherwise(F.size(F.split(F.col(text), "\n"))).cast("bigint").alias("n_lines"),
        F.when(F.col("__stays").isNull(), 0).otherwise(F.size(F.filter("__stays", lambda x: ~x))).cast("bigint").alias("n_removed"))
