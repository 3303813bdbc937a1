"""Removal of long repeated byte strings, with a suffix array built column by column."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.frames import join_few, prepare, with_hint, written
from obsflow.llm.words import mix, powers, prefix_hash

LENGTH = 400
# Bytes of an anchor, the short string that places are compared around.
GRAM = 32
# Contexts in one suffix array: with 768 bytes each, about 15 MB.
BATCH = 20_000
# Contexts whose strings are hashed at once.
ROWS = 500
# Neighbouring starts whose strings are looked up together, by what they have in common: in a
# context a part of all starts, in a slice of a context these few.
PARTS = 8
STARTS = 6
MATCHES = ("text_key binary, first bigint, last bigint, anchor bigint, piece bigint, offset bigint, context binary, open binary, "
           "cores array<bigint>")
STRINGS = "text_key binary, first bigint, last bigint, anchor bigint, start bigint, hash bigint"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values."""
    n = len(values) - width + 1
    fill = np.iinfo(values.dtype).max if pick is np.minimum else 0
    blocks = np.full(-(-len(values) // width) * width, fill, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1 : width - 1 + n])


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    run = prefix_hash(data)
    n = len(data) - size + 1
    return mix((run[size:] - run[:n]) * powers(len(data))[1][:n])


def anchors(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Places of the text's anchors and their hashes.

    An anchor has the smallest hash of all short strings inside some string of ``length``
    bytes. What is chosen depends on those bytes alone, so equal strings of that length hold
    an anchor at the same offset, wherever they stand.
    """
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _gram_hashes(np.frombuffer(text, np.uint8), gram)
    width = length - gram + 1
    lowest = _sliding(hashes, width, np.minimum)
    padded = np.zeros(len(lowest) + 2 * (width - 1), np.uint64)
    padded[width - 1 : width - 1 + len(lowest)] = lowest
    at = np.flatnonzero(_sliding(padded, width, np.maximum)[: len(hashes)] == hashes)
    return at, hashes[at]


def _half_keys(text: bytes, at: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Hashes of each anchor with half of the remaining bytes to its left, and to its right
    (0 where the text ends before): a repeated string around an anchor repeats one of them."""
    half = (length - gram) // 2
    hashes = _gram_hashes(np.frombuffer(text, np.uint8), half + gram)
    left = np.where(at >= half, hashes[np.maximum(at - half, 0)], 0)
    right = np.where(at < len(hashes), hashes[np.minimum(at, len(hashes) - 1)], 0)
    return np.stack([left, right ^ np.uint64(1)]) * (np.stack([at >= half, at < len(hashes)]))


def _find_anchors(batches, length: int, gram: int):
    """(text_key, place, left, right): every anchor with its half keys."""
    for batch in batches:
        rows, columns = [], [[], [], []]
        for i, text in enumerate(batch.column(1).cast(pa.binary())):
            at, _ = anchors(text.as_py(), length, gram)
            if len(at):
                rows.append(np.full(len(at), i))
                for column, values in zip(columns, (at, *_half_keys(text.as_py(), at, length, gram).view(np.int64))):
                    column.append(values)
        if rows:
            keys = batch.column(0).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([keys, *[pa.array(np.concatenate(c)) for c in columns]],
                                             names=["text_key", "place", "left", "right"])


def _cut_contexts(batches, length: int, gram: int):
    """The bytes around each anchor that strings of ``length`` holding it can reach. A context
    that a text repeats is returned once, with all its places."""
    reach = length - gram
    for batch in batches:
        out = [[] for _ in range(5)]
        held = 0
        for key, text, places in zip(*(batch.column(i) for i in range(3))):
            key, text, places = key.as_py(), text.as_py().encode(), places.as_py()
            seen: dict[bytes, list[int]] = {}
            for at in places:
                context = text[max(0, at - reach) : at + length]
                # The anchor's offset tells contexts cut off by the text's start apart.
                seen.setdefault(min(at, reach).to_bytes(4, "little") + context, []).append(at)
            for context, at in seen.items():
                first = int.from_bytes(context[:4], "little")
                anchor = hashlib.blake2b(context[4 + first : 4 + first + gram], digest_size=8).digest()
                for column, value in zip(out, (key, int.from_bytes(anchor, "little", signed=True), first, at, context[4:])):
                    column.append(value)
                held += len(context)
            if held > 16 << 20:
                yield _contexts(out)
                out, held = [[] for _ in range(5)], 0
        if out[0]:
            yield _contexts(out)


def _contexts(columns) -> pa.RecordBatch:
    types = [pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=["text_key", "anchor", "offset", "places", "context"])


def repeated_starts(contexts: list[bytes], offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """For each context and each start around its anchor, whether the string of ``length``
    bytes there also stands at the same start in another context.

    The contexts are lined up at their anchors. From the last column to the first, one symbol
    of every context is put before its suffix: a stable sort by that symbol turns the order of
    the suffixes from the next column on into the order from this one, and a common prefix is
    one longer than the shortest between the two suffixes before, if their symbols are equal.
    """
    reach, total = length - gram, 2 * length - gram
    sizes = np.array([len(c) for c in contexts])
    table = np.zeros((len(contexts), total), np.uint8)
    for row, context, offset in zip(table, contexts, offsets):
        row[reach - offset : reach - offset + len(context)] = np.frombuffer(context, np.uint8)
    columns = np.ascontiguousarray(table.T)
    begins, ends = reach - offsets, reach - offsets + sizes
    order = np.arange(len(contexts))
    common = np.zeros(len(contexts) + 1, np.int16)  # of each suffix with the one before it
    repeated = np.zeros((len(contexts), reach + 1), bool)
    for column in range(total - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        sorted_symbols = symbols[moved]
        same = np.flatnonzero(sorted_symbols[1:] == sorted_symbols[:-1]) + 1
        fresh = np.zeros(len(contexts) + 1, np.int16)
        if len(same):
            before, after = moved[same - 1], moved[same]
            common[-1] = 0
            shortest = np.minimum.reduceat(common, np.stack([before + 1, after + 1], 1).ravel())[::2]
            fresh[same] = np.minimum(shortest + 1, length)
        order, common = order[moved], fresh
        if column <= reach:
            long = common[:-1] >= length
            hit = order[long | np.concatenate([long[1:], [False]])]
            repeated[hit[(begins[hit] <= column) & (column + length <= ends[hit])], column] = True
    return repeated


def deal(contexts: DataFrame, limit: int) -> DataFrame:
    """Add ``piece`` and ``divided``: contexts of an anchor that has more than ``limit`` are
    dealt over several pieces, each for a suffix array."""
    large = contexts.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / limit).alias("pieces")).where("pieces > 1")
    return contexts.join(F.broadcast(large), "anchor", "left").withColumns({
        "piece": F.coalesce(F.pmod(F.xxhash64("text_key", "places"), "pieces"), F.lit(0).cast("bigint")),
        "divided": F.col("pieces").isNotNull()}).drop("pieces")


def _aligned_hashes(contexts: list[bytes], offsets: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Prefix hashes of contexts lined up at their anchors: the difference of two columns tells
    the bytes between them."""
    reach, total = length - gram, 2 * length - gram
    run = np.zeros((len(contexts), total + 1), np.uint64)
    for row, context, offset in zip(run, contexts, offsets):
        row[1 + reach - offset : 1 + reach - offset + len(context)] = np.frombuffer(context, np.uint8)
    run[:, 1:] = np.cumsum((run[:, 1:] + np.uint64(1)) * powers(total)[0][:total], axis=1, dtype=np.uint64)
    return run


def _open_strings(table: pa.Table, repeated: np.ndarray, valid: np.ndarray, length: int, gram: int, width: int):
    """Contexts of divided anchors with the starts that other suffix arrays have to know of:
    those not repeated in this array, and one of each string that is.

    ``cores`` holds, for each ``width`` neighbouring starts, a hash of the bytes that all strings
    from there have in common (0 without an open start among them). Where no other array has
    the core, none has the strings.
    """
    reach = length - gram
    seen = np.zeros(0, np.uint64)
    chosen = np.flatnonzero(table["divided"].to_numpy())
    low = np.arange(0, reach + 1, width)
    high = np.append(low[1:] - 1, reach)
    for at in range(0, len(chosen), ROWS):
        rows = chosen[at : at + ROWS]
        part = table.take(pa.array(rows))
        anchor = part["anchor"].to_numpy().view(np.uint64)
        run = _aligned_hashes(part["context"].to_pylist(), part["offset"].to_numpy(), length, gram)
        is_open = valid[rows] & ~repeated[rows]
        i, start = np.nonzero(valid[rows] & repeated[rows])
        keys = mix(mix(run[i, start + length] - run[i, start]) + mix(anchor[i] + start.astype(np.uint64)))
        keys, first = np.unique(keys, return_index=True)
        fresh = ~np.isin(keys, seen)
        seen = np.concatenate([seen, keys[fresh]])
        is_open[i[first[fresh]], start[first[fresh]]] = True
        cores = mix(mix(run[:, low + length] - run[:, high]) + mix(anchor[:, None] + low.astype(np.uint64)))
        cores *= np.logical_or.reduceat(is_open, low, axis=1)
        some = np.flatnonzero(is_open.any(1))
        part = part.take(pa.array(some))
        yield pa.RecordBatch.from_pydict({
            "text_key": part["text_key"].combine_chunks(), "first": pa.array([p[0] for p in part["places"].to_pylist()], pa.int64()),
            "last": pa.nulls(len(some), pa.int64()), "anchor": part["anchor"].combine_chunks(), "piece": part["piece"].combine_chunks(),
            "offset": part["offset"].combine_chunks(), "context": part["context"].combine_chunks(),
            "open": pa.array([r.tobytes() for r in np.packbits(is_open[some], axis=1)], pa.binary()),
            "cores": pa.array(list(cores[some].view(np.int64)), pa.list_(pa.int64()))})


def _strings(batches, length: int, gram: int):
    """Each open string with a core that other contexts have too: its place in a text, and
    anchor, start and hash to find it in other arrays by."""
    reach, width = length - gram, STARTS
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            column = lambda name: part.column(part.schema.names.index(name))
            run = _aligned_hashes(column("context").to_pylist(), column("offset").to_numpy(), length, gram)
            bits = np.frombuffer(b"".join(column("open").to_pylist()), np.uint8).reshape(part.num_rows, -1)
            common = np.zeros((part.num_rows, reach // width + 1), bool)
            for row, cores in zip(common, column("common").to_pylist()):
                row[cores] = True
            i, start = np.nonzero(np.unpackbits(bits, axis=1, count=reach + 1).astype(bool) & common[:, np.arange(reach + 1) // width])
            place = column("first").to_numpy()[i] - reach + start
            hashes = mix(run[i, start + length] - run[i, start]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [column("text_key").take(pa.array(i)),
                 *[pa.array(c, pa.int64()) for c in (place, place + length, column("anchor").to_numpy()[i], start, hashes)]],
                names=["text_key", "first", "last", "anchor", "start", "hash"])


def _part(length: int, gram: int) -> int:
    return (length - gram) // PARTS + 1


def _common_cores(matches: DataFrame) -> DataFrame:
    """Contexts of divided anchors with ``common``, the numbers of their cores that other suffix
    arrays have too."""
    contexts, place = matches.where("context is not null"), ["text_key", "first", "anchor"]
    cores = contexts.select(*place, "piece", F.posexplode("cores").alias("at", "core")).where("core != 0")
    several = written(cores.groupBy("core").agg(F.min("piece").alias("one"), F.max("piece").alias("other")).where(
        "one < other").select("core"), "common-cores")
    common = with_hint(cores, several, {"core": "core"}).where("__may").join(several, "core", "left_semi").groupBy(*place).agg(
        F.collect_set("at").alias("common"))
    return contexts.join(common, place)


def _slices(contexts: DataFrame, length: int, gram: int) -> DataFrame:
    """The bytes that the strings around each common core reach, as contexts of that core."""
    reach, width = length - gram, _part(length, gram)
    cut = contexts.withColumn("at", F.explode("common")).withColumn("begin", reach - F.col("offset")).withColumns({
        "low": F.greatest("begin", F.col("at") * width),
        "high": F.least(F.col("begin") + F.octet_length("context"), F.col("at") * width + width - 1 + length)})
    return cut.select("text_key", F.expr("cores[at]").alias("anchor"), (reach - F.col("low")).alias("offset"),
                      F.array("first").alias("places"), F.expr("substring(context, int(low - begin + 1), int(high - low))").alias("context"))


def repeated_across(matches: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(text_key, first, last) of the strings that several suffix arrays of one anchor hold.

    Slices of contexts that share a core meet in suffix arrays of their own. Only where a core
    has too many slices for one array are single strings looked up.
    """
    slices = written(_slices(_common_cores(matches), length, gram), "slices")
    matches = _search(deal(slices, BATCH), length, gram, STARTS)
    found = matches.where("context is null").select("text_key", "first", "last")
    if matches.where("context is not null").isEmpty():
        return found
    strings = written(_common_cores(matches).drop("last", "piece", "cores").mapInArrow(lambda b: _strings(b, length, gram), STRINGS), "strings")
    key = ["anchor", "start", "hash"]
    several = written(strings.groupBy(*key).count().where("count > 1").select(*key), "common-strings")
    common = with_hint(strings, several, {c: c for c in key}).where("__may")
    return found.unionByName(common.join(several, key, "left_semi").select("text_key", "first", "last"))


def _search(dealt: DataFrame, length: int, gram: int, width: int) -> DataFrame:
    """What suffix arrays tell of all contexts, stored."""
    return written(dealt.repartition("anchor", "piece").sortWithinPartitions("anchor", "piece").mapInArrow(
        lambda b: _match(b, length, gram, width), MATCHES), "matches")


def _match(batches, length: int, gram: int, width: int | None = None):
    """(text_key, first, last) of repeated bytes, end excluded. Batches are sorted by anchor
    and piece; contexts of one piece always meet in one suffix array. For divided anchors,
    rows with a context tell what to look for in other arrays."""
    reach, width = length - gram, width or _part(length, gram)
    rest: list[pa.RecordBatch] = []

    def solve(table: pa.Table):
        offsets = table["offset"].to_numpy()
        repeated = repeated_starts(table["context"].to_pylist(), offsets, length, gram)
        places = table["places"].to_pylist()
        several = np.array([len(p) > 1 for p in places])
        sizes = np.array([len(c) for c in table["context"].to_pylist()])
        starts = np.arange(reach + 1)
        valid = (starts >= (reach - offsets)[:, None]) & (starts + length <= (reach - offsets + sizes)[:, None])
        repeated |= several[:, None] & valid
        padded = np.zeros((len(repeated), reach + 3), np.int8)
        padded[:, 1:-1] = repeated
        rows, edges = np.nonzero(np.diff(padded, axis=1))
        take, first, last = [], [], []
        for row, a, b in zip(rows[::2], edges[::2], edges[1::2]):
            for place in places[row]:
                take.append(row)
                first.append(place - reach + a)
                last.append(place - reach + b - 1 + length)
        if take:
            keys = pa.array(table["text_key"].to_pylist(), pa.binary()).take(pa.array(take))
            none = [pa.nulls(len(take), t) for t in (*[pa.int64()] * 3, pa.binary(), pa.binary(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([keys, pa.array(first, pa.int64()), pa.array(last, pa.int64()), *none],
                                             names=["text_key", "first", "last", "anchor", "piece", "offset", "context", "open", "cores"])
        yield from _open_strings(table, repeated, valid, length, gram, width)

    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        if sum(b.num_rows for b in rest) >= BATCH:
            table = pa.Table.from_batches(rest)
            anchor, piece = table["anchor"].to_numpy(), table["piece"].to_numpy()
            cut = int(np.argmax((anchor == anchor[-1]) & (piece == piece[-1])))
            if cut:
                yield from solve(table.slice(0, cut))
                rest = table.slice(cut).combine_chunks().to_batches()
    if rest:
        yield from solve(pa.Table.from_batches(rest))


def _drop(batches):
    """Texts without their spans, and the counts."""
    for batch in batches:
        names = batch.schema.names
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column(names.index("__text")).cast(pa.binary()).to_pylist(),
                               batch.column(names.index("__spans")).to_pylist()):
            if spans and spans[0]["last"] == 0:
                spans = [{"first": 0, "last": len(text)}]
            parts, at, gone, n = [], 0, 0, 0
            for span in sorted(spans or [], key=lambda s: s["first"]):
                if span["first"] > at or not n:
                    parts.append(text[at : span["first"]])
                    gone += span["last"] - span["first"]
                    at, n = span["last"], n + 1
                elif span["last"] > at:
                    gone += span["last"] - at
                    at = span["last"]
            parts.append((text or b"")[at:])
            kept.append(b"".join(parts))
            removed.append(gone)
            runs.append(n)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=[*names[:-2], "kept_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere
    else, in the same text or another.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_bytes``, one row for each row of ``docs``. Texts are judged as they came in, so
    all copies go, the first one too. A null text is empty.

    Texts that occur more than once go whole, if they are long enough; the rest is searched
    with one copy of each. Equal strings share an anchor at the same offset, so only the
    surroundings of anchors are compared, and only where enough of them is repeated. An anchor
    with very many places is divided over several suffix arrays; strings that lie in more than
    one of them are found in further arrays, dealt by what neighbouring strings have in common.
    """
    prepare(docs.sparkSession)
    gram = min(GRAM, length // 4)
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("text_key", F.unhex(F.md5(F.col("text").cast("binary")))).withColumn(
        "long", F.octet_length("text") >= length)
    # One row stands for all copies of a text; its id and a number set it apart from the others.
    copied = written(source.where("long").groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("one")).where("copies > 1"), "copied-texts")
    single = join_few(source.where("long").select("doc_id", "text_key", "text"), copied, {"text_key": "text_key"})
    single = single.where(F.col("copies").isNull() | F.col("doc_id").eqNullSafe(F.col("one")))
    found = written(single.select("text_key", "text").mapInArrow(
        lambda b: _find_anchors(b, length, gram), "text_key binary, place bigint, left bigint, right bigint"), "anchors")

    halves = found.select(F.explode(F.array("left", "right")).alias("half")).where("half != 0")
    repeated = written(halves.groupBy("half").count().where("count > 1").select("half"), "repeated-anchors")
    near = with_hint(with_hint(found, repeated, {"left": "half"}).withColumnRenamed("__may", "__left"), repeated, {"right": "half"})
    near = near.where("(__left and left != 0) or (__may and right != 0)").select("text_key", "place", F.explode(F.array("left", "right")).alias("half"))
    places = written(near.join(repeated, "half", "left_semi").groupBy("text_key").agg(
        F.array_sort(F.collect_set("place")).alias("places")), "places")

    texts = join_few(single.select("text_key", "text"), places, {"text_key": "text_key"}).where("places is not null")
    contexts = texts.dropDuplicates(["text_key"]).select("text_key", "text", "places").mapInArrow(
        lambda b: _cut_contexts(b, length, gram),
        "text_key binary, anchor bigint, offset bigint, places array<bigint>, context binary")
    dealt = deal(written(contexts, "contexts"), BATCH)
    matches = _search(dealt, length, gram, _part(length, gram))
    spans = matches.where("context is null").select("text_key", "first", "last")
    if not matches.where("context is not null").isEmpty():
        spans = spans.unionByName(repeated_across(matches, length, gram))
    spans = spans.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    # All of a text goes that occurs more than once; 0 stands for its end.
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("first"), F.lit(0).cast("bigint").alias("last")))
    known = written(copied.select("text_key", whole.alias("spans")).unionByName(
        spans.join(copied, "text_key", "left_anti")), "repeated-spans")
    marked = join_few(source.select("doc_id", "text_key", "text"), known, {"text_key": "text_key"}).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.col("text").alias("__text"), F.col("spans").alias("__spans"))
    return marked.mapInArrow(_drop, "doc_id bigint, n_bytes bigint, kept_bytes binary, n_removed bigint, n_spans bigint")
