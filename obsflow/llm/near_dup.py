"""MinHash near-duplicates: an inverted join over signature coordinates, confirmed on full sets."""

from __future__ import annotations

import hashlib
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.frames import join_few, map_text, prepare, with_hint, written
from obsflow.llm.words import mix, window_hashes, word_hashes
from obsflow.operators.geo import connected_components

SHINGLE = 5
COORDINATES = 64
# Documents are posted under so many pairs of coordinates that two of the wanted similarity
# miss all of them with a probability under this.
MISSED_POSTS = 1e-8
# Pairs that collide in few coordinates are dropped; one of the wanted similarity with a
# probability under this.
MISSED_COLLISIONS = 5e-7
# Posting lists are compared in blocks of this many documents.
BLOCK = 1000

_FACTORS = (mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SIGNED = {"n_shingles": "bigint", "set_key": "binary", "signature": "binary", "posts": "array<bigint>"}


def posted_pairs(percent: int) -> int:
    """Pairs of coordinates that documents are posted under."""
    return ceil(log(MISSED_POSTS) / log(1 - (percent / 100) ** 2)) if percent < 100 else 1


def min_collisions(percent: int) -> int:
    """Colliding coordinates from which on a pair is compared in full."""
    s, missed = percent / 100, 0.0
    for n in range(COORDINATES):
        missed += comb(COORDINATES, n) * s**n * (1 - s) ** (COORDINATES - n)
        if missed >= MISSED_COLLISIONS:
            return n
    return COORDINATES


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, A-Z taken as a-z; a shorter
    text is one shingle, a text without words has none."""
    return np.unique(window_hashes(word_hashes((text or b"").lower()), SHINGLE))


def sign(text: bytes | None, posted: int):
    """Set size, a key of the whole set, one byte of each signature coordinate, and the
    values of the posted coordinate pairs."""
    found = shingles(text)
    if not len(found):
        return 0, None, None, None
    short = (found >> np.uint64(32)).astype(np.uint32)
    low = mix(np.array([(short * factor).min() for factor in _FACTORS]).astype(np.uint64) + np.uint64(1))
    pairs = mix(low[0 : 2 * posted : 2] * np.uint64(3) + low[1 : 2 * posted : 2] + np.arange(posted, dtype=np.uint64))
    return (len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
            (low >> np.uint64(56)).astype(np.uint8).tobytes(), pairs.view(np.int64).tolist())


class Forest:
    """Sets of linked members of one group."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: int, b: int) -> bool:
        """Join two members' sets; False if they are one already."""
        a, b = self.root[a], self.root[b]
        if a == b:
            return False
        self.root[self.root == b] = a
        return True


def _groups(batches, key_columns: int):
    """Rows of each run of equal leading columns in sorted batches, as one table a group;
    groups of one row are skipped."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch.column(i)) for i in range(key_columns)])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
        first = True
        for a, b in zip(edges, edges[1:]):
            if first and rest:
                last = rest[-1]
                if any(last.column(i)[last.num_rows - 1].as_py() != batch.column(i)[0].as_py() for i in range(key_columns)):
                    if sum(r.num_rows for r in rest) > 1:
                        yield pa.Table.from_batches(rest).combine_chunks()
                    rest = []
            first = False
            if b == batch.num_rows:
                rest.append(batch.slice(a, b - a))
            elif rest:
                yield pa.Table.from_batches([*rest, batch.slice(a, b - a)]).combine_chunks()
                rest = []
            elif b - a > 1:
                yield pa.Table.from_batches([batch.slice(a, b - a)])
    if sum(r.num_rows for r in rest) > 1:
        yield pa.Table.from_batches(rest).combine_chunks()


def _collisions(batches, percent: int):
    """For each posting list, the sets of documents that hang together by pairs with enough
    colliding coordinates and possible sizes. Equal sets from different lists get one key."""
    enough = min_collisions(percent)
    for group in _groups(batches, 3):
        node = group["node"].to_numpy()
        node, first = np.unique(node, return_index=True)
        if len(node) < 2:
            continue
        size = group["n_shingles"].to_numpy()[first]
        signature = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(-1, COORDINATES)[first]
        forest = Forest(len(node))
        for i in range(len(node) - 1):
            near = np.flatnonzero((100 * np.minimum(size[i], size[i + 1 :]) >= percent * np.maximum(size[i], size[i + 1 :]))
                                  & (forest.root[i + 1 :] != forest.root[i])) + i + 1
            if len(near):
                for j in near[(signature[near] == signature[i]).sum(1) >= enough]:
                    forest.join(i, j)
        keys, members = [], []
        for root in np.unique(forest.root):
            inside = node[forest.root == root]
            if len(inside) > 1:
                keys += [int.from_bytes(hashlib.blake2b(inside.tobytes(), digest_size=8).digest(), "little", signed=True)] * len(inside)
                members.append(inside)
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(np.concatenate(members))], names=["cluster", "node"])


def _confirm(batches, percent: int):
    """Links that join each cluster's documents of the wanted similarity: every pair not yet
    joined is compared on its full sets."""
    for group in _groups(batches, 1):
        node = group["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        size = np.array([len(s) for s in sets])
        ends = np.cumsum(size)
        values, ids = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.zeros(len(values), np.int64)
        forest, links = Forest(len(node)), []
        for i in range(len(node) - 1):
            apart = forest.root[i + 1 :] != forest.root[i]
            if not apart.any():
                continue
            mine = ids[ends[i] - size[i] : ends[i]]
            own[mine] = 1
            both = np.add.reduceat(own[ids[ends[i] :]], ends[i:-1] - ends[i])
            own[mine] = 0
            for j in np.flatnonzero(apart & (100 * both >= percent * (size[i] + size[i + 1 :] - both))) + i + 1:
                if forest.join(i, j):
                    links.append((int(node[i]), int(node[j])))
        if links:
            u, v = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100
    between their sets of distinct five-word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to)
    and ``kept`` (whether that is the row's own id), one row for each row of ``docs``. A
    document without words is linked with nothing and kept. Rows with a null id take part as
    copies of others; alone, their ``component_id`` is null and they are kept.

    Equal sets are first reduced to one. Each set is posted under pairs of its coordinates'
    values; in every posting list, collisions over all coordinates select the documents whose
    full sets are then compared. Lists of more than ``BLOCK`` documents are compared block by
    block, in tasks of their own. Only links that join two groups leave a task.
    """
    if not 0 < percent <= 100 or 2 * posted_pairs(percent) > COORDINATES:
        raise ValueError(f"{COORDINATES} coordinates are too few to find similarities of {percent} percent")
    spark = prepare(docs.sparkSession)
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    posted = posted_pairs(percent)
    signed = written(map_text(source, "text", lambda: lambda value: sign(value, posted), SIGNED), "signatures")
    sets = written(signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.first("posts").alias("posts")), "shingle-sets")

    # Most lists hold one document; those are told apart before signatures are shuffled.
    lists = written(sets.select(F.posexplode("posts").alias("coordinate", "value")).groupBy("coordinate", "value").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1"), "posting-lists")
    key = ["coordinate", "value"]
    posts = sets.select("node", "n_shingles", "signature", F.posexplode("posts").alias("coordinate", "value"))
    posts = with_hint(posts, lists, {c: c for c in key}).where("__may").drop("__may")
    large = lists.where(F.col("n") > BLOCK).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda b: F.least(b, own) * F.col("blocks") + F.greatest(b, own))
    dealt = join_few(posts, large, {c: c for c in key}).withColumn(
        "cell", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(cells))
    ).select("coordinate", "value", "cell", "node", "n_shingles", "signature")
    key.append("cell")
    clusters = written(dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        lambda batches: _collisions(batches, percent), "cluster bigint, node bigint").distinct(), "clusters")

    wanted = clusters.select("node").distinct().join(sets.select("node", "set_key"), "node").withColumn("wanted", F.lit(True))
    texts = join_few(source, wanted.select("node", "wanted"), {"doc_id": "node"}).where("wanted")
    full = map_text(texts.select("doc_id", "text"), "text", lambda: _full, {"set_key": "binary", "shingles": "binary"})
    full = full.join(wanted.select(F.col("node").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi").dropDuplicates(["doc_id"])
    members = clusters.join(full, F.col("node") == F.col("doc_id")).select("cluster", "node", "shingles")
    links = members.repartition("cluster").sortWithinPartitions("cluster", "node").mapInArrow(
        lambda batches: _confirm(batches, percent), "u bigint, v bigint").distinct()

    roots = connected_components(links, sets.select(F.col("node").alias("id"))).withColumnRenamed("id", "node")
    owner = sets.select("set_key", "node").join(roots, "node").select("set_key", "root")
    return signed.select("doc_id", "n_shingles", "set_key").join(owner, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.col("component_id").isNull()))


def _full(text: bytes | None):
    found = shingles(text)
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest(), found.tobytes()
