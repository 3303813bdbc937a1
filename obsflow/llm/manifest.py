"""Hash tree over a dataset: one root for all rows, a proof for each, and a version of the tree
for every row that changed.

The tree is persistent: a changed leaf gives a new version, for which only the leaf's ancestors
are copied; all other nodes are shared with the original. Leaves lie in aligned blocks of 256
(two levels of 16), and a version's path is copied in its block, then along the levels above,
whose nodes were computed the same way by earlier, smaller jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.frames import prepare, written
from obsflow.llm.ordering import in_order, spans, with_places

RUN = 16
BLOCK = RUN * RUN


def leaf_digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of a row's values: each ``-`` if null, else its length in
    UTF-8 bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _parents(nodes: Column) -> Column:
    last = F.floor((F.size(nodes) - 1) / RUN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: _digest(F.slice(nodes, i * RUN + 1, RUN)))


def _siblings(nodes: Column, i: Column) -> Column:
    """The rest of node ``i``'s run of up to 16, joined: what stands before it and after it."""
    start = i - i % RUN
    return F.struct(F.array_join(F.slice(nodes, start + 1, i - start), "").alias("before"),
                    F.array_join(F.slice(nodes, i + 2, start + RUN - 1 - i), "").alias("after"))


def _blocks(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Rows of (tree, place, total, node) gathered in aligned blocks, with the node above each."""
    rows = nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node", *kept))).alias("rows"))
    rows = rows.withColumn("nodes", F.col("rows.node"))
    rows = rows.withColumn("parents", F.when(F.col("total") > 1, _parents(F.col("nodes"))))
    top = F.when(F.col("total") == 1, F.get("nodes", F.lit(0))).when(
        F.col("total") <= RUN, F.get("parents", F.lit(0))).otherwise(_digest(F.col("parents")))
    return written(rows.withColumn("top", top), "tree-blocks")


def _roots(nodes: DataFrame, kept: list[str]) -> tuple[DataFrame, list[DataFrame]]:
    """(tree, node): each tree's root; and the blocks of all levels, lowest first."""
    levels = [_blocks(nodes, kept)]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > BLOCK:
        levels.append(_blocks(levels[-1].select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("top").alias("node")), []))
    return levels[-1].select("tree", F.col("top").alias("node")), levels


def _paths(levels: list[DataFrame], above: DataFrame, kept: list[str]) -> DataFrame:
    """Every lowest node with ``path``: its siblings, level by level. ``above`` holds a row for
    each tree: the path from its root on, and columns that all its nodes take over."""
    taken = [c for c in above.columns if c not in ("tree", "path")]
    paths = above.withColumn("block", F.lit(0).cast("bigint"))
    for height, blocks in reversed(list(enumerate(levels))):
        nodes = blocks.join(paths, ["tree", "block"]).select(
            "tree", "total", "nodes", "parents", "path", *taken, F.posexplode("rows").alias("i", "row"))
        low, high = _siblings(F.col("nodes"), F.col("i")), _siblings(F.col("parents"), F.floor(F.col("i") / RUN).cast("int"))
        own = F.when(F.col("total") == 1, F.slice(F.array(low), 1, 0)).when(F.col("total") <= RUN, F.array(low)).otherwise(F.array(low, high))
        paths = nodes.select("tree", F.col("row.place").alias("block"), F.concat(own, "path").alias("path"), *taken,
                             *[F.col(f"row.{c}") for c in (["node", *kept] if height == 0 else [])])
        if height:
            paths = written(paths, "tree-paths")
    return paths


def versions(rows: DataFrame, group: str, key: str, leaf: str, found: str) -> DataFrame:
    """The tree over all rows, and for each row the version of it that its present state gives.

    ``leaf`` is the recorded digest of a row and ``found`` that of its present state (see
    ``leaf_digest``). The rows of a ``group`` form a subtree in the order of ``key``; the
    subtrees' roots, in the order of the groups' UTF-8 bytes, form the tree on top. On each
    level every 16 consecutive nodes, the last of them fewer, give one node above, until one
    is left. Nulls come first in both orders, and rows with equal keys are ordered by their digests.

    Returns ``group``, ``key``, ``leaf``, ``found``, ``subroot``, ``root``, ``siblings`` (the
    digests that prove the row, joined in order), ``copied`` (the nodes that the row's version
    doesn't share with the tree, from the lowest to the root), ``version_root`` and ``verified``
    (whether that is ``root``). No rows give no rows.
    """
    prepare(rows.sparkSession)
    # Null becomes the empty string and sorts before all others, which get a first letter.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = written(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.col(found).alias("found"),
                                 F.col(group).alias("group")), "leaves")
    leaves = in_order(leaves, ["tree", "key", "node", "found"], "leaves-in-order")
    kept = ["group", "key", "found"]
    subroots, levels = _roots(with_places(leaves, spans(leaves, ["tree"]), ["tree"]), kept)

    tops = in_order(subroots.withColumnsRenamed({"tree": "name", "node": "subroot"}).withColumn("tree", F.lit("")), ["tree", "name"], "subroots")
    tops = with_places(tops, spans(tops, ["tree"]), ["tree"]).withColumn("node", F.col("subroot"))
    roots, top_levels = _roots(tops, ["name"])
    start = roots.select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.col("node").alias("root"))
    above = written(_paths(top_levels, start, ["name"]).select(F.col("name").alias("tree"), "path", F.col("node").alias("subroot"), "root"), "subtrees")

    copied = F.aggregate("path", F.array("found"), lambda nodes, p: F.concat(
        nodes, F.array(F.sha2(F.concat(p["before"], F.element_at(nodes, -1), p["after"]), 256))))
    proof = F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), "")
    result = _paths(levels, above, kept).withColumn("versions", copied).withColumn("version_root", F.element_at("versions", -1))
    return result.select(
        F.col("group").alias(group), F.col("key").alias(key), F.col("node").alias("leaf"), "found", "subroot", "root",
        proof.alias("siblings"), F.slice("versions", F.lit(2), F.size("versions")).alias("copied"), "version_root",
        (F.col("version_root") == F.col("root")).alias("verified"))
