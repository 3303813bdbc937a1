"""The dataset's hash tree against one built by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from obsflow.llm import manifest

SCHEMA = "id bigint, part string, text string, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree, i):
    for nodes in tree[:-1]:
        start = i - i % 16
        yield "".join(nodes[start:i]), "".join(nodes[i + 1 : start + 16])
        i //= 16


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def expected(rows):
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    ordered = [sorted((r for r in rows if r[1] == p), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for p in parts]
    trees = [levels([leaf(r) for r in members]) for members in ordered]
    top = levels([tree[-1][0] for tree in trees])
    for k, members in enumerate(ordered):
        for i, row in enumerate(members):
            path = [*siblings(trees[k], i), *siblings(top, k)]
            copied, node = [], leaf((row[0], row[1], row[2] and row[2].replace("X", "x")))
            for before, after in path:
                node = digest(before + node + after)
                copied.append(node)
            root = top[-1][0]
            yield row[0], leaf(row), trees[k][-1][0], root, "".join(a + b for a, b in path), copied, node == root


@pytest.mark.parametrize("sizes", [{"a": 300, "b": 17, None: 16, "é": 1, "": 2}, {"only": 5}, {f"p{i}": 1 for i in range(5, 25)}])
def test_versions_equal_a_tree_built_by_hand(spark, sizes):
    rows = [(i, part, f"text {i} X" if len(str(part)) % 2 == i % 2 else f"é{i}", "own") for part, n in sizes.items() for i in range(n)]
    rows += [(None, next(iter(sizes)), None, "own")] * 2  # repeated rows without id and text
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    values = lambda text: manifest.leaf_digest(F.col("id"), F.col("part"), text)
    df = df.withColumns({"leaf": values(F.col("text")), "found": values(F.translate("text", "X", "x"))})
    result = manifest.versions(df, "part", "id", "leaf", "found").select(
        "id", "leaf", "subroot", "root", "siblings", "copied", "verified").collect()
    assert sorted(map(repr, map(tuple, result))) == sorted(map(repr, expected(rows)))
    assert any(not r.verified for r in result) and any(r.verified for r in result)


def test_single_row_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id int, part string, leaf string").withColumn("found", F.lit("c"))
    row = manifest.versions(df, "part", "id", "leaf", "found").first()
    assert (row.subroot, row.root, row.siblings, row.copied, row.version_root, row.verified) == ("b", "b", "", [], "c", False)
    assert manifest.versions(df.where("id > 1"), "part", "id", "leaf", "found").count() == 0
