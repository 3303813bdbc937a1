"""Changes in what responses hold, against a walk through every body. All bodies are made up."""

import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

from obsflow.operators.payload_changes import payload_changes
from obsflow.plans import reports
from tests.builders import body, responses_frame

AT = "2024-10-30T13:00:00"


def kinds(value, path=""):
    if path:
        yield path, {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    for name, item in value.items() if isinstance(value, dict) else ():
        yield from kinds(item, f"{path}.{name}".lstrip("."))
    for item in value if isinstance(value, list) else ():
        yield from kinds(item, f"{path}[]")


def expected(rows):
    seen, runs = defaultdict(set), set()
    for r in {r.response_id: r for r in rows}.values():
        try:
            found = json.loads(r.body or "")
        except ValueError:
            continue
        if r.status == 200 and isinstance(found, dict):
            runs.add(r.run_id)
            for pair in kinds(found):
                seen[pair].add((r.run_id, r.response_id))
    for (path, kind), at in seen.items():
        run, example = min(at)
        known = sorted(k for (p, k), other in seen.items() if p == path and min(other)[0] < run)
        if run > min(runs):
            yield path, kind, run, "new_kind" if known else "new_field", known, len(at), example


def test_new_fields_and_kinds_at_every_depth(spark):
    texts = [
        (1, body(tags=["a"])), (1, body()), (2, body(tags=["a", 1, None, [True]])), (2, body(current={"temperature_2m": "n/a", "gusts": {"max": 3}})),
        (3, body(current={"temperature_2m": None, "gusts": {"max": 3.25}})), (3, body(current={"gusts": {"max": 10}})), (3, body(**{"a.b": 1.5, "é": {}})),
        (2, "[1]"), (2, '{"cut": '), (4, None), (4, body()[:-1] + ', "elevation": "7", "elevation": false}')]
    df = responses_frame(spark, [(i, 1, None, 200, text, None, AT) for i, (_, text) in enumerate(texts)] + [(99, 1, "x", 500, body(new=1), None, AT)])
    run = F.element_at(F.array(*[F.lit(r) for r, _ in texts]), F.least(F.col("response_id") + 1, F.lit(len(texts))).cast("int"))
    df = df.withColumn("run_id", run.cast("bigint"))
    got = payload_changes(df.unionByName(df.where("response_id < 5"))).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(df.collect())))
    assert ("current.gusts.max", "number", 2, "new_field") in {tuple(r)[:4] for r in got}
    assert payload_changes(df.where("false")).count() == 0


def test_changes_in_landed_responses(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        got = reports.run_payload_changes(spark, root).collect()
        want = expected(spark.read.parquet(f"{root}/responses.parquet").collect())
        assert got and sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
