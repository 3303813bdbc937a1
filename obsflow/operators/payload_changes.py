"""When the service's answers first brought a new field, or a new kind of value, at any depth."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.parsing import is_json_object
from obsflow.session import configure


def _paths(body: str) -> list[tuple[str, str]]:
    """Every (path, kind of value) in a JSON object, each once."""
    found, waiting = set(), [("", json.loads(body))]
    while waiting:
        path, value = waiting.pop()
        kind = ("null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str)
                else "object" if isinstance(value, dict) else "array" if isinstance(value, list) else "number")
        if path:
            found.add((path, kind))
        if kind == "object":
            waiting += [(f"{path}.{name}" if path else name, item) for name, item in value.items()]
        elif kind == "array":
            waiting += [(f"{path}[]", item) for item in value]
    return sorted(found)


def payload_changes(responses: DataFrame) -> DataFrame:
    """One row for each (path, kind of value) that occurs in a later run but not in the first.

    Bodies are those of distinct attempts with status 200 and a JSON object. A ``path`` is the
    field names from the top down, joined by dots; an array's items have its path and ``[]``.
    ``run_id`` is the first run with the pair, ``example_id`` its smallest response, ``bodies``
    counts those of all runs. ``change`` is ``new_field`` if no earlier run had the path, else
    ``new_kind``, and ``known_kinds`` lists the kinds it had by then.

    Most bodies of a run have one of few shapes. Spark tells the shapes apart, and one body of
    each is taken apart to its fields. Spark's shape of an array leaves out what kinds its
    items have if they differ, so bodies with arrays count as shapes of their own.
    """
    configure(responses.sparkSession)
    ok = responses.where((F.col("status") == 200) & is_json_object("body"))
    shape = F.schema_of_variant(F.parse_json("body"))
    # Numbers differ by their digits: 4.5 and 10.25 have different decimal types.
    alike = F.regexp_replace(shape, r"(?<=[<:] ?)(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\s?\d+\))", "NUMBER")
    own = F.when(shape.contains("ARRAY<"), F.col("response_id"))
    attempts = ok.select("response_id", "run_id", F.xxhash64(alike, own).alias("shape")).distinct()
    shapes = attempts.groupBy("run_id", "shape").agg(F.count(F.lit(1)).alias("n"), F.min("response_id").alias("response_id"))

    examples = ok.select("response_id", "body").join(shapes, "response_id").dropDuplicates(["response_id"])
    split = F.udf(_paths, "array<struct<path:string,kind:string>>", useArrow=True)
    pairs = examples.select("run_id", "n", "response_id", F.inline(split("body")))
    runs = pairs.groupBy("path", "kind", "run_id").agg(F.sum("n").alias("n"), F.min("response_id").alias("example_id"))
    kinds = runs.groupBy("path", "kind").agg(F.min(F.struct("run_id", "example_id")).alias("first"), F.sum("n").alias("bodies"))
    paths = kinds.groupBy("path").agg(F.collect_list(F.struct("kind", "first", "bodies")).alias("kinds"))
    baseline = ok.select(F.min("run_id")).scalar()
    rows = paths.select("path", "kinds", F.explode("kinds").alias("k")).where(F.col("k.first.run_id") > baseline)
    earlier = F.filter("kinds", lambda x: x["first"]["run_id"] < F.col("k.first.run_id"))
    known = F.array_sort(F.transform(earlier, lambda x: x["kind"]))
    return rows.select(
        "path", "k.kind", "k.first.run_id", F.when(F.size(earlier) == 0, "new_field").otherwise("new_kind").alias("change"),
        known.alias("known_kinds"), "k.bodies", "k.first.example_id")
