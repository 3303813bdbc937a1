"""Nearest neighbours, proximity clusters and nearby weather on built locations."""

import math
import random

from obsflow.operators.geo import merge_nearby_locations, nearest_locations, weather_at
from tests.builders import curated_frame, curated_row, ts


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def _places():
    # Made-up places: scattered points, a dense metro, a crowded spot, a chain, invalid rows.
    rnd = random.Random(3)
    rows = []
    i = 0
    for _ in range(60):  # scattered places
        i += 1
        rows.append((i, f"p{i}", rnd.uniform(-80, 80), rnd.uniform(-179, 179)))
    for _ in range(40):  # a dense metro
        i += 1
        rows.append((i, "metro", 21.5 + rnd.uniform(-0.05, 0.05), 80.4 + rnd.uniform(-0.05, 0.05)))
    for _ in range(8):  # many places on one spot
        i += 1
        rows.append((i, "same", 10.0, 10.0))
    for k in range(6):  # a chain of hops 1.5 km apart
        i += 1
        rows.append((i, "chain", 40.0 + k * 1.5 / 111.2, 0.0))
    for _ in range(150):  # a crowd of distinct spots within a few kilometres
        i += 1
        rows.append((i, "crowd", -33.9 + rnd.uniform(-0.03, 0.03), 18.4 + rnd.uniform(-0.03, 0.03)))
    for _ in range(30):  # sparse places near the crowd, some just over 2 km apart
        i += 1
        rows.append((i, "fringe", -33.9 + rnd.uniform(-0.2, 0.2), 18.4 + rnd.uniform(-0.2, 0.2)))
    rows += [(900, None, None, 5.0), (901, "bad", 95.0, 5.0), (902, "edge", 0.0, 180.0)]
    return rows


def _valid(rows):
    return [r for r in rows if r[2] is not None and r[3] is not None and -90 <= r[2] <= 90 and -180 <= r[3] <= 180]


def test_nearest_matches_brute_force(spark):
    rows = _places()
    df = spark.createDataFrame(rows, "location_id long, city string, latitude double, longitude double")
    got = {(r.location_id, r.rank): (r.neighbour_id, r.distance_km) for r in nearest_locations(df).collect()}
    valid = _valid(rows)
    want = {}
    for a in valid:
        order = sorted((_hav(a[2:], b[2:]), b[0]) for b in valid if b[0] != a[0])[:5]
        for rank, (d, nid) in enumerate(order, 1):
            want[(a[0], rank)] = (nid, d)
    assert set(got) == set(want)
    for key, (nid, d) in want.items():
        assert got[key][0] == nid
        assert abs(got[key][1] - d) < 1e-6


def test_clusters_follow_chains(spark):
    rows = _places()
    df = spark.createDataFrame(rows, "location_id long, city string, latitude double, longitude double")
    got = {r.location_id: (r.cluster_id, r.cluster_size, r.labels) for r in merge_nearby_locations(df).collect()}
    valid = _valid(rows)
    parent = {r[0]: r[0] for r in valid}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in valid:
        for b in valid:
            if a[0] < b[0] and _hav(a[2:], b[2:]) <= 2.0:
                parent[find(a[0])] = find(b[0])
    comps = {}
    for r in valid:
        comps.setdefault(find(r[0]), []).append(r)
    want = {}
    for members in comps.values():
        cid = min(m[0] for m in members)
        labels = len({m[1] for m in members if m[1] is not None})
        for m in members:
            want[m[0]] = (cid, len(members), labels)
    assert got == want
    chain = [r[0] for r in rows if r[1] == "chain"]
    assert len({got[c][0] for c in chain}) == 1


def test_weather_at_takes_the_nearest_point_with_a_recent_reading(spark):
    near, far = {"latitude": 10.0, "longitude": 20.05}, {"latitude": 10.0, "longitude": 20.2}
    west = {"latitude": 10.0, "longitude": 19.95}
    curated = curated_frame(spark, [
        curated_row("A", "2024-01-01T03:00:00", 1.0, 40, **near), curated_row("A", "2024-01-01T05:00:00", 2.0, None, **near),
        curated_row("A", "2024-01-01T05:00:00", 41.0, 50, **(near | {"temperature_unit": "°F"})),
        curated_row("A", "2024-01-01T05:30:00", None, 60, **near), curated_row("A", "2024-01-01T05:40:00", 9.0, **(near | {"temperature_unit": None})),
        curated_row("B", "2024-01-01T08:00:00", 3.0, 70, **far), curated_row("B", None, 8.0, **near),
        curated_row("C", "2024-01-02T00:00:00", 4.0, **west), curated_row("C", "2024-01-02T00:00:00", 5.0, **near)])
    asked = [(1, 10.0, 20.0, ts("2024-01-01T06:00:00"), "x"), (1, 10.0, 20.0, ts("2024-01-01T06:00:00"), "x"),
             (2, 10.0, 20.0, ts("2024-01-01T08:00:00"), None), (3, 10.0, 20.0, ts("2024-01-01T04:59:59"), None),
             (4, 10.0, 20.0, ts("2024-01-01T02:59:59"), None), (5, None, 20.0, ts("2024-01-01T06:00:00"), None),
             (6, 10.0, 20.0, None, None), (7, 50.0, 20.0, ts("2024-01-01T06:00:00"), None), (8, 10.0, 20.0, ts("2024-01-02T00:00:00"), None)]
    asked = spark.createDataFrame(asked, "id int, latitude double, longitude double, event_time timestamp, `a.b` string")
    got = sorted((r["id"], r["a.b"], str(r["weather_time"])[11:16], r["temperature"], r["humidity"])
                 for r in weather_at(asked, curated).collect())
    none = ("", None, None)
    wanted = [(1, "x", "05:00", 3.5, 50.0)] * 2 + [(2, None, "08:00", 3.0, 70.0), (3, None, "03:00", 1.0, 40.0)]
    wanted += [(i, None, *none) for i in (4, 5, 6, 7)] + [(8, None, "00:00", 4.0, None)]
    assert got == wanted


def _shuffled_rows(node) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_rows(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    below = node.children()
    return own + sum(_shuffled_rows(below.apply(i)) for i in range(below.size()))


def test_asked_rows_are_not_shuffled_for_each_point_near_them(spark):
    points, asks = 30, 200
    readings = curated_frame(spark, [
        curated_row("Alder", "2024-01-01T06:00:00", float(i), latitude=10 + i / 1000, longitude=70.0) for i in range(points)])
    asked = spark.range(asks).selectExpr("id", "10D AS latitude", "70D AS longitude", "timestamp'2024-01-01 05:00:00' + make_interval(0, 0, 0, 0, 0, id) AS event_time")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)  # as if no side of a join were small
    try:
        found = weather_at(asked, readings)
        rows = found.collect()
    finally:
        spark.conf.set(key, before)
    assert {r.id: r.temperature for r in rows} == {i: 0.0 if i >= 60 else None for i in range(asks)}
    assert _shuffled_rows(found._jdf.queryExecution().executedPlan()) < asks * points


def test_repeated_and_incomplete_rows_keep_their_number(spark):
    readings = curated_frame(spark, [
        curated_row("Alder", "2024-01-01T06:00:00", 1.0, latitude=10.0, longitude=70.0),
        curated_row("Alder", "2024-01-01T06:00:00", 2.0, latitude=10.0, longitude=70.0),
        curated_row("Birch", "2024-01-01T08:00:00", 7.0, latitude=10.1, longitude=70.0),
        curated_row("Cedar", None, 9.0, latitude=10.0, longitude=70.0), curated_row("Cedar", "2024-01-01T06:00:00", 9.0, latitude=None)])
    at = [ts(f"2024-01-01T{hour}:00:00") for hour in ("08", "09", "12")]
    asked = spark.createDataFrame(
        [(1, 10.0, 70.0, at[0]), (1, 10.0, 70.0, at[0]), (2, 10.0, 70.0, at[1]), (3, 10.0, 70.0, at[2]), (4, None, 70.0, at[0]), (5, 10.0, 70.0, None)],
        "id int, latitude double, longitude double, event_time timestamp")
    found = sorted((r.id, r.temperature) for r in weather_at(asked, readings).where("temperature is not null").collect())
    assert found == [(1, 1.5), (1, 1.5), (2, 7.0)]
    assert weather_at(asked, readings).count() == 6 and weather_at(asked.limit(0), readings).isEmpty()
    assert weather_at(asked, readings.limit(0)).where("temperature is null").count() == 6
