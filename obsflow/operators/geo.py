"""Spatial operators over the location list: exact k nearest neighbours and clusters of
places within a distance of each other.

Neither operator compares all pairs of places. Places are placed on the unit sphere
(x, y, z) and bucketed into cubic grid cells; a place only meets places of the 27
cells around its own. Straight-line (chord) distance grows with great-circle
distance, so a grid of cell size ``h`` finds every place within chord ``h``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from obsflow.functions.rounding import stable_mean
from obsflow.operators.few_matches import with_hint, written
from obsflow.operators.summarise import to_celsius
from obsflow.session import shared_dir
from obsflow.sources.locations import valid_coordinates
from obsflow.sources.tables import quoted

OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def _cells(df: DataFrame, h: float, prefix: str = "c") -> DataFrame:
    return df.withColumns({
        f"{prefix}x": F.floor(F.col("x") / h).cast("long"),
        f"{prefix}y": F.floor(F.col("y") / h).cast("long"),
        f"{prefix}z": F.floor(F.col("z") / h).cast("long"),
    })


def _neighbour_cells(df: DataFrame) -> DataFrame:
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in OFFSETS])
    return df.withColumn("o", F.explode(offs)).withColumns({
        "nx": F.col("cx") + F.col("o.a"), "ny": F.col("cy") + F.col("o.b"), "nz": F.col("cz") + F.col("o.c"),
    }).drop("o")


def _with_xyz(df: DataFrame) -> DataFrame:
    x, y, z = unit_vector("latitude", "longitude")
    return df.withColumns({"x": x, "y": y, "z": z})


def _chord(a: str, b: str):
    return F.sqrt(
        F.pow(F.col(f"{a}x") - F.col(f"{b}x"), 2) + F.pow(F.col(f"{a}y") - F.col(f"{b}y"), 2)
        + F.pow(F.col(f"{a}z") - F.col(f"{b}z"), 2)
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """Stored once, so that generated numbers are the same in each use."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def nearest_locations(locations: DataFrame, k: int = 5, start_cell: float = 2.0 ** -14, growth: int = 4) -> DataFrame:
    """For each valid location, its ``k`` nearest other valid locations (haversine, ties by id).

    Places with identical coordinates are collapsed first (each coordinate keeps its
    ``k + 1`` smallest ids), so a crowd on one spot costs no pairs. Every coordinate is
    then bucketed into grid cells at each of a few sizes ``h`` (``start_cell`` times
    powers of ``growth``). Per-cell place counts give each coordinate the first size at
    which its own cell holds enough places; those lie within ``sqrt(3) * h`` of it, so
    at the next size (``growth * h``) the 27 cells around it contain every place that
    can be among its nearest. One join at that size per coordinate finds them; no
    coordinate is compared with places far away, and there are no iterations.
    """
    pts = locations.where(valid_coordinates()).select("location_id", "latitude", "longitude")
    # The k + 1 smallest ids of each coordinate, in two bounded steps: per (coordinate,
    # salt) slice, then over the at most 256 * (k + 1) survivors of a coordinate.
    spot = ["latitude", "longitude"]
    salted = pts.withColumn("salt", F.pmod(F.xxhash64("location_id"), F.lit(256)))
    first = salted.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*spot, "salt").orderBy("location_id"))
    ).where(F.col("pos") <= k + 1)
    smallest = first.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*spot).orderBy("location_id"))
    ).where(F.col("pos") <= k + 1).groupBy(*spot).agg(F.array_sort(F.collect_list("location_id")).alias("ids"))
    coords = pts.groupBy(*spot).agg(F.count(F.lit(1)).alias("members")).join(smallest, spot)
    coords = _checkpointed(_with_xyz(coords).withColumn("cid", F.monotonically_increasing_id()))
    total = coords.agg(F.sum("members")).first()[0] or 0
    want_total = min(k, max(total - 1, 0))
    sizes = [start_cell]
    while sizes[-1] < 2.0:
        sizes.append(sizes[-1] * growth)
    top = len(sizes) - 1
    size_of = F.element_at(F.array(*[F.lit(h) for h in sizes]), F.col("qlevel") + 1)
    level_cells = F.array(*[
        F.struct(F.lit(i).alias("level"), F.floor(F.col("x") / h).cast("long").alias("cx"),
                 F.floor(F.col("y") / h).cast("long").alias("cy"), F.floor(F.col("z") / h).cast("long").alias("cz"))
        for i, h in enumerate(sizes)
    ])
    placed = coords.select(
        "cid", "x", "y", "z", "latitude", "longitude", "members", "ids", F.explode(level_cells).alias("c")
    ).select("*", "c.level", "c.cx", "c.cy", "c.cz").drop("c")
    counts = placed.groupBy("level", "cx", "cy", "cz").agg(F.sum("members").alias("in_cell"))
    need = F.greatest(F.lit(want_total) - (F.col("members") - 1), F.lit(0))
    own = placed.join(counts, ["level", "cx", "cy", "cz"]).withColumn("need", need)
    # First size at which the own cell holds the coordinate and ``need`` other places.
    search = own.where(F.col("need") > 0).groupBy("cid", "need").agg(
        F.min(F.when(F.col("in_cell") - F.col("members") >= F.col("need"), F.col("level"))).alias("enough")
    ).select("cid", "need", F.least(F.coalesce(F.col("enough") + 1, F.lit(top)), F.lit(top)).alias("level"))
    q = placed.join(search, ["cid", "level"]).select(
        F.col("cid").alias("q"), "need", F.col("level").alias("qlevel"), F.col("x").alias("qx"), F.col("y").alias("qy"),
        F.col("z").alias("qz"), F.col("latitude").alias("qlat"), F.col("longitude").alias("qlon"), "cx", "cy", "cz",
    )
    q = _neighbour_cells(q).drop("cx", "cy", "cz")
    r = placed.select(
        F.col("cid").alias("r"), F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("z").alias("rz"),
        F.col("latitude").alias("rlat"), F.col("longitude").alias("rlon"), "ids", "level", "cx", "cy", "cz",
    )
    pairs = q.join(r, (q.qlevel == r.level) & (q.nx == r.cx) & (q.ny == r.cy) & (q.nz == r.cz)).where(
        F.col("q") != F.col("r")
    )
    in_reach = (_chord("q", "r") <= size_of) | (F.col("qlevel") == F.lit(top))
    cand = pairs.where(in_reach).select(
        "q", "need", F.explode(F.slice("ids", 1, k)).alias("nid"),
        haversine_km("qlat", "qlon", "rlat", "rlon").alias("d"),
    )
    wq = Window.partitionBy("q").orderBy("d", "nid")
    ext = cand.withColumn("pos", F.row_number().over(wq)).where(F.col("pos") <= F.col("need")).groupBy("q").agg(
        F.array_sort(F.collect_list(F.struct("d", "nid"))).alias("ext")
    )
    per_coord = coords.join(ext.withColumnRenamed("q", "cid"), "cid", "left")
    members = pts.join(per_coord.select("latitude", "longitude", "ids", "ext"), ["latitude", "longitude"])
    mates = F.transform(
        F.filter("ids", lambda i: i != F.col("location_id")),
        lambda i: F.struct(F.lit(0.0).alias("d"), i.alias("nid")),
    )
    near = F.slice(F.concat(mates, F.coalesce(F.col("ext"), F.array().cast("array<struct<d:double,nid:bigint>>"))), 1, k)
    out = members.select("location_id", F.posexplode(near).alias("p", "n"))
    return out.select(
        "location_id", (F.col("p") + 1).cast("int").alias("rank"),
        F.col("n.nid").alias("neighbour_id"), F.col("n.d").alias("distance_km"),
    )


def _chord_for_km(km: float) -> float:
    return 2.0 * math.sin(km / EARTH_RADIUS_KM / 2.0)


def proximity_links(locations: DataFrame, km: float, sub: int = 4) -> DataFrame:
    """Edges (u, v) whose connected components are those of "at most ``km`` apart".

    Places on one spot form a star around the spot's smallest id. Grid cells have a
    diagonal of exactly ``km`` (as a chord), so all spots of one cell are linked through
    the cell's smallest id without listing their pairs. Nearby cells are compared through
    their occupied sub-cells (``sub`` per axis, so at most ``sub ** 6`` sub-cell pairs per
    cell pair): if some pair of occupied sub-cells lies within ``km`` everywhere, the two
    cells are linked outright; only when none does are the spots of sub-cell pairs that
    may come within ``km`` compared one by one.
    """
    valid = locations.where(valid_coordinates()).select("location_id", "latitude", "longitude")
    reps = valid.groupBy("latitude", "longitude").agg(F.min("location_id").alias("rep"))
    same_spot = valid.join(reps, ["latitude", "longitude"]).where(F.col("location_id") != F.col("rep")).select(
        F.col("location_id").alias("u"), F.col("rep").alias("v")
    )
    reach_chord = _chord_for_km(km)
    h = reach_chord / math.sqrt(3.0) * (1 - 1e-12)
    step = h / sub
    pts = _with_xyz(reps.select(F.col("rep").alias("location_id"), "latitude", "longitude"))
    pts = pts.withColumns({
        "sx": F.floor(F.col("x") / step).cast("long"),
        "sy": F.floor(F.col("y") / step).cast("long"),
        "sz": F.floor(F.col("z") / step).cast("long"),
    }).withColumns({
        "cx": F.floor(F.col("sx") / sub).cast("long"),
        "cy": F.floor(F.col("sy") / sub).cast("long"),
        "cz": F.floor(F.col("sz") / sub).cast("long"),
    })
    pts = _checkpointed(pts)
    cell = ["cx", "cy", "cz"]
    roots = pts.groupBy(*cell).agg(F.min("location_id").alias("root"))
    stars = pts.join(roots, cell).where(F.col("location_id") != F.col("root")).select(
        F.col("location_id").alias("u"), F.col("root").alias("v")
    )
    occupied = pts.select(*cell, "sx", "sy", "sz").distinct()
    reach = int(math.ceil(reach_chord / h))
    offs = [(a, b, c) for a in range(-reach, reach + 1) for b in range(-reach, reach + 1) for c in range(-reach, reach + 1)
            if (a, b, c) > (0, 0, 0)]
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in offs])
    left = occupied.withColumn("o", F.explode(arr)).select(
        *[F.col(c).alias(f"l{c}") for c in ("cx", "cy", "cz", "sx", "sy", "sz")],
        (F.col("cx") + F.col("o.a")).alias("nx"), (F.col("cy") + F.col("o.b")).alias("ny"),
        (F.col("cz") + F.col("o.c")).alias("nz"),
    )
    right = occupied.select(*[F.col(c).alias(f"r{c}") for c in ("cx", "cy", "cz", "sx", "sy", "sz")])
    sub_pairs = left.join(
        right, (left.nx == right.rcx) & (left.ny == right.rcy) & (left.nz == right.rcz)
    )

    def gap(a, b):
        return F.greatest(F.abs(F.col(a) - F.col(b)) - 1, F.lit(0)) * F.lit(step)

    def span(a, b):
        return (F.abs(F.col(a) - F.col(b)) + 1) * F.lit(step)

    near2 = gap("lsx", "rsx") ** 2 + gap("lsy", "rsy") ** 2 + gap("lsz", "rsz") ** 2
    far2 = span("lsx", "rsx") ** 2 + span("lsy", "rsy") ** 2 + span("lsz", "rsz") ** 2
    sub_pairs = sub_pairs.withColumns({
        "certain": far2 <= F.lit((reach_chord * (1 - 1e-9)) ** 2),
        "possible": near2 <= F.lit((reach_chord * (1 + 1e-9)) ** 2),
    }).where("possible")
    pair_key = ["lcx", "lcy", "lcz", "rcx", "rcy", "rcz"]
    verdict = sub_pairs.groupBy(*pair_key).agg(F.max(F.col("certain").cast("int")).alias("linked"))
    l_roots = roots.select(*[F.col(c).alias(f"l{c}") for c in cell], F.col("root").alias("u"))
    r_roots = roots.select(*[F.col(c).alias(f"r{c}") for c in cell], F.col("root").alias("v"))
    linked_cells = verdict.where(F.col("linked") == 1).join(l_roots, ["lcx", "lcy", "lcz"]).join(
        r_roots, ["rcx", "rcy", "rcz"]
    ).select("u", "v")
    unsure = sub_pairs.join(verdict.where(F.col("linked") == 0).select(*pair_key), pair_key, "left_semi")
    lp = pts.select(F.col("location_id").alias("u"), F.col("latitude").alias("ulat"), F.col("longitude").alias("ulon"),
                    *[F.col(c).alias(f"l{c}") for c in ("sx", "sy", "sz")])
    rp = pts.select(F.col("location_id").alias("v"), F.col("latitude").alias("vlat"), F.col("longitude").alias("vlon"),
                    *[F.col(c).alias(f"r{c}") for c in ("sx", "sy", "sz")])
    checked = unsure.select("lsx", "lsy", "lsz", "rsx", "rsy", "rsz").join(lp, ["lsx", "lsy", "lsz"]).join(
        rp, ["rsx", "rsy", "rsz"]
    ).where(haversine_km("ulat", "ulon", "vlat", "vlon") <= km).select("u", "v")
    return same_spot.unionByName(stars).unionByName(linked_cells).unionByName(checked)


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest node id of each node's component (large-star / small-star rounds).

    ``edges`` has columns u, v (undirected); ``nodes`` has column ``id``. Rounds alternate
    until the edge set stops changing; each round is checkpointed to cut lineage.
    """
    e = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    e = _checkpointed(e.distinct())
    for _ in range(max_rounds):
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct()
        oriented = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        ms = oriented.groupBy("u").agg(F.min("v").alias("m"))
        small = oriented.join(ms, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            ms.select("u", F.col("m").alias("v"))
        )
        nxt = _checkpointed(
            small.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where(F.col("u") != F.col("v")).distinct()
        )
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components were not complete after {max_rounds} rounds")
    label = e.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("root"))
    return nodes.join(label, "id", "left").select("id", F.least(F.coalesce("root", F.col("id")), F.col("id")).alias("root"))


def neighbour_check(curated: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Each point's mean temperature (°C) in an hour against the median of the points at most
    ``radius_km`` away in the same hour, for every point and hour with such a neighbour.

    Readings are first reduced to one row per point and hour. Which points are neighbours is
    found once, through grid cells as wide as the radius, not for each hour anew. Points are
    those of the weather model's grid, so their number within the radius is bounded.
    """
    celsius = to_celsius(F.col("temperature"), F.col("temperature_unit"))
    hours = curated.where(valid_coordinates() & F.col("weather_time").isNotNull()).select(
        "latitude", "longitude", F.date_trunc("hour", "weather_time").alias("hour"), celsius.alias("celsius")
    ).where("celsius is not null").groupBy("latitude", "longitude", "hour").agg(
        # Ninths of a millionth hold converted °F values exactly.
        stable_mean("celsius", 9_000_000).alias("temperature"))
    hours = _checkpointed(hours)

    points = _cells(_with_xyz(hours.select("latitude", "longitude").distinct()), _chord_for_km(radius_km) * (1 + 1e-9))
    others = points.select(F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"),
                           F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("cz").alias("nz"))
    apart = (F.col("latitude") != F.col("other_latitude")) | (F.col("longitude") != F.col("other_longitude"))
    near = haversine_km("latitude", "longitude", "other_latitude", "other_longitude") <= radius_km
    links = _neighbour_cells(points).join(others, ["nx", "ny", "nz"]).where(apart & near).select(
        "latitude", "longitude", "other_latitude", "other_longitude")

    readings = hours.select(F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"),
                            "hour", F.col("temperature").alias("other"))
    around = links.join(readings, ["other_latitude", "other_longitude"]).groupBy("latitude", "longitude", "hour").agg(
        F.count(F.lit(1)).alias("neighbours"), F.median("other").alias("expected"))
    difference = F.col("temperature") - F.col("expected")
    return hours.join(around, ["latitude", "longitude", "hour"]).select(
        "latitude", "longitude", "hour", "temperature", "neighbours", "expected",
        F.when(F.abs(difference) < 1e-9, F.lit(0.0)).otherwise(difference).alias("difference"))


def weather_at(asked: DataFrame, curated: DataFrame, radius_km: float = 25.0, hours: int = 3) -> DataFrame:
    """The weather at given places and times: adds ``weather_time``, ``distance_km``, ``temperature``
    (°C) and ``humidity`` to each row of ``asked`` (``latitude``, ``longitude``, ``event_time`` and
    any other columns).

    They come from the nearest point within ``radius_km`` with a temperature less than ``hours``
    hours old at that time (ties: smaller latitude, then longitude), and are the means of its
    latest readings by then. They are NULL without such a point, a valid place or a time; no row
    of ``asked`` is lost or doubled.

    Places lie in grid cells as wide as the radius. Each distinct place and time meets, in its own
    span of ``hours`` and the one before, the readings of all points that are near a place of its
    cell; so it is shuffled by cell, not once for each point near it. Readings that no row asks for
    are left out before they are shuffled.
    """
    place, when, span = ["latitude", "longitude"], F.col("event_time"), hours * 3600
    point, cell = ["point_latitude", "point_longitude"], ["cx", "cy", "cz"]
    celsius = to_celsius(F.col("temperature"), F.col("temperature_unit"))
    usable = curated.where(valid_coordinates() & F.col("weather_time").isNotNull() & celsius.isNotNull())
    width = _chord_for_km(radius_km) * (1 + 1e-9)
    distance = haversine_km("latitude", "longitude", *point)

    distinct = asked.where(valid_coordinates() & when.isNotNull()).select(*place, "event_time").distinct()
    asks = _cells(_with_xyz(distinct), width).select(*place, "event_time", *cell)
    points = _cells(_with_xyz(usable.select(*place).distinct()), width, "n").select(
        F.col("latitude").alias("point_latitude"), F.col("longitude").alias("point_longitude"), "nx", "ny", "nz")
    near = _neighbour_cells(asks.select(*place, *cell).distinct()).join(points, ["nx", "ny", "nz"]).where(distance <= radius_km)
    near = written(near.select(*point, *cell).distinct(), "near-points")

    own = F.floor(F.unix_seconds("event_time") / span)
    asks = asks.withColumn("span", F.explode(F.array(own, own - 1)))
    wanted = asks.select(*cell, "span").distinct().join(near, cell).select(*point, "span")
    rows = usable.select(
        F.col("latitude").alias("point_latitude"), F.col("longitude").alias("point_longitude"),
        F.floor(F.unix_seconds("weather_time") / span).alias("span"), "weather_time", celsius.alias("celsius"), "humidity")
    readings = with_hint(rows, wanted, {c: c for c in [*point, "span"]}).where("__may").groupBy(*point, "span", "weather_time").agg(
        stable_mean("celsius", 9_000_000).alias("temperature"), stable_mean("humidity").alias("humidity")
    ).groupBy(*point, "span").agg(F.collect_list(F.struct("weather_time", "temperature", "humidity")).alias("readings"))
    met = asks.join(readings.join(near, point), [*cell, "span"]).withColumn("distance_km", distance).where(F.col("distance_km") <= radius_km)
    start = when - F.make_interval(hours=F.lit(hours))
    latest = F.array_max(F.filter("readings", lambda r: (r["weather_time"] <= when) & (r["weather_time"] > start)))
    order = F.struct("distance_km", "point_latitude", "point_longitude", -F.unix_micros("latest.weather_time"))
    found = met.withColumn("latest", latest).where("latest is not null").groupBy(*place, "event_time").agg(
        F.min_by(F.struct("distance_km", "latest"), order).alias("__found"))
    return asked.join(found, [*place, "event_time"], "left").select(
        *[asked[quoted(c)] for c in asked.columns], F.col("__found.latest.weather_time").alias("weather_time"),
        F.col("__found.distance_km").alias("distance_km"), F.col("__found.latest.temperature").alias("temperature"),
        F.col("__found.latest.humidity").alias("humidity"))


def merge_nearby_locations(locations: DataFrame, km: float = 2.0) -> DataFrame:
    """Clusters of valid places linked by hops of at most ``km``: cluster id (smallest
    member id), cluster size and the number of distinct labels in it."""
    valid = locations.where(valid_coordinates()).select("location_id", "city")
    roots = connected_components(proximity_links(locations, km), valid.select(F.col("location_id").alias("id")))
    members = valid.join(roots.withColumnRenamed("id", "location_id"), "location_id")
    sizes = members.groupBy("root").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.count_distinct("city").alias("labels")
    )
    return members.join(sizes, "root").select(
        "location_id", F.col("root").alias("cluster_id"), "cluster_size", "labels"
    )
