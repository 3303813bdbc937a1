"""Properties over generated readings: exact rounding and independence from partitioning."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from obsflow.operators.summarise import daily_summary
from tests.builders import curated_frame, curated_row

readings = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", " a", None]),
        st.integers(min_value=0, max_value=71),  # hours from the first day
        st.one_of(st.none(), st.integers(min_value=-4000, max_value=4000).map(lambda v: v / 100)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=100)),
    ),
    min_size=1,
    max_size=40,
)


def _round2(x: Fraction) -> float:
    d = Decimal(x.numerator) / Decimal(x.denominator)
    return float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _expected(rows):
    groups = {}
    for city, hour, temp, hum in rows:
        day = (dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)).date()
        groups.setdefault((city, day), []).append((temp, hum))
    out = {}
    for key, vals in groups.items():
        temps = [Fraction(str(t)) for t, _ in vals if t is not None]
        hums = [Fraction(h) for _, h in vals if h is not None]
        out[key] = (
            _round2(sum(temps) / len(temps)) if temps else None,
            _round2(sum(hums) / len(hums)) if hums else None,
            len(vals),
        )
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings)
def test_daily_means_are_exact_and_partition_independent(spark, rows):
    frame = curated_frame(spark, [
        curated_row(city, (dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)).isoformat(), t, hm, 1.0)
        for city, h, t, hm in rows
    ])
    want = _expected(rows)
    for df in (frame.coalesce(1), frame.repartition(5)):
        got = {(r.city, r.weather_date): (r.avg_temperature, r.avg_humidity, r.observations)
               for r in daily_summary(df).collect()}
        assert got == want


def test_batch_boundaries_do_not_change_curated(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from obsflow.plans import layers
    from obsflow.plans.workspace import Workspace
    from obsflow.sources import tables
    from obsflow.sources.folder import read
    from obsflow.sources.tables import CURATED_LAYOUT, RAW_LAYOUT

    raw_rows = read(spark, os.path.join(data_dir, "sf0.001"), "weather_raw")
    cols = ["city", "temperature", "humidity", "wind_speed", "weather_time", "ingestion_timestamp"]
    once = Workspace(spark, "once")
    raw1 = once.table("raw", RAW_LAYOUT, raw_rows)
    cur1 = once.table("curated", CURATED_LAYOUT)
    layers.curate_incremental(spark, raw1, cur1)
    split = Workspace(spark, "split")
    raw2 = split.table("raw", RAW_LAYOUT, raw_rows.where(F.col("ingestion_timestamp") < "2024-10-01"))
    cur2 = split.table("curated", CURATED_LAYOUT)
    layers.curate_incremental(spark, raw2, cur2)
    tables.append(spark, raw_rows.where(F.col("ingestion_timestamp") >= "2024-10-01"), raw2, RAW_LAYOUT)
    layers.curate_incremental(spark, raw2, cur2)
    a = tables.read_table(spark, cur1, CURATED_LAYOUT).select(*cols)
    b = tables.read_table(spark, cur2, CURATED_LAYOUT).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 4), st.integers(-50, 50)),
                min_size=1, max_size=12, unique_by=lambda r: (r[0], r[1])))
def test_upsert_is_idempotent_and_keeps_untouched_keys(spark, source_rows):
    from obsflow.plans.workspace import Workspace
    from obsflow.sources import tables
    from obsflow.sources.tables import SUMMARY_LAYOUT
    from tests.builders import summary_frame

    stamp = dt.datetime(2024, 3, 9)
    target = [(c, dt.date(2024, 3, d), 0.5, 0.5, 0.5, 0.5, 0.5, stamp) for c in ("A", "D") for d in (1, 2, 3, 4)]
    ws = Workspace(spark, "upsert-prop")
    name = ws.table("summary", SUMMARY_LAYOUT, summary_frame(spark, target))
    src = summary_frame(spark, [(c, dt.date(2024, 3, d), float(v), float(v), float(v), 1.0, 1.0, stamp)
                                for c, d, v in source_rows])
    tables.upsert_by_key(spark, src, name, SUMMARY_LAYOUT, ["city", "weather_date"], ws.path("staging"))
    first = sorted(tuple(r) for r in tables.read_table(spark, name).select(*SUMMARY_LAYOUT.columns).collect())
    tables.upsert_by_key(spark, src, name, SUMMARY_LAYOUT, ["city", "weather_date"], ws.path("staging"))
    second = sorted(tuple(r) for r in tables.read_table(spark, name).select(*SUMMARY_LAYOUT.columns).collect())
    assert first == second
    got = {(r[0], r[1]): r[2] for r in first}
    touched = {(c, dt.date(2024, 3, d)): float(v) for c, d, v in source_rows}
    for c, d, *_ in target:
        if (c, d) not in touched:
            assert got[(c, d)] == 0.5
    for key, v in touched.items():
        assert got[key] == v
    assert len(first) == len(set(got))
