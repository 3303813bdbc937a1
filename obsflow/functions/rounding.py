"""Exact means rounded half away from zero, independent of summation order.

A rounded mean of doubles can flip on ties depending on how partial sums are
combined across partitions. Values are summed as whole millionths in BIGINT, which
is exact and associative for readings with up to six decimals, and the rounding is
done with integral division. A group holding a value that does not fit (NaN,
infinities, magnitudes of 9e12 and more) or whose sum would overflow falls back to
the double mean.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_UNITS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(value: Column | str, digits: int = 2) -> Column:
    """Aggregate: mean of non-NULL values rounded to ``digits`` decimals, ties away from zero."""
    v = _col(value)
    units = F.round(v * F.lit(float(_UNITS))).try_cast("bigint")
    return _rounded(F.try_sum(units), F.count(units), F.count(v), F.avg(v), digits)


def _rounded(total: Column, whole: Column, n: Column, plain: Column, digits: int) -> Column:
    """The mean of ``n`` values from their sum in millionths, which counts if it covers all
    of them (``whole`` of them fit), else from ``plain``."""
    per_step = _UNITS // (10 ** digits)
    # floor(|total| / (n * per_step) + 1/2), computed exactly as an integral division
    steps = F.call_function("div", F.abs(total) * F.lit(2) + n * F.lit(per_step), n * F.lit(2 * per_step))
    rounded = (F.signum(total) * steps / F.lit(float(10 ** digits))).cast("double")
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when((whole == n) & total.isNotNull(), rounded)
        .otherwise(F.round(plain, digits))
    )


def mean_parts(name: str) -> list[Column]:
    """Aggregates of column ``name`` from which ``combined_mean`` gives the exact mean of
    several groups together."""
    v = F.col(name)
    units = F.round(v * F.lit(float(_UNITS))).try_cast("bigint")
    total = F.try_sum(units)
    return [
        total.alias(f"{name}_units"),
        F.when(total.isNull(), F.lit(0)).otherwise(F.count(units)).cast("bigint").alias(f"{name}_whole"),
        F.count(v).alias(f"{name}_n"),
        F.sum(v.cast("double")).alias(f"{name}_sum"),
    ]


def combined_mean(name: str, window: WindowSpec | None = None, digits: int = 2) -> Column:
    """``exact_mean`` of column ``name`` over groups reduced by ``mean_parts``: an aggregate, or
    a running figure over ``window``."""
    def over(total: Column) -> Column:
        return total if window is None else total.over(window)

    n = over(F.sum(f"{name}_n"))
    return _rounded(over(F.try_sum(f"{name}_units")), over(F.sum(f"{name}_whole")), n, over(F.sum(f"{name}_sum")) / n, digits)


def stable_mean(value: Column | str, units_per_one: int = _UNITS) -> Column:
    """Aggregate: unrounded mean that doesn't depend on the order of its values, so that
    groups with equal means get equal doubles. Values count in steps of one millionth, or
    of 1 / ``units_per_one``."""
    v = _col(value)
    units = F.round(v * F.lit(float(units_per_one))).try_cast("bigint")
    total = F.try_sum(units)
    exact = total.cast("double") / (F.count(v) * F.lit(units_per_one)).cast("double")
    return F.when((F.count(units) == F.count(v)) & total.isNotNull(), exact).otherwise(F.avg(v))


def round2(value: Column | str) -> Column:
    """Round a double to two decimals, ties away from zero on its decimal text."""
    return F.round(_col(value), 2)


def summary_measures(
    temperature: str = "temperature",
    humidity: str = "humidity",
    wind_speed: str = "wind_speed",
) -> list[Column]:
    """The five daily-summary measures as aggregate expressions (NULLs skipped per column)."""
    return [
        exact_mean(temperature).alias("avg_temperature"),
        round2(F.max(temperature)).alias("max_temperature"),
        round2(F.min(temperature)).alias("min_temperature"),
        exact_mean(humidity).alias("avg_humidity"),
        exact_mean(wind_speed).alias("avg_wind_speed"),
    ]
