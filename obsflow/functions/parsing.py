"""Lenient readers for the text values of the raw reading maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Observation wall time as written by the service: date, 'T', hours and minutes,
# optional seconds.
WALL_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
WALL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss]"


# Decimal text; Java also reads '21.4f', 'NaN' and 'Infinity' as numbers.
DECIMAL_REGEX = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_double(value: Column | str, strict: bool = False) -> Column:
    """A reading's text as a double; NULL when missing or not a number ('n/a').

    ``strict`` casts instead, which fails the query on malformed text under ANSI mode.
    """
    v = _col(value)
    return v.cast("double") if strict else F.when(v.rlike(DECIMAL_REGEX), v.try_cast("double"))


def reading_int(value: Column | str, strict: bool = False) -> Column:
    """A reading's text as a number truncated toward zero ('65.0' and '65.7' give 65).

    ``strict`` casts the text straight to int, so '65.0' and 'x' fail under ANSI mode.
    """
    return _col(value).cast("int") if strict else reading_double(value).try_cast("int")


def wall_time_pattern(value: Column | str) -> Column:
    """True when the text has the form YYYY-MM-DDTHH:MM with optional :SS."""
    return _col(value).rlike(WALL_TIME_REGEX)


def observation_time(value: Column | str, strict: bool = False) -> Column:
    """Wall time text read as an instant in the session zone (UTC); NULL when malformed.

    ``strict`` parses without the pattern guard, which fails on malformed text under ANSI mode.
    """
    v = _col(value)
    if strict:
        return F.to_timestamp(v, WALL_TIME_FORMAT)
    return F.when(wall_time_pattern(v), F.try_to_timestamp(v, F.lit(WALL_TIME_FORMAT)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in the session zone, which jobs pin to UTC."""
    return F.to_date(_col(ts))


def is_json_object(body: Column | str) -> Column:
    """True when the text parses as a JSON object (not an array, scalar, HTML or truncated)."""
    b = _col(body)
    return F.coalesce(b.rlike(r"^\s*\{") & F.try_parse_json(b).isNotNull(), F.lit(False))
