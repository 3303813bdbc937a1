"""Column expressions shared by the operators: lenient parsing, exact rounding,
great-circle distance and label normalisation."""

from obsflow.functions.geo import haversine_km, unit_vector
from obsflow.functions.labels import nfc, normalize_label, trim_lower_label
from obsflow.functions.parsing import (
    is_json_object,
    observation_time,
    reading_double,
    reading_int,
    utc_date,
    wall_time_pattern,
)
from obsflow.functions.rounding import exact_mean, round2, summary_measures

__all__ = [
    "exact_mean",
    "haversine_km",
    "is_json_object",
    "nfc",
    "normalize_label",
    "observation_time",
    "reading_double",
    "reading_int",
    "round2",
    "summary_measures",
    "trim_lower_label",
    "unit_vector",
    "utc_date",
    "wall_time_pattern",
]
