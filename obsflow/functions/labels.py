"""City label normalisation.

Spark has no Unicode normalisation function, so NFC runs as a small Arrow-batched
helper. Callers apply it to distinct labels, never to every observation row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(labels: pd.Series) -> pd.Series:
    """Unicode NFC form of each label; NULL stays NULL."""
    return labels.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_lower_label(label: Column | str) -> Column:
    """NFC form, trimmed of leading and trailing white space, lower-cased."""
    return F.lower(F.regexp_replace(nfc(_col(label)), r"^\s+|\s+$", ""))


def normalize_label(label: Column | str) -> Column:
    """NFC form, trimmed, inner white-space runs collapsed to one space, lower-cased."""
    return F.regexp_replace(trim_lower_label(label), r"\s+", " ")
