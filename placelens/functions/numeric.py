"""Null-safe numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so means skip it instead of turning NaN themselves."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
