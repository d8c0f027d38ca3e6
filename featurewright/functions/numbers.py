"""Parsing and missing-value helpers for numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Words such as 'NaN' or 'Infinity' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text -> double: trims white space, accepts plain decimals only, else NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def is_missing(c, dtype=None) -> Column:
    """True when the value is NULL, or NaN for a floating-point column."""
    col = _col(c)
    if dtype is None or isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(c) -> Column:
    """The value, with NaN turned into NULL (pandas-style missing)."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
