"""Conversion-rate helpers. Every rate is a ratio of sums, NULL on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL.

    Written as a guarded division so it stays correct under ANSI mode, where a
    plain division by zero raises."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den != 0, num.cast("double") / den.cast("double"))
