"""Repeatable weighted assignment of keys to groups.

A draw from a random generator changes with partitioning and row order, so the
split hashes the key instead: ``u`` is the first 8 hex digits of
``md5("<seed>:<key>")`` read as an unsigned 32-bit integer and divided by
2^32, and the key falls in the first group whose cumulative weight exceeds
``u``. The same key always lands in the same group, on any engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(key: Column | str, seed: str) -> Column:
    """Uniform value in [0, 1) from the MD5 of ``seed:key``; exact in a double."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(TWO_POW_32)


def weighted_group(
    key: Column | str, groups: Sequence[tuple[str, float]], seed: str
) -> Column:
    """Name of the weighted group of ``key``. Weights must be positive and sum to 1;
    the last group takes any remainder."""
    if not groups:
        raise ValueError("at least one group is needed")
    if any(w <= 0 for _, w in groups):
        raise ValueError("weights must be positive")
    total = sum(w for _, w in groups)
    if abs(total - 1.0) > 1e-9:
        raise ValueError(f"weights sum to {total}, not 1")
    u = unit_hash(key, seed)
    expr = None
    cumulative = 0.0
    for name, weight in groups[:-1]:
        cumulative += weight
        expr = (F.when(u < cumulative, F.lit(name)) if expr is None
                else expr.when(u < cumulative, F.lit(name)))
    last = F.lit(groups[-1][0])
    return last if expr is None else expr.otherwise(last)
