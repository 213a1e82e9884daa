"""Business-key helpers: prefixed dimension keys and fixed-width numeric keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the mart's derived keys: channel_id is "ch_" + channel and
# product_id is "p_" + product family.
CHANNEL_PREFIX = "ch_"
PRODUCT_PREFIX = "p_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefixed(prefix: str, c: Column | str) -> Column:
    """``prefix`` followed by the value; NULL in, NULL out."""
    return F.concat(F.lit(prefix), _col(c))


def channel_key(c: Column | str) -> Column:
    return prefixed(CHANNEL_PREFIX, c)


def product_key(c: Column | str) -> Column:
    return prefixed(PRODUCT_PREFIX, c)


def format_key(c: Column | str, prefix: str, width: int) -> Column:
    """``prefix`` then the integer left-padded with zeros to ``width`` digits.

    ``format_string`` pads but never truncates, so a number longer than
    ``width`` is written in full and distinct ids keep distinct keys
    (``lpad`` would cut them)."""
    if width < 1:
        raise ValueError("width must be positive")
    pattern = prefix.replace("%", "%%") + f"%0{width}d"
    return F.format_string(pattern, _col(c).cast("bigint"))
