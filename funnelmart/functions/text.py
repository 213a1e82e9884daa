"""Parsing of CSV export text with built-in expressions only.

Raw files come from several systems: some end lines in ``\\r``, some headers
start with a byte-order mark, values may be double-quoted, timestamps come in
several ISO-like forms and zones, and numbers are sometimes typed by hand.
Everything here is a Catalyst expression, so the parsing runs inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, after the comma that precedes it: either a double-quoted value
# ("" inside is an escaped quote) that ends at a comma or the end of the line,
# or any run of non-comma characters. The line is matched with a comma put in
# front, so every match is non-empty and a leading empty field is not skipped.
# The runs inside quotes are matched without stepping back, so long values are safe.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'

# Accepted timestamp text: date, a space or T, time, an optional fraction of
# 1-6 digits and an optional Z or +-HH:MM offset, nothing else.
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# A plain decimal: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"

MONEY_TYPE = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """Remove one trailing carriage return (files written with CRLF)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def strip_bom(text: Column | str) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(_col(text), r"^\uFEFF", "")


def _unquote(f: Column) -> Column:
    """Remove one pair of surrounding double quotes and undo doubled quotes."""
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(f.startswith('"') & f.rlike(QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_fields(line: Column | str) -> Column:
    """Array of the comma-separated fields of a line, unquoted, with an empty
    field as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when((f != "") & (f != '""'), _unquote(f)))


def strip_quotes(field: Column | str) -> Column:
    """Text with one pair of surrounding double quotes removed, if it has one."""
    f = _col(field)
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    return F.when(quoted, F.substring(f, F.lit(2), F.length(f) - 2)).otherwise(f)


def parse_timestamp(text: Column | str) -> Column:
    """UTC instant of an accepted timestamp text, cut to whole seconds; NULL for
    any other text.

    Zone-less text is taken as UTC and an offset is subtracted. The zone is
    always written out before parsing, so the result does not depend on the
    session time zone. In text that matches the pattern, day, clock and offset
    have fixed places, so the pattern is matched only once."""
    t = _col(text)
    has_offset = F.substring(t, -6, 1).isin("+", "-") & (F.length(t) > 19)
    offset = F.when(has_offset, F.substring(t, -6, 6)).otherwise(F.lit("+00:00"))
    stamp = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8), offset).try_cast("timestamp")
    return F.when(t.rlike(TIMESTAMP_PATTERN), stamp)


def parse_date(text: Column | str) -> Column:
    """Date of ``yyyy-MM-dd`` text, NULL for any other form or an impossible day."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def parse_decimal(text: Column | str, type_name: str = MONEY_TYPE) -> Column:
    """Plain decimal with a point as ``decimal(38,9)``; NULL for other text such as
    ``2,50``, ``n/a`` or ``1.000,00``, and for values out of range."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_name))
