"""Parsing of completions (graduation) lines and employment statistics lines.

Both inputs are split at every separator with no quote handling, fields are
picked by position with ``get`` (null when absent, never an error), and a line
that cannot be read simply does not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Program family of computing programs (the first two digits of the code).
COMPUTING_FAMILY = "11"

# Industry codes of the computing industries: software publishers and
# computer systems design.
COMPUTING_INDUSTRIES = ("511200", "541500")

# Typical entry education levels whose jobs the supply and demand report rules
# out (compared exactly and case-sensitively).
GRADUATE_EDUCATION = ("Doctoral or professional degree", "Master's Degree")

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_fields(value="value", sep: str = ",") -> Column:
    """Split a line at every separator, keeping empty fields (regex-quoted)."""
    pattern = "\\t" if sep == "\t" else "\\" + sep if sep in ".|*+?()[]{}^$\\" else sep
    return F.split(_c(value), pattern, -1)


def field(fields: Column, index: int) -> Column:
    return F.get(fields, index)


def program_family(fields: Column) -> Column:
    """2nd and 3rd characters of field 1, or null when field 1 is shorter than 3.

    The first character (normally the opening quote) is skipped whatever it is,
    so ``"11.0101"`` and ``511`` both give ``11``.
    """
    f1 = field(fields, 1)
    return F.when(F.length(f1) >= 3, F.substring(f1, 2, 2))


def counts_as_computing_graduate(fields: Column, family: str = COMPUTING_FAMILY) -> Column:
    return F.coalesce(program_family(fields) == family, F.lit(False))


def parse_count(text: Column) -> Column:
    """A head count such as ``1,200``: commas removed, optional sign, ASCII digits,
    within 32 bits; anything else (spaces, decimals, quotes, ``**``) is null."""
    cleaned = F.regexp_replace(text, ",", "")
    ok = cleaned.rlike(r"^[+-]?[0-9]+\z")
    as_long = F.when(ok, F.regexp_replace(cleaned, r"^\+", "")).try_cast("decimal(38,0)")
    in_range = (as_long >= _INT32_MIN) & (as_long <= _INT32_MAX)
    return F.when(ok & in_range, as_long.cast("int"))


def parse_awards(text: Column) -> Column:
    """A non-negative ASCII integer after trimming white space, else null."""
    t = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("decimal(38,0)")).try_cast("long")
