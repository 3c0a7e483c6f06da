"""Name matching.

Names in the inventory vary in case and carry stray blanks, so names are
compared trimmed and lower-cased. Picker patterns use only ``%`` (any run)
and ``_`` (one character) as wildcards; every other character, including a
backslash, is literal.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(value: Column) -> Column:
    """Trimmed, lower-case form used to compare names."""
    return F.lower(F.trim(value))


def matches_pattern(value: Column, pattern: str) -> Column:
    """Case-insensitive whole-value match of a ``%``/``_`` wildcard pattern.

    NULL values never match.
    """
    literal_backslashes = pattern.replace("\\", "\\\\")
    return F.coalesce(value.ilike(literal_backslashes), F.lit(False))


def in_names(value: Column, names: Iterable[str]) -> Column:
    """Whether the normalised value is one of the normalised names."""
    wanted = sorted({n.strip(" ").lower() for n in names})
    if not wanted:
        return F.lit(False)
    return F.coalesce(norm(value).isin(*wanted), F.lit(False))
