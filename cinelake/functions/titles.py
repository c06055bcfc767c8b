"""Release year, decade and lookup key derived from a catalog title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.text import strip_white_space

# A parenthesized run of exactly four ASCII digits, such as "(1995)".
_YEAR_IN_PARENS = r"\(([0-9]{4})\)"


def release_year(title: Column) -> Column:
    """The first parenthesized four-digit number of the title as an int, else NULL.

    ``(2006-2007)`` and ``(12345)`` are not years; ``(0000)`` gives 0.
    """
    return F.regexp_extract(title, _YEAR_IN_PARENS, 1).try_cast("int")


def decade(year: Column) -> Column:
    """Year rounded down to a multiple of ten; NULL for a missing year or year 0."""
    return F.when(year != 0, year - year % 10)


def clean_title(title: Column) -> Column:
    """The lookup key: every parenthesized year removed, outer white space stripped.

    Inner spaces stay, so ``Echo (1984) Redux (2003)`` gives ``Echo  Redux``.
    """
    return strip_white_space(F.regexp_replace(title, _YEAR_IN_PARENS, ""))
