"""Text clean-up expressions shared by the catalog, lookup and report jobs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that CSV readers of the pandas family treat as missing by default;
# the empty string is missing too.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property, at either end of a text.
_OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"

# A plain dollar amount: "$" and digits, commas only as thousands separators.
_DOLLAR_AMOUNT = r"^\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z"


def null_if_missing(c: Column) -> Column:
    """NULL for a missing-value token, the text unchanged (untrimmed) otherwise."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_white_space(c: Column) -> Column:
    """Remove Unicode white space (tab and no-break space included) at both ends."""
    return F.regexp_replace(c, _OUTER_WHITE_SPACE, "")


def box_office_dollars(c: Column) -> Column:
    """Whole dollars of a plain ``$1,200`` style amount; NULL for any other text."""
    digits = F.regexp_replace(c, r"[$,]", "")
    return F.when(c.rlike(_DOLLAR_AMOUNT), digits.try_cast("bigint"))


def fold_case_and_accents(text: str) -> str:
    """The text without accents and differences of case, for use inside tasks."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M")).casefold()
