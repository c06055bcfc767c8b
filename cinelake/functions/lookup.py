"""Request addresses and decoding of answers from the movie detail service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text stored for a field the service did not supply, and for failed lookups.
DATA_NOT_AVAILABLE = "Data not available"


def lookup_url(title_clean: Column, base_url: str) -> Column:
    """``base_url?t=<escaped title>``; letters, digits and ``.-*_`` stay, space is ``+``."""
    return F.concat(F.lit(base_url), F.lit("?t="), F.url_encode(title_clean))


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(body: Column) -> Column:
    """Whether the whole text is one JSON value, with nothing behind it.

    The parser stops after the first value. So the text goes into a list, followed by its own
    hash, which no text can hold: unless both arrive, something in the text has ended the list.
    """
    own_hash = F.md5(body)
    values = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), own_hash, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == own_hash), F.lit(False))


def json_fields(body: Column) -> Column:
    """The fields of a JSON object as texts; NULL for other texts."""
    return F.from_json(body, "map<string,string>", _STRICT)
