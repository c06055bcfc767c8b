"""Column expressions built from Spark's built-in functions.

Every function here takes and returns ``Column`` objects, so the expressions run
inside whole-stage code generation on the executors.
"""
from cinelake.functions.lookup import (
    DATA_NOT_AVAILABLE,
    is_valid_json,
    json_fields,
    lookup_url,
)
from cinelake.functions.text import (
    MISSING_TOKENS,
    box_office_dollars,
    null_if_missing,
    strip_white_space,
)
from cinelake.functions.times import (
    epoch_day,
    epoch_month,
    epoch_year,
    local_time,
)
from cinelake.functions.titles import clean_title, decade, release_year

__all__ = [
    "DATA_NOT_AVAILABLE",
    "MISSING_TOKENS",
    "box_office_dollars",
    "clean_title",
    "decade",
    "epoch_day",
    "epoch_month",
    "epoch_year",
    "is_valid_json",
    "json_fields",
    "local_time",
    "lookup_url",
    "null_if_missing",
    "release_year",
    "strip_white_space",
]
