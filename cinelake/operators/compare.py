"""What changed between two states of a table.

Both states are first boiled down to one digest for each range of keys. Only rows in ranges
whose digests differ are shuffled and compared, so a small change to a large table is found
at the cost of reading it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys in one range.
RANGE = 1 << 12


def _digests(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """One ``name`` for each range: the number of rows and two combined hashes of them."""
    # Nulls leave a hash as it is, so whether a value is null is hashed as well.
    row = [part for column in columns for part in (F.col(column), F.col(column).isNull())]
    digest = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*row)), F.bit_xor(F.xxhash64(F.lit("again"), *row)))
    return rows.groupBy("_range").agg(digest.alias(name))


def compare_states(before: DataFrame, after: DataFrame, key: str, values: list[str], width: int = RANGE) -> DataFrame:
    """One row per difference: ``change``, and the rows ``before`` and ``after`` as structs.

    ``key`` is a unique whole number. Rows are ``removed``, ``added`` or, if any of ``values``
    differs, ``changed``; null equals null and nothing else. Other columns are carried along.
    Rows without a key are left out.
    """
    start = (F.col(key) - F.pmod(key, F.lit(width))).alias("_range")
    before, after = (state.where(F.col(key).isNotNull()).select("*", start) for state in (before, after))
    old, new = _digests(before, [key, *values], "old"), _digests(after, [key, *values], "new")
    differ = old.join(new, "_range", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("_range")

    def rows(state: DataFrame, name: str) -> DataFrame:
        return state.join(differ, "_range", "left_semi").select(key, F.struct(*[c for c in state.columns if c != "_range"]).alias(name))

    both = rows(before, "before").join(rows(after, "after"), key, "full_outer")
    same = F.lit(True)
    for value in values:
        same = same & F.col(f"before.{value}").eqNullSafe(F.col(f"after.{value}"))
    change = F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "added").when(~same, "changed")
    return both.select(change.alias("change"), "before", "after").where(F.col("change").isNotNull())
