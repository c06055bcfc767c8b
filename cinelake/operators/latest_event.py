"""As-of join: every row with the latest event of its key at or before its time.

Rows and events are ordered within stretches of time rather than within a whole key, so a key
that holds a third of all rows is spread over many tasks. Each stretch starts with the event
that was the latest when the one before it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def with_latest_event(rows: DataFrame, events: DataFrame, key: str, stretch: int = DAY) -> DataFrame:
    """``rows`` with the ``event`` in force at their time; rows before any event of their key drop out.

    Both sides have ``key`` and a whole number ``at``, events also a struct ``event``. There is
    at most one event for a key and time; an event counts for rows of its own time too.
    """
    start = (F.col("at") - F.pmod("at", F.lit(stretch))).alias("_start")
    events = events.where(F.col("at").isNotNull()).select(key, "at", "event", start)
    rows = rows.join(events.select(key).distinct(), key, "left_semi").select("*", start)
    kind = events.schema["event"].dataType

    # One row for each stretch of a key with anything in it: few, however many rows there are.
    taken = rows.select(key, "_start").distinct().withColumns({"at": F.lit(None).cast("long"), "event": F.lit(None).cast(kind)})
    ends = events.unionByName(taken).groupBy(key, "_start").agg(F.max_by("event", "at").alias("event"))
    before = Window.partitionBy(key).orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_start", F.col("_start").alias("at"), F.last("event", ignorenulls=True).over(before).alias("event"))

    parts = [carried.where("event IS NOT NULL"), events, rows]
    ordered = [part.withColumn("_turn", F.lit(turn)) for turn, part in enumerate(parts)]
    together = ordered[0].unionByName(ordered[1]).unionByName(ordered[2], allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_start").orderBy("at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    latest = together.withColumn("event", F.last("event", ignorenulls=True).over(so_far))
    return latest.where("_turn = 2 AND event IS NOT NULL").drop("_turn", "_start")
