"""Warehouse state as immutable snapshots published through a manifest.

Parquet tables cannot be updated in place, and overwriting a folder that the
same job reads destroys it. So every new table state is written to a fresh
folder of the run that makes it, and the state becomes visible only when a
manifest naming the folder of every table appears. Readers always take
the newest manifest, so they see all tables of one state or all of
the previous one, never a mix, and never a partly written table. A run that
another one has overtaken cannot publish what it built on the older state.

Each step of a run writes to ``runs/<run_id>/<step>/<attempt>``; a committed
attempt marks the step as finished, so a restarted run reuses it instead of
redoing the work. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources import files
from cinelake.sources.buckets import read_stored, write_bucketed

MANIFESTS = "_manifests"

# Warehouse table names and the table of a tables folder that each one continues.
STORED_TABLES = {
    "movies": "movie_store",
    "ratings": "rating_store",
    "genres": "genre_store",
    "movie_genres": "movie_genre_store",
    "lookup_cache": "lookup_cache",
}


class Overtaken(RuntimeError):
    """Another run has published since the base of this one."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- published state ---------------------------------------------------
    def _manifests(self) -> list[str]:
        """Files of all published states, oldest first."""
        folder = f"{self.root}/{MANIFESTS}"
        return [f"{folder}/{name}" for name in sorted(files.list_names(self.spark, folder)) if name.isdigit()]

    def latest(self) -> dict | None:
        """The newest manifest: ``{"seq", "run_id", "tables": {name: path}}``."""
        published = self._manifests()
        return json.loads(self.spark.read.text(published[-1]).first()[0]) if published else None

    def table_paths(self) -> dict[str, str]:
        manifest = self.latest()
        return dict(manifest["tables"]) if manifest else {}

    def table(self, name: str) -> DataFrame:
        paths = self.table_paths()
        if name not in paths:
            raise KeyError(f"table {name} is not published in {self.root}")
        return read_stored(self.spark, paths[name])

    def create_views(self, prefix: str = "") -> list[str]:
        """Make every published table a temporary view that SQL can name; returns the names.

        The views keep showing this state after later publishes, until they are made anew.
        """
        paths = self.table_paths()
        for name, path in paths.items():
            read_stored(self.spark, path).createOrReplaceTempView(prefix + name)
        return [prefix + name for name in paths]

    def published_run(self, run_id: str) -> bool:
        """Whether the run has published, however many runs have done so since."""
        manifests = self._manifests()
        if not manifests:
            return False
        published = self.spark.read.text(manifests).select(F.get_json_object("value", "$.run_id").alias("run_id"))
        return not published.where(F.col("run_id") == run_id).isEmpty()

    def publish(self, run_id: str, tables: dict[str, str], base: dict | None | str = "latest") -> dict:
        """Make ``tables`` (name to folder) the current state, all at once.

        Tables the run did not touch keep their current folder. ``base`` is the state that
        ``tables`` were built on (None for an empty warehouse); if another run has published
        since, :class:`Overtaken` is raised and nothing changes. Without it, ``tables`` replace
        whatever is current.
        """
        while True:
            current = self.latest() if base == "latest" else base
            seq = current["seq"] + 1 if current else 1
            manifest = {"seq": seq, "run_id": run_id, "tables": {**(current["tables"] if current else {}), **tables}}
            # States are numbered without gaps, so the next number is free only if nobody came between.
            if files.write_new(self.spark, f"{self.root}/{MANIFESTS}/{seq:012d}", json.dumps(manifest, sort_keys=True)):
                return manifest
            if base != "latest":
                raise Overtaken(f"state {seq} of {self.root} was published by another run")

    # -- run steps ---------------------------------------------------------
    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def finished_step(self, run_id: str, step: str) -> str | None:
        """Folder of a committed attempt of ``step`` in ``run_id``, if any."""
        base = f"{self.run_dir(run_id)}/{step}"
        for name in sorted(files.list_names(self.spark, base)):
            if files.is_committed(self.spark, f"{base}/{name}"):
                return f"{base}/{name}"
        return None

    def write_step(
        self,
        run_id: str,
        step: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        buckets: tuple[list[str], int] | None = None,
    ) -> str:
        """Write ``df`` as the output of ``step`` unless a finished attempt exists; return its folder.

        ``buckets`` are the columns and the number of buckets to store the rows in.
        """
        done = self.finished_step(run_id, step)
        if done:
            return done
        path = f"{self.run_dir(run_id)}/{step}/attempt-{uuid.uuid4().hex[:12]}"
        if buckets:
            write_bucketed(df, path, *buckets)
            return path
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path
