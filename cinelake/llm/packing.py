"""Packing documents into training sequences of a fixed length.

Only the number of pieces of each length matters for a packing, so the packing itself is
worked out once over that histogram, whose size is the sequence length. Pieces then find
their places by their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.tokens import default_tokenizer, encoder
from cinelake.session import scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of a document's ids, numbered ``nth`` among equally long ones of its ``part``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, seen = encoder(tokenizer).encode, TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = memoryview((encode(text) if text else b"") + end)
                total = len(ids) // 4
                stop = total % capacity or capacity
                start = piece = 0
                while start < total:
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), part, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, _PIECES)


class Packing:
    """Which lengths share a sequence, for any number of pieces of each length.

    ``slots[length]`` lists ``(first_rank, per_sequence, first_sequence, offset)``: from
    that rank on, so many pieces of this length follow each other from ``offset`` on in
    each sequence, beginning with ``first_sequence``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
        self.ranks: Counter[int] = Counter()
        self.slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        self.sequences = 0
        self._fix_dominating_sets()
        self.fixed = self.sequences
        self._best_fit()

    def _place(self, length: int, each: int, sequences: int, first: int, offset: int) -> None:
        self.slots[length].append((self.ranks[length], each, first, offset))
        self.ranks[length] += each * sequences
        self.left[length] -= each * sequences
        if not self.left[length]:
            del self.left[length]

    def _open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def _fix_dominating_sets(self) -> None:
        """Fix each longest piece with one partner where no other choice can be better.

        If one piece fills the room beside the longest as far as any set of pieces could,
        every packing can be changed to hold this pair without more sequences, because the
        partner can swap places with whatever stands there. Likewise a piece that leaves no
        room for any other stands alone. The rest of the lengths is then a smaller problem.
        """
        for longest in list(self.left):
            while n := self.left.get(longest, 0):
                room = self.capacity - longest
                others = [x for x in self.left if x <= room and (x != longest or n > 1)]
                if not others:
                    self._place(longest, 1, n, self._open(n), 0)
                elif others[0] < room and others[0] < self._fullest(room, longest):
                    break
                elif others[0] == longest:
                    self._place(longest, 2, n // 2, self._open(n // 2), 0)
                else:
                    pairs = min(n, self.left[others[0]])
                    first = self._open(pairs)
                    self._place(longest, 1, pairs, first, 0)
                    self._place(others[0], 1, pairs, first, longest)

    def _fullest(self, room: int, longest: int) -> int:
        """The most tokens that any set of the pieces left fills in ``room``."""
        sums, mask = 1, (1 << room + 1) - 1
        for length, n in self.left.items():
            n, step = min(n - (length == longest), room // length), 1
            while n > 0:
                step = min(step, n)
                sums |= sums << step * length & mask
                n, step = n - step, 2 * step
        return sums.bit_length() - 1

    def _best_fit(self) -> None:
        """Longest first, each piece goes where it leaves the least room."""
        opened: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence, how many
        for length in list(self.left):
            while n := self.left.get(length, 0):
                room = min((x for x in opened if x >= length), default=self.capacity)
                each = min(room // length, n)
                if room in opened:
                    first, sequences = opened[room].pop()
                    if not opened[room]:
                        del opened[room]
                else:
                    sequences = n // each
                    first = self._open(sequences)
                used = min(sequences, n // each)
                self._place(length, each, used, first, self.capacity - room)
                if used < sequences:
                    opened[room].append((first + used, sequences - used))
                if room > each * length:
                    opened[room - each * length].append((first, used))

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        sequence, offset = np.zeros(len(ranks), "int64"), np.zeros(len(ranks), "int64")
        for length in np.unique(lengths):
            own = lengths == length
            slots = np.array(self.slots[int(length)], "int64")
            rank_from, each, first, start = slots[np.searchsorted(slots[:, 0], ranks[own], "right") - 1].T
            nth, at = np.divmod(ranks[own] - rank_from, each)
            sequence[own], offset[own] = first + nth, start + at * length
        return sequence, offset


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Places every document's ids, each followed by ``end_id``, in sequences of ``capacity`` ids.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Only documents longer than a sequence are cut, and then only their first piece may be
    short. Pieces lie in a sequence without gaps. A null or empty text has ``end_id``
    alone; rows that repeat a ``doc_id``, or have none, are packed one by one; other
    columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    cut_into_pieces(docs, tokenizer, capacity, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    packing = Packing({r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranks = (batch.pop("before") + batch.pop("nth")).to_numpy("int64")
            batch["sequence_id"], batch["offset"] = packing.places(batch["length"].to_numpy("int64"), ranks)
            yield batch.astype({"doc_id": "Int64"})

    return (
        pieces.join(before, ["part", "length"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", "before", "nth")
        .mapInPandas(
            place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
        )
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1,024 ids."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer())
