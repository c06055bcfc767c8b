"""Removal of every passage of 100 bytes or more that occurred before, exactly.

Strings of 100 bytes are told apart in passes, each by a longer stretch of their bytes. The
first stretch, of 32 bytes, is one that each string names by its own content, so neighbouring
strings share it and are dealt out as one run. Runs whose stretch occurs once leave at once,
and equal runs are repeated as a whole. Where runs differ, each is halved by the side on which
its strings go on further, and the halves are compared by a stretch of 66 bytes. Single
strings are left for the last pass only where halves differ as well, at the edges of repeated
passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import scratch_path

LENGTH = 100
DIGIT = 32
#: Each string has so many bytes on one side of its stretch at least.
HALF = (LENGTH - DIGIT) // 2
#: Bytes of text that are worked on at once.
CHUNK = 1 << 19


def _loads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _mix(values: np.ndarray, n: int) -> np.ndarray:
    values = (values ^ np.uint64(0x9E3779B97F4A7C15 * (2 * n + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB + 2 * n)


def _hash(loads: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start on; every length is 8 at least."""
    total = lengths.astype("uint64")
    for n in range(-(-int(lengths.max(initial=0)) // 8)):
        at = np.minimum(8 * n, lengths - 8)  # the last eight bytes may overlap
        total = total + np.where(8 * n < lengths, _mix(loads[starts + at], n), np.uint64(0))
    return _mix(total, 0).view("int64")


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The joined texts eight bytes at a time; then each run's text number, the start of its text, its first and last start, and its stretch.

    All strings of a run hold the same 32-byte stretch, the first of those in the string
    whose opening bytes have the smallest hash. Starts are places in the joined texts.
    """
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), "uint8")
    sizes = np.array([len(text) for text in texts], "int64")
    ends = np.cumsum(sizes)
    loads = _loads(data)
    order = (_mix(loads, 1) >> np.uint64(32) << np.uint64(32)) | np.arange(len(loads), dtype="uint64")
    span, step = LENGTH - DIGIT + 1, 1
    while 2 * step <= span:
        order, step = np.minimum(order[:-step], order[step:]), 2 * step
    if step < span:
        order = np.minimum(order[: step - span], order[span - step :])
    chosen = (order & np.uint64(0xFFFFFFFF)).astype("int64")
    text_of = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(np.arange(len(text_of)) <= ends[text_of] - LENGTH)
    chosen, text_of = chosen[starts], text_of[starts]
    first = np.flatnonzero(np.diff(chosen, prepend=-1) | np.diff(text_of, prepend=-1))
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    text = text_of[first]
    return loads, text, (ends - sizes)[text], starts[first], starts[last], chosen[first]


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, first and last start, digit and content hash of each run of 100-byte strings."""
    loads, text, begin, low, high, at = _stretches(texts)
    digit = _hash(loads, at, np.full(len(at), DIGIT))
    content = _hash(loads, low, high - low + LENGTH) ^ (at - low)
    return text, low - begin, high - begin, digit, content


def _chunked(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and encoded texts, about ``CHUNK`` bytes at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
        ids.append(doc_id)
        texts.append(text.encode())
        size += len(texts[-1])
        if size >= CHUNK:
            yield np.array(ids, "int64"), texts
            ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, "int64"), texts


def _find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for ids, texts in _chunked(batch):
            text, low, high, digit, content = runs(texts)
            yield pd.DataFrame({"digit": digit, "content": content, "doc_id": ids[text], "low": low, "high": high})


def _sort_out_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From sorted runs: the later of equal ones, and with ``whole`` false the first of each that share a digit only.

    The bytes of a run, if there are any, stay with it for further passes.
    """
    held = None
    for batch in batches:
        rows = pd.concat([held, batch.assign(shared=False)], ignore_index=True)
        if not len(rows):
            continue
        shared = rows.pop("shared").to_numpy(bool)
        digit, content, place = (rows[c].to_numpy() for c in ("digit", "content", "doc_id"))
        same_digit = np.append(False, digit[1:] == digit[:-1])
        equal = same_digit & np.append(False, content[1:] == content[:-1])
        again = equal & np.append(False, (place[1:] == place[:-1]) & (rows["low"].to_numpy()[1:] == rows["low"].to_numpy()[:-1]))
        first = np.flatnonzero(~equal)
        shared[first[1:]] |= digit[first[1:]] == digit[first[:-1]]
        shared[first[:-1]] |= digit[first[1:]] == digit[first[:-1]]
        # The last of them waits: the next rows may equal it or share its digit.
        waiting = first[-1]
        done = rows.assign(whole=equal)[(equal & ~again) | (shared & ~equal & (np.arange(len(rows)) != waiting))]
        if "data" in done:
            done["data"] = done["data"].where(~done["whole"], None)
        yield done.drop(columns=["digit", "content"])
        held = rows.iloc[[waiting]].assign(shared=shared[waiting])
    if held is not None and held["shared"].iloc[0]:
        yield held.assign(whole=False).drop(columns=["digit", "content", "shared"])


def _halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both halves of the given runs, with their bytes; ``low`` lists where the runs of each text start."""

    def halved(ids: list[int], texts: list[bytes], starts: list[np.ndarray]) -> pd.DataFrame:
        loads, text, begin, low, high, at = _stretches(texts)
        before = np.cumsum([0, *map(len, texts[:-1])])
        given = np.isin(low, np.concatenate([x + n for x, n in zip(starts, before, strict=True)]))
        text, begin, low, high, at = (x[given] for x in (text, begin, low, high, at))
        early, late = low <= at - HALF, high > at - HALF
        text, begin = (np.concatenate([x[early], x[late]]) for x in (text, begin))
        low, high, at = (
            np.concatenate([x[early], y[late]])
            for x, y in ((low, np.maximum(low, at - HALF + 1)), (np.minimum(high, at - HALF), high), (at - HALF, at))
        )
        whole = b"".join(texts)
        return pd.DataFrame(
            {
                "digit": _hash(loads, at, np.full(len(at), DIGIT + HALF)),
                "content": _hash(loads, low, high - low + LENGTH) ^ (at - low),
                "doc_id": np.array(ids, "int64")[text],
                "low": low - begin,
                "high": high - begin,
                "data": [whole[a : b + LENGTH] for a, b in zip(low.tolist(), high.tolist(), strict=True)],
            }
        )

    for batch in batches:
        ids, texts, starts, size = [], [], [], 0
        for doc_id, text, low in zip(batch["doc_id"], batch["text"], batch["low"], strict=True):
            ids.append(doc_id)
            texts.append(text.encode())
            starts.append(low)
            size += len(texts[-1])
            if size >= CHUNK:
                yield halved(ids, texts, starts)
                ids, texts, starts, size = [], [], [], 0
        if ids:
            yield halved(ids, texts, starts)


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``string, check, doc_id, low``: two hashes of each 100-byte string that starts within the given runs."""
    for batch in batches:
        for first in range(0, len(batch), CHUNK >> 7):
            part = batch.iloc[first : first + (CHUNK >> 7)]
            sizes = (part["high"] - part["low"] + 1).to_numpy("int64")
            loads = _loads(np.frombuffer(b"".join(part["data"]), "uint8"))
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bytes_before = np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
            starts, length = np.repeat(bytes_before, sizes) + offset, np.full(len(offset), LENGTH)
            yield pd.DataFrame(
                {
                    "string": _hash(loads, starts, length),
                    "check": _hash(~loads, starts, length),
                    "doc_id": np.repeat(part["doc_id"].to_numpy(), sizes),
                    "low": np.repeat(part["low"].to_numpy(), sizes) + offset,
                }
            )


def _later_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    before = None
    for batch in batches:
        string, place = batch[["string", "check"]].to_numpy(), batch[["doc_id", "low"]].to_numpy()
        if len(batch):
            equal = np.append(before is not None and (before[0] == string[0]).all(), (string[1:] == string[:-1]).all(1))
            moved = np.append(before is None or (before[1] != place[0]).any(), (place[1:] != place[:-1]).any(1))
            before = string[-1], place[-1]
            yield batch[equal & moved].assign(high=lambda x: x["low"])[["doc_id", "low", "high"]]


def _by_document(found: DataFrame) -> DataFrame:
    listed = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("found"))
    return listed.select(F.col("doc_id").alias("_found_id"), F.col("found.low").alias("low"), F.col("found.high").alias("high"))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, low, high``: from ``low`` to ``high``, each 100-byte string also starts earlier.

    Earlier means a smaller ``doc_id``, or the same one and an earlier start. Rows that
    share an id must have the same text and count once; rows without an id are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)
    )

    def sorted_out(runs: DataFrame, label: str, data: str = "") -> DataFrame:
        path = scratch_path(spark, label)
        placed = runs.repartition("digit").sortWithinPartitions("digit", "content", "doc_id", "low")
        placed.mapInPandas(_sort_out_runs, f"doc_id long, low int, high int{data}, whole boolean").write.parquet(path)
        return spark.read.parquet(path)

    columns = "digit long, content long, doc_id long, low int, high int"
    found = sorted_out(texts.mapInPandas(_find_runs, columns), "repeated-runs")
    edges = _by_document(found.where("not whole"))
    unsettled = texts.join(edges, texts["doc_id"] == edges["_found_id"]).select("doc_id", "text", "low")
    halves = sorted_out(unsettled.mapInPandas(_halves, f"{columns}, data binary"), "repeated-halves", ", data binary")
    later = (
        halves.where("not whole")
        .select("doc_id", "low", "high", "data")
        .mapInPandas(_strings, "string long, check long, doc_id long, low int")
        .repartition("string")
        .sortWithinPartitions("string", "check", "doc_id", "low")
        .mapInPandas(_later_strings, "doc_id long, low int, high int")
    )
    whole = found.unionByName(halves.drop("data")).where("whole").select("doc_id", "low", "high")
    return whole.unionByName(later)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the ``kept`` bytes of its text, ``n_bytes``, ``n_removed``, ``n_spans``.

    Each byte that a repeated 100-byte string covers goes. ``n_spans`` counts the gaps.
    A null text counts as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = _by_document(repeated_strings(docs))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, low, high in zip(batch["doc_id"], batch["text"], batch["low"], batch["high"], strict=True):
                data, spans = text.encode(), 0
                kept, end = [], 0
                for start, stop in () if low is None else zip(low.tolist(), high.tolist(), strict=True):
                    if start > end or not spans:
                        kept.append(data[end:start])
                        spans += 1
                    end = max(end, stop + LENGTH)
                kept.append(data[end:])
                left = b"".join(kept)
                rows.append((doc_id, left, len(data), len(data) - len(left), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]).astype({"doc_id": "Int64"})

    joined = texts.join(found, texts["doc_id"] == found["_found_id"], "left").select("doc_id", "text", "low", "high")
    return joined.mapInPandas(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def passage_removals(spark: SparkSession, tables: str) -> DataFrame:
    """What repeated passages take from every document, with a digest of the rest."""
    left = without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
