"""Passages of a fixed length that occur more than once in a corpus.

Texts are sequences of symbols (bytes or words), and a window is ``length`` symbols in a row. Each
window is filed under an anchor: the run of ``anchor`` symbols inside it with the lowest hash. Equal
windows have equal anchors wherever they stand, and neighbouring windows mostly share theirs, so a
text becomes a few blocks of windows instead of one row per symbol. A block whose anchor occurs
nowhere else holds no repeated window. All other blocks go to the caller's ``compare``, which finds the
repeated windows of many anchors at once. Of equal blocks it gets two, however many there are, and what it
finds in them holds for every copy. An anchor with very many different blocks is not compared in one task: its blocks become
texts of their own and are divided again under longer anchors, in the end under whole windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagtrends.llm.hashing import Runs
from tagtrends.llm.tables import map_rows, saved

#: Different blocks of one anchor that are compared in one task.
TOGETHER = 4000
#: Symbols' bytes that are compared at once.
CHUNK = 4_000_000


@dataclass(frozen=True)
class Texts:
    """How a text reads as symbols: their hashes, and the bytes of the symbols [start, end)."""

    symbols: Callable[[bytes], np.ndarray]
    cut: Callable[[bytes], Callable[[int, int], bytes]]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def blocks(symbols: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The windows of one text in blocks: (first window, windows, key, hash of all their symbols, whether a window may repeat inside)."""
    if len(symbols) < length:
        return (np.zeros(0, np.int32),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    runs, width = Runs(symbols), length - anchor + 1
    hashes = runs.windows(anchor)
    keys = _lowest(hashes, width)
    goes_on = np.append(keys[1:] == keys[:-1], False)
    # when the key lasts beyond the window that starts with its run, that run occurs again nearby
    inside = goes_on & (hashes[: len(keys)] == keys)
    new = np.concatenate(([True], ~goes_on[:-1]))
    first = np.flatnonzero(new)
    since = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    first = np.flatnonzero(since % width == 0)
    count = np.diff(np.append(first, len(keys)))
    body = runs.hash(first, first + count - 1 + length)
    return first.astype(np.int32), count.astype(np.int32), keys[first].view(np.int64), body.view(np.int64), np.logical_or.reduceat(inside, first)


def _file(texts: Texts, length: int, anchor: int):
    def run(ids, values):
        found = [blocks(texts.symbols(value or b""), length, anchor) for value in values]
        first, count, key, body, inside = (np.concatenate(column) for column in zip(*found))
        owners = np.repeat(np.arange(len(ids)), [len(x[0]) for x in found])
        return {"id": [ids[i] for i in owners], "first": first, "count": count, "key": key, "body": body, "inside": inside}

    return run


def _extract(texts: Texts, length: int):
    def run(values, wanted):
        out = {"key": [], "body": [], "text": [], "again": []}
        for value, parts in zip(values, wanted):
            cut = texts.cut(value or b"")
            for part in parts:
                out["key"].append(part["key"])
                out["body"].append(part["body"])
                out["again"].append(part["again"])
                out["text"].append(cut(part["first"], part["first"] + part["count"] - 1 + length))
        return out

    return run


RANGES = "key long, body long, first int, count int"


def _in_chunks(compare: Callable[[list[bytes], int], Iterator[tuple[int, int, int]]], length: int):
    """Run ``compare`` on the blocks of a partition, which is sorted by key, without dividing a key."""
    def answer(rows: list[tuple]) -> pa.RecordBatch:
        # a second copy of the blocks that occur more than once
        found = compare([row[2] for row in rows] + [row[2] for row in rows if row[3]], length)
        found = [run for run in found if run[0] < len(rows)]
        columns = [[rows[i][0] for i, _, _ in found], [rows[i][1] for i, _, _ in found], [x[1] for x in found], [x[2] for x in found]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["key", "body", "first", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > CHUNK and row[0] != rows[-1][0]:
                    yield answer(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield answer(rows)

    return run


def repeated_windows(items: DataFrame, texts: Texts, length: int, compare, anchors: tuple[int, ...] | None = None) -> DataFrame:
    """(``id``, ``first``, ``count``): runs of windows of ``items`` (``id``, ``text`` as bytes) that occur more than once.

    ``compare(blocks, length)`` gets the bytes of different blocks and yields (block, first, count) for
    the runs of windows that occur again in them. Ids are unique and not null.
    """
    anchor, *longer = anchors or (length // 2, length - length // 25, length)
    kind = items.schema["id"].dataType.simpleString()
    rows = saved(map_rows(items.select("id", "text"), _file(texts, length, anchor), f"id {kind}, first int, count int, key long, body long, inside boolean"), "passage-blocks")
    often = rows.groupBy("key").agg((F.count(F.lit(1)) + F.max(F.col("inside").cast("int"))).alias("times")).where("times > 1").select("key")
    rows = saved(rows.join(often, "key"), "passage-candidates")

    bodies = rows.groupBy("key", "body").agg(F.count(F.lit(1)).alias("copies"), F.max("inside").alias("inside"), F.min(F.struct("id", "first", "count")).alias("at"))
    kinds = bodies.groupBy("key").agg(F.count(F.lit(1)).alias("bodies"))
    bodies = saved(bodies.join(kinds, "key"), "passage-bodies")

    compared = bodies.where("bodies > 1 OR inside OR copies > 1")
    wanted = compared.groupBy("at.id").agg(F.collect_list(F.struct("key", "body", "at.first", "at.count", (F.col("copies") > 1).alias("again"))).alias("wanted"))
    different = map_rows(items.join(wanted, "id").select("text", "wanted"), _extract(texts, length), "key long, body long, text binary, again boolean", rows=64)
    crowded = saved(_crowded(bodies), "passage-crowded")
    if longer and not crowded.isEmpty():
        different = saved(different, "passage-texts")
        copies = F.explode(F.when(F.col("again"), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))).alias("copy")
        parts = different.join(crowded, "key", "left_semi").select("key", "body", "text", copies).select(F.struct("key", "body", "copy").alias("id"), "text")
        again = repeated_windows(saved(parts, "passage-parts"), texts, length, compare, tuple(longer)).where("id.copy = 1").select("id.key", "id.body", "first", "count")
        different = different.join(crowded, "key", "left_anti")
    else:
        again = None
    found = different.repartition("key").sortWithinPartitions("key").mapInArrow(_in_chunks(compare, length), RANGES)
    found = found if again is None else found.unionByName(again)
    return rows.select("id", "key", "body", F.col("first").alias("at")).join(found, ["key", "body"]).select("id", (F.col("at") + F.col("first")).alias("first"), "count")


def _crowded(bodies: DataFrame) -> DataFrame:
    """The anchors with too many different blocks for one task."""
    return bodies.where(F.col("bodies") > TOGETHER).select("key").distinct()


def merged_runs(runs: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The symbols [start, end) that runs (first window, windows) cover, joined where they touch."""
    out: list[tuple[int, int]] = []
    for first, count in sorted(runs):
        end = first + count - 1 + length
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out
