"""Exact substring deduplication of bytes by deep-shallow suffix sorting.

Suffixes are ordered on their first bytes by a multikey sort. Most are alone after that shallow depth.
The remaining groups have long common prefixes; blind tries order them: a node only knows how many
bytes to skip and the bytes on which its children differ. Suffixes that reach the full length
together are repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tagtrends.llm.hashing import BYTES
from tagtrends.llm.passages import Texts, merged_runs, repeated_windows
from tagtrends.llm.tables import ROW_KEY, map_rows, with_row_keys

BYTE_TEXTS = Texts(lambda raw: BYTES[np.frombuffer(raw, np.uint8)], lambda raw: lambda start, end: raw[start:end])
#: Words of 8 bytes that the multikey sort looks at.
SHALLOW = 3


def _groups(order: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of suffixes sorted by ``keys``: those that share all keys with another one, and their group's number."""
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys]) if len(order) > 1 else new[1:-1]
    together = ~(new[:-1] & new[1:])
    return order[together], (np.cumsum(new[:-1]) - 1)[together]


def repeated_suffixes(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Those of ``suffixes`` (offsets in ``text``) whose first ``length`` bytes also start at another one."""
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for byte in range(8):
        words = (words << np.uint64(8)) | padded[byte : byte + len(text)]
    # the last word ends with the string, and so may overlap the one before
    depths = np.append(np.arange(0, length - 8, 8), length - 8)

    keys = [words[suffixes + depth] for depth in depths[:SHALLOW]]
    order = np.lexsort(keys[::-1])
    rest, group = _groups(suffixes[order], *[key[order] for key in keys])

    found = []
    while len(rest):
        # each group is a node: its children branch off its first suffix at some depth, by the word there
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        leader = np.repeat(rest[first], np.diff(np.append(first, len(rest))))
        branch, word = np.full(len(rest), len(depths)), np.zeros(len(rest), np.uint64)
        level = np.arange(len(rest))
        for place in range(SHALLOW, len(depths)):
            own = words[rest[level] + depths[place]]
            differs = own != words[leader[level] + depths[place]]
            branch[level[differs]], word[level[differs]] = place, own[differs]
            level = level[~differs]
        order = np.lexsort((word, branch, group))
        members, numbers = _groups(order, group[order], branch[order], word[order])
        done = branch[members] == len(depths)
        found.append(rest[members[done]])
        rest, group = rest[members[~done]], numbers[~done]
    return np.concatenate(found) if found else rest


def compare_blocks(blocks: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """(block, first window, windows) for the runs of strings that occur more than once in the blocks."""
    sizes = np.array([len(block) for block in blocks])
    starts = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(blocks)), windows)
    suffixes = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + starts[owner]
    found = np.sort(repeated_suffixes(np.frombuffer(b"".join(blocks), np.uint8), suffixes, length))
    if len(found):
        # blocks are longer than their windows, so a run never goes on into the next block
        first = np.flatnonzero(np.concatenate(([True], np.diff(found) > 1)))
        for at, count in zip(found[first].tolist(), np.diff(np.append(first, len(found))).tolist()):
            block = int(np.searchsorted(starts, at, "right")) - 1
            yield block, at - int(starts[block]), count


def _cut(length: int):
    def run(ids, texts, runs):
        out = {"id": ids, "n_bytes": [], "removed": [], "text": []}
        for text, found in zip(texts, runs):
            raw, spans = text or b"", merged_runs([(run["first"], run["count"]) for run in found or []], length)
            kept, at = [], 0
            for start, end in spans:
                kept.append(raw[at:start])
                at = end
            out["n_bytes"].append(len(raw))
            out["removed"].append([{"start": start, "end": end} for start, end in spans])
            out["text"].append(b"".join(kept) + raw[at:])
        return out

    return run


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Returns ``id``, ``n_bytes``, ``removed`` (byte spans [start, end)) and ``text`` (the remaining bytes; a cut may
    divide a character). All occurrences go, the first included; strings may overlap each other but do
    not cross documents. A null text counts as empty. Every row is a document of its own, whether its id is null, repeated or neither.
    """
    items = with_row_keys(docs, F.col(id_column).alias("own_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")).withColumnRenamed(ROW_KEY, "id")
    runs = repeated_windows(items, BYTE_TEXTS, length, compare_blocks).groupBy("id").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    kind = items.schema["own_id"].dataType.simpleString()
    return map_rows(items.join(runs, "id", "left").select("own_id", "text", "runs"), _cut(length), f"id {kind}, n_bytes long, removed array<struct<start: int, end: int>>, text binary")
