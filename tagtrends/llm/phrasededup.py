"""Removing passages of words that recur across a corpus, found with Aho-Corasick automata.

Documents' passages are dealt to shards by their anchors. A shard first confirms which windows of words
recur among its passages, compiles enough of them into an automaton to cover all that recurs, and
then streams every passage through it, which locates each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, functions as F

from tagtrends.llm.hashing import Runs, word_hashes
from tagtrends.llm.passages import Texts, merged_runs, repeated_windows
from tagtrends.llm.tables import ROW_KEY, map_rows, with_row_keys


def _cutter(raw: bytes):
    words = raw.split()
    return lambda start, end: b" ".join(words[start:end])


WORD_TEXTS = Texts(word_hashes, _cutter)


def recurring_phrases(passages: list[tuple[int, ...]], length: int) -> set[tuple[int, ...]]:
    """Phrases of ``length`` words that occur more than once and together cover every word that such a phrase covers."""
    hashes = [Runs(np.array(words, np.uint64)).windows(length) for words in passages]
    values, at, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    recurs, phrases, begin = times[at] > 1, set(), 0
    for words, own in zip(passages, hashes):
        places = np.flatnonzero(recurs[begin : begin + len(own)]).tolist()
        begin += len(own)
        last = None
        for i, place in enumerate(places):
            # the last window that still touches the one before, or else the next one
            if last is None or i + 1 == len(places) or places[i + 1] > last + length:
                phrases.add(words[place : place + length])
                last = place
    return phrases


def locate_phrases(blocks: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """(block, first window, windows): what the recurring phrases of ``length`` words cover in each block."""
    numbers: dict[bytes, int] = {}
    passages = [tuple([numbers.setdefault(word, len(numbers) + 1) for word in block.split(b" ")]) for block in blocks]
    phrases = recurring_phrases(passages, length)
    if not phrases:
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for phrase in phrases:
        automaton.add_word(phrase)
    automaton.make_automaton()
    for block, words in enumerate(passages):
        first = last = None
        for end, _ in automaton.iter(words):
            start = end - length + 1
            if first is not None and start > last + length:
                yield block, first, last - first + 1
                first = None
            first, last = start if first is None else first, start
        if first is not None:
            yield block, first, last - first + 1


def _cut(length: int):
    def run(ids, texts, runs):
        out = {"id": ids, "n_words": [], "removed": [], "text": []}
        for text, found in zip(texts, runs):
            words, spans = (text or b"").split(), merged_runs([(run["first"], run["count"]) for run in found or []], length)
            kept, at = [], 0
            for start, end in spans:
                kept += words[at:start]
                at = end
            out["n_words"].append(len(words))
            out["removed"].append([{"start": start, "end": end} for start, end in spans])
            out["text"].append(b" ".join(kept + words[at:]).decode())
        return out

    return run


def remove_recurring_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of ``length`` words which also starts elsewhere in the corpus.

    Words are runs of anything but ASCII blanks. Returns ``id``, ``n_words``, ``removed`` (word spans [start, end))
    and ``text`` (the remaining words with one blank between them). All occurrences go, the first
    included. A null text has no words. Every row is a document of its own, whether its id is null, repeated or neither.
    """
    items = with_row_keys(docs, F.col(id_column).alias("own_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")).withColumnRenamed(ROW_KEY, "id")
    runs = repeated_windows(items, WORD_TEXTS, length, locate_phrases).groupBy("id").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    kind = items.schema["own_id"].dataType.simpleString()
    return map_rows(items.join(runs, "id", "left").select("own_id", "text", "runs"), _cut(length), f"id {kind}, n_words long, removed array<struct<start: int, end: int>>, text string")
