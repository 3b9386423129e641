"""Benchmark decontamination: find test questions and answers in training documents.

The windows of all benchmark items form one Aho-Corasick automaton over word numbers; each document
is read once, and matches are mapped back to offsets in its original text.
"""

from __future__ import annotations

import re
from itertools import repeat

import ahocorasick
from pyspark.sql import DataFrame, functions as F

from tagtrends.llm.tables import map_rows, saved

#: Words are runs of letters, digits and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: The same on UTF-8 bytes: A-Z in lower case, everything between words a blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

SCHEMA = "n_words long, spans array<struct<start: int, end: int>>, hits array<struct<first: int, last: int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class Matcher:
    """The automaton over the items' windows, built where it is used."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = tuple(self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text))
            for start in range(max(1, len(numbers) - window + 1) if numbers else 0):
                owners = windows.setdefault(numbers[start : start + window], set())
                if item is not None:
                    owners.add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for numbers, owners in windows.items():
            self.automaton.add_word(numbers, (len(numbers), owners))
        self.automaton.make_automaton()
        self.empty = not windows

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the merged runs [first, last] of hit words, and the items found."""
        words = words_of(text)
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if words and not self.empty:
            for last, (length, owners) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
                items |= owners
                first = last - length + 1
                while runs and runs[-1][1] >= first - 1:
                    first = min(first, runs.pop()[0])
                runs.append((first, last))
        return len(words), runs, items


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", item_text_column: str = "text", automaton_chars: int = 4_000_000) -> DataFrame:
    """Where benchmark items occur in documents.

    Returns for every row of ``docs``: ``id``, ``n_words``, ``spans`` (character offsets [start, end) in
    the original text), ``n_hit`` (words inside them) and ``items`` (ids as text, sorted). A window is
    ``window`` consecutive words of an item; a shorter item is one window. Null or empty texts have no
    words and match nothing; windows of an item without an id still hit, but name no item.

    One automaton holds up to ``automaton_chars`` characters of items, and every Python worker holds one, at some 140 bytes a
    character. A larger benchmark is divided
    over several automata, which read the documents one after the other.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // automaton_chars
    context = docs.sparkSession.sparkContext
    found = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.array().cast("array<struct<first: int, last: int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    kind = found.schema["id"].dataType.simpleString()
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn) if passes > 1 else items
        shared = context.broadcast([tuple(row) for row in part.collect()])
        last_turn = turn == passes - 1
        found = map_rows(found, _scan(shared, window, last_turn), f"id {kind}, text string, {SCHEMA}")
        if not last_turn:
            found = saved(found.select("id", "text", "hits", "items"), "benchmark-matches")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["last"] - hit["first"] + 1)
    return found.select("id", "n_words", n_hit.alias("n_hit"), "spans", F.array_sort("items").alias("items"))


def _scan(shared, window: int, with_spans: bool):
    def scan(ids, texts, hits, items):
        if not hasattr(shared, "matcher"):
            shared.matcher = Matcher(shared.value, window)
        out = {"id": ids, "text": [None] * len(ids) if with_spans else texts, "n_words": [], "spans": [], "hits": [], "items": []}
        for text, earlier, names in zip(texts, hits, items):
            n_words, runs, found = shared.matcher.find(text)
            runs = merged(runs + [(hit["first"], hit["last"]) for hit in earlier])
            offsets = [match.span() for match in WORD.finditer(text)] if runs and with_spans else []
            out["n_words"].append(n_words)
            out["hits"].append([{"first": first, "last": last} for first, last in runs])
            out["spans"].append([{"start": offsets[first][0], "end": offsets[last][1]} for first, last in runs] if offsets else [])
            out["items"].append(sorted(found.union(names)))
        return out

    return scan


def contaminated(n_hit, n_words):
    """A document is contaminated when at least a twentieth of its words is benchmark text."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
