"""Periodic runs: stretches of a text in which the same words come round again and again.

A run of period q repeats its first q words at least ``repeats`` times, so each of its words occurs at
least that often inside it. Recursive frequency splitting uses this: a word that is rarer than that within
a segment lies in no run of the segment and splits it, and the pieces are counted anew until nothing
splits any more. Most prose falls to pieces at once. Only what survives is scanned lag by lag.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tagtrends.llm.tables import map_rows

#: A segment that still loses words after so many rounds goes to the lag scan as it is, which finds the same runs in it.
ROUNDS = 64
#: Pairs of places that the lag scan compares at once.
CHUNK = 1 << 20


def stable_segments(words: Sequence[Hashable], repeats: int, shortest: int) -> Iterator[tuple[int, int]]:
    """The segments [start, end) that hold all qualifying runs and in which every word occurs at least ``repeats`` times."""
    waiting = [(0, len(words), ROUNDS)]
    while waiting:
        start, end, rounds = waiting.pop()
        if end - start < shortest:
            continue
        part = words[start:end]
        rare = {word for word, times in Counter(part).items() if times < repeats}
        if not rare or not rounds:
            yield start, end
            continue
        at = start
        for place in [i for i, word in enumerate(part, start) if word in rare]:
            if place - at >= shortest:
                waiting.append((at, place, rounds - 1))
            at = place + 1
        waiting.append((at, end, rounds - 1))


def _recurring_places(codes: np.ndarray, repeats: int) -> Iterator[tuple[int, int]]:
    """(lag, place) in ascending order where ``repeats - 1`` places in steps of the lag each equal the next one.

    A run of period q holds that many multiples of q in a row, so looking at multiples only misses none of
    them, and all lags together cost n log n comparisons.
    """
    n, lag = len(codes), 1
    while lag <= n // repeats:
        last = min(n // repeats, lag + max(1, CHUNK * lag // n))
        lags = np.arange(lag, last + 1)
        counts = (n - 1) // lags
        every = np.repeat(lags, counts)
        places = (np.arange(len(every)) - np.repeat(np.cumsum(counts) - counts, counts)) * every
        equal = codes[places] == codes[places + every]
        good = equal.copy()
        for step in range(1, repeats - 1):
            good[:-step] &= equal[step:] & (every[step:] == every[:-step])
            good[-step:] = False
        yield from zip(every[good].tolist(), places[good].tolist())
        lag = last + 1


def _reach(codes: np.ndarray, place: int, lag: int, step: int) -> int:
    """How far from ``place`` in direction ``step`` (1 or -1) words equal those one lag later."""
    room, reached, size = (len(codes) - lag - place if step > 0 else place + 1), 0, 64
    while reached < room:
        size = min(size, room - reached)
        first = place + reached if step > 0 else place - reached - size + 1
        differs = codes[first : first + size] != codes[first + lag : first + lag + size]
        if differs.any():
            return reached + int((differs if step > 0 else differs[::-1]).argmax())
        reached, size = reached + size, size * 2
    return reached


def lag_scan(codes: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all qualifying runs of ``codes``."""
    found: dict[tuple[int, int], int] = {}
    runs: list[tuple[int, int, int]] = []
    owner = np.full(len(codes), -1, np.int64)
    seen = (0, 0)
    for lag, place in _recurring_places(codes, repeats):
        if seen[0] == lag and place < seen[1]:
            continue
        if owner[place] >= 0:
            # a stretch inside a run whose period divides the lag is that run again
            start, length, period = runs[owner[place]]
            if lag % period == 0 and start <= place and place + lag <= start + length:
                continue
        start, end = place - _reach(codes, place, lag, -1) + 1, place + _reach(codes, place, lag, 1)
        seen = (lag, end)
        if end + lag - start >= max(shortest, repeats * lag) and (start, end + lag) not in found:
            found[start, end + lag] = lag
            owner[start : end + lag] = len(runs)
            runs.append((start, end + lag - start, lag))
    return runs


def periodic_runs(words: Sequence[Hashable], repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of the maximal runs of at least ``shortest`` words and ``repeats`` periods, by start and period."""
    runs = []
    for first, end in stable_segments(words, repeats, shortest):
        numbers: dict[Hashable, int] = {}
        codes = np.array([numbers.setdefault(word, len(numbers)) for word in words[first:end]])
        runs += [(first + start, length, period) for start, length, period in lag_scan(codes, repeats, shortest)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with one period left of every run."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


RUN = "struct<start: long, length: long, period: long>"


def find_periodic_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every text's words, and the text with each run cut down to one period.

    Words are runs of anything but ASCII blanks; two are the same when their bytes are. A run has at least
    ``shortest`` words and ``repeats`` (two or more) times its smallest period, and no neighbouring word
    continues it. Runs may overlap. Returns ``id``, ``n_words``, ``runs`` (word numbers from 0, by start and
    period), ``strongest`` (the run that repeats most often; ties: the first; null without runs) and ``text``
    (the words left, with one blank between them). One row per row of ``docs``, whatever its id; a null text has no words.
    """
    def search(ids, texts):
        out = {"id": ids, "n_words": [], "runs": [], "strongest": [], "text": []}
        for text in texts:
            words = (text or b"").split()
            runs = periodic_runs(words, repeats, shortest)
            rows = [{"start": start, "length": length, "period": period} for start, length, period in runs]
            out["n_words"].append(len(words))
            out["runs"].append(rows)
            out["strongest"].append(max(rows, key=lambda run: Fraction(run["length"], run["period"]), default=None))
            out["text"].append(b" ".join(collapsed(words, runs)).decode("utf-8", "replace"))
        return out

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, search, f"id {kind}, n_words long, runs array<{RUN}>, strongest {RUN}, text string")
