"""Language identification by rank-order profiles of letter sequences.

A profile lists a language's most frequent letter trigrams in order. A document's own list is compared
with each profile: every trigram counts the difference of its two ranks, or the full length of the
profile when that lacks it. The language with the smallest sum wins.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from tagtrends.llm.tables import map_rows

UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point the lower-case letter it stands for, or 0."""
    points = np.zeros(0x110000, np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            points[point] = ord(low) if len(low := char.lower()) == 1 else point
    return points


def trigrams(text: str | None) -> np.ndarray:
    """Codes of the text's letter trigrams; a blank stands for each gap between words and for both ends."""
    letters = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    kept = letters[(letters > 0) | (np.concatenate(([1], letters[:-1])) > 0)] if len(letters) else letters
    if not kept.any():
        return np.zeros(0, np.uint64)
    padded = np.concatenate(([0] if kept[0] else [], kept, [0] if kept[-1] else [])).astype(np.uint64)
    codes = (padded[:-2] << np.uint64(42)) | (padded[1:-1] << np.uint64(21)) | padded[2:]
    return codes[padded[1:-1] > 0]


def ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, ties by code."""
    values, counts = np.unique(codes, return_counts=True)
    return values[np.lexsort((values, -counts))[:size]]


class Profiles:
    def __init__(self, by_language: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(by_language), size
        self.codes = np.unique(np.array([code for codes in by_language.values() for code in codes], np.uint64))
        self.ranks = np.full((len(self.languages), len(self.codes)), -1)
        for row, language in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.codes, np.array(by_language[language], np.uint64))] = np.arange(len(by_language[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        own = ranked(trigrams(text), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        ranks = np.where(self.codes[at] == own, self.ranks[:, at], -1)
        distances = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(distances.argmin())
        return self.languages[best], float(1 - distances[best] / (self.size * len(own)))


def learn_profiles(docs: DataFrame, size: int = 300, docs_per_language: int = 2000, id_column: str = "doc_id",
                   text_column: str = "text", language_column: str = "lang") -> dict[str, list[int]]:
    """Each language's ``size`` most frequent trigrams, from about ``docs_per_language`` documents of it, chosen by a hash of the id.

    Rows without a language are not used. The result has one short list per language.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).alias("text")).where("language IS NOT NULL")
    share = F.lit(0.0)
    for row in rows.groupBy("language").count().collect():
        share = F.when(F.col("language") == row["language"], F.lit(min(1.0, docs_per_language / row["count"]))).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(_, languages, texts):
        out = {"language": [], "code": [], "n": []}
        for language in set(languages):
            codes, counts = np.unique(np.concatenate([trigrams(t) for l, t in zip(languages, texts) if l == language]), return_counts=True)
            out["language"] += [language] * len(codes)
            out["code"] += codes.astype(np.int64).tolist()
            out["n"] += counts.tolist()
        return out

    counted = map_rows(chosen, count, "language string, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "code"))
    profiles: dict[str, list[int]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= size).orderBy("language", "place").collect():
        profiles.setdefault(row["language"], []).append(row["code"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = 300, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``language`` and ``score`` (0 to 1, the closeness to the profile) of every document.

    A text that is null or has no letter is ``und`` with score 0. Ties go to the first language by name.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    model = Profiles(profiles, size)

    def predict(ids, texts):
        found = [model.predict(text) for text in texts]
        return {"id": ids, "language": [x[0] for x in found], "score": [x[1] for x in found]}

    return map_rows(source, predict, f"id {source.schema['id'].dataType.simpleString()}, language string, score double")
