"""Spelling variants: words that differ by one letter, grouped under the form that is far more common.

A word is seen as the multiset of its letters, a binary vector with one place per letter and repetition.
One letter inserted, deleted or replaced changes at most two places. PartEnum signatures find all such
pairs with equal keys alone: the places are dealt to seven parts, and a signature is what the vector
holds in five of them. Two changes touch at most two parts, so near words agree on one of the 21
signatures at least. An equi-join on the signatures gives the candidates, and the edit distance decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tagtrends.llm.hashing import mix
from tagtrends.llm.tables import map_rows, saved, small_batches

#: Letters of Western European languages.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
#: A vector that differs in up to CHANGES places shares a signature of PARTS - CHANGES parts.
PARTS, CHANGES = 7, 2
#: Signatures with more words than this are divided further.
FEW = 64
#: Distinct words that a task adds up before it hands them on.
TOGETHER = 200_000


def folded(word: str) -> str:
    """``word`` with A-Z in lower case, other letters as they are."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def count_words(docs: DataFrame, text_column: str = "text", shortest: int = 6) -> DataFrame:
    """(``word``, ``n``): how often each run of letters of at least ``shortest`` letters occurs in all texts."""
    def rows(counts: Counter) -> pa.RecordBatch:
        words: Counter = Counter()
        for word, n in counts.items():
            if len(word) >= shortest:
                words[folded(word)] += n
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(LETTERS.findall(text.as_py() or ""))
                if len(counts) > TOGETHER:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    small_batches(docs.sparkSession)
    return docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@cache
def _place(letter: str, repetition: int) -> tuple[int, int]:
    """The part that a place of the vector belongs to, and a random value for it."""
    value = int(mix(np.array([ord(letter) << 32 | repetition], np.uint64))[0])
    return value % PARTS, value


def signatures(words: list[str]) -> np.ndarray:
    """Per word a row of numbers: one for what its vector holds in each choice of ``PARTS - CHANGES`` parts."""
    sums = np.zeros((len(words), PARTS), np.uint64)
    for row, word in enumerate(words):
        parts = [0] * PARTS
        for letter in set(word):
            for repetition in range(word.count(letter)):
                part, value = _place(letter, repetition)
                parts[part] += value
        sums[row] = [part & 0xFFFFFFFFFFFFFFFF for part in parts]
    whole = sums.sum(axis=1)
    keys = [whole - sums[:, a] - sums[:, b] + np.uint64(i) for i, (a, b) in enumerate(combinations(range(PARTS), CHANGES))]
    return mix(np.stack(keys, axis=1)).view(np.int64)


def _halves(word: Column, key: Column) -> Column:
    """Keys that near words with a common signature share too: one of them holds a half of the shorter word that is equal in both.

    Which of the two is shorter is not known, so a word gives the keys for its own length and for one letter less.
    """
    keys = []
    for size in (F.length(word), F.length(word) - 1):
        half = F.floor(size / 2).cast("int")
        keys += [F.xxhash64(key, size, F.lit("start"), F.left(word, half)), F.xxhash64(key, size, F.lit("end"), F.right(word, half))]
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``other``, ``n``): every pair of ``words`` (``word``, ``n``) one letter apart, from both sides, with the count of the other."""
    signed = map_rows(words.select("word", "n"), lambda word, n: {"word": word, "n": n, "keys": list(signatures(word))}, "word string, n long, keys array<long>", rows=4096)
    keys = saved(signed.select("word", "n", F.explode("keys").alias("key")), "spelling-signatures")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
    divided = F.when(F.col("words") > FEW, _halves(F.col("word"), F.col("key"))).otherwise(F.array("key"))
    keys = keys.join(shared, "key").select("word", "n", F.explode(divided).alias("key"))
    left, right = keys.select("key", "word", F.col("n").alias("own")), keys.select("key", F.col("word").alias("other"), "n")
    apart = (F.col("word") < F.col("other")) & (F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1)
    pairs = saved(left.join(right, "key").where(apart).select("word", "own", "other", "n").distinct(), "spelling-pairs")
    return pairs.select("word", "other", "n").unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("own").alias("n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where following ``form`` from each ``word`` ends. Every pass doubles the steps taken; forms never lead in a circle."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_column: str = "text", shortest: int = 6, fewest: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts, each with the more common spelling it is probably a variant of.

    Words are runs of letters (A-Z and the accented letters of Latin-1), A-Z in lower case, with at least
    ``shortest`` letters and ``fewest`` occurrences. Returns one row per word: ``word``, ``form`` (of the words
    one letter apart the most common, ties: the first in code-point order, if it is at least ``ratio`` times as
    common, else null), ``root`` (where following forms ends; the word itself without one), ``n`` (occurrences),
    ``n_near`` (words one letter apart) and ``form_n``. Null and empty texts have no words; no other column matters.
    ``ratio`` is above 1.
    """
    words = saved(count_words(docs, text_column, shortest).where(F.col("n") >= fewest), "spelling-words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ), "spelling-forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
