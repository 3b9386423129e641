"""Toxicity by a classifier chain.

Abuse is recognised by how words begin, which also covers inflected forms. Linear models predict the
categories one after the other; each later model also gets the earlier categories' probabilities. In
training these come from models that did not see the row (out-of-fold), as they will in use.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tagtrends.llm.decontamination import words_of
from tagtrends.llm.tables import map_rows, saved

#: Lengths in bytes of the word beginnings that serve as terms; 99 is the whole word.
BEGINNINGS = (4, 5, 6, 99)


def terms_of(text: str | None) -> set[bytes]:
    words = set(words_of(text))
    return {word[:size] for size in BEGINNINGS for word in words if size == 99 or len(word) > size}


def training_sample(docs: DataFrame, labels: DataFrame, categories: list[str], most: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id``, ``text``, categories) of about ``most`` labelled documents, chosen by a hash of the id; rows with a null label do not count."""
    known = labels.select(F.col(id_column).alias("id"), *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    share = min(1.0, most / max(1, known.count()))
    known = saved(known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000), "toxicity-labels")
    return saved(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(known, "id"), "toxicity-sample")


def _count_terms(among: frozenset[bytes] | None):
    def run(texts):
        tally = Counter(term for text in texts for term in (terms_of(text) if among is None else terms_of(text) & among))
        return {"term": list(tally), "n": list(tally.values())}

    return run


def learn_terms(sample: DataFrame, label: str, most: int = 400, least_docs: int = 3) -> list[bytes]:
    """The ``most`` terms that set apart documents with ``label``, from the documents of a sample that hold them.

    Terms are ordered by the gap between their shares in both groups, in standard errors. Only terms
    of at least ``least_docs`` labelled documents are counted in the others, so the sample bounds the list.
    """
    def counts(value: int, among: frozenset[bytes] | None = None) -> DataFrame:
        rows = sample.where(F.col(label) == value).select("text")
        return map_rows(rows, _count_terms(among), "term binary, n long", rows=2000).groupBy("term").agg(F.sum("n").alias("n"))

    totals = {row["y"]: row["count"] for row in sample.groupBy(F.col(label).alias("y")).count().collect()}
    bad, clean = max(1, totals.get(1, 0)), max(1, totals.get(0, 0))
    often = {bytes(row["term"]): row["n"] for row in counts(1).where(F.col("n") >= least_docs).collect()}
    others = {bytes(row["term"]): row["n"] for row in counts(0, frozenset(often)).collect()} if often else {}
    gaps = {t: (n / bad - others.get(t, 0) / clean) / ((n + others.get(t, 0) + 1) / (bad + clean) / bad) ** 0.5 for t, n in often.items()}
    return sorted((t for t, gap in gaps.items() if gap > 3), key=lambda t: (-gaps[t], t))[:most]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last one is the constant, which is free."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class Chain:
    categories: list[str]
    terms: dict[bytes, int]
    weights: list[np.ndarray]

    def vector(self, text: str | None) -> np.ndarray:
        """Which terms occur, and last the logarithm of how many do."""
        found = [self.terms[term] for term in terms_of(text) & self.terms.keys()]
        x = np.zeros(len(self.terms) + 1)
        x[found] = 1
        x[-1] = np.log1p(len(found))
        return x

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities (rows, categories)."""
        for w in self.weights:
            x = np.hstack([x, _probability(x, w)[:, None]])
        return x[:, x.shape[1] - len(self.weights):]


def fit_chain(rows: DataFrame, categories: list[str], folds: int = 3, penalty: float = 1.0) -> Chain:
    """Fit from a sample (``id``, ``text``, one 0/1 column per category), the categories in chain order.

    Terms are learnt from the last category. Without any rows the chain calls nothing toxic.
    """
    terms = learn_terms(rows, categories[-1])
    chain = Chain(categories, {term: i for i, term in enumerate(terms)}, [])

    def encode(ids, texts, *labels):
        found = [sorted(chain.terms[t] for t in terms_of(text) & chain.terms.keys()) for text in texts]
        return {"fold": [i % folds for i in ids], "found": found, "labels": [list(map(int, y)) for y in zip(*labels)]}

    sample = map_rows(rows.select(F.xxhash64("id").alias("id"), "text", *categories), encode, "fold int, found array<int>, labels array<int>").collect()
    if not sample:
        chain.weights = [np.append(np.zeros(len(terms) + 1 + k), -5.0) for k in range(len(categories))]
        return chain
    x = np.zeros((len(sample), len(terms) + 1))
    for i, row in enumerate(sample):
        x[i, row["found"]] = 1
        x[i, -1] = np.log1p(len(row["found"]))
    fold, y = np.array([row["fold"] for row in sample]), np.array([row["labels"] for row in sample])
    for k in range(len(categories)):
        chain.weights.append(_logistic(x, y[:, k], penalty))
        unseen = np.zeros(len(x))
        for f in range(folds):
            if (fold == f).any() and (fold != f).any():
                unseen[fold == f] = _probability(x[fold == f], _logistic(x[fold != f], y[fold != f, k], penalty))
        x = np.hstack([x, unseen[:, None]])
    return chain


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``probabilities`` (one per category) and ``toxic`` (the last of them reaches ``threshold``) of every document.

    A null or empty text has no terms and gets the chain's base rates.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def score(ids, texts):
        found = chain.predict(np.array([chain.vector(text) for text in texts]))
        return {"id": ids, "probabilities": found.tolist(), "toxic": (found[:, -1] >= threshold).tolist()}

    return map_rows(source, score, f"id {source.schema['id'].dataType.simpleString()}, probabilities array<double>, toxic boolean")
