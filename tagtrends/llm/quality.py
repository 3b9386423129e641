"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics. Good and bad documents get a normal
density each, whose covariance is shrunk towards the pooled one and towards its diagonal. The score
is the probability of the good class, from the difference of the two Mahalanobis log densities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tagtrends.llm.tables import map_rows

FEATURES = (
    "log_words", "upper", "symbols", "digits", "bars", "word_length", "word_length_spread", "distinct_words", "top_word",
    "repeated_neighbours", "repeated_lines", "marked_words",
)
_KINDS = np.zeros(256, np.int64)  # 1 capital, 2 symbol, 3 digit, 4 bar, 0 anything else
_KINDS[65:91] = 1
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-|"]] = 2
_KINDS[48:58] = 3
_KINDS[ord("|")] = 4


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text; an empty or null text gives those of no words."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), raw.splitlines()
    n = len(words) or 1
    kinds = np.bincount(_KINDS[np.frombuffer(raw, np.uint8)], minlength=5) / max(1, len(raw))
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    counts = Counter(words)
    ends = sum(word[-1] in b"!$%&*#|" for word in words)
    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    shares = [kinds[1], kinds[2], kinds[3], kinds[4]]
    return [
        float(np.log1p(len(words))), *np.sqrt(shares).tolist(), float(np.log1p(lengths.mean())), float(np.log1p(lengths.std())),
        float(np.log((len(counts) + 1) / (n + 1))), float(np.sqrt(max(counts.values(), default=0) / n)), float(np.sqrt(neighbours / n)),
        float(np.sqrt(1 - len(set(lines)) / len(lines))) if lines else 0.0, float(np.sqrt(ends / n)),
    ]


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``x``, the vector of ``FEATURES``, of every document."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_rows(source, lambda ids, texts: {"id": ids, "x": [statistics(text) for text in texts]}, f"id {source.schema['id'].dataType.simpleString()}, x array<double>")


@dataclass
class Discriminant:
    means: np.ndarray
    factors: list[np.ndarray]  # inverse Cholesky factors of the two covariances
    offsets: np.ndarray  # log prior minus half the log determinant

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        logs = [self.offsets[k] - 0.5 * (((x - self.means[k]) @ self.factors[k].T) ** 2).sum(axis=1) for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, to_pooled: float = 0.2, to_diagonal: float = 0.1) -> Discriminant:
    """Fit from rows (``x``, ``label`` 0 or 1). Spark sums the moments over all rows; only those sums reach the driver.

    A class without rows takes the pooled mean and covariance, so that the score is the prior.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    at = lambda i: F.col("x")[i]
    sums = labelled.where("label IN (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(at(i)) for i in range(d)]).alias("first"), F.array(*[F.sum(at(i) * at(j)) for i, j in pairs]).alias("second")
    ).collect()
    n, first, second = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in sums:
        n[row["label"]], first[row["label"]] = row["n"], row["first"]
        for (i, j), value in zip(pairs, row["second"]):
            second[row["label"], i, j] = second[row["label"], j, i] = value
    total = max(n.sum(), 1)
    centre = first.sum(axis=0) / total
    means = np.array([first[k] / n[k] if n[k] else centre for k in (0, 1)])
    scatter = np.array([second[k] - n[k] * np.outer(means[k], means[k]) for k in (0, 1)])
    pooled = scatter.sum(axis=0) / total
    factors, offsets = [], []
    for k in (0, 1):
        own = scatter[k] / n[k] if n[k] > d else pooled
        mixed = (1 - to_pooled) * own + to_pooled * pooled
        mixed = (1 - to_diagonal) * mixed + to_diagonal * np.diag(np.diag(mixed)) + 1e-4 * np.eye(d)
        lower = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log((n[k] + 1) / (total + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(means, factors, np.array(offsets))


def score_quality(features: DataFrame, model: Discriminant) -> DataFrame:
    """``id`` and ``score`` of every row of ``document_statistics``."""
    kind = features.schema["id"].dataType.simpleString()
    return map_rows(features.select("id", "x"), lambda ids, xs: {"id": ids, "score": model.score(np.array(xs)).tolist()}, f"id {kind}, score double", rows=10_000)
