"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find what is written in full. A skip-chain conditional random field finds more: it labels every
token that holds a digit or an ``@``, from the token's form and its neighbours. Tokens side by side share
a potential (the chain), and so do tokens of a document that repeat each other, however far apart (the
skip links). What the patterns found is given; message passing then carries it along chain and links,
so that a number known as a phone number in one place is one wherever it occurs again.

Other tokens cannot carry personal data of these kinds. Their label is fixed, which cuts the chain into
short pieces and leaves nothing to compute for most of a text. All tokens that repeat each other link to one
shared node instead of to one another, so their number does not square the work.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tagtrends.llm.tables import map_rows, saved

KINDS = ("email", "ip", "card", "phone")
#: The label of tokens that are no personal data; label i + 1 is KINDS[i].
NONE = 0

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
#: A word with a digit or an @, words being runs of anything but ASCII blanks.
TOKEN = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
WORD_BEFORE, WORD_AFTER = re.compile(r"([^ \t-\r]+)[ \t-\r]+$"), re.compile(r"[ \t-\r]+([^ \t-\r]+)")
EDGES = ".,;:!?\"'`()[]{}<>|=*#&%$"

Span = tuple[int, int, int]  # label, start, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(part.isascii() and part.isdigit() and len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts)


def patterns(text: str) -> list[Span]:
    """What is personal data by its form alone, per kind from left to right and without overlaps."""
    spans, at, free = [], text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at) if start < at else None
        free = match.end() if match else at + 1
        if match:
            spans.append((1, start, free))
        at = text.find("@", free)
    if DIGITS.search(text):
        spans += [(2, *m.span()) for m in IP.finditer(text) if is_ip(m.group())]
        for match in CARD.finditer(text):
            digits = match.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append((3, *match.span()))
        spans += [(4, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.findall(m.group())) <= 15]
    return spans


def plausible(label: int, text: str) -> bool:
    """Whether ``text`` can be data of that kind, written in full or not."""
    digits = "".join(DIGITS.findall(text))
    return (
        bool(DOMAIN.search(text)) if label == 1 else is_ip(text) if label == 2
        else 13 <= len(digits) <= 19 and luhn(digits) if label == 3 else 7 <= len(digits) <= 15 and not re.search(r"[^ ()+./0-9-]", text)
    )


@dataclass
class Tokens:
    """The tokens of one or more texts, with their chain and the groups of those that repeat each other."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    known: list[int] = field(default_factory=list)
    follows: list[bool] = field(default_factory=list)  # whether only blanks lie between the token and the one before
    group: list[int] = field(default_factory=list)  # of repeated tokens, or -1
    groups: int = 0

    def add(self, text: str, spans: list[Span]) -> None:
        """Add the tokens of ``text``; those that touch one of ``spans`` are known to have its label."""
        own, keys, last, at = [], [], None, 0
        ordered = sorted(spans, key=lambda span: span[1])
        for match in TOKEN.finditer(text):
            start, end = match.span()
            word = match.group()
            while at < len(ordered) and ordered[at][2] <= start:
                at += 1
            label = ordered[at][0] if at < len(ordered) and ordered[at][1] < end else NONE
            digits = "".join(DIGITS.findall(word[:64]))
            self.spans.append((start, end))
            self.features.append(_features(text, word, digits, start, end))
            self.known.append(label)
            self.follows.append(last is not None and not text[last:start].strip(" \t\n\r\v\f"))
            own.append(len(self.group))
            keys.append(digits[-7:] if len(digits) >= 7 and "@" not in word else word.strip(EDGES).lower() if "@" in word else None)
            self.group.append(-1)
            last = end
        times = Counter(key for key in keys if key)
        numbers = {key: self.groups + i for i, key in enumerate(key for key, n in times.items() if n > 1)}
        self.groups += len(numbers)
        for place, key in zip(own, keys):
            self.group[place] = numbers.get(key, -1)


def _features(text: str, word: str, digits: str, start: int, end: int) -> list[str]:
    """What the field sees of a token. The plus sign that the phone pattern asks for is left out, so that numbers without it can be told too."""
    shape = re.sub(r"[0-9]+", lambda m: "3" if len(m.group()) < 4 else "4" if len(m.group()) == 4 else "9", re.sub(r"[^\W0-9_]+", "a", word.strip(EDGES + "+")[:64]))
    before, after = WORD_BEFORE.search(text, max(0, start - 32), start), WORD_AFTER.match(text, end, end + 32)
    return [
        "any", f"shape {shape[:16]}", f"digits {len(digits)}", f"check {len(digits) > 12 and luhn(digits)}", f"ip {is_ip(word.strip(EDGES))}",
        f"before {before.group(1).strip(EDGES).lower() if before else ''}", f"after {after.group(1).strip(EDGES).lower() if after else ''}",
    ]


@dataclass
class Field:
    """A skip-chain conditional random field: weights of features per label, and log potentials of labels side by side and of repeats."""

    weights: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray


def fit_field(rows: Iterable[tuple[list[str], int, int, int]], steps: int = 300, penalty: float = 1e-4) -> Field:
    """Fit the field piece by piece to tokens: (features, label, label of the token before or -1, label of an earlier repeat or -1)."""
    rows, labels = list(rows), len(KINDS) + 1
    names = [name for name, n in Counter(name for row in rows for name in row[0]).items() if n > 2]
    place = {name: i for i, name in enumerate(names)}
    own = [[place[name] for name in row[0] if name in place] for row in rows]
    token, column = np.repeat(np.arange(len(rows)), [len(x) for x in own]), np.array([i for x in own for i in x], np.int64)
    target = np.eye(labels)[[row[1] for row in rows]] if rows else np.zeros((0, labels))
    weights, speed = np.zeros((len(names), labels)), np.full((len(names), labels), 1e-8)
    for _ in range(steps if rows else 0):
        score = np.stack([np.bincount(token, weights[column, k], len(rows)) for k in range(labels)], axis=1)
        p = np.exp(score - score.max(axis=1, keepdims=True))
        error = p / p.sum(axis=1, keepdims=True) - target
        slope = np.stack([np.bincount(column, error[token, k], len(names)) for k in range(labels)], axis=1) / len(rows) + penalty * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)

    def potential(pairs: list[tuple[int, int]], limit: float) -> np.ndarray:
        counts = np.full((labels, labels), 0.5)
        for pair in pairs:
            counts[pair] += 1
        counts /= counts.sum()
        return np.log(counts / counts.sum(axis=1, keepdims=True) / counts.sum(axis=0)).clip(-limit, limit)

    skips = [(row[3], row[1]) for row in rows if row[3] >= 0]
    return Field(dict(zip(names, weights)), potential([(row[2], row[1]) for row in rows if row[2] >= 0], 3), potential(skips + [(b, a) for a, b in skips], 2))


def beliefs(tokens: Tokens, model: Field, rounds: int = 30) -> np.ndarray:
    """The probability of every label for every token, by loopy message passing."""
    labels, n = len(KINDS) + 1, len(tokens.spans)
    own = np.zeros((n + tokens.groups, labels))
    for i, (names, label) in enumerate(zip(tokens.features, tokens.known)):
        if label:
            own[i] = -20
            own[i, label] = 0
        else:
            own[i] = sum((model.weights[name] for name in names if name in model.weights), np.zeros(labels))
    second = np.flatnonzero(tokens.follows)
    repeated = np.flatnonzero(np.array(tokens.group) >= 0)
    a = np.concatenate((second - 1, repeated)).astype(int)
    b = np.concatenate((second, n + np.array(tokens.group)[repeated])).astype(int)
    potential = np.concatenate((np.broadcast_to(model.chain, (len(second), labels, labels)), np.broadcast_to(model.skip, (len(repeated), labels, labels))))
    to_b, to_a = np.zeros((len(a), labels)), np.zeros((len(a), labels))

    def gathered() -> np.ndarray:
        total = own.copy()
        np.add.at(total, b, to_b)
        np.add.at(total, a, to_a)
        return total

    for _ in range(rounds if len(a) else 0):
        total = gathered()
        new_b = np.logaddexp.reduce((total[a] - to_a)[:, :, None] + potential, axis=1)
        new_a = np.logaddexp.reduce((total[b] - to_b)[:, None, :] + potential, axis=2)
        new_b -= new_b.max(axis=1, keepdims=True)
        new_a -= new_a.max(axis=1, keepdims=True)
        moved = max(np.abs(new_b - to_b).max(), np.abs(new_a - to_a).max())
        to_b, to_a = (to_b + new_b) / 2, (to_a + new_a) / 2
        if moved < 1e-3:
            break
    total = gathered()[:n]
    p = np.exp(total - total.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def added_spans(text: str, tokens: Tokens, first: int, last: int, p: np.ndarray, threshold: float) -> list[Span]:
    """The spans of tokens [first, last), all of ``text``, that are personal data by the field and untouched by a pattern."""
    found, run = [], []
    for i in range(first, last + 1):
        label = int(p[i].argmax()) if i < last and not tokens.known[i] else NONE
        label = label if label and p[i, label] >= threshold else NONE
        if run and not (label == run[0] and tokens.follows[i]):
            start, end = tokens.spans[run[1]][0], tokens.spans[i - 1][1]
            start, end = end - len(text[start:end].lstrip(EDGES)), start + len(text[start:end].rstrip(EDGES))
            if text[start - 1 : start] == "(" and ")" in text[start:end]:
                start -= 1
            if start < end and plausible(run[0], text[start:end]):
                found.append((run[0], start, end))
            run = []
        if label and not run:
            run = [label, i]
    return found


def training_tokens(docs: DataFrame, documents: int = 20_000, tokens: int = 50_000, id_column: str = "doc_id", text_column: str = "text") -> list:
    """Tokens to fit the field to, labelled by the patterns, from a bounded sample: up to ``tokens`` tokens of up to ``documents`` documents.

    A hash of the id chooses them, so reruns agree. Documents without an id are not used.
    """
    ids = docs.select(F.col(id_column).alias("id")).where("id IS NOT NULL").distinct().orderBy(F.xxhash64("id"), "id").limit(documents)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(saved(ids, "personal-data-sample"), "id", "left_semi")

    def label(texts):
        out = {"features": [], "label": [], "before": [], "repeat": []}
        for text in texts:
            part = Tokens()
            part.add(text or "", patterns(text or ""))
            seen: dict[int, int] = {}
            out["features"] += part.features
            out["label"] += part.known
            out["before"] += [part.known[i - 1] if follows else -1 for i, follows in enumerate(part.follows)]
            for group, known in zip(part.group, part.known):
                out["repeat"].append(seen.get(group, -1) if group >= 0 else -1)
                seen[group] = known
        return out

    found = saved(map_rows(rows.select("text"), label, "features array<string>, label int, before int, repeat int"), "personal-data-tokens")
    return [tuple(row) for row in found.orderBy(F.xxhash64(*found.columns), *found.columns).limit(tokens).collect()]


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(docs: DataFrame, model: Field, threshold: float = 0.9, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every text, by kind in the order of ``KINDS`` and then by place.

    Returns ``id``, ``base`` (what the patterns find) and ``spans`` (the same and what the field adds with a
    probability of at least ``threshold``), as character offsets [start, end). Added spans touch no base span. One row per row
    of ``docs``, whatever its id; null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[label - 1], "start": start, "end": end} for label, start, end in sorted(spans)]

    def find(ids, texts):
        tokens, base, places = Tokens(), [], [0]
        for text in texts:
            base.append(patterns(text or ""))
            tokens.add(text or "", base[-1])
            places.append(len(tokens.spans))
        p = beliefs(tokens, shared.value) if tokens.spans else np.zeros((0, len(KINDS) + 1))
        more = [added_spans(text or "", tokens, places[i], places[i + 1], p, threshold) for i, text in enumerate(texts)]
        return {"id": ids, "base": [rows(spans) for spans in base], "spans": [rows(spans + extra) for spans, extra in zip(base, more)]}

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_rows(texts, find, f"id {texts.schema['id'].dataType.simpleString()}, base {SPANS}, spans {SPANS}")
