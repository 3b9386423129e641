"""Periodic runs, spelling variants and personal data against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st

from tagtrends.llm import personaldata, spelling
from tagtrends.llm.periodicruns import find_periodic_runs, periodic_runs
from tests.llm.test_corpus import sentence


def all_runs(words: list, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(shortest, repeats * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 7)), max_size=6), st.sampled_from([(4, 6), (2, 1), (3, 5)]))
def test_periodic_runs_match_brute_force(parts, limits):
    words = [word for part, times in parts for word in part * times]
    assert periodic_runs(words, *limits) == all_runs(words, *limits)


def test_texts_lose_all_but_one_period(spark):
    rows = [(1, "x a b a b a b a b y"), (1, "x a b a b a b a b y"), (None, "na " * 6), (2, "na " * 5), (3, None), (4, " \n"), (5, "k " * 40_000)]
    docs = spark.createDataFrame([(*row, "n") for row in rows], "doc_id long, text string, runs string").repartition(3)
    found = sorted(((r.id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in find_periodic_runs(docs).collect()), key=repr)
    ab = (1, 10, [(1, 8, 2)], "x a b y")
    assert found == sorted([ab, ab, (None, 6, [(0, 6, 1)], "na"), (2, 5, [], "na na na na na"), (3, 0, [], ""), (4, 0, [], ""), (5, 40_000, [(0, 40_000, 1)], "k")], key=repr)
    assert find_periodic_runs(docs.limit(0)).count() == 0


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("few", [64, 1])
def test_spelling_variants_match_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(spelling, "FEW", few)
    rng = random.Random(5)
    words = ["wonder", "wonders", "wander", "wonderé", "Wonder", "dönerwn", "letter", "lettre", "leter", "lettery", "aaaaaa", "aaaaaaa", "aaaaaaaa", "short"]
    words += ["".join(rng.choice("abc") for _ in range(6)) for _ in range(60)]
    times = Counter({word: rng.choice([1, 5, 6, 30, 200, 1200]) for word in words})
    texts = [" ".join(rng.sample(part := [w for w, n in times.items() if i < n], len(part))) for i in range(1200)]
    docs = spark.createDataFrame([(text, "w") for text in texts] + [(None, "w"), ("", "w")], "text string, word string").repartition(4)
    counts = Counter()
    for word, n in times.items():
        counts[word.replace("W", "w")] += n
    known = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in known if one_apart(word, other)] for word in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-known[other], other), default=None)
        form[word] = best if best and known[best] >= 5 * known[word] else None
    expected = set()
    for word, n in known.items():
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, n, len(near[word]), known.get(form[word])))
    found = spelling.spelling_variants(docs).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert any(form.values())


def test_no_texts_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


PHONE, CARD = "+1 (377) 555-0271", "4539 1488 0343 6467"  # made up; the card number only has a valid check digit


def test_patterns_take_the_leftmost_spans():
    kinds = lambda text: [(personaldata.KINDS[label - 1], text[start:end]) for label, start, end in personaldata.patterns(text)]
    assert kinds(f"a.b@c.de, x@y @z.w 1.2.3.4.5 256.1.1.1 or {CARD} {PHONE}.") == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", CARD), ("phone", PHONE)]
    assert kinds("4539 1488 0343 6468 and +12 34") == [] == kinds("") and kinds("é@b.c d@@e.f") == []


def test_repeats_of_a_known_number_are_found_too(spark):
    rng = random.Random(7)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(i, f"{sentence(rng, 12)} +1 {number()} {sentence(rng, 8)} {rng.randrange(1900, 2100)} {sentence(rng, 4)} {rng.randrange(10**15, 10**16)}") for i in range(300)]
    learn = spark.createDataFrame(rows, "doc_id long, text string")
    field = personaldata.fit_field(personaldata.training_tokens(learn))
    first = "ka mo +1 (377) 555-0271 ri te in 1987 "
    texts = [first, first + "then (377) 555-0271 once more", sentence(rng, 50) + " 1987 12 3.5", None, ""]
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)] + [(None, first, "s")], "doc_id long, text string, spans string")
    found = {r.id: r for r in personaldata.find_personal_data(docs, field).collect()}
    said = lambda i, spans: [texts[i][s.start : s.end] for s in spans]
    assert said(0, found[0].spans) == ["+1 (377) 555-0271"] and len(found[None].spans) == 1
    assert said(1, found[1].base) == ["+1 (377) 555-0271"] and said(1, found[1].spans) == ["+1 (377) 555-0271", "(377) 555-0271"]
    assert found[2].spans == found[3].spans == found[4].spans == []


def test_a_field_without_training_adds_nothing(spark):
    field = personaldata.fit_field(personaldata.training_tokens(spark.createDataFrame([], "doc_id long, text string")))
    docs = spark.createDataFrame([(1, f"call {PHONE} or 555-0271")], "doc_id long, text string")
    row = personaldata.find_personal_data(docs, field).first()
    assert row.base == row.spans and len(row.base) == 1
