"""The queries over whole sample tables against plain Python that follows the definition of each."""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter, defaultdict
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pytest

from tagtrends.llm import queries
from tests.conftest import data_dir

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
BLANKS = re.compile(r"[\x20\x09-\x0D]+")


def sha(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words_of(text: str | None) -> list[str]:
    return [word for word in BLANKS.split(text or "") if word]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request) -> str:
    return data_dir(request.param)


@pytest.fixture(scope="module")
def docs(spark, root) -> list[tuple]:
    return [tuple(row) for row in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]


def assert_rows(result, expected: list[dict]) -> None:
    columns = list(expected[0])
    assert Counter(tuple(row[c] for c in columns) for row in result.collect()) == Counter(tuple(row[c] for c in columns) for row in expected)


def repeated_spans(sequences: list, size: int) -> list[list[list[int]]]:
    """For every sequence the stretches covered by windows that occur more than once."""
    window = lambda s, i: hash(s[i : i + size])
    seen = Counter(window(s, i) for s in sequences for i in range(len(s) - size + 1))
    found = []
    for s in sequences:
        spans: list[list[int]] = []
        for i in range(len(s) - size + 1):
            if seen[window(s, i)] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + size
                else:
                    spans.append([i, i + size])
        found.append(spans)
    return found


def left_over(sequence, spans: list[list[int]]) -> list:
    edges = [0, *[x for span in spans for x in span], len(sequence)]
    return [sequence[a:b] for a, b in zip(edges[::2], edges[1::2])]


def test_repeated_strings(spark, root, docs):
    raw = [(text or "").encode() for _, text in docs]
    assert_rows(queries.repeated_strings(spark, root), [
        dict(doc_id=i, n_bytes=len(b), n_removed=sum(y - x for x, y in spans), n_spans=len(spans), kept_sha256=sha(b"".join(left_over(b, spans))))
        for (i, _), b, spans in zip(docs, raw, repeated_spans(raw, 400))
    ])


def test_recurring_passages(spark, root, docs):
    texts = [tuple(words_of(text)) for _, text in docs]
    assert_rows(queries.recurring_passages(spark, root), [
        dict(doc_id=i, n_words=len(w), n_removed=sum(y - x for x, y in spans), kept_sha256=sha(" ".join(word for part in left_over(w, spans) for word in part)))
        for (i, _), w, spans in zip(docs, texts, repeated_spans(texts, 35))
    ])


def test_benchmark_contamination(spark, root, docs):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        words = split(item["text"])
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(item["item_id"])
    expected = []
    for i, text in docs:
        words, hit, items = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        names = sorted(str(item) for item in items if item is not None)
        expected.append(dict(doc_id=i, n_words=len(words), n_hit=len(hit), n_items=len(names), items_sha256=sha(",".join(names)), contaminated=bool(hit) and 20 * len(hit) >= len(words)))
    assert_rows(queries.benchmark_contamination(spark, root), expected)


def test_token_files(spark, root, docs):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, []
    for i, text in sorted(docs, key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(dict(doc_id=i, start=start, n_tokens=len(ids), ids_crc32=crc32(array("I", ids).tobytes())))
        start += len(ids)
    assert_rows(queries.token_files(spark, root), expected)


def test_near_duplicate_groups(spark, root, docs):
    sets, holders = {}, defaultdict(list)
    for i, text in docs:
        words = words_of((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        common = Counter(j for shingle in sets[i] for j in holders[shingle])
        for j, n in common.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
        for shingle in sets[i]:
            holders[shingle].append(i)
    assert_rows(queries.near_duplicate_groups(spark, root), [dict(doc_id=i, n_shingles=len(sets[i]), component_id=group[i], kept=group[i] == i) for i, _ in docs])


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, root, docs):
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 16 <= len(digits(found)) <= 19 and luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= len(digits(found)) <= 15),
    }
    expected, base = [], {}
    for i, text in docs:
        found = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if fits(m.group())] for kind, (pattern, fits) in kinds.items()}
        base[i] = [span for spans in found.values() for span in spans]
        expected.append(dict(doc_id=i, base_sha256=sha(",".join(base[i]))) | {f"n_{kind}": len(spans) for kind, spans in found.items()})
    result = queries.personal_data(spark, root).cache()
    assert_rows(result, expected)
    assert all(set(base[row.doc_id]) <= set(row.spans.split(",")) | {""} for row in result.collect())


def test_source_mix(spark, root, docs):
    size, rows = {i: len(words_of(text)) for i, text in docs}, queries.source_mix(spark, root).toPandas()
    assert dict(zip(rows["doc_id"], rows["size"])) == size and (rows["taken"] <= 3 * rows["size"]).all()
    source = {row.doc_id: row.source for row in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source").collect()}
    by = rows.assign(source=[source[i] or "\U0010ffff" for i in rows["doc_id"]]).groupby("source").agg(size=("size", "sum"), given=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by["given"]).all() and by["target"].sum() == pytest.approx(by["size"].sum())
    assert (abs(by["taken"] - by["target"]) <= 3 * rows["size"].max()).all()


def test_nearest_vectors(spark, root):
    table = {row.vec_id: row.embedding for row in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()}
    usable = lambda v: v is not None and None not in v and np.isfinite(v).all() and any(v)
    ids = np.array(sorted(i for i, v in table.items() if usable(v)))
    vectors, found = np.array([table[i] for i in ids], np.float64), defaultdict(list)
    for row in queries.nearest_vectors(spark, root).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row["rank"], row.vec_id, row.score))
    assert sorted(found) == [i for i in ids if i % 100 == 0]
    hits = 0
    for query, rows in found.items():
        distance = dict(zip(ids.tolist(), np.sqrt(((vectors - np.array(table[query], np.float64)) ** 2).sum(axis=1)).tolist()))
        del distance[query]
        best = sorted(distance, key=lambda i: (distance[i], i))[:10]
        assert [rank for rank, _, _ in rows] == list(range(1, len(best) + 1)) and all(score == pytest.approx(distance[i], abs=1e-12) for _, i, score in rows)
        hits += len({i for _, i, _ in rows} & set(best)) / len(best)
    assert hits >= 0.9 * len(found)


def test_quality_and_language_hold_out_their_share(spark):
    root = data_dir("sf0.01")
    part = lambda i, parts: crc32(str(i).encode()) % parts
    good = {row.doc_id: row.quality for row in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = queries.document_quality(spark, root).collect()
    assert all(row.held_out == (part(row.doc_id, 5) == 0) and 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3) for row in rows)
    judged = [row.predicted == good[row.doc_id] for row in rows if row.held_out and good.get(row.doc_id) is not None]
    assert judged and np.mean(judged) >= 0.9

    said = {row.doc_id: (row.lang, row.text) for row in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = queries.document_language(spark, root).collect()
    assert len(rows) == len(said) and all(row.held_out == (part(row.doc_id, 4) == 2) and 0 <= row.score <= 1 for row in rows)
    assert all((row.lang_pred == "und") == (not any(map(str.isalpha, said[row.doc_id][1] or ""))) for row in rows)
    judged = [row.lang_pred == said[row.doc_id][0] for row in rows if row.held_out and said[row.doc_id][0] and row.lang_pred != "und"]
    assert judged and np.mean(judged) >= 0.9
