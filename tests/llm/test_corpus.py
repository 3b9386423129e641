"""The corpus operators against brute force, exact round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tagtrends.llm import components, decontamination, hilbert, language, mixing, nearduplicates, neighbours, passages, phrasededup, quality, records, suffixdedup, toxicity
from tests.conftest import data_dir

WORDS = [f"{a}{b}" for a in ("ka", "mo", "ri", "te", "su") for b in ("n", "la", "po", "xi", "de", "r", "ge", "")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Unrelated texts, shared passages of several lengths, copies, periodic, empty, blank, very long and missing texts."""
    rng = random.Random(3)
    shared = [sentence(rng, n) for n in (8, 20, 60)]
    out = [sentence(rng, rng.randrange(1, 120)) for _ in range(40)]
    out += [f"{sentence(rng, 15)} {rng.choice(shared)} {sentence(rng, 15)}" for _ in range(40)]
    out += [f"{shared[2]} {sentence(rng, 5)} {shared[2]}", "na " * 90, "na " * 91 + "x", "é" * 80, sentence(rng, 5000)]
    return out + out[:6] + [None, None, "", " \n\t", "a"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns whose names the operators use themselves must do no harm
    rows = [(i, text, "n", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int").repartition(5)


def without_repeats(sequences: list, length: int) -> list[list]:
    seen = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        gone = {j for i in range(len(s) - length + 1) if seen[tuple(s[i : i + length])] > 1 for j in range(i, i + length)}
        out.append([x for j, x in enumerate(s) if j not in gone])
    return out


@pytest.mark.parametrize("together", [4000, 2])
def test_repeated_strings_match_brute_force(docs, texts, monkeypatch, together):
    monkeypatch.setattr(passages, "TOGETHER", together)
    rows = {r.id: r for r in suffixdedup.remove_repeated_strings(docs, 50).collect()}
    raw = [(text or "").encode() for text in texts]
    for i, kept in enumerate(without_repeats(raw, 50)):
        assert bytes(rows[i].text) == bytes(kept)
        assert rows[i].n_bytes - sum(s.end - s.start for s in rows[i].removed) == len(kept)


@pytest.mark.parametrize("together", [4000, 2])
def test_recurring_passages_match_brute_force(docs, texts, monkeypatch, together):
    monkeypatch.setattr(passages, "TOGETHER", together)
    rows = {r.id: r.text for r in phrasededup.remove_recurring_passages(docs, 12).collect()}
    assert [rows[i] for i in range(len(texts))] == [" ".join(kept) for kept in without_repeats([(t or "").split() for t in texts], 12)]


def test_passages_are_found_in_rows_with_missing_and_repeated_ids(spark, scratch):
    rng = random.Random(8)
    shared, other = sentence(rng, 30), sentence(rng, 30)
    rows = [(1, f"{sentence(rng, 9)} {shared}"), (None, f"{shared} {sentence(rng, 9)}"), (None, f"{sentence(rng, 5)} {other}"), (2, f"{other} {sentence(rng, 7)}"), (2, sentence(rng, 40)), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(2).write.parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    expected = lambda parts, join: sorted(((i, join(kept)) for (i, _), kept in zip(rows, parts)), key=repr)
    strings = suffixdedup.remove_repeated_strings(docs, 50).collect()
    assert sorted(((r.id, bytes(r.text)) for r in strings), key=repr) == expected(without_repeats([(t or "").encode() for _, t in rows], 50), bytes)
    passages_left = phrasededup.remove_recurring_passages(docs, 12).collect()
    assert sorted(((r.id, r.text) for r in passages_left), key=repr) == expected(without_repeats([(t or "").split() for _, t in rows], 12), " ".join)


@given(st.lists(st.text("ab", max_size=60), max_size=8))
@settings(max_examples=60, deadline=None)
def test_suffix_sort_finds_every_repeat(blocks):
    blocks = [b.encode() for b in blocks if len(b) >= 40]
    found = {(b, first + i) for b, first, count in suffixdedup.compare_blocks(blocks, 40) for i in range(count)} if blocks else set()
    seen = Counter(b[i : i + 40] for b in blocks for i in range(len(b) - 39))
    assert found == {(k, i) for k, b in enumerate(blocks) for i in range(len(b) - 39) if seen[b[i : i + 40]] > 1}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearduplicates, "BLOCK", 8)
    rng = random.Random(5)
    base = sentence(rng, 100).split()
    texts = [sentence(rng, 30) for _ in range(20)] + [None, "", " ", "one two", "One TWO", "one two three"]
    for _ in range(40):  # near copies, more than fit into one block
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(100)] = rng.choice(WORDS)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for t in texts]
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    rows = {r.id: (r.n, r.component) for r in nearduplicates.near_duplicates(docs, 4).collect()}
    assert rows == {i: (len(sets[i]), parent[i]) for i in range(len(texts))}


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 230)] + [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(5, 5), (300, 301), (301, 300)]
    label = {x: x for link in links if link[0] != link[1] for x in link}
    for _ in label:
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(label.items())
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    monkeypatch.setattr(nearduplicates, "BLOCK", 8)
    one_bucket = spark.createDataFrame([(i, 7, 400) for i in range(400)], "id long, key long, members long")
    assert nearduplicates._gatherings(one_bucket).count() <= 400 + 50 * nearduplicates.SPEAKERS
    groups = spark.createDataFrame([(i, 0) for i in range(396)], "node long, component long")
    meeting = nearduplicates._open_blocks(one_bucket, groups)
    # the four nodes outside the group meet each of its 50 blocks, whose nodes go nowhere else
    assert meeting.where("id < 396").count() == 396 and meeting.where("id = 399").count() == 51
    assert nearduplicates._open_blocks(one_bucket, groups.unionByName(spark.createDataFrame([(i, 0) for i in range(396, 400)], groups.schema))).count() == 0


def test_near_duplicates_without_an_id_are_linked(spark):
    rng = random.Random(12)
    base, other = sentence(rng, 80), sentence(rng, 80)
    rows = [(None, f"{base} one"), (4, f"{base} two"), (None, f"{other} one"), (None, f"{other} two"), (None, None), (6, "")]
    found = nearduplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r["first"]) for r in found if r.component == 4} == {(4, True), (None, False)}
    alone = [r for r in found if r.component >= nearduplicates.NO_ID and r.n]
    assert len(alone) == 2 and len({r.component for r in alone}) == 1 and sum(r["first"] for r in alone) == 1


def test_benchmark_items_and_their_offsets(spark):
    item = " ".join(f"Word{i}" for i in range(15))
    docs = spark.createDataFrame(
        [(1, f"Ähm, {item.upper().replace(' ', '--')}!"), (2, "nothing here"), (3, None), (4, ""), (5, "say Yes. No"), (6, " ".join(item.split()[:12]))],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(10, item), (9, item), (11, "yes no"), (12, None), (13, "!"), (None, "nothing")], "item_id long, text string")
    for chars in (32_000_000, 40):  # one automaton, and several in turn
        rows = {r.id: r for r in decontamination.find_benchmark_items(docs, benchmark, automaton_chars=chars).collect()}
        assert rows[1].items == ["10", "9"] and (rows[1].n_words, rows[1].n_hit) == (16, 15)
        assert [(s.start, s.end) for s in rows[1].spans] == [(5, 5 + len(item) + 14)]
        assert rows[2].items == [] and rows[2].n_hit == 1
        assert rows[5].items == ["11"] and rows[5].n_hit == 2
        assert [rows[i].n_hit for i in (3, 4, 6)] == [0, 0, 0]


def test_token_files_round_trip(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{scratch}/tokens"
    manifest = records.write_tokens(docs, folder, path, 2)
    rows = {r.id: r for r in records.read_tokens(spark, folder, manifest).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (rows[i].start, np.frombuffer(bytes(rows[i].tokens), "<u4").tolist()) == (start, ids)
        start += len(ids)
    shard = next(r.file for r in manifest.collect())
    index = np.fromfile(f"{folder}/{shard}.index", "<i8").reshape(-1, 2)
    with open(f"{folder}/{shard}.records", "rb") as stream:
        stream.seek(int(index[-1, 1]))
        assert int.from_bytes(records.read_record(stream)[:8], "little") == index[-1, 0]
    with open(f"{folder}/{shard}.records", "r+b") as stream:
        stream.seek(20)
        stream.write(b"\xff\x00\xff")
    with open(f"{folder}/{shard}.records", "rb") as stream, pytest.raises(ValueError):
        records.read_record(stream)


@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=80) | st.text(" \n\ta'.s1é  ", max_size=30))
@settings(max_examples=300, deadline=None)
def test_pieces_encode_like_whole_texts(text):
    encoder = records.encoder_of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encoder.encode(text) == encoder.bytes_of(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_hilbert_curve_visits_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        walk = cells[np.argsort(hilbert.hilbert_keys(cells, bits))]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("reach", [0.07, 0.5])  # with the wider one, several tasks share the queries of a block
def test_nearest_neighbours(spark, monkeypatch, reach):
    monkeypatch.setattr(neighbours, "BLOCK", 32)
    rng = np.random.default_rng(0)
    x = (rng.normal(size=(40, 1, 12)) * 5 + rng.normal(size=(40, 25, 12))).reshape(-1, 12).astype(np.float32)
    x[100:400] = x[100]  # a third of the rows are one vector
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] + [1.0] * 11), (2004, [1.0]), (2005, [float("inf")] * 12)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, reach=reach).orderBy("query", "rank").collect():
        found.setdefault(r.query, []).append((r.id, r.score))
    hits = total = 0
    assert sorted(found) == list(range(0, 1000, 20))
    for query, got in found.items():
        distance = np.sqrt(((x.astype(float) - x[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(len(x)), distance))[:10]
        hits, total = hits + len({i for i, _ in got} & set(best.tolist())), total + 10
        assert len(got) == 10 and all(abs(score - distance[i]) < 1e-9 for i, score in got)
        if 100 <= query < 400:
            assert [i for i, _ in got] == best.tolist()
    assert hits / total >= 0.9
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 9), "abcd"[min(3, int(rng.expovariate(1)))] if i % 50 else None) for i in range(6000)] + [(7000, None, "a"), (7001, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mix_report(docs).toPandas()
    by = report.merge(docs.toPandas(), left_on="id", right_on="doc_id").fillna({"source": "~"}).groupby("source").agg(
        size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by["source_size"]).all() and abs(by["target"].sum() - by["size"].sum()) < 1e-6
    # the rule of sharing, done by hand: sources over their cap are set to it until none is above
    weights, fixed = dict(zip(by.index, [5, 2, 1, 5, 2, 1])), {}
    while True:
        free = [s for s in by.index if s not in fixed]
        share = (by["size"].sum() - sum(fixed.values())) / sum(weights[s] for s in free)
        above = [s for s in free if share * weights[s] > 3 * by["size"][s]]
        if not above:
            break
        fixed |= {s: 3.0 * by["size"][s] for s in above}
    for source in by.index:
        assert by["target"][source] == pytest.approx(fixed.get(source, share * weights[source]))
        assert abs(by["taken"][source] - by["target"][source]) <= 16
    assert (report["taken"] <= 3 * report["size"]).all()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().toPandas().set_index("doc_id")["count"].to_dict() == {r.id: r.copies for r in report.itertuples() if r.copies}


def test_learnt_models_on_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~unseen), docs_per_language=200)
    found = language.identify_language(docs.where(unseen), profiles).toPandas().merge(docs.select("doc_id", "lang").toPandas(), left_on="id", right_on="doc_id")
    assert (found["language"] == found["lang"]).mean() > 0.95

    features = quality.document_statistics(docs.join(labels.select("doc_id"), "doc_id", "left_semi")).join(labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")), "id").cache()
    model = quality.fit(features.where("id % 5 <> 0"))
    scored = quality.score_quality(features.where("id % 5 = 0"), model).join(labels.withColumnRenamed("doc_id", "id"), "id").toPandas()
    assert ((scored["score"] >= 0.3) == (scored["quality"] == 1)).mean() > 0.95

    sample = toxicity.training_sample(docs, labels.where("doc_id % 3 <> 0"), ["toxic"])
    chain = toxicity.fit_chain(sample.withColumn("first", F.col("toxic")), ["first", "toxic"])
    checked = toxicity.score_toxicity(docs, chain).join(labels.where("doc_id % 3 = 0").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")), "id").toPandas()
    assert checked["toxic"][checked["label"] == 1].mean() > 0.8
    assert checked["toxic"][checked["label"] == 0].mean() < 0.03


def test_models_take_odd_and_empty_input(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !!"), (4, "ß"), (None, "der die das")], "doc_id long, text string")
    profiles = {"de": language.ranked(language.trigrams("der die das und der"), 300).tolist(), "en": language.ranked(language.trigrams("the and of the"), 300).tolist()}
    found = {r.id: (r.language, r.score) for r in language.identify_language(docs, profiles).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[None][0] == "de" and found[4][0] in profiles
    labelled = quality.document_statistics(docs).withColumn("label", F.lit(1))
    for rows in (labelled, labelled.limit(0)):
        assert quality.score_quality(labelled, quality.fit(rows)).where("score BETWEEN 0 AND 1").count() == 5
    nothing = spark.createDataFrame([], "id long, text string, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_chain(nothing, ["toxic"])).where("NOT toxic").count() == 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert suffixdedup.remove_repeated_strings(docs).count() == 0
    assert nearduplicates.near_duplicates(docs).count() == 0
    assert mixing.mix(docs).count() == 0
    assert decontamination.find_benchmark_items(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language.identify_language(docs, language.learn_profiles(docs, language_column="source")).count() == 0
