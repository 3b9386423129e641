"""Every stage of the corpus pipeline does its work on what the stage before kept."""

from __future__ import annotations

import os
import random
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tagtrends.llm.tables import saved, saved_alone
from tests.llm.test_corpus import sentence


def test_stages_keep_clean_documents_and_columns(spark, scratch):
    rng = random.Random(9)
    # made-up texts: plain ones, abusive ones, copies, and one with a benchmark question
    plain = [sentence(rng, 60) for _ in range(200)]
    abusive = [f"{sentence(rng, 30)} you {word} {sentence(rng, 20)}" for word in ("grobian", "lump", "grobian lump") * 20]
    question = sentence(rng, 20)
    texts = plain + abusive + plain[:10] + [f"{question} {sentence(rng, 40)}", None, ""]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(200 <= i < 260)) for i in range(0, 260, 2)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{scratch}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        docs = corpus_pipeline.saved(result, "stage")
        kept.append({r.doc_id for r in docs.collect()})
    clean = set(range(200)) | {271, 272}
    assert kept[0] == clean | set(range(260, 271))
    assert kept[1] == clean | {270}
    assert kept[2] == clean
    assert kept[3] <= clean
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()


def test_filters_treat_repeated_rows_and_missing_ids_like_all_others(spark, scratch):
    rng = random.Random(4)
    # made-up texts: plain, abusive, near copies of one another, and with a benchmark question
    plain = [sentence(rng, 60) for _ in range(120)]
    abusive = [f"{sentence(rng, 30)} you {word} {sentence(rng, 20)}" for word in ("grobian", "lump", "grobian lump") * 20]
    question, base = sentence(rng, 20), sentence(rng, 80)
    near, leaked = [f"{base} {end}" for end in ("one", "two", "three")], f"{question} {sentence(rng, 40)}"
    # extra columns with names that row keys once used for themselves
    kind = "doc_id long, text string, lang string, source string, n_chars long, _file string, _place int"
    write = lambda rows, name: spark.createDataFrame([(i, t, "en", "s", len(t or ""), "f", 1) for i, t in rows], kind).repartition(3).write.parquet(f"{scratch}/{name}")
    left = lambda stage, name: sorted(((r.doc_id, r.text) for r in stage(spark, spark.read.parquet(f"{scratch}/{name}"), scratch).collect()), key=repr)
    spark.createDataFrame([(i, 1, int(i >= 120)) for i in range(180)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    known = list(enumerate(plain + abusive))
    clean = [(None, plain[0]), (None, None), (7, plain[7]), (120, plain[8])]
    write(known + clean + [(None, abusive[0]), (None, abusive[0]), (125, abusive[5])], "toxic")
    assert left(corpus_pipeline.drop_toxic, "toxic") == sorted(known[:120] + clean, key=repr)

    write([(5, plain[0])] * 3 + [(None, plain[1])] * 2 + [(9, near[0]), (None, near[1]), (8, near[2]), (None, None), (None, None)], "near")
    assert left(corpus_pipeline.drop_near_duplicates, "near") == sorted([(5, plain[0]), (None, plain[1]), (8, near[2]), (None, None), (None, None)], key=repr)

    write([(1, leaked), (1, leaked), (1, plain[0]), (None, leaked), (None, plain[1]), (None, plain[1])], "leaked")
    assert left(corpus_pipeline.drop_contaminated, "leaked") == sorted([(1, plain[0]), (None, plain[1]), (None, plain[1])], key=repr)


def test_mix_takes_a_part_of_the_documents_without_an_id(spark, scratch):
    rng = random.Random(6)
    rows = [(i if i < 200 else None, sentence(rng, 10), "a" if i < 200 else "b") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # weights 5 and 2: source b should give two sevenths of the 600 documents
    assert abs(corpus_pipeline.mix_sources(spark, docs, scratch).where("source = 'b'").count() - 600 * 2 / 7) <= 2


def test_tables_on_the_way_to_a_result_are_deleted_and_no_others(spark):
    exists = lambda df: os.path.exists(urlparse(df_files[df][0]).path)
    earlier, steps = saved(spark.range(5), "earlier"), []

    def build():
        steps.append(saved(earlier.where("id > 1"), "step"))
        steps.append(saved_alone(spark, lambda: saved(steps[0], "inner").where("id > 2"), "part"))
        return steps[1].join(earlier, "id")

    def fail():
        steps.append(saved(earlier, "step"))
        raise ValueError

    result = saved_alone(spark, build, "result")
    with pytest.raises(ValueError):
        saved_alone(spark, fail, "result")
    df_files = {df: df.inputFiles() for df in (earlier, result, *steps)}
    assert [exists(df) for df in (earlier, result, *steps)] == [True, True, False, False, True]
    assert sorted(r.id for r in result.collect()) == [3, 4]
