"""The stages of the corpus pipeline, each by itself and all in a row, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fleetcomply.llm import line_dedup

WORDS = {"en": "the house and garden with this other water from their little road under many green trees".split(),
         "de": "der und die das nicht mit einem haus garten wasser ihre kleine strasse unter vielen baumen".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_text string, id long"


def prose(rng: random.Random, lang: str, n: int = 80) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    texts = {i: (prose(rng, lang), lang) for i in range(60) for lang in [("en", "de")[i % 2]]}
    item = prose(rng, "en", 40)
    texts |= {60: (None, "en"), 61: ("", "en"), 62: ("12 34 !?", None), 63: (texts[2][0] + " more", "en"), 64: (texts[3][0], "de"),
              65: (prose(rng, "en") + " " + item, "en")}
    texts |= {i: (f"A line of many houses and gardens\n{prose(rng, 'en')}", "en") for i in range(70, 82)}
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, lang, "x", len(text or ""), "own", -i) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda d: {r.doc_id for r in d.select("doc_id").collect()}
    dropped = {name: ids(docs) - ids(stage(spark, docs, folder)) for name, stage in corpus_pipeline.STAGES}
    assert dropped == {"language": {60, 61, 62}, "common lines": {60, 61}, "near duplicates": {63, 64}, "benchmark leaks": {65},
                       "tokens": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
        assert stage(spark, docs.where("false"), folder).count() == 0, name


def test_whole_pipeline(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(60), *range(70, 82)}
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in found.values())
    assert found[70].n_bytes > found[71].n_bytes - 200 and found[0].n_bytes > 100


def test_common_lines_need_no_character_count(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.drop_common_lines(spark, docs, folder).collect()}
    assert kept[70].text.startswith("A line") and not kept[71].text.startswith("A line")
    assert kept[71].n_chars == len(kept[71].text) and kept[71].kept_text == "own"
    fewer = corpus_pipeline.drop_common_lines(spark, docs.drop("n_chars"), folder)
    assert fewer.columns == docs.drop("n_chars").columns and fewer.count() == len(kept)


def test_text_with_many_copies_keeps_one(spark):
    rows = [(i, f"A first line\nA second line\nOwn {i}" if i == 20 else "A first line\n\n\nA second line", "en", "x", 27)
            for i in range(5, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_common_lines(spark, docs, "").collect()}
    assert kept == {5: rows[0][1], 20: "Own 20"}
    assert {r.kept_text for r in line_dedup.dedup_lines(docs).collect()} == {"\n", "Own 20"}
