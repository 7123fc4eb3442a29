"""Ranked word search, exact vector search and fill-in-the-middle examples against SQL and brute force."""

from __future__ import annotations

import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcomply.llm import infilling, lexical_search, queries, reference_sql, vector_search
from fleetcomply.session import fresh_dir

WITH_SQL = [("documents_for_benchmark_items", reference_sql.BEST_DOCUMENTS_SQL),
            ("nearest_embeddings", reference_sql.NEAREST_EMBEDDINGS_SQL),
            ("infilling_examples", reference_sql.INFILLING_EXAMPLES_SQL)]


@pytest.mark.parametrize("name, sql", WITH_SQL)
@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_query_returns_what_its_sql_states(spark, tables, name, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    with duckdb.connect() as con:
        for table in ("documents", "benchmark", "embeddings"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        want = con.execute(sql).fetchall()
    assert sorted(map(tuple, getattr(queries, name)(spark, folder).collect()), key=repr) == sorted(want, key=repr)


def brute_force(x: np.ndarray, k: int) -> set[tuple[int, int, int, int]]:
    scores = np.floor(64 * x).astype(np.int64) @ np.floor(64 * x).astype(np.int64).T
    return {(q, rank + 1, i, int(scores[q, i])) for q in range(0, len(x), 5)
            for rank, i in enumerate(sorted((i for i in range(len(x)) if i != q), key=lambda i: (-scores[q, i], i))[:k])}


def test_vector_search_over_many_trees_with_copies_and_ties(monkeypatch, spark):
    monkeypatch.setattr(vector_search, "TREE_POINTS", 40)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(vector_search, "MOST_SPLITS", 2)
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 4, (500, 6)) / 8 + rng.integers(0, 3, (500, 1))
    x[100:260] = x[100]  # a third of the vectors are equal
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(500, None, "x"), (505, [1.0, None], "x"), (510, [float("nan")] * 6, "x"), (515, [float("inf")] * 6, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string").repartition(3)
    found = vector_search.highest_products(vectors, F.col("vec_id") % 5 == 0, fresh_dir(spark, "t"), k=4)
    assert {tuple(r) for r in found.collect()} == brute_force(x, 4)
    few = vector_search.highest_products(vectors.where("vec_id < 3"), F.col("vec_id") == 0, fresh_dir(spark, "t"), k=4)
    assert few.count() == 2
    assert vector_search.highest_products(vectors.where("false"), F.lit(True), fresh_dir(spark, "t")).count() == 0


def test_tree_skips_what_can_not_be_among_the_best():
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.integers(0, 9, (3000, 4)), rng.integers(900, 999, (300, 4))])
    root, seen = vector_search.build_tree(x, np.arange(len(x))), []

    class Seen(vector_search.Best):
        def add(self, queries, scores, places, rank):
            seen.append(len(places))
            super().add(queries, scores, places, rank)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_search, "Best", Seen)
        best = vector_search.search_tree(root, x, np.arange(len(x)), x[-2:], np.full(2, vector_search.LOWEST + 1), 5)
    assert sum(seen) < 1000
    assert (best.scores == -np.sort(-(x[-2:] @ x.T), axis=1)[:, :5]).all()


def test_scores_beyond_doubles_are_exact():
    a = np.array([[2 ** 30 + 1, 1]]), np.array([[2 ** 30 + 1, 3]])
    assert vector_search.multiply(*a)[0, 0] == (2 ** 30 + 1) ** 2 + 3


def test_search_bounds_are_never_below_exact_scores():
    rng = random.Random(6)
    texts = [" ".join(f"w{min(rng.randrange(400), rng.randrange(400))}" for _ in range(rng.randint(1, 300))) for _ in range(300)]
    import pyarrow as pa

    column = pa.array(texts)
    counts = list(lexical_search._term_counts(column))
    terms = np.unique(np.concatenate([t for _, t, _ in counts]))[::3]
    search = lexical_search.Search(np.arange(2), terms, np.array([0, 40, len(terms)]), np.arange(len(terms)),
                                   np.arange(1, len(terms) + 1) * 10, 300, sum(int(c.sum()) for *_, c in counts), 90, 10)
    exact = dict(search.exact_scores(column))
    blocks = lexical_search._signatures([pa.record_batch({"id": np.arange(300), "text": column})])
    seen = 0
    for ids, bounds in lexical_search._blocks(blocks, search):
        for i, own in zip(ids, bounds.T):
            assert (own >= exact[i]).all()
            seen += 1
    assert seen == 300


def test_word_search_with_odd_rows(monkeypatch, spark):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 1)
    docs = spark.createDataFrame([(1, "Red, RED fish", 1.0), (2, "blue fish", 1.0), (3, None, 1.0), (4, "", 1.0), (5, "?!", 1.0),
                                  (6, "blue fish", 1.0), (7, "é" * 9 + " bird " * 50_000, 1.0)], "doc_id long, text string, score double")
    items = spark.createDataFrame([(1, "blue blue"), (2, None), (3, "red bird"), (4, "none of these")], "item_id long, text string")
    run = lambda d, i: lexical_search.rank_documents(d, i, fresh_dir(spark, "t"), k=2)
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in run(docs, items).collect()) == [(1, 1, 2), (1, 2, 6), (3, 1, 7), (3, 2, 1)]
    assert run(docs.where("false"), items).count() == run(docs, items.where("false")).count() == 0


def test_infilling_examples_of_odd_texts(spark):
    rng = random.Random(8)
    texts = {1: None, 2: "", 3: "holds <S> already", 4: "a", 5: "é🙂\n\0ß", 6: "Ab1 " * 60_000,
             **{i: "".join(rng.choices("aB <PSM>é\n", k=rng.randint(1, 40))) for i in range(7, 400)}}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n int").repartition(3)
    rows = infilling.fill_in_middle(docs).withColumn("restored", infilling.restore_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.restored == text and row.n == len(re.findall(r"[A-Za-z]+|[^A-Za-z]", text))
        if re.search("<[PSM]>", text) or not text:
            assert row.form == "plain"
        if row.form == "plain":
            assert row.output == text and row.prefix_chars is None
        else:
            assert row.output.count("<M>") == 1 and row.output.endswith(text[row.prefix_chars:][:row.middle_chars])
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.where("false")).count() == 0
