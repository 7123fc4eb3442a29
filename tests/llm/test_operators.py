"""The training-data operators against brute force and round trips, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetcomply.llm import (byte_bpe, decontamination, embedding_dedup, jaccard_groups, language_id,
                             language_model, licence_notices, licences, line_dedup, repeated_passages, token_files)
from fleetcomply.llm.words import PUNCTUATION, shingles, word_slices
from fleetcomply.session import fresh_dir

SCHEMA = "doc_id long, text string, id string, tokens string"  # two columns with names the operators use


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up for these tests: near copies, exact copies, null, blank and odd characters."""
    rng = random.Random(7)
    base = words(rng, 120)
    found = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "One  ", 6: "é中🙂 ß\n\nend", 7: "1234 !!"}
    for i in range(8, 40):
        changed = base.split(" ")
        for _ in range(rng.randint(0, 8)):
            changed[rng.randrange(120)] = words(rng, 1)
        found[i] = " ".join(changed)
    return found | {40: found[8], 41: found[8], 42: words(rng, 30_000), **{i: words(rng, 60) for i in range(43, 60)}}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_jaccard_components(spark, docs, texts, nothing):
    sets = {}
    for i, text in texts.items():
        w = split(text)
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    run = lambda d: jaccard_groups.jaccard_components(d, fresh_dir(spark, "t"), shingle_words=3, percent=90)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in run(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert run(nothing).count() == 0


def test_large_group_is_compared_in_parts(monkeypatch, spark, docs):
    run = lambda: {r.doc_id: r.component_id for r in jaccard_groups.jaccard_components(
        docs, fresh_dir(spark, "t"), shingle_words=3, percent=90).collect()}
    whole = run()
    monkeypatch.setattr(jaccard_groups, "PART_TEXTS", 4)
    assert run() == whole


def test_line_dedup_is_reversible(spark, nothing):
    rows = {i: f"Own line {i}\n  Shared LINE \n" for i in range(12)} | {12: None, 13: "shared line"}
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows.items()], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.dedup_lines(docs, limit=10).collect()}
    assert got[3] == ("Own line 3\n", 3, 1) and got[12] == ("", 1, 0) and got[13] == ("", 1, 1)
    lines = line_dedup.document_lines(docs)
    index = line_dedup.LineIndex.empty(spark, 10).add(lines, fresh_dir(spark, "t"))
    assert index.common_lines(lines).count() == 13
    fewer = index.remove(lines.where("id < 5"), fresh_dir(spark, "t"))
    assert fewer.common_lines(lines).count() == 0
    again = fewer.add(lines.where("id < 5"), fresh_dir(spark, "t"))
    assert again.common_lines(lines).count() == 13
    assert line_dedup.dedup_lines(nothing).count() == 0


def test_line_filters_stay_on_the_executors(monkeypatch, spark):
    rows = [(i, "\n".join(["held by all", f"held by some {i % 20}", f"own {i}"]), "x", None) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    lines = line_dedup.document_lines(docs)
    index = line_dedup.LineIndex.empty(spark, 10).add(lines, fresh_dir(spark, "t"))
    with monkeypatch.context() as patch:
        patch.setattr(type(docs), "collect", lambda _: pytest.fail("rows were sent to the driver"))
        common = index.common_lines(lines)
    assert common.count() == 800
    monkeypatch.setattr(line_dedup, "LINES_PER_GROUP", 7)
    monkeypatch.setattr(line_dedup, "COMMON_PER_SHARD", 2)
    assert {r.kept_text for r in line_dedup.dedup_lines(docs).collect()} == {f"own {i}" for i in range(400)}


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    own = line_dedup.build_filter(keys)
    assert own.contains(keys).all()
    own.delete(keys[:2500])
    assert own.contains(keys[2500:]).all() and own.contains(keys[:2500]).mean() < 0.01


def test_byte_bpe_round_trip(docs, texts, nothing):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = byte_bpe.codec(byte_bpe.read_vocabulary(path))
    ranks = {t: i for i, t in enumerate(own.token_bytes)}
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert list(row.token_ids) == peer.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
        assert "".join(own.decode_stream(row.token_ids)) == (texts[row.doc_id] or "")
    assert sorted(map(str, byte_bpe.encode_and_decode(docs, path).collect())) == sorted(map(str, rows))
    digests = {r.doc_id: tuple(r)[1:] for r in byte_bpe.round_trip_digests(docs, path).collect()}
    for row in rows:
        ids = np.array(row.token_ids, "<u4").tobytes()
        assert digests[row.doc_id] == (len(row.token_ids), sha256(ids).hexdigest(), sha256(row.decoded).hexdigest())
    assert byte_bpe.encode_texts(nothing, path).count() == 0


def test_token_files_read_back(spark, docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = byte_bpe.codec(byte_bpe.read_vocabulary(path)).tokenizer
    write = lambda d: token_files.write_token_files(d, path, fresh_dir(spark, "t"), end_id=2, length=16)
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_digests(write(docs)).collect()}
    start = 0
    for i in sorted(texts):
        ids = np.array([*own.encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert write(nothing).count() == 0


def test_language_model(monkeypatch, spark, docs, texts, nothing):
    table = []
    learn = language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda *a: table.append(learn(*a)) or table[-1])
    run = lambda d: language_model.score_texts(d, F.col("doc_id") % 5 != 0, F.col("doc_id") % 5 == 1, fresh_dir(spark, "t"))
    rows = run(docs).collect()
    end, count, pairs, triples = "", Counter(), Counter(), Counter()
    for i, text in texts.items():
        own = [*split(text), end]
        if i % 5:
            count.update(own)
            pairs.update(zip([end, *own], own))
            triples.update(zip([None, end, *own], [end, *own], own))
    total, distinct = sum(count.values()), len(count)

    def probability(before, last, word):
        context = count[end] if before is None else pairs[before, last]
        weights = table[0][context.bit_length() if context else 64 + count[last].bit_length()]
        return (weights[0] * triples[before, last, word] / max(context, 1) + weights[1] * pairs[last, word] / max(count[last], 1)
                + weights[2] * count[word] / total + weights[3] / (distinct + 1))

    assert len(rows) == len(texts) and table[0].sum(axis=1) == pytest.approx(1)
    for row in rows:
        own = [*split(texts[row.doc_id]), end]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(np.log10((count[w] + 1) / (total + distinct + 1)) for w in own))
        assert row.score == pytest.approx(sum(map(np.log10, map(probability, [None, end, *own], [end, *own], own))))
    assert run(nothing).count() == 0


def test_word_counts_beyond_32_bits_are_added_up():
    keys = np.array([2, 4, 7], np.uint64)
    part = lambda n, counts: {"block": 0, "fragment": n, "shard": 0, "ids": b"", "keys": language_model.pack_keys(keys),
                              "counts": language_model.pack_counts(np.array(counts))}
    sums = language_model._add_up(pa.Table.from_pylist([part(1, [1 << 32, 3, 1]), part(2, [5, 1 << 40, 1])]))
    assert language_model.unpack_counts(sums["training"][1].as_py()).tolist() == [(1 << 32) + 5, (1 << 40) + 3, 2]
    assert sums["tokens"][0].as_py() == (1 << 32) + (1 << 40) + 8


def test_language_identification(spark, nothing):
    rows = [(i, t * 3, lang) for i in range(40) for t, lang in
            (("the house and the garden with this ", "en"), ("der und die das nicht mit einem ", "de"))]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(train, F.lit(True))
    asked = spark.createDataFrame([(1, "this and the other", "x", None), (2, "nicht mit dem", "x", None),
                                   (3, None, "x", None), (4, "12 !?", "x", None)], SCHEMA)
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, profiles).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language_id.identify_languages(nothing, profiles).count() == 0


def test_language_with_many_copies_of_few_texts_is_learned(spark):
    rows = [(i, text, lang) for i in range(600) for text, lang in (
        ("the house and the garden with this", "en"), ("der und die das nicht mit einem", "de"),
        ("les maisons et le jardin avec cette", "fr"), ("las casas y el jardin con esta", "es"))]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(train, F.lit(True), texts_per_language=60)
    assert profiles.names == ["de", "en", "es", "fr"]
    assert ((profiles.places < language_id.PROFILE_LENGTH).sum(axis=1) > 0).all()


def test_reordered_benchmark_item_is_found(spark, docs, nothing):
    rng = random.Random(3)
    item = words(rng, 40).split(" ")
    mixed = " ".join([words(rng, 50), *item[20:], words(rng, 9), *item[:20], words(rng, 50)])
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    asked = docs.unionByName(spark.createDataFrame([(99, mixed, "x", None)], SCHEMA))
    got = decontamination.find_contamination(asked, bench).collect()
    assert [(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in got] == [(99, 1, 1.0, 2)]
    assert decontamination.find_contamination(docs, bench.where("false")).count() == 0
    assert decontamination.find_contamination(nothing, bench).count() == 0


def brute_force_tiles(text: list[str], item: list[str], run: int) -> list[tuple[int, int, int]]:
    free, tiles = ([True] * len(text), [True] * len(item)), []
    while True:
        found = []
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and free[0][a + n] and free[1][b + n]:
                    n += 1
                if n >= run:
                    found.append((-n, b, a))
        if not found:
            return tiles
        n, b, a = min(found)
        tiles.append((a, b, -n))
        free[0][a:a - n] = free[1][b:b - n] = [False] * -n


@pytest.mark.parametrize("most_seeds", [0, 1 << 20])
def test_tiles_equal_brute_force(monkeypatch, most_seeds):
    monkeypatch.setattr(decontamination, "MOST_SEEDS", most_seeds)
    rng = random.Random(9)
    for _ in range(60):
        letters = rng.choice(["a", "ab", "abcd"])
        text, item = (rng.choices(letters, k=rng.randint(5, 40)) for _ in range(2))
        block = decontamination.BenchmarkBlock([1], pa.array([" ".join(item)]), 3)
        (own,) = word_slices(pa.array([" ".join(text)]))
        seeds = block.seeds(shingles(own, 3)[0])
        got = [tiles for _, tiles in block.tilings(*seeds)] if len(seeds[0]) else []
        assert [t for tiles in got for t in tiles] == brute_force_tiles(text, item, 3)


def test_text_of_one_repeated_word_takes_little_memory():
    import tracemalloc

    block = decontamination.BenchmarkBlock([1], pa.array(["again " * 200]), 5)
    batch = pa.record_batch({"id": [1], "text": ["again " * 160_000]})
    tracemalloc.start()
    (found,) = decontamination._search(type("Shared", (), {"value": block}), 0.5)([batch])
    assert found.to_pylist()[0]["coverage"] == 1 and tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_repeated_passage_is_found_wherever_it_stands(spark, nothing):
    rng = random.Random(5)
    passage = words(rng, 70)
    rows = [(i, f"{words(rng, 40 + i)} {passage} {words(rng, 40)}" if i % 2 else words(rng, 150), "x", None)
            for i in range(40)] + [(40, None, "x", None), (41, "", "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = repeated_passages.repeated_passages(docs, fresh_dir(spark, "t"))
    assert {r.doc_id for r in found.collect()} == {i for i in range(40) if i % 2}
    kept = {r.doc_id: r.kept_text for r in repeated_passages.without_copies(docs, found).collect()}
    assert passage in kept[1] and len(kept[3]) < len(rows[3][1]) - 200 and kept[2] == rows[2][1] and kept[40] is None
    assert repeated_passages.repeated_passages(nothing, fresh_dir(spark, "t")).count() == 0


def test_licence_notices(spark, docs, nothing):
    text = "Some prose here.\nReleased under the MIT  license!\nMore é prose. Licensed under the Apache License, Version 2.0."
    asked = docs.unionByName(spark.createDataFrame([(99, text, "x", None)], SCHEMA))
    got = licences.find_licences(asked).orderBy("start").collect()
    assert [(r.doc_id, r.licence, r.dice) for r in got] == [(99, "MIT", 1.0), (99, "Apache-2.0", 1.0)]
    assert text.encode()[got[0].start:got[0].end] == b"Released under the MIT  license"
    assert licences.find_licences(nothing).count() == 0


@pytest.fixture(scope="module")
def templates():
    return licences.Templates(licence_notices.usual_notices(), 0.8)


def notices_in(templates, text):
    for found in word_slices(pa.array([text]), PUNCTUATION):
        bigrams, _ = shingles(found, 2)
        return [(m[3], round(m[0], 2)) for m in templates.matches(bigrams, templates.places(bigrams))]


@pytest.mark.parametrize("text, licence", [
    ("Licensed under the Apache License 2.0.", "Apache-2.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("Licensed under the BSD 3-Clause License.", "BSD-3-Clause"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
     "CC-BY-NC-4.0"),
    ("This project is available under the GNU Lesser General Public License v2.1 or later.", "LGPL-2.1"),
])
def test_licence_versions_and_variants_have_their_own_names(templates, text, licence):
    assert [name for name, _ in notices_in(templates, f"Some prose here. {text} More prose follows.")] == [licence]


@pytest.mark.parametrize("text", ["Released under the new rules of the house.", "This work is licensed under the terms of a contract.",
                                  "It was distributed under the terms of the treaty."])
def test_sentence_without_a_licence_is_no_notice(templates, text):
    assert notices_in(templates, text) == []


def test_full_licence_texts_are_found_whole(templates):
    for path in licence_notices.TEXTS.glob("*.txt"):
        text = path.read_text().replace(" any ", " some ", 3)
        found = notices_in(templates, f"Before it. {text} After it.")
        assert len(found) == 1 and found[0][0] == path.stem and found[0][1] > 0.95, (path.stem, found)


def test_stray_words_before_a_notice_do_not_hide_it():
    rng = random.Random(2)
    notice = licence_notices.ISC_GRANT + licence_notices.ISC_CONDITION
    own = licences.Templates([("ISC", notice)], 0.8)
    changed = notice.replace("to use, copy", "to apply, copy").replace("and/or", "and then")
    for gap in range(40):
        assert [name for name, _ in notices_in(own, f"this software {words(rng, gap)} {changed}")] == ["ISC"], gap


def test_embedding_components(monkeypatch, spark):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 20)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(6, 24))
    x = base[rng.integers(0, 6, 150)] + rng.normal(size=(150, 24)) * 0.3
    x[10] = x[11]
    rows = [(i, [float(v) for v in x[i]], i % 2) for i in range(150)]
    rows += [(150, None, 0), (151, [0.0] * 24, 0), (152, [float("nan")] * 24, 0), (153, rows[0][1], None), (154, [None], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2)
    component = np.arange(150)
    for _ in range(150):
        component = np.where(linked, component, 999).min(axis=1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in embedding_dedup.embedding_components(vectors, fresh_dir(spark, "t")).collect()}
    for i in range(155):
        want = (int(linked[i].sum()) - 1, int(component[i])) if i < 150 else (0, i)
        assert got[i] == (*want, want[1] == i)
    assert embedding_dedup.embedding_components(vectors.where("false"), fresh_dir(spark, "t")).count() == 0


def test_far_tiles_of_embeddings_are_not_compared(monkeypatch, spark):
    """In clustered vectors, the vectors sent grow in step with a label, not with its square."""
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 50)
    rng = np.random.default_rng(4)
    centres = np.linalg.qr(rng.normal(size=(embedding_dedup.LEADING, embedding_dedup.LEADING)))[0]
    sent = []
    for clusters in (4, 8, 16):
        x = np.repeat(centres[:clusters], 100, axis=0) + rng.normal(size=(clusters * 100, embedding_dedup.LEADING)) * 0.02
        x /= np.linalg.norm(x, axis=1)[:, None]
        turn = np.linalg.svd(x - x.mean(axis=0))[2].T
        leads = spark.createDataFrame([(i, "a", len(v), [*map(float, v), 0.0]) for i, v in enumerate(x @ turn)],
                                      "id long, label string, size int, lead array<double>")
        placed = embedding_dedup.place_in_tiles(leads)
        tiles = {r.id: r.tile for r in placed.collect()}
        pairs = {(r.a, r.b) for r in embedding_dedup.near_tiles(placed, 0.93).collect()}
        for i, j in zip(*np.nonzero(x @ x.T >= 0.93)):
            assert tuple(sorted((tiles[i], tiles[j]))) in pairs
        sent.append(sum(1 for t in tiles.values() for pair in pairs if t in pair))
    assert sent[1] < 3 * sent[0] and sent[2] < 3 * sent[1]
