"""Ranked word search over bit-sliced Bloom signatures, with exact scores.

The index holds blocks of documents of similar size. A block is a bit matrix with a row for each
Bloom filter position and a column for each document, so the documents that may hold a term are
the conjunction of a few rows. A term that occurs 2, 4 or 8 times in a document is entered again
for each of these steps, which bounds its frequency from above.

A search adds up each term's highest possible share over these rows. That gives an upper bound of
every document's score. The ten or so documents with the highest bounds are scored exactly first;
all other documents whose bound reaches the k-th of these scores follow. So filters only
save work: no document is left out unless its bound proves that it isn't among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcomply.llm.words import PUNCTUATION, mix, word_slices
from fleetcomply.session import materialize, ship_package

STEPS = (1, 2, 4, 8)      # frequencies at which a term is entered (again)
PROBES = 4                # rows that hold a key
BITS_PER_KEY = 16
BLOCK_DOCUMENTS = 4096
BLOCK_BITS = 1 << 25
ITEMS_AT_ONCE = 2048      # queries whose terms are in the memory of every task

_SIGNATURES = "ids binary, terms binary, bits long, slices binary, n_documents long, n_terms long"
_TOP = "item_id long, id long, score long"


def step_keys(terms: np.ndarray, step: int) -> np.ndarray:
    return mix(terms + mix(np.array([step], np.uint64)))


def filter_rows(keys: np.ndarray, bits: int) -> np.ndarray:
    """The ``PROBES`` rows of each key in a matrix of ``bits`` rows, a power of two."""
    probes = mix(keys[:, None] + np.arange(1, PROBES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (probes & np.uint64(bits - 1)).astype(np.int64)


def _term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Position, distinct terms and their frequencies of every text with a term."""
    for words in word_slices(texts, PUNCTUATION):
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
            if a < b:
                yield words.first + i, *np.unique(words.hashes[a:b], return_counts=True)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[int, list[tuple[int, int, np.ndarray]]] = {}

    def block(bits: int) -> pa.RecordBatch:
        rows = waiting.pop(bits)
        matrix = np.zeros((bits, -(-len(rows) // 8) * 8), bool)
        for column, (_, _, keys) in enumerate(rows):
            matrix[filter_rows(keys, bits), column] = True
        ids, sizes = (np.array([r[i] for r in rows], np.int64) for i in range(2))
        return pa.RecordBatch.from_pydict({
            "ids": [ids.tobytes()], "terms": [sizes.tobytes()], "bits": [bits],
            "slices": [np.packbits(matrix, axis=1).tobytes()], "n_documents": [len(rows)], "n_terms": [int(sizes.sum())]})

    for batch in batches:
        ids = batch["id"].to_numpy()
        for at, terms, counts in _term_counts(batch["text"]):
            keys = np.concatenate([step_keys(terms[counts >= s], s) for s in STEPS])
            bits = 1 << int(BITS_PER_KEY * len(keys) - 1).bit_length()
            held = waiting.setdefault(bits, [])
            held.append((int(ids[at]), int(counts.sum()), keys))
            if len(held) >= min(BLOCK_DOCUMENTS, max(8, BLOCK_BITS // bits)):
                yield block(bits)
    for bits in list(waiting):
        yield block(bits)


def build_signatures(docs: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of all whole texts to ``path``; documents without a term aren't in it."""
    ship_package(docs.sparkSession)
    return materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
                       .mapInArrow(_signatures, _SIGNATURES), path)


@dataclass
class Search:
    """The distinct terms of some items, their weights, and the corpus figures that scores need."""

    items: np.ndarray
    terms: np.ndarray         # ascending
    bounds: np.ndarray        # item i has the terms places[bounds[i]:bounds[i + 1]]
    places: np.ndarray
    weights: np.ndarray
    documents: int
    total_terms: int
    length_percent: int
    k: int

    def share(self, frequency: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What one unit of weight adds for a term of this frequency in a text of ``size`` terms."""
        length = 100 - self.length_percent + self.length_percent * size * self.documents // self.total_terms
        return 1_000_000_000 * frequency // (1000 * frequency + 8 * length)

    def upper_bounds(self, bits: int, slices: bytes, size: np.ndarray) -> np.ndarray:
        """(item, document) bounds of the scores in one block of the index."""
        matrix = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        highest = [np.minimum(s - 1, size) for s in STEPS[1:]] + [size]
        shares = np.diff(np.stack([np.zeros_like(size), *(self.share(f, size) for f in highest)]), axis=0)
        found, scores = None, np.zeros((len(self.items), len(size)))
        for step, share in zip(STEPS, shares):
            rows = np.bitwise_and.reduce(matrix[filter_rows(step_keys(self.terms, step), bits)], axis=1)
            found = rows if found is None else found & rows
            for i, (a, b) in enumerate(zip(self.bounds, self.bounds[1:])):
                own = self.places[a:b]
                own = own[found[own].any(axis=1)]
                if len(own):
                    held = np.unpackbits(found[own], axis=1, count=len(size)).astype(np.float64)
                    scores[i] += self.weights[own].astype(np.float64) @ held * share
        return scores

    def exact_scores(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Position of every text with a term, and its score for each item."""
        of_term = np.argsort(self.places, kind="stable")
        starts = np.searchsorted(self.places[of_term], np.arange(len(self.terms) + 1))
        item = np.repeat(np.arange(len(self.items)), np.diff(self.bounds))[of_term]
        for at, terms, counts in _term_counts(texts):
            place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[place] == terms
            place = place[known]
            gain = self.weights[place] * self.share(counts[known], np.int64(counts.sum()))
            uses = np.diff(starts)[place]
            entries = np.arange(uses.sum()) + np.repeat(starts[place] - np.cumsum(uses) + uses, uses)
            scores = np.zeros(len(self.items), np.int64)
            np.add.at(scores, item[entries], np.repeat(gain, uses))
            yield at, scores


class Top:
    """The k highest scores above 0 of every item, equal ones by id."""

    def __init__(self, search: Search):
        self.search = search
        self.ids = np.full((len(search.items), search.k), np.iinfo(np.int64).max)
        self.scores = np.zeros((len(search.items), search.k))

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each item and a column for each id."""
        for i in np.flatnonzero((scores >= np.maximum(self.scores[:, -1:], 1)).any(axis=1)):
            some = scores[i] >= max(self.scores[i, -1], 1)
            both = np.concatenate([self.scores[i], scores[i, some]]), np.concatenate([self.ids[i], ids[some]])
            order = np.lexsort((both[1], -both[0]))[:self.search.k]
            self.scores[i], self.ids[i] = both[0][order], both[1][order]

    def batch(self) -> pa.RecordBatch:
        rows, columns = np.nonzero(self.scores)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.search.items[rows]), pa.array(self.ids[rows, columns]),
             pa.array(self.scores[rows, columns].astype(np.int64))], ["item_id", "id", "score"])


def _blocks(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, size = (np.frombuffer(row[c], np.int64) for c in ("ids", "terms"))
            yield ids, search.upper_bounds(row["bits"], row["slices"], size)


def _highest_bounds(search: Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = Top(search)
        for ids, bounds in _blocks(batches, search):
            top.add(ids, bounds)
        yield top.batch()
    return run


def _not_excluded(search: Search, reached: np.ndarray):
    """Documents whose bound reaches the k-th known score of an item, or 1 where fewer are known."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in _blocks(batches, search):
            yield pa.RecordBatch.from_arrays([pa.array(ids[(bounds >= reached[:, None]).any(axis=0)])], ["id"])
    return run


def _best_scores(search: Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = Top(search)
        for batch in batches:
            found = list(search.exact_scores(batch["text"]))
            if found:
                top.add(batch["id"].to_numpy()[[at for at, _ in found]], np.stack([s for _, s in found], axis=1))
        yield top.batch()
    return run


def _count_documents(terms: np.ndarray):
    """In how many of this task's documents each term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, own, _ in _term_counts(batch["text"]):
                place = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
                total[place[terms[place] == own]] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "n"])
    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(at, terms.view(np.int64)) for at, terms, _ in _term_counts(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array([at for at, _ in found], pa.int64())),
             pa.array([t for _, t in found], pa.list_(pa.int64()))], ["id", "terms"])


def _rank_some(texts: DataFrame, index: DataFrame, asked: list, length_percent: int, k: int, work: str) -> DataFrame:
    """Search for some items, given as rows (id, terms)."""
    documents, total = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    own = [np.array(r["terms"], np.int64).view(np.uint64) for r in asked]
    terms, places = np.unique(np.concatenate(own), return_inverse=True)
    held = np.zeros(len(terms), np.int64)
    for place, n in (texts.mapInArrow(_count_documents(terms), "place long, n long")
                     .groupBy("place").agg(F.sum("n")).collect()):
        held[place] = n
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    search = Search(np.array([r["id"] for r in asked], np.int64), terms,
                    np.cumsum([0, *map(len, own)]), places, weights, documents, total, length_percent, k)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")

    def score(ids: DataFrame) -> DataFrame:
        return (texts.join(ids, "id", "left_semi").mapInArrow(_best_scores(search), _TOP)
                .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k))

    likely = (index.mapInArrow(_highest_bounds(search), _TOP)
              .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k))
    kth = {r["item_id"]: r["score"] for r in score(likely.select("id")).where(F.col("rank") == k).collect()}
    reached = np.array([kth.get(i, 1) for i in search.items.tolist()])
    return materialize(score(index.mapInArrow(_not_excluded(search, reached), "id long")), f"{work}/ranked")


def rank_documents(docs: DataFrame, items: DataFrame, work: str, *, index: DataFrame | None = None, k: int = 10,
                   length_percent: int = 90, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores for each item: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and characters outside ASCII, with A-Z lower-cased;
    they are told apart by 64-bit hashes. A term weighs the more the fewer documents hold it, and
    counts by its frequency, dampened, in relation to the document's length. Scores are whole
    numbers; only those above 0 are listed, equal ones by id. A null or blank text has no terms: an item
    without terms has no rows, and a document without any isn't found. Without documents or items there
    are no rows. Ids are unique and not null; other columns are ignored.

    ``index`` is what ``build_signatures`` wrote for the same documents, made anew if not given.
    Every ``ITEMS_AT_ONCE`` items take one pass. ``work`` is a new shared folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if index is None:
        index = build_signatures(docs, f"{work}/index", id_col=id_col, text_col=text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = materialize(items.select(F.col(item_col).cast("long").alias("id"), F.col("text").cast("string"))
                        .mapInArrow(_item_terms, "id long, terms array<long>"), f"{work}/items")
    passes = -(-asked.count() // ITEMS_AT_ONCE) if not index.isEmpty() else 0
    found = spark.createDataFrame([], f"{_TOP}, rank int")
    for i in range(passes):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).collect()
        if some:
            found = found.unionByName(_rank_some(texts, index, some, length_percent, k, f"{work}/pass-{i}"))
    return found.select(item_col if item_col == "item_id" else F.col("item_id").alias(item_col), "rank",
                        F.col("id").alias(id_col), "score")
