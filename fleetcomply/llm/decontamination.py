"""Finding benchmark items in training texts by greedy string tiling.

Where a text and an item share a run of a few words, that run is a seed; equal runs are found
by their rolling (Karp-Rabin) hashes. Seeds next to each other make up the longest common
matches. The longest one whose words are still free is marked in both, again and again, until
no match is left. The share of the item's words that are marked tells how much of it the text
holds, in whatever order its parts stand.

A word that stands in a text and an item very often makes very many pairs of equal runs. Where they
are too many to hold, the matches are followed word by word instead, with the same result.

The benchmark is taken in blocks of bounded size; every block is compared with all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcomply.llm.words import shingles, word_slices
from fleetcomply.session import ship_package

BLOCK_BYTES = 8 << 20
PREFILTER_BITS = 20
MOST_SEEDS = 1 << 20  # pairs of equal runs of one text that are in memory at once


def tile(text_at: np.ndarray, item_at: np.ndarray, run: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (text word, item word, words) from the places of all shared runs.

    The longest match comes first, equal ones by their place in the item and then the text.
    """
    tiles = []
    while len(text_at):
        order = np.lexsort((text_at, text_at - item_at))
        text_at, item_at = text_at[order], item_at[order]
        new = np.ones(len(text_at), bool)
        new[1:] = (np.diff(text_at) != 1) | (np.diff(text_at - item_at) != 0)
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(text_at))) + run - 1
        best = min(np.flatnonzero(lengths == lengths.max()),
                   key=lambda k: (item_at[starts[k]], text_at[starts[k]]))
        a, b, n = int(text_at[starts[best]]), int(item_at[starts[best]]), int(lengths[best])
        tiles.append((a, b, n))
        free = ((text_at + run <= a) | (text_at >= a + n)) & ((item_at + run <= b) | (item_at >= b + n))
        text_at, item_at = text_at[free], item_at[free]
    return tiles


def tile_by_rows(places: np.ndarray, runs: np.ndarray, item_runs: np.ndarray, run: int) -> list[tuple[int, int, int]]:
    """The same tiles as ``tile``, in memory that grows with the text and the item, not with their product.

    ``places`` are the text's words where a run of the item starts, ``runs`` the hashes of these runs, and
    ``item_runs`` those of the item's runs.
    """
    tiles, item_free, item_at = [], np.ones(len(item_runs), bool), np.arange(len(item_runs))
    of_run = {h: item_runs == h for h in np.unique(runs, return_counts=True)[0]}
    while len(places):
        best, length, before = (0, 0, 0), np.zeros(len(item_runs), np.int64), -2
        for at, h in zip(places.tolist(), runs):
            grown = np.ones(len(length), np.int64)
            if at == before + 1:
                grown[1:] += length[:-1]
            length, before = np.where(of_run[h] & item_free, grown, 0), at
            longest = int(length.max())
            if longest and longest >= -best[0]:
                best = min(best, (-longest, int(item_at[length == longest][0]) - longest + 1, at - longest + 1))
        if not best[0]:
            break
        b, a, n = best[1], best[2], run - 1 - best[0]
        tiles.append((a, b, n))
        free = (places + run <= a) | (places >= a + n)
        places, runs = places[free], runs[free]
        item_free &= (item_at + run <= b) | (item_at >= b + n)
    return tiles


class BenchmarkBlock:
    """Some items, with the places of their runs ordered by hash."""

    def __init__(self, ids: list[int], texts: pa.Array, run: int):
        self.run, self.ids = run, ids
        hashes, items, places, self.words = [], [], [], np.zeros(len(ids), np.int64)
        for words in word_slices(texts):
            found, bounds = shingles(words, run)
            size = np.diff(words.bounds)
            self.words[words.first:words.first + len(words)] = size
            count = np.where(size >= run, np.diff(bounds), 0)
            hashes.append(found[np.repeat(size >= run, np.diff(bounds))])
            items.append(np.repeat(np.arange(len(words)) + words.first, count))
            places.append(np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
        self.hashes, self.items, self.places = map(np.concatenate, (hashes, items, places))
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.items, self.places = self.hashes[order], self.items[order], self.places[order]
        self.likely = np.zeros(1 << PREFILTER_BITS, bool)
        self.likely[self.hashes >> np.uint64(64 - PREFILTER_BITS)] = True

    def seeds(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``hashes`` of runs that items have, and for each the first such run of the block and their number."""
        at = np.flatnonzero(self.likely[hashes >> np.uint64(64 - PREFILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        count = np.searchsorted(self.hashes, hashes[at], "right") - low
        return at[count > 0], low[count > 0], count[count > 0]

    def tilings(self, at: np.ndarray, low: np.ndarray, count: np.ndarray):
        """(item, tiles) for the items that share a run with a text; ``at`` are places in the text."""
        if count.sum() > MOST_SEEDS:
            for item in np.unique(np.concatenate([self.items[a:a + n] for a, n in set(zip(low.tolist(), count.tolist()))])):
                own = np.flatnonzero(self.items == item)
                runs = np.zeros(self.places[own].max() + 1, np.uint64)
                runs[self.places[own]] = self.hashes[own]
                held = np.isin(self.hashes[low], runs)
                yield int(item), tile_by_rows(at[held], self.hashes[low[held]], runs, self.run)
            return
        before = np.repeat(np.cumsum(count) - count, count)
        text_at, seed = np.repeat(at, count), np.repeat(low, count) + np.arange(count.sum()) - before
        order = np.argsort(self.items[seed], kind="stable")
        text_at, seed = text_at[order], seed[order]
        for rows in np.split(np.arange(len(seed)), np.flatnonzero(np.diff(self.items[seed])) + 1):
            yield int(self.items[seed[rows[0]]]), tile(text_at[rows], self.places[seed[rows]], self.run)


def _search(shared, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: BenchmarkBlock = shared.value
        for batch in batches:
            found = []
            for words in word_slices(batch.column(1)):
                hashes, bounds = shingles(words, block.run)
                at, low, count = block.seeds(hashes)
                doc = np.searchsorted(bounds, at, "right") - 1
                whole = np.diff(words.bounds)[doc] >= block.run
                at, low, count, doc = at[whole], low[whole], count[whole], doc[whole]
                cuts = [0, *(np.flatnonzero(np.diff(doc)) + 1), len(doc)] if len(doc) else []
                for d, i, tiles in ((int(doc[a]), i, tiles) for a, b in zip(cuts, cuts[1:])
                                    for i, tiles in block.tilings(at[a:b] - bounds[doc[a]], low[a:b], count[a:b])):
                    covered = sum(n for _, _, n in tiles) / block.words[i]
                    if covered >= threshold:
                        first = words.bounds[d]
                        spans = sorted((int(words.starts[first + a] - words.offsets[d]),
                                        int(words.ends[first + a + n - 1] - words.offsets[d]))
                                       for a, _, n in tiles)
                        found.append({"id": batch.column(0)[words.first + d].as_py(),
                                      "item_id": block.ids[i], "coverage": covered,
                                      "tiles": [{"start": a, "end": b} for a, b in spans]})
            yield from pa.Table.from_pylist(found, schema=pa.schema(
                [("id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                 ("tiles", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])).to_batches()
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, min_words: int = 5, threshold: float = 0.5,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """(id, item_id, coverage, tiles) for each item of which a text holds at least ``threshold``.

    ``coverage`` is the share of the item's words in matches of ``min_words`` words or more;
    ``tiles`` are their places in the text's UTF-8 bytes. Null texts and items, and items
    under ``min_words`` words, never match. Repeated rows are each compared. Without texts or
    items the result is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")) \
        .where("item IS NOT NULL AND text IS NOT NULL")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).toArrow()
        if not block.num_rows:
            continue
        shared = spark.sparkContext.broadcast(BenchmarkBlock(
            block["item"].to_pylist(), block["text"].combine_chunks(), min_words))
        found.append(texts.mapInArrow(
            _search(shared, threshold),
            "id long, item_id long, coverage double, tiles array<struct<start: long, end: long>>"))
    if not found:
        return texts.where("false").select("id", F.lit(0).cast("long").alias("item_id"),
                                           F.lit(0.0).alias("coverage"),
                                           F.array(F.struct(F.lit(0).cast("long").alias("start"),
                                                            F.lit(0).cast("long").alias("end"))).alias("tiles")) \
            .withColumnRenamed("id", id_col)
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)
