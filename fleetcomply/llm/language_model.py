"""Scoring texts with a word trigram model smoothed by deleted interpolation.

The probability of a word after two others mixes four maximum-likelihood estimates: of the three
words, of the last two, of the word alone, and of any word. The weights depend on how often the two
words before were seen together or, if never, the last of them (a bucket for each power of two). They
are found by expectation-maximisation on the counts of a held-out part of the training texts, with
that part deleted from the model.

Counts are exact and cover all training texts. Texts are taken in blocks of a few megabytes.
A block sends the hashes of its words, pairs and triples, sorted and packed, to the tasks that add up
the counts, each for a range of hashes. Those send back the sums in the same order, without the
hashes, which the block can work out again. So a frequent word costs one entry for each block,
not one for each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcomply.llm.packing import pack, pack_keys, shard_cuts, unpack, unpack_keys
from fleetcomply.llm.words import mix, word_slices
from fleetcomply.session import materialize, ship_package

BLOCK_BYTES = 8 << 20
GRID = 5  # steps of a decade in which probabilities are grouped to learn the weights
NOT_TRAINING, TRAINING, TUNING = 0, 1, 2

END, START = np.uint64(2), np.uint64(4)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_TRIPLE = np.uint64(0xA0761D6478BD642F)
_ONE = np.uint64(1)


def pack_counts(counts: np.ndarray) -> bytes:
    return pack(counts.astype("<i8"))


def unpack_counts(data: bytes) -> np.ndarray:
    return unpack(data, "<i8")


@dataclass
class Tokens:
    """The words of consecutive texts, each text closed by an end token."""

    first: int          # position of the first text
    words: np.ndarray   # even keys
    pairs: np.ndarray   # odd keys: a word and the one before it
    triples: np.ndarray  # odd keys: a word and the two before it
    bounds: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        return np.stack([self.words, self.pairs, self.triples])


def token_slices(texts: pa.Array) -> Iterator[Tokens]:
    for part in word_slices(texts):
        words = np.insert(part.hashes & ~_ONE, part.bounds[1:], END)
        bounds = part.bounds + np.arange(len(part.bounds))
        before = np.concatenate([[END], words[:-1]])  # the end token also stands for a text's start
        # Every training text has one end, so the end's count is also that of the start.
        pairs = mix(before * _PAIR + mix(words)) | _ONE
        context = np.concatenate([[END], pairs[:-1]])
        context[bounds[:-1]] = END
        yield Tokens(part.first, words, pairs, mix(context * _TRIPLE + mix(words)) | _ONE, bounds)


def _count_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and how often each occurs."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(k.ravel() for k in keys)]), return_counts=True)


def _places(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the place of each given key among them."""
    coded = pa.array(np.concatenate([k.ravel() for k in keys])).dictionary_encode()
    distinct = coded.dictionary.to_numpy()
    order = np.argsort(distinct)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return distinct[order], rank[coded.indices.to_numpy()]


def _send_counts(shards: int):
    """Requests of every fragment: what a task has of a block. It is named by its first id."""
    def sent(block: int, ids: list[int], taught: list[bool], texts: list[pa.Array]) -> pa.RecordBatch:
        slices = list(token_slices(pa.concat_arrays(texts)))
        known = np.array(taught)
        inside = [known[t.first:t.first + len(t.bounds) - 1].repeat(np.diff(t.bounds)) for t in slices]
        own, seen = _count_keys([t.keys[:, i] for t, i in zip(slices, inside)])
        others, _ = _count_keys([t.keys[:, ~i] for t, i in zip(slices, inside)])
        keys, _ = _count_keys([own, others])
        count = np.zeros(len(keys), np.int64)
        count[np.searchsorted(keys, own)] = seen
        rows = shard_cuts(keys, shards)
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(rows), pa.int64()), pa.array([ids[0]] * len(rows), pa.int64()),
             pa.array([i for i, _ in rows], pa.int32()),
             pa.array([pack(np.array(ids, np.int64))] + [None] * (len(rows) - 1), pa.binary()),
             pa.array([pack_keys(keys[s]) for _, s in rows], pa.binary()),
             pa.array([pack_counts(count[s]) for _, s in rows], pa.binary())],
            ["block", "fragment", "shard", "ids", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting = None, {}
        for batch in batches:
            ids, blocks, roles = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero(np.diff(blocks >> 1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(blocks)]):
                if a < b and blocks[a] >> 1 != current:
                    for block, held in waiting.items():
                        yield sent(block, *held)
                    current, waiting = blocks[a] >> 1, {}
                for block in np.unique(blocks[a:b]):
                    rows = a + np.flatnonzero(blocks[a:b] == block)
                    held = waiting.setdefault(int(block), ([], [], []))
                    held[0].extend(ids[rows].tolist())
                    held[1].extend((roles[rows] != NOT_TRAINING).tolist())
                    held[2].append(batch.column(3).take(pa.array(rows)))
        for block, held in waiting.items():
            yield sent(block, *held)
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """The sums for each fragment, and one row of totals (block null) of the shard's words."""
    own, counts = [unpack_keys(k.as_py()) for k in table["keys"]], [unpack_counts(c.as_py()) for c in table["counts"]]
    blocks = table["block"].to_pylist()
    keys, place = _places(own)
    tuning = [c * (block & 1) for block, c in zip(blocks, counts)]
    total, tuned = (np.bincount(place, np.concatenate(c), len(keys)).astype(np.int64) for c in (counts, tuning))
    words = (keys & _ONE) == 0
    rows = [{"tokens": int(total[words].sum()), "distinct": int((total[words] > 0).sum()),
             "tuning_tokens": int(tuned[words].sum())}]
    ends = np.cumsum([len(k) for k in own])
    for block, fragment, shard, ids, end, k in zip(blocks, table["fragment"].to_pylist(), table["shard"].to_pylist(),
                                                   table["ids"].to_pylist(), ends, own):
        at = place[end - len(k):end]
        rows.append({"block": block, "fragment": fragment, "shard": shard, "ids": ids,
                     "training": pack_counts(total[at]), "tuning": pack_counts(tuned[at]) if block & 1 else None})
    return pa.Table.from_pylist(rows, schema=_SUMS)


_SUMS = pa.schema([("block", pa.int64()), ("fragment", pa.int64()), ("shard", pa.int32()), ("ids", pa.binary()),
                   ("training", pa.binary()), ("tuning", pa.binary()), ("tokens", pa.int64()),
                   ("distinct", pa.int64()), ("tuning_tokens", pa.int64())])
_SUMS_DDL = ("block long, fragment long, shard int, ids binary, training binary, tuning binary, tokens long, "
             "distinct long, tuning_tokens long")


def _fragments(docs: pa.Table, sums: pa.Table):
    """(ids, tokens, counts by name) of each run of texts; counts are those of words, pairs, triples and the end."""
    ids = docs["id"].to_numpy()
    order = np.argsort(ids)
    sums = sums.sort_by([("fragment", "ascending"), ("shard", "ascending")])
    fragment = sums["fragment"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(fragment)) + 1), len(fragment)]
    for a, b in zip(cuts, cuts[1:]) if len(fragment) else ():
        rows = sums.slice(a, b - a)
        own = unpack(next(i.as_py() for i in rows["ids"] if i.is_valid), "<i8")
        texts = docs["text"].take(pa.array(order[np.searchsorted(ids, own, sorter=order)]))
        slices = list(token_slices(texts))
        keys, places = _places([t.keys for t in slices])
        totals = {name: np.concatenate([unpack_counts(c.as_py()) for c in rows[name]])
                  for name in ("training", "tuning") if not rows[name].null_count}
        end, at = np.searchsorted(keys, END), 0
        for t in slices:
            place = places[at:at + 3 * len(t.words)].reshape(3, -1)
            at += place.size
            yield own, t, {name: (total[place], total[end]) for name, total in totals.items()}


def context_bucket(count: np.ndarray) -> np.ndarray:
    """0 for a word never seen, else one more than the whole part of the count's binary logarithm."""
    return np.frexp(count.astype(np.float64))[1]


SEEN_WORDS = 64  # the first bucket of pairs never seen, which go by the last word


def _estimates(counts: np.ndarray, end: int, starts: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's bucket, and the estimates of the triple, the pair and the word."""
    before, context = (np.concatenate([[end], c[:-1]]) for c in counts[:2])
    before[starts] = context[starts] = end  # every training text has one end, and so one start
    bucket = np.where(context > 0, context_bucket(context), SEEN_WORDS + context_bucket(before))
    return bucket, np.stack([counts[2] / np.maximum(context, 1), counts[1] / np.maximum(before, 1),
                             counts[0] / max(tokens, 1)], axis=1)


def _held_out_grid(tokens: int):
    """How often held-out tokens have which estimates, in groups of nearly equal ones."""
    def run(docs: pa.Table, sums: pa.Table) -> pa.Table:
        groups = [np.zeros((0, 4), np.int64)]
        for _, t, found in _fragments(docs, sums):
            (counts, end), (own, own_end) = found["training"], found["tuning"]
            bucket, estimates = _estimates(counts - own, end - own_end, t.bounds[:-1], tokens)
            groups.append(np.concatenate([bucket[:, None], _grid(estimates)], axis=1))
        found, n = np.unique(np.concatenate(groups), axis=0, return_counts=True)
        return pa.table({"bucket": found[:, 0].astype(np.int32), "triple": found[:, 1].astype(np.int32),
                         "pair": found[:, 2].astype(np.int32), "word": found[:, 3].astype(np.int32),
                         "n": n.astype(np.int64)})
    return run


def _grid(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.round(np.log10(np.where(p > 0, p, 1)) * GRID), 1).astype(np.int64)


def learn_weights(rows: np.ndarray, distinct: int, rounds: int = 50) -> np.ndarray:
    """Weights of the triple, the pair, the word and any word, by bucket and expectation-maximisation.

    ``rows``: bucket, triple, pair and word estimate (on the grid), tokens. A bucket without held-out
    tokens takes the weights learned from all tokens; without any, all weights are equal.
    """
    value = np.where(rows[:, 1:4] > 0, 0.0, 10.0 ** (np.minimum(rows[:, 1:4], 0) / GRID))
    estimates = np.concatenate([value, np.full((len(rows), 1), 1 / (distinct + 1))], axis=1)

    def fit(own: np.ndarray, start: np.ndarray) -> np.ndarray:
        weights = start
        for _ in range(rounds if own.any() else 0):
            share = estimates[own] * weights
            share *= (rows[own, 4] / share.sum(axis=1))[:, None]
            weights = share.sum(axis=0) / share.sum()
            weights = np.maximum(weights, 1e-9) / np.maximum(weights, 1e-9).sum()
        return weights

    overall = fit(np.ones(len(rows), bool), np.full(4, 1 / 4))
    table = np.stack([fit(rows[:, 0] == b, overall) for b in range(2 * SEEN_WORDS)])
    table[SEEN_WORDS:, 0] = 0  # nothing was seen after such a pair
    table[SEEN_WORDS, 1] = 0   # nor after such a word
    return table / table.sum(axis=1, keepdims=True)


def _score_block(weights: np.ndarray, tokens: int, distinct: int):
    def run(docs: pa.Table, sums: pa.Table) -> pa.Table:
        out = [[np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.float64, np.float64)]]
        for ids, t, found in _fragments(docs, sums):
            counts, end = found["training"]
            starts, word = t.bounds[:-1], counts[0]
            bucket, estimates = _estimates(counts, end, starts, tokens)
            w = weights[bucket]
            p = (w[:, :3] * estimates).sum(axis=1) + w[:, 3] / (distinct + 1)
            out.append([ids[t.first:t.first + len(starts)], np.diff(t.bounds),
                        np.add.reduceat((word > 0).astype(np.int64), starts),
                        np.add.reduceat(np.log10((word + 1) / (tokens + distinct + 1)), starts),
                        np.add.reduceat(np.log10(p), starts)])
        return pa.table(dict(zip(("id", "n_tokens", "n_known", "base_score", "score"),
                                 (np.concatenate(x) for x in zip(*out)))))
    return run


def _in_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Add ``block``, a run of ids with a few megabytes of text, and tell the number of shards.

    Where texts are stored in about the order of their ids, a task's texts fall into few
    blocks. Any order gives the same counts. Where ids are dense, a run is split by hash.
    """
    low, high, size = texts.agg(F.min("id"), F.max("id"), F.sum(F.octet_length("text") + 1)).first()
    count = int(size or 0) // BLOCK_BYTES + 1
    width = ((high or 0) - (low or 0)) // count + 1
    run = F.floor((F.col("id") - F.lit(low or 0)) / width)
    parts = texts.groupBy(run.alias("run")).agg(
        F.ceil(F.sum(F.octet_length("text")) / (4 * BLOCK_BYTES)).alias("parts")).where("parts > 1")
    texts = texts.withColumn("run", run)
    if parts.isEmpty():
        return texts.withColumn("block", F.col("run")).drop("run"), count
    salt = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    return texts.join(parts, "run", "left").withColumn(
        "block", F.col("run") + salt * F.lit(count + 1)).drop("run", "parts"), count


def score_texts(docs: DataFrame, training: Column, tuning: Column, work: str, *, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all whole texts under a model of those where ``training`` holds.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score): tokens are the words and
    one end; known ones occur in training; ``base_score`` is that of single words with one
    added to each count; ``score`` is the interpolated model's. ``tuning`` picks the training
    texts whose counts set the weights; without any, the four estimates weigh the same. A
    null or empty text is its end alone, and an empty table gives no rows. Ids are unique and not
    null; other columns of ``docs`` are only seen by the two conditions. ``work`` is a new shared folder.
    """
    ship_package(docs.sparkSession)
    role = F.when(~F.coalesce(training, F.lit(False)), NOT_TRAINING) \
        .when(F.coalesce(tuning, F.lit(False)), TUNING).otherwise(TRAINING)
    texts, shards = _in_blocks(docs.select(F.col(id_col).cast("long").alias("id"), role.alias("role"),
                                           F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")))
    # Tuning texts have blocks of their own, with odd numbers.
    block = (2 * F.col("block") + (F.col("role") == TUNING).cast("long")).cast("long")
    texts = texts.select("id", block.alias("block"), "role", "text")
    sums = materialize(
        texts.mapInArrow(_send_counts(2 * shards),
                         "block long, fragment long, shard int, ids binary, keys binary, counts binary")
        .groupBy("shard").applyInArrow(_add_up, _SUMS_DDL), f"{work}/counts")
    tokens, distinct, tuned = (x or 0 for x in sums.where("block IS NULL").agg(
        F.sum("tokens"), F.sum("distinct"), F.sum("tuning_tokens")).first())
    sums = sums.where("block IS NOT NULL").select("block", "fragment", "shard", "ids", "training", "tuning")
    odd = F.pmod(F.col("block"), F.lit(2)) == 1
    grid = (texts.where(odd).select("id", "block", "text").groupBy("block")
            .cogroup(sums.where(odd).groupBy("block"))
            .applyInArrow(_held_out_grid(tokens - tuned), "bucket int, triple int, pair int, word int, n long")
            .groupBy("bucket", "triple", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(grid.to_numpy(np.int64).reshape(-1, 5), distinct)
    return (texts.select("id", "block", "text").groupBy("block").cogroup(sums.groupBy("block"))
            .applyInArrow(_score_block(weights, tokens, distinct),
                          "id long, n_tokens long, n_known long, base_score double, score double")
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
