"""Language of a text by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters, words padded with a
blank) in order. A text is compared with each language by the out-of-place distance: how far
each of the text's n-grams stands from its place in the language's profile, or the profile's
length if it is missing there. The language with the smallest distance wins.

N-grams are counted in a fixed number of hash buckets; a rare n-gram may share a frequent
one's bucket, which moves a rank by little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcomply.llm.words import text_slices
from fleetcomply.session import ship_package

BUCKET_BITS = 15
PROFILE_LENGTH = 300
UNDETERMINED = "und"
SLICE_BYTES = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _buckets(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def ngram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(position, n-grams per bucket) of each text, in lower case; anything but letters is blank."""
    for first, data, offsets in text_slices(texts, SLICE_BYTES):
        whole = data.tobytes()
        lowered = [whole[a:b].decode().lower() for a, b in zip(offsets, offsets[1:])]
        points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le"), np.uint32)
        c = np.where(_letters()[points], points, 0).astype(np.uint64)
        pair = c[:-1] | (c[1:] << np.uint64(21))
        grams = [np.where(c[:-1] > 0, _buckets(c[:-1]), -1),
                 np.where(pair > 0, _buckets(pair + np.uint64(1 << 62)), -1),
                 np.where((c[1:-1] > 0), _buckets(pair[:-1] | (c[2:] << np.uint64(42))), -1)]
        start = 0
        for i, text in enumerate(lowered):
            end = start + len(text) + 1  # with the blank before it
            own = np.concatenate([g[start:end] for g in grams])
            yield first + i, np.bincount(own[own >= 0], minlength=1 << BUCKET_BITS)
            start = end


def ranked(counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """Buckets by falling count, equal counts by bucket, ``length`` at most."""
    used = np.flatnonzero(counts)
    order = (counts[used].astype(np.int64) << BUCKET_BITS) + ((1 << BUCKET_BITS) - 1 - used)
    if len(order) > length:
        order = order[np.argpartition(order, -length)[-length:]]
    return (1 << BUCKET_BITS) - 1 - (np.sort(order)[::-1] & ((1 << BUCKET_BITS) - 1))


class LanguageProfiles:
    """Ranks of all buckets in each language, ready for comparison."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.places = np.full((len(self.names), 1 << BUCKET_BITS), PROFILE_LENGTH, np.int32)
        for row, name in zip(self.places, self.names):
            row[profiles[name]] = np.arange(len(profiles[name]))

    def predict(self, counts: np.ndarray) -> tuple[str, float]:
        """The nearest language and the closeness: 1 for equal profiles, 0 for nothing in common."""
        own = ranked(counts)
        if not len(own) or not self.names:
            return UNDETERMINED, 0.0
        places = self.places[:, own]
        distance = np.where(places == PROFILE_LENGTH, PROFILE_LENGTH,
                            np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(distance))
        return self.names[best], float(1 - distance[best] / (PROFILE_LENGTH * len(own)))


def learn_profiles(docs: DataFrame, training: Column, *, texts_per_language: int = 2000,
                   id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Profiles of every language named in the rows where ``training`` holds.

    A language is learned from about ``texts_per_language`` of its texts, picked by a hash of
    the id, so that copies of a text are picked apart, or from all if it has fewer. Rows without language or text are not used.
    """
    ship_package(docs.sparkSession)
    rows = docs.where(training).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageProfiles({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)])
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20) < share[F.col("lang")]) \
        .select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for i, counts in ngram_counts(batch.column(1)):
                totals[langs[i]] = totals.get(langs[i], 0) + counts
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                 pa.array(counts[used])], ["lang", "bucket", "n"])

    totals = (picked.mapInArrow(run, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "bucket"))
    profiles: dict[str, list[int]] = {lang: [] for lang in sizes}
    for row in totals.select("lang", "bucket", place.alias("place")).where(
            F.col("place") <= PROFILE_LENGTH).orderBy("lang", "place").collect():
        profiles[row["lang"]].append(row["bucket"])
    return LanguageProfiles(profiles)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) from the whole text alone.

    A null text or one without a letter is ``und`` with score 0, as is every text when no
    language was learned. Equal distances go to the language first in the alphabet.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(counts) for _, counts in ngram_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "id long, lang_pred string, score double").withColumnRenamed("id", id_col))
