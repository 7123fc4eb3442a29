"""Licence notices in texts, by the Dice coefficient over word bigrams.

Text and templates are compared as words in lower case without punctuation. A passage of a
text matches a template when twice the bigrams they share, over the bigrams both have, reaches
the threshold. That bounds the passage's size from both sides by the template's, and the
number of shared bigrams from below; templates that a text can't match by these bounds are not
looked at further.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcomply.llm.licence_notices import usual_notices
from fleetcomply.llm.words import PUNCTUATION, shingles, word_slices
from fleetcomply.session import ship_package

class Templates:
    """Bigrams of all templates, ordered for lookup."""

    def __init__(self, notices: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        self.names, self.lengths, bigrams = [], [], []
        for words in word_slices(pa.array([text for _, text in notices], pa.string()), PUNCTUATION):
            found, bounds = shingles(words, 2)
            for i in range(len(words)):
                self.names.append(notices[words.first + i][0])
                self.lengths.append(int(bounds[i + 1] - bounds[i]))
                bigrams.append(np.unique(found[bounds[i]:bounds[i + 1]]))
        self.known = np.unique(np.concatenate(bigrams)) if bigrams else np.zeros(0, np.uint64)
        self.own = [np.searchsorted(self.known, b) for b in bigrams]
        sizes = np.array([len(b) for b in bigrams], np.int64)
        self.least_shared = np.ceil(threshold / (2 - threshold) * sizes - 1e-9)
        # The templates that hold known bigram k are holders[first[k]:first[k + 1]].
        places = np.concatenate([*self.own, np.zeros(0, np.int64)])
        order = np.argsort(places, kind="stable")
        self.holders = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.first = np.searchsorted(places[order], np.arange(len(self.known) + 1))

    def places(self, bigrams: np.ndarray) -> np.ndarray:
        """Each bigram's place among the known ones, or -1."""
        if not len(self.known):
            return np.full(len(bigrams), -1)
        at = np.minimum(np.searchsorted(self.known, bigrams), len(self.known) - 1)
        return np.where(self.known[at] == bigrams, at, -1)

    def _shared(self, place: np.ndarray) -> np.ndarray:
        """How many different bigrams each template shares with the text."""
        own = np.unique(place[place >= 0])
        count = self.first[own + 1] - self.first[own]
        at = np.arange(count.sum()) + np.repeat(self.first[own] - np.cumsum(count) + count, count)
        return np.bincount(self.holders[at], minlength=len(self.names))

    def matches(self, bigrams: np.ndarray, place: np.ndarray) -> list[tuple[float, int, int, str]]:
        """(dice, first bigram, bigram after the last, name) of passages that don't overlap."""
        candidates = np.flatnonzero(self._shared(place) >= self.least_shared)
        if not len(candidates):
            return []
        order = np.argsort(bigrams, kind="stable")
        before = np.full(len(bigrams), -1)  # where the same bigram stood last
        before[order[1:]] = np.where(bigrams[order[1:]] == bigrams[order[:-1]], order[:-1], -1)
        found = []
        for t in candidates:
            held = np.zeros(len(self.known) + 1, bool)
            held[self.own[t]] = True
            found += [(*passage, self.names[t]) for passage in self._passages(held[place], before, t)]
        chosen: list[tuple[int, int, float, str]] = []
        for _, dice, a, b, name in sorted(found, key=lambda m: (-m[0], -m[1], m[2] - m[3], m[2], m[4])):
            at = bisect_left(chosen, (a,))
            if (at == 0 or chosen[at - 1][1] <= a) and (at == len(chosen) or chosen[at][0] >= b):
                chosen.insert(at, (a, b, dice, name))
        return [(dice, a, b, name) for a, b, dice, name in chosen]

    def _passages(self, hit: np.ndarray, before: np.ndarray, t: int) -> Iterator[tuple[float, float, int, int]]:
        """(weight, dice, start, end) of the best passage from each start that reaches the threshold.

        A bigram of the template next to a passage never lowers its coefficient, so the best
        passages start where a run of such bigrams does and end where one ends.
        """
        size, least = len(self.own[t]), self.least_shared[t]
        most = ceil((2 - self.threshold) / self.threshold * self.lengths[t])
        edges = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        hits = np.concatenate([[0], np.cumsum(hit)])
        for a in starts[hits[np.minimum(starts + most, len(hit))] - hits[starts] >= least]:
            new = before[a:a + most] < a
            length = np.cumsum(new)
            dice = 2 * np.cumsum(new & hit[a:a + most]) / (length + size)
            best = int(np.argmax(dice))
            if dice[best] >= self.threshold:
                yield (float((dice[best] - self.threshold) * (length[best] + size)), float(dice[best]), int(a),
                       int(ends[np.searchsorted(ends, a + best + 1)]))


def find_licences(docs: DataFrame, notices: list[tuple[str, str]] | None = None, *, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, licence, dice, start, end) for every passage of a text that matches a notice.

    ``notices`` are pairs of a name and a text of two words or more, ``usual_notices`` by default.
    Places are in the text's UTF-8 bytes. Where passages overlap, the notice is told that shares
    most beyond what the threshold asks of its length: a whole licence with a changed word goes
    before a sentence within it, and of notices of one length the most similar is told. Null and empty texts match nothing; repeated rows
    each give their rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(
        Templates(usual_notices() if notices is None else notices, threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates: Templates = shared.value
        least = templates.least_shared.min() if len(templates.names) else np.inf
        for batch in batches:
            rows = []
            for words in word_slices(batch.column(1), PUNCTUATION):
                bigrams, bounds = shingles(words, 2)
                place = templates.places(bigrams)
                hits = np.concatenate([[0], np.cumsum(place >= 0)])[bounds]
                for i in np.flatnonzero(np.diff(hits) >= least):
                    a, b = bounds[i], bounds[i + 1]
                    first, zero = words.bounds[i], words.offsets[i]
                    for dice, start, end, name in templates.matches(bigrams[a:b], place[a:b]):
                        last = min(first + end, words.bounds[i + 1] - 1)
                        rows.append((batch.column(0)[words.first + int(i)].as_py(), name, dice,
                                     int(words.starts[first + start] - zero), int(words.ends[last] - zero)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))],
                ["id", "licence", "dice", "start", "end"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "id long, licence string, dice double, start long, end long")
            .withColumnRenamed("id", id_col))
