"""Near-duplicate texts in one large group: exact components, and links in step with the group."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetcomply.llm import jaccard_groups
from fleetcomply.session import fresh_dir


def near_copies(n: int) -> list[str]:
    """Made up for this test: one text with up to five of its words changed in each copy."""
    rng = random.Random(n)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base, found = [word() for _ in range(130)], []
    for _ in range(n):
        own = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5])):
            own[rng.randrange(130)] = word()
        found.append(" ".join(own))
    return found


def brute_force(texts: list[str]) -> np.ndarray:
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in map(str.split, texts)]
    place = {s: i for i, s in enumerate(sorted(set().union(*sets)))}
    held = np.zeros((len(texts), len(place)), np.float32)
    for row, own in enumerate(sets):
        held[row, [place[s] for s in own]] = 1
    both, size = held @ held.T, held.sum(axis=1)
    linked = 100 * both >= 90 * (size[:, None] + size - both)
    component, before = np.arange(len(texts)), None
    while before is None or (component != before).any():
        before, component = component, np.where(linked, component, len(texts)).min(axis=1)
    return component


@pytest.mark.parametrize("parts_of", [64, 1024])
def test_links_grow_in_step_with_a_group(monkeypatch, spark, parts_of):
    monkeypatch.setattr(jaccard_groups, "PART_TEXTS", parts_of)
    edges = []
    for n in (700, 1400):
        texts, work = near_copies(n), fresh_dir(spark, "t")
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
        found = jaccard_groups.jaccard_components(docs, work, shingle_words=3, percent=90)
        got = {r.doc_id: r.component_id for r in found.collect()}
        assert got == dict(enumerate(brute_force(texts).tolist()))
        assert len(set(got.values())) > 1
        edges.append([spark.read.parquet(f"{work}/{kind}/edges").count() for kind in ("alike", "components")])
    assert all(large <= 2.2 * small and large <= 4 * 1400 for small, large in zip(*edges)), edges
