"""Near-duplicate texts by exact n-gram Jaccard similarity, over a token-group matrix.

A text's set holds its distinct runs of a few words. Two texts are linked when their sets'
Jaccard similarity reaches the threshold; the result is each text's connected component.

1. Texts with the same set are one *representative*; the rest of the work sees it once.
2. Similar representatives are put into groups. Each set has 64 band hashes, each of several
   MinHash values, as many as make linked sets share a band one time in three at the least. Sets
   that share a band go into one group, directly or through others. Two linked sets share none
   with a probability below 1e-11, so every link lies inside a group.
3. A group's matrix has a row for each text and a column for each token of the group's
   token union. A text can only link with its group if enough of its tokens occur in the
   union of the *others*; texts that fail this bound are set aside, and only groups with
   texts left are opened and multiplied out to exact overlaps.
4. A large group is cut into parts of bounded size, each opened by itself. A few texts of the
   group are in every part, so that what belongs together is mostly joined by now. Each part's
   token union is stored. A text that isn't in its group's largest component yet is held against
   the unions of the other parts, and is compared with the texts of those parts only that hold
   enough of its tokens.

No step looks at pairs of equal texts. Links leave a task as a spanning forest or as one link for
each pair of components, so their number grows in step with a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcomply.llm.packing import pack, pack_keys, shard_cuts, unpack, unpack_keys
from fleetcomply.llm.words import mix, shingles, word_slices
from fleetcomply.operators.components import connected_components
from fleetcomply.session import materialize, ship_package

PART_TEXTS = 1024       # texts of a group that one part of it holds at most, on average
SHARED_TEXTS = 16       # texts of a large group that are in all of its parts
UNIONS_AT_ONCE = 64     # token unions that a task compares texts with
MATRIX_CELLS = 1 << 23    # elements of the matrix that are in memory at once
BANDS = 64
BANDS_AT_ONCE = 1 << 20   # band hashes that a task gathers before it sends them
TEXTS_PER_SHARD = 20_000


def band_hashes(tokens: np.ndarray, percent: int) -> np.ndarray:
    """``BANDS`` hashes of a set; sets at the threshold share each with a chance of a third."""
    rows = min(20, max(1, round(log(1 / 3) / log(percent / 100)))) if percent < 100 else 20
    factors = mix(np.arange(1, BANDS * rows + 1, dtype=np.uint64)) | np.uint64(1)
    lowest = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(tokens), 1024):
        lowest = np.minimum(lowest, np.multiply.outer(factors, tokens[start:start + 1024]).min(axis=1))
    values = mix(lowest + mix(factors)).reshape(BANDS, rows)
    return mix(values.sum(axis=1, dtype=np.uint64))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _token_sets(batches: Iterator[pa.RecordBatch], size: int):
    """(id, sorted distinct tokens) of every text."""
    for batch in batches:
        for words in word_slices(batch.column(1)):
            tokens, bounds = shingles(words, size)
            ids = batch.column(0)[words.first:words.first + len(words)].to_pylist()
            yield ids, [_distinct(tokens[a:b]) for a, b in zip(bounds, bounds[1:])]


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _token_sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                           for s in sets], pa.binary())],
                ["id", "n_shingles", "digest"])
    return run


def spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """One pair (id, smallest id of its component) for every id of ``pairs`` that isn't the smallest."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        a, b = label[a], label[b]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    linked = label != np.arange(len(nodes))
    return np.stack([nodes[linked], nodes[label[linked]]], axis=1)


def _join_bands(bands: np.ndarray, ids: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct band hashes in order, an id for each, and a spanning forest of ids that share one.

    ``known`` holds pairs of ids that are joined already. An id stands for its whole component.
    """
    order = np.argsort(bands, kind="stable")
    bands, ids = bands[order], ids[order]
    first = np.ones(len(bands), bool)
    first[1:] = bands[1:] != bands[:-1]
    leads = ids[first]
    pairs = np.stack([ids, np.repeat(leads, np.diff(np.append(np.flatnonzero(first), len(ids))))], axis=1)
    forest = spanning_forest(np.concatenate([pairs[pairs[:, 0] != pairs[:, 1]], known]))
    place = np.minimum(np.searchsorted(forest[:, 0], leads), max(len(forest) - 1, 0))
    if len(forest):
        leads = np.where(forest[place, 0] == leads, forest[place, 1], leads)
    return bands[first], leads, forest


def _send_bands(size: int, percent: int, shards: int):
    """Band hashes of many sets at a time: each distinct one once with one id, by shard.

    What joins ids that share a band here already is sent along with the first shard.
    """
    def sent(bands: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        keys, leads, pairs = _join_bands(np.concatenate(bands), np.concatenate(ids), np.zeros((0, 2), np.int64))
        rows = shard_cuts(keys, shards)
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in rows], pa.int32()), pa.array([pack_keys(keys[s]) for _, s in rows], pa.binary()),
             pa.array([pack(leads[s]) for _, s in rows], pa.binary()),
             pa.array([pack(pairs.ravel())] + [None] * (len(rows) - 1), pa.binary())],
            ["shard", "bands", "leads", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, owners, held = [], [], 0
        for ids, sets in _token_sets(batches, size):
            for i, tokens in zip(ids, sets):
                if len(tokens):
                    bands.append(band_hashes(tokens, percent))
                    owners.append(np.full(len(bands[-1]), i, np.int64))
                    held += len(bands[-1])
            if held > BANDS_AT_ONCE:
                yield sent(bands, owners)
                bands, owners, held = [], [], 0
        if held:
            yield sent(bands, owners)
    return run


def _match_bands(table: pa.Table) -> pa.Table:
    """(id, other) joining ids that share a band hash of one shard, and those that came joined."""
    known = [unpack(p.as_py(), "<i8").reshape(-1, 2) for p in table["pairs"] if p.is_valid]
    pairs = _join_bands(np.concatenate([unpack_keys(c.as_py()) for c in table["bands"]]),
                        np.concatenate([unpack(i.as_py(), "<i8") for i in table["leads"]]),
                        np.concatenate([np.zeros((0, 2), np.int64), *known]))[2]
    return pa.table({"id": pairs[:, 0], "other": pairs[:, 1]})


def _pack(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _token_sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["id", "tokens"])
    return run


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row of its component."""
    label = np.arange(len(linked))
    for root in range(len(linked)):
        if label[root] != root:
            continue
        reached = linked[root].copy()
        reached[root] = True
        fresh = reached
        while fresh.any():
            wider = linked[fresh].any(axis=0) & ~reached
            reached |= wider
            fresh = wider
        label[reached] = root
    return label


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of sets that may have a link, and the matrix of the links between these."""
    sizes = np.array([len(s) for s in sets], np.int32)
    tokens, column, common = np.unique(np.concatenate(sets), return_inverse=True,
                                       return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = common[column] > 1
    in_others = np.bincount(row[shared], minlength=len(sets))
    opened = np.flatnonzero(100 * in_others >= percent * sizes)
    if len(opened) < 2:
        return opened[:0], np.zeros((0, 0), bool)
    place = np.full(len(sets), -1)
    place[opened] = np.arange(len(opened))
    keep = shared & (place[row] >= 0)
    row, column = place[row[keep]], np.unique(column[keep], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(opened), len(opened)), np.float32)
    width = max(1, MATRIX_CELLS // len(opened))
    for start in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        matrix = np.zeros((len(opened), min(width, int(column[-1]) + 1 - start)), np.float32)
        matrix[row[a:b], column[a:b] - start] = 1
        overlap += matrix @ matrix.T
    both = overlap.astype(np.int32)
    union = sizes[opened][:, None] + sizes[opened][None, :] - both
    return opened, 100 * both >= percent * union


def _sets(table: pa.Table, rows: np.ndarray) -> list[np.ndarray]:
    return [np.frombuffer(table["tokens"][int(r)].as_buffer(), np.uint64) for r in rows]


def short_tokens(tokens: np.ndarray) -> np.ndarray:
    """Tokens in half their length, for unions: those that fall together only raise a bound."""
    return (tokens >> np.uint64(32)).astype("<u4")


def _open_groups(percent: int):
    """Links of whole groups, or of one part of a large group along with the part's token union."""
    def run(table: pa.Table) -> pa.Table:
        group, ids = table["group"].to_numpy(), table["id"].to_numpy()
        order = np.argsort(group, kind="stable")
        links = [np.zeros((0, 2), np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            opened, linked = linked_sets(_sets(table, rows), percent)
            own, first = ids[rows][opened], forest(linked)
            links.append(np.stack([own, own[first]], axis=1)[first != np.arange(len(own))])
        pairs = np.concatenate(links)
        rows = [{"id": a, "other": b} for a, b in pairs.tolist()]
        if not table["small"][0].as_py():
            union = _distinct(np.concatenate([short_tokens(s) for s in _sets(table, order)]))
            rows.append({"group": int(group[0]), "part": table["part"][0].as_py(), "tokens": union.tobytes()})
        return pa.Table.from_pylist(rows, schema=_LINKS)
    return run


_LINKS = pa.schema([("id", pa.int64()), ("other", pa.int64()), ("group", pa.int64()), ("part", pa.int32()),
                    ("tokens", pa.binary())])


def _parts_to_open(percent: int):
    """(id, open): the parts whose token union holds enough of a text's tokens for a link."""
    def run(texts: pa.Table, unions: pa.Table) -> pa.Table:
        found = []
        sets = [short_tokens(s) for s in _sets(texts, np.arange(len(texts)))]
        bounds = np.cumsum([0, *map(len, sets)])
        tokens, sizes = np.concatenate([np.zeros(0, "<u4"), *sets]), np.diff(bounds)
        ids, own = texts["id"].to_numpy(), texts["part"].to_numpy()
        for part, union in zip(unions["part"].to_pylist(), unions["tokens"]) if len(sets) else ():
            values = np.frombuffer(union.as_buffer(), "<u4")
            held = values[np.minimum(np.searchsorted(values, tokens), len(values) - 1)] == tokens
            enough = (100 * np.add.reduceat(held.astype(np.int64), bounds[:-1]) >= percent * sizes) & (own != part)
            found += [(i, part) for i in ids[enough].tolist()]
        return pa.table({"id": pa.array([i for i, _ in found], pa.int64()),
                         "open": pa.array([p for _, p in found], pa.int32())})
    return run


def _link_components(percent: int):
    """One pair of components for all links between texts that came from elsewhere and a part's own."""
    def run(texts: pa.Table, part: pa.Table) -> pa.Table:
        columns = ["component", "tokens"]
        both = pa.concat_tables([texts.select(columns), part.select(columns)])
        pairs = np.zeros((0, 2), np.int64)
        if len(texts) and len(part):
            opened, linked = linked_sets(_sets(both, np.arange(len(both))), percent)
            component = both["component"].to_numpy()[opened]
            a, b = np.nonzero(linked & (component[:, None] > component[None, :]))
            pairs = np.unique(np.stack([component[a], component[b]], axis=1), axis=0)
        return pa.table({"id": pairs[:, 0], "other": pairs[:, 1]})
    return run


def _link_parts(found: DataFrame, large: DataFrame, unions: DataFrame, packed, percent: int, work: str) -> DataFrame:
    """(node, component) of the texts in large groups, compared across the parts of their group.

    ``found`` has the components within the parts, ``large`` each text's group and part, and
    ``packed`` adds its tokens to a table of ids.
    """
    placed = materialize(large.join(found, large["id"] == found["node"], "left")
                         .select("id", "group", "part", F.coalesce("component", "id").alias("component")), f"{work}/placed")
    counts = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    apart = materialize(placed.join(main, "group").where("component != main").drop("main"), f"{work}/apart")
    spread = (apart.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / PART_TEXTS).cast("int").alias("blocks")))
    chunk = F.floor(F.col("part") / UNIONS_AT_ONCE).cast("int")
    chunks = unions.groupBy("group").agg(F.max(chunk).alias("last"))
    asked = (packed(apart.join(spread, "group").join(chunks, "group"))
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("chunk", F.explode(F.expr("sequence(0, last)"))))
    held = (unions.join(spread, "group").withColumn("chunk", chunk)
            .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))))
    key = ["group", "chunk", "block"]
    opened = materialize(
        asked.select(*key, "id", "part", "tokens").groupBy(*key)
        .cogroup(held.select(*key, "part", "tokens").groupBy(*key))
        .applyInArrow(_parts_to_open(percent), "id long, open int")
        .join(apart, "id").select("id", "group", "component", F.col("open").alias("part")), f"{work}/opened")
    visits = opened.groupBy("group", "part").agg(F.ceil(F.count(F.lit(1)) / PART_TEXTS).cast("int").alias("blocks"))
    key = ["group", "part", "block"]
    visitors = packed(opened.join(visits, ["group", "part"])).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    hosts = packed(placed.join(visits, ["group", "part"])).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    links = (visitors.select(*key, "component", "tokens").groupBy(*key)
             .cogroup(hosts.select(*key, "component", "tokens").groupBy(*key))
             .applyInArrow(_link_components(percent), "id long, other long"))
    joined = connected_components(links, f"{work}/joined").select(
        F.col("node").alias("component"), F.col("component").alias("whole"))
    return placed.join(joined, "component", "left").select(
        F.col("id").alias("node"), F.coalesce("whole", "component").alias("component"))


def jaccard_components(docs: DataFrame, work: str, *, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each text's near-duplicate component: id, n_shingles, rep_id, component_id.

    ``docs`` has a unique non-null integer id; other columns are ignored. Two texts link when
    100 * |A and B| >= percent * |A or B| over their distinct runs of ``shingle_words``
    words; a shorter text is one run. ``rep_id`` is the smallest id with the same set and
    ``component_id`` the smallest id reachable by links. A null, empty or blank text has no
    set (n_shingles 0) and is a component of its own. An empty table gives no rows.
    ``work`` is a new shared folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = materialize(texts.mapInArrow(_describe(shingle_words), "id long, n_shingles long, digest binary"),
                       f"{work}/sets")
    reps = materialize(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("rep")),
                       f"{work}/reps")
    shards = sets.count() // TEXTS_PER_SHARD + 1
    alike = (texts.mapInArrow(_send_bands(shingle_words, percent, shards),
                              "shard int, bands binary, leads binary, pairs binary")
             .groupBy("shard").applyInArrow(_match_bands, "id long, other long"))
    groups = materialize(connected_components(alike, f"{work}/alike")
                         .join(reps, F.col("node") == F.col("rep"), "left_semi"), f"{work}/groups")
    sizes = materialize(groups.groupBy("component").agg(F.count(F.lit(1)).alias("texts"))
                        .where("texts > 1"), f"{work}/sizes")
    members = groups.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group"),
        F.ceil(F.col("texts") / PART_TEXTS).cast("int").alias("parts"))

    def packed(rows: DataFrame) -> DataFrame:
        tokens = (texts.join(rows.select("id"), "id", "left_semi")
                  .mapInArrow(_pack(shingle_words), "id long, tokens binary"))
        return rows.join(tokens, "id")

    # A small group is compared whole, several of them in one task.
    whole = sizes.where(F.col("texts") <= PART_TEXTS).agg(F.sum("texts")).first()[0] or 0
    small = members.where("parts = 1").select(
        "id", "group", F.lit(True).alias("small"), F.pmod(F.xxhash64("group"), F.lit(whole // PART_TEXTS + 1)).alias("bundle"),
        F.lit(0).alias("part"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    large = members.where("parts > 1").withColumn("part", part)
    order = F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    shared = (large.withColumn("place", order).where(F.col("place") <= SHARED_TEXTS)
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("other != part"))
    in_parts = large.select("id", "group", "part").unionByName(shared.select("id", "group", F.col("other").alias("part")))
    tasks = small.unionByName(in_parts.select("id", "group", F.lit(False).alias("small"), F.col("group").alias("bundle"), "part"))
    links = materialize(packed(tasks).groupBy("small", "bundle", "part")
                        .applyInArrow(_open_groups(percent), "id long, other long, group long, part int, tokens binary"),
                        f"{work}/links")
    found = connected_components(links.where("id IS NOT NULL").select("id", "other"), f"{work}/components")
    unions = links.where("tokens IS NOT NULL").select("group", "part", "tokens")
    if not unions.isEmpty():
        found = _link_parts(found, large.select("id", "group", "part"), unions, packed, percent, work).unionByName(
            found.join(large.select(F.col("id").alias("node")), "node", "left_anti"))
    classes = materialize(
        reps.join(found, reps["rep"] == found["node"], "left")
        .select("digest", "rep", F.coalesce("component", "rep").alias("component")), f"{work}/classes")
    return sets.join(classes, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("rep", "id").alias("rep_id"),
        F.coalesce("component", "id").alias("component_id"))
