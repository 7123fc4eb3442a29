"""Exact search for the vectors with the highest inner products, with KD-trees.

1. Equal vectors are stored as one *point* that carries the smallest of their ids, one more than
   a result can hold, so a vector with very many copies is compared once.
2. Points are dealt out to cells by median splits. The split values come from a bounded sample;
   they decide where a point is stored, never whether it is found. A cell is cut into trees of
   bounded size.
3. Each tree splits its points at the median of the widest dimension, down to small leaves, and
   keeps a tight bounding box for every node. A block of queries goes through the nodes in the
   order of their best bound; a node is skipped for each query whose k-th best score it can't
   reach.
4. A query first searches a tree of its own cell. Its k-th best score goes with it to the other
   cells, of which only those are searched whose box can reach that score.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcomply.session import materialize, ship_package

TREE_POINTS = 8192
LEAF_POINTS = 256
QUERIES_AT_ONCE = 4096
SAMPLE_POINTS = 20_000  # points that the split values of the cells are taken from
MOST_SPLITS = 10        # levels of cells, so that their boxes stay small enough to send to every task
LOWEST = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, exact in 64 bits; by floating point where that is exact."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def box_bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest inner product of each query with any vector in each box."""
    return multiply(np.maximum(queries, 0), high) + multiply(np.minimum(queries, 0), low)


@dataclass
class Node:
    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def build_tree(x: np.ndarray, points: np.ndarray) -> Node:
    node = Node(x[points].min(axis=0), x[points].max(axis=0), points)
    if len(points) > LEAF_POINTS and (node.high > node.low).any():
        widest = int(np.argmax(node.high - node.low))
        order = points[np.argpartition(x[points, widest], len(points) // 2)]
        node.children = [build_tree(x, half) for half in np.array_split(order, 2)]
    return node


@dataclass
class Best:
    """The k best points of every query so far: scores and places, and the score to reach."""

    scores: np.ndarray
    places: np.ndarray
    needed: np.ndarray

    def add(self, queries: np.ndarray, scores: np.ndarray, places: np.ndarray, rank: np.ndarray) -> None:
        better = scores >= self.needed[queries, None]
        some = better.any(axis=1)
        if not some.any():
            return
        queries, scores = queries[some], np.where(better, scores, LOWEST)[some]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        places = np.concatenate([self.places[queries], np.broadcast_to(places, (len(queries), len(places)))], axis=1)
        order = np.lexsort((rank[places], -np.maximum(scores, -NO_ID)), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.places[queries] = np.take_along_axis(places, order, axis=1)
        self.needed[queries] = np.maximum(self.needed[queries], self.scores[queries, -1])


def search_tree(root: Node, x: np.ndarray, rank: np.ndarray, queries: np.ndarray, needed: np.ndarray, k: int) -> Best:
    """The ``k`` best points of each query, ties by ``rank``, among those that reach ``needed``."""
    best = Best(np.full((len(queries), k), LOWEST), np.zeros((len(queries), k), np.int64), needed.copy())
    bounds = box_bounds(queries, root.low[None], root.high[None])[:, 0]
    waiting = [(-int(bounds.max()), 0, root, np.arange(len(queries)), bounds)]
    pushed = 0
    while waiting:
        _, _, node, active, bounds = heapq.heappop(waiting)
        active = active[bounds >= best.needed[active]]
        if not len(active):
            continue
        if not node.children:
            best.add(active, multiply(queries[active], x[node.points]), node.points, rank)
            continue
        reach = box_bounds(queries[active], *(np.stack([getattr(c, side) for c in node.children]) for side in ("low", "high")))
        for child, own in zip(node.children, reach.T):
            pushed += 1
            heapq.heappush(waiting, (-int(own.max()), pushed, child, active, own))
    return best


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _search(k: int):
    """The k best ids of every query of a block in one tree: (query, id, score)."""
    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not len(queries) or not len(points):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
        x, holders = _matrix(points["vector"]), points["ids"].combine_chunks()
        ids = np.full((len(x), k + 1), NO_ID)
        sizes = holders.value_lengths().to_numpy()
        ids[np.arange(k + 1) < sizes[:, None]] = holders.flatten().to_numpy()
        own = queries["id"].to_numpy()
        best = search_tree(build_tree(x, np.arange(len(x))), x, ids[:, 0], _matrix(queries["vector"]),
                           queries["needed"].to_numpy(), k + 1)
        found = np.where((best.scores == LOWEST)[:, :, None], NO_ID, ids[best.places]).reshape(len(own), -1)
        found[found == own[:, None]] = NO_ID
        scores = np.where(found == NO_ID, -NO_ID, np.repeat(best.scores, k + 1, axis=1))
        order = np.lexsort((found, -scores), axis=1)[:, :k]
        found, scores = np.take_along_axis(found, order, axis=1), np.take_along_axis(scores, order, axis=1)
        rows, columns = np.nonzero(found != NO_ID)
        return pa.table({"query_id": own[rows], "id": found[rows, columns], "score": scores[rows, columns]})
    return run


def _scaled(scale: int, size: int):
    """Vectors as whole numbers of one length; rows with null or non-finite components are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, values in enumerate(batch["vector"]):
                if values.is_valid and not values.values.null_count:
                    v = values.values.to_numpy(zero_copy_only=False)
                    if np.isfinite(v).all():
                        rows.append(row)
                        found.append(np.pad(np.floor(scale * v).astype(np.int64), (0, size - len(v))))
            vectors = pa.FixedSizeListArray.from_arrays(np.concatenate(found or [np.zeros(0, np.int64)]), size)
            digests = [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in found]
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept["id"], kept["asked"], vectors.cast(pa.list_(pa.int64())), pa.array(digests, pa.binary())],
                ["id", "asked", "vector", "digest"])
    return run


def median_cells(sample: np.ndarray, levels: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the dimension and value at which every cell is split; 2 ** level cells."""
    splits, parts = [], [sample]
    for _ in range(levels):
        widest = np.array([int(np.argmax(np.ptp(p, axis=0))) if len(p) else 0 for p in parts])
        value = np.array([int(np.median(p[:, d])) if len(p) else 0 for p, d in zip(parts, widest)])
        splits.append((widest, value))
        parts = [half for p, d, v in zip(parts, widest, value) for half in (p[p[:, d] <= v], p[p[:, d] > v])]
    return splits


def cell_of(x: np.ndarray, splits: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    cell = np.zeros(len(x), np.int64)
    for widest, value in splits:
        cell = 2 * cell + (x[np.arange(len(x)), widest[cell]] > value[cell])
    return cell


def _with_cells(splits: list[tuple[np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = cell_of(batch["vector"].flatten().to_numpy().reshape(len(batch), -1), splits)
            yield batch.append_column("cell", pa.array(cells))
    return run


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bounding box of what this task holds of each cell."""
    boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        x, cells = batch["vector"].flatten().to_numpy().reshape(len(batch), -1), batch["cell"].to_numpy()
        for cell in np.unique(cells).tolist():
            own = x[cells == cell]
            low, high = boxes.get(cell, (own[0], own[0]))
            boxes[cell] = np.minimum(low, own.min(axis=0)), np.maximum(high, own.max(axis=0))
    yield pa.RecordBatch.from_pylist(
        [{"cell": c, "low": low.tolist(), "high": high.tolist()} for c, (low, high) in boxes.items()], schema=_BOX)


_BOX = pa.schema([("cell", pa.int64()), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))])


def _merge_boxes(table: pa.Table) -> pa.Table:
    low, high = (getattr(_matrix(table[side]), f)(axis=0).tolist() for side, f in (("low", "min"), ("high", "max")))
    return pa.Table.from_pylist([{"cell": table["cell"][0].as_py(), "low": low, "high": high}], schema=_BOX)


def _route(cells: np.ndarray, trees: np.ndarray, low: np.ndarray, high: np.ndarray):
    """A row for every query and tree that can hold one of its k best, but for the tree it has searched."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            reach = box_bounds(x, low, high) >= batch["needed"].to_numpy()[:, None]
            own = batch["cell"].to_numpy()
            for cell, count, wanted in zip(cells, trees, reach.T):
                for tree in range(count):
                    rows = np.flatnonzero(wanted & ((own != cell) | (tree > 0)))
                    if len(rows):
                        yield pa.RecordBatch.from_arrays(
                            [*(batch[c].take(pa.array(rows)) for c in ("id", "vector", "needed")),
                             pa.array(np.full(len(rows), cell)), pa.array(np.full(len(rows), tree, np.int32))],
                            ["id", "vector", "needed", "cell", "tree"])
    return run


def _find(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Search each query's tree. The queries of a tree go through it in blocks of bounded size."""
    tree = ["cell", "tree"]
    blocks = queries.groupBy(*tree).agg(F.ceil(F.count(F.lit(1)) / QUERIES_AT_ONCE).cast("int").alias("blocks"))
    left = queries.join(blocks, tree).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    right = points.join(blocks, tree).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    return (left.select(*tree, "block", "id", "vector", "needed").groupBy(*tree, "block")
            .cogroup(right.select(*tree, "block", "ids", "vector").groupBy(*tree, "block"))
            .applyInArrow(_search(k), "query_id long, id long, score long"))


def highest_products(vectors: DataFrame, asked: Column, work: str, *, k: int = 20, scale: int = 64,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for every row where ``asked`` holds.

    Returns (query_id, rank, id, score). A score is the inner product of whole numbers, the
    components times ``scale`` rounded down; it has to fit into 64 bits. All rows but the query's
    own are searched; equal scores go by id. Vectors that are null or have a null or non-finite
    component take no part; a shorter vector counts as filled up with zeros. Ids are unique and
    not null; other columns are ignored. An empty table gives no rows. ``work`` is a new shared
    folder.
    """
    ship_package(vectors.sparkSession)
    raw = vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(asked, F.lit(False)).alias("asked"),
                         F.col(vector_col).cast("array<double>").alias("vector"))
    size = max(1, raw.agg(F.max(F.size("vector"))).first()[0] or 0)
    rows = materialize(raw.mapInArrow(_scaled(scale, size), "id long, asked boolean, vector array<long>, digest binary"),
                       f"{work}/rows")
    first = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    holders = (rows.select("digest", "id").withColumn("place", first).where(F.col("place") <= k + 1)
               .groupBy("digest").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids"))
    points = materialize(rows.join(holders, F.col("id") == F.col("ids")[0]).select("id", "ids", "vector"),
                         f"{work}/points")
    count = points.count()
    levels = min(MOST_SPLITS, max(0, int(np.ceil(np.log2(max(count, 1) / TREE_POINTS)))))
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE_POINTS if levels else 0).select("vector").collect()
    place = _with_cells(median_cells(np.array([r[0] for r in sample], np.int64).reshape(-1, size), levels))
    points = points.mapInArrow(place, "id long, ids array<long>, vector array<long>, cell long")
    boxes = (points.select("cell", "vector").mapInArrow(_boxes, "cell long, low array<long>, high array<long>")
             .groupBy("cell").applyInArrow(_merge_boxes, "cell long, low array<long>, high array<long>"))
    sizes = points.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TREE_POINTS).cast("int").alias("trees"))
    cells = materialize(boxes.join(sizes, "cell"), f"{work}/cells")
    points = materialize(points.join(cells.select("cell", "trees"), "cell").select(
        "cell", F.pmod(F.xxhash64("id"), "trees").cast("int").alias("tree"), "ids", "vector"), f"{work}/trees")

    queries = rows.where("asked").select("id", "vector").mapInArrow(place, "id long, vector array<long>, cell long")
    near = materialize(_find(queries.select("*", F.lit(0).alias("tree"), F.lit(LOWEST + 1).alias("needed")), points, k),
                       f"{work}/near")
    reached = near.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    known = cells.orderBy("cell").collect()
    if not known:
        return near.select("query_id", F.lit(1).alias("rank"), F.col("id").alias(id_col), "score")
    low, high = (np.array([r[side] for r in known], np.int64) for side in ("low", "high"))
    onward = (queries.join(reached, queries["id"] == reached["query_id"], "left")
              .select("id", "vector", "cell", F.coalesce("kth", F.lit(LOWEST + 1)).alias("needed"))
              .mapInArrow(_route(np.array([r["cell"] for r in known]), np.array([r["trees"] for r in known]), low, high),
                          "id long, vector array<long>, needed long, cell long, tree int"))
    far = _find(materialize(onward, f"{work}/onward"), points, k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (near.unionByName(far).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
