"""Near-duplicate embeddings within a label, by exact cosine with early stopping.

Equal vectors are compared once, as one vector with a number of copies. Vectors are turned so
that the leading dimensions hold most of their variance (principal components). They are cut
into tiles of bounded size, halving them again and again in the leading dimensions, and each
tile's ranges there are kept. Two tiles of a label are compared, in a task of their own, unless
their ranges are too far apart for any link; then their vectors aren't even sent.
A pair of tiles adds up products over the leading dimensions first; by the Cauchy-Schwarz
inequality the rest can add no more than the product of the remaining lengths, so vectors that
can't reach the threshold with any other are left out of the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcomply.llm.jaccard_groups import forest
from fleetcomply.operators.components import connected_components
from fleetcomply.session import materialize, ship_package

TILE_VECTORS = 1024
STEPS = (8, 16, 32, 64, 128, 256, 512)
SLACK = 1e-9  # more than rounding can change a cosine
LEADING = 16
SAMPLE_VECTORS = 65_536


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one in double precision; null where a row has no direction or label."""
    for batch in batches:
        units = []
        for label, values in zip(batch.column(1), batch.column(2)):
            x = None
            if label.is_valid and values.is_valid and not values.values.null_count and len(values.values):
                v = values.values.to_numpy().astype(np.float64)
                largest = np.abs(v).max()
                if np.isfinite(largest) and largest > 0:
                    v = v / largest
                    x = v / np.sqrt(v @ v)
            units.append(x)
        digests = [None if x is None else hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in units]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(units, pa.list_(pa.float64())),
             pa.array(digests, pa.binary())], ["id", "label", "unit", "digest"])


def linked_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix of the pairs of unit vectors whose cosine is at least ``threshold``."""
    linked = np.zeros((len(x), len(y)), bool)
    a, b = x @ axes, y @ axes
    rows, columns = np.arange(len(x)), np.arange(len(y))
    product = np.zeros((len(x), len(y)))
    edges = [s for s in STEPS if s < x.shape[1]] + [x.shape[1]]
    for start, end in zip([0, *edges], edges):
        product += a[:, start:end] @ b[:, start:end].T
        rest = np.outer(np.sqrt((a[:, end:] ** 2).sum(axis=1)), np.sqrt((b[:, end:] ** 2).sum(axis=1)))
        alive = product + rest >= threshold - SLACK
        keep_a, keep_b = alive.any(axis=1), alive.any(axis=0)
        if not keep_a.any():
            return linked
        if end < x.shape[1] and (keep_a.mean() < 0.7 or keep_b.mean() < 0.7):
            a, b, product = a[keep_a], b[keep_b], product[np.ix_(keep_a, keep_b)]
            rows, columns = rows[keep_a], columns[keep_b]
    found = product >= threshold
    for i, j in zip(*np.nonzero(np.abs(product - threshold) < SLACK)):
        found[i, j] = x[rows[i]] @ y[columns[j]] >= threshold
    linked[np.ix_(rows, columns)] = found
    return linked


def _compare_tiles(axes: np.ndarray, threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies, part = (table[c].to_numpy() for c in ("id", "copies", "part"))
        units = table["unit"].combine_chunks()
        x = units.flatten().to_numpy().reshape(len(ids), -1)
        turn = axes if len(axes) == x.shape[1] else np.eye(x.shape[1])
        first = part == part.min()
        second = first if first.all() else ~first
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[np.ix_(first, second)] = linked_pairs(x[first], x[second], turn, threshold)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        return pa.table({"id": ids[some], "links": linked.astype(np.float64) @ copies[some],
                         "lead": ids[some][forest(linked)] if len(some) else ids[some]})
    return run


def _principal_axes(reps: DataFrame) -> np.ndarray:
    """Principal components of the vectors of the most frequent length, as columns."""
    top = reps.groupBy(F.size("unit").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if top is None or top["count"] < 2:
        return np.zeros((0, 0))
    rows = reps.where(F.size("unit") == top["size"]).select(array_to_vector("unit").alias("unit"))
    return PCA(k=top["size"], inputCol="unit", outputCol="turned").fit(rows).pc.toArray()


def _leading_parts(axes: np.ndarray):
    """Maps unit vectors to their ``LEADING`` leading components and the length of the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for unit in batch.column(3):
                x = unit.values.to_numpy()
                turned = x @ axes if len(axes) == len(x) else x
                lead = np.zeros(LEADING + 1)
                lead[:min(LEADING, len(x))] = turned[:LEADING]
                lead[LEADING] = np.sqrt((turned[LEADING:] ** 2).sum())
                rows.append(lead)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rows, pa.list_(pa.float64()))],
                                             ["id", "label", "size", "lead"])
    return run


def _middle_gap(values: np.ndarray) -> float:
    """Where to cut values nearly in half: in the widest gap of their middle fifth, so that clusters stay whole."""
    middle = np.sort(values)[int(len(values) * 0.4):int(len(values) * 0.6) + 2]
    widest = np.diff(middle).argmax() if len(middle) > 1 else 0
    return float(middle[widest:widest + 2].mean())


def _halving_cuts(table: pa.Table) -> pa.Table:
    """A tree of cuts through one label's sample: each part is cut where it is most spread out."""
    lead = table["lead"].combine_chunks()
    x = lead.flatten().to_numpy().reshape(len(lead), -1)
    depth = max(0, int(np.ceil(np.log2(min(table["tiles"][0].as_py(), len(x) / 32)))))
    node, dims, cuts = np.zeros(len(x), int), [], []
    for n in range(2 ** depth - 1):
        here = node == n
        dims.append(int(x[here].var(axis=0).argmax()) if here.any() else 0)
        cuts.append(_middle_gap(x[here, dims[n]]) if here.any() else 0.0)
        node[here] = 2 * n + 1 + (x[here, dims[n]] > cuts[n])
    return pa.table({"label": table["label"][:1], "size": table["size"][:1], "depth": pa.array([depth], pa.int32()),
                     "dims": pa.array([dims], pa.list_(pa.int32())), "cuts": pa.array([cuts], pa.list_(pa.float64()))})


def place_in_tiles(leads: DataFrame) -> DataFrame:
    """Adds ``tile``: neighbours in the leading dimensions, about ``TILE_VECTORS`` of them.

    A label's cuts are learned from about ``SAMPLE_VECTORS`` of its vectors and applied to all; a
    part that is still too large is dealt out by a hash. Cuts decide only what is compared where.
    """
    kind = ["label", "size"]
    totals = leads.groupBy(*kind).agg(F.count(F.lit(1)).alias("total"))
    sample = leads.join(totals, kind).where(F.pmod(F.xxhash64("id"), F.ceil(F.col("total") / SAMPLE_VECTORS)) == 0)
    trees = sample.select(*kind, (F.col("total") / TILE_VECTORS).alias("tiles"), "lead").groupBy(*kind).applyInArrow(
        _halving_cuts, "label string, size int, depth int, dims array<int>, cuts array<double>")
    leaf = F.expr("""aggregate(array_repeat(0, coalesce(depth, 0)), 0,
        (node, x) -> 2 * node + 1 + if(lead[dims[node]] > cuts[node], 1, 0))""").cast("long")
    leaves = leads.join(trees, kind, "left").select(*leads.columns, leaf.alias("leaf"))
    parts = leaves.groupBy(*kind, "leaf").agg(F.ceil(F.count(F.lit(1)) / TILE_VECTORS).alias("parts"))
    return leaves.join(parts, [*kind, "leaf"]).withColumn(
        "tile", F.shiftleft("leaf", 32) + F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts"))).drop("leaf", "parts")


def near_tiles(placed: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of tiles of one label and size whose ranges leave room for a cosine of ``threshold``.

    Unit vectors of that cosine are at most sqrt(2 - 2 * threshold) apart, and neither the leading
    components nor the lengths of the rest can lie further apart than the vectors do.
    """
    kind, every = ["label", "size"], range(LEADING + 1)
    boxes = placed.groupBy(*kind, "tile").agg(F.array(*[F.min(F.col("lead")[i]) for i in every]).alias("low"),
                                              F.array(*[F.max(F.col("lead")[i]) for i in every]).alias("high"))
    a, b = boxes.toDF(*kind, "a", "low_a", "high_a"), boxes.toDF(*kind, "b", "low_b", "high_b")
    apart = [F.greatest(F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i], F.lit(0.0)) for i in every]
    squares = [d * d for d in apart]
    return a.join(b, kind).where((F.col("a") <= F.col("b")) & (sum(squares[1:], squares[0]) <= 2 - 2 * threshold + SLACK)).select(*kind, "a", "b")


def embedding_components(vectors: DataFrame, work: str, *, threshold: float = 0.93, id_col: str = "vec_id",
                         vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Each vector's near duplicates: id, n_links, component_id and kept.

    Vectors of equal label and length link when their cosine in double precision is at least
    ``threshold``. ``n_links`` counts the other vectors linked directly; ``component_id`` is the
    smallest id reachable by links; ``kept`` marks that vector. A vector that is null, zero or
    has a null or non-finite part, or whose label is null, links with nothing. Ids are unique
    and not null; other columns are ignored. ``work`` is a new shared folder.
    """
    ship_package(vectors.sparkSession)
    rows = materialize(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"))
        .mapInArrow(_unit_vectors, "id long, label string, unit array<double>, digest binary"), f"{work}/units")
    copies = materialize(rows.where("digest IS NOT NULL").groupBy("label", "digest").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), f"{work}/copies")
    reps = materialize(
        rows.select("id", "unit").join(copies, F.col("id") == F.col("rep"))
        .select("id", "label", "unit", "copies", F.size("unit").alias("size")), f"{work}/vectors")
    axes = _principal_axes(reps)
    placed = materialize(place_in_tiles(materialize(
        reps.select("id", "label", "size", "unit").mapInArrow(_leading_parts(axes), "id long, label string, size int, lead array<double>"),
        f"{work}/leads")), f"{work}/tiles")
    pairs = near_tiles(placed, threshold).withColumn("part", F.explode(F.array_distinct(F.array("a", "b"))))
    sent = (reps.select("id", "copies", "unit").join(placed.drop("lead"), "id").withColumnRenamed("tile", "part")
            .join(pairs, ["label", "size", "part"]))
    links = materialize(sent.select("label", "size", "a", "b", "id", "part", "copies", "unit")
                        .groupBy("label", "size", "a", "b")
                        .applyInArrow(_compare_tiles(axes, threshold), "id long, links double, lead long"), f"{work}/links")
    found = connected_components(links.select("id", "lead"), f"{work}/components")
    counts = links.groupBy("id").agg(F.sum("links").cast("long").alias("links"))
    classes = materialize(
        copies.join(counts, copies["rep"] == counts["id"], "left").join(found, F.col("rep") == F.col("node"), "left")
        .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "rep").alias("component")), f"{work}/classes")
    return rows.select("id", "label", "digest").join(classes, ["label", "digest"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))
