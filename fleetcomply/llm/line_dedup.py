"""Removing lines that many documents share, with an index that can be changed back.

The index of a corpus is two tables, cut into shards by the line's digest:

* references: how many documents hold each line (exact);
* filters: one cuckoo filter per shard with the lines that enough documents hold.

Adding or deleting documents adds to or subtracts from the references; only lines that
thereby cross the limit are inserted into or deleted from their shard's filter. Cleaning
asks the filters first, which a common line always passes and few others do, and then
checks what passed against the exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcomply.llm.words import mix
from fleetcomply.session import fresh_dir, materialize, ship_package

BLANKS = b" \t\n\x0b\x0c\r"
COMMON_PER_SHARD = 100_000  # common lines in a shard, at most, by which an index is sized
LINES_PER_GROUP = 1 << 16   # lines that meet a copy of their shard's filter at once


class CuckooFilter:
    """A set of 64-bit keys with deletion: four 16-bit fingerprints in each bucket."""

    SLOTS = 4

    def __init__(self, table: np.ndarray | None = None):
        self.table = np.zeros((4, self.SLOTS), np.uint16) if table is None else table

    @classmethod
    def from_bytes(cls, data: bytes | None) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, cls.SLOTS).copy() if data else None)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        """The second bucket for a fingerprint; from there, the first again."""
        jump = mix(np.asarray(prints, np.uint64)) & np.uint64(len(self.table) - 1)
        return bucket ^ jump.astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, *buckets in zip(*self._places(keys)):
            for bucket in buckets:
                slot = np.flatnonzero(self.table[bucket] == mark)
                if len(slot):
                    self.table[bucket, slot[0]] = 0
                    break

    def insert(self, keys: np.ndarray) -> bool:
        """False if there was no room; the filter must then be built anew, larger."""
        for mark, *buckets in zip(*self._places(keys)):
            bucket = next((b for b in buckets if (self.table[b] == 0).any()), buckets[0])
            for kick in range(500):
                free = np.flatnonzero(self.table[bucket] == 0)
                slot = free[0] if len(free) else kick % self.SLOTS
                mark, self.table[bucket, slot] = self.table[bucket, slot], mark
                if not mark:
                    break
                bucket = int(self._other(bucket, mark))
            else:
                return False
        return True


def build_filter(keys: np.ndarray) -> CuckooFilter:
    """A filter of these keys, no more than four fifths full."""
    buckets = 4
    while buckets * CuckooFilter.SLOTS * 0.8 < len(keys):
        buckets *= 2
    while True:
        found = CuckooFilter(np.zeros((buckets, CuckooFilter.SLOTS), np.uint16))
        if found.insert(keys):
            return found
        buckets *= 2


def line_key(line: bytes) -> bytes:
    """The line without white space at its ends, A-Z in lower case."""
    return line.strip(BLANKS).lower()


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _filter_keys(digests: pa.Array | list[bytes]) -> np.ndarray:
    joined = b"".join(d.as_py() for d in digests) if isinstance(digests, pa.Array) else b"".join(digests)
    return np.frombuffer(joined, "<u8").reshape(-1, 2)[:, 0]


def document_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = 1) -> DataFrame:
    """(id, lines): digests of the distinct keys of each document, short ones left out."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).cast(pa.large_binary()):
                keys = {line_key(line) for line in (text.as_py() or b"").split(b"\n")}
                found.append([digest(k) for k in keys if len(k) >= min_chars and k
                              and (min_chars == 1 or len(k.decode()) >= min_chars)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))],
                                             ["id", "lines"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "id long, lines array<binary>"))


@dataclass
class LineIndex:
    """The line index of a corpus. Changing it gives a new one; the old one stays valid."""

    references: DataFrame  # line, documents
    filters: DataFrame     # shard, filter
    limit: int
    shards: int

    @classmethod
    def empty(cls, spark, limit: int, shards: int = 16) -> LineIndex:
        """``limit``: documents that make a line common. ``shards``: about one for each
        ``COMMON_PER_SHARD`` common lines that are expected."""
        return cls(spark.createDataFrame([], "line binary, documents long"),
                   spark.createDataFrame([], "shard int, filter binary"), limit, shards)

    def add(self, lines: DataFrame, work: str) -> LineIndex:
        """The index with more documents, given by ``document_lines``; ``work`` is a new folder."""
        return self._change(lines, 1, work)

    def remove(self, lines: DataFrame, work: str) -> LineIndex:
        """The index without documents that were added before."""
        return self._change(lines, -1, work)

    def _change(self, lines: DataFrame, sign: int, work: str) -> LineIndex:
        change = lines.select(F.explode("lines").alias("line")).groupBy("line").agg(
            (sign * F.count(F.lit(1))).alias("change"))
        counts = materialize(
            self.references.withColumn("change", F.lit(0).cast("long"))
            .unionByName(change.withColumn("documents", F.lit(0).cast("long")))
            .groupBy("line").agg(F.sum("documents").alias("before"),
                                 F.sum(F.col("documents") + F.col("change")).alias("documents"))
            .where("before > 0 OR documents > 0"), f"{work}/references")
        common, was = F.col("documents") >= self.limit, F.col("before") >= self.limit
        touched = counts.where(common | was).select(self._shard().alias("shard"), "line", common.alias("now"), was.alias("was"))
        filters = materialize(
            touched.groupBy("shard").cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_changed_filter, "shard int, filter binary"), f"{work}/filters")
        return LineIndex(counts.where("documents > 0").select("line", "documents"), filters,
                         self.limit, self.shards)

    def common_lines(self, lines: DataFrame) -> DataFrame:
        """(id, line) for the lines of ``document_lines`` that are common.

        Lines meet their shard's filter on the executors. A shard with many lines, such as one
        that most documents hold, is dealt out in parts, each with a copy of the filter.
        """
        exploded = lines.select("id", F.explode("lines").alias("line")).withColumn("shard", self._shard())
        parts = F.broadcast(exploded.groupBy("shard").agg(  # one short row for each shard
            F.ceil(F.count(F.lit(1)) / LINES_PER_GROUP).cast("int").alias("parts")))
        dealt = exploded.join(parts, "shard").select(
            "id", "line", "shard", F.pmod(F.xxhash64("line", "id"), F.col("parts")).cast("int").alias("part"))
        filters = self.filters.join(parts, "shard").select(
            "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "filter")
        passed = dealt.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(
            _passing, "id long, line binary")
        return passed.join(self.references.where(F.col("documents") >= self.limit), "line").select("id", "line")

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int")


def _changed_filter(touched: pa.Table, held: pa.Table) -> pa.Table:
    shard = (touched if touched.num_rows else held)["shard"][0].as_py()
    data = held["filter"][0].as_py() if held.num_rows else None
    if touched.num_rows:
        keys = _filter_keys(touched["line"].combine_chunks())
        now, was = (touched[c].to_numpy() for c in ("now", "was"))
        own = CuckooFilter.from_bytes(data)
        own.delete(keys[was & ~now])
        data = (own if own.insert(keys[now & ~was]) else build_filter(keys[now])).to_bytes()
    return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([data], pa.binary())})


def _passing(lines: pa.Table, held: pa.Table) -> pa.Table:
    """The lines that the filter of their shard lets pass."""
    found = lines.select(["id", "line"])
    if not lines.num_rows or not held.num_rows:
        return found.slice(0, 0)
    own = CuckooFilter.from_bytes(held["filter"][0].as_py())
    return found.filter(pa.array(own.contains(_filter_keys(lines["line"].combine_chunks()))))


def drop_lines(docs: DataFrame, common: DataFrame, *, keep_first: bool = False, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """(id, kept_text, n_lines, n_dropped): each text without its lines in ``common``.

    With ``keep_first`` a line stays in the document with the smallest id that ``common`` has for it.
    """
    marked = common.select("id", "line", F.lit(False).alias("first"))
    if keep_first:  # told apart by document, so that no join meets all holders of a line
        marked = marked.unionByName(common.groupBy("line").agg(F.min("id").alias("id")).withColumn("first", F.lit(True)))
    per_document = marked.groupBy("id").agg(F.collect_set(F.when(~F.col("first"), F.col("line"))).alias("lines"),
                                            F.collect_set(F.when(F.col("first"), F.col("line"))).alias("stay"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, dropped = [], [], []
            for text, drop, stay in zip(batch.column(1).cast(pa.large_binary()), batch.column(2), batch.column(3)):
                lines = (text.as_py() or b"").split(b"\n")
                gone = set(drop.as_py() or ()).difference(stay.as_py() or ())
                left = [x for x in lines if digest(line_key(x)) not in gone] if gone else lines
                kept.append(b"\n".join(left))
                total.append(len(lines))
                dropped.append(len(lines) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                ["id", "kept_text", "n_lines", "n_dropped"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(per_document, "id", "left")
            .mapInArrow(run, "id long, kept_text string, n_lines long, n_dropped long")
            .withColumnRenamed("id", id_col))


def dedup_lines(docs: DataFrame, work: str | None = None, *, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 1, limit: int = 10, keep_first: bool = False) -> DataFrame:
    """Drop every line that at least ``limit`` documents hold, from all documents.

    With ``keep_first`` such a line stays in the document with the smallest id that holds it, so
    that no text is lost from the corpus as a whole.

    Returns (id, kept_text, n_lines, n_dropped). Lines are what stands between line feeds; a
    null or empty text is one empty line. Lines are compared without white space at their ends
    and with A-Z in lower case; those under ``min_chars`` characters then always stay, empty
    ones too. Ids are unique and not null; other columns are ignored.
    """
    spark = docs.sparkSession
    work = work or fresh_dir(spark, "line-dedup")
    lines = materialize(document_lines(docs, id_col=id_col, text_col=text_col, min_chars=min_chars),
                        f"{work}/lines")
    held = lines.agg(F.sum(F.size("lines"))).first()[0] or 0
    shards = max(16, ceil(held / limit / COMMON_PER_SHARD))  # a common line is held ``limit`` times or more
    index = LineIndex.empty(spark, limit, shards).add(lines, f"{work}/index")
    common = index.common_lines(lines)
    if keep_first:  # read twice
        common = materialize(common, f"{work}/common")
    return drop_lines(docs, common, keep_first=keep_first, id_col=id_col, text_col=text_col)
