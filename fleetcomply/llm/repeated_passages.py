"""Passages that stand in several documents, by content-defined chunking.

A gear hash rolls over the last 32 bytes of a text and ends a chunk where it is small enough,
every 24 bytes on average. Chunk ends therefore follow the content: text put in before a
passage moves its chunks but doesn't change them. Equal chunks are found by digest; chunks of
one document that stand next to each other and were all seen elsewhere make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcomply.llm.words import hash_spans, mix, text_slices
from fleetcomply.session import materialize, ship_package

WINDOW = 32      # bytes that decide about a chunk's end
MEAN_BYTES = 24  # of a chunk
LEAST_GAP = 8    # no end this close after another possible one: runs of one byte stay whole
MOST_BYTES = 512

_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_SECOND = mix(_EXACT + np.uint64(1))
_GEAR = (_EXACT >> np.uint64(32)).astype(np.uint32)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of all chunks of consecutive texts; every text starts a chunk."""
    if not len(data):
        return np.zeros(0, np.int64)
    gear = _GEAR[data]
    for step in (1, 2, 4, 8, 16):  # now over 1, then over 2, 4, ... 32 bytes
        gear[step:] = gear[step:] + (gear[:-step] << np.uint32(step))
    ends = np.flatnonzero(gear < (1 << 32) // MEAN_BYTES) + 1
    ends = ends[np.diff(ends, prepend=-LEAST_GAP) >= LEAST_GAP]
    text = np.searchsorted(offsets, ends, "right") - 1
    ends = ends[ends - offsets[text] >= WINDOW]
    starts = np.unique(np.concatenate([offsets[:-1], ends]))
    starts = starts[starts < len(data)]
    sizes = np.diff(np.append(starts, len(data)))
    more = (sizes - 1) // MOST_BYTES
    if more.any():
        own = np.repeat(starts, more + 1)
        starts = own + (np.arange(len(own)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)) * MOST_BYTES
    return starts


def text_chunks(texts: DataFrame) -> DataFrame:
    """(id, start, end, digest) of every chunk of (id, text); places are UTF-8 bytes.

    A digest has 128 bits, from two independent hashes, so that different chunks share none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                starts = chunk_starts(data, offsets)
                text = np.searchsorted(offsets, starts, "right") - 1
                ends = np.append(starts[1:], len(data))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first).take(pa.array(text)),
                     pa.array((starts - offsets[text]).astype(np.int32)),
                     pa.array((ends - offsets[text]).astype(np.int32)),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(starts), [None, pa.py_buffer(np.stack(
                         [hash_spans(data, starts, codes) for codes in (_EXACT, _SECOND)], axis=1))]).cast(pa.binary())],
                    ["id", "start", "end", "digest"])

    return texts.mapInArrow(run, "id long, start int, end int, digest binary")


def _joined(min_bytes: int):
    """Join neighbouring chunks to passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                passages: list[dict] = []
                for chunk in row["chunks"]:
                    copy, last = chunk["first_id"] != row["id"], passages[-1] if passages else None
                    if last and last["end"] == chunk["start"] and last["copy"] == copy:
                        last["end"] = chunk["end"]
                    else:
                        passages.append({"start": chunk["start"], "end": chunk["end"], "copy": copy,
                                         "first_id": chunk["first_id"]})
                kept = [p for p in passages if p["end"] - p["start"] >= min_bytes]
                if kept:
                    out.append({"id": row["id"], "passages": kept})
            yield from pa.Table.from_pylist(out, schema=pa.schema([("id", pa.int64()), ("passages", pa.list_(
                pa.struct([("start", pa.int32()), ("end", pa.int32()), ("copy", pa.bool_()),
                           ("first_id", pa.int64())])))])).to_batches()
    return run


def repeated_passages(docs: DataFrame, work: str, *, min_bytes: int = 64, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, passages) for every document with a passage that another document has as well.

    A passage has ``start`` and ``end`` in the text's UTF-8 bytes, ``copy`` (false in the
    document with the smallest id that has it, which keeps it) and ``first_id``, that document
    for the passage's first chunk. What is found is at least ``min_bytes`` long; the first 32
    bytes of what is equal and about a chunk at either end are missed, so that equal passages
    of some 50 words are found and those of 15 are not. Repeats within one document don't count. Null
    and empty texts have none. Ids are unique and not null; other columns are ignored.
    ``work`` is a new shared folder.
    """
    ship_package(docs.sparkSession)
    chunks = text_chunks(docs.select(F.col(id_col).cast("long").alias("id"),
                                     F.col(text_col).cast("string").alias("text")))
    shared = materialize(chunks.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                         .where("first_id < last_id").select("digest", "first_id"), f"{work}/shared")
    return (chunks.join(shared, "digest").groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end", "first_id"))).alias("chunks"))
            .mapInArrow(_joined(min_bytes),
                        "id long, passages array<struct<start: int, end: int, copy: boolean, first_id: long>>")
            .withColumnRenamed("id", id_col))


def without_copies(docs: DataFrame, passages: DataFrame, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, kept_text): the texts without the passages that are copies; a null stays null.

    A character that a passage's edge would split stays whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, found in zip(batch.column(1).cast(pa.large_binary()), batch.column(2).to_pylist()):
                data, at, parts = text.as_py(), 0, []
                for p in (p for p in found or () if p["copy"]):
                    start, end = p["start"], p["end"]
                    while start < end and data[start] & 0xC0 == 0x80:
                        start += 1
                    while end < len(data) and end > start and data[end] & 0xC0 == 0x80:
                        end -= 1
                    parts.append(data[at:start])
                    at = end
                kept.append(None if data is None else b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "kept_text"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(passages.select(F.col(id_col).alias("id"), "passages"), "id", "left")
            .mapInArrow(run, "id long, kept_text string").withColumnRenamed("id", id_col))
