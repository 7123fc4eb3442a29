"""Token ids in Arrow files of equal-length sequences, for training jobs to memory-map.

The ids of all documents form one stream in id order, each document closed by an end id. A
file holds a stretch of the stream cut into sequences of one length:

    tokens: fixed_size_list<uint16 or uint32>[length]   zero after the file's last id
    mask:   fixed_size_list<bool>[length]               true where there is an id

The values of a record batch lie in one buffer, so a mapped file gives any sequence, or any
document by its place in the index, without copying or decoding what stands before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcomply.llm.byte_bpe import codec, read_vocabulary
from fleetcomply.session import materialize, ship_package

BATCH_SEQUENCES = 256


@dataclass
class SequenceWriter:
    """Writes a stream of ids to one file, a record batch of sequences at a time."""

    path: str
    length: int
    dtype: np.dtype

    def __post_init__(self):
        store, name = fs.FileSystem.from_uri(self.path)
        store.create_dir(name.rsplit("/", 1)[0])
        ids = pa.list_(pa.from_numpy_dtype(self.dtype), self.length)
        self._schema = pa.schema([("tokens", ids), ("mask", pa.list_(pa.bool_(), self.length))])
        self._file = store.open_output_stream(name)
        self._writer = pa.ipc.new_file(self._file, self._schema)
        self._waiting = np.zeros(0, self.dtype)
        self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting = np.concatenate([self._waiting, ids.astype(self.dtype)])
        self.written += len(ids)
        size = self.length * BATCH_SEQUENCES
        while len(self._waiting) >= size:
            self._write(self._waiting[:size], size)
            self._waiting = self._waiting[size:]

    def _write(self, ids: np.ndarray, size: int) -> None:
        values = np.zeros(size, self.dtype)
        values[:len(ids)] = ids
        self._writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
             for x in (values, np.arange(size) < len(ids))], schema=self._schema))

    def close(self) -> None:
        if len(self._waiting):
            self._write(self._waiting, -(-len(self._waiting) // self.length) * self.length)
        self._writer.close()
        self._file.close()


class SequenceReader:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))
        self._length = self._reader.schema.field("tokens").type.list_size

    def sequences(self, batch: int) -> pa.RecordBatch:
        return self._reader.get_batch(batch)

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file."""
        size, parts = self._length * BATCH_SEQUENCES, []
        while count > 0:
            batch, at = divmod(start, size)
            tokens = self._reader.get_batch(batch).column("tokens").flatten()
            parts.append(tokens.slice(at, min(count, size - at)).to_numpy())
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, *, end_id: int, length: int = 2048,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token files under ``path`` and return the index of their documents.

    The index is a table at ``path``/index: id, file, file_start (the document's first id in
    its file), start (in the whole stream), n_tokens (with the end id). A null or empty text
    has its end id alone. Ids in ``docs`` are integers; equal ids keep their rows, one after
    the other. An empty table gives an empty index and no file.

    ``path`` is a new folder in a store that all executors reach. A task that is run again
    writes a file of its own; the index names the files that count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    place = spark._jvm.org.apache.hadoop.fs.Path(path)  # without a scheme, it is in Spark's default store
    name = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        dtype = np.dtype("uint16" if max(end_id, len(own.token_bytes)) < 1 << 16 else "uint32")
        writer = None
        for batch in batches:
            for first, ids, bounds in own.encode(batch.column(1)):
                writer = writer or SequenceWriter(f"{name}/part-{uuid.uuid4().hex}.arrow", length, dtype)
                starts = writer.written + bounds[:-1] + np.arange(len(bounds) - 1)
                writer.add(np.insert(ids, bounds[1:], end_id))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(starts)), pa.array([writer.path] * len(starts)),
                     pa.array(starts), pa.array(np.diff(bounds) + 1)],
                    ["id", "file", "file_start", "n_tokens"])
        if writer:
            writer.close()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    placed = materialize(texts.repartitionByRange("id").sortWithinPartitions("id")
                         .mapInArrow(run, "id long, file string, file_start long, n_tokens long"),
                         f"{path}/placed")
    files = placed.groupBy("file").agg(F.min("id").alias("first_id"), F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0))
                                       .alias("offset")), f"{path}/files")
    return materialize(placed.join(offsets, "file").select(
        F.col("id").alias(id_col), "file", "file_start",
        (F.col("offset") + F.col("file_start")).alias("start"), "n_tokens"), f"{path}/index")


def read_token_digests(index: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Read every document's ids back from the files: id, start, n_tokens, ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            sums = []
            for file, start, count in zip(*(batch.column(i).to_pylist() for i in (1, 2, 4))):
                if file != path:
                    path, reader = file, SequenceReader(file)
                sums.append(zlib.crc32(reader.read(start, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), batch.column(4), pa.array(sums, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"])

    return (index.select(F.col(id_col).alias("id"), "file", "file_start", "start", "n_tokens")
            .mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long")
            .withColumnRenamed("id", id_col))
