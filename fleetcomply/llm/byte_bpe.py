"""Byte-level BPE: texts to token ids and back, with the tokenizers library.

The library works on characters. Byte-level vocabularies therefore write each of the 256
bytes as one printable character; encoding maps text bytes to those characters, decoding
maps them back. A token may end inside a character, so bytes are joined before they are
read as UTF-8.

The split pattern never joins certain neighbours, such as a letter and the comma after it,
so a text can be cut there and each piece is encoded alike wherever it stands. Each Python
worker keeps the ids of the pieces it has seen and passes only new ones to the library.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from fleetcomply.llm.words import hash_spans, mix, text_slices
from fleetcomply.session import ship_package

# The split pattern published for these vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

KEPT_PIECES = 3_000_000
DECODED_AT_ONCE = 1 << 20  # ids

_BYTE = np.arange(256)
_WHITE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_LETTER = ((_BYTE | 32) >= ord("a")) & ((_BYTE | 32) <= ord("z"))
_MARK = (_BYTE < 128) & ~_WHITE & ~_LETTER
_PLAIN_LEAD = (_BYTE >= 0xC3) & (_BYTE < 0xE0)  # two-byte characters that are no white space
_EXACT = mix(np.arange(1, 257, dtype=np.uint64))


def byte_characters() -> list[str]:
    """The character for each byte: itself if printable Latin-1, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(other)) for b in range(256)]


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer for a rank file: any two neighbours merge whose union has a rank, lowest first."""
    chars = byte_characters()
    write = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [(token[:i], token[i:]) for i in range(1, len(token))]
        parts = [p for p in parts if p[0] in ranks and p[1] in ranks]
        merges += [(write[a], write[b]) for a, b in sorted(parts, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    tokenizer = Tokenizer(models.BPE({write[t]: r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


class Codec:
    """Encodes and decodes with one byte-level vocabulary, given as the content of its file."""

    def __init__(self, content: bytes):
        if content.lstrip()[:1] == b"{":
            self.tokenizer = Tokenizer.from_buffer(content)
            self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        else:
            self.tokenizer = tokenizer_from_ranks(
                {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())})
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            plain = all(c in byte_of for c in token)
            self.token_bytes[i] = bytes(byte_of[c] for c in token) if plain else token.encode()
        self._token_data = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self._token_size = np.array([len(t) for t in self.token_bytes], np.int64)
        self._token_at = np.cumsum(self._token_size) - self._token_size
        self._written = str.maketrans(dict(enumerate(byte_characters())))
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)    # hashes of the pieces seen, in order
        self._at = np.zeros(0, np.int64)       # where the ids of each begin in _ids
        self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _piece_ids(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if (text[1:] if text[0] == " " else text).isalpha():  # one match of the split pattern
            written = piece.decode("latin-1").translate(self._written)
            return [token.id for token in self.tokenizer.model.tokenize(written)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        found = [self._piece_ids(piece) for piece in pieces]
        count = np.array([len(ids) for ids in found], np.int64)
        at = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate([self._ids, np.fromiter((i for ids in found for i in ids), np.uint32)])
        place = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, place, keys)
        self._at = np.insert(self._at, place, at)
        self._count = np.insert(self._count, place, count)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ids without special tokens, a few megabytes of text at a time.

        Yields the position of the first text, the ids of consecutive texts, and where each
        text's ids start and end. A null text has none.
        """
        for first, data, offsets in text_slices(texts):
            starts = piece_starts(data, offsets)
            keys, one, piece = np.unique(hash_spans(data, starts, _EXACT), return_index=True,
                                         return_inverse=True)
            if len(self._keys) > KEPT_PIECES:
                self._forget()
            place = np.searchsorted(self._keys, keys)
            new = np.ones(len(keys), bool)
            inside = place < len(self._keys)
            new[inside] = self._keys[place[inside]] != keys[inside]
            if new.any():
                ends = np.append(starts[1:], len(data))
                self._learn(keys[new], [data[starts[i]:ends[i]].tobytes() for i in one[new]])
                place = np.searchsorted(self._keys, keys)
            at, count = self._at[place][piece], self._count[place][piece]
            ends = np.concatenate([[0], np.cumsum(count)])
            ids = self._ids[np.arange(ends[-1]) + np.repeat(at - ends[:-1], count)]
            yield first, ids, ends[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes behind consecutive lists of ids, and where each list's bytes start and end."""
        size = self._token_size[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(ends[-1]) + np.repeat(self._token_at[ids] - ends[:-1], size)
        return self._token_data[at], ends[bounds]

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text token by token. A character split between tokens comes with its last one."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            yield decoder.decode(self.token_bytes[i])
        yield decoder.decode(b"", final=True)

    def offsets(self, ids: Iterable[int]) -> list[tuple[int, int]]:
        """First character and end of each token's characters, those it shares included."""
        pieces = [self.token_bytes[i] for i in ids]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        char = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
        return [(int(char[b - len(p)]), int(char[b - 1]) + 1) for b, p in zip(ends, pieces)]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of pieces that the split pattern never joins to what stands before.

    Cuts are made before white space that follows something else, and between ASCII letters
    and ASCII digits or marks. An apostrophe stays with the letters after it.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    before, after = data[:-1], data[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((_LETTER | _MARK)[before] & _WHITE[after]) | (_LETTER[before] & _MARK[after]) \
        | (_MARK[before] & (before != ord("'")) & _LETTER[after])
    cut[2:-1] |= _PLAIN_LEAD[data[:-2]] & _WHITE[data[2:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


_codecs: dict[bytes, Codec] = {}


def codec(content: bytes) -> Codec:
    """The codec of a vocabulary file, built once in each Python process."""
    key = hashlib.sha256(content).digest()
    if key not in _codecs:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for each core
        _codecs[key] = Codec(content)
    return _codecs[key]


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


Batches = Iterator[pa.RecordBatch]

ENCODED = "id long, token_ids array<int>"
DECODED = f"{ENCODED}, decoded binary"
DIGESTS = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _encode(own: Codec, batches: Batches) -> Batches:
    for batch in batches:
        for first, ids, bounds in own.encode(batch.column(1)):
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], ["id", "token_ids"])


def _decode(own: Codec, batches: Batches) -> Batches:
    for batch in batches:
        lists = batch.column(1)
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        first = 0
        while first < len(lists):  # whole lists, at least one
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + DECODED_AT_ONCE, "right")) - 1)
            part = lists.slice(first, last - first)
            data, bounds = own.decode(part.flatten().to_numpy(), ends[first:last + 1] - ends[first])
            decoded = pa.Array.from_buffers(pa.binary(), len(part), [
                None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), part, decoded],
                                             ["id", "token_ids", "decoded"])
            first = last


def _digest(batches: Batches) -> Batches:
    for batch in batches:
        lists = batch.column(1)
        packed = packed_ids(lists.fill_null([]) if lists.null_count else lists)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()),
             pa.array([hashlib.sha256(p).hexdigest() for p in packed], pa.string()),
             pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column(2)], pa.string())],
            ["id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _apply(rows: DataFrame, vocabulary: str, steps: Callable[[Codec, Batches], Batches], schema: str,
           id_col: str) -> DataFrame:
    """``steps`` over the rows' batches, all in one Python worker with one codec."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    return rows.mapInArrow(lambda batches: steps(codec(shared.value), batches), schema) \
        .withColumnRenamed("id", id_col)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def encode_texts(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, token_ids): the ids of each whole text; a null or empty text has an empty list.

    ``vocabulary`` is the path of a tokenizers JSON file or a rank file, read by the driver.
    Other columns are ignored; repeated rows stay.
    """
    return _apply(_texts(docs, id_col, text_col), vocabulary, _encode, ENCODED, id_col)


def decode_tokens(encoded: DataFrame, vocabulary: str, *, id_col: str = "doc_id") -> DataFrame:
    """(id, token_ids, decoded): the bytes behind ``token_ids``; a null list gives no bytes."""
    return _apply(encoded.select(F.col(id_col).alias("id"), "token_ids"), vocabulary, _decode, DECODED, id_col)


def encode_and_decode(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``decode_tokens`` of ``encode_texts``, without sending the ids from one worker to another."""
    return _apply(_texts(docs, id_col, text_col), vocabulary,
                  lambda own, batches: _decode(own, _encode(own, batches)), DECODED, id_col)


def round_trip_digests(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of ``encode_and_decode``'s result."""
    return _apply(_texts(docs, id_col, text_col), vocabulary,
                  lambda own, batches: _digest(_decode(own, _encode(own, batches))), DIGESTS, id_col)


def packed_ids(ids: pa.ListArray) -> list[bytes]:
    """Each list of ids as little-endian unsigned 32-bit integers."""
    values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return [values[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
