"""Token ids in binary files: byte or bit planes, each compressed, with an index.

A file holds the ids of whole documents in order.  Ids are cut into blocks of a
fixed size.  A block is turned so that the first bytes (or bits) of all its ids
lie together, then the second ones, and so on: high planes hardly vary and
shrink to almost nothing.  Each plane is a zstandard frame of its own.

Layout, integers little-endian: ``PLANES01`` | planes of block 0, block 1, ... |
ids of the documents (int64) | how many token ids each has (int64) | which of
them have a null id (bytes) | end of each plane in the file (int64) | footer of
six int64: documents, token ids, ids a block, planes a block, start of the
document table, length of the plane index.  The three document columns are one
frame.  A reader seeks to the footer, then to any block.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import stored, whole_text
from patronage.llm.word_encoding import WordEncoder, pieces

MAGIC = b"PLANES01"
BLOCK_IDS = 1 << 16
#: Space before white space or at the end: such a space doesn't start a word of byte-level BPE.
IRREGULAR = r" ([\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]|$)"


def to_planes(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """The byte planes (``bits`` 8) or bit planes (1) of a block of ids, lowest first."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        columns = np.unpackbits(columns, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in columns.T]
    return [plane.tobytes() for plane in columns.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    columns = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        columns = np.packbits(np.stack([np.unpackbits(c, count=n) for c in columns.T], axis=1), axis=1, bitorder="little")
    return np.ascontiguousarray(columns).view("<u4").ravel()


class Writer:
    """Writes one file; ``add`` takes the ids of whole documents."""

    def __init__(self, sink, bits: int = 8, block_ids: int = BLOCK_IDS):
        self.sink, self.bits, self.block_ids, self.zstd = sink, bits, block_ids, zstandard.ZstdCompressor(level=1)
        self.rest, self.ends, self.docs, self.n_ids, self.at = np.empty(0, np.uint32), [], [], 0, 0
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.sink.write(data)
        self.at += len(data)

    def _block(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self.bits):
            self._write(self.zstd.compress(plane))
            self.ends.append(self.at)

    def add(self, doc_ids: np.ndarray, nulls: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.docs.append((doc_ids, lengths, nulls))
        self.n_ids += len(ids)
        ids = np.concatenate([self.rest, ids])
        full = len(ids) // self.block_ids * self.block_ids
        for i in range(0, full, self.block_ids):
            self._block(ids[i : i + self.block_ids])
        self.rest = ids[full:]

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        start, columns = self.at, [np.concatenate(c) for c in zip(*self.docs, strict=True)] or [np.empty(0)] * 3
        table = b"".join(c.astype(kind).tobytes() for c, kind in zip(columns, ("<i8", "<i8", "u1"), strict=True))
        self._write(self.zstd.compress(table))
        index = np.array(self.ends, "<i8").tobytes()
        self._write(index + np.array([len(columns[0]), self.n_ids, self.block_ids, 32 // self.bits, start, len(index)], "<i8").tobytes())


def read_documents(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file in order, as id and token ids.  Holds a block and a document at a time."""
    size = source.size()
    source.seek(size - 48)
    n_docs, n_ids, block_ids, n_planes, start, index = np.frombuffer(source.read(48), "<i8").tolist()
    source.seek(start)
    tail, zstd = source.read(size - 48 - start), zstandard.ZstdDecompressor()
    table, ends = zstd.decompress(tail[: len(tail) - index]), np.frombuffer(tail[len(tail) - index :], "<i8")
    doc_ids, lengths, nulls = (np.frombuffer(table, kind, n_docs, at * n_docs) for kind, at in (("<i8", 0), ("<i8", 8), ("u1", 16)))
    source.seek(0)
    if source.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a file of token planes")
    held, block, at = np.empty(0, np.uint32), 0, len(MAGIC)
    for doc_id, length, null in zip(doc_ids.tolist(), lengths.tolist(), nulls.tolist(), strict=True):
        parts, n = [held], len(held)
        while n < length:
            planes = []
            for end in ends[block * n_planes : (block + 1) * n_planes].tolist():
                planes.append(zstd.decompress(source.read(end - at)))
                at = end
            parts.append(from_planes(planes, min(block_ids, n_ids - block * block_ids)))
            n, block = n + len(parts[-1]), block + 1
        ids = np.concatenate(parts) if len(parts) > 1 else held
        yield None if null else doc_id, ids[:length]
        held = ids[length:]


@lru_cache(maxsize=1)  # a Python worker keeps the words it knows for its next task
def byte_bpe_encoder(tokenizer_json: str) -> WordEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    # A text that spells out a special token is encoded whole, as the tokenizer looks for those before it cuts words.
    special = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    return WordEncoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], "|".join([IRREGULAR, *special]))


def write_token_files(docs: DataFrame, tokenizer_json: str, out_dir: str, end_id: int = 0, bits: int = 8) -> DataFrame:
    """Encode every text and write the ids in ascending order of ``doc_id``.

    Returns the files in order: ``path``, ``n_docs``, ``n_ids`` and ``start``,
    the number of ids in the files before.  ``tokenizer_json`` is the content
    of a tokenizers file with byte-level BPE.  A special token that a
    text spells out gets its own id, as by the tokenizer's default; each document ends with ``end_id``.  Null texts are
    empty, null ids come first, and rows with equal ids are ordered by a hash
    of their text.  ``out_dir`` has to be in a store that all executors reach.
    A task that is run again writes a new file, and the returned table names
    only the files of finished tasks.
    """
    schema = "path string, first_id long, first_hash long, n_docs long, n_ids long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe_encoder(tokenizer_json)
        store, folder = fs.FileSystem.from_uri(out_dir)
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(folder)
                path = f"{folder}/{uuid.uuid4().hex}.planes"
                sink, first, n_docs = store.open_output_stream(path), (batch["doc_id"][0].as_py(), batch["hash"][0].as_py()), 0
                writer = Writer(sink, bits)
            for part in pieces(batch):
                ids, lengths = encoder(part["text"])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                nulls = part["doc_id"].is_null().to_numpy(zero_copy_only=False)
                writer.add(part["doc_id"].fill_null(0).to_numpy(), nulls, ids, lengths + 1)
            n_docs += batch.num_rows
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([first[0]], pa.int64()), "first_hash": [first[1]], "n_docs": [n_docs], "n_ids": [writer.n_ids]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).withColumn("hash", F.xxhash64("text"))
    files = stored(rows.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash").mapInArrow(write, schema), "token-files")
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "first_hash").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def token_digests(files: DataFrame, out_dir: str) -> DataFrame:
    """Read token files back: where each document starts, its length and the CRC-32 of its ids.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, a row for
    each document written; ``start`` counts the ids of all documents before it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(out_dir)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                rows = []
                with store.open_input_file(path) as source:
                    for doc_id, ids in read_documents(source):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _digest_batch(rows)
                            rows = []
                yield _digest_batch(rows)

    n_files = max(1, files.count())
    return files.select("path", "start").repartition(n_files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])
