"""SentencePiece encoding and decoding on the backend of the tokenizers library.

A SentencePiece model is a protocol buffer.  From its pieces, scores and
normaliser this module builds the same tokenizer for the tokenizers library,
and checks it against SentencePiece on every distinct word that it encodes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import whole_text
from patronage.llm.word_encoding import WordEncoder, gathered, pieces

SPACE = "▁"
#: Types of pieces in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (message[at] & 0x7F) << shift
            shift, at = shift + 7, at + 1
            if message[at - 1] < 0x80:
                return value, at

    at = 0
    while at < len(message):
        tag, at = varint(at)
        if tag & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if tag & 7 == 2 else (4 if tag & 7 == 5 else 8, at)
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


class Model:
    """What a SentencePiece model file says: pieces, kind of model, normaliser."""

    def __init__(self, data: bytes):
        parts = list(_fields(data))
        self.data = data
        self.pieces: list[tuple[str, float, int]] = []
        for number, value in parts:
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        trainer, normalizer = (dict(_fields(b"".join(v for k, v in parts if k == number))) for number in (2, 3))
        self.kind, self.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        self.charsmap, self.lead, self.squeeze = normalizer.get(2, b""), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))

    def tokenizer(self):
        """The same tokenizer for the tokenizers library; the leading space is left to the caller."""
        from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        unknown = next(piece for piece, _, kind in self.pieces if kind == UNKNOWN)
        if self.kind == UNIGRAM:
            model = models.Unigram([(piece, score) for piece, score, _ in self.pieces], ids[unknown], self.byte_fallback)
        elif self.kind == BPE:
            # A piece arises from any two others that make it up; the piece with the best score is made first.
            usable = {piece for piece, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
            made = sorted((p for p in self.pieces if p[0] in usable and len(p[0]) > 1), key=lambda p: -p[1])
            merges = [(piece[:i], piece[i:]) for piece, _, _ in made for i in range(1, len(piece)) if piece[:i] in usable and piece[i:] in usable]
            model = models.BPE(ids, merges, unk_token=unknown, fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip(left=False)] if self.squeeze else []
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        if not any(SPACE in piece.lstrip(SPACE) for piece in ids):  # then no piece reaches over the start of a word
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
        return out

    @property
    def by_word(self) -> bool:
        """Whether texts can be encoded word by word."""
        return not (self.charsmap or self.squeeze) and self.lead and self.byte_fallback and not any(SPACE in piece.lstrip(SPACE) for piece, _, _ in self.pieces)

    def piece_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        kinds = {BYTE: lambda p: bytes([int(p[3:-1], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode()}
        return [kinds.get(kind, lambda p: p.replace(SPACE, " ").encode())(piece) for piece, _, kind in self.pieces]


class Codec:
    """Encodes and decodes arrays of texts with one model."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model, self.reference = Model(data), SentencePieceProcessor(model_proto=data)
        self.backend = self.model.tokenizer()
        self.differing = 0
        self.words = WordEncoder(self._verified, "  | $|\n$", max_words=400_000) if self.model.by_word else None
        table = self.model.piece_bytes()
        self.lengths = np.fromiter(map(len, table), np.int64, len(table))
        self.starts, self.flat = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(table), np.uint8)

    def _verified(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts, each with its leading space.  SentencePiece's own are taken where the two differ."""
        got = [e.ids for e in self.backend.encode_batch_fast(texts, add_special_tokens=False)]
        # SentencePiece puts the leading space itself.
        own = self.reference.encode([t[1:] if self.model.lead else t for t in texts], num_threads=1)
        self.differing += sum(a != b for a, b in zip(got, own, strict=True))
        return own

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.model.lead:
            empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
            texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(empty, texts, space))
        if self.words:
            return self.words(texts)
        lists = self._verified(texts.to_pylist())
        return np.array([i for ids in lists for i in ids], np.uint32), np.fromiter(map(len, lists), np.int64, len(lists))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Texts from ids; bytes that aren't UTF-8 become replacement characters."""
        data = gathered(self.flat, self.starts[ids], self.lengths[ids]).tobytes()
        sizes = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        ends = sizes[np.cumsum(lengths)].tolist()
        lead = self.model.lead
        texts = (data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends, strict=False))
        return [t[1:] if lead and t.startswith(" ") else t for t in texts]


@lru_cache(maxsize=1)  # a Python worker keeps the model for its next task
def codec(data: bytes) -> Codec:
    return Codec(data)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text; returns ``doc_id``, ``ids``, ``n_ids`` and ``restored``.

    ``model`` is the content of a SentencePiece model file.  ``restored`` says
    whether decoding the ids gives the text back (a normaliser may have changed
    it).  Null and empty texts have no ids.  Every row gives one row, repeated
    ids or not; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for part in pieces(batch, max_bytes=1 << 18):
                ids, lengths = own.encode(part["text"])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ids.astype(np.int32)))
                restored = pc.equal(pa.array(own.decode(ids, lengths), part["text"].type), part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(lengths), restored], ["doc_id", "ids", "n_ids", "restored"])
        if own.words:  # the worker lives on, and other jobs need its memory
            own.words.forget()

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_ids long, restored boolean")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Turn ``ids`` back into texts; returns ``doc_id`` and ``text``.  Null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            lists = batch["ids"]
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)
            texts = pa.array(own.decode(lists.flatten().to_numpy(), lengths), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pc.if_else(lists.is_valid(), texts, None)], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
