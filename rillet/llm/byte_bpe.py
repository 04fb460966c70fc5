"""Byte-level BPE with a ready vocabulary, encoded by a sentencepiece model made from its ranks.

The vocabulary file gives the rank of each token's bytes.  A sentencepiece BPE model merges the
neighbours with the best score first, so pieces scored by negative rank are merged in the order of
the ranks.  Each byte is written as one character of its own, and the model leaves texts as they
are (identity normalisation, no added or escaped spaces).
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from rillet.llm.wordcodes import slices

#: Texts are divided into these matches, and each is encoded by itself.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
         .replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
         .replace(r"\S", r"\P{White_Space}"))
#: Encoded matches that a task remembers, about, and texts that it decodes at once.
REMEMBERED, DECODED = 1 << 19, 128


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: a line for each token with its bytes in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_vocabulary(name: str) -> str:
    """A vocabulary file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Pieces:
    """The bytes of each id, joined for whole columns at once."""

    def __init__(self, pieces: dict[int, bytes]) -> None:
        self.table = pa.array([pieces.get(k, b"") for k in range(max(pieces, default=-1) + 1)], pa.large_binary())

    def join(self, ids: pa.ListArray) -> pa.Array:
        """One binary value for each list of ids.  The values of a column of pieces lie one after the
        other in memory, so a row's bytes are those between the places where its list begins and ends."""
        taken = self.table.take(ids.flatten())
        places = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1]
        borders = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [
            None, pa.py_buffer(places[borders]), taken.buffers()[2]]).cast(pa.binary())


_CHARACTER = np.arange(0x100, 0x200, dtype=np.uint16)


def as_characters(data: bytes) -> str:
    """One character for each byte; none of them is a space or a control character."""
    return _CHARACTER[np.frombuffer(data, np.uint8)].tobytes().decode("utf-16-le")


def _field(number: int, value: int | float | bytes) -> bytes:
    """A protocol buffer field."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised model whose piece ``k + 1`` is the token with the ``k``-th smallest rank;
    piece 0 stands for unknown characters, which byte-mapped texts don't have."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, b"?") + _field(2, 0.0) + _field(3, unknown)]
    pieces += [_field(1, as_characters(token).encode()) + _field(2, -float(rank)) + _field(3, normal)
               for token, rank in sorted(ranks.items(), key=lambda item: item[1])]
    trainer = _field(3, bpe) + _field(4, len(pieces))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class Encoder:
    """Turns texts into token ids, many texts at a time."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.piece = {token: k for k, token in enumerate(tokens, 1)}
        self.ids = np.array([-1, *map(ranks.__getitem__, tokens)], np.int32)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.find = regex.compile(SPLIT).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = [self.find(text) for text in texts]
        self._learn(list(set().union(*parts).difference(self.known)))
        pieces = self.known.__getitem__
        return [self.ids[np.fromiter(chain.from_iterable(map(pieces, p)), np.int32)] for p in parts]

    def _learn(self, parts: list[str]) -> None:
        """A match that is a token as a whole is that token, whatever its merges would give."""
        rest = []
        for part in parts:
            if whole := self.piece.get(part.encode()):
                self.known[part] = (whole,)
            else:
                rest.append(part)
        sizes = [len(part.encode()) for part in rest]
        ends = np.cumsum(sizes, dtype=np.int64).tolist()
        joined = as_characters("".join(rest).encode())
        pieces = self.model.encode_as_ids([joined[e - n:e] for e, n in zip(ends, sizes)], num_threads=1)
        self.known.update(zip(rest, map(tuple, pieces)))


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``tokens`` (array of int), a row for each
    input row.  A null or empty text has no tokens; strings that look like special tokens are
    ordinary text.  ``vocabulary`` is the path of a rank file, read on the driver."""
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            tokens = encoder([t or "" for t in batch.column(1).to_pylist()])
            borders = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(
                pa.array(borders), pa.array(np.concatenate(tokens)))], ["doc_id", "tokens"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id long, tokens array<int>"))


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The bytes that token ids stand for: ``doc_id``, ``tokens`` and ``decoded`` (binary, since
    ids cut at any place need not be whole characters).  A null array has no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces({rank: token for token, rank in shared.value.items()})
        for batch in batches:
            for k in range(0, batch.num_rows, DECODED):
                part = batch.slice(k, DECODED)
                yield pa.record_batch([*part.columns, pieces.join(part.column(1))], ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens array<int>, decoded binary")
