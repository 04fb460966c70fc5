"""Alignment of two tokenizers over the same texts.

Tokens of the two are linked where they share bytes, and a text is cut into groups where tokens of
both end together.  All texts of a batch are walked in lockstep: a state vector holds one pointer into
the first and one into the second token sequence for each, and every step links the two tokens pointed
at, notes a cut if they end together, and moves on whichever ends first.  Finished texts leave the
vector.  Long texts enter it as several stretches, so the number of steps doesn't follow the longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from rillet.llm.byte_bpe import Pieces, read_ranks
from rillet.llm.wordcodes import slices
from rillet.session import scratch_path

#: How texts are divided before the ranks apply.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of a text that one place of the state vector walks over.
STRETCH = 1 << 10
#: Documents whose linked pairs are counted together before they are counted over all.
COUNTED = 1 << 15

_ALIGNED = ("doc_id long, n_first long, n_second long, n_groups long, n_links long, groups string, "
            "pairs binary, times binary")


class Walk(NamedTuple):
    """Links as pairs of token positions, and for each token whether a group ends with it."""

    first: np.ndarray
    second: np.ndarray
    first_cut: np.ndarray
    second_cut: np.ndarray


def walk(first_end: np.ndarray, second_end: np.ndarray, border: np.ndarray) -> Walk:
    """Link two token sequences that cover the same bytes, given where each token ends.  ``border``
    holds where each text ends; texts follow each other, and a token never reaches over a border."""
    begin = np.concatenate([[0], border[:-1]]) if len(border) else border
    pieces = -(-(border - begin) // STRETCH)
    text = np.repeat(np.arange(len(border)), pieces)
    at = begin[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    stop = np.minimum(at + STRETCH, border[text])
    # Each place starts at the tokens around its first byte.  If both began earlier, the stretch before
    # has their link, and the one that ends first is passed over.
    a, b = np.searchsorted(first_end, at, "right"), np.searchsorted(second_end, at, "right")
    if len(at):
        known = np.maximum(np.append(0, first_end)[a], np.append(0, second_end)[b]) < at
        one, two = first_end[a], second_end[b]
        a, b = a + (known & (one <= two)), b + (known & (two <= one))
        live = ~known | (np.minimum(one, two) < stop)
        a, b, stop = a[live], b[live], stop[live]
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    first_cut, second_cut = np.zeros(len(first_end), bool), np.zeros(len(second_end), bool)
    while len(a):
        first.append(a)
        second.append(b)
        one, two = first_end[a], second_end[b]
        both = one == two
        first_cut[a[both]] = second_cut[b[both]] = True
        a, b = a + (one <= two), b + (two <= one)
        live = np.minimum(one, two) < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return Walk(np.concatenate(first), np.concatenate(second), first_cut, second_cut)


class Aligner:
    """Tokenizes texts both ways and aligns the tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes) -> None:
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        one = {number: token for token, number in ranks.items()}
        two = {k: self._bytes(k) for k in range(self.second.get_piece_size())}
        self.pieces = [Pieces(one), Pieces(two)]
        self.size = [np.array([len(p.get(k, b"")) for k in range(max(p) + 1)], np.int64) for p in (one, two)]
        # Each id as text, followed by each of the signs that can come next.
        signs = (b",", b"|", b";", b"")
        self.written = Pieces({4 * k + s: b"%d%s" % (k, sign) for k in range(max(len(p.table) for p in self.pieces))
                               for s, sign in enumerate(signs)})

    def _bytes(self, k: int) -> bytes:
        if self.second.is_byte(k):
            return bytes([int(self.second.id_to_piece(k)[3:5], 16)])
        return self.second.id_to_piece(k).replace("▁", " ").encode()

    def __call__(self, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        given = [text or "" for text in texts.to_pylist()]
        first = [self.first.encode_to_numpy(" " + text).astype(np.int32) if text else np.zeros(0, np.int32) for text in given]
        second = [np.array(s, np.int32) for s in self.second.encode(given, num_threads=1)]
        spaced = [b" " + text.encode() if text else b"" for text in given]
        joined = [p.join(_lists(tokens)).to_pylist() for p, tokens in zip(self.pieces, (first, second))]
        for k, (text, one, two) in enumerate(zip(spaced, *joined)):
            if not text == one == two:
                first[k] = second[k] = first[k][:0]
                spaced[k] = b""
        return self._aligned(ids, first, second, np.cumsum([len(text) for text in spaced], dtype=np.int64))

    def _aligned(self, ids: pa.Array, first: list[np.ndarray], second: list[np.ndarray], border: np.ndarray) -> pa.RecordBatch:
        rows = len(ids)
        a, b = np.concatenate(first), np.concatenate(second)
        counts = [np.array([len(t) for t in tokens], np.int64) for tokens in (first, second)]
        found = walk(np.cumsum(self.size[0][a]), np.cumsum(self.size[1][b]), border)
        owner = np.repeat(np.arange(rows), counts[0])
        # The linked pairs of each text, each once with how often it occurs.
        pair = a[found.first].astype(np.int64) << 32 | b[found.second]
        order = np.lexsort((pair, owner[found.first]))
        pair, text = pair[order], owner[found.first][order]
        new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])])[:len(pair)])
        times = np.diff(np.append(new, len(pair)))
        kinds = np.searchsorted(text[new], np.arange(rows + 1))
        packed = [[column[i:j].tobytes() for i, j in zip(kinds[:-1].tolist(), kinds[1:].tolist())]
                  for column in (pair[new], times.astype(np.int32))]
        groups = np.bincount(owner[found.first_cut], minlength=rows)
        links = np.bincount(text, minlength=rows)
        return pa.record_batch([
            ids, *map(pa.array, counts), pa.array(groups), pa.array(links), self._written(a, b, counts, found),
            *(pa.array(p, pa.binary()) for p in packed)],
            ["doc_id", "n_first", "n_second", "n_groups", "n_links", "groups", "pairs", "times"])

    def _written(self, a: np.ndarray, b: np.ndarray, counts: list[np.ndarray], found: Walk) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for each text: the ids of both sides, group by group."""
        a_group, b_group = (np.cumsum(cut) - cut for cut in (found.first_cut, found.second_cut))
        a_before = np.searchsorted(b_group, a_group)
        b_before = np.searchsorted(a_group, b_group, "right")
        last = np.zeros(len(b), bool)
        last[np.cumsum(counts[1])[counts[1] > 0] - 1] = True
        signs = (np.where(found.first_cut, 1, 0), np.where(last, 3, np.where(found.second_cut, 2, 0)))
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + a_before] = 4 * a.astype(np.int64) + signs[0]
        codes[np.arange(len(b)) + b_before] = 4 * b.astype(np.int64) + signs[1]
        borders = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).astype(np.int32)
        return self.written.join(pa.ListArray.from_arrays(pa.array(borders), pa.array(codes))).cast(pa.string())


def _lists(tokens: list[np.ndarray]) -> pa.ListArray:
    borders = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(borders), pa.array(np.concatenate(tokens)))


def align_tokens(documents: DataFrame, ranks: str, model: str) -> DataFrame:
    """Align the tokens of every whole text, a row for each input row.

    Reads ``doc_id`` and ``text`` and ignores other columns.  ``ranks`` is the path of a byte-level
    BPE rank file, which encodes a space and the text, and ``model`` that of a sentencepiece model, which
    adds the space itself; both are read on the driver.  Returns ``doc_id``, the number of tokens
    (``n_first``, ``n_second``), ``n_groups``, ``n_links``, ``groups`` (ids of both sides, as in
    ``12,7|5;3|9,1``), and the distinct linked ``pairs`` with how many ``times`` each occurs, packed as
    64-bit and 32-bit integers; a pair's upper half is the first id and its lower half the second.  A text that is null or empty, or that a tokenizer doesn't keep byte for byte, has no tokens."""
    with open(model, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast((read_ranks(ranks), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            yield aligner(batch.column(0), batch.column(1))

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(align, _ALIGNED))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate each document's links by how often the same two ids are linked in all documents.

    Takes the output of ``align_tokens``, with any further columns.  Returns its columns other than ``pairs`` and ``times`` with ``n_best`` (links whose count
    is the highest of their second id, ties included) and ``count_sum`` (the counts of all its links).
    The input is written to the shared folder once.  Pairs are counted within ``COUNTED`` documents first,
    so even a pair that is in every document is one row for each of these parts."""
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned")
    given = [c for c in aligned.columns if c not in ("pairs", "times")]
    part = F.floor(F.monotonically_increasing_id() / COUNTED).alias("part")
    (aligned.select(F.struct(*given).alias("given"), "pairs", "times", part)
     .write.option("compression", "zstd").parquet(path))
    rows = spark.read.parquet(path)

    alike = Window.partitionBy("pair")
    counted = (rows.select("part", "pairs", "times").mapInArrow(_count_parts, "part long, pair long, n long")
               .withColumn("count", F.sum("n").over(alike)).withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    # One row for each id of a vocabulary.
    highest = F.broadcast(counted.groupBy("second").agg(F.max("count").alias("highest")))
    rated = counted.join(highest, "second").select(
        "part", "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    shape = rows.select("given").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema
    return (rated.unionByName(rows, allowMissingColumns=True)
            .repartition("part").sortWithinPartitions("part", F.col("pair").isNull(), "pair")
            .select("part", "pair", "count", "best", "pairs", "times", "given")
            .mapInArrow(_rate_parts, shape).select("given.*", "n_best", "count_sum"))


def _unpack(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a binary column, and how many each row holds."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.array([len(r) for r in rows], np.int64) // np.dtype(kind).itemsize


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair occurs in each part; a part may come in several runs of rows."""
    part, pairs, times = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        parts = batch.column(0).to_numpy()
        borders = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
        for begin, end in zip(borders[:-1], borders[1:]):
            if begin == end:
                continue
            if parts[begin] != part:
                yield from _counted(part, pairs, times)
                part, pairs, times = parts[begin], pairs[:0], times[:0]
            piece = batch.slice(begin, end - begin)
            pairs, which = np.unique(np.concatenate([pairs, _unpack(piece.column(1), np.int64)[0]]), return_inverse=True)
            times = np.bincount(which, np.concatenate([times, _unpack(piece.column(2), np.int32)[0]]), len(pairs)).astype(np.int64)
    yield from _counted(part, pairs, times)


def _counted(part: int | None, pairs: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(pairs), 1 << 16):
        mine = pairs[k:k + (1 << 16)]
        yield pa.record_batch([pa.array(np.full(len(mine), part, np.int64)), pa.array(mine), pa.array(times[k:k + (1 << 16)])],
                              ["part", "pair", "n"])


def _rate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's counted pairs come first, in order, then its documents."""
    part, listed, known = None, [], None
    for batch in batches:
        parts, is_pair = batch.column(0).to_numpy(), batch.column(1).is_valid().to_numpy(False)
        changes = np.flatnonzero((parts[1:] != parts[:-1]) | (is_pair[1:] != is_pair[:-1])) + 1
        for rows in np.split(np.arange(len(parts)), changes) if len(parts) else ():
            piece = batch.slice(rows[0], len(rows))
            if parts[rows[0]] != part:
                part, listed, known = parts[rows[0]], [], None
            if is_pair[rows[0]]:
                listed.append(piece)
                continue
            if known is None:
                known = [np.concatenate([np.asarray(p.column(k)).astype(np.int64) for p in listed] or [np.zeros(0, np.int64)])
                         for k in (1, 2, 3)]
            pairs, held = _unpack(piece.column(4), np.int64)
            times = _unpack(piece.column(5), np.int32)[0].astype(np.int64)
            at = np.searchsorted(known[0], pairs)
            borders = np.append(0, np.cumsum(held))
            best, count = (np.diff(np.append(0, np.cumsum(times * rating[at]))[borders]) for rating in (known[2], known[1]))
            yield pa.record_batch([piece.column(6), pa.array(best), pa.array(count)], ["given", "n_best", "count_sum"])
