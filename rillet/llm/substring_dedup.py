"""Removal of word passages that an earlier document already has.

Every window of ``size`` consecutive words has a *minimiser*, the smallest coded group of neighbouring
words inside it.  Consecutive windows of a document mostly share one, so they travel together as one
packed string (a super-k-mer) to the bucket of that minimiser instead of one by one.  Equal windows
have equal minimisers and therefore meet in one bucket, where sorting them shows which document has
each window first.

A window can only repeat if its minimiser occurs in another document as well.  So the codes of all
minimisers are compared first, and only windows around shared ones are packed: most texts are
mostly unique, and their words stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from rillet.llm.wordcodes import Words, mix, sequence_codes, slices, split_words

#: Words of the coded groups from which minimisers are chosen.
MINIMISER_WORDS = 5
#: Bytes of packed strings that a bucket task sorts at once; a bucket's own groups are kept whole.
SORT_BYTES = 1 << 23
SECOND_STEP = 0xC2B2AE3D27D4EB4F

_PACKED = "minimiser long, doc_id long, version int, at int, words binary"
_RANGES = "doc_id long, version int, begin int, end int"


def remove_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """Remove each word covered by a window of ``size`` words that a smaller doc_id has as well.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Words are runs of characters other
    than ASCII white space, compared unchanged.  Windows are judged on the given texts, not on what
    is left of them.  Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by one space.  A null text has no words.  A row
    without a doc_id has no place in the order: it neither loses words nor makes others lose any.
    Rows that share a doc_id don't affect each other."""
    texts = documents.select(F.col("doc_id").cast("long"), F.hash("text").alias("version"),
                             F.col("text").cast("string"))
    alike = Window.partitionBy("minimiser")
    shared = (texts.select("doc_id", "text").where("doc_id is not null and text is not null")
              .mapInArrow(lambda batches: _minimisers(batches, size), "minimiser long, doc_id long")
              .withColumns({"low": F.min("doc_id").over(alike), "high": F.max("doc_id").over(alike)})
              .where("low < high").groupBy("doc_id").agg(F.collect_list("minimiser").alias("minimisers")))
    # Both joins read the texts by doc_id, so Spark shuffles them once for the two.
    repeated = (texts.join(shared, "doc_id", "left")
                .mapInArrow(lambda batches: _pack(batches, size), _PACKED)
                .repartition("minimiser").sortWithinPartitions("minimiser", "doc_id")
                .mapInArrow(lambda batches: _repeated(batches, size), _RANGES)
                .groupBy("doc_id").agg(F.collect_list(F.struct("version", "begin", "end")).alias("ranges")))
    return (texts.join(repeated, "doc_id", "left")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string"))


def _least(codes: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` consecutive codes, in log(span) steps."""
    width = 1
    while width < span:
        step = min(width, span - width)
        codes = np.minimum(codes[:-step], codes[step:])
        width += step
    return codes


def _joined(words: Words) -> tuple[bytes, np.ndarray]:
    """All words with one space after each, and where each begins (one more entry for the end)."""
    lengths = words.end - words.start
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(begins[-1], 32, np.uint8)
    solid = np.ones(begins[-1], bool)
    solid[begins[1:] - 1] = False
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] = 1
    np.add.at(inside, words.end, -1)
    out[solid] = words.data[np.cumsum(inside[:-1]).astype(bool)]
    return out.tobytes(), begins


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that lie in one text: first word, row and minimiser."""
    if len(words.code) < size:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    least = _least(sequence_codes(words.code, MINIMISER_WORDS), size - MINIMISER_WORDS + 1)
    windows = np.flatnonzero(words.row[:len(least)] == words.row[size - 1:])
    return windows, words.row[windows], least[windows]


def _minimisers(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The minimisers of each text, once for each run of windows."""
    for batch in (part for whole in batches for part in slices(whole, 1)):
        _, row, least = _windows(split_words(batch.column(1)), size)
        new = np.ones(len(row), bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
        yield pa.record_batch([pa.array(least[new].view(np.int64)), batch.column(0).take(pa.array(row[new]))],
                              ["minimiser", "doc_id"])


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The super-k-mers of each text around shared minimisers, with the place of their first word."""
    for whole in batches:
        whole = whole.filter(whole.column(3).is_valid())
        for batch in slices(whole, 2):
            words = split_words(batch.column(2))
            windows, row, least = _windows(words, size)
            # A window stays if its text is listed with its minimiser: pairs are compared by their codes.
            lists = batch.column(3)
            owner = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), pc.list_value_length(lists))
            listed = mix(lists.flatten().to_numpy().view(np.uint64) + owner)
            keep = np.isin(mix(least + row.astype(np.uint64)), listed)
            if keep.any():
                yield _super_kmers(batch, words, windows[keep], row[keep], least[keep], size)


def _super_kmers(batch: pa.RecordBatch, words: Words, windows: np.ndarray, row: np.ndarray, least: np.ndarray,
                 size: int) -> pa.RecordBatch:
    opens = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (windows[1:] != windows[:-1] + 1)
                                           | (row[1:] != row[:-1])]))
    closes = np.concatenate([opens[1:], [len(windows)]]) - 1
    text, begins = _joined(words)
    first, last = windows[opens], windows[closes] + size
    packed = [text[a:b - 1] for a, b in zip(begins[first].tolist(), begins[last].tolist())]
    rows = pa.array(row[opens])
    return pa.record_batch([
        pa.array(least[opens].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
        pa.array((first - words.first[row[opens]]).astype(np.int32)), pa.array(packed, pa.binary())],
        ["minimiser", "doc_id", "version", "at", "words"])


def _repeated(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Word ranges covered by windows that a smaller document has.

    Rows come sorted by minimiser and document.  They are sorted by window in chunks; where one
    minimiser's rows run over a chunk's end, the windows seen so far are kept as 16-byte codes with
    the first document of each, so memory holds no more than the distinct windows of one minimiser."""
    seen = _Seen()
    for batch in batches:
        for part in slices(batch, 4, SORT_BYTES):
            yield seen.ranges(part, size)


class _Seen:
    """The windows of the minimiser that the last chunk ended with, sorted by code."""

    def __init__(self) -> None:
        self.minimiser: int | None = None
        self.codes, self.docs = np.zeros(0, "V16"), np.zeros(0, np.int64)

    def ranges(self, batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
        minimiser, doc, version, at = (np.asarray(batch.column(k)) for k in range(4))
        words = split_words(batch.column(4).cast(pa.string()))
        count = np.diff(words.first)
        start = np.flatnonzero(words.row[:max(0, len(words.row) - size + 1)] == words.row[size - 1:])
        row = words.row[start]
        codes = np.empty((len(start), 2), np.uint64)
        codes[:, 0] = sequence_codes(words.code, size)[start]
        codes[:, 1] = sequence_codes(words.code, size, SECOND_STEP)[start]
        own = doc[row]

        kept = self.codes if len(minimiser) and minimiser[0] == self.minimiser else self.codes[:0]
        docs = np.concatenate([self.docs[:len(kept)], own])
        both = np.concatenate([kept.view(np.uint64).reshape(-1, 2), codes])
        order = np.argsort(both[:, 0], kind="stable")  # equal windows stay in the order of documents
        head = both[order]
        new = np.concatenate([[True], (head[1:] != head[:-1]).any(axis=1)])
        if (new[1:] != (head[1:, 0] != head[:-1, 0])).any():  # two windows share the first code
            order = np.lexsort((both[:, 1], both[:, 0]))
            head = both[order]
            new = np.concatenate([[True], (head[1:] != head[:-1]).any(axis=1)])
        heads = np.flatnonzero(new)
        first = np.empty(len(order), np.int64)
        first[order] = docs[order][heads][np.cumsum(new) - 1]

        last = minimiser[-1] if len(minimiser) else self.minimiser
        group = order[heads]
        of_last = (np.concatenate([np.full(len(kept), self.minimiser or 0), minimiser[row]]) == last)[group]
        self.minimiser = last
        self.codes = np.ascontiguousarray(both[group[of_last]]).view("V16").ravel()
        self.docs = docs[group[of_last]]

        hit = np.flatnonzero(first[len(kept):] < own)
        begin = at[row[hit]] + (start[hit] - words.first[row[hit]])
        joins = np.zeros(len(hit), bool)
        joins[1:] = (row[hit][1:] == row[hit][:-1]) & (begin[1:] == begin[:-1] + 1)
        opens = np.flatnonzero(~joins)
        closes = np.concatenate([opens[1:], [len(hit)]])[:len(opens)] - 1
        rows = row[hit][opens]
        return pa.record_batch([pa.array(doc[rows]), pa.array(version[rows]),
                                pa.array(begin[opens].astype(np.int32)),
                                pa.array((begin[closes] + size).astype(np.int32))],
                               ["doc_id", "version", "begin", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, 2)):
        counts, removed, kept = [], [], []
        for version, text, ranges in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
            words = (text or "").encode().split()
            counts.append(len(words))
            if ranges:
                borders = np.zeros(len(words) + 1, np.int64)
                for r in ranges:
                    if r["version"] == version:
                        borders[r["begin"]] += 1
                        borders[r["end"]] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(borders[:-1]) == 0).tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(kept, pa.binary()).cast(pa.string())],
                              ["doc_id", "n_words", "n_removed", "kept_text"])
