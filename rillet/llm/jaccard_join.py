"""Texts that share most of their word shingles, linked and grouped.

Documents become sets of coded five-word shingles.  Identical sets are collapsed to one
representative first, so a text copied a million times is compared once.  The others are dealt to
blocks of likely partners, and within a block a *signature tree* finds the links: its leaves are
documents with a bitmap of their shingles, its inner nodes hold the OR of the bitmaps below and the
range of set sizes, and a dual traversal drops every pair of nodes whose largest possible overlap
is too small.  What remains is compared exactly, shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rillet.llm.components import connected_components
from rillet.llm.wordcodes import Words, mix, sequence_codes, slices, split_words
from rillet.session import scratch_path

#: Minhash bands that deal documents to blocks.  Two sets with Jaccard similarity 0.8 miss each
#: other in all 36 bands of 3 with a probability of 6e-12.
BANDS, BAND_ROWS = 36, 3
#: Shingles that one block task holds at most, about; larger blocks are split into pairs of parts.
BLOCK_SHINGLES = 1 << 21
FANOUT = 8
PAIR_CHUNK = 1 << 14

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_SETS = "doc_id long, n_shingles long, digest binary, bands array<long>"
_MEMBERS = "block long, part long, doc_id long, shingles binary"


def jaccard_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by ``100 * intersection >= percent * union`` of their shingle sets.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest doc_id reachable by
    links, itself included.  A text of 1 to ``size - 1`` words is one shingle; a null or blank text
    has none and links with nothing.  Rows without a doc_id link with nothing and have a null
    component; rows that share a doc_id share their links."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = scratch_path(spark, "shingle-sets")
    texts.mapInArrow(lambda batches: _sets(batches, size), _SETS).write.parquet(path)
    sets = spark.read.parquet(path)
    first = (sets.where("doc_id is not null and n_shingles > 0")
             .groupBy("digest").agg(F.min("doc_id").alias("first_id")))

    bands = (sets.join(first.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"])
             .select("doc_id", "n_shingles", F.explode("bands").alias("band")))
    heads = bands.groupBy("band").agg(F.min("doc_id").alias("block"), F.max("doc_id").alias("last"))
    members = (bands.join(heads.where("block < last"), "band")
               .select("block", "doc_id", "n_shingles").distinct())
    parts = (members.groupBy("block").agg(F.sum("n_shingles").alias("total"))
             .select("block", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("parts")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    dealt = (members.join(parts, "block")
             .select("doc_id", "block", F.explode(F.transform(
                 F.sequence(F.lit(0), F.col("parts") - 1),
                 lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))).alias("part"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("block", "part")).alias("places")))
    links = (texts.join(dealt, "doc_id").mapInArrow(lambda batches: _members(batches, size), _MEMBERS)
             .repartition("block", "part").sortWithinPartitions("block", "part", "doc_id")
             .mapInArrow(lambda batches: _links(batches, percent), "doc_id long, linked_id long"))

    found = connected_components(links).withColumnRenamed("item", "first_id")
    return (sets.join(first, "digest", "left").join(found, "first_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component", "first_id", "doc_id")).alias("component_id")))


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle codes of each text; A-Z count as a-z."""
    words: Words = split_words(column, lower=True)
    codes = sequence_codes(words.code, size)
    out = []
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - begin >= size:
            out.append(np.unique(codes[begin:end - size + 1]))
        else:
            out.append(sequence_codes(words.code[begin:end], end - begin) if end > begin else codes[:0])
    return out


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, 1)):
        sets = shingle_sets(batch.column(1), size)
        sizes = np.array([len(s) for s in sets], np.int64)
        filled = np.flatnonzero(sizes)
        keys = np.zeros((len(filled), BANDS), np.uint64)
        digests: list[bytes] = [b""] * len(sets)
        if len(filled):
            codes = np.concatenate(sets)
            begins = (np.cumsum(sizes) - sizes)[filled]
            for k, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat(codes * factor, begins)
                keys[:, k // BAND_ROWS] = mix(keys[:, k // BAND_ROWS] + least + np.uint64(k))
            pair = np.stack([np.add.reduceat(mix(codes + np.uint64(k)), begins) for k in (1, 2)], axis=1)
            for i, digest in zip(filled.tolist(), pair):
                digests[i] = digest.tobytes()
        borders = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
        yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(digests, pa.binary()),
                               pa.ListArray.from_arrays(pa.array(borders), pa.array(keys.ravel().view(np.int64)))],
                              ["doc_id", "n_shingles", "digest", "bands"])


def _members(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row with the document's shingles for every place it is dealt to."""
    for batch in (part for whole in batches for part in slices(whole, 1)):
        rows = [(p["block"], p["part"], doc, codes.tobytes()) for doc, places, codes in zip(
            batch.column(0).to_pylist(), batch.column(2).to_pylist(), shingle_sets(batch.column(1), size))
            for p in places]
        for k in range(0, len(rows), 1000):
            columns = list(zip(*rows[k:k + 1000]))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["block", "part", "doc_id", "shingles"])


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Read whole blocks from the sorted rows and return each document's link to the smallest
    document of its group within the block."""
    place, ids, sets = None, [], []
    pairs: list[tuple[int, int]] = []
    for batch in batches:
        for block, part, doc, codes in zip(*(c.to_pylist() for c in batch.columns)):
            if place != (block, part):
                pairs += _linked(ids, sets, percent)
                place, ids, sets = (block, part), [], []
            ids.append(doc)
            sets.append(np.frombuffer(codes, np.uint64))
        yield _pairs(pairs)
        pairs = []
    yield _pairs(_linked(ids, sets, percent))


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(table[:, 0]), pa.array(table[:, 1])], ["doc_id", "linked_id"])


def _linked(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    if len(ids) < 2:
        return []
    groups = group_sets(sets, percent)
    return [(ids[i], ids[g]) for i, g in enumerate(groups.tolist()) if ids[i] != ids[g]]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test of two sorted sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    shared = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def group_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set it reaches by links; exact."""
    group = np.arange(len(sets))
    SignatureTree(sets, percent).link(group)
    return group


class SignatureTree:
    """Sets as bitmaps in a tree; see the module's description.

    Level 0 holds the sets ordered by size, then by content, and each node of a higher level covers
    ``FANOUT`` nodes of the level below."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.order = np.array(sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0]))))
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets])
        width = 1 << min(16, max(8, int(4 * sizes.max()).bit_length()))
        marks = np.zeros((len(sets), width), bool)
        marks[np.repeat(np.arange(len(sets)), sizes),
              np.concatenate(self.sets) >> np.uint64(65 - width.bit_length())] = True
        bits = np.packbits(marks, axis=1).view(np.uint64)
        # Shingles that share a bit with another one of their set: the overlap may exceed the bits by these.
        spare = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, spare = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))

    def link(self, group: np.ndarray) -> None:
        """Merge groups along all links between sets, visiting pairs of nodes from the root."""
        top = len(self.levels) - 1
        todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, a, b = todo.pop()
            a, b = self._possible(level, a, b, group)
            if level == 0:
                self._compare(a, b, group)
            elif len(a):
                count = len(self.levels[level - 1][0])
                child = np.arange(FANOUT)
                x = (a[:, None, None] * FANOUT + child[:, None] + 0 * child).ravel()
                y = (b[:, None, None] * FANOUT + child + 0 * child[:, None]).ravel()
                keep = (x < count) & (y < count) & ((x < y) if level == 1 else (x <= y))
                x, y = x[keep], y[keep]
                todo += [(level - 1, x[k:k + PAIR_CHUNK], y[k:k + PAIR_CHUNK])
                         for k in range(0, len(x), PAIR_CHUNK)]

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drop pairs of nodes that lie in one group or whose sets can't be similar enough."""
        bits, low, high, spare = self.levels[level]
        at = np.arange(0, len(self.order), FANOUT ** level)
        mine = group[self.order]
        least, most = np.minimum.reduceat(mine, at), np.maximum.reduceat(mine, at)
        keep = ((np.minimum(least[a], least[b]) != np.maximum(most[a], most[b]))
                & (100 * high[a] >= self.percent * low[b]) & (100 * high[b] >= self.percent * low[a]))
        a, b = a[keep], b[keep]
        step = max(1, (1 << 20) // bits.shape[1])
        shared = np.concatenate([np.zeros(0, np.int64)] + [
            np.bitwise_count(bits[a[k:k + step]] & bits[b[k:k + step]]).sum(axis=1, dtype=np.int64)
            for k in range(0, len(a), step)]) + np.minimum(spare[a], spare[b])
        keep = (100 + self.percent) * shared >= self.percent * (low[a] + low[b])
        return a[keep], b[keep]

    def _compare(self, a: np.ndarray, b: np.ndarray, group: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist()):
            one, two = group[self.order[i]], group[self.order[j]]
            if one != two and similar(self.sets[i], self.sets[j], self.percent):
                group[group == max(one, two)] = min(one, two)
