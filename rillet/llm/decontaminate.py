"""Benchmark items that leaked into texts, also where some words were changed.

Items and texts are sequences of word codes.  A window of a text as long as an item is mapped by CGK
random walks, which turn edit distance into Hamming distance: the walk writes the word it stands on
at each step, and the word and the step decide by a shared random bit whether it moves on.  Tables
that sample a few steps of a walk then find similar windows, repeated until edited copies of the
items themselves are found often enough.  Each hit is confirmed by its exact edit distance.

Only windows that hold enough of the items' neighbouring word pairs are mapped: k edits destroy at
most 2k of the n - 1 pairs of an item, so no window within the distance is lost.  Walks over long items
drift apart with the number of edits.  Where the tables can't find edited copies often enough, every
window that passes this test is compared with the items whose pairs it holds, which misses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rillet.llm.wordcodes import Words, mix, sequence_codes, slices, split_words

#: Items, and words in them, that are searched for at once; larger benchmarks take several passes.
BLOCK_ITEMS, BLOCK_WORDS = 20_000, 1_000_000
#: Items of fewer words have no room for an edit and are looked up as they are.
EDITED_WORDS = 5
WALKS, SAMPLED = 8, 3
RECALL, MOST_TABLES = 0.99, 64
PAIR_BITS = 22

_HITS = "doc_id long, item_id long, edits int, at long"


class Items(NamedTuple):
    """Items of one length: their numbers, word codes and the keys of each table, or none if the tables
    would miss too many."""

    length: int
    edits: int
    ids: np.ndarray
    codes: np.ndarray
    keys: np.ndarray | None


def find_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.2, least_words: int = 1) -> DataFrame:
    """Texts that hold a benchmark item with at most ``edit_share`` of its words inserted, deleted or
    replaced.

    Reads ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text`` of the benchmark, and
    ignores other columns.  Words are split at ASCII white space and compared without regard to the
    case of A-Z.  Returns ``doc_id``, ``item_id``, ``edits`` (the fewest) and ``at`` (the word near
    which they are found), one row for each pair; rows with a null doc_id give a null, null texts hold
    nothing, and items of fewer than ``least_words`` words, which may be common phrases, are passed over.
    The benchmark is read in blocks of ``BLOCK_ITEMS`` and ``BLOCK_WORDS``, so what is broadcast stays small
    for any benchmark."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], _HITS)
    for items in _blocks(benchmark, edit_share, least_words):
        shared = spark.sparkContext.broadcast(items)
        found = found.unionByName(texts.mapInArrow(
            lambda batches, shared=shared: _search(batches, shared.value), _HITS))
    best = F.min(F.struct("edits", "at")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.edits", "best.at")


def _blocks(benchmark: DataFrame, edit_share: float, least_words: int) -> Iterator[list[Items]]:
    rows, words = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        size = len((row["text"] or "").encode().split())
        if size < max(1, least_words):
            continue
        if len(rows) == BLOCK_ITEMS or rows and words + size > BLOCK_WORDS:
            yield index_items(rows, edit_share)
            rows, words = [], 0
        rows.append(tuple(row))
        words += size
    if rows:
        yield index_items(rows, edit_share)


def index_items(rows: list[tuple], edit_share: float) -> list[Items]:
    """Group (item_id, text) rows by length and map them, with as many tables as they need."""
    words = split_words(pa.array([text for _, text in rows], pa.string()), lower=True)
    lengths, ids = np.diff(words.first), np.array([-1 if i is None else i for i, _ in rows], np.int64)
    out = []
    for n in np.unique(lengths).tolist():
        mine = np.flatnonzero(lengths == n)
        codes = words.code[words.first[mine][:, None] + np.arange(n)]
        edits, keys, tables = int(edit_share * n), None, 8
        edited = _edited(codes, edits)
        while n >= EDITED_WORDS and keys is None and tables <= MOST_TABLES:
            tried = table_keys(codes, tables)
            if (table_keys(edited, tables) == tried).any(axis=1).mean() >= RECALL:
                keys = tried
            tables *= 2
        out.append(Items(n, edits, ids[mine], codes, keys))
    return out


def _edited(codes: np.ndarray, edits: int) -> np.ndarray:
    """Copies of the items with ``edits`` words replaced, inserted or deleted at random places."""
    draw, out = np.random.default_rng(7), []
    for item in codes:
        words = item.tolist()
        for kind, place, new in zip(draw.integers(0, 3, edits), draw.integers(0, len(item), edits),
                                    draw.integers(0, 1 << 62, edits).tolist()):
            words[place:place + (kind != 1)] = [] if kind == 2 else [new]
        out.append((words + [0] * len(item))[:len(item)])
    return np.array(out, np.uint64)


def table_keys(codes: np.ndarray, tables: int) -> np.ndarray:
    """For each row of word codes a key in every table: some sampled steps of one of the walks."""
    count, n = codes.shape
    padded = np.concatenate([codes, np.zeros((count, 1), np.uint64)], axis=1)
    keys = np.zeros((count, tables), np.uint64)
    rows, walks = np.arange(count), min(WALKS, tables)
    coins = mix(np.arange(3 * n * walks, dtype=np.uint64) + np.uint64(1)).reshape(3 * n, walks, 1) | np.uint64(1)
    at, written = np.zeros((walks, count), np.int64), np.empty((3 * n, walks, count), np.uint64)
    for k, coin in enumerate(coins):
        written[k] = padded[rows, at]
        at = np.minimum(at + ((written[k] * coin) >> np.uint64(63)).astype(np.int64), n)
    # Steps beyond twice the length mostly lie behind the end, where all texts agree.
    sampled = np.random.default_rng(1).integers(0, 2 * n - 2, (tables, SAMPLED))
    for table, steps in enumerate(sampled.tolist()):
        for k in steps:
            keys[:, table] = mix(keys[:, table] + written[k, table % walks] + np.uint64(table + 1))
    return keys


def _pair_table(items: list[Items]) -> np.ndarray:
    """For the first bits of a word pair's code, a bit for each group of items that has such a pair
    (groups 64 apart share one)."""
    table = np.zeros(1 << PAIR_BITS, np.uint64)
    for k, group in enumerate(items):
        if group.length < EDITED_WORDS:
            continue
        # One row after the other, each followed by a word of no text.
        codes = np.append(group.codes, np.zeros((len(group.codes), 1), np.uint64), axis=1).ravel()
        table[sequence_codes(codes, 2) >> np.uint64(64 - PAIR_BITS)] |= np.uint64(1 << k % 64)
    return table


def _search(batches: Iterator[pa.RecordBatch], items: list[Items]) -> Iterator[pa.RecordBatch]:
    pairs = _pair_table(items)
    listed = [_item_pairs(group) if group.keys is None else None for group in items]
    for batch in (part for whole in batches for part in slices(whole, 1)):
        words = split_words(batch.column(1), lower=True)
        groups = pairs[sequence_codes(words.code, 2) >> np.uint64(64 - PAIR_BITS)]
        place = np.flatnonzero(groups)
        groups = groups[place]
        hits = []
        for k, group in enumerate(items):
            if group.length < EDITED_WORDS:
                hits += _search_short(words, group)
            else:
                start = _windows(place[(groups & np.uint64(1 << k % 64)) != 0], group)
                hits += _search_length(words, start, group) if listed[k] is None else _search_long(words, start, group, listed[k])
        table = np.array(hits, np.int64).reshape(-1, 4)
        yield pa.record_batch([batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1]),
                               pa.array(table[:, 2].astype(np.int32)), pa.array(table[:, 3])],
                              ["doc_id", "item_id", "edits", "at"])


def _windows(known: np.ndarray, group: Items) -> np.ndarray:
    """Where windows begin that hold enough of the word pairs of a group's items; ``known`` are the places
    of such pairs."""
    n = group.length
    enough = max(1, n - 1 - 2 * group.edits)
    low, high = known[enough - 1:] - (n - 2), known[:max(0, len(known) - enough + 1)]
    # Windows that begin between low and high hold enough pairs; ends of texts are dealt with later.
    low, high = np.maximum(low, 0)[low <= high], high[low <= high]
    return np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high)])) if len(low) else low


def _search_short(words: Words, group: Items) -> Iterator[tuple[int, int, int, int]]:
    """Items without room for an edit, wherever they stand as they are."""
    n = group.length
    wanted = sequence_codes(group.codes.ravel(), n)[::n]
    order = np.argsort(wanted)
    codes = sequence_codes(words.code, n)
    low, high = (np.searchsorted(wanted[order], codes, side) for side in ("left", "right"))
    seen = set()
    for place in np.flatnonzero((low < high) & (words.row[:len(codes)] == words.row[n - 1:n - 1 + len(codes)])).tolist():
        row = int(words.row[place])
        for item in order[low[place]:high[place]].tolist():
            if (row, item) not in seen:
                seen.add((row, item))
                yield row, int(group.ids[item]), 0, place - int(words.first[row])


def _item_pairs(group: Items) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word pairs of each item, sorted by code, with the item of each."""
    codes = np.append(group.codes, np.zeros((len(group.codes), 1), np.uint64), axis=1).ravel()
    pairs = np.append(sequence_codes(codes, 2), np.uint64(0)).reshape(len(group.codes), -1)[:, :-2]
    item = np.repeat(np.arange(len(pairs)), pairs.shape[1])
    order = np.lexsort((item, pairs.ravel()))
    pairs, item = pairs.ravel()[order], item[order]
    new = np.append(True, (pairs[1:] != pairs[:-1]) | (item[1:] != item[:-1]))[:len(pairs)]
    return pairs[new], item[new]


def _search_long(words: Words, start: np.ndarray, group: Items, listed: tuple[np.ndarray, np.ndarray]
                 ) -> Iterator[tuple[int, int, int, int]]:
    """Compare each stretch of neighbouring windows with every item that shares enough pairs with it."""
    n, (pairs, owner) = group.length, listed
    row = words.row[start]
    breaks = np.flatnonzero((np.diff(start) > 1) | (np.diff(row) > 0)) + 1
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for stretch in np.split(start, breaks) if len(start) else ():
        text_row = int(words.row[stretch[0]])
        begin, end = int(words.first[text_row]), int(words.first[text_row + 1])
        low = max(begin, int(stretch[0]) - group.edits)
        codes = words.code[low:min(end, int(stretch[-1]) + n + group.edits)]
        held = sequence_codes(codes, 2)
        first, last = (np.searchsorted(pairs, held, side) for side in ("left", "right"))
        shared = np.bincount(np.concatenate([owner[a:b] for a, b in zip(first, last) if a < b] or [owner[:0]]), minlength=len(group.ids))
        for item in np.flatnonzero(shared >= n - 1 - 2 * group.edits).tolist():
            edits = infix_distance(group.codes[item].tolist(), codes.tolist())
            if edits <= group.edits:
                best[text_row, item] = min(best.get((text_row, item), (edits, low - begin)), (edits, low - begin))
    for (text_row, item), (edits, at) in best.items():
        yield text_row, int(group.ids[item]), edits, at


def _search_length(words: Words, start: np.ndarray, group: Items) -> Iterator[tuple[int, int, int, int]]:
    """Hits of the items of one length among the windows that begin at ``start``, by their table keys."""
    n = group.length
    for part in np.array_split(start, max(1, len(start) // 4096)):
        if not len(part):
            continue
        at = part[:, None] + np.arange(n)
        inside = at < words.first[words.row[part] + 1][:, None]
        codes = np.where(inside, words.code[np.minimum(at, len(words.code) - 1)], np.uint64(0))
        keys, found = table_keys(codes, group.keys.shape[1]), set()
        for table in range(keys.shape[1]):
            order = np.argsort(group.keys[:, table])
            mine = group.keys[order, table]
            low, high = (np.searchsorted(mine, keys[:, table], side) for side in ("left", "right"))
            for window in np.flatnonzero(low < high).tolist():
                found.update((int(part[window]), int(k)) for k in order[low[window]:high[window]])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for place, item in sorted(found):
            row = int(words.row[place])
            if best.get((row, item), (1,))[0] == 0:
                continue
            first, last = words.first[row], words.first[row + 1]
            text = words.code[max(first, place - group.edits):min(last, place + n + group.edits)]
            edits = infix_distance(group.codes[item].tolist(), text.tolist())
            if edits <= group.edits:
                best[row, item] = min(best.get((row, item), (edits, place)), (edits, place))
        for (row, item), (edits, place) in best.items():
            yield row, int(group.ids[item]), edits, place - int(words.first[row])


def infix_distance(item: list[int], text: list[int]) -> int:
    """The fewest edits that turn the item into some part of the text (bit-parallel columns)."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for word in text:
        match = places.get(word, 0)
        zero = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(zero | up) & full, up & zero
        score += bool(more & last) - bool(less & last)
        best = min(best, score)
        more, less = more << 1 & full, less << 1 & full
        up, down = (less | ~(zero | more)) & full, more & zero & full
    return best
