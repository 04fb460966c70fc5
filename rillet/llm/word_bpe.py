"""BPE with word ends, encoded by guessing first and checking the guess.

Byte-pair merging picks one pair of a word at a time.  Here a word's tokens are guessed instead, by
taking the longest token at each place, for all new words of a batch side by side.  A guess is right
exactly if no merge would have joined something across a border between two of its tokens, and that
can be read off the two tokens alone.  All borders are checked at once, and only words with a border
that fails are merged pair by pair.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from rillet.llm.byte_bpe import Pieces
from rillet.llm.wordcodes import slices

#: Normalised texts are divided into these matches; what lies between them is dropped.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Encoded words that a task remembers, about.
REMEMBERED = 1 << 19
#: Symbols of words that are merged side by side, and the most bytes of these words and of words that
#: are guessed: work on several words at once takes as many steps as the longest of them.
MERGED, LONG_WORD = 1 << 16, 256
#: Bytes of text that a task takes at once, about: all their words are Python objects for a while.
TEXT_BYTES = 1 << 19
NEVER = np.iinfo(np.int64).max


@cache
def byte_characters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte: itself where it is visible
    in Latin-1, and the characters from U+0100 on for the others in turn."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@cache
def _assigned(character: str) -> bool:
    """Whether Python's tables know a character; other libraries may treat unknown ones otherwise."""
    return unicodedata.category(character) != "Cn"


class Merges:
    """Tokens as the results of merges.  A symbol is a token's id; ``rank`` is the place of the merge
    that makes it (-1: none does), ``left`` and ``right`` are what it joins."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.size = max(vocabulary.values()) + 1
        self.rank = np.full(self.size, -1, np.int64)
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        pairs: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            one, two, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            pairs.setdefault(one * self.size + two, (rank, whole))
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = rank, one, two
        keys = np.array(list(pairs), np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks, self.wholes = np.array(list(pairs.values()), np.int64).reshape(-1, 2)[order].T.copy()
        # A token whose own parts would have merged otherwise never comes out of merging.
        made = np.flatnonzero(self.rank >= 0)
        self.sound = np.ones(self.size, bool)
        self.sound[made] = self.hold(self.left[made], self.right[made], self.rank[made])

    @cached_property
    def places(self) -> dict[int, int]:
        """Where the merge of each pair stands in ``ranks`` and ``wholes``, for words merged one by one."""
        return dict(zip(self.keys.tolist(), range(len(self.keys))))

    def _find(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of the merge of each pair (``NEVER`` if there is none) and its place in ``wholes``."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), at

    def hold(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether the border between each token ``a`` and the next one ``b`` stands until the merge
        ``until``.

        Merges are undone from the last one back.  At every moment one symbol touches the border from
        either side; the border falls if a merge joins these two before each of them goes into another
        merge on its own side.  Equal merges are done from left to right."""
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        x, y = a.astype(np.int64), b.astype(np.int64)
        x_used = np.broadcast_to(np.asarray(until, np.int64), len(a)).copy()
        y_used = x_used - (x_used < NEVER)  # the merge at the border itself is no objection
        while len(live):
            joined = self._find(x, y)[0]
            falls = (joined < x_used) & (joined <= y_used)
            good[live[falls]] = False
            undo_x = self.rank[x] > self.rank[y]
            more = ~falls & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            x_used, y_used = np.where(undo_x, self.rank[x], x_used), np.where(undo_x, y_used, self.rank[y])
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            live, x, y, x_used, y_used = (v[more] for v in (live, x, y, x_used, y_used))
        return good

    def merge_all(self, words: list[list[int]]) -> list[np.ndarray]:
        """Merge words pair by pair, those of similar length side by side."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        while order and len(words[order[-1]]) > LONG_WORD:
            k = order.pop()
            out[k] = np.array(self.merge(words[k]), np.int64)
        while order:
            # The longest words that are left, as many as fit.
            most = MERGED // max(1, len(words[order[-1]]))
            mine, order = order[-most:], order[:-most]
            size = np.array([len(words[k]) for k in mine])
            symbols = np.zeros((len(mine), size[-1]), np.int64)
            symbols[np.arange(size[-1]) < size[:, None]] = np.fromiter((s for k in mine for s in words[k]), np.int64, size.sum())
            for k, row, left in zip(mine, symbols, self._merge_side_by_side(symbols, size).tolist()):
                out[k] = row[:left].copy()
        return out

    def _merge_side_by_side(self, symbols: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Do the earliest merge of every row until none is left; returns how many symbols remain."""
        size = size.copy()
        column = np.arange(symbols.shape[1])
        live = np.arange(len(symbols))
        rank = np.full(symbols.shape, NEVER)
        inner = column[:-1] < size[:, None] - 1
        rank[:, :-1][inner] = self._find(symbols[:, :-1][inner], symbols[:, 1:][inner])[0]
        while len(live):
            at = rank[live].argmin(axis=1)
            more = rank[live, at] < NEVER
            live, at = live[more], at[more]
            whole = self.wholes[self._find(symbols[live, at], symbols[live, at + 1])[1]]
            # What lies behind the pair moves up by one.
            source = np.minimum(column + (column > at[:, None]), len(column) - 1)
            moved, ranks = symbols[live[:, None], source], rank[live[:, None], source]
            size[live] -= 1
            row = np.arange(len(live))
            moved[row, at] = whole
            for one in (at - 1, at):
                border = (one >= 0) & (one + 1 < size[live])
                place = np.maximum(one, 0)
                found = self._find(moved[row, place], moved[row, np.minimum(place + 1, len(column) - 1)])[0]
                ranks[row[one >= 0], place[one >= 0]] = np.where(border, found, NEVER)[one >= 0]
            symbols[live], rank[live] = moved, ranks
        return size

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge one long word; equal merges go from left to right."""
        after = [*range(1, len(symbols)), -1]
        before = [-1, *range(len(symbols) - 1)]
        todo = [(int(self.ranks[at]), k, at) for k, pair in enumerate(zip(symbols, symbols[1:]))
                if (at := self.places.get(pair[0] * self.size + pair[1])) is not None]
        heapq.heapify(todo)
        symbols = list(symbols)
        while todo:
            _, k, place = heapq.heappop(todo)
            second = after[k]
            if symbols[k] < 0 or second < 0 or self.places.get(symbols[k] * self.size + symbols[second]) != place:
                continue
            symbols[k], symbols[second] = int(self.wholes[place]), -1
            after[k] = after[second]
            if after[k] >= 0:
                before[after[k]] = k
            for one, two in ((before[k], k), (k, after[k])):
                if one >= 0 and two >= 0 and (at := self.places.get(symbols[one] * self.size + symbols[two])) is not None:
                    heapq.heappush(todo, (int(self.ranks[at]), one, at))
        return [s for s in symbols if s >= 0]


class Prefixes:
    """All beginnings of tokens as numbered states, to find the longest token at many places at once.
    ``END`` stands for the end of a word, which some tokens include."""

    END = 256

    def __init__(self, tokens: dict[tuple[int, ...], int]) -> None:
        states: dict[tuple[int, int], int] = {}
        ids = [-1]
        for token, number in tokens.items():
            state = 0
            for symbol in token:
                state = states.setdefault((state, symbol), len(ids))
                if state == len(ids):
                    ids.append(-1)
            ids[state] = number
        keys = np.array([a * 257 + b for a, b in states], np.int64)
        order = np.argsort(keys)
        self.keys, self.to = keys[order], np.array(list(states.values()), np.int64)[order]
        self.ids = np.array(ids, np.int64)

    def step(self, state: np.ndarray, symbol: np.ndarray | int) -> np.ndarray:
        """The next states, -1 where no token goes on like this."""
        keys = state * 257 + symbol
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.to[at], -1)

    def longest(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut words (``data[begin:end]``) greedily: the tokens of all words in order, and how many each
        word has.  Each byte is a token, at a word's end too, so no place is without one."""
        words, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        live = np.flatnonzero(begin < end)
        at = begin[live].astype(np.int64)
        while len(live):
            token, stop = np.full(len(live), -1), at.copy()
            run, state, place = np.arange(len(live)), np.zeros(len(live), np.int64), at.copy()
            while len(run):
                state = self.step(state, data[place])
                place = place + 1
                last = place == end[live[run]]
                state[last & (state >= 0)] = self.step(state[last & (state >= 0)], self.END)
                hit = (state >= 0) & (self.ids[state] >= 0)
                token[run[hit]], stop[run[hit]] = self.ids[state[hit]], place[hit]
                more = (state >= 0) & ~last
                run, state, place = run[more], state[more], place[more]
            words.append(live)
            found.append(token)
            more = stop < end[live]
            live, at = live[more], stop[more]
        owner = np.concatenate(words)
        return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(begin))


class WordEncoder:
    """Turns texts into token ids, many texts at a time.

    It is made once and sent to the tasks as it is: reading the definition takes many times the memory
    of what is kept of it, all in arrays."""

    def __init__(self, definition: str) -> None:
        given = json.loads(definition)
        model = given["model"]
        library = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.added = {t["content"]: t["id"] for t in given["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        end = model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges(model["vocab"], pairs)
        byte = byte_characters()
        tokens = {}
        for token, number in model["vocab"].items():
            closed = bool(end) and token.endswith(end) and token != end
            tokens[(*(byte[c] for c in (token[:-len(end)] if closed else token)), *[Prefixes.END] * closed)] = number
        self.prefixes = Prefixes(tokens)
        self.inner = [tokens[b,] for b in range(256)]
        self.last = [tokens[b, Prefixes.END] for b in range(256)]
        self.find = regex.compile(SPLIT).findall
        self._forget()

    def _forget(self) -> None:
        """Start an empty memory: ``ids[begin[k]:begin[k] + count[k]]`` are the tokens of word ``k``."""
        self.known: dict[str, int] = {}
        self.ids, self.begin, self.count = (np.zeros(0, np.int32) for _ in range(3))
        for token, number in self.added.items():
            self._remember([f"{token} "], np.array([number]), np.array([1]))

    def _remember(self, words: list[str], ids: np.ndarray, count: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        begin = len(self.ids) + np.cumsum(count) - count
        self.ids, self.begin, self.count = (np.concatenate([old, new.astype(np.int32)]) for old, new in (
            (self.ids, ids), (self.begin, begin), (self.count, count)))

    def words(self, text: str) -> list[str]:
        """The words of a text in lower case.  An added token stands by itself, marked by a space."""
        if self.cut and "<" in text:
            parts = self.cut.split(text)
            return [w for k, part in enumerate(parts) for w in ([f"{part} "] if k % 2 else self._plain_words(part))]
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if not text.isascii():
            if not all(map(_assigned, set(text))):
                byte = byte_characters()
                found = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))
                return [bytes(byte[c] for c in word).decode() for word, _ in found]
            # Capital sigma has one small form here, wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.find(text.lower())

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self._forget()
        words = [self.words(text) for text in texts]
        new = list(set().union(*words).difference(self.known))
        if new:
            self._remember(new, *self.encode_words(new))
        out = []
        for found in words:
            at = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
            count = self.count[at]
            shift = self.begin[at] - (np.cumsum(count) - count)
            out.append(self.ids[np.repeat(shift, count) + np.arange(count.sum())])
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Guess, check all borders, and merge the words whose guess fails."""
        raw = [w.encode() for w in words]
        size = np.array([len(r) for r in raw], np.int64)
        end = np.cumsum(size)
        wrong = size > LONG_WORD
        ids, count = self.prefixes.longest(np.frombuffer(b"".join(raw), np.uint8), np.where(wrong, end, end - size), end)
        owner = np.repeat(np.arange(len(words)), count)
        border = np.flatnonzero(owner[1:] == owner[:-1])
        wrong[owner[~self.merges.sound[ids]]] = True
        pairs, which = np.unique(ids[border] * self.merges.size + ids[border + 1], return_inverse=True)
        wrong[owner[border[~self.merges.hold(pairs // self.merges.size, pairs % self.merges.size)[which]]]] = True
        if not wrong.any():
            return ids, count
        failed = np.flatnonzero(wrong).tolist()
        bytewise = [[*map(self.inner.__getitem__, raw[k][:-1]), self.last[raw[k][-1]]] for k in failed]
        merged = self.merges.merge_all(bytewise)
        guessed = ids[~wrong[owner]]
        count[failed] = [len(m) for m in merged]
        mended = np.repeat(wrong, count)
        ids = np.empty(len(mended), np.int64)
        ids[mended], ids[~mended] = np.concatenate(merged), guessed
        return ids, count


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as lines:
        return lines.read()


def encode_words(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``tokens`` (array of int), a row for each input
    row, whatever other columns there are.

    ``tokenizer`` is the path of a definition file for a BPE with word ends, read on the driver.  Texts
    are put in composed form (NFC) and lower case, and white space only divides words.  A null, empty
    or blank text has no tokens.  Added tokens of the definition are recognised in texts; none is
    put before or behind them."""
    encoder = WordEncoder(read_definition(tokenizer))  # each task gets a copy of its own

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1, TEXT_BYTES)):
            tokens = encoder([t or "" for t in batch.column(1).to_pylist()])
            borders = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(
                pa.array(borders), pa.array(np.concatenate(tokens).astype(np.int32)))], ["doc_id", "tokens"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id long, tokens array<int>"))


def decode_words(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The tokens of each row as text: ``doc_id``, ``tokens``, ``decoded``, the tokens as the definition
    writes them, joined by one space, and ``packed``, the tokens as little-endian unsigned 32-bit
    integers, as files of training tokens hold them.  Without tokens both are empty."""
    given = json.loads(read_definition(tokenizer))
    ids = given["model"]["vocab"] | {t["content"]: t["id"] for t in given["added_tokens"]}
    pieces = Pieces({number: token.encode() + b" " for token, number in ids.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _token_slices(whole)):
            joined = pieces.join(batch.column(1)).to_pylist()
            yield pa.record_batch([*batch.columns, pa.array([text[:-1].decode() for text in joined], pa.string()),
                                   _packed(batch.column(1))], ["doc_id", "tokens", "decoded", "packed"])

    return encoded.select("doc_id", "tokens").mapInArrow(
        decode, "doc_id long, tokens array<int>, decoded string, packed binary")


def _packed(ids: pa.ListArray) -> pa.Array:
    """The bytes of each list of ids, cut from those of the whole column."""
    values = pc.fill_null(ids.flatten(), 0).to_numpy().astype("<u4")
    borders = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [
        None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def _token_slices(batch: pa.RecordBatch, rows: int = 128) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))
