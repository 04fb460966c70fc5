"""Words of many texts at once: their places and 64-bit codes, as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters.  Texts arrive as Arrow
string columns, so words are found and coded on the column's own buffer, without a Python object
per word.  Codes depend only on a word's bytes: they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd multipliers of the polynomial codes (modulo 2**64) of words and of word sequences.
BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = 0xD6E8FEB86659FD93
SLICE_BYTES = 1 << 21
WHITE_SPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """``first[r]:first[r + 1]`` are the words of row ``r``; ``start`` and ``end`` are places in
    ``data``, the text bytes of all rows; ``row`` is each word's row and ``code`` its code."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray
    code: np.ndarray


def slices(batch: pa.RecordBatch, text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text (column number ``text``)
    each, so working memory follows the longest text rather than the batch."""
    begin = total = 0
    for i, size in enumerate(np.diff(_buffers(batch.column(text))[1]).tolist()):
        if total and total + size > most:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the row borders in them; a null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or borders[-1] == borders[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return (np.frombuffer(column.buffers()[2], np.uint8)[borders[0]:borders[-1]],
            borders - borders[0])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_STEP))
_INVERSE = pow(BYTE_STEP, -1, 1 << 64)


class _Powers(dict):
    """Known powers by their base.  Functions sent to tasks carry this module's globals along, so a
    copy starts empty."""

    def __reduce__(self) -> tuple:
        return _Powers, ()


_KNOWN_POWERS = _Powers()


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``; those a usual slice needs are kept between calls."""
    known = _KNOWN_POWERS.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if len(known) <= 2 * SLICE_BYTES:
            _KNOWN_POWERS[base] = known
    return known[:n]


def split_words(column: pa.Array, lower: bool = False, breaks: bytes = WHITE_SPACE) -> Words:
    """Find and code the words of a string column, divided by the ASCII characters in ``breaks``;
    ``lower`` first turns A-Z into a-z."""
    data, borders = _buffers(column)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    divides = np.zeros(256, bool)
    divides[list(breaks)] = True
    solid = ~divides[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    inner = borders[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, borders)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers(BYTE_STEP, len(data)), out=sums[1:])
    code = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])
    return Words(data, start, end, row, first, code)


def sequence_codes(code: np.ndarray, size: int, step: int = WORD_STEP) -> np.ndarray:
    """The code of each run of ``size`` consecutive words, by the run's first word."""
    n = max(0, len(code) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(step) + code[k:k + n]
    return mix(out)
