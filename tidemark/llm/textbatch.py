"""Whole texts of Arrow batches as byte arrays, and vectorised steps over them.

Operators that score text in Python see a column of texts as one UTF-8 byte
array plus the bounds of each text in it.  Words, lines and hashes are then
found for all texts of a block at once.  Blocks are small, so memory does not
depend on the batch size; a text longer than a block forms one of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 21

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space separates: all but space and 0x09-0x0D.
PRINTED = np.ones(256, dtype=bool)
PRINTED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of lower-cased words of digits, letters and non-ASCII characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Bytes that begin a code point.
FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = 4096) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) for runs of rows; a null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    stored = texts.buffers()[2]
    data = np.frombuffer(stored, np.uint8) if stored is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1
        high = min(max(high, low + 1), low + max_rows, len(texts))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses a text's bounds."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each pair of neighbouring bounds."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_FACTOR = 0x9E3779B97F4A7C15 | 1


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2**64, and of its inverse."""
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Hasher:
    """64-bit hashes of any byte ranges of one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = BLOCK_BYTES + 1
        while size < len(data) + 1:
            size *= 2
        up, self.down = _powers(size)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[ends] - self.prefix[starts]) * self.down[starts])


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring hashes; the last ``length - 1`` places have none."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        total = total * np.uint64(_FACTOR) + hashes[k : k + len(total)]
    return mixed(total)


def with_text_columns(
    documents: DataFrame,
    added: str,
    start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
    carry: Sequence[str] | None = None,
    inputs: Sequence[str] = ("text",),
) -> DataFrame:
    """``documents`` with the columns of DDL string ``added``, computed from ``inputs`` in Arrow batches.

    ``start`` runs once per task and returns the function that maps a batch to
    the added arrays.  ``carry`` names the columns to keep (all by default).  A
    kept column whose name, in any case, equals an added one is replaced.
    """
    fields = StructType.fromDDL(added)
    new = {f.name.lower() for f in fields}
    kept = [c for c in (documents.columns if carry is None else carry) if c.lower() not in new]
    read = documents.select(*[documents[c] for c in kept], *[documents[c].alias(f"__in_{i}") for i, c in enumerate(inputs) if c not in kept])
    names = [c if c in kept else f"__in_{i}" for i, c in enumerate(inputs)]
    out = StructType([*[read.schema[c] for c in kept], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            given = pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(n)) for n in names], names=list(inputs))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *compute(given)], names=out.names)

    return read.mapInArrow(run, out)
