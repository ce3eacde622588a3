"""Words, word n-grams and their hashes for whole Arrow batches at once.

Texts of a batch lie back to back in one byte buffer.  The functions here work
on that buffer with numpy, so a task handles millions of words without a Python
object for each.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text handled at once; the arrays made from it take some fifty times as much memory.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

BYTES = np.arange(256)
#: Bytes of words that are separated by ASCII white space.
SPACED = ~np.isin(BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Byte values with A-Z as a-z.
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. n-1`` modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x + np.uint64((seed * 2 + 1) * 0xD1342543DE82EF95 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``SLICE_BYTES`` of text each; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, stop - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets in them."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of several texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``r`` has the words
    ``bounds[r]`` up to ``bounds[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value of each word by text."""
        return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[self.bounds])


def split(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    first, last = inside[:-1].copy(), inside[1:].copy()
    first[offsets] = False  # a text's first byte follows no word
    last[offsets] = False
    starts = np.flatnonzero(inside[1:-1] & ~first[:-1])
    ends = np.flatnonzero(inside[1:-1] & ~last[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte range, independent of where it lies."""
    value = mixed(np.arange(256, dtype=np.uint64), seed + 101)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * powers(_BASE, len(data)), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts], seed)


def word_hashes(words: Words, lower: bool = False, seed: int = 0) -> np.ndarray:
    return range_hashes(LOWER[words.data] if lower else words.data, words.starts, words.ends, seed)


def gram_hashes(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A hash for the ``n`` words from each word on; the last ``n - 1`` words begin none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=total[1:])
    return mixed((total[n:] - total[:-n]) * powers(_BASE_INVERSE, len(hashes))[: len(total) - n], seed)


def gram_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions from which a whole ``n``-gram of one text runs."""
    fits = np.zeros(bounds[-1], bool)
    lengths = np.diff(bounds) - n + 1
    at = np.maximum(lengths, 0)
    edge = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(edge, bounds[:-1][at > 0], 1)
    np.add.at(edge, (bounds[:-1] + at)[at > 0], -1)
    fits[:] = np.cumsum(edge[:-1]) > 0
    return np.flatnonzero(fits)


def covered(n: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:-1]) > 0


def with_columns(
    df: DataFrame, text_col: str, fields: str, compute: Callable[[pa.Array], list], keep: list[str] | None = None
) -> DataFrame:
    """Columns computed from each text, beside the columns ``keep`` (default: all) of the same row.

    ``fields`` declares the new columns; existing ones with their names are
    replaced.  ``compute`` gets the texts of a slice and returns the arrays.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    text = f"{text_col}#"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *compute(batch.column(0))], [*kept, *new.names])

    rows = df.select(F.col(f"`{text_col}`").cast("string").alias(text), *[F.col(f"`{c}`") for c in kept])
    return rows.mapInArrow(run, StructType([*(df.schema[c] for c in kept), *new.fields]))
