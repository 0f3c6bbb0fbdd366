"""Word positions and 64-bit word hashes of whole Arrow text columns.

Everything is computed on the UTF-8 bytes of a column at once, so a task handles
millions of words without creating a Python object for any of them. Two equal
words have equal hashes in every task, session and machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2_000_000  # text handled at once; one longer text is a slice alone

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


@dataclass
class Words:
    """Words of a column in order: byte ranges, row numbers and hashes."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` bytes of every word."""
        return _between(self.sums, self.starts, np.minimum(self.ends, self.starts + length))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` text bytes, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, A-Z lower-cased, and the row offsets."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    content = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    return _LOWER[content], bounds - bounds[0]


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    values = np.full(1 << bits, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the items from each start to each end, from running sums."""
    back = _powers(_INVERSE, max(12, int(len(sums)).bit_length()))
    return mix((sums[ends] - sums[starts]) * back[starts])


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any range of ``codes`` follows."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    forward = _powers(_FACTOR, max(12, (len(codes) + 1).bit_length()))
    np.cumsum(codes * forward[:len(codes)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _between(sums, starts, ends)


def split_words(texts: pa.Array, letters_only: bool = False,
                word_bytes: np.ndarray | None = None) -> Words:
    """Words of every text: runs of non-space bytes, or of letters only.

    Space is the ASCII white space; A-Z counts as a-z; null counts as empty.
    ``word_bytes`` marks other bytes, of the 256, that words consist of.
    """
    content, offsets = utf8_bytes(texts)
    if word_bytes is None:
        word_bytes = _LETTER if letters_only else _NOT_SPACE
    inside = word_bytes[content]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    begins[first] = inside[first]
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = running_sums(_BYTE_CODES[content])
    rows = np.searchsorted(offsets[1:], starts, "right")
    return Words(starts, ends, rows, _between(sums, starts, ends), sums)


def add_results(documents: DataFrame, fields: str,
                function: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``documents`` with the columns that ``function`` derives from their texts.

    ``fields`` names the new columns with their types; a name that is taken gets
    underscores until it is free. Rows are neither moved nor matched by any key.
    """
    names = list(documents.columns)
    new = StructType.fromDDL(fields)
    for field in new.fields:
        while field.name in names:
            field.name += "_"
        names.append(field.name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *function(batch.column("text"))], names)

    return documents.mapInArrow(run, StructType(documents.schema.fields + new.fields))
