"""Packing token sequences into fixed windows by minimum bin slack.

Documents are tokenized and cut into full windows and a rest. Rests are packed
pool by pool: a subset-sum over the lengths in the pool finds the multiset whose
sum comes closest to the window, and the same multiset is used as often as its
lengths last. What slack remains is closed by cutting one more piece to fit.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from courierlens.llm.text import text_slices

WINDOW = 1024
POOL_BYTES = 4_000_000  # text whose rests are packed together
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(tokenizer_file: str):
    """The byte-level BPE of a tokenizer's JSON file, as a tiktoken encoding.

    Byte-level BPE numbers its tokens in the order of the merges, which is all that
    tiktoken needs; it gives the same ids several times faster. Added tokens such as
    ``<|endoftext|>`` keep their own ids wherever a text holds them.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = json.load(file)
    added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    letters = {chr(byte): byte for byte in printable}
    letters |= {chr(256 + place): byte for place, byte in enumerate(others)}
    ranks = {bytes(letters[x] for x in token): rank for token, rank in tokenizer["model"]["vocab"].items()
             if all(x in letters for x in token) and token not in added}
    return tiktoken.Encoding(os.path.basename(tokenizer_file), pat_str=_SPLIT,
                             mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _load_tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def encode(text: str, tokenizer_file: str) -> list[int]:
    """Token ids of a text.

    tiktoken gives up on very long runs of white space; such a text is left to the
    slower library that the file is made for.
    """
    try:
        return load_encoding(tokenizer_file).encode(text, allowed_special="all")
    except ValueError:
        return _load_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids


def closest_multiset(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` with the least slack.

    ``counts[n]`` pieces have length n. Bit s of a state is set if some pieces sum
    to s; longer lengths are added first, in powers of two of their count, and the
    best sum is traced back through the states.
    """
    mask = (1 << (capacity + 1)) - 1
    reached, steps = 1, []
    for length in np.flatnonzero(counts[:capacity + 1])[::-1].tolist():
        most, size = min(int(counts[length]), capacity // length), 1
        while most:
            number = min(size, most)
            steps.append((length, number, reached))
            reached |= (reached << (length * number)) & mask
            most -= number
            size *= 2
        if reached >> capacity & 1:
            break
    best, chosen = reached.bit_length() - 1, {}
    for length, number, before in reversed(steps):
        if not before >> best & 1:
            chosen[length] = chosen.get(length, 0) + number
            best -= length * number
    return chosen


def pack_rests(lengths: np.ndarray, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) that hold every item of ``lengths`` once.

    All sequences but the last few are full. Those together hold less than a window,
    and each has a power of two of tokens, which needs no padding.
    """
    piles: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]
    for item in np.argsort(lengths, kind="stable")[::-1].tolist():
        piles[int(lengths[item])].append((item, 0))
    counts = np.array([len(pile) for pile in piles])
    counts[0] = 0
    left = int(np.dot(counts, np.arange(window + 1)))
    sequences = []

    def fill(chosen: dict[int, int], capacity: int) -> None:
        nonlocal left
        sequence, free = [], capacity
        for length, number in chosen.items():
            for _ in range(number):
                sequence.append((*piles[length].pop(), length))
            counts[length] -= number
            free -= length * number
        if free:
            length = int(np.flatnonzero(counts)[0])
            item, start = piles[length].pop()
            counts[length] -= 1
            sequence.append((item, start, free))
            piles[length - free].append((item, start + free))
            counts[length - free] += 1
        left -= capacity
        sequences.append(sequence)

    while left:
        capacity = window if left >= window else 1 << (left.bit_length() - 1)
        chosen = closest_multiset(counts, capacity)
        times = 1
        if sum(length * number for length, number in chosen.items()) == capacity:
            times = min(int(counts[length]) // number for length, number in chosen.items())
        for _ in range(min(times, left // capacity)):
            fill(chosen, capacity)
    return sequences


def _pack(tokenizer_file: str, window: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in text_slices(batches, limit=POOL_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = [np.array([*encode(text, tokenizer_file), 0], "<u4")
                      for text in texts]
            sizes = np.array([len(ids) for ids in tokens])
            pieces = [(row, start, window, number + n, 0) for n, (row, start) in enumerate(
                (row, start) for row, size in enumerate(sizes.tolist())
                for start in range(0, size - window + 1, window))]
            number += len(pieces)
            rests = sizes % window
            for sequence in pack_rests(rests, window):
                offset = 0
                for row, start, length in sequence:
                    start += int(sizes[row] - rests[row])
                    pieces.append((row, start, length, number, offset))
                    offset += length
                number += 1
            row, start, length, sequence_id, offset = (
                np.array(column, np.int64) for column in zip(*pieces, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                 pa.array([tokens[r][s:s + n].tobytes() for r, s, n, _, _ in pieces], pa.binary()),
                 pa.array(sizes[row]), pa.array(sequence_id), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return pack


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``.

    A document is its token ids and then id 0; null text counts as empty. ``ids``
    holds a piece's ids as little-endian unsigned 32-bit numbers. Pieces with one
    ``sequence_id`` follow each other without gaps from offset 0. Each task packs
    the rows it reads, a few megabytes at a time, so nothing is shuffled. Repeated
    rows and null ids are packed like any other. ``tokenizer_file`` must be readable
    on every executor.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _pack(tokenizer_file, window),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, start long, length long,"
        " ids binary, doc_tokens long, sequence_id long, offset long")
