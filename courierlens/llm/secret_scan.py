"""Secrets in texts: fixed patterns, and formats learned by grammar inference.

Credentials that the patterns find teach a probabilistic automaton: their character
classes form a prefix tree, and states whose continuations are statistically alike
are merged. All other strings that could be credentials are then scored by how much
likelier the automaton makes them than ordinary words do.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.llm.text import add_results, text_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
LEAST_VALUE = 6

CREDENTIALS = 600  # most labelled credentials that the automaton is learned from
LONGEST_LEARNED = 200  # characters; longer ones are scored but not learned from
CONFIDENCE = 0.05  # of the test that keeps two states apart
LEAST_GAIN = 0.5  # natural log of likelihood gained per character

# Character classes and their sizes.
CLASSES = {"0123456789": "d", "abcdef": "a", "ghijklmnopqrstuvwxyz": "g",
           "ABCDEF": "A", "GHIJKLMNOPQRSTUVWXYZ": "G", "+/_.=-": "s"}
_CLASS = {char: name for chars, name in CLASSES.items() for char in chars}
_SIZE = {name: len(chars) for chars, name in CLASSES.items()}
_END = "$"


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every pattern match, in code points."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text)
             if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return found


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        values = set()
        for text in batch.column("text").to_pylist():
            for start, kind, end in pattern_spans(text or ""):
                value = text[start:end]
                values.add(ASSIGN.fullmatch(value)[2] if kind == "assign" else value)
        yield pa.RecordBatch.from_arrays([pa.array(sorted(values), pa.string())], ["value"])


def _characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the task's texts have each character that credentials consist of."""
    totals = np.zeros(256, np.int64)
    for batch in text_slices(batches):
        content = "".join(text or "" for text in batch.column("text").to_pylist()).encode()
        totals += np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(_CLASS)), pa.array([int(totals[ord(char)]) for char in _CLASS], pa.int64())],
        ["char", "times"])


@dataclass
class FormatAutomaton:
    """States with log probabilities of the next character class, or of the end."""

    moves: list[dict[str, int]]
    chances: list[dict[str, float]]
    plain: dict[str, float]  # log chance of each character in ordinary words

    def gain(self, value: str) -> float:
        """Log likelihood that the format gains over ordinary words, per character."""
        state, total = 0, 0.0
        for char in value:
            kind = _CLASS[char]
            if kind not in self.moves[state]:
                return -math.inf
            total += self.chances[state][kind] - math.log(_SIZE[kind]) - self.plain[char]
            state = self.moves[state][kind]
        return total / max(1, len(value))


def learn_formats(credentials: list[str],
                  words: Iterable[str] | dict[str, int]) -> FormatAutomaton | None:
    """Merge compatible states of the credentials' prefix tree (ALERGIA).

    ``words`` are ordinary words for the comparison, or how often each word or single
    character occurs. None without credentials.
    """
    if not credentials:
        return None
    counts: list[dict[str, int]] = [{}]
    moves: list[dict[str, int]] = [{}]
    for value in credentials:
        state = 0
        for kind in [_CLASS[char] for char in value]:
            counts[state][kind] = counts[state].get(kind, 0) + 1
            if kind not in moves[state]:
                moves[state][kind] = len(moves)
                moves.append({})
                counts.append({})
            state = moves[state][kind]
        counts[state][_END] = counts[state].get(_END, 0) + 1

    spread = math.sqrt(0.5 * math.log(2 / CONFIDENCE))

    def alike(one: int, two: int) -> bool:
        pairs = [(one, two)]
        while pairs:
            one, two = pairs.pop()
            n, m = sum(counts[one].values()), sum(counts[two].values())
            bound = spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for kind in counts[one].keys() | counts[two].keys():
                if abs(counts[one].get(kind, 0) / n - counts[two].get(kind, 0) / m) > bound:
                    return False
            pairs += [(moves[one][kind], moves[two][kind])
                      for kind in moves[one].keys() & moves[two].keys()]
        return True

    def fold(into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            for kind, number in counts[tree].items():
                counts[into][kind] = counts[into].get(kind, 0) + number
            for kind, target in moves[tree].items():
                if kind in moves[into]:
                    pairs.append((moves[into][kind], target))
                else:
                    moves[into][kind] = target

    settled = [0]
    while True:
        border = [(sum(counts[target].values()), -state, kind, target)
                  for state in settled for kind, target in moves[state].items()
                  if target not in settled]
        if not border:
            break
        _, state, kind, target = max(border)
        match = next((other for other in settled if alike(other, target)), None)
        if match is None:
            settled.append(target)
        else:
            moves[-state][kind] = match
            fold(match, target)

    number = {state: place for place, state in enumerate(settled)}
    totals = {state: sum(counts[state].values()) for state in settled}
    letters = dict.fromkeys(_CLASS, 1.0)
    for word, times in Counter(words).items():
        for char in word:
            if char in letters:
                letters[char] += times
    size = sum(letters.values())
    return FormatAutomaton(
        [{kind: number[target] for kind, target in moves[state].items()} for state in settled],
        [{kind: math.log(n / totals[state]) for kind, n in counts[state].items()}
         for state in settled],
        {char: math.log(n / size) for char, n in letters.items()})


def train_formats(documents: DataFrame) -> FormatAutomaton | None:
    """Learn credential formats from what the patterns find in all documents.

    Of the different credentials, ``CREDENTIALS`` are chosen by hash. How common each
    character is in ordinary words is counted over all texts.
    """
    found = (documents.select("text").mapInArrow(_values, "value string").distinct()
             .where(F.length("value") <= LONGEST_LEARNED)
             .orderBy(F.xxhash64("value"), "value").limit(CREDENTIALS).collect())
    if not found:
        return None
    characters = (documents.select("text").mapInArrow(_characters, "char string, times long")
                  .groupBy("char").agg(F.sum("times").alias("times")).collect())
    return learn_formats([row.value for row in found],
                         {row.char: row.times for row in characters})


def all_spans(text: str, automaton: FormatAutomaton | None) -> list[tuple[int, str, int]]:
    """Pattern matches and the strings that fit a learned format, in text order.

    A learned span overlaps no pattern match, and has both letters and digits.
    """
    found = pattern_spans(text)
    if automaton is not None:
        taken = [(start, end) for start, _, end in found]
        for match in CANDIDATE.finditer(text):
            value = match[0]
            if (value.isalpha() or not any(map(str.isdigit, value))
                    or not any(map(str.isalpha, value))
                    or any(start < match.end() and match.start() < end for start, end in taken)):
                continue
            if automaton.gain(value) >= LEAST_GAIN:
                found.append((match.start(), "learned", match.end()))
    kinds = ("assign", "access", "hex", "learned")
    return sorted(found, key=lambda span: (span[0], kinds.index(span[1])))


def scan_secrets(documents: DataFrame, automaton: FormatAutomaton | None,
                 replacement: str = "[REDACTED]") -> DataFrame:
    """``documents`` with ``secrets`` and ``redacted_text``.

    ``secrets`` lists (kind, start, end) in code points, end exclusive: ``assign`` is
    a value given to a credential's name, ``access`` an access key id, ``hex`` a long
    hexadecimal string, ``learned`` another string in a credential's format.
    ``redacted_text`` has each secret replaced, and equals the text if there is none.
    Null text counts as empty and stays null. Rows keep all their columns.
    """
    shared = documents.sparkSession.sparkContext.broadcast(automaton)

    def scan(texts: pa.Array) -> list[pa.Array]:
        spans, redacted = [], []
        for text in texts.to_pylist():
            found = all_spans(text, shared.value) if text else []
            spans.append([{"kind": kind, "start": start, "end": end}
                          for start, kind, end in found])
            if found:
                parts, at = [], 0
                for start, _, end in found:
                    if start >= at:
                        parts += [text[at:start], replacement]
                    at = max(at, end)
                text = "".join([*parts, text[at:]])
            redacted.append(text)
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
        return [pa.array(spans, kind), pa.array(redacted, pa.string())]

    return add_results(documents, "secrets array<struct<kind: string, start: bigint, end: bigint>>,"
                       " redacted_text string", scan)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
