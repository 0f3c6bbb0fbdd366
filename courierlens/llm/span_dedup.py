"""Removal of passages that repeat across documents, by sliding sentence spans.

The shortest runs of sentences with ``SPAN_WORDS`` words that start at, and that end
with, each sentence are hashed, so every sentence of a passage of that many words lies
in a run within the passage. A shorter text is one run. A run that occurs more than once
in the corpus is kept where it comes first, by doc_id and place; sentences covered by any
of its other occurrences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.components import cut_lineage
from courierlens.llm.text import range_hashes, running_sums, split_words, text_slices, utf8_bytes

SPAN_WORDS = 20
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def sentence_spans(texts: pa.Array):
    """Spans of every text: rows, first and last sentence, hash; and all sentences.

    A sentence ends with ``.``, ``!``, ``?`` or a line break. The second result has
    the first word of each sentence, the third the first sentence of each row, and
    the fourth the words.
    """
    words = split_words(texts)
    content, _ = utf8_bytes(texts)
    count = len(words.starts)
    breaks = np.concatenate([[0], np.cumsum(content == 10)])
    new = np.ones(count, bool)
    new[1:] = (_ENDS[content[words.ends[:-1] - 1]] | (words.rows[1:] != words.rows[:-1])
               | (breaks[words.starts[1:]] > breaks[words.ends[:-1]]))
    first_words = np.append(np.flatnonzero(new), count)
    rows = words.rows[first_words[:-1]]
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    sentences = np.arange(len(rows))
    last = np.searchsorted(first_words, first_words[:-1] + SPAN_WORDS) - 1
    fits = last < bounds[rows + 1]
    back = np.searchsorted(first_words, first_words[1:] - SPAN_WORDS, "right") - 1
    ends = (back >= bounds[rows]) & (last[back] != sentences)  # others start a run as well
    short = np.flatnonzero((bounds[:-1] < bounds[1:])
                           & (first_words[bounds[1:]] - first_words[bounds[:-1]] < SPAN_WORDS))
    first = np.concatenate([sentences[fits], back[ends], bounds[short]])
    last = np.concatenate([last[fits], sentences[ends], bounds[short + 1] - 1])
    hashes = range_hashes(running_sums(words.hashes), first_words[first], first_words[last + 1])
    return (rows[first], first, last, hashes), first_words, bounds, words


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        (rows, first, last, hashes), _, bounds, _ = sentence_spans(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows)), pa.array(hashes.view(np.int64)),
             pa.array((first - bounds[rows]).astype(np.int32)),
             pa.array((last - first + 1).astype(np.int32))],
            ["doc_id", "span", "sentence", "sentences"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text", "sentences", "removed_sentences", "removed_words"]
    for batch in text_slices(batches):
        _, first_words, bounds, words = sentence_spans(batch.column("text"))
        offsets = utf8_bytes(batch.column("text"))[1]
        texts, totals, removed, lost = [], np.diff(bounds), [], []
        for row, (text, spans) in enumerate(zip(batch.column("text").to_pylist(),
                                                batch.column("spans").to_pylist(), strict=True)):
            gone = np.zeros(totals[row] + 1, np.int64)
            for span in spans or ():
                gone[span["sentence"]] += 1
                gone[span["sentence"] + span["sentences"]] -= 1
            gone = np.flatnonzero(np.cumsum(gone)) + bounds[row]
            removed.append(len(gone))
            lost.append(int(np.sum(first_words[gone + 1] - first_words[gone])))
            if len(gone):
                data, kept, at = text.encode(), [], 0
                ends = np.append(words.starts, offsets[-1])[first_words[gone + 1]]
                for start, end in zip(words.starts[first_words[gone]] - offsets[row],
                                      np.minimum(ends, offsets[row + 1]) - offsets[row],
                                      strict=True):
                    kept.append(data[at:start])
                    at = end
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals.astype(np.int64)),
             pa.array(removed, pa.int64()), pa.array(lost, pa.int64())], names)


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, text, sentences, removed_sentences, removed_words`` per document.

    ``text`` is what remains; documents without a repeated passage keep theirs byte
    for byte, and a full copy of an earlier document is left empty. White space and
    the case of A-Z do not matter for equality. Null text stays null. Rows without a
    doc_id take no part and stay as they are. Rows that repeat a doc_id count as the
    same document.
    """
    texts = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = texts.where("doc_id is not null").mapInArrow(
        _spans, f"doc_id {kind}, span long, sentence int, sentences int")
    # Written first, so that Spark can split the join where one span is very common.
    repeated = cut_lineage(
        spans.groupBy("span")
                .agg(F.count("*").alias("times"),
                     F.min(F.struct("doc_id", "sentence")).alias("first"))
                .where("times > 1").select("span", "first"))
    later = (spans.join(repeated, "span")
             .where(F.struct("doc_id", "sentence") != F.col("first"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("sentence", "sentences"))
                                    .alias("spans")))
    return texts.join(later, "doc_id", "left").mapInArrow(
        _removed, f"doc_id {kind}, text string, sentences long, removed_sentences long,"
        " removed_words long")
