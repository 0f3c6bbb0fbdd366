"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts, up to ``ORDER`` bytes long, with counts of the
byte that follows, gathered over the whole corpus. It grows with the corpus, so it is
kept as a table: each group of contexts scores its own grams (a context and a next
byte), and documents look the scores up. A byte is predicted from the
longest context seen. If it is not known to follow there, the model pays for an
escape, leaves out the bytes it has ruled out, and tries the next shorter context.

A smoothed word-frequency score is given beside it as a base line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.llm.components import cut_lineage
from courierlens.llm.text import split_words, text_slices, utf8_bytes

ORDER = 5
SMOOTHING = 0.1
DISCOUNT = 0.3  # taken from the count of each known next byte and given to the escape
SHARED_BYTES = 2  # contexts that end in the same bytes are scored in one task
# Scores of words (first) and of grams that make up at least this share of all are
# looked up in the task, at most 1 / share of them; all others are joined.
FREQUENT = (1e-5, 2e-7)
MERGE_ROWS = 3_000_000  # counts that a task holds before it passes them on
_COUNTS = "kind byte, key long, seen long, n long"


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``ORDER`` bytes before it, and its row.

    The byte itself is the lowest of the number. A text ends with a zero byte, and
    zeros stand before its first byte.
    """
    content, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    data = np.zeros(len(content) + len(lengths), np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths + 1)
    data[np.arange(len(content)) + np.repeat(np.arange(len(lengths)), lengths)] = content
    starts = offsets[:-1] + np.arange(len(lengths))
    grams = data.copy()
    for distance in range(1, ORDER + 1):
        earlier = np.zeros_like(data)
        earlier[distance:] = data[:-distance]
        for place in range(distance):
            at = starts[lengths >= place] + place
            earlier[at] = 0
        grams |= earlier << (8 * distance)
    return grams, rows


def _counted(kind: int, keys: np.ndarray, seen: np.ndarray | None,
             learnt: np.ndarray) -> pa.RecordBatch:
    places, found = pd.factorize(keys)
    sums = [pa.array(np.bincount(places, weights, len(found)).astype(np.int64))
            for weights in (seen, learnt)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(found), kind, np.int8)), pa.array(found), *sums],
        ["kind", "key", "seen", "n"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words (kind 0) and grams (kind 1) occur, and how often to learn from.

    Counts are merged before they leave the task.
    """
    waiting: tuple[list, list] = ([], [])

    def merged(kind: int) -> pa.RecordBatch:
        columns = [np.concatenate([batch.column(name).to_numpy() for batch in waiting[kind]])
                   for name in ("key", "seen", "n")]
        waiting[kind].clear()
        return _counted(kind, *columns)

    for batch in text_slices(batches):
        texts = batch.column("text")
        learnt = batch.column("learnt").to_numpy(zero_copy_only=False).astype(float)
        words = split_words(texts)
        for kind, (keys, rows) in enumerate(
                ((words.hashes.view(np.int64), words.rows), byte_grams(texts))):
            waiting[kind].append(_counted(kind, keys, None, learnt[rows]))
            if sum(part.num_rows for part in waiting[kind]) > MERGE_ROWS:
                waiting[kind].append(merged(kind))
                if waiting[kind][0].num_rows > MERGE_ROWS / 2:
                    yield waiting[kind].pop()
    for kind in (0, 1):
        if waiting[kind]:
            yield merged(kind)


@dataclass
class Level:
    """Contexts of one length, each with the bytes that follow it, as sorted arrays."""

    edges: np.ndarray  # context and next byte
    counts: np.ndarray
    nodes: np.ndarray  # contexts
    totals: np.ndarray  # of a node: how often it was followed by any byte
    kinds: np.ndarray  # by how many different bytes
    ruled_out: np.ndarray  # count of the latter after the next shorter context


def deepen(trie: list[Level], grams: np.ndarray, counts: np.ndarray, depth: int) -> list[Level]:
    """``trie`` with further levels, counted from ``grams``, until it has ``depth``."""
    trie = list(trie)
    for order in range(len(trie), depth):
        edges, places = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        number = np.bincount(places, counts, len(edges))
        nodes, starts, kinds = np.unique(edges >> 8, return_index=True, return_counts=True)
        shorter = np.zeros(len(edges))
        if order and len(edges):
            shorter = trie[-1].counts[
                np.searchsorted(trie[-1].edges, edges & ((1 << 8 * order) - 1))]
        totals, ruled_out = (np.add.reduceat(x, starts) if len(edges) else np.zeros(0)
                             for x in (number, shorter))
        trie.append(Level(edges, number, nodes, totals, kinds.astype(float), ruled_out))
    return trie


def gram_log10(trie: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's last byte after the others."""
    result = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    out, out_kinds = np.zeros(len(grams)), np.zeros(len(grams))
    for order in range(len(trie) - 1, -1, -1):
        level = trie[order]
        edge = grams[open_] & ((1 << 8 * (order + 1)) - 1)
        node, known = _find(level.nodes, edge >> 8)
        if not known.any():
            continue
        at, seen = _find(level.edges, edge)
        here, node = open_[known], node[known]
        total = level.totals[node] - out[here]
        chance = np.where(seen[known], level.counts[at[known]] - DISCOUNT,
                          (level.kinds[node] - out_kinds[here]) * DISCOUNT)
        possible = total > 0
        result[here[possible]] += np.log10(chance[possible] / total[possible])
        out[here], out_kinds[here] = level.ruled_out[node], level.kinds[node]
        open_ = open_[~(known & seen)]
    result[open_] -= np.log10(np.maximum(256 - out_kinds[open_], 1))
    return result


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``values`` and whether they are there."""
    if not len(values):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    places = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return places, values[places] == wanted


def _score_grams(shallow: list[Level]):
    """Scores of all grams whose contexts end in the same ``SHARED_BYTES`` bytes.

    All longer contexts of these bytes are in the same group, and ``shallow`` has the
    shorter ones, so that each gram is scored by the counts of the whole corpus.
    """
    def score(group: pa.Table) -> pa.Table:
        grams, counts = group["key"].to_numpy(), group["n"].to_numpy().astype(float)
        learnt = counts > 0
        trie = deepen(shallow, grams[learnt], counts[learnt], ORDER + 1)
        return group.append_column("value", pa.array(gram_log10(trie, grams)))
    return score


def _score_documents(frequent):
    """Sums per text of what is ``frequent``, and the texts' other words and grams.

    The sums have kind 2 (words) and 3 (grams), and a key without meaning.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "kind", "key", "times", "n_known", "sum"]
        for batch in text_slices(batches):
            ids, count = batch.column("doc_id"), batch.num_rows
            words = split_words(batch.column("text"))
            for kind, (keys, rows) in enumerate(((words.hashes.view(np.int64), words.rows),
                                                 byte_grams(batch.column("text")))):
                held, learnt, values = frequent.value[kind]
                places, found = pd.factorize(keys)
                at, there = _find(held, found)
                value, known = np.zeros(len(found)), np.zeros(len(found))
                value[there], known[there] = values[at[there]], learnt[at[there]]
                there = there[places]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.full(count, kind + 2, np.int8)), pa.array(np.arange(count)),
                     *(pa.array(np.bincount(rows, weights, count).astype(np.int64))
                       for weights in (there, known[places])),
                     pa.array(np.bincount(rows, value[places], count).astype(float))], names)
                pairs, times = np.unique(rows[~there] * len(found) + places[~there],
                                         return_counts=True)
                size = max(1, len(found))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(pairs // size)),
                     pa.array(np.full(len(pairs), kind, np.int8)), pa.array(found[pairs % size]),
                     pa.array(times), pa.array(np.zeros(len(pairs), np.int64)),
                     pa.array(np.zeros(len(pairs)))], names)
    return score


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per document.

    The models learn from the documents where ``training`` is true, and score all.
    ``score`` is log10 of the probability of the whole text under the byte model, and
    ``base_score`` the sum of log10 of smoothed word frequencies. Tokens are the words
    between ASCII white space and one end per document; ``n_known`` of them occur in
    the training texts. A-Z counts as a-z, null text as empty. Rows that share a
    doc_id, or have none, are parts of one document: their figures add up. Without
    training rows every byte is as likely as any other.
    """
    spark = documents.sparkSession
    learnt = F.coalesce(training, F.lit(False))
    counts = cut_lineage(
        documents.select("text", learnt.alias("learnt")).mapInArrow(_gather, _COUNTS)
        .groupBy("kind", "key").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n")))
    texts = documents.where(learnt).count()
    totals = {row.kind: row for row in counts.groupBy("kind").agg(
        F.sum("seen").alias("seen"), F.sum("n").alias("n"),
        F.count_if(F.col("n") > 0).alias("kinds")).collect()}
    tokens = (totals[0].n if 0 in totals else 0) + texts
    kinds = (totals[0].kinds if 0 in totals else 0) + (texts > 0)

    def gain(count):
        return F.log10((count + SMOOTHING) / (tokens + SMOOTHING * (kinds + 1)))

    ends = (1 << 8 * SHARED_BYTES) - 1
    short = (counts.where("kind = 1 and n > 0")
             .groupBy(F.col("key").bitwiseAND(ends).alias("key")).agg(F.sum("n").alias("n"))
             .toPandas())
    shallow = deepen([], short.key.to_numpy(np.int64), short.n.to_numpy(float), SHARED_BYTES)
    scored = cut_lineage(
        counts.where("kind = 1").groupBy(F.shiftright("key", 8).bitwiseAND(ends))
        .applyInArrow(_score_grams(shallow), f"{_COUNTS}, value double")
        .union(counts.where("kind = 0").withColumn("value", gain(F.col("n")))))
    frequent = []
    for kind, share in enumerate(FREQUENT):
        least = max(1.0, share * totals[kind].seen) if kind in totals else 1.0
        found = scored.where((F.col("kind") == kind) & (F.col("seen") >= least)).select(
            "key", (F.col("n") > 0).cast("long").alias("learnt"), "value").toArrow()
        place = np.argsort(found["key"].to_numpy())
        frequent.append([found[name].to_numpy()[place] for name in found.column_names])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text").mapInArrow(
        _score_documents(spark.sparkContext.broadcast(frequent)),
        f"doc_id {id_type}, kind byte, key long, times long, n_known long, sum double")
    word, text_end = F.col("kind").isin(0, 2), F.count_if(F.col("kind") == 2)
    known = F.when(F.col("n") > 0, F.col("times")).otherwise(F.col("n_known"))
    score = F.coalesce(F.col("times") * F.col("value"), "sum")
    return (rows.join(scored.select("kind", "key", "n", "value"), ["kind", "key"], "left")
            .groupBy("doc_id").agg(
                (F.sum(F.when(word, F.col("times")).otherwise(0)) + text_end).alias("n_tokens"),
                (F.sum(F.when(word, known).otherwise(0))
                 + (text_end if texts else F.lit(0))).alias("n_known"),
                F.lit(tokens).cast("long").alias("train_tokens"),
                (F.sum(F.when(word, score).otherwise(0.0)) + text_end * gain(F.lit(texts)))
                .alias("base_score"),
                F.sum(F.when(word, 0.0).otherwise(score)).alias("score")))
