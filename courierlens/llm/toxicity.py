"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is looked up by the hash of the word and of its first bytes: how
much more often toxic than clean training documents hold it. Filters over one, two
and three words in a row respond to these embeddings, the strongest response of
each filter in a document is pooled, and a logistic layer turns them into a score.
The threshold is set for each language, told from common function words in the
text, so that a score of 0.5 splits best in all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.text import add_results, split_words, text_slices

TRAIN_ROWS = 6_000  # most labelled documents that the classifier is fitted on
WORD_SLOTS = 1 << 18
PREFIX_SLOTS = 1 << 16
SLOTS = WORD_SLOTS + PREFIX_SLOTS
PREFIX_BYTES = 6
WIDTHS = (1, 2, 3)
FILTERS = 8
FIT_BYTES = 250_000  # text that is turned into words at once while fitting
FOLDS = 5
EPOCHS = 12

# Common function words by language.
FUNCTION_WORDS = {
    "en": "the and of to in is that for with this",
    "de": "der die das und ist nicht von mit zu ein",
    "fr": "le les des et est que qui pour dans une",
    "es": "el los las y es en por con una del",
}


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, slots and language marks of all words; word slots come first."""
    words = split_words(texts, letters_only=True)
    own = (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int32)
    prefix = (words.prefix_hashes(PREFIX_BYTES) % np.uint64(PREFIX_SLOTS)).astype(np.int32)
    return words.rows, np.stack([own, prefix + WORD_SLOTS], axis=1), words.hashes


def _languages(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Number of the language with the most function words in each text; 0 if none."""
    votes = np.zeros((len(FUNCTION_WORDS) + 1, count))
    votes[0] = 0.5
    for number, words in enumerate(FUNCTION_WORDS.values(), 1):
        marks = split_words(pa.array(words.split())).hashes
        votes[number] = np.bincount(rows[np.isin(hashes, marks)], minlength=count)
    return votes.argmax(axis=0)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray

    def pooled(self, values: np.ndarray, rows: np.ndarray, count: int):
        """Strongest response of every filter in each text, and where it is.

        A response below zero counts as none, as do texts shorter than the filter.
        """
        best = np.zeros((count, len(WIDTHS) * FILTERS), np.float32)
        places = np.full(best.shape, -1)
        for number, width in enumerate(WIDTHS):
            if len(values) < width:
                continue
            size = len(values) - width + 1
            response = np.tile(self.biases[number], (size, 1))
            for step in range(width):
                response += values[step:step + size] @ self.filters[number][step]
            response[rows[:size] != rows[width - 1:]] = 0
            np.maximum(response, 0, out=response)
            starts = np.flatnonzero(np.diff(rows[:size], prepend=-1))
            own = slice(number * FILTERS, (number + 1) * FILTERS)
            best[rows[starts], own] = np.maximum.reduceat(response, starts)
            if count <= 512:
                for start, end in zip(starts, [*starts[1:], size], strict=True):
                    places[rows[start], own] = start + response[start:end].argmax(axis=0)
        return best, places

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, slots, hashes = _slots(texts)
        best, _ = self.pooled(self.embeddings[slots], rows, len(texts))
        languages = _languages(rows, hashes, len(texts))
        return 1 / (1 + np.exp(-(best @ self.weights + self.bias - self.thresholds[languages])))


def _embed(rows: np.ndarray, slots: np.ndarray, toxic: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Log ratio of the shares of toxic and clean documents in ``used`` with each slot.

    ``rows`` and ``slots`` hold each pair once. Slots with few documents are drawn
    towards zero.
    """
    table = [np.bincount(slots[(used & (toxic == label))[rows]],
                         minlength=SLOTS) for label in (1, 0)]
    share = [(n + 0.5) / (np.sum(used & (toxic == label)) + 1.0)
             for n, label in zip(table, (1, 0), strict=True)]
    seen = table[0] + table[1]
    return (np.log(share[0] / share[1]) * seen / (seen + 4.0)).astype(np.float32)


def fit(texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit the classifier. Without both labels every text scores the share of label 1.

    While filters are trained, a document's words are embedded by counts from other
    documents only, so that rare words don't give its own label away.
    """
    generator = np.random.default_rng(seed)
    parts, first = [], 0
    for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], limit=FIT_BYTES):
        own_rows, own_slots, hashes = _slots(part.column("text"))
        pairs = np.divmod(np.unique(own_rows[:, None] * SLOTS + own_slots), SLOTS)
        parts.append(((own_rows + first).astype(np.int32), own_slots,
                      (pairs[0] + first).astype(np.int32), pairs[1].astype(np.int32),
                      _languages(own_rows, hashes, part.num_rows)))
        first += part.num_rows
    none = np.zeros(0, np.int32)
    rows, slots, *pairs, languages = (np.concatenate(column) for column in zip(
        (none, np.zeros((0, 2), np.int32), none, none, none), *parts, strict=True))
    del parts
    count, toxic = len(texts), np.asarray(toxic, np.int64)
    start = [generator.normal(0.3, 0.2, (width, 2, FILTERS)).astype(np.float32)
             for width in WIDTHS]
    model = ToxicityModel(
        np.zeros(SLOTS, np.float32), start,
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), 0.0,
        np.zeros(len(FUNCTION_WORDS) + 1))
    if not 0 < toxic.sum() < count:
        share = (toxic.sum() + 0.5) / (count + 1)
        model.bias = float(np.log(share / (1 - share)))
        return model
    folds = generator.permutation(count) % FOLDS
    values = np.zeros(slots.shape, np.float32)
    for fold in range(FOLDS):
        own = folds[rows] == fold
        values[own] = _embed(*pairs, toxic, folds != fold)[slots[own]]

    bounds = np.searchsorted(rows, np.arange(count + 1))
    parameters = [*model.filters, *model.biases, model.weights, np.zeros(1, np.float32)]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    step = 0
    for _ in range(max(EPOCHS, 2000 * EPOCHS // count)):
        order = generator.permutation(count)
        for first in range(0, count, 128):
            chosen = order[first:first + 128]
            spans = [np.arange(bounds[i], bounds[i + 1]) for i in chosen]
            own = values[np.concatenate(spans)]
            owners = np.repeat(np.arange(len(chosen)), [len(s) for s in spans])
            best, places = model.pooled(own, owners, len(chosen))
            chance = 1 / (1 + np.exp(-(best @ model.weights + parameters[-1][0])))
            error = ((chance - toxic[chosen]) * balance[chosen] / len(chosen)).astype(np.float32)
            gradients = [np.zeros_like(p) for p in parameters]
            gradients[-2], gradients[-1] = best.T @ error, np.array([error.sum()])
            back = error[:, None] * model.weights * (best > 0)
            for number, width in enumerate(WIDTHS):
                for column in range(FILTERS):
                    at = number * FILTERS + column
                    active = back[:, at] != 0
                    spots, pull = places[active, at], back[active, at]
                    gradients[len(WIDTHS) + number][column] = pull.sum()
                    for offset in range(width):
                        gradients[number][offset, :, column] = pull @ own[spots + offset]
            step += 1
            for value, gradient, mean, square in zip(parameters, gradients, means, squares,
                                                     strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                value -= (0.01 * mean / (1 - 0.9 ** step)
                          / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6))
    model.bias = float(parameters[-1][0])

    logits = np.concatenate([
        model.pooled(values[bounds[i]:bounds[i + 1]], np.zeros(bounds[i + 1] - bounds[i], int),
                     1)[0] @ model.weights for i in range(count)]) + model.bias
    overall = _threshold(logits, toxic)
    for number in range(len(model.thresholds)):
        own = languages == number
        weight = min(1.0, toxic[own].sum() / 30)
        best = _threshold(logits[own], toxic[own]) if weight else 0.0
        model.thresholds[number] = weight * best + (1 - weight) * overall
    model.embeddings = _embed(*pairs, toxic, np.ones(count, bool))
    return model


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """Middle of the gap in ``logits`` that gives the best F1."""
    order = np.argsort(-logits)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + toxic.sum())
    best = int(np.argmax(f1))
    following = order[min(best + 1, len(order) - 1)]
    return float((logits[order[best]] + logits[following]) / 2)


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS,
                   ) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other rows are ignored).
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .orderBy("doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
              .toArrow().combine_chunks())
    if not sample.num_rows:
        return fit(pa.array([], pa.string()), np.zeros(0, int))
    return fit(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored, from their words alone. Null and empty texts have no
    words and score what the model gives without any. Rows keep all their columns.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        scores = shared.value.score(texts).astype(float)
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return add_results(documents, "score double, predicted int", score)
