"""Phrases whose words keep company: counted by dynamic itemset counting, then scored.

The texts are dealt into shards that are scanned in a cycle. Words are counted from the
first scan on. A longer phrase is counted once both phrases that it has without its last
and without its first word have reached the threshold, while those may still be being
counted, and until it has seen every shard once. So the scans of different lengths
overlap, and every count is exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.llm.components import used_slots
from courierlens.llm.text import (mix, range_hashes, running_sums, split_words, text_slices,
                                  utf8_bytes)
from courierlens.session import shared_dir

LEAST_COUNT = 30
LONGEST = 4  # words
SHARDS = 2
SLOTS = 1 << 24  # by hash, to tell whether the parts of a phrase are frequent
NEVER = 255
WITHIN_LONGER = 80  # percent of a phrase's occurrences that make it part of a longer one
SCORE_SCALE = 2_000_000

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_WORD = ~_BREAK
_WORD[[*b"\t "]] = False


class PhraseSlice:
    """The words of some texts and the keys of the phrases that they form."""

    def __init__(self, batch: pa.RecordBatch):
        texts = batch.column("text")
        self.content, _ = utf8_bytes(texts)
        self.words = split_words(texts, word_bytes=_WORD)
        self.sums = running_sums(self.words.hashes)
        breaks = np.cumsum(_BREAK[self.content], dtype=np.int32)[self.words.starts]
        rows = self.words.rows
        self.joined = (rows[1:] == rows[:-1]) & (breaks[1:] == breaks[:-1])
        langs = pc.dictionary_encode(batch.column("lang"))
        self.lang_names = langs.dictionary
        self.langs = langs.indices.to_numpy(zero_copy_only=False)[rows]
        self.salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest())
                               for name in langs.dictionary.to_pylist()], np.uint64)

    def lengths(self, reached: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray,
                                                             np.ndarray]]:
        """For each number of words: the first words of all phrases whose parts have been
        frequent, their keys, and the step from which they are counted."""
        first = np.arange(len(self.words.starts))
        since = np.zeros(len(first), np.uint8)
        for words in range(1, LONGEST + 1):
            keys = mix(range_hashes(self.sums, first, first + words)
                       + self.salts[self.langs[first]])
            yield words, first, keys, since
            own = np.full(len(self.words.starts) + 1, NEVER, np.uint8)
            # a slot may have been reached by another phrase, before this one was counted
            own[first] = np.maximum(since, reached[slot_of(keys, len(reached))])
            first = first[first + words < len(self.words.starts)]
            since = np.maximum(own[first], own[first + 1])
            going = (since < NEVER) & self.joined[first + words - 1]
            first, since = first[going], since[going]


def slot_of(keys: np.ndarray, slots: int) -> np.ndarray:
    return (keys & np.uint64(slots - 1)).astype(np.int64)


def _count(reached, step: int, shards: int):
    """Counts, from one shard, of the phrases that are being counted at this step.

    ``tag`` is 8 times the step from which a phrase is counted, plus its number of words.
    """
    def rows(keys, words, since, times) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array((since * 8.0 + words).astype(np.int16)),
             pa.array(times, pa.int64())], ["key", "tag", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            part = PhraseSlice(batch)
            if step < shards:
                times = np.bincount(part.langs, minlength=len(part.salts))
                yield rows(mix(part.salts), 0, np.zeros(len(times)), times)
            for words, _, keys, since in part.lengths(reached.value):
                now = (since <= step) & (since.astype(np.int64) + shards > step)
                found, places, times = np.unique(keys[now], return_index=True,
                                                 return_counts=True)
                yield rows(found, words, since[now][places], times)
    return count


def _spell(frequent, wanted):
    """The phrases that are likely to be wanted, as texts; once for each task."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in text_slices(batches):
            part = PhraseSlice(batch)
            new = [mix(part.salts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[0].view(np.int64)), part.lang_names,
                 pa.array([""] * len(part.salts), pa.string())], ["key", "lang", "phrase"])
            for words, first, keys, _ in part.lengths(frequent.value):
                likely = wanted.value[slot_of(keys, len(wanted.value))]
                found, places = np.unique(keys[likely], return_index=True)
                fresh = ~np.isin(found, seen, assume_unique=True)
                found, first = found[fresh], first[likely][places[fresh]]
                new.append(found)
                starts = part.words.starts[first].tolist()
                ends = part.words.ends[first + words - 1].tolist()
                phrases = [b" ".join(part.content[start:end].tobytes().split())
                           for start, end in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)),
                     part.lang_names.take(pa.array(part.langs[first])),
                     pa.array(phrases, pa.binary()).cast(pa.string())], ["key", "lang", "phrase"])
            seen = np.concatenate([seen, *new])
    return spell


def count_phrases(documents: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS,
                  slots: int = SLOTS) -> DataFrame:
    """``lang, phrase, words, n``: all phrases of up to four words that occur ``least``
    times or more in a language, with their exact number of occurrences.

    A-Z counts as a-z. A phrase lies between two of the marks ``.,;:!?`` or line breaks,
    and its words are parted by spaces or tabs. Null text is empty, null ``lang`` is
    ``und``. An empty phrase of no words stands for all words of a language. Repeated rows
    count again. ``slots``, a power of two, bounds what each task holds in memory; when there
    are more frequent phrases than slots, more phrases are counted in vain, none is missed.
    """
    spark = documents.sparkSession
    folder = f"{shared_dir(spark)}/phrases-{uuid.uuid4().hex}"
    (documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text",
                      (F.monotonically_increasing_id() % shards).alias("shard"))
     .write.partitionBy("shard").parquet(f"{folder}/texts"))
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")

    reached = np.full(slots, NEVER, np.uint8)
    step, last, counts = 0, 0, None
    while step < last + shards:
        shared = spark.sparkContext.broadcast(reached)
        found = (texts.where(F.col("shard") == step % shards).select("lang", "text")
                 .mapInArrow(_count(shared, step, shards), "key long, tag short, n long"))
        if counts is not None:
            found = found.union(counts)
        path = f"{folder}/counts/{step}"
        (found.groupBy("key").agg(F.min("tag").alias("tag"), F.sum("n").alias("n"))
         .where((F.col("n") >= least) | (F.floor(F.col("tag") / 8) + shards > step + 1))
         .write.parquet(path))
        counts = spark.read.schema("key long, tag short, n long").parquet(path)
        shared.unpersist()
        step += 1
        new = used_slots(counts.where((F.col("n") >= least) & (F.col("tag") % 8 < LONGEST)), slots)
        new &= reached == NEVER
        if new.any():
            reached[new] = last = step

    frequent = spark.sparkContext.broadcast(
        np.where(used_slots(counts, slots), 0, NEVER).astype(np.uint8))
    stored = "key long, tag short, n long, lang string, phrase string"
    left, paths = counts, [f"{folder}/phrases/{shard}" for shard in range(shards)]
    for shard, path in enumerate(paths):  # the first shard has nearly all frequent phrases
        wanted = spark.sparkContext.broadcast(used_slots(left, slots))
        spelled = (texts.where(F.col("shard") == shard).select("lang", "text")
                   .mapInArrow(_spell(frequent, wanted), "key long, lang string, phrase string")
                   .groupBy("key")
                   .agg(F.first("lang").alias("lang"), F.first("phrase").alias("phrase")))
        left.join(spelled, "key").write.parquet(path)
        left = left.join(spark.read.schema(stored).parquet(path).select("key"), "key", "left_anti")
    return spark.read.schema(stored).parquet(*paths).select(
        "lang", "phrase", (F.col("tag") % 8).cast("int").alias("words"), "n")


def score_phrases(counts: DataFrame, most: int) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best phrases of two words
    and more in each language, from the result of ``count_phrases``.

    ``n`` is the number of all words of the language. A phrase is cut in two where its
    words cling least: the score is 2,000,000 a / (l + r), rounded down, for its count
    ``a`` and those of the two parts, at the cut with the lowest score, of equal ones the
    first. A phrase is dropped if one longer phrase that holds it has at least 80 % of its
    count. The best have the highest score, then the highest count, then come first in
    byte order.
    """
    def part(first, size):
        return F.array_join(F.slice("split", first, size), " ")

    cut = F.col("cut")
    long = counts.where("words > 1").withColumn("split", F.split("phrase", " "))
    halves = (long.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
              .select("lang", "phrase", "cut", F.col("n").alias("a"),
                      F.posexplode(F.array(part(F.lit(1), cut), part(
                          cut + 1, F.col("words") - cut))).alias("side", "part")))
    known = counts.select("lang", F.col("phrase").alias("part"), "n")
    scored = (halves.join(known, ["lang", "part"])
              .groupBy("lang", "phrase", "cut", "a")
              .agg(F.sum(F.when(F.col("side") == 0, F.col("n"))).alias("l"),
                   F.sum(F.when(F.col("side") == 1, F.col("n"))).alias("r"))
              .withColumn("score", F.expr(f"(cast(a as decimal(20)) * {SCORE_SCALE}) div "
                                          "(cast(l as decimal(20)) + r)"))
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))

    held = (long.where("words > 2")
            .withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
            .withColumn("first", F.explode(F.expr("sequence(1, words - size + 1)")))
            .select("lang", part(F.col("first"), F.col("size")).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    free = (scored.join(held, ["lang", "phrase"], "left")
            .where(f"longer is null or cast(longer as decimal(20)) * 100 "
                   f"< cast(a as decimal(20)) * {WITHIN_LONGER}"))
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(counts.where("words = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                    "worst.l", "worst.r", "n", "worst.score"))
