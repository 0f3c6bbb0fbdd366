"""Near-duplicate documents by Order MinHash and banded alignment.

Every text becomes a sequence of three-word shingles. A shingle that occurs again
carries the number of its occurrence, so a sketch sees repetition. Each sketch
samples the few shingles with the smallest hashes and keeps them in the order of
the text: texts agree on it only if they share shingles in the same order, as
copies with few edits do. Short texts have too few shingles to sample from, and are
also looked up with each word left out. Texts that agree on any sketch are aligned
word by word, and linked when the words they share in order are at least
``SIMILARITY`` of all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.components import connected_components, cut_lineage, used_slots
from courierlens.llm.text import mix, range_hashes, running_sums, split_words, text_slices

SHINGLE_WORDS = 3
SIMILARITY = 0.8
SKETCHES = 32
SKETCH_SHINGLES = 5
FEW_WORDS = range(4, 21)  # near copies of up to 17 words differ by one word at most
HUBS = 8  # members that a text of a large group is compared with first
FEW_OTHERS = 64  # texts that are compared one by one, without looking up shared shingles
GAP_WORDS = 4096  # words between shared shingles that are aligned at once
BLOCK_WORDS = 1_000_000  # words that one comparison holds in memory at most, twice
SLOTS = 1 << 24  # by hash of the doc_id, to tell which texts are compared

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
_OCCURRENCE = np.uint64(0xD6E8FEB86659FD93)


class TextSequence(NamedTuple):
    """Hashes of a text's words, and of its shingles, which all differ."""

    words: np.ndarray
    shingles: np.ndarray


def all_different(hashes: np.ndarray) -> np.ndarray:
    """The same hashes; those that occur again also carry the number of the occurrence."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return hashes
    place = np.arange(len(ranked))
    number = place - np.maximum.accumulate(np.where(new, place, 0))
    found = np.empty_like(hashes)
    found[order] = np.where(number, mix(ranked + number.astype(np.uint64) * _OCCURRENCE), ranked)
    return found


def text_sequences(texts: pa.Array) -> list[TextSequence]:
    """Word and shingle hashes of each text in order.

    A text of fewer words than a shingle is one shingle; an empty one has none.
    """
    words = split_words(texts)
    sums = running_sums(words.hashes)
    bounds = np.searchsorted(words.rows, np.arange(len(texts) + 1))
    sequences = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        own = words.hashes[first:last]
        if first == last:
            sequences.append(TextSequence(own, own))
            continue
        starts = np.arange(first, max(first + 1, last - SHINGLE_WORDS + 1))
        hashes = range_hashes(sums, starts, np.minimum(starts + SHINGLE_WORDS, last))
        sequences.append(TextSequence(own, all_different(hashes)))
    return sequences


def order_sketches(sequence: np.ndarray) -> np.ndarray:
    """One hash per sketch of the sampled shingles in text order."""
    ranks = sequence[None, :] * _SEEDS[:, None]
    ranks ^= ranks >> np.uint64(29)
    ranks *= np.uint64(0xBF58476D1CE4E5B9)
    if len(sequence) > SKETCH_SHINGLES:
        places = np.argpartition(ranks, SKETCH_SHINGLES, axis=1)[:, :SKETCH_SHINGLES]
        places.sort(axis=1)
    else:
        places = np.broadcast_to(np.arange(len(sequence)), (SKETCHES, len(sequence)))
    sketches = _SEEDS.copy()
    for column in range(places.shape[1]):
        sketches = mix(sketches + sequence[places[:, column]])
    return sketches


def short_keys(sequence: np.ndarray) -> np.ndarray:
    """Hashes of a short sequence of words and of all that lack one of them.

    Two sequences that differ by one word always share a hash.
    """
    places = np.arange(len(sequence))
    others = places[:-1] + (places[:-1] >= places[:, None])
    whole, less = _SEEDS[:1], np.repeat(_SEEDS[:1], len(sequence))
    for word in sequence:
        whole = mix(whole + word)
    for column in others.T:
        less = mix(less + sequence[column])
    return np.concatenate([whole, less])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sequences = text_sequences(batch.column("text"))
        content = [int(range_hashes(running_sums(words), np.array([0]), np.array([len(words)]))[0])
                   if len(words) else 0 for words, _ in sequences]
        sketches = [order_sketches(s.shingles).view(np.int64) if len(s.words)
                    else np.zeros(0, np.int64) for s in sequences]
        sketches = [np.union1d(own, short_keys(s.words).view(np.int64))
                    if len(s.words) in FEW_WORDS else own
                    for own, s in zip(sketches, sequences, strict=True)]
        lists = pa.ListArray.from_arrays(
            np.cumsum([0] + [len(s) for s in sketches]).astype(np.int32),
            pa.array(np.concatenate(sketches)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(content, np.uint64).view(np.int64)),
             pa.array([len(s.words) for s in sequences], pa.int64()), lists],
            ["doc_id", "content", "words", "sketches"])


def increasing(values: np.ndarray) -> np.ndarray:
    """Places of a longest increasing subsequence."""
    if np.all(values[1:] > values[:-1]):
        return np.arange(len(values))
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for place, value in enumerate(values.tolist()):
        at = bisect_left(tails, value)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1] = [value]
        ends[at:at + 1] = [place]
    chain, place = [], ends[-1]
    while place >= 0:
        chain.append(place)
        place = before[place]
    return np.array(chain[::-1])


def common_words(one: np.ndarray, two: np.ndarray) -> int:
    """Length of the longest common subsequence; long ones are aligned piece by piece.

    Bit n of ``free`` is off once a best alignment ends at word n of ``two``.
    """
    steps = -(-max(len(one), len(two)) // GAP_WORDS)
    if steps > 1:
        return sum(common_words(*pieces) for pieces in zip(
            np.array_split(one, steps), np.array_split(two, steps), strict=True))
    if not len(one) or not len(two):
        return 0
    places: dict[int, int] = {}
    for place, word in enumerate(two.tolist()):
        places[word] = places.get(word, 0) | 1 << place
    whole = free = (1 << len(two)) - 1
    for word in one.tolist():
        if word in places:
            hits = free & places[word]
            free = (free + hits | free - hits) & whole
    return len(two) - free.bit_count()


def aligned_similarity(one: TextSequence, two: TextSequence) -> float:
    """Words shared in the same order, as a share of all words of both.

    Shared shingles are aligned first, within the band of shifts that ``SIMILARITY``
    leaves room for, then the words between them. 0 if the lengths differ too much.
    """
    sizes = len(one.words), len(two.words)
    if min(sizes) < SIMILARITY * max(sizes):
        return 0.0
    _, left, right = np.intersect1d(one.shingles, two.shingles, assume_unique=True,
                                    return_indices=True)
    near = np.abs(left - right) <= (1 - SIMILARITY) * max(sizes) + 1
    order = np.argsort(left[near])
    left, right = left[near][order], right[near][order]
    # One edited word takes a few shingles, so near copies share half of them or more.
    if len(left) < min(len(one.shingles), len(two.shingles)) / 2 - SHINGLE_WORDS:
        return 0.0
    if len(right):
        chain = increasing(right)
        left, right = left[chain], right[chain]
    breaks = np.flatnonzero((np.diff(left) != 1) | (np.diff(right) != 1)) + 1
    common = at = to = 0
    for places in np.split(np.arange(len(left)), breaks):
        if not len(places):
            continue
        start, match = int(left[places[0]]), int(right[places[0]])
        size = min(len(places) + SHINGLE_WORDS - 1, sizes[0] - start)
        known = max(0, at - start, to - match)
        if known < size:
            common += common_words(one.words[at:start + known], two.words[to:match + known])
            common += size - known
            at, to = start + size, match + size
    common += common_words(one.words[at:], two.words[to:])
    return common / max(1, sum(sizes) - common)


def link_group(sequences: list[TextSequence]) -> np.ndarray:
    """For each sequence the first one it is linked to, directly or through others.

    Every pair that could still join two sets is compared; pairs within one set
    are not, so a large group of copies costs one comparison for each.
    """
    sets = np.arange(len(sequences))
    sizes = np.array([len(s.shingles) for s in sequences])
    places = None

    _, words = np.unique(np.concatenate([all_different(s.words) for s in sequences]),
                         return_inverse=True)
    lengths = np.array([len(s.words) for s in sequences])
    bags = np.split(words, np.cumsum(lengths)[:-1])
    in_item = np.zeros(words.max(initial=0) + 1, bool)

    def alike(others: np.ndarray) -> np.ndarray:
        """Those that share enough words with the item in any order; no others can in order."""
        others = others[lengths[others] > 0]
        if not len(others):
            return others
        starts = np.cumsum(lengths[others]) - lengths[others]
        shared = np.add.reduceat(in_item[np.concatenate([bags[x] for x in others])], starts,
                                 dtype=np.int64)
        return others[shared >= SIMILARITY * (lengths[others] + lengths[item] - shared)]

    def linked(other: int) -> bool:
        return aligned_similarity(sequences[other], sequences[item]) >= SIMILARITY

    def unite(one: int, two: int) -> None:
        low, high = sorted((sets[one], sets[two]))
        sets[sets == high] = low

    hubs = [0]  # items that others were linked to, the latest last
    for item in range(1, len(sequences)):
        before = sets[:item]
        in_item[bags[item]] = True
        for hub in alike(np.array(hubs[::-1])).tolist():
            if linked(hub):
                unite(hub, item)
                hubs.remove(hub)
                hubs.append(hub)
                break
        else:
            hubs = [item, *hubs[-HUBS + 1:]]
        others = np.flatnonzero(before != sets[item])
        if len(others) > FEW_OTHERS:
            if places is None:
                _, labels = np.unique(np.concatenate([s.shingles for s in sequences]),
                                      return_inverse=True)
                order = np.argsort(labels, kind="stable")
                owners = np.repeat(np.arange(len(sequences)), sizes)[order]
                places = np.searchsorted(labels[order], np.arange(labels.max() + 2))
                bounds = np.cumsum(np.concatenate([[0], sizes]))
            own = labels[bounds[item]:bounds[item + 1]]
            if (places[own + 1] - places[own]).sum() < lengths[others].sum():
                shared = np.bincount(np.concatenate([owners[places[x]:places[x + 1]] for x in own]),
                                     minlength=len(sequences))[others]
                others = others[
                    shared >= np.minimum(sizes[others], sizes[item]) / 2 - SHINGLE_WORDS]
        for other in alike(others):
            if sets[other] != sets[item] and linked(other):
                unite(other, item)
        in_item[bags[item]] = False
    return sets


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of a partition that is sorted by group."""
    group, ids, sequences = None, [], []

    def found() -> pa.RecordBatch:
        roots = link_group(sequences)
        nodes = np.array(ids, np.int64)
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, roots, nodes)
        least = least[roots]
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[nodes != least]), pa.array(least[nodes != least])], ["a", "b"])

    for batch in text_slices(batches):
        keys = batch.column("group").to_pylist()
        for key, doc_id, sequence in zip(keys, batch.column("doc_id").to_pylist(),
                                         text_sequences(batch.column("text")), strict=True):
            if key != group:
                if len(ids) > 1:
                    yield found()
                group, ids, sequences = key, [], []
            if not ids or ids[-1] != doc_id:
                ids.append(doc_id)
                sequences.append(sequence)
    if len(ids) > 1:
        yield found()


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is a ``node`` of ``ids``, and few others.

    A bitmap tells them apart where they are read, so a join with ``ids`` deals out no other
    texts.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(
        used_slots(ids.select(F.xxhash64("node").alias("key")), SLOTS))

    @F.pandas_udf("boolean")
    def is_wanted(keys: pd.Series) -> pd.Series:
        return pd.Series(wanted.value[keys.to_numpy() & (SLOTS - 1)])

    return texts.where(is_wanted(F.xxhash64("doc_id")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, kept``: one row per document with its class of copies.

    ``class_id`` is the smallest doc_id linked to the document through any chain
    of near copies, itself included, and ``kept`` marks that document. White
    space and the case of A-Z do not matter. Texts that are null or hold no word
    are in no class but their own. Rows without a doc_id are left out. Rows that
    repeat a doc_id with the same text give the same row again.

    Equal texts are folded first, so a large group of copies is one text from
    then on. Groups that agree on sketches are compared in blocks of bounded
    size, each pair of blocks as one piece of work.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = cut_lineage(texts.mapInArrow(
        _signatures, "doc_id long, content long, words long, sketches array<long>"))
    firsts = signatures.where("words > 0").groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.first("words").alias("words"),
        F.first("sketches").alias("sketches"))
    sketched = firsts.select("first_id", F.explode("sketches").alias("sketch"))
    leaders = (sketched.groupBy("sketch")
               .agg(F.min("first_id").alias("leader"), F.count("*").alias("members"))
               .where("members > 1"))
    candidates = (sketched.join(leaders, "sketch").where("first_id <> leader")
                  .select(F.col("first_id").alias("a"), F.col("leader").alias("b")))
    groups = connected_components(candidates)

    members = cut_lineage(groups.join(
        firsts.select(F.col("first_id").alias("node"), "words"), "node"))
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("words") / BLOCK_WORDS).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where(
        "blocks = 1 or other <> block").select(
        F.col("node").alias("doc_id"),
        F.concat_ws("-", "component", F.least("block", "other"),
                    F.greatest("block", "other")).alias("group"))
    links = (texts_of(texts, members).join(paired, "doc_id").repartition("group").sortWithinPartitions("group", "doc_id")
             .select("group", "doc_id", "text").mapInArrow(_links, "a long, b long"))
    classes = connected_components(links)

    named = (firsts.select("content", "first_id")
             .join(classes, F.col("first_id") == F.col("node"), "left")
             .select("content", F.coalesce("component", "first_id").alias("class_id")))
    return (signatures.withColumn("content", F.when(F.col("words") > 0, F.col("content")))
            .join(named, "content", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))
