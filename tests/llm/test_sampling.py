"""Source mixing, packing and top-k search against brute force and round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from courierlens.llm.mixing import mix_sources, take_words
from courierlens.llm.packing import WINDOW, closest_multiset, pack_documents, pack_rests
from courierlens.llm.top_products import top_products

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected_targets(sizes):
    """Share by weight, cut at three times the size, and share the excess again."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weights = {name: place % 3 + 1 for place, name in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weights[name] for name in free)
        full = {name for name in free if weights[name] * level > 3 * sizes[name]}
        if not full:
            return targets | {name: weights[name] * level for name in free}
        targets |= {name: 3.0 * sizes[name] for name in full}
        left -= sum(3 * sizes[name] for name in full)
        free -= full
    return targets


def test_mix_meets_the_targets(spark):
    generator = np.random.default_rng(4)
    rows = [(number, (None, "b", "a", "é", "Z", "tiny")[int(generator.integers(5))],
             "w " * int(generator.integers(0, 60)), 1.0, 0) for number in range(3000)]
    rows += [(5001, "tiny", "one two three", 4.0, 0), (5002, "none", "", None, 0),
             (5003, "none", None, -1.0, 0), (5004, "b", "word\x0b\t" * 2000, 1.0, 0)]
    table = spark.createDataFrame(
        rows, "doc_id long, source string, text string, weight double, taken int")
    found = mix_sources(table, table.select("doc_id", "weight")).collect()
    again = mix_sources(table.repartition(5), table.select("doc_id", "weight")).collect()
    key = (lambda row: row.doc_id)
    assert sorted(found, key=key) == sorted(again, key=key)
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for key, source, text, *_ in rows:
        sizes[source] += len((text or "").split())
    targets = expected_targets(sizes)
    for row in found:
        taken[row.source] += row.taken
        assert row.target == pytest.approx(targets[row.source])
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
    for source, target in targets.items():
        assert taken[source] == round(target)
    words = take_words(table.drop("weight", "taken"), mix_sources(table)).collect()
    assert sum(len(row.text.split()) for row in words) == sum(taken.values())
    assert mix_sources(table.limit(0)).collect() == []


def test_mixed_documents_without_an_id_stay(spark, small_dir):
    rows = [(None, "one two three", "a", 13), (None, "four five", "a", 9), (7, "six", "a", 3),
            (None, None, "a", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, table, small_dir)
    assert mixed.schema == table.schema
    assert sorted(mixed.collect(), key=lambda row: row.text) == sorted(
        rows[:3], key=lambda row: row[1])


def test_heavier_documents_come_more_often(spark):
    rows = [(number, source, "one two", 8.0 if number % 2 else 1.0)
            for number in range(4000) for source in ("a" if number % 4 < 2 else "b",)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, weight double")
    taken = [0, 0]
    for row in mix_sources(table, table).where("source = 'a'").collect():
        taken[row.doc_id % 2] += row.taken
    assert taken[1] > 1.15 * taken[0]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=12), st.integers(1, 64))
def test_multiset_has_the_least_slack(lengths, capacity):
    counts = np.bincount(lengths, minlength=65)
    chosen = closest_multiset(counts, capacity)
    sums = {0}
    for length in lengths:
        sums |= {total + length for total in sums}
    assert all(number <= counts[length] for length, number in chosen.items())
    assert (sum(length * number for length, number in chosen.items())
            == max(total for total in sums if total <= capacity))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 63), max_size=80))
def test_rests_are_packed_once_without_padding(lengths):
    covered = defaultdict(list)
    for sequence in pack_rests(np.array(lengths, int), 64):
        total = sum(length for *_, length in sequence)
        assert total == 64 or total & (total - 1) == 0
        for item, start, length in sequence:
            covered[item].append((start, start + length))
    for item, length in enumerate(lengths):
        place = 0
        for start, end in sorted(covered[item]):
            assert start == place
            place = end
        assert place == length


def test_packed_pieces_give_back_every_document(spark, small_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    odd = [(10**6, None), (10**6 + 1, ""), (10**6 + 2, "x" * 9000), (None, "no id"),
           (10**6 + 3, "It's  12   \n\n \t café \U0001f600<|endoftext|> don't  ")]
    rows = [tuple(row) for row in spark.read.parquet(f"{small_dir}/documents.parquet")
            .select("doc_id", "text").collect()] + odd
    table = spark.createDataFrame(rows, "doc_id long, text string")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(table, TOKENIZER).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.length
        pieces[row.doc_id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for key, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[key], key=lambda piece: piece[0])
        assert np.concatenate([piece[1] for piece in own]).tolist() == ids
        assert {piece[2] for piece in own} == {len(ids)}
    for own in sequences.values():
        place = 0
        for offset, length in sorted(own):
            assert offset == place
            place += length
        assert place == WINDOW or place & (place - 1) == 0
    assert pack_documents(table.limit(0), TOKENIZER).collect() == []
    assert zlib.crc32(np.zeros(1, "<u4").tobytes()) == 0x2144DF1C


def test_very_long_runs_of_space_are_packed_with_the_same_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {1: " " * 2_000_000, 2: "\n" * 2_000_000, 3: "a" + " " * 1_500_000 + "b", 4: "x y"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = defaultdict(dict)
    for row in pack_documents(table, TOKENIZER).collect():
        found[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4")
    for key, text in texts.items():
        ids = np.concatenate([found[key][start] for start in sorted(found[key])])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_top_products_match_all_products(spark):
    generator = np.random.default_rng(8)
    scale = np.exp(generator.normal(size=5000))[:, None]
    vectors = np.floor(generator.normal(size=(5000, 16)) * scale * 50).astype(int)
    vectors[10:20] = vectors[10]
    rows = [(number * 7 % 5000, vector.tolist()) for number, vector in enumerate(vectors)]
    odd = [(6000, None), (6001, []), (6002, [1, None]), (6003, [1, 2]), (6050, [0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = defaultdict(list)
    for row in top_products(table.where("vec_id % 50 = 0 or vec_id = 6003"), table).collect():
        found[row.query_id].append((row.rank, -row.score, row.vec_id))
    ids = np.array([key for key, _ in rows] + [6050])
    matrix = np.vstack([vectors, np.zeros((1, 16), int)])
    for place, key in enumerate(ids):
        if key % 50 == 0:
            scores = matrix @ matrix[place]
            best = sorted((-score, other) for score, other in zip(scores, ids, strict=True)
                          if other != key)[:5]
            assert sorted(found.pop(key)) == [(n, *pair) for n, pair in enumerate(best, 1)]
    assert not found
    assert top_products(table.limit(0), table).collect() == []
