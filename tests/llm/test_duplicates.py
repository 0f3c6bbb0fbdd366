"""Near copies, repeated passages and linked vectors against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courierlens.llm.components import connected_components
from courierlens.llm.near_dedup import aligned_similarity, near_duplicates, text_sequences, texts_of
from courierlens.llm.span_dedup import remove_repeated_spans
from courierlens.llm.vector_dedup import link_vectors

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, sketches int"


def components(nodes, links):
    least = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for one, two in links:
            low = min(least[one], least[two])
            if (least[one], least[two]) != (low, low):
                least[one] = least[two] = low
                changed = True
    return least


def sentences(generator, number):
    """Made-up sentences of random words."""
    return [" ".join("".join(generator.choices("abcdefghij", k=5)) for _ in range(9)) + "."
            for _ in range(number)]


def test_only_texts_that_are_compared_are_dealt_out(spark):
    texts = spark.range(5000).selectExpr("id as doc_id", "string(id) as text")
    found = {row.doc_id for row in texts_of(texts, spark.range(0, 5000, 500).toDF("node")).collect()}
    assert found >= set(range(0, 5000, 500)) and len(found) < 20
    assert texts_of(texts, spark.range(0).toDF("node")).isEmpty()


@pytest.fixture(scope="module")
def copies():
    """Texts with edits of single words, from none to many, and odd rows."""
    generator = random.Random(3)
    rows = []
    for base in range(12):
        words = " ".join(sentences(generator, 25)).split()
        for edits in (0, 0, 1, 2, 4, 8, 30):
            own = list(words)
            for place in generator.sample(range(len(own)), edits):
                own[place] = f"new{generator.random()}"
            rows.append((len(rows) * 7 % 1000 + 10, " ".join(own)))
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "One  two\n"), (6, "two one"),
             (7, "same " * 3000), (8, "same " * 2990), (None, "one two"), (4, "one two")]
    return rows


def share_in_order(one, two):
    """Longest common subsequence of two lists of words, as a share of all their words."""
    row = [0] * (len(two) + 1)
    for word in one:
        before = row
        row = [0]
        for place, other in enumerate(two):
            row.append(before[place] + 1 if word == other else max(before[place + 1], row[-1]))
    return row[-1] / (len(one) + len(two) - row[-1])


def test_classes_of_near_copies_match_all_pairs(spark, copies):
    table = spark.createDataFrame(copies, "doc_id long, text string")
    found = near_duplicates(table).collect()
    assert len(found) == len(copies) - 1
    texts = {key: (text or "").lower().split() for key, text in copies if key is not None}
    links = [(one, two) for one, two in itertools.combinations(texts, 2)
             if texts[one] and texts[two] and len(texts[one]) < 1000
             and share_in_order(texts[one], texts[two]) >= 0.8] + [(7, 8)]
    expected = components(texts, links)
    assert {row.doc_id: row.class_id for row in found} == expected
    assert all(row.kept == (row.doc_id == row.class_id) for row in found)


def test_alignment_finds_the_longest_common_subsequence():
    generator = random.Random(4)
    for number in range(300):
        words = [f"w{generator.randrange(5 + number)}" for _ in range(generator.randrange(1, 90))]
        other = [word for word in words if generator.random() > 0.06]
        for _ in range(number % 5):
            other.insert(generator.randrange(len(other) + 1), f"w{generator.randrange(9)}")
        one, two = text_sequences(pa.array([" ".join(words), " ".join(other)]))
        exact = share_in_order(words, other)
        found = aligned_similarity(one, two)
        assert found <= exact + 1e-9
        if exact >= 0.8:
            assert found >= exact - 0.03


def test_short_texts_are_linked_to_copies_with_one_other_word(spark):
    rows, expected = [], {}
    for number in range(240):
        words = [f"w{number}x{place}" for place in range(7 + number % 6)]
        kind = number % 4
        place = number % len(words)
        other = ([*words, "more"], ["more", *words], [*words[:place], "in", *words[place:]],
                 [*words[:place], "other", *words[place + 1:]])[kind]
        rows += [(2 * number, " ".join(words)), (2 * number + 1, " ".join(other))]
        alike = kind < 3 or len(words) >= 9  # 8 of 10 words
        expected |= {2 * number: 2 * number, 2 * number + 1: 2 * number + (not alike)}
    rows += [(1000, "a b b b b b c"), (1001, "a b b b b b b c"), (1002, "a b b b b b b b c")]
    expected |= dict.fromkeys((1000, 1001, 1002), 1000)
    long = [f"v{place}" for place in range(30)]
    rows += [(2000, " ".join(long)), (2001, " ".join([*long[:15], "other", *long[16:]]))]
    expected |= {2000: 2000, 2001: 2000}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: row.class_id for row in near_duplicates(table).collect()} == expected


def test_near_copies_of_an_empty_table_and_clashing_columns(spark):
    table = spark.createDataFrame([], DOCUMENT)
    assert near_duplicates(table).collect() == []
    table = spark.createDataFrame([(1, "a b", "en", "x", 3, 9)], DOCUMENT)
    assert near_duplicates(table).collect() == [(1, 1, True)]


def test_passage_stays_only_where_it_comes_first(spark):
    generator = random.Random(5)
    passage = sentences(generator, 6)
    own = [sentences(generator, 8) for _ in range(4)]
    texts = {
        1: " ".join(own[0] + passage + own[1]),
        2: "\n".join(own[2][:4] + passage + own[2][4:]),
        3: " ".join(own[3]),
        4: " ".join(own[3]),
        5: None, 6: "", 7: "Short. Short. Short.", 8: "Short. Short. Short.",
    }
    rows = [*texts.items(), (None, texts[1])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row for row in remove_repeated_spans(table).collect()}
    assert found[1].text == texts[1]
    assert found[2].text == "\n".join(own[2][:4]) + "\n" + "\n".join(own[2][4:])
    assert found[2].removed_sentences == 6 and found[2].removed_words == 54
    assert found[3].text == texts[3] and found[4].text == ""
    assert [found[key].text for key in (5, 6, 7, 8, None)] == [
        None, "", texts[7], "", texts[1]]
    assert remove_repeated_spans(table.limit(0)).collect() == []


def test_copies_with_sentences_of_uneven_length_leave_nothing(spark):
    generator = random.Random(6)

    def text(*lengths):  # made-up sentences with so many words
        return " ".join(" ".join(f"w{generator.random()}"[:12] for _ in range(length)) + "."
                        for length in lengths)

    passages = [text(*(generator.choice((1, 3, 8, 19, 20, 25, 60)) for _ in range(number)))
                for number in range(1, 25)] + [text(30, 4), text(25, 25, 1, 2), text(19), text(2, 3)]
    long = [passage for passage in passages if len(passage.split()) >= 20]
    own = [(text(7, 30, 5), text(2, 40)) for _ in long]
    rows = [*enumerate(passages), *enumerate(passages, 100),
            *((200 + number, f"{before} {passage} {after}")
              for number, (passage, (before, after)) in enumerate(zip(long, own, strict=True)))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.text for row in remove_repeated_spans(table).collect()}
    for number, passage in enumerate(passages):
        assert (found[number], found[100 + number]) == (passage, "")
    for number, (before, after) in enumerate(own):
        assert found[200 + number] == f"{before} {after}"


def test_vector_links_match_all_pairs(spark):
    generator = np.random.default_rng(1)
    rows, centres = [], generator.normal(size=(20, 32))
    for number in range(400):
        spread = (0.0, 0.05, 0.12, 0.2)[number % 4]
        vector = centres[number % 20] + spread * generator.normal(size=32)
        rows.append((number * 3 % 400 + 1000, [float(np.float32(x)) for x in vector],
                     number % 20 % 3))
    odd = [(1, None, 1), (2, [0.0] * 32, 1), (3, [1.0, None], 1), (4, [float("nan")] * 32, 1),
           (5, [float("inf")] + [1.0] * 31, 1), (6, rows[0][1], None), (7, [], 1),
           (8, [1.0, 1.0], 1), (9, [2.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {row.vec_id: row for row in link_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    matrix = np.array([vector for _, vector, _ in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    alike = matrix @ matrix.T >= 0.98
    links = [(rows[i][0], rows[j][0]) for i, j in zip(*np.nonzero(alike), strict=True)
             if i < j and rows[i][2] == rows[j][2]] + [(8, 9)]
    expected = components(found, links)
    assert {key: row.component_id for key, row in found.items()} == expected
    for key, row in found.items():
        assert row.n_links == sum(key in link for link in links)
        assert row.kept == (key == expected[key])
    assert link_vectors(table.limit(0)).collect() == []


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5)]
    random.Random(2).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {row.node: row.component for row in found.collect()} == (
        {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)})
    assert found.agg(F.count("*")).first()[0] == 94
