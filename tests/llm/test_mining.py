"""Personal data, vector codes and phrases against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierlens.llm import phrases, private_data, queries, vector_codes


def luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def pattern_matches(text):
    """Matches of the documented patterns that pass their checks, by kind."""
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+",
         lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(kind, match.start(), match.end()) for kind, pattern, check in rules
            for match in re.finditer(pattern, text) if check(match)]


@pytest.fixture(scope="module")
def personal():
    """Made-up addresses and numbers, right and wrong ones, run together at random."""
    generator = random.Random(1)

    def number(size):
        return "".join(generator.choices("0123456789", k=size))

    def card():
        start = "4" + number(14)
        return start + next(digit for digit in "0123456789" if luhn(start + digit))

    makers = [
        lambda: "é" * generator.randrange(4), lambda: "word", card, lambda: number(16),
        lambda: "@".join(["a.b", "c-d.ef", "x_y.z", "é"][:generator.randrange(1, 5)]),
        lambda: ".".join(str(generator.randrange(330)) for _ in range(generator.randrange(2, 7))),
        lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: f"+{number(9)}", lambda: "(+",
        lambda: "-".join([card()[:4], number(4), number(4), number(4)])]
    texts = ["".join(generator.choice(makers)() + generator.choice([" ", " ", "\n", "", "-", "."])
                     for _ in range(generator.randrange(1, 30))) for _ in range(400)]
    return [*enumerate(texts), (1000, None), (1001, ""), (1002, "1" * 9000), (1002, "a" * 9000),
            (None, "a@b.cc " * 3000), (1003, "a" + ".b" * 5000 + "@c" + ".d" * 5000)]


def test_pattern_matches_are_all_found_and_redacted(spark, personal):
    table = spark.createDataFrame(personal, "doc_id long, text string").withColumn(
        "private_data", F.lit(1))
    found = private_data.find_private_data(table, None).collect()
    assert len(found) == len(personal)
    kinds = dict(zip(private_data.KINDS, range(4), strict=True))
    for row in found:
        text = row.row.text
        expected = sorted(pattern_matches(text or ""), key=lambda x: (x[1], x[0]))
        assert [(x.kind, x.start, x.end) for x in row.private_data] == expected
        assert all(x.kind in kinds for x in row.private_data)
        if text is not None:
            parts, at = [], 0
            for _, start, end in expected:
                if start >= at:
                    parts += [text[at:start], "[PRIVATE]"]
                at = max(at, end)
            assert row.redacted_text == "".join(parts) + text[at:]
        else:
            assert row.redacted_text is None
    assert private_data.find_private_data(table.limit(0), None).collect() == []


def test_trees_part_numbers_that_run_together(spark, personal):
    table = spark.createDataFrame(
        personal[:400] + [(5000, "tel +1 (269) 555-3296 4524132264652876 x"),
                          (5001, "ref 4524132264652875 4524132264652875 x")],
        "doc_id long, text string")
    model = private_data.train_candidates(table, precision=0.9)
    found = {row.row.doc_id: row for row in private_data.find_private_data(table, model).collect()}
    assert found[5000].redacted_text == "tel [PRIVATE] [PRIVATE] x"
    assert found[5001].private_data == []
    for row in found.values():
        fixed = [x for x in row.private_data if x.kind != "learned"]
        assert {(x.kind, x.start, x.end) for x in fixed} == set(pattern_matches(row.row.text))
        for x in row.private_data:
            assert x.kind != "learned" or all(
                x.end <= other.start or other.end <= x.start for other in fixed)
    assert private_data.train_candidates(table.limit(0)) is None


def test_reassignment_equals_a_full_scan():
    generator = np.random.default_rng(2)
    for _ in range(50):
        rows, entries = (generator.integers(-3, 4, (size, 3)) for size in (200, 12))
        assigned, stored = vector_codes.reassign(
            rows, entries, np.ones(12, bool), np.full(200, -1), np.zeros(200, np.int64))
        moved = generator.random(12) < 0.3
        entries[moved] += generator.integers(-1, 2, (moved.sum(), 3))
        found = vector_codes.reassign(rows, entries, moved, assigned, stored)
        exact = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        assert np.array_equal(found[0], exact.argmin(axis=1))
        assert np.array_equal(found[1], exact.min(axis=1))


def test_vector_codes_match_plain_rounds(spark, odd_dir):
    kept = sorted((row.vec_id, row.embedding, row.label) for row in spark.read.parquet(
        f"{odd_dir}/embeddings.parquet").collect()
        if row.embedding is not None
        and all(x is not None and np.isfinite(x) for x in row.embedding))
    whole = np.floor(np.array([vector for _, vector, _ in kept]) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            for entry in set(nearest) if turn < 4 else ():
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + squares.min(axis=1)
        books += book.ravel().tolist()
    labels = Counter()
    for (_, _, label), error in zip(kept, errors.tolist(), strict=True):
        labels[label] += error
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    expected = {(key, "".join(f"{code[place]:02x}" for code in codes), int(errors[place]),
                 labels[label], digest) for place, (key, _, label) in enumerate(kept)}
    found = queries.vector_codes_of_parts(spark, odd_dir).collect()
    assert {tuple(row) for row in found} == expected


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, code string"
    rows = [(3, [1.0, 2.0, 3.0, 4.0], "x"), (3, [1.0, 2.0, 3.0, 4.0], "x"), (None, [0.0] * 4, None),
            (1, None, "y"), (2, [], "y"), (4, [1.0, None, 1.0, 1.0], "y"), (5, [1.0], "y")]
    coded, _ = vector_codes.encode_vectors(spark.createDataFrame(rows, schema))
    found = [(row.row.vec_id, row.row.code, row.errors) for row in coded.collect()]
    assert sorted(found, key=str) == [(3, "x", [0] * 4), (3, "x", [0] * 4), (None, None, [0] * 4)]
    coded, codebooks = vector_codes.encode_vectors(spark.createDataFrame([], schema))
    assert coded.collect() == [] and sum(book.size for book in codebooks) == 0


def test_phrases_match_plain_counts(spark):
    generator = random.Random(9)
    words = ["a", "B", "c", "new", "york", "city", "é", "of"]
    rows = [(" ".join(generator.choices(words, range(1, 9), k=40)).replace(
        "york a", generator.choice(["york,a", "york\ta", "york \n a", "york  a"])),
        generator.choice(["en", "EN", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "fr"), (", . !", "en"), ("x " * 20_000, "en")] + rows[:5]
    table = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("n"))
    exact = {}
    for text, lang in rows:
        counts = exact.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            counts[()] += len(own)
            for size in range(1, 5):
                counts.update(tuple(own[n:n + size]) for n in range(len(own) - size + 1))
    counted = phrases.count_phrases(table, least=30, slots=1 << 10)
    assert {(row.lang, row.phrase, row.words, row.n) for row in counted.collect()} == {
        (lang, " ".join(phrase), len(phrase), n)
        for lang, counts in exact.items() for phrase, n in counts.items() if n >= 30}

    expected = []
    for lang, counts in exact.items():
        frequent = {phrase: n for phrase, n in counts.items() if n >= 30 and len(phrase) > 1}
        held = {phrase[start:start + size] for phrase, n in frequent.items()
                for size in range(2, len(phrase)) for start in range(len(phrase) - size + 1)
                if 100 * n >= 80 * counts[phrase[start:start + size]]}
        best = []
        for phrase in frequent.keys() - held:
            a = counts[phrase]
            score, cut = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k)
                             for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]],
                         counts[phrase[cut:]]))
        expected += [(lang, rank, phrase.decode(), -a, left, right, counts[()], -score)
                     for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:50], 1)]
    assert sorted(map(tuple, phrases.score_phrases(counted, 50).collect())) == sorted(expected)
    assert phrases.count_phrases(table.limit(0)).collect() == []


def test_phrases_that_become_frequent_late_are_counted(spark):
    words = [f"w{n}" for n in range(60)]
    rows = [(" ".join([word] * 4), "en") for word in words for _ in range(40)]
    counted = phrases.count_phrases(spark.createDataFrame(rows, "text string, lang string"),
                                    slots=1 << 8)
    assert {(row.phrase, row.n) for row in counted.where("words > 0").collect()} == {
        (" ".join([word] * size), 40 * (5 - size)) for word in words for size in range(1, 5)}


def test_digests_of_the_packed_and_personal_queries(spark, odd_dir):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(
        f"{odd_dir}/documents.parquet").collect()}
    order = [*private_data.KINDS]
    for row in queries.personal_data(spark, odd_dir).collect():
        found = sorted(pattern_matches(texts[row.doc_id]), key=lambda x: (order.index(x[0]), x[1]))
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert row.spans.startswith(joined)
        assert row.n_email == sum(kind == "email" for kind, *_ in found)
    for row in queries.packed_sequences(spark, odd_dir).where("doc_tokens = 1").collect():
        assert row.ids_crc32 == zlib.crc32(bytes(4))
