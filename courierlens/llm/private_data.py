"""Personal data in texts: fixed patterns, and boosted trees that judge further candidates.

Every text is cut into zones, short strings that could hold an address or a number.
Within a zone the patterns find addresses and numbers, and looser generators propose
parts that overlap each other, such as a phone number that runs into a card number. What
the patterns accept and reject teaches boosted trees, which judge the proposals by their
format and surroundings. All of it is columns of one row, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.llm.components import cut_lineage

KINDS = ("email", "ip", "card", "phone")
ADDRESS_ZONE = r"(?<!\S)[^\s@]*+@\S*+"
NUMBER_ZONE = r"[(+0-9][+\x20().0-9-]{6,}+"
# Possessive repeats and the look-behinds keep the search linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PHONE = (r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)[\x20.-]?)?[0-9]{2,4}"
          r"(?:[\x20.-][0-9]{2,4}){%d}(?![0-9])")
PROPOSALS = {
    "email": [r"""[^\s@,;:<>()"']++@[^\s@,;:<>()"'.]++(?:\.[^\s@,;:<>()"'.]++)++"""],
    "card": [r"(?<![0-9])[0-9]{13,19}+(?![0-9])",
             r"(?<![0-9])[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])"],
    "phone": [_PHONE % groups for groups in (1, 2, 3)],
}
CONTEXT = 12  # characters kept on either side of a candidate
NEIGHBOURS = 8  # candidates in text order that can overlap one
EXAMPLES = 20_000  # most different examples that the trees are fitted on
TREES = 20
PRECISION = 0.99  # of what the trees accept, on texts that they were not fitted on
BLOCK = 4_096


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0 and each value combined with all before it: one more element than ``values``.

    Long arrays are worked through in blocks, as every step copies its block.
    """
    def steps(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.array(start.cast("long")), lambda done, item: F.array_append(
            done, combine(F.element_at(done, -1), item)))

    size = 256
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")
                                    + F.when(F.size(values) == 0, 1).otherwise(0)),
                         lambda block: F.slice(values, block * size + 1, F.lit(size)))
    whole = F.transform(blocks, lambda block: F.element_at(steps(block, F.lit(0)), -1))
    return let(F.struct(blocks.alias("blocks"), steps(whole, F.lit(0)).alias("before")),
               lambda x: F.concat(F.array(F.lit(0).cast("long")), F.flatten(F.transform(
                   x["blocks"], lambda block, place: F.slice(
                       steps(block, F.get(x["before"], place)), F.lit(2), F.lit(size))))))


def located(text: Column, pattern: str) -> Column:
    """``value, start, before, after`` of every match, in code points from 0."""
    pieces = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                      F.split(text, pattern, -1).alias("gaps"))

    def place(x: Column) -> Column:
        ends = running(F.transform(x["values"], lambda value, at: (
            F.length(F.get(x["gaps"], at)) + F.length(value)).cast("long")), lambda a, b: a + b)
        return let(ends, lambda ends: F.transform(x["values"], lambda value, at: F.struct(
            value.alias("value"),
            (F.get(ends, at) + F.length(F.get(x["gaps"], at))).alias("start"),
            F.right(F.get(x["gaps"], at), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(x["gaps"], at + 1), F.lit(CONTEXT)).alias("after"))))

    return F.when(text.rlike(pattern), let(pieces, place))


def accepted(kind: str, value: Column) -> Column:
    """Whether a match of the pattern passes the checks of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": ~value.rlike(r"(?<![0-9])0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def features(value: Column, before: Column, after: Column) -> Column:
    """Format and surroundings of a candidate as numbers."""
    digits = F.regexp_replace(value, "[^0-9]", "")

    def flag(condition: Column) -> Column:
        return condition.cast("double")

    def number(count: Column) -> Column:
        return F.least(count, F.lit(40)).cast("double")

    return F.array(
        number(F.length(digits)), number(F.length(value) - F.length(digits)),
        number(F.size(F.split(value, "[^0-9]+"))), number(F.length(value) - F.length(
            F.replace(value, F.lit("."), F.lit("")))),
        flag(value.startswith("+")), flag(value.contains("@")),
        flag(F.call_function("luhn_check", digits)), flag(accepted("ip", value)),
        flag(value.rlike(r"[0-9]{5}")),
        flag(before.rlike(r"\p{L}$")), flag(after.rlike(r"^\p{L}")),
        flag(before.rlike(r"[=:#/_-]\s?$")), flag(after.rlike(r"^[/=_%]")),
        flag(before.rlike(r"(?i)(?:mail|tel|phone|mobil|call|fax|card|visa|ip|host)\S*\s*$")))


def _matches(zone: Column, kind: str, pattern: str, fixed: bool) -> Column:
    """All matches of one pattern in a zone, as candidates."""
    def candidate(x: Column) -> Column:
        start = zone["start"] + x["start"]
        return F.struct(
            F.lit(kind).alias("kind"), start.alias("start"),
            (start + F.length(x["value"])).alias("end"), x["value"].alias("value"),
            F.right(F.concat(
                F.when(x["start"] == F.length(x["before"]), zone["before"]).otherwise(""),
                x["before"]), F.lit(CONTEXT)).alias("before"),
            F.left(F.concat(x["after"], zone["after"]), F.lit(CONTEXT)).alias("after"),
            F.lit(fixed).alias("fixed"),
            (F.lit(fixed) & accepted(kind, x["value"])).alias("accepted"))

    return F.coalesce(F.transform(located(zone["value"], pattern), candidate), F.array())


def candidates(text: Column) -> Column:
    """For each zone all that the patterns match (``fixed``) and the generators propose:
    ``kind, start, end, value, before, after, fixed, accepted``."""
    def zones(pattern: str, kinds: tuple[str, ...]) -> Column:
        return F.coalesce(F.transform(located(text, pattern), lambda zone: F.concat(*[
            _matches(zone, kind, own, fixed) for kind in kinds for fixed, patterns in (
                (True, [PATTERNS[kind]]), (False, PROPOSALS.get(kind, []))) for own in patterns])),
            F.array())

    return F.concat(zones(ADDRESS_ZONE, ("email",)), zones(NUMBER_ZONE, ("ip", "card", "phone")))


@dataclass
class CandidateModel:
    """Boosted trees as an expression of the features, and least scores by kind."""

    margin: Callable[[Column], Column]
    thresholds: dict[str, float]

    def score(self, x: Column) -> Column:
        """Chance that a candidate is personal data, from 0 to 1."""
        values = features(x["value"], x["before"], x["after"])
        return let(values, lambda values: 1 / (1 + F.exp(-2 * self.margin(values))))

    def selected(self, x: Column, score: Column) -> Column:
        least = F.lit(None).cast("double")
        for kind, threshold in self.thresholds.items():
            least = F.when(x["kind"] == kind, threshold).otherwise(least)
        return F.coalesce(score >= least, F.lit(False))


def _branch(node, values: Column) -> Column:
    if not node.subtreeDepth():
        return F.lit(node.prediction())
    split = node.split()
    return F.when(F.get(values, F.lit(split.featureIndex())) <= split.threshold(),
                  _branch(node.leftChild(), values)).otherwise(_branch(node.rightChild(), values))


def train_candidates(documents: DataFrame, precision: float = PRECISION) -> CandidateModel | None:
    """Boosted trees fitted on what the patterns match, right where the checks accept it.

    Equal examples are counted, and at most ``EXAMPLES`` different ones are fitted, those
    with the smallest hashes. A quarter of the texts is held out: for each kind the
    threshold is the least score from which ``precision`` of their matches are right.
    None if the patterns match nothing, or nothing wrong.
    """
    found = documents.select(
        (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held_out"),
        F.explode(F.flatten(candidates(F.col("text")))).alias("x")).where("x.fixed")
    examples = cut_lineage(
        found.select("held_out", "x.kind", F.col("x.accepted").cast("double").alias("label"),
                     features(F.col("x.value"), F.col("x.before"), F.col("x.after"))
                     .alias("values"))
        .groupBy("held_out", "kind", "label", "values").agg(F.count("*").alias("n")))
    fitted = (examples.where("not held_out").groupBy("label", "values")
              .agg(F.sum("n").cast("double").alias("n"))
              .orderBy(F.xxhash64("values"), "label").limit(EXAMPLES))
    if fitted.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxDepth=4, maxIter=TREES, stepSize=0.3, seed=42, weightCol="n").fit(
        cut_lineage(fitted.withColumn("features", array_to_vector("values")).coalesce(1)))

    def margin(values: Column) -> Column:
        parts = zip(trees.trees, trees.treeWeights, strict=True)
        return sum((_branch(tree._java_obj.rootNode(), values) * weight
                    for tree, weight in parts), F.lit(0.0))

    model = CandidateModel(margin, {})
    chance = F.floor(100 / (1 + F.exp(-2 * margin(F.col("values"))))) / 100
    scores = (examples.where("held_out").groupBy("kind", chance.alias("score"))
              .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
              .orderBy("kind", F.desc("score")).collect())
    for kind in KINDS:
        right = total = 0
        for row in scores:
            if row.kind == kind and row.score >= 0.5:
                right, total = right + row.right, total + row.n
                if right >= precision * total:
                    model.thresholds[kind] = float(row.score)
    return model


def _span(x: Column, kind: Column, score: Column) -> Column:
    return F.struct(x["start"].alias("start"), kind.alias("kind"), x["end"].alias("end"),
                    score.alias("score"))


def _judged(zone: Column, model: CandidateModel | None) -> Column:
    """Accepted matches of a zone, with a score of 2, and what the model selects."""
    kept = F.transform(F.filter(zone, lambda x: x["accepted"]),
                       lambda x: _span(x, x["kind"], F.lit(2.0)))
    if model is None:
        return kept
    proposed = F.transform(F.filter(zone, lambda x: ~x["fixed"]), lambda x: let(
        model.score(x), lambda score: _span(x, F.when(model.selected(x, score), "learned"), score)))
    return F.concat(kept, F.array_distinct(F.filter(proposed, lambda x: x["kind"].isNotNull())))


def _without_overlaps(spans: Column) -> Column:
    """All matches, and the selected candidates that beat whatever they overlap."""
    def better(one: Column, two: Column) -> Column:
        def rank(x: Column) -> Column:
            return F.struct(x["score"], x["start"] - x["end"], -x["start"])
        return rank(one) > rank(two)

    ends = running(F.transform(spans, lambda x: F.when(x["score"] > 1, x["end"]).otherwise(0)),
                   F.greatest)
    return let(ends, lambda ends: F.filter(spans, lambda x, place: (x["score"] > 1) | (
        (x["start"] >= F.get(ends, place)) & ~F.exists(
            F.slice(spans, F.greatest(place - NEIGHBOURS, F.lit(0)) + 1,
                    F.lit(2 * NEIGHBOURS + 1)),
            lambda other: (other["start"] < x["end"]) & (x["start"] < other["end"])
            & better(other, x)))))


def _redacted(text: Column, spans: Column, replacement: str) -> Column:
    """The text with each span replaced; of spans that overlap, all as one."""
    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK).cast("int")),
                         lambda block: F.substring(text, block * BLOCK + 1, F.lit(BLOCK)))
    ends = running(F.transform(spans, lambda x: x["end"]), F.greatest)

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK)
        return F.array_join(F.transform(
            F.slice(blocks, (first + 1).cast("int"),
                    F.greatest(F.ceil(end / BLOCK) - first, F.lit(0)).cast("int")),
            lambda block, place: let(
                F.greatest(start - (first + place) * BLOCK, F.lit(0)),
                lambda own: F.substring(block, (own + 1).cast("int"), F.greatest(
                    end - (first + place) * BLOCK - own, F.lit(0)).cast("int")))), "")

    def replaced(x: Column) -> Column:
        parts = F.transform(x["spans"], lambda span, place: F.when(
            span["start"] >= F.get(x["ends"], place), F.concat(
                cut(x["blocks"], F.get(x["ends"], place), span["start"]), F.lit(replacement)))
            .otherwise(""))
        rest = cut(x["blocks"], F.element_at(x["ends"], -1), F.length(text).cast("long"))
        return F.concat(F.array_join(parts, ""), rest)

    return F.when(F.size(spans) == 0, text).otherwise(let(F.struct(
        spans.alias("spans"), ends.alias("ends"), pieces.alias("blocks")), replaced))


def find_private_data(documents: DataFrame, model: CandidateModel | None,
                      replacement: str = "[PRIVATE]") -> DataFrame:
    """``row, private_data, redacted_text`` for every document.

    ``row`` holds all columns of ``documents``. ``private_data`` lists (start, kind, end)
    in code points, end exclusive: addresses (``email``, ``ip``) and numbers (``card``,
    ``phone``) that the patterns match and the checks accept, and what the model adds
    (``learned``), which overlaps none of those. ``redacted_text`` has each replaced. Null
    and empty texts have none and stay as they are; repeated rows are searched each.
    """
    def spans(zones: Column) -> Column:
        judged = F.array_sort(F.flatten(F.transform(zones, lambda zone: _judged(zone, model))))
        chosen = judged if model is None else let(judged, _without_overlaps)
        return F.transform(chosen, lambda x: F.struct(
            x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))

    found = documents.select(F.struct("*").alias("row"), F.coalesce(
        let(candidates(F.col("text")), spans), F.array()).alias("private_data"))
    return found.withColumn("redacted_text", _redacted(
        F.col("row.text"), F.col("private_data"), replacement))
