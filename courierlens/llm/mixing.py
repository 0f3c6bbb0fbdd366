"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a target in words. Documents get exponential keys, scaled by their
quality weight (Efraimidis-Spirakis), and the order of the keys is a weighted
random order. A target beyond the source's size first takes complete epochs; the
rest is the prefix of that order which fills the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens.llm.components import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3
KEY_RANGES = 4096  # key ranges per source that are summed before any sort


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from one row of ``source, source_size``.

    Sources in code-point order, null last, weigh 1, 2, 3 in turn and share all
    words. No target exceeds ``MOST_EPOCHS`` times its source; what is cut off goes
    to the others by weight, until none is above: sources fill up in the order of
    limit by weight, so the level that the rest share follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    limit = F.col("source_size") * MOST_EPOCHS
    order = Window.orderBy("fills_at", "weight", "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
              .withColumn("fills_at", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
                          / F.sum("weight").over(later)))
    return (levels.withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"),
                                                    F.col("level"))).over(everything))
            .select("source", "source_size", F.least(
                limit.cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")
            ).alias("target")))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None,
                seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken``, one row per document.

    ``documents`` has ``doc_id``, ``source`` and ``text``. ``weights`` has at most one
    ``weight`` per ``doc_id``: a document of weight 2 comes as early as the best of two
    chances; without a weight, or with one that isn't positive, it counts as 1. ``taken`` is how many words the mix
    takes, repeats counted: whole epochs, then one more time if the document lies
    in the prefix; the document that crosses the target gives only the words up to
    it. Documents without words take nothing. A null source is a source. The order
    depends only on ``seed`` and the rows, so reruns agree; rows that are equal in
    all columns may swap places.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    if weights is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        sized = sized.join(weights.select("doc_id", "weight"), "doc_id", "left")
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(1.0)
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = cut_lineage(sized.select(
        "doc_id", "source", "size", (-F.log(chance) / weight).alias("key"))
        .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES)))

    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(
        F.sum("range_size").alias("source_size")))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    plan = (ranges.join(targets, ranges.source.eqNullSafe(targets.source)).drop(targets.source)
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
                F.round("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", (F.round("target") - F.col("epochs") * F.col("source_size"))
                        .cast("long") - F.col("before")))
    rows = keyed.join(
        plan.withColumnsRenamed({"source": "plan_source", "range": "plan_range"}),
        keyed.source.eqNullSafe(F.col("plan_source")) & (keyed.range == F.col("plan_range")))
    crossed = (F.col("rest") > 0) & (F.col("rest") < F.col("range_size"))
    inside = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    kept = ["doc_id", "source", "size", "source_size", "target"]
    whole = rows.where(~crossed).select(*kept, (
        F.col("size") * (F.col("epochs") + (F.col("rest") > 0).cast("int"))).alias("taken"))
    cut = rows.where(crossed).withColumn(
        "left", F.col("rest") - F.coalesce(F.sum("size").over(inside), F.lit(0))).select(
        *kept, (F.col("size") * F.col("epochs")
                + F.greatest(F.lit(0), F.least("size", "left"))).alias("taken"))
    return whole.union(cut)


def take_words(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix as documents: each one as often as it is taken.

    A document that is taken in part is cut after its last taken word. Columns stay
    as they are, ``n_chars`` follows the text.
    """
    columns = documents.columns
    shares = (mixed.where("taken > 0").select("doc_id", "size", "taken")
              .dropDuplicates(["doc_id"]))
    copies = documents.join(shares, "doc_id").withColumn(
        "words", F.explode(F.expr(
            "transform(sequence(1, cast(ceil(taken / size) as int)),"
            " i -> least(size, taken - (i - 1) * size))")))
    first_words = F.expr(
        r"array_join(slice(regexp_extract_all(text, '[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0),"
        " 1, cast(words as int)), '')")
    texts = copies.withColumn("text", F.when(F.col("words") < F.col("size"), first_words)
                              .otherwise(F.col("text")))
    if "n_chars" in columns:
        texts = texts.withColumn("n_chars", F.length("text").cast("long"))
    return texts.select(columns)
