"""URL filter: listed rules first, then a classifier on the words of the address.

Host names run words together. Each name is split into the likeliest sequence of
known words (unigram Viterbi), with frequencies from the text of the pages, and a
multinomial naive Bayes classifier scores the words of host and path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.llm.components import cut_lineage

LONGEST_WORD = 20  # longer words are not counted, and longer names are always split
SMOOTHING = 0.5
TOKEN_SLOTS = 1 << 18  # naive Bayes counts tokens by hash in so many slots

# Host words that mark a page as unwanted when the classifier is trained.
UNWANTED_WORDS = ("adult", "ads", "bet", "bets", "casino", "gambling", "malware", "phishing",
                  "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")


def parse_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, as ``host/path``, that fits the address; else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _segment(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in groups:
        words = []
        for name, pieces in zip(group.name, group.pieces, strict=True):
            best = [0.0] + [-np.inf] * len(name)
            start = [0] * (len(name) + 1)
            ending: dict[int, list] = {}
            for piece in pieces:
                ending.setdefault(piece["start"] + piece["size"], []).append(piece)
            for end in range(1, len(name) + 1):
                for piece in ending.get(end, ()):
                    score = best[piece["start"]] + piece["score"]
                    if score > best[end]:
                        best[end], start[end] = score, piece["start"]
            split, end = [], len(name)
            while end:
                split.append(name[start[end]:end])
                end = start[end]
            words.append(split[::-1])
        yield pd.DataFrame({"name": group.name, "words": words})


def segment_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name, words``: each different name split into its likeliest words.

    ``words`` has ``word`` and its count ``n``. An unknown piece is as likely as a
    word seen once, less a factor of 10 for each of its letters. Null and empty
    names are left out.
    """
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n + 1
    pieces = (names.where("name <> ''").select("name").distinct()
              .withColumn("start", F.explode(F.expr("sequence(0, length(name) - 1)")))
              .withColumn("size", F.explode(F.expr(
                  f"sequence(1, least({LONGEST_WORD}, length(name) - start))")))
              .withColumn("word", F.expr("substring(name, start + 1, size)")))
    score = F.coalesce(F.log(F.col("n") / total),
                       F.lit(-float(np.log(total))) - F.col("size") * float(np.log(10)))
    return (pieces.join(words, "word", "left").withColumn("score", score)
            .groupBy("name").agg(F.collect_list(F.struct("start", "size", "score"))
                                 .alias("pieces"))
            .mapInPandas(_segment, "name string, words array<string>"))


def page_words(pages: DataFrame) -> DataFrame:
    """``word, n``: how often each word of letters a-z occurs in the pages' markup.

    Addresses do not count, nor do the parts of a page's own host: pages print their own
    name, which would make every joined name a known word.
    """
    address = "(?<![a-z0-9-])[a-z0-9-]++(?:[.][a-z0-9-]++)++"
    text = F.regexp_replace(F.lower(F.regexp_replace("html", "<[^>]*>", " ")), address, " ")
    words = pages.select(F.split(parse_url(F.col("url"))[0], "[^a-z]+").alias("own"),
                         F.explode(F.split(text, "[^a-z]+")).alias("word"))
    return (words.where(f"length(word) between 2 and {LONGEST_WORD}"
                        " and not array_contains(own, word)")
            .groupBy("word").agg(F.count("*").alias("n")))


def filter_urls(pages: DataFrame, rules: dict[str, str],
                unwanted: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits
    decides. Other pages get the verdict of the classifier, whose log odds for
    blocking are ``block_score``. It learns from all pages: those of a site that a rule
    decides as a whole, such as ``shop.net/``, count as that rule says, others as unwanted
    if their host has a word of ``unwanted``. A null url, or one without ``://``, has an
    empty host and path, no rule, and is allowed. Null html has no words.
    """
    host, path = parse_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = parsed.select("host").distinct()
    parts = hosts.select("host", F.explode(F.split("host", "[^a-z0-9]+")).alias("name"))
    seeds = pages.sparkSession.createDataFrame([(word, 1) for word in unwanted],
                                               "word string, n long")
    words = cut_lineage(page_words(pages).union(seeds).groupBy("word").agg(F.sum("n").alias("n")))
    split = cut_lineage(
        parts.join(segment_names(parts, words), "name").groupBy("host")
        .agg(F.flatten(F.collect_list("words")).alias("host_words")))

    slots = F.transform(F.concat(
        F.transform("host_words", lambda word: F.concat(F.lit("host "), word)),
        F.transform(F.filter(F.split(F.regexp_replace("path", "[0-9]+", "0"), "[^A-Za-z0-9]+"),
                             lambda part: part != ""),
                    lambda part: F.concat(F.lit("path "), F.lower(part)))),
        lambda token: F.pmod(F.xxhash64(token), F.lit(TOKEN_SLOTS)).cast("int"))
    empty = F.array().cast("array<string>")
    verdicts = F.create_map(*[F.lit(x) for rule in (rules or {"": ""}).items() for x in rule])
    tokens = (parsed.join(split, "host", "left")
              .withColumn("host_words", F.coalesce("host_words", empty))
              .withColumn("slots", slots)
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("bad", F.when(F.col("rule").endswith("/") & ~F.col("rule").like("%/%/"),
                                        verdicts[F.col("rule")] == "block")
                          .otherwise(F.arrays_overlap("host_words", F.array(
                              *map(F.lit, unwanted)))).cast("int")))
    counted = (tokens.select("bad", F.explode("slots").alias("slot"))
               .groupBy("bad", "slot").count().toPandas())
    shares = tokens.groupBy("bad").count().toPandas()
    counts, sizes = np.zeros((2, TOKEN_SLOTS)), np.ones(2)
    counts[counted.bad.to_numpy(int), counted.slot.to_numpy(int)] += counted["count"].to_numpy()
    sizes[shares.bad.to_numpy(int)] += shares["count"].to_numpy()
    smoothed = SMOOTHING * max(1, counted.slot.nunique())
    chances = np.log((counts + SMOOTHING) / (counts.sum(axis=1, keepdims=True) + smoothed))
    model = pages.sparkSession.sparkContext.broadcast(
        (chances[1] - chances[0], float(np.log(sizes[1] / sizes[0]))))

    @F.pandas_udf("double")
    def block_score(slots: pd.Series) -> pd.Series:
        odds, prior = model.value
        return slots.map(lambda own: prior + float(odds[np.asarray(own, int)].sum()))

    return (tokens.withColumn("block_score", block_score("slots"))
            .select("page_id", "host", "path", "rule", F.coalesce(
                verdicts[F.col("rule")],
                F.when((F.col("block_score") > 0) & (F.col("host") != ""), "block")
                .otherwise("allow")).alias("verdict"), "block_score"))
