"""Seeded train/test splits of exact size, without a global sort.

Every row gets a seeded 64-bit hash of its key. Ordering rows by (hash, key)
gives a fixed pseudo-random order that does not depend on partitioning or
arrival order. The test part of a stratum is its ``quota`` first rows in that
order, i.e. the rows at or below a threshold (hash, key).

The threshold is found level by level instead of by a global ``row_number``
(which would pull every row into one task):

1. count rows per (stratum, top 16 bits of the hash) in one aggregation;
   the counts (at most 65,536 per stratum) give each stratum's size, its quota
   and the bucket where the quota runs out;
2. repeat on the next 16 bits, only for rows in that boundary bucket;
3. after four levels the boundary hash is exact; the few rows sharing it (a
   64-bit collision) are ordered by key.

Only the first pass reads every row; later passes touch a vanishing fraction.
The result is a column expression comparing each row to the per-stratum
threshold, so assigning rows needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
BITS = 16
LEVEL_SHIFTS = (48, 32, 16, 0)


def seeded_hash(key: str, seed: int = SEED) -> Column:
    """Fixed pseudo-random 64-bit value of a key for a given seed."""
    return F.xxhash64(F.lit(seed).cast("long"), F.col(key))


@dataclass(frozen=True)
class Threshold:
    """Rows with (hash, key) <= (hash_max, key_max) are test rows.

    ``key_max`` None means every key at ``hash_max``; ``hash_max`` None means no
    test rows.
    """
    hash_max: int | None
    key_max: object | None = None

    def condition(self, h: Column, key: Column) -> Column:
        if self.hash_max is None:
            return F.lit(False)
        if self.key_max is None:
            return h <= F.lit(self.hash_max)
        return (h < F.lit(self.hash_max)) | ((h == F.lit(self.hash_max))
                                             & (key <= F.lit(self.key_max)))


def test_quota(n: int, fraction: Fraction) -> int:
    return math.ceil(fraction * n)


def stratified_quotas(sizes: dict, fraction: Fraction) -> dict:
    """Per-stratum test counts: floor or ceil of t * n_c / n, summing to t.

    The rows left after flooring go to the largest remainders (ties by stratum).
    """
    n = sum(sizes.values())
    t = test_quota(n, fraction)
    if n == 0:
        return {c: 0 for c in sizes}
    exact = {c: Fraction(t * m, n) for c, m in sizes.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quotas.values())
    order = sorted(sizes, key=lambda c: (-(exact[c] - quotas[c]), str(c)))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def _bucket(h: Column, shift: int) -> Column:
    if shift == 48:
        return F.shiftright(h, 48)  # signed top bits keep the order of h
    return F.shiftright(h, shift).bitwiseAND(F.lit(0xFFFF))


def _in_prefix(h: Column, shift_prev: int, prefix: int) -> Column:
    return F.shiftright(h, shift_prev) == F.lit(prefix)


def find_thresholds(keyed: DataFrame, key: str, fraction: Fraction,
                    stratified: bool) -> dict:
    """Per-stratum Threshold for a frame of (key, _stratum, _h)."""
    h = F.col("_h")
    first = (keyed.groupBy("_stratum", _bucket(h, 48).alias("_b")).count().collect())
    hist: dict = {}
    for r in first:
        hist.setdefault(r["_stratum"], []).append((r["_b"], r["count"]))
    sizes = {c: sum(n for _, n in v) for c, v in hist.items()}
    if stratified:
        quotas = stratified_quotas(sizes, fraction)
    else:
        quotas = {c: test_quota(m, fraction) for c, m in sizes.items()}

    out: dict = {}
    pending: dict = {}  # stratum -> (needed rows, prefix after this level)
    for c, buckets in hist.items():
        need = quotas[c]
        if need == 0:
            out[c] = Threshold(None)
            continue
        pending[c] = (need, buckets)

    prefix: dict = {c: None for c in pending}
    for level, shift in enumerate(LEVEL_SHIFTS):
        if level > 0:
            active = [c for c in pending if c not in out]
            if not active:
                break
            prev = LEVEL_SHIFTS[level - 1]
            cond = None
            for c in active:
                one = (F.col("_stratum") == F.lit(c)) & _in_prefix(h, prev, prefix[c])
                cond = one if cond is None else cond | one
            rows = (keyed.where(cond)
                    .groupBy("_stratum", _bucket(h, shift).alias("_b")).count().collect())
            level_hist: dict = {}
            for r in rows:
                level_hist.setdefault(r["_stratum"], []).append((r["_b"], r["count"]))
            for c in active:
                pending[c] = (pending[c][0], level_hist.get(c, []))
        for c in list(pending):
            if c in out:
                continue
            need, buckets = pending[c]
            seen = 0
            for b, count in sorted(buckets):
                if seen + count >= need:
                    p = b if prefix[c] is None else prefix[c] * 65536 + b
                    if seen + count == need:
                        # the whole bucket is in: threshold at its last hash value
                        out[c] = Threshold(((p + 1) << shift) - 1)
                    else:
                        prefix[c] = p
                        pending[c] = (need - seen, [])
                    break
                seen += count
    # A stratum still pending has an exact boundary hash shared by several keys.
    for c in [c for c in pending if c not in out]:
        need, _ = pending[c]
        hv = prefix[c]
        keys = sorted(r[0] for r in keyed.where((F.col("_stratum") == F.lit(c)) & (h == F.lit(hv)))
                      .select(key).collect())
        out[c] = Threshold(hv, keys[need - 1])
    return out


def split_column(thresholds: dict, key: str, stratum: Column | None,
                 seed: int = SEED) -> Column:
    """Boolean ``is_test`` column from per-stratum thresholds."""
    h, k = seeded_hash(key, seed), F.col(key)
    if stratum is None:
        th = thresholds.get(0, Threshold(None))
        return th.condition(h, k)
    expr = None
    for c, th in thresholds.items():
        expr = (F.when(stratum == F.lit(c), th.condition(h, k)) if expr is None
                else expr.when(stratum == F.lit(c), th.condition(h, k)))
    return F.lit(False) if expr is None else expr.otherwise(F.lit(False))


def seeded_split(df: DataFrame, key: str, label: str | None = None,
                 test_fraction: float | Fraction = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``is_test`` to ``df``: exactly ceil(fraction * n) test rows.

    With ``label`` the split is stratified: each label gets floor or ceil of its
    proportional share. Rows with a null label are dropped. ``key`` must be
    unique and non-null.
    """
    fraction = Fraction(str(test_fraction))
    src = df.where(F.col(label).isNotNull()) if label else df
    stratum = F.col(label) if label else F.lit(0)
    keyed = (src.select(F.col(key), stratum.alias("_stratum"),
                        seeded_hash(key, seed).alias("_h"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        thresholds = find_thresholds(keyed, key, fraction, stratified=label is not None)
    finally:
        keyed.unpersist()
    return src.withColumn("is_test", split_column(
        thresholds, key, F.col(label) if label else None, seed))
