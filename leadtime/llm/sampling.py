"""Repeatable samples of a bounded size, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 30


def share_of(*cols: str, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) from the values of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(HASH_RANGE)) / F.lit(float(HASH_RANGE))


def bounded_sample(df: DataFrame, group: str, key: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each value of ``group``; all rows of smaller groups.

    Rows are chosen by a hash of ``key``, so reruns agree. ``group`` must be a
    label with few values (a language, a class), one count of which comes to
    the driver. Rows whose ``group`` is null are left out.
    """
    counts = {r[0]: r[1] for r in df.filter(F.col(group).isNotNull()).groupBy(group).count().collect()}
    keep = F.lit(False)
    for value, n in sorted(counts.items(), key=lambda x: str(x[0])):
        keep = F.when(F.col(group) == F.lit(value), share_of(key, seed=11) < per_group / n).otherwise(keep)
    return df.filter(keep)
