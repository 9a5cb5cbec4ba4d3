"""Join helpers that broadcast only inputs of a checked size.

Reference tables (holiday calendar, states) have a fixed size, but the
check still runs: a calendar that grows past the limit falls back to a
shuffled join instead of exhausting executor memory. Dimension tables that
grow with the data (products, merchants, buyers) are broadcast only while
they stay under the limit; beyond it Spark plans a sort-merge join and
adaptive execution splits the partitions of hot keys (one seller can hold a
large share of all lines) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow lookup table (a key and a few short columns) that are safe
# to ship to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Every partition counts its own rows and sends one number, so the check
    costs one scan of the few columns that ``df`` filters by. Do not check an
    aggregated or de-duplicated table, whose whole plan would run once here and
    again in the join: write it first, or check its input (see ``bound`` of
    :func:`broadcast_if_small`).
    """
    return df.count() <= max_rows


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: DataFrame | None = None,
) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    ``bound`` is a table with at least as many rows as ``df``, typically the
    input that ``df`` de-duplicates or aggregates. Counting it instead keeps
    the aggregate from running once for the check and again for the join.
    """
    checked = df if bound is None else bound
    return F.broadcast(df) if fits_broadcast(checked, max_rows) else df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Many-to-one lookup of ``dim`` columns onto ``fact`` rows."""
    return fact.join(broadcast_if_small(dim, max_rows), on=on, how=how)
