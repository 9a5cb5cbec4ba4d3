"""Distributed profile of a table: sizes, columns, statistics and relationships.

Every statistic is a Spark aggregate that returns a small table. Per-column
work runs on a long form of the table (one row per column and value) so all
columns share one shuffle; values repeated many times are combined map-side
before they move. Nothing gathers a whole column into one task:

* exact quantiles first bracket each target rank with an approximate
  quantile summary, then rank only the distinct values inside the bracket;
* the most frequent values are found per salted slice of each column, and
  only those candidates meet in the final ranking;
* rank correlations rank the distinct values of each column and look the ranks up.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

from leadtime.functions.ranking import running_totals
from leadtime.session import run_folder
from leadtime.sources.sinks import write_and_reload

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, LongType))]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def timestamp_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]


def discrete_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (StringType, LongType, TimestampNTZType))
    ]


def column_pairs(cols: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]


def _stack(df: DataFrame, cols: list[str], value: callable) -> DataFrame:
    """Long form: ``column_name`` and ``value(c)`` for each column ``c``."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in cols]
    )
    return df.select(F.inline(entries))


def _numeric_long(df: DataFrame, cols: list[str]) -> DataFrame:
    return _stack(df, cols, lambda c: F.col(c).cast("double")).filter(F.col("value").isNotNull())


# ---------------------------------------------------------------- overview


def profile_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and repeated rows of ``df``."""
    n_cols = len(df.columns)
    missing = reduce(
        lambda a, b: a + b, [F.count(F.when(F.col(c).isNull(), 1)) for c in df.columns]
    )
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), missing.alias("missing_cells"))
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    stacked = counts.unionByName(distinct_rows, allowMissingColumns=True).agg(
        F.max("n_rows").alias("n_rows"),
        F.max("missing_cells").alias("missing_cells"),
        F.max("distinct_rows").alias("distinct_rows"),
    )
    return stacked.select(
        F.col("n_rows").cast("bigint"),
        F.lit(n_cols).cast("bigint").alias("n_columns"),
        F.col("missing_cells").cast("bigint"),
        F.when(F.col("n_rows") > 0, F.col("missing_cells") / (F.col("n_rows") * n_cols)).alias(
            "missing_share"
        ),
        (F.col("n_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


# ---------------------------------------------------------------- columns


def _typed_value(df: DataFrame, c: str) -> Column:
    """A struct holding the value in the slot of its type, others null.

    Sorting such structs orders numbers numerically, timestamps in time and
    text by code point, within one column.
    """
    dtype = df.schema[c].dataType
    return F.struct(
        (F.col(c) if isinstance(dtype, IntegralType) else F.lit(None)).cast("bigint").alias("l"),
        (F.col(c) if isinstance(dtype, DoubleType) else F.lit(None).cast("double")).alias("d"),
        (F.col(c) if isinstance(dtype, TimestampNTZType) else F.lit(None).cast("timestamp_ntz")).alias("t"),
        (F.col(c) if isinstance(dtype, StringType) else F.lit(None).cast("string")).alias("s"),
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name``, typed ``value`` and ``count`` for every non-null value."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _typed_value(df, c).alias("value"), F.col(c).isNull().alias("missing")) for c in cols]
    )
    long = df.select(F.inline(entries)).filter(~F.col("missing"))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, missing and distinct counts, text lengths and time range per column."""
    n_rows = F.count(F.lit(1))
    per_col = []
    for c in df.columns:
        dtype = df.schema[c].dataType
        is_text = isinstance(dtype, StringType)
        is_time = isinstance(dtype, TimestampNTZType)
        per_col.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(dtype.simpleString()).alias("data_type"),
                (n_rows - F.count(c)).cast("bigint").alias("n_missing"),
                (F.min(F.char_length(c)) if is_text else F.lit(None)).cast("bigint").alias("min_length"),
                (F.max(F.char_length(c)) if is_text else F.lit(None)).cast("bigint").alias("max_length"),
                (F.min(c) if is_time else F.lit(None)).cast("timestamp_ntz").alias("min_time"),
                (F.max(c) if is_time else F.lit(None)).cast("timestamp_ntz").alias("max_time"),
            )
        )
    basics = df.agg(F.array(*per_col).alias("cols")).select(F.inline("cols"))
    distinct = (
        value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    )
    joined = basics.join(F.broadcast(distinct), "column_name", "left")
    return joined.select(
        "column_name",
        "data_type",
        "n_missing",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_length",
        "max_length",
        "min_time",
        "max_time",
    )


# ---------------------------------------------------------------- numeric


def exact_quantiles(
    long: DataFrame, probs: tuple[float, ...] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Linearly interpolated quantiles at position ``p (n - 1)``, per column.

    ``long`` has ``column_name`` and non-null double ``value``. An
    approximate summary (rank error at most ``n / accuracy``) brackets each
    target position with a margin of three times that error; the rows below
    the bracket are only counted, and the distinct values inside it (at most
    about ``6 n / accuracy`` rows) are ranked to find the two neighbours of
    the position exactly. Both start from the stored count of every distinct
    value, so the rows themselves are not met again for each target. A bracket that misses the position or its right
    neighbour is widened ten-fold, then a hundred-fold, all from the same
    summary. By the summary's guarantee the widest bracket spans both
    neighbours once a column has about 70 values, so only shorter columns
    are ranked over their whole range; no task ever ranks a long column.
    """
    margins = [f / accuracy for f in BRACKET_WIDENINGS]
    grid = sorted({_clip(p + s * m) for p in probs for m in margins for s in (-1, 1)})
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.percentile_approx("value", grid, accuracy).alias("approx"),
    )
    stats = _worked_out(stats)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    counts = write_and_reload(long.sparkSession, counts, run_folder(long.sparkSession, "value_counts"))
    index = {g: i for i, g in enumerate(grid)}

    def targets(margin: float) -> DataFrame:
        brackets = [
            F.struct(
                F.lit(p).alias("p"),
                F.col("approx")[index[_clip(p - margin)]].alias("lower"),
                F.col("approx")[index[_clip(p + margin)]].alias("upper"),
            )
            for p in probs
        ]
        return stats.select(
            "column_name", "n", "lo", "hi", F.inline(F.array(*brackets))
        ).withColumn("k", F.floor(F.col("p") * (F.col("n") - 1)).cast("bigint"))

    def missed(result: DataFrame) -> DataFrame:
        return result.filter(F.col("quantile").isNull() & (F.col("n") > 0)).select(
            "column_name", "p"
        )

    result = _worked_out(_bracketed_quantiles(counts, targets(margins[0])))
    for margin in margins[1:]:
        if not missed(result).limit(1).count():
            break
        result = _worked_out(_bracketed_quantiles(counts, targets(margin)))
    short = missed(result)
    if short.limit(1).count():
        whole = (
            targets(margins[-1])
            .join(short, ["column_name", "p"], "left_semi")
            .withColumn("lower", F.col("lo"))
            .withColumn("upper", F.col("hi"))
        )
        result = result.join(short, ["column_name", "p"], "left_anti").unionByName(
            _bracketed_quantiles(counts, whole)
        )
    return result.select("column_name", "p", "quantile")


# Bracket half-widths tried in turn, in multiples of the summary's rank error.
BRACKET_WIDENINGS = (3, 30, 300)


def _clip(p: float) -> float:
    return min(1.0, max(0.0, p))


def _worked_out(table: DataFrame) -> DataFrame:
    """``table``, of a few rows per column, computed once for all its uses."""
    return table.sparkSession.createDataFrame(table.collect(), table.schema)


def _bracketed_quantiles(counts: DataFrame, targets: DataFrame) -> DataFrame:
    # At most one row per column and probability: safe to broadcast.
    t = F.broadcast(targets)
    tagged = counts.join(t, "column_name")
    below = tagged.groupBy("column_name", "p").agg(
        F.sum(F.when(F.col("value") < F.col("lower"), F.col("c")).otherwise(0)).alias("below")
    )
    inside = tagged.filter(F.col("value").between(F.col("lower"), F.col("upper"))).select("column_name", "p", "value", "c")
    w = Window.partitionBy("column_name", "p").orderBy("value")
    ranked = (
        inside.join(below, ["column_name", "p"])
        .withColumn("upto", F.col("below") + F.sum("c").over(w))
        .join(t.select("column_name", "p", "n", "k"), ["column_name", "p"])
    )
    # 0-based position j is held by the first value whose cumulative count exceeds j.
    picked = ranked.groupBy("column_name", "p", "n", "k").agg(
        F.min(F.when(F.col("upto") > F.col("k"), F.col("value"))).alias("x_k"),
        F.min(F.when(F.col("upto") > F.col("k") + 1, F.col("value"))).alias("x_k1"),
        F.min("below").alias("below"),
    )
    h = F.col("p") * (F.col("n") - 1)
    frac = h - F.col("k")
    upper = F.when(F.col("k") + 1 < F.col("n"), F.col("x_k1")).otherwise(F.col("x_k"))
    valid = (F.col("below") <= F.col("k")) & F.col("x_k").isNotNull() & upper.isNotNull()
    value = F.col("x_k") + frac * (upper - F.col("x_k"))
    complete = targets.select("column_name", "p", "n").join(
        picked.select("column_name", "p", F.when(valid, value).alias("quantile")),
        ["column_name", "p"],
        "left",
    )
    return complete


def _adjusted_skewness(n: Column, g1: Column) -> Column:
    n = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def _adjusted_kurtosis(n: Column, g2: Column) -> Column:
    n = n.cast("double")
    return F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def profile_numeric(df: DataFrame, probs: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Extremes, sum, mean, spread, quantiles, shape, zeros and negatives."""
    cols = numeric_columns(df)
    long = _numeric_long(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.sum("value").alias("sum"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev_raw"),
        F.var_pop("value").alias("var_pop"),
        F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"),
        F.count(F.when(F.col("value") == 0, 1)).alias("n_zeros"),
        F.count(F.when(F.col("value") < 0, 1)).alias("n_negative"),
    )
    quantiles = (
        exact_quantiles(long, probs)
        .groupBy("column_name")
        .pivot("p", list(probs))
        .agg(F.first("quantile"))
    )
    names = {p: f"q{round(p * 100):02d}" for p in probs}
    q = quantiles.select(
        "column_name", *[F.col(f"`{c}`").alias(names[p]) for p, c in zip(probs, quantiles.columns[1:])]
    )
    spine = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    has_spread = F.col("var_pop") > 0
    joined = spine.join(F.broadcast(moments), "column_name", "left").join(
        F.broadcast(q), "column_name", "left"
    )
    result = joined.select(
        "column_name",
        n.alias("n"),
        "min",
        "max",
        "sum",
        "mean",
        F.when(n >= 2, F.col("stddev_raw")).alias("stddev"),
        *names.values(),
        F.when(has_spread, _adjusted_skewness(n, F.col("g1"))).alias("skewness"),
        F.when(has_spread, _adjusted_kurtosis(n, F.col("g2"))).alias("kurtosis"),
        F.coalesce(F.col("n_zeros"), F.lit(0)).cast("bigint").alias("n_zeros"),
        F.coalesce(F.col("n_negative"), F.lit(0)).cast("bigint").alias("n_negative"),
    )
    return result


def profile_numeric_approx(
    df: DataFrame,
    probs: tuple[float, ...] = QUANTILES,
    accuracy: int = 10_000,
    relative_error: float = 0.01,
) -> DataFrame:
    """Approximate quantiles and distinct counts, exact ``n``, per numeric column.

    Both sketches have a fixed size and merge map-side: quantile rank error
    at most ``n / accuracy``, distinct-count standard error ``relative_error``.
    """
    cols = numeric_columns(df)
    long = _numeric_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("q"),
        F.approx_count_distinct("value", rsd=relative_error).cast("bigint").alias("approx_distinct"),
    )
    spine = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    joined = spine.join(F.broadcast(stats), "column_name", "left")
    return joined.select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        *[F.col("q")[i].alias(f"q{round(p * 100):02d}") for i, p in enumerate(probs)],
        "approx_distinct",
    )


# ---------------------------------------------------------------- histogram


def _bounds(df: DataFrame, cols: list[str]) -> DataFrame:
    return (
        _numeric_long(df, cols)
        .groupBy("column_name")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    )


def _bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / bins
    raw = F.floor((x - lo) / width).cast("bigint")
    return F.when(hi == lo, F.lit(0).cast("bigint")).otherwise(F.least(raw, F.lit(bins - 1).cast("bigint")))


def profile_histogram(df: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins over each numeric column; the maximum is in the last bin."""
    cols = numeric_columns(df)
    # One row per column: safe to broadcast.
    bounds = F.broadcast(_bounds(df, cols))
    counted = (
        _numeric_long(df, cols)
        .join(bounds, "column_name")
        .groupBy("column_name", _bin(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spine = bounds.select(
        "column_name",
        "lo",
        "hi",
        F.explode(
            F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
        ).alias("bin"),
    )
    width = (F.col("hi") - F.col("lo")) / bins
    return spine.join(counted, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("bigint").alias("bin"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
        .otherwise(F.col("lo") + F.col("bin") * width)
        .alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * width)
        .alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


# ---------------------------------------------------------------- top values


def _value_text(value: Column) -> Column:
    return F.coalesce(
        value["l"].cast("string"),
        F.date_format(value["t"], "yyyy-MM-dd HH:mm:ss"),
        value["s"],
        value["d"].cast("string"),
    )


def profile_top_values(df: DataFrame, top: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``top`` most frequent values of each discrete column.

    Ties in count go to the smaller value. Candidates are first chosen per
    salted slice of each column's distinct values, so no task ranks all the
    values of a high-cardinality column; the final ranking sees at most
    ``top * salt_buckets`` candidates per column. Each ``row_number() <= top``
    filter plans as a partial group limit before its shuffle, so every map
    task ships only its own ``top`` rows per slice.
    """
    cols = discrete_columns(df)
    counts = value_counts(df, cols)
    order = [F.desc("count"), F.asc("value")]
    salted = counts.withColumn("salt", F.pmod(F.xxhash64("value"), F.lit(salt_buckets)))
    candidates = salted.withColumn(
        "r", F.row_number().over(Window.partitionBy("column_name", "salt").orderBy(*order))
    ).filter(F.col("r") <= top)
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
    ).filter(F.col("rank") <= top)
    n_rows = df.count()
    return ranked.select(
        "column_name",
        F.col("rank").cast("bigint").alias("rank"),
        _value_text(F.col("value")).alias("value"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.lit(n_rows)).alias("share"),
    )


# ---------------------------------------------------------------- pairs


def _missing_together(df: DataFrame, cols: list[str]) -> list[list[str]]:
    """``cols`` in groups of columns that are null in exactly the same rows."""
    apart = [F.count_if(F.col(a).isNull() != F.col(b).isNull()).alias(f"{a}/{b}") for a, b in column_pairs(cols)]
    rows = df.agg(*apart).first().asDict() if apart else {}
    groups: list[list[str]] = []
    for c in cols:
        own = next((g for g in groups if rows[f"{g[0]}/{c}"] == 0), None)
        if own is None:
            groups.append([c])
        else:
            own.append(c)
    return groups


CORRELATIONS = "column_a string, column_b string, n_pairs bigint, spearman double"
# Mean ranks of more distinct values than this are joined by a shuffle.
BROADCAST_RANKS = 200_000


def _rank_tables(df: DataFrame, cols: list[str], groups: list[list[str]]) -> DataFrame:
    """For every value of each column: ``rows_j``, its rows where the columns of group ``j`` are present, and
    ``upto_j``, those rows with this or a smaller value."""
    spans = [f"rows_{j}" for j in range(len(groups))]
    present = [F.col(group[0]).isNotNull().cast("long").alias(span) for group, span in zip(groups, spans)]
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"), *present) for c in cols]
    long = df.select(F.inline(F.array(*entries))).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(*(F.sum(span).alias(span) for span in spans))
    upto = {f"upto_{j}": F.col(span) for j, span in enumerate(spans)}
    return running_totals(counts.withColumns(upto), ["column_name"], "value", list(upto))


def profile_correlations(df: DataFrame) -> DataFrame:
    """Spearman rank correlation of each pair of numeric columns.

    Each pair uses the rows where both values are present. Columns that are null in
    the same rows share those rows with every other column, so each distinct value is ranked
    once for each such group (ties get their mean rank). The ranks are looked up by value,
    and one aggregate sums the products of all pairs; a constant column gives null.
    """
    cols, spark = numeric_columns(df), df.sparkSession
    if len(cols) < 2:
        return spark.createDataFrame([], CORRELATIONS)
    groups = _missing_together(df, cols)
    at = {c: i for i, group in enumerate(groups) for c in group}
    both = {(i, j): F.col(groups[i][0]).isNotNull() & F.col(groups[j][0]).isNotNull() for i in range(len(groups)) for j in range(len(groups))}
    shared = df.agg(*(F.count_if(rows).alias(f"{i}/{j}") for (i, j), rows in both.items())).first()
    ranks = write_and_reload(spark, _rank_tables(df, cols, groups), run_folder(spark, "ranks"))
    distinct = {name: n for name, n in ranks.groupBy("column_name").count().collect()}
    ranked = df.select(*(F.col(c).cast("double").alias(c) for c in cols))
    # Columns with the most values come first, so that rows are still narrow when they are shuffled.
    for c in sorted(cols, key=lambda c: -distinct.get(c, 0)):
        # A value's mean rank less the mean of all ranks.
        centred = [
            (F.col(f"upto_{j}") - (F.col(f"rows_{j}") + shared[f"{at[c]}/{j}"]) / 2).alias(f"{c}/{j}") for j in range(len(groups))
        ]
        table = ranks.filter(F.col("column_name") == c).select(F.col("value").alias(c), *centred)
        ranked = ranked.join(F.broadcast(table) if distinct.get(c, 0) <= BROADCAST_RANKS else table, c, "left")
    pairs, sums = column_pairs(cols), []
    for a, b in pairs:
        x, y = F.col(f"{a}/{at[b]}"), F.col(f"{b}/{at[a]}")
        present = F.col(a).isNotNull() & F.col(b).isNotNull()
        sums.append(F.array(*(F.sum(F.when(present, product)) for product in (x * y, x * x, y * y))).alias(f"{a}/{b}"))
    found = ranked.agg(*sums).first()
    rows = []
    for a, b in pairs:
        n, (xy, xx, yy) = shared[f"{at[a]}/{at[b]}"], found[f"{a}/{b}"]
        rows.append((a, b, n, xy / math.sqrt(xx) / math.sqrt(yy) if xx and yy else None))
    return spark.createDataFrame(rows, CORRELATIONS)


def profile_associations(df: DataFrame, a: str = "feat_customer_city", b: str = "feat_customer_state") -> DataFrame:
    """Cramer's V between two categorical columns, from their contingency counts.

    Chi-squared is computed over observed cells only, using
    ``sum((o - e)^2 / e) = n * sum(o^2 / (r * c)) - n``; the cell table has
    one row per value pair that occurs.
    """
    both = df.select(F.col(a).alias("x"), F.col(b).alias("y")).dropna()
    cells = both.groupBy("x", "y").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("x").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("y").agg(F.sum("o").alias("c"))
    joined = cells.join(rows, "x").join(cols, "y")
    totals = joined.agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o") / F.col("r") * (F.col("o") / F.col("c"))).alias("s"),
        F.count_distinct("x").alias("kx"),
        F.count_distinct("y").alias("ky"),
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    chi2 = F.col("n") * F.col("s") - F.col("n")
    k = F.least("kx", "ky")
    return totals.select(
        F.lit(a).alias("column_a"),
        F.lit(b).alias("column_b"),
        n.cast("bigint").alias("n"),
        F.when(n > 0, chi2).alias("chi2"),
        F.when((n > 0) & (k > 1), F.sqrt(F.greatest(chi2, F.lit(0.0)) / (F.col("n") * (k - 1)))).alias(
            "cramers_v"
        ),
    )


def profile_interactions(df: DataFrame, bins: int = 10) -> DataFrame:
    """Counts of each non-empty cell of a ``bins`` x ``bins`` grid per numeric pair.

    Every row emits one cell per pair and the counts combine map-side, so
    the shuffle carries at most ``bins^2`` rows per pair and task.
    """
    cols = numeric_columns(df)
    bounds = _bounds(df, cols).collect()  # one row per column
    limits = {r["column_name"]: (r["lo"], r["hi"]) for r in bounds}

    def bin_of(c: str) -> Column:
        lo, hi = limits[c]
        return _bin(F.col(c).cast("double"), F.lit(lo), F.lit(hi), bins)

    cells = [
        F.when(
            F.col(a).isNotNull() & F.col(b).isNotNull(),
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), bin_of(a).alias("bin_a"), bin_of(b).alias("bin_b")),
        )
        for a, b in column_pairs(cols)
        if a in limits and b in limits
    ]
    if not cells:
        return df.sparkSession.createDataFrame(
            [], "column_a string, column_b string, bin_a bigint, bin_b bigint, count bigint"
        )
    emitted = df.select(F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("cell"))
    return emitted.groupBy("cell.column_a", "cell.column_b", "cell.bin_a", "cell.bin_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )


def profile_missingness(df: DataFrame) -> DataFrame:
    """Joint missingness of each pair of columns that both have nulls.

    One aggregate computes every null count and pair count; the Pearson
    correlation of two null indicators follows from them.
    """
    cols = df.columns
    isnull = {c: F.col(c).isNull().cast("long") for c in cols}
    pairs = column_pairs(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(isnull[c]).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(isnull[a] * isnull[b]).alias(f"p{j}") for j, (a, b) in enumerate(pairs)]
    row = df.agg(*aggs)
    pos = {c: i for i, c in enumerate(cols)}
    entries = []
    for j, (a, b) in enumerate(pairs):
        # Products of counts outgrow whole numbers from some ten thousand rows on.
        n, ma, mb, mab = (F.col(c).cast("double") for c in ("n", f"m{pos[a]}", f"m{pos[b]}", f"p{j}"))
        denom = F.sqrt(ma * (n - ma) * mb * (n - mb))
        entries.append(
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                mab.cast("bigint").alias("both_missing"),
                F.when(denom > 0, (n * mab - ma * mb) / denom).alias("nullity_correlation"),
                ((ma > 0) & (mb > 0)).alias("keep"),
            )
        )
    return (
        row.select(F.inline(F.array(*entries)))
        .filter("keep")
        .drop("keep")
    )


def profile_duplicates(df: DataFrame, ignore: tuple[str, ...] = ("order_id", "customer_id")) -> DataFrame:
    """Combinations of the non-id columns that occur in more than one row."""
    cols = [c for c in df.columns if c not in ignore]
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .filter(F.col("count") > 1)
    )


def profile_alerts(
    columns: DataFrame,
    numeric: DataFrame,
    correlations: DataFrame,
    n_rows: int,
    missing_share: float = 0.2,
    zeros_share: float = 0.1,
    skewness: float = 20.0,
    cardinality: int = 50,
    correlation: float = 0.9,
) -> DataFrame:
    """Warnings derived from the column, numeric and correlation profiles.

    ``n_rows`` is the profiled table's row count.
    """
    c = columns.withColumn("n_rows", F.lit(n_rows))
    simple = c.select(
        "column_name",
        F.filter(
            F.array(
                F.when(F.col("n_distinct") <= 1, F.lit("constant")),
                F.when(
                    (F.col("n_distinct") == F.col("n_rows")) & (F.col("n_missing") == 0), F.lit("unique")
                ),
                F.when(F.col("n_missing") > missing_share * F.col("n_rows"), F.lit("missing")),
                F.when(
                    (F.col("data_type") == "string") & (F.col("n_distinct") > cardinality),
                    F.lit("high_cardinality"),
                ),
            ),
            lambda x: x.isNotNull(),
        ).alias("alerts"),
    ).select("column_name", F.explode("alerts").alias("alert"), F.lit(None).cast("string").alias("detail"))
    num = numeric.select(
        "column_name",
        F.filter(
            F.array(
                F.when(F.col("n_zeros") > zeros_share * F.col("n"), F.lit("zeros")),
                F.when(F.abs(F.col("skewness")) > skewness, F.lit("skewed")),
            ),
            lambda x: x.isNotNull(),
        ).alias("alerts"),
    ).select("column_name", F.explode("alerts").alias("alert"), F.lit(None).cast("string").alias("detail"))
    strong = correlations.filter(F.abs(F.col("spearman")) > correlation)
    both_ways = strong.select(F.col("column_a").alias("column_name"), F.col("column_b").alias("other")).unionByName(
        strong.select(F.col("column_b").alias("column_name"), F.col("column_a").alias("other"))
    )
    corr = both_ways.groupBy("column_name").agg(F.min("other").alias("detail")).select(
        "column_name", F.lit("high_correlation").alias("alert"), "detail"
    )
    return simple.unionByName(num).unionByName(corr)
