"""Profile queries against SQL, and edge cases on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from leadtime.operators import profiling
from leadtime.plans import profile as pr
from tests.compare import assert_same_rows

CASES = {
    "profile_overview": (pr.profile_overview, pr.PROFILE_OVERVIEW_SQL),
    "profile_columns": (pr.profile_columns, pr.PROFILE_COLUMNS_SQL),
    "profile_numeric": (pr.profile_numeric, pr.PROFILE_NUMERIC_SQL),
    "profile_histogram": (pr.profile_histogram, pr.PROFILE_HISTOGRAM_SQL),
    "profile_top_values": (pr.profile_top_values, pr.PROFILE_TOP_VALUES_SQL),
    "profile_correlations": (pr.profile_correlations, pr.PROFILE_CORRELATIONS_SQL),
    "profile_associations": (pr.profile_associations, pr.PROFILE_ASSOCIATIONS_SQL),
    "profile_interactions": (pr.profile_interactions, pr.PROFILE_INTERACTIONS_SQL),
    "profile_missingness": (pr.profile_missingness, pr.PROFILE_MISSINGNESS_SQL),
    "profile_duplicates": (pr.profile_duplicates, pr.PROFILE_DUPLICATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, duck, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf_dir), duck, sql, digits=5)


@pytest.mark.parametrize("name", ["profile_numeric", "profile_top_values", "profile_missingness"])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir), duck_odd, sql, digits=5)


@pytest.fixture(scope="module")
def edge_table(spark):
    rows = [
        ("a", 1, None, 5.0, dt.datetime(2023, 1, 1, 10, 0, 0)),
        ("b", 1, None, 5.0, dt.datetime(2023, 1, 2, 10, 0, 0)),
        ("b", 2, None, 5.0, None),
        ("c", 2, None, 5.0, dt.datetime(2023, 1, 2, 10, 0, 0)),
        ("c", 2, None, 5.0, dt.datetime(2023, 1, 2, 10, 0, 0)),
    ]
    schema = "s string, k bigint, empty double, const double, t timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_edge_overview(edge_table):
    row = profiling.profile_overview(edge_table).collect()[0]
    assert (row.n_rows, row.n_columns, row.missing_cells, row.duplicate_rows) == (5, 5, 6, 1)


def test_edge_numeric_constant_and_empty(edge_table):
    rows = {r.column_name: r for r in profiling.profile_numeric(edge_table).collect()}
    assert rows["empty"].n == 0 and rows["empty"].min is None and rows["empty"].q50 is None
    const = rows["const"]
    assert const.n == 5 and const.q05 == 5.0 and const.q95 == 5.0 and const.stddev == 0.0
    assert const.skewness is None and const.kurtosis is None
    k = rows["k"]
    assert k.q50 == 2.0 and math.isclose(k.q25, 1.0) and math.isclose(k.mean, 1.6)


def test_edge_histogram(edge_table):
    rows = profiling.profile_histogram(edge_table).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r.column_name, []).append(r)
    assert "empty" not in by_col
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in by_col["const"]] == [(0, 5.0, 5.0, 5)]
    ks = sorted(by_col["k"], key=lambda r: r.bin)
    assert len(ks) == 50 and ks[0]["count"] == 2 and ks[49]["count"] == 3


def test_edge_top_values_break_ties_by_value(edge_table):
    rows = profiling.profile_top_values(edge_table).collect()
    s = sorted((r.rank, r.value, r["count"]) for r in rows if r.column_name == "s")
    assert s == [(1, "b", 2), (2, "c", 2), (3, "a", 1)]
    t = sorted((r.rank, r.value, r["count"]) for r in rows if r.column_name == "t")
    assert t[0] == (1, "2023-01-02 10:00:00", 3)


def test_edge_columns(edge_table):
    rows = {r.column_name: r for r in profiling.profile_columns(edge_table).collect()}
    assert rows["empty"].n_missing == 5 and rows["empty"].n_distinct == 0
    assert rows["const"].n_distinct == 1
    assert rows["s"].min_length == 1 and rows["s"].data_type == "string"
    assert rows["t"].min_time == dt.datetime(2023, 1, 1, 10, 0, 0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "x double, y bigint, s string")
    row = profiling.profile_overview(empty).collect()[0]
    assert row.n_rows == 0 and row.missing_share is None
    numeric = {r.column_name: r for r in profiling.profile_numeric(empty).collect()}
    assert numeric["x"].n == 0 and numeric["x"].mean is None
    assert profiling.profile_histogram(empty).count() == 0
    assert profiling.profile_duplicates(empty).count() == 0


def test_alerts_follow_their_definitions(spark, sf_dir):
    features = pr.features_for_profile(spark, sf_dir)
    columns = profiling.profile_columns(features)
    numeric = profiling.profile_numeric(features)
    correlations = profiling.profile_correlations(features)
    n = features.count()
    alerts = {(r.column_name, r.alert): r.detail for r in profiling.profile_alerts(columns, numeric, correlations, n).collect()}
    expected = set()
    for c in columns.collect():
        if c.n_distinct <= 1:
            expected.add((c.column_name, "constant"))
        if c.n_distinct == n and c.n_missing == 0:
            expected.add((c.column_name, "unique"))
        if c.n_missing > 0.2 * n:
            expected.add((c.column_name, "missing"))
        if c.data_type == "string" and c.n_distinct > 50:
            expected.add((c.column_name, "high_cardinality"))
    for r in numeric.collect():
        if r.n and r.n_zeros > 0.1 * r.n:
            expected.add((r.column_name, "zeros"))
        if r.skewness is not None and abs(r.skewness) > 20:
            expected.add((r.column_name, "skewed"))
    strong = [r for r in correlations.collect() if r.spearman is not None and abs(r.spearman) > 0.9]
    for r in strong:
        expected.add((r.column_a, "high_correlation"))
        expected.add((r.column_b, "high_correlation"))
    assert set(alerts) == expected
    assert ("order_id", "unique") in alerts


@pytest.mark.parametrize("source", ["sf_dir", "odd_dir"])
def test_numeric_approx_within_rank_error(spark, request, source):
    features = pr.features_for_profile(spark, request.getfixturevalue(source))
    got = {r.column_name: r for r in profiling.profile_numeric_approx(features).collect()}
    numeric = profiling.numeric_columns(features)
    assert set(got) == set(numeric)
    table = features.select(*numeric).toPandas()
    for name in numeric:
        values = sorted(float(v) for v in table[name].dropna())
        n = len(values)
        row = got[name]
        assert row.n == n
        if n == 0:
            assert row.q50 is None and row.approx_distinct in (None, 0)
            continue
        for p, q in ((0.05, row.q05), (0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.95, row.q95)):
            target = math.ceil(p * n)
            # Ranks (1-based) held by the returned value; ties give a range.
            first = next(i for i, v in enumerate(values) if v == q) + 1
            last = n - next(i for i, v in enumerate(reversed(values)) if v == q)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (name, p, q)
        exact = len(set(values))
        assert abs(row.approx_distinct - exact) <= max(1, 0.05 * exact), (name, exact)


def test_missingness_of_many_rows(spark):
    # Made-up columns, missing together in a quarter of the rows.
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 2 == 0, 1).alias("a"), F.when(F.col("id") % 4 < 2, 1).alias("b"), F.when(F.col("id") % 2 == 0, 1).alias("c")
    )
    found = {(r.column_a, r.column_b): r for r in profiling.profile_missingness(rows).collect()}
    assert found["a", "b"].both_missing == 100_000 and abs(found["a", "b"].nullity_correlation) < 1e-12
    assert abs(found["a", "c"].nullity_correlation - 1) < 1e-12


@pytest.mark.parametrize("broadcast", [0, 200_000])
def test_correlations_of_columns_with_gaps_and_ties(spark, monkeypatch, broadcast):
    monkeypatch.setattr(profiling, "BROADCAST_RANKS", broadcast)
    number = F.col("id").cast("double")
    rows = spark.range(3000).select(
        (number * 7919 % 3001).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id") % 40).alias("b"),
        F.when(F.col("id") % 3 > 0, number * number % 977).alias("c"), F.lit(1.0).alias("same"),
    )
    table, found = rows.toPandas(), profiling.profile_correlations(rows).collect()
    assert len(found) == 6
    for r in found:
        both = table[[r.column_a, r.column_b]].dropna()
        assert r.n_pairs == len(both)
        wanted = None if "same" in (r.column_a, r.column_b) else both.rank().corr().iloc[0, 1]
        assert r.spearman == (wanted if wanted is None else pytest.approx(wanted, abs=1e-12))


def test_quantiles_meet_each_distinct_value_once(spark, monkeypatch):
    met, find = [], profiling._bracketed_quantiles
    monkeypatch.setattr(profiling, "_bracketed_quantiles", lambda values, targets: met.append(values.count()) or find(values, targets))
    rows = spark.range(5000).select(F.lit("a").alias("column_name"), (F.col("id") * F.col("id") % 90).cast("double").alias("value"))
    found = {r.p: r.quantile for r in profiling.exact_quantiles(rows).collect()}
    table = rows.toPandas()["value"]
    assert found == {p: pytest.approx(table.quantile(p), abs=1e-12) for p in profiling.QUANTILES}
    assert met and set(met) == {table.nunique()}
