"""Profile queries over the order-grain feature table, with SQL twins.

Each query runs the feature job into a fresh work folder and profiles the
written table, so the profile passes read files rather than recomputing
the feature plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.operators import drift, profiling, summaries
from leadtime.operators.dataset import FEATURE_COLUMNS
from leadtime.plans.features import FEATURE_TABLE_CTES, build_feature_table
from leadtime.session import run_folder
from leadtime.sources.ingest import with_ctes


def features_for_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written feature table of a fresh feature job run."""
    return build_feature_table(spark, source_dir, run_folder(spark, "profile"))


def profile_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_overview(features_for_profile(spark, source_dir))


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_columns(features_for_profile(spark, source_dir))


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_numeric(features_for_profile(spark, source_dir))


def profile_numeric_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_numeric_approx(features_for_profile(spark, source_dir))


def profile_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_histogram(features_for_profile(spark, source_dir))


def profile_top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_top_values(features_for_profile(spark, source_dir))


def profile_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_correlations(features_for_profile(spark, source_dir))


def profile_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_associations(features_for_profile(spark, source_dir))


def profile_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_interactions(features_for_profile(spark, source_dir))


def profile_missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_missingness(features_for_profile(spark, source_dir))


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_duplicates(features_for_profile(spark, source_dir))


def profile_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    features = features_for_profile(spark, source_dir)
    return profiling.profile_alerts(
        profiling.profile_columns(features),
        profiling.profile_numeric(features),
        profiling.profile_correlations(features),
        features.count(),
    )


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each numeric feature's distribution moved from one purchase month to the next."""
    return drift.feature_drift(features_for_profile(spark, source_dir))


def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric profile of every month, year and the whole, from summaries stored per month."""
    stored = run_folder(spark, "summaries")
    summaries.store_summaries(features_for_profile(spark, source_dir), stored)
    return summaries.profile_history(summaries.read_summaries(spark, stored))


# DuckDB SQL over the raw tables stating what each exact profile returns. The
# statements are generated from the feature table's column list and types.

_TYPES = {
    "order_id": "string",
    "feat_total_payment_value": "double",
    "feat_num_items_per_order": "bigint",
    "feat_num_cat_per_order": "bigint",
    "customer_id": "string",
    "feat_customer_city": "string",
    "feat_customer_state": "string",
    "feat_num_sellers_per_order": "bigint",
    "feat_num_seller_cities_per_order": "bigint",
    "feat_customer_holiday_impact": "bigint",
    "feat_seller_holiday_impact": "bigint",
    "order_delivered_customer_date": "timestamp_ntz",
    "order_estimated_delivery_date": "timestamp_ntz",
    "order_purchase_timestamp": "timestamp_ntz",
    "label_actual_delivery_duration": "double",
    "label_estimated_delivery_duration": "double",
}
_NUMERIC = [c for c in FEATURE_COLUMNS if _TYPES[c] in ("double", "bigint")]
_DISCRETE = [c for c in FEATURE_COLUMNS if _TYPES[c] != "double"]
_PREFIX = with_ctes(*FEATURE_TABLE_CTES)


def _pairs(cols):
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]


def _union(parts):
    return "\nUNION ALL\n".join(parts)


PROFILE_OVERVIEW_SQL = _PREFIX + f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST({len(FEATURE_COLUMNS)} AS BIGINT) AS n_columns,
  CAST({' + '.join(f'(count(*) - count({c}))' for c in FEATURE_COLUMNS)} AS BIGINT) AS missing_cells,
  CASE WHEN count(*) > 0 THEN ({' + '.join(f'(count(*) - count({c}))' for c in FEATURE_COLUMNS)})
    / (count(*) * {len(FEATURE_COLUMNS)}) END AS missing_share,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM features)) AS BIGINT)
    AS duplicate_rows
FROM features"""


def _column_sql(c: str) -> str:
    t = _TYPES[c]
    text = t == "string"
    time = t == "timestamp_ntz"
    return f"""SELECT '{c}' AS column_name, '{t}' AS data_type,
  CAST(count(*) - count({c}) AS BIGINT) AS n_missing,
  CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct,
  CAST({f'min(length({c}))' if text else 'NULL'} AS BIGINT) AS min_length,
  CAST({f'max(length({c}))' if text else 'NULL'} AS BIGINT) AS max_length,
  CAST({f'min({c})' if time else 'NULL'} AS TIMESTAMP) AS min_time,
  CAST({f'max({c})' if time else 'NULL'} AS TIMESTAMP) AS max_time
FROM features"""


PROFILE_COLUMNS_SQL = _PREFIX + _union([_column_sql(c) for c in FEATURE_COLUMNS])


def _numeric_sql(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    qs = ", ".join(
        f"quantile_cont({x}, {p}) AS q{round(p * 100):02d}" for p in profiling.QUANTILES
    )
    return f"""SELECT '{c}' AS column_name, CAST(count({x}) AS BIGINT) AS n, min({x}) AS min,
  max({x}) AS max, sum({x}) AS sum, avg({x}) AS mean,
  CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) END AS stddev, {qs},
  CASE WHEN count({x}) >= 3 AND var_pop({x}) > 0 THEN skewness({x}) END AS skewness,
  CASE WHEN count({x}) >= 4 AND var_pop({x}) > 0 THEN kurtosis({x}) END AS kurtosis,
  CAST(count(*) FILTER (WHERE {x} = 0) AS BIGINT) AS n_zeros,
  CAST(count(*) FILTER (WHERE {x} < 0) AS BIGINT) AS n_negative
FROM features"""


PROFILE_NUMERIC_SQL = _PREFIX + _union([_numeric_sql(c) for c in _NUMERIC])


def _bin_sql(x: str, lo: str, hi: str, bins: int) -> str:
    return (
        f"CASE WHEN {hi} = {lo} THEN 0 ELSE "
        f"least(CAST(floor(({x} - {lo}) / (({hi} - {lo}) / {bins})) AS BIGINT), {bins - 1}) END"
    )


def _histogram_sql(c: str, bins: int = 50) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"""SELECT '{c}' AS column_name, CAST(s.bin AS BIGINT) AS bin,
  CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + s.bin * (b.hi - b.lo) / {bins} END AS lower,
  CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (s.bin + 1) * (b.hi - b.lo) / {bins} END AS upper,
  CAST(coalesce(h.n, 0) AS BIGINT) AS count
FROM (SELECT min({x}) AS lo, max({x}) AS hi FROM features) b
JOIN (SELECT unnest(range(0, {bins})) AS bin) s
  ON b.lo IS NOT NULL AND (b.hi > b.lo OR s.bin = 0)
LEFT JOIN (
  SELECT {_bin_sql(x, 'b2.lo', 'b2.hi', bins)} AS bin, count(*) AS n
  FROM features, (SELECT min({x}) AS lo, max({x}) AS hi FROM features) b2
  WHERE {x} IS NOT NULL GROUP BY 1
) h ON h.bin = s.bin"""


PROFILE_HISTOGRAM_SQL = _PREFIX + _union([_histogram_sql(c) for c in _NUMERIC])


def _text_sql(c: str) -> str:
    t = _TYPES[c]
    if t == "timestamp_ntz":
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({c} AS VARCHAR)"


def _top_sql(c: str, top: int = 10) -> str:
    return f"""SELECT '{c}' AS column_name, CAST(r AS BIGINT) AS rank, v AS value,
  CAST(n AS BIGINT) AS count, n / (SELECT count(*) FROM features) AS share
FROM (
  SELECT {_text_sql(c)} AS v, count(*) AS n,
    row_number() OVER (ORDER BY count(*) DESC, {c} ASC) AS r
  FROM features WHERE {c} IS NOT NULL GROUP BY {c}
) WHERE r <= {top}"""


PROFILE_TOP_VALUES_SQL = _PREFIX + _union([_top_sql(c) for c in _DISCRETE])


def _spearman_sql(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS column_name_a, '{b}' AS column_name_b, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho
FROM (
  SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
  FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM features
        WHERE {a} IS NOT NULL AND {b} IS NOT NULL)
)"""


PROFILE_CORRELATIONS_SQL = _PREFIX + "SELECT column_name_a AS column_a, column_name_b AS column_b, n AS n_pairs, rho AS spearman FROM (\n" + _union(
    [_spearman_sql(a, b) for a, b in _pairs(_NUMERIC)]
) + "\n)"

PROFILE_ASSOCIATIONS_SQL = _PREFIX + """
, both_present AS (
  SELECT feat_customer_city AS x, feat_customer_state AS y FROM features
  WHERE feat_customer_city IS NOT NULL AND feat_customer_state IS NOT NULL
), cells AS (SELECT x, y, count(*) AS o FROM both_present GROUP BY x, y),
rows_t AS (SELECT x, sum(o) AS r FROM cells GROUP BY x),
cols_t AS (SELECT y, sum(o) AS c FROM cells GROUP BY y),
totals AS (
  SELECT sum(o) AS n, sum(o * o / (r * c)) AS s, count(DISTINCT cells.x) AS kx,
    count(DISTINCT cells.y) AS ky
  FROM cells JOIN rows_t ON cells.x = rows_t.x JOIN cols_t ON cells.y = cols_t.y
)
SELECT 'feat_customer_city' AS column_a, 'feat_customer_state' AS column_b,
  CAST(coalesce(n, 0) AS BIGINT) AS n,
  CASE WHEN n > 0 THEN n * s - n END AS chi2,
  CASE WHEN n > 0 AND least(kx, ky) > 1
    THEN sqrt(greatest(n * s - n, 0) / (n * (least(kx, ky) - 1))) END AS cramers_v
FROM totals"""


def _interaction_sql(a: str, b: str, bins: int = 10) -> str:
    xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
  {_bin_sql(xa, 'ba.lo', 'ba.hi', bins)} AS bin_a, {_bin_sql(xb, 'bb.lo', 'bb.hi', bins)} AS bin_b,
  CAST(count(*) AS BIGINT) AS count
FROM features,
  (SELECT min({xa}) AS lo, max({xa}) AS hi FROM features) ba,
  (SELECT min({xb}) AS lo, max({xb}) AS hi FROM features) bb
WHERE {a} IS NOT NULL AND {b} IS NOT NULL
GROUP BY 1, 2, 3, 4"""


PROFILE_INTERACTIONS_SQL = _PREFIX + _union([_interaction_sql(a, b) for a, b in _pairs(_NUMERIC)])


def _missing_sql(a: str, b: str) -> str:
    ia = f"CASE WHEN {a} IS NULL THEN 1.0 ELSE 0.0 END"
    ib = f"CASE WHEN {b} IS NULL THEN 1.0 ELSE 0.0 END"
    return f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
  CAST(count(*) FILTER (WHERE {a} IS NULL AND {b} IS NULL) AS BIGINT) AS both_missing,
  CASE WHEN var_pop({ia}) > 0 AND var_pop({ib}) > 0 THEN corr({ia}, {ib}) END
    AS nullity_correlation
FROM features
HAVING count(*) FILTER (WHERE {a} IS NULL) > 0 AND count(*) FILTER (WHERE {b} IS NULL) > 0"""


PROFILE_MISSINGNESS_SQL = _PREFIX + _union([_missing_sql(a, b) for a, b in _pairs(FEATURE_COLUMNS)])

_NON_ID = [c for c in FEATURE_COLUMNS if c not in ("order_id", "customer_id")]

PROFILE_DUPLICATES_SQL = _PREFIX + f"""
SELECT {', '.join(_NON_ID)}, CAST(count(*) AS BIGINT) AS count
FROM features GROUP BY ALL HAVING count(*) > 1"""

_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(last_day(order_purchase_timestamp) AS DATE) AS month_end, CAST({c} AS DOUBLE) AS value FROM features"
    for c in _NUMERIC
)

FEATURE_DRIFT_SQL = _PREFIX.rstrip() + f""", long AS (
  SELECT * FROM ({_LONG}) WHERE value IS NOT NULL AND month_end IS NOT NULL
),
months AS (
  SELECT column_name, month_end, lag(month_end) OVER w AS previous_month_end, value_count, lag(value_count) OVER w AS previous_count
  FROM (SELECT column_name, month_end, count(*) AS value_count FROM long GROUP BY ALL)
  WINDOW w AS (PARTITION BY column_name ORDER BY month_end)
),
points AS (
  SELECT m.*, v.value FROM months m JOIN (SELECT DISTINCT column_name, month_end, value FROM long) v
    ON v.column_name = m.column_name AND v.month_end IN (m.month_end, m.previous_month_end)
  WHERE m.previous_month_end IS NOT NULL
),
shares AS (
  SELECT p.column_name, p.month_end, p.previous_month_end, p.value_count, p.previous_count, p.value,
    count(*) FILTER (l.month_end = p.month_end) / p.value_count - count(*) FILTER (l.month_end = p.previous_month_end) / p.previous_count AS apart
  FROM (SELECT DISTINCT * FROM points) p JOIN long l
    ON l.column_name = p.column_name AND l.month_end IN (p.month_end, p.previous_month_end) AND l.value <= p.value
  GROUP BY p.column_name, p.month_end, p.previous_month_end, p.value_count, p.previous_count, p.value
)
SELECT column_name, month_end, previous_month_end, value_count, previous_count, max(abs(apart)) AS distance FROM shares GROUP BY ALL"""
