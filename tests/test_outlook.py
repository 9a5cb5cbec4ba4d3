"""Waiting times, sellers' records, places and drift against SQL, and laws on small rows made up here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadtime.operators import drift, nearest, spelling, summaries, survival, volume
from leadtime.plans import outlook, places
from leadtime.plans import profile as pr
from tests.compare import assert_same_rows

CASES = {
    "delivery_survival_by_state": (outlook.delivery_survival_by_state, outlook.DELIVERY_SURVIVAL_BY_STATE_SQL),
    "seller_history_at_purchase": (outlook.seller_history_at_purchase, outlook.SELLER_HISTORY_AT_PURCHASE_SQL),
    "misspelled_holiday_cities": (places.misspelled_holiday_cities, places.MISSPELLED_HOLIDAY_CITIES_SQL),
    "zip_prefix_places": (places.zip_prefix_places, places.ZIP_PREFIX_PLACES_SQL),
    "nearest_seller_gap": (places.nearest_seller_gap, places.NEAREST_SELLER_GAP_SQL),
    "feature_drift": (pr.feature_drift, pr.FEATURE_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, duck, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_survival_without_open_orders_is_the_share_delivered_later(spark):
    start, days = dt.datetime(2022, 1, 1), [1, 1, 2, 5, 5, 5, 9, -1]
    rows = [(str(i), "c", "delivered", start, start + dt.timedelta(days=d, hours=3)) for i, d in enumerate(days)]
    columns = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz"
    buyers = spark.createDataFrame([("c", "aa")], "customer_id string, customer_state string")
    found = {r.days: r.undelivered_share for r in survival.delivery_survival(spark.createDataFrame(rows, columns), buyers).collect()}
    assert found == {d: pytest.approx(sum(x > d for x in days) / len(days)) for d in set(days)}


def test_nearest_points_across_cells_poles_and_the_date_line(spark):
    rng = np.random.default_rng(4)
    spread = lambda n: np.column_stack([rng.uniform(-90, 90, n), rng.uniform(-180, 180, n)])
    close = lambda n: np.column_stack([rng.normal(-23, 0.4, n), rng.normal(-46, 0.4, n)])
    edges = np.array([[0, 180], [0, -180], [0, 0], [90, 5], [-90, 7], [-23.0, -46.0], [-23.0, -46.0]])
    places, points = np.concatenate([spread(60), close(60), edges]), np.concatenate([spread(40), close(90), edges])
    kinds = lambda rows: ["ab"[i % 2] for i in range(len(rows))]
    rows = lambda found: [(i, k, float(a), float(b)) for i, (k, (a, b)) in enumerate(zip(kinds(found), found))]
    asked, known = (spark.createDataFrame(rows(x), "id int, kind string, lat double, lng double") for x in (places, points))
    alone = spark.createDataFrame([(999, "c", 1.0, 1.0)], asked.schema)  # nothing of its kind is known
    found = {r.id: r.nearest_km for r in nearest.nearest_km(asked.union(alone), known, ["id", "kind"], "kind").collect()}
    unit = lambda x: np.stack([np.cos(x[:, 0]) * np.cos(x[:, 1]), np.cos(x[:, 0]) * np.sin(x[:, 1]), np.sin(x[:, 0])], axis=1)
    chords = np.linalg.norm(unit(np.radians(places))[:, None] - unit(np.radians(points))[None], axis=2)
    same = np.array(kinds(places))[:, None] == np.array(kinds(points))[None]
    least = 2 * 6371 * np.arcsin(np.minimum(np.where(same, chords, 2).min(axis=1) / 2, 1))
    assert found == {i: pytest.approx(km, abs=1e-3) for i, km in enumerate(least)}


def edits(a: str, b: str) -> int:
    """0 for equal texts, 1 for one edit, 2 for more, by trying every edit."""
    letters = set(b) | {""}
    one = {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for k in (0, 1) for c in letters}
    one |= {a[:i] + a[i + 1 : i + 2] + a[i : i + 1] + a[i + 2 :] for i in range(len(a))}
    return 0 if a == b else 1 if b in one else 2


def test_edit_keys_meet_exactly_at_one_edit():
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("ab "), rng.integers(0, 6))) for _ in range(150)]
    for a in texts:
        keys = set(spelling.edit_keys(a, swaps=True))
        for b in texts:
            assert bool(keys & set(spelling.edit_keys(b, swaps=False))) == (edits(a, b) < 2), (a, b)


def test_yearly_series_goes_on():
    year = np.array([5, 9, 30, 2, 0, 7, 8, 12, 4, 6, 50, 11.0])
    assert np.allclose(volume.continue_series(np.tile(year, 3)[:30], 6), year[6:], atol=0.01 * year.mean())
    assert volume.continue_series(np.tile(year, 2)[:23], 6) is None
    growing = np.arange(36) * 10 + np.tile(year, 3)
    assert np.allclose(volume.continue_series(growing, 6), np.arange(36, 42) * 10 + year[:6])
    assert (volume.continue_series(growing[::-1] - 60, 6) >= 0).all()


def test_volume_forecast_has_six_months_for_each_state(spark, sf_dir):
    found = outlook.order_volume_forecast(spark, sf_dir).toPandas()
    assert (found.groupby("customer_state", dropna=False).size() == 6).all()
    assert found["customer_state"].isna().any() and not found.duplicated(["customer_state", "month_end"]).any()
    whole = found.dropna()
    assert len(whole) and (whole["forecast_orders"] >= 0).all()


def test_drift_of_equal_and_separate_months(spark):
    rows = [(dt.datetime(2022, m, 5), float(v), v) for m, base in ((1, 0), (2, 0), (4, 100)) for v in range(base, base + 9)]
    rows += [(dt.datetime(2022, 3, 5), None, 1), (None, 5.0, 5)]
    features = spark.createDataFrame(rows, "order_purchase_timestamp timestamp_ntz, a double, b bigint")
    found = {(r.column_name, r.month_end.month, r.previous_month_end.month): r.distance for r in drift.feature_drift(features).collect()}
    assert found["a", 2, 1] == found["b", 2, 1] == 0 and found["a", 4, 2] == found["b", 4, 3] == 1
    assert len(found) == 5


def test_profile_history_stays_within_its_error(spark, tmp_path):
    columns = "CASE WHEN id % 50 > 0 THEN timestamp_ntz'2021-11-03' + make_dt_interval(id % 149) END AS order_purchase_timestamp"
    features = spark.range(30000).selectExpr(columns, "pow(id * 7919 % 10007, 2) AS a", "IF(id % 3 = 0, NULL, id % 5) AS b")
    stored = str(tmp_path / "summaries")
    summaries.store_summaries(features, stored)
    before = {r.month: r for r in summaries.read_summaries(spark, stored).filter("column_name = 'a'").collect()}
    # Storing one month again leaves the summaries of all others.
    summaries.store_summaries(features.filter("date_format(order_purchase_timestamp, 'yyyy-MM') = '2022-01'"), stored)
    after = {r.month: r for r in summaries.read_summaries(spark, stored).filter("column_name = 'a'").collect()}
    assert set(before) == set(after) and all(before[m] == after[m] for m in before if m != "2022-01")

    rows, found = features.toPandas(), summaries.profile_history(summaries.read_summaries(spark, stored)).collect()
    assert {r.period for r in found} == {"2021-11", "2021-12", "2022-01", "2022-02", "2022-03", "2021", "2022", "all"}
    for r in found:
        own = rows if r.period == "all" else rows[rows["order_purchase_timestamp"].astype(str).str.startswith(r.period)]
        values = np.sort(own[r.column_name].dropna().to_numpy())
        assert r.n == len(values) and abs(r.approx_distinct - len(set(values))) <= max(1, 0.05 * len(set(values)))
        for p, q in ((0.05, r.q05), (0.5, r.q50), (0.95, r.q95)):
            first, last = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
            assert first <= last and first - p * r.n <= 0.02 * r.n + 1 and p * r.n - last <= 0.02 * r.n + 1
