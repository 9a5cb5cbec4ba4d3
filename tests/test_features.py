"""Feature, label and holiday queries against their SQL statements."""

from __future__ import annotations

import pytest

from leadtime.plans import features as f
from tests.compare import assert_same_rows

CASES = {
    "payment_value": (f.payment_value, f.PAYMENT_VALUE_SQL),
    "order_payment_total": (f.order_payment_total, f.ORDER_PAYMENT_TOTAL_SQL),
    "items_per_order": (f.items_per_order, f.ITEMS_PER_ORDER_SQL),
    "categories_per_order": (f.categories_per_order, f.CATEGORIES_PER_ORDER_SQL),
    "sellers_per_order": (f.sellers_per_order, f.SELLERS_PER_ORDER_SQL),
    "seller_cities_per_order": (f.seller_cities_per_order, f.SELLER_CITIES_PER_ORDER_SQL),
    "customer_location": (f.customer_location, f.CUSTOMER_LOCATION_SQL),
    "delivery_labels": (f.delivery_labels, f.DELIVERY_LABELS_SQL),
    "customer_regions": (f.customer_regions, f.CUSTOMER_REGIONS_SQL),
    "seller_regions": (f.seller_regions, f.SELLER_REGIONS_SQL),
    "holiday_windows": (f.holiday_windows, f.HOLIDAY_WINDOWS_SQL),
    "customer_holiday_hits": (f.customer_holiday_hits, f.CUSTOMER_HOLIDAY_HITS_SQL),
    "seller_holiday_hits": (f.seller_holiday_hits, f.SELLER_HOLIDAY_HITS_SQL),
    "customer_holiday_impact": (f.customer_holiday_impact, f.CUSTOMER_HOLIDAY_IMPACT_SQL),
    "seller_holiday_impact": (f.seller_holiday_impact, f.SELLER_HOLIDAY_IMPACT_SQL),
    "all_holiday_hits": (f.all_holiday_hits, f.ALL_HOLIDAY_HITS_SQL),
    "distinct_locations": (f.distinct_locations, f.DISTINCT_LOCATIONS_SQL),
    "unmatched_holiday_places": (f.unmatched_holiday_places, f.UNMATCHED_HOLIDAY_PLACES_SQL),
    "delivery_feature_build": (f.delivery_feature_build, f.DELIVERY_FEATURE_BUILD_SQL),
    "feature_table_payment_grain": (
        f.feature_table_payment_grain,
        f.FEATURE_TABLE_PAYMENT_GRAIN_SQL,
    ),
    "feature_table_csv_export": (f.feature_table_csv_export, f.DELIVERY_FEATURE_BUILD_SQL),
    "customer_seller_distance": (f.customer_seller_distance, f.CUSTOMER_SELLER_DISTANCE_SQL),
    "training_table": (f.training_table, f.TRAINING_TABLE_SQL),
    "train_validation_split": (f.train_validation_split, f.TRAIN_VALIDATION_SPLIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, duck, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)
