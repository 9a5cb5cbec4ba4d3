"""Streaming jobs: final results equal the batch queries, across restarts.

The raw tables are split here into several files that arrive one per
micro-batch; later files carry the late rows and repeats of earlier ones.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from leadtime.operators import holidays as hol
from leadtime.operators import orders as ord_ops
from leadtime.plans.data import DeliveryData
from leadtime.plans.features import CUSTOMER_HOLIDAY_IMPACT_SQL
from leadtime.streaming import alerts, jobs
from tests.compare import assert_same_rows, rows_of


def _split(src: str, name: str, parts: int, folder: str) -> list[str]:
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def arrivals(sf_dir):
    """A staging folder of split files and an empty folder they arrive in."""
    staging = tempfile.mkdtemp(prefix="staging-")
    incoming = tempfile.mkdtemp(prefix="incoming-")
    files = {
        name: _split(sf_dir, name, 4, staging) for name in ("purchases", "order_lines")
    }
    return staging, incoming, files


def _arrive(paths: list[str], incoming: str) -> None:
    for p in paths:
        shutil.copy(p, incoming)


def _folders(incoming: str) -> jobs.StreamFolders:
    base = tempfile.mkdtemp(prefix="stream-")
    return jobs.StreamFolders(incoming, f"{base}/out", f"{base}/checkpoint")


def test_purchase_ingest_survives_restart(spark, sf_dir, arrivals):
    _, incoming, files = arrivals
    folders = _folders(incoming)
    _arrive(files["purchases"][:2], incoming)
    jobs.purchase_ingest_stream(spark, folders, max_files_per_trigger=1)
    _arrive(files["purchases"][2:], incoming)
    jobs.purchase_ingest_stream(spark, folders, max_files_per_trigger=1)
    got = spark.read.parquet(f"{folders.output}/purchases")
    want = DeliveryData(spark, sf_dir).purchases
    assert got.count() == got.select("order_id").distinct().count()
    assert rows_of(got) == rows_of(want.select(*got.columns))
    quarantined = spark.read.parquet(f"{folders.output}/quarantine").count()
    raw = DeliveryData(spark, sf_dir).raw("purchases")
    assert quarantined == raw.count() - raw.filter("order_purchase_timestamp rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'").filter(
        "try_cast(order_purchase_timestamp as timestamp_ntz) is not null"
    ).count()


def test_monthly_volume_stream_counts_late_rows_once(spark, sf_dir, arrivals):
    _, incoming, files = arrivals
    folders = _folders(incoming)
    _arrive(files["purchases"][:3], incoming)
    jobs.monthly_order_volume_stream(spark, folders, max_files_per_trigger=1)
    _arrive(files["purchases"][3:], incoming)
    jobs.monthly_order_volume_stream(spark, folders, max_files_per_trigger=1)
    got = jobs.latest_snapshot(spark.read.parquet(f"{folders.output}/snapshots"))
    purchases = DeliveryData(spark, sf_dir).purchases
    from leadtime.operators.reports import monthly_order_volume

    want = monthly_order_volume(purchases).filter("order_count > 0")
    assert rows_of(got.select("month_end", "order_count")) == rows_of(want)


def test_item_features_stream(spark, sf_dir, arrivals):
    _, incoming, files = arrivals
    folders = _folders(incoming)
    lines = list(reversed(files["order_lines"]))
    _arrive(lines[:2], incoming)
    jobs.order_item_features_stream(spark, folders, max_files_per_trigger=1)
    _arrive(lines[2:], incoming)
    jobs.order_item_features_stream(spark, folders, max_files_per_trigger=1)
    got = jobs.latest_per_key(spark.read.parquet(f"{folders.output}/changes"), "order_id")
    d = DeliveryData(spark, sf_dir)
    want = ord_ops.items_per_order(d.order_lines).join(ord_ops.sellers_per_order(d.order_lines), "order_id")
    assert rows_of(got) == rows_of(want.select(*got.columns))


def test_customer_impact_stream(spark, sf_dir, arrivals):
    _, incoming, files = arrivals
    folders = _folders(incoming)
    _arrive(files["purchases"], incoming)
    jobs.customer_holiday_impact_stream(spark, folders, sf_dir, max_files_per_trigger=2)
    got = spark.read.parquet(f"{folders.output}/impact")
    d = DeliveryData(spark, sf_dir)
    want = hol.customer_holiday_impact(
        hol.customer_regions(d.purchases, d.buyers), hol.WindowCounts.from_windows(d.windows)
    )
    assert rows_of(got) == rows_of(want)


def test_one_alert_for_each_overdue_order(spark, duck, arrivals):
    _, incoming, files = arrivals
    folders = _folders(incoming)
    raised = []
    # Later files come first, so some orders arrive after their promised day; each call is a restart.
    for paths in (files["purchases"][2:3], files["purchases"][:2], files["purchases"][3:]):
        _arrive(paths, incoming)
        alerts.overdue_alert_stream(spark, folders, max_files_per_trigger=1)
        raised.append(rows_of(alerts.read_alerts(spark, folders)))
    assert 0 < len(raised[0]) < len(raised[1]) < len(raised[2])
    assert raised[0] <= raised[1] <= raised[2]
    assert_same_rows(alerts.read_alerts(spark, folders), duck, alerts.OVERDUE_ORDER_ALERTS_SQL)


@pytest.fixture(scope="module")
def foldered(sf_dir, tmp_path_factory):
    """The raw tables as Spark writes them: every table a folder of part files."""
    base = tmp_path_factory.mktemp("foldered")
    for name in ("purchases", "order_lines", "buyers", "holidays"):
        (base / f"{name}.parquet").mkdir()
        _split(sf_dir, name, 2, str(base / f"{name}.parquet"))
        for path in (base / f"{name}.parquet").iterdir():
            path.rename(path.with_name(path.name.replace(name, "part")))
    return str(base)


def test_overdue_alerts_from_folders_of_part_files(spark, duck, foldered):
    found = alerts.overdue_order_alerts(spark, foldered)
    assert_same_rows(found, duck, alerts.OVERDUE_ORDER_ALERTS_SQL)
    filed = found.inputFiles()[0].split("/alerts/")[0] + "/filed/batch_id=0"
    files = spark.read.parquet(filed).inputFiles()
    assert len(files) == spark.read.parquet(filed).select("due_month").distinct().count()


def test_customer_impact_from_folders_of_part_files(spark, duck, foldered):
    assert_same_rows(jobs.stream_customer_holiday_impact(spark, foldered), duck, CUSTOMER_HOLIDAY_IMPACT_SQL)


def test_monthly_volume_from_folders_of_part_files(spark, duck, foldered):
    assert_same_rows(jobs.stream_monthly_order_volume(spark, foldered), duck, jobs.STREAM_MONTHLY_ORDER_VOLUME_SQL)


def test_item_features_from_folders_of_part_files(spark, duck, foldered):
    assert_same_rows(jobs.stream_order_item_features(spark, foldered), duck, jobs.STREAM_ORDER_ITEM_FEATURES_SQL)
