"""Ingestion jobs: typed tables against SQL, quarantines, CSV readers and parsers."""

from __future__ import annotations

import os
import tempfile

import pytest

from leadtime.functions import parsing
from leadtime.sources import ingest, tables


def test_parsers_are_strict(spark):
    rows = [
        ("2023-02-28 23:59:59", "2/28/2023", "72,872,419", "0.778"),
        ("2023-02-30 10:00:00", "2/30/2023", "72872419", "1e3"),
        ("2022-03-01T10:00:00.000Z", "02/28/2023", "1,23", " 7.5"),
        ("23/02/2022 14:31", "2/28/23", "", ""),
        ("", "13/1/2023", None, None),
        (None, None, "999", "-2"),
    ]
    df = spark.createDataFrame(rows, "ts string, d string, n string, x string")
    got = df.select(
        parsing.strict_timestamp("ts").cast("string"),
        parsing.us_date("d").cast("string"),
        parsing.separated_integer("n"),
        parsing.decimal_number("x"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("2023-02-28 23:59:59", "2023-02-28", 72872419, 0.778),
        (None, None, None, None),
        (None, "2023-02-28", None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, 999, -2.0),
    ]


def test_purchase_quarantine_keeps_raw_rows(spark, odd_dir):
    raw = tables.read_raw(spark, odd_dir, "purchases")
    quarantined = ingest.quarantine_purchases(raw)
    clean = ingest.clean_purchases(raw)
    parsed = raw.filter(parsing.strict_timestamp("order_purchase_timestamp").isNotNull())
    assert quarantined.count() + parsed.count() == raw.count()
    assert clean.count() == parsed.select("order_id").distinct().count()
    assert set(quarantined.columns) == set(raw.columns) | {"reason"}


def test_holiday_quarantine(spark, sf_dir):
    raw = tables.read_raw(spark, sf_dir, "holidays")
    bad = [r.holiday_date for r in ingest.quarantine_holidays(raw).collect()]
    assert "2/30/2023" in bad
    assert ingest.clean_holidays(raw).count() + len(bad) == raw.count()


def test_csv_reader_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "holidays.csv")
    # Invented calendar rows; columns are shuffled and one extra column is added.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("city_lower,extra,holiday_type,state,holiday_date,english_name,local_name\r\n")
        fh.write('all,x,National,All,1/1/2023,"New Year, Day",Ano Novo\r\n')
        fh.write("são paulo,y,City,SP,1/25/2023,Founding Day,\r\n")
        fh.write("all,z,State,RJ,2/30/2023,Bad Day,Dia\r\n")
    raw = tables.read_raw(spark, folder, "holidays", fmt="csv")
    assert raw.columns == [f.name for f in tables.RAW["holidays"].fields]
    clean = {r.holiday_city_lower: r for r in ingest.clean_holidays(raw).collect()}
    assert clean["all"].english_name == "New Year, Day"
    assert clean["são paulo"].local_name is None
    assert ingest.quarantine_holidays(raw).count() == 1


def test_csv_header_spanning_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "states.csv")
    # Invented reference rows; the quoted header names contain line breaks.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"State\nName","Code","Capital","Largest\ncity","Area\n(km2)","Population",')
        fh.write('"Density","GDP\n(millions)","HDI"\n')
        fh.write('Alto Sul,AS,Porto,,"835,534","72,872,419",87.22,"2,686,186",0.778\n')
    raw = tables.read_csv_positional(spark, path, "states")
    rows = ingest.clean_states(raw).collect()
    assert len(rows) == 1
    assert (rows[0].code, rows[0].area_km2, rows[0].population, rows[0].hdi) == (
        "AS",
        835534,
        72872419,
        0.778,
    )
    assert rows[0].largest_city is None


def test_read_raw_routes_multiline_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Invented reference row under a header whose names contain line breaks.
    with open(os.path.join(folder, "states.csv"), "w", encoding="utf-8") as fh:
        fh.write('"State\nName","Code","Capital","Largest\ncity","Area\n(km2)","Population",')
        fh.write('"Density","GDP\n(millions)","HDI"\n')
        fh.write('Alto Sul,AS,Porto,,"835,534","72,872,419",87.22,"2,686,186",0.778\n')
    rows = ingest.clean_states(tables.read_raw(spark, folder, "states", fmt="csv")).collect()
    assert [(r.code, r.population) for r in rows] == [("AS", 72872419)]


def test_feature_table_from_csv_exports(spark, sf_dir):
    from leadtime.plans.features import build_feature_table
    from leadtime.sources.schemas import ALL_TABLES
    from tests.compare import rows_of

    folder = tempfile.mkdtemp(prefix="csv-exports-")
    for name in ALL_TABLES:
        if name in tables.POSITIONAL_CSV_TABLES:
            continue
        (
            tables.read_raw(spark, sf_dir, name)
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(folder, f"{name}.csv"))
        )
    from_csv = build_feature_table(spark, folder, tempfile.mkdtemp(prefix="f-csv-"), fmt="csv")
    from_parquet = build_feature_table(spark, sf_dir, tempfile.mkdtemp(prefix="f-pq-"))
    assert rows_of(from_csv) == rows_of(from_parquet)
