"""CSV exports keep every value."""

from __future__ import annotations

import datetime as dt
import tempfile

from leadtime.sources.sinks import export_csv


def test_csv_round_trip_keeps_text_and_digits(spark):
    texts = [None, "", " ", " São Paulo ", 'a "b", c', '"', '""', "\\", 'x\\"', "two\nlines", "cr\rlf\r\n", "null", "#x", "\t", ","]
    time = dt.datetime(2022, 3, 1, 10, 0, 59)
    rows = [(t, t, 0.1 + i / 3, i, time if i % 2 else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, b string, x double, n long, at timestamp_ntz").repartition(3)
    path = tempfile.mkdtemp(prefix="csv-")
    for _ in range(2):
        found = export_csv(spark, df, path)
        assert found.dtypes == df.dtypes
        assert sorted(map(tuple, found.collect()), key=lambda r: r[3]) == rows
