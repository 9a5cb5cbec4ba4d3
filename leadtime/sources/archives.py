"""Parallel ingestion of zipped CSV exports.

Spark's CSV reader cannot decode zip archives, so archives are loaded with
the ``binaryFile`` source (one row per archive) and opened inside
``mapInPandas``: each task streams the members of its archives through
Python's CSV reader in chunks of rows, yielding Arrow batches of text
columns. Columns are
matched by header name and cast to the declared schema afterwards, with
Spark's own casts. Archives are spread over tasks, so many archives ingest
in parallel; one archive is read by one task (up to about 2 GB), so large
exports should be split into several archives.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadtime.sources.schemas import RAW

CHUNK_ROWS = 100_000


def _member_rows(columns: list[str], member_glob: str, chunk_rows: int):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        if member.endswith("/") or not _matches(member, member_glob):
                            continue
                        with archive.open(member) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                            for chunk in _chunks(text, columns, chunk_rows):
                                chunk["archive"] = path
                                chunk["member"] = member
                                yield chunk

    return extract


def _chunks(text, columns: list[str], chunk_rows: int) -> Iterator[pd.DataFrame]:
    """Rows of one CSV member in frames of ``chunk_rows``, columns picked by header.

    An unquoted empty field is a null and a quoted one (``""``) an empty
    string, so nulls and empty strings written by Spark's CSV writer both
    survive; surrounding spaces are kept as written.
    """
    reader = csv.reader(text, quoting=csv.QUOTE_NOTNULL)
    header = next(reader, None)
    if header is None:
        return
    position = {name: i for i, name in enumerate(header)}
    picks = [position.get(c) for c in columns]
    rows: list[list[str | None]] = []
    for record in reader:
        if not record:
            continue
        rows.append([record[i] if i is not None and i < len(record) else None for i in picks])
        if len(rows) >= chunk_rows:
            yield pd.DataFrame(rows, columns=columns, dtype=object)
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def _matches(member: str, pattern: str) -> bool:
    import fnmatch

    return fnmatch.fnmatch(member.rsplit("/", 1)[-1], pattern)


def read_zipped_csv(
    spark: SparkSession,
    path: str,
    table: str,
    member_glob: str = "*.csv",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Rows of every CSV member of the zip archives under ``path``.

    ``path`` may be a folder or a glob of archives. The result has the
    declared columns of ``table`` (values cast by header name, null where
    they do not fit), plus ``archive`` and ``member`` naming each row's
    source.
    """
    schema = RAW[table]
    columns = schema.fieldNames()
    text = StructType(
        [StructField(c, StringType(), True) for c in columns]
        + [StructField("archive", StringType(), True), StructField("member", StringType(), True)]
    )
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    rows = archives.select("path", "content").mapInPandas(
        _member_rows(columns, member_glob, chunk_rows), schema=text
    )
    return rows.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
        "archive",
        "member",
    )
