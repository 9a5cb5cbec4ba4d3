"""Zipped CSV ingestion: archives built here, read back in parallel."""

from __future__ import annotations

import os
import tempfile
import zipfile

from leadtime.sources.archives import read_zipped_csv


def test_members_are_read_by_header(spark):
    folder = tempfile.mkdtemp(prefix="zips-")
    # Invented payment rows; the second member has shuffled columns and an extra one.
    first = (
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
        "a1,1,credit_card,3,10.50\n"
        "a1,2,voucher,1,\n"
    )
    second = (
        "payment_value,order_id,note,payment_type,payment_sequential,payment_installments\n"
        '"1,000.00",b2,"x, y",bank_slip,1,0\n'
        "7.25,c3,,debit_card,1,1\n"
    )
    with zipfile.ZipFile(os.path.join(folder, "payments-1.zip"), "w") as z:
        z.writestr("export/payments-a.csv", first)
        z.writestr("export/readme.txt", "not a table")
    with zipfile.ZipFile(os.path.join(folder, "payments-2.zip"), "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("payments-b.csv", second)
    rows = read_zipped_csv(spark, folder, "payments").collect()
    got = sorted((r.order_id, r.payment_sequential, r.payment_type, r.payment_installments,
                  None if r.payment_value is None else float(r.payment_value)) for r in rows)
    assert got == [
        ("a1", 1, "credit_card", 3, 10.5),
        ("a1", 2, "voucher", 1, None),
        ("b2", 1, "bank_slip", 0, None),
        ("c3", 1, "debit_card", 1, 7.25),
    ]
    assert {r.member for r in rows} == {"export/payments-a.csv", "payments-b.csv"}


def test_many_archives_round_trip(spark, sf_dir, tmp_path):
    from leadtime.sources.tables import read_raw
    from tests.compare import rows_of

    raw = read_raw(spark, sf_dir, "buyers")
    pdf = raw.toPandas()
    for i in range(3):
        part = pdf.iloc[i::3]
        with zipfile.ZipFile(tmp_path / f"buyers-{i}.zip", "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr(f"buyers-{i}.csv", part.to_csv(index=False))
    back = read_zipped_csv(spark, str(tmp_path), "buyers").drop("archive", "member")
    assert rows_of(back) == rows_of(raw)
