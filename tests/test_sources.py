"""CSV exports read by header into the typed ticket table."""

from __future__ import annotations

import tempfile

from curbside.sources.exports import ingest_exports, read_export


def _write_csv(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_exports_read_by_header_with_bad_values_kept_as_null(spark):
    base = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    # made-up export files; the second lists its columns in another order
    _write_csv(
        f"{base}/fy2021.csv",
        "Summons Number,Plate ID,Violation Code,Violation County,Street Name,Received At\n"
        "1001,ABC123,21,NULL,BROADWAY ,2021-01-02 03:04:05.123456\n"
        "1001,ABC123,21,NULL,BROADWAY ,2021-01-02 03:04:05.123456\n"
        "x99,,abc,K,\"MAIN ST, REAR\",not a time\n",
    )
    _write_csv(
        f"{base}/fy2022.csv",
        "Street Name,Violation Code,Summons Number,Days Parking In Effect    \n"
        "\"  SPACED  \",38,2002,YYYYYYY\n",
    )
    t = ingest_exports(spark, {2021: f"{base}/fy2021.csv", 2022: f"{base}/fy2022.csv"}, f"{base}/table")
    rows = sorted(t.collect(), key=lambda r: (r.fiscal_year, str(r.summons_number), str(r.violation_code)))
    assert len(rows) == 4
    first = [r for r in rows if r.summons_number == 1001]
    assert len(first) == 2 and first[0].violation_county == "NULL" and first[0].street_name == "BROADWAY "
    assert str(first[0].received_at) == "2021-01-02 03:04:05.123456"
    bad = [r for r in rows if r.summons_number is None][0]
    assert bad.plate_id is None and bad.violation_code is None and bad.received_at is None
    assert bad.street_name == "MAIN ST, REAR"
    other = [r for r in rows if r.fiscal_year == 2022][0]
    assert (other.summons_number, other.violation_code, other.street_name) == (2002, 38, "  SPACED  ")
    assert other.days_parking_in_effect == "YYYYYYY"

    # reloading one year replaces only that year's rows
    _write_csv(f"{base}/fy2022b.csv", "Summons Number\n3003\n3004\n")
    t2 = ingest_exports(spark, {2022: f"{base}/fy2022b.csv"}, f"{base}/table")
    by_year = {r.fiscal_year: r["count"] for r in t2.groupBy("fiscal_year").count().collect()}
    assert by_year == {2021: 3, 2022: 2}


def test_missing_columns_become_null(spark):
    base = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    _write_csv(f"{base}/a.csv", "Summons Number\n5\n")
    df = read_export(spark, f"{base}/a.csv", 2020)
    row = df.first()
    assert row.summons_number == 5 and row.fiscal_year == 2020 and row.plate_id is None


def test_line_breaks_inside_quoted_fields_need_multi_line(spark):
    base = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    # made-up export with a line break inside a quoted street name
    _write_csv(f"{base}/a.csv", 'Summons Number,Street Name\n7,"FIRST\nSECOND"\n8,THIRD\n')
    rows = sorted(read_export(spark, f"{base}/a.csv", 2021, multi_line=True).collect(),
                  key=lambda r: r.summons_number)
    assert [(r.summons_number, r.street_name) for r in rows] == [(7, "FIRST\nSECOND"), (8, "THIRD")]
