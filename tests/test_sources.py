"""Sources and sinks on local files."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from erpflow.plans.invoices import b_order_hdr_typed
from erpflow.sources.io import VersionedTable, append_rows, archive_year, csv_report, csv_scan, truncate_reload

from builders import table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_csv_report_is_one_file_with_a_header(spark):
    path = os.path.join(scratch(), "report")
    df = spark.range(100).repartition(7).withColumn("t", F.lit("x"))
    written = csv_report(df, path)
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1 and written.endswith(os.path.basename(parts[0]))
    with open(parts[0]) as fh:
        assert fh.readline().strip() == "id,t"
    assert csv_scan(spark, path).count() == 100


def test_csv_report_keeps_blanks_in_values(spark):
    path = os.path.join(scratch(), "report")
    csv_report(spark.createDataFrame([("SKU ", " x")], "item string, unit string"), path)
    assert [tuple(r) for r in csv_scan(spark, path).collect()] == [("SKU ", " x")]


def test_truncate_reload_keeps_the_stored_schema(spark):
    table = VersionedTable(spark, os.path.join(scratch(), "ledger"))
    table.write(spark.createDataFrame([(1, "a")], "id bigint, tag string"))
    with pytest.raises(Exception, match="made up"):
        truncate_reload(spark.sql("SELECT raise_error('made up') AS id, 'b' AS tag"), table)
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    back = truncate_reload(spark.createDataFrame([("7", "b", "extra")], "id string, tag string, other string"), table)
    assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == [("id", "bigint"), ("tag", "string")]
    assert [tuple(r) for r in back.collect()] == [(7, "b")]


def test_append_rows_by_column_list(spark):
    path = os.path.join(scratch(), "tx")
    append_rows(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    append_rows(spark.createDataFrame([("y", 2, "z")], "b string, a int, c string"), path, columns=["a", "b"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "x"), (2, "y")]


def test_archive_year_rewrites_only_that_year(spark):
    path = os.path.join(scratch(), "archive")
    rows = [dict(invoice_no=str(i), invoice_date=d, qty_shipped=q)
            for i, (d, q) in enumerate([("2019-05-01 00:00:00", 1), ("2020-05-01 00:00:00", 2), ("2020-12-31 23:59:59", 3)])]
    lines = table(spark, "invoice_line", rows)
    archive_year(lines, "invoice_date", 2019, path)
    archive_year(lines, "invoice_date", 2020, path)
    archive_year(lines.filter(F.col("invoice_no") != "2"), "invoice_date", 2020, path)
    got = sorted((r.year, r.invoice_no) for r in spark.read.parquet(path).collect())
    assert got == [(2019, "0"), (2020, "1")]


def test_typed_headers_quarantine_the_first_failing_date(spark):
    # Made-up headers with broken dates for the test.
    base = dict(CO_NUM="01", ORD_NUM="1", CUST_NUM="c", CUST_DESC="d", SEL_WHSE="04", USER_ID="u", TOT_ORD_DOL=1)
    hdr = table(spark, "b_order_hdr", [
        dict(base, ID="ok", ORD_DATE="2021-01-02", INV_DATE="", PCK_DATE="0000-00-00", REQ_DATE=None),
        dict(base, ID="no-order-date", ORD_DATE="", INV_DATE="2021-13-01"),
        dict(base, ID="bad-pick", ORD_DATE="2021-01-02", INV_DATE="2021-01-03", PCK_DATE="2021/01/04", REQ_DATE="x"),
    ])
    valid, quarantine = b_order_hdr_typed(hdr)
    assert [(r.ID, str(r.ORD_DATE), r.INV_DATE, str(r.PCK_DATE)) for r in valid.collect()] == [
        ("ok", "2021-01-02", None, "1900-01-01")]
    assert sorted((r.ID, r.reason) for r in quarantine.collect()) == [("bad-pick", "PCK_DATE"),
                                                                      ("no-order-date", "ORD_DATE")]


def test_missing_columns_are_named(spark, root, tmp_path):
    from erpflow.sources.tables import missing_columns

    assert missing_columns(spark, root) == {}
    spark.range(1).selectExpr("id AS location_id", "id AS inv_mast_uid", "0 AS qty_on_hand").write.parquet(f"file://{tmp_path}/inv_loc.parquet")
    assert missing_columns(spark, f"file://{tmp_path}", "inv_loc") == {"inv_loc": ["primary_supplier_id", "supplier_part_no", "qty_allocated"]}
