"""Landed files, catalog tables and SQL reports, written to a fresh folder and read back."""

from __future__ import annotations

import json
import os

from permitlake.operators.quality import column_types
from permitlake.plans import etl, reports, sql_reports
from permitlake.plans.warehouse import CatalogWarehouse, load_star
from permitlake.schemas import BID_RECORDS, DOC_PAGES
from permitlake.sources import files as file_src
from permitlake.sources import responses as feed
from tests.fixtures import BID_ROWS, PAGE_ROWS


def test_response_files_round_trip(spark, scratch_dir):
    # Made-up landed bodies, one per file.
    bodies = {"a.json": {"success": True, "result": {"records": [{"_id": 1, "month": "2023-01"}]}},
              "b.json": {"success": False}}
    for name, body in bodies.items():
        with open(os.path.join(scratch_dir, name), "w") as fh:
            json.dump(body, fh, indent=2)
    with open(os.path.join(scratch_dir, "c.json"), "w") as fh:
        fh.write('{"success": tr')
    landed = feed.read_response_files(spark, scratch_dir, "*.json")
    status = {os.path.basename(r.source_path): r.status for r in
              feed.classify(feed.parse_bodies(landed)).collect()}
    assert status == {"a.json": "ok", "b.json": "failed", "c.json": "corrupt"}
    assert [(r.record_id, r.month) for r in feed.flatten_records(landed).collect()] == [(1, "2023-01")]


def test_binary_files_round_trip(spark, scratch_dir):
    # Made-up document files: two pages of text and one unreadable file.
    with open(os.path.join(scratch_dir, "doc1.txt"), "wb") as fh:
        fh.write("(g/km) A1 Alto (Cat A)\x0cB Fern (Cat B)".encode())
    with open(os.path.join(scratch_dir, "doc2.txt"), "wb") as fh:
        fh.write(b"\xff\xfe\x00")
    files = file_src.read_document_files(spark, scratch_dir, "*.txt")
    pages = sorted((os.path.basename(r.path), r.page_no, r.text, r.error)
                   for r in file_src.extract_pages(files).collect())
    assert pages == [("doc1.txt", 1, "(g/km) A1 Alto (Cat A)", None),
                     ("doc1.txt", 2, "B Fern (Cat B)", None), ("doc2.txt", None, None, "not_utf8")]


def test_catalog_warehouse_and_sql_reports(spark):
    bids = spark.createDataFrame(BID_ROWS, BID_RECORDS)
    pages = spark.createDataFrame(PAGE_ROWS, DOC_PAGES)
    star = etl.build_star(bids, pages)
    wh = CatalogWarehouse(spark, "permit_test")
    counts = {r.table_name: r.row_count for r in load_star(star, wh).collect()}
    assert counts["fact_monthly"] == 6
    first, second = sql_reports.run_sample_reports(spark, "permit_test")
    expected_first = reports.premium_by_category(wh.read("fact_monthly"), wh.read("category_dim"))
    assert sorted(first.collect()) == sorted(expected_first.collect())
    assert sorted(tuple(r) for r in first.collect()) == [
        ("Category A", 80333.5, 1), ("Category B", 107500.0, 2), ("Category E", 120000.0, 3)]
    assert sorted(r.car_model for r in second.collect()) == ["A1 Alto", "A2 Dart  sport", "Echo (Cat\nA)"]
    wh.append("category_dim", wh.read("category_dim").limit(0))
    assert wh.read("category_dim").count() == 3


def test_column_types(spark):
    df = spark.createDataFrame([(1, ("a", 2))], "x int, s struct<a: string, b: int>")
    assert sorted(tuple(r) for r in column_types(df).collect()) == [
        ("s", "struct<a:string,b:int>"), ("s.a", "string"), ("s.b", "int"), ("x", "int")]
