"""Constraint checks, the gated load, the full run and restartable streams."""

from __future__ import annotations

import json
import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from permitlake.operators.quality import star_constraint_report
from permitlake.plans import etl
from permitlake.plans.warehouse import StarCheckError, Warehouse, load_star
from permitlake.schemas import (BID_RECORDS, CAR_TABLE, CATEGORY_TABLE, DATE_TABLE, DOC_PAGES,
                                FACT_TABLE)
from tests.conftest import data_dir
from tests.fixtures import BID_ROWS, PAGE_ROWS


@pytest.fixture()
def star(spark):
    bids = spark.createDataFrame(BID_ROWS, BID_RECORDS)
    pages = spark.createDataFrame(PAGE_ROWS, DOC_PAGES)
    return etl.build_star(bids, pages)


def report(star, profile="pipeline"):
    return {(r.table_name, r.check): r.violations
            for r in star_constraint_report(star, profile).collect()}


def test_clean_star_passes_all_eleven_checks(star):
    got = report(star)
    assert len(got) == 11 and set(got.values()) == {0}


def test_violation_cases(spark, star):
    dup_date = dict(star)
    dup_date[DATE_TABLE] = star[DATE_TABLE].unionByName(
        spark.createDataFrame([(202301, 2023, 1, 1)], star[DATE_TABLE].schema))
    assert report(dup_date)[(DATE_TABLE, "primary_key")] == 1

    fact = star[FACT_TABLE]
    orphan = dict(star)
    orphan[FACT_TABLE] = fact.unionByName(fact.limit(1).withColumn("fact_id", F.lit(99).cast("long"))
                                          .withColumn("category_id", F.lit(9)))
    assert report(orphan)[(FACT_TABLE, "foreign_key_category")] == 1

    null_key = dict(star)
    null_key[FACT_TABLE] = fact.unionByName(fact.limit(1).withColumn("fact_id", F.lit(98).cast("long"))
                                            .withColumn("category_id", F.lit(None).cast("int")))
    assert set(report(null_key).values()) == {0}
    assert report(null_key, "notebook")[(FACT_TABLE, "not_null")] == 1

    no_name = dict(star)
    no_name[CAR_TABLE] = star[CAR_TABLE].unionByName(
        spark.createDataFrame([(50, "A1", None, 1)], star[CAR_TABLE].schema))
    for profile in ("pipeline", "notebook"):
        # The notebook rules also require the band, which the pipeline star leaves NULL for one car.
        baseline = report(star, profile)[(CAR_TABLE, "not_null")]
        assert report(no_name, profile)[(CAR_TABLE, "not_null")] == baseline + 1


def test_failed_gate_writes_nothing_and_reload_is_idempotent(spark, star, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    first = {r.table_name: r.row_count for r in load_star(star, wh).collect()}
    assert first == {DATE_TABLE: 4, CATEGORY_TABLE: 3, CAR_TABLE: 8, FACT_TABLE: 6}
    again = {r.table_name: r.row_count for r in load_star(star, wh).collect()}
    assert again == first
    before = sorted(tuple(r) for r in wh.read(FACT_TABLE).collect())
    bad = dict(star)
    bad[CAR_TABLE] = star[CAR_TABLE].unionByName(
        spark.createDataFrame([(50, "A1", None, 1)], star[CAR_TABLE].schema))
    with pytest.raises(StarCheckError):
        load_star(bad, wh)
    assert sorted(tuple(r) for r in wh.read(FACT_TABLE).collect()) == before
    assert wh.read(CAR_TABLE).count() == 8


def test_full_run_stops_when_a_source_is_empty(spark, scratch_dir):
    folder = data_dir("sf0.001")
    responses = spark.read.parquet(f"{folder}/api_responses.parquet")
    files = spark.read.parquet(f"{folder}/doc_files.parquet")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    with pytest.raises(etl.EmptySourceError):
        etl.full_refresh(responses, files.limit(0), wh)
    with pytest.raises(etl.EmptySourceError):
        etl.full_refresh(responses.filter("response_id < 0"), files, wh)
    assert not os.path.exists(os.path.join(scratch_dir, "wh", FACT_TABLE))


def _land(spark, src_folder, landing, name, part):
    """Lands one slice of a table as a new file in the landing folder."""
    rows = spark.read.parquet(f"{src_folder}/{name}.parquet")
    ordered = rows.orderBy(rows.columns[0])
    n = rows.count()
    half = ordered.limit(n // 2) if part == 0 else ordered.offset(n // 2)
    out = os.path.join(os.path.dirname(landing), f"written-{name}-{part}")
    half.coalesce(1).write.parquet(out)
    produced = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(out, produced), os.path.join(landing, f"{name}-{part}.parquet"))


def _land_in_parts(spark, folder):
    """Responses made up for the test, stored as a folder of part files; one of them failed."""
    def body(i):
        record = {"_id": i, "month": f"2023-0{i % 4 + 1}", "bidding_no": "1", "vehicle_class": "Category A", "quota": "10",
                  "bids_success": "9", "bids_received": "20", "premium": str(1000 + i)}
        return json.dumps({"success": i != 7, "result": {"records": [record, record]}})
    at = datetime(2024, 1, 1)
    rows = [(i, f"page-{i}", at, at, 200, body(i)) for i in range(20)]
    spark.createDataFrame(rows, "response_id long, source_path string, fetched_at timestamp, landed_at timestamp, "
                          "http_status int, body string").repartition(4).write.parquet(f"{folder}/api_responses.parquet")
