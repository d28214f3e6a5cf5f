"""Revised results, paging gaps, car versions and the database that grows by appends, against plain Python."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from permitlake.operators.bids import latest_reports, replaced_reports
from permitlake.operators.coverage import uncovered
from permitlake.operators.documents import car_history
from permitlake.operators.sequence import number_runs
from permitlake.plans import document_jobs, etl, sql_reports, star_jobs
from permitlake.plans.common import job_warehouse
from permitlake.plans.warehouse import CatalogWarehouse, StarCheckError, backfill_star
from permitlake.schemas import API_RESPONSES, BID_RECORDS, CAR_TABLE, DOC_PAGES, STAR_TABLES
from permitlake.sources.responses import paging
from tests.conftest import data_dir
from tests.fixtures import BID_ROWS, PAGE_ROWS


def test_uncovered_positions_equal_a_set_of_positions(spark):
    dice = random.Random(3)
    rows = [(key, start, start + dice.randint(0, 9)) for key, most in (("a", 900), (None, 80), ("c", 60))
            for start in (dice.randrange(most) for _ in range(most // 5))]
    totals = {"a": 880, None: 100, "c": 30, "d": 7, "e": 0}
    expected = []
    for key, total in totals.items():
        missing = sorted(set(range(total)) - {p for k, a, b in rows if k == key for p in range(a, b)})
        for _, run in groupby(enumerate(missing), lambda pair: pair[1] - pair[0]):
            run = [p for _, p in run]
            expected.append((key, run[0], run[-1], len(run)))
    frames = (spark.createDataFrame(rows + rows[:50], "k string, start long, stop long"),
              spark.createDataFrame(list(totals.items()), "k string, total long"))
    for partitions in (1, 7, 40):  # most rows belong to one key and lie in many ranges
        assert sorted(map(tuple, uncovered(*frames, "k", partitions).collect()), key=str) == sorted(expected, key=str)


def test_paging_reads_bare_whole_numbers_only(spark):
    """Made-up envelopes: offsets and totals in several forms."""
    def body(offset, total="50", resource='"r"', records="[{}, {}]", success="true"):
        return '{"success": %s, "result": {"resource_id": %s, "records": %s, "offset": %s, "total": %s}}' % (
            success, resource, records, offset, total)

    bodies = [body("10"), body("0", resource="7"), body("3", records="[]"), body(' 999999999999999999 '),
              body("-0"), body("5", total="-0"), body("0", resource='"-0, "'), body("5.0"), body("5e0"), body('"5"'), body("null"), body("-5"),
              body("1000000000000000000"), body("5", success="false"), body("5", records="null"), None, "{"]
    rows = [(n, "p", None, None, 200, text) for n, text in enumerate(bodies)]
    assert sorted(map(tuple, paging(spark.createDataFrame(rows, API_RESPONSES)).collect()), key=str) == sorted([
        ("r", 10, 12, 50), (None, 0, 2, 50), ("r", 3, 3, 50), ("r", 10**18 - 1, 10**18 + 1, 50), ("-0, ", 0, 2, 50)], key=str)


def test_current_and_replaced_reports(spark):
    dice = random.Random(5)
    rows = [(n, f"2023-0{dice.randint(1, 3)}", "1", dice.choice(["Category A", "category a", None]), None if n % 4 == 0 else str(n), "1", "n/a", str(n))
            for n in range(60)]
    dice.shuffle(rows)
    frame = spark.createDataFrame(rows + rows[:20], BID_RECORDS).repartition(5)
    latest = latest_reports(frame)
    groups = {}
    for row in rows:
        groups.setdefault(row[1:4], []).append(row)
    assert sorted(map(tuple, latest.collect()), key=str) == sorted(((*max(g), len(g)) for g in groups.values()), key=str)
    replaced = sorted(map(tuple, replaced_reports(frame, latest).collect()))
    assert replaced == sorted(row for row in rows if row != max(groups[row[1:4]]))


def test_runs_of_one_large_key(spark):
    dice = random.Random(8)
    rows = [(key, n, dice.choice(["x", "x", "y", None])) for key, size in (("big", 500), (None, 30), ("one", 1)) for n in range(size)]
    expected, last = {}, {}
    for key, n, value in rows:
        run, before = last.get(key, (0, "none"))
        last[key] = (run + (value != before), value)
        expected[key, n] = last[key][0]
    for partitions in (1, 9):
        runs = number_runs(spark.createDataFrame(rows, "k string, n int, v string"), ["k"], ["n"], ["v"], "run", partitions)
        assert {(r.k, r.n): r.run for r in runs.collect()} == expected


def test_versions_of_a_car(spark):
    """Made-up listings: a band that is not valid, a model that comes back, equal times, a repeated entry."""
    day = datetime(2024, 1, 1)
    texts = [("a", 0, "(g/km) A1 Alto (Cat A), Brio\n X (Cat B), Alto (Cat B)"), ("b", 1, "(g/km) A1 Alto (Cat A), Dart (electric)"),
             ("d", 2, "(g/km) T Alto (Cat A)"), ("c", 2, "(g/km) A2 Alto (Cat A), Brio X (Cat B)"), ("e", 3, "no models"),
             ("f", 4, "(g/km) U1 Alto (Cat A)"), ("g", 5, "(g/km) A1 Alto (Cat A), Brio X (Cat A)")]
    frame = spark.createDataFrame([(p, day + timedelta(n), t) for p, n, t in texts], "path string, modification_time timestamp, text string")
    at = [day + timedelta(n) for n in range(6)]
    assert sorted(map(tuple, car_history(frame).collect()), key=str) == sorted([
        ("Alto", 1, "A1", 1, at[0], at[2], 2), ("Alto", 2, "A2", 1, at[2], at[2], 1), ("Alto", 3, None, 1, at[2], at[5], 2),
        ("Alto", 4, "A1", 1, at[5], None, 1), ("Brio X", 1, "A1", 2, at[0], at[2], 1), ("Brio X", 2, "A2", 2, at[2], at[5], 1),
        ("Brio X", 3, "A1", 1, at[5], None, 1)], key=str)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_agrees_with_the_parsed_models(spark, sf):
    """Every model that the files list in a category has versions, and each file is counted once."""
    found = document_jobs.car_reference_history(spark, data_dir(sf)).collect()
    pages = document_jobs.extract_document_pages(spark, data_dir(sf)).where("error is null")
    from permitlake.operators import documents as ops
    parsed = ops.extract_models(ops.assemble_documents(pages, "path"), "path", strip_band=True).where("category is not null").collect()
    listed = {(r.path, re.sub(r"\s+", " ", r.car_model)) for r in parsed}
    counts = {}
    for r in found:
        counts[r.car_model] = counts.get(r.car_model, 0) + r.documents
    assert counts == {model: sum(m == model for _, m in listed) for _, model in listed}


def test_permit_cost_by_model(spark, tmp_path):
    spark.createDataFrame(BID_ROWS, BID_RECORDS).write.parquet(f"{tmp_path}/bid_records.parquet")
    spark.createDataFrame(PAGE_ROWS + [(4, 1, "(g/km) A1 Alto (Cat A), Brio (Cat A)")], DOC_PAGES).write.parquet(f"{tmp_path}/doc_pages.parquet")
    a, b = ("Category A", 202403, 70000.0), ("Category B", 202312, 115000.0)
    assert sorted(map(tuple, star_jobs.permit_cost_by_model(spark, str(tmp_path)).collect()), key=str) == sorted([
        ("Alto", "A1", *a), ("Brio", "A1", *b), ("Brio", "A1", *a), ("Dart sport", "A2", *a), ("Echo (Cat A)", "A2", *a),
        ("Fern", "B", *b), ("Tern", None, *a), ("Halo", "C1", *b), ("Iris", "C4", *b)], key=str)
    no_b = spark.createDataFrame(BID_ROWS[:1], BID_RECORDS)
    no_b.write.mode("overwrite").parquet(f"{tmp_path}/bid_records.parquet")
    left = {r.category_code: (r.date_id, r.permit_premium) for r in star_jobs.permit_cost_by_model(spark, str(tmp_path)).collect()}
    assert left == {"Category A": (202301, 80000.0), "Category B": (None, None)}


def test_a_database_grown_by_appends_holds_the_loaded_star(spark):
    folder = data_dir("sf0.01")
    star_jobs.load_star(spark, folder).collect()
    loaded = job_warehouse(spark, "load_star", folder)
    for _ in range(2):
        grown = star_jobs.backfill_warehouse(spark, folder, "grown").orderBy("year").collect()
        total = 0
        for year in grown:
            total += year.fact_rows
            assert year.total_fact_rows == total and 0 < year.date_rows <= 12
        assert total == loaded.read("fact_monthly").count()
        for table in STAR_TABLES:
            assert sorted(map(tuple, spark.table(f"grown.{table}").collect()), key=str) == sorted(
                map(tuple, loaded.read(table).collect()), key=str)
    premiums, models = sql_reports.run_sample_reports(spark, "grown")
    assert sorted(premiums.collect()) == sorted(star_jobs.premium_by_category(spark, folder).collect())
    assert sorted(models.collect()) == sorted(document_jobs.recommend_models(spark, folder).collect())


def test_a_failed_check_leaves_the_database_alone(spark):
    star = etl.build_star(spark.createDataFrame(BID_ROWS, BID_RECORDS), spark.createDataFrame(PAGE_ROWS, DOC_PAGES))
    bad = {**star, CAR_TABLE: star[CAR_TABLE].withColumn("car_model", F.lit(None).cast("string"))}
    with pytest.raises(StarCheckError):
        backfill_star(bad, "untouched")
    assert not spark.catalog.databaseExists("untouched")
    backfill_star(star, "untouched")
    with pytest.raises(StarCheckError):
        backfill_star(bad, "untouched")
    assert spark.table("untouched.fact_monthly").count() == 6


def test_append_matches_columns_by_name(spark):
    wh = CatalogWarehouse(spark, "appended")
    wh.create("rows", spark.createDataFrame([(1, "a")], "n int, t string").schema)
    wh.append("rows", spark.createDataFrame([("a", 1)], "t string, n int"))
    wh.append("rows", spark.createDataFrame([(2, "b")], "n int, t string"))
    assert sorted(map(tuple, wh.read("rows").collect())) == [(1, "a"), (2, "b")]
