"""Whole releases of the star, the record store that grows by months, and premiums against demand."""

from __future__ import annotations

import json
import random
from datetime import datetime

import numpy as np
import pytest

from permitlake.operators.bids import clean_rounds
from permitlake.operators.star import category_dim
from permitlake.plans import etl, releases as published, reports
from permitlake.plans.record_store import RecordStore, append_by_month
from permitlake.plans.releases import Releases, publish_quarters
from permitlake.plans.warehouse import Warehouse
from permitlake.schemas import API_RESPONSES, BID_FIELDS, BID_RECORDS, DOC_FILES, STAR_TABLES

BATCH = "response_id long, record_pos int, record_id long, " + ", ".join(f"{c} string" for c in BID_FIELDS) + ", landed_at timestamp"


def _response(number, landed, *records):
    """A made-up page of the feed; records are (id, month, class, premium)."""
    rows = [{"_id": i, "month": month, "bidding_no": "1", "vehicle_class": name, "quota": "10", "bids_success": "9",
             "bids_received": "20", "premium": premium} for i, month, name, premium in records]
    return number, "p", None, landed, 200, json.dumps({"success": True, "result": {"records": rows}})


def _file(path, changed, text):
    return path, changed, len(text), text.encode()


def _rows(frame):
    return sorted((str(tuple(row)) for row in frame.select(*sorted(frame.columns)).collect()))


@pytest.fixture(scope="module")
def landed(spark):
    """Made-up feed and documents: a quarter without documents yet, two with releases, one page that changes old months."""
    responses = [_response(1, datetime(2024, 2, 1), (1, "2024-01", "Category A", "100")),
                 _response(2, datetime(2024, 5, 1), (2, "2024-01", "Category A", "301"), (3, "2024-04", "Category B", "n/a")),
                 _response(3, datetime(2024, 12, 31, 23), (4, "2024-01", "Category A", "7"), (5, "2024-11", "Category E", "1e25"))]
    files = [_file("b", datetime(2024, 4, 1), "(g/km) A1 Alto (Cat A), Brio (electric), Cora (Cat B)"),
             _file("a", datetime(2024, 10, 2), "(g/km) B Dart (Cat B)\fEcho (Cat A)"), _file("c", datetime(2024, 1, 1), "")]
    return spark.createDataFrame(responses, API_RESPONSES), spark.createDataFrame(files, DOC_FILES)


def test_each_release_equals_a_full_run(spark, landed, scratch_dir):
    responses, files = landed
    releases = Releases(spark, f"{scratch_dir}/releases")
    report = [tuple(row) for row in publish_quarters(responses, files, releases).collect()]
    assert sorted({row[:2] for row in report}) == [(2024, 2), (2024, 4)]  # nothing listed in the first, nothing landed in the third
    for quarter, end in ((2, "2024-07-01"), (4, "2025-01-01")):
        full = Warehouse(spark, f"{scratch_dir}/full{quarter}")
        etl.full_refresh(responses.where(f"landed_at < '{end}'"), files.where(f"modification_time < '{end}'"), full)
        for name in STAR_TABLES:
            assert _rows(releases.live(2024, quarter).read(name)) == _rows(full.read(name))
    assert releases.live().root == releases.live(2024, 4).root
    # The fact of January changes and November is new; two cars join.
    assert {row[2]: row[3:] for row in report if row[1] == 4} == {
        "date_dim": (2, 1, 0), "category_dim": (3, 0, 0), "car_reference": (4, 2, 0), "fact_monthly": (2, 2, 1)}


def test_a_release_that_fails_leaves_the_live_one(spark, landed, scratch_dir, monkeypatch):
    releases = Releases(spark, f"{scratch_dir}/releases")
    with pytest.raises(Exception):
        releases.live()
    publish_quarters(*landed, releases)
    live = releases.live().root
    check = published.check_star
    monkeypatch.setattr(published, "check_star", lambda star: [("fact_monthly", "made up", 1)])
    assert publish_quarters(*landed, releases).isEmpty()
    assert releases.live().root == live

    def stop_after_first(star):
        monkeypatch.setattr(published, "check_star", stop)
        return check(star)

    def stop(star):
        raise KeyboardInterrupt

    monkeypatch.setattr(published, "check_star", stop_after_first)
    with pytest.raises(KeyboardInterrupt):  # stopped when an older quarter was published again
        publish_quarters(*landed, releases)
    assert releases.live().root == live


def test_record_store_equals_one_pass_over_all_rows(spark, scratch_dir):
    dice = random.Random(4)
    rows = []
    for n in range(400):
        fields = ["2024-01", "1", dice.choice(["Category A", "category a", None]), *[dice.choice(["1", None, ""])] * 4]
        record_id = dice.choice([None, 7, 7, 7, *range(100)])
        rows.append((n // 5, n % 5, record_id, *(["2024-01", "1", "Category A"] + ["1"] * 4 if record_id == 7 and n % 9 else fields),
                     datetime(2024, dice.randint(1, 4), 1 + n // 20)))
    stored, counts, conflicts = {}, {}, []
    for row in sorted(rows, key=lambda r: (r[-1], r[0], r[1])):
        month = counts.setdefault(202400 + row[-1].month, [0, 0, 0, 0, 0])
        record_id, fields = row[2], row[3:10]
        if record_id is not None and record_id not in stored:
            stored[record_id] = fields
            month[0] += 1
            month[3] += fields[2] == "category a"
        elif record_id is not None and stored[record_id] == fields:
            month[1] += 1
        else:
            month[2] += 1
            conflicts.append(row[:3])
        month[4] = len(stored)
    frame = spark.createDataFrame(rows, BATCH).repartition(6)
    store = RecordStore(Warehouse(spark, f"{scratch_dir}/store"))
    for _ in range(2):  # run again, it leaves the same store
        assert {row[0]: list(row[1:]) for row in append_by_month(frame, store).collect()} == counts
        months = sorted(counts)
        assert {row[0]: tuple(row[1:]) for row in store.records(months).collect()} == stored
        assert store.records(months).count() == len(stored)
        assert sorted(map(str, store.conflicts(months).select("response_id", "record_pos", "record_id").collect())) == sorted(
            f"Row(response_id={a}, record_pos={b}, record_id={c})" for a, b, c in conflicts)
    assert append_by_month(frame.limit(0), store).isEmpty()


def test_correlations_equal_numpy(spark):
    dice = random.Random(6)
    rounds = [(n, f"{2020 + n % 3}-05", "1", "Category A", str(dice.randint(1, 90)), "1", str(dice.randint(1, 900)),
               str(dice.randint(1, 10**5)) + ("e180" if n % 3 == 1 else "")) for n in range(90)]
    odd = [(100, "2020-05", "1", "Category A", "0", "1", "5", "5"), (101, "2020-05", "1", "Category A", "5", "1", "-", "5"),
           (102, "2021-01", "1", "Category B", "5", "1", "9", "5"), (103, "2022-01", "1", "Category B", "5", "1", "9", "5"),
           (104, "2022-02", "1", "Category B", "5", "1", "8", "6")]
    found = {tuple(row[:2]): tuple(row[2:]) for row in reports.premium_vs_demand(
        clean_rounds(spark.createDataFrame(rounds + odd, BID_RECORDS)), category_dim(spark)).collect()}
    for year in (2020, 2021, 2022):
        of_year = [r for r in rounds if r[1][:4] == str(year)]
        quota, bids, premium = (np.array([float(r[i].split("e")[0]) for r in of_year]) for i in (4, 6, 7))
        assert found.pop(("Category A", year)) == pytest.approx((30, np.corrcoef(premium, bids / quota)[0, 1], np.corrcoef(premium, quota)[0, 1]))
    assert found == {("Category B", 2021): (1, None, None), ("Category B", 2022): (2, -1.0, None)}
