"""The Spark jobs agree with plain-Python versions on the landed tables."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from permitlake.plans import bid_jobs, document_jobs
from tests import brute
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def sf(request):
    return request.param


def table(sf, name):
    return pq.read_table(f"{data_dir(sf)}/{name}.parquet").to_pylist()


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (a is None and b is None) or (a is not None and b is not None
                                             and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9))
    return a == b


def assert_rows_equal(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(same(x, y) for x, y in zip(g, e)), (g, e)


@pytest.fixture(scope="module")
def page_rows(sf):
    return [(r["doc_id"], r["page_no"], r["text"]) for r in table(sf, "doc_pages")]


def test_assembled_text(spark, sf, page_rows):
    for job, sep, collapse in ((document_jobs.assemble_document_text, "\n", False),
                               (document_jobs.assemble_document_text_notebook, " ", True)):
        got = {r.doc_id: (r.text, r.pages) for r in job(spark, data_dir(sf)).collect()}
        assert got == brute.assemble(page_rows, sep, collapse)


def test_fact_builds(spark, sf):
    rows = [tuple(r.values()) for r in table(sf, "bid_records")]
    for job, notebook, thousands in ((bid_jobs.build_bid_star, False, False),
                                     (bid_jobs.build_bid_star_notebook, True, False),
                                     (bid_jobs.fact_with_thousands, False, True)):
        got = sorted(tuple(r) for r in job(spark, data_dir(sf)).collect())
        assert_rows_equal(got, brute.fact(rows, notebook, thousands))


def test_added_reports(spark, sf):
    from permitlake.plans import star_jobs
    rows = [tuple(r.values()) for r in table(sf, "bid_records")]
    fact = brute.fact(rows)
    codes = {1: "Category A", 2: "Category B", 3: "Category E"}
    got = {(r.category_code, r.date_id): r for r in star_jobs.subscription_by_month(spark, data_dir(sf)).collect()}
    assert len(got) == len(fact)
    for _, d, c, q, s_, rcv, _ in fact:
        r = got[(codes[c], d)]
        assert (r.monthly_quota, r.bids_received_monthly, r.bids_success_monthly) == (q, rcv, s_)
        assert same(r.subscription_ratio, rcv / q if q else None)
    mom = {(r.category_code, r.date_id): r for r in star_jobs.premium_month_over_month(spark, data_dir(sf)).collect()}
    last = {}
    for _, d, c, *_, mean in fact:
        r = mom[(codes[c], d)]
        prev = last.get(c)
        assert r.previous_date_id == (prev[0] if prev else None)
        assert same(r.change, mean - prev[1] if prev else None)
        last[c] = (d, mean)


def test_gap_and_yearly_quota(spark, sf):
    from permitlake.plans import star_jobs
    rows = [tuple(r.values()) for r in table(sf, "bid_records")]
    fact = brute.fact(rows)
    by_month = {}
    yearly = {}
    for _, d, c, q, s_, rcv, mean in fact:
        by_month.setdefault(d, {})[c] = mean
        y = yearly.setdefault((c, d // 100), [0, 0, 0, 0])
        y[0] += 1
        y[1] += q
        y[2] += rcv
        y[3] += s_
    got = {r.date_id: r for r in star_jobs.premium_gap_by_month(spark, data_dir(sf)).collect()}
    assert set(got) == set(by_month)
    for d, m in by_month.items():
        r = got[d]
        assert same(r.premium_a, m.get(1)) and same(r.premium_b, m.get(2)) and same(r.premium_e, m.get(3))
        gap = m[2] - m[1] if 1 in m and 2 in m else None
        assert same(r.gap_b_minus_a, gap)
    codes = {1: "Category A", 2: "Category B", 3: "Category E"}
    got = {(r.category_code, r.year): (r.months, r.quota, r.bids_received, r.bids_success)
           for r in star_jobs.quota_by_year(spark, data_dir(sf)).collect()}
    assert got == {(codes[c], y): tuple(v) for (c, y), v in yearly.items()}
