"""Approximate answers stay within their stated bounds; file and car checks match plain Python."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from permitlake.operators import documents as docs_ops
from permitlake.plans import bid_jobs, document_jobs, star_jobs
from permitlake.plans.warehouse import Warehouse
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return request.param


def table(sf, name):
    return pq.read_table(f"{data_dir(sf)}/{name}.parquet").to_pylist()


def test_quantiles_within_rank_bound(spark, sf):
    prem = {}
    for r in table(sf, "bid_records"):
        if r["vehicle_class"] in brute.WANTED:
            p = brute.parse_measure(r["premium"])
            if p is not None:
                prem.setdefault(r["vehicle_class"], []).append(float(p))
    got = {r.category_code: r for r in star_jobs.premium_quantiles_approx(spark, data_dir(sf)).collect()}
    assert set(got) == set(prem)
    for code, values in prem.items():
        values.sort()
        n = len(values)
        assert got[code].rounds == n
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (code, q)


def test_distinct_estimates_within_bounds(spark, sf):
    rows = table(sf, "bid_records")
    exact = len({(r["month"], r["bidding_no"], r["vehicle_class"]) for r in rows})
    got = bid_jobs.bid_key_distinct_approx(spark, data_dir(sf)).collect()[0]
    assert got.rows == len(rows) and abs(got.distinct_keys - exact) <= 0.02 * exact
    cars = docs_ops.car_reference(
        docs_ops.car_entries(spark.read.parquet(f"{data_dir(sf)}/doc_pages.parquet")))
    per_band = {}
    for r in cars.collect():
        per_band.setdefault(r.band, set()).add(r.car_model)
    for r in document_jobs.distinct_models_approx(spark, data_dir(sf)).collect():
        e = len(per_band[r.band])
        assert abs(r.distinct_models - e) <= (1 if e < 20 else 0.05 * e)


def test_file_inventory_and_pages(spark, sf):
    files = table(sf, "doc_files")
    inv = {r.path: (r.status, r.pages) for r in document_jobs.document_inventory(spark, data_dir(sf)).collect()}
    pages = [tuple(r) for r in document_jobs.extract_document_pages(spark, data_dir(sf)).collect()]
    expected_inv, expected_pages = {}, []
    for f in files:
        content = f["content"]
        if len(content) == 0:
            expected_inv[f["path"]] = ("empty", None)
            expected_pages.append((f["path"], None, None, "empty"))
            continue
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            expected_inv[f["path"]] = ("not_utf8", None)
            expected_pages.append((f["path"], None, None, "not_utf8"))
            continue
        parts = text.split("\x0c")
        expected_inv[f["path"]] = ("ok", len(parts))
        expected_pages += [(f["path"], i, t, None) for i, t in enumerate(parts, 1)]
    assert inv == expected_inv

    def order(r):
        return tuple((x is None, x) for x in r)

    assert sorted(pages, key=order) == sorted(expected_pages, key=order)


def test_sample_reports_fail_without_tables(spark, scratch_dir):
    with pytest.raises(Exception):
        star_jobs.sample_reports(Warehouse(spark, f"{scratch_dir}/empty"))
