"""Hand-worked expectations for the fact build and the document parser."""

from __future__ import annotations

import pytest

from permitlake.operators import bids as bid_ops
from permitlake.operators import documents as doc_ops
from permitlake.operators.star import build_bid_star, fact_output
from permitlake.schemas import BID_RECORDS, DOC_PAGES
from tests.fixtures import (BID_ROWS, CAR_RAW, CARS_NOTEBOOK, CARS_PIPELINE, DATE_DIM_PIPELINE,
                            FACT_NOTEBOOK, FACT_PIPELINE, PAGE_ROWS)


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=order or (lambda r: tuple((x is None, x) for x in r)))


@pytest.fixture()
def bids(spark):
    return spark.createDataFrame(BID_ROWS, BID_RECORDS)


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGE_ROWS, DOC_PAGES)


def test_fact_pipeline(bids):
    star = build_bid_star(bids, "pipeline")
    got = rows(fact_output(star["fact"], "pipeline"))
    assert got == FACT_PIPELINE
    assert rows(star["date_dim"]) == DATE_DIM_PIPELINE


def test_fact_notebook(bids):
    star = build_bid_star(bids, "notebook")
    got = rows(fact_output(star["fact"], "notebook"))
    assert len(got) == len(FACT_NOTEBOOK)
    for g, e in zip(got, FACT_NOTEBOOK):
        assert g[:3] == e[:3]
        for a, b in zip(g[3:], e[3:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9
    assert (202307, 2023, 7, 3) in rows(star["date_dim"])


def test_reject_and_clean_partition_all_rows(bids):
    clean = bid_ops.clean_rounds(bids, "pipeline")
    rejects = bid_ops.reject_rows(bids)
    assert clean.count() + rejects.count() == bids.count()
    reasons = dict(rows(rejects.groupBy("reason").count()))
    assert reasons == {"class": 2, "premium": 2}


def test_parse_car_models(pages):
    docs = doc_ops.assemble_documents(pages)
    got = rows(doc_ops.extract_models(docs).select("car_id", "band", "car_model", "category"))
    assert got == CAR_RAW


def test_car_reference_profiles(pages):
    for profile, expected in (("pipeline", CARS_PIPELINE), ("notebook", CARS_NOTEBOOK)):
        got = rows(doc_ops.car_reference(doc_ops.car_entries(pages, profile)))
        assert got == expected, profile


def test_relabel_clamps_after_ninth_run(spark):
    # One document whose bands alternate A and B eleven times.
    text = "(x) " + " ".join(f"{'A' if i % 2 == 0 else 'B'} M{i} (Cat A)" for i in range(11))
    pages = spark.createDataFrame([(7, 1, text)], DOC_PAGES)
    labels = [r.band for r in doc_ops.relabel_band_runs(
        doc_ops.extract_models(doc_ops.assemble_documents(pages))).orderBy("car_id").collect()]
    assert labels == ["A1", "A2", "A3", "A4", "B", "C1", "C2", "C3", "C4", "C4", "C4"]
