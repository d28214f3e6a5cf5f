"""Property tests: generated rounds and documents give the same results as plain Python, whatever
the row order and partitioning. All generated rows are made up for the tests."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from permitlake.operators import documents as docs
from permitlake.operators.star import build_bid_star, fact_output
from permitlake.schemas import BID_RECORDS, DOC_PAGES
from tests import brute

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

measure = st.one_of(st.none(), st.sampled_from(["", "-", "n/a", "1,204", " 12 ", "\xa07", "1.2e3",
                                                "10.5", "3"]),
                    st.integers(0, 5000).map(str))
round_row = st.tuples(
    st.integers(1, 50), st.sampled_from(["2023-01", "2023-02", "2024-12"]),
    st.sampled_from(["1", "2"]),
    st.sampled_from(["Category A", "Category B", "Category E", "Category C", "category a", None]),
    measure, measure, measure, measure)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows=st.lists(round_row, max_size=40), notebook=st.booleans(), parts=st.integers(1, 5))
def test_fact_matches_plain_python(spark, rows, notebook, parts):
    profile = "notebook" if notebook else "pipeline"
    df = spark.createDataFrame(list(reversed(rows)), BID_RECORDS).repartition(parts)
    got = sorted(tuple(r) for r in fact_output(build_bid_star(df, profile)["fact"], profile).collect())
    expected = brute.fact(rows, notebook)
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(close(a, b) if isinstance(b, float) or b is None else a == b
                   for a, b in zip(g, e)), (g, e)


scalar = st.one_of(st.none(), st.booleans(), st.integers(-5, 10 ** 6), st.text(max_size=6))
record = st.one_of(
    st.fixed_dictionaries({"_id": st.integers(1, 10 ** 9)},
                          optional={"month": st.sampled_from(["2023-01", "2024-12"]),
                                    "quota": st.one_of(st.integers(0, 500), st.text(max_size=4)),
                                    "premium": st.one_of(st.none(), st.text(max_size=6)),
                                    "remarks": scalar,
                                    "source": st.one_of(scalar, st.fixed_dictionaries(
                                        {"office": scalar, "batch": st.integers(0, 9)}))}),
    scalar)
envelope = st.fixed_dictionaries(
    {}, optional={"success": st.one_of(st.just(True), scalar),
                  "result": st.one_of(scalar, st.fixed_dictionaries(
                      {}, optional={"records": st.one_of(scalar, st.lists(record, max_size=4)),
                                    "total": st.integers(0, 9)}))})


def render_body(doc, cut, pretty):
    import json
    text = json.dumps(doc, indent=2 if pretty else None, ensure_ascii=not pretty)
    return text[:cut] if cut is not None else text


@SETTINGS
@given(bodies=st.lists(st.tuples(envelope, st.one_of(st.none(), st.integers(0, 30)), st.booleans()),
                       min_size=1, max_size=12))
def test_envelopes_match_plain_python(spark, bodies):
    from permitlake.schemas import API_RESPONSES
    from permitlake.sources import responses as feed
    rows = [(i, "p", None, None, None, render_body(doc, cut, pretty))
            for i, (doc, cut, pretty) in enumerate(bodies)]
    df = spark.createDataFrame(rows, API_RESPONSES)
    got = {r.response_id: r.status for r in feed.response_status(df).collect()}
    assert got == {i: brute.status(body)[0] for i, *_, body in rows}
    flat = sorted(tuple(r) for r in feed.flatten_records(df).collect())
    assert flat == sorted(brute.flatten([(i, body) for i, *_, body in rows]))


measure_text = st.text(alphabet="0123456789+-.,eE \t\n\xa0a/", max_size=12)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), measure_text), min_size=1, max_size=60))
def test_measure_parsing_matches_plain_python(spark, values):
    from permitlake.functions import parse_measure
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_measure("v").alias("p"), parse_measure("v", True).alias("t")).collect()
    for v, r in zip(values, got):
        for parsed, thousands in ((r.p, False), (r.t, True)):
            e = brute.parse_measure(v, thousands)
            if e is not None and (abs(e) >= 10 ** 20 or e.as_tuple().exponent < -8):
                continue  # beyond the decimal type: the parser gives NULL or rounds to 8 places
            assert (parsed is None and e is None) or (parsed is not None and e is not None
                                                      and parsed == e), (v, thousands, parsed, e)


@SETTINGS
@given(texts=st.lists(st.text(alphabet="ab,() \n\u0001\u0002\u0003", max_size=20), min_size=1,
                      max_size=40))
def test_entry_splitting_matches_plain_python(spark, texts):
    from pyspark.sql import functions as F

    from permitlake.functions import split_entries
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(split_entries(F.col("t")).alias("p")).collect()]
    assert got == [brute.split_entries(t) for t in texts]
