"""Operator edge cases: numbering at scale, entry splitting, parsing, decoding, envelopes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from permitlake.functions import parse_measure, split_entries
from permitlake.operators.sequence import exclusive_running_sum
from permitlake.schemas import API_RESPONSES, BID_FIELDS, DOC_FILES
from permitlake.session import materialize
from permitlake.sources import files as file_src
from permitlake.sources import responses as feed
from tests import brute


def test_running_sum_matches_prefix_sums(spark):
    rng = random.Random(7)
    rows = [(k, rng.randint(0, 9)) for k in rng.sample(range(10_000), 2_000)]
    df = materialize(spark.createDataFrame(rows, "k long, n long"))
    expected, total = {}, 0
    for k, n in sorted(rows):
        expected[k] = total
        total += n
    for partitions in (None, 1, 13):
        got = {r.k: r.off for r in exclusive_running_sum(df, ["k"], "n", "off", partitions).collect()}
        assert got == expected


def test_split_entries_edge_cases(spark):
    texts = ["a, b (x, y), c", "a (x, (y, z) w), b", "a\u0001b, c (d, e)", "(, ), x,", ", ,a",
             "no parens, at, all", "open (only, here", "close) only, here"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(split_entries(F.col("t")).alias("p")).collect()]
    assert got == [brute.split_entries(t) for t in texts]


def test_parse_measure_rules(spark):
    # Made-up measure texts covering the accepted and rejected forms.
    cases = ["100", " 10 ", "10.7", "1.2e5", "-5", "+5", "5.", ".5", "1,204", " 100", "",
             "-", "n/a", "12\n", "12 ", "1e400", None, "0x10", "12d", "NaN"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r.x for r in df.select(parse_measure("v").alias("x")).collect()]
    expected = [brute.parse_measure(c) for c in cases]
    expected = [e if e is None or abs(e) < 10 ** 20 else None for e in expected]
    assert [None if g is None else float(g) for g in got] == \
        [None if e is None else float(e) for e in expected]
    grouped = spark.createDataFrame([("1,204",), ("12,345.5",), ("1,20",), ("1234,567",)], "v string")
    got = [r.x for r in grouped.select(parse_measure("v", thousands=True).alias("x")).collect()]
    assert [None if g is None else float(g) for g in got] == [1204.0, 12345.5, None, None]


def test_envelope_status_fixtures(spark):
    # Made-up landed bodies: one per status, plus odd shapes.
    bodies = [
        (1, '{"success": true, "result": {"records": [{"month": "2023-01", "quota": 100}]}}', "ok"),
        (2, '{"success": true, "result": {"records": []}}', "empty"),
        (3, '{"success": true, "result": {}}', "no_records"),
        (4, '{"success": false}', "failed"),
        (5, '{"success": tr', "corrupt"),
        (6, None, "corrupt"),
        (7, "<html>502</html>", "corrupt"),
        (8, '{"success": "true", "result": {"records": [{}]}}', "failed"),
        (9, '[{"success": true}]', "corrupt"),
        (10, '{"success": true, "result": {"records": "none"}}', "no_records"),
        (11, '{"success": true, "result": [1]}', "no_records"),
    ]
    df = spark.createDataFrame([(i, "p", None, None, 200, b) for i, b, _ in bodies], API_RESPONSES)
    got = {r.response_id: r.status for r in feed.response_status(df).collect()}
    assert got == {i: s for i, _, s in bodies}
    rec = feed.flatten_records(df).collect()
    assert [(r.response_id, r.record_pos, r.month, r.quota) for r in rec] == [(1, 1, "2023-01", "100")]


def test_decoder_path_matches_native_pages(spark):
    # Made-up files: text pages, an empty file and bytes that are not UTF-8.
    files = [("a", b"p1\x0cp2\x0c"), ("b", b""), ("c", b"%PDF-1.4 \xff\xfe"), ("d", "été".encode())]
    df = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in files], DOC_FILES)
    native = sorted(tuple(r) for r in file_src.extract_pages(df).collect())
    decoded = sorted(tuple(r) for r in file_src.extract_pages(df, file_src.utf8_pages).collect())
    assert native == decoded
    assert native == [("a", 1, "p1", None), ("a", 2, "p2", None), ("a", 3, "", None),
                      ("b", None, None, "empty"), ("c", None, None, "not_utf8"),
                      ("d", 1, "été", None)]
    inventory = {r.path: (r.status, r.pages) for r in file_src.document_inventory(df).collect()}
    assert inventory == {"a": ("ok", 3), "b": ("empty", None), "c": ("not_utf8", None),
                         "d": ("ok", 1)}


def test_assembly_keeps_one_text_per_page(spark):
    from permitlake.operators.documents import assemble_documents
    from permitlake.schemas import DOC_PAGES
    # Made-up pages: a repeated page, a page whose copies disagree, a NULL text and a gap.
    rows = [(1, 2, "two"), (1, 1, "one"), (1, 2, "two"), (1, 4, None), (2, 1, "b"), (2, 1, "a")]
    got = {r.doc_id: (r.text, r.pages) for r in assemble_documents(
        spark.createDataFrame(rows, DOC_PAGES)).collect()}
    assert got == {1: ("one\ntwo\n", 3), 2: ("a", 1)}


def test_record_repeats_hold_no_texts(spark):
    def fields(*values):
        return (*values, *[None] * (7 - len(values)))
    rows = [(1, 1, *fields("a", None)), (2, 1, *fields(None, "a")), (1, 2, *fields("a", "b")), (1, 2, *fields("a", "b")),
            (3, 2, *fields("a", "b")), (1, 3, *fields("ab", "c")), (2, 3, *fields("a", "bc")), (1, None, *fields("")),
            (2, None, *fields(None)), (1, 4, *fields("x"))]
    records = spark.createDataFrame(rows, "response_id long, record_id long, " + ", ".join(f"{c} string" for c in BID_FIELDS))
    repeats = feed.record_repeats(records)
    assert {tuple(r) for r in repeats.collect()} == {(1, 2, 2, False), (2, 3, 2, True), (3, 2, 2, False), (None, 2, 2, False)}
    assert [f.dataType.simpleString() for f in repeats.schema] == ["bigint", "bigint", "bigint", "boolean"]
    # Distinct counts would hold every record three times, once with all its texts.
    assert "Expand" not in repeats._jdf.queryExecution().executedPlan().toString()
