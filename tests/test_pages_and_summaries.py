"""Documents parsed page by page, quantiles from monthly summaries and the feed's schema, against plain Python."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from permitlake.operators import documents
from permitlake.operators.paged_documents import located_models
from permitlake.plans import bid_jobs, document_jobs, star_jobs
from permitlake.schemas import API_RESPONSES, DOC_PAGES
from permitlake.sources.responses import schema_history
from tests.conftest import data_dir


def listing(dice: random.Random) -> str:
    """A made-up listing in which anything may stand next to a line break."""
    parts = ["A1", "B", "C2 ", "Alto", " Brio", ",", ", ", ",", "(", ")", "(Cat A)", "(Cat\nB)", "(Cat B, x)", "\n", "\n", " ", " ", "é", ") A2 "]
    return "(g/km)\n" + "".join(dice.choices(parts, k=dice.randint(0, 120)))


def test_pages_cut_anywhere_give_the_whole_texts_models(spark):
    dice = random.Random(12)
    texts = [listing(dice) for _ in range(150)] + ["(g/km) " + ",\n".join(f"B{n} Alto (Cat A)" for n in range(700))]
    whole, cut = [], []
    for doc, text in enumerate(texts):
        whole.append((doc, 1, text))
        pages = [[]]
        for line in text.split("\n"):
            if dice.random() < 0.6:
                pages.append([])
            pages[-1].append(line)
        cut += [(doc, 10 + n, "\n".join(lines)) for n, lines in enumerate(p for p in pages if p)]
    cut += cut[:40]
    for strip in (False, True):
        parsed = documents.extract_models(documents.assemble_documents(spark.createDataFrame(whole, DOC_PAGES)), strip_band=strip)
        wanted = sorted(tuple(r)[:5] for r in parsed.collect())
        found = located_models(spark.createDataFrame(cut, DOC_PAGES), strip_band=strip, partitions=11).orderBy("car_id").collect()
        assert [tuple(r)[:5] for r in found] == wanted
        assert all(r.first_page <= r.last_page for r in found)
        assert all(a.doc_id != b.doc_id or a.first_page <= b.first_page for a, b in zip(found, found[1:]))


def test_pages_of_each_car(spark):
    """With every line on a page of its own, an entry's line breaks tell how many pages it runs over."""
    dice = random.Random(4)
    texts = [listing(dice) for _ in range(60)]
    lines = [(doc, n, line) for doc, text in enumerate(texts) for n, line in enumerate(text.split("\n"), 1)]
    items = documents.section_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    wanted = [r.item.count("\n") for r in items.orderBy("doc_id", "section_no", "item_no").collect()
              if re.sub(r"\([^)\n]*\)", "", r.item).strip()]
    found = located_models(spark.createDataFrame(lines, DOC_PAGES)).orderBy("car_id").collect()
    assert [r.last_page - r.first_page for r in found] == wanted and any(wanted)
    assert located_models(spark.createDataFrame([(1, 1, None), (2, 1, "(g/km)")], DOC_PAGES)).count() == 0


def test_located_cars_are_the_car_reference(spark):
    folder = data_dir("odd")
    found = document_jobs.locate_car_models(spark, folder).select("car_id", "car_model").collect()
    assert sorted(found) == sorted(document_jobs.build_car_reference(spark, folder).select("car_id", "car_model").collect())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rolling_quantiles_keep_their_rank(spark, sf):
    codes = {1: "Category A", 2: "Category B", 3: "Category E"}
    rounds = {}
    for r in bid_jobs.clean_bid_rounds(spark, data_dir(sf)).select("category_id", "date_id", "premium").collect():
        rounds.setdefault((codes[r.category_id], r.date_id // 100 * 12 + r.date_id % 100), []).append(r.premium)
    found = star_jobs.rolling_premium_quantiles(spark, data_dir(sf)).collect()
    assert {(r.category_code, r.date_id // 100 * 12 + r.date_id % 100) for r in found} == set(rounds)
    for r in found:
        last = r.date_id // 100 * 12 + r.date_id % 100
        span = sorted(p for m in range(last - 11, last + 1) for p in rounds.get((r.category_code, m), []))
        assert r.rounds == len(span)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [n for n, p in enumerate(span, 1) if p == value]
            assert ranks and min(abs(n - q * len(span)) for n in ranks) <= 0.01 * len(span) + 1


def plain_history(rows):
    """landing month -> field -> types, from the parsed bodies."""
    def walk(prefix, value, seen):
        for key, v in value.items():
            kind = {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(v), "number")
            if v is not None:
                seen.setdefault(prefix + key, Counter())[kind] += 1
            if isinstance(v, dict):
                walk(f"{prefix}{key}.", v, seen)

    months = {}
    for landed, body in rows:
        for record in json.loads(body)["result"]["records"]:
            if isinstance(record, dict):
                walk("", record, months.setdefault(landed.year * 100 + landed.month, {}))
    expected, before = [], {}
    for month, seen in sorted(months.items()):
        now = {f: ",".join(sorted(c)) for f, c in seen.items()}
        expected += [(month, f, t, sum(seen[f].values()), "new" if f not in before else "same" if before[f] == t else "types")
                     for f, t in now.items()]
        expected += [(month, f, None, 0, "gone") for f in before if f not in now]
        before = now
    return sorted(expected, key=str)


def test_schema_history(spark):
    """Made-up records: fields that come, go, change type, nest deeply or are null; one month has no objects."""
    records = [(1, [{"a": 1, "b": None, "s": {"x": {"y": 1}}}, {"a": "1"}, 5]), (1, [{"a": 2.5}]), (2, [7, None]), (3, [{"a": 1, "b": [{"z": 1}]}]),
               (3, [{"s": {"x": 2, "e": {}}, "s.x": True}]), (5, [{}]), (6, [{"a": False}])]
    rows = [(datetime(2024, month, 9), json.dumps({"success": True, "result": {"records": r}})) for month, r in records]
    frame = spark.createDataFrame([(n, "p", t, t, 200, b) for n, (t, b) in enumerate(rows)], API_RESPONSES)
    assert sorted(map(tuple, schema_history(frame).collect()), key=str) == plain_history(rows)
    assert schema_history(frame.limit(0)).count() == 0
