"""Document jobs on made-up documents whose bands, models and tags are known beforehand."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from permitlake.plans import document_jobs as jobs
from permitlake.schemas import DOC_PAGES

TAGS = {"(Cat A)": "A", "(Cat B, plug-in hybrid)": "B", "(electric)": None, "(Cat A/B)": "A", "(Cat  B)": "B"}
LABELS = "A1 A2 A3 A4 B C1 C2 C3 C4".split()


def write(spark, folder, texts):
    """Cuts each text into pages at form feeds and stores them out of order."""
    rows = [(doc, n, page) for doc, text in texts.items() for n, page in enumerate(text.split("\f"), 1)]
    spark.createDataFrame(rows[::-1], DOC_PAGES).write.parquet(f"{folder}/doc_pages.parquet")


@pytest.fixture(scope="module")
def catalogue():
    """For each document its bands, each with models as (name, tag)."""
    draw = random.Random(9)
    return {doc: [(band, [(f"Model {draw.randint(1, 60)} {draw.choice('xyz')}", draw.choice(list(TAGS)))
                          for _ in range(draw.randint(1, 5))])
                  for band in ([] if doc % 7 == 0 else draw.sample(LABELS, draw.randint(1, 9)))]
            for doc in range(1, 40)}


@pytest.fixture(scope="module")
def folder(spark, catalogue, tmp_path_factory):
    texts = {}
    for doc, bands in catalogue.items():
        parts = ["Emissions (g/km)"]
        parts += [band + " " + ", ".join(f"{name} {tag}" for name, tag in models) for band, models in bands]
        texts[doc] = ("\f" if doc % 2 else "\n").join(parts)
    path = str(tmp_path_factory.mktemp("listed"))
    write(spark, path, texts)
    return path


def listed(catalogue, with_band):
    """The models in order: document, band, name (the first of a band has the band before it), category."""
    return [(doc, band, f"{band} {name}" if with_band and n == 0 else name, TAGS[tag])
            for doc, bands in catalogue.items() for band, models in bands for n, (name, tag) in enumerate(models)]


@pytest.mark.parametrize("job, with_band", [
    (jobs.parse_car_models, True), (jobs.parse_car_models_notebook, True), (jobs.parse_car_models_strip_band, False)])
def test_models(spark, catalogue, folder, job, with_band):
    found = sorted(map(tuple, job(spark, folder).collect()))
    assert found == [(n, *row) for n, row in enumerate(listed(catalogue, with_band), 1)]


def test_sections_and_items(spark, catalogue, folder):
    sections, items = [], []
    for doc, bands in catalogue.items():
        for n, (band, models) in enumerate(bands, 1):
            entries = [f"{name} {tag}" for name, tag in models]
            entries[0] = f"{band} {entries[0]}"
            sections.append((doc, n, band, ", ".join(entries)))
            items += [(doc, n, k, entry) for k, entry in enumerate(entries, 1)]
    assert sorted(map(tuple, jobs.document_sections(spark, folder).collect())) == sections
    assert sorted(map(tuple, jobs.section_items(spark, folder).collect())) == items


def test_relabelled_runs_and_checks(spark, catalogue, folder):
    labels = [LABELS[n] for bands in catalogue.values()
              for n, (_, run) in enumerate(groupby(bands, key=lambda band: band[0][0])) for _, models in run for _ in models]
    found = jobs.relabel_band_runs(spark, folder).orderBy("car_id").collect()
    assert [r.band for r in found] == labels
    cars = [(name, label, {"A": 1, "B": 2}.get(category))
            for (_, _, name, category), label in zip(listed(catalogue, True), labels)]
    kept = [(n, label, name, category) for n, (name, label, category) in enumerate(cars, 1) if category]
    missing = len(cars) - len(kept)
    assert tuple(jobs.car_extraction_counts(spark, folder).first()) == (len(cars), len(kept))
    assert tuple(jobs.car_duplicate_entries(spark, folder).first()) == (len(cars), len(cars) - len(set(cars)))
    assert tuple(jobs.car_category_domain_check(spark, folder).first()) == (len(cars), missing, missing == 0)
    assert sorted(map(tuple, jobs.car_reference_tail(spark, folder).collect())) == kept[-10:]
    assert {r.doc_id: r.reason for r in jobs.documents_without_models(spark, folder).collect()} == {
        doc: "no_section" for doc, bands in catalogue.items() if not bands}


def test_recommended_models(spark, catalogue, folder):
    expected = sorted((band, name) for _, band, name, category in listed(catalogue, True)
                      if band in ("A1", "A2") and category == "A")
    assert sorted((r.band, r.car_model) for r in jobs.recommend_models(spark, folder).collect()) == expected


def test_hand_worked_documents(spark, scratch_dir):
    """A marker that an untagged model hides, a tag broken over a line, and eleven band runs."""
    runs = "".join(f" {'AB'[n % 2]}{'1' if n % 2 == 0 else ''} M{n} (Cat A)" for n in range(11))
    write(spark, scratch_dir, {1: "(g/km) A1 Alto (Cat A), Brio A2 Cora (Cat B)", 2: "(g/km) B Dune (Cat\nA)",
                               3: "(g/km)" + runs})
    found = [tuple(r)[1:] for r in jobs.parse_car_models(spark, scratch_dir).orderBy("car_id").collect()]
    assert found[:3] == [(1, "A1", "A1 Alto", "A"), (1, "A1", "Brio A2 Cora", "B"), (2, "B", "B Dune (Cat\nA)", "A")]
    labels = [r.band for r in jobs.relabel_band_runs(spark, scratch_dir).orderBy("car_id").collect()]
    assert labels[3:] == LABELS + ["C4", "C4"]
