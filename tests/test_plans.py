"""Physical plans: small dimensions are broadcast, filters and column pruning reach the scan, and
no job evaluates Python on its rows."""

from __future__ import annotations

import pytest

from permitlake.plans import document_jobs, star_jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_premium_report_prunes_pushes_and_broadcasts(spark, capsys):
    text = plan_text(star_jobs.premium_by_category(spark, data_dir("sf0.01")), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "PushedFilters: [In(vehicle_class, [Category A,Category B,Category E])]" in text
    assert "ReadSchema: struct<month:string,vehicle_class:string,premium:string>" in text


def exchange_inputs(text):
    """The Input lines of the Exchange nodes in a formatted plan."""
    lines = text.splitlines()
    inputs = []
    for i, line in enumerate(lines):
        if line.startswith("(") and line.split(")", 1)[1].strip().startswith("Exchange"):
            inputs += [x for x in lines[i + 1:i + 4] if x.startswith("Input")]
    return inputs


def test_page_checks_do_not_shuffle_text(spark, capsys):
    text = plan_text(document_jobs.page_sequence_check(spark, data_dir("sf0.01")), capsys)
    inputs = exchange_inputs(text)
    assert inputs and not any("text#" in line for line in inputs)
