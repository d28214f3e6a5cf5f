"""Shared plumbing of the jobs: input tables and per-job warehouse folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from permitlake.plans.warehouse import Warehouse
from permitlake.session import warehouse_root
from permitlake.sources.tables import read_table


def bids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rounds. Measure parsing is cheap enough (mostly a character translate) that a coarse
    scan is not worth a round-robin shuffle."""
    return read_table(spark, folder, "bid_records")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_pages", spread_scan=True)


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses", spread_scan=True)


def files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_files")


def job_warehouse(spark: SparkSession, job: str, folder: str) -> Warehouse:
    """The warehouse a job writes: a folder per job and input, under the session's warehouse root,
    so jobs over different inputs never replace each other's tables."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, f"{warehouse_root(spark)}/{job}/{tag}")
