"""Jobs over the raw auction rounds (``bid_records``): profiles, the fact build and its checks.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitlake.functions import is_measure, measure_outcome
from permitlake.operators import bids as bid_ops
from permitlake.operators import quality
from permitlake.operators.bids import ROUND_KEY
from permitlake.operators.star import (FACT_COLUMNS, build_bid_star as build_star_tables,
                                       fact_for_load, fact_output)
from permitlake.plans.common import bids, job_warehouse
from permitlake.schemas import BID_RECORDS, CATEGORY_TABLE, DATE_TABLE, FACT_TABLE, MEASURES
from permitlake.session import concurrently


def wanted_class_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rounds of Categories A, B and E by exact match, unchanged."""
    return bid_ops.wanted_class_rows(bids(spark, folder))


def bid_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per raw column among the wanted rounds, before parsing."""
    return quality.null_counts(bid_ops.wanted_class_rows(bids(spark, folder)), BID_RECORDS.names)


def bid_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted rounds beyond the first per (month, round, class)."""
    return quality.duplicate_count(bid_ops.wanted_class_rows(bids(spark, folder)), ROUND_KEY)


def repeated_bid_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Round keys found in more than one raw row, with how many ids and measure variants."""
    return (quality.rows_with_repeated_key(bids(spark, folder), ROUND_KEY).groupBy(*ROUND_KEY)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("record_id").alias("record_ids"),
                 F.count_distinct(F.struct(*MEASURES)).alias("variants"))
            .select(*ROUND_KEY, *[F.col(c).cast("long") for c in
                                  ("row_count", "record_ids", "variants")]))


def measure_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure: NULL, unparsable and parsed counts among the wanted rounds."""
    wanted = bid_ops.wanted_class_rows(bids(spark, folder))
    # One projection computes each outcome once; the counts then compare plain columns.
    outcomes = wanted.select(*[measure_outcome(m).alias(m) for m in MEASURES])
    aggs = []
    for m in MEASURES:
        aggs += [F.count_if(F.col(m) == o).alias(f"{m}__{o}") for o in ("null", "failed", "parsed")]
    counts = outcomes.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("column_name"),
                              F.col(f"{m}__null").cast("long").alias("null_count"),
                              F.col(f"{m}__failed").cast("long").alias("failed_count"),
                              F.col(f"{m}__parsed").cast("long").alias("parsed_count"))
                     for m in MEASURES])
    return counts.select(F.inline(rows))


def vehicle_class_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw class label, its row count and whether the build keeps it."""
    return (bids(spark, folder).groupBy("vehicle_class").agg(F.count(F.lit(1)).alias("row_count"))
            .select("vehicle_class", F.col("row_count").cast("long"),
                    bid_ops.is_wanted_class(F.col("vehicle_class")).alias("wanted")))


def bid_record_id_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids in more than one row and whether their copies are identical."""
    raw = bids(spark, folder)
    return (quality.rows_with_repeated_key(raw, ["record_id"]).groupBy("record_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.struct(*[c for c in raw.columns if c != "record_id"]))
                 .alias("_versions"))
            .select("record_id", F.col("row_count").cast("long"),
                    (F.col("_versions") == 1).alias("identical")))


def bid_key_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and a HyperLogLog sketch estimate of distinct round keys.

    Keys are hashed to 64 bits (month and round are never NULL, so a NULL class cannot make two
    keys hash alike); a 2^16-bucket sketch gives about 0.4% relative error and merges across tasks
    as one small binary value.
    """
    key_hash = F.xxhash64(*ROUND_KEY)
    return bids(spark, folder).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, 16)).cast("long").alias("distinct_keys"))


def coerce_bid_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw round with its four measures parsed (NULL when not a number)."""
    return bid_ops.coerce_measures(bids(spark, folder))


def clean_bid_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rounds with parsed measures and resolved keys; written as the cleaned-rounds table."""
    wh = job_warehouse(spark, "clean_bid_rounds", folder)
    wh.replace("clean_rounds", bid_ops.clean_round_output(bid_ops.clean_rounds(bids(spark, folder))))
    return wh.read("clean_rounds")


def bid_reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rounds the fact build drops, with the reason; written as a quarantine table."""
    wh = job_warehouse(spark, "bid_reject_rows", folder)
    wh.replace("quarantine", bid_ops.reject_rows(bids(spark, folder)))
    return wh.read("quarantine")


def current_bid_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """The latest report of each round and class; written as a table, and the reports that it
    replaces as another. Together they hold every record_id once."""
    wh = job_warehouse(spark, "current_bid_rounds", folder)
    wh.replace("current_rounds", bid_ops.latest_reports(bids(spark, folder)))
    current = wh.read("current_rounds")
    wh.replace("replaced_reports", bid_ops.replaced_reports(bids(spark, folder), current))
    return current.select(*ROUND_KEY, "record_id", *MEASURES, "reports")


def bid_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, wanted, kept with a valid premium, and fact rows produced - in one pass."""
    wanted = bid_ops.is_wanted_class(F.col("vehicle_class"))
    kept = wanted & is_measure("premium")
    return bids(spark, folder).agg(
        F.count(F.lit(1)).cast("long").alias("rows_read"),
        F.count_if(wanted).cast("long").alias("rows_wanted"),
        F.count_if(kept).cast("long").alias("rows_kept"),
        F.count_distinct(F.when(kept, F.struct(F.col("month"), F.col("vehicle_class"))))
        .cast("long").alias("fact_rows"))


def _star(spark, folder, profile="pipeline", thousands=False, stage=False):
    return build_star_tables(bids(spark, folder), profile, thousands, stage)


def build_bid_star(spark: SparkSession, folder: str) -> DataFrame:
    """Pipeline-rules fact; replaces the fact, date and category tables of the job's warehouse."""
    star = _star(spark, folder, stage=True)
    fact = star["fact"]
    wh = job_warehouse(spark, "build_bid_star", folder)
    concurrently(lambda: wh.replace(CATEGORY_TABLE, star["category_dim"]),
                 lambda: wh.replace(DATE_TABLE, star["date_dim"]),
                 lambda: wh.replace(FACT_TABLE, fact_for_load(fact, "pipeline")))
    return fact_output(fact, "pipeline")


def build_bid_star_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Notebook-rules fact (exact sums); the written fact rounds the sums to whole numbers."""
    star = _star(spark, folder, "notebook", stage=True)
    fact = star["fact"]
    wh = job_warehouse(spark, "build_bid_star_notebook", folder)
    concurrently(lambda: wh.replace(CATEGORY_TABLE, star["category_dim"]),
                 lambda: wh.replace(DATE_TABLE, star["date_dim"]),
                 lambda: wh.replace(FACT_TABLE, fact_for_load(fact, "notebook")))
    return fact_output(fact, "notebook")


def date_dim_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months of the rounds the pipeline keeps, with year, month and quarter."""
    return _star(spark, folder)["date_dim"]


def date_dim_months_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Months of all wanted rounds, whether or not their premium parses."""
    return _star(spark, folder, "notebook")["date_dim"]


def fact_with_thousands(spark: SparkSession, folder: str) -> DataFrame:
    """Pipeline fact that also reads thousands-grouped numbers such as '1,204'."""
    return fact_output(_star(spark, folder, thousands=True)["fact"], "pipeline")


def fact_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the notebook-rules fact."""
    return quality.null_counts(fact_output(_star(spark, folder, "notebook")["fact"], "notebook"),
                               FACT_COLUMNS)


def fact_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first five fact rows by surrogate key."""
    return fact_output(_star(spark, folder)["fact"]).filter(F.col("fact_id") <= 5)
