"""The monthly auction fact and its date and category dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitlake.functions import month_of, quarter_of, year_of
from permitlake.functions.measures import SUM_TYPE
from permitlake.operators.bids import NOTEBOOK, PIPELINE, check_profile, clean_rounds
from permitlake.operators.sequence import surrogate_key
from permitlake.schemas import CATEGORY_DIM, CATEGORY_ROWS
from permitlake.session import materialize

FACT_COLUMNS = ["fact_id", "date_id", "category_id", "monthly_quota", "bids_success_monthly",
                "bids_received_monthly", "average_premium_monthly"]
_SUMS = [("quota", "monthly_quota"), ("bids_success", "bids_success_monthly"),
         ("bids_received", "bids_received_monthly")]


def category_dim(spark: SparkSession) -> DataFrame:
    """The three reported permit categories."""
    return spark.createDataFrame(CATEGORY_ROWS, CATEGORY_DIM)


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Rolls cleaned rounds up to one row per (date_id, category_id) of exact sums, which can be added
    up further: month_text, the three sums, premium_sum, premium_large and premium_count.

    Sums skip missing values and are 0 for a group without any. A quota or a number of bids beyond the
    decimal type fails the job, since no BIGINT column could hold its sum; such premiums are summed as
    DOUBLE in premium_large. Partial aggregation runs before the shuffle, so a month holding a large
    share of all rounds costs one small row per task.
    """
    zero = F.lit(0).cast(SUM_TYPE)

    def total(src):
        too_large = F.raise_error(F.lit(f"a monthly sum of {src} does not fit a BIGINT column")).cast(SUM_TYPE)
        return F.when(F.count(f"large_{src}") > 0, too_large).otherwise(F.coalesce(F.sum(src), zero))

    return clean.groupBy("date_id", "category_id").agg(
        F.min("month").alias("month_text"), *[total(src).alias(dst) for src, dst in _SUMS],
        F.coalesce(F.sum("premium"), zero).alias("premium_sum"),
        F.coalesce(F.sum("large_premium"), F.lit(0.0)).alias("premium_large"),
        (F.count("premium") + F.count("large_premium")).alias("premium_count"))


def fact_from_totals(totals: DataFrame) -> DataFrame:
    """The monthly fact with exact sums, numbered 1..N by date_id, then category_id.

    The premium mean is the plain mean over the group's premiums (NULL when none).
    ``month_text`` carries the month string for the date dimension.
    """
    mean = (F.col("premium_sum").cast("double") + F.col("premium_large")) / F.col("premium_count")
    fact = totals.select("date_id", "category_id", *[dst for _, dst in _SUMS],
                         F.when(F.col("premium_count") > 0, mean).alias("average_premium_monthly"), "month_text")
    # The fact has at most one row per month and category, so one ordered window is bounded.
    return surrogate_key(fact, ["date_id", "category_id"], "fact_id")


def monthly_fact_exact(clean: DataFrame) -> DataFrame:
    """The monthly fact of cleaned rounds (see ``monthly_totals`` and ``fact_from_totals``)."""
    return fact_from_totals(monthly_totals(clean))


def fact_output(fact: DataFrame, profile: str = PIPELINE) -> DataFrame:
    """User-facing fact: sums truncated to BIGINT (pipeline) or exact DOUBLE (notebook)."""
    check_profile(profile)
    sum_type = "bigint" if profile == PIPELINE else "double"
    return fact.select("fact_id", "date_id", "category_id",
                       *[F.col(dst).cast(sum_type).alias(dst) for _, dst in _SUMS],
                       "average_premium_monthly")


def fact_for_load(fact: DataFrame, profile: str = PIPELINE) -> DataFrame:
    """Warehouse fact: integer sums (truncated under pipeline, rounded half away from zero under
    notebook) and the premium mean."""
    check_profile(profile)

    def whole(c):
        return F.col(c).cast("bigint") if profile == PIPELINE else F.round(F.col(c), 0).cast("bigint")

    return fact.select("fact_id", "date_id", "category_id",
                       *[whole(dst).alias(dst) for _, dst in _SUMS],
                       "average_premium_monthly")


def date_dim_from_months(months: DataFrame, month_col: str = "month") -> DataFrame:
    """One row per distinct 'YYYY-MM' string: date_id, year, month and quarter."""
    m = months.select(F.col(month_col).alias("m")).distinct()
    return m.select(F.replace(F.col("m"), F.lit("-"), F.lit("")).cast("int").alias("date_id"),
                    year_of("m").alias("year"), month_of("m").alias("month"),
                    quarter_of(month_of("m")).alias("quarter"))


def build_bid_star(bids: DataFrame, profile: str = PIPELINE, thousands: bool = False,
                   stage: bool = False) -> dict[str, DataFrame]:
    """Fact (exact), date dimension and category dimension from raw rounds.

    The date dimension is taken from the fact's own months, which are exactly the months of the
    rounds the profile keeps. With ``stage`` the (small) fact is saved once, so using both the
    fact and the date dimension scans the raw rounds once instead of once per table.
    """
    check_profile(profile)
    fact = monthly_fact_exact(clean_rounds(bids, profile, thousands))
    if stage:
        fact = materialize(fact)
    return {"fact": fact,
            "date_dim": date_dim_from_months(fact, "month_text"),
            "category_dim": category_dim(bids.sparkSession)}


__all__ = ["FACT_COLUMNS", "NOTEBOOK", "PIPELINE", "build_bid_star", "category_dim",
           "date_dim_from_months", "fact_for_load", "fact_output", "monthly_fact_exact"]
