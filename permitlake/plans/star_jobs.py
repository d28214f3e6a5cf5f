"""Jobs over the whole star: checks, gated loads, the full run and the reports.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitlake.operators import bids as bid_ops
from permitlake.operators.documents import assemble_documents, listed_cars
from permitlake.operators.quality import star_constraint_report as constraint_report
from permitlake.operators.star import build_bid_star, category_dim, fact_for_load, fact_output
from permitlake.plans import etl, forecast, reports, sql_reports
from permitlake.plans.common import bids, files, job_warehouse, pages, responses
from permitlake.plans.releases import Releases, publish_quarters
from permitlake.plans.warehouse import Warehouse, backfill_star, load_star as gated_load
from permitlake.schemas import CAR_TABLE, CATEGORY_TABLE, FACT_TABLE


def _star(spark, folder, profile="pipeline"):
    return etl.build_star(bids(spark, folder), pages(spark, folder), profile)


def star_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key, parent and not-null violations of the pipeline-rules star, per table and check."""
    return constraint_report(_star(spark, folder))


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Gated full refresh of the four warehouse tables (pipeline rules)."""
    return gated_load(_star(spark, folder), job_warehouse(spark, "load_star", folder), stage=False)


def load_star_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Gated full refresh under the notebook rules and its stricter NOT NULL columns."""
    return gated_load(_star(spark, folder, "notebook"),
                      job_warehouse(spark, "load_star_notebook", folder), "notebook", stage=False)


def backfill_warehouse(spark: SparkSession, folder: str, database: str = "permit_warehouse") -> DataFrame:
    """Builds the catalog database ``database`` year by year and asks it both sample reports in SQL.

    Returns the rows that each year added. The reports are stored as tables of the job's warehouse,
    premium_by_category and recommended_models.
    """
    grown = backfill_star(_star(spark, folder), database)
    wh = job_warehouse(spark, "backfill_warehouse", folder)
    premiums, models = sql_reports.run_sample_reports(spark, database)
    wh.replace("premium_by_category", premiums)
    wh.replace("recommended_models", models)
    return grown


def sample_reports(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The two sample reports read from a loaded warehouse: premium by category and the
    recommended models. Raises when a table cannot be read."""
    fact = warehouse.read(FACT_TABLE)
    cats = warehouse.read(CATEGORY_TABLE)
    first = reports.premium_by_category(fact, cats)
    second = reports.recommend_models(warehouse.read(CAR_TABLE), cats)
    for report in (first, second):
        _ = report.schema  # resolving the plan now makes a missing table fail here
    return first, second


def run_sample_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the star, then runs both sample reports against the loaded tables; returns the first."""
    wh = job_warehouse(spark, "run_sample_reports", folder)
    gated_load(_star(spark, folder), wh, stage=False).collect()
    first, _ = sample_reports(wh)
    return first


def etl_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run from landed responses and document files (pipeline rules)."""
    wh = job_warehouse(spark, "etl_full_refresh", folder)
    rejects = job_warehouse(spark, "etl_full_refresh_rejects", folder)
    return etl.full_refresh(responses(spark, folder), files(spark, folder), wh, rejects)


def etl_full_refresh_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run under the notebook rules (no envelope check)."""
    wh = job_warehouse(spark, "etl_full_refresh_notebook", folder)
    return etl.full_refresh(responses(spark, folder), files(spark, folder), wh, None, "notebook")


def publish_star_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the star quarter by quarter as whole releases (see ``releases.Releases`` for reading them)."""
    return publish_quarters(responses(spark, folder), files(spark, folder),
                            Releases(spark, job_warehouse(spark, "publish_star_releases", folder).root))


def _report_inputs(spark, folder, with_dates=True):
    """Fact and category dimension for the reports. With ``with_dates`` the fact carries its own
    year, month and quarter (the values the date dimension holds), so the raw rounds are scanned
    once and no date join is needed; the date dimension slot is then None."""
    star = build_bid_star(bids(spark, folder))
    fact = reports.with_calendar(star["fact"]) if with_dates else star["fact"]
    return fact, None, star["category_dim"]


def _loaded_with_calendar(fact: DataFrame) -> DataFrame:
    """A calendar-carrying fact with its sums truncated to whole numbers (as loaded under the
    pipeline rules) and the premium mean as DOUBLE, in one projection."""
    sums = ["monthly_quota", "bids_success_monthly", "bids_received_monthly"]
    return fact.select("fact_id", "date_id", "category_id",
                       *[F.col(c).cast("bigint").alias(c) for c in sums],
                       F.col("average_premium_monthly").cast("double"), "year", "month", "quarter")


def premium_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly premium per category, cheapest first."""
    fact, _, cats = _report_inputs(spark, folder, with_dates=False)
    return reports.premium_by_category(fact, cats)


def premium_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Mean monthly premium per category and calendar quarter."""
    return reports.premium_by_quarter(*_report_inputs(spark, folder))


def premium_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean monthly premium per category and year, with its month count."""
    return reports.premium_by_year(*_report_inputs(spark, folder))


def top_category_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The most expensive category of each year."""
    return reports.top_category_by_year(*_report_inputs(spark, folder))


def cheapest_month(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest calendar month of each category."""
    return reports.cheapest_month(*_report_inputs(spark, folder))


def monthly_premium_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each monthly fact row with its calendar parts and category code."""
    fact, dates, cats = _report_inputs(spark, folder)
    return reports.monthly_premium_series(_loaded_with_calendar(fact), dates, cats)


def missing_fact_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months inside the covered span without a fact row, per category."""
    return reports.missing_fact_months(*_report_inputs(spark, folder))


def permit_cost_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """What a permit for each listed car cost on average in its category's latest month."""
    return reports.permit_cost_by_model(listed_cars(assemble_documents(pages(spark, folder))),
                                        fact_output(build_bid_star(bids(spark, folder))["fact"]), category_dim(spark))


def premium_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of round premiums per category (rank error at most
    0.01% of the rows)."""
    clean = bid_ops.clean_rounds(bids(spark, folder))
    cats = category_dim(spark)
    q = F.percentile_approx(bid_ops.measure_of("premium"), [0.5, 0.9], 10000)
    return (clean.join(F.broadcast(cats.select("category_id", "category_code")), "category_id")
            .groupBy("category_code")
            .agg(F.count(F.lit(1)).cast("long").alias("rounds"), q.alias("_q"))
            .select("category_code", "rounds", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def rolling_premium_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of round premiums over every twelve months, from stored monthly summaries.

    The summary table has a quantile sketch for each category and month. Spans of any length can be
    answered from it without the rounds.
    """
    wh = job_warehouse(spark, "rolling_premium_quantiles", folder)
    wh.replace("premium_summaries", reports.premium_summaries(bid_ops.clean_rounds(bids(spark, folder)), category_dim(spark)))
    return reports.rolling_quantiles(wh.read("premium_summaries"))


def premium_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month premium forecast per category from the monthly series (trend + season)."""
    fact, _, cats = _report_inputs(spark, folder, with_dates=False)
    series = (fact.join(F.broadcast(cats.select("category_id", "category_code")), "category_id")
              .select("category_code", "date_id",
                      F.col("average_premium_monthly").cast("double").alias("y")))
    return forecast.forecast_premiums(series, 12)


def premium_vs_demand(spark: SparkSession, folder: str) -> DataFrame:
    """How premiums go with bids per permit and with permits offered, per category and year."""
    return reports.premium_vs_demand(bid_ops.clean_rounds(bids(spark, folder)), category_dim(spark))


def subscription_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Bids received per permit offered and the share of permits taken, per category and month."""
    fact, _, cats = _report_inputs(spark, folder, with_dates=False)
    return reports.subscription_by_month(fact_for_load(fact), cats)


def premium_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's mean premium against the category's previous month."""
    fact, _, cats = _report_inputs(spark, folder, with_dates=False)
    return reports.premium_month_over_month(fact, cats)


def premium_gap_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's category premiums side by side and the gap between Categories B and A."""
    fact, _, cats = _report_inputs(spark, folder, with_dates=False)
    return reports.premium_gap_by_month(fact, cats)


def quota_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Permits offered and bids per category and year."""
    fact, dates, cats = _report_inputs(spark, folder)
    return reports.quota_by_year(_loaded_with_calendar(fact), dates, cats)


def premium_spread_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest, highest and spread of round premiums per category and month."""
    return reports.premium_spread_by_month(bid_ops.clean_rounds(bids(spark, folder)),
                                           category_dim(spark))
