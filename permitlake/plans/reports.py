"""Reports over the star: premium levels, seasonality and recommended car models.

Every report averages the monthly means, so each month weighs the same however many rounds it
had. Ranks use the unrounded mean; outputs are rounded to two decimals, halves away from zero.
The dimensions are small (one row per category, one per month), so they are broadcast. A report
given no date dimension takes year, month and quarter from the fact itself (see
``with_calendar``), which saves a join and lets the fact be built in the same scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitlake.functions import month_of, quarter_of, year_of
from permitlake.functions.calendar import key_month, key_year
from permitlake.operators.bids import measure_of
from permitlake.schemas import WANTED_CLASSES

_MEAN = "_mean"


def _rounded(c: str = _MEAN):
    return F.round(F.col(c), 2).cast("double")


def _mean_premium():
    """Mean of the monthly means as DOUBLE; added up in decimals, so that row order does not matter, as
    long as all of them fit."""
    exact = F.col("average_premium_monthly").try_cast("decimal(32,12)")
    return F.when(F.count(exact) == F.count("average_premium_monthly"), F.avg(exact).cast("double")).otherwise(
        F.avg("average_premium_monthly"))


def _with_dims(fact: DataFrame, date_dim: DataFrame | None, category_dim: DataFrame) -> DataFrame:
    joined = fact.join(F.broadcast(category_dim.select("category_id", "category_code")),
                       "category_id")
    if date_dim is not None:
        joined = joined.join(F.broadcast(date_dim.select("date_id", "year", "month", "quarter")),
                             "date_id")
    return joined


def with_calendar(fact: DataFrame, month_col: str = "month_text") -> DataFrame:
    """The fact with the year, month and quarter of its 'YYYY-MM' month text, exactly the values
    the date dimension derives from the same months."""
    return fact.select("*", year_of(month_col).alias("year"), month_of(month_col).alias("month"),
                       quarter_of(month_of(month_col)).alias("quarter"))


def premium_by_category(fact: DataFrame, category_dim: DataFrame) -> DataFrame:
    """(category_code, average_monthly_premium, sort_position), cheapest first."""
    means = (_with_dims(fact, None, category_dim).groupBy("category_code")
             .agg(_mean_premium().alias(_MEAN)))
    # At most one row per category: the ordering window is bounded.
    order = Window.orderBy(F.asc_nulls_last(_MEAN), "category_code")
    return means.select("category_code", _rounded().alias("average_monthly_premium"),
                        F.row_number().over(order).cast("int").alias("sort_position"))


def premium_by_quarter(fact: DataFrame, date_dim: DataFrame | None,
                       category_dim: DataFrame) -> DataFrame:
    """(category_code, quarter, average_premium), years pooled."""
    return (_with_dims(fact, date_dim, category_dim).groupBy("category_code", "quarter")
            .agg(_mean_premium().alias(_MEAN))
            .select("category_code", F.col("quarter").cast("int"),
                    _rounded().alias("average_premium")))


def premium_by_year(fact: DataFrame, date_dim: DataFrame | None,
                    category_dim: DataFrame) -> DataFrame:
    """(category_code, year, months, average_premium)."""
    return (_with_dims(fact, date_dim, category_dim).groupBy("category_code", "year")
            .agg(F.count(F.lit(1)).alias("months"),
                 _mean_premium().alias(_MEAN))
            .select("category_code", F.col("year").cast("int"), F.col("months").cast("long"),
                    _rounded().alias("average_premium")))


def top_category_by_year(fact: DataFrame, date_dim: DataFrame | None,
                         category_dim: DataFrame) -> DataFrame:
    """(year, category_code, average_premium) of the highest mean per year; ties kept."""
    means = (_with_dims(fact, date_dim, category_dim).groupBy("year", "category_code")
             .agg(_mean_premium().alias(_MEAN)))
    best = Window.partitionBy("year").orderBy(F.desc_nulls_last(_MEAN))
    return (means.filter(F.col(_MEAN).isNotNull())
            .withColumn("_rank", F.rank().over(best)).filter(F.col("_rank") == 1)
            .select(F.col("year").cast("int"), "category_code", _rounded().alias("average_premium")))


def cheapest_month(fact: DataFrame, date_dim: DataFrame | None,
                   category_dim: DataFrame) -> DataFrame:
    """(category_code, month, average_premium) of the lowest calendar-month mean; ties kept."""
    means = (_with_dims(fact, date_dim, category_dim).groupBy("category_code", "month")
             .agg(_mean_premium().alias(_MEAN)))
    low = Window.partitionBy("category_code").orderBy(F.asc_nulls_last(_MEAN))
    return (means.filter(F.col(_MEAN).isNotNull())
            .withColumn("_rank", F.rank().over(low)).filter(F.col("_rank") == 1)
            .select("category_code", F.col("month").cast("int"), _rounded().alias("average_premium")))


def monthly_premium_series(fact: DataFrame, date_dim: DataFrame | None,
                           category_dim: DataFrame) -> DataFrame:
    """Each fact row with its calendar parts and category code."""
    return _with_dims(fact, date_dim, category_dim).select(
        "category_code", "date_id", "year", "month", "quarter", "fact_id", "monthly_quota",
        "bids_success_monthly", "bids_received_monthly", "average_premium_monthly")


def missing_fact_months(fact: DataFrame, date_dim: DataFrame | None, category_dim: DataFrame,
                        codes: list[str] | None = None) -> DataFrame:
    """(category_code, date_id) for every calendar month between the first and last date_id
    without a fact row for that category."""
    months = date_dim if date_dim is not None else fact
    bounds = months.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))

    def first_day(c):
        return F.make_date(F.floor(F.col(c) / 100).cast("int"), F.pmod(F.col(c), F.lit(100)), F.lit(1))

    months = (bounds.select(F.explode(F.sequence(first_day("lo"), first_day("hi"),
                                                 F.expr("INTERVAL 1 MONTH"))).alias("d"))
              .select((F.year("d") * 100 + F.month("d")).cast("int").alias("date_id")))
    grid = months.select("date_id", F.explode(F.array(*[F.lit(c) for c in (codes or WANTED_CLASSES)]))
                         .alias("category_code"))
    present = _with_dims(fact, None, category_dim).select("category_code", "date_id")
    return grid.join(present, ["category_code", "date_id"], "left_anti").select(
        "category_code", "date_id")


def recommend_models(cars: DataFrame, category_dim: DataFrame, code: str = "Category A",
                     bands: tuple[str, ...] = ("A1", "A2")) -> DataFrame:
    """(band, car_model, category_code) of cars in ``code`` and the given bands."""
    return (cars.join(F.broadcast(category_dim.select("category_id", "category_code")), "category_id")
            .filter((F.col("category_code") == code) & F.col("band").isin(list(bands)))
            .select("band", "car_model", "category_code"))


def recommend_models_by_id(cars: DataFrame, category_dim: DataFrame, category_id: int = 1,
                           bands: tuple[str, ...] = ("A1", "A2")) -> DataFrame:
    """As ``recommend_models``, filtered on the category key."""
    return (cars.filter((F.col("category_id") == category_id) & F.col("band").isin(list(bands)))
            .join(F.broadcast(category_dim.select("category_id", "category_code")), "category_id")
            .select("band", "car_model", "category_code"))


def permit_cost_by_model(cars: DataFrame, fact: DataFrame, category_dim: DataFrame) -> DataFrame:
    """(car_model, band, category_code, date_id, permit_premium): each distinct car with the mean
    premium of its category's latest month; NULL for a category without a fact row."""
    latest = fact.groupBy("category_id").agg(F.max(F.struct("date_id", "average_premium_monthly")).alias("last"))
    costs = (category_dim.join(latest, "category_id", "left")
             .select("category_id", "category_code", "last.date_id", F.col("last.average_premium_monthly").alias("permit_premium")))
    # One row for each category is broadcast.
    return (cars.select("car_model", "band", "category_id").distinct().join(F.broadcast(costs), "category_id")
            .select("car_model", "band", "category_code", "date_id", "permit_premium"))


#: Size of the quantile sketches: ranks are off by less than half a percent, however many are merged.
SKETCH_SIZE = 1000


def premium_summaries(clean: DataFrame, category_dim: DataFrame) -> DataFrame:
    """(category_code, date_id, rounds, premiums): the number of cleaned rounds of each category and
    month and a mergeable sketch of their premiums."""
    return (clean.groupBy("category_id", "date_id")
            .agg(F.count(F.lit(1)).alias("rounds"),
                 F.kll_sketch_agg_double(measure_of("premium"), F.lit(SKETCH_SIZE)).alias("premiums"))
            .join(F.broadcast(category_dim.select("category_id", "category_code")), "category_id")
            .select("category_code", "date_id", "rounds", "premiums"))


def rolling_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """(category_code, date_id, rounds, p50, p90) over ``months`` calendar months up to each month that
    has a summary; months without one add nothing."""
    number = key_year("date_id") * 12 + key_month("date_id")
    spans = summaries.select("category_code", "date_id", number.alias("last"))
    parts = summaries.select("category_code", "rounds", "premiums",
                             F.explode(F.sequence(number, number + (months - 1))).alias("last"))
    merged = (spans.join(parts, ["category_code", "last"]).groupBy("category_code", "date_id")
              .agg(F.sum("rounds").alias("rounds"), F.kll_merge_agg_double("premiums", F.lit(SKETCH_SIZE)).alias("premiums")))
    return merged.select("category_code", "date_id", "rounds", *[
        F.kll_sketch_get_quantile_double("premiums", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))])


def subscription_by_month(fact: DataFrame, category_dim: DataFrame) -> DataFrame:
    """(category_code, date_id, monthly_quota, bids_received_monthly, bids_success_monthly,
    subscription_ratio, success_share): bids received per permit offered and the share of offered
    permits taken, per category and month; NULL ratios when nothing was offered."""
    quota = F.col("monthly_quota")
    return (_with_dims(fact, None, category_dim)
            .select("category_code", "date_id", quota.cast("long").alias("monthly_quota"),
                    F.col("bids_received_monthly").cast("long").alias("bids_received_monthly"),
                    F.col("bids_success_monthly").cast("long").alias("bids_success_monthly"),
                    F.when(quota != 0, F.col("bids_received_monthly") / quota).cast("double")
                    .alias("subscription_ratio"),
                    F.when(quota != 0, F.col("bids_success_monthly") / quota).cast("double")
                    .alias("success_share")))


def premium_month_over_month(fact: DataFrame, category_dim: DataFrame) -> DataFrame:
    """(category_code, date_id, average_premium, previous_date_id, previous_premium, change,
    change_pct): each month's mean premium against the category's previous month with a fact row.
    The window is partitioned by category and holds one row per month."""
    w = Window.partitionBy("category_code").orderBy("date_id")
    base = (_with_dims(fact, None, category_dim)
            .select("category_code", "date_id",
                    F.col("average_premium_monthly").cast("double").alias("average_premium")))
    prev_date = F.lag("date_id").over(w)
    prev = F.lag("average_premium").over(w)
    staged = base.select("*", prev_date.alias("previous_date_id"), prev.alias("previous_premium"))
    change = F.col("average_premium") - F.col("previous_premium")
    return staged.select("category_code", "date_id", "average_premium", "previous_date_id",
                         "previous_premium", change.alias("change"),
                         F.when(F.col("previous_premium") != 0,
                                change / F.col("previous_premium") * 100).alias("change_pct"))


def premium_gap_by_month(fact: DataFrame, category_dim: DataFrame) -> DataFrame:
    """(date_id, premium_a, premium_b, premium_e, gap_b_minus_a): each month's mean premiums side by
    side (a pivot over the fixed category list, one row per month) and how much more Category B
    cost than Category A; NULL where a category has no fact row that month."""
    codes = {"Category A": "premium_a", "Category B": "premium_b", "Category E": "premium_e"}
    wide = (_with_dims(fact, None, category_dim)
            .withColumn("average_premium_monthly", F.col("average_premium_monthly").cast("double"))
            .groupBy("date_id").pivot("category_code", list(codes))
            .agg(F.first("average_premium_monthly")))
    return wide.select("date_id", *[F.col(f"`{c}`").alias(n) for c, n in codes.items()],
                       (F.col("`Category B`") - F.col("`Category A`")).alias("gap_b_minus_a"))


def quota_by_year(fact: DataFrame, date_dim: DataFrame | None,
                  category_dim: DataFrame) -> DataFrame:
    """(category_code, year, months, quota, bids_received, bids_success, subscription_ratio):
    permits offered and bids per category and year, with bids received per permit offered."""
    totals = (_with_dims(fact, date_dim, category_dim).groupBy("category_code", "year")
              .agg(F.count(F.lit(1)).cast("long").alias("months"),
                   F.sum("monthly_quota").cast("long").alias("quota"),
                   F.sum("bids_received_monthly").cast("long").alias("bids_received"),
                   F.sum("bids_success_monthly").cast("long").alias("bids_success")))
    return totals.select("category_code", F.col("year").cast("int"), "months", "quota",
                         "bids_received", "bids_success",
                         F.when(F.col("quota") != 0, F.col("bids_received") / F.col("quota"))
                         .cast("double").alias("subscription_ratio"))


def premium_spread_by_month(clean: DataFrame, category_dim: DataFrame) -> DataFrame:
    """(category_code, date_id, rounds, low_premium, high_premium, spread): how far round premiums
    ranged within each category and month, from the cleaned rounds (repeats included). Partial
    aggregation keeps a busy month to one row per task before the shuffle."""
    return (clean.groupBy("category_id", "date_id")
            .agg(F.count(F.lit(1)).cast("long").alias("rounds"),
                 F.min(measure_of("premium")).alias("low"), F.max(measure_of("premium")).alias("high"))
            .join(F.broadcast(category_dim.select("category_id", "category_code")), "category_id")
            .select("category_code", "date_id", "rounds",
                    F.col("low").alias("low_premium"), F.col("high").alias("high_premium"),
                    (F.col("high") - F.col("low")).alias("spread")))


def premium_vs_demand(clean: DataFrame, category_dim: DataFrame) -> DataFrame:
    """How premiums of cleaned rounds go with demand and supply, for each category and year.

    Returns category_code, year, rounds and the Pearson correlations of the premium with bids per permit
    (demand_correlation) and with the permits offered (supply_correlation). Rounds without a quota above
    0 or without a number of bids are left out. A correlation is NULL when one of its values never changes.
    """
    rounds = clean.select("category_id", key_year("date_id").alias("year"), measure_of("premium").alias("premium"),
                          measure_of("quota").alias("quota"), measure_of("bids_received").alias("bids")).where(
        "quota > 0 and bids is not null").withColumn("demand", F.col("bids") / F.col("quota"))

    def correlation(name):
        varies = [F.min(c) < F.max(c) for c in ("premium", name)]
        # The scale keeps the squares of very large premiums in range and, as a power of two, is exact.
        premium = F.col("premium") * F.lit(2.0**-300)
        # Not corr, which fails on values that never change.
        found = F.try_divide(F.covar_pop(premium, F.col(name)), F.stddev_pop(premium) * F.stddev_pop(name))
        return F.when(varies[0] & varies[1], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))

    return (rounds.groupBy("category_id", "year").agg(
        F.count(F.lit(1)).alias("rounds"), correlation("demand").alias("demand_correlation"),
        correlation("quota").alias("supply_correlation"))
        .join(F.broadcast(category_dim.select("category_id", "category_code")), "category_id")
        .select("category_code", "year", "rounds", "demand_correlation", "supply_correlation"))
