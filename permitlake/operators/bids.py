"""Cleaning of raw auction rounds: class filter, measure parsing, key lookup and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitlake.functions import is_measure, large_measure, measure_value, month_key, parse_measure
from permitlake.schemas import CATEGORY_ROWS, MEASURES, WANTED_CLASSES

PIPELINE = "pipeline"
NOTEBOOK = "notebook"
PROFILES = (PIPELINE, NOTEBOOK)


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return profile


def is_wanted_class(vehicle_class: Column, classes: list[str] | None = None) -> Column:
    """Exact, case-sensitive membership; a NULL class is not wanted."""
    return F.coalesce(vehicle_class.isin(classes or WANTED_CLASSES), F.lit(False))


def wanted_class_rows(bids: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Raw rounds of the reported categories, unchanged, repeats included."""
    return bids.filter(F.col("vehicle_class").isin(classes or WANTED_CLASSES))


def category_key(vehicle_class: Column) -> Column:
    """Category surrogate key of a reported class (a literal lookup, no join needed)."""
    expr = None
    for cid, code, _ in CATEGORY_ROWS:
        expr = (F.when(vehicle_class == code, F.lit(cid)) if expr is None
                else expr.when(vehicle_class == code, F.lit(cid)))
    return expr.cast("int")


def coerce_measures(bids: DataFrame, thousands: bool = False) -> DataFrame:
    """record_id plus the four measures as DOUBLE, of any size (NULL when not a number)."""
    return bids.select("record_id", *[measure_value(m, thousands).alias(m) for m in MEASURES])


def clean_rounds(bids: DataFrame, profile: str = PIPELINE, thousands: bool = False) -> DataFrame:
    """Wanted rounds with parsed measures and resolved keys, before the monthly rollup.

    ``pipeline`` drops rounds whose premium does not parse; ``notebook`` keeps them.
    Columns: record_id, month, date_id, category_id, bidding_no, the four exact measures and, for
    numbers that do not fit their decimal type, large_<measure> as DOUBLE.
    """
    check_profile(profile)
    rows = wanted_class_rows(bids).select(
        "record_id", "month", month_key("month").alias("date_id"),
        category_key(F.col("vehicle_class")).alias("category_id"), "bidding_no",
        *[parse_measure(m, thousands).alias(m) for m in MEASURES],
        *[large_measure(m, thousands).alias(f"large_{m}") for m in MEASURES])
    if profile == PIPELINE:
        rows = rows.filter(F.col("premium").isNotNull() | F.col("large_premium").isNotNull())
    return rows


def measure_of(name: str) -> Column:
    """A measure of cleaned rounds as DOUBLE, whatever its size."""
    return F.coalesce(F.col(name).cast("double"), F.col(f"large_{name}"))


def clean_round_output(clean: DataFrame) -> DataFrame:
    """Cleaned rounds with the measures as DOUBLE, as reported to users."""
    return clean.select("record_id", "date_id", "category_id", "bidding_no",
                        *[measure_of(m).alias(m) for m in MEASURES])


def reject_rows(bids: DataFrame, thousands: bool = False) -> DataFrame:
    """Every raw round the pipeline fact build drops, with the reason: 'class' or 'premium'."""
    reason = (F.when(~is_wanted_class(F.col("vehicle_class")), F.lit("class"))
              .when(~is_measure("premium", thousands), F.lit("premium")))
    return (bids.select("record_id", "month", "bidding_no", "vehicle_class", "premium",
                        reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


ROUND_KEY = ["month", "bidding_no", "vehicle_class"]


def latest_reports(bids: DataFrame) -> DataFrame:
    """The current result of each round and class: its report with the greatest record_id, as stored,
    and ``reports``, the number of different record_ids. NULL classes are one class.

    Each task keeps one report of a result before rows are shuffled, however often it was revised.
    """
    others = [c for c in bids.columns if c not in ROUND_KEY]
    latest = F.max(F.struct("record_id", *[c for c in others if c != "record_id"]))
    return (bids.groupBy(*ROUND_KEY).agg(latest.alias("_latest"), F.count_distinct("record_id").alias("reports"))
            .select(*[c if c in ROUND_KEY else F.col(f"_latest.{c}").alias(c) for c in bids.columns], "reports"))


def replaced_reports(bids: DataFrame, latest: DataFrame) -> DataFrame:
    """Every report that is not in ``latest``, once: later copies of a record_id add nothing."""
    return bids.join(latest.select("record_id"), "record_id", "left_anti").select(*bids.columns).dropDuplicates(["record_id"])
