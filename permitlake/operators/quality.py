"""Data-quality checks and star-schema constraint checks; each returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitlake.operators.bids import PIPELINE, check_profile
from permitlake.schemas import CAR_TABLE, CATEGORY_TABLE, DATE_TABLE, FACT_TABLE


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, null_count) per column, computed in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
                      for c in cols])
    return counts.select(F.inline(pairs))


def duplicate_count(df: DataFrame, keys: list[str], distinct_name: str = "distinct_keys",
                    duplicate_name: str = "duplicate_rows") -> DataFrame:
    """(rows, distinct keys, rows beyond the first per key); NULLs in keys compare equal."""
    return (df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.struct(*keys)).alias(distinct_name))
            .select(F.col("rows").cast("long"), F.col(distinct_name).cast("long"),
                    (F.col("rows") - F.col(distinct_name)).cast("long").alias(duplicate_name)))


def outside_domain(c: Column, allowed: list) -> Column:
    """True when ``c`` is not one of ``allowed``; a NULL counts as outside."""
    return ~F.coalesce(c.isin(allowed), F.lit(False))


def domain_check(df: DataFrame, col: str, allowed: list) -> DataFrame:
    """(rows, invalid_count, passed) for membership of ``col`` in ``allowed``."""
    return (df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(outside_domain(F.col(col), allowed)).alias("invalid_count"))
            .select(F.col("rows").cast("long"), F.col("invalid_count").cast("long"),
                    (F.col("invalid_count") == 0).alias("passed")))


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """One count: key values occurring more than once plus rows with a NULL key part."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
    return grouped.agg(F.coalesce(F.sum(
        F.when(F.col("_null"), F.col("n")).when(F.col("n") > 1, F.lit(1)).otherwise(F.lit(0))),
        F.lit(0)).cast("long").alias("violations"))


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_key: str,
                           parent_key: str | None = None) -> DataFrame:
    """One count: child rows whose non-NULL key has no parent row (an anti join).

    Parents are the star's dimensions, a few categories and one row for each month, so their keys are
    broadcast and no child row is shuffled onto the few keys it has.
    """
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias(child_key)).distinct()
    orphans = child.select(child_key).filter(F.col(child_key).isNotNull()).join(
        F.broadcast(keys), child_key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations"))


def not_null_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """One count: rows with a NULL in any of ``cols``."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.agg(F.count_if(any_null).cast("long").alias("violations"))


PRIMARY_KEYS = {DATE_TABLE: ["date_id"], CATEGORY_TABLE: ["category_id"],
                CAR_TABLE: ["car_id"], FACT_TABLE: ["fact_id"]}

_SUMS = ["monthly_quota", "bids_success_monthly", "bids_received_monthly"]


def required_columns(profile: str = PIPELINE) -> dict[str, list[str]]:
    """NOT NULL columns per table; the notebook's schema also requires the car band and the
    foreign keys."""
    check_profile(profile)
    required = {DATE_TABLE: ["year", "month", "quarter"],
                CATEGORY_TABLE: ["category_code", "description"],
                CAR_TABLE: ["car_model"],
                FACT_TABLE: list(_SUMS)}
    if profile != PIPELINE:
        required[CAR_TABLE] = ["car_model", "band", "category_id"]
        required[FACT_TABLE] = ["date_id", "category_id", *_SUMS]
    return required


def key_and_null_violations(df: DataFrame, keys: list[str], required: list[str]) -> DataFrame:
    """Both per-table counts in one grouped pass: (primary_key, not_null) violations.

    primary_key: key values occurring more than once plus rows with a NULL key part; not_null: rows
    with a NULL in any of ``required``.
    """
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    row_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    grouped = (df.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(row_null).alias("nulls"))
               .withColumn("_null_key", key_null))
    pk = F.sum(F.when(F.col("_null_key"), F.col("n")).when(F.col("n") > 1, F.lit(1))
               .otherwise(F.lit(0)))
    return grouped.agg(F.coalesce(pk, F.lit(0)).cast("long").alias("primary_key"),
                       F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("not_null"))


def star_constraint_report(star: dict[str, DataFrame], profile: str = PIPELINE) -> DataFrame:
    """(table_name, check, violations): primary_key and not_null for each table, plus
    foreign_key_date (fact) and foreign_key_category (fact, car_reference) - eleven rows.

    Each table's key and NOT NULL checks share one grouped pass; parent checks are anti joins
    against the (small) dimension keys.
    """
    required = required_columns(profile)
    parts = []
    for table in (DATE_TABLE, CATEGORY_TABLE, CAR_TABLE, FACT_TABLE):
        counts = key_and_null_violations(star[table], PRIMARY_KEYS[table], required[table])
        parts.append(counts.select(F.inline(F.array(
            F.struct(F.lit(table).alias("table_name"), F.lit("primary_key").alias("check"),
                     F.col("primary_key").alias("violations")),
            F.struct(F.lit(table).alias("table_name"), F.lit("not_null").alias("check"),
                     F.col("not_null").alias("violations"))))))

    def parent(table, check, counted):
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                                    "violations"))

    parent(FACT_TABLE, "foreign_key_date",
           foreign_key_violations(star[FACT_TABLE], star[DATE_TABLE], "date_id"))
    parent(FACT_TABLE, "foreign_key_category",
           foreign_key_violations(star[FACT_TABLE], star[CATEGORY_TABLE], "category_id"))
    parent(CAR_TABLE, "foreign_key_category",
           foreign_key_violations(star[CAR_TABLE], star[CATEGORY_TABLE], "category_id"))
    return reduce(DataFrame.unionByName, parts)


def column_types(df: DataFrame) -> DataFrame:
    """(column_name, data_type) of a frame's schema, nested fields as dotted names."""
    rows = []

    def walk(prefix, struct):
        for field in struct.fields:
            name = f"{prefix}{field.name}"
            rows.append((name, field.dataType.simpleString()))
            if hasattr(field.dataType, "fields"):
                walk(name + ".", field.dataType)

    walk("", df.schema)
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


def rows_with_repeated_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key (NULLs equal) occurs more than once.

    The repeated keys are found with a partially aggregated count, so a hot key costs one row per
    task, and only the rows of those keys go on to the (more expensive) distinct counts. The join
    side is decided at run time: adaptive execution broadcasts it when the repeated keys are few.
    """
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                .select(*[F.col(k).alias(f"_repeated_{k}") for k in keys]))
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(repeated[f"_repeated_{k}"]) for k in keys])
    return df.join(repeated, cond, "left_semi")
