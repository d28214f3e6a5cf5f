"""A store of auction records that grows month by month, each record once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitlake.operators.bids import is_wanted_class
from permitlake.plans.warehouse import Warehouse
from permitlake.schemas import BID_FIELDS
from permitlake.session import concurrently, materialize

#: What decides which of several rows with one record_id came first.
ORDER = ["landed_at", "response_id", "record_pos"]
_STORED = "record_id long, " + ", ".join(f"{c} string" for c in BID_FIELDS)


def _same(left: str, right: str):
    """Whether two rows agree in all bid fields, NULL with NULL."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in BID_FIELDS])


class RecordStore:
    """Records by landing month, below one warehouse: a folder of stored rows and one of conflicting
    rows for each month. A month's rows are checked against earlier months only and replace that
    month's folders, so a month that was stopped half-way or is run again leaves the same store."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def _read(self, table: str, months: list[int]) -> DataFrame:
        spark = self.warehouse.spark
        if not months:
            return spark.createDataFrame([], _STORED)
        return spark.read.parquet(*[self.warehouse.path(f"{table}/{month}") for month in months])

    def records(self, months: list[int]) -> DataFrame:
        """The stored records of these months."""
        return self._read("records", months)

    def conflicts(self, months: list[int]) -> DataFrame:
        """Rows of these months that contradict a stored record or have no record_id."""
        return self._read("conflicts", months)

    def append(self, month: int, rows: DataFrame, earlier: list[int]) -> DataFrame:
        """Checks the rows that landed in ``month`` and stores those with a new record_id.

        ``rows`` has record_id, the bid fields and the columns of ORDER. Equal rows are counted together
        before they are shuffled, so a record that was served very often costs little. Of the stored
        records, only those between the smallest and largest new record_id are read.

        Returns one row: landing_month, stored, repeated, conflicting, no_category.
        """
        variants = materialize(rows.groupBy("record_id", F.struct(*BID_FIELDS).alias("row")).agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct(*ORDER)).alias("at")))
        low, high = variants.agg(F.min("record_id"), F.max("record_id")).first()
        stored = self.records(earlier).where(F.col("record_id").between(F.lit(low), F.lit(high)))
        first = variants.where("record_id is not null").groupBy("record_id").agg(F.min_by("row", "at").alias("first"))
        known = stored.join(first.select("record_id"), "record_id", "left_semi").select("record_id", F.struct(*BID_FIELDS).alias("known"))
        right = first.join(known, "record_id", "left").select(
            "record_id", F.coalesce("known", "first").alias("right"), F.col("known").isNull().alias("is_new"))
        agrees = F.coalesce(_same("row", "right") & F.col("right").isNotNull(), F.lit(False))
        checked = materialize(variants.join(right, "record_id", "left").select(
            "record_id", "row", "n", agrees.alias("agrees"), (agrees & F.col("is_new")).alias("is_new")))
        wrong = checked.where("not agrees").select(F.col("record_id").alias("_id"), F.col("row").alias("_row"))
        conflicting = rows.withColumn("row", F.struct(*BID_FIELDS)).join(
            wrong, F.col("record_id").eqNullSafe(F.col("_id")) & _same("row", "_row"), "left_semi").drop("row")
        concurrently(
            lambda: self.warehouse.replace(f"records/{month}", checked.where("is_new").select("record_id", "row.*")),
            lambda: self.warehouse.replace(f"conflicts/{month}", conflicting))
        known_class = F.col("row.vehicle_class").isNull() | is_wanted_class(F.col("row.vehicle_class"))

        def total(n):
            return F.coalesce(F.sum(n), F.lit(0)).cast("long")

        return checked.agg(
            F.count_if("is_new").alias("stored"), total(F.when(F.col("agrees"), F.col("n") - F.col("is_new").cast("int"))).alias("repeated"),
            total(F.when(~F.col("agrees"), F.col("n"))).alias("conflicting"),
            F.count_if(F.col("is_new") & ~known_class).alias("no_category")).select(F.lit(month).alias("landing_month"), "*")


def append_by_month(records: DataFrame, store: RecordStore) -> DataFrame:
    """Appends all ``records`` (see :meth:`RecordStore.append`) in batches by the month they landed in,
    oldest first.

    Returns for each month the counts of ``append`` and total_stored, the records stored by its end.
    """
    records = materialize(records.withColumn("landing_month", F.date_format("landed_at", "yyyyMM").cast("int")))
    months = [m for (m,) in records.select("landing_month").distinct().orderBy("landing_month").collect()]
    report, total = [], 0
    for at, month in enumerate(months):
        batch = records.where(F.col("landing_month") == month).drop("landing_month")
        counts = tuple(store.append(month, batch, months[:at]).first())
        total += counts[1]
        report.append((*counts, total))
    return records.sparkSession.createDataFrame(
        report, "landing_month int, stored long, repeated long, conflicting long, no_category long, total_stored long")
