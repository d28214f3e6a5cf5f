"""Row numbers that let a decision about a row find that row again, whatever its columns hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PARTITIONS = "spark.sql.files.minPartitionNum"


def row_no(docs: DataFrame) -> Column:
    """Numbers the rows of a table scan. A second scan of the same table gives the same numbers, so
    the frame must be read straight from storage (or saved first), not computed by a shuffle.

    Spark cuts files by the number of cores it has at the time of a scan. That number is fixed for the
    session here, unless a setting fixes it already; executors may then come and go between two scans.
    """
    spark = docs.sparkSession
    if spark.conf.get(MIN_PARTITIONS, None) is None:
        spark.conf.set(MIN_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    return F.monotonically_increasing_id().alias("row_no")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers ``dropped`` lists in its column row_no. The columns of
    ``docs`` stay as they are, whatever their names."""
    whole = docs.select(row_no(docs), F.struct("*").alias("doc"))
    return whole.join(dropped.select("row_no"), "row_no", "left_anti").select("doc.*")
