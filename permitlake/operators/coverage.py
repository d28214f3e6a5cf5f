"""What a set of intervals leaves uncovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitlake.operators.sequence import RANGE, in_ranges, same_keys


def uncovered(intervals: DataFrame, totals: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """The longest runs of whole numbers from 0 to total - 1 that no interval of their key holds.

    ``intervals`` has ``key``, start and stop (not included), ``totals`` one row for each key with its
    total; a NULL key is a key of its own. Intervals may repeat, overlap, be empty or reach beyond the
    total. Returns ``key``, first, last (included) and missing, their number.

    Equal starts are merged first, so repeated pages cost one row for each task. Most intervals may
    belong to one key: they are dealt into ranges of starts, each range is scanned by itself, and only
    how far the ranges reach is compared across them.
    """
    # An end mark at each total makes what is missing after the last interval a gap before that mark.
    points = (intervals.where("stop > start").groupBy(key, "start").agg(F.max("stop").alias("stop"))
              .select(key, "start", "stop", F.lit(False).alias("ends"))
              .unionByName(totals.select(key, F.col("total").alias("start"), F.col("total").alias("stop"),
                                         F.lit(True).alias("ends"))))
    ranged = in_ranges(points, [key, "start"], partitions)
    across = Window.partitionBy(key).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    reach = (ranged.groupBy(RANGE, key).agg(F.max("stop").alias("_stop"), F.max("ends").alias("_ends"))
             .select(RANGE, key, F.max("_stop").over(across).alias("_stop_before"),
                     F.max("_ends").over(across).alias("_ends_before")))
    inside = Window.partitionBy(RANGE, key).orderBy("start", "ends").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", F.max("stop").over(inside).alias("_stop"), F.max("ends").over(inside).alias("_ends"))
    covered = F.coalesce(F.greatest("_stop", "_stop_before"), F.lit(0))
    beyond = F.coalesce(F.greatest(F.col("_ends").cast("int"), F.col("_ends_before").cast("int")), F.lit(0)) == 1
    return (local.join(reach, same_keys(local, reach, [RANGE, key]))
            .where((F.col("start") > covered) & ~beyond)
            .select(local[key], covered.alias("first"), (F.col("start") - 1).alias("last"),
                    (F.col("start") - covered).alias("missing")))
