"""Numbering and comparing rows in order without moving all rows, or all rows of one key, into one task.

Rows are dealt into ranges of the ordering columns and saved. Each range is scanned by itself; one small
row for each range then tells the later ranges what came before them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitlake.session import materialize

RANGE = "_range"


def in_ranges(df: DataFrame, columns: list[str], partitions: int | None = None) -> DataFrame:
    """Saves ``df`` in ranges of ``columns``; the added column ``_range`` numbers them in order.

    Saved, because a second computation could draw other borders. Rows that are equal in ``columns``
    share a range. ``partitions`` defaults to the session's number of shuffle partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *columns).withColumn(RANGE, F.spark_partition_id()))


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    """Join condition: equal in all ``keys``, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def carry(ranged: DataFrame, keys: list[str], order_cols: list[str], last: tuple[str, ...] = (),
          following: tuple[str, ...] = (), sums: tuple[str, ...] = ()) -> DataFrame:
    """Tells each row of a frame from ``in_ranges`` what stands before and after it within its key.

    Adds ``<c>_before`` for the columns ``last`` (latest value that is not NULL on an earlier row),
    ``<c>_after`` for ``following`` (next such value on a later row) and ``<c>_before`` for ``sums``
    (sum over earlier rows). One key may hold most rows; only one row for each of its ranges is compared
    across. ``order_cols`` must tell the rows of a key apart and the ranges must be in their order.
    """
    place = F.struct(*order_cols)

    def window(partition, order, start, end):
        return Window.partitionBy(*partition).orderBy(*order).rowsBetween(start, end)

    def looked_up(partition, order):
        back = window(partition, order, Window.unboundedPreceding, -1)
        ahead = window(partition, order, 1, Window.unboundedFollowing)
        return ([F.last(c, ignorenulls=True).over(back) for c in last]
                + [F.first(c, ignorenulls=True).over(ahead) for c in following]
                + [F.sum(c).over(back) for c in sums])

    names = [f"{c}_before" for c in last] + [f"{c}_after" for c in following] + [f"{c}_before" for c in sums]
    held = [(F.max_by, c) for c in last] + [(F.min_by, c) for c in following]
    whole = ranged.groupBy(RANGE, *keys).agg(
        *[pick(c, F.when(F.col(c).isNotNull(), place)).alias(c) for pick, c in held], *[F.sum(c).alias(c) for c in sums])
    across = whole.select(RANGE, *keys, *[c.alias(f"_{n}") for n, c in zip(names, looked_up(keys, [RANGE]))])
    local = ranged.select("*", *[c.alias(n) for n, c in zip(names, looked_up([RANGE, *keys], order_cols))])
    found = [F.coalesce(F.col(n), F.col(f"_{n}")) for n in names[:len(held)]]
    found += [(F.coalesce(F.col(n), F.lit(0)) + F.coalesce(F.col(f"_{n}"), F.lit(0))) for n in names[len(held):]]
    return local.join(across, same_keys(local, across, [RANGE, *keys])).select(
        *[local[c] for c in ranged.columns], *[c.alias(n) for n, c in zip(names, found)])


def exclusive_running_sum(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                          partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over all rows that sort before this row.

    ``order_cols`` must identify rows uniquely.
    """
    ranged = in_ranges(df, order_cols, partitions)
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(RANGE).agg(F.sum(value_col).alias("_total"))
              .select(RANGE, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(RANGE).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
    # One row for each range: their number bounds what is broadcast.
    return (local.join(F.broadcast(starts), RANGE)
            .withColumn(out_col, (F.col("_start") + F.col("_local")).cast("long"))
            .drop(RANGE, "_start", "_local"))


def number_runs(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str],
                out_col: str, partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the number (from 1, for each key) of the run a row belongs to.

    A run is a longest series of neighbours, in the order of ``order_cols``, that agree in
    ``value_cols``; NULL equals NULL, in keys as well. ``order_cols`` must tell the rows of a key
    apart. One key may hold most rows: its rows lie in many ranges, and of each range only the first
    and last value and the number of changes are compared across.
    """
    ranged = in_ranges(df, [*keys, *order_cols], partitions)
    inside = Window.partitionBy(RANGE, *keys).orderBy(*order_cols)
    value, place = F.struct(*value_cols), F.struct(*order_cols)
    changes = ((F.row_number().over(inside) > 1) & ~value.eqNullSafe(F.lag(value).over(inside))).cast("long")
    marked = ranged.withColumn("_changes", changes)
    across = Window.partitionBy(*keys).orderBy(RANGE)
    pieces = (marked.groupBy(RANGE, *keys)
              .agg(F.min_by(value, place).alias("_first"), F.max_by(value, place).alias("_last"),
                   F.sum("_changes").alias("_inside"))
              .withColumn("_turns", (~F.col("_first").eqNullSafe(F.lag("_last").over(across))).cast("long"))
              .withColumn("_before", F.sum("_turns").over(across) + F.sum("_inside").over(across) - F.col("_inside"))
              .select(RANGE, *keys, "_before"))
    counted = marked.withColumn("_changes", F.sum("_changes").over(inside))
    return counted.join(pieces, same_keys(counted, pieces, [RANGE, *keys])).select(
        *[counted[c] for c in df.columns], (F.col("_before") + F.col("_changes")).cast("int").alias(out_col))


def surrogate_key(df: DataFrame, order_cols: list[str], key_col: str) -> DataFrame:
    """Numbers rows 1..N by ``order_cols`` with one global window.

    Only for inputs with a small, data-independent bound (such as months x categories); use
    ``exclusive_running_sum`` over per-group counts for anything that grows with the data.
    """
    w = Window.orderBy(*order_cols)
    return df.select(F.row_number().over(w).cast("long").alias(key_col), *df.columns)
