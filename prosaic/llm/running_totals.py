"""Running totals within groups of any size, without a group in one task."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prosaic.session import cut_lineage


def hash_stretch(hashed: str, rows: int) -> Column:
    """The stretch, of about the square root of ``rows``, that a 64-bit hash falls into; it rises with the hash."""
    parts = isqrt(rows) + 1
    return F.least(F.floor((F.col(hashed) / F.lit(2.0**64) + 0.5) * parts), F.lit(parts - 1)).cast("int")


def with_running_total(rows: DataFrame, group: str, stretch: Column, order: list[str], value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the group that come earlier in ``order``.

    ``stretch`` cuts the order into consecutive parts. Each part of a group is
    summed up on its own and starts from the sums of the parts before it, so a
    group that holds most rows is spread over all tasks.
    """
    before = (Window.unboundedPreceding, -1)
    rows = rows.withColumn("_part", stretch)
    starts = cut_lineage(rows.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))).select(
        F.col(group).alias("_group"), F.col("_part").alias("_at"), F.coalesce(F.sum("_sum").over(
            Window.partitionBy(group).orderBy("_part").rowsBetween(*before)), F.lit(0)).alias("_start"))
    summed = rows.withColumn("_before", F.coalesce(F.sum(value).over(
        Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(*before)), F.lit(0)))
    return summed.join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_at"))).withColumn(
        total, F.col("_start") + F.col("_before")).drop("_part", "_before", "_group", "_at", "_start")
