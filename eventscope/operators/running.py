"""Running figures over long sequences: totals, maxima and row numbers.

A window function over a whole sequence puts the sequence into one task.  Here it is cut
into buckets of neighbouring rows: each bucket is scanned by itself, and what all earlier
buckets add up to is carried in, from one row for each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_value(
    rows: DataFrame,
    value: Column,
    order_by: Sequence[str],
    bucket: Column,
    by: Sequence[str] = (),
    how: str = "sum",
    name: str = "running",
) -> DataFrame:
    """Every row with the ``sum`` or ``max`` (``how``) of ``value`` over its ``by`` group's
    rows up to and including itself, in ``order_by`` order.

    ``bucket`` must not fall along that order, e.g. the hour of a time that is ordered by.
    Rows equal in ``order_by`` are taken one after the other, so end it with a unique
    column where that matters.  NULL values count nothing; NULL in ``by`` is not a group,
    and such rows are dropped, as are those with a NULL bucket."""
    aggregate = {"sum": F.sum, "max": F.max}[how]
    valued = rows.withColumns({"_rv_bucket": bucket, "_rv_value": value})
    up_to = Window.partitionBy(*by, "_rv_bucket").orderBy(*order_by)
    scanned = valued.withColumn(
        "_rv_here", aggregate("_rv_value").over(up_to.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    before = Window.partitionBy(*by).orderBy("_rv_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        valued.groupBy(*by, "_rv_bucket")
        .agg(aggregate("_rv_value").alias("_rv_total"))
        .select(*by, "_rv_bucket", aggregate("_rv_total").over(before).alias("_rv_before"))
    )
    here, earlier = F.col("_rv_here"), F.col("_rv_before")
    both = F.greatest(here, earlier) if how == "max" else F.coalesce(here + earlier, here, earlier)
    return scanned.join(carried, [*by, "_rv_bucket"]).select(*rows.columns, both.alias(name))


def numbered(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], bucket: Column, name: str
) -> DataFrame:
    """Every row with its number, from 1, within its ``by`` group in ``order_by`` order."""
    return running_value(rows, F.lit(1).cast("long"), order_by, bucket, by, name=name)
