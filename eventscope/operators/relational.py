"""Small relational helpers: projections by exclusion, one row per group, top-k."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_except(df: DataFrame, excluded: Iterable[str]) -> DataFrame:
    """All columns but the excluded ones, in their order; unknown names are ignored."""
    drop = set(excluded)
    return df.select(*[c for c in df.columns if c not in drop])


def latest_row(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` values.

    A ``max_by`` aggregate keeps the whole row as a struct, so Spark combines
    rows map-side and never holds a group's rows together.
    """
    keep = [c for c in df.columns]
    best = F.max_by(F.struct(*keep), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*key).agg(best.alias("_row")).select("_row.*")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread_on: Sequence[str] = (),
    slices: int = 256,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number`` over a window ordered within the group; Spark's window
    group-limit pushes the ``k`` limit below the sort so each group keeps at
    most ``k`` rows in memory.

    With ``spread_on`` (columns that tell a group's rows apart, e.g. a device
    id) the ranking runs in two rounds: first within ``slices`` hash slices
    of each group, keeping ``k`` rows per slice, then over those survivors.
    A group's overall first ``k`` rows are all among its slices' first ``k``,
    so the result is exact, and no task ranks more than one slice of a group
    or ``slices * k`` survivors -- however many rows one group has.  ``order``
    should be a total order (end with a unique column) for repeatable ranks.
    """
    if spread_on:
        piece = F.pmod(F.xxhash64(*[F.col(c) for c in spread_on]), F.lit(int(slices)))
        first = Window.partitionBy(*group, piece).orderBy(*order)
        df = df.withColumn("_tk_r", F.row_number().over(first)).where(F.col("_tk_r") <= k).drop("_tk_r")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def window_conditional_count(key: Sequence[str], cond: Column) -> Column:
    """On every row, the number of rows of its ``key`` group meeting ``cond``."""
    return F.count_if(cond).over(Window.partitionBy(*key))


def window_distinct_values(key: Sequence[str], value: Column) -> Column:
    """On every row, the sorted distinct non-null ``value``s of its ``key`` group."""
    return F.array_sort(F.collect_set(value).over(Window.partitionBy(*key)))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
