"""Shuffles whose tasks stay small however many rows there are."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or aggregates at most, as long as their keys can be told apart.
ROWS_PER_TASK = 500_000


def partition_by(
    rows: DataFrame, *keys: str, counted: DataFrame | None = None, expected: int | None = None
) -> DataFrame:
    """``rows`` shuffled by ``keys``, with about ``ROWS_PER_TASK`` rows in a partition.

    The rows are counted first, or only ``counted``, if those are nearly all of them.  Rows that
    are slow to count, such as those of a join, can come with their ``expected`` number instead.
    The session's own number of partitions does not grow with the data, and adaptive execution merges partitions by their compressed size, in which
    millions of narrow rows fit; a number given here is kept as it is."""
    if expected is None:
        expected = (rows if counted is None else counted).count()
    needed = -(-expected // ROWS_PER_TASK)
    if needed <= 1:
        return rows.repartition(*keys)
    # A join takes this partitioning over only if it is no coarser than the session's.
    session = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(needed, session), *keys)
