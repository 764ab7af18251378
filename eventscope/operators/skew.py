"""Joins whose keys are very unequal in size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join of many ``rows`` with the one row that ``per_key`` has for their key.

    The rows of a key are dealt over ``SALTS`` tasks by the column ``spread_by``,
    and the key's one row is repeated for each, so that a key with a large share of
    all rows does not land in one task."""
    salts = F.array(*(F.lit(i).cast("long") for i in range(SALTS)))
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    return dealt.join(per_key.withColumn("salt", F.explode(salts)), [key, "salt"]).drop("salt")
