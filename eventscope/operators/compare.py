"""Comparison of two tables, value by value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from eventscope.functions.time import timestamp_text


def _text(value: Column, kind: DataType, fraction_digits: int) -> Column:
    if isinstance(kind, TimestampNTZType):
        return timestamp_text(value, fraction_digits)
    return value.cast("string")


def table_differences(
    first: DataFrame,
    second: DataFrame,
    key: str,
    columns: Sequence[str],
    names: tuple[str, str] = ("first_value", "second_value"),
    fraction_digits: int = 6,
) -> DataFrame:
    """One row for each ``key`` and column whose values differ: ``key``, ``column_name``
    and both values as text, in columns called ``names``.

    Both tables have unique, non-NULL keys.  Two NULLs are equal, NULL differs from any
    value, and text is compared exactly.  A key that only one table holds gives one row
    instead, for the key column itself, with NULL for the other table.  Times are
    written with ``fraction_digits`` digits of the second's fraction.

    One full outer join on the key compares all columns at once; only what differs is
    ever turned into rows."""
    a, b = (df.select(key, F.struct(*columns).alias(side)) for df, side in ((first, "_a"), (second, "_b")))
    kinds = {f.name: f.dataType for f in first.select(*columns).schema}
    text = lambda side, c: _text(F.col(f"{side}.`{c}`"), kinds[c], fraction_digits)
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()

    def difference(name: str, left: Column, right: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), left.alias(names[0]), right.alias(names[1]))

    differing = F.filter(
        F.array(*(
            F.when(~F.col(f"_a.`{c}`").eqNullSafe(F.col(f"_b.`{c}`")), difference(c, text("_a", c), text("_b", c)))
            for c in columns
        )),
        lambda row: row.isNotNull(),
    )
    own = F.col(key).cast("string")
    alone = difference(key, F.when(F.col("_a").isNotNull(), own), F.when(F.col("_b").isNotNull(), own))
    return a.join(b, key, "full").select(key, F.inline(F.when(both, differing).otherwise(F.array(alone))))
