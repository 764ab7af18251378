"""Removal of re-delivered records.

The raw exports deliver some records twice; the repeat carries the same
record key and the same values.  Keeping one row per key is therefore exact,
whichever copy is kept -- and so is keeping one row per distinct whole row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_records(
    df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per record key, narrowed to ``key`` plus ``columns`` when given.

    In a batch plan the rows are de-duplicated whole: every column is a
    grouping key, so Spark runs a hash aggregate with map-side partial
    aggregation (a keyed ``dropDuplicates`` would carry the other columns
    through ``first()``, which falls back to sorting every row).  Narrowing
    first keeps the scan and the shuffle to the columns the caller uses, and
    filters the caller applies to the result can be moved before it.

    A stream keeps the keyed form, so its de-duplication state holds keys
    only.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        df = df.select(*dict.fromkeys([*keys, *columns]))
    if df.isStreaming:
        return df.dropDuplicates(keys)
    return df.distinct()
