"""Raw rows in the daily batches in which they arrived.

Record ids rise in order of arrival, so a row arrived on the latest date of any event on
ids up to its own.  Late rows fall into later batches than their own date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.operators.running import running_value
from eventscope.sinks import files

#: Ids whose rows are scanned together.
ID_BUCKET = 1_000_000
#: Files that a batch is dealt over.
BATCH_FILES = 16


def with_arrival_date(rows: DataFrame, key: str, time: str, name: str = "batch_date") -> DataFrame:
    """Each row with the date it arrived; NULL before the first row with a time."""
    bucket = F.floor(F.col(key) / ID_BUCKET)
    return running_value(rows, F.to_date(time), [key], bucket, how="max", name=name)


def store_batches(rows: DataFrame, key: str, time: str, folder: str) -> None:
    """Write the rows under the new ``folder``, by date of arrival.  Rows before the first
    one with a time are left out."""
    dated = with_arrival_date(rows, key, time).where("batch_date is not null")
    dealt = dated.repartition("batch_date", F.pmod(F.xxhash64(key), F.lit(BATCH_FILES)))
    dealt.write.partitionBy("batch_date").parquet(folder)


def read_batches(like: DataFrame, folder: str) -> Iterator[tuple[dt.date, DataFrame]]:
    """The stored batches in order of date, each with the columns of ``like``."""
    names = files.list_names(like.sparkSession, folder)
    for day in sorted(n.removeprefix("batch_date=") for n in names if n.startswith("batch_date=")):
        yield dt.date.fromisoformat(day), like.sparkSession.read.schema(like.schema).parquet(f"{folder}/batch_date={day}")
