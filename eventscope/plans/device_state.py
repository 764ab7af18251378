"""Each device's last poll and connectivity status at the end of each day, in a stored
table, so that a daily report needn't read the whole history again.

The table has a partition for each date, with a row for each device that polled or
changed its status on it.  A row holds what happened on the date itself (``day_`` columns
and ``first_poll_time``) and the state that follows from it and all earlier dates.

New rows of any dates are folded in from their own first and last events: a new date
adds its partition; late rows also correct the partitions after theirs.  Earlier polls
are never read again.  Folding the same rows in twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.functions.time import REPORT_PERIODS, windows_for
from eventscope.plans.arrivals import read_batches, store_batches
from eventscope.plans.connectivity import order_connectivity_report, status_changes
from eventscope.session import shared_dir
from eventscope.sinks import files

STORED = (
    "device_id string, state_date date, first_poll_time timestamp_ntz, day_last_poll timestamp_ntz, "
    "day_status struct<time: timestamp_ntz, id: bigint, status: string>, last_poll_time timestamp_ntz, "
    "last_status struct<time: timestamp_ntz, id: bigint, status: string>"
)
_FACTS = ("device_id", "state_date", "first_poll_time", "day_last_poll", "day_status")


def _facts(polling: DataFrame, connectivity: DataFrame) -> DataFrame:
    """What happened on each device's dates: first and last poll, last status."""
    polls = (
        polling.where("device_id is not null and creation_time is not null")
        .groupBy("device_id", F.to_date("creation_time").alias("state_date"))
        .agg(F.min("creation_time").alias("first_poll_time"), F.max("creation_time").alias("day_last_poll"))
    )
    change = F.struct(F.col("conn_status_creation_time").alias("time"), "id", "status")
    statuses = (
        status_changes(connectivity)
        .groupBy("device_id", F.to_date("conn_status_creation_time").alias("state_date"))
        .agg(F.max(change).alias("day_status"))
    )
    return polls.join(statuses, ["device_id", "state_date"], "full").select(*_FACTS)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    if not files.list_names(spark, folder):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(folder)


def fold_in(polling: DataFrame, connectivity: DataFrame, folder: str) -> None:
    """Bring the table in ``folder`` up to date with new polls and status changes."""
    spark = polling.sparkSession
    shared_dir(spark)  # checkpoints go there
    new = _facts(polling, connectivity).checkpoint()
    first = new.agg(F.min("state_date")).first()[0]
    if first is None:
        return
    known = _stored(spark, folder)
    merged = known.select(*_FACTS).unionByName(new).groupBy("device_id", "state_date").agg(
        F.min("first_poll_time").alias("first_poll_time"),
        F.max("day_last_poll").alias("day_last_poll"),
        F.max("day_status").alias("day_status"),
    )
    so_far = Window.partitionBy("device_id").orderBy("state_date")  # one row for each of its dates
    states = merged.withColumns({
        "last_poll_time": F.max("day_last_poll").over(so_far), "last_status": F.max("day_status").over(so_far),
    })
    changed = states.where(F.col("state_date") >= F.lit(first)).checkpoint()
    (
        changed.repartition("state_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("state_date").parquet(folder)
    )


def device_states(spark: SparkSession, folder: str) -> DataFrame:
    """The table's states: for each device and date with an event, ``first_poll_time`` on
    that date, ``last_poll_time`` and the latest ``conn_status`` with its
    ``conn_status_time`` up to the end of that date."""
    return _stored(spark, folder).select(
        "device_id", "state_date", "first_poll_time", "last_poll_time",
        F.col("last_status.status").alias("conn_status"), F.col("last_status.time").alias("conn_status_time"),
    )


def report_of_day(
    dispatch_orders: DataFrame,
    polling: DataFrame,
    connectivity: DataFrame,
    folder: str,
    day: dt.date,
    periods: Sequence[int] = REPORT_PERIODS,
) -> DataFrame:
    """The connectivity report for the orders created on ``day``, from the stored states.

    Of polls only those of the day and of its orders' windows are read, and of status
    changes those of the day.  The state before the day stands in for all earlier ones,
    and the first poll after it for all later ones."""
    spark = dispatch_orders.sparkSession
    windows = windows_for(periods)
    midnight = dt.datetime.combine(day, dt.time())
    begin = midnight + dt.timedelta(seconds=min(0, *(w.lo for w in windows)))
    end = midnight + dt.timedelta(days=1, seconds=max(0, *(w.hi for w in windows)))
    time = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")

    stored = _stored(spark, folder)
    before = stored.where(F.col("state_date") < F.lit(day)).groupBy("device_id").agg(
        F.max("last_poll_time").alias("poll"), F.max("last_status").alias("status")
    )
    after = stored.where((F.col("state_date") > F.lit(day)) & (F.col("first_poll_time") >= time(end)))
    sent = F.col("creation_time")
    # Polls that stand for others lie outside all windows, so they are never counted.
    outside = before.where(F.col("poll") < time(begin)).select("device_id", F.col("poll").alias("creation_time"))
    outside = outside.unionByName(after.groupBy("device_id").agg(F.min("first_poll_time").alias("creation_time")))
    polls = polling.where((sent >= time(begin)) & (sent < time(end))).unionByName(outside, allowMissingColumns=True)
    changed = F.col("conn_status_creation_time")
    earlier = before.where("status is not null").select(
        "device_id", "status.id", "status.status", F.col("status.time").alias("conn_status_creation_time")
    )
    statuses = connectivity.where((changed >= time(midnight)) & (changed < time(midnight + dt.timedelta(days=1))))
    orders = dispatch_orders.where(F.to_date("order_creation_time") == F.lit(day))
    return order_connectivity_report(orders, polls, statuses.unionByName(earlier), periods)


def build_device_states(polling: DataFrame, connectivity: DataFrame, root: str) -> DataFrame:
    """Build the table under ``root`` from all polls and status changes as they arrived,
    one day's batch at a time, and return its states."""
    spark = polling.sparkSession
    store_batches(polling, "id", "creation_time", f"{root}/polls")
    store_batches(connectivity, "id", "conn_status_creation_time", f"{root}/statuses")
    polls = dict(read_batches(polling, f"{root}/polls"))
    statuses = dict(read_batches(connectivity, f"{root}/statuses"))
    for day in sorted({*polls, *statuses}):
        fold_in(polls.get(day, polling.limit(0)), statuses.get(day, connectivity.limit(0)), f"{root}/states")
    return device_states(spark, f"{root}/states")
