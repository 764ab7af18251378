"""Windows counted from whole hours equal those counted poll by poll."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventscope.functions.time import windows_for
from eventscope.plans import connectivity as conn
from eventscope.schemas import DISPATCH_ORDERS, POLLING


def test_hour_counts_equal_pairs_at_every_edge(spark):
    """Polls within a second of hour starts and window ends; some come twice."""
    rng = random.Random(6)
    day = dt.datetime(2026, 5, 5)
    near = lambda s: day + dt.timedelta(seconds=s + rng.choice([-1, -0.5, 0, 0.999, 1]))
    orders = [(i, rng.choice("AB"), near(rng.choice([36000, 36600, 43199]))) for i in range(40)]
    orders += [(90, "C", near(0)), (91, None, near(0)), (92, "A", None)]
    ends = [rng.choice([36000, 36600, 43199]) + rng.choice([0, -7200, 9000, -86400]) for _ in range(300)]
    polls = [
        (i, rng.choice(["A", "B", None]), near(s if i % 2 else s // 3600 * 3600), rng.choice([200, 0, None]), rng.choice([None, "E"]))
        for i, s in enumerate(ends)
    ]
    df = spark.createDataFrame(polls + polls[:50], POLLING)
    prepared = conn.dispatched_orders(spark.createDataFrame(orders, DISPATCH_ORDERS)), conn.timed_polls(df)
    windows = windows_for((-7200, 9000, -86400))
    by_hour = conn.wide_window_code_counts(*prepared, windows)
    pairs = conn.order_poll_pairs(*prepared, -86400, 9000)
    by_pair = conn.window_code_counts(pairs, windows).where(" or ".join(f"n_{w.label} > 0" for w in windows))
    told = lambda counts: {tuple(r) for r in counts.collect()}
    assert told(by_hour) == told(by_pair) != set()


def test_wide_windows_do_not_list_polls(spark):
    """A device that polls each second for a day: its rows after the join are few."""
    start = F.lit("2026-05-05 00:00:00").cast("timestamp_ntz")
    polls = spark.range(86400).select(
        "id", F.lit("A").alias("device_id"), F.timestamp_add("SECOND", "id", start).alias("creation_time"),
        F.lit(200).alias("status_code"), F.lit(None).cast("string").alias("error_code"),
    )
    orders = spark.createDataFrame([(1, "A", dt.datetime(2026, 5, 6, 0, 0, 0))], DISPATCH_ORDERS)
    (row,) = conn.polling_window_stats(orders, polls, periods=(-86400,)).collect()
    assert (row.polls, row.status_counts) == (86400, "200:86400")


def test_a_busy_second_is_joined_as_one_row(spark):
    """200 polls in each of two seconds, all delivered twice: few rows, and every poll counted."""
    start = F.lit("2026-05-05 00:00:00").cast("timestamp_ntz")
    polls = spark.range(400).select(
        "id", F.lit("A").alias("device_id"), F.timestamp_add("MILLISECOND", F.col("id") * 5, start).alias("creation_time"),
        F.when(F.col("id") % 4 > 0, 200).alias("status_code"), F.lit(None).cast("string").alias("error_code"),
    )
    orders = spark.createDataFrame([(1, "A", dt.datetime(2026, 5, 5, 0, 1, 0))], DISPATCH_ORDERS)
    prepared = conn.dispatched_orders(orders), conn.timed_polls(polls.union(polls))
    rows = conn.order_poll_counts(*prepared, -180, 180).collect()
    assert {(r.offset_seconds, r.status_code): r.polls for r in rows} == {
        (-60, 200): 150, (-60, None): 50, (-59, 200): 150, (-59, None): 50
    }
    assert len(rows) == 4
    (row,) = conn.status_code_counts(orders, polls.union(polls), periods=(-180,)).collect()
    assert (row.status_code, row.polls) == (200, 300)
