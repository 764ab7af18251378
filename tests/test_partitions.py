import datetime as dt

from pyspark.sql import functions as F

from eventscope.operators import partitions
from eventscope.operators.temporal import asof_join, interval_join
from eventscope.plans import connectivity as conn
from eventscope.schemas import DISPATCH_ORDERS


def rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_tasks_get_no_more_rows_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)
    for n in (5_000, 20_000):
        dealt = partitions.partition_by(spark.range(n), "id")
        sizes = rows_by_task(dealt)
        assert sum(sizes) == n
        assert max(sizes) < 700


def test_joins_in_time_deal_out_many_events(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)
    events = spark.range(20_000).selectExpr("id % 400 as device", "id as at", "id")
    anchors = events.selectExpr("device", "at as t")
    pairs = interval_join(anchors, events, ["device"], "t", "at", 0, 10, dedup_on=["id"])
    latest = asof_join(anchors, events, ["device"], "t", "at", ["id"], many_events=True)
    with_broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for joined in (pairs, latest):
            assert joined.rdd.getNumPartitions() >= 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_broadcasts)


def test_pairs_of_a_busy_device_are_dealt_out(spark, monkeypatch):
    """600 polls and 60 orders in ten minutes make 15,000 pairs or more."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)
    start = dt.datetime(2026, 5, 5)
    polls = spark.range(600).select(
        "id", F.lit("A").alias("device_id"),
        F.timestamp_add("SECOND", "id", F.lit(start).cast("timestamp_ntz")).alias("creation_time"),
        F.lit(200).alias("status_code"), F.lit(None).cast("string").alias("error_code"),
    )
    orders = [(i, "A", start + dt.timedelta(seconds=10 * i)) for i in range(60)]
    pairs = conn.order_window_poll_pairs(spark.createDataFrame(orders, DISPATCH_ORDERS), polls)
    found = {r.order_id: (r["count"], r.n) for r in pairs.groupBy("order_id").agg(
        F.count("*").alias("count"), F.max("order_polls").alias("n")).collect()}
    assert found == {i: (n := min(599, 10 * i + 180) - max(0, 10 * i - 180) + 1, n) for i in range(60)}
    assert pairs.rdd.getNumPartitions() >= 30
