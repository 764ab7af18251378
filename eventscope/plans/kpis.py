"""Operational KPIs built on the connectivity report and the conversations.

An order is *blind* when its device made no poll in the three minutes
before it, *offline* when the device's last known status was OFFLINE, and
*flaky* when it polled but some of those polls failed.  Every KPI here is an
aggregate over the report's counting columns (one row per order), so each
is one more shuffle of order-sized data on top of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.text import normalised
from eventscope.plans.connectivity import order_poll_health
from eventscope.plans.conversations import conversation_summary


def is_offline(conn_status: Column | str = "conn_status") -> Column:
    """The last known status was OFFLINE (compared trimmed and upper-cased)."""
    return F.coalesce(normalised(conn_status) == "OFFLINE", F.lit(False))


def is_blind() -> Column:
    return F.col("polls_before_180s") == 0


def timed_report(dispatch_orders: DataFrame, polling: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Report rows of orders that have a creation time: the report's poll
    counts per window and last status (:func:`order_poll_health`), which is
    all the KPIs read."""
    return order_poll_health(dispatch_orders, polling, connectivity).where(
        F.col("order_creation_time").isNotNull()
    )


def city_connectivity_kpis(
    dispatch_orders: DataFrame, polling: DataFrame, connectivity: DataFrame, order_cities: DataFrame
) -> DataFrame:
    """Per city and order date: orders, blind orders, offline orders and the
    mean number of polls in the three minutes before the order."""
    report = timed_report(dispatch_orders, polling, connectivity).join(
        order_cities.select("order_id", "city_code"), "order_id"
    )
    return report.groupBy("city_code", F.to_date("order_creation_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_blind()).alias("blind_orders"),
        F.count_if(is_offline()).alias("offline_orders"),
        F.avg("polls_before_180s").alias("mean_polls_before_180s"),
    )


def offline_dispatch_rate_by_hour(
    dispatch_orders: DataFrame, polling: DataFrame, connectivity: DataFrame
) -> DataFrame:
    """Per hour of day: orders, orders sent to an offline device, orders whose
    device had no known status, and the offline share."""
    report = timed_report(dispatch_orders, polling, connectivity)
    counts = report.groupBy(F.hour("order_creation_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_offline()).alias("offline_orders"),
        F.count_if(F.col("conn_status").isNull()).alias("unknown_orders"),
    )
    return counts.withColumn("offline_share", F.col("offline_orders") / F.col("orders"))


def device_order_load_daily(
    dispatch_orders: DataFrame, polling: DataFrame, connectivity: DataFrame
) -> DataFrame:
    """Per device and order date: orders, and how many went out blind, offline
    or amid polling errors, with the polls of the hour before summed."""
    report = timed_report(dispatch_orders, polling, connectivity)
    return report.groupBy("device_id", F.to_date("order_creation_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_blind()).alias("blind_orders"),
        F.count_if(is_offline()).alias("offline_orders"),
        F.count_if(F.col("no_error_before_180s") < F.col("polls_before_180s")).alias("error_orders"),
        F.sum("polls_before_3600s").alias("polls_before_3600s"),
    )


def blind_device_top20(
    dispatch_orders: DataFrame,
    polling: DataFrame,
    connectivity: DataFrame,
    k: int = 20,
    min_orders: int = 20,
) -> DataFrame:
    """The ``k`` devices (with at least ``min_orders`` orders) with the highest
    share of blind orders; ties by more orders, then device id."""
    report = timed_report(dispatch_orders, polling, connectivity)
    per_device = (
        report.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_blind()).alias("blind_orders"))
        .where(F.col("orders") >= min_orders)
        .withColumn("blind_share", F.col("blind_orders") / F.col("orders"))
    )
    ranking = [F.col("blind_share").desc(), F.col("orders").desc(), F.col("device_id").asc()]
    # A global top-k: Spark keeps k rows per partition and merges them, so
    # the single-partition ranking below sees at most k rows.
    top = per_device.orderBy(*ranking).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank"),
        "device_id",
        "orders",
        "blind_orders",
        "blind_share",
    )


def connectivity_band() -> Column:
    """'blind', 'flaky' or 'healthy' from the three minutes before the order."""
    polls = F.col("polls_before_180s")
    return (
        F.when(polls == 0, F.lit("blind"))
        .when(
            (F.col("ok_before_180s") < polls) | (F.col("no_error_before_180s") < polls),
            F.lit("flaky"),
        )
        .otherwise(F.lit("healthy"))
    )


def chat_vs_connectivity(
    dispatch_orders: DataFrame,
    polling: DataFrame,
    connectivity: DataFrame,
    chat_messages: DataFrame,
    order_cities: DataFrame,
) -> DataFrame:
    """Per connectivity band: orders, orders with a chat, and mean messages
    per chatting order."""
    report = timed_report(dispatch_orders, polling, connectivity).select(
        "order_id", connectivity_band().alias("band")
    )
    chats = conversation_summary(chat_messages, order_cities, how="left").select(
        "order_id",
        (F.col("num_messages_courier") + F.col("num_messages_customer")).alias("_messages"),
        F.lit(True).alias("_chat"),
    )
    joined = report.join(chats, "order_id", "left")
    return joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_chat")).alias("chat_orders"),
        F.avg("_messages").alias("mean_messages"),
    )


def dispatch_poll_recency(
    dispatch_orders: DataFrame, polling: DataFrame, order_cities: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per city and hour of day: how stale the device's connection was at
    dispatch -- seconds from the device's last poll at or before the order to
    the order -- as orders, orders whose device had never polled, and the
    approximate median and 90th percentile of the staleness.

    ``percentile_approx`` merges per-partition sketches, so a busy city is
    summarised without gathering its orders.
    """
    from eventscope.plans.connectivity import nearest_polls

    near = nearest_polls(dispatch_orders, polling)
    orders = dispatch_orders.where(
        F.col("device_id").isNotNull() & F.col("order_creation_time").isNotNull()
    ).select("order_id", "order_creation_time").distinct()
    rows = (
        orders.join(near, "order_id")
        .join(order_cities.select("order_id", "city_code"), "order_id")
        .withColumn("_stale", -F.col("preceding_offset"))
    )
    return rows.groupBy("city_code", F.hour("order_creation_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_stale").isNull()).alias("never_polled"),
        F.percentile_approx("_stale", 0.5, accuracy).alias("p50_staleness_seconds"),
        F.percentile_approx("_stale", 0.9, accuracy).alias("p90_staleness_seconds"),
    )


#: An order whose device polls successfully within so many seconds was reached in time.
REACH_SECONDS = 180


def city_order_reach_daily(
    dispatch_orders: DataFrame, polling: DataFrame, order_cities: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per city and order date: orders, how many reached their device (it polled
    successfully at or after the order) ever and within ``REACH_SECONDS``, and the
    approximate median and 90th percentile of how long that took, in whole seconds.

    Orders without a row in ``order_cities`` are left out; a NULL city is a group."""
    from eventscope.operators.temporal import asof_join
    from eventscope.plans.connectivity import OK_STATUS, dispatched_orders, timed_polls

    orders = dispatched_orders(dispatch_orders).where("_order_sec is not null")
    ok = timed_polls(polling.where(F.col("status_code") == OK_STATUS)).select("device_id", "_poll_sec")
    reached = asof_join(
        orders, ok, ["device_id"], "_order_sec", "_poll_sec", ["_poll_sec"], direction="forward", name="_ok"
    ).withColumn("_wait", F.col("_ok._poll_sec") - F.col("_order_sec"))
    placed = reached.join(order_cities.select("order_id", "city_code"), "order_id")
    return placed.groupBy("city_code", F.to_date("order_creation_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_wait").alias("reached_orders"),
        F.count_if(F.col("_wait") <= REACH_SECONDS).alias("reached_180s"),
        F.percentile_approx("_wait", 0.5, accuracy).alias("p50_wait_seconds"),
        F.percentile_approx("_wait", 0.9, accuracy).alias("p90_wait_seconds"),
    )
