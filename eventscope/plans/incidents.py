"""What happened around an order, for support cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.time import epoch_seconds
from eventscope.operators.dedup import distinct_records
from eventscope.operators.running import numbered
from eventscope.operators.temporal import interval_join
from eventscope.plans.connectivity import dispatched_orders

#: Seconds around the order in which its device's status changes and polls count.
DEVICE_SPAN = (-3600, 180)


def failed_poll() -> Column:
    """A poll without answer, with a server error or with a client-side error."""
    status = F.col("status_code")
    return status.isNull() | (status == 0) | (status >= 500) | F.col("error_code").isNotNull()


def _events(kind: str, time: str, source: str, detail: Column, error: Column | None = None) -> list[Column]:
    return [
        F.col("order_id"),
        F.col(time).alias("event_time"),
        F.lit(kind).alias("kind"),
        F.col(source).alias("source_id"),
        detail.cast("string").alias("detail"),
        (F.lit(None) if error is None else error).cast("string").alias("error_code"),
    ]


def order_incident_timeline(
    dispatch_orders: DataFrame,
    polling: DataFrame,
    connectivity: DataFrame,
    chat_messages: DataFrame,
    span: tuple[int, int] = DEVICE_SPAN,
) -> DataFrame:
    """One row for each dispatched order with a time and each event around it, numbered by
    ``event_no`` in order of time, then ``kind``, then ``source_id``.

    Events are the order itself, all its chat messages, and its device's status changes
    and failed polls at offsets in ``span`` (whole seconds, both ends included).

    Device events meet orders on device and time bucket, and an order's events are
    numbered hour by hour, so neither a busy device nor a very long chat is one task."""
    orders = dispatched_orders(dispatch_orders).where("_order_sec is not null")

    def around(events: DataFrame, time: str, payload: list[str]) -> DataFrame:
        timed = events.select("id", "device_id", time, *payload).withColumn("_event_sec", epoch_seconds(time))
        return interval_join(
            orders.select("order_id", "device_id", "_order_sec"), timed, ["device_id"],
            "_order_sec", "_event_sec", *span, dedup_on=["id"],
        )

    messages = distinct_records(
        chat_messages.where("order_id is not null and message_sent_time is not null"),
        "message_id", ["order_id", "sender_app_type", "message_sent_time"],
    ).join(orders.select("order_id"), "order_id", "left_semi")
    statuses = around(connectivity, "conn_status_creation_time", ["status"])
    polls = around(polling.where(failed_poll()), "creation_time", ["status_code", "error_code"])
    events = (
        orders.select(_events("order", "order_creation_time", "order_id", F.col("device_id")))
        .unionByName(messages.select(_events("chat", "message_sent_time", "message_id", F.col("sender_app_type"))))
        .unionByName(statuses.select(_events("status", "conn_status_creation_time", "id", F.col("status"))))
        .unionByName(
            polls.select(_events("poll", "creation_time", "id", F.col("status_code"), F.col("error_code")))
        )
    )
    hour = F.floor(epoch_seconds("event_time") / 3600)
    in_order = numbered(events, ["order_id"], ["event_time", "kind", "source_id"], hour, "event_no")
    return in_order.select("order_id", "event_no", "event_time", "kind", "source_id", "detail", "error_code")
