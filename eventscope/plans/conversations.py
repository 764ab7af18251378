"""Customer-courier chat about an order, rolled up into one conversation row.

A conversation is the chat of one order.  Its row gives each role's first
message and message count, who wrote first, how long the other side took to
answer, when the chat started and ended, and the order stage at the last
message.

Conventions: re-delivered messages (same ``message_id``) count once;
messages without an order or a time are ignored; the role is a
case-sensitive prefix test on the sender's app type (see
:func:`eventscope.functions.roles.sender_role`).  Senders with no role still
count for the start, the end and the last stage.

Plan: messages are aggregated per order first (partial aggregation
map-side, one shuffle by order), and only the per-order rows are joined to
the city table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from eventscope.functions.roles import COURIER, CUSTOMER, sender_role
from eventscope.functions.time import epoch_micros, seconds_between, whole_seconds_between
from eventscope.operators.dedup import distinct_records
from eventscope.operators.temporal import asof_join, assign_sessions

CONVERSATION_COLUMNS = (
    "order_id",
    "city_code",
    "first_courier_message",
    "first_customer_message",
    "num_messages_courier",
    "num_messages_customer",
    "first_message_by",
    "conversation_started_at",
    "first_responsetime_delay_seconds",
    "last_message_time",
    "last_message_order_stage",
)

#: Name of the table the conversation roll-up is stored in.
CONVERSATIONS_TABLE = "customer_courier_conversations"

#: Its columns, in order.
CONVERSATIONS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("city_code", StringType()),
        StructField("first_courier_message", TimestampNTZType()),
        StructField("first_customer_message", TimestampNTZType()),
        StructField("num_messages_courier", LongType()),
        StructField("num_messages_customer", LongType()),
        StructField("first_message_by", StringType()),
        StructField("conversation_started_at", TimestampNTZType()),
        StructField("first_responsetime_delay_seconds", LongType()),
        StructField("last_message_time", TimestampNTZType()),
        StructField("last_message_order_stage", StringType()),
    ]
)

#: Silence, in seconds, that ends a burst of messages.
BURST_GAP_SECONDS = 600
#: Bucket width, in microseconds, of the per-order scans.
_HOUR_MICROS = 3600 * 1_000_000


#: The message columns the roll-ups read.
MESSAGE_FIELDS = ("order_id", "sender_app_type", "order_stage", "message_sent_time")


def counted_messages(chat_messages: DataFrame) -> DataFrame:
    """Messages that count: one per ``message_id``, with an order and a time,
    tagged with the sender's ``role``; ``message_id`` and
    :data:`MESSAGE_FIELDS` only."""
    kept = chat_messages.where(
        F.col("order_id").isNotNull() & F.col("message_sent_time").isNotNull()
    )
    return distinct_records(kept, "message_id", MESSAGE_FIELDS).withColumn(
        "role", sender_role("sender_app_type")
    )


def conversation_rollup(messages: DataFrame) -> DataFrame:
    """One row per order from counted messages: every conversation column but the city."""
    t, role = F.col("message_sent_time"), F.col("role")
    per_order = messages.groupBy("order_id").agg(
        F.min(F.when(role == COURIER, t)).alias("first_courier_message"),
        F.min(F.when(role == CUSTOMER, t)).alias("first_customer_message"),
        F.count_if(role == COURIER).alias("num_messages_courier"),
        F.count_if(role == CUSTOMER).alias("num_messages_customer"),
        F.min(t).alias("conversation_started_at"),
        F.max(t).alias("last_message_time"),
        F.max_by("order_stage", F.struct(t, F.col("message_id"))).alias("last_message_order_stage"),
    )
    return with_first_sender(per_order)


def with_first_sender(per_order: DataFrame, *more: str) -> DataFrame:
    """The roll-up's columns from those that are aggregates of messages: adds who wrote
    first and how long the other side took to answer.  ``more`` columns are kept, too."""
    courier, customer = F.col("first_courier_message"), F.col("first_customer_message")
    first_by = (
        F.when(courier.isNull() & customer.isNull(), F.lit(None).cast("string"))
        .when(customer.isNull(), F.lit(COURIER))
        .when(courier.isNull(), F.lit(CUSTOMER))
        .when(courier < customer, F.lit(COURIER))
        .otherwise(F.lit(CUSTOMER))
    )
    delay = F.abs(whole_seconds_between(courier, customer))
    return per_order.select(
        "order_id",
        "first_courier_message",
        "first_customer_message",
        "num_messages_courier",
        "num_messages_customer",
        first_by.alias("first_message_by"),
        "conversation_started_at",
        delay.alias("first_responsetime_delay_seconds"),
        "last_message_time",
        "last_message_order_stage",
        *more,
    )


def attach_city(rollup: DataFrame, order_cities: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``city_code`` (``order_cities`` has at most one row per order)."""
    cities = order_cities.select("order_id", "city_code")
    return rollup.join(cities, "order_id", how).select(*CONVERSATION_COLUMNS)


def conversation_summary(
    chat_messages: DataFrame, order_cities: DataFrame, how: str = "inner"
) -> DataFrame:
    """One conversation row per order.  ``how="inner"`` keeps orders with a city
    row; ``how="left"`` keeps every order, with a NULL city where it has none."""
    return attach_city(conversation_rollup(counted_messages(chat_messages)), order_cities, how)


def merge_conversations(
    spark: SparkSession,
    table,
    history: DataFrame,
    batch: DataFrame,
    order_cities: DataFrame,
) -> DataFrame:
    """Upsert a new batch of messages into a conversations table.

    ``table`` is an :class:`~eventscope.streaming.upsert.UpsertTable` keyed
    by ``order_id``; ``history`` holds the messages already summarised.
    Only orders with new messages are recomputed -- from all their messages,
    old and new, counted once per message id -- and written as a new version;
    rows of other orders are not touched.  Rerunning the same batch writes
    the same rows again, so the table's contents do not change.
    """
    touched = counted_messages(batch).select("order_id").distinct()
    messages = history.unionByName(batch).join(touched, "order_id", "left_semi")
    rows = conversation_summary(messages, order_cities)
    table.write(rows, table.next_batch_id(spark))
    return table.read(spark)


def legacy_conversation_summary(chat_messages: DataFrame, order_cities: DataFrame) -> DataFrame:
    """The legacy conversation roll-up, to reconcile with tables it filled.

    Reproduced on purpose: every row counts (repeats too); 'Courier' is first only if its first message is strictly earlier,
    otherwise 'Customer' -- also when either side never wrote; the delay
    compares the chat's first message with that earlier first message, so it
    is 0 or negative; the last stage is the alphabetically greatest one.
    """
    msgs = chat_messages.where(F.col("order_id").isNotNull()).withColumn(
        "role", sender_role("sender_app_type")
    )
    t, role = F.col("message_sent_time"), F.col("role")
    per_order = msgs.groupBy("order_id").agg(
        F.min(F.when(role == COURIER, t)).alias("a"),
        F.min(F.when(role == CUSTOMER, t)).alias("b"),
        F.count_if(role == COURIER).alias("num_messages_courier"),
        F.count_if(role == CUSTOMER).alias("num_messages_customer"),
        F.min(t).alias("conversation_started_at"),
        F.max(t).alias("last_message_time"),
        F.max("order_stage").alias("last_message_order_stage"),
    )
    a, b = F.col("a"), F.col("b")
    courier_first = F.coalesce(a < b, F.lit(False))
    first = F.when(courier_first, a).otherwise(b)
    joined = per_order.join(order_cities.select("order_id", "city_code"), "order_id")
    return joined.select(
        "order_id",
        "city_code",
        a.alias("first_courier_message"),
        b.alias("first_customer_message"),
        "num_messages_courier",
        "num_messages_customer",
        F.when(courier_first, F.lit(COURIER)).otherwise(F.lit(CUSTOMER)).alias("first_message_by"),
        "conversation_started_at",
        whole_seconds_between(first, F.col("conversation_started_at")).alias(
            "first_responsetime_delay_seconds"
        ),
        "last_message_time",
        "last_message_order_stage",
    )


def message_roles(chat_messages: DataFrame) -> DataFrame:
    """Each distinct message with its order and its sender's role (or NULL)."""
    return distinct_records(chat_messages, "message_id", ["order_id", "sender_app_type"]).select(
        "message_id", "order_id", sender_role("sender_app_type").alias("role")
    )


def messages_by_stage_and_role(chat_messages: DataFrame) -> DataFrame:
    """Messages and distinct orders per order stage and sender role ('Other'
    for senders without a role)."""
    msgs = distinct_records(
        chat_messages, "message_id", ["order_stage", "sender_app_type", "order_id"]
    ).withColumn(
        "role", sender_role("sender_app_type", other="Other")
    )
    return msgs.groupBy("order_stage", "role").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("order_id").alias("orders"),
    )


def courier_response_stats(chat_messages: DataFrame) -> DataFrame:
    """Per courier: conversations, own messages, conversations the customer
    opened, how many of those the courier answered and the mean answer time.

    A conversation is one (order, courier).  Aggregating per conversation
    first keeps the per-courier step to one small row per conversation.
    """
    msgs = distinct_records(
        chat_messages.where(
            F.col("order_id").isNotNull()
            & F.col("courier_id").isNotNull()
            & F.col("message_sent_time").isNotNull()
        ),
        "message_id",
        ["order_id", "courier_id", "sender_app_type", "message_sent_time"],
    ).withColumn("role", sender_role("sender_app_type"))
    t, role = F.col("message_sent_time"), F.col("role")
    conv = msgs.groupBy("order_id", "courier_id").agg(
        F.min(F.when(role == CUSTOMER, t)).alias("cust"),
        F.min(F.when(role == COURIER, t)).alias("cour"),
        F.count_if(role == COURIER).alias("n_courier"),
    )
    cust, cour = F.col("cust"), F.col("cour")
    customer_first = cust.isNotNull() & (cour.isNull() | (cour > cust))
    answered = customer_first & cour.isNotNull()
    return conv.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.sum("n_courier").alias("courier_messages"),
        F.count_if(customer_first).alias("customer_first"),
        F.count_if(answered).alias("answered"),
        F.avg(F.when(answered, seconds_between(cust, cour))).alias("mean_response_seconds"),
    )


def courier_chat_by_stage(chat_messages: DataFrame) -> DataFrame:
    """Per courier and order stage: where in the delivery the chat happens.

    Columns: ``courier_id``, ``order_stage`` (NULL is a stage of its own),
    ``orders`` with a message in the stage, ``messages``, ``courier_messages``,
    ``customer_messages``, ``answered_customer_messages`` -- customer messages
    that the courier of the same order answered at or after them -- and
    ``mean_reply_seconds``, the mean time from such a customer message to the
    courier's first message at or after it.  A message counts in the stage it
    was sent in; a reply's delay counts in the stage of the customer message.

    The reply is a forward as-of lookup per (order, courier) in hour pieces,
    so an order with a very long chat is never scanned in one task; the
    per-stage figures are then one aggregation with map-side combining.
    """
    msgs = (
        distinct_records(
            chat_messages.where(
                F.col("order_id").isNotNull()
                & F.col("courier_id").isNotNull()
                & F.col("message_sent_time").isNotNull()
            ),
            "message_id",
            ["order_id", "courier_id", "order_stage", "sender_app_type", "message_sent_time"],
        )
        .withColumn("role", sender_role("sender_app_type"))
        .withColumn("_us", epoch_micros("message_sent_time"))
    )
    courier_msgs = msgs.where(F.col("role") == COURIER).select(
        "order_id", "courier_id", F.col("_us").alias("_reply_us")
    )
    replied = asof_join(
        msgs, courier_msgs, ["order_id", "courier_id"], "_us", "_reply_us", ["_reply_us"],
        direction="forward", inclusive=True, bucket_width=_HOUR_MICROS, name="_reply",
    )
    role = F.col("role")
    reply_us = F.when(role == CUSTOMER, F.col("_reply._reply_us"))
    delay = (reply_us - F.col("_us")) / F.lit(1_000_000.0)
    return replied.groupBy("courier_id", "order_stage").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(role == COURIER).alias("courier_messages"),
        F.count_if(role == CUSTOMER).alias("customer_messages"),
        F.count(reply_us).alias("answered_customer_messages"),
        F.avg(delay).alias("mean_reply_seconds"),
    )


def chat_bursts(chat_messages: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Each order's chat split into bursts: a message more than ``gap_seconds``
    after the previous one starts a new burst; messages of one second belong
    together.

    Burst starts come from :func:`assign_sessions` (as-of lookups in (order,
    hour) pieces), messages are aggregated per (order, burst start) with
    map-side partial aggregation, and only then are bursts numbered.  The
    numbering window holds one order's bursts, which are more than
    ``gap_seconds`` apart, so its size is bounded by the chat's time span,
    not by how many messages the order has.
    """
    msgs = counted_messages(chat_messages).withColumn("_us", epoch_micros("message_sent_time"))
    located = assign_sessions(
        msgs, ["order_id"], "_us", gap_seconds * 1_000_000, _HOUR_MICROS, name="_burst_us"
    )
    t, role = F.col("message_sent_time"), F.col("role")
    bursts = located.groupBy("order_id", "_burst_us").agg(
        F.min(t).alias("burst_start"),
        F.max(t).alias("burst_end"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(role == COURIER).alias("courier_messages"),
        F.count_if(role == CUSTOMER).alias("customer_messages"),
    )
    in_order = Window.partitionBy("order_id").orderBy("_burst_us")
    return bursts.select(
        "order_id",
        F.row_number().over(in_order).cast("int").alias("burst_no"),
        "burst_start", "burst_end", "messages", "courier_messages", "customer_messages",
    )


def city_response_delay_percentiles(
    chat_messages: DataFrame, order_cities: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per city: conversations with a response delay, and the approximate
    median and 90th percentile of that delay.

    ``percentile_approx`` keeps a bounded sketch per city and merges sketches
    map-side; its rank error is at most ``n / accuracy``.
    """
    conv = conversation_summary(chat_messages, order_cities).where(
        F.col("first_responsetime_delay_seconds").isNotNull()
    )
    d = F.col("first_responsetime_delay_seconds")
    return conv.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(d, 0.5, accuracy).cast("long").alias("p50_delay_seconds"),
        F.percentile_approx(d, 0.9, accuracy).cast("long").alias("p90_delay_seconds"),
    )


def city_chat_kpis_daily(chat_messages: DataFrame, order_cities: DataFrame) -> DataFrame:
    """Per city and start date: conversations, who wrote first, mean response
    delay and mean messages per conversation."""
    conv = conversation_summary(chat_messages, order_cities)
    first = F.col("first_message_by")
    return conv.groupBy("city_code", F.to_date("conversation_started_at").alias("conv_date")).agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count_if(first == COURIER).alias("courier_first"),
        F.count_if(first == CUSTOMER).alias("customer_first"),
        F.avg("first_responsetime_delay_seconds").alias("mean_delay_seconds"),
        F.avg(F.col("num_messages_courier") + F.col("num_messages_customer")).alias("mean_messages"),
    )


def chat_contact_components(chat_messages: DataFrame) -> DataFrame:
    """Participants grouped by who messaged whom: each participant's component
    (the smallest id reachable through messages) and the component's size."""
    from eventscope.operators.graph import connected_components

    linked = chat_messages.where(F.col("from_id").isNotNull() & F.col("to_id").isNotNull())
    comp = connected_components(linked.select("from_id", "to_id"), "from_id", "to_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("participant_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )
