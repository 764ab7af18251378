"""The stored conversations table: filled once, then kept current batch by batch.

Every change writes a new version of the table in a folder of its own, with the log of
all merges beside the rows, and then points the catalog's table at it.  Rows and log
change together or not at all, a batch is never merged twice, and readers keep the
version they opened.

A merge reads the batch and the table, never earlier messages: the first and last times,
the counts and the last stage of a conversation follow from its row and the new messages.
The table has one row for each order, so rewriting it costs little beside its messages.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.plans.arrivals import read_batches, store_batches
from eventscope.plans.conversations import (
    CONVERSATION_COLUMNS,
    CONVERSATIONS_SCHEMA,
    CONVERSATIONS_TABLE,
    conversation_rollup,
    counted_messages,
    with_first_sender,
)
from eventscope.session import shared_dir
from eventscope.sinks import files
from eventscope.sinks.tables import create_table, table_location

#: One row for each merged batch.
MERGE_LOG = (
    "batch_date date, messages long, inserted_orders long, updated_orders long, table_rows long, table_messages long"
)
#: Size of the table's files after compaction.
FILE_BYTES = 128 << 20


def _publish(rows: DataFrame, log: DataFrame, root: str, name: str) -> DataFrame:
    """Write a new version and make it the table's contents."""
    spark = rows.sparkSession
    version = f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"
    rows.select(*CONVERSATION_COLUMNS).write.parquet(f"{version}/rows")
    log.coalesce(1).write.parquet(f"{version}/merges")
    create_table(spark, name, CONVERSATIONS_SCHEMA, f"{version}/rows")
    return spark.table(name)


def merge_log(spark: SparkSession, name: str = CONVERSATIONS_TABLE) -> DataFrame:
    """The merges that made the table's current version."""
    version = table_location(spark, name).removesuffix("/rows")
    return spark.read.schema(MERGE_LOG).parquet(f"{version}/merges")


def fill_conversations(conversations: DataFrame, root: str, name: str = CONVERSATIONS_TABLE) -> DataFrame:
    """Make ``conversations`` the whole contents of the table, with an empty log of
    merges, and return the table as read back.  ``root`` is where its versions go."""
    return _publish(conversations, conversations.sparkSession.createDataFrame([], MERGE_LOG), root, name)


def _merged(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored conversations with the roll-up of later messages folded in."""
    old = lambda c: F.col(f"_old.{c}")
    added = lambda c: F.col(f"_new.{c}")
    total = lambda c: (F.coalesce(old(c), F.lit(0)) + F.coalesce(added(c), F.lit(0))).alias(c)
    least = lambda c: F.least(old(c), added(c)).alias(c)
    later = old("last_message_time").isNull() | (added("last_message_time") >= old("last_message_time"))
    joined = stored.alias("_old").join(new.alias("_new"), old("order_id") == added("order_id"), "full")
    folded = joined.select(
        F.coalesce(old("order_id"), added("order_id")).alias("order_id"),
        F.when(added("order_id").isNull(), old("city_code")).otherwise(added("city_code")).alias("city_code"),
        least("first_courier_message"),
        least("first_customer_message"),
        total("num_messages_courier"),
        total("num_messages_customer"),
        least("conversation_started_at"),
        F.greatest(old("last_message_time"), added("last_message_time")).alias("last_message_time"),
        F.when(later, added("last_message_order_stage")).otherwise(old("last_message_order_stage")).alias(
            "last_message_order_stage"
        ),
    )
    return with_first_sender(folded, "city_code")


def merge_batch(
    messages: DataFrame, order_cities: DataFrame, batch_date: dt.date, root: str, name: str = CONVERSATIONS_TABLE
) -> DataFrame:
    """Merge a batch of new messages into the table and log it; returns the table.

    Batches come in order of date, and a message in one batch only, after all messages
    with smaller ids.  A batch whose date was merged before changes nothing.  Messages
    without order or time, or whose order has no row in ``order_cities``, do not count;
    a batch without any other is not logged."""
    spark = messages.sparkSession
    shared_dir(spark)  # checkpoints go there
    log = merge_log(spark, name)
    if not log.where(F.col("batch_date") >= F.lit(batch_date)).isEmpty():
        return spark.table(name)
    counted = counted_messages(messages).join(order_cities.select("order_id"), "order_id", "left_semi")
    per_order = conversation_rollup(counted).join(counted.groupBy("order_id").count(), "order_id")
    new = per_order.join(order_cities.select("order_id", "city_code"), "order_id").checkpoint()
    touched, arrived = new.agg(F.count("order_id"), F.sum("count")).first()
    if not touched:
        return spark.table(name)

    stored = spark.table(name)
    updated = stored.join(new.select("order_id"), "order_id", "left_semi").count()
    merged = _merged(stored, new).checkpoint()
    rows, held = merged.agg(
        F.count("order_id"), F.sum(F.col("num_messages_courier") + F.col("num_messages_customer"))
    ).first()
    entry = spark.createDataFrame([(batch_date, arrived, touched - updated, updated, rows, held)], MERGE_LOG)
    return _publish(merged, log.unionByName(entry), root, name)


def compact_conversations(spark: SparkSession, root: str, name: str = CONVERSATIONS_TABLE) -> DataFrame:
    """Write the table's rows anew as files of about ``FILE_BYTES``, in order of id."""
    size = files.total_bytes(spark, table_location(spark, name))
    rows = spark.table(name).repartitionByRange(size // FILE_BYTES + 1, "order_id").sortWithinPartitions("order_id")
    return _publish(rows, merge_log(spark, name), root, name)


def merge_daily_batches(
    chat_messages: DataFrame, order_cities: DataFrame, root: str, name: str = CONVERSATIONS_TABLE
) -> DataFrame:
    """Build the table from all messages as they arrived, one day's batch at a time,
    compact its files and return the log of merges.

    Messages are first stored by date of arrival, so that a batch reads its own only."""
    spark = chat_messages.sparkSession
    inbox = f"{root.rstrip('/')}/arrivals"
    store_batches(chat_messages, "message_id", "message_sent_time", inbox)
    fill_conversations(spark.createDataFrame([], CONVERSATIONS_SCHEMA), root, name)
    for day, batch in read_batches(chat_messages, inbox):
        merge_batch(batch, order_cities, day, root, name)
    compact_conversations(spark, root, name)
    return merge_log(spark, name)
