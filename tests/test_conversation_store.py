"""The stored conversations table: versions, ordered merges, the log and compaction.
All messages are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from eventscope import jobs
from eventscope.plans import conversation_store as store
from eventscope.plans.conversations import CONVERSATION_COLUMNS, conversation_summary
from eventscope.schemas import CHAT_MESSAGES, ORDER_CITIES
from eventscope.sinks.tables import create_table, replace_table
from eventscope.sources.tables import read_tables
from tests.compare import assert_same

TABLE = "test_conversations"
DAY = [dt.date(2026, 4, d) for d in (1, 2, 3)]


@pytest.fixture
def root(spark, tmp_path):
    yield str(tmp_path)
    spark.sql(f"DROP TABLE IF EXISTS {TABLE}")


def messages(spark, *rows):
    made = [
        (i, sender, None, None, None, None, order, stage, None, dt.datetime.fromisoformat(f"2026-04-{sent}"))
        for i, order, sender, stage, sent in rows
    ]
    return spark.createDataFrame(made, CHAT_MESSAGES)


def days(spark):
    """A chat that goes on the next day, a late message older than all others, a tie at
    the latest time, an order without a city and a sender without a role."""
    first = messages(
        spark,
        (1, 10, "Courier iOS", "PICKED_UP", "01 10:00:00"),
        (2, 11, "Support Web", "DELIVERED", "01 11:00:00"),
        (2, 11, "Support Web", "DELIVERED", "01 11:00:00"),
        (3, 99, "Customer iOS", "DELIVERED", "01 12:00:00"),
    )
    second = messages(
        spark,
        (4, 10, "Customer Web", "AT_PICKUP", "01 09:00:00"),
        (5, 10, "Customer Web", None, "01 10:00:00"),
        (6, 12, "Courier Android", "EN_ROUTE", "02 08:00:00"),
    )
    return first, second, spark.createDataFrame([(10, "AAA"), (11, None), (12, "bbb")], ORDER_CITIES)


def rows(df):
    return df.orderBy("order_id").toPandas()


def test_merges_equal_the_summary_of_all_messages(spark, root):
    first, second, cities = days(spark)
    store.fill_conversations(conversation_summary(first.limit(0), cities), root, TABLE)
    store.merge_batch(first, cities, DAY[0], root, TABLE)
    before = spark.table(TABLE)
    assert_same(rows(before), rows(conversation_summary(first, cities)))

    merged = rows(store.merge_batch(second, cities, DAY[1], root, TABLE))
    assert_same(merged, rows(conversation_summary(first.unionByName(second), cities)))
    log = [tuple(r) for r in store.merge_log(spark, TABLE).orderBy("batch_date").collect()]
    assert log == [(DAY[0], 2, 2, 0, 2, 1), (DAY[1], 3, 1, 1, 3, 4)]
    assert_same(rows(before), rows(conversation_summary(first, cities)))  # its reader keeps it

    # Again, out of order, and without any message that counts: nothing changes.
    for batch, day in ((second, DAY[1]), (first, DAY[0]), (second.where("order_id = 99"), DAY[2])):
        assert_same(rows(store.merge_batch(batch, cities, day, root, TABLE)), merged)
    assert store.merge_log(spark, TABLE).count() == 2


def test_compaction_keeps_rows_and_log(spark, root, monkeypatch):
    first, second, cities = days(spark)
    store.fill_conversations(conversation_summary(first, cities).repartition(7), root, TABLE)
    store.merge_batch(second, cities, DAY[1], root, TABLE)
    before, log = rows(spark.table(TABLE)), store.merge_log(spark, TABLE).collect()
    compacted = store.compact_conversations(spark, root, TABLE)
    assert len(compacted.inputFiles()) == 1 and compacted.columns == list(CONVERSATION_COLUMNS)
    assert_same(rows(compacted), before)
    assert store.merge_log(spark, TABLE).collect() == log
    monkeypatch.setattr(store, "FILE_BYTES", 1000)
    assert_same(rows(store.compact_conversations(spark, root, TABLE)), before)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_batches_end_with_the_whole_summary(spark, data_dir, root, scale):
    chat, cities = read_tables(spark, f"{data_dir}/{scale}", "chat_messages", "order_cities")
    log = store.merge_daily_batches(chat, cities, root, TABLE).toPandas().sort_values("batch_date")
    assert (log.table_rows == log.inserted_orders.cumsum()).all() and len(log) > 5
    assert_same(rows(spark.table(TABLE)), rows(conversation_summary(chat, cities)))


def test_a_second_summary_leaves_the_first_result(spark, data_dir):
    first = jobs.conversation_summary(spark, f"{data_dir}/sf0.01")
    held = first.count()
    second = jobs.conversation_summary(spark, f"{data_dir}/sf0.001")
    assert first.count() == held > second.count() == spark.table("customer_courier_conversations").count()


def test_tables_are_replaced_and_pointed_anew(spark, root):
    numbers = spark.range(5)
    old = replace_table(numbers, TABLE, root)
    new = replace_table(spark.table(TABLE).where("id > 2"), TABLE, root)  # reads what it replaces
    assert (old.count(), new.count(), spark.table(TABLE).count()) == (5, 2, 2)
    create_table(spark, TABLE, numbers.schema, f"{root}/elsewhere")
    assert spark.table(TABLE).count() == 0
    with pytest.raises(ValueError):
        create_table(spark, TABLE, ORDER_CITIES, root)
