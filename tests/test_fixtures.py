"""Hand-built inputs with known answers: window edges, ties, NULLs, missing
history, and small chats for each rule of the conversation summary."""

from __future__ import annotations

import datetime as dt

import pytest

from eventscope.plans import connectivity as conn
from eventscope.plans import conversations as chat
from eventscope.schemas import CHAT_MESSAGES, CONNECTIVITY, DISPATCH_ORDERS, ORDER_CITIES, POLLING


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def edge_tables(spark):
    # Order 1 has polls on and just past every window edge and a status change
    # in its own second; order 2 only a later poll; order 3 no poll and only a
    # later status; order 4 no device; order 5 fractional seconds, a repeated
    # poll and tied statuses; order 6 no time.
    orders = spark.createDataFrame(
        [
            (1, "A", ts("2020-02-26 12:00:00")),
            (2, "B", ts("2020-02-26 12:00:00")),
            (3, "C", ts("2020-02-26 12:00:00")),
            (4, None, ts("2020-02-26 12:00:00")),
            (5, "D", ts("2020-02-26 12:00:00.900")),
            (6, "A", None),
            (5, "D", ts("2020-02-26 12:00:00.900")),
        ],
        DISPATCH_ORDERS,
    )
    polls = spark.createDataFrame(
        [
            (1, "A", ts("2020-02-26 10:59:59"), 200, None),
            (2, "A", ts("2020-02-26 11:00:00"), 200, None),
            (3, "A", ts("2020-02-26 11:56:59"), 0, "TIMEOUT"),
            (4, "A", ts("2020-02-26 11:57:00"), 503, None),
            (5, "A", ts("2020-02-26 12:00:00"), 200, None),
            (6, "A", ts("2020-02-26 12:03:00"), 0, "NETWORK"),
            (7, "A", ts("2020-02-26 12:03:01"), 200, None),
            (8, "A", None, 200, None),
            (9, "B", ts("2020-02-26 12:00:10"), 200, None),
            (10, "D", ts("2020-02-26 12:00:01.100"), 200, None),
            (11, "D", ts("2020-02-26 11:57:00.100"), 200, None),
            (12, "D", ts("2020-02-26 11:57:00.100"), 200, None),
            (12, "D", ts("2020-02-26 11:57:00.100"), 200, None),
        ],
        POLLING,
    )
    statuses = spark.createDataFrame(
        [
            (1, "A", ts("2020-02-26 09:00:00"), "ONLINE"),
            (2, "A", ts("2020-02-26 11:30:00"), "OFFLINE"),
            (3, "A", ts("2020-02-26 12:00:00"), "ONLINE"),
            (4, "C", ts("2020-02-26 12:05:00"), "ONLINE"),
            (5, "D", ts("2020-02-26 11:00:00"), "OFFLINE"),
            (6, "D", ts("2020-02-26 11:00:00"), "ONLINE"),
        ],
        CONNECTIVITY,
    )
    return orders, polls, statuses


def test_window_metrics_on_edges(edge_tables):
    orders, polls, _ = edge_tables
    got = {
        (r.order_id, r.window_label): (
            r.polls, r.ok, r.no_error, r.status_types, r.error_types,
            r.status_counts, r.error_counts,
        )
        for r in conn.polling_window_stats(orders, polls).collect()
    }
    empty = (0, 0, 0, 0, 0, "", "")
    assert got[(1, "before_180s")] == (2, 1, 2, 2, 0, "200:1, 503:1", "")
    assert got[(1, "after_180s")] == (2, 1, 1, 2, 1, "0:1, 200:1", "NETWORK:1")
    assert got[(1, "before_3600s")] == (4, 2, 3, 3, 1, "0:1, 200:2, 503:1", "TIMEOUT:1")
    assert got[(2, "after_180s")] == (1, 1, 1, 1, 0, "200:1", "")
    assert got[(5, "before_180s")] == (2, 2, 2, 1, 0, "200:2", "")
    assert got[(5, "after_180s")] == (1, 1, 1, 1, 0, "200:1", "")
    assert got[(5, "before_3600s")] == (2, 2, 2, 1, 0, "200:2", "")
    for key in [(2, "before_180s"), (2, "before_3600s"), (3, "before_180s"), (6, "after_180s")]:
        assert got[key] == empty
    assert 4 not in {k[0] for k in got}
    assert len(got) == 5 * 3


def test_nearest_polls_and_status_on_edges(edge_tables):
    orders, polls, statuses = edge_tables
    report = {r.order_id: r for r in conn.order_connectivity_report(orders, polls, statuses).collect()}
    assert set(report) == {1, 2, 3, 5, 6}
    expect = {
        1: ("2020-02-26 12:00:00", "2020-02-26 12:03:00", "OFFLINE", "2020-02-26 11:30:00"),
        2: (None, "2020-02-26 12:00:10", None, None),
        3: (None, None, None, None),
        5: ("2020-02-26 11:57:00", "2020-02-26 12:00:01", "ONLINE", "2020-02-26 11:00:00"),
        6: (None, None, None, None),
    }
    for oid, (prev, nxt, status, status_time) in expect.items():
        r = report[oid]
        assert (r.preceding_poll_time, r.following_poll_time) == (ts(prev), ts(nxt)), oid
        assert (r.conn_status, r.conn_status_time) == (status, ts(status_time)), oid


def test_poll_counts_laws(edge_tables):
    orders, polls, statuses = edge_tables
    counts = {r.order_id: r for r in conn.poll_counts(orders, polls).collect()}
    for r in counts.values():
        assert r.polls_before_180s <= r.polls_before_3600s
    # A poll at offset 0 counts in every window (order 1's poll 5).
    assert counts[1].polls_before_180s >= 1 and counts[1].polls_after_180s >= 1
    # Status rows never change poll counts.
    report = conn.order_connectivity_report(orders, polls, statuses.limit(0))
    assert {r.order_id: r.polls_before_3600s for r in report.collect()} == {
        k: v.polls_before_3600s for k, v in counts.items()
    }


@pytest.fixture(scope="module")
def summaries(spark):
    """Corrected and legacy conversation rows of small chats, one for each rule.  All
    messages are made up for this test: (order, sender, stage, seconds after nine)."""
    nine = ts("2032-07-01 09:00:00")
    sent = [
        ("late reply", "Courier Web", "B", 0), ("late reply", "Support Web", "A", 5), ("late reply", "Customer iOS", "A", 400),
        ("courier only", "Courier iOS", "C", 10), ("courier only", "Courier Android", "A", 20),
        ("customer only", "Customer Android", "D", 7),
        ("no role", "Support Web", "A", 0), ("no role", "courier ios", "B", 60), ("no role", None, None, 90),
        ("tie", "Customer iOS", "Z", 30), ("tie", "Courier iOS", "Y", 30),
        ("no time", "Customer iOS", "A", None), ("no time", "Courier iOS", "A", 1),
        ("no city", "Customer iOS", "A", 0),
        (None, "Customer iOS", "A", 0),
    ]
    names = list(dict.fromkeys(order for order, *_ in sent if order))
    rows = [
        (100 + i, sender, None, None, None, None, order and names.index(order), stage, None,
         None if after is None else nine + dt.timedelta(seconds=after))
        for i, (order, sender, stage, after) in enumerate(sent)
    ]
    messages = spark.createDataFrame([*rows, rows[0]], CHAT_MESSAGES)  # the first one comes twice
    cities = spark.createDataFrame([(i, name[:3]) for i, name in enumerate(names) if name != "no city"], ORDER_CITIES)

    def told(summary):
        return {
            names[r.order_id]: (
                r.first_message_by, r.first_responsetime_delay_seconds, r.num_messages_courier,
                r.num_messages_customer, r.last_message_order_stage, r.city_code,
            )
            for r in summary.collect()
        }

    return (
        told(chat.conversation_summary(messages, cities)),
        told(chat.legacy_conversation_summary(messages, cities)),
        told(chat.conversation_summary(messages, cities, "left")),
    )


def test_conversation_rules(summaries):
    assert summaries[0] == {
        "late reply": ("Courier", 400, 1, 1, "A", "lat"),
        "courier only": ("Courier", None, 2, 0, "A", "cou"),
        "customer only": ("Customer", None, 0, 1, "D", "cus"),
        "no role": (None, None, 0, 0, None, "no "),
        "tie": ("Customer", 0, 1, 1, "Y", "tie"),
        "no time": ("Courier", None, 1, 0, "A", "no "),
    }


def test_orders_without_city_can_be_kept(summaries):
    assert summaries[2] == {**summaries[0], "no city": ("Customer", None, 0, 1, "A", None)}


def test_legacy_conversation_rules(summaries):
    """Repeats count, a lone courier's chat is the customer's, delays are never positive
    and the last stage is the greatest text."""
    assert summaries[1] == {
        "late reply": ("Courier", 0, 2, 1, "B", "lat"),
        "courier only": ("Customer", None, 2, 0, "C", "cou"),
        "customer only": ("Customer", 0, 0, 1, "D", "cus"),
        "no role": ("Customer", None, 0, 0, "B", "no "),
        "tie": ("Customer", 0, 1, 1, "Z", "tie"),
        "no time": ("Customer", None, 1, 1, "A", "no "),
    }


def test_rows_are_appended_by_column_list(spark, tmp_path):
    from eventscope.sinks.tables import create_table, insert_rows, read_table

    create_table(spark, "test_cities", ORDER_CITIES, str(tmp_path / "cities"))
    insert_rows(spark, "test_cities", ["city_code", "order_id"], [("XYZ", 3)])
    insert_rows(spark, "test_cities", ["order_id"], [(4,), (5,)])
    assert sorted(map(tuple, read_table(spark, "test_cities").collect())) == [(3, "XYZ"), (4, None), (5, None)]
    spark.sql("DROP TABLE test_cities")
