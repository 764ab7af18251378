"""Order timelines, differences between tables, and scores of new orders.
All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from eventscope import jobs
from eventscope.operators.compare import table_differences
from eventscope.plans import risk_model
from eventscope.plans.incidents import order_incident_timeline
from eventscope.schemas import CHAT_MESSAGES, CONNECTIVITY, DISPATCH_ORDERS, POLLING
from eventscope.sources.tables import read_tables


def at(text):
    return text and dt.datetime.fromisoformat(f"2026-05-04 {text}")


def timeline(spark, orders=(), polls=(), statuses=(), chats=()):
    chat = [(i, sender, None, None, None, None, order, None, None, at(t)) for i, order, sender, t in chats]
    got = order_incident_timeline(
        spark.createDataFrame([(o, d, at(t)) for o, d, t in orders], DISPATCH_ORDERS),
        spark.createDataFrame([(i, d, at(t), s, e) for i, d, t, s, e in polls], POLLING),
        spark.createDataFrame([(i, d, at(t), s) for i, d, t, s in statuses], CONNECTIVITY),
        spark.createDataFrame(chat, CHAT_MESSAGES),
    )
    return [tuple(r) for r in got.orderBy("order_id", "event_no").collect()]


def test_ties_follow_kind_then_id(spark):
    noon = "12:00:00.500"
    got = timeline(
        spark,
        orders=[(7, "A", noon), (7, "A", noon), (8, None, noon), (9, "A", None)],
        polls=[(5, "A", noon, 503, None), (4, "A", noon, None, "TIMEOUT"), (4, "A", noon, None, "TIMEOUT")],
        statuses=[(2, "A", noon, None), (3, "B", noon, "OFFLINE")],
        chats=[(1, 7, "Customer iOS", noon), (6, 7, None, "03:00:00"), (7, 7, "Web", None), (8, 8, "Web", noon)],
    )
    assert [(no, kind, source, detail, error) for _, no, _, kind, source, detail, error in got] == [
        (1, "chat", 6, None, None),
        (2, "chat", 1, "Customer iOS", None),
        (3, "order", 7, "A", None),
        (4, "poll", 4, None, "TIMEOUT"),
        (5, "poll", 5, "503", None),
        (6, "status", 2, None, None),
    ]
    assert {row[0] for row in got} == {7} and got[1][2] == at(noon)


def test_only_failed_polls_within_the_span(spark):
    polls = [
        (1, "A", "10:59:59.999", 0, None),
        (2, "A", "11:00:00", 0, None),
        (3, "A", "12:03:00.999", 500, None),
        (4, "A", "12:03:01", 500, None),
        (5, "A", "12:00:00", 200, None),
        (6, "A", "12:00:00", 499, None),
        (7, "A", "12:00:00", 200, ""),
    ]
    got = timeline(spark, orders=[(1, "A", "12:00:00.9")], polls=polls)
    assert [row[4] for row in got if row[3] == "poll"] == [2, 7, 3]


def test_differences_between_tables(spark):
    kind = "k long, n long, s string, t timestamp_ntz"
    one = spark.createDataFrame([(1, 5, "a", at("08:00:00.5")), (2, None, None, None), (3, 1, "x", None), (4, 1, "", None)], kind)
    two = spark.createDataFrame([(1, 5, "A", at("08:00:00")), (2, None, None, None), (4, None, None, None), (5, 1, "y", None)], kind)
    got = {tuple(r) for r in table_differences(one, two, "k", ["n", "s", "t"], ("old", "new")).collect()}
    assert got == {
        (1, "s", "a", "A"),
        (1, "t", "2026-05-04 08:00:00.500000", "2026-05-04 08:00:00.000000"),
        (3, "k", "3", None),
        (4, "n", "1", None),
        (4, "s", "", None),
        (5, "k", None, "5"),
    }
    assert table_differences(one, one, "k", ["n", "s", "t"]).isEmpty()


def test_risk_ranks_orders_and_depends_on_each_alone(spark, data_dir, tmp_path):
    scored = jobs.blind_dispatch_risk_scoring(spark, f"{data_dir}/sf0.1").toPandas()
    assert scored.risk.between(0, 1).all() and scored.order_id.is_unique
    assert scored.order_creation_time.min() >= dt.datetime(2026, 3, 7)
    faults, others = scored[scored.at_fault].risk, scored[~scored.at_fault].risk
    assert min(len(faults), len(others)) >= 50
    ranks = scored.risk.rank()
    better = (ranks[scored.at_fault].sum() - len(faults) * (len(faults) + 1) / 2) / (len(faults) * len(others))
    assert better >= 0.7

    orders, polls, statuses = read_tables(spark, f"{data_dir}/sf0.01", "dispatch_orders", "polling", "connectivity")
    features = risk_model.risk_features(orders, polls, statuses).cache()
    path = str(tmp_path / "model")
    risk_model.save_risk_model(features, path)
    together = {r.order_id: r.risk for r in risk_model.score_orders(features, path).collect()}
    (few,) = [risk_model.score_orders(features.where("order_id % 50 = 0"), path).collect()]
    assert few and all(together[r.order_id] == pytest.approx(r.risk, abs=0) for r in few)
    features.unpersist()
