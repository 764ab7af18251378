"""Stored device states: late rows, repeats, and daily reports made from them."""

from __future__ import annotations

import datetime as dt

import pytest

from eventscope.plans import device_state as state
from eventscope.plans.connectivity import order_connectivity_report
from eventscope.schemas import CONNECTIVITY, POLLING
from eventscope.sources.tables import read_tables
from tests.compare import assert_same


def at(text):
    return dt.datetime.fromisoformat(f"2026-06-{text}")


def test_late_rows_correct_stored_dates(spark, tmp_path):
    folder = str(tmp_path / "states")
    poll = lambda *rows: spark.createDataFrame([(i, d, at(t), 200, None) for i, (d, t) in enumerate(rows)], POLLING)
    change = lambda *rows: spark.createDataFrame([(i, d, at(t), s) for i, d, t, s in rows], CONNECTIVITY)
    told = lambda: {
        (r.device_id, r.state_date.day): tuple(t and f"{t:%d %H}" if not isinstance(t, str) else t for t in r[2:])
        for r in state.device_states(spark, folder).collect()
    }
    state.fold_in(poll(("A", "01 08:00:00"), ("A", "01 09:00:00")), change((5, "A", "01 07:00:00", "ONLINE")), folder)
    state.fold_in(poll(("A", "03 10:00:00")), change(), folder)
    first = {("A", 1): ("01 08", "01 09", "ONLINE", "01 07"), ("A", 3): ("03 10", "03 10", "ONLINE", "01 07")}
    assert told() == first
    late = poll(("A", "01 23:00:00"), ("B", "02 01:00:00")), change((4, "A", "01 07:00:00", "x"), (9, "A", "02 05:00:00", "off"))
    for _ in range(2):  # the second time changes nothing
        state.fold_in(*late, folder)
        assert told() == {
            ("A", 1): ("01 08", "01 23", "ONLINE", "01 07"),
            ("A", 2): (None, "01 23", "off", "02 05"),
            ("A", 3): ("03 10", "03 10", "off", "02 05"),
            ("B", 2): ("02 01", "02 01", None, None),
        }


@pytest.mark.parametrize("scale, days", [("sf0.01", (2, 5)), ("odd", (8,))])
def test_reports_from_states_equal_those_from_the_whole_history(spark, data_dir, tmp_path, scale, days):
    tables = read_tables(spark, f"{data_dir}/{scale}", "dispatch_orders", "polling", "connectivity")
    folder = str(tmp_path / "states")
    state.fold_in(*tables[1:], folder)
    whole = order_connectivity_report(*tables).where("order_creation_time is not null").toPandas()
    for day in (dt.date(2026, 3, d) for d in days):
        expected = whole[whole.order_creation_time.dt.date == day]
        assert len(expected)
        assert_same(state.report_of_day(*tables, folder, day).toPandas(), expected)
