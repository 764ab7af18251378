"""Physical plans: no Cartesian products, nested-loop joins or Python
evaluation in the main jobs; filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from eventscope import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["order_connectivity_report", "conversation_summary_all_orders", "polls_while_offline",
     "device_poll_gaps", "order_window_poll_pairs"],
)
def test_no_quadratic_or_python_operators(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scans_are_pruned_and_filtered(spark, data_dir):
    plan = _plan(jobs.poll_counts(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(device_id), IsNotNull(creation_time)" in plan
    # The poll scan reads only the columns the counts need.
    assert "ReadSchema: struct<id:bigint,device_id:string,creation_time:timestamp_ntz>" in plan


def test_poll_health_matches_report_columns(spark, data_dir):
    from eventscope.plans.connectivity import order_connectivity_report, order_poll_health
    from eventscope.sources.tables import read_tables
    from tests.compare import assert_same

    for scale in ("sf0.01", "odd"):
        orders, polls, statuses = read_tables(
            spark, f"{data_dir}/{scale}", "dispatch_orders", "polling", "connectivity"
        )
        health = order_poll_health(orders, polls, statuses)
        report = order_connectivity_report(orders, polls, statuses)
        assert_same(health.toPandas(), report.select(*health.columns).toPandas())


@pytest.mark.parametrize("name", ["error_code_top_devices", "conversation_summary", "poll_counts"])
def test_record_deduplication_is_a_hash_aggregate(spark, data_dir, name):
    # Re-delivered records are copies, so de-duplication groups whole rows with
    # a hash aggregate; a sort aggregate would mean every row is sorted.
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "SortAggregate" not in plan
