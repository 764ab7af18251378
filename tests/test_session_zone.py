"""Results do not depend on the session's time zone."""

from __future__ import annotations

import pytest

from eventscope import jobs
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job",
    [jobs.poll_counts, jobs.nearest_polls, jobs.connectivity_at_order, jobs.device_poll_gaps,
     jobs.device_offline_intervals, jobs.hourly_status_code_mix],
)
def test_clock_change_of_the_session_zone_changes_nothing(spark, data_dir, job):
    # In this zone the clocks skip an hour on 2026-03-08, a day of the tables.
    tables = f"{data_dir}/sf0.01"
    expected = job(spark, tables).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = job(spark, tables).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(got, expected)
