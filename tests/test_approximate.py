"""Approximate and learned outputs, checked against exact answers computed
by brute force, and held-out accuracy for the risk model."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventscope import jobs
from tests.compare import duck

SCALE = "sf0.01"


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    k = max(1, math.ceil(q * n))
    slack = max(1, 0.01 * n)
    lo, hi = max(1, math.floor(k - slack)), min(n, math.ceil(k + slack))
    return got in values[lo - 1 : hi]


def test_city_response_delay_percentiles(spark, data_dir):
    tables = f"{data_dir}/{SCALE}"
    got = jobs.city_response_delay_percentiles(spark, tables).collect()
    delays = defaultdict(list)
    for r in jobs.conversation_summary_all_orders(spark, tables).where(
        "city_code IS NOT NULL OR city_code IS NULL"
    ).join(
        jobs.conversation_summary(spark, tables).select("order_id"), "order_id"
    ).where("first_responsetime_delay_seconds IS NOT NULL").collect():
        delays[r.city_code].append(r.first_responsetime_delay_seconds)
    assert {r.city_code for r in got} == set(delays)
    for r in got:
        assert r.orders == len(delays[r.city_code])
        assert _within_rank(delays[r.city_code], 0.5, r.p50_delay_seconds)
        assert _within_rank(delays[r.city_code], 0.9, r.p90_delay_seconds)


def test_device_poll_interval_quantiles(spark, data_dir):
    tables = f"{data_dir}/{SCALE}"
    got = {r.device_id: r for r in jobs.device_poll_interval_quantiles(spark, tables).collect()}
    times = defaultdict(list)
    for device, us in duck(tables).execute(
        "SELECT DISTINCT id, device_id, epoch_us(creation_time) FROM polling "
        "WHERE device_id IS NOT NULL AND creation_time IS NOT NULL"
    ).fetchall() and [
        (d, u) for _, d, u in duck(tables).execute(
            "SELECT DISTINCT id, device_id, epoch_us(creation_time) FROM polling "
            "WHERE device_id IS NOT NULL AND creation_time IS NOT NULL").fetchall()
    ]:
        times[device].append(us)
    for device, ts in times.items():
        ts.sort()
        gaps = [(b - a) / 1e6 for a, b in zip(ts, ts[1:])]
        if not gaps:
            assert device not in got
            continue
        r = got[device]
        assert r.gaps == len(gaps)
        assert _within_rank(gaps, 0.5, r.approx_median_gap)
        assert _within_rank(gaps, 0.95, r.approx_p95_gap)


def test_approx_distinct_devices_per_hour(spark, data_dir):
    tables = f"{data_dir}/{SCALE}"
    exact = dict(duck(tables).execute(
        "SELECT date_trunc('hour', creation_time), count(DISTINCT device_id) FROM polling "
        "WHERE device_id IS NOT NULL AND creation_time IS NOT NULL GROUP BY 1").fetchall())
    got = jobs.approx_distinct_devices_per_hour(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_devices - exact[r.poll_hour]) <= 0.05 * exact[r.poll_hour]


def test_connected_components_against_union_find(spark, data_dir):
    tables = f"{data_dir}/odd"
    pairs = duck(tables).execute(
        "SELECT from_id, to_id FROM chat_messages WHERE from_id IS NOT NULL AND to_id IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in list(parent)}
    smallest = defaultdict(lambda: None)
    for n, root in comp.items():
        smallest[root] = n if smallest[root] is None else min(smallest[root], n)
    sizes = defaultdict(int)
    for root in comp.values():
        sizes[root] += 1
    got = {r.participant_id: (r.component_id, r.component_size)
           for r in jobs.chat_contact_components(spark, tables).collect()}
    assert got == {n: (smallest[root], sizes[root]) for n, root in comp.items()}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_risk_model_beats_majority_on_held_out_orders(spark, data_dir, scale):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.blind_dispatch_risk_model(spark, f"{data_dir}/{scale}").cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    stats = scored.agg(
        F.avg("label").alias("base"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
    ).first()
    assert auc > 0.75
    assert stats.acc > max(stats.base, 1 - stats.base)


def test_dispatch_poll_recency(spark, data_dir):
    tables = f"{data_dir}/{SCALE}"
    stale = defaultdict(list)
    counts = defaultdict(lambda: [0, 0])
    for city, hour, s in duck(tables).execute("""
        WITH o AS (SELECT DISTINCT order_id, device_id, order_creation_time,
                          date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', order_creation_time)) AS osec
                   FROM dispatch_orders WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL),
        p AS (SELECT DISTINCT device_id,
                     date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', creation_time)) AS psec
              FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL),
        n AS (SELECT o.order_id, o.osec - max(p.psec) AS s FROM o JOIN p ON p.device_id = o.device_id
              AND p.psec <= o.osec GROUP BY o.order_id, o.osec)
        SELECT c.city_code, hour(o.order_creation_time), n.s FROM o
        JOIN order_cities c ON c.order_id = o.order_id LEFT JOIN n ON n.order_id = o.order_id
    """).fetchall():
        counts[(city, hour)][0] += 1
        if s is None:
            counts[(city, hour)][1] += 1
        else:
            stale[(city, hour)].append(s)
    got = jobs.dispatch_poll_recency(spark, tables).collect()
    assert len(got) == len(counts)
    for r in got:
        key = (r.city_code, r.hour_of_day)
        assert [r.orders, r.never_polled] == counts[key]
        if stale[key]:
            assert _within_rank(stale[key], 0.5, r.p50_staleness_seconds)
            assert _within_rank(stale[key], 0.9, r.p90_staleness_seconds)
        else:
            assert r.p50_staleness_seconds is None
