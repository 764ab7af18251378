"""The interval and as-of joins against brute force on small random inputs,
with one very busy key, NULL keys and times, repeated events and ties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventscope.operators.temporal import asof_join, asof_lookups, interval_join


def _random_tables(spark, seed, n_events=400, n_anchors=120):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    events = []
    for i in range(n_events):
        k = rnd.choice(keys)
        t = None if rnd.random() < 0.03 else rnd.randint(0, 20_000)
        events.append((i, k, t, rnd.randint(0, 3)))
        if rnd.random() < 0.05:
            events.append((i, k, t, events[-1][3]))
    anchors = [
        (j, rnd.choice(keys), None if rnd.random() < 0.05 else rnd.randint(0, 20_000))
        for j in range(n_anchors)
    ]
    ev = spark.createDataFrame(events, "eid long, k string, t long, tie int")
    an = spark.createDataFrame(anchors, "aid long, k string, at long")
    return ev, an, events, anchors


@pytest.mark.parametrize("seed", [1, 2])
def test_interval_join_matches_brute_force(spark, seed):
    ev, an, events, anchors = _random_tables(spark, seed)
    lo, hi = -700, 150
    got = sorted(
        (r.aid, r.eid)
        for r in interval_join(an, ev, ["k"], "at", "t", lo, hi, dedup_on=["eid"], bucket_width=300)
        .collect()
    )
    uniq = {e[0]: e for e in events}
    want = sorted(
        (a[0], e[0])
        for a in anchors
        for e in uniq.values()
        if a[1] is not None and a[1] == e[1] and a[2] is not None and e[2] is not None
        and lo <= e[2] - a[2] <= hi
    )
    assert got == want


def _brute_asof(anchors, events, backward, inclusive):
    out = {}
    for aid, k, at in anchors:
        best = None
        if k is not None and at is not None:
            for eid, ek, t, tie in events:
                if ek != k or t is None:
                    continue
                ok = (t <= at if inclusive else t < at) if backward else (t >= at if inclusive else t > at)
                if not ok:
                    continue
                rank = (t, tie) if backward else (-t, -tie)
                if best is None or rank > best[0]:
                    best = (rank, (t, tie))
        out[aid] = None if best is None else best[1]
    return out


@pytest.mark.parametrize("backward", [True, False])
@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_matches_brute_force(spark, backward, inclusive):
    ev, an, events, anchors = _random_tables(spark, 7)
    got = asof_join(
        an, ev, ["k"], "at", "t", ["t", "tie"],
        direction="backward" if backward else "forward", inclusive=inclusive,
        tie_breakers=["tie"], bucket_width=500, name="m",
    )
    res = {r.aid: (None if r.m is None else (r.m.t, r.m.tie)) for r in got.collect()}
    assert res == _brute_asof(anchors, events, backward, inclusive)


def test_asof_lookups_equal_single_lookups(spark):
    ev, an, events, anchors = _random_tables(spark, 11)
    both = asof_lookups(
        an, ev.select("k", "t"), ["k"], "at", "t", ["t"],
        lookups=[("prev", "backward", True), ("next", "forward", False)], bucket_width=250,
    )
    got = {r.aid: (r.prev and r.prev.t, r.next and r.next.t) for r in both.collect()}
    prev = _brute_asof(anchors, events, True, True)
    nxt = _brute_asof(anchors, events, False, False)
    assert got == {a: (prev[a] and prev[a][0], nxt[a] and nxt[a][0]) for a in prev}


def test_asof_previous_row_in_sequence(spark):
    # The previous row of each row, in (time, id) order, including equal times.
    rows = [(1, "x", 10), (2, "x", 10), (3, "x", 5), (4, "x", 2000), (5, "y", 10)]
    df = spark.createDataFrame(rows, "id long, k string, t long")
    got = asof_join(
        df, df.select("k", "t", F.col("id").alias("pid")), ["k"], "t", "t", ["pid"],
        inclusive=False, tie_breakers=["pid"], anchor_tie_breakers=["id"], bucket_width=100,
        name="prev",
    )
    res = {r.id: (r.prev and r.prev.pid) for r in got.collect()}
    assert res == {1: 3, 2: 1, 3: None, 4: 2, 5: None}


def test_range_join_matches_brute_force(spark):
    import random

    from eventscope.operators.temporal import range_join

    rnd = random.Random(5)
    keys = ["hot"] * 5 + ["a", "b", None]
    points = [(i, rnd.choice(keys), rnd.randint(0, 5000)) for i in range(500)]
    points += points[:20]
    ranges = []
    for j in range(40):
        k = rnd.choice(keys)
        s = rnd.randint(0, 5000)
        e = None if rnd.random() < 0.15 else s + rnd.randint(0, 900)
        ranges.append((j, k, s, e))
    pdf = spark.createDataFrame(points, "pid long, k string, t long")
    rdf = spark.createDataFrame(ranges, "rid long, k string, s long, e long")
    got = sorted((r.pid, r.rid) for r in range_join(pdf, rdf, ["k"], "t", "s", "e", 250, ["pid"]).collect())
    want = sorted({
        (p[0], r[0]) for p in points for r in ranges
        if p[1] is not None and p[1] == r[1] and r[2] <= p[2] and (r[3] is None or p[2] < r[3])
    })
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_assign_sessions_matches_brute_force(spark, seed):
    from eventscope.operators.temporal import assign_sessions

    ev, _, events, _ = _random_tables(spark, seed, n_events=500)
    gap = 120
    got = {r.eid: r.s for r in assign_sessions(ev, ["k"], "t", gap, 300, name="s").collect()}
    by_key = {}
    for _, k, t, _ in events:
        if k is not None and t is not None:
            by_key.setdefault(k, set()).add(t)
    start_of = {}
    for k, times in by_key.items():
        start = prev = None
        for t in sorted(times):
            if prev is None or t - prev > gap:
                start = t
            start_of[(k, t)] = start
            prev = t
    want = {e[0]: start_of[(e[1], e[2])] for e in events if e[1] is not None and e[2] is not None}
    assert got == want


def test_range_join_keeping_empty_ranges_counts_points_per_range(spark):
    import random

    from eventscope.operators.temporal import range_join

    rnd = random.Random(6)
    keys = ["hot"] * 5 + ["a", "b", None]
    points = [(i, rnd.choice(keys), rnd.randint(0, 5000)) for i in range(400)]
    points += points[:15]
    ranges = []
    for j in range(40):
        s = rnd.randint(0, 5000)
        ranges.append((j, rnd.choice(keys), s, None if rnd.random() < 0.15 else s + rnd.randint(0, 900)))
    # Ranges that hold no point: open after the last point, and empty.
    ranges += [(40, "hot", 9000, None), (41, "a", 300, 300), (42, "b", 400, 100)]
    pdf = spark.createDataFrame(points, "pid long, k string, t long")
    rdf = spark.createDataFrame(ranges, "rid long, k string, s long, e long")
    joined = range_join(pdf, rdf, ["k"], "t", "s", "e", 250, ["pid"], keep_empty_ranges=True)
    got = {r.rid: r.n for r in joined.groupBy("rid").agg(F.count("pid").alias("n")).collect()}
    uniq = {p[0]: p for p in points}
    want = {
        r[0]: sum(
            1 for p in uniq.values()
            if p[1] == r[1] and r[2] <= p[2] and (r[3] is None or p[2] < r[3])
        )
        for r in ranges
        if r[1] is not None
    }
    assert got == want


def test_two_round_top_k_matches_brute_force(spark):
    from eventscope.operators.relational import top_k_per_group

    rnd = random.Random(8)
    # One group far larger than the others, many tied scores.
    rows = [(("big" if rnd.random() < 0.7 else rnd.choice("abc")), f"d{i:04d}", rnd.randint(0, 9))
            for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, item string, score int")
    order = [F.col("score").desc(), F.col("item").asc()]
    got = sorted(
        (r.g, r.rank, r.item)
        for r in top_k_per_group(df, ["g"], order, 7, spread_on=["item"], slices=16).collect()
    )
    want = []
    for g in sorted({r[0] for r in rows}):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)
