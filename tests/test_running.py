"""Running figures in buckets against plain Python, and devices offline at once."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventscope.operators.running import numbered, running_value


@pytest.mark.parametrize("how", ["sum", "max"])
def test_running_value_equals_a_plain_loop(spark, how):
    rng = random.Random(4)
    rows = [(rng.choice("aab"), i, rng.choice([None, *range(-5, 9)])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, i long, v long").repartition(6)
    got = running_value(df, F.col("v"), ["i"], F.floor(F.col("i") / 37), by=["k"], how=how)
    want, state = {}, {}
    for k, i, v in rows:
        known = [x for x in (state.get(k), v) if x is not None]
        state[k] = (sum if how == "sum" else max)(known) if known else None
        want[i] = state[k]
    assert {r.i: r.running for r in got.collect()} == want


def test_numbers_within_groups(spark):
    df = spark.range(100).selectExpr("id % 3 k", "id div 7 t", "id")
    got = numbered(df, ["k"], ["t", "id"], F.floor(F.col("t") / 2), "n").collect()
    for k in range(3):
        members = sorted((r.t, r.id, r.n) for r in got if r.k == k)
        assert [n for *_, n in members] == list(range(1, len(members) + 1))
