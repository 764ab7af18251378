"""Loaders: every distinct record lands in exactly one of clean or quarantine."""

from __future__ import annotations

import tempfile

from eventscope.plans import ingest
from eventscope.sources.tables import read_table


def _split(spark, data_dir, name, loader):
    work = tempfile.mkdtemp(prefix=f"ingest-{name}-")
    raw = read_table(spark, f"{data_dir}/odd", name)
    clean = loader(spark, raw, f"{work}/clean", f"{work}/quarantine")
    bad = spark.read.parquet(f"{work}/quarantine")
    return raw, clean, bad


def test_polling_split_is_exact(spark, data_dir):
    raw, clean, bad = _split(spark, data_dir, "polling", ingest.ingest_polling)
    good = {r.id for r in clean.select("id").collect()}
    quarantined = {r.id for r in bad.select("id").collect()}
    assert not good & quarantined
    assert good | quarantined == {r.id for r in raw.select("id").distinct().collect()}
    assert clean.count() == len(good)
    assert bad.where("reason IS NULL").count() == 0
    assert clean.where("device_id IS NULL OR creation_time IS NULL").count() == 0


def test_connectivity_and_orders_and_messages(spark, data_dir):
    for name, loader, key in [
        ("connectivity", ingest.ingest_connectivity, "id"),
        ("dispatch_orders", ingest.ingest_dispatch_orders, "order_id"),
        ("chat_messages", ingest.ingest_chat_messages, "message_id"),
    ]:
        raw, clean, bad = _split(spark, data_dir, name, loader)
        good = {r[0] for r in clean.select(key).collect()}
        quarantined = {r[0] for r in bad.select(key).collect()}
        assert not good & quarantined, name
        assert good | quarantined == {r[0] for r in raw.select(key).distinct().collect()}, name
    statuses = {r.status for r in ingest.ingest_connectivity(
        spark, read_table(spark, f"{data_dir}/odd", "connectivity"),
        tempfile.mkdtemp() + "/c", tempfile.mkdtemp() + "/q").select("status").distinct().collect()}
    assert statuses <= {"ONLINE", "OFFLINE"}
