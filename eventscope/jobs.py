"""Runnable jobs: each reads the raw tables from a folder of Parquet files
(``<tables_dir>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that write (tables, exports, streams) put their output in a fresh
folder under the cluster's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventscope.functions.time import REPORT_PERIODS
from eventscope.plans import connectivity as conn
from eventscope.plans import conversation_store as store
from eventscope.plans import conversations as chat
from eventscope.plans import device_state as state
from eventscope.plans import devices as dev
from eventscope.plans import exports as exp
from eventscope.plans import ingest
from eventscope.plans import kpis
from eventscope.operators.relational import preview
from eventscope.session import fresh_dir
from eventscope.sources.tables import read_table, read_tables

# ---------------------------------------------------------------------------
# Connectivity report and its parts


def order_connectivity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.order_connectivity_report(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity")
    )


def poll_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.poll_counts(*read_tables(spark, tables_dir, "dispatch_orders", "polling"))


def polling_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.polling_window_stats(*read_tables(spark, tables_dir, "dispatch_orders", "polling"))


#: Caller-chosen windows: ten minutes before, ten minutes after, one day before.
CUSTOM_PERIODS = (-600, 600, -86400)


def polling_window_stats_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.polling_window_stats(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling"), periods=CUSTOM_PERIODS
    )


def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.status_code_counts(*read_tables(spark, tables_dir, "dispatch_orders", "polling"))


def error_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.error_code_counts(*read_tables(spark, tables_dir, "dispatch_orders", "polling"))


def status_code_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.status_code_pivot(*read_tables(spark, tables_dir, "dispatch_orders", "polling"))


def order_window_poll_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.order_window_poll_pairs(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling")
    )


def nearest_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.nearest_polls(*read_tables(spark, tables_dir, "dispatch_orders", "polling"))


def connectivity_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.connectivity_at_order(
        *read_tables(spark, tables_dir, "dispatch_orders", "connectivity")
    )


def order_poll_offset_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.order_poll_offset_extremes(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling")
    )


def legacy_overcount_poll_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.legacy_overcount_poll_counts(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity")
    )


def legacy_connectivity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conn.legacy_connectivity_report(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity")
    )


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(order_connectivity_report(spark, tables_dir), ["order_id"], 10)


# ---------------------------------------------------------------------------
# KPIs on the report


def city_connectivity_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.city_connectivity_kpis(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity", "order_cities")
    )


def offline_dispatch_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.offline_dispatch_rate_by_hour(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity")
    )


def device_order_load_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.device_order_load_daily(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity")
    )


def blind_device_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.blind_device_top20(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity")
    )


def chat_vs_connectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.chat_vs_connectivity(
        *read_tables(
            spark, tables_dir, "dispatch_orders", "polling", "connectivity", "chat_messages",
            "order_cities",
        )
    )


# ---------------------------------------------------------------------------
# Conversations


def conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll-up stored in the ``customer_courier_conversations`` table."""
    rollup = chat.conversation_summary(*read_tables(spark, tables_dir, "chat_messages", "order_cities"))
    return store.fill_conversations(rollup, fresh_dir(spark, "conversations"))


def conversations_table_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversations table built batch by batch, as the messages arrived; returns
    the log of its merges."""
    messages, cities = read_tables(spark, tables_dir, "chat_messages", "order_cities")
    return store.merge_daily_batches(messages, cities, fresh_dir(spark, "conversations"))


def conversation_summary_all_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.conversation_summary(
        *read_tables(spark, tables_dir, "chat_messages", "order_cities"), how="left"
    )


def legacy_conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.legacy_conversation_summary(
        *read_tables(spark, tables_dir, "chat_messages", "order_cities")
    )


def message_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.message_roles(read_table(spark, tables_dir, "chat_messages"))


def messages_by_stage_and_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.messages_by_stage_and_role(read_table(spark, tables_dir, "chat_messages"))


def courier_response_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.courier_response_stats(read_table(spark, tables_dir, "chat_messages"))


def courier_chat_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier and order stage: orders, messages by role, answered customer
    messages and the courier's mean reply time."""
    return chat.courier_chat_by_stage(read_table(spark, tables_dir, "chat_messages"))


def chat_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.chat_bursts(read_table(spark, tables_dir, "chat_messages"))


def city_response_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.city_response_delay_percentiles(
        *read_tables(spark, tables_dir, "chat_messages", "order_cities")
    )


def city_chat_kpis_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.city_chat_kpis_daily(*read_tables(spark, tables_dir, "chat_messages", "order_cities"))


def legacy_output_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventscope.plans.reconciliation import legacy_output_reconciliation as differences

    return differences(
        *read_tables(
            spark, tables_dir, "dispatch_orders", "polling", "connectivity", "chat_messages",
            "order_cities",
        )
    )


def order_incident_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventscope.plans.incidents import order_incident_timeline as timeline

    return timeline(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity", "chat_messages")
    )


# ---------------------------------------------------------------------------
# Devices


def device_last_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.device_last_poll(read_table(spark, tables_dir, "polling"))


def device_daily_poll_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.device_daily_poll_health(read_table(spark, tables_dir, "polling"))


def device_poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.device_poll_gaps(read_table(spark, tables_dir, "polling"))


def device_poll_interval_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.device_poll_interval_quantiles(read_table(spark, tables_dir, "polling"))


def hourly_status_code_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.hourly_status_code_mix(read_table(spark, tables_dir, "polling"))


def error_code_top_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.error_code_top_devices(read_table(spark, tables_dir, "polling"))


def approx_distinct_devices_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.approx_distinct_devices_per_hour(read_table(spark, tables_dir, "polling"))


def device_state_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's last poll and status at the end of each day, stored and kept current
    with one day's arrivals after the other."""
    polls, statuses = read_tables(spark, tables_dir, "polling", "connectivity")
    return state.build_device_states(polls, statuses, fresh_dir(spark, "device-states"))


def device_offline_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.device_offline_intervals(read_table(spark, tables_dir, "connectivity"))


def device_connection_flaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: offline episodes under a minute, their seconds, and
    the orders dispatched during them or within a minute after."""
    return dev.device_connection_flaps(
        *read_tables(spark, tables_dir, "dispatch_orders", "connectivity")
    )


#: The status log was kept up to this time; offline intervals still open then end there.
STATUS_LOG_END = "2026-03-09 00:00:00"


def device_daily_offline_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.device_daily_offline_seconds(
        read_table(spark, tables_dir, "connectivity"), STATUS_LOG_END
    )


def concurrent_offline_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.concurrent_offline_hours(read_table(spark, tables_dir, "connectivity"), STATUS_LOG_END)


def reconnect_first_ok_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.reconnect_first_ok_poll(*read_tables(spark, tables_dir, "polling", "connectivity"))


def polls_while_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.polls_while_offline(*read_tables(spark, tables_dir, "polling", "connectivity"))


# ---------------------------------------------------------------------------
# Ingest


def polling_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "polling-ingest")
    return ingest.ingest_polling(
        spark, read_table(spark, tables_dir, "polling"), f"{out}/clean", f"{out}/quarantine"
    )


def connectivity_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "connectivity-ingest")
    return ingest.ingest_connectivity(
        spark, read_table(spark, tables_dir, "connectivity"), f"{out}/clean", f"{out}/quarantine"
    )


def dispatch_orders_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "orders-ingest")
    return ingest.ingest_dispatch_orders(
        spark, read_table(spark, tables_dir, "dispatch_orders"), f"{out}/clean", f"{out}/quarantine"
    )


def chat_messages_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "chat-ingest")
    return ingest.ingest_chat_messages(
        spark, read_table(spark, tables_dir, "chat_messages"), f"{out}/clean", f"{out}/quarantine"
    )


def input_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["polling", "connectivity", "dispatch_orders", "chat_messages", "order_cities"]
    return ingest.input_quality_summary({n: read_table(spark, tables_dir, n) for n in names})


# ---------------------------------------------------------------------------
# Exports and report tables


def report_csv_parts_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = order_connectivity_report(spark, tables_dir)
    return exp.export_report_csv_parts(spark, report, fresh_dir(spark, "report-parts"))


def report_single_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = order_connectivity_report(spark, tables_dir)
    path = f"{fresh_dir(spark, 'report-single')}/connectivity_report.csv"
    return exp.export_report_single_csv(spark, report, path)


#: Run date a dated export is filed under when none is given.
DEFAULT_EXPORT_DATE = "2026-03-09"
#: Order date the daily report job processes when none is given.
DEFAULT_REPORT_DATE = "2026-03-05"


def report_dated_export(
    spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_EXPORT_DATE
) -> DataFrame:
    report = order_connectivity_report(spark, tables_dir)
    return exp.export_report_dated(spark, report, fresh_dir(spark, "report-dated"), run_date)


def daily_report_partition(
    spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    return exp.daily_report_partition(
        spark,
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity"),
        table_path=fresh_dir(spark, "report-table"),
        run_date=run_date,
    )


def report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.report_backfill(
        spark,
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity"),
        table_path=fresh_dir(spark, "report-table"),
    )


# ---------------------------------------------------------------------------
# Streaming: each job streams its input table, runs until the available
# input is processed, and returns the result table.


def _stream_to_table(
    spark: SparkSession, rows: DataFrame, keys: list[str], purpose: str, transform=None
) -> DataFrame:
    from eventscope.streaming.jobs import upsert_stream
    from eventscope.streaming.upsert import UpsertTable

    out = fresh_dir(spark, purpose)
    table = UpsertTable(f"{out}/table", keys)
    upsert_stream(rows, table, f"{out}/checkpoint", transform=transform).awaitTermination()
    result = table.read(spark)
    if result is None:
        empty = rows.schema if transform is None else None
        return spark.createDataFrame([], empty) if empty else spark.range(0)
    return result


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from eventscope.schemas import RAW_TABLES
    from eventscope.sources.tables import table_path
    from eventscope.streaming.jobs import file_stream, single_file_glob

    return file_stream(spark, single_file_glob(table_path(tables_dir, name)), RAW_TABLES[name])


def poll_minute_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventscope.streaming.jobs import poll_minute_counts

    rows = poll_minute_counts(_stream_of(spark, tables_dir, "polling"))
    return _stream_to_table(spark, rows, ["device_id", "poll_minute"], "poll-minutes")


def error_burst_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventscope.streaming.jobs import error_burst_alerts, minute_error_counts

    rows = minute_error_counts(_stream_of(spark, tables_dir, "polling"))
    counts = _stream_to_table(spark, rows, ["device_id", "poll_minute"], "error-minutes")
    return error_burst_alerts(counts)


def device_current_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventscope.streaming.jobs import current_status

    rows = current_status(_stream_of(spark, tables_dir, "connectivity"))
    return _stream_to_table(spark, rows, ["device_id"], "current-status")


def conversation_summary_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventscope.streaming.jobs import conversation_updates, with_city

    rows = conversation_updates(_stream_of(spark, tables_dir, "chat_messages"))
    cities = read_table(spark, tables_dir, "order_cities")
    return _stream_to_table(spark, rows, ["order_id"], "conversations-stream", with_city(cities))


def connectivity_report_streaming(
    spark: SparkSession, tables_dir: str, periods: Sequence[int] = REPORT_PERIODS
) -> DataFrame:
    from eventscope.streaming.jobs import report_envelope, report_refresh

    rows = report_envelope(
        _stream_of(spark, tables_dir, "dispatch_orders"),
        _stream_of(spark, tables_dir, "polling"),
        _stream_of(spark, tables_dir, "connectivity"),
    )
    from eventscope.streaming.jobs import upsert_stream
    from eventscope.streaming.upsert import UpsertTable

    out = fresh_dir(spark, "report-stream")
    table = UpsertTable(f"{out}/table", ["order_id"])
    refresh = report_refresh(spark, f"{out}/inputs", table, periods)
    upsert_stream(rows, table, f"{out}/checkpoint", transform=refresh).awaitTermination()
    return table.read(spark)


def connectivity_report_streaming_custom(
    spark: SparkSession, tables_dir: str, periods: Sequence[int] = CUSTOM_PERIODS
) -> DataFrame:
    return connectivity_report_streaming(spark, tables_dir, periods)


def chat_contact_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.chat_contact_components(read_table(spark, tables_dir, "chat_messages"))


def blind_dispatch_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventscope.plans.risk_model import blind_dispatch_risk

    return blind_dispatch_risk(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity")
    )


#: The risk model learns from orders created before this time and scores all later ones.
RISK_SCORE_FROM = "2026-03-07 00:00:00"


def blind_dispatch_risk_scoring(
    spark: SparkSession, tables_dir: str, score_from: str = RISK_SCORE_FROM
) -> DataFrame:
    from eventscope.plans.risk_model import blind_dispatch_risk_scoring as scoring

    return scoring(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "connectivity"),
        score_from, f"{fresh_dir(spark, 'risk-model')}/model",
    )


def device_polling_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.device_polling_sessions(read_table(spark, tables_dir, "polling"))


def dispatch_poll_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.dispatch_poll_recency(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "order_cities")
    )


def city_order_reach_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.city_order_reach_daily(
        *read_tables(spark, tables_dir, "dispatch_orders", "polling", "order_cities")
    )
