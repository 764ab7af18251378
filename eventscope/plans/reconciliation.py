"""What changes for readers of the legacy outputs when the corrected ones replace them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.time import REPORT_PERIODS, windows_for
from eventscope.operators.compare import table_differences
from eventscope.plans.connectivity import legacy_overcount_poll_counts, order_poll_health
from eventscope.plans.conversations import (
    CONVERSATION_COLUMNS,
    conversation_summary,
    legacy_conversation_summary,
)

_SIDES = ("legacy_value", "corrected_value")


def legacy_output_reconciliation(
    dispatch_orders: DataFrame,
    polling: DataFrame,
    connectivity: DataFrame,
    chat_messages: DataFrame,
    order_cities: DataFrame,
) -> DataFrame:
    """Every value in which the legacy conversations and poll counts differ from the
    corrected ones: ``report`` (``conversations`` or ``connectivity``), ``order_id``,
    ``column_name``, ``legacy_value`` and ``corrected_value``.

    An order that only one side holds gives one row, for ``order_id`` itself."""
    conversations = table_differences(
        legacy_conversation_summary(chat_messages, order_cities),
        conversation_summary(chat_messages, order_cities),
        "order_id", [c for c in CONVERSATION_COLUMNS if c != "order_id"], _SIDES,
    )
    counts = [f"{m}_{w.label}" for m in ("polls", "ok") for w in windows_for(REPORT_PERIODS)]
    polls = table_differences(
        legacy_overcount_poll_counts(dispatch_orders, polling, connectivity),
        order_poll_health(dispatch_orders, polling, connectivity),
        "order_id", counts, _SIDES,
    )
    return conversations.select(F.lit("conversations").alias("report"), "*").unionByName(
        polls.select(F.lit("connectivity").alias("report"), "*")
    )
