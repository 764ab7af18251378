"""Loading the raw exports into clean tables.

Each loader reads one raw table with its fixed schema, keeps one row per
record key (repeats are re-deliveries), sets aside rows that no job can use
-- with the reason -- and writes the rest.  Outputs are written with
``overwrite``, so a rerun replaces them instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.roles import sender_role
from eventscope.functions.text import normalised
from eventscope.operators.dedup import distinct_records
from eventscope.schemas import RAW_TABLES, RECORD_KEYS


def _reason(*checks: tuple[Column, str]) -> Column:
    """The first failing check's reason, NULL when every check passes."""
    expr = None
    for failed, why in checks:
        expr = F.when(failed, F.lit(why)) if expr is None else expr.when(failed, F.lit(why))
    return expr.otherwise(F.lit(None).cast("string"))


def split_valid(df: DataFrame, *checks: tuple[Column, str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column).

    The reason is computed once per row and both outputs filter on it, so
    each row lands in exactly one of them.
    """
    tagged = df.withColumn("_reason", _reason(*checks))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantined


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def ingest_polling(
    spark: SparkSession, polling: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Clean polls, one per id, values as stored, partitioned by ``poll_date``.

    Polls without device or time are quarantined.  Returns the clean table
    as read back.
    """
    rows = distinct_records(polling, RECORD_KEYS["polling"])
    valid, bad = split_valid(
        rows,
        (F.col("device_id").isNull(), "missing device_id"),
        (F.col("creation_time").isNull(), "missing creation_time"),
    )
    _write(bad, quarantine_path)
    _write(valid.withColumn("poll_date", F.to_date("creation_time")), clean_path, "poll_date")
    return spark.read.parquet(clean_path).select(
        "id", "device_id", "creation_time", "status_code", "error_code", "poll_date"
    )


def ingest_connectivity(
    spark: SparkSession, connectivity: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Clean status changes, one per id, status trimmed and upper-cased.

    Rows without device or time, or whose status is not ONLINE or OFFLINE,
    are quarantined.
    """
    rows = distinct_records(connectivity, RECORD_KEYS["connectivity"])
    status = normalised("status")
    valid, bad = split_valid(
        rows,
        (F.col("device_id").isNull(), "missing device_id"),
        (F.col("conn_status_creation_time").isNull(), "missing conn_status_creation_time"),
        (F.col("status").isNull(), "missing status"),
        (~status.isin("ONLINE", "OFFLINE"), "unknown status"),
    )
    _write(bad, quarantine_path)
    _write(valid.withColumn("status", status), clean_path)
    return spark.read.parquet(clean_path).select(
        "id", "device_id", "conn_status_creation_time", "status"
    )


def ingest_dispatch_orders(
    spark: SparkSession, dispatch_orders: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """One row per order with a device; orders naming no device are quarantined
    (only orders sent to a device are reported).  A missing time is kept."""
    rows = distinct_records(dispatch_orders, RECORD_KEYS["dispatch_orders"])
    valid, bad = split_valid(rows, (F.col("device_id").isNull(), "missing device_id"))
    _write(bad, quarantine_path)
    _write(valid, clean_path)
    return spark.read.parquet(clean_path).select("order_id", "device_id", "order_creation_time")


def ingest_chat_messages(
    spark: SparkSession, chat_messages: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Clean messages, one per id, all columns as stored plus the sender's
    ``role``, partitioned by ``message_date``.  Messages without order or
    time are quarantined."""
    rows = distinct_records(chat_messages, RECORD_KEYS["chat_messages"])
    valid, bad = split_valid(
        rows,
        (F.col("order_id").isNull(), "missing order_id"),
        (F.col("message_sent_time").isNull(), "missing message_sent_time"),
    )
    _write(bad, quarantine_path)
    out = valid.withColumn("role", sender_role("sender_app_type")).withColumn(
        "message_date", F.to_date("message_sent_time")
    )
    _write(out, clean_path, "message_date")
    cols = [f.name for f in RAW_TABLES["chat_messages"].fields] + ["role", "message_date"]
    return spark.read.parquet(clean_path).select(*cols)


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, NULLs, distinct non-null values, and the
    table's repeated rows (rows minus distinct whole rows).

    One aggregate scans the table once; Spark expands it per distinct
    column and de-duplicates map-side before the shuffle.
    """
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct(*cols)).alias("_distinct_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(F.col(c)).alias(f"_d_{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col("_rows") - F.col(f"_nn_{i}")).alias("null_count"),
                F.col(f"_d_{i}").alias("distinct_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").alias("row_count"),
        (F.col("_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        F.inline(rows),
    ).select("table_name", "column_name", "row_count", "null_count", "distinct_count", "repeated_rows")


def input_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per table and column."""
    out = None
    for name, df in tables.items():
        prof = column_profile(name, df)
        out = prof if out is None else out.unionByName(prof)
    return out
