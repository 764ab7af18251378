"""Fixed schemas of the raw input tables.

Jobs read their inputs with these schemas rather than inferring types, so a
malformed export fails loudly instead of silently changing column types.
Times carry no zone (``TIMESTAMP_NTZ``): they are wall-clock times and no
session time zone may shift them.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POLLING = StructType(
    [
        StructField("id", LongType()),
        StructField("device_id", StringType()),
        StructField("creation_time", TimestampNTZType()),
        StructField("status_code", IntegerType()),
        StructField("error_code", StringType()),
    ]
)

CONNECTIVITY = StructType(
    [
        StructField("id", LongType()),
        StructField("device_id", StringType()),
        StructField("conn_status_creation_time", TimestampNTZType()),
        StructField("status", StringType()),
    ]
)

DISPATCH_ORDERS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("device_id", StringType()),
        StructField("order_creation_time", TimestampNTZType()),
    ]
)

CHAT_MESSAGES = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sender_app_type", StringType()),
        StructField("customer_id", LongType()),
        StructField("from_id", LongType()),
        StructField("to_id", LongType()),
        StructField("chat_started_by_message", BooleanType()),
        StructField("order_id", LongType()),
        StructField("order_stage", StringType()),
        StructField("courier_id", LongType()),
        StructField("message_sent_time", TimestampNTZType()),
    ]
)

ORDER_CITIES = StructType(
    [
        StructField("order_id", LongType()),
        StructField("city_code", StringType()),
    ]
)

#: Table name -> schema, for every raw input the jobs read.
RAW_TABLES = {
    "polling": POLLING,
    "connectivity": CONNECTIVITY,
    "dispatch_orders": DISPATCH_ORDERS,
    "chat_messages": CHAT_MESSAGES,
    "order_cities": ORDER_CITIES,
}

#: The column that identifies a row of each raw table; rows sharing it are
#: re-deliveries of one record.
RECORD_KEYS = {
    "polling": "id",
    "connectivity": "id",
    "dispatch_orders": "order_id",
    "chat_messages": "message_id",
    "order_cities": "order_id",
}
