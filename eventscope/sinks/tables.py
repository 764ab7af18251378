"""Catalog tables: declare, fill, replace and read them.

Tables are Parquet data at an explicit location on shared storage, so a
table outlives the session that made it and every executor can read it.

:func:`replace_table` writes new contents to a folder of their own and then points the
table at it.  Readers that opened the table before keep what they opened, a failed run
leaves the table as it was, and no file is ever changed.  Folders of earlier versions
stay until whoever owns the storage removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def create_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Declare a Parquet table whose data is at ``location``.

    If a table of that name exists with the same columns, it is pointed at ``location``;
    with other columns, that is an error.  Data at its earlier location stays."""
    if spark.catalog.tableExists(name):
        if _columns(spark.table(name).schema) != _columns(schema):
            raise ValueError(f"table {name} exists with other columns")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return
    cols = ", ".join(f"`{column}` {kind}" for column, kind in _columns(schema))
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Where the table's current data is; None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return described.first()["data_type"]


def replace_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Make ``df`` the whole contents of table ``name``, stored in a new folder under
    ``root``, and return the table as read back.  ``df`` may read the table itself."""
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"
    df.write.parquet(location)
    create_table(spark, name, df.schema, location)
    return spark.table(name)


def insert_select(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Store a query result in a table, matching columns by the table's order
    (``INSERT [OVERWRITE] INTO t SELECT ...``)."""
    table_cols = df.sparkSession.table(name).columns
    df.select(*table_cols).write.insertInto(name, overwrite=overwrite)
    df.sparkSession.catalog.refreshTable(name)


def insert_rows(
    spark: SparkSession, name: str, columns: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Append literal rows given by column list (``INSERT INTO t (cols) VALUES ...``);
    columns not listed are NULL."""
    table = spark.table(name)
    schema = StructType([table.schema[c] for c in columns])
    new = spark.createDataFrame([tuple(r) for r in rows], schema)
    for f in table.schema.fields:
        if f.name not in columns:
            new = new.withColumn(f.name, F.lit(None).cast(f.dataType))
    insert_select(new, name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table."""
    return spark.table(name)
