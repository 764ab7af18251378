"""Intermediate results kept as tables in the cluster's shared folder, and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventscope.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written once as Parquet under ``spark.checkpoint.dir`` and read
    from there by everything that follows.  It cuts the lineage, and a lost
    executor costs no recomputation of it."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` with the columns of the DDL text ``more`` after its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
