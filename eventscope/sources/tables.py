"""Read the raw input tables from a folder of Parquet files, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventscope.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, read with its fixed schema (no inference).

    Columns come back in the schema's order; Parquet column pruning and
    filter push-down still apply to whatever the job selects later.
    """
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
