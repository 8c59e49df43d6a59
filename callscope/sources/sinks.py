"""Report sinks: append-only tables, load-time stamping and JDBC writes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def append_table(df: DataFrame, target: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to a table, creating it when missing.

    ``target`` is a storage path, or a catalog table name, optionally qualified by
    its schema (``schema.table``); a missing schema is created.  Nothing is
    de-duplicated: appending twice stores the rows twice.
    """
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(target):
        writer.save(target)
        return
    if "." in target:
        schema = target.rsplit(".", 1)[0]
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    writer.saveAsTable(target)


def read_table(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(target) if _is_path(target) else spark.table(target)


def with_load_time(df: DataFrame, loaded_at: datetime, column: str = "loaded_at") -> DataFrame:
    """Stamp every row with the load time (local wall-clock time of the run)."""
    return df.withColumn(column, F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))


def append_with_load_time(df: DataFrame, target: str, loaded_at: datetime, fmt: str = "parquet") -> DataFrame:
    """Append ``df`` stamped with ``loaded_at`` and return the whole target read back."""
    append_table(with_load_time(df, loaded_at), target, fmt)
    return read_table(df.sparkSession, target, fmt)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append to a database table over JDBC in batches of ``batch_size`` rows per
    insert; the table is created from the frame's schema when missing."""
    (df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**dict(properties or {})).save())
