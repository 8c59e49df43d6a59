"""Reading from relational databases over JDBC.

Queries run where the data lives: ``scan_query`` pushes a whole SQL statement to
the database, ``scan_jdbc_table`` reads a table in parallel ranges of a numeric
column.  Credentials come from the caller's ``properties``, never from a file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    num_partitions: int = 1) -> DataFrame:
    """Read a table; with a partition column and bounds it is read as
    ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.options(**dict(properties or {})).load()


def scan_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None,
               custom_schema: str | None = None) -> DataFrame:
    """The result of ``sql`` run by the database itself; ``custom_schema`` (Spark DDL
    such as ``"crn STRING, tickets BIGINT"``) types the returned columns."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    return reader.options(**dict(properties or {})).load()


def federated_join(remote: DataFrame, local: DataFrame, on: Sequence[tuple[str, str]], how: str = "inner") -> DataFrame:
    """Join a result computed in one database (e.g. by ``scan_query``) to a table of
    another source on (remote column, local column) pairs."""
    cond = None
    for r, l in on:
        eq = remote[r] == local[l]
        cond = eq if cond is None else cond & eq
    return remote.join(local, cond, how)
