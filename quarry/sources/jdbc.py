"""Database tables over JDBC.

Thin, explicit wrappers so callers pass credentials and the partitioning of
large reads: a table read without ``partition_column`` arrives through a
single connection in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Scan a whole table; with a numeric ``partition_column`` the scan is split into ranges."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Overwrite (or append to) a table; ``num_partitions`` caps concurrent connections."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode=mode, properties=props)
