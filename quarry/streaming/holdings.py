"""Append monthly holdings reports to the typed holdings table as files arrive.

A file stream source tracks which files it has read in the checkpoint, and
the Parquet sink commits each micro-batch atomically, so a stopped job
resumes without losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.context import run_dir
from quarry.plans.funds import typed_holdings
from quarry.sources.tables import HOLDINGS, stream_pattern


def start_holdings_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None,
                          available_now: bool = True):
    """Start the stream from ``source_dir`` to the Parquet table ``out_dir``; returns the query."""
    reader = spark.readStream.schema(HOLDINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    typed = typed_holdings(reader.parquet(source_dir))
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)


def read_appended(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table the stream has committed so far."""
    return typed_holdings_schema_reader(spark).parquet(out_dir)


def typed_holdings_schema_reader(spark: SparkSession):
    return spark.read.schema(
        "fund_code string, month date, security_type int, sector int, currency string, "
        "premium decimal(12,2), cost decimal(12,2), gains decimal(12,2), impairment decimal(12,2), "
        "market_value decimal(12,2), market_value_local decimal(12,2)"
    )


def holdings_monthly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the holdings table's files through the appender and return the result table."""
    base = run_dir(spark, "holdings_stream")
    query = start_holdings_stream(spark, stream_pattern(data_dir, "holdings"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return read_appended(spark, f"{base}/table")
