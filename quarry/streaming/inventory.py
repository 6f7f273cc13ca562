"""Keep monthly inflow and outflow per product up to date as movements arrive.

The streaming aggregation holds one running total per (product, month,
direction) in the state store (no watermark: a movement recorded late for an
earlier month still updates that month).  Each micro-batch emits the groups
it changed with their new totals; ``foreachBatch`` writes them to a
changelog folder named by batch id, overwriting, so a replayed batch
replaces its own output instead of adding to it.  The current table is the
latest total of every key in the changelog.  Totals are exact decimals, so
arrival order never changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import run_dir
from quarry.plans.inventory import EXACT, movements_clean
from quarry.sources.tables import MOVEMENTS, stream_pattern

KEYS = ["product", "month", "direction"]


def running_totals(movements: DataFrame) -> DataFrame:
    """(product, month, direction, total) as an updatable aggregation of cleaned movements."""
    clean = movements_clean(movements)
    direction = F.when(F.col("quantity") > 0, F.lit("in")).otherwise(F.lit("out"))
    return clean.groupBy("product", "month", direction.alias("direction")).agg(
        F.sum(F.abs(F.col("quantity")).cast(EXACT)).alias("total")
    )


def start_flows_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None,
                       available_now: bool = True):
    """Start the running-total stream; changed totals land in ``out_dir/changes/batch=<id>``."""
    reader = spark.readStream.schema(MOVEMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = running_totals(reader.parquet(source_dir))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_changes
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_flows(spark: SparkSession, out_dir: str) -> DataFrame:
    """(product, direction, month, quantity): the latest total of every key in the changelog."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    latest = changes.groupBy(*KEYS).agg(F.max_by("total", "batch").alias("total"))
    return latest.select("product", "direction", "month", F.col("total").cast("double").alias("quantity"))


def inventory_flows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the movements table's files and return the maintained flow table."""
    base = run_dir(spark, "inventory_stream")
    query = start_flows_stream(spark, stream_pattern(data_dir, "movements"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return current_flows(spark, f"{base}/table")
