"""Streams fed file by file, out of order and across a restart, against the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans.funds import typed_holdings
from quarry.plans.inventory import monthly_flows
from quarry.sources.tables import read_table
from quarry.streaming.holdings import read_appended, start_holdings_stream
from quarry.streaming.inventory import current_flows, start_flows_stream
from tests.oracle import rows_match


def _split_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files in a shuffled order of a key bucket."""
    os.makedirs(folder, exist_ok=True)
    chunks = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        df.where(F.pmod(F.hash(key), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks


def test_inventory_stream_equals_batch_across_restart(spark, odd_dir, scratch_dir):
    movements = read_table(spark, odd_dir, "movements")
    staged = os.path.join(scratch_dir, "staged")
    # Buckets by movement id mix months, so later files carry rows for earlier months.
    chunks = _split_files(movements, staged, 6, "movement_id")
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def deliver(paths):
        for p in paths:
            for name in os.listdir(p):
                if name.endswith(".parquet"):
                    os.link(os.path.join(p, name), os.path.join(inbox, f"{os.path.basename(p)}-{name}"))

    deliver(chunks[:3])
    start_flows_stream(spark, inbox, out, ckpt, files_per_batch=1).awaitTermination()
    deliver(chunks[3:])
    start_flows_stream(spark, inbox, out, ckpt, files_per_batch=1).awaitTermination()
    # A third run finds nothing new and must not change the totals.
    start_flows_stream(spark, inbox, out, ckpt, files_per_batch=1).awaitTermination()

    got = [tuple(r) for r in current_flows(spark, out).select("product", "direction", "month", "quantity").collect()]
    want = [tuple(r) for r in monthly_flows(movements).select("product", "direction", "month", "quantity").collect()]
    ok, msg = rows_match(got, want, rel=1e-12, abs_tol=1e-12)
    assert ok, msg


def test_holdings_stream_appends_each_file_once(spark, odd_dir, scratch_dir):
    holdings = read_table(spark, odd_dir, "holdings")
    staged = os.path.join(scratch_dir, "staged")
    chunks = _split_files(holdings, staged, 4, "source_file")
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for i, p in enumerate(chunks):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(inbox, f"{i}-{name}"))
        start_holdings_stream(spark, inbox, out, ckpt, files_per_batch=1).awaitTermination()
    got = [tuple(r) for r in read_appended(spark, out).collect()]
    want = [tuple(r) for r in typed_holdings(holdings).collect()]
    ok, msg = rows_match(got, want)
    assert ok, msg
