"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint directory).  Jobs write their stored tables below it
    so that every executor can read them back after a failure.  Only a
    ``local`` session without the setting gets a fresh local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a location every executor can reach"
            )
        # A single-machine session has no cluster folder; use a fresh local one.
        path = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so that later passes don't compute it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_bounded_parts(df: DataFrame, rows: int, keys: Sequence[str], most: int = 100_000) -> DataFrame:
    """``df`` in parts of about ``most`` rows, however many ``rows`` it has.

    For training that holds its rows in memory, many times as large as they were moved: Spark sizes parts by the
    bytes that it moves.  ``keys`` tell rows apart; they place and order them, so each run trains on the same parts.
    """
    parts = -(-rows // most)
    return df.repartition(parts, *keys).sortWithinPartitions(*keys) if parts > 1 else df


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one row more."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only for a side proven to hold at most ``max_rows`` rows.

    Beyond the bound the side is returned unchanged and Spark plans a shuffle
    join (which adaptive execution may still turn into a broadcast).
    """
    return F.broadcast(df) if within_rows(df, max_rows) else df


def local_rows(spark: SparkSession, rows, schema):
    """A small table of Python values built from literals, evaluated in the JVM.

    Used for model-sized results (a handful of statistics or plan rows), so
    scanning them never starts Python workers.
    """
    from pyspark.sql.types import StructType

    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
