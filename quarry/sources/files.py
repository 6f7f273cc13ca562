"""File sources and sinks: typed CSV, inferred CSV, repaired CSV,
batches of monthly files, typed rows, and headerless CSV output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.scalar import replace_literals
from quarry.sources.raw_text import valid_text


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: str | StructType,
             header: bool = False) -> DataFrame:
    """Typed CSV scan; columns bind by position to ``schema``."""
    return spark.read.schema(schema).option("header", header).option("escape", '"').csv(path)


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV scan taking names from the header and inferring types.

    Quoted fields may hold doubled quotes and line breaks.  Prefer
    ``read_csv`` with a schema in production: inference reads the data twice.
    """
    return (
        spark.read.option("header", True).option("inferSchema", True)
        .option("escape", '"').option("multiLine", True).csv(path)
    )


def repair_csv(spark: SparkSession, path: str | Sequence[str], rules: Sequence[tuple[str, str]],
               schema: str | StructType, header: bool = True, out: str | None = None) -> DataFrame:
    """Repair a broken CSV export line by line, then parse it.

    Bytes of no valid character are removed, the literal (search, replacement)
    ``rules`` are applied in order, and the repaired lines are parsed with
    ``schema``.  With ``header`` the first line of every file is left out.  Lines that still fail to
    parse land in ``_corrupt_record``.  With ``out`` the repaired text is also
    written there.  Every line is processed; nothing is truncated.
    """
    raw = spark.read.text(path)
    if header:
        raw = raw.select("value", F.monotonically_increasing_id().alias("at"), "_metadata.file_path", "_metadata.file_block_start")
        first = raw.where("file_block_start = 0").groupBy("file_path").agg(F.min("at").alias("at"))  # one row a file
        raw = raw.join(first.select("at"), "at", "left_anti")
    fixed = raw.select(replace_literals(valid_text(F.col("value").cast("binary")), rules).alias("value"))
    if out is not None:
        fixed.write.mode("overwrite").text(out)
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    parsed_schema = StructType([*struct.fields, StructField("_corrupt_record", StringType())])
    parsed = fixed.select(
        F.from_csv(
            "value", parsed_schema.simpleString(),
            {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
        ).alias("r")
    )
    return parsed.select("r.*")


def append_batches(spark: SparkSession, paths: Sequence[str], schema: str | StructType,
                   fmt: str = "parquet") -> DataFrame:
    """UNION ALL of many batch files as one distributed scan; no files give an empty typed table."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(list(paths))


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str | StructType) -> DataFrame:
    """A typed table from Python tuples (datetimes in date fields narrow to dates)."""
    import datetime as _dt

    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    date_idx = [i for i, f in enumerate(struct.fields) if f.dataType.typeName() == "date"]

    def narrow(row):
        row = list(row)
        for i in date_idx:
            if isinstance(row[i], _dt.datetime):
                row[i] = row[i].date()
        return tuple(row)

    return spark.createDataFrame([narrow(r) for r in rows], struct)


def write_csv(df: DataFrame, path: str, single_file: bool = False, header: bool = False) -> None:
    """Overwrite ``path`` with headerless CSV part files (one file only on request); text keeps its spaces."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", header).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table at ``path`` (the shared folder of a cluster)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
