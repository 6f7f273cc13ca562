"""Ties, text keys, table layouts and odd inputs that earlier results got wrong."""

from __future__ import annotations

import os

import pytest

from quarry.operators.profiling import kernel_density
from quarry.operators.relational import leader
from quarry.plans import funds, inventory, trips
from quarry.sources.files import repair_csv, write_csv
from quarry.streaming import holdings as holdings_stream
from quarry.streaming import inventory as inventory_stream


def test_equal_totals_tie_whatever_their_parts(spark):
    rows = spark.createDataFrame([("B", 0.1), ("B", 0.2), ("B", 0.3), ("A", 0.6)], "driver string, km double")
    assert leader(rows, "driver", "km").first()["driver"] == "A"


def test_report_keeps_spaces_in_keys(spark, scratch_dir):
    trip = [("10", " 10 ", "1", "2")]
    docs = spark.createDataFrame([(" d1 ", "f", trip)], "driver_id string, source_file string, trips array<struct<"
                                 "origin_postcode:string,dest_postcode:string,km:string,rate_per_km:string>>")
    docs.write.parquet(f"{scratch_dir}/docs")
    found = {r["metric"]: r["value"] for r in trips.run_trip_report(spark, f"{scratch_dir}/docs", f"{scratch_dir}/out").collect()}
    assert found["persona_con_mas_kilometros"] == " d1 "
    revenue = spark.read.schema("postcode string, role string, revenue double").csv(f"{scratch_dir}/out/trip_revenue")
    assert {tuple(r) for r in revenue.collect()} == {("10", "origin", 2.0), (" 10 ", "destination", 2.0)}


@pytest.mark.parametrize("folder", [False, True])
def test_streams_equal_their_batch_twins_on_files_and_folders(spark, tiny_dir, scratch_dir, folder):
    where = tiny_dir
    if folder:
        where = scratch_dir
        for name in ("holdings", "movements"):
            spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).repartition(3).write.parquet(f"{where}/{name}.parquet")
    for stream, batch in ((holdings_stream.holdings_monthly_stream, funds.holdings_monthly),
                          (inventory_stream.inventory_flows_stream, inventory.inventory_monthly_flows)):
        expected = batch(spark, where)
        got = stream(spark, where).select(expected.columns)
        assert got.count() == expected.count() > 0
        assert got.exceptAll(expected).isEmpty()


def test_every_unparseable_cell_is_stored(spark, scratch_dir):
    cells = [("w", 3, "F1", row, col, value) for col in range(3, 33)
             for row, value in ((funds.HEADER_ROW, "2020/01"), (funds.VALUE_ROW, "n.d."))]
    rows = spark.createDataFrame(cells, "workbook string, sheet_index int, sheet string, row_no int, col_no int, cell_value string")
    rows.write.parquet(f"{scratch_dir}/margin_cells.parquet")
    assert funds.fund_margin_series(spark, scratch_dir).count() == 0
    assert funds.margin_series_and_rejects(rows)[1].count() == 30


def test_density_of_equal_values(spark):
    rows = kernel_density(spark.createDataFrame([(2.0,)] * 3, "x double"), "x").collect()
    assert [(r["point"], r["x"], r["density"]) for r in rows] == [(i, 2.0, None) for i in range(1, 65)]


def test_repair_leaves_the_schema_alone(spark, scratch_dir):
    from pyspark.sql.types import StructType

    write_csv(spark.createDataFrame([("a", "b")], "x string, y string"), f"{scratch_dir}/in")
    schema = StructType.fromDDL("x string, y string")
    for _ in range(2):
        assert repair_csv(spark, f"{scratch_dir}/in", [], schema, header=False).columns == ["x", "y", "_corrupt_record"]
