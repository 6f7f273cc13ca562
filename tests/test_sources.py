"""File sources and sinks on made-up files written to a fresh scratch folder."""

from __future__ import annotations

import datetime as dt
import json
import os
import zipfile
from decimal import Decimal

from quarry.plans import trips
from quarry.sources.files import (
    append_batches, from_rows, read_csv, read_csv_inferred, repair_csv, write_csv,
)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _ref(col: int, row: int) -> str:
    letters = ""
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row}"


def write_xlsx(path: str, sheets: list[tuple[str, dict[tuple[int, int], object]]]) -> None:
    """A minimal workbook: strings go to the shared table, numbers inline."""
    shared: list[str] = []
    sheet_xml = []
    for _name, cells in sheets:
        rows: dict[int, list[str]] = {}
        for (r, c), v in sorted(cells.items()):
            if isinstance(v, str):
                shared.append(v)
                rows.setdefault(r, []).append(f'<c r="{_ref(c, r)}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                rows.setdefault(r, []).append(f'<c r="{_ref(c, r)}"><v>{v}</v></c>')
        body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        sheet_xml.append(f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", "<Types/>")
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _c) in enumerate(sheets))
            + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                        for i in range(len(sheets))) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, xml in enumerate(sheet_xml):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_csv_with_and_without_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "riders.csv")
    with open(path, "w") as f:
        f.write('1,"Ana, la ""rápida""",San José\n2,Beto,\n')
    df = read_csv(spark, path, "rider_id string, rider_name string, province string")
    assert [tuple(r) for r in df.collect()] == [("1", 'Ana, la "rápida"', "San José"), ("2", "Beto", None)]
    with open(path, "w") as f:
        f.write("Date,Temp\n1981-01-01,20.7\n1981-01-02,17.9\n")
    inferred = read_csv_inferred(spark, path)
    assert inferred.columns == ["Date", "Temp"] and dict(inferred.dtypes)["Temp"] == "double"


def test_repair_csv_applies_rules_to_every_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "broken.csv")
    # Made up for the test: a header, a line with a stray quote the rule fixes, and invalid UTF-8.
    with open(path, "wb") as f:
        f.write(b"vendor,price\nv1,\"0.5 BTC\nv2,0.7 BTC\nv3,\xff0.9 BTC\nvendor,price\n")
    df = repair_csv(spark, path, [('"0.5', "0.5")], "vendor string, price string")
    rows = sorted((r["vendor"], r["price"]) for r in df.collect())
    assert rows == [("v1", "0.5 BTC"), ("v2", "0.7 BTC"), ("v3", "0.9 BTC"), ("vendor", "price")]


def test_json_documents_and_csv_sink(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "docs")
    os.makedirs(folder)
    for i, trips_list in enumerate([[{"origin_postcode": "1", "dest_postcode": "2", "km": "3", "rate_per_km": "10"}],
                                    []]):
        with open(os.path.join(folder, f"persona{i}.json"), "w") as f:
            json.dump({"driver_id": f"d{i}", "source_file": f"persona{i}.json", "trips": trips_list}, f, indent=2)
    docs = trips.read_documents(spark, os.path.join(folder, "persona*.json"), "json")
    flat = trips.flatten_trips(docs)
    assert [(r["driver_id"], r["fare"]) for r in flat.collect()] == [("d0", 30.0)]
    out = os.path.join(scratch_dir, "out")
    write_csv(flat, out)
    write_csv(flat, out)
    back = read_csv(spark, out, "driver_id string, origin string, destination string, km double, "
                                "rate_per_km double, fare double")
    assert back.count() == 1


def test_batches_and_typed_rows(spark, scratch_dir):
    schema = "cod string, mes date, utilidad double"
    assert append_batches(spark, [], schema).count() == 0
    df = from_rows(spark, [("A", dt.datetime(2020, 1, 31, 10, 0), 0.1)], schema)
    assert df.first()["mes"] == dt.date(2020, 1, 31)
    paths = []
    for i in range(2):
        p = os.path.join(scratch_dir, f"b{i}")
        df.write.parquet(p)
        paths.append(p)
    assert append_batches(spark, paths, schema).count() == 2


def test_trip_report_from_json_documents(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "docs")
    os.makedirs(folder)
    docs = [("d1", [("10", "20", "3", "100"), ("10", "30", "1", "100")]), ("d2", [("20", "10", "3", "50")]),
            ("d3", [])]
    for driver, trip_list in docs:
        with open(os.path.join(folder, f"{driver}.json"), "w") as f:
            json.dump({"driver_id": driver, "source_file": f"{driver}.json", "trips": [
                dict(zip(("origin_postcode", "dest_postcode", "km", "rate_per_km"), t)) for t in trip_list]}, f,
                indent=2)
    out = os.path.join(scratch_dir, "report")
    metrics = {r["metric"]: r["value"] for r in
               trips.run_trip_report(spark, os.path.join(folder, "*.json"), out, fmt="json").collect()}
    assert metrics["persona_con_mas_kilometros"] == "d1" and metrics["persona_con_mas_ingresos"] == "d1"
    assert metrics["percentil_50"] == "150.00" and metrics["codigo_postal_origen_con_mas_ingresos"] == "10"
    counts = read_csv(spark, os.path.join(out, "trip_counts"), "postcode string, role string, trips long")
    assert {(r[0], r[1]): r[2] for r in counts.collect()}[("10", "origin")] == 2


def test_movements_export_feeds_the_flows(spark, scratch_dir):
    from quarry.plans import inventory

    path = os.path.join(scratch_dir, "movements.csv")
    with open(path, "w") as f:
        f.write("id,Product/Name,Quantity,Created on,w,u,d,c,s,cost,notes\n")
        f.write("3,Rice,-2.0,2021-08-30 10:00:00,W,kg,SO/1,sys,done,1.0,\n")
        f.write("2,Rice,5.0,2021-08-02 09:00:00,W,kg,PO/1,sys,done,1.0,\n")
        f.write("1,Rice,3.0, 2021-07-01 08:00:00,W,kg,PO/2,sys,done,1.0,late note\n")
    flows = inventory.monthly_flows(inventory.read_movements_export(spark, path))
    got = sorted((r["direction"], str(r["month"]), r["quantity"]) for r in flows.collect())
    assert got == [("in", "2021-07-01", 3.0), ("in", "2021-08-01", 5.0), ("out", "2021-08-01", 2.0)]
