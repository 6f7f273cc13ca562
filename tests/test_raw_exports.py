"""Jobs that start from raw lines and files, against plain Python versions.  All contents are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import zipfile
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import funds, inventory, listings, trips
from quarry.sources.raw_text import csv_records, json_document, repair_lines, rule_report, split_fields, valid_text


def table(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_only_bytes_of_no_character_are_removed(spark):
    data = [b"ok", "real � stays é 漢 😀".encode(), b"a\xffb\xc3", b"\xe2\x82x\xed\xa0\x80y", b"\xc0\xaf\xf5", b"", None, b"\xf0\x9f\x98z" * 2000]
    rows = spark.createDataFrame([(d,) for d in data], "line binary").select(valid_text(F.col("line"))).collect()
    assert [r[0] for r in rows] == [None if d is None else d.decode(errors="ignore") for d in data]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rules_repair_lines_as_a_plain_loop_does(spark, data_root, scale):
    lines, rules = (table(spark, f"{data_root}/{scale}", n) for n in ("listings_raw_lines", "listing_repair_rules"))
    rules = rules.union(spark.createDataFrame([(99, "", "x"), (98, ".*", "")], "a long, b string, c string"))
    listed, hits, texts = sorted(map(tuple, rules.collect())), {}, {}
    for no, line in lines.select("line_no", "line").collect():
        text = bytes(line).decode(errors="ignore")
        for rule, find, new in listed:
            if find and find in text:
                hits.setdefault(rule, []).append(no)
                text = text.replace(find, new)
        texts[no] = text
    repaired = repair_lines(lines, rules)
    assert {r["line_no"]: r["line"] for r in repaired.collect()} == texts
    assert sorted(map(tuple, rule_report(repaired, rules).collect())) == [
        (no, len(hits.get(no, [])), max(hits.get(no, []), default=None)) for no, _, _ in listed]
    assert rule_report(repair_lines(lines, rules.limit(0)), rules.limit(0)).count() == 0


def test_fields_are_split_outside_quotes_only(spark):
    cases = {'a,"b, ""q""",c': ("a", 'b, "q"', "c"), ',"",': (None, None, None), 'a"b,c"",d': ('a"b', 'c""', "d"), '"a"x,b,c': None,
             '"a,b,c': None, "a,b": None, "a,b,c,d": None, "": None, 'a,b,"c': None, '"a\nb",c,""""': ("a\nb", "c", '"'),
             "x" * 20_000 + ',"' + '""' * 20_000 + '",é': ("x" * 20_000, '"' * 20_000, "é")}
    rows = spark.createDataFrame([(c,) for c in cases], "line string").select("line", split_fields(F.col("line"), ["x", "y", "z"]).alias("f"))
    assert {r["line"]: r["f"] and tuple(r["f"]) for r in rows.collect()} == cases


def test_export_gives_clean_listings_rejects_and_a_funnel(spark, small_dir, scratch_dir):
    lines, rules = (table(spark, small_dir, n) for n in ("listings_raw_lines", "listing_repair_rules"))
    found = listings.listings_of_export(listings.repaired_export(lines, rules, scratch_dir), scratch_dir)
    stored = {name: spark.read.parquet(f"{scratch_dir}/{name}") for name in ("repaired", "rejects", "funnel")}
    steps = {r["step"]: r["rows"] for r in stored["funnel"].collect()}
    assert steps["all"] == lines.count() == stored["repaired"].count()
    assert steps["all"] - steps["nine_fields"] == stored["rejects"].count() > 0
    assert steps["price_up_to_5"] == found.count() > 0 and found.where("price > 5 OR price IS NULL OR rating IS NULL").isEmpty()


def cells(content):
    """Sheets by name, in the workbook's order, and the active one: a plain reader of small workbooks."""
    book = zipfile.ZipFile(io.BytesIO(content))
    tag = lambda node: node.tag.split("}")[1]
    parts = lambda path: ElementTree.fromstring(book.read(path)).iter()
    shared = ["".join(t.text or "" for t in node.iter() if tag(t) == "t") for node in parts("xl/sharedStrings.xml") if tag(node) == "si"]
    targets = {r.get("Id"): r.get("Target") for r in parts("xl/_rels/workbook.xml.rels")}
    sheets = {}
    for node in parts("xl/workbook.xml"):
        if tag(node) == "sheet":
            path = "xl/" + targets[next(v for k, v in node.items() if k.endswith("}id"))].removeprefix("/xl/")
            values = {c.get("r"): (c.get("t"), next((v.text for v in c.iter() if tag(v) in "vt"), None)) for c in parts(path) if tag(c) == "c"}
            sheets[node.get("name")] = {at: (kind, shared[int(v)] if kind == "s" else v) for at, (kind, v) in values.items() if v}
    active = next((int(n.get("activeTab", 0)) for n in parts("xl/workbook.xml") if tag(n) == "workbookView"), 0)
    return sheets, list(sheets.values())[active]


def letters(col):
    return (chr(64 + (col - 1) // 26) if col > 26 else "") + chr(65 + (col - 1) % 26)


def number(kind, text):
    try:
        if kind in ("s", "inlineStr", "str") and not all(c in "0123456789.+-" for c in text.strip()):
            return None
        return float(text)
    except (TypeError, ValueError):
        return None


def test_margins_of_workbooks_equal_a_plain_walk(spark, tiny_dir):
    expected = []
    for row in table(spark, tiny_dir, "statement_workbooks").collect():
        for name, sheet in list(cells(bytes(row["content"]))[0].items())[3:]:
            col = 3
            while header := sheet.get(f"{letters(col)}12"):
                margin = number(*sheet.get(f"{letters(col)}16", (None, None)))
                if margin is not None and len(header[1].strip()) == 7:
                    expected.append((name, dt.date(*map(int, header[1].strip().split("/")), 1), margin))
                col += 1
    assert sorted(map(tuple, funds.fund_margin_workbooks(spark, tiny_dir).collect())) == sorted(expected)


def test_holdings_of_workbooks_equal_a_plain_walk(spark, tiny_dir):
    expected = []
    for row in table(spark, tiny_dir, "holdings_workbooks").collect():
        sheet = cells(bytes(row["content"]))[1]
        for no in sorted({int(at.lstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for at in sheet}):
            if no >= 12:
                fund, day, kind, sector, currency, *amounts = (
                    sheet.get(f"{c}{no}", (None, None))[1] for c in ("A", "C", "I", "O", "P", "U", "W", "Y", "Z", "AA", "AB"))
                month = day and (dt.date(1899, 12, 30) + dt.timedelta(int(float(day)))).replace(day=1)
                expected.append((fund, month, kind and int(kind), sector and int(sector), currency,
                                 *(a and Decimal(a).quantize(Decimal("0.01"), ROUND_HALF_UP) for a in amounts)))
    found = list(map(tuple, funds.holdings_from_workbooks(spark, tiny_dir).collect()))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_files_that_are_no_workbook_give_no_rows(spark, tiny_dir):
    good = table(spark, tiny_dir, "holdings_workbooks").limit(1)
    sound = bytes(good.first()["content"])
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    bad = spark.createDataFrame([("a", b"no workbook"), ("b", sound[:len(sound) // 2]), ("c", empty.getvalue()), ("d", b""), ("e", None)],
                                "workbook string, content binary")
    files = good.select("workbook", "content").union(bad)
    assert funds.read_holdings(files).count() == funds.read_holdings(good).count() > 0
    assert funds.statement_cells(bad).count() == 0


def test_outlook_beats_the_mean_and_sees_no_margin_of_the_tested_month(spark, small_dir, scratch_dir):
    load = lambda name: table(spark, small_dir, name)
    holdings, cells_ = funds.read_holdings(load("holdings_workbooks")), funds.statement_cells(load("statement_workbooks"))
    found = funds.run_fund_outlook(spark, holdings, cells_, scratch_dir).orderBy("rank").toPandas()
    spread = found["margin"].std(ddof=0)
    for column in ("backtest", "prediction"):
        assert np.sqrt(((found[column] - found["margin"]) ** 2).mean()) < spread
    assert list(found["rank"]) == list(range(1, len(found) + 1)) and found["prediction"].is_monotonic_decreasing
    assert all(os.path.isdir(f"{scratch_dir}/{name}") for name in ("holdings_nulls", "coverage", "panel", "predictions", "rejects"))
    panel = spark.read.parquet(f"{scratch_dir}/panel")
    last = panel.agg(F.max("month")).first()[0]
    before = (last.replace(day=1) - dt.timedelta(1)).replace(day=1)
    changed = panel.withColumn("label", F.when(F.col("month") == F.lit(before), F.lit(1e6)).otherwise(F.col("label")))
    assert sorted(map(tuple, funds.expected_margins(changed, before).collect())) == sorted(map(tuple, funds.expected_margins(panel, before).collect()))


def test_csv_files_are_read_by_header_name(spark):
    files = ['x,Product,Count\r\n1,"a, ""b""\r\nc",2\r\n\r\n3,,\r\n', "﻿Count,Product\n5, d \n7", "Other\n1\n", "", None, "Count\n"]
    found = csv_records(spark.createDataFrame([(f,) for f in files], "content string"), {"Product": "product", "Count": "n"}).collect()
    assert sorted(map(tuple, found), key=str) == sorted([('a, "b"\r\nc', "2"), (None, None), (" d ", "5"), (None, "7"), (None, None)], key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_and_table_give_the_same_forecast(spark, data_root, scale):
    files = table(spark, f"{data_root}/{scale}", "movements_export")
    rows = [(r["Product/Name"] or None, float(r["Quantity"]) if r["Quantity"] else None, r["Created on"] or None)
            for f in files.collect() for r in csv.DictReader(io.StringIO(f["content"], newline=""))]
    movements = spark.createDataFrame(rows, "product_name string, quantity double, created_at string")
    expected = inventory.per_series_errors(inventory.per_series_predictions(inventory.monthly_flows(movements)))
    found = inventory.inventory_forecast_from_export(spark, f"{data_root}/{scale}")
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_json_files_must_hold_one_complete_object(spark):
    sound = ['{"k": 1.50, "s": "x: 2, y \\" 3"}', ' \n{"s": null, "k": -1e3, "more": [1, {"k": 2}]}\n', '{"k": "9.4"}', "{}", '{"k": 12345678901234567890123}']
    broken = ['{"k": 1} {"k": 2}', '{"k": 1}, {"k": 2}', '{"k": 1', '[{"k": 1}]', "null", "", "{'k': 1}", '{"k": 01}', None]
    rows = spark.createDataFrame([(c,) for c in sound + broken], "c string").select(json_document(F.col("c"), "k:string, s:string").alias("d")).collect()
    assert [r["d"] and tuple(r["d"]) for r in rows] == [
        ("1.50", 'x: 2, y " 3'), ("-1e3", None), ("9.4", None), (None, None), ("12345678901234567890123", None)] + [None] * len(broken)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trip_report_of_json_files_equals_a_plain_count(spark, data_root, scale):
    km, fares, places = {}, {}, {"origin": {}, "destination": {}}

    def plain(value):
        text = str(value).strip(" ")
        return Decimal(text) if text.replace(".", "", 1).isdigit() and text[0] != "." and text[-1] != "." else None

    for file in table(spark, f"{data_root}/{scale}", "trip_docs_json").collect():
        try:
            doc = json.loads(file["content"], parse_float=str, parse_int=str)
        except ValueError:
            continue
        for trip in doc.get("trips") or []:
            distance, rate = plain(trip.get("km")), plain(trip.get("rate_per_km"))
            if distance is not None:
                km[doc.get("driver_id")] = km.get(doc.get("driver_id"), 0) + distance
                if rate is not None:
                    fares[doc.get("driver_id")] = fares.get(doc.get("driver_id"), 0) + distance * rate
                    for role, key in (("origin", "origin_postcode"), ("destination", "dest_postcode")):
                        places[role][trip.get(key)] = places[role].get(trip.get(key), 0) + distance * rate
    best = lambda totals: min((k for k in totals if k is not None), key=lambda k: (-totals[k], k))
    found = dict(map(tuple, trips.trip_report_json(spark, f"{data_root}/{scale}").collect()))
    assert len(found) == 7
    assert (found["persona_con_mas_kilometros"], found["persona_con_mas_ingresos"]) == (best(km), best(fares))
    assert found["codigo_postal_origen_con_mas_ingresos"] == best(places["origin"])
    assert found["codigo_postal_destino_con_mas_ingresos"] == best(places["destination"])


def plain_forecast(values):
    """Least squares over windows of three, as numpy solves it."""
    n = len(values) * 67 // 100
    windows = lambda part: [(part[i:i + 3], part[i + 3]) for i in range(len(part) - 3)]
    train, test = windows(values[:n]), windows(values[n:])
    predict = lambda x: np.mean([y for _, y in train]) if train else np.mean(values)
    if len(train) >= 8:
        x, y = np.array([w for w, _ in train]), np.array([y for _, y in train])
        solution, _, rank, _ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-9)
        if rank == 3:
            predict = lambda w: float(y.mean() + np.dot(solution, w - x.mean(axis=0)))
    error = np.mean([(y - predict(w)) ** 2 for w, y in test]) if test else None
    return len(train), len(test), error, predict(values[-3:])


def test_next_month_equals_a_plain_solver(spark, small_dir):
    draw = np.random.default_rng(4)
    series = {"normal": draw.integers(1, 500, 33), "long": draw.integers(1, 9, 90), "short": [5, 7], "one": [3], "constant": [4] * 40,
              "line": range(1, 41), "pattern": [1, 2] * 20, "six": [1, 5, 2, 8, 3, 9], "large": 1e6 + draw.random(50)}
    rows = [(name, "in", dt.date(2000 + i // 12, i % 12 + 1, 1), float(v)) for name, values in series.items() for i, v in enumerate(values)]
    made = inventory.next_month(spark.createDataFrame(rows, "product string, direction string, month date, quantity double")).collect()
    flows = {}
    for r in inventory.inventory_monthly_flows(spark, small_dir).orderBy("month").collect():
        flows.setdefault((r["product"], r["direction"]), []).append(r["quantity"])
    expected = {(name, "in"): plain_forecast([float(v) for v in values]) for name, values in series.items()}
    expected |= {key: plain_forecast(values) for key, values in flows.items()}
    found = made + inventory.inventory_next_month(spark, small_dir).collect()
    assert len(found) == len(expected)
    for r in found:
        wanted = expected[r["product"], r["direction"]]
        assert (r["test_mse"] is None) == (wanted[2] is None), r
        assert [v or 0 for v in tuple(r)[3:]] == pytest.approx([v or 0 for v in wanted], rel=1e-6, abs=1e-9), r


def test_collected_exports_are_read_by_several_tasks(spark, scratch_dir):
    text = F.concat_ws("\n", F.transform(F.sequence(F.lit(1), F.lit(10_000)), lambda i: F.md5(F.concat_ws("-", "id", i))))
    made_up = spark.range(12).select(F.concat(F.lit("file"), "id").alias("source_file"), text.alias("content"))
    made_up.coalesce(1).write.parquet(f"{scratch_dir}/movements_export.parquet")
    files = inventory.export_files(spark, scratch_dir)
    rows = files.groupBy(F.spark_partition_id()).agg(F.count("*").alias("files"), F.sum(F.length("content"))).collect()
    assert sum(r["files"] for r in rows) == 12 and len(rows) > 1
