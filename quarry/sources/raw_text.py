"""Read exports that arrive as raw text: broken lines to repair, whole CSV files, whole JSON files.

Everything works on tables of lines or of file contents, so the same code reads a folder
of files and a table in which files were collected.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every valid UTF-8 character, or a run of ASCII, as bytes read one by one; any other byte stands alone.
_VALID_BYTES = (r"([\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
                r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})"
                r"|[\x80-\xFF]")
# A field after its comma: quoted up to its closing quote, plain without a quote in front, or empty.
_FIELD = r'\G,("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^",][^,]*+|(?=,|\z))'

# A JSON number outside strings, after everything that is none.
_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,\]}])')


def valid_text(data: Column) -> Column:
    """Bytes as UTF-8 text, without the bytes that belong to no valid character.

    Characters that the text really holds stay, U+FFFD among them.
    """
    kept = F.regexp_replace(F.decode(data, "ISO-8859-1"), _VALID_BYTES, "$1")
    return F.decode(F.encode(kept, "ISO-8859-1"), "UTF-8")


def repair_lines(lines: DataFrame, rules: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` with its bytes in ``line_col`` as repaired text, and ``hits``: the rules that found something.

    ``rules`` (rule_no, find, replacement) is a hand-written list, so it travels inside the plan.  Each
    rule replaces every occurrence of its literal text in what the rule before left.  Each line
    is rewritten in one pass that carries its text and its hits along.  An empty ``find`` does nothing.
    """
    listed = sorted((r["rule_no"], r["find"], r["replacement"]) for r in rules.where("find != ''").collect())
    text = valid_text(F.col(line_col))
    start = F.struct(text.alias("text"), F.array().cast("array<bigint>").alias("hits"))
    if not listed:
        done = start
    else:
        steps = F.array(*[F.struct(F.lit(no).cast("bigint").alias("no"), F.lit(find).alias("find"), F.lit(new).alias("new"))
                          for no, find, new in listed])
        done = F.aggregate(steps, start, lambda at, rule: F.when(
            F.contains(at["text"], rule["find"]),
            F.struct(F.replace(at["text"], rule["find"], rule["new"]).alias("text"),
                     F.array_append(at["hits"], rule["no"]).alias("hits"))).otherwise(at))
    rest = [c for c in lines.columns if c not in (line_col, "hits")]
    return lines.select(*rest, done.alias("done")).select(*rest, F.col("done.text").alias(line_col), "done.hits")


def rule_report(repaired: DataFrame, rules: DataFrame, order_col: str = "line_no") -> DataFrame:
    """(rule_no, hits, last_line) for every rule: how many lines it changed, and the highest of them."""
    found = repaired.select(order_col, F.explode("hits").alias("rule_no")).groupBy("rule_no").agg(
        F.count("*").alias("hits"), F.max(order_col).alias("last_line"))
    return rules.select("rule_no").join(found, "rule_no", "left").select(
        "rule_no", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"), "last_line")


def split_fields(line: Column, names: Sequence[str]) -> Column:
    """A struct of the fields between commas, NULL unless there are exactly as many as ``names``.

    A field that begins with a quote ends at its closing quote, and doubled quotes in it mean one;
    elsewhere quotes are plain text.  Empty fields are NULL.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    length = F.aggregate(found, F.lit(0), lambda total, field: total + F.length(field) + 1)
    plain = F.transform(found, lambda f: F.nullif(
        F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f), F.lit("")))
    whole = (F.size(found) == len(names)) & (length == F.length(line) + 1)
    return F.when(whole, F.struct(*[F.get(plain, F.lit(i)).alias(name) for i, name in enumerate(names)]))


def csv_records(files: DataFrame, fields: Mapping[str, str], content_col: str = "content") -> DataFrame:
    """The records of whole CSV files as text columns.

    ``fields`` maps names of the header line to column names; other fields are not read, and a field that
    a file lacks is NULL, as are empty fields.  Quoted fields may hold commas, doubled quotes and line
    breaks.  One task reads a file and passes its records on in small batches.
    """
    names = list(fields.values())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for content in batch["content"].dropna():
                rows = csv.reader(io.StringIO(content.removeprefix("﻿"), newline=""))
                header = next(rows, [])
                at = [header.index(name) if name in header else None for name in fields]
                records = []
                for row in rows:
                    if row:
                        records.append([row[i] or None if i is not None and i < len(row) else None for i in at])
                    if len(records) == 10_000:
                        yield pd.DataFrame(records, columns=names, dtype=object)
                        records = []
                yield pd.DataFrame(records, columns=names, dtype=object)

    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return files.select(F.col(content_col).alias("content")).mapInPandas(read, schema)


def json_document(content: Column, schema: str) -> Column:
    """The JSON object that a whole file holds, NULL if the file is not exactly one complete object.

    The text is read as the only item of a list, so anything before or after the object shows.  Text fields take
    numbers as they are written.
    """
    quoted = F.regexp_replace(content, _NUMBER, '$1"$2"')
    found = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), f"array<struct<{schema}>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(found) == 1) & F.startswith(F.ltrim(content, F.lit(" \n\r\t")), F.lit("{")), found[0])
