"""Find licence notices and full licence texts in documents by their likeness to known templates.

A document is normalised to lower-case words.  A passage of it is compared with a
template by the Dice coefficient of their word pairs: twice the shared pairs over the
sum of both counts.  Passages are windows of the template's length anywhere in the
text, across line ends too, single lines, and the text as a whole.

Windows are placed where a word pair of the document lines up with the same pair of the
template.  A coefficient of ``d`` needs a share of at least ``d / (2 - d)`` of the
template's pairs, so documents with fewer of them are not compared.  Of long templates
some hundred pairs, spread evenly over the text, serve for this, and half that share of
them is asked for.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus

#: Notices as their publishers word them, by licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms "
                         "of the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms "
                         "of the GNU General Public License as published by the Free Software Foundation; either "
                         "version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms "
                          "of the GNU Lesser General Public License as published by the Free Software Foundation; "
                          "either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms "
                          "of the GNU Affero General Public License as published by the Free Software Foundation, "
                          "either version 3 of the License, or (at your option) any later version."),
]

#: Full licence texts as published, by licence.
FULL_TEXTS = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]

CELLS = 1 << 13  # of the hash table of word pairs
PROBES = 100  # pairs of a long template that are looked up, about


def normalise(text: Column) -> Column:
    """Lower-case words with single spaces; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def pairs_of(notice: str) -> list[str]:
    """The distinct neighbouring word pairs of a notice; a single word stands for itself."""
    words = re.sub(r"[\W_]+", " ", notice.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:]))) or words


def probes_of(notice: str) -> dict[str, int]:
    """Pairs of a notice that are looked up in documents, with their places: all of a short one, an even choice of a long one."""
    words = re.sub(r"[\W_]+", " ", notice.lower()).split()
    places: dict[str, list[int]] = {}
    for at, pair in enumerate(zip(words, words[1:])):
        places.setdefault(" ".join(pair), []).append(at)
    if len(places) <= PROBES:
        return {pair: at[0] for pair, at in places.items()} or {w: 0 for w in words}
    single = [(pair, at[0]) for pair, at in places.items() if len(at) == 1]
    return dict(single[::max(1, len(single) // PROBES)])


def template_tables(spark: SparkSession, notices, least: float) -> tuple[DataFrame, DataFrame]:
    """Two tables of one row: the hash table of probes with the hits each template needs, and the templates."""
    cells: list[list[dict]] = [[] for _ in range(CELLS)]
    needs, templates = [], []
    for number, (name, notice) in enumerate(notices):
        pairs, probes = pairs_of(notice), probes_of(notice)
        for pair, at in probes.items():
            cells[zlib.crc32(pair.encode()) % CELLS].append({"pair": pair, "number": number, "at": at})
        share = least / (2 - least) / (1 if len(probes) == len(pairs) else 2)
        needs.append(max(1, math.ceil(len(probes) * share - 1e-9)))
        templates.append({"license": name, "n_words": len(re.sub(r"[\W_]+", " ", notice.lower()).split()), "pairs": pairs})

    def one_row(**columns) -> DataFrame:
        return spark.range(1).select(*[F.from_json(F.lit(json.dumps(v)), kind).alias(c) for c, (v, kind) in columns.items()])

    return (one_row(cells=(cells, "array<array<struct<pair:string,number:int,at:int>>>"), needs=(needs, "array<int>")),
            one_row(templates=(templates, "array<struct<license:string,n_words:int,pairs:array<string>>>")))


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with columns that later filters and uses do not compute again."""
    made = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))).alias("made")
    return df.select("*", made).select(*df.columns, "made.*")


def probe_hits(pairs: Column) -> Column:
    """Where the pairs of a document stand in templates: number of the template, place there (at), place here."""
    def look_up(pair: Column, here: Column) -> Column:
        cell = F.get("cells", (F.crc32(pair) % CELLS).cast("int"))
        return F.transform(F.filter(cell, lambda c: c["pair"] == pair), lambda c: F.struct(c["number"], c["at"], here.alias("here")))

    return F.flatten(F.transform(pairs, look_up))


def scan_licenses(docs: DataFrame, notices=NOTICES + FULL_TEXTS, least: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per passage that matches a licence: id, line_no, license, score.

    ``line_no``, from 1, is the line in which the passage begins; 0 stands for the whole
    text, reported only for texts of several lines.  Of passages that overlap, the one
    that shares most word pairs with its template counts, then the higher score, then
    the smaller name.  NULL and empty texts match nothing; repeated documents are each
    reported.
    """
    probes, templates = template_tables(docs.sparkSession, notices, least)
    text = normalise(F.col(text_col))
    split = computed(docs.select(F.col(id_col).alias("id"), text.alias("normal")).where("normal is not null"),
                     words=F.split(F.trim(F.regexp_replace("normal", r"[ \n]+", " ")), " "))
    # A lone word is its own pair, as in a template.
    pair = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    paired = computed(split, pairs=F.when(F.size("words") > 1, F.slice(pair, 1, F.size("words") - 1)).otherwise(F.col("words")))
    hit = computed(paired.drop("words").join(F.broadcast(probes)), hits=probe_hits(F.col("pairs"))).drop("cells").where("size(hits) > 0")

    def enough(need: Column, number: Column) -> Column:
        own = F.filter("hits", lambda h: h["number"] == number)
        return F.struct(number.alias("number"), own.alias("hits"), (F.size(F.array_distinct(F.transform(own, lambda h: h["at"]))) >= need).alias("enough"))

    near = computed(hit, near=F.filter(F.transform("needs", enough), lambda t: t["enough"])).drop("hits", "needs").where("size(near) > 0")
    # Where each line ends, in words.
    counts = F.transform(F.split("normal", "\n"), lambda line: F.size(F.filter(F.split(line, " "), lambda w: w != "")))
    ends = F.aggregate(counts, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
    placed = computed(near, ends=ends).drop("normal").join(F.broadcast(templates))
    n_words = F.element_at("ends", -1)

    def compare(start: Column, length: Column, template: Column) -> Column:
        own = F.array_distinct(F.slice("pairs", start + 1, F.greatest(length - 1, F.lit(1))))
        shared = F.size(F.array_intersect(own, template["pairs"]))
        return F.struct((-shared).alias("shared"), (-2 * shared / (F.size(own) + F.size(template["pairs"]))).alias("score"),
                        template["license"].alias("license"), start.alias("start"), length.alias("length"))

    def passages(t: Column) -> Column:
        template = F.get("templates", t["number"])
        window = lambda h: F.struct(F.greatest(F.lit(0), F.least(h["here"] - h["at"], n_words - template["n_words"])).alias("start"),
                                    F.least(template["n_words"], n_words).alias("length"))

        def line(h: Column) -> Column:
            begin = F.array_max(F.filter("ends", lambda e: e <= h["here"]))
            return F.struct(begin.alias("start"), (F.array_min(F.filter("ends", lambda e: e > h["here"])) - begin).alias("length"))

        fitting = F.filter(F.transform(t["hits"], line), lambda s: s["length"] > F.size(template["pairs"]) * (least / (2 - least)))
        spans = F.array_distinct(F.concat(F.transform(t["hits"], window), fitting))
        return F.transform(spans, lambda s: compare(s["start"], s["length"], template))

    reached = lambda found: F.filter(found, lambda p: p["score"] <= -least)
    apart = lambda p, q: (p["start"] + p["length"] <= q["start"]) | (q["start"] + q["length"] <= p["start"])
    keep = lambda kept, p: F.when(F.forall(kept, lambda q: apart(p, q)), F.concat(kept, F.array(p))).otherwise(kept)
    whole = F.when(F.size("ends") > 2, F.transform("near", lambda t: compare(F.lit(0), n_words, F.get("templates", t["number"]))))
    compared = computed(placed, found=F.array_sort(reached(F.flatten(F.transform("near", passages)))),
                        whole=reached(F.coalesce(whole, F.array())))
    row = lambda line_no, p: F.struct(line_no.cast("int").alias("line_no"), p["license"].alias("license"), (-p["score"]).alias("score"))
    kept = F.aggregate("found", F.slice("found", 1, 0), keep)
    rows = F.transform(kept, lambda p: row(F.size(F.filter("ends", lambda e: e <= p["start"])), p))
    best = F.slice(F.array_sort(F.transform("whole", lambda p: F.struct(p["score"].alias("score"), p["license"].alias("license")))), 1, 1)
    return compared.select(F.col("id").alias(id_col), F.inline(F.concat(F.transform(best, lambda p: row(F.lit(0), p)), rows)))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))
