"""Licence scan of a file tree, in DataFrame functions alone.

A file's licence is the one of its SPDX tag, or else the licence text or standard header whose pairs of neighbouring
words it holds, however they are wrapped or commented out.  Otherwise every line that speaks of licences is compared
with short notices by the cosine of sparse TF-IDF vectors.  The licence that a directory's licence file names then
holds for all files below it that name none themselves, the nearest ancestor first.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.session import ensure_checkpoint_dir

# Short notices by SPDX identifier, as files usually carry them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
_GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License "
        "as published by the Free Software Foundation; {}version {} of the License")
_LATER = ", or (at your option) any later version."
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."
# Standard headers of source files, which may run over several lines.
HEADERS = [
    *[(f"{name}-{version if '.' in version else version + '.0'}", _GNU.format(kind, either, version) + later)
      for name, kind, versions in (("GPL", "General Public", "1 2 3"), ("LGPL", "Lesser General Public", "2.1 3"),
                                   ("LGPL", "Library General Public", "2"), ("AGPL", "Affero General Public", "3"))
      for version in versions.split() for either, later in (("either ", _LATER), ("", "."))],
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", _CC.format("Attribution")), ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial")),
]
_NETWORK_USE = (
    "Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
    "prominently offer all users interacting with it remotely through a computer network (if your version supports such "
    "interaction) an opportunity to receive the Corresponding Source of your version by providing access to the "
    "Corresponding Source from a network server at no charge, through some standard or customary means of facilitating "
    "copying of software.")
_NONCOMMERCIAL = (
    "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. "
    "reproduce and Share the Licensed Material, in whole or in part, for NonCommercial purposes only; and produce, "
    "reproduce, and Share Adapted Material for NonCommercial purposes only.")
TEXT_FOUND = 0.8  # part of a text's or header's word pairs that a file must hold
CUE = r"(?i)licen[cs]e|permission (is|to use)|redistribution|public domain|spdx"
_SPDX_ID = r"\(*[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([._-][^/]*)?$"
_WORD = r"([a-z]+|[0-9]+(?:\.[0-9]+)?)"


def _words(text: str) -> set[str]:
    return set(re.findall(_WORD, text.lower()))


def _similarities(line: Column, notices: list[tuple[str, str]]) -> Column:
    """For each notice, its licence and the cosine of the two vectors of distinct words, as an array."""
    sets = [_words(text) for _, text in notices]
    seen = Counter(w for s in sets for w in s)
    idf = {w: math.log((1 + len(sets)) / (1 + n)) + 1 for w, n in seen.items()}
    rare = math.log(1 + len(sets)) + 1
    table = F.create_map(*[F.lit(x) for w in sorted(idf) for x in (w, idf[w] ** 2)])
    words = F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(_WORD), F.lit(1)))
    known = F.filter(words, lambda w: F.array_contains(F.lit(sorted(idf)), w))
    total = lambda ws: F.aggregate(ws, F.lit(0.0), lambda a, w: a + F.element_at(table, w))
    norm = F.sqrt(total(known) + (F.size(words) - F.size(known)) * F.lit(rare ** 2))

    def compare(own: Column) -> Column:
        scores = []
        for (name, _), s in zip(notices, sets):
            length = math.sqrt(sum(idf[w] ** 2 for w in s))
            common = total(F.array_intersect(own["known"], F.lit(sorted(s))))
            scores.append(F.struct((common / (own["norm"] * length)).alias("similarity"), F.lit(name).alias("license")))
        return F.array_max(F.array(*scores))

    return F.transform(F.array(F.struct(known.alias("known"), norm.alias("norm"))), compare)[0]


def license_texts() -> list[tuple[str, str]]:
    """Whole licence texts and standard headers by SPDX identifier.

    Three texts are put together from their nearest relative and serve for comparison only.
    """
    texts = {p.stem: p.read_text() for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    parts = re.split(r"\n\s*\n", texts["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution"))
    attribution = "\n\n".join(p for p in parts if not re.search("ShareAlike|BY-SA|Adapter's License", p))
    texts["CC-BY-4.0"] = attribution
    texts["CC-BY-NC-4.0"] = attribution.replace("Attribution 4.0", "Attribution-NonCommercial 4.0") + _NONCOMMERCIAL
    texts["AGPL-3.0"] = texts["GPL-3.0"] + _NETWORK_USE
    return [*texts.items(), *HEADERS]


def _pairs(text: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(1))
    bound = F.transform(F.array(words), lambda w: F.zip_with(
        w, F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))
    return F.array_distinct(F.array_compact(bound[0]))


def _templates(spark: SparkSession) -> DataFrame:
    """One row: the word pairs of each licence text and header, and those of all."""
    rows = spark.createDataFrame(license_texts(), "license string, text string").select("license", _pairs(F.col("text")).alias("pairs"))
    return rows.agg(F.collect_list(F.struct("license", "pairs")).alias("templates"),
                    F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("all_pairs"))


def _whole_text() -> Column:
    """The licence text or header most like the file among those that it holds, with the part of it found."""
    def compare(known: Column) -> Column:
        found = F.transform("templates", lambda t: F.struct(
            F.size(F.array_intersect(t["pairs"], known)).alias("n"), F.size(t["pairs"]).alias("of"), t["license"].alias("license")))
        # The file's own length is the same for all, so this orders as the cosine does.
        return F.array_max(F.transform(F.filter(found, lambda x: x["n"] >= TEXT_FOUND * x["of"]), lambda x: F.struct(
            (x["n"] / F.sqrt(x["of"])).alias("rank"), (x["n"] / x["of"]).alias("similarity"), x["license"].alias("license"))))

    least = min(len(_words(text)) for _, text in HEADERS) // 2  # files with fewer known pairs hold no template
    known = F.array_intersect(_pairs(F.col("text")), "all_pairs")
    best = F.transform(F.filter(F.array(known), lambda k: F.size(k) >= least), compare)
    return F.get(F.transform(F.array_compact(best), lambda b: F.struct(
        b["similarity"].alias("similarity"), b["license"].alias("license"))), F.lit(0))


def scan_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """The licence of every file: its own, or the one of the nearest directory above it that has a licence file.

    Takes ``doc_id``, ``path`` (parts joined by ``/``) and ``text``; other columns are ignored, repeated rows each
    give a row.  A file's own licence is that of its first SPDX tag (without ``-only`` and ``-or-later``), of the licence
    text or header that it holds, or of the notice most like any of its lines, from a cosine of ``least``; equally like
    ones go by the later name.  Of several whole texts in a file the longest counts.  Several licence files in a
    directory count likewise.  Returns ``doc_id``, ``path``, ``license``, ``similarity`` and ``licensed_by`` (``header``, ``directory`` or null) and ``directory``,
    the one inherited from.  A file without text has no licence of its own, one without a path inherits none.
    """
    ensure_checkpoint_dir(files.sparkSession)
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(CUE))
    # Only texts that speak of licences, and hold no whole text or tag, are cut into lines.
    best = F.when(F.col("whole").isNull() & F.col("speaks"), F.array_max(F.transform(lines, lambda x: _similarities(x, notices))))
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), r"(-only|-or-later|\+)(?![\w.-])", "")
    tagged = F.when(tag != "", F.struct(F.lit(1.0).alias("similarity"), tag.alias("license")))
    speaking = files.select("doc_id", "path", "text").join(
        F.broadcast(_templates(files.sparkSession)), F.col("text").rlike(CUE), "left")
    whole = F.when(F.col("templates").isNotNull(), F.coalesce(tagged, _whole_text()))
    own = speaking.select("doc_id", "path", "text", F.col("templates").isNotNull().alias("speaks"), whole.alias("whole")).select(
        "doc_id", "path", "whole", best.alias("best")).select(
        "doc_id", "path", F.coalesce("whole", F.when(F.col("best.similarity") >= least, F.col("best"))).alias("own"),
        F.regexp_replace("path", r"/?[^/]*$", "").alias("dir")).checkpoint()
    licensed = (own.where(F.col("own").isNotNull() & F.col("path").rlike(LICENSE_FILE))
                .groupBy(F.col("dir").alias("above")).agg(F.max("own").alias("given")))
    parts = F.split("dir", "/")
    above = F.when(F.col("dir") == "", F.array(F.lit(""))).otherwise(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))))
    inherited = (own.where(F.col("dir").isNotNull()).select("dir").distinct().select("dir", F.explode(above).alias("above"))
                 .join(licensed, "above").groupBy("dir")
                 .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("from")))
    return own.join(inherited, "dir", "left").select(
        "doc_id", "path", F.coalesce("own.license", "from.given.license").alias("license"),
        F.coalesce("own.similarity", "from.given.similarity").alias("similarity"),
        F.when(F.col("own").isNotNull(), "header").when(F.col("from").isNotNull(), "directory").alias("licensed_by"),
        F.when(F.col("own").isNull(), F.col("from.above")).alias("directory"))
