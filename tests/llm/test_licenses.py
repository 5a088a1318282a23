"""Licence scan: own notices, inheritance and odd rows."""

import re
import textwrap
from pathlib import Path

import pyspark

from shardfit.llm import licenses
from shardfit.llm.licenses import scan_licenses

SCHEMA = "doc_id long, path string, text string, license string"


def test_headers_and_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", "Text.\nReleased under the MIT License.\n", "x"), (2, "a/b/COPYING.txt", "Licensed under CC BY-NC 4.0.", "x"),
        (3, "a/b/c/f.txt", "no notice", "x"), (4, "a/f.txt", None, "x"), (5, "ab/f.txt", "plain", "x"),
        (6, "a/b/g.txt", "This work is licensed under the GNU General Public License, version 3.\nmore", "x"),
        (7, None, "", "x"), (None, "f.txt", "The license plate was read " + "word " * 5000, "x"), (4, "a/f.txt", None, "x"),
        (8, "a/b/c/d/f", "Licensed under the Apache License, Version 2.0.", None)]
    got = sorted(((r.doc_id or 0, r.license, r.licensed_by, r.directory)
                  for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted([
        (1, "MIT", "header", None), (2, "CC-BY-NC-4.0", "header", None), (3, "CC-BY-NC-4.0", "directory", "a/b"),
        (4, "MIT", "directory", "a"), (4, "MIT", "directory", "a"), (5, None, None, None), (6, "GPL-3.0", "header", None),
        (7, None, None, None), (0, None, None, None), (8, "Apache-2.0", "header", None)], key=str)


def test_root_license_covers_the_tree_and_empty_table(spark):
    rows = [(1, "LICENSE", "Released under the MIT License.", None), (2, "x/y/z", "text", None), (3, "z", "text", None)]
    assert {r.license for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()} == {"MIT"}
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_real_texts_headers_and_tags(spark):
    texts = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.")
    comment = lambda text: "".join(f" * {x}\n" for x in textwrap.wrap(text, 50))
    shipped = Path(pyspark.__file__).parent / "licenses"
    cases = [(name, f"Copyright 2020 Some Author\n\n{comment(text)}") for name, text in texts.items()] + [
        ("GPL-3.0", comment(gnu)), ("GPL-2.0", comment(gnu.replace("version 3", "version 2"))),
        ("AGPL-3.0", comment(gnu.replace("GNU General", "GNU Affero General"))), ("MIT", "// SPDX-License-Identifier: MIT\nx = 1"),
        ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"), ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        ("MIT OR Apache-2.0", "<!-- SPDX-License-Identifier: MIT OR Apache-2.0 -->"),
        ("CC0-1.0", (shipped / "LICENSE-CC0.txt").read_text()), ("MIT", (shipped / "LICENSE-mustache.txt").read_text()),
        ("BSD-3-Clause", (shipped / "LICENSE-py4j.txt").read_text()), (None, "A license to " + re.sub(r"\W+", " ", "print money. " * 500))]
    rows = [(i, f"{i}/LICENSE", text, None) for i, (_, text) in enumerate(cases)] + [(1000, "0/src/a.c", "int a;", None)]
    got = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(len(cases))] == [name for name, _ in cases] and got[1000] == cases[0][0]
