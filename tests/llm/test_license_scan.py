"""Licences stated in texts, and what files inherit from the directories above them."""

import math
import re
from collections import Counter

from labelgauge.llm import license_scan
from labelgauge.llm.license_scan import SIMILARITY, TEMPLATES, scan_licenses

FILES = {
    "LICENSE": "Released under the MIT License.",
    "a.txt": "No word about it.",
    "lib/x/deep/b.txt": None,
    "lib/LICENSE.txt": "Some words first.\nThis work is licensed under the GNU General Public License, version 3.\nMore.",
    "lib/x/c.txt": "",
    "lib/x/own.txt": "many words " * 5000 + "\nLicensed under CC BY-NC 4.0.",
    "library/d.txt": "A driver's license is not meant, nor is any license to speak at length here.",
    "lib/y/COPYING": "nothing of the kind",
    "lib/y/e.txt": "Words. Licensed under the Apache License, Version 2.0; see there.",
}
EXPECTED = {
    "LICENSE": ("MIT", None),
    "a.txt": ("MIT", ""),
    "lib/x/deep/b.txt": ("GPL-3.0", "lib"),
    "lib/LICENSE.txt": ("GPL-3.0", None),
    "lib/x/c.txt": ("GPL-3.0", "lib"),
    "lib/x/own.txt": ("CC-BY-NC-4.0", None),
    "library/d.txt": ("MIT", ""),
    "lib/y/COPYING": ("GPL-3.0", "lib"),
    "lib/y/e.txt": ("Apache-2.0", None),
}


def test_own_and_inherited_licences(spark):
    rows = [(p, t, "x", 1.0) for p, t in FILES.items()] + [(None, "Released under the MIT License.", "x", 1.0)]
    rows.append(("a.txt", "No word about it.", "x", 1.0))
    files = spark.createDataFrame(rows, "path string, text string, license string, score double")
    got = scan_licenses(files).collect()
    assert len(got) == len(FILES)
    assert {r.path: (r.license, r.inherited_from) for r in got} == EXPECTED
    assert scan_licenses(files.limit(0)).collect() == []


def test_scores_match_a_plain_cosine(spark):
    terms = lambda text: Counter(re.findall(license_scan._TERM, text.lower()))
    every = [terms(t) for _, t in TEMPLATES]
    idf = lambda t: math.log((len(every) + 1) / max(1, sum(t in e for e in every)))
    dot = lambda a, b: sum(n * b[t] * idf(t) ** 2 for t, n in a.items())
    said = [t for _, t in TEMPLATES] + [f"{t} and of another license license" for _, t in TEMPLATES]
    parts = lambda t: {p for end in license_scan.PART_ENDS for p in re.split(end, t)}
    speaks = lambda p: re.search(license_scan._SPEAKS_OF_ONE, p)
    files = spark.createDataFrame(list(enumerate(said)), "row long, text string")
    got = {r.row: (r.license, r.score) for r in license_scan.own_licenses(files).collect()}
    for i, text in enumerate(said):
        score, name = min(
            (-round(dot(own, e) / math.sqrt(dot(own, own) * dot(e, e)), 9), n)
            for own in map(terms, filter(speaks, parts(text)))
            for e, (n, _) in zip(every, TEMPLATES)
        )
        assert got.get(i, (None, 0))[0] == (name if -score >= SIMILARITY else None)
        assert i not in got or abs(got[i][1] + score) < 1e-6


GPL_HEADER = """# Copyright (C) 2020 The authors
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
import os
"""
TITLE = """                    GNU GENERAL PUBLIC LICENSE
                       Version {}

 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""
STATED = {
    "// SPDX-License-Identifier: MIT\nint main() {}": "MIT",
    "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
    "# SPDX-License-Identifier: Apache-2.0\n\nimport os": "Apache-2.0",
    "# SPDX-License-Identifier: Other-1.1": None,
    GPL_HEADER.format(3): "GPL-3.0",
    GPL_HEADER.format(2): "GPL-2.0",
    GPL_HEADER.format("2.1").replace("GNU", "GNU Lesser"): "LGPL-2.1",
    GPL_HEADER.format(3).replace("GNU", "GNU Lesser"): "LGPL-3.0",
    GPL_HEADER.format("2.1").replace("GNU", "GNU Lesser").replace("program", "library"): "LGPL-2.1",
    GPL_HEADER.format(3).replace("GNU", "GNU Affero"): "AGPL-3.0",
    TITLE.format("2, June 1991"): "GPL-2.0",
    TITLE.format("3, 29 June 2007"): "GPL-3.0",
    "It mentions the GNU General Public License in passing.": None,
}


def test_headers_titles_and_identifiers(spark):
    files = spark.createDataFrame(list(enumerate(STATED)), "row long, text string")
    got = {r.row: r.license for r in license_scan.own_licenses(files).collect()}
    assert [got.get(i) for i in range(len(STATED))] == list(STATED.values())
