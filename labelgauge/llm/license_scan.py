"""Licences of files: from their own statements, else from the nearest directory that has one.

Every block of a text (lines up to an empty one), line and sentence that speaks
of a licence is compared with the templates by the cosine of sparse TF-IDF
vectors: headers, titles and grants of licence texts, identifier lines and short
statements.  The best match at or above ``SIMILARITY`` is the file's own licence.  Licence files (LICENSE, COPYING and
the like) pass theirs on to all files below their directory that have none; the
nearest such directory counts.  Inheritance is worked out per directory, so a
root that holds every file is joined once for each directory and not for each file.

Everything is DataFrame code; only the terms of the templates are broadcast.
Defined results: a NULL or empty text has no licence of its own; a file without
a path inherits none; rows that repeat a path share its best match; of equal
matches the first name in order wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgauge.plans.lineage import saved

SIMILARITY = 0.6

#: Wordings by which files state their licence: short statements, identifier
#: lines, the standard headers of source files, titles and grants of licence texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "SPDX-License-Identifier: CC-BY-4.0"),
    ("CC-BY-NC-4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    ("CC-BY-SA-4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0-only"),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0-only"),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)

_SPEAKS_OF_ONE = r"(?i)licen[sc]e|permission|redistribut|public domain|mozilla public"
_SENTENCE_END = r"\n|(?<=[.;:])[\x20\x09-\x0D]"
#: A line that holds nothing but comment marks ends a block.
_BLOCK_END = r"\n[\x20\x09-\x0D#*/;-]*\n"
#: What is compared: blocks, lines and sentences.
PART_ENDS = (_BLOCK_END, r"\n", _SENTENCE_END)
_TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
_LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-][a-z0-9.-]*)?$"


def template_terms() -> tuple[list[tuple[str, int, str, float, float]], float]:
    """Rows of term, template number, licence, idf and unit weight; and the idf of any other term."""
    counts = [Counter(re.findall(_TERM, text.lower())) for _, text in TEMPLATES]
    found = defaultdict(int)
    for terms in counts:
        for term in terms:
            found[term] += 1
    idf = {term: math.log((len(TEMPLATES) + 1) / n) for term, n in found.items()}
    rows = []
    for number, ((name, _), terms) in enumerate(zip(TEMPLATES, counts)):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items()))
        rows += [(t, number, name, idf[t], n * idf[t] / norm) for t, n in terms.items()]
    return rows, math.log(len(TEMPLATES) + 1)


def _best(score: str, name: str) -> Column:
    """Of the rows of a group, the highest score, then the first name."""
    return F.min(F.struct((-F.col(score)).alias("minus"), F.col(name).alias("license")))


def own_licenses(files: DataFrame) -> DataFrame:
    """``row``, ``license`` and ``score`` of the rows whose text states a licence; needs ``row``, ``text``."""
    spark = files.sparkSession
    rows, other = template_terms()
    templates = spark.createDataFrame(rows, "term string, template int, name string, idf double, weight double")
    parts = [F.filter(F.split("text", end), lambda x: x.rlike(_SPEAKS_OF_ONE)) for end in PART_ENDS]
    parts = F.array_distinct(F.concat(*parts))
    said = files.filter(F.col("text").rlike(_SPEAKS_OF_ONE)).select("row", F.posexplode(parts).alias("at", "said"))
    terms = said.select("row", "at", F.explode(F.regexp_extract_all(F.lower("said"), F.lit(f"({_TERM})"))).alias("term"))
    terms = terms.groupBy("row", "at", "term").agg(F.count("*").alias("n"))

    idf = templates.select("term", "idf").distinct()
    weighted = terms.join(F.broadcast(idf), "term", "left")
    weighted = weighted.withColumn("own", F.col("n") * F.coalesce("idf", F.lit(other)))
    norms = weighted.groupBy("row", "at").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("norm"))
    products = (
        weighted.join(F.broadcast(templates.select("term", "template", "name", "weight")), "term")
        .groupBy("row", "at", "template", "name")
        .agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
    )
    scored = products.join(norms, ["row", "at"]).withColumn("score", F.round(F.col("product") / F.col("norm"), 9))
    best = scored.filter(F.col("score") >= SIMILARITY).groupBy("row").agg(_best("score", "name").alias("best"))
    return best.select("row", "best.license", (-F.col("best.minus")).alias("score"))


def _directory(path: str) -> Column:
    """The path up to its last slash; the empty string at the root."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``score`` and ``inherited_from`` (a directory, or NULL) of every path.

    ``files`` has ``path`` and ``text``.  ``license`` is NULL where neither the
    file nor a directory above it has one.
    """
    named = files.select("path", F.coalesce("text", F.lit("")).alias("text")).filter("path IS NOT NULL")
    own = saved(own_licenses(named.withColumnRenamed("path", "row")), "stated-licences").withColumnRenamed("row", "path")
    is_licence_file = F.element_at(F.split("path", "/"), -1).rlike(_LICENCE_FILE)
    licensed = (
        own.filter(is_licence_file)
        .groupBy(_directory("path").alias("above"))
        .agg(_best("score", "license").alias("best"))
    )

    paths = named.select("path").distinct().withColumn("directory", _directory("path"))
    steps = F.split("directory", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/")
    )
    nearest = (
        paths.select("directory").distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "best.license"), F.length("above")).alias("nearest"))
    )
    none = F.col("license").isNull()
    return (
        paths.join(own, "path", "left")
        .join(nearest, "directory", "left")
        .select(
            "path",
            F.coalesce("license", "nearest.license").alias("license"),
            "score",
            F.when(none, F.col("nearest.above")).alias("inherited_from"),
        )
    )
