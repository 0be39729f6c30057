"""Licence notices in texts: MinHash bands over text windows retrieve templates, shared shingles confirm them.

Templates and texts become shingles of five words.  Windows overlap so far that any run as long as a
template lies whole inside one; a window and a template that share most of the template then agree in one of 24
bands with a probability over 0.999.  A retrieved template counts as present if the window
contains at least 0.8 of its distinct shingles.  Everything runs on Spark's own expressions.

Templates are the notices below, short phrases made from the names of each licence, and its SPDX tags.
Phrases have at most eight words, so at most four shingles: all must be there, the version's number too.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 24

#: Notices by licence, as their publishers word them or as projects commonly cite them.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"),"
        " to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
        " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "GPL-3.0": [
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "LGPL-3.0": [
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-2.1": [
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ],
    "AGPL-3.0": [
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0",
        "CC0 1.0 Universal Public Domain Dedication",
        "has waived all copyright and related or neighboring rights to",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Zlib": ["In no event will the authors be held liable for any damages arising from the use of this software"],
}
for terms, words in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for version, scope in {"4.0": "International", "3.0": "Unported"}.items():
        NOTICES[f"CC-{terms}-{version}"] = [f"Licensed under CC {terms} {version}", f"licensed under a Creative Commons {words} {version} {scope} License"]

#: The titles that licence texts open with, where no notice above is part of the text.
TITLES = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
}

#: What authors call a licence after words such as "licensed under".
NAMES = {
    "Apache-2.0": ["the Apache License 2.0", "the Apache License, Version 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "MIT": ["the MIT License", "an MIT License", "MIT License"],
    "BSD": ["the BSD License", "a BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, Version 2.0", "the MPL 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["the Boost Software License 1.0", "the Boost Software License, Version 1.0"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
}
for short, long, versions in [("GPL", "General", ["2.0", "3.0"]), ("LGPL", "Lesser General", ["2.1", "3.0"]), ("AGPL", "Affero General", ["3.0"])]:
    for version in versions:
        number = version.removesuffix(".0")
        NAMES[f"{short}-{version}"] = [f"the GNU {long} Public License version {number}", f"the GNU {long} Public License v{number}", f"the {short} v{number}",
                                       f"the {short}v{number}", f"the GNU {short} v{number}", f"the GNU {short}v{number}", f"the {short} version {number}"]
for name in [name for name in NOTICES if name.startswith("CC-")]:
    terms, version = name[3:-4], name[-3:]
    NAMES[name] = [f"CC {terms} {version}", f"a CC {terms} {version}", f"the CC {terms} {version}"]

LEADS = ["licensed under", "released under", "available under", "distributed under", "provided under", "published under", "under the terms of"]

#: The tag's identifier where it differs from the licence's name above.
TAGS = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"]}
#: A tag line is read as this sentence, which makes even the shortest identifier part of a whole shingle.
TAG, TAG_SENTENCE = "(?i)SPDX-License-Identifier:", " this file has the SPDX license identifier "


def phrases() -> dict[str, list[str]]:
    """The notices, titles, named mentions and SPDX tags of every known licence."""
    words = lambda text: re.findall("[a-z0-9]+", text.lower())
    made = {}
    for name, notices in NOTICES.items():
        short = [words(title)[:8] for title in TITLES.get(name, [])]
        short += [words(f"the SPDX license identifier {tag}")[-8:] for tag in TAGS.get(name, [name])]
        for mention in (words(f"{lead} {called}")[-8:] for called in NAMES[name] for lead in LEADS):
            short += [mention] if len(mention) >= SHINGLE else [[verb, *mention] for verb in ("is", "are")]
        made[name] = notices + sorted({" ".join(phrase) for phrase in short})
    return made


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def shingles(text: Column) -> Column:
    """A hash of every five ASCII words in a row, case and punctuation aside; fewer words give none."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return bind(hashes, lambda h: F.when(F.size(h) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(h) - SHINGLE), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(SHINGLE)])))
        .otherwise(F.array().cast("array<bigint>")))


def bands(window: Column) -> Column:
    """The window's smallest hash under each of the band functions, numbered."""
    return F.array(*[F.struct(F.lit(band).alias("band"), F.array_min(F.transform(window, lambda h: F.xxhash64(h, F.lit(band)))).alias("least"))
                     for band in range(BANDS)])


def templates(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """``template``, ``license``, its distinct shingles in ``wanted`` and its ``width``, their number rounded up to a power of two."""
    rows = [(number, name, text) for number, (name, text) in enumerate((name, text) for name, texts in notices.items() for text in texts)]
    made = spark.createDataFrame(rows, "template int, license string, text string").select("template", "license", F.array_distinct(shingles(F.col("text"))).alias("wanted"))
    return made.where(F.size("wanted") > 0).withColumn("width", F.pow(F.lit(2), F.ceil(F.log2(F.size("wanted")))).cast("int"))


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, share: float = 0.8) -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``license``, ``containment`` and ``first_word`` of the best window.

    Null and short texts hold no licence.  Texts without any shingle of a template cannot contain one
    and are set aside before their windows are made; so are such windows.  ``notices`` must be a small, fixed collection.
    """
    known = templates(docs.sparkSession, notices or phrases()).collect()
    made = docs.sparkSession.createDataFrame(known, "template int, license string, wanted array<bigint>, width int")
    every = F.array(*[F.lit(h) for h in sorted({h for row in known for h in row["wanted"]})])
    texts = docs.select("doc_id", shingles(F.regexp_replace("text", TAG, TAG_SENTENCE)).alias("shingles")).where(F.arrays_overlap("shingles", every))
    widths = F.explode(F.array(*[F.lit(width) for width in sorted({row["width"] for row in known})])).alias("width")
    step = F.greatest(F.lit(1), F.floor(F.col("width") / 2)).cast("int")
    starts = F.explode(F.sequence(F.lit(0), F.size("shingles") - 1, step)).alias("start")
    windows = (texts.select("doc_id", "shingles", widths).select("doc_id", "shingles", "width", starts)
               .select("doc_id", "width", "start", F.slice("shingles", F.col("start") + 1, F.col("width") + step - 1).alias("window"))
               .where(F.arrays_overlap("window", every)))
    marked = made.select("template", "license", "wanted", "width", F.explode(bands(F.col("wanted"))).alias("b")).select("*", "b.*").drop("b")
    met = (windows.select("*", F.explode(bands(F.col("window"))).alias("b")).select("doc_id", "width", "start", "window", "b.*")
           .join(F.broadcast(marked), ["width", "band", "least"]))
    full = F.size(F.array_intersect("window", "wanted")) / F.size("wanted")
    places = F.filter(F.sequence(F.lit(0), F.size("window") - 1), lambda i: F.array_contains("wanted", F.get("window", i)))
    found = (met.select("doc_id", "license", "template", "start", "window", "wanted", full.alias("containment")).where(F.col("containment") >= share)
             .dropDuplicates(["doc_id", "template", "start"])
             .select("doc_id", "license", "start", "containment", F.array_intersect("window", "wanted").alias("shared"),
                     F.transform(places, lambda i: i + F.col("start")).alias("places")))
    # Notices of two versions share most words: a match counts only if a fuller one at its place leaves some of its shingles unexplained.
    there = found.groupBy("doc_id").agg(F.collect_list(F.struct("license", "start", "containment", "shared", "places")).alias("all"))
    beaten = lambda m: lambda o: ((o["containment"] > m["containment"]) & F.arrays_overlap(o["places"], m["places"])
                                  & (F.size(F.array_except(m["shared"], o["shared"])) == 0))
    best = there.select("doc_id", F.inline(F.filter("all", lambda m: ~F.exists("all", beaten(m)))))
    return (best.groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.max_by("start", F.struct("containment", -F.col("start"))).alias("first_word")))
