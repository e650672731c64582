"""Finds license texts and notices in documents.

A document is cut into overlapping windows of words, half as long again as a template
and starting every half template, so each copy of the template lies in some window whole.
MinHash minima of a window's shingles, one per band, retrieve the templates that share
one; there are as many bands as it takes to miss a match once in 10,000. Then the share of the
template's shingles that the window holds is counted exactly. Version numbers must be right,
and where several templates match one place, the one with the most shingles there counts.

Everything is built-in columns. A document without any of the templates' telling words, or with
too few of their shingles, cannot match and is passed over before windows are cut.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.text import let

SHINGLE_WORDS = 5
CONTAINED = 0.8
MISSED = 1e-4

#: Shingles per part of a document in which matches are compared with each other.
PART = 256

#: The GNU licenses' usual notices; {0} is the name, {1} the version.
GNU_ONLY = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} version {1} as published by the Free Software Foundation."
GNU_LATER = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version."
GNU = (
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
)

BSD_2 = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
BSD_3 = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."

#: License notices as they are usually written, by SPDX id.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    *((f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License.")
      for version, scope in (("4.0", "International"), ("3.0", "Unported"))
      for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives" if version == "4.0" else "Attribution-NoDerivs"),
                         ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives" if version == "4.0" else "Attribution-NonCommercial-NoDerivs"))
      if (code, version) not in (("BY", "4.0"), ("BY-SA", "4.0"))),
    *((f"{code}-only", f"This work is licensed under the GNU {name}, version {version}.") for code, name, version in GNU if code != "GPL-3.0"),
    *((f"{code}-or-later", f"This work is licensed under the GNU {name}, version {version} or {later}.") for code, name, version in GNU for later in ("later", "any later version")),
    *((f"{code}-only", GNU_ONLY.format(name, version)) for code, name, version in GNU),
    *((f"{code}-or-later", GNU_LATER.format(name, version)) for code, name, version in GNU if code != "GPL-3.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_2 + BSD_3),
)


def license_templates(spark: SparkSession) -> DataFrame:
    """``license, template`` of the built-in notices."""
    return spark.createDataFrame(list(NOTICES), "license string, template string")


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of the ``n``-word shingles of a text in order."""
    return let(
        words_of(text),
        lambda w: F.when(F.size(w) < n, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))
        ),
    )


def telling_words(templates: list[list[str]], contained: float = CONTAINED, n: int = SHINGLE_WORDS) -> list[str]:
    """Few long words such that a text without any of them holds too few shingles of every template."""
    left = [[set(words[i : i + n]) for i in range(len(words) - n + 1)] for words in templates]
    needed = [math.ceil(contained * len(shingles)) for shingles in left]
    chosen: list[str] = []
    while any(len(shingles) >= least > 0 for shingles, least in zip(left, needed)):
        found = Counter(w for shingles, least in zip(left, needed) if len(shingles) >= least for s in shingles for w in s)
        chosen.append(max(found, key=lambda w: (min(len(w), 7), found[w], w)))
        left = [[s for s in shingles if chosen[-1] not in s] for shingles in left]
    return sorted(chosen)


def version_shingles(words: list[str], hashes: list[int], n: int = SHINGLE_WORDS) -> list[list[int]]:
    """For each number of a template, the hashes of the shingles that hold it whole, with the words beside it if they fit."""
    numbers = [i for i, w in enumerate(words) if w[-1].isdigit()]
    found = []
    for first in (i for i in numbers if i - 1 not in numbers):
        last = next(i for i in range(first, len(words)) if i + 1 not in numbers)
        for low, high in ((max(first - 1, 0), min(last + 1, len(words) - 1)), (first, last)):
            if holding := [h for i, h in enumerate(hashes) if i <= low and high < i + n]:
                found.append(holding)
                break
    return found


def bands_for(contained: float = CONTAINED) -> int:
    """Bands of one minimum each for which a window that matches shares none with probability MISSED at most.

    The window holds at most 1.5 times the template's shingles and one more, so its
    similarity is at least contained / (2.5 + 1 - contained) even for one shingle.
    """
    return math.ceil(math.log(MISSED) / math.log(1 - contained / (3.5 - contained)))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, contained: float = CONTAINED) -> DataFrame:
    """``doc_id, license, contained, first_word``: the licenses that each document holds.

    A license is found if a window holds ``contained`` or more of the shingles of
    one of its templates, the template's numbers among them, and no other template
    has more of its shingles in the same place; the best window is returned, the earliest on ties,
    with the number of its first word from 0. ``templates`` (license, template) is
    a short table that fits in memory; templates under five words are left out.
    Null and short texts hold none. Equal rows of ``docs`` give one result.
    """
    templates = license_templates(docs.sparkSession) if templates is None else templates
    rows = templates.select("license", words_of(F.col("template")).alias("w"), shingles(F.col("template")).alias("s")).orderBy("license", "s").collect()
    known = [(i, r["license"], sorted(set(r["s"])), version_shingles(r["w"], r["s"])) for i, r in enumerate(rows) if r["s"]]
    result = "doc_id {kind}, license string, contained double, first_word int".format(kind=docs.schema["doc_id"].dataType.simpleString())
    if not known:
        return docs.sparkSession.createDataFrame([], result)
    bands = bands_for(contained)
    table = docs.sparkSession.createDataFrame(known, "template int, license string, wanted array<bigint>, versions array<array<bigint>>").withColumn("n", F.size("wanted"))
    least = min(math.ceil(contained * len(s)) for _, _, s, _ in known)
    every_shingle = sorted({h for _, _, s, _ in known for h in s})
    anything = F.array(*map(F.lit, every_shingle))

    telling = "|".join(telling_words([r["w"] for r in rows], contained))
    # As a filter inside explode, the hashes are computed once, not for a filter and again for the result.
    enough = F.filter(F.array(shingles(F.col("text"))), lambda s: F.size(F.array_intersect(s, anything)) >= least)
    # Positions of shingles that some template has: only windows around them can match.
    marked = F.transform(
        enough, lambda s: F.struct(s.alias("s"), F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: F.get(s, i).isin(every_shingle)).alias("hits"))
    )
    hashed = docs.filter(F.lower("text").rlike(telling)).select("doc_id", F.explode(marked).alias("d")).select("doc_id", "d.*")
    lengths = sorted({len(s) for _, _, s, _ in known})
    steps = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.lit(max(1, n // 2)).alias("step")) for n in lengths]))
    windows = (
        hashed.withColumn("cut", steps)
        .withColumn("start", F.explode(_starts_near("hits", F.col("cut.n"), F.col("cut.step"), contained)))
        .select("doc_id", F.col("cut.n").alias("n"), "start", F.expr("slice(s, start + 1, cut.n + cut.step)").alias("window"))
        .filter(F.size(F.array_intersect("window", anything)) >= F.ceil(F.lit(contained) * F.col("n")))
    )

    def minima(values: str) -> Column:
        return F.explode(
            F.array(*[F.struct(F.lit(b).alias("band"), F.array_min(_rehashed(F.col(values), b)).alias("least")) for b in range(bands)])
        )

    retrieved = (
        windows.withColumn("m", minima("window"))
        .join(F.broadcast(table.withColumn("m", minima("wanted"))), ["n", "m"])
        .dropDuplicates(["doc_id", "template", "start"])
    )
    held = F.array_intersect("window", "wanted")
    places = F.transform("held", lambda h: F.array_position("window", h) + F.col("start"))
    matches = (
        retrieved.withColumn("held", held)
        .withColumn("contained", F.size("held") / F.col("n"))
        .filter((F.col("contained") >= contained) & F.forall("versions", lambda v: F.arrays_overlap(v, "window")))
        .withColumn("places", places)
        .select("doc_id", F.struct("license", "contained", "start", F.size("held").alias("held"), F.array_min("places").alias("low"), F.array_max("places").alias("high")).alias("match"))
    )
    first, last = (F.floor(F.col(f"match.{end}") / PART) for end in ("low", "high"))
    parts = matches.withColumn("part", F.explode(F.sequence(first, last))).groupBy("doc_id", "part").agg(F.collect_set("match").alias("all"))

    def middle(m: Column) -> Column:
        return F.floor((m["low"] + m["high"]) / 2)

    def beaten(m: Column) -> Column:
        return F.exists("all", lambda o: (o["license"] != m["license"]) & (o["held"] > m["held"]) & middle(m).between(o["low"], o["high"]))

    left = F.filter("all", lambda m: (F.floor(middle(m) / PART) == F.col("part")) & ~beaten(m))
    found = parts.select("doc_id", F.explode(left).alias("m")).select("doc_id", "m.*")
    best = F.max(F.struct("contained", (-F.col("start")).alias("back")))
    return found.groupBy("doc_id", "license").agg(best.alias("b")).select("doc_id", "license", "b.contained", (-F.col("b.back")).alias("first_word"))


def _starts_near(hits: str, n: Column, step: Column, contained: float) -> Column:
    """Starts of the windows (``n + step`` shingles from each multiple of ``step``) that hold enough of the positions ``hits``."""

    def holding(i: Column) -> Column:
        first = F.greatest(F.lit(0), F.floor((i - n) / step)).cast("int")
        return F.transform(F.sequence(first, F.floor(i / step).cast("int")), lambda k: k * step)

    starts = F.array_distinct(F.flatten(F.transform(hits, holding)))
    return F.filter(starts, lambda start: F.size(F.filter(hits, lambda i: i.between(start, start + n + step - 1))) >= F.ceil(F.lit(contained) * n))


def _rehashed(values: Column, band: int) -> Column:
    return F.transform(values, lambda h: F.xxhash64(h, F.lit(band)))
