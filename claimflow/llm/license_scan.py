"""Find licence notices inside documents.

Documents are cut into overlapping windows a little longer than each template. A window and a
template that have the same MinHash value in any of ``BANDS`` bands are compared: the share of
the template's word shingles that the window holds decides. Licences of one family share most of
their words, so the window must also hold the template's version and name, and of several licences
that match one place the longest match counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import broadcast_if_small
from claimflow.sources.tables import read_table

_GRANT = "you can redistribute it and/or modify it under the terms of the"
_GNU = [
    ("GPL-1.0", "program", "General", "1"), ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
    ("LGPL-2.0", "library", "Library General", "2"), ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
    ("AGPL-3.0", "program", "Affero General", "3"),
]
_CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_NAMES = [
    ("0BSD", "BSD Zero Clause License"), ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Artistic-2.0", "Artistic License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"), ("EPL-2.0", "Eclipse Public License 2.0"), ("EUPL-1.2", "European Union Public Licence 1.2"),
    ("ISC", "ISC License"), ("MIT", "MIT License"), ("MPL-1.1", "Mozilla Public License 1.1"), ("MPL-2.0", "Mozilla Public License 2.0"), ("Zlib", "zlib License"),
    *((spdx, f"GNU {name} Public License{form}{version}") for spdx, _, name, version in _GNU for form in (", version ", " v")),
]
# Without the numbers or bullets of its list, which differ from copy to copy.
_BSD_2 = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_AD = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the copyright holder."
_BSD_NAME = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_MIT_RIGHTS = "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_END = "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"

# Notices by SPDX identifier, as authors are asked to place them. Licences that begin alike are
# listed up to where they differ, so that the right one has the longest match.
NOTICES = [
    *((spdx, f"{verb} under the {name}") for spdx, name in _NAMES for verb in ("Licensed", "Released")),
    *((spdx, f"This work is licensed under the GNU {name} Public License, version {version}") for spdx, _, name, version in _GNU),
    *((spdx, f"This {kind} is free software: {_GRANT} GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License") for spdx, kind, name, version in _GNU),
    *((spdx, f"{_GRANT} GNU {name} Public License version {version} as published by the Free Software Foundation") for spdx, _, name, version in _GNU),
    *((f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}") for terms in _CC_TERMS for version in _CC_VERSIONS),
    *((f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License") for terms, name in _CC_TERMS.items() for version, scope in _CC_VERSIONS.items()),
    ("0BSD", f"{_ISC}. {_ISC_END}"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("BSD-2-Clause", f"{_BSD_2} {_BSD_END}"),
    # All BSD licences begin like this; where no more follows, only the family is known.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", f"{_BSD_2} {_BSD_NAME} {_BSD_END}"),
    ("BSD-4-Clause", f"{_BSD_2} {_BSD_AD} {_BSD_NAME} {_BSD_END}"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "This work is licensed under a Creative Commons Zero 1.0 Universal License"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_END}"),
    ("MIT", _MIT),
    ("MIT", f"{_MIT} {_MIT_RIGHTS}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("MIT-0", f"{_MIT} {_MIT_RIGHTS}. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("WTFPL", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
]
# Words that tell licences of one family apart: numbers with the word before them, and what
# stands between GNU and General.
TELLING = "gnu (?:\\w+ )?general|\\w+ \\w*\\d\\w*(?: \\d+)*"
SHINGLE_WORDS = 5
# A window that holds 80 % of a template has at least 0.38 of the joint shingles in common with
# it. All of 32 values then differ less than once in 4 million.
BANDS = 32


def _once(column: Column) -> Column:
    """``column`` as rows of an explode, which Spark doesn't merge into what is built on it; a
    lambda that uses it would else work it out anew for each element."""
    return F.explode(F.array(column))


def _with_shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles`` for text: hashes of all runs of five words, or of all words
    where there are fewer. Texts without words are left out."""
    words = F.filter(F.split(F.lower("text"), "[\\x00-/:-@\\[-`{-\\x7F]+"), lambda w: w != "")
    hashes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - SHINGLE_WORDS + 1)),
        lambda i: F.xxhash64(F.array_join(F.slice("words", i, SHINGLE_WORDS), " ")),
    )
    return texts.withColumn("words", _once(words)).where(F.size("words") > 0).withColumn("shingles", _once(hashes)).drop("text")


def _band_value(shingles: Column, band: int) -> Column:
    """The shingle that comes first in the band's own order, a MinHash sample."""
    return F.array_min(F.transform(shingles, lambda x: F.struct(F.xxhash64(x, F.lit(band)).alias("rank"), x.alias("shingle")))).shingle


def _window_lengths(lengths: set[int]) -> dict[int, int]:
    """For each template length the length its windows are made for, at most a quarter more."""
    made = {}
    for n in sorted(lengths, reverse=True):
        last = min(made.values(), default=0)
        made[n] = last if 4 * last <= 5 * n and last else n
    return made


def _longest_matches(found: DataFrame) -> DataFrame:
    """``found`` without matches whose middle lies in a longer match of another licence."""
    longest = F.max(F.struct("n_matched", "license")).over(Window.partitionBy("doc_id", "place"))
    places = found.withColumn("place", F.explode(F.expr("sequence(begin, begin + length - 1)"))).withColumn("longest", longest)
    return places.where("place = begin + length div 2 AND (n_matched = longest.n_matched OR license = longest.license)")


def license_notices(docs: DataFrame, notices: DataFrame, containment: float = 0.8) -> DataFrame:
    """Notices that documents hold.

    ``docs`` has ``doc_id`` and ``text``; ``notices`` has ``license`` and ``text`` and is a short
    list. Other columns are ignored. Returns ``doc_id``, ``license``, ``containment`` (largest
    share of a notice's shingles that a window holds) and ``first_word`` (where that window
    begins, from 0) for each licence found. Texts that are null or have no words hold none.

    A window can share a value with a notice only if it holds one of the shingles that the
    notices' values stand for. Documents and windows without any are left out before hashing.
    """
    templates = _with_shingles(notices.select("license", "text")).withColumn("shingles", _once(F.array_distinct("shingles")))
    templates = templates.withColumn("values", F.array(*(_band_value(F.col("shingles"), band) for band in range(BANDS))))
    telling = F.array_distinct(F.regexp_extract_all(F.array_join("words", " "), F.lit(TELLING), F.lit(0)))
    listed = templates.select("license", "shingles", "values", telling.alias("telling")).collect()
    if not listed:
        return docs.sparkSession.createDataFrame([], "doc_id long, license string, containment double, first_word int")
    lengths = _window_lengths({len(row["shingles"]) for row in listed})
    templates = docs.sparkSession.createDataFrame(
        [(k, lengths[len(row["shingles"])], *row) for k, row in enumerate(listed)],
        "notice int, window_length int, license string, template array<long>, values array<long>, telling array<string>",
    )
    by_length = {n: sorted({v for row in listed if lengths[len(row["shingles"])] == n for v in row["values"]}) for n in set(lengths.values())}
    values = F.array(*(F.lit(v) for v in sorted({v for found in by_length.values() for v in found})))
    kinds = F.array(*(F.struct(F.lit(n).alias("length"), F.array(*(F.lit(v) for v in found)).alias("values")) for n, found in by_length.items()))

    hashed = _with_shingles(docs.select("doc_id", "text")).where(F.arrays_overlap("shingles", values))
    kind = F.explode(F.filter(kinds, lambda kind: F.arrays_overlap(F.col("shingles"), kind["values"])))
    sized = hashed.select("doc_id", "words", "shingles", kind.alias("kind")).select("doc_id", "words", "shingles", "kind.*")
    stride = F.greatest(F.lit(1), F.floor(F.col("length") / 2)).cast("int")
    held = lambda i: F.slice("shingles", i + 1, F.col("length") + stride)
    starts = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1, stride), lambda i: F.arrays_overlap(held(i), F.col("values")))
    windows = sized.select("doc_id", "length", F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("first_word"), held(i).alias("shingles"),
        F.array_join(F.slice("words", i + 1, F.col("length") + stride + SHINGLE_WORDS - 1), " ").alias("passage"),
    ))).alias("window")).select("doc_id", "length", "window.*")
    banded = windows.withColumn("value", F.explode(F.array(*(F.struct(F.lit(band).alias("band"), _band_value(F.col("shingles"), band).alias("value")) for band in range(BANDS)))))
    keys = templates.select("notice", F.col("window_length").alias("length"), F.posexplode("values").alias("band", "value"))
    met = banded.select("doc_id", "length", "first_word", "shingles", "passage", "value.*").join(broadcast_if_small(keys), ["length", "band", "value"])
    pairs = met.groupBy("doc_id", "first_word", "notice").agg(F.first("shingles").alias("shingles"), F.first("passage").alias("passage"))
    pairs = pairs.join(broadcast_if_small(templates.drop("values", "window_length")), "notice")
    n_matched = F.size(F.array_intersect("shingles", "template"))
    told = F.forall("telling", lambda words: F.contains(F.concat(F.lit(" "), "passage", F.lit(" ")), F.concat(F.lit(" "), words, F.lit(" "))))
    found = pairs.withColumn("n_matched", n_matched).withColumn("containment", F.col("n_matched") / F.size("template")).where((F.col("containment") >= containment) & told)
    # Where the notice begins, by most of its first shingles: some may also stand elsewhere in the
    # window, and later ones shift with every word that a copy has more or less.
    shifts = F.array_sort(F.expr("slice(transform(filter(transform(template, (x, k) -> struct(array_position(shingles, x) AS at, k AS k)), s -> s.at > 0), s -> int(s.at - 1 - s.k)), 1, 9)"))
    begin = F.col("first_word") + F.element_at(shifts, F.floor(F.size(shifts) / 2).cast("int") + 1)
    found = found.select("doc_id", "license", "first_word", "containment", "n_matched", begin.alias("begin"), F.size("template").alias("length"))
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("back")))
    return _longest_matches(found).groupBy("doc_id", "license").agg(best.alias("best")).select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("first_word"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return license_notices(read_table(spark, base, "documents"), spark.createDataFrame(NOTICES, "license string, text string"))
