"""Licence notices in documents, by likeness to known notices.

A text is normalised to lower-case words.  Its lines, sentences and paragraphs, and
every stretch as long as a notice template that starts with a word pair of it, are
compared to the templates by the Dice coefficient of their word bigrams, so notices
are found wherever they stand.  Numbers tell versions apart: a passage has to hold
those of the template.  Of overlapping matches the best one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.batches import load

#: Least Dice coefficient of a match.
THRESHOLD = 0.8
#: Titles of the GNU licences, with their versions.
GNU = {
    "GPL": ("General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}
#: Short notices and opening paragraphs of common licences, by SPDX identifier.  Siblings stand side by side, so that the best match tells them apart.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache-2.0 license."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    *((f"{name}-{v}", notice.format(title=title, v=v.removesuffix(".0"))) for name, (title, versions) in GNU.items() for v in versions for notice in (
        "This work is licensed under the GNU {title}, version {v}.",
        "Licensed under the GNU {title}, version {v}.",
        "Licensed under the GNU {title} v{v}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
    )),
    *((f"CC-{kind}-{v}", f"Licensed under CC {kind} {v}.") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("2.0", "2.5", "3.0", "4.0")),
]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in NOTICES)]
#: Titles and labels, which count only when they are a whole line or sentence.
NOTICES += [("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License 2.0"), ("MIT", "License: MIT"),
            *((f"{name}-{v}", f"License: {name}v{v.removesuffix('.0')}") for name, (_, versions) in GNU.items() for v in versions)]
#: Licences whose notice also holds the notice of another.
HOLDS = {"BSD-3-Clause": "BSD-2-Clause"}
#: Word pairs of the shortest notice that is looked for within other text.
INSIDE = 3
#: What ends a line, a sentence and a paragraph, in the marks that ``marked`` leaves on a passage's last word.
ENDS = ["\n", "\x01|\n\n", "\n\n"]


def marked(text: Column) -> Column:
    """Lower-case words between single spaces; a word keeps the line ends after it, and ``\\x01`` for the end of a sentence."""
    text = F.regexp_replace(F.translate(F.lower(text), "\x01", " "), r"[.!?:]+(?=\s|$)", "\x01")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n\x01]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, r" +(?=[\n\x01])", ""), r"(?<=[\n\x01])(?=[\p{L}\p{N}])", " ")
    return F.regexp_replace(text, r"^[ \n\x01]+| +$", "")


def pairs_of(notice: str) -> list[str]:
    """Neighbouring words of a template, computed once where the plan is built."""
    words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def numbered(pairs: list[str]) -> list[str]:
    """The pairs that end in a number: they name the version."""
    return [p for p in pairs if any(c.isdigit() for c in p.split()[1])]


def anchors(pairs: list[str], close: float) -> list[str]:
    """Pairs of which every match holds one: a version, or more of the longest pairs than a match may lack."""
    own = sorted(dict.fromkeys(pairs), key=lambda p: (-len(p), p))
    return numbered(own)[:1] or own[: int(len(own) * (1 - close) + 1e-9) + 1]


def licence_scan(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``key, licences, score, passages``.

    ``licences`` are the identifiers found, sorted; ``score`` is the best Dice
    coefficient (0 without a match) and ``passages`` the number of separate notices.
    Null and empty texts match nothing.  Repeated rows each have their own, and an empty table gives an empty result.
    """
    known = [(name, p) for name, notice in notices if (p := pairs_of(notice))]
    table = F.array(*[F.struct(
        F.lit(name).alias("name"), F.lit(list(dict.fromkeys(p))).alias("pairs"), F.lit(len(set(p))).alias("n"), F.lit(len(p)).alias("long"),
        (F.lit(v) if (v := numbered(p)) else F.array().cast("array<string>")).alias("version")) for name, p in known])
    close = threshold / (2 - threshold)
    least, most = min(len(set(p)) for _, p in known) * close, max(len(set(p)) for _, p in known) / close

    def match(start: Column, long: Column, own: Column, t: Column) -> Column:
        """Likeness of a passage of ``long`` pairs to a template; the best and longest sort first."""
        score = F.when(F.size(F.array_except(t["version"], own)) == 0, F.size(F.array_intersect(own, t["pairs"])) * 2.0 / (F.size(own) + t["n"])).otherwise(0.0)
        return F.struct((-score).alias("rank"), (-long).alias("long"), start.alias("start"), (start + long).alias("last"), t["name"].alias("name"))

    def good(matches: Column) -> Column:
        return F.filter(matches, lambda m: m["rank"] <= -threshold)

    own = lambda start, long: F.array_distinct(F.slice("pairs", start + 1, long))
    content = F.coalesce(F.col(text), F.lit(""))
    flat = F.regexp_replace(F.lower(content), r"[^\p{L}\p{N}]+", " ")
    needed = "|".join(sorted({a for _, p in known for a in anchors(p, close)}))
    rows = docs.select(F.col(key).alias(key), F.when(F.regexp_like(flat, F.lit(rf"(?<![^ ])(?:{needed})(?![^ ])")), marked(content)).otherwise("").alias("marked"))
    rows = rows.select(key, F.split("marked", " ").alias("marked")).select(key, "marked", F.transform("marked", lambda w: F.translate(w, "\n\x01", "")).alias("words"))
    n = F.size("words")
    pairs = F.transform(F.slice("words", 1, n - 1), lambda w, i: F.concat(w, F.lit(" "), F.element_at("words", i + 2)))

    def spans(end: str) -> Column:
        """Start and number of pairs of the passages between ends of one kind."""
        last = F.filter(F.transform("marked", lambda w, i: F.when(F.regexp_like(w, F.lit(end)) | (i == n - 1), i + 1).otherwise(0)), lambda i: i > 0)
        first = F.concat(F.array(F.lit(0)), F.slice(last, 1, F.size(last) - 1))
        return F.filter(F.zip_with(first, last, lambda a, b: F.struct(a.alias("start"), (b - a - 1).alias("long"))), lambda s: s["long"] >= least)

    rows = rows.select(key, pairs.alias("pairs"), F.array_distinct(F.concat(*map(spans, ENDS))).alias("spans"))
    sized = F.filter(F.transform("spans", lambda s: F.struct(s["start"], s["long"], own(s["start"], s["long"]).alias("own"))), lambda s: F.size(s["own"]).between(F.lit(least), F.lit(most)))
    near = lambda s: F.filter(table, lambda t: (F.size(s["own"]) >= t["n"] * F.lit(close)) & (F.size(s["own"]) * F.lit(close) <= t["n"]))
    whole = F.transform(sized, lambda s: good(F.transform(near(s), lambda t: match(s["start"], s["long"], s["own"], t))))
    inside = F.transform("pairs", lambda p, i: good(F.transform(
        F.filter(table, lambda t: (t["n"] >= INSIDE) & F.array_contains(t["pairs"], p)), lambda t: match(i, t["long"], own(i, t["long"]), t))))
    rows = rows.select(key, F.array_sort(F.flatten(F.concat(whole, inside))).alias("found"))
    apart = F.aggregate("found", F.slice("found", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: (k["start"] <= m["last"]) & (m["start"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(m))))
    rows = rows.select(key, apart.alias("found")).withColumn("names", F.array_distinct("found.name"))
    for name, other in HOLDS.items():
        rows = rows.withColumn("names", F.when(F.array_contains("names", name), F.array_remove("names", other)).otherwise(F.col("names")))
    return rows.select(
        key, F.array_sort("names").alias("licences"),
        F.coalesce(-F.array_min("found.rank"), F.lit(0.0)).alias("score"), F.size("found").cast("long").alias("passages"),
    )


def licence_report(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_scan(load(spark, base, "documents"))
