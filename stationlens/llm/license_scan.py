"""License scans: known notices and license texts inside documents.

Overlapping windows of a text are compared with windows of the templates by
MinHash bands; what they retrieve is verified by the share of the template's
five-word shingles that the text has at that place.

A verified place has at least ``CONTAINED`` of a template's shingles. For each
template a few anchor words are chosen such that fewer shingles than that lack
one, so every verified place has an anchor, and only windows with one are
hashed. This loses nothing that verification would accept.

Notices of at most five words are one shingle and are looked up as they are.
Some licenses share most of their wording, so where several templates lie at one
place, only those that fit it best count.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlens.llm.common import broadcast_within, materialize, read_table

SHINGLE, CONTAINED = 5, 0.8
# Windows of 8 words, at every word of a template and every fourth of a text. Where a five-word notice
# lies in a text's window, 4 of their 7 word pairs are the same; 20 bands of 2 then miss it with a
# probability of (1 - (4/7)**2)**20 = 0.0004.
WINDOW, STEP, BANDS, ROWS = 8, 4, 20, 2

_GNU_NOTICE = "This work is licensed under the GNU {} Public License, version {}."
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"),
}

TEMPLATES = {
    "All rights reserved": ("All rights reserved.",),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at",
    ),
    **{name: (_GNU_NOTICE.format(*kind), _GNU_HEADER.format(*kind)) for name, kind in _GNU.items()},
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
}


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def anchors(templates: dict[str, tuple[str, ...]]) -> list[str]:
    """For each template the longest words that more than a fifth of its shingles have between them."""
    chosen = set()
    for text in (t for texts in templates.values() for t in texts):
        found = _plain_words(text)
        left = [set(found[i:i + SHINGLE]) for i in range(max(1, len(found) - SHINGLE + 1))]
        most = CONTAINED * len(left)
        while len(left) >= most:
            word = max(set().union(*left), key=lambda w: (w in chosen, len(w), w))
            chosen.add(word)
            left = [s for s in left if word not in s]
    return sorted(chosen)


def words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(tokens: Column, size: int) -> Column:
    """Runs of ``size`` words, in order; of fewer words, all of them as one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, size), " "))


def _bands(rows: DataFrame, *keys: str) -> DataFrame:
    """Columns (keys, band, signature) of the ``window`` column, a row for each band."""
    pairs = F.transform(_shingles(F.col("window"), 2), lambda s: F.xxhash64(s))
    least = lambda k: F.array_min(F.transform("pairs", lambda h: F.xxhash64(h, F.lit(k))))
    bands = [F.struct(F.lit(b).alias("band"), F.xxhash64(*[least(ROWS * b + r) for r in range(ROWS)]).alias("signature"))
             for b in range(BANDS)]
    return (rows.select(*keys, pairs.alias("pairs")).select(*keys, F.explode(F.array(*bands)).alias("entry")).select(*keys, "entry.*"))


def _windows(rows: DataFrame, tokens: str, step: int, *keys: str) -> DataFrame:
    """Columns (keys, at, window): each ``step``-th run of words and what is left at the end."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - WINDOW + step - 1, F.lit(0)), F.lit(step))
    runs = F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice(tokens, i + 1, WINDOW).alias("window")))
    return rows.select(*keys, F.explode(runs).alias("run")).select(*keys, "run.*")


def _short_notices(marked: DataFrame, templates: dict[str, tuple[str, ...]]) -> DataFrame:
    """The first place of each template of at most ``SHINGLE`` words."""
    runs = [(name, " ".join(found)) for name, texts in templates.items() for found in map(_plain_words, texts) if 0 < len(found) <= SHINGLE]
    if not runs:
        return marked.select("doc_id", F.lit("").alias("license"), F.lit(1.0).alias("containment"), F.lit(0).alias("first_word")).limit(0)
    spaced = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    places = F.array(*[F.struct(F.lit(name).alias("license"), F.instr("spaced", f" {run} ").alias("at")) for name, run in runs])
    before = F.substring("spaced", F.lit(1), F.col("at") - 1)
    return (marked.select("doc_id", spaced.alias("spaced"))
            .select("doc_id", "spaced", F.explode(F.filter(places, lambda p: p["at"] > 0)).alias("place")).select("doc_id", "spaced", "place.*")
            .select("doc_id", "license", F.lit(1.0).alias("containment"),
                    (F.char_length(before) - F.char_length(F.replace(before, F.lit(" "), F.lit("")))).alias("first_word")))


def _best_at_each_place(places: DataFrame, longest: int) -> DataFrame:
    """``places`` (row, at, length, containment) without those that a better one shares more than half of the longer with."""
    middle = (2 * F.col("at") + F.col("length")).cast("long")  # doubled, to stay whole
    near = Window.partitionBy("row").orderBy("middle").rangeBetween(-longest, longest)
    shared = lambda o: F.least(F.col("at") + F.col("length"), o["at"] + o["length"]) - F.greatest(F.col("at"), o["at"])
    better = F.exists("others", lambda o: (o["containment"] > F.col("containment")) & (2 * shared(o) > F.greatest("length", o["length"])))
    return (places.withColumn("middle", middle).withColumn("others", F.collect_set(F.struct("at", "length", "containment")).over(near))
            .where(~better))


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Columns (doc_id, license, containment, first_word), a row for each document and license it names.

    ``containment`` is the largest share of a template's shingles at one place,
    and ``first_word`` the word at which the first such place starts, from 0.
    Licenses that fit a place equally well are all named.
    NULL or empty texts have none. Repeated rows give one row; rows without an
    id give one with a NULL id. Other columns are not read.
    """
    spark, anchor = docs.sparkSession, anchors(templates)
    long = [(n, name, t) for n, (name, t) in enumerate((k, t) for k, ts in templates.items() for t in ts) if len(_plain_words(t)) > SHINGLE]
    texts = spark.createDataFrame(long, "template int, license string, text string")
    known = texts.select("template", "license", words(F.col("text")).alias("known"))
    marked = (docs.where(F.lower("text").rlike("|".join(anchor))).select(F.col("doc_id"), words(F.col("text")).alias("words")))
    marked = materialize(marked.withColumn("row", F.monotonically_increasing_id()))
    windows = _windows(marked, "words", STEP, "row").where(F.exists("window", lambda w: w.isin(*anchor)))
    likely = _bands(windows, "row", "at").join(
        F.broadcast(_bands(_windows(known, "known", 1, "template").withColumnRenamed("at", "known_at"), "template", "known_at")),
        ["band", "signature"]).select("row", "template", (F.col("at") - F.col("known_at")).alias("shift")).distinct()

    slack = F.floor(F.size("known") / 4).cast("int") + WINDOW
    start = F.greatest(F.col("shift") - slack, F.lit(0))
    near = F.slice("words", start + 1, F.size("known") + 2 * slack)
    # Where the template starts, as most of its shingles there have it.
    offsets = F.array_sort(F.transform("both", lambda s: F.array_position("there", s) - F.array_position("wanted", s)))
    at = (F.col("start") + F.get(offsets, F.floor(F.size("both") / 2).cast("int"))).cast("int")
    places = (likely.join(marked, "row").join(F.broadcast(known), "template")
              .select("row", "doc_id", "license", F.size("known").alias("length"), start.alias("start"), _shingles(near, SHINGLE).alias("there"),
                      F.array_distinct(_shingles(F.col("known"), SHINGLE)).alias("wanted"))
              .withColumn("both", F.array_intersect("there", "wanted"))
              .where(F.size("both") >= CONTAINED * F.size("wanted"))
              .select("row", "doc_id", "license", "length", at.alias("at"), (F.size("both") / F.size("wanted")).alias("containment"),
                      (F.col("start") + F.array_position("there", F.get("both", F.lit(0))) - 1).alias("first_word"))
              .groupBy("row", "doc_id", "license", "length", "at").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")))
    best = _best_at_each_place(places, max((len(_plain_words(t)) for _, _, t in long), default=0))
    return (best.select("doc_id", "license", "containment", F.greatest("first_word", "at").alias("first_word"))
            .union(_short_notices(marked, templates))
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named in the documents."""
    return find_licenses(read_table(spark, base_dir, "documents"))
