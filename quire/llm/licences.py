"""Licence scan of source trees: TF-IDF cosine to templates, then inheritance.

Every line of every file is compared with template sentences of common licences as
sparse TF-IDF vectors, where a word counts once per line and its weight comes
from the share of all files that hold it. A file's own licence is that of its most
similar line. A file named like a licence file states the licence of its folder;
files without a licence of their own inherit from the nearest folder above them
that states one.

Only template words can add to a similarity; all other words of a line lower it by
their weight, which is 1 at least. Lines that stay below the threshold even so are
left out before the weights of their other words are looked up.

Defined results: NULL and empty texts have no licence of their own and may inherit;
a NULL path neither states nor inherits; rows with equal paths are one file with
several texts and share the best match; ties go to the alphabetically last licence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.text import words
from quire.session import stored

MIN_SIMILARITY = 0.6
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice|unlicense)([.-].*)?$"

# Sentences that headers and licence files use to name or grant a licence.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "Proprietary": ["All rights reserved"],
}


def _plain(sentence: str) -> list[str]:
    return sorted(set("".join(c if c.isalnum() else " " for c in sentence.lower()).split()))


def _norm(weights: list[float]) -> float:
    return math.sqrt(sum(w * w for w in weights))


def own_licences(files: DataFrame, path_col: str, text_col: str, templates: dict[str, list[str]]) -> DataFrame:
    """``(path, found)`` for files with a similar line; ``found`` is ``(similarity, licence)``."""
    sentences = [(name, _plain(s)) for name, group in templates.items() for s in group]
    vocabulary = sorted({w for _, terms in sentences for w in terms})
    known = F.array(*[F.lit(w) for w in vocabulary])
    held = files.select(F.explode(F.array_union(words(F.col(text_col)), F.array(F.lit("")))).alias("word"))
    counts = stored(held.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "files_by_word")
    few = {r["word"]: r["n"] for r in counts.where(F.col("word").isin("", *vocabulary)).collect()}
    n_files = few.pop("", 0)
    weight = {w: math.log((1 + n_files) / (1 + few.get(w, 0))) + 1 for w in vocabulary}

    def dot(terms: Column, chosen: list[str]) -> Column:
        """Summed squared weights of the chosen words that the line holds."""
        return sum((F.array_contains(terms, w).cast("int") * F.lit(weight[w] ** 2) for w in chosen), F.lit(0.0))

    squares = F.create_map(*[x for w in vocabulary for x in (F.lit(w), F.lit(weight[w] ** 2))])
    lines = (files.select(F.col(path_col).alias("path"), F.explode(F.split(F.col(text_col), r"\R")).alias("line"))
             .select("path", F.array_distinct(words(F.col("line"))).alias("terms"))
             .withColumn("shared", F.array_intersect("terms", known)).where(F.size("shared") > 0)
             .withColumn("weight_shared", F.aggregate("shared", F.lit(0.0), lambda a, w: a + F.element_at(squares, w)))
             .withColumn("others", F.array_sort(F.array_except("terms", known)))
             .where(F.col("weight_shared") >= F.lit(MIN_SIMILARITY**2) * (F.col("weight_shared") + F.size("others"))))
    matches = F.array(*[F.struct((dot(F.col("shared"), terms) / F.lit(_norm([weight[w] for w in terms]))).alias("common"),
                                 F.lit(name).alias("licence")) for name, terms in sentences])
    close = stored(lines.select("path", "others", "weight_shared", F.array_max(matches).alias("best"))
                   .where(F.col("best.common") >= MIN_SIMILARITY * F.sqrt(F.col("weight_shared") + F.size("others"))), "licence_lines")
    squared = F.pow(F.log((1 + n_files) / (1 + F.col("n"))) + 1, F.lit(2))
    weights = (close.select("others").distinct().select("others", F.explode("others").alias("word")).join(counts, "word")
               .groupBy("others").agg(F.sum(squared).alias("weight_others")))
    similarity = F.col("best.common") / F.sqrt(F.col("weight_shared") + F.coalesce("weight_others", F.lit(0.0)))
    return (close.join(weights, "others", "left")
            .select("path", F.struct(similarity.alias("similarity"), F.col("best.licence").alias("licence")).alias("found"))
            .where(F.col("found.similarity") >= MIN_SIMILARITY).groupBy("path").agg(F.max("found").alias("found")))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """``(path, licence, origin, stated_in, similarity)`` for every file.

    ``origin`` is ``own``, ``inherited`` or ``none``; ``stated_in`` is the file or
    folder that states the licence.
    """
    own = own_licences(files, path_col, text_col, templates)
    stating = (own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE))
               .groupBy(_folder(F.col("path")).alias("above")).agg(F.max("found").alias("from_folder")))
    rows = files.select(F.col(path_col).alias("path")).withColumn("folder", _folder(F.col("path")))
    steps = F.split("folder", "/")
    above = (rows.select("folder").where("folder is not null").distinct()
             .select("folder", F.posexplode(F.transform(
                 F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, F.lit(1), k), "/"))).alias("depth", "above")))
    nearest = (above.join(stating, "above").groupBy("folder")
               .agg(F.max_by(F.struct("above", "from_folder"), "depth").alias("nearest")))
    return (rows.join(own, "path", "left").join(nearest, "folder", "left")
            .select(F.col("path").alias(path_col),
                    F.coalesce("found.licence", "nearest.from_folder.licence").alias("licence"),
                    F.when(F.col("found").isNotNull(), "own").when(F.col("nearest").isNotNull(), "inherited").otherwise("none").alias("origin"),
                    F.when(F.col("found").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("stated_in"),
                    F.coalesce("found.similarity", "nearest.from_folder.similarity").alias("similarity")))
