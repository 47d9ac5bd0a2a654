"""Licences of files, from their own text or the nearest directory above that has one.

Lines and paragraphs that speak of licensing are compared with template notices by
the cosine of sparse TF-IDF vectors; SPDX identifiers are looked up by name. A file without a licence of its own inherits that of the
nearest ancestor directory with a licence file. Only DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU = "is free software you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation either version {} of the License or (at your option) any later version"


def _gnu(name: str, version: str, date: str) -> list[str]:
    """The standard file header of a GNU licence and the title of its text."""
    return ["This program " + _GNU.format(name, version), f"GNU {name} Version {version} {date}"]


# Public licences by SPDX identifier, each with the usual wordings of its notice.
TEMPLATES = {
    "MIT": ["Released under the MIT License", "Permission is hereby granted free of charge to any person obtaining a copy of this software MIT License",
            "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the Software to deal in the Software "
            "without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and/or sell copies of the Software and to permit "
            "persons to whom the Software is furnished to do so subject to the following conditions"],
    "Apache-2.0": ["Licensed under the Apache License Version 2.0", "Apache License Version 2.0 January 2004 http://www.apache.org/licenses/"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License version 3", "GNU General Public License GPL version 3", *_gnu("General Public License", "3", "29 June 2007")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License version 2", "GNU General Public License GPL version 2", *_gnu("General Public License", "2", "June 1991")],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License version 3", *_gnu("Lesser General Public License", "3", "29 June 2007")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License version 3", *_gnu("Affero General Public License", "3", "19 November 2007")],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms BSD 3 Clause License", "Licensed under the BSD License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License version 2.0", "Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License v. 2.0 If a copy of the MPL was not distributed with this file You can obtain one at https://mozilla.org/MPL/2.0/"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY SA 4.0", "Creative Commons Attribution ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY NC 4.0", "Creative Commons Attribution NonCommercial 4.0 International License"],
    "CC0-1.0": ["Released under CC0 1.0 Universal public domain dedication"],
    "Unlicense": ["This is free and unencumbered software released into the public domain Unlicense"],
}
# A line is a notice only if it has one of these words.
NOTICE = r"(?i)\b(licen[cs]e[ds]?|copyright|spdx|public domain|permission is hereby granted|redistribution and use)\b"
UNKNOWN_RARITY = 2.0  # weight of words that no template has
SPDX = r"(?i)spdx-license-identifier:([^\r\n]*)"
COMMENT = r"(?m)^[ \t]*(?:[#;%*]+|//+|--+|/\*+|<!--)(.*)\n?"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def paragraphs(text: Column) -> Column:
    """Neighbouring lines joined, up to an empty line or the edge of a block of comments, whose marks are left out."""
    marked = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "\r", ""), SPDX, ""), COMMENT, "\u0001$1\u0002")
    joined = F.regexp_replace(marked, r"(?<=[^\s\x01])[ \t]*\x02\x01(?=[ \t]*[^\s\x02])", " ")
    return F.transform(F.split(joined, r"[\x01\x02]|\n[ \t]*\n"), lambda x: F.trim(F.regexp_replace(x, r"\s+", " ")))


def named_license(line: Column, templates: dict[str, list[str]]) -> Column:
    """The first known licence of a line's SPDX expression; null if there is none."""
    known = F.create_map(*(F.lit(x) for name in templates for x in (name.lower(), name)))
    names = F.split(F.lower(F.regexp_extract(line, SPDX, 1)), r"[\s()]+")
    return F.get(F.filter(F.transform(names, lambda x: known[F.regexp_replace(x, r"(-only|-or-later|\+)$", "")]), lambda x: x.isNotNull()), F.lit(0))


def template_vectors(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """One row per template and term: template, license, term, weight; unit length."""
    rows = [(i, name, text) for i, (name, text) in enumerate((n, t) for n, texts in sorted(templates.items()) for t in texts)]
    given = spark.createDataFrame(rows, "template int, license string, text string")
    counts = given.select("template", "license", F.explode(terms(F.col("text"))).alias("term")).groupBy("template", "license", "term").agg(F.count(F.lit(1)).alias("n"))
    rarity = counts.groupBy("term").agg(F.log((1 + F.lit(len(rows))) / (1 + F.count(F.lit(1)))).alias("idf"))
    weighted = counts.join(rarity, "term").withColumn("w", F.col("n") * (F.col("idf") + 1))
    length = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    return weighted.join(length, "template").select("template", "license", "term", "idf", (F.col("w") / F.col("length")).alias("weight"))


def notice_licenses(lines: DataFrame, templates: dict[str, list[str]], similarity: float) -> DataFrame:
    """The most similar template of every text in column ``line``, known by its ``notice``: notice, license and similarity."""
    named = lines.where(F.col("line").rlike(SPDX)).select("notice", named_license(F.col("line"), templates).alias("license"), F.lit(1.0).alias("similarity"))
    lines = lines.where(~F.col("line").rlike(SPDX))
    vectors = template_vectors(lines.sparkSession, templates)
    rarity = vectors.select("term", "idf").distinct()
    counts = lines.select("notice", F.explode(terms(F.col("line"))).alias("term")).groupBy("notice", "term").agg(F.count(F.lit(1)).alias("n"))
    weighted = counts.join(F.broadcast(rarity), "term", "left").withColumn("w", F.col("n") * (F.coalesce("idf", F.lit(UNKNOWN_RARITY)) + 1))
    length = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    products = weighted.join(F.broadcast(vectors.select("template", "license", "term", "weight")), "term").groupBy("notice", "template", "license").agg(
        F.sum(F.col("w") * F.col("weight")).alias("product")
    )
    scored = products.join(length, "notice").withColumn("similarity", F.round(F.col("product") / F.col("length"), 9))
    best = scored.groupBy("notice").agg(F.max_by(F.struct("license", "similarity"), F.struct("similarity", -F.col("template"))).alias("best"))
    return best.select("notice", "best.*").where(F.col("similarity") >= similarity).unionByName(named.where("license is not null"))


def directories(path: Column) -> Column:
    """All directories above a path, nearest first; the root is the empty string."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)), lambda n: F.concat_ws("/", F.slice(parts, 1, n)))


def file_licenses(
    files: DataFrame, path: str = "path", text: str = "text", file_id: str = "doc_id",
    templates: dict[str, list[str]] = TEMPLATES, similarity: float = 0.6,
) -> DataFrame:
    """Every file's licence: doc_id, path, license, origin and similarity.

    ``origin`` is ``own`` for a notice in the file, ``inherited`` for one from a
    licence file in the nearest directory above, else null with a null licence.
    Of several notices in a file or directory the most similar counts, and of
    equals the first by name. All lines are read. Null texts have no notice, and
    null paths inherit nothing. Repeated rows are judged alike.
    """
    rows = files.select(F.col(file_id).alias("doc_id"), F.col(path).alias("path"), F.col(text).alias("text"))
    notices = F.filter(F.concat(F.split("text", "\n"), paragraphs(F.col("text"))), lambda line: line.rlike(NOTICE))
    rows = rows.select("doc_id", "path", F.when(F.col("text").rlike(NOTICE), F.array_distinct(F.transform(notices, lambda x: F.trim(x)))).alias("lines"))
    lines = rows.select(F.explode("lines").alias("line")).select(F.xxhash64("line").alias("notice"), "line")
    known = notice_licenses(lines.dropDuplicates(["notice"]), templates, similarity)
    best = F.max_by(F.struct("license", "similarity"), F.struct("similarity", "license")).alias("own")
    own = rows.where(F.size("lines") > 0).select("doc_id", "path", F.explode(F.transform("lines", lambda x: F.xxhash64(x))).alias("notice")).join(known, "notice").groupBy("doc_id", "path").agg(best)
    above = own.where(F.col("path").rlike(LICENCE_FILE)).select(directories(F.col("path"))[0].alias("directory"), "own.*").groupBy("directory").agg(best)
    reach = rows.where(F.col("path").isNotNull()).select(directories(F.col("path"))[0].alias("home")).distinct()
    steps = reach.select("home", F.posexplode(F.concat(F.array("home"), F.when(F.col("home") != "", directories(F.col("home"))).otherwise(F.array().cast("array<string>")))).alias("away", "directory"))
    inherited = steps.join(above, "directory").groupBy("home").agg(F.min_by("own", "away").alias("above"))
    found = rows.select("doc_id", "path", directories(F.col("path"))[0].alias("home")).join(
        own.select(F.col("doc_id").alias("d"), F.col("path").alias("p"), "own"), F.col("doc_id").eqNullSafe(F.col("d")) & F.col("path").eqNullSafe(F.col("p")), "left"
    ).join(inherited, "home", "left")
    chosen = F.coalesce("own", "above")
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("above").isNotNull(), "inherited")
    return found.select("doc_id", "path", chosen["license"].alias("license"), origin.alias("origin"), chosen["similarity"].alias("similarity"))
