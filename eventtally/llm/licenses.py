"""Which licence applies to each file: notices compared to templates, then inheritance.

A notice is a line of a file that speaks of licences or rights, and the block of
lines around it up to the next ones without a word; of a licence file, the
whole text counts as one too.  Notices and templates are sparse TF-IDF vectors of their
words; a notice gets the licence of the template with the largest cosine.  A file
without a notice of its own takes the licence of the nearest directory above it
that has a licence file, found by joining its path's ancestors to directories.

Equal notices are compared once, however many files carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm.tables import broadcast_if_small, materialize

NOTICE = r"(?i)licen[cs]e|copyright|rights reserved|SPDX-|permission (?:is hereby granted|to use)|redistribut|public domain"
# Lines without a letter or digit separate blocks; comment signs alone are such lines.
BETWEEN_BLOCKS = r"\R(?:[^\p{L}\p{N}\r\n]*+\R)+"
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying|notice)(?:[.-].*)?$"

# Names and usual notices of common licences (SPDX identifiers).
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike."),
    ("Proprietary", "All rights reserved."),
    # Titles of licence texts.
    ("MIT", "The MIT License (MIT)"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-1.0-or-later", "GNU General Public License"),  # any version, if none is named
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    # Standard headers and short licence texts.
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
                     "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
                     "list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
                     "distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
# Identifiers that files carry in a tag or a sentence; some have endings that say which versions apply.
TAGGED = ["MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause",
          "ISC", "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0"]
TEMPLATES += [(name, sentence.format(name + ending)) for name in TAGGED
              for ending in (("", "-only", "-or-later") if "GPL" in name else ("",))
              for sentence in ("SPDX-License-Identifier: {}", "This project is licensed under the {} license.")]


def default_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates as ``(license, template)`` rows."""
    return spark.createDataFrame(TEMPLATES, "license string, template string")


def _word_counts(rows: DataFrame, key: str, text: Column) -> DataFrame:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return (rows.select(key, F.explode(words).alias("word")).groupBy(key, "word")
            .agg(F.count(F.lit(1)).alias("n")))


def match_notices(notices: DataFrame, templates: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``(key, license, score)`` of the best template, where its cosine reaches ``threshold``.

    ``key`` is the MD5 digest of the notice: a long text does not follow its words around.
    A word's weight is its number of occurrences times the log of how rare it is
    among the templates; words that no template has are the rarest.  Of equally
    good templates the alphabetically first licence wins.
    """
    templates = templates.where("license is not null and template is not null").distinct()
    known = _word_counts(templates.withColumn("t", F.struct("license", "template")), "t", F.col("t.template"))
    total = templates.count()
    rare = known.groupBy("word").agg(F.log(F.lit(total + 1.0) / F.count(F.lit(1))).alias("idf"))
    known = known.join(rare, "word").withColumn("w", F.col("n") * F.col("idf"))
    norms = known.groupBy("t").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    known = broadcast_if_small(materialize(known.join(norms, "t").select(
        F.col("word").alias("k"), "idf", F.col("t.license").alias("license"), F.col("t.template").alias("template"),
        (F.col("w") / F.col("norm")).alias("share"))))
    idf = broadcast_if_small(materialize(rare.toDF("k", "idf")))

    words = materialize(_word_counts(notices.withColumn("key", F.md5("notice")), "key", F.col("notice")))
    weight = F.col("n") * F.coalesce("idf", F.log(F.lit(total + 1.0)))
    lengths = (words.join(idf, words["word"] == idf["k"], "left").groupBy(F.col("key").alias("of"))
               .agg(F.sqrt(F.sum(weight * weight)).alias("length")))
    products = (words.join(known, words["word"] == known["k"]).groupBy("key", "license", "template")
                .agg(F.sum(F.col("n") * F.col("idf") * F.col("share")).alias("product")))
    scored = products.join(lengths, products["key"] == lengths["of"]).withColumn(
        "score", F.round(F.col("product") / F.col("length"), 6))
    best = F.min(F.struct((-F.col("score")).alias("s"), "license")).alias("best")
    return (scored.where(F.col("score") >= threshold).groupBy("key").agg(best)
            .select("key", "best.license", (-F.col("best.s")).alias("score")))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, threshold: float = 0.6) -> DataFrame:
    """``(doc_id, path, license, score, inherited_from)`` for every row of ``files``.

    ``files`` has ``doc_id``, ``path`` (parts separated by ``/``) and ``text``.  A
    file's own licence is that of its best notice, ties going to the longest and
    then to the alphabetically first; ``inherited_from`` is then null.  Otherwise the licence
    of the nearest directory with a licence file is taken and named there (the
    top directory is the empty string).  Without either, ``license`` is null.
    Files without a path inherit nothing.  Rows that repeat a path are each
    answered.  Other columns are ignored.
    """
    if templates is None:
        templates = default_templates(files.sparkSession)
    name = F.element_at(F.split("path", "/"), -1)
    is_license = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    pieces = F.array_distinct(F.concat(F.split("text", r"\R"), F.split("text", BETWEEN_BLOCKS)))
    lines = F.when(F.col("text").rlike(NOTICE), F.filter(pieces, lambda x: x.rlike(NOTICE)))
    texts = F.when(is_license, F.concat(F.array("text"), F.coalesce(lines, F.array().cast("array<string>")))).otherwise(lines)
    # The row number is given before the rows are spread over their notices.
    rows = files.select(F.monotonically_increasing_id().alias("row"), "doc_id", "path",
                        is_license.alias("is_license"), texts.alias("notices"))
    found = materialize(rows.withColumn("notice", F.explode_outer("notices")).drop("notices"))
    # The licence table has one row for each different notice.
    known = materialize(match_notices(found.where("notice is not null").select("notice").distinct(), templates, threshold))
    known = broadcast_if_small(known.toDF("k", "license", "score"), 50_000)
    best = F.min(F.when(F.col("license").isNotNull(), F.struct(
        (-F.col("score")).alias("s"), (-F.length("notice")).alias("size"), "license"))).alias("best")
    own = materialize(found.join(known, F.md5(found["notice"]) == known["k"], "left").groupBy("row")
                      .agg(F.max("doc_id").alias("doc_id"), F.max("path").alias("path"), F.max("is_license").alias("is_license"), best))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    folders = own.where("is_license and best is not null").groupBy(folder.alias("folder")).agg(F.min("best").alias("above"))
    folders = broadcast_if_small(materialize(folders))
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    nearest = F.max_by(F.struct("folder", "above"), F.length("folder")).alias("nearest")
    inherited = (own.where("best is null and path is not null").select(F.col("row").alias("r"), F.explode(F.array_distinct(above)).alias("f"))
                 .join(folders, F.col("f") == F.col("folder")).groupBy("r").agg(nearest))
    return (own.join(inherited, own["row"] == inherited["r"], "left")
            .select("doc_id", "path", F.coalesce("best.license", "nearest.above.license").alias("license"),
                    (-F.coalesce("best.s", "nearest.above.s")).alias("score"), F.col("nearest.folder").alias("inherited_from")))
