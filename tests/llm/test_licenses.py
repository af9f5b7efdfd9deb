import hashlib
import math
import re
from collections import Counter

import pytest

from eventtally.llm import licenses as lic

SCHEMA = "doc_id long, path string, text string, license string, row string"


def plain_match(notice, templates, threshold=0.6):
    """Dense TF-IDF cosine of a notice to every template."""
    words = [Counter(re.findall(r"[^\W_]+", t.lower())) for _, t in templates]
    idf = lambda w: math.log((len(templates) + 1) / max(1, sum(w in c for c in words)))
    vector = lambda c: {w: n * idf(w) for w, n in c.items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    own, best = vector(Counter(re.findall(r"[^\W_]+", notice.lower()))), None
    for (name, _), c in zip(templates, words):
        v = vector(c)
        score = round(sum(x * v.get(w, 0) for w, x in own.items()) / (length(own) * length(v) or 1), 6)
        if score >= threshold and (best is None or (-score, name) < best):
            best = -score, name
    return best and (best[1], -best[0])


def test_notices_match_dense_cosine(spark):
    notices = [t for _, t in lic.TEMPLATES] + ["licensed under mit license", "Apache 2.0 license", "GNU license, version 9",
                                               "copyright somebody", "CC BY-NC", "!!", "All rights reserved. All of them"]
    got = lic.match_notices(spark.createDataFrame([(n,) for n in notices], "notice string"), lic.default_templates(spark))
    want = {n: plain_match(n, lic.TEMPLATES) for n in notices}
    rows = {r.key: (r.license, r.score) for r in got.collect()}
    assert {hashlib.md5(n.encode()).hexdigest(): w for n, w in want.items() if w} == {n: (name, pytest.approx(s, abs=2e-6)) for n, (name, s) in rows.items()}


def test_nearest_directory_above_is_inherited(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        (3, "a/b/c/x.py", "print(1)"),
        (4, "a/b/c/y.py", "first line\nAll rights reserved.\nmore"),
        (5, "z/w.py", None),
        (6, "ab/w.py", "This licence is nothing we know of, whatever it may say"),
        (7, "a/b/COPYING", "no known words"),
        (8, None, "text"),
        (9, "a/x.py", "text"),
        (9, "a/x.py", "text"),
        (10, "top.py", ""),
    ]
    got = lic.scan_licenses(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()
    assert sorted((r.doc_id, r.license, r.inherited_from) for r in got if r.license) == [
        (1, "MIT", None), (2, "Apache-2.0", None), (3, "Apache-2.0", "a"), (4, "Proprietary", None), (5, "MIT", ""),
        (6, "MIT", ""), (7, "Apache-2.0", "a"), (9, "Apache-2.0", "a"), (9, "Apache-2.0", "a"), (10, "MIT", "")]
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert lic.scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []


def test_usual_notices_are_named(spark):
    """Notices as they stand in public source files, alone or in a comment above code."""
    gpl = ["# This program is free software: you can redistribute it and/or modify", "# it under the terms of the GNU General Public License as published by",
           "# the Free Software Foundation, either version 3 of the License, or", "# (at your option) any later version."]
    mit = ["Permission is hereby granted, free of charge, to any person obtaining a copy", 'of this software and associated documentation files (the "Software"), to deal',
           "in the Software without restriction, including without limitation the rights", "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"]
    want = {"# SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
            "/* SPDX-License-Identifier: LGPL-2.1-only */": "LGPL-2.1", "This project is licensed under the MIT license": "MIT",
            "Mozilla Public License Version 2.0": "MPL-2.0", "GNU GENERAL PUBLIC LICENSE": "GPL-1.0-or-later",
            "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "GPL-3.0", "#!/bin/sh\n#\n" + "\n".join(gpl) + "\n#\nset -e": "GPL-3.0",
            "\n".join(mit): "MIT", "SPDX-License-Identifier: Made-Up-9": None, "The driver's license was lost.": None}
    files = spark.createDataFrame([(i, f"d{i}/x.txt", t) for i, t in enumerate(want)], "doc_id long, path string, text string")
    got = {r.doc_id: r.license for r in lic.scan_licenses(files).collect()}
    assert [(t, got[i]) for i, t in enumerate(want)] == list(want.items())
