import os
import random

import numpy as np

from eventtally.llm import token_files as tf


def plain_count(tokens, separator=9):
    out, start = [], 0
    for at, t in enumerate(tokens):
        if t == separator:
            out.append((len(out), start, at - start))
            start = at + 1
    return out + ([(len(out), start, len(tokens) - start)] if start < len(tokens) else [])


def made_files():
    """Made-up tokens: documents that span blocks, empty ones, files with an open end or nothing."""
    rng = random.Random(2)
    files = {f"f{i}": [9 if rng.random() < p else rng.randrange(9) for _ in range(n)]
             for i, (n, p) in enumerate([(1000, 0.1), (1000, 0.004), (7, 0), (1, 1), (64, 1), (500, 0.5)])}
    return files | {"none": []}


def test_flat_files_are_counted(spark, scratch_dir):
    files = made_files()
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(os.path.join(scratch_dir, name))
    got = {name: [] for name in files}
    for r in tf.count_file_tokens(spark, scratch_dir, separator=9, block_bytes=64).collect():
        got[os.path.basename(r.file)].append((r.document, r.start, r.tokens))
    assert {f: sorted(rows) for f, rows in got.items()} == {f: plain_count(t) for f, t in files.items()}


def test_a_file_beyond_two_gigabytes(spark, scratch_dir):
    """Made-up tokens with holes on disk: zeros, three separators, and a document over several ranges."""
    path, size, ends = os.path.join(scratch_dir, "large file %20"), (5 << 29) + 6, [1 << 20, (1 << 30) + 5, (1 << 30) + 6]
    with open(path, "wb") as f:
        for end in ends:
            f.seek(2 * end)
            f.write(b"\x09\x00")
        f.truncate(size)
    got = tf.count_file_tokens(spark, scratch_dir, separator=9).orderBy("document").collect()
    starts = [0] + [e + 1 for e in ends]
    assert [(r.start, r.tokens) for r in got] == [(a, b - a) for a, b in zip(starts, ends + [size // 2])]


def test_odd_blocks(spark):
    schema = "file string, block long, data binary, size string, ends string"
    data = lambda *t: bytearray(np.array(t, "<u2").tobytes())
    rows = [("a", 1, data(1, 9), None, None), ("a", 0, data(5, 5), None, None), ("a", 1, data(1, 9), None, None),
            ("a", 2, None, None, None), (None, 0, data(9), None, None)]
    got = tf.count_tokens(spark.createDataFrame(rows, schema), separator=9).collect()
    assert sorted(map(str, map(tuple, got))) == ["('a', 0, 0, 3)", "(None, 0, 0, 0)"]
    assert tf.count_tokens(spark.createDataFrame([], schema), separator=9).collect() == []
