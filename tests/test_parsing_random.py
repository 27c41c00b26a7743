"""Randomised lines against a plain-Python statement of the parsing rules."""

from __future__ import annotations

import math
import random
import re

import pytest

from recforge.operators import ingest

CTL = "".join(chr(c) for c in range(0x21))
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*")


def as_int(tok, bits):
    if tok is None or not INT.fullmatch(tok):
        return None
    v = int(tok)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def as_rating(tok):
    if tok is None or not DEC.fullmatch(tok):
        return None
    v = float(tok.strip(CTL))
    return v if math.isfinite(v) else None


def lenient(line, sep):
    if line is None:
        return None
    body = line.strip(CTL)
    toks = [t for t in re.split(re.escape(sep) + "+", body) if t]
    if body == "" or len(toks) < 3:
        return None
    u, i, r = as_int(toks[0], 32), as_int(toks[1], 32), as_rating(toks[2])
    if u is None or i is None or r is None:
        return None
    return (u, i, r, as_int(toks[3], 64) if len(toks) > 3 else None)


def strict(line):
    if line is None or line == "":
        return None
    f = re.sub(r"(::)+\Z", "", line).split("::")
    if len(f) != 4:
        return None
    u, i, r, t = as_int(f[0], 32), as_int(f[1], 32), as_rating(f[2]), as_int(f[3], 64)
    if None in (u, i, r, t):
        return None
    return (u, i, r, t)


# Made-up fragments for random lines: valid numbers, out-of-range and malformed tokens.
PIECES = ["0", "7", "42", "+3", "-5", "2147483647", "2147483648", "-2147483649", "9223372036854775808",
          "1.5", ".5", "5.", "1e3", "2E-2", "NaN", "Infinity", "1e400", "x", "٣", "", " ", "\t", "\r",
          " ", "﻿", "1f", "0x1"]


VALID = {
    "id": ["0", "7", "42", "+3", "-5", "2147483647", "-2147483648", "1215837445"],
    "rating": ["1", "5", "1.5", ".5", "5.", "1e3", "2E-2", "159", " 3 ", "\t4"],
    "ts": ["1424380312", "0", "-1", "+12", "9223372036854775807"],
}


def random_line(rng, sep):
    """A line of mostly well-formed fields with random corruption, padding and separators."""
    kinds = ["id", "id", "rating", "ts", "ts"][: rng.choice([2, 3, 4, 4, 4, 5])]
    fields = [rng.choice(VALID[k]) if rng.random() < 0.85 else rng.choice(PIECES) for k in kinds]
    line = fields[0]
    for f in fields[1:]:
        line += (sep if rng.random() < 0.8 else rng.choice([sep * 2, sep[0], ":", ",", " ", ""])) + f
    if rng.random() < 0.2:
        line = rng.choice([" ", "\t", "\r", "\n", sep, "﻿"]) + line
    if rng.random() < 0.2:
        line += rng.choice([" ", "\r", "\n", sep, sep * 2, " "])
    return line


@pytest.mark.parametrize("dialect", ["strict", "export", "comma"])
def test_random_lines_follow_the_rules(spark, dialect):
    rng = random.Random(20240101 + len(dialect))
    sep = "," if dialect == "comma" else "::"
    lines = [random_line(rng, sep) for _ in range(4000)] + [None]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    if dialect == "strict":
        parsed, expect = ingest.parse_export_strict(df), strict
    elif dialect == "export":
        parsed, expect = ingest.parse_export_lenient(df), lambda s: lenient(s, ":")
    else:
        parsed = ingest.parse_history(df.withColumnRenamed("line_no", "log_file").selectExpr("cast(log_file as string) log_file", "line"))
        expect = lambda s: lenient(s, ",")
    key = "line_no" if dialect != "comma" else "log_file"
    got = {int(r[key]): (r["user_id"], r["item_id"], r["rating"], r["ts"]) for r in parsed.accepted.collect()}
    rejected = {int(r[key]) for r in parsed.rejected.collect()}
    for n, line in enumerate(lines):
        want = expect(line)
        if want is None:
            assert n in rejected and n not in got, repr(line)
        else:
            assert got.get(n) == want, (repr(line), got.get(n), want)
    assert sum(1 for l in lines if expect(l) is not None) > 100
