"""Parser edge cases for the strict and lenient rating dialects."""

from __future__ import annotations

import pytest

from recforge.operators import ingest

# Made-up export lines covering each accepted and rejected shape.
CASES = [
    # line, strict result, lenient result (None = rejected)
    ("1::2::3::4", (1, 2, 3.0, 4), (1, 2, 3.0, 4)),
    ("1::2::3::4::", (1, 2, 3.0, 4), (1, 2, 3.0, 4)),
    ("1::2::3::4::::", (1, 2, 3.0, 4), (1, 2, 3.0, 4)),
    ("1::2::3", None, (1, 2, 3.0, None)),
    ("1::2::3::4::5", None, (1, 2, 3.0, 4)),
    ("1:2:3", None, (1, 2, 3.0, None)),
    ("1::::2::3", None, (1, 2, 3.0, None)),
    (" 1::2::3::4", None, (1, 2, 3.0, 4)),
    ("\t1::2::3::4", None, (1, 2, 3.0, 4)),
    ("1::2::3::x", None, (1, 2, 3.0, None)),
    ("1::2::3::4\r", None, (1, 2, 3.0, 4)),
    ("1::x::3::4", None, None),
    ("1.0::2::3::4", None, None),
    ("2147483648::2::3::4", None, None),
    ("-2147483648::2::3::4", (-2147483648, 2, 3.0, 4), (-2147483648, 2, 3.0, 4)),
    ("+7::2::3::4", (7, 2, 3.0, 4), (7, 2, 3.0, 4)),
    ("", None, None),
    ("   ", None, None),
    (None, None, None),
    ("1::2::NaN::4", None, None),
    ("1::2::Infinity::4", None, None),
    ("1::2::1e400::4", None, None),
    ("1::2::1.5e1::4", (1, 2, 15.0, 4), (1, 2, 15.0, 4)),
    ("1::2::.5::4", (1, 2, 0.5, 4), (1, 2, 0.5, 4)),
    ("1::2:: 3 ::4", (1, 2, 3.0, 4), (1, 2, 3.0, 4)),
    ("1::2::3f::4", None, None),
    ("٣::2::3::4", None, None),
    ("1::2::3::99999999999999999999", None, (1, 2, 3.0, None)),
    ("#1::2::3::4", None, None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i + 1, line) for i, (line, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_no bigint, line string")


def _results(parsed):
    acc = {r["line_no"]: (r["user_id"], r["item_id"], r["rating"], r["ts"]) for r in parsed.accepted.collect()}
    rej = {r["line_no"]: r["reason"] for r in parsed.rejected.collect()}
    return acc, rej


@pytest.mark.parametrize("mode", ["strict", "lenient"])
def test_cases(lines, mode):
    parse = ingest.parse_export_strict if mode == "strict" else ingest.parse_export_lenient
    acc, rej = _results(parse(lines))
    for i, (line, strict, lenient) in enumerate(CASES):
        expected = strict if mode == "strict" else lenient
        line_no = i + 1
        assert (line_no in acc) != (line_no in rej), line
        if expected is None:
            assert line_no in rej and rej[line_no], (line, acc.get(line_no))
        else:
            assert acc.get(line_no) == expected, (line, acc.get(line_no), rej.get(line_no))


def test_rejects_keep_line_as_stored(lines):
    rej = {r["line_no"]: r["line"] for r in ingest.parse_export_strict(lines).rejected.collect()}
    assert rej[11] == "1::2::3::4\r"
    assert rej[8] == " 1::2::3::4"


def test_fail_mode_raises(spark, lines):
    with pytest.raises(Exception, match="rejected rating line"):
        ingest.parse_export_strict(lines, on_error="fail").accepted.collect()


def test_fail_mode_passes_clean_input(spark):
    clean = spark.createDataFrame([(1, "1::2::3::4"), (2, "5::6::7::8::")], "line_no bigint, line string")
    assert ingest.parse_export_strict(clean, on_error="fail").accepted.count() == 2


def test_comma_dialect(spark):
    # Made-up behaviour-log lines: header, byte-order mark, padding, doubled separator, exponent score.
    rows = [
        ("f", "user_id,item_id,score,ts"),
        ("f", "﻿1,2,3,4"),
        ("f", " 1, 2, 3, 4 "),
        ("f", "1,,2,3,4"),
        ("f", "1,2,1.59e2,1508221762"),
        ("f", "53,1210793742,159,1508221762,app,android"),
        ("f", "1;2;3;4"),
        ("f", "1,2,3,4\r"),
    ]
    df = spark.createDataFrame(rows, "log_file string, line string")
    parsed = ingest.parse_history(df)
    got = sorted((r["user_id"], r["item_id"], r["rating"], r["ts"]) for r in parsed.accepted.collect())
    assert got == sorted([(1, 2, 3.0, 4), (1, 2, 159.0, 1508221762), (53, 1210793742, 159.0, 1508221762), (1, 2, 3.0, 4)])
    assert parsed.rejected.count() == 4


def test_messages_keep_retries_and_reject_payload_shapes(spark):
    # Made-up topic messages: a retry at a later offset, a tombstone, an empty and a JSON payload.
    rows = [
        (0, 0, "1", "1,2,3,4"),
        (0, 1, "1", "1,2,3,4"),
        (0, 2, None, None),
        (0, 3, "9", ""),
        (0, 4, None, '{"user":1,"item":2,"score":3}'),
        (1, 0, "5", " 5 , 6 , 7 , 8\n"),
    ]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, msg_key string, msg_value string").withColumn(
        "msg_time", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp()
    )
    parsed = ingest.parse_messages(df)
    assert sorted((r["topic_partition"], r["msg_offset"]) for r in parsed.accepted.collect()) == [(0, 0), (0, 1)]
    assert parsed.rejected.count() == 4
