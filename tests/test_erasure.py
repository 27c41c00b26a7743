"""Erasing users: everything that names them goes, everything else stays."""

from __future__ import annotations

from collections import Counter

from recforge.operators import erasure
from recforge.sources import paths


def test_erases_only_what_names_the_users(spark):
    # Lines made up for the test, some of them broken.
    lines = ["5::1::3::9", "5::1::3::9", " 005 ::x", "user 5", "55::5::3::9", "-5::1::1::1", "", "no digits", "99999999999999999999999::5", "1-5"]
    gone = {0, 1, 2, 3, 5}
    messages = [(0, 0, "5", "7,1,1,1"), (0, 1, None, "5,1,1,1"), (0, 2, "5", "5,1,1,1"), (0, 3, "5", "-5,1,1,1"), (0, 4, None, None), (0, 5, "6", "6,5,5,5"), (0, 5, "6", "6,5,5,5")]
    tables = {
        "rating_lines": spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string"),
        "history_lines": spark.createDataFrame([("a", "5,1,1,1"), ("a", "4,5,1,1")], "log_file string, line string"),
        "rating_messages": spark.createDataFrame(messages, "topic_partition int, msg_offset bigint, msg_key string, msg_value string"),
        "user_vectors": spark.createDataFrame([(5, [1.0]), (4, [None])], "user_id bigint, features array<float>"),
    }
    users = spark.createDataFrame([(5,), (5,), (-5,), (1234,), (None,)], "user_id int")
    out = paths.new_run_dir(spark, "test_erasure")
    receipt = sorted(tuple(r) for r in erasure.erase(users, tables, out).collect())
    assert receipt == [(-5, 1, 0, 1, False), (5, 4, 1, 4, True), (1234, 0, 0, 0, False)]
    kept = {name: spark.read.parquet(f"{out}/{name}") for name in tables}
    assert [kept[n].columns for n in tables] == [tables[n].columns for n in tables]
    assert sorted(r.line_no for r in kept["rating_lines"].collect()) == [n for n in range(len(lines)) if n not in gone]
    assert Counter(tuple(r) for r in kept["rating_messages"].collect()) == Counter(messages[4:])
    assert [tuple(r) for r in kept["user_vectors"].collect()] == [(4, [None])]
    again = erasure.erase(users, kept, f"{out}/again").collect()
    assert all(tuple(r)[1:] == (0, 0, 0, False) for r in again) and len(again) == 3
