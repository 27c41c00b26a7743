"""Plain-text readers: export files with line numbers and log directories."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from recforge.operators import ingest
from recforge.sources import text


def test_export_text_numbers_lines_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="recforge-text-")
    # Made-up export lines, plus a blank and a broken one.
    lines = [f"{u}::{u + 1}::{u % 5 + 1}::1424380312" for u in range(3000)] + ["", "bad line"]
    with open(os.path.join(folder, "ratings.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    df = text.read_export_text(spark, os.path.join(folder, "ratings.txt"))
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == list(range(1, len(lines) + 1))
    assert [r["line"] for r in rows] == lines
    parsed = ingest.parse_export_strict(df)
    assert parsed.accepted.count() == 3000 and parsed.rejected.count() == 2


def test_log_dir_reads_every_file_each_time(spark):
    folder = tempfile.mkdtemp(prefix="recforge-logs-")
    # Made-up behaviour-log files; the second one opens with a header line.
    os.makedirs(os.path.join(folder, "2024-01-01"))
    with open(os.path.join(folder, "2024-01-01", "node-0.log"), "w") as f:
        f.write("53,1210793742,159,1508221762\n53,1286513,9,1508221762\n")
    assert text.read_log_dir(spark, folder).count() == 2
    os.makedirs(os.path.join(folder, "2024-01-02"))
    with open(os.path.join(folder, "2024-01-02", "node-1.log"), "w") as f:
        f.write("user_id,item_id,score,ts\n7,8,3,1508221762\n")
    lines = text.read_log_dir(spark, folder)
    assert lines.count() == 4
    parsed = ingest.parse_history(lines)
    assert parsed.accepted.count() == 3 and parsed.rejected.count() == 1
    assert {r["log_file"].rsplit("/", 1)[-1] for r in parsed.accepted.collect()} == {"node-0.log", "node-1.log"}


@pytest.mark.parametrize("split_bytes", [7, 64, 1 << 27])
def test_positions_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    """Files of several sizes, line ends of all kinds, blank lines and a missing last line end."""
    files = {"b.txt": "1::2::3::4\r\n\n5::6::7::8\rlast one\n" * 9, "a.txt": "1::2::3::4", "sub/c.txt": "\n\n1::1::1::1\n", "d.txt": ""}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = sorted((r.file.rsplit("/", 1)[1], r.pos, r.line, r.accepted) for r in ingest.import_folder(spark, str(tmp_path)).collect())
        numbered = [r.line for r in text.read_export_text(spark, str(tmp_path)).orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    own = {name: re.split("\r\n|\r|\n", t) for name, t in files.items()}
    own = {name: x[:-1] if x[-1] == "" else x for name, x in own.items()}
    assert got == sorted((n.split("/")[-1], k, x, x.count("::") == 3) for n, xs in own.items() for k, x in enumerate(xs, 1))
    assert numbered == [x for name in sorted(own) for x in own[name]]
