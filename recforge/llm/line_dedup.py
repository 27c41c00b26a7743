"""Removal of lines that many documents share, such as menus, licences and footers.

Every line long enough to count becomes a 96-bit hash with its document and position. The hashes
are range-partitioned with document and position as further sort keys, so a line that a third of
all documents hold spreads over many partitions. Each partition streams its sorted rows and meets a
line's documents from the largest id down: the first is kept, the others lose the line if enough
documents hold it. Only a partition's first and last line can reach into its neighbours; their rows
are left open and settled by an aggregate over those few keys. The decisions return to the
documents as one compressed keep bitmap each.

Defined results: a null or empty text is one empty line. A null id sorts below all others. Rows that
repeat an id count as one document; each keeps its own text. An empty table gives an empty one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.llm.common import id_or_lowest, null_if_no_id, shuffle_partitions, stored

BLANKS = " \t\n\x0b\x0c\r"
LINES = "key bigint, check int, doc bigint, row int, line int"
DECISIONS = f"{LINES}, open boolean"


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` tells apart rows that share an id."""
    text = F.col(text_col)
    return docs.select(id_or_lowest(id_col).alias("doc"), F.hash(text).alias("row"), text.alias("text"))


def line_hashes(min_chars: int):
    """Batches of texts to one row for each line whose key has at least ``min_chars``.

    The key is the line without blanks at its ends and with A-Z in lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, rows, lines = [], [], [], []
            for doc, row, text in zip(*(batch[n].to_pylist() for n in ("doc", "row", "text"))):
                for i, line in enumerate((text or "").split("\n")):
                    key = line.strip(BLANKS)
                    if len(key) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key.encode().lower()))
                        docs.append(doc)
                        rows.append(row)
                        lines.append(i)
            parts = np.frombuffer(b"".join(digests), [("key", "<i8"), ("check", "<i4"), ("rest", "<i4")])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(parts["key"])), pa.array(np.ascontiguousarray(parts["check"])),
                 pa.array(docs, pa.int64()), pa.array(rows, pa.int32()), pa.array(lines, pa.int32())],
                names=["key", "check", "doc", "row", "line"],
            )

    return run


def stream_decisions(min_docs: int):
    """Sorted line rows of one partition to the rows that lose their line, and the open ones."""

    def decide(rows: dict[str, np.ndarray], first: bool, last: bool) -> pa.RecordBatch:
        key, check, doc = rows["key"], rows["check"], rows["doc"]
        starts = np.r_[True, (key[1:] != key[:-1]) | (check[1:] != check[:-1])]
        new_doc = starts | np.r_[True, doc[1:] != doc[:-1]]
        at = np.flatnonzero(starts)
        run = np.cumsum(starts) - 1
        n_docs = np.add.reduceat(new_doc.astype(np.int64), at)
        drop = (n_docs >= min_docs)[run] & (doc != doc[at][run])
        edge = (first & (run == 0)) | (last & (run == run[-1]))
        take = drop | edge
        return pa.RecordBatch.from_arrays(
            [pa.array(v[take]) for v in rows.values()] + [pa.array(edge[take])], names=[*rows, "open"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []  # the last line so far, which may go on
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {n: batch[n].to_numpy(zero_copy_only=False) for n in batch.schema.names}
            same = (rows["key"] == rows["key"][-1]) & (rows["check"] == rows["check"][-1])
            cut = int(np.argmax(same))
            if cut == 0 and (not held or held[-1]["key"][-1] == rows["key"][0] and held[-1]["check"][-1] == rows["check"][0]):
                held.append(rows)
                continue
            done = [*held, {n: v[:cut] for n, v in rows.items()}]
            held = [{n: v[cut:] for n, v in rows.items()}]
            yield decide({n: np.concatenate([d[n] for d in done]) for n in rows}, first, False)
            first = False
        if held:
            yield decide({n: np.concatenate([d[n] for d in held]) for n in held[0]}, first, True)

    return run


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                  min_docs: int = 3) -> DataFrame:
    """``doc, row, line`` of every line to drop: its key is in at least ``min_docs`` documents, and
    this document does not have the largest id among them."""
    order = ["key", "check", F.desc("doc"), "row", "line"]
    lines = (
        _texts(docs, id_col, text_col).mapInArrow(line_hashes(min_chars), LINES)
        .repartitionByRange(shuffle_partitions(docs.sparkSession), *order)
        .sortWithinPartitions(*order)
    )
    found = stored(lines.mapInArrow(stream_decisions(min_docs), DECISIONS), "line-dedup")
    # At most two open keys for each partition, so their totals are small whatever the input.
    totals = (
        found.where("open").groupBy("key", "check", "doc").agg(F.lit(1).alias("one"))
        .groupBy("key", "check").agg(F.count("one").alias("n_docs"), F.max("doc").alias("keeper"))
    )
    settled = (
        found.where("open").join(F.broadcast(totals), ["key", "check"])
        .where((F.col("n_docs") >= min_docs) & (F.col("doc") != F.col("keeper")))
    )
    return found.where("not open").select("doc", "row", "line").unionAll(settled.select("doc", "row", "line"))


def bitmaps(lines: pd.Series) -> pd.Series:
    """A compressed bitmap with a zero for each dropped line, in whole bytes up to the last of them."""

    def pack(dropped: np.ndarray) -> bytes:
        keep = np.ones((dropped.max() // 8 + 1) * 8, bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return lines.map(pack)


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """``doc, row, keep``: a compressed keep bitmap for each document that loses lines."""
    return dropped.groupBy("doc", "row").agg(F.pandas_udf(bitmaps, "binary")(F.collect_list("line")).alias("keep"))


def kept_lines(texts: pd.Series, keep_maps: pd.Series) -> pd.DataFrame:
    """What the keep bitmaps leave of the texts, the number of lines before and the number dropped."""
    out = []
    for text, bitmap in zip(texts, keep_maps):
        lines = (text or "").split("\n")
        n = len(lines)
        if bitmap is not None:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n].tolist()
            lines = [x for x, k in zip(lines, keep + [1] * (n - len(keep))) if k]
        out.append(("\n".join(lines), n, n - len(lines)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                min_docs: int = 3) -> DataFrame:
    """``<id_col>, text, n_lines, n_dropped`` for every row of ``docs``.

    ``text`` is what is left after dropping the lines of :func:`dropped_lines`, ``n_lines`` counts
    the lines before. Other columns are ignored.
    """
    maps = keep_bitmaps(dropped_lines(docs, id_col, text_col, min_chars, min_docs))
    apply = F.pandas_udf(kept_lines, "text string, n_lines bigint, n_dropped bigint")
    return (
        _texts(docs, id_col, text_col).join(maps, ["doc", "row"], "left")
        .select(null_if_no_id("doc").alias(id_col), apply("text", "keep").alias("kept"))
        .select(id_col, "kept.*")
    )
