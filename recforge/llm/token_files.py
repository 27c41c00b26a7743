"""Tokenised corpora as binary files of ids with compact document boundaries.

A file holds the ids of consecutive documents in ascending order of document id, one array without
gaps, then its index: document ids and boundaries in Elias-Fano form, and a fixed tail:

    ids | document ids | boundaries | first document id, three section sizes, bytes an id, b"TOKS"

Everything is little-endian; ids take two bytes if the vocabulary allows. Boundary i is the number
of ids up to the end of document i, so a document is found without a table of 64-bit offsets.

Each task writes files under names of their own and reports them in a manifest, which is committed
as one table: a repeated task leaves an unlisted file at worst. The folder must be shared by all
executors, on a file system that pyarrow can reach.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recforge.llm.common import id_or_lowest, null_if_no_id, shuffle_partitions
from recforge.llm.elias_fano import EliasFano
from recforge.llm.tokens import encoder, tokenizer_file
from recforge.sources.paths import new_run_dir

TAIL = struct.Struct("<qQQQB4s")
MARK = b"TOKS"
MANIFEST = "file string, first bigint, part int, n_docs bigint, n_ids bigint"
READ_BYTES = 8 << 20


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """pyarrow's file system for a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(f"file://{folder[5:]}" if folder.startswith("file:/") and not folder.startswith("file://") else folder)


class Writer:
    """One file: ids as they come, the index at the end."""

    def __init__(self, folder: str, dtype: np.dtype):
        system, path = open_folder(folder)
        self.name, self.dtype = f"{uuid.uuid4().hex}.ids", dtype
        self.out = system.open_output_stream(f"{path}/{self.name}")
        self.docs: list[int] = []
        self.sizes: list[int] = []

    def add(self, doc: int, ids: bytes) -> None:
        self.out.write(ids)
        self.docs.append(doc)
        self.sizes.append(len(ids) // self.dtype.itemsize)

    def close(self) -> int:
        """Write the index; returns the number of ids."""
        ends = np.cumsum(self.sizes)
        docs = np.array(self.docs, np.int64).view(np.uint64) - np.array(self.docs[:1], np.int64).view(np.uint64)
        sections = [EliasFano.encode(docs), EliasFano.encode(ends)]
        total = int(ends[-1])
        for s in sections:
            self.out.write(s)
        self.out.write(TAIL.pack(self.docs[0], total, *map(len, sections), self.dtype.itemsize, MARK))
        self.out.close()
        return total


class Reader:
    """Random access to the documents of one file."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        end = self.file.size() - TAIL.size
        first, self.n_ids, docs, ends, width, mark = TAIL.unpack(self.file.read_at(TAIL.size, end))
        if mark != MARK:
            raise ValueError(f"{name} is not a token file")
        self.dtype = np.dtype(f"<u{width}")
        index = self.file.read_at(docs + ends, end - docs - ends)
        self.doc_ids, self.ends, self.first = EliasFano.decode(index[:docs]), EliasFano.decode(index[docs:]), first

    def __len__(self) -> int:
        return len(self.ends)

    def read(self, start: int, end: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.dtype)

    def __getitem__(self, i: int) -> tuple[int, np.ndarray]:
        """The i-th document's id and token ids."""
        start = self.ends[i - 1] if i else 0
        return (self.doc_ids[i] + self.first), self.read(start, self.ends[i])

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(document ids, ends counted from the file's start, ids) of runs of whole documents."""
        docs = (self.doc_ids.all() + np.array([self.first], np.int64).view(np.uint64)).view(np.int64)
        ends, i, start = self.ends.all().astype(np.int64), 0, 0
        while i < len(ends):
            j = max(i + 1, int(np.searchsorted(ends, start + READ_BYTES, side="right")))
            yield docs[i:j], ends[i:j], self.read(start, int(ends[j - 1]))
            i, start = j, int(ends[j - 1])

    def close(self) -> None:
        self.file.close()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Tokenise every text, append ``end_id`` to each, and write files and manifest into ``folder``.

    A null text is empty. A null id sorts first. An empty table gives an empty manifest.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, writer = encoder(tokenizer), None
        end = np.array([end_id], coder.dtype).tobytes()
        for batch in batches:
            if batch.num_rows and writer is None:
                writer = Writer(folder, coder.dtype)
            for doc, ids in zip(batch["doc"].to_pylist(), coder.encode(batch["text"].to_pylist())):
                writer.add(doc, ids + end)
        if writer:
            total = writer.close()
            row = {"file": writer.name, "first": writer.docs[0], "part": TaskContext.get().partitionId(), "n_docs": len(writer.docs), "n_ids": total}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("file", pa.string()), ("first", pa.int64()), ("part", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    (
        docs.select(id_or_lowest(id_col).alias("doc"), F.col(text_col).alias("text"))
        .repartitionByRange(shuffle_partitions(spark), "doc").sortWithinPartitions("doc")
        .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``folder``, from its files.

    ``start`` counts the ids of all documents before; the checksum covers the document's ids as
    little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                reader, done = Reader(folder, name), 0
                for docs, ends, ids in reader.blocks():
                    starts = np.r_[done, ends[:-1]]
                    wide = memoryview(ids.astype("<u4").tobytes())
                    sums = [zlib.crc32(wide[4 * (a - done) : 4 * (b - done)]) for a, b in zip(starts.tolist(), ends.tolist())]
                    done = int(ends[-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs), pa.array(starts + before), pa.array(ends - starts), pa.array(sums, pa.int64())],
                        names=["doc", "start", "n_tokens", "ids_crc32"],
                    )
                reader.close()

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    found = files.repartition(shuffle_partitions(spark)).select("file", "before").mapInArrow(
        read, "doc bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return found.select(null_if_no_id("doc").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def round_trip(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` into a fresh shared folder and return what :func:`read_tokens` finds there."""
    folder = new_run_dir(docs.sparkSession, "token-files")
    write_tokens(docs, folder, tokenizer or tokenizer_file(), end_id)
    return read_tokens(docs.sparkSession, folder)
