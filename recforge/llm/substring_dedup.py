"""Removal of passages that repeat across documents.

Every window of consecutive words gets a Rabin-Karp hash of 80 bits. Documents are dealt to batches
by ranges of their ids, so "a document with a smaller id has it" is settled inside a batch, or means
that an earlier batch has it. A batch sends each of its distinct hashes once, packed and sorted, to
the group that counts this part of the hash range; however often a passage occurs, a group gets it
once from each batch. The answer is one bit for each hash. The batch then merges its repeated
windows into maximal intervals and removes their words.

At this width one false removal is expected for about 10^12 distinct windows. Batches and groups are
sized by bytes. A batch sends a group nothing if it has none of its hashes, so packed rows never
outnumber the windows, however many batches and groups there are.

Defined results: a null text has no words. A null id sorts below all others. Rows that repeat an id
are not compared with each other. An empty table gives an empty one. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recforge.llm.common import groups_for, id_or_lowest, null_if_no_id

BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)  # odd, so they can be inverted
PACKED = 10  # bytes of a hash: all 8 of the first base, 2 of the second


def window_hashes(words: np.ndarray, window: int, base: np.uint64) -> np.ndarray:
    """Hash of every window over the words' hashes: sum of word x base^(place from the end).

    Rolling, in closed form: differences of one running sum over word / base^place.
    """
    n = len(words)
    if n < window:
        return np.zeros(0, np.uint64)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    powers = np.full(n, inverse, np.uint64)
    powers[0] = 1
    sums = np.r_[np.uint64(0), np.cumsum(words * np.cumprod(powers))]
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return (sums[window:] - sums[:-window]) * np.cumprod(powers)[window - 1 :]


class Windows:
    """The windows of one batch of documents, in order of document id."""

    def __init__(self, batch: pa.Table, window: int):
        self.batch = batch.sort_by("doc")
        self.window = window
        self.words = [(t.as_py() or "").encode().split() for t in self.batch["text"]]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for ws in self.words for w in ws), np.uint64, self.sizes.sum())
        first, second = (window_hashes(hashes, window, b) for b in BASES)
        # Windows that begin in one document and end in the next don't count.
        left = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(hashes))
        self.starts = np.flatnonzero(left[: len(first)] >= window)
        doc = np.repeat(self.batch["doc"].to_numpy(), self.sizes)[self.starts]
        keys = np.empty(len(self.starts), [("a", ">u8"), ("b", ">u2")])
        keys["a"], keys["b"] = first[self.starts], second[self.starts] >> np.uint64(48)
        order = np.lexsort((self.starts, keys["b"], keys["a"]))
        new = np.r_[True, keys[order][1:] != keys[order][:-1]][: len(order)]
        #: Distinct hashes in ascending order; for each window, which it has, and whether a smaller
        #: document of this batch has it too.
        self.keys = keys[order][new]
        self.key_of = np.empty(len(order), np.int64)
        self.key_of[order] = np.cumsum(new) - 1
        self.seen = doc > doc[order][new][self.key_of] if len(order) else np.zeros(0, bool)

    def remove(self, before: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Texts without the words under repeated windows, and how many words each lost.
        ``before`` tells for each distinct hash whether an earlier batch has it."""
        repeated = self.starts[self.seen | before[self.key_of]]
        steps = np.zeros(int(self.sizes.sum()) + 1, np.int64)
        np.add.at(steps, repeated, 1)
        np.add.at(steps, repeated + self.window, -1)
        covered = np.cumsum(steps)[:-1] > 0
        texts, lost, at = [], np.zeros(len(self.words), np.int64), 0
        for i, words in enumerate(self.words):
            gone = covered[at : at + len(words)]
            at += len(words)
            lost[i] = np.count_nonzero(gone)
            if lost[i]:
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            texts.append(b" ".join(words).decode())
        return texts, lost


def _groups_of(keys: np.ndarray, groups: int) -> np.ndarray:
    """Where each group's part of the sorted hashes begins, and the end."""
    bounds = [(g << 64) // groups for g in range(1, groups)]
    return np.r_[0, np.searchsorted(keys["a"].astype(np.uint64), np.array(bounds, np.uint64)), len(keys)]


def _batch_of(bounds: list[int], column: str) -> Column:
    """The range of ids that ``column`` falls into."""

    @F.pandas_udf("bigint")
    def find(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(bounds, np.int64), ids.to_numpy(), side="left"))

    return find(column)


def dedup_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                   batch_bytes: int = 8 << 20, group_bytes: int = 32 << 20) -> DataFrame:
    """``<id_col>, text, n_words, n_removed`` for every row of ``docs``.

    A word goes if a window of ``window`` words covers it that a document with a smaller id has
    too, judged on the texts as they came. ``text`` is what is left, joined by single spaces.
    """
    spark = docs.sparkSession
    texts = docs.select(id_or_lowest(id_col).alias("doc"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = groups_for(spark, size, batch_bytes)
    cuts = [i / n_batches for i in range(1, n_batches)]
    bounds = texts.agg(F.percentile_approx("doc", cuts, 50 * n_batches)).first()[0] or []
    batches = texts.select(_batch_of(sorted(set(bounds)), "doc").alias("batch"), "doc", "text").groupBy("batch")
    groups = groups_for(spark, 2 * size, group_bytes)  # a word takes about half as many bytes as its window's hash

    def send(key: tuple, batch: pa.Table) -> pa.Table:
        keys = Windows(batch, window).keys
        at = _groups_of(keys, groups)
        full = np.flatnonzero(np.diff(at))
        # Byte by byte: the leading bytes of sorted hashes repeat, so they compress well.
        planes = [np.ascontiguousarray(keys[at[g] : at[g + 1]].view(np.uint8).reshape(-1, PACKED).T).tobytes() for g in full]
        return pa.table({"part": full, "batch": [key[0].as_py()] * len(full), "hashes": pa.array(planes, pa.binary())})

    def answer(part: pa.Table) -> pa.Table:
        part = part.sort_by("batch")
        packed = [np.frombuffer(h.as_py(), np.uint8).reshape(PACKED, -1).T for h in part["hashes"]]
        keys = np.ascontiguousarray(np.concatenate(packed)).view([("a", ">u8"), ("b", ">u2")]).ravel()
        order = np.lexsort((np.arange(len(keys)), keys["b"], keys["a"]))
        before = np.zeros(len(keys), bool)
        before[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        ends = np.cumsum([len(p) for p in packed])[:-1]
        bits = [np.packbits(b).tobytes() for b in np.split(before, ends)]
        return pa.table({"part": part["part"], "batch": part["batch"], "before": pa.array(bits, pa.binary())})

    def finish(batch: pa.Table, answers: pa.Table) -> pa.Table:
        found = Windows(batch, window)
        at = _groups_of(found.keys, groups)
        before = np.zeros(len(found.keys), bool)
        for part, bits in zip(answers["part"].to_pylist(), answers["before"].to_pylist()):
            size = at[part + 1] - at[part]
            before[at[part] : at[part + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
        left, lost = found.remove(before)
        return pa.table({"doc": found.batch["doc"], "text": pa.array(left, pa.string()), "n_words": found.sizes, "n_removed": lost})

    answers = (
        batches.applyInArrow(send, "part bigint, batch bigint, hashes binary")
        .groupBy("part").applyInArrow(answer, "part bigint, batch bigint, before binary")
    )
    kept = batches.cogroup(answers.groupBy("batch")).applyInArrow(
        finish, "doc bigint, text string, n_words bigint, n_removed bigint"
    )
    return kept.select(null_if_no_id("doc").alias(id_col), "text", "n_words", "n_removed")
