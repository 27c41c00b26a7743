"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Equal fingerprints are merged first, so a group of copies of any size is one point. A vantage-point
tree, fitted on a bounded sample, deals the distinct fingerprints to shards such that every close
pair shares a shard; each shard finds its links exactly with a tree of its own and returns one link
per point at most. The links of all shards are then joined to components.

Defined results: a text without words has fingerprint zero and links like any other. A null id never
names a component; a component of null ids only has a null name. Rows that repeat an id are
fingerprinted each. An empty table gives an empty one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.llm.common import groups_for, id_or_lowest, stored
from recforge.llm.components import components
from recforge.llm.hamming_tree import Tree, link_close

def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is 1 if more than half of the word shingles' hashes have it; signed 64-bit."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], ">u8")
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits += np.unpackbits(hashes[start : start + 4096].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, content, fp`` for every row; ``content`` is a hash of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["content"], pa.array(found, pa.int64())], names=["id", "content", "fp"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id bigint, content bigint, fp bigint")


def close_links(points: DataFrame, max_bits: int, per_shard: int = 100_000, sample_rows: int = 65_536) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints (``id, fp``), enough to connect all
    that steps of at most ``max_bits`` bits connect."""
    spark = points.sparkSession
    n = points.count()
    share = max(1, n // sample_rows)
    sample = points.where(F.pmod(F.xxhash64("fp"), F.lit(share)) == 0).select("fp").toArrow()
    tree = Tree.build(
        np.sort(sample["fp"].to_numpy()).view(np.uint64), groups_for(spark, n, per_shard), max_bits
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shard = tree.route(batch["fp"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), batch["id"].take(pa.array(at)), batch["fp"].take(pa.array(at))], names=["shard", "id", "fp"]
            )

    def link(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        low = link_close(shard["fp"].to_numpy().view(np.uint64), max_bits)
        linked = low != np.arange(len(low))
        return pa.table({"a": ids[linked], "b": ids[low[linked]]})

    dealt = points.mapInArrow(deal, "shard bigint, id bigint, fp bigint")
    return dealt.groupBy("shard").applyInArrow(link, "a bigint, b bigint")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """:func:`fingerprints` with the ``component`` of each, named by its smallest fingerprint; and the
    smallest id of each component that holds several fingerprints, in column ``name``."""
    own = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    points = stored(own.groupBy("fp").agg(F.min("id").alias("lowest")), "simhash-points")
    roots = components(close_links(points.select(F.col("fp").alias("id"), "fp"), max_bits))
    found = stored(points.join(roots, points.fp == roots.node, "left").select("fp", "lowest", F.coalesce("root", "fp").alias("component")), "simhash-groups")
    linked = found.where("fp <> component").select("component").distinct()
    names = stored(found.join(linked, "component", "left_semi").groupBy("component").agg(F.min("lowest").alias("name")), "simhash-names")
    return own.join(found, "fp"), names


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``<id_col>, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached by steps between fingerprints at most
    ``max_bits`` bits apart.
    """
    rows, names = _grouped(docs, id_col, text_col, shingle, max_bits)
    return rows.join(names, "component", "left").select(
        F.col("id").alias(id_col), "fp", F.coalesce("name", "lowest").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                      max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id, and of several
    under one id, that whose text has the smallest hash. A null id counts as the smallest."""
    rows = _grouped(docs, id_col, text_col, shingle, max_bits)[0].groupBy("component", id_or_lowest("id").alias("id"), "content").agg(
        F.count("*").alias("copies")
    )
    kept = stored(rows.groupBy("component").agg(F.min(F.struct("id", "content", "copies")).alias("row")).select("row.*"), "simhash-kept")
    same_row = (id_or_lowest(id_col) == kept["id"]) & (F.xxhash64(text_col) == kept["content"])
    single, repeated = (docs.join(kept.where(c), same_row, "left_semi") for c in ("copies = 1", "copies > 1"))
    return single.unionAll(repeated.dropDuplicates([id_col, text_col]))
