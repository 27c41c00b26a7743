"""Exact search for the vectors with the largest inner products.

The top level of a cover tree, fitted on a bounded sample, deals all vectors to shards; a shard of
very many vectors, such as copies of one, is cut further. A query's kth score within the sample is a
floor for its kth score overall, and it visits only the shards whose covering radius leaves room
above that floor. In each shard a dual-tree search meets the queries, in blocks, with the data.

Defined results: vectors that are null or hold a null or non-finite component take no part. Shorter
vectors count as padded with zeros. Rows that
repeat another in id and vector count once; a query has no answers under its own id, and is answered
once for each of its vectors. An
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recforge.llm.common import groups_for, stored
from recforge.llm.cover_tree import NONE, farthest_first, largest_products

POINTS = "id bigint, query boolean, vector array<bigint>"


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of one matrix, short ones padded with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), at] = lists.flatten().to_numpy()
    return out


def whole_steps(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, scale: int) -> DataFrame:
    """Usable vectors with each component x as floor(scale * x)."""
    x = F.transform(vector_col, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("bigint").alias("id"), is_query.alias("query"),
        F.transform(x, lambda v: F.floor(v * scale).cast("bigint")).alias("vector"),
    )


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding", per_shard: int = 50_000, per_block: int = 10_000, sample_rows: int = 10_000) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best other vectors for each query row."""
    spark = vectors.sparkSession
    points = stored(whole_steps(vectors, id_col, vector_col, is_query, scale).distinct(), "top-k")
    n, width = points.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards = groups_for(spark, n, per_shard)
    drawn = points.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // sample_rows))) == 0).select("id", "vector").toArrow()
    sample, sample_ids = _matrix(drawn["vector"], width), drawn["id"].to_numpy()
    centres = sample[farthest_first(sample.astype(np.float64), shards)[0]].astype(np.float64) if len(sample) else np.zeros((1, width))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = (centres**2).sum(1)
        for batch in batches:
            rows = _matrix(batch["vector"], width).astype(np.float64)
            node = (norms - 2 * rows @ centres.T).argmin(1)
            away = np.linalg.norm(rows - centres[node], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(away), *batch.columns], names=["node", "away", *batch.schema.names])

    placed = stored(points.mapInArrow(place, f"node bigint, away double, {POINTS}"), "top-k-placed")
    nodes = placed.groupBy("node").agg(F.max("away").alias("radius"), F.count("*").alias("n")).orderBy("node").toPandas()
    # A node with more than its share is cut into pieces that queries visit one by one.
    pieces = np.ceil(nodes["n"].to_numpy() / max(1, n / shards)).astype(np.int64)
    first = np.cumsum(pieces) - pieces
    middle, radius = centres[nodes["node"].to_numpy()], nodes["radius"].to_numpy()
    cut = spark.createDataFrame(
        list(zip(nodes["node"].tolist(), first.tolist(), pieces.tolist())), "node bigint, first bigint, pieces bigint"
    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = _matrix(batch["vector"], width), batch["id"].to_numpy()
            scores = rows.astype(np.float64) @ sample.T
            scores[ids[:, None] == sample_ids[None, :]] = NONE
            floor = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(rows), float(NONE))
            reach = rows @ middle.T + np.linalg.norm(rows, axis=1)[:, None] * radius[None, :]
            query, node = np.nonzero(reach * (1 + 1e-9) + 1 >= floor[:, None])
            query, node = np.repeat(query, pieces[node]), np.repeat(node, pieces[node])
            new = np.r_[True, (query[1:] != query[:-1]) | (node[1:] != node[:-1])][: len(query)]
            place_in = np.arange(len(query)) - np.flatnonzero(new)[np.cumsum(new) - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(first[node] + place_in), pa.array(floor[query] - 1), *(c.take(pa.array(query)) for c in (batch["id"], batch["vector"]))],
                names=["shard", "floor", "id", "vector"],
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shards come one after the other, each with its data first; its queries are met in blocks."""
        shard, data, asked = None, [], []

        def answers() -> pa.RecordBatch:
            queries, held = pa.Table.from_batches(asked), pa.Table.from_batches(data)
            names = queries["id"].to_numpy()
            ids, scores = largest_products(
                _matrix(queries["vector"], width), names, _matrix(held["vector"], width), held["id"].to_numpy(), k,
                np.maximum(queries["floor"].to_numpy(), float(NONE)).astype(np.int64),
            )
            query, _ = found = np.nonzero(scores > NONE)
            columns = [names[query], queries["key"].to_numpy()[query], ids[found], scores[found]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "key", "vec_id", "score"])

        for batch in batches:
            own, is_query = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.r_[0, np.flatnonzero((own[1:] != own[:-1]) | (is_query[1:] != is_query[:-1])) + 1, len(own)] if len(own) else [0]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if own[low] != shard:
                    if data and asked:
                        yield answers()
                    shard, data, asked = own[low], [], []
                (asked if is_query[low] else data).append(batch.slice(low, high - low))
                if data and sum(map(len, asked)) >= per_block:
                    yield answers()
                    asked = []
        if data and asked:
            yield answers()

    asked = placed.where("query").select("id", "vector").mapInArrow(visit, "shard bigint, floor double, id bigint, vector array<bigint>")
    held = placed.join(F.broadcast(cut), "node").select(  # one row for each node
        (F.col("first") + F.pmod(F.xxhash64("id"), "pieces")).alias("shard"), F.lit(None).cast("double").alias("floor"), "id", "vector"
    )
    # Every vector is sent once, however many queries there are.
    met = held.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True))).withColumn("key", F.xxhash64("vector"))
    found = met.repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(
        search, "query_id bigint, key bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
