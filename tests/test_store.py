"""Exports, model persistence and versioned publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from recforge.operators.positions import with_position
from recforge.plans import queries


def _factors(spark):
    users = spark.createDataFrame([(1, [0.5, -1.25]), (2, [3.0e-8, 1.0e9])], "id int, features array<float>")
    items = spark.createDataFrame([(7, [1.0, 2.0])], "id int, features array<float>")
    return users, items


def test_positions_are_consecutive_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g")).repartition(6)
    out = with_position(df, "pos", [F.col("g").desc(), F.col("k").asc()]).collect()
    assert [r["pos"] for r in out] == list(range(1, 5001))
    keys = [(-r["g"], r["k"]) for r in out]
    assert keys == sorted(keys)


def test_predictions_by_user_desc_order(spark, data_dir):
    rows = queries.predictions_by_user_desc(spark, f"{data_dir}/sf0.01").collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["user_id"], r["item_id"], r["line_no"]) for r in rows]
    assert keys == sorted(keys)


def test_positions_with_ties_and_any_partitioning(spark):
    import random

    rng = random.Random(7)
    for parts in (1, 3, 12):
        rows = [(rng.randint(0, 20), rng.randint(0, 5)) for _ in range(2000)]
        df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
        out = with_position(df, "pos", [F.col("a").desc(), F.col("b").asc()]).collect()
        assert sorted(r["pos"] for r in out) == list(range(1, 2001))
        by_pos = sorted(out, key=lambda r: r["pos"])
        keys = [(-r["a"], r["b"]) for r in by_pos]
        assert keys == sorted(keys)
        assert sorted((r["a"], r["b"]) for r in out) == sorted(rows)
