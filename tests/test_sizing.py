"""Size checks: broadcast only under the budget, spread only under-split inputs."""

from __future__ import annotations

from recforge.operators import ingest, profile, sizing


def _plan(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_spread_leaves_well_split_inputs_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 10000, numPartitions=cores * 2)
    assert sizing.spread(wide) is wide
    narrow = spark.range(0, 10000, numPartitions=1)
    spread = sizing.spread(narrow)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread.collect()) == list(range(10000))


def test_broadcast_follows_the_budget(spark):
    df = spark.range(0, 1000).selectExpr("cast(id as int) id")
    assert sizing.fits(df, 100, budget=1000 * 100)
    assert not sizing.fits(df, 100, budget=1000 * 100 - 1)
    assert "broadcast" in _plan(sizing.maybe_broadcast(df, 100, budget=10**9)).lower()
    assert "broadcast" not in _plan(sizing.maybe_broadcast(df, 100, budget=10)).lower()


def test_groupings_of_many_rows_get_more_tasks(spark, monkeypatch):
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    rows = spark.range(0, 20 * few).selectExpr("'log' source", "cast(id % 7 as int) user_id", "cast(id % 5 as int) item_id", "1D rating", "id ts")
    assert sizing.deal(rows, 10 * few, "user_id") is rows
    profiled = profile.ratings_profile(rows, 20 * few)
    reported = ingest.quality_report([("log", rows, rows)])
    for df in (profiled, reported):
        assert f"], {2 * few}\n" in _plan(df)
        row = df.first()
        assert (row["n_rows"], row["n_users"], row["n_items"], row["n_pairs"]) == (20 * few, 7, 5, min(35, 20 * few))
