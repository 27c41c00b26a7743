"""Split, derived rating tables and profiles."""

from __future__ import annotations

import datetime as dt

from recforge.operators import prepare, profile
from recforge.plans import queries


def test_ratings_from_events_rules(spark):
    # Made-up events: known and unknown types, bad props, large ids.
    t = dt.datetime(2024, 1, 2, 3, 4, 5, 600000)
    rows = [
        (1, t, 10, "purchase", '{"k": 7}'),
        (2, t, 10, "Purchase", '{"k": 7}'),
        (3, t, None, "view", '{"k": 7}'),
        (4, t, 11, "click", "not json"),
        (5, t, 11, "click", '{"k": 7.5}'),
        (6, t, 11, "error", '{"k": "12"}'),
        (7, t, 3000000000, "view", '{"k": 1}'),
        (8, t, 12, "signup", '{"k": 99999999999}'),
        (8, t, 12, "signup", '{"k": 5}'),
    ]
    ev = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, props string")
    got = sorted(map(tuple, prepare.ratings_from_events(ev).collect()))
    secs = int((t - dt.datetime(1970, 1, 1)).total_seconds())
    assert got == sorted([(10, 7, 5.0, secs), (11, 12, 1.0, secs), (12, 5, 4.0, secs)])


def test_profiles_agree_with_each_other(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    uni = queries.unified(spark, base)
    prof = {r["source"]: r for r in profile.ratings_profile(uni).collect()}
    approx = {r["source"]: r for r in profile.approx_distinct_counts(uni).collect()}
    for s, r in prof.items():
        for c in ("n_users", "n_items", "n_pairs"):
            assert abs(approx[s][c] - r[c]) <= 0.05 * r[c]
    per_user = profile.ratings_per_user(uni).groupBy().sum("n_ratings").first()[0]
    assert per_user == uni.count()


def test_as_ratings_types_and_drops_unusable_rows(spark):
    from recforge.operators import ingest

    df = spark.createDataFrame(
        [(1, 2, "4.5", 10), (3000000000, 2, "1", 11), (5, None, "2", 12), (6, 7, "NaN", 13), (8, 9, "x", 14)],
        "who bigint, what int, stars string, at bigint",
    )
    out = ingest.as_ratings(df, "who", "what", "stars", "at")
    assert out.schema.simpleString() == "struct<user_id:int,item_id:int,rating:double,ts:bigint>"
    assert [tuple(r) for r in out.collect()] == [(1, 2, 4.5, 10)]
