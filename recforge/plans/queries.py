"""Named jobs over a folder of tables, each a function of ``(spark, base)``.

``base`` is the folder holding the tables as ``<name>.parquet``: ``rating_lines`` (the ``::``
export), ``history_lines`` (the behaviour-log directory), ``rating_messages`` (the landed rating
topic), ``user_vectors`` / ``item_vectors`` (the published model), ``audience`` (users to
recommend for), and the shop's ``orders``, ``lineitem`` and ``events``. Jobs that write take a
fresh folder under the shared root (see :mod:`recforge.sources.paths`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recforge.operators import als, erasure, foldin, ingest, prepare, profile, scoring, serving, topk
from recforge.operators.positions import with_position
from recforge.operators.sizing import spread
from recforge.sources import paths, tables

RANK = 10
TOP_N = 10
LAMBDA = 0.01
# The account used to check single-user recommendations.
TEST_ACCOUNT = 2100000007


# ---------------------------------------------------------------- ingest


def export_strict(spark: SparkSession, base: str) -> ingest.Parsed:
    """Strict parse of the export (typed rows and quarantine)."""
    return ingest.parse_export_strict(tables.rating_lines(spark, base))


def export_lenient(spark: SparkSession, base: str) -> ingest.Parsed:
    """Lenient parse of the export (typed rows and quarantine)."""
    return ingest.parse_export_lenient(tables.rating_lines(spark, base))


def history(spark: SparkSession, base: str) -> ingest.Parsed:
    """Comma parse of the behaviour-log lines (typed rows and quarantine)."""
    return ingest.parse_history(tables.history_lines(spark, base))


def messages(spark: SparkSession, base: str) -> ingest.Parsed:
    """Comma parse of the topic payloads (typed rows and quarantine)."""
    return ingest.parse_messages(tables.rating_messages(spark, base))


def strict_ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Export lines the strict format rejects, with the reason."""
    return export_strict(spark, base).rejected


def validate_rating_export(spark: SparkSession, base: str) -> DataFrame:
    """Pass/fail verdict of the strict format over the whole export, and the first bad line."""
    return ingest.validate_export(tables.rating_lines(spark, base))


def lenient_ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Export lines the lenient rules reject, with the reason."""
    return export_lenient(spark, base).rejected


def history_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour-log lines the comma rules reject, with file and reason."""
    return history(spark, base).rejected


def message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Topic messages whose payload the comma rules reject, with the reason."""
    return messages(spark, base).rejected


def ingest_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows read, accepted and rejected, and ids held, per source and parser."""
    lines = tables.rating_lines(spark, base)
    hist = tables.history_lines(spark, base)
    msgs = tables.rating_messages(spark, base)
    return ingest.quality_report(
        [
            ("rating_lines_strict", lines, ingest.parse_export_strict(lines).accepted),
            ("rating_lines_lenient", lines, ingest.parse_export_lenient(lines).accepted),
            ("history_lines", hist, ingest.parse_history(hist).accepted),
            ("rating_messages", msgs, ingest.parse_messages(msgs).accepted),
        ]
    )


def history_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per behaviour-log file: lines, accepted, rejected, blank, repeated, ts range."""
    return profile.history_file_report(tables.history_lines(spark, base))


# ---------------------------------------------------------------- preparation


def unified(spark: SparkSession, base: str) -> DataFrame:
    """Accepted rows of export ('export'), behaviour log ('history') and topic ('stream')."""
    return prepare.unify(
        {
            "export": export_lenient(spark, base).accepted,
            "history": history(spark, base).accepted,
            "stream": messages(spark, base).accepted,
        }
    )


def unified_ratings(spark: SparkSession, base: str) -> DataFrame:
    """All accepted rows of export, behaviour log and topic, tagged by source, written as a
    typed Parquet table and read back."""
    out = paths.new_run_dir(spark, "unified_ratings")
    # Partitioned by source, so jobs that read one source prune the others.
    unified(spark, base).write.mode("overwrite").partitionBy("source").parquet(out)
    return spark.read.parquet(out).select("source", "user_id", "item_id", "rating", "ts")


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Strict rows with ``is_train`` from a seeded md5 of the pair (about 80/20)."""
    return prepare.split_train_test(export_strict(spark, base).accepted)


def merge_history_with_batch(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of the parsed history ('history') and the topic ratings ('new')."""
    return prepare.merge_bag(history(spark, base).accepted, messages(spark, base).accepted)


def training_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw history lines, parsed history, new ratings and merged total."""
    return profile.training_counts(
        tables.history_lines(spark, base), history(spark, base).accepted, messages(spark, base).accepted
    )


def ratings_from_orders(spark: SparkSession, base: str) -> DataFrame:
    """Customers rate parts by ordered quantity."""
    return prepare.ratings_from_orders(tables.read_table(spark, base, "lineitem"), tables.read_table(spark, base, "orders"))


def ratings_from_events(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour events as ratings by event type."""
    return prepare.ratings_from_events(tables.read_table(spark, base, "events"))


def erase_users(spark: SparkSession, base: str, list_name: str = "winback") -> DataFrame:
    """Write export, log, topic and user vectors anew without the users of one audience list; returns the
    receipt of each."""
    erased = tables.audience(spark, base).where(F.col("list_name") == list_name)
    stored = {name: tables.read_table(spark, base, name) for name in erasure.NAMED_IN}
    return erasure.erase(erased, stored, paths.new_run_dir(spark, "erase_users"))


# ---------------------------------------------------------------- profiles


def ratings_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per source: rows, distinct users, items and pairs, repeated pairs, rating spread."""
    # Counted without parsing; few lines are rejected.
    rows = sum(tables.read_table(spark, base, name).count() for name in ("rating_lines", "history_lines", "rating_messages"))
    return profile.ratings_profile(unified(spark, base), rows)


def rating_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (source, rating value), to see the skew of stars and scores."""
    return profile.rating_value_counts(unified(spark, base))


def ratings_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user over all sources: rows, distinct items, first and last timestamp."""
    return profile.ratings_per_user(unified(spark, base))


def ratings_per_item(spark: SparkSession, base: str) -> DataFrame:
    """Per item over all sources: rows, distinct users, mean rating."""
    return profile.ratings_per_item(unified(spark, base))


def repeated_pairs(spark: SparkSession, base: str) -> DataFrame:
    """(user, item) pairs with two or more rows: count, sources, rating range."""
    return profile.repeated_pairs(unified(spark, base))


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimates of distinct users, items and pairs per source."""
    return profile.approx_distinct_counts(unified(spark, base))


def cold_start_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source: rows and distinct ids the published model cannot score."""
    return profile.cold_start_report(
        unified(spark, base), tables.user_vectors(spark, base), tables.item_vectors(spark, base)
    )


def audience_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per audience list: entries, guests, distinct users, users the model knows."""
    return profile.audience_coverage(tables.audience(spark, base), tables.user_vectors(spark, base))


def mean_predictor_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Error of always predicting the mean rating of the lenient export."""
    return scoring.mean_predictor(export_lenient(spark, base).accepted)


# ---------------------------------------------------------------- scoring with the published model


def _published(spark: SparkSession, base: str):
    """The published user and item factor tables."""
    return tables.user_vectors(spark, base), tables.item_vectors(spark, base)


def score_pairs_keep_cold(spark: SparkSession, base: str) -> DataFrame:
    """Every lenient export row scored with the published model; NaN when cold."""
    users, items = _published(spark, base)
    rows = export_lenient(spark, base).accepted.select("line_no", "user_id", "item_id", "rating")
    return scoring.score_pairs(rows, users, items, "nan", RANK)


def score_pairs_drop_cold(spark: SparkSession, base: str) -> DataFrame:
    """Export (user, item) pairs scored with the published model; cold pairs dropped."""
    users, items = _published(spark, base)
    rows = export_lenient(spark, base).accepted.select("line_no", "user_id", "item_id")
    return scoring.score_pairs(rows, users, items, "drop", RANK)


def actual_vs_predicted(spark: SparkSession, base: str) -> DataFrame:
    """Plain join of actual ratings and predictions on (user, item): n x n rows per pair."""
    return scoring.actual_vs_predicted(export_lenient(spark, base).accepted, score_pairs_drop_cold(spark, base))


def training_mse(spark: SparkSession, base: str) -> DataFrame:
    """MSE, RMSE, MAE and largest error of the published model on the export."""
    return scoring.error_metrics(score_pairs_keep_cold(spark, base))


def error_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Per-user error of the published model on the export."""
    return scoring.error_by_user(score_pairs_keep_cold(spark, base))


def holdout_rmse(spark: SparkSession, base: str) -> DataFrame:
    """RMSE of the published model on the test side of the split, with the cold count."""
    users, items = _published(spark, base)
    test = train_test_split(spark, base).where(~F.col("is_train"))
    return scoring.holdout_error(test, users, items, RANK)


def predictions_by_user_desc(spark: SparkSession, base: str) -> DataFrame:
    """Scored pairs ordered by user id descending, item and line ascending, numbered by ``pos``."""
    scored = score_pairs_drop_cold(spark, base)
    order = [F.col("user_id").desc(), F.col("item_id").asc(), F.col("line_no").asc()]
    return with_position(scored, "pos", order).select("pos", "line_no", "user_id", "item_id", "prediction")


# ---------------------------------------------------------------- factor tables and models


def fit_factors_full(spark: SparkSession, base: str) -> DataFrame:
    """Fit rank 10, 6 iterations, lambda 0.01 on every leniently parsed export row."""
    model = als.fit(export_lenient(spark, base).accepted, RANK, 6, LAMBDA)
    return als.model_factor_rows(model)


def fit_factors_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Fit rank 10, 5 iterations, lambda 0.01 on the train side of the split."""
    model = als.fit(train_test_split(spark, base).where("is_train"), RANK, 5, LAMBDA)
    return als.model_factor_rows(model)


def fit_invariants(spark: SparkSession, base: str) -> DataFrame:
    """Facts of a full fit: id coverage, vector length, finiteness, training MSE vs variance."""
    ratings = export_lenient(spark, base).accepted
    model = als.fit(ratings, RANK, 6, LAMBDA)
    return als.fit_invariants(ratings, model.userFactors, model.itemFactors, RANK)


def fit_implicit_preferences(spark: SparkSession, base: str) -> DataFrame:
    """Factors of the behaviour scores of log and topic, taken as strength of interest."""
    return als.model_factor_rows(als.fit_preferences(merge_history_with_batch(spark, base), RANK, 6, LAMBDA))


def fold_in_users(spark: SparkSession, base: str) -> DataFrame:
    """User vectors refitted from all sources with the published item vectors fixed."""
    return foldin.fold_in(unified(spark, base), tables.item_vectors(spark, base), "user", RANK, LAMBDA)


def fold_in_items(spark: SparkSession, base: str) -> DataFrame:
    """Item vectors refitted from all sources with the published user vectors fixed."""
    return foldin.fold_in(unified(spark, base), tables.user_vectors(spark, base), "item", RANK, LAMBDA)


# ---------------------------------------------------------------- programs


def holdout_ranking_quality(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and NDCG of the published model's lists on held-out ratings, and of bestsellers."""
    rows = train_test_split(spark, base).persist()
    users, items = _published(spark, base)
    return serving.ranking_quality(rows.where("is_train"), rows.where("not is_train"), users, items, TOP_N, RANK)


# ---------------------------------------------------------------- recommendations


def recommend_one_user(spark: SparkSession, base: str, user: int = TEST_ACCOUNT) -> DataFrame:
    """Top 10 items for one user from the published factors (no rows if unknown)."""
    users, items = _published(spark, base)
    return topk.recommend_items(users.where(F.col("id") == user), spread(items), TOP_N, RANK)


def recommend_all_users(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 items for every user of the published factors."""
    users, items = _published(spark, base)
    return topk.recommend_items(spread(users), items, TOP_N, RANK)


def approx_recommend_all_users(spark: SparkSession, base: str) -> DataFrame:
    """Approximate top 10 items for every user: norm-ordered single-precision scan."""
    users, items = _published(spark, base)
    return topk.recommend_items(spread(users), items, TOP_N, RANK, approx_extra=TOP_N)


def recommend_all_items(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 users for every item of the published factors."""
    users, items = _published(spark, base)
    return topk.recommend_users(spread(items), users, TOP_N, RANK)


def recommend_unseen_items(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 items for every user of the published factors, without those the user has rated."""
    users, items = _published(spark, base)
    return topk.recommend_unseen(users, items, unified(spark, base), TOP_N, RANK)


def similar_items(spark: SparkSession, base: str) -> DataFrame:
    """The 10 items most like each item of the published factors, by cosine."""
    return topk.similar_items(tables.item_vectors(spark, base), TOP_N, RANK)


def latest_rating_per_pair(spark: SparkSession, base: str) -> DataFrame:
    """The current stars of each user and item in the strictly parsed export."""
    return prepare.latest_per_pair(export_strict(spark, base).accepted)


def recommend_audience(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 for each distinct listed user the model knows, once per user, then per list."""
    users, items = _published(spark, base)
    members = tables.audience(spark, base).where(F.col("user_id").isNotNull()).select("list_name", "user_id").distinct()
    listed = users.join(members.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    recs = topk.recommend_items(listed, spread(items), TOP_N, RANK)
    return members.join(recs, "user_id").select("list_name", "user_id", "rank", "item_id", "score")


def serve_audience_lists(spark: SparkSession, base: str) -> DataFrame:
    """10 unseen items for every listed user: from the model, by fold-in, or bestsellers."""
    users, items = _published(spark, base)
    return serving.serve_lists(tables.audience(spark, base), unified(spark, base), users, items, TOP_N, RANK, LAMBDA)


def explain_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """10 unseen items for every listed user with ratings, each with the rated item that speaks for it most."""
    items = tables.item_vectors(spark, base)
    return serving.explain_lists(tables.audience(spark, base), unified(spark, base), items, TOP_N, RANK, LAMBDA)


def recommend_new_users_fold_in(spark: SparkSession, base: str) -> DataFrame:
    """Users seen on the topic but absent from the model: fold them in, then recommend."""
    users, items = _published(spark, base)
    new_users = (
        messages(spark, base).accepted.select("user_id").distinct().join(
            users.select(F.col("id").alias("user_id")), "user_id", "left_anti"
        )
    )
    rows = unified(spark, base).join(new_users, "user_id", "left_semi")
    paths.ensure_checkpoint_dir(spark)
    # Checkpointed so the fold-in runs once although top-N counts and reads its input.
    vectors = foldin.fold_in(rows, items, "user", RANK, LAMBDA).withColumnRenamed("user_id", "id").checkpoint()
    return topk.recommend_items(vectors, items, TOP_N, RANK)
