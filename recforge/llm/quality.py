"""A quality classifier for documents, trained by co-training on few labels.

Two views judge a document: its content (shares of hashed byte pairs) and its page's metadata
(source, language, size and line layout). Each view has a logistic regression. Over a few rounds,
what one view is sure of among unlabelled documents becomes training data for the other. A last
regression over both views' scores, on labelled documents that neither has seen, calibrates and
combines them. Training takes a bounded sample of the labelled documents and all unlabelled ones; scoring
covers every document and its whole text.

Defined results: null texts, sources and languages are values of their own; a null or negative size
counts as zero. Labels other than 0 and 1 are ignored, as are labels of unknown documents. Without
labels of both kinds there is nothing to learn, and every document scores 1.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recforge.llm.common import stored

PAIRS = 256  # hashed byte pairs
NAMES = 24  # hashed sources and languages
VIEWS = ("content", "page")
INPUTS = ("text", "source", "lang", "n_chars")


def content_view(text: str | None) -> np.ndarray:
    """Shares of the text's hashed byte pairs, as square roots."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint16)
    pairs = (data[:-1] * np.uint16(0x9E37) + data[1:] * np.uint16(0x79B5)) >> np.uint16(8)
    return np.sqrt(np.bincount(pairs, minlength=PAIRS) / max(1, len(pairs)))


def page_view(text: str | None, source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Hashed source and language, then logarithms of size, lines and characters a line."""
    out = np.zeros(NAMES + 3)
    for name in (f"source {source}", f"lang {lang}"):
        out[zlib.crc32(name.encode()) % NAMES] += 1
    size, lines = max(0.0, n_chars if n_chars is not None and n_chars == n_chars else 0.0), (text or "").count("\n") + 1
    out[NAMES:] = np.log1p([size, lines, size / lines])
    return out


def both_views(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
    rows = [(content_view(t), page_view(t, s, g, n)) for t, s, g, n in zip(text, source, lang, n_chars)]
    return pd.DataFrame(rows, columns=list(VIEWS))


@dataclass
class QualityModel:
    """Weights and intercept of each view, and of their combination."""

    weights: dict[str, tuple[np.ndarray, float]]
    combined: tuple[np.ndarray, float]

    def score(self) -> Column:
        """Probability that a row with columns text, source, lang and n_chars is good."""
        weights, (mix, shift) = self.weights, self.combined

        @F.pandas_udf("double")
        def run(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
            out = np.empty((len(text), 2))
            for i, row in enumerate(zip(text, source, lang, n_chars)):
                for v, view in enumerate((content_view(row[0]), page_view(*row))):
                    w, b = weights[VIEWS[v]]
                    out[i, v] = view @ w + b
            return pd.Series(1 / (1 + np.exp(-np.clip(np.clip(out, -30, 30) @ mix + shift, -50, 50))))

        return run(*INPUTS)


def regression(rows: DataFrame, features: str, label: Column, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on the rows where ``label`` isn't null, which
    Spark fits over all of them at once."""
    taught = rows.select(label.alias("label"), array_to_vector(F.col(features).cast("array<double>")).alias("features")).where("label is not null")
    model = LogisticRegression(regParam=ridge / max(1, taught.count()), maxIter=25).fit(taught)
    return model.coefficients.toArray(), float(model.intercept)


def co_train(rows: DataFrame, rounds: int, sure: float) -> QualityModel:
    """Train on ``good`` (1, 0, or null if unlabelled), ``held`` and both views; ``held`` rows calibrate."""
    edge = float(np.log(sure / (1 - sure)))
    taught = F.when(~F.col("held"), F.col("good"))
    fitted = {v: regression(rows, v, taught) for v in VIEWS}

    def logit(view: str) -> Column:
        weights, shift = fitted[view]
        score = F.aggregate(F.zip_with(view, F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w), F.lit(shift), lambda a, x: a + x)
        return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), score))

    for _ in range(rounds):
        scored = stored(rows.withColumns({f"{v}_logit": logit(v) for v in VIEWS}), "quality-round")
        certain = lambda other: F.when(F.col("good").isNull() & (F.abs(f"{other}_logit") >= edge), (F.col(f"{other}_logit") > 0).cast("double"))
        fitted = {v: regression(scored, v, F.coalesce(taught, certain(other))) for v, other in (VIEWS, VIEWS[::-1])}
    both = rows.where("held and good is not null").select("good", F.array(*map(logit, VIEWS)).alias("logits"))
    return QualityModel(fitted, regression(both, "logits", F.col("good")))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rounds: int = 2, sure: float = 0.98,
        labelled_rows: int = 10_000) -> QualityModel | None:
    """Co-train on about ``labelled_rows`` labelled documents and all unlabelled ones; None without labels
    of both kinds. A view is ``sure`` of a document beyond that probability."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.max(F.col(label).cast("double")).alias("good")
    )
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(max(1, known.count() // labelled_rows))) == 0)
    held = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4)) == 0, F.lit(False))
    views = F.pandas_udf(both_views, "content array<float>, page array<float>")(*INPUTS)
    rows = docs.select("doc_id", *INPUTS).join(F.broadcast(known), "doc_id", "left").select(held.alias("held"), "good", views.alias("v"))
    rows = stored(rows.select("held", "good", "v.*"), "quality-views")
    kinds = {(r["held"], r["good"]) for r in rows.where("good is not null").select("held", "good").distinct().collect()}
    if len({good for _, good in kinds}) < 2:
        return None
    if len(kinds) < 4:  # too few labels to hold some back
        both = rows.where("good is not null")
        rows = rows.withColumn("held", F.lit(False)).unionAll(both.withColumn("held", F.lit(True)))
    return co_train(rows, rounds, sure)


def with_quality(docs: DataFrame, labels: DataFrame, column: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each is good."""
    model = fit(docs, labels)
    return docs.withColumn(column, model.score() if model else F.lit(1.0))
