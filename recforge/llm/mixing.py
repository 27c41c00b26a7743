"""Mixing documents so that each domain has its share of the tokens.

A document belongs to every domain to some degree. A classifier trained on a labelled table predicts
these degrees; then document rates (expected copies) are fitted by projected-gradient least squares, so
that the domains' expected token totals meet their targets. A step changes a document's rate by its
degrees times the domains' relative shortfalls, and rates below the least allowed are set to it. A
step therefore needs one aggregate over all documents and leaves a few numbers, which become part of
the rate's formula: no rates are stored, and a lost executor costs nothing.

Everything runs as DataFrame operations.

Defined results: a null or empty text has no tokens and even degrees. Domains without labelled
documents can't be told apart; their weights go to the others in proportion. Without labelled
documents or tokens, every rate is 1.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recforge.llm.common import stored


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


@dataclass
class Mixture:
    """A fitted mixture: the domain classifier and the steps that lead to each document's rate."""

    domains: list[str]
    model: PipelineModel | None
    least: float
    steps: list[list[float]] = field(default_factory=list)
    totals: dict[str, tuple[float, float]] = field(default_factory=dict)  # expected and target tokens

    def degrees(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``row`` (the document), ``n_tokens`` and ``degrees``, one for each domain."""
        words = docs.select(F.struct("*").alias("row"), _words(text).alias("words"))
        even = F.array(*[F.lit(1.0 / max(1, len(self.domains)))] * len(self.domains))
        if self.model is None:
            return words.select("row", F.size("words").cast("bigint").alias("n_tokens"), even.cast("array<double>").alias("degrees"))
        return self.model.transform(words).select(
            "row", F.size("words").cast("bigint").alias("n_tokens"),
            F.when(F.size("words") > 0, vector_to_array("probability")).otherwise(even).alias("degrees"),
        )

    def rate(self) -> Column:
        """A document's rate, from its ``degrees``."""
        rate = F.lit(1.0)
        for step in self.steps:
            change = sum((F.col("degrees")[d] * F.lit(g) for d, g in enumerate(step)), F.lit(0.0))
            rate = F.greatest(F.lit(self.least), rate + change)
        return rate


def fit_mixture(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0, room: float = 1.02,
                labelled_rows: int = 10_000, tolerance: float = 0.002, max_steps: int = 40) -> tuple[Mixture, DataFrame]:
    """Fit rates for ``docs`` to the domain ``weights``; also returns ``doc_id, n_tokens, degrees``.

    ``labelled`` has columns text and domain; about ``labelled_rows`` of it are used. The targets'
    sum is ``room`` times the smallest for which no domain must shrink.
    """
    usable = labelled.where(F.col("domain").isin(*weights))
    n = usable.count()
    chosen = stored(usable.where(F.pmod(F.xxhash64("text"), F.lit(max(1, n // labelled_rows))) == 0).select("text", "domain"), "mixing-labelled")
    domains = sorted(r["domain"] for r in chosen.select("domain").distinct().collect())
    mixture = Mixture(domains, None, least)
    if len(domains) > 1:
        index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
        counts = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 13)
        rows = counts.transform(chosen.select(_words("text").alias("words"), index.alias("label")))
        mixture.model = PipelineModel([counts, LogisticRegression(family="multinomial", regParam=0.01, maxIter=30).fit(rows)])
    own = stored(mixture.degrees(docs).select(F.col("row.doc_id").alias("doc_id"), "n_tokens", "degrees"), "mixing")

    def totals() -> list[float]:
        expected = [F.sum(F.col("n_tokens") * F.col("degrees")[d] * mixture.rate()) for d in range(len(domains))]
        return [x or 0.0 for x in own.agg(F.count("*"), *expected).first()[1:]]

    present = totals()
    if not domains or min(present) <= 0:
        return mixture, own
    share = sum(weights[d] for d in domains)
    total = room * max(x * share / weights[d] for x, d in zip(present, domains))
    targets = [total * weights[d] / share for d in domains]
    for n in range(max_steps + 1):
        now = totals() if mixture.steps else present
        mixture.totals = {d: (x, t) for d, x, t in zip(domains, now, targets)}
        if max(abs(x / t - 1) for x, t in zip(now, targets)) <= tolerance or n == max_steps:
            break
        # In units of each domain's present tokens the steepest useful step has length one.
        mixture.steps.append([(t - x) / p for x, t, p in zip(now, targets, present)])
    return mixture, own


def document_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0) -> DataFrame:
    """``doc_id, n_tokens, domain, rate, domain_tokens, domain_target`` for every document.

    ``domain`` is the likeliest one; the last two are its expected tokens at the fitted rates and what it
    should have. They differ where the steps ended before the targets were met, or no rates can meet them.
    """
    mixture, own = fit_mixture(docs, labelled, weights, least)
    domains = F.array(*map(F.lit, mixture.domains)).cast("array<string>")
    likeliest = F.get(domains, (F.array_position("degrees", F.array_max("degrees")) - 1).cast("int"))
    totals = [F.get(F.array(*[F.lit(float(mixture.totals[d][i])) for d in mixture.domains if mixture.totals]).cast("array<double>"),
                    (F.array_position("degrees", F.array_max("degrees")) - 1).cast("int")) for i in (0, 1)]
    return own.select("doc_id", "n_tokens", likeliest.alias("domain"), mixture.rate().alias("rate"),
                      totals[0].alias("domain_tokens"), totals[1].alias("domain_target"))


def mixed(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` in the fitted proportions, with every document once at least.

    A rate's whole part gives sure copies, the rest is the chance of one more, drawn by the hash of
    the document's id and text.
    """
    mixture, _ = fit_mixture(docs, labelled, weights, least=1.0)
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(mixture.rate() + draw).cast("int")
    return mixture.degrees(docs).select("row", F.explode(F.sequence(F.lit(1), copies)).alias("copy")).select("row.*")
