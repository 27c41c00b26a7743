"""Rating-line parsers.

Three dialects exist in the wild:

* strict ``::`` export lines ``user::item::rating::ts``: exactly four fields (trailing ``::``
  runs are ignored), every field well formed, no trimming;
* lenient lines with a separator character (``:`` for the export, ``,`` for behaviour logs and
  topic payloads): trim control characters and spaces at both ends, split on runs of the
  separator, drop empty tokens, use the first three tokens and an optional fourth as timestamp.

:func:`parse` adds ``user_id, item_id, rating, ts, reason`` to a DataFrame; ``reason`` is null
for an accepted line and a short label for a rejected one, so one pass yields both the typed rows
and the quarantine. The work is laid out as successive projections (tokens, then typed fields,
then the verdict) so every regular expression runs once per line: Catalyst keeps projections
apart rather than duplicate non-trivial expressions, and each stage stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what Java's String.trim removes.
_CTL = r"\x00-\x20"
_INT_RE = r"^[+-]?[0-9]+\z"
# Plain digits: the common rating, checked before the full decimal pattern.
_DIGITS_RE = r"^[0-9]+\z"
_DECIMAL_RE = rf"^[{_CTL}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[{_CTL}]*\z"

PARSED_COLUMNS = ["user_id", "item_id", "rating", "ts", "reason"]


# The same characters as a literal set for the built-in trim.
_CTL_CHARS = "".join(chr(c) for c in range(0x21))


def trim_control(c: Column) -> Column:
    """Remove characters U+0000-U+0020 at both ends; other Unicode spaces stay."""
    return F.btrim(c, F.lit(_CTL_CHARS))


def _int(tok: str, kind: str) -> Column:
    t = F.col(tok)
    return F.when(t.rlike(_INT_RE), t.try_cast(kind))


def _tokens_strict(line: Column) -> Column:
    # Only lines ending in ':' can carry trailing '::' runs; others skip the regex.
    trimmed = F.when(line.endswith(":"), F.regexp_replace(line, r"(::)+\z", "")).otherwise(line)
    return F.split(trimmed, "::")


def _tokens_lenient(body: Column, sep: str) -> Column:
    # Split on runs of the separator; a separator at either end leaves an empty token, which
    # array_remove drops.
    s = "\\" + sep if sep in "\\^$.|?*+()[]{}-" else sep
    return F.array_remove(F.split(body, f"{s}+"), "")


def parse(df: DataFrame, line_col: str, dialect: str) -> DataFrame:
    """Add ``user_id, item_id, rating, ts, reason`` parsed from ``line_col``.

    ``dialect`` is ``"strict"`` (``::`` export, exactly four well-formed fields), ``"export"``
    (lenient ``::``) or ``"comma"`` (lenient ``,`` for behaviour logs and topic payloads).
    """
    line = F.col(line_col)
    if dialect == "strict":
        staged = df.withColumn("__p_blank", line == "").withColumn("__p_tok", _tokens_strict(line))
        min_fields, max_fields = 4, 4
    elif dialect in ("export", "comma"):
        sep = ":" if dialect == "export" else ","
        staged = df.withColumn("__p_body", trim_control(line))
        staged = staged.withColumn("__p_blank", F.col("__p_body") == "").withColumn("__p_tok", _tokens_lenient(F.col("__p_body"), sep))
        staged = staged.drop("__p_body")
        min_fields, max_fields = 3, None
    else:
        raise ValueError(f"unknown dialect {dialect!r}")
    tok = F.col("__p_tok")
    staged = staged.select(
        "*",
        F.size(tok).alias("__p_n"),
        *[F.try_element_at(tok, F.lit(i)).alias(f"__p_t{i}") for i in (1, 2, 3, 4)],
    ).drop("__p_tok")
    staged = staged.select(
        "*",
        _int("__p_t1", "int").alias("__p_u"),
        _int("__p_t2", "int").alias("__p_i"),
        F.when(
            F.col("__p_t3").rlike(_DIGITS_RE) | F.col("__p_t3").rlike(_DECIMAL_RE),
            trim_control(F.col("__p_t3")).try_cast("double"),
        ).alias("__p_r"),
        _int("__p_t4", "bigint").alias("__p_ts"),
    )
    n, r = F.col("__p_n"), F.col("__p_r")
    bad_rating = r.isNull() | F.isnan(r) | (F.abs(r) == F.lit(float("inf")))
    reason = F.when(line.isNull(), F.lit("null line")).when(F.col("__p_blank"), F.lit("blank line"))
    reason = reason.when(n < min_fields, F.lit("too few fields"))
    if max_fields is not None:
        reason = reason.when(n > max_fields, F.lit("too many fields"))
    reason = reason.when(F.col("__p_u").isNull(), F.lit("bad user_id")).when(F.col("__p_i").isNull(), F.lit("bad item_id"))
    reason = reason.when(bad_rating, F.lit("bad rating"))
    if dialect == "strict":
        reason = reason.when(F.col("__p_ts").isNull(), F.lit("bad ts"))
    ok = reason.isNull()
    fields = F.struct(
        F.when(ok, F.col("__p_u")).alias("user_id"),
        F.when(ok, F.col("__p_i")).alias("item_id"),
        F.when(ok, F.col("__p_r")).alias("rating"),
        F.when(ok, F.col("__p_ts")).alias("ts"),
        reason.alias("reason"),
    )
    # The parsed fields leave through a one-row generator: a filter on them (accepted or
    # rejected) then stays above the parse instead of being pushed below it with every stage
    # inlined into its condition.
    out = staged.select(*df.columns, F.inline(F.array(fields)))
    return out
