"""Scanning documents for secrets, with a random forest that drops false positives.

Any long run of characters that keys are made of is a candidate, ordinary long words and runs joined by
dots too, and so is a value of any length that is assigned to a name, or a password in a URL. Whether it is a secret shows in its length, in how
usual its character transitions and words are in the corpus, in the path it was found under and in the
words around it. Transitions and common words are counted over all documents. The forest learns from
labelled findings, a bounded sample of them if there are very many, and scores every candidate.

Defined results: null and empty texts have no candidates. Labels other than 0 and 1, and those of
unknown findings, are ignored; without labels of both kinds every candidate scores 1. Rows that repeat
an id have their findings listed each.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.llm.common import stored

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
DOTTED = re.compile(r"(?<![\w.-])[\w-]++(?:\.[\w-]++){2,}+")
IN_URL = re.compile(r"://[^\s/:@]*+:([^\s/@]++)@")
# A name, an assignment and the value's opening quote, if any. Possessive, so that long runs are read once.
ASSIGNED = re.compile(r"""(?<![\w-])([\w-]++)["'`]?+\s*+[:=>]++\s*+(["'`]?+)""")
# The value up to its closing quote; without quotes up to white space or what ends a value in markup and URLs.
VALUES = {q: re.compile(rf"[^{q}\n]+") for q in "\"'`"} | {"": re.compile(r"""[^\s"'`<>&]+""")}
WORD = re.compile(r"[a-z]{3,6}")
BEFORE, AFTER, PATHS = 24, 8, 8  # buckets for hashed words and paths
CONTEXT = 60  # characters looked at on either side
FINDING = "doc_id bigint, start bigint, finding string, features array<double>"


def find_candidates(text: str) -> list[tuple[int, str]]:
    """Start and string of every candidate; of two with the same start, the longer one,
    but a URL's password ends before the host."""
    found = {m.start(): m.group() for m in CANDIDATE.finditer(text)}
    more = [(m.start(), m.group()) for m in DOTTED.finditer(text) if len(m.group()) >= 16]
    for m in ASSIGNED.finditer(text):
        if value := VALUES[m.group(2)].match(text, m.end()):
            more.append((m.end(), value.group().rstrip(",;") or value.group()))
    for start, value in more:
        found[start] = max(found.get(start, ""), value, key=len)
    found |= {m.start(1): m.group(1) for m in IN_URL.finditer(text)}
    return sorted(found.items())


def count_patterns(docs: DataFrame) -> DataFrame:
    """``key, n`` over all texts: pairs of characters (two bytes), and words of three to six letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words = np.zeros(1 << 16, np.int64), Counter()

        def rows() -> pa.RecordBatch:
            keys, counts = list(words), list(words.values())
            words.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(counts, pa.int64())], names=["key", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                data = (text or "").encode("ascii", "ignore")
                codes = np.frombuffer(data, np.uint8).astype(np.int64)
                pairs += np.bincount(codes[:-1] << 8 | codes[1:], minlength=1 << 16)
                words.update(w for w in data.decode().lower().split() if 3 <= len(w) <= 6 and w.isalpha())
            if len(words) > 500_000:
                yield rows()
        for code in np.flatnonzero(pairs).tolist():
            words[chr(code >> 8) + chr(code & 255)] += int(pairs[code])
        yield rows()

    return docs.select("text").mapInArrow(run, "key string, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


class Features:
    """Turns a finding and its surroundings into numbers, given the corpus's patterns."""

    def __init__(self, pairs: dict[str, int], words: set[str]):
        self.words = words
        first: Counter = Counter()
        for pair, n in pairs.items():
            first[pair[0]] += n
        self.usual = {p: math.log((n + 1) / (first[p[0]] + 128)) for p, n in pairs.items()}

    def covered(self, text: str) -> float:
        """Share of the characters that common words cover, longest words first at each place."""
        text, at, n = text.lower(), 0, 0
        while at < len(text):
            size = next((s for s in range(6, 2, -1) if text[at : at + s] in self.words), 0)
            at, n = at + max(1, size), n + size
        return min(1.0, n / max(1, len(text)))

    def of(self, finding: str, before: str, after: str, path: str | None) -> list[float]:
        steps = [self.usual.get(a + b, -8.0) for a, b in zip(finding, finding[1:])] or [0.0]
        kinds = [sum(map(test, finding)) / len(finding) for test in (str.isdigit, str.isupper)]
        out = [float(len(finding)), sum(steps) / len(steps), min(steps), self.covered(finding), *kinds, len(set(finding)) / len(finding)]
        near = np.zeros(BEFORE + AFTER + PATHS)
        for word in re.findall(r"\w+|[=:]", before.lower())[-3:]:
            near[zlib.crc32(word.encode()) % BEFORE] = 1
        for word in re.findall(r"\w+", after.lower())[:1]:
            near[BEFORE + zlib.crc32(word.encode()) % AFTER] = 1
        for part in re.split(r"[/.]", path or ""):
            near[BEFORE + AFTER + zlib.crc32(part.encode()) % PATHS] = 1
        return out + near.tolist()


def candidates(docs: DataFrame, path_col: str = "source", common: float = 1e-5) -> DataFrame:
    """``doc_id, start, finding, features`` of every candidate.

    A word is common from that share of all counted words, so there are 1 / ``common`` at most.
    """
    counts = stored(count_patterns(docs), "secret-patterns")
    word = F.length("key") > 2
    total = counts.where(word).agg(F.sum("n")).first()[0] or 0
    words = {r["key"] for r in counts.where(word & (F.col("n") >= max(1.0, common * total))).collect()}
    features = Features({r["key"]: r["n"] for r in counts.where(~word).collect()}, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, path in zip(*(c.to_pylist() for c in batch.columns)):
                for start, finding in find_candidates(text or ""):
                    end = start + len(finding)
                    around = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
                    rows.append((doc, start, finding, features.of(finding, *around, path)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)], names=["doc_id", "start", "finding", "features"]
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"), F.col(path_col).alias("path"))
    return texts.mapInArrow(run, FINDING)


def find_secrets(docs: DataFrame, labelled: DataFrame, path_col: str = "source", trees: int = 40, depth: int = 8,
                 labelled_rows: int = 50_000) -> DataFrame:
    """``doc_id, start, finding, score, is_secret`` of every candidate in ``docs``.

    ``labelled`` has ``doc_id, start, secret`` (1 or 0) for reviewed findings.
    """
    found = stored(candidates(docs, path_col), "secrets")
    reviewed = stored(
        labelled.where(F.col("secret").isin(0, 1)).groupBy("doc_id", "start").agg(F.max("secret").cast("double").alias("label")),
        "secret-labels",
    )
    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(max(1, reviewed.count() // labelled_rows))) == 0
    known = found.join(reviewed.where(share), ["doc_id", "start"]).select("label", array_to_vector("features").alias("features")).persist()
    score = F.lit(1.0)
    if known.select("label").distinct().count() == 2:
        forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=7).fit(known)
        found = forest.transform(found.withColumn("features", array_to_vector("features")))
        score = vector_to_array("probability")[1]
    known.unpersist()
    return found.select("doc_id", "start", "finding", score.alias("score")).withColumn("is_secret", F.col("score") >= 0.5)
