"""Log-probabilities of whole documents under a gated recurrent language model.

Words are counted over all training documents; the counts stay a distributed table. The network knows
the most frequent words one by one and sorts the others by their endings; within such a class a word has
its share of the counts. It learns from every training document: each partition trains from the same
start by truncated backpropagation, and their weights are averaged, in a few rounds over different
documents. Scoring carries the state through the whole document, however long.

A word that no training document has gets what the counts alone would give it, so the probabilities of
all words add up to one.

Defined results: a null text has only its end. A null id is never held out. Rows that repeat an id are
scored each. Without training documents the model is that of the counts, where only the one unseen word
is left. An empty table gives an empty one. Other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recforge.llm.common import stored
from recforge.llm.gru import Lanes, Network

ENDINGS = 16  # classes of the words that the network doesn't know one by one
LANES = 256
END = b""  # counted like a word; no word is empty
SCORED = (
    "row bigint, id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, "
    "rest array<struct<word: binary, n: bigint, logs: double, ending: int>>"
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, with the documents' ends as the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            counts[END] += batch.num_rows
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
            if len(counts) > 1_000_000:
                yield rows()
        yield rows()

    counted = texts.select("text").mapInArrow(run, "word binary, n bigint").where("n > 0")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What tasks know about words: those of the network, and the counts of all frequent ones."""

    tokens: int
    distinct: int
    words: list[bytes]  # of the network, by falling count, the end first
    own_counts: np.ndarray
    hashes: np.ndarray  # of frequent words, ascending, and their counts
    counts: np.ndarray
    mass: np.ndarray  # sum of count + 1 over the words with each ending

    @property
    def unseen(self) -> float:
        """Logarithm of the one unseen word's probability."""
        return -math.log10(self.tokens + self.distinct + 1)

    @property
    def seen(self) -> float:
        """Logarithm of the probability of all others."""
        return math.log10(1 - 10**self.unseen) if self.tokens else 0.0


def _most_frequent(counts: DataFrame, most: int) -> Column:
    """Holds for the words of the highest counts, ``most`` of them or somewhat fewer."""
    step = F.floor(F.log2("n") * 64)  # counts in steps of about one percent
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # a few thousand at most
    total, lowest = 0, None
    for r in sizes:
        total += r["count"]
        if total > most:
            break
        lowest = r["step"]
    return F.lit(False) if lowest is None else step >= lowest


def vocabulary(counts: DataFrame, known_words: int, known_counts: int) -> tuple[Vocabulary, DataFrame]:
    """The tasks' part of the counts, and the table of all other words' counts."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = counts.where(F.col("word") != F.lit(END))
    single, frequent = _most_frequent(words, known_words), _most_frequent(words, known_counts)
    own = sorted(((r["n"], bytes(r["word"])) for r in words.where(single).collect()), key=lambda x: (-x[0], x[1]))
    groups = words.where(~single).groupBy(F.pmod(F.crc32(F.substring("word", -2, 2)), F.lit(ENDINGS)).alias("ending"))
    mass = np.zeros(ENDINGS)
    for r in groups.agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[r["ending"]] = r["mass"]
    table = words.where(frequent).toArrow()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w.as_py()) for w in table["word"]), np.uint64, table.num_rows)
    order = np.argsort(hashes)
    known = Vocabulary(
        tokens, distinct, [END, *(w for _, w in own)], np.array([ends, *(n for n, _ in own)]), hashes[order], table["n"].to_numpy()[order], mass
    )
    return known, words.where(~frequent)


def _chunks(batches: Iterator[pa.RecordBatch], number: dict[bytes, int], chunk: int) -> Iterator[tuple[list[tuple], list[np.ndarray]]]:
    """Documents (id, held out) and their numbered words, in chunks of about ``chunk`` tokens. The end is 0."""
    rows, docs, size = [], [], 0
    for batch in batches:
        for *row, text in zip(batch["id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
            words = words_of(text.as_py())
            numbers = np.zeros(len(words) + 1, np.int32)
            numbers[:-1] = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
            rows.append(row)
            docs.append(numbers)
            size += len(numbers)
            if size >= chunk:
                yield rows, docs
                rows, docs, size = [], [], 0
    if rows:
        yield rows, docs


class Numbers(dict):
    """Numbers for words: those given, and for others what ``missing`` says."""

    def __init__(self, given: list[bytes], missing: Callable[[Numbers, bytes], int]):
        self.given, self.missing = {w: i for i, w in enumerate(given)}, missing
        super().__init__(self.given)

    def __missing__(self, word: bytes) -> int:
        self[word] = found = self.missing(self, word)
        return found

    def forget(self) -> None:
        self.clear()
        self.update(self.given)


def _learn(texts: DataFrame, network: Network, vocabulary: Vocabulary, rate: float, chunk: int, together: int = 16) -> Network:
    """The network after every partition has trained on its documents, weights averaged by tokens."""

    row = "part bigint, tokens double, weights array<float>"

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = network.with_flat(network.flat()), 0
        numbers = Numbers(vocabulary.words, lambda _, word: len(vocabulary.words) + ending(word))
        for _, docs in _chunks(batches, numbers, chunk):
            own.run(Lanes.of(docs, LANES), rate)
            tokens += sum(map(len, docs))
            numbers.forget()
        if tokens:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "tokens": [float(tokens)], "weights": [own.flat()]})

    def average(key: tuple, parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        tokens = parts["tokens"].to_numpy()
        weights = sum(n * w.values.to_numpy().astype(float) for n, w in zip(tokens, parts["weights"])) / tokens.sum()
        return pa.table({"part": [key[0].as_py()], "tokens": [tokens.sum()], "weights": [weights.astype(np.float32)]})

    trained = stored(texts.mapInArrow(train, row), "language-model")
    most = trained.agg(F.max("part")).first()[0]
    while most:
        trained = trained.groupBy(F.floor(F.col("part") / together).alias("into")).applyInArrow(average, row)
        most //= together
    result = trained.select("weights").toArrow()
    return network.with_flat(result["weights"][0].values.to_numpy()) if result.num_rows else network


def _score(texts: DataFrame, network: Network | None, vocabulary: Vocabulary, chunk: int) -> DataFrame:
    """One row for each text; words whose count a task doesn't know are listed in ``rest``."""
    log_mass = np.log10(np.maximum(vocabulary.mass, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_own, row = len(vocabulary.words), TaskContext.get().partitionId() << 40
        numbers = Numbers(vocabulary.words, lambda known, _: len(known))
        for docs, coded in _chunks(batches, numbers, chunk):
            # Everything about the chunk's distinct words: the network's own ones come first.
            words = list(numbers)
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            at = np.searchsorted(vocabulary.hashes, hashes)
            hit = np.r_[vocabulary.hashes, np.uint64(0)][at] == hashes
            count = np.where(hit, np.r_[vocabulary.counts, 0][at], 0)
            count[:n_own] = vocabulary.own_counts
            resolved = count > 0
            resolved[:n_own] = True
            endings = np.fromiter(map(ending, words), np.int64, len(words))
            ids = np.where(np.arange(len(words)) < n_own, np.arange(len(words)), n_own + endings).astype(np.int32)
            base = np.where(resolved, np.log10(count + 1) + vocabulary.unseen, 0.0)
            fixed = np.where(resolved, np.log10(count + 1) - log_mass[endings] + vocabulary.seen, 0.0)
            fixed[:n_own] = vocabulary.seen
            # From here on in the order of the lanes; what fills them up is number -1, an entry added at the end.
            lanes = Lanes.of(coded, LANES)
            word = lanes.ids
            lanes.ids = np.r_[ids, np.int32(-1)][word]
            logs = network.run(lanes) / np.float32(math.log(10)) if network else np.zeros(len(word), np.float32)
            by_start = np.argsort(lanes.starts)
            starts = lanes.starts[by_start]

            def total(of_words: np.ndarray, more: np.ndarray | float = 0.0) -> np.ndarray:
                out = np.empty(len(docs))
                out[by_start] = np.add.reduceat(np.r_[of_words, 0.0][word] + more, starts)
                return out

            unsure = np.flatnonzero(~np.r_[resolved, True][word])
            own_logs = logs[unsure].astype(float)
            logs[unsure] = 0
            known, base_sum = total(count > 0).astype(np.int64), total(base)
            score = total(fixed, logs) if network else base_sum
            sizes = np.array([len(c) for c in coded])
            # Words to look up in the table, once for each document.
            doc = by_start[np.searchsorted(starts, unsure, side="right") - 1]
            pair, first = np.unique(doc << 32 | word[unsure], return_inverse=True)
            rest_word, rest_doc = pair & 0xFFFFFFFF, pair >> 32
            rest = pa.StructArray.from_arrays(
                [pa.array([words[w] for w in rest_word.tolist()], pa.binary()), pa.array(np.bincount(first, minlength=len(pair)), pa.int64()),
                 pa.array(np.bincount(first, own_logs, len(pair)), pa.float64()), pa.array(endings[rest_word], pa.int32())],
                names=["word", "n", "logs", "ending"],
            )
            offsets = np.searchsorted(rest_doc, np.arange(len(docs) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(docs))), pa.array([i for i, _ in docs], pa.int64()), pa.array([h for _, h in docs], pa.bool_()),
                 pa.array(sizes, pa.int64()), pa.array(known), pa.array(base_sum), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), rest)],
                names=["row", "id", "held_out", "n_tokens", "n_known", "base", "score", "rest"],
            )
            row += len(docs)
            numbers.forget()

    return texts.mapInArrow(run, SCORED)


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", hidden: int = 16,
                    known_words: int = 1023, known_counts: int = 1_000_000, rounds: int = 2, rate: float = 0.1,
                    chunk: int = 4_000_000) -> DataFrame:
    """``<id_col>, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows where ``held_out`` doesn't hold. ``score`` is the logarithm (base 10)
    of its probability of the whole text, ``base_score`` that of the smoothed word counts alone.
    ``known_words``, ``known_counts`` and ``chunk``, the tokens laid out together, bound what a task holds
    in memory; the counts of all other words are looked up in a distributed table.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    training = texts.where(~F.col("held_out"))
    counts = stored(count_words(training), "word-counts")
    words, rare = vocabulary(counts, known_words, known_counts)
    network = None
    if words.tokens:
        shares = np.r_[words.own_counts + 1.0, np.maximum(words.mass, 1e-3)]
        network = Network.start(shares / shares.sum(), len(words.words), hidden)
        turn = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(rounds))
        for n in range(rounds):
            network = _learn(training.where(turn == n), network, words, rate, chunk)
    scored = stored(_score(texts, network, words, chunk), "language-scores")
    log_mass = F.array(*[F.lit(math.log10(max(m, 1.0))) for m in words.mass])
    found = scored.select("row", F.inline("rest")).join(rare.withColumnRenamed("n", "count"), "word", "left")
    is_known, count = F.col("count").isNotNull(), F.coalesce("count", F.lit(0))
    rest = found.groupBy("row").agg(
        F.sum(F.when(is_known, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * (F.log10(count + 1) + words.unseen)).alias("more_base"),
        F.sum(F.when(is_known, F.col("logs") + F.col("n") * (F.log10(count + 1) - log_mass[F.col("ending")] + words.seen))
              .otherwise(F.col("n") * words.unseen)).alias("more_score"),
    )
    add = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", add("n_known", "more_known"), F.lit(words.tokens).cast("bigint").alias("train_tokens"),
        add("base", "more_base").alias("base_score"), add("score", "more_score"),
    )
