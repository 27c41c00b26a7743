"""Finding benchmark items inside documents, also when they were edited a little.

An item may differ by an error budget, a share of its length. Cut into one piece more than the budget
has errors, at least one piece of a leaked item is unchanged (the pigeonhole principle). One pass of an
Aho-Corasick automaton finds all piece hits in a text; each hit tells where the item would begin, and
Myers' bit-parallel distance decides there. Texts and items are compared in lower case with single
spaces.

Items shorter than ``SHORT`` characters are only found unchanged, and as whole words.

Defined results: null and empty texts hold nothing. Items without text are skipped. Repeated items are
reported each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 24
HITS = "array<struct<item_id: bigint, distance: int>>"


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_distance(pattern: str, text: str) -> int:
    """The smallest edit distance between ``pattern`` and any part of ``text`` (Myers, in Hyyrö's form)."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        x = places.get(c, 0) | down
        same = (((x & up) + up) ^ up) | x
        rise, fall = down | (full & ~(same | up)), up & same
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(same | rise)), rise & same
    return best


def _is_whole(text: str, start: int, end: int) -> bool:
    """Whether no word reaches into ``text[start:end]`` from outside."""
    joined = lambda i: 0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()
    return not joined(start) and not joined(end)


class Matcher:
    """Finds ``items`` (id, text) with up to ``errors`` of their length in edits."""

    def __init__(self, items: list[tuple[int | None, str]], errors: float):
        import ahocorasick

        self.items = [(i, p, int(len(p) * errors) if len(p) >= SHORT else 0) for i, t in items if (p := plain(t))]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, pattern, budget) in enumerate(self.items):
            cuts = [len(pattern) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[pattern[a:b]].append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int | None, int]]:
        """(item id, distance) of every item in the text."""
        if not self.items:
            return []
        text, found, tried = plain(text), {}, set()
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                start = end + 1 - offset
                if found.get(n) == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                _, pattern, budget = self.items[n]
                if text.startswith(pattern, max(0, start)):
                    if len(pattern) >= SHORT or _is_whole(text, start, start + len(pattern)):
                        found[n] = 0
                    continue
                if not budget:
                    continue
                distance = best_distance(pattern, text[max(0, start - budget) : start + len(pattern) + budget])
                if distance <= budget:
                    found[n] = min(distance, found.get(n, distance))
        return [(self.items[n][0], d) for n, d in sorted(found.items())]


def leaks(items: list[tuple[int | None, str]], text: str = "text", errors: float = 0.08) -> Column:
    """``item_id, distance`` of each of ``items`` that column ``text`` holds."""

    @F.pandas_udf(HITS)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items, errors)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "distance": d} for i, d in matcher.find(t)] for t in texts])

    return run(text)


def item_slices(benchmark: DataFrame, slice_chars: int = 20_000_000) -> Iterator[list[tuple[int | None, str]]]:
    """The items in slices of about ``slice_chars`` characters, each small enough to broadcast."""
    items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    slices = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // slice_chars)
    for n in range(slices):
        own = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(slices)) == n)
        yield [tuple(r) for r in own.collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, errors: float = 0.08) -> DataFrame:
    """``doc_id, item_id, distance`` for every benchmark item in every document."""
    found = docs.select("doc_id", F.array().cast(HITS).alias("hits")).where(F.lit(False))
    for items in item_slices(benchmark):
        found = found.unionAll(docs.select("doc_id", leaks(items, errors=errors).alias("hits")))
    return found.select("doc_id", F.inline("hits"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, errors: float = 0.08, least_words: int = 4) -> DataFrame:
    """``docs`` without those that hold a benchmark item of ``least_words`` words or more. Fewer words,
    such as an answer "yes", are no sign of a leak."""
    telling = benchmark.where(F.size(F.split(F.trim("text"), r"\s+")) >= least_words)
    for items in item_slices(telling):
        docs = docs.where(F.size(leaks(items, errors=errors)) == 0)
    return docs
