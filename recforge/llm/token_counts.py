"""Token counts of documents that are kept up to date under edits.

A text is cut into leaves at places that no token reaches across. A segment tree over the leaves holds
sums of characters and tokens. An edit finds its leaves by descending through the character sums,
re-encodes only these, with the leaf before if the edit touches the place between them, and updates
the sums above. The total at the root is then the count that encoding the whole new text would give.

Defined results: a null text is empty. Edits apply in order of ``seq``, each to the result of the one
before; positions beyond the text are moved to its end, nulls count as 0 or empty. Edits of unknown
documents are ignored. Rows that repeat an id each get its edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.llm.tokens import Encoder, encoder

LEAF_CHARS = 256
TREE = "array<bigint>"


def leaves(text: str, coder: Encoder, size: int = LEAF_CHARS) -> list[str]:
    """The text cut before single words, into parts of ``size`` characters or a little more."""
    parts, start = [], 0
    while len(text) - start > size and (cut := coder.cut.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class SegmentTree:
    """Characters and tokens of leaves, and their sums: node i has children 2i and 2i + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens, self.first = chars, tokens, len(chars) // 2

    @staticmethod
    def build(chars: list[int], tokens: list[int]) -> SegmentTree:
        first = 1 << max(0, len(chars) - 1).bit_length()
        sums = np.zeros((2, 2 * first), np.int64)
        sums[:, first : first + len(chars)] = chars, tokens
        low = first
        while low > 1:
            sums[:, low // 2 : low] = sums[:, low : 2 * low : 2] + sums[:, low + 1 : 2 * low : 2]
            low //= 2
        return SegmentTree(*sums)

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, or the last one, and where it begins."""
        node, start = 1, 0
        while node < self.first:
            node *= 2
            if start + self.chars[node] <= place and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        more = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more[0]
            self.tokens[leaf] += more[1]
            leaf //= 2


def edit(text: str, tree: SegmentTree, coder: Encoder, start: int, removed: int, inserted: str) -> tuple[str, SegmentTree, int]:
    """Replace ``removed`` characters at ``start``; returns the new text, its tree and the characters encoded.

    A region that has outgrown its leaves is cut again, so later edits there encode little.
    """
    start = min(max(0, start), len(text))
    end = min(len(text), start + max(0, removed))
    # A leaf's first characters allow the cut before it: an edit there touches the leaf before.
    first, begin = tree.find(max(0, start - coder.reach))
    last, last_begin = tree.find(max(0, end - 1, start - coder.reach))
    stop = last_begin + int(tree.chars[last]) + len(inserted) - (end - start)
    text = text[:start] + inserted + text[end:]
    region = text[begin:stop]
    if len(region) > 2 * LEAF_CHARS * (last - first + 1):
        parts = leaves(region, coder)
        sizes, counts = tree.chars[tree.first :].tolist(), tree.tokens[tree.first :].tolist()
        own = slice(first - tree.first, last + 1 - tree.first)
        sizes[own], counts[own] = map(len, parts), coder.count(parts)
        used = [i for i, n in enumerate(sizes) if n] or [0]
        return text, SegmentTree.build([sizes[i] for i in used], [counts[i] for i in used]), len(region)
    tree.put(first, len(region), coder.count([region])[0])
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    return text, tree, len(region)


def with_trees(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, chars, tokens``: every text with its segment tree; ``tokens[1]`` is its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            parts = [leaves(t or "", coder) for t in batch["text"].to_pylist()]
            counts = iter(coder.count([p for ps in parts for p in ps]))
            trees = [SegmentTree.build([len(p) for p in ps], [next(counts) for _ in ps]) for ps in parts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([getattr(t, n) for t in trees], pa.list_(pa.int64())) for n in ("chars", "tokens"))],
                names=["doc_id", "text", "chars", "tokens"],
            )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc_id bigint, text string, chars {TREE}, tokens {TREE}")


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Texts and trees after ``edits`` (``doc_id, seq, start, removed, inserted``).

    Returns the columns of :func:`with_trees`, the count before (``n_before``) and how many
    characters were encoded anew (``n_encoded``). A document's edits must fit into a task, like its text.
    """
    own = edits.select(
        "doc_id", F.struct("seq", F.coalesce("start", F.lit(0)).cast("bigint").alias("start"),
                           F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
                           F.coalesce("inserted", F.lit("")).alias("inserted")).alias("edit"),
    ).groupBy("doc_id").agg(F.sort_array(F.collect_list("edit")).alias("edits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text, chars, tokens, changes in zip(*(c.to_pylist() for c in batch.columns)):
                tree, text, encoded = SegmentTree(np.array(chars), np.array(tokens)), text or "", 0
                for e in changes or ():
                    text, tree, n = edit(text, tree, coder, e["start"], e["removed"], e["inserted"])
                    encoded += n
                rows.append((doc, text, tree.chars, tree.tokens, tokens[1], encoded))
            kinds = (pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64())
            names = ["doc_id", "text", "chars", "tokens", "n_before", "n_encoded"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names=names)

    return trees.join(own, "doc_id", "left").select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(
        run, f"doc_id bigint, text string, chars {TREE}, tokens {TREE}, n_before bigint, n_encoded bigint"
    )


def recount(docs: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_before, n_tokens, n_encoded`` of every document after its edits."""
    after = apply_edits(with_trees(docs, tokenizer), edits, tokenizer)
    return after.select("doc_id", "n_before", F.col("tokens")[1].alias("n_tokens"), "n_encoded")
