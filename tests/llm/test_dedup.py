"""Line, passage and near-duplicate removal against plain-Python statements of their rules."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from recforge.llm import hamming_tree, simhash
from recforge.llm.components import components
from recforge.llm.line_dedup import dedup_lines
from recforge.llm.simhash import fingerprint, near_duplicates
from recforge.llm.substring_dedup import dedup_passages

# Invented words; extra columns bear the operators' own column names.
SCHEMA = "doc_id bigint, text string, row int, key string, batch int, fp int"


def made_up_documents() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared, long_line = [line(9) for _ in range(4)], line(40)
    docs = [(i, "\n".join(rng.choice(shared + [line(6), line(2), "", f"  {shared[0].upper()}\t"]) for _ in range(rng.randint(1, 9)))) for i in range(60)]
    docs += [(i, f"{line(5)} {long_line} {line(5)}") for i in range(60, 80)]
    docs += [(i, long_line) for i in range(80, 90)] + [(90, None), (91, ""), (92, " \n "), (93, line(3000)), (None, long_line)]
    return docs


@pytest.fixture(scope="module")
def documents(spark):
    rows = made_up_documents()
    return rows, spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in rows], SCHEMA).repartition(5).cache()


def order(i):
    return -(2**63) if i is None else i


def test_lines_go_from_all_but_the_largest_id(documents):
    rows, df = documents
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = defaultdict(set)
    for i, text in rows:
        for x in (text or "").split("\n"):
            holders[key(x)].add(order(i))
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == order(i)]
        want.append((order(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [(order(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in dedup_lines(df).collect()]
    assert sorted(got) == sorted(want)
    assert sum(w[3] for w in want) > 20


def test_passages_go_where_a_smaller_id_has_them(documents):
    rows, df = documents
    first = {}
    for i, text in sorted(rows, key=lambda r: order(r[0])):
        words = (text or "").encode().split()
        for n in range(len(words) - 12):
            first.setdefault(tuple(words[n : n + 13]), order(i))
    want = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for n in range(len(words) - 12):
            if first[tuple(words[n : n + 13])] < order(i):
                gone |= set(range(n, n + 13))
        want.append((order(i), b" ".join(w for n, w in enumerate(words) if n not in gone).decode(), len(words), len(gone)))
    got = [(order(r.doc_id), r.text, r.n_words, r.n_removed) for r in dedup_passages(df).collect()]
    assert sorted(got) == sorted(want)
    assert sum(w[3] for w in want) > 500


def test_near_duplicates_are_linked_in_steps(documents):
    rows, df = documents
    fps = np.array([fingerprint(t, 3) for _, t in rows], np.int64).view(np.uint64)
    close = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 2
    names = np.array([2**62 if i is None else i for i, _ in rows])
    while True:
        lower = np.array([names[c].min() for c in close])
        if (lower == names).all():
            break
        names = lower
    got = {(r.doc_id, r.fp): r.component_id for r in near_duplicates(df).collect()}
    assert got == {(i, int(f)): int(n) for (i, _), f, n in zip(rows, fps.view(np.int64), names)}


def test_one_row_of_each_group_stays(spark, documents):
    rows, df = documents
    df = df.unionAll(df.limit(9)).unionAll(spark.createDataFrame([(5, "another text under id 5", 1, "x", 2, 3), (None, "no id, other words", 1, "x", 2, 3)], SCHEMA))
    groups = {(r.fp, r.component_id) for r in near_duplicates(df).collect()}
    kept = simhash.one_of_each_group(df)
    assert kept.columns == df.columns
    left = near_duplicates(kept).collect()
    # One row each, of nameless groups too; two groups have id 5 as their smallest.
    assert len(left) == len({c if c is not None else f for f, c in groups}) + 1
    assert {(r.doc_id, r.text) for r in kept.collect()} >= {(5, "another text under id 5")}


def test_fingerprint_takes_the_majority_of_all_shingles():
    import xxhash

    text = "One two\tTHREE four one two three four one"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) % 2**64 == want
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("One two", 3) % 2**64 == xxhash.xxh64_intdigest("one two", 42)


def test_every_close_pair_shares_a_leaf_and_is_linked():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 1500, np.uint64)
    points = np.unique(np.r_[base, base[:500] ^ np.uint64(5), base[:200] ^ np.uint64(4)])
    tree = hamming_tree.Tree.build(points[::3], 24, 2)
    at, leaf = tree.route(points)
    leaves = defaultdict(set)
    for a, b in zip(at.tolist(), leaf.tolist()):
        leaves[a].add(b)
    a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2, 1))
    assert len(a) > 700 and len(set(leaf.tolist())) > 10
    assert all(leaves[i] & leaves[j] for i, j in zip(a.tolist(), b.tolist()))
    root = hamming_tree.link_close(points, 2)
    assert (root[a] == root[b]).all()


def test_links_of_a_hub_are_not_shuffled(spark, monkeypatch):
    """With three hubs at most, the one in the middle of a star is still found to be one."""
    monkeypatch.setattr("recforge.llm.components.HUBS", 4)
    links = [(500, i) for i in range(100)] + [(200 + i, 201 + i) for i in range(60)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in [*range(1, 100), 500]} | {i: 200 for i in range(201, 261)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(139, 90), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 90 for i in range(100, 140)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [f(empty).count() for f in (dedup_lines, dedup_passages, simhash.near_duplicates)] == [0, 0, 0]
