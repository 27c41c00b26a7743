"""Exact search, token files and edited counts, against brute force and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recforge.llm.elias_fano import EliasFano
from recforge.llm.token_counts import SegmentTree, apply_edits, edit, leaves, with_trees
from recforge.llm.token_files import Reader, read_tokens, write_tokens
from recforge.llm.tokens import encoder, tokenizer_file
from recforge.llm.top_k import top_k

ODD_TEXTS = ["", " ", "  a", "a  b", "a \n b", " \n", "a\n b", "a b ", "a  b　c", " \0x y\0 \0", "don't 'll", "a \x1c b", "<|endoftext|> x",
             "a <|endoftext|>", "a     <|endoftext|><|endoftext|> b", "\n\n <|endoftext|>  <|endoftext", "x<|endoftext|>\n y",
             "Élan naïve, straße. 12 345", None, "x" * 5000, "ab cd. " * 3000]


def test_top_k_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 6)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 400)]  # many copies of one vector
    odd = [(1000, None), (1050, [1.0, None, 0.0]), (1100, [float("nan")] * 6), (1150, [float("inf")] * 6), (None, [1.0] * 6), (1200, [0.5])]
    again = [vectors[50], vectors[50], vectors[3], vectors[100]]  # repeated rows, queries among them
    df = spark.createDataFrame([(i, v, 0, 1.0) for i, v in vectors + odd + again], "vec_id bigint, embedding array<double>, node int, score double")
    found = top_k(df, F.col("vec_id") % 50 == 0, k=5, per_block=3).collect()
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in found}
    assert len(got) == len(found)
    rows = {i: np.floor(np.array(v + [0.0] * (6 - len(v))) * 256).astype(int) for i, v in [*vectors, odd[-1]]}
    want = set()
    for q in rows:
        if q % 50 == 0:
            best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5]
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


def test_top_k_with_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k(df.where("false"), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 900], list(range(3000)), [2**40, 2**63 + 11]])
def test_elias_fano_round_trip(values):
    coded = EliasFano.decode(EliasFano.encode(np.array(values, np.uint64)))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(len(values))] == values


@pytest.mark.parametrize("at_once", [1, 40, 1_000_000])
def test_cached_encoding_equals_the_tokenizer(monkeypatch, at_once):
    monkeypatch.setattr("recforge.llm.tokens.AT_ONCE", at_once)
    coder = encoder(tokenizer_file())
    got = [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(ODD_TEXTS)]
    plain = Tokenizer.from_file(tokenizer_file())
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    assert got[ODD_TEXTS.index("a <|endoftext|>")][-1] == plain.token_to_id("<|endoftext|>")


def test_token_files_round_trip(spark, tmp_path):
    docs = [(i * 7 % 101, t) for i, t in enumerate(ODD_TEXTS * 3)] + [(None, "no id"), (3, "again")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, start int").repartition(4)
    write_tokens(df, str(tmp_path), tokenizer_file(), end_id=2)
    plain = Tokenizer.from_file(tokenizer_file())
    ids = lambda t: [*plain.encode(t or "", add_special_tokens=False).ids, 2]
    got = sorted(read_tokens(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got] == sorted((i for i, _ in docs), key=lambda i: -1 if i is None else i)
    crc = lambda t: zlib.crc32(np.array(ids(t), "<u4").tobytes())
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted((str(i), len(ids(t)), crc(t)) for i, t in docs)
    name = next(tmp_path.glob("*.ids")).name
    reader = Reader(str(tmp_path), name)
    texts = {tuple(ids(t)) for _, t in docs}
    assert all(tuple(reader[i][1].tolist()) in texts for i in range(len(reader)))


def test_counts_after_edits_equal_a_full_recount(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcé.,\n ", k=rng.randint(1, 9))) for _ in range(400)) for _ in range(20)] + ["", None, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    edits = [(d, s, rng.randint(-5, 3000), rng.choice([0, 1, 2, 700]), rng.choice(["", " ", "x", "  y ", "word " * 200])) for d in range(23) for s in range(8)]
    edits += [(1, 99, None, None, None), (777, 1, 0, 1, "unknown document")]
    after = apply_edits(with_trees(docs, tokenizer_file()), spark.createDataFrame(edits, "doc_id bigint, seq int, start int, removed int, inserted string"), tokenizer_file()).collect()
    coder = Tokenizer.from_file(tokenizer_file())
    for r in after:
        text = texts[r.doc_id] or ""
        for _, _, start, removed, inserted in sorted(e for e in edits if e[0] == r.doc_id):
            start = min(max(0, start or 0), len(text))
            text = text[:start] + (inserted or "") + text[start + (removed or 0) :]
        assert r.text == text
        assert r.tokens[1] == len(coder.encode(text, add_special_tokens=False).ids)
        assert r.chars[1] == len(text)
    assert len(after) == 23


def test_little_is_encoded_after_a_long_insertion():
    coder = encoder(tokenizer_file())
    text, tree = "a few words", SegmentTree.build([11], coder.count(["a few words"]))
    text, tree, _ = edit(text, tree, coder, 5, 0, " more words" * 20_000)
    for at in (0, 1000, 100_000, len(text)):
        text, tree, encoded = edit(text, tree, coder, at, 1, "x y")
        assert encoded < 1000
    assert tree.tokens[1] == coder.count([text])[0] and tree.chars[1] == len(text)


def test_counts_follow_edits_that_make_and_break_added_tokens():
    rng, coder, plain = random.Random(3), encoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    pieces = ["<|endoftext|>", "<|endof", "text|>", " ", "   ", "\n", "word", "<"]
    for _ in range(40):
        text = "".join(rng.choices(pieces, k=400))
        parts = leaves(text, coder, 20)
        tree = SegmentTree.build([len(p) for p in parts], coder.count(parts))
        for _ in range(30):
            start, removed, inserted = rng.randrange(len(text)), rng.choice([0, 1, 5, 40]), rng.choice(["", *pieces])
            new, tree, _ = edit(text, tree, coder, start, removed, inserted)
            assert new == text[:start] + inserted + text[start + removed :]
            text = new
            assert tree.tokens[1] == len(plain.encode(text, add_special_tokens=False).ids)
