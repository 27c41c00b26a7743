"""Fill-in-the-middle examples against a plain-Python statement of their rules."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from recforge.llm import fill_in_middle as fim


def stated(doc: int | None, text: str | None) -> tuple:
    """What the rules say about one document, with Python's own strings."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digits = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc, n, "plain", None, None, text, text
    if h[3] % 100 < 20:
        return doc, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


@pytest.fixture(params=[None, 7])
def small_steps(request, monkeypatch):
    """The module's own sizes, then tiny ones, so that every part crosses a boundary."""
    if request.param:
        monkeypatch.setattr(fim, "STEP", request.param)


def test_arrays_equal_the_rules(small_steps):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab <>PSM\né𝄞", k=rng.randint(0, 40))) for _ in range(400)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in texts])
    draws = np.array([[rng.randrange(2**32), rng.randrange(2**32)] for _ in texts])
    n, cut, cut2 = fim.cut_tokens(data, ends, draws)
    form = np.array([rng.randrange(3) for _ in texts])
    form[fim.find_marks(data, ends)[1]] = fim.PLAIN
    assert set(form.tolist()) == {0, 1, 2} and [bool(re.search("<[PSM]>", t)) for t in texts].count(True) > 3
    out, out_ends = fim.rearrange(data, ends, cut, cut2, form)
    starts = np.r_[0, out_ends[:-1]]
    for i, text in enumerate(texts):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        a, b = sorted(d % (len(units) + 1) for d in draws[i].tolist())
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        want = (text, f"<P>{p}<S>{s}<M>{m}", f"<S>{s}<P>{p}<M>{m}")[form[i]]
        assert n[i] == len(units) and out[starts[i] : out_ends[i]].tobytes().decode() == want
    back, back_ends = fim.put_back(out, out_ends, form)
    assert back.tobytes() == data.tobytes() and (back_ends == ends).all()


def test_every_document_equals_the_rules(spark):
    rng = random.Random(3)
    make = lambda: "".join(rng.choices(["word", "Éa", " ", "\n", "<", "P>", "7", "𝄞"], k=rng.randint(0, 60)))
    rows = [(i, make()) for i in range(-5, 300)]
    rows += [(None, "a null id"), (None, None), (400, None), (401, ""), (402, "x"), (403, "long words " * 60_000), (5, "twice"), (404, "a <M> b")]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id bigint, text string, output string, n int").repartition(4)
    got = fim.restore(fim.fill_in_middle(df))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    key = lambda r: tuple((x is None, x or 0) if not isinstance(x, str) else (False, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted((stated(*r) for r in rows), key=key)
    assert fim.restore(fim.fill_in_middle(df.where("false"))).count() == 0
