"""Fill-in-the-middle training examples, and the texts back from them.

Each text is cut at two places between its tokens (runs of Latin letters, or single other characters)
into prefix, middle and suffix, and its parts are put in another order behind marks, so that a model
learns to write what belongs between two passages. Whole batches of UTF-8 bytes are rearranged at once:
a difference array holds, at each part's first byte, by how much its displacement differs from that of
the part before; a running sum gives every byte its place in the output, and one scatter writes it there.
Restoring a text finds the marks, derives the displacements from them and gathers the bytes back.

Defined results: a null text counts as empty. Empty texts, and those that hold a mark themselves, stay
as they are (form ``plain``). A null id draws its cuts like any other. Rows that repeat an id get the
same draws. An empty table gives an empty one. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = 3  # bytes of a mark: <P>, <S> or <M>
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)
STEP = 1 << 20  # bytes displaced at a time
SLICE = 8 << 20  # bytes of text rearranged together; a longer text is a slice of its own
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


def displace(data: np.ndarray, starts: np.ndarray, shifts: np.ndarray, size: int, gather: bool = False) -> np.ndarray:
    """Bytes of ``data`` in a new order, as an array of ``size`` bytes.

    From ``starts[i]`` to the next start the displacement is ``shifts[i]``. It tells where a byte of
    ``data`` goes, or with ``gather`` where a byte of the result comes from. Starts ascend; parts may
    be empty.
    """
    out = np.zeros(size, np.uint8)
    steps = np.diff(shifts, prepend=0)
    total = size if gather else len(data)
    for low in range(0, total, STEP):
        high = min(total, low + STEP)
        a, b = np.searchsorted(starts, (low, high))
        change = np.zeros(high - low, np.int64)
        np.add.at(change, starts[a:b] - low, steps[a:b])
        change[0] += shifts[a - 1] if a else 0
        there = np.cumsum(change) + np.arange(low, high)
        if gather:
            out[low:high] = data[there]
        else:
            out[there] = data[low:high]
    return out


def find_marks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a mark begins, and the text that holds it; ``ends`` are the texts' ends."""
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")))
    at = at[np.isin(data[at + 1], list(b"PSM"))]
    text = np.searchsorted(ends, at, side="right")
    inside = at + MARK <= ends[text]
    return at[inside], text[inside]


def cut_tokens(data: np.ndarray, ends: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of tokens of each text, and where its two cuts lie. A cut comes after ``draw`` modulo
    (tokens + 1) tokens."""
    starts = np.r_[0, ends[:-1]]
    letter = LETTER[data]
    new = (data & 0xC0) != 0x80  # the first byte of a character
    new[1:] &= ~(letter[1:] & letter[:-1])
    new[starts[starts < ends]] = True
    tokens = np.flatnonzero(new)
    first = np.searchsorted(tokens, starts)
    n = np.searchsorted(tokens, ends) - first
    places = np.sort(draws % (n + 1)[:, None], axis=1)
    cuts = np.r_[tokens, len(data)][first[:, None] + places]
    return n, *np.where(places == n[:, None], ends[:, None], cuts).T


def rearrange(data: np.ndarray, ends: np.ndarray, cut: np.ndarray, cut2: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All outputs as one array of bytes, and their ends."""
    starts = np.r_[0, ends[:-1]]
    out_ends = np.cumsum(ends - starts + np.where(form == PLAIN, 0, 3 * MARK))
    out = out_ends - (ends - starts) - np.where(form == PLAIN, 0, 3 * MARK)
    before, after = cut - starts, ends - cut2
    to_prefix = out + np.where(form == PSM, MARK, 2 * MARK + after)
    to_suffix = out + np.where(form == PSM, 2 * MARK + before, MARK)
    to_middle = out + 3 * MARK + before + after
    parts = np.stack([starts, cut, cut2], 1)
    places = np.where((form == PLAIN)[:, None], out[:, None] + parts - starts[:, None], np.stack([to_prefix, to_middle, to_suffix], 1))
    moved = displace(data, parts.ravel(), (places - parts).ravel(), int(out_ends[-1]))
    for letter, place in zip(b"PSM", (to_prefix, to_suffix, to_middle)):
        at = place[form != PLAIN] - MARK
        moved[at], moved[at + 1], moved[at + 2] = ord("<"), letter, ord(">")
    return moved, out_ends


def put_back(data: np.ndarray, ends: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that :func:`rearrange` made these outputs from, as bytes and ends."""
    starts = np.r_[0, ends[:-1]]
    at, text = find_marks(data, ends)
    at = at[form[text] != PLAIN].reshape(-1, 3) + MARK  # where the three parts of each output begin
    first, second, middle = (np.array(starts) for _ in range(3))
    first[form != PLAIN], second[form != PLAIN], middle[form != PLAIN] = at.T
    prefix, suffix = np.where(form == SPM, second, first), np.where(form == SPM, first, second)
    size = ends - starts - np.where(form == PLAIN, 0, 3 * MARK)
    new_ends = np.cumsum(size)
    begin = new_ends - size
    n_prefix = np.where(form == PSM, second - first, middle - second) - MARK
    n_middle = ends - middle
    parts = np.stack([begin, begin + n_prefix, begin + n_prefix + n_middle], 1)
    sources = np.stack([prefix, middle, suffix], 1)
    plain = form == PLAIN
    parts[plain], sources[plain] = begin[plain, None], starts[plain, None]
    return displace(data, parts.ravel(), (sources - parts).ravel(), int(new_ends[-1]), gather=True), new_ends


def _slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``SLICE`` bytes: first row, row behind the last, bytes, ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE, side="right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low + 1 : high + 1] - offsets[low]
        low = high


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.r_[0, ends].astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(ends), offsets, pa.py_buffer(data)).cast(pa.string())


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
                   spm_percent: int = 20) -> DataFrame:
    """``<id_col>, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts the text's tokens; the sizes are null if the form is ``plain``. ``psm`` outputs read
    ``<P>prefix<S>suffix<M>middle``, ``spm`` outputs ``<S>suffix<P>prefix<M>middle``. The draws come
    from the SHA-256 of ``seed:id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ["" if i is None else i for i in batch["id"].to_pylist()]
            drawn = b"".join(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:16] for i in ids)
            draws = np.frombuffer(drawn, ">u4").reshape(-1, 4).astype(np.int64)
            for low, high, data, ends in _slices(batch["text"]):
                own = draws[low:high]
                n, cut, cut2 = cut_tokens(data, ends, own[:, :2])
                form = np.where(own[:, 3] % 100 < spm_percent, SPM, PSM)
                form[(n == 0) | (own[:, 2] % 100 >= 100 - plain_percent)] = PLAIN
                form[find_marks(data, ends)[1]] = PLAIN
                starts, leads = np.r_[0, ends[:-1]], (data & 0xC0) != 0x80
                sizes = [
                    pa.array([np.count_nonzero(leads[a:b]) for a, b in zip(x.tolist(), y.tolist())], pa.int64(), mask=form == PLAIN)
                    for x, y in ((starts, cut), (cut, cut2))
                ]
                output = _strings(*rearrange(data, ends, cut, cut2, form))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][low:high], pa.array(n), pa.array(FORMS[form], pa.string()), *sizes, output],
                    names=[id_col, "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"`{id_col}` bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore(examples: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """``examples`` with the original texts in column ``restored``, from their outputs and forms alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = np.select([np.array(batch[form_col].to_pylist()) == f for f in FORMS[1:]], [PSM, SPM], PLAIN)
            for low, high, data, ends in _slices(batch[output_col]):
                restored = _strings(*put_back(data, ends, form[low:high]))
                yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns, restored], names=[*batch.schema.names, "restored"])

    schema = T.StructType([*examples.schema.fields, T.StructField("restored", T.StringType())])
    return examples.mapInArrow(run, schema)
