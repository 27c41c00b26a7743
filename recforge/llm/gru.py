"""A small gated recurrent network that predicts the next word, in NumPy.

The output is factored: first the word's class, then the word within its class. Ids below ``n_words``
are single words, in classes of ``CLASS`` each; every id from there up is a class of its own. Many
documents run side by side, one behind the other in lanes; the state is carried from window to window
and cleared between documents, and gradients reach back to the start of their window. Id 0 ends a document.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

CLASS = 64
WINDOW = 16
END = 0


@dataclass
class Lanes:
    """Documents laid out in lanes: ids of all lanes in a row, -1 where a lane is filled up."""

    ids: np.ndarray
    starts: np.ndarray  # of each document within ``ids``
    first: np.ndarray  # of each lane, longest lane first
    length: np.ndarray

    @staticmethod
    def of(docs: list[np.ndarray], lanes: int) -> Lanes:
        """Longest documents first, each into the emptiest lane."""
        sizes = np.array([len(d) for d in docs], np.int64)
        load = [(0, lane) for lane in range(min(lanes, len(docs)))]
        lane_of, place = np.empty(len(docs), np.int64), np.empty(len(docs), np.int64)
        for i in np.argsort(-sizes, kind="stable").tolist():
            used, lane = load[0]
            lane_of[i], place[i] = lane, used
            heapq.heapreplace(load, (used + int(sizes[i]), lane))
        length = np.array([used for used, _ in sorted(load, key=lambda x: x[1])], np.int64)
        length = -(-length // WINDOW) * WINDOW
        first = np.cumsum(length) - length
        ids = np.full(int(length.sum()), -1, np.int32)
        starts = first[lane_of] + place
        for start, doc in zip(starts.tolist(), docs):
            ids[start : start + len(doc)] = doc
        order = np.argsort(-length, kind="stable")
        return Lanes(ids, starts, first[order], length[order])

    def windows(self):
        """Places in ``ids`` of one window after the other (steps x lanes), and the ids before them."""
        before = np.r_[END, self.ids[:-1]]
        before[self.first] = END
        np.maximum(before, END, out=before)
        for t in range(0, int(self.length[0]), WINDOW):
            active = int(np.searchsorted(-self.length, -t, side="left"))
            at = self.first[:active] + np.arange(t, t + WINDOW)[:, None]
            yield at, before[at]


class Network:
    """The weights, and for each of them the squared gradients so far (Adagrad)."""

    NAMES = ("inputs", "recurrent", "classes", "words")

    def __init__(self, n_words: int, weights: dict[str, np.ndarray], squares: dict[str, np.ndarray]):
        self.n_words, self.weights, self.squares = n_words, weights, squares
        self.hidden = len(weights["recurrent"])
        self.word_classes = -(-n_words // CLASS)

    @staticmethod
    def start(shares: np.ndarray, n_words: int, hidden: int, seed: int = 3) -> Network:
        """A network that gives every id its share, whatever came before."""
        rng = np.random.default_rng(seed)
        logs = np.log(shares)
        word_classes = -(-n_words // CLASS)
        mass = np.add.reduceat(shares[:n_words], np.arange(0, n_words, CLASS))
        weights = {
            "inputs": rng.normal(0, 0.1, (len(shares), 3 * hidden)),
            "recurrent": rng.normal(0, 0.5 / hidden**0.5, (hidden, 3 * hidden)),
            "classes": np.zeros((word_classes + len(shares) - n_words, hidden + 1)),
            "words": np.zeros((n_words, hidden + 1)),
        }
        weights["classes"][:, -1] = np.r_[np.log(mass), logs[n_words:]]
        weights["words"][:, -1] = logs[:n_words]
        weights = {k: w.astype(np.float32) for k, w in weights.items()}
        return Network(n_words, weights, {k: np.full_like(w, 1e-4) for k, w in weights.items()})

    def flat(self) -> np.ndarray:
        return np.concatenate([x[k].ravel() for x in (self.weights, self.squares) for k in self.NAMES])

    def with_flat(self, values: np.ndarray) -> Network:
        """A network of the same shape with other weights."""
        shapes = [self.weights[k].shape for k in self.NAMES] * 2
        parts = np.split(np.asarray(values, self.weights["words"].dtype), np.cumsum([a * b for a, b in shapes])[:-1])
        parts = [p.reshape(s).copy() for p, s in zip(parts, shapes)]
        return Network(self.n_words, dict(zip(self.NAMES, parts[:4])), dict(zip(self.NAMES, parts[4:])))

    def _forward(self, before: np.ndarray, state: np.ndarray, learns: bool) -> tuple[np.ndarray, tuple]:
        """States after each step, with a last row of ones, and what the way back needs if it ``learns``.

        All arrays are features x steps x lanes, so that every operation runs along the lanes.
        """
        (steps, lanes), h, dtype = before.shape, self.hidden, state.dtype
        own = np.ascontiguousarray(self.weights["inputs"][before.ravel()].T).reshape(3 * h, steps, lanes)
        turned = np.ascontiguousarray(self.weights["recurrent"].T)
        out = np.ones((h + 1, steps, lanes), dtype)
        came, gates, fresh, mixed = (np.empty((n * h, steps if learns else 0, lanes), dtype) for n in (1, 2, 1, 1))
        keep = (before != END).astype(dtype)
        for t in range(steps):
            state = state * keep[t]
            through = turned @ state
            gate = own[: 2 * h, t] + through[: 2 * h]
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5  # the logistic function of twice the sum
            new = gate[h:] * through[2 * h :]
            new += own[2 * h :, t]
            np.tanh(new, out=new)
            if learns:
                came[:, t], gates[:, t], fresh[:, t], mixed[:, t] = state, gate, new, through[2 * h :]
            state -= new
            state *= gate[:h]
            state += new
            out[:h, t] = state
        return out, (came, gates, fresh, mixed, keep)

    def _classes_of(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids < self.n_words, ids // CLASS, ids - self.n_words + self.word_classes)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        """Shares of each column's rows."""
        x -= x.max(0)
        np.exp(x, out=x)
        x /= x.sum(0)
        return x

    def _predict(self, states: np.ndarray, ids: np.ndarray, rate: float = 0.0) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each id after its state (columns); 0 for ids below 0. With a learning
        ``rate`` the output weights learn, and the states' gradients are returned."""
        column, real = np.arange(len(ids)), ids >= 0
        classes = np.where(real, self._classes_of(ids), 0)
        p = self._softmax(self.weights["classes"] @ states)
        logs = np.log(p[classes, column])
        if rate:
            p[classes, column] -= 1
            p *= real
            back = self.weights["classes"].T @ p
            self._learn("classes", slice(None), p @ states.T, rate)
        classes = np.where(real, classes, -1)
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(self.word_classes + 1))
        order, ends = order[ends[0] : ends[-1]], ends - ends[0]
        own, chosen = states[:, order], ids[order] % CLASS
        inner, turned = np.empty(len(order), states.dtype), np.empty_like(own)
        for c in np.flatnonzero(np.diff(ends)).tolist():
            at = slice(ends[c], ends[c + 1])
            words = slice(c * CLASS, min(self.n_words, (c + 1) * CLASS))
            p = self._softmax(self.weights["words"][words] @ own[:, at])
            place = chosen[at], column[: p.shape[1]]
            inner[at] = p[place]
            if rate:
                p[place] -= 1
                turned[:, at] = self.weights["words"][words].T @ p
                self._learn("words", words, p @ own[:, at].T, rate)
        logs[order] += np.log(inner)
        if not rate:
            return logs * real, None
        back[:, order] += turned
        return logs * real, back

    def _learn(self, name: str, rows, gradient: np.ndarray, rate: float) -> None:
        squares = self.squares[name][rows] + gradient * gradient
        self.squares[name][rows] = squares
        self.weights[name][rows] -= rate * gradient / np.sqrt(squares)

    def _backward(self, before: np.ndarray, back: np.ndarray, saved: tuple, rate: float) -> None:
        came, gates, fresh, mixed, keep = saved
        h, steps = self.hidden, len(before)
        own, through = np.empty((2, 3 * h, *before.shape), back.dtype)
        # Factors that don't depend on later steps, for the whole window at once.
        slope = 2 * gates * (1 - gates)
        slope[:h] *= came - fresh
        slope[h:] *= mixed
        bend = (1 - fresh * fresh) * (1 - gates[:h])
        later = np.zeros((h, before.shape[1]), back.dtype)
        for t in reversed(range(steps)):
            later += back[:, t]
            new = later * bend[:, t]
            own[:h, t] = later * slope[:h, t]
            own[h : 2 * h, t] = new * slope[h:, t]
            own[2 * h :, t] = new
            through[: 2 * h, t] = own[: 2 * h, t]
            through[2 * h :, t] = new * gates[h:, t]
            later *= gates[:h, t]
            later += self.weights["recurrent"] @ through[:, t]
            later *= keep[t]
        self._learn("recurrent", slice(None), came.reshape(h, -1) @ through.reshape(3 * h, -1).T, rate)
        ids = before.ravel()
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(ids[order]) > 0])
        rows = np.ascontiguousarray(own.reshape(3 * h, -1).T)[order]
        self._learn("inputs", ids[order][first], np.add.reduceat(rows, first), rate)

    def run(self, lanes: Lanes, rate: float = 0.0) -> np.ndarray:
        """Log-probability of every id in ``lanes.ids`` (0 where filled up); learns on the way if there is
        a ``rate``."""
        logs = np.zeros(len(lanes.ids), np.float32)
        state = np.zeros((self.hidden, len(lanes.first)), self.weights["words"].dtype)
        for at, before in lanes.windows():
            out, saved = self._forward(before, state[:, : at.shape[1]], rate > 0)
            found, gradients = self._predict(out.reshape(len(out), -1), lanes.ids[at.ravel()], rate)
            logs[at.ravel()] = found
            state = out[:-1, -1]
            if rate:
                self._backward(before, gradients[:-1].reshape(-1, *before.shape), saved, rate)
        return logs
