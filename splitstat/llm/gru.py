"""A gated recurrent language model in numpy, over many thousand symbols.

The output is factored: first a word's class, then, for frequent words, the
word within its class.  Both the number of classes and their sizes grow with
the square root of the number of words.  Training runs back through a window
of steps; the state is carried on from window to window.

States and gates have a row for each text, stored column by column: each gate is
then one block of memory.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt, prod

import numpy as np

HIDDEN = 16
CLASS = 32
STREAMS, WINDOW = 512, 16
_RATE = 0.01
#: The rate of what belongs to one word, and the squared slopes it starts from,
#: in units of one occurrence.  Rare words so keep what each occurrence taught.
_OWN_RATE, _OWN_START = 0.1, {"E": 1e-3, "words": 1.0}
#: Tokens scored at once.
_ROWS = 1 << 16
#: Numbers worked on at once, so that they stay in a processor's cache.
_CELLS = 1 << 16
#: The largest sum of a word's weights whose exp needs no scaling.
_REACH = 40


#: Takes the name of a table, some of its rows, and the loss's slopes for them.
Learn = Callable[[str, np.ndarray | slice, np.ndarray], None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _by_columns(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``rows @ table``, stored column by column."""
    return (table.T @ rows.T).T


def _choice(words: np.ndarray, states: np.ndarray, targets: np.ndarray, each: np.float32 | None, small: bool) -> tuple[np.ndarray, ...]:
    """Log share of each target among ``words``.  With ``each``, the weight of one
    target in the loss, also the slopes of words and of states."""
    some = max(256, _CELLS // len(words))
    if len(targets) > some:
        parts = [_choice(words, states[a : a + some], targets[a : a + some], each, small) for a in range(0, len(targets), some)]
        found = np.concatenate([p[0] for p in parts])
        return (found, None, None) if each is None else (found, sum(p[1] for p in parts), np.concatenate([p[2] for p in parts]))
    # One row per word: sums over words then run along whole rows.
    shares = words @ states.T
    if not small:
        shares -= shares.max(axis=0)
    at = targets, np.arange(len(targets))
    found = shares[at]
    np.exp(shares, out=shares)
    total = np.ones(len(shares), shares.dtype) @ shares
    found -= np.log(total)
    if each is None:
        return found, None, None
    shares[at] -= total
    scale = (each / total)[:, None]
    return found, shares @ (states * scale), (shares.T @ words) * scale


class Model:
    """``counts`` holds a number for each symbol, in the order of classes.  The
    first ``words`` symbols share classes of 32 or more; each later one is a
    class of its own.  Before training the model gives every symbol its share."""

    def __init__(self, counts: np.ndarray, words: int, weights: np.ndarray | None = None):
        self.words, self.symbols = words, len(counts)
        cuts = [0]
        while cuts[-1] < words:
            cuts.append(min(words, cuts[-1] + max(CLASS, 4 * isqrt(cuts[-1]))))
        self.cuts = np.array(cuts)
        self.of = np.searchsorted(np.append(self.cuts, np.arange(words + 1, self.symbols)), np.arange(self.symbols), "right") - 1
        # Classes and words have their shift as the last column.
        self.shapes = {"E": (self.symbols + 1, 3 * HIDDEN), "U": (HIDDEN, 3 * HIDDEN), "classes": (int(self.of[-1]) + 1, HIDDEN + 1), "words": (words, HIDDEN + 1)}
        self.starts = dict(zip(self.shapes, np.cumsum([0, *[prod(s) for s in self.shapes.values()]]).tolist(), strict=False))
        self.weights = np.empty(sum(prod(s) for s in self.shapes.values()), np.float32)
        if weights is None:
            self.weights[:] = np.random.default_rng(11).normal(0, 0.1, len(self.weights))
            share = np.log(counts + 1.0)
            self.part(self.weights, "o")[:] = share[:words]
            self.part(self.weights, "w")[:] = np.log(np.bincount(self.of, counts + 1.0))
            self.part(self.weights, "O")[:] = 0
            self.part(self.weights, "W")[:] = 0
        else:
            self.weights[:] = weights

    def table(self, vector: np.ndarray, name: str) -> np.ndarray:
        """One of the tables that lie end to end in ``vector``."""
        start, shape = self.starts[name], self.shapes[name]
        return vector[start : start + prod(shape)].reshape(shape)

    def part(self, vector: np.ndarray, name: str) -> np.ndarray:
        """``E`` and ``U`` of the gates; ``W`` and the shifts ``w`` of classes; ``O`` and ``o`` of words."""
        if name in self.shapes:
            return self.table(vector, name)
        rows = self.table(vector, "classes" if name in "Ww" else "words")
        return {"W": rows[:, :-1].T, "w": rows[:, -1], "O": rows[:, :-1], "o": rows[:, -1]}[name]

    @property
    def slices(self) -> dict[str, np.ndarray]:
        """Where the weights of each part lie."""
        places = np.arange(len(self.weights))
        return {name: self.part(places, name).ravel() for name in "EUWwOo"}

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what the way back needs."""
        given, own = np.asfortranarray(self.part(self.weights, "E")[symbols]), _by_columns(state, self.part(self.weights, "U"))
        gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        return new + keep * (state - new), keep, reset, new, own[:, 2 * HIDDEN :]

    def small(self) -> bool:
        """Whether ``exp`` of sums over classes and words needs no scaling."""
        # States lie between -1 and 1, so small weights can't leave the range of exp.
        tables = [self.table(self.weights, name) for name in ("classes", "words")]
        return all((np.abs(table) @ np.ones(HIDDEN + 1, table.dtype)).max(initial=0) < _REACH for table in tables)

    def output(self, states: np.ndarray, targets: np.ndarray, small: bool, learn: Learn | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each target after its state.  With ``learn``, it is given
        the loss's slopes, and those of the states are returned."""
        classes, each = self.of[targets], None if learn is None else np.float32(1 / max(1, len(targets)))
        order = np.argsort(classes.astype(np.int16 if len(self.cuts) < 2**15 else np.int64), kind="stable")
        classes = classes[order]
        # The last column of the states meets the shift of each word.
        states = np.column_stack([states, np.ones(len(states), states.dtype)])[order]
        of_words = self.table(self.weights, "words")
        found, own, back = _choice(self.table(self.weights, "classes"), states, classes, each, small)
        if learn is not None:
            learn("classes", slice(None), own)
        cuts = np.searchsorted(classes, np.arange(len(self.cuts))).tolist()
        within = targets[order] - self.cuts[np.minimum(classes, len(self.cuts) - 1)]
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a == b:
                continue
            words = slice(self.cuts[k], self.cuts[k + 1])
            gained, own, up = _choice(of_words[words], states[a:b], within[a:b], each, small)
            found[a:b] += gained
            if learn is not None:
                back[a:b] += up
                learn("words", words, own)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return found[place], None if learn is None else back[place, :-1]

    def slopes(self, inputs: np.ndarray, targets: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Slopes of the mean loss over a window (steps by streams), the state
        after it, and the loss.  ``fresh`` marks the first word of a text."""
        slope = np.zeros_like(self.weights)

        def keep(name: str, rows: np.ndarray | slice, new: np.ndarray) -> None:
            self.table(slope, name)[rows] += new

        return slope, *self.window(inputs, targets, fresh, state, keep)

    def window(self, inputs: np.ndarray, targets: np.ndarray, fresh: np.ndarray, state: np.ndarray, learn: Learn) -> tuple[np.ndarray, float]:
        """The state after a window, and the loss.  ``learn`` is given the slopes of
        each table's rows once no more is needed of them, so it may change them."""
        steps, kept = [], []
        for x, new in zip(inputs, fresh, strict=True):
            state = state * ~new[:, None]
            steps.append((state, *self.step(x, state)))
            state = steps[-1][1]
            kept.append(state)
        found, back = self.output(np.concatenate(kept), targets.ravel(), self.small(), learn)
        back = back.reshape(len(inputs), -1, HIDDEN)
        later, given = np.zeros_like(state), np.empty((3 * HIDDEN, *inputs.shape), state.dtype)
        recurrent = self.part(self.weights, "U")
        of_recurrent = np.zeros_like(recurrent)
        for t in reversed(range(len(inputs))):
            before, _, keep, reset, new, own = steps[t]
            later += back[t]
            left, inner = later * (1 - keep), np.empty((len(later), 3 * HIDDEN), later.dtype, "F")
            raw = left * (1 - new * new)
            inner[:, :HIDDEN] = left * (before - new) * keep
            inner[:, HIDDEN : 2 * HIDDEN] = raw * own * reset * (1 - reset)
            inner[:, 2 * HIDDEN :] = raw
            given[:, t] = inner.T
            inner[:, 2 * HIDDEN :] *= reset
            of_recurrent += before.T @ inner
            later *= keep
            later += _by_columns(inner, recurrent.T)
            later *= ~fresh[t][:, None]
        learn("U", slice(None), of_recurrent)
        symbols, places = np.unique(inputs, return_inverse=True)
        places = places.ravel()
        learn("E", symbols, np.array([np.bincount(places, column.ravel(), len(symbols)) for column in given], state.dtype).T)
        return state, -float(found.mean())

    def train(self, texts: np.ndarray, ends: np.ndarray) -> None:
        """One pass over texts laid end to end; ``ends`` holds where each ends."""
        first = np.zeros(len(texts), bool)
        first[np.concatenate([[0], ends[:-1]])] = True
        inputs = np.where(first, self.symbols, np.append(self.symbols, texts[:-1]))
        streams = max(1, min(STREAMS, len(texts) // WINDOW))
        length = -(-len(texts) // streams)
        # The last stream is filled up with the first words again.
        table = np.arange(streams * length).reshape(streams, length).T % len(texts)
        state, square = np.zeros((streams, HIDDEN), np.float32, "F"), np.zeros_like(self.weights)
        mean = {name: np.zeros(self.shapes[name], np.float32) for name in ("U", "classes")}
        for name, start in _OWN_START.items():
            self.table(square, name)[:] = start
        n = tokens = 0

        def learn(name: str, rows: np.ndarray | slice, new: np.ndarray) -> None:
            weights, squares = self.table(self.weights, name), self.table(square, name)
            if name in mean:
                old = mean[name]
                old += 0.1 * (new - old)
                squares += 0.01 * (new * new - squares)
                weights -= _RATE * (old / (1 - 0.9**n)) / (np.sqrt(squares / (1 - 0.99**n)) + 1e-6)
                return
            new *= np.float32(tokens)
            total = squares[rows]
            total += new * new
            if not isinstance(rows, slice):
                squares[rows] = total
            new /= np.sqrt(total)
            new *= np.float32(_OWN_RATE)
            weights[rows] -= new

        for n, a in enumerate(range(0, length, WINDOW), 1):
            at = table[a : a + WINDOW]
            tokens = at.size
            state, _ = self.window(inputs[at], texts[at], first[at], state, learn)

    def score(self, texts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of each whole text.  All texts advance together,
        longest first, and leave when they end."""
        starts = np.concatenate([[0], ends[:-1]])
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        total, state, small = np.zeros(len(ends)), np.zeros((len(ends), HIDDEN), np.float32, "F"), self.small()
        last = np.full(len(ends), self.symbols)
        longest = int(lengths.max(initial=0))
        # Texts that are longer than t words, for each t.
        left = len(ends) - np.cumsum(np.bincount(lengths, minlength=1))
        states, targets, size = [], [], 0
        for t, n in enumerate(left[:longest].tolist()):
            state, last = self.step(last[:n], state[:n])[0], texts[starts[:n] + t]
            states.append(state)
            targets.append(last)
            size += n
            # Long texts that are left alone wait until there is enough to do at once.
            if size >= _ROWS or t == longest - 1:
                some, words = np.concatenate(states), np.concatenate(targets)
                found = np.concatenate([self.output(some[k : k + _ROWS], words[k : k + _ROWS], small)[0] for k in range(0, size, _ROWS)])
                total += np.bincount(np.concatenate([np.arange(len(x)) for x in targets]), found, len(total))
                states, targets, size = [], [], 0
        out = np.empty(len(ends))
        out[order] = total
        return out
