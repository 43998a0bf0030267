"""A gated recurrent network over token numbers, with a class-factored softmax, in numpy.

Frequent tokens (numbers below ``WORDS``) lie in classes of ``CLASS_SIZE``:
the network predicts the class, then the token within it.  A number from
``WORDS`` on is a whole class of rarer tokens, and only predicted as such.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

CLASS_SIZE = 64
WORDS = 64 * CLASS_SIZE
RARE_CLASSES = 64
CLASSES = WORDS // CLASS_SIZE + RARE_CLASSES
HIDDEN = 32
# Steps that the output layer sees at once in scoring, and the gradient in training.
WINDOW = 128
TRUNCATED = 32
# Rows whose class probabilities are worked out at once, to stay in the processor's cache.
CHUNK = 2048
LANES = 512
ABSENT = -30.0
# Sums of exponentials of numbers within this distance of zero stay within single precision.
SAFE = 60.0


def class_of(tokens: np.ndarray) -> np.ndarray:
    return np.where(tokens < WORDS, tokens // CLASS_SIZE, tokens - WORDS + WORDS // CLASS_SIZE)


def log_share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log of the counts' shares; entries that never occur get next to nothing."""
    return np.where(counts > 0, np.log(np.maximum(counts, 1) / np.maximum(total, 1)), ABSENT).astype("f4")


@dataclass
class GatedModel:
    """Gate inputs by token, recurrent weights, and both levels of the output layer."""

    inputs: np.ndarray
    recurrent: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_word: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray) -> GatedModel:
        """A model that predicts by ``counts`` of the tokens alone, whatever came before."""
        rng = np.random.default_rng(3)
        words = counts[:WORDS].reshape(-1, CLASS_SIZE)
        masses = np.concatenate([words.sum(axis=1), counts[WORDS:]])
        return cls(
            rng.normal(0, 0.3, (len(counts), 3 * HIDDEN)).astype("f4"),
            rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)).astype("f4"),
            np.zeros((HIDDEN, CLASSES), "f4"),
            log_share(masses, masses.sum()),
            np.zeros((len(words), HIDDEN, CLASS_SIZE), "f4"),
            log_share(words, words.sum(axis=1, keepdims=True)),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.to_class, self.class_bias, self.to_word, self.word_bias]

    def step(self, state: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of every lane after its token."""
        states, memory = self.run(state, tokens[None], np.zeros((1, len(tokens)), bool))
        return states[0], memory[0]

    def run(self, state: np.ndarray, tokens: np.ndarray, begins: np.ndarray, kept: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The states of all lanes after each of their tokens (a row for each step).

        A state is cleared before a token where ``begins`` is true.  With
        ``kept``, the second value has for each step what gradients need: reset
        and hold gates, what the new content takes from the state before, the new
        content, and the state before.
        """
        steps, lanes = tokens.shape
        states = np.empty((steps, lanes, HIDDEN), "f4")
        memory = np.empty((steps if kept else 1, 5, lanes, HIDDEN), "f4")
        recurrent = np.ascontiguousarray(self.recurrent.reshape(HIDDEN, 3, HIDDEN).swapaxes(0, 1))
        inputs, places = self.inputs.reshape(-1, HIDDEN), 3 * tokens[:, None].astype(np.int64) + np.arange(3)[:, None]
        for at in range(steps):
            own = memory[at % len(memory)]
            gates, (reset, hold, from_state, new, before) = own[:2], own
            given = inputs.take(places[at], axis=0)
            before[...] = state
            before[begins[at]] = 0
            np.matmul(before, recurrent, out=own[:3])
            # The logistic function, by way of tanh.
            gates += given[:2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            np.multiply(reset, from_state, out=new)
            new += given[2]
            np.tanh(new, out=new)
            state = np.subtract(before, new, out=states[at])
            state *= hold
            state += new
        return states, memory

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray, gradients: list[np.ndarray] | None = None) -> np.ndarray:
        """Natural log probability of each target after its state.

        With ``gradients`` (one for the states and one for each parameter of the
        output layer), adds those of the targets' total to them.
        """
        found = np.empty(len(targets), "f4")
        # In order of the targets, each class of words is a run of rows.
        order = np.argsort(targets, kind="stable")
        for first in range(0, len(targets), CHUNK):
            rows = order[first : first + CHUNK]
            own, chosen = states[rows], targets[rows]
            classes = class_of(chosen)
            logits = own @ self.to_class
            logits += self.class_bias
            found[rows], sums = _log_softmax(logits, classes)
            if gradients:
                scale = _less_expected(logits, classes, sums)
                to_states = logits @ self.to_class.T
                to_states *= scale[:, None]
                gradients[1] += (logits.T @ (own * scale[:, None])).T
                gradients[2] += scale @ logits
            edges = np.searchsorted(chosen, np.arange(0, WORDS + 1, CLASS_SIZE)).tolist()
            runs = [(n, slice(*edge)) for n, edge in enumerate(pairwise(edges)) if edge[0] < edge[1]]
            if runs:
                words = slice(edges[-1])
                within, logits = chosen[words] % CLASS_SIZE, np.empty((edges[-1], CLASS_SIZE), "f4")
                for n, run in runs:
                    np.matmul(own[run], self.to_word[n], out=logits[run])
                logits += self.word_bias[classes[words]]
                more, sums = _log_softmax(logits, within)
                found[rows[words]] += more
                if gradients:
                    scale = _less_expected(logits, within, sums)
                    # The last column is for the bias.
                    scaled = np.column_stack([own[words] * scale[:, None], scale])
                    more, to_words = np.empty((edges[-1], HIDDEN), "f4"), np.empty((len(runs), HIDDEN + 1, CLASS_SIZE), "f4")
                    for (n, run), to_word in zip(runs, to_words, strict=True):
                        np.matmul(logits[run], self.to_word[n].T, out=more[run])
                        np.matmul(scaled[run].T, logits[run], out=to_word)
                    more *= scale[:, None]
                    to_states[words] += more
                    own_classes = [n for n, _ in runs]
                    gradients[3][own_classes] += to_words[:, :-1]
                    gradients[4][own_classes] += to_words[:, -1]
            if gradients:
                gradients[0][rows] = to_states
        return found

    def score(self, texts: list[np.ndarray], end: int) -> list[np.ndarray]:
        """The log probability of every token of whole texts.

        Texts follow each other in lanes that advance together.  The state is
        carried from window to window and cleared where a text begins.  Lanes
        are in order of length, so those that are through can be left out.
        """
        lanes = Lanes.of(texts, LANES, end)
        found = np.zeros(len(lanes.tokens), "f4")
        state = np.zeros((len(lanes.lengths), HIDDEN), "f4")
        for at, known in lanes.windows(WINDOW):
            state = state[: at.shape[1]]
            # The token before a text is the end of the text before it.
            states, _ = self.run(state, lanes.tokens[at[:-1]], lanes.begins[at[:-1]], kept=False)
            state = states[-1]
            places = at[1:][known]
            found[places] = self.log_probabilities(states[known], lanes.tokens[places])
        return [found[start : start + len(text)] for text, start in zip(texts, lanes.starts, strict=True)]


def row_sums(x: np.ndarray) -> np.ndarray:
    """As ``x.sum(axis=1)``, several times faster for short rows."""
    return x @ np.ones(x.shape[1], x.dtype)


def _log_softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each row's chosen entry; leaves numbers in proportion to the softmax in ``logits``, and gives their sums."""
    # Only large numbers need each row's greatest taken off before they are raised.
    if not -SAFE < logits.min() <= logits.max() < SAFE:
        logits -= logits.max(axis=1)[:, None]
    picked = logits[np.arange(len(chosen)), chosen]
    np.exp(logits, out=logits)
    sums = row_sums(logits)
    return picked - np.log(sums), sums


def _less_expected(softmax: np.ndarray, chosen: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Turn what ``_log_softmax`` left into the gradient of the chosen entries' log probability, but for each row's factor."""
    softmax[np.arange(len(chosen)), chosen] -= sums
    return -1 / sums


def sums_by_token(rows: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct token, and the sum of its rows; ``rows`` is used up.

    Rows of a token are added in pairs, then pairs of pairs, and so on.
    """
    order = np.argsort(tokens, kind="stable")
    firsts = np.flatnonzero(np.diff(tokens[order], prepend=-1))
    sizes = np.diff(firsts, append=len(order))
    place, apart = np.arange(len(order)) - np.repeat(firsts, sizes), 1
    while apart < sizes.max():
        later = np.flatnonzero(place & (2 * apart - 1) == apart)
        rows[order[later - apart]] += rows[order[later]]
        apart *= 2
    used = order[firsts]
    return tokens[used], rows[used]


def pack_lanes(lengths: list[int], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A lane and a start for each text, and the lanes' lengths, the longest lane first.

    The longest texts are dealt first, each to the emptiest lane; within a lane
    texts keep their order, so that training doesn't go from long to short.
    """
    heap = [(0, lane) for lane in range(min(lanes, len(lengths)))]
    own, starts = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for n in sorted(range(len(lengths)), key=lambda n: -lengths[n]):
        start, lane = heap[0]
        own[n] = lane
        heapq.heapreplace(heap, (start + lengths[n], lane))
    filled = [0] * len(heap)
    for n, lane in enumerate(own.tolist()):
        starts[n] = filled[lane]
        filled[lane] += lengths[n]
    full = sorted(heap, reverse=True)
    place = np.argsort([lane for _, lane in full]) if full else own
    return place[own] if full else own, starts, np.array([size for size, _ in full], np.int64)


@dataclass
class Lanes:
    """Texts in lanes that lie one after the other in memory, each with an end before its first text."""

    tokens: np.ndarray
    begins: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray], lanes: int, end: int) -> Lanes:
        own, starts, lengths = pack_lanes([len(x) for x in texts], lanes)
        firsts = np.cumsum(lengths + 1) - lengths - 1
        tokens = np.full(int((lengths + 1).sum()), end, np.int16)
        begins = np.zeros(len(tokens), bool)
        starts = firsts[own] + starts + 1
        for text, at in zip(texts, starts, strict=True):
            tokens[at : at + len(text)] = text
            begins[at - 1] = True
        return cls(tokens, begins, starts, firsts, lengths)

    def windows(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the busy lanes' next tokens, a column each, and which of them but the first hold one."""
        length = int(self.lengths.max(initial=0))
        for first in range(0, length, size):
            busy = int(np.count_nonzero(self.lengths > first))
            steps = np.arange(first, min(first + size, length) + 1)[:, None]
            yield self.firsts[:busy] + np.minimum(steps, self.lengths[:busy]), steps[1:] <= self.lengths[:busy]


class Trainer:
    """Truncated backpropagation through time, with Adam steps."""

    def __init__(self, model: GatedModel, rate: float = 0.01):
        self.model, self.rate, self.steps = model, rate, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]

    def learn(self, texts: list[np.ndarray], end: int) -> None:
        """Learn from every token of whole texts.

        Texts follow each other in lanes, as in scoring: the state is carried
        from window to window and cleared where a text begins.  There are only as
        many lanes as can be filled to the length of the longest text: steps from
        the few lanes left at its end would fit the network to that text alone.
        """
        sizes = [len(x) for x in texts]
        lanes = Lanes.of(texts, min(LANES, sum(sizes) // max(sizes)), end)
        state = np.zeros((len(lanes.lengths), HIDDEN), "f4")
        for at, known in lanes.windows(TRUNCATED):
            state = self.window(state[: at.shape[1]], lanes.tokens[at], lanes.begins[at[:-1]], known)

    def window(self, state: np.ndarray, tokens: np.ndarray, begins: np.ndarray, known: np.ndarray) -> np.ndarray:
        """One step from lanes of tokens (a column each), and the state after them.

        ``begins`` marks the tokens before which the state is cleared, ``known``
        the places after the first that hold a token to predict.
        """
        model = self.model
        states, memory = model.run(state, tokens[:-1], begins)
        gradients = [None, None, *(np.zeros_like(p) for p in model.parameters()[2:])]
        part = np.zeros((int(known.sum()), HIDDEN), "f4")
        model.log_probabilities(states[known], tokens[1:][known], [part, *gradients[2:]])
        to_states = np.zeros_like(states)
        to_states[known] = part
        reset, hold, from_state, new, before = memory.swapaxes(0, 1)
        # What a change of the state after a step does to its three gates' sums, and to the new content's own.
        to_new = (1 - hold) * (1 - new * new)
        to_kept = np.empty((*tokens[:-1].shape, 3, HIDDEN), "f4")
        np.multiply(to_new, reset, out=to_kept[:, :, 2])
        np.multiply(to_kept[:, :, 2], from_state * (1 - reset), out=to_kept[:, :, 0])
        np.multiply(before - new, hold * (1 - hold), out=to_kept[:, :, 1])
        recurrent = np.ascontiguousarray(model.recurrent.T)
        back = np.zeros_like(state)
        for at in reversed(range(len(states))):
            own = to_states[at]
            own += back
            to_kept[at] *= own[:, None]
            back = to_kept[at].reshape(-1, 3 * HIDDEN) @ recurrent
            back += own * hold[at]
            back[begins[at]] = 0
        gradients[1] = (to_kept.reshape(-1, 3 * HIDDEN).T @ before.reshape(-1, HIDDEN)).T
        np.multiply(to_states, to_new, out=to_kept[:, :, 2])
        used, gradients[0] = sums_by_token(to_kept.reshape(-1, 3 * HIDDEN), tokens[:-1].ravel())
        self.steps += 1
        rate = self.rate * min(1.0, self.steps / 20) / (1 - 0.9**self.steps)
        for n, (p, g, (m, v)) in enumerate(zip(model.parameters(), gradients, self.moments, strict=True)):
            mean, spread = (m[used], v[used]) if n == 0 else (m, v)
            g *= 1 / len(part)
            np.minimum(g, 0.1, out=g)
            np.maximum(g, -0.1, out=g)
            change = g - mean
            change *= 0.1
            mean += change
            g *= g
            g -= spread
            g *= 0.01
            spread += g
            size = np.multiply(spread, 1 / (1 - 0.99**self.steps), out=g)
            np.sqrt(size, out=size)
            size += 1e-6
            np.divide(mean, size, out=size)
            size *= rate
            if n == 0:
                m[used], v[used] = mean, spread
                p[used] += size
            else:
                p += size
        return states[-1]
