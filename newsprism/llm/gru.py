"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words.  A word enters as the vector of the word itself, if the vocabulary has
it, and by the vectors of its runs of three and five bytes.  The states of both directions are pooled by
attention into one vector, and a logistic unit gives the window's logit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words in a window and between the starts of two windows.
WINDOW, STRIDE = 32, 24
#: Widths of the word and character vectors and of the states of each direction.
WORD_WIDTH, CHAR_WIDTH, STATE = 8, 8, 8
#: Vectors that the byte runs share by hash.
RUNS = 1 << 14

Parameters = dict[str, np.ndarray]


def new_parameters(words: int, seed: int) -> Parameters:
    """Word 0 stands for words outside the vocabulary."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    width = WORD_WIDTH + CHAR_WIDTH
    return {
        "words": draw(words, WORD_WIDTH, scale=0.05),
        "runs": draw(RUNS, CHAR_WIDTH, scale=0.05),
        "input": draw(2, width, 3 * STATE, scale=width**-0.5),
        "bias": np.zeros((2, 1, 3 * STATE), np.float32),
        "state": draw(2, STATE, 3 * STATE, scale=STATE**-0.5),
        "attend": draw(2 * STATE, scale=0.1),
        "out": draw(2 * STATE, scale=0.3),
        "base": np.zeros(1, np.float32),
    }


def byte_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the runs around each byte of all words, where each word's bytes begin).

    Around each byte there is one run of three and one of five; the latter is replaced by the
    former where it would leave the word by more than one byte.
    """
    line = np.frombuffer(b"\n\n" + b"\n".join(words) + b"\n\n", np.uint8).astype(np.uint32)
    inside = line != ord("\n")
    count = len(line) - 4
    at = [line[i : i + count] for i in range(5)]
    three = at[1] + at[2] * np.uint32(263) + at[3] * np.uint32(69_169)
    five = three * np.uint32(31) + at[0] * np.uint32(7_919) + at[4] * np.uint32(104_729)
    both = np.stack([three, np.where(inside[1 : 1 + count] & inside[3 : 3 + count], five, three)], 1)[inside[2 : 2 + count]]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return (both * np.uint32(2_654_435_761) >> np.uint32(18)).astype(np.int64), np.cumsum(sizes) - sizes


def word_vectors(p: Parameters, known: np.ndarray, runs: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The input vector of each word, from its vocabulary number and byte runs."""
    if not len(known):
        return np.empty((0, WORD_WIDTH + CHAR_WIDTH), np.float32)
    sizes = np.diff(begins, append=len(runs))[:, None]
    by_byte = p["runs"][runs[:, 0]] + p["runs"][runs[:, 1]]
    return np.concatenate([p["words"][known], np.add.reduceat(by_byte, begins, axis=0) / np.sqrt(sizes, dtype=np.float32)], 1)


def _sigmoid(x: np.ndarray) -> None:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5


def forward(p: Parameters, gates: np.ndarray, windows: np.ndarray, live: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The logit of each window.

    ``gates`` (2, words, 3 * STATE) holds each word's share of the gates in both directions,
    ``windows`` (WINDOW, windows) the words, ``live`` which of them belong to the text.  What
    the backward pass needs is appended to ``keep``.  Windows are the last axis of all states,
    so that each step works on long rows.  The direction that reads from the end starts at the
    text's last word: what fills the places behind it has no effect.
    """
    steps, count = windows.shape
    state = np.zeros((2, STATE, count), gates.dtype)
    states = np.empty((steps, 2 * STATE, count), gates.dtype)
    own = np.empty((2, 3 * STATE, count), gates.dtype)
    weights = p["state"].transpose(0, 2, 1).copy()
    for t in range(steps):
        own[0], own[1] = gates[0].take(windows[t], 0).T, gates[1].take(windows[steps - 1 - t], 0).T
        past = weights @ state
        both = past[:, : 2 * STATE]
        both += own[:, : 2 * STATE]
        _sigmoid(both)
        update, reset = both[:, :STATE], both[:, STATE:]
        fresh = past[:, 2 * STATE :] * reset
        fresh += own[:, 2 * STATE :]
        np.tanh(fresh, out=fresh)
        if keep is not None:
            keep.append((state, update, reset, fresh, past[:, 2 * STATE :]))
        state = state - fresh
        state *= update
        state += fresh
        state[1] *= live[steps - 1 - t]
        states[t, :STATE], states[steps - 1 - t, STATE:] = state
    weight = np.where(live, np.einsum("h,thb->tb", p["attend"], states), np.float32(-1e9))
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tb,thb->hb", weight, states)
    if keep is not None:
        keep.append((states, weight, pooled))
    return p["out"] @ pooled + p["base"][0]


def gradients(p: Parameters, vectors: np.ndarray, windows: np.ndarray, live: np.ndarray, target: np.ndarray) -> tuple[Parameters, np.ndarray]:
    """Of the mean logistic loss: by parameter, but for the vectors' own, and by word vector."""
    keep: list = []
    steps, count = windows.shape
    logit = forward(p, vectors @ p["input"] + p["bias"], windows, live, keep)
    states, weight, pooled = keep.pop()
    error = ((1 / (1 + np.exp(-logit)) - target) / count).astype(vectors.dtype)
    back = p["out"][:, None] * error
    by_weight = np.einsum("hb,thb->tb", back, states)
    by_score = weight * (by_weight - (weight * by_weight).sum(0))
    by_state = weight[:, None] * back + by_score[:, None] * p["attend"][:, None]
    grad = {"out": pooled @ error, "base": error.sum(keepdims=True), "attend": np.einsum("tb,thb->h", by_score, states), "state": np.zeros_like(p["state"])}
    by_gates = np.empty((2, steps, count, 3 * STATE), vectors.dtype)
    carried = np.zeros((2, STATE, count), vectors.dtype)
    for t in reversed(range(steps)):
        state, update, reset, fresh, past = keep[t]
        carried[0] += by_state[t, :STATE]
        carried[1] += by_state[steps - 1 - t, STATE:]
        carried[1] *= live[steps - 1 - t]
        by_fresh = carried * (1 - update) * (1 - fresh**2)
        by_update = carried * (state - fresh) * update * (1 - update)
        by_reset = by_fresh * past * reset * (1 - reset)
        through = np.concatenate([by_update, by_reset, by_fresh * reset], 1)
        grad["state"] += state @ through.transpose(0, 2, 1)
        carried = carried * update + p["state"] @ through
        by_gates[0, t], by_gates[1, steps - 1 - t] = np.concatenate([by_update, by_reset, by_fresh], 1).transpose(0, 2, 1)
    by_gates = by_gates.reshape(2, -1, 3 * STATE)
    grad["bias"] = by_gates.sum(1, keepdims=True)
    # Sums by word first: a batch has far fewer words than places.
    order = np.argsort(windows.ravel(), kind="stable")
    words, first = np.unique(windows.ravel()[order], return_index=True)
    by_word = np.add.reduceat(by_gates[:, order], first, axis=1)
    grad["input"] = vectors[words].T @ by_word
    by_vector = np.zeros_like(vectors)
    by_vector[words] = (by_word @ p["input"].transpose(0, 2, 1)).sum(0)
    return grad, by_vector


@dataclass
class Adam:
    """Adam steps for all parameters."""

    p: Parameters
    rate: float

    def __post_init__(self) -> None:
        self._mean, self._square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        self._steps = 0

    def step(self, grad: Parameters) -> None:
        self._steps += 1
        for k, g in grad.items():
            self._mean[k] += 0.1 * (g - self._mean[k])
            self._square[k] += 0.001 * (g * g - self._square[k])
            size = np.sqrt(self._square[k] / (1 - 0.999**self._steps)) + 1e-8
            self.p[k] -= (self.rate / (1 - 0.9**self._steps) * self._mean[k] / size).astype(np.float32)


def window_places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows of texts of ``sizes`` words that stand one after the other.

    Gives the place of each window's words (WINDOW, windows), whether they belong to the text,
    each window's text, and where each text's windows begin.  Each text needs a word.
    """
    counts = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    firsts = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(text)) - firsts[text]) * STRIDE
    place = start + np.arange(WINDOW)[:, None]
    live = place < sizes[text]
    return np.where(live, place + (np.cumsum(sizes) - sizes)[text], 0), live, text, firsts
