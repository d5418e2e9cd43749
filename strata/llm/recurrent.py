"""A gated recurrent language model in numpy: its forward pass, training and scoring.

Tokens are numbers. The first ``words`` of them are words of their own; the others stand for
classes of rarer words. The output is factored: first the class of the next token, then, within
the classes of ``words_per_class`` frequent words, the word. Training runs backpropagation through
windows of ``WINDOW`` tokens; the state goes on from window to window, so a text is always scored
as one whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 32
WINDOW = 16
STREAMS = 64
_SCORED_TEXTS = 2048  # texts that advance together when scoring


@dataclass(frozen=True)
class Shape:
    """Numbers of frequent words, of these per class, and of classes of rarer words."""

    words: int
    words_per_class: int
    rare_classes: int

    @property
    def word_classes(self) -> int:
        return -(-self.words // self.words_per_class)


Weights = dict[str, np.ndarray]


def new_weights(shape: Shape, class_share: np.ndarray, seed: int = 1) -> Weights:
    """Small random weights; class biases start from the classes' shares of all tokens."""
    rng = np.random.default_rng(seed)
    tokens = shape.words + shape.rare_classes

    def random(*size: int) -> np.ndarray:
        return (rng.standard_normal(size) * 0.1).astype(np.float32)

    return {
        "input": random(tokens, 3 * HIDDEN),
        "state": random(HIDDEN, 3 * HIDDEN),
        "class": random(HIDDEN, len(class_share)),
        "class_bias": np.log(class_share + 1e-8).astype(np.float32),
        "word": random(shape.word_classes, HIDDEN, shape.words_per_class),
        "word_bias": np.zeros((shape.word_classes, shape.words_per_class), np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(w: Weights, token: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    x, u = w["input"][token], h @ w["state"]
    gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
    reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
    fresh = np.tanh(x[:, 2 * HIDDEN :] + reset * u[:, 2 * HIDDEN :])
    return keep * h + (1 - keep) * fresh, reset, keep, fresh, u[:, 2 * HIDDEN :]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _picked(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One entry of each row's log-softmax; ``x`` is overwritten."""
    x -= x.max(axis=1, keepdims=True)
    own = x[np.arange(len(x)), at]
    return own - np.log(np.exp(x, out=x).sum(axis=1))


def _classes(shape: Shape, token: np.ndarray) -> np.ndarray:
    return np.where(
        token < shape.words, token // shape.words_per_class, token - shape.words + shape.word_classes
    )


def _by_class(shape: Shape, token: np.ndarray, classes: np.ndarray):
    """(class, places of its tokens) for every class of frequent words that occurs."""
    places = np.flatnonzero(token < shape.words)
    places = places[np.argsort(classes[places], kind="stable")]
    cuts = np.flatnonzero(np.diff(classes[places])) + 1
    return [(int(classes[p[0]]), p) for p in np.split(places, cuts) if len(p)]


def _words_in(shape: Shape, c: int) -> int:
    return min(shape.words_per_class, shape.words - c * shape.words_per_class)


def log_probabilities(w: Weights, shape: Shape, h: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Natural log-probability of each next token given the state before it."""
    classes = _classes(shape, token)
    found = _picked(h @ w["class"] + w["class_bias"], classes)
    for c, places in _by_class(shape, token, classes):
        n = _words_in(shape, c)
        inner = h[places] @ w["word"][c][:, :n] + w["word_bias"][c][:n]
        found[places] += _picked(inner, token[places] - c * shape.words_per_class)
    return found


def score(w: Weights, shape: Shape, texts: list[np.ndarray], end: int) -> np.ndarray:
    """Natural log-probability of each whole text; every text ends with the token ``end``."""
    total = np.zeros(len(texts))
    order = np.argsort([-len(t) for t in texts], kind="stable")
    for at in range(0, len(order), _SCORED_TEXTS):
        own = order[at : at + _SCORED_TEXTS]
        lengths = np.array([len(texts[i]) for i in own])
        flat = np.concatenate([texts[i] for i in own])
        starts = np.cumsum(lengths) - lengths
        h, last = np.zeros((len(own), HIDDEN), np.float32), np.full(len(own), end)
        for begin in range(0, int(lengths[0]), WINDOW):
            states, tokens, owners = [], [], []
            for t in range(begin, min(begin + WINDOW, int(lengths[0]))):
                # Texts are sorted by length, so those that go on come first.
                n = int(np.searchsorted(-lengths, -t, side="left"))
                h = _step(w, last[:n], h[:n])[0]
                last = flat[starts[:n] + t]
                states.append(h)
                tokens.append(last)
                owners.append(own[:n])
            found = log_probabilities(w, shape, np.concatenate(states), np.concatenate(tokens))
            total += np.bincount(np.concatenate(owners), found, minlength=len(texts))
    return total


def _gradients(w: Weights, shape: Shape, h: np.ndarray, tokens: np.ndarray, end: int):
    """Mean loss of a window, its gradients and the state after it. tokens: one row a stream, the
    token before the window first."""
    steps, streams = tokens.shape[1] - 1, len(tokens)
    kept, states = [], []
    for t in range(steps):
        before = h * (tokens[:, t] != end)[:, None]  # a new text starts from an empty state
        h, *parts = _step(w, tokens[:, t], before)
        kept.append((before, *parts))
        states.append(h)
    flat, target = np.concatenate(states), tokens[:, 1:].T.ravel()
    classes, every, n = _classes(shape, target), np.arange(len(target)), len(target)
    out = _log_softmax(flat @ w["class"] + w["class_bias"])
    loss = -out[every, classes].sum()
    slope = np.exp(out)
    slope[every, classes] -= 1
    slope /= n
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["class"], g["class_bias"] = flat.T @ slope, slope.sum(axis=0)
    back = slope @ w["class"].T
    for c, places in _by_class(shape, target, classes):
        size, own = _words_in(shape, c), np.arange(len(places))
        inner = _log_softmax(flat[places] @ w["word"][c][:, :size] + w["word_bias"][c][:size])
        word = target[places] - c * shape.words_per_class
        loss -= inner[own, word].sum()
        inner = np.exp(inner)
        inner[own, word] -= 1
        inner /= n
        g["word"][c][:, :size] = flat[places].T @ inner
        g["word_bias"][c][:size] = inner.sum(axis=0)
        back[places] += inner @ w["word"][c][:, :size].T
    back = back.reshape(steps, streams, HIDDEN)
    carried = np.zeros((streams, HIDDEN), np.float32)
    for t in range(steps - 1, -1, -1):
        before, reset, keep, fresh, u = kept[t]
        up = back[t] + carried
        d_fresh = up * (1 - keep) * (1 - fresh**2)
        d_keep = up * (before - fresh) * keep * (1 - keep)
        d_reset = d_fresh * u * reset * (1 - reset)
        d_x = np.concatenate([d_reset, d_keep, d_fresh], axis=1)
        d_u = np.concatenate([d_reset, d_keep, d_fresh * reset], axis=1)
        np.add.at(g["input"], tokens[:, t], d_x)
        g["state"] += before.T @ d_u
        carried = (up * keep + d_u @ w["state"].T) * (tokens[:, t] != end)[:, None]
    return loss / n, g, h


def train(w: Weights, shape: Shape, texts: list[np.ndarray], end: int, rate: float, epochs: int = 1) -> Weights:
    """Weights after ``epochs`` passes over the texts, dealt over ``STREAMS`` parallel streams."""
    w = {k: v.copy() for k, v in w.items()}
    flat = np.concatenate([np.array([end]), *texts])
    width = (len(flat) - 1) // STREAMS
    if width < 2:
        return w
    rows = np.stack([flat[i * width : i * width + width + 1] for i in range(STREAMS)])
    m, v = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    step, steps = 0, epochs * -(-width // WINDOW)
    for _ in range(epochs):
        h = np.zeros((STREAMS, HIDDEN), np.float32)
        for at in range(0, width, WINDOW):
            step += 1
            _, g, h = _gradients(w, shape, h, rows[:, at : at + WINDOW + 1], end)
            now = rate * (1 - 0.9 * step / steps)
            for k in w:
                m[k] += 0.1 * (g[k] - m[k])
                v[k] += 0.01 * (g[k] ** 2 - v[k])
                w[k] -= now * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)
    return w
