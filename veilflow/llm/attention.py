"""A small causal self-attention model over subword ids, written and trained in numpy."""

from __future__ import annotations

import numpy as np

# A window scores STRIDE places, which also see the CONTEXT places before them.
CLASSES, WIDTH, CONTEXT, STRIDE, ROWS = 64, 16, 16, 32, 256
WINDOW = CONTEXT + STRIDE
SHAPES = {"low": (ROWS, WIDTH), "high": (ROWS, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH),
          "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "outer": (2 * WIDTH, CLASSES), "outer_bias": (CLASSES,)}
EARLIER = np.tri(STRIDE, WINDOW, CONTEXT, dtype=np.float32)
CELLS = np.arange(ROWS * WIDTH).reshape(ROWS, WIDTH)
# Logits are held within this distance of zero, so that their exponentials stay finite without finding each maximum.
LIMIT = 40.0


class AttentionModel:
    """Predicts the class of the next id from the ids before it in a window.

    Ids are given as ranks below ROWS ** 2, frequent ones first.  A rank's
    vector is the sum of two learnt rows, one for its quotient by ROWS and one
    for the remainder, so each id has its own vector and few rows are learnt.
    One attention layer gathers from earlier places; the output reads the
    current id beside what was gathered.
    """

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.load(np.concatenate([random.normal(0, shape[0] ** -0.5, shape).ravel() * (len(shape) > 1)
                                  for shape in SHAPES.values()]))

    def vector(self) -> np.ndarray:
        return self.all.copy()

    def load(self, vector: np.ndarray) -> AttentionModel:
        self.all, self.weights, at = vector.astype(np.float32), {}, 0
        for name, shape in SHAPES.items():
            self.weights[name] = self.all[at:at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        self.outer = self.all[-(2 * WIDTH + 1) * CLASSES:].reshape(-1, CLASSES)  # with the bias as its last row
        return self

    def forward(self, ranks: np.ndarray) -> tuple:
        """Exponentials of the class logits after each of the last STRIDE places, and what the backward pass needs."""
        w, n = self.weights, len(ranks)
        x = w["low"].take(ranks % ROWS, 0)
        x += w["high"].take(ranks // ROWS, 0)
        x += w["places"]
        flat = x.reshape(-1, WIDTH)
        both = np.ones((n, STRIDE, 2 * WIDTH + 1), np.float32)
        both[:, :, :WIDTH] = here = x[:, CONTEXT:]
        q = (here.reshape(-1, WIDTH) @ (w["query"] * np.float32(WIDTH ** -0.5))).reshape(n, STRIDE, WIDTH)
        k = (flat @ w["key"]).reshape(n, WINDOW, WIDTH)
        v = np.ones((n, WINDOW, WIDTH + 1), np.float32)  # the column of ones gathers the sum of the weights
        v[:, :, :WIDTH] = (flat @ w["value"]).reshape(n, WINDOW, WIDTH)
        look = exponentials(q @ k.transpose(0, 2, 1))
        look *= EARLIER
        seen = look @ v
        weight = seen[:, :, WIDTH:]
        np.divide(seen[:, :, :WIDTH], weight, out=both[:, :, WIDTH:-1])
        both = both.reshape(n * STRIDE, -1)
        return exponentials(both @ self.outer), (flat, q, k, v, look, weight, both)

    def log_chances(self, ranks: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The natural log chance of each ``following`` class."""
        chances, _ = self.forward(ranks)
        wanted = chances[np.arange(len(chances)), following.ravel()]
        return np.log(wanted / row_sums(chances)[:, 0]).reshape(following.shape)

    def gradient(self, ranks: np.ndarray, following: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean loss over the ``counted`` places."""
        w = self.weights
        d_logits, (flat, q, k, v, look, weight, both) = self.forward(ranks)
        share = (counted / np.float32(max(1, counted.sum()))).astype(np.float32).reshape(-1, 1)
        d_logits *= share / row_sums(d_logits)
        d_logits[np.arange(len(d_logits)), following.ravel()] -= share[:, 0]
        d_both = d_logits @ w["outer"].T
        d_seen = np.empty((*q.shape[:2], WIDTH + 1), np.float32)
        np.divide(d_both[:, WIDTH:].reshape(q.shape), weight, out=d_seen[:, :, :WIDTH])
        d_seen[:, :, WIDTH:] = -row_sums(d_both[:, WIDTH:] * both[:, WIDTH:-1]).reshape(weight.shape) / weight
        d_look = d_seen @ v.transpose(0, 2, 1)
        d_look *= look
        d_q = (d_look @ k).reshape(-1, WIDTH) * np.float32(WIDTH ** -0.5)
        d_k = (d_look.transpose(0, 2, 1) @ q).reshape(-1, WIDTH)
        d_v = (look.transpose(0, 2, 1) @ d_seen[:, :, :WIDTH]).reshape(-1, WIDTH)
        d_x = (d_k @ w["key"].T + d_v @ w["value"].T).reshape(len(ranks), WINDOW, WIDTH)
        d_x[:, CONTEXT:] += (d_both[:, :WIDTH] + d_q @ w["query"].T).reshape(q.shape)
        each, d_outer = d_x.ravel().astype(float), both.T @ d_logits
        return {"low": summed_rows(ranks % ROWS, each), "high": summed_rows(ranks // ROWS, each),
                "places": d_x.sum(0), "query": both[:, :WIDTH].T @ d_q, "key": flat.T @ d_k, "value": flat.T @ d_v,
                "outer": d_outer[:-1], "outer_bias": d_outer[-1]}

    def train(self, batches, rate: float = 0.01) -> int:
        """Fit to batches of (ranks, following, counted) with Adam; returns the number of batches."""
        first, second, step = np.zeros_like(self.all), np.zeros_like(self.all), 0
        for step, batch in enumerate(batches, 1):
            gradient = self.gradient(*batch)
            g = np.concatenate([gradient[name].ravel() for name in SHAPES], dtype=np.float32)
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            self.all -= rate / (1 - 0.9 ** step) * first / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return step


def exponentials(logits: np.ndarray) -> np.ndarray:
    """Replace logits by their exponentials."""
    if logits.size and not -LIMIT <= logits.min() <= logits.max() <= LIMIT:
        np.clip(logits, -LIMIT, LIMIT, out=logits)
    return np.exp(logits, out=logits)


def row_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays with length 1; a matrix product is faster than ``sum`` on short rows."""
    return values @ np.ones((values.shape[-1], 1), values.dtype)


def summed_rows(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the ``values``, WIDTH for each place, that belong to each of ROWS rows."""
    return np.bincount(CELLS.take(rows, 0).ravel(), values, ROWS * WIDTH).reshape(ROWS, WIDTH)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of some lengths that lie one after another.

    Returns the text of each window, the positions it covers (kept within the
    text) and which of its last STRIDE positions it scores.  Every position is
    scored once, with at least CONTEXT positions before it where the text has
    them.
    """
    counts = -(-lengths // STRIDE)
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = number[:, None] * STRIDE + np.arange(-CONTEXT, STRIDE)
    begins = np.cumsum(lengths) - lengths
    return (text, begins[text, None] + np.clip(inside, 0, lengths[text, None] - 1),
            inside[:, CONTEXT:] < lengths[text, None])
