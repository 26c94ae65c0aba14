"""A small convolutional network over characters, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Characters before a candidate, and from its start on, that the network sees.
BEFORE, AFTER = 24, 56
WIDTH = 5
FILTERS = 48
# Printable ASCII one by one, then other letters, other signs, and beyond the text.
SYMBOLS = 98
EPOCHS = 12
BATCH = 64
RATE = 0.004
RECALL = 0.98
# Candidates scored at a time: each takes about 100 KB meanwhile.
SCORED_AT_ONCE = 256


def windows(texts: list[str], spans: list[tuple[int, int]]) -> np.ndarray:
    """Symbol numbers around each candidate; those inside it come from a second alphabet."""
    rows = np.full((len(spans), BEFORE + AFTER), SYMBOLS - 1)
    for row, text, (start, end) in zip(rows, texts, spans):
        first = max(0, start - BEFORE)
        piece = text[first:start + AFTER]
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.int64)
        letters = np.fromiter(map(str.isalpha, piece), bool, len(piece))
        codes = np.where((codes >= 32) & (codes < 127), codes - 32, np.where(letters, 95, 96))
        at = BEFORE - start + first
        row[at:at + len(codes)] = codes
        row[BEFORE:BEFORE + end - start] += SYMBOLS
    return rows


@dataclass
class CharacterNet:
    """Filters, output weights, and the calibration and threshold of the probability."""

    filters: np.ndarray  # position in filter, symbol, filter
    bias: np.ndarray
    output: np.ndarray  # the last value is the constant
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each window, and where it is."""
        length = rows.shape[1] - WIDTH + 1
        responses = sum(self.filters[k][rows[:, k:k + length]] for k in range(WIDTH)) + self.bias
        place = responses.argmax(axis=1)
        return np.take_along_axis(responses, place[:, None], 1)[:, 0], place

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.pooled(rows)[0], 0) @ self.output[:-1] + self.output[-1]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.raw(rows) + self.shift)

    def score(self, text: str, spans: list[tuple[int, int]]) -> list[float]:
        """Probabilities of any number of candidates in a text, in bounded memory."""
        scores = []
        for i in range(0, len(spans), SCORED_AT_ONCE):
            part = spans[i:i + SCORED_AT_ONCE]
            scores += self.probability(windows([text] * len(part), part)).tolist()
        return scores


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(rows: np.ndarray, labels: np.ndarray, judged: np.ndarray, seed: int = 1) -> CharacterNet:
    """Fit the network on three quarters of the windows; calibrate it on the others.

    The probability is calibrated by logistic regression on the raw score.  The threshold is the
    highest that still finds ``RECALL`` of those findings set aside that ``judged`` marks, which
    are the ones that it will decide on.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    cut = len(rows) * 3 // 4
    fitted, aside = order[:cut], order[cut:]
    net = CharacterNet(rng.normal(0, 0.1, (WIDTH, 2 * SYMBOLS, FILTERS)), np.zeros(FILTERS),
                       rng.normal(0, 0.1, FILTERS + 1))
    weights = [net.filters, net.bias, net.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(fitted)
        for i in range(0, len(fitted), BATCH):
            chosen = fitted[i:i + BATCH]
            strongest, place = net.pooled(rows[chosen])
            active = np.maximum(strongest, 0)
            error = (sigmoid(active @ net.output[:-1] + net.output[-1]) - labels[chosen]) / len(chosen)
            to_filters = error[:, None] * net.output[:-1] * (strongest > 0)
            slopes = [np.zeros_like(net.filters), to_filters.sum(0), np.append(error @ active, error.sum())]
            for k in range(WIDTH):
                seen = np.take_along_axis(rows[chosen], place + k, 1)
                np.add.at(slopes[0][k], (seen, np.arange(FILTERS)[None]), to_filters)
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    raw, truth = net.raw(rows[aside]), labels[aside]
    for _ in range(200):
        error = sigmoid(net.scale * raw + net.shift) - truth
        net.scale -= 0.05 * (np.mean(error * raw) + 0.01 * (net.scale - 1))
        net.shift -= 0.05 * np.mean(error)
    found = np.sort(net.probability(rows[aside])[(truth == 1) & judged[aside]])
    if len(found):
        net.threshold = float(found[int((1 - RECALL) * len(found))])
    return net
