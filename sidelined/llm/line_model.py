"""A linear-chain conditional random field with two labels, content and boilerplate, over the lines of a text.

A line's label depends on its own features and on the label of the line before it. The field is fitted by gradient
ascent on the exact log-likelihood, and the best labelling is found by the Viterbi algorithm, for many texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sidelined.llm.words import SPACE, BYTE_VALUES, Words, mix, run_hashes, window_hashes

CONTENT, BOILERPLATE = 0, 1
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?=~_^@{}[]\\/", dtype=np.uint8))
_UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_DIGIT = (np.arange(256) >= 0x30) & (np.arange(256) <= 0x39)
FEATURES = 9


def counts_between(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[ends] - sums[starts]


@dataclass
class Lines:
    """Lines that hold a word: their text, word count, features, and whether an earlier line of the text is equal."""

    text: np.ndarray
    n_words: np.ndarray
    repeated: np.ndarray
    features: np.ndarray


def read_lines(words: Words, hashes: np.ndarray) -> Lines:
    data, at = words.data, words.text_at
    newline = data == 0x0A
    starts = np.unique(np.r_[at[:-1], np.flatnonzero(newline) + 1])
    starts = starts[starts < len(data)]
    ends = np.r_[starts[1:], len(data)] if len(starts) else starts
    ends = ends - newline[ends - 1]
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    filled = last > first
    starts, ends, first, last = starts[filled], ends[filled], first[filled], last[filled]
    text = np.searchsorted(at, starts, "right") - 1

    key = mix(run_hashes(BYTE_VALUES[data], starts, ends) + mix(text.astype(np.uint64)))
    repeated = np.ones(len(key), dtype=bool)
    repeated[np.unique(key, return_index=True)[1]] = False

    n = (last - first).astype(float)
    size = np.maximum(ends - starts, 1).astype(float)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    ends_with_symbol = _SYMBOLS[data[words.ends - 1]] if len(hashes) else same
    features = np.stack(
        [
            np.ones(len(n)),
            np.minimum(np.log1p(n), 5) / 5,
            np.minimum(4 * counts_between(same, np.minimum(first + 1, last), last) / n, 2),
            np.minimum(10 * counts_between(_SYMBOLS[data], starts, ends) / size, 2),
            np.minimum(10 * counts_between(_MARKS[data], starts, ends) / size, 2),
            np.minimum(2 * counts_between(_UPPER[data], starts, ends) / size, 2),
            np.minimum(4 * counts_between(_DIGIT[data], starts, ends) / size, 2),
            counts_between(ends_with_symbol, first, last) / n,
            repeated.astype(float),
        ],
        axis=1,
    )
    return Lines(text, last - first, repeated, features)


def repeated_window_words(words: Words, hashes: np.ndarray, size: int = 8) -> np.ndarray:
    """Words of each text inside windows of ``size`` words that the text holds twice or more."""
    windows, starts = window_hashes(hashes, words.first, size)
    text = words.text_of_word[starts]
    _, inverse, count = np.unique(mix(windows + mix(text.astype(np.uint64))), return_inverse=True, return_counts=True)
    starts = starts[count[inverse] > 1]
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return counts_between(np.cumsum(change[:-1]) > 0, words.first[:-1], words.first[1:])


def _by_length(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and number of lines of each chain, longest chain first."""
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.zeros(0, dtype=np.int64)
    size = np.diff(np.r_[first, len(text)])
    order = np.argsort(-size, kind="stable")
    return first[order], size[order]


@dataclass
class LineModel:
    """weights: features x labels; moves: score of a label after another."""

    weights: np.ndarray
    moves: np.ndarray

    def label(self, lines: Lines) -> np.ndarray:
        """The likeliest labels of all lines; ties go to content."""
        scores = lines.features @ self.weights
        first, size = _by_length(lines.text)
        best = np.zeros((len(first), 2))
        came = np.zeros((len(scores), 2), dtype=np.int8)
        for t in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -t, "left"))
            at = first[:live] + t
            if t:
                paths = best[:live, :, None] + self.moves
                came[at] = paths.argmax(axis=1)
                best[:live] = paths.max(axis=1)
            best[:live] += scores[at]
        labels = np.zeros(len(scores), dtype=np.int8)
        now = best.argmax(axis=1)
        for t in range(int(size[0]) - 1 if len(size) else -1, -1, -1):
            live = int(np.searchsorted(-size, -t, "left"))
            at = first[:live] + t
            labels[at] = now[:live]
            now[:live] = came[at, now[:live]]
        return labels


def untrained() -> LineModel:
    """Takes every line for content."""
    return LineModel(np.zeros((FEATURES, 2)), np.zeros((2, 2)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit(features: np.ndarray, chain: np.ndarray, labels: np.ndarray, steps: int = 150, decay: float = 1e-3) -> LineModel:
    """Fit the field to labelled lines; ``chain`` numbers the runs of lines that belong together."""
    first, size = _by_length(chain)
    longest = int(size[0])
    live = [int(np.searchsorted(-size, -t, "left")) for t in range(longest)]
    follows = np.flatnonzero(chain[1:] == chain[:-1]) + 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[follows - 1], labels[follows]), 1)
    wanted = features.T @ np.eye(2)[labels]
    theta = np.zeros(2 * features.shape[1] + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, moves = theta[:-4].reshape(-1, 2), theta[-4:].reshape(2, 2)
        scores = features @ weights
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[first] = scores[first]
        for t in range(1, longest):
            at = first[: live[t]] + t
            ahead[at] = scores[at] + _log_sum(ahead[at - 1][:, :, None] + moves, axis=1)
        for t in range(longest - 1, 0, -1):
            at = first[: live[t]] + t
            behind[at - 1] = _log_sum(moves + (scores[at] + behind[at])[:, None, :], axis=2)
        total = _log_sum(ahead + behind, axis=1)[:, None]
        share = np.exp(ahead + behind - total)
        pairs = ahead[follows - 1][:, :, None] + moves + (scores + behind)[follows][:, None, :] - total[follows][:, :, None]
        slope = np.r_[(wanted - features.T @ share).ravel(), (seen - np.exp(pairs).sum(axis=0)).ravel()] / len(labels)
        slope -= decay * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-4].reshape(-1, 2), theta[-4:].reshape(2, 2))
