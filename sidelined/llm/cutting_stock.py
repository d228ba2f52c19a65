"""Cutting stock by column generation: how to fill bins of one capacity with pieces of given lengths.

The linear program over filling patterns is solved by the revised simplex method. Its patterns are found as needed:
a knapsack over the current prices of the lengths yields the pattern that improves the plan most, until none does.
The work depends on the number of lengths, not on how many pieces there are.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The unbounded knapsack: value and piece counts of the dearest filling of one bin."""
    value = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    order = np.argsort(lengths, kind="stable")
    sizes, worth = lengths[order], prices[order]
    for c in range(1, capacity + 1):
        value[c] = value[c - 1]
        fits = np.searchsorted(sizes, c, "right")
        if fits:
            offers = value[c - sizes[:fits]] + worth[:fits]
            best = int(np.argmax(offers))
            if offers[best] > value[c] + 1e-12:
                value[c], last[c] = offers[best], order[best]
    counts, c = np.zeros(len(lengths), dtype=np.int64), capacity
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            counts[last[c]] += 1
            c -= int(lengths[last[c]])
    return float(value[capacity]), counts


def relaxed_plan(lengths: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 5000):
    """Patterns (one per column) and how often to use each, as fractions, to meet ``demand`` with the fewest bins."""
    patterns = np.diag(capacity // lengths).astype(float)
    inverse = np.diag(1.0 / np.diag(patterns))
    # A small distinct surplus for each length keeps the simplex method from cycling among equal plans.
    times = inverse @ (demand + 1e-7 * np.arange(1, len(lengths) + 1))
    for step in range(rounds):
        value, counts = best_pattern(inverse.sum(axis=0), lengths, capacity)
        if value <= 1 + 1e-7:
            break
        enters = inverse @ counts
        ratio = np.full(len(lengths), np.inf)
        np.divide(times, enters, out=ratio, where=enters > 1e-9)
        out = int(np.argmin(ratio))
        times -= ratio[out] * enters
        times[out] = ratio[out]
        patterns[:, out] = counts
        inverse[out] /= enters[out]
        others = np.arange(len(lengths)) != out
        inverse[others] -= np.outer(enters[others], inverse[out])
        if step % 200 == 199:
            inverse = np.linalg.inv(patterns)
            times = np.maximum(inverse @ demand, 0)
    return patterns.astype(np.int64), np.maximum(times, 0)


def cut_plan(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Whole patterns that hold every piece: (number of bins, pieces of each length in one bin)."""
    wanted = demand > 0
    sizes, left = lengths[wanted], demand[wanted].astype(np.int64)
    plan = []

    def add(times: int, counts: np.ndarray) -> None:
        full = np.zeros(len(lengths), dtype=np.int64)
        full[wanted] = counts
        plan.append((times, full))

    if not len(sizes):
        return plan
    patterns, times = relaxed_plan(sizes, left, capacity)
    for counts, often in zip(patterns.T, np.floor(times + 1e-9).astype(np.int64)):
        held = counts > 0
        often = min(int(often), int((left[held] // counts[held]).min()))
        if often:
            add(often, counts)
            left = left - often * counts
    # What rounding leaves is a few bins' worth; the longest pieces go first into bins of their own.
    order = np.argsort(-sizes, kind="stable")
    while left.sum():
        room, counts = capacity, np.zeros(len(sizes), dtype=np.int64)
        for i in order:
            counts[i] = min(left[i], room // sizes[i])
            room -= counts[i] * sizes[i]
        often = int((left[counts > 0] // counts[counts > 0]).min())
        add(often, counts)
        left = left - often * counts
    return plan
