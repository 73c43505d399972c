"""A weighted backoff automaton: n-grams of words as states, with failure arcs to shorter ones."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


class Grams:
    """The n-grams of some texts, up to ``order`` words long.

    ``tokens`` numbers the words of all texts, one after the other; ``words`` has
    the hash of each number, and ``ends`` where each text stops. ``keys`` are the
    distinct hashes of all n-grams, sorted; ``at[k]`` points each place to the key
    of the ``k + 1`` words that end there, or to -1 where its text has fewer.
    """

    def __init__(self, tokens: np.ndarray, words: np.ndarray, ends: np.ndarray, order: int):
        self.tokens, self.words, self.ends, self.order = tokens, words, ends, order
        starts = np.concatenate(([0], ends[:-1]))
        before = np.arange(len(tokens)) - np.repeat(starts, ends - starts)
        last = words[tokens]
        hashes = [_mixed(last)]
        for _ in range(1, order):
            longer = np.zeros_like(last)
            longer[1:] = _mixed(hashes[-1][:-1] * ODD + last[1:])
            hashes.append(longer)
        real = np.stack([before >= k for k in range(order)])
        self.keys, places = np.unique(np.stack(hashes)[real], return_inverse=True)
        self.at = np.full(real.shape, -1)
        self.at[real] = places

    def counts(self, learned: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts that ``learned`` marks."""
        inside = np.repeat(learned, np.diff(self.ends, prepend=0))[None, :] & (self.at >= 0)
        return np.bincount(self.at[inside], minlength=len(self.keys))


class Automaton:
    """Scores texts from the corpus counts of their n-grams.

    A word's probability after a context mixes its share of what followed the
    context with ``smoothing`` times its probability after the context without
    its first word; without context it is (count + 1) / (tokens + distinct + 1).
    Contexts that were seen are states, and each word seen after one is an arc.
    For any other word the failure arc, at a cost, leads to the shorter context.
    """

    def __init__(self, grams: Grams, counts: np.ndarray, tokens: int, distinct: int, smoothing: float):
        self.width = len(grams.words)
        first = np.zeros(len(grams.keys), np.int64)  # any place of each key tells its words
        length = np.zeros(len(grams.keys), np.int64)
        for k, at in enumerate(grams.at):
            real = np.flatnonzero(at >= 0)
            first[at[real]], length[at[real]] = real, k
        chance = np.zeros(len(grams.keys))
        single = np.flatnonzero(length == 0)
        chance[single] = (counts[single] + 1) / (tokens + distinct + 1)
        seen = [single]
        for k in range(1, grams.order):
            of = np.flatnonzero((length == k) & (counts > 0))
            shorter, context = grams.at[k - 1][first[of]], grams.at[k - 1][first[of] - 1]
            chance[of] = (counts[of] + smoothing * chance[shorter]) / (counts[context] + smoothing)
            seen.append(of)
        # State 0 is the empty context; the others are seen n-grams shorter than the order.
        states = np.concatenate([s[counts[s] > 0] for s in seen[:-1]]) if grams.order > 1 else np.empty(0, np.int64)
        number = np.zeros(len(grams.keys) + 1, np.int64)  # the last entry serves the missing key -1
        number[states] = np.arange(1, len(states) + 1)
        fail = np.where(length[states] > 0, number[grams.at[np.maximum(length[states] - 1, 0), first[states]]], 0)
        self.fail = [0, *fail.tolist()]
        self.fail_cost = [0.0, *np.log10(smoothing / (counts[states] + smoothing)).tolist()]
        arcs = np.concatenate(seen)
        source = np.where(length[arcs] > 0, number[grams.at[np.maximum(length[arcs] - 1, 0), first[arcs] - 1]], 0)
        target = number[grams.at[np.minimum(length[arcs], max(0, grams.order - 2)), first[arcs]]]
        self.arcs = dict(zip((source * self.width + grams.tokens[first[arcs]]).tolist(), range(len(arcs)), strict=True))
        self.cost, self.target = np.log10(chance[arcs]).tolist(), target.tolist()

    def score(self, words: list[int]) -> float:
        """The log10 probability of a text, in one pass from left to right."""
        arcs, cost, target, fail, fail_cost, width = self.arcs, self.cost, self.target, self.fail, self.fail_cost, self.width
        state, total = 0, 0.0
        for word in words:
            arc = arcs.get(state * width + word)
            while arc is None:
                total += fail_cost[state]
                state = fail[state]
                arc = arcs.get(state * width + word)
            total += cost[arc]
            state = target[arc]
        return total
