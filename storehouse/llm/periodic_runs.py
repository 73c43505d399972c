"""Finds periodic runs: stretches in which a text repeats the same words over and over.

Texts are compressed by a grammar first (Re-Pair: common pairs of neighbouring
symbols become new symbols, again and again, until one symbol stands for each
text). Every run crosses the middle of the smallest symbol around it, so runs
are looked for once per symbol, around its middle, and hold wherever the symbol
occurs. All steps work on arrays over many texts at once.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from storehouse.llm.columns import each_bytes

#: Texts are compressed together up to about so many words, and so many periods are tried at a time.
TOGETHER_WORDS, TRIED = 1 << 18, 1 << 20

_PRIMES = np.array([[2147483647], [2147483629]])
_BASES = np.array([[1103515245], [1664525]])


class _Words:
    """Answers whether two stretches of a sequence hold the same words, by two hashes of 31 bits."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = np.ones((2, 1), np.int64)
        while self.powers.shape[1] <= len(words):
            self.powers = np.hstack((self.powers, self.powers * (self.powers[:, -1:] * _BASES % _PRIMES) % _PRIMES))
        terms = (words + 1) * 48271 % _PRIMES * self.powers[:, :len(words)] % _PRIMES
        self.sums = np.hstack((np.zeros((2, 1), np.int64), np.cumsum(terms, axis=1)))

    def same(self, a: np.ndarray, period: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` on equal those from ``a + period`` on."""
        one = (self.sums[:, a + length] - self.sums[:, a]) % _PRIMES * self.powers[:, period] % _PRIMES
        return (one == (self.sums[:, a + period + length] - self.sums[:, a + period]) % _PRIMES).all(axis=0)

    def reach(self, a: np.ndarray, period: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` on (before ``a`` if ``step`` is -1), ``room`` at most, equal those a period later."""
        low, high = np.zeros_like(room), room.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(a if step > 0 else a - middle, period, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def _grammar(words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Compress all texts to one symbol each; yields the symbols that each turn makes.

    For each place where a new symbol stands: the symbol's number within the
    turn, and the place's start, middle and end in ``words``. A turn replaces
    every pair that is more common than the pairs it overlaps. How common is
    taken as a power of two, then by chance, so that the number of turns grows
    with the logarithm of the length.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words))
    ends = starts + 1
    chance = np.random.default_rng(0)
    while len(places := np.flatnonzero(text_of[1:] == text_of[:-1])):
        _, pair, counts = np.unique(symbols[places] * (symbols.max() + 1) + symbols[places + 1], return_inverse=True, return_counts=True)
        rank = np.full(len(symbols) + 1, -1)  # of the pair that begins at each symbol, after one place of margin
        order = np.empty(len(counts), np.int64)
        order[np.lexsort((chance.random(len(counts)), np.frexp(counts)[1]))] = np.arange(len(counts))
        rank[places + 1] = order[pair]
        # Equal pairs overlap in a series of one symbol; there, every other one counts.
        series = np.concatenate(([0], np.flatnonzero(np.diff(rank)) + 1))
        level, lengths = rank[series], np.diff(series, append=len(rank))
        top = (level > np.concatenate(([-1], level[:-1]))) & (level > np.concatenate((level[1:], [-1])))
        chosen = np.flatnonzero(np.repeat(top, lengths) & ((np.arange(len(rank)) - np.repeat(series, lengths)) % 2 == 0)) - 1
        made = order[pair[np.searchsorted(places, chosen)]]
        yield made, starts[chosen], ends[chosen], ends[chosen + 1]
        symbols[chosen] = made + symbols.max() + 1
        ends[chosen] = ends[chosen + 1]
        stays = np.ones(len(symbols), bool)
        stays[chosen + 1] = False
        symbols, starts, ends, text_of = symbols[stays], starts[stays], ends[stays], text_of[stays]
        if len(symbols) and symbols.max() >= 1 << 30:  # the next turn multiplies two of them
            symbols = np.unique(symbols, return_inverse=True)[1]


def _crossing(words: _Words, start: np.ndarray, middle: np.ndarray, end: np.ndarray, least_words: int, repeats: int) -> np.ndarray:
    """Runs across the middle of each symbol, within it: rows of symbol, start, end and period."""
    found, tried = [np.zeros((4, 0), np.int64)], (end - start) // repeats
    before = np.concatenate(([0], np.cumsum(tried)))
    for first in range(0, int(before[-1]), TRIED):
        number = np.arange(first, min(first + TRIED, before[-1]))
        of = np.searchsorted(before, number, side="right") - 1
        period, s, m, e = number - before[of] + 1, start[of], middle[of], end[of]
        # Half of a run's repeats, two at least, lie on one side of the middle.
        half = repeats // 2 * period
        for origin, fits in ((m, m + half <= e), (m - half, m - half >= s)):
            near = np.flatnonzero(fits)
            near = near[words.words[origin[near]] == words.words[origin[near] + period[near]]]
            near = near[words.same(origin[near], period[near], half[near] - period[near])]
            at, q = origin[near], period[near]
            a = at - words.reach(at, q, at - s[near], -1)
            b = at + q + words.reach(at, q, e[near] - q - at, 1)
            good = (a < m[near]) & (m[near] < b) & (b - a >= np.maximum(least_words, repeats * q))
            found.append(np.stack((of[near], a, b, q))[:, good])
    runs = np.hstack(found)
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    return runs[:, (np.diff(runs[:3], axis=1, prepend=-1) != 0).any(axis=0)]  # the smallest period of each stretch


def runs_of(words: np.ndarray, ends: np.ndarray, least_words: int = 6, repeats: int = 4) -> np.ndarray:
    """All runs in texts that end at ``ends`` of ``words``: rows of start, end and period, sorted by start and period."""
    known, every = _Words(words), [np.zeros((3, 0), np.int64)]
    for symbol, start, middle, end in _grammar(words, np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))):
        order = np.argsort(symbol, kind="stable")
        symbol, start = symbol[order], start[order]
        first = np.flatnonzero(np.diff(symbol, prepend=-1))
        runs = _crossing(known, start[first], middle[order][first], end[order][first], least_words, repeats)
        # Wherever the symbol stands, its runs stand as well.
        copies = np.diff(first, append=len(symbol))[runs[0]]
        run = np.repeat(np.arange(len(copies)), copies)
        place = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies) + first[runs[0]][run]
        moved = start[place] - start[first][runs[0]][run]
        every.append(np.stack((runs[1][run] + moved, runs[2][run] + moved, runs[3][run])))
    runs = np.hstack(every)
    # A smaller symbol shows a part of a run only: keep what no other run of that period contains.
    runs = runs[:, np.lexsort((-runs[1], runs[0], runs[2]))]
    reached = np.maximum.accumulate(runs[1] + runs[2] * (len(words) + 1))
    runs = runs[:, np.diff(reached, prepend=-1) > 0]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def find_periodic_runs(docs: DataFrame, least_words: int = 6, repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the periodic runs of every text, and collapse them.

    Words are separated by ASCII white space. A run is a longest stretch of
    words that repeats its first ``period`` words (the smallest such number)
    ``repeats`` times or more, the last time perhaps in part, and has
    ``least_words`` words or more. ``repeats`` is even and at least 4. Returns ``id_col``,
    ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start and period) and ``text_col``: the words joined by one space, with only
    the first period of each run. Other columns are not passed on. A missing
    text has no words; rows with a missing or repeated id are texts like any
    other. One text is handled by one task, in memory that grows with its length.
    """
    kind = docs.schema[id_col].dataType
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def rows(ids: list, texts: list[np.ndarray], numbers: dict[bytes, int]) -> pa.RecordBatch:
        words, ends = np.concatenate(texts), np.cumsum([len(text) for text in texts])
        start, end, period = runs_of(words, ends, least_words, repeats)
        edges = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
        stays, names = np.cumsum(edges)[:-1] == 0, np.array(list(numbers), object)
        cuts, firsts = [0, *ends.tolist()], np.searchsorted(start, np.concatenate(([0], ends))).tolist()
        found = pa.StructArray.from_arrays([start - np.concatenate(([0], ends))[np.searchsorted(ends, start, side="right")], end - start, period],
                                           fields=list(run_type.value_type))
        kept = [b" ".join(names[words[a:b][stays[a:b]]]) for a, b in itertools.pairwise(cuts)]
        return pa.record_batch([
            pa.array(ids, to_arrow_type(kind)), pa.array(np.diff(cuts), pa.int64()), pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), found),
            pa.array(kept, pa.binary()).cast(pa.string())], names=[id_col, "n_words", "runs", text_col])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, numbers, total = [], [], defaultdict(itertools.count().__next__), 0
            for text_id, text in zip(batch.column(0).to_pylist(), each_bytes(batch.column(1)), strict=True):
                ids.append(text_id)
                texts.append(np.fromiter(map(numbers.__getitem__, text.split()), np.int64))
                total += len(texts[-1])
                if total >= TOGETHER_WORDS:
                    yield rows(ids, texts, numbers)
                    ids, texts, numbers, total = [], [], defaultdict(itertools.count().__next__), 0
            if ids:
                yield rows(ids, texts, numbers)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(found, (
        f"`{id_col}` {kind.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, `{text_col}` string"))
