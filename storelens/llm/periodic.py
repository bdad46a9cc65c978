"""Finds stretches of words that repeat the same phrase over and over, and collapses them.

A run with period q ends in a square: the same q words twice, followed by something
else. In a suffix array the two halves of such a square start suffixes that share
exactly q words, so they lie on both sides of a boundary whose common prefix (LCP) is
q words long. For every boundary, the suffixes on its smaller side are looked up q
words ahead and back through the inverse suffix array. Each square found is rotated
to the left as far as the period holds, which merges all squares of a run.

One array covers the texts of many documents; no word number occurs in two of them.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words of one suffix array. A longer text gets an array of its own.
ARRAY_WORDS = 1 << 18
#: Suffixes that are looked up at a time.
LOOKUPS = 1 << 21

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def split_words(text: str | None) -> list[bytes]:
    """Words as UTF-8, separated by ASCII white space only."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def number_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One array of word numbers for all texts, and where each text starts in it.

    Equal words of a text share a number; no number occurs in two texts. Every text is
    followed by a number that occurs nowhere else.
    """
    fresh = itertools.count()
    numbers: list[int] = []
    starts = np.cumsum([0, *[len(words) + 1 for words in texts]])
    for words in texts:
        known: dict[bytes, int] = defaultdict(fresh.__next__)
        numbers += map(known.__getitem__, words)
        numbers.append(next(fresh))
    return np.array(numbers, np.int64), starts


def suffix_ranks(numbers: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words; the last are the whole order.

    Suffixes that agree so far share the smallest place of their group. Only they are
    sorted again, by the rank of what follows.
    """
    order = np.argsort(numbers, kind="stable")
    keys = numbers[order]
    old = np.zeros(len(order), np.int64)  # where the group of each sorted suffix starts
    place = np.zeros(len(order), np.int64)
    levels: list[np.ndarray] = []
    width = 1
    while True:
        index = np.arange(len(order))
        opens = np.r_[True, keys[1:] != keys[:-1]]
        first = np.maximum.accumulate(np.where(opens, index, 0))
        old_first = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], index, 0))
        place = old + first - old_first
        ranks = levels[-1].copy() if levels else np.empty(len(numbers), np.int32)
        ranks[order] = place
        levels.append(ranks)
        shared = ~(opens & np.r_[opens[1:], True])
        order, old = order[shared], place[shared]
        if not len(order):
            return levels
        # No text ends within the words that these suffixes share, so what follows exists.
        keys = old * len(numbers) + ranks[order + width]
        again = np.argsort(keys, kind="stable")
        order, old, keys = order[again], old[again], keys[again]
        width *= 2


def common_prefixes(levels: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """How many words each suffix in sorted order shares with the one before it."""
    shared = np.zeros(len(suffixes), np.int64)
    at = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    a, b, length = suffixes[at - 1], suffixes[at], np.zeros(len(at), np.int64)
    for step in reversed(range(len(levels))):
        alike = levels[step][a + length] == levels[step][b + length]
        length += alike.astype(np.int64) << step
    shared[at] = length
    return shared


def interval_bounds(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every boundary with a common prefix: itself and the interval it splits in two.

    The interval reaches as far as all suffixes share that prefix. Of boundaries with
    equal prefixes in one interval, the first splits it and the next split the rest.
    """
    at = np.flatnonzero(shared)
    places, prefixes = at.tolist(), shared[at].tolist()
    lows, highs = [0] * len(at), [0] * len(at)
    open_at: list[int] = []  # boundaries whose interval may still go on, prefixes ascending
    last = first = -1
    for i, (place, prefix) in enumerate(zip(places, prefixes, strict=True)):
        if place != last + 1:  # a boundary without common words ends all intervals
            for j in open_at:
                highs[j] = last + 1
            open_at, first = [], place - 1
        while open_at and prefixes[open_at[-1]] > prefix:
            highs[open_at.pop()] = place
        lows[i] = places[open_at[-1]] if open_at else first
        open_at.append(i)
        last = place
    for j in open_at:
        highs[j] = last + 1
    return at, np.array(lows, np.int64), np.array(highs, np.int64)


def branching_squares(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square whose period does not go on after it."""
    levels = suffix_ranks(numbers)
    ranks = levels[-1]
    suffixes = np.empty(len(ranks), np.int64)
    suffixes[ranks] = np.arange(len(ranks))
    shared = common_prefixes(levels, suffixes)
    at, low, high = interval_bounds(shared)
    depth = shared[at]
    left_smaller = at - low <= high - at
    begin = np.where(left_smaller, low, at)  # the smaller side ...
    size = np.where(left_smaller, at - low, high - at)
    other_low, other_high = np.where(left_smaller, at, low), np.where(left_smaller, high, at)  # ... and the larger
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    ends = np.cumsum(size)
    done = 0
    while done < len(at):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + LOOKUPS, "right")))
        part = slice(done, upto)
        each = np.repeat(np.arange(done, upto), size[part])
        offset = np.arange(len(each)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix, period = suffixes[begin[each] + offset], depth[each]
        for partner in (suffix + period, suffix - period):
            inside = (partner >= 0) & (partner < len(ranks))
            rank = ranks[np.where(inside, partner, 0)]
            hit = inside & (rank >= other_low[each]) & (rank < other_high[each])
            starts.append(np.minimum(suffix, partner)[hit])
            periods.append(period[hit])
        done = upto
    return np.concatenate(starts), np.concatenate(periods)


def _held_before(numbers: np.ndarray, start: int, period: int) -> int:
    """How far to the left of ``start`` the period goes on, looked at in growing blocks."""
    at, block = start, 32
    while at > 0:
        lo = max(0, at - block)
        broken = np.flatnonzero(numbers[lo:at] != numbers[lo + period : at + period])
        if len(broken):
            return start - (lo + int(broken[-1]) + 1)
        at, block = lo, block * 2
    return start


def find_runs(numbers: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_words`` words and ``min_periods`` periods."""
    starts, periods = branching_squares(numbers)
    needed = np.maximum(min_words, min_periods * periods) - 2 * periods  # words before the square
    possible = needed <= starts
    for back in (1, 2, 3, needed // 2, needed):  # a few words tell most squares apart from runs
        at = np.maximum(starts - np.minimum(back, needed), 0)
        possible &= numbers[at] == numbers[at + periods]
    starts, periods, needed = starts[possible], periods[possible], needed[possible]
    ends = starts + 2 * periods
    runs: list[tuple[int, int, int]] = []
    end_before, covered = -1, 0
    for i in np.lexsort((periods, ends)).tolist():
        start, period, end = int(starts[i]), int(periods[i]), int(ends[i])
        if end == end_before and start >= covered:
            continue  # the period is a multiple of that of a run found before
        held = _held_before(numbers, start, period)
        if held >= needed[i]:
            runs.append((start - held, end - start + held, period))
            covered = start - held if end != end_before else min(covered, start - held)
            end_before = end
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by one space, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = list(itertools.compress(words, kept))
    return b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Repeating stretches of every document, and its text without their repetitions.

    A run is a stretch of words that repeats with its smallest period, cannot be extended,
    and has at least ``min_words`` words and ``min_periods`` periods. Returns doc_id, n_words,
    runs (start, length and period in words, by start, then period) and text: the words
    outside any run's repetitions, joined by one space. Texts are read whole, whatever
    their length. A null or empty text has no runs and an empty text; repeated rows give
    repeated results; a null doc_id is kept; other columns are ignored.
    """

    def answer(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers, starts = number_words(texts)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, length, period in find_runs(numbers, min_words, min_periods):
            owner = int(np.searchsorted(starts, start, "right")) - 1
            runs[owner].append((start - int(starts[owner]), length, period))
        fields = ("start", "length", "period")
        columns = [
            ids,
            pa.array([len(words) for words in texts], pa.int64()),
            pa.array(
                [[dict(zip(fields, run, strict=True)) for run in own] for own in runs],
                pa.list_(pa.struct([(name, pa.int64()) for name in fields])),
            ),
            pa.array([collapse(words, own) for words, own in zip(texts, runs, strict=True)], pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = batch.column(0), [], 0
            for at, text in enumerate(batch.column(1)):
                words = split_words(text.as_py())
                if texts and held + len(words) > ARRAY_WORDS:
                    yield answer(ids.slice(at - len(texts), len(texts)), texts)
                    texts, held = [], 0
                texts.append(words)
                held += len(words)
            if texts:
                yield answer(ids.slice(len(ids) - len(texts)), texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, runs {RUNS}, text string")
