"""Periodic runs of words: found with an enhanced suffix array, and cut down to their first period."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from papersift.llm.storage import text_rows
from papersift.llm.suffix_array import suffix_array

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SUFFIXES_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 17
RUN = "struct<start:long,length:long,period:long>"


def repeated_stretches(hashes: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """Mark the words of every window of ``window`` words that its text has more than once.

    ``text`` numbers the text of each word. Two windows with one hash by chance only mark too much.
    """
    n = len(hashes) - window + 1
    marked = np.zeros(len(hashes), bool)
    if n < 2:
        return marked
    mixed = hashes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    rolled = text[:n].astype(np.uint64)
    for k in range(window):
        rolled = rolled * np.uint64(0xBF58476D1CE4E5B9) + mixed[k : k + n]
    whole = np.flatnonzero(text[:n] == text[window - 1 :])
    rolled = rolled[whole]
    order = np.argsort(rolled)
    same = rolled[order[1:]] == rolled[order[:-1]]
    starts = whole[np.union1d(order[1:][same], order[:-1][same])]
    steps = np.zeros(len(hashes) + 1, np.int64)
    steps[starts] += 1
    steps[starts + window] -= 1
    return np.cumsum(steps)[:-1] > 0


def common_prefixes(symbols: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For every place but the first, how many symbols its suffix shares with the one before it."""
    n = len(symbols)
    shared = np.zeros(n, np.int64)
    text, places, before = symbols.tolist(), rank.tolist(), order.tolist()
    size = 0
    for i, place in enumerate(places):
        if place:
            j = before[place - 1]
            end = n - max(i, j)
            while size < end and text[i + size] == text[j + size]:
                size += 1
            shared[place] = size
            size -= size > 0
        else:
            size = 0
    return shared


def smaller_neighbours(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the last one before it with a value at most, and the first after it with a value below, its own."""
    n = len(shared)
    left, right = [0] * n, [n] * n
    stack: list[tuple[int, int]] = []
    for i, value in enumerate(shared.tolist()):
        while stack and stack[-1][0] > value:
            right[stack.pop()[1]] = i
        left[i] = stack[-1][1] if stack else 0
        stack.append((value, i))
    return np.array(left), np.array(right)


def branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, p) where the words from i and from i + p agree on just p words: a square that ends its run.

    Each value d of the common prefixes parts an interval of suffixes in two sides that agree on d
    words. For every suffix i of the smaller side it is looked up whether i + d or i - d lies on the
    other side. Halving bounds the look-ups by n log n, and intervals are two numbers, not tree nodes.
    """
    order, rank = suffix_array(symbols)
    shared = common_prefixes(symbols, order, rank)
    shared[0] = -1
    left, right = smaller_neighbours(shared)
    inner = np.flatnonzero(shared > 0)
    depth, low, high = shared[inner], left[inner], right[inner]
    first_side = inner - low <= high - inner
    begin = np.where(first_side, low, inner)
    size = np.where(first_side, inner - low, high - inner)
    other_low, other_high = np.where(first_side, inner, low), np.where(first_side, high, inner)
    done = np.concatenate([[0], np.cumsum(size)])
    at, starts, periods = 0, [], []
    while at < len(inner):
        to = max(at + 1, int(np.searchsorted(done, done[at] + SUFFIXES_AT_ONCE, "right")) - 1)
        node = np.repeat(np.arange(at, to), size[at:to])
        suffix = order[begin[node] + np.arange(len(node)) - (done[node] - done[at])]
        for step in (depth[node], -depth[node]):
            partner = suffix + step
            inside = np.flatnonzero((partner >= 0) & (partner < len(symbols)))
            place = rank[partner[inside]]
            hit = inside[(place >= other_low[node[inside]]) & (place < other_high[node[inside]])]
            starts.append(np.minimum(suffix[hit], partner[hit]))
            periods.append(depth[node[hit]])
        at = to
    return (np.concatenate(starts), np.concatenate(periods)) if starts else (np.zeros(0, np.int64),) * 2


def find_runs(symbols: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of each maximal run with that least length and number of periods.

    Squares that end at one place are taken by rising period. Each is rotated to the left for as long
    as the words agree, which gives the run's start; a longer period whose square lies in a run
    found before only repeats it.
    """
    starts, periods = branching_squares(symbols)
    ends = starts + 2 * periods
    found, last, reach = [], -1, 0
    for k in np.lexsort((periods, ends)).tolist():
        i, period, end = int(starts[k]), int(periods[k]), int(ends[k])
        if end != last:
            last, reach = end, i + 1
        if i >= reach:
            continue
        step = 16
        while i > 0:
            low = max(0, i - step)
            apart = np.flatnonzero(symbols[low:i] != symbols[low + period : i + period])
            if len(apart):
                i = low + int(apart[-1]) + 1
                break
            i, step = low, 2 * step
        reach = i
        if end - i >= max(min_length, min_periods * period):
            found.append((i, end - i, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def text_runs(texts: list[list[bytes]], min_length: int, min_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words.

    The first period of a run comes back at once, so all its words lie in windows that their text has
    twice; the suffix array is built over such stretches only, parted by marks found nowhere else.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(texts) or not ends[-1]:
        return runs
    hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64, int(ends[-1]))
    # With q the period, a run and itself q words later share all but q of its words.
    window = min(max(min_length - q, (min_periods - 1) * q) for q in range(1, min_length + 1))
    marked = repeated_stretches(hashes, np.repeat(np.arange(len(texts)), sizes), window)
    for t in np.unique(np.searchsorted(ends, np.flatnonzero(marked), "right")).tolist():
        own = marked[ends[t] - sizes[t] : ends[t]]
        kept = np.flatnonzero(own)
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(texts[t][i], len(number)) for i in kept.tolist()), np.int64, len(kept))
        gap = np.flatnonzero(np.diff(kept) > 1) + 1
        symbols = np.insert(ids, gap, len(number) + np.arange(len(gap)))
        place = np.insert(kept, gap, -1)
        runs[t] = [(int(place[i]), length, period) for i, length, period in find_runs(symbols, min_length, min_periods)]
    return runs


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that lie in a run after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """``doc_id, runs, collapsed`` for every document of ``docs``.

    A run is a stretch of words that repeats itself with a smallest period, can't be extended to
    either side, and has at least ``min_length`` words and ``min_periods`` periods. ``runs`` gives
    first word (from 0), length and period of each, by start and period. ``collapsed`` holds the words
    outside runs and the first period of each run, joined by single spaces. A null or empty text has
    no run and collapses to an empty one; repeated rows are treated each for itself.
    """
    if min_length < 2 or min_periods < 2:
        raise ValueError("a run has at least two words and two periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

        def done(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
            found = text_runs(texts, min_length, min_periods)
            named = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
            left = [without_repeats(words, runs).decode("utf-8", "replace") for words, runs in zip(texts, found)]
            return pa.RecordBatch.from_arrays([ids, pa.array(named, kind), pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"])

        for batch in batches:
            texts, size, at = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append(WORD.findall(text.as_py() or b""))
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    yield done(batch.column(0).slice(at, len(texts)), texts)
                    texts, size, at = [], 0, i + 1
            if texts:
                yield done(batch.column(0).slice(at), texts)

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string")
