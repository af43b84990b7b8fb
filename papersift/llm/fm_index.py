"""Search with one error over a delimited vocabulary, by FM-indexes in both directions."""

from __future__ import annotations

import numpy as np

from papersift.llm.suffix_array import suffix_array

END = 0


class FMIndex:
    """The words one after another, each followed by an end mark, indexed for search from their ends.

    An interval ``low, high`` of suffix ranks stands for all suffixes that begin with what was
    matched so far. Words are given as arrays of codes from 1.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray):
        """``codes`` holds all words one after another, and ``ends`` where each one ends in it."""
        marks = ends + np.arange(len(ends))
        self.text = np.insert(codes, ends, END).astype(np.int64)
        # End marks count as different from each other, so that every suffix has one place.
        symbols = self.text + len(ends)
        symbols[marks] = np.arange(len(ends))
        self.order, _ = suffix_array(symbols)
        self.size = len(symbols)
        self.before = self.text[self.order - 1]
        self.letters = int(codes.max(initial=0)) + 1
        places = np.argsort(self.before, kind="stable")
        # Sorted by code and then by rank: where (code, rank) belongs is the rank of the longer match.
        self.keys = self.before[places] * (self.size + 1) + places
        self.begins = np.concatenate([[0], marks[:-1] + 1])

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more character, to the left of what was matched."""
        base = code * (self.size + 1)
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def word_at(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of the word that was matched whole, or -1 if there is none."""
        first, last = self.extend(np.zeros(len(low), np.int64), low, high)
        begin = self.order[self.keys[np.minimum(first, self.size - 1)] % (self.size + 1)]
        return np.where(first < last, np.searchsorted(self.begins, begin), -1)

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with each character that can extend it."""
        size = high - low
        few = np.flatnonzero(size <= self.letters)
        owner = np.repeat(few, size[few])
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(size[few]) - size[few], size[few])
        found = np.unique(owner * self.letters + self.before[low[owner] + nth])
        many = np.flatnonzero(size > self.letters)
        every = (many[:, None] * self.letters + np.arange(self.letters)).ravel()
        return np.divmod(np.concatenate([found, every]), self.letters)

    def one_error(self, word: np.ndarray, exact: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that differ from ``word`` by one replaced or one inserted character, as (place in ``word``, other word).

        Matching goes from the end of the word to its beginning. The first ``exact`` characters must
        agree, and the first difference must come before ``until`` characters are matched, or may
        come at any later place where ``until`` is the word's length.
        """
        final = np.append(self.begins[1:], self.size)[word] - 2
        length = final - self.begins[word] + 1
        found: list[tuple[np.ndarray, np.ndarray]] = []
        same = (np.arange(len(word)), np.zeros(len(word), np.int64), np.full(len(word), len(self.begins)))
        wrong = tuple(np.zeros(0, np.int64) for _ in range(4))  # word, characters of it matched, interval
        step = 0
        while len(same[0]) or len(wrong[0]):
            query, at, low, high = wrong
            whole = at == length[query]
            if whole.any():
                other = self.word_at(low[whole], high[whole])
                found.append((query[whole][other >= 0], other[other >= 0]))
                query, at, low, high = (v[~whole] for v in wrong)
            low, high = self.extend(self.text[final[query] - at], low, high)
            live = low < high
            wrong = query[live], at[live] + 1, low[live], high[live]

            query, low, high = same
            may = np.flatnonzero((step >= exact[query]) & ((step < until[query]) | (until[query] == length[query])))
            if len(may):
                owner, code = self.following(low[may], high[may])
                owner = may[owner]
                asked = query[owner]
                left = step < length[asked]
                expected = np.where(left, self.text[final[asked] - np.minimum(step, length[asked] - 1)], END)
                new = np.flatnonzero((code != END) & (code != expected))
                a, b = self.extend(code[new], low[owner[new]], high[owner[new]])
                new, a, b = new[a < b], a[a < b], b[a < b]
                replaced = left[new]
                fresh = (
                    np.concatenate([asked[new][replaced], asked[new]]),
                    np.concatenate([np.full(int(replaced.sum()), step + 1), np.full(len(new), step)]),
                    np.concatenate([a[replaced], a]),
                    np.concatenate([b[replaced], b]),
                )
                wrong = tuple(map(np.concatenate, zip(wrong, fresh)))
            on = (step < length[query]) & ((step + 1 < until[query]) | (until[query] == length[query]))
            query, low, high = query[on], low[on], high[on]
            low, high = self.extend(self.text[final[query] - step], low, high)
            same = query, low, high
            step += 1
        none = np.zeros(0, np.int64)
        return tuple(map(np.concatenate, zip(*found))) if found else (none, none)
