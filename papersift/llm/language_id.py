"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papersift.llm.storage import materialise, text_rows

UNKNOWN = "und"
ORDERS = (1, 2, 3, 4)
SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
#: Characters looked at together, so that memory does not grow with the length of a text.
CHARS_AT_ONCE = 1 << 18
#: The matrix of log-probabilities is sent to every executor: 256 KB per language.
MOST_LANGUAGES = 400
SMOOTHING = 0.5


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_codes(text: bytes | None) -> np.ndarray:
    """Code points of the lower-cased text; all between two words becomes one 0, and so do both ends."""
    codes = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = letters()[codes]
    padded = np.zeros(len(codes) + 2, np.uint32)
    padded[1:-1] = np.where(inside[1:-1], codes, 0)
    inside[1:] |= inside[:-1].copy()  # one mark after each word stays
    inside[0] = True
    return padded[inside]


def ngram_slots(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, where the n-grams within words, edges included, begin in ``codes``, and their slots."""
    letter = codes > 0
    hashed = np.zeros(len(codes), np.uint32)
    open_ended = np.ones(len(codes), bool)  # no edge of a word strictly inside
    for n in range(1, max(ORDERS) + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        if n > 2:
            open_ended = open_ended[:size] & letter[n - 2 : n - 2 + size]
        hashed = (hashed[:size] + codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        if n in ORDERS:
            some = letter[:size] | letter[1 : size + 1] if n > 1 else letter
            at = np.flatnonzero(open_ended[:size] & some)
            yield at, (hashed[at] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS)


def sparse_rows(texts: Iterator[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of some texts at a time, as row (number of the text, ascending) and slot."""
    overlap = max(ORDERS) - 1
    held, rows, size = [], [], 0

    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        owner = np.repeat(rows, [len(c) for c in held])
        for start, slot in ngram_slots(np.concatenate(held)):
            yield owner[start], slot

    for row, text in enumerate(texts):
        codes = text_codes(text)
        for at in range(0, len(codes), CHARS_AT_ONCE):
            part = codes[at : at + CHARS_AT_ONCE + overlap]
            if at or at + CHARS_AT_ONCE < len(codes):  # a piece of a long text, alone
                for start, slot in ngram_slots(part):
                    own = start < CHARS_AT_ONCE
                    yield np.full(int(own.sum()), row), slot[own]
                continue
            held.append(part)
            rows.append(row)
            size += len(part)
        if size >= CHARS_AT_ONCE:
            yield from found()
            held, rows, size = [], [], 0
    if held:
        yield from found()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per language and slot, added up over each task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(1).to_pylist()
        names = sorted(set(langs))
        own = np.array([names.index(lang) for lang in langs])
        counts = np.zeros(len(names) * SLOTS, np.int64)
        for row, slot in sparse_rows(t.as_py() for t in batch.column(0)):
            counts += np.bincount(own[row] * SLOTS + slot, minlength=len(counts))
        for name, part in zip(names, counts.reshape(-1, SLOTS)):
            totals[name] = totals[name] + part if name in totals else part
    for name, part in totals.items():
        slot = np.flatnonzero(part)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot)), pa.array(slot), pa.array(part[slot])], ["lang", "slot", "n"])


class LanguageModel:
    """``weights[slot]`` holds the log-probability of an n-gram in each of ``langs``; ``prior`` that of the language."""

    def __init__(self, langs: list[str], prior: np.ndarray, weights: np.ndarray):
        self.langs, self.prior, self.weights = langs, prior, weights

    def classify(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without a letter."""
        sums = np.zeros((len(texts), len(self.langs)))
        grams = np.zeros(len(texts), np.int64)
        for row, slot in sparse_rows(iter(texts)):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            if len(first):
                sums[row[first]] += np.add.reduceat(self.weights[slot], first, axis=0, dtype=np.float64)
                grams[row[first]] += np.diff(first, append=len(row))
        if not self.langs:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        # N-grams overlap, each character counts once per order and length: without this the score would always be 1.
        sums = sums / sum(ORDERS) + self.prior
        best = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.langs[b] if n else UNKNOWN for b, n in zip(best, grams)], np.where(grams > 0, score, 0.0)


def train(docs: DataFrame, learn: Column, lang_col: str = "lang", docs_per_lang: int = 20_000) -> LanguageModel:
    """Count the n-grams of each language over documents for which ``learn`` is true.

    About ``docs_per_lang`` documents of each language are read, chosen by a hash of their id, or
    all if there are fewer; so the cost of training stays the same however large the corpus is, and
    a language with a third of all rows is no heavier than another. Rows with a null language, text
    or ``learn`` are left out. More than ``MOST_LANGUAGES`` languages are refused.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("n")).limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    langs = sorted(sizes)
    if not langs:
        return LanguageModel([], np.zeros(0), np.zeros((SLOTS, 0), np.float32))
    share = F.create_map(*(F.lit(x) for lang in langs for x in (lang, min(1.0, docs_per_lang / sizes[lang]))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col(lang_col)] * (1 << 20)
    sample = text_rows(known.where(drawn), "doc_id", "text", F.col(lang_col).alias("lang")).select("text", "lang")
    counted = sample.mapInArrow(_counted, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = materialise(counted, "language-counts").toArrow()
    counts = np.zeros((SLOTS, len(langs)))
    place = {lang: i for i, lang in enumerate(langs)}
    counts[found["slot"].to_numpy(), [place[x] for x in found["lang"].to_pylist()]] = found["n"].to_numpy()
    weights = np.log(counts + SMOOTHING) - np.log(counts.sum(axis=0) + SMOOTHING * SLOTS)
    prior = np.log(np.array([sizes[lang] for lang in langs]) / sum(sizes.values()))
    return LanguageModel(langs, prior, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every document of ``docs``, judged by its whole text.

    ``score`` is the probability of the predicted language. A text that is null or has no letter
    gets ``und`` and 0, and so does every text if nothing was learned; repeated rows are judged each
    for itself. Ties go to the language that comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.classify([t.as_py() for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
