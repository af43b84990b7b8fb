"""Quality rules: word and line counts, and tokeniser fertility with rejection bands per language."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papersift.llm.storage import carried_columns, materialise, text_rows
from papersift.llm.vocabularies import read_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 8
STRETCH = 256
CACHED_WORDS = 300_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
RATES = ["chars_per_token", "fallback_share", "token_evenness"]


class WordPieces(dict):
    """Token ids per word as packed bytes, encoded when the word is first met; long words are not kept."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.fallback = np.array([self.processor.IsByte(i) for i in range(self.processor.GetPieceSize())])

    def __missing__(self, word: str) -> bytes:
        return array("i", self.processor.EncodeAsIds(word)).tobytes()

    def ids(self, words: list[str]) -> np.ndarray:
        """The token ids of ``words``, one word after another."""
        if new := [w for w in set(words) if w not in self and len(w) <= 64]:
            if len(self) + len(new) > CACHED_WORDS:
                self.clear()
                new = [w for w in set(words) if len(w) <= 64]
            self.update((w, array("i", ids).tobytes()) for w, ids in zip(new, self.processor.Encode(new, num_threads=1)))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)


@lru_cache(maxsize=2)
def word_pieces(model: bytes) -> WordPieces:
    return WordPieces(model)


def repeated_words(words: list[str]) -> int:
    """Words that lie in an 8-word window found at least twice in the text, the first one included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[str, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    ids = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    ids ^= ids >> np.uint64(29)
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0xBF58476D1CE4E5B9) + ids[k : k + n]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW, -1)
    return int((np.cumsum(steps) > 0).sum())


def evenness(ids: np.ndarray) -> float:
    """Token entropy as a share of the most possible, averaged over stretches of ``STRETCH`` tokens.

    Over a whole text the share would fall with its length, as common tokens come back ever more
    often. The last stretch ends with the text; a shorter text is one stretch.
    """
    size = min(len(ids), STRETCH)
    if size < 2:
        return 1.0
    if rest := len(ids) % size:
        ids = np.concatenate([ids[:-rest], ids[-size:]])
    parts = np.sort(ids.reshape(-1, size), axis=1)
    first = np.ones(parts.shape, bool)
    first[:, 1:] = parts[:, 1:] != parts[:, :-1]
    times = np.diff(np.flatnonzero(first), append=parts.size)
    return 1 - float((times * np.log(times)).sum() / (parts.size * np.log(size)))


def measure(text: str, pieces: WordPieces) -> tuple:
    """The values of ``COUNTS`` and ``RATES`` for one text; the rates are None without a word."""
    words = WORD.findall(text)
    if not words:
        return (0, 0, sum(map(text.count, SYMBOLS)), 0, 0, 0, None, None, None)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    chars = sum(map(len, words))
    ids = pieces.ids(words)
    counts = (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), len(ids))
    return (*counts, chars / len(ids), float(pieces.fallback[ids].mean()), evenness(ids))


def _measured(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(model)
        for batch in batches:
            rows = [measure((t.as_py() or b"").decode("utf-8", "replace"), pieces) for t in batch.column(1)]
            columns = list(zip(*rows)) if rows else [()] * len(COUNTS + RATES)
            arrays = [pa.array(c, pa.int64() if i < len(COUNTS) else pa.float64()) for i, c in enumerate(columns)]
            carried = ["row", "text"] if "row" in batch.schema.names else []
            arrays = [batch.column(0), batch.column(2), *arrays, *map(batch.column, carried)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang", *COUNTS, *RATES, *carried])

    return run


def quality(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    fertility_margin: float = 0.05,
    fertility_deviations: float = 8.0,
    fallback_margin: float = 0.05,
    evenness_floor: float = 0.6,
    carry: bool = False,
) -> DataFrame:
    """Counts, token rates and verdict for every document.

    ``base_failed`` is true below 20 words, or when over 30 % of the words lie in repeated 8-word
    windows. ``kept`` is false for those and for texts outside their language's band, which is set
    around the medians of all its documents that pass the base rules:

    - characters per token more than ``fertility_margin`` off the median, and also more than
      ``fertility_deviations`` times as far as is usual for a text of that length (a mean over n
      words strays by about 1 / sqrt(n), so short texts get a wider band);
    - a share of byte-fallback tokens over ``fallback_margin`` above the median;
    - a token entropy per stretch of ``STRETCH`` tokens, as a share of the most possible, under
      ``evenness_floor`` times the median.

    Documents without a language form one group of their own; a null or empty text has no words and
    is rejected; repeated rows are judged each for itself. With ``carry`` each text comes along as
    bytes, and the other columns of ``docs`` in a struct ``row``.
    """
    others = carried_columns(docs, text_col) if carry else []
    rows = text_rows(docs, id_col, text_col, F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), *others)
    schema = T.StructType(
        [rows.schema["doc_id"], rows.schema["lang"]]
        + [T.StructField(c, T.LongType()) for c in COUNTS]
        + [T.StructField(c, T.DoubleType()) for c in RATES]
        + ([rows.schema["row"], rows.schema["text"]] if carry else [])
    )
    measured = materialise(rows.mapInArrow(_measured(read_bytes(model_path)), schema), "quality").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    sound = measured.where("NOT base_failed")
    # Written first, so that Spark knows how small the medians are and need not shuffle a large language's rows.
    usual = materialise(sound.groupBy("lang").agg(*(F.percentile_approx(c, 0.5, 1000).alias(f"usual_{c}") for c in RATES)), "medians")
    stray = F.abs(F.col("chars_per_token") - F.col("usual_chars_per_token"))
    by_length = stray * F.sqrt("n_words")
    spread = sound.join(usual, "lang").groupBy("lang").agg(F.percentile_approx(by_length, 0.5, 1000).alias("usual_stray"))
    odd = (stray > fertility_margin * F.col("usual_chars_per_token")) & (by_length > fertility_deviations * F.col("usual_stray"))
    within = (
        ~odd
        & (F.col("fallback_share") <= F.col("usual_fallback_share") + fallback_margin)
        & (F.col("token_evenness") >= evenness_floor * F.col("usual_token_evenness"))
    )
    bands = materialise(usual.join(spread, "lang"), "bands")
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    columns = ["doc_id", *COUNTS[:5], "base_failed", kept.alias("kept"), "n_tokens", *RATES, "lang"]
    return measured.join(F.broadcast(bands), "lang", "left").select(*columns, *(["row", "text"] if carry else []))
