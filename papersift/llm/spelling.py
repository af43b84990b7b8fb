"""Spelling variants: rare words that differ by one character from a much more frequent one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.llm.fm_index import FMIndex
from papersift.llm.storage import materialise, text_rows
from papersift.session import ship_package

LETTERS = "[A-Za-zÀ-ÿ]"
HELD_WORDS = 500_000
QUERIES_AT_ONCE = 1 << 15


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: runs of letters of at least ``min_chars``, with A-Z lower-cased, and how often all texts have them.

    A null or empty text has none; repeated rows count as often as they occur. Words met fewer than
    ``min_count`` times are left out.
    """
    word = re.compile(f"{LETTERS}{{{min_chars},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        counted = lambda: pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                # Bytes are lower-cased in A-Z only.
                held.update(word.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(held) >= HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    counts = text_rows(docs, text_col, text_col).select("text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _with_cell(rows: DataFrame) -> DataFrame:
    """Add the key of all that is outside the characters ``a`` to ``b`` of a word of ``m`` characters."""
    return rows.withColumn("cell", F.expr("xxhash64(m, a, b, left(word, CAST(a AS int)), right(word, CAST(m - b AS int)))"))


def deal_words(words: DataFrame, cell_words: int = 20_000) -> DataFrame:
    """Rows of ``words`` with ``m, a, b, cell``, such that near words meet in a cell.

    Take two words that differ by one character, the shorter (or either) of m characters. The first
    difference lies in one half, and the other half is the same in both. So each word goes to the
    cells of its two halves, once with its own length and once as the longer one of a pair. In a cell
    of more than ``cell_words`` the half with the difference is halved again, until one character is
    left; by then a cell has no more words than there are pairs of letters.
    """
    halves = "explode(array(struct(0L AS a, m div 2 AS b), struct(m div 2 AS a, m AS b))) AS part"
    shortest = words.agg(F.min(F.length("word"))).first()[0] or 0
    lengths = words.selectExpr("*", "explode(array(CAST(length(word) AS long), length(word) - 1L)) AS m").where(F.col("m") >= shortest)
    open_cells = _with_cell(lengths.selectExpr("*", halves).selectExpr("word", "n", "m", "part.a", "part.b"))
    done = None
    while True:
        large = materialise(open_cells.where("b - a > 1").groupBy("cell").count().where(F.col("count") > cell_words), "large-cells")
        small = open_cells.join(large, "cell", "left_anti")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done
        split = "explode(array(struct(a, (a + b) div 2 AS b), struct((a + b) div 2 AS a, b))) AS part"
        again = open_cells.join(large, "cell", "left_semi").selectExpr("word", "n", "m", split)
        open_cells = materialise(_with_cell(again.selectExpr("word", "n", "m", "part.a", "part.b")), "split-cells")


def near_pairs(words: list[str], asked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j): ``words[j]`` is ``words[i]`` with one character replaced or inserted, the first difference between ``a`` and ``b``.

    Word i is asked about for each place in ``asked``. Where characters before ``a`` are known to
    agree, words are matched from their beginning, else from their end.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    _, codes = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    ends = np.cumsum(length)
    found = []
    for from_start in (True, False):
        queries = np.flatnonzero((a > 0) == from_start)
        if not len(queries):
            continue
        if from_start:  # the same words, each one backwards
            place = np.arange(ends[-1])
            owner = np.repeat(np.arange(len(words)), length)
            index = FMIndex(codes[2 * ends[owner] - length[owner] - 1 - place] + 1, ends)
            exact, until = a, b
        else:
            index = FMIndex(codes + 1, ends)
            exact, until = length[asked] - b, length[asked]
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            own = queries[at : at + QUERIES_AT_ONCE]
            query, other = index.one_error(asked[own], exact[own], until[own])
            i, limit = asked[own][query], b[own][query]
            if not from_start:  # an inserted character can be taken for one further on; only the first place counts
                first = [words[x][:end] != words[y][:end] for x, y, end in zip(i.tolist(), other.tolist(), limit.tolist())]
                i, other = i[np.array(first, bool)], other[np.array(first, bool)]
            found.append((i, other))
    none = np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found))) if found else (none, none)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the words of one task: how many near words its cells show for each, and the most frequent of them."""
    rows = pa.Table.from_batches(batches, pa.schema([("word", pa.string()), *((c, pa.int64()) for c in ("n", "m", "a", "b"))]))
    for from_start in (True, False):
        a = rows["a"].to_numpy()
        part = rows.filter(pa.array((a > 0) == from_start))
        if not len(part):
            continue
        known = dict(zip(part["word"].to_pylist(), part["n"].to_pylist()))
        words = sorted(known)
        times = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        number = {w: i for i, w in enumerate(words)}
        own = np.fromiter(map(number.__getitem__, part["word"].to_pylist()), np.int64, len(part))
        length = np.fromiter(map(len, words), np.int64, len(words))
        asks = part["m"].to_numpy() == length[own]
        i, j = near_pairs(words, own[asks], part["a"].to_numpy()[asks], part["b"].to_numpy()[asks])
        longer = length[j] > length[i]  # words of one length ask about each other
        i, j = np.concatenate([i, j[longer]]), np.concatenate([j, i[longer]])
        order = np.lexsort((j, -times[j], i))
        i, j = i[order], j[order]
        first = np.flatnonzero(np.diff(i, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([words[x] for x in i[first].tolist()], pa.string()),
                pa.array(np.diff(first, append=len(i))),
                pa.array(times[j[first]]),
                pa.array([words[x] for x in j[first].tolist()], pa.string()),
            ],
            ["word", "n_near", "form_n", "form"],
        )


def near_words(words: DataFrame, task_rows: int = 100_000) -> DataFrame:
    """``word, n_near, form_n, form``: near words of each of ``words(word, n)`` that has any, and the most frequent one.

    Near words differ by one replaced, inserted or missing character. Of equally frequent ones the
    first in code-point order is taken.
    """
    ship_package(words.sparkSession)
    dealt = materialise(deal_words(words), "word-cells")
    tasks = max(1, -(-dealt.count() // task_rows))
    found = dealt.repartition(tasks, "cell").select("word", "n", "m", "a", "b").mapInArrow(_neighbours, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).selectExpr("word", "n_near", "-best.less AS form_n", "best.form")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of all texts.

    ``form`` is the most frequent near word if it is at least ``ratio`` times as frequent as the word,
    else null, and ``form_n`` its count. ``root`` is where following forms ends, which is the word
    itself without one. Texts without long enough words, and empty tables, give no rows.
    """
    if min_chars < 4 or ratio < 2:
        raise ValueError("words need at least 4 characters, and forms twice the count")
    words = materialise(count_words(docs, text_col, min_chars, min_count), "words")
    near = words.join(near_words(words), "word", "left")
    shown = F.col("form_n") >= ratio * F.col("n")
    known = materialise(
        near.select("word", F.when(shown, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(shown, F.col("form_n")).alias("form_n")),
        "forms",
    )
    # Each step to a form multiplies the count, which bounds the steps; every join doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps, taken = int(log10(most) / log10(ratio)) + 1, 1
    links = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while taken < steps:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialise(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        taken *= 2
    return known.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
