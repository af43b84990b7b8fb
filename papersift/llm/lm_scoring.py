"""Cross-entropy difference: how much more a text looks like a target corpus than like the whole."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.llm.storage import materialise, release_shuffles, text_rows

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
CACHED_WORDS = 300_000
#: Numbers that stand for the start of a text and for any word at all.
START, ANY = 0, 1
#: The bit that tells words from pairs.
ALONE = np.uint64(1 << 63)
WEIGHT = 5.0
UNSEEN = 0.1
#: Losses are added up as whole numbers of this part of a bit, so that their order does not matter.
UNIT = 2.0**-20
#: Text that is coded together, and words of the corpus for each slot in which word pairs are counted.
PART_BYTES = 6 * 1024 * 1024
SLOT_WORDS, FEWEST_SLOTS = 2**22, 64
#: Readers hold a whole row group of coded texts at a time.
SMALL_GROUPS = {"parquet.block.size": 16 * 1024 * 1024}


class WordIds(dict):
    """A 64-bit number per lower-cased word, the same in every task."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = number = xxhash.xxh64_intdigest(word)
        return number


def pair_numbers(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit number for both words."""
    pair = before * np.uint64(0x9E3779B97F4A7C15)
    pair = ((pair ^ (pair >> np.uint64(32))) + word) * np.uint64(0xD6E8FEB86659FD93)
    return pair ^ (pair >> np.uint64(29))


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def flat(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """The elements of all lists of a column, one after the other."""
    column = rows.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False)


def packed(values: np.ndarray) -> bytes:
    """Small numbers with most of their zero bits pressed out; arrays of them fill several times the disk in a shuffle."""
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    return np.frombuffer(pa.input_stream(data.as_buffer(), compression="zstd").read(), kind)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some texts at a time: the numbers of their different words, and each text as places in that list."""
    ids = WordIds()
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(1)]
        part_of = np.cumsum([len(t) for t in texts]) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            found = [WORD.findall(t.lower()) for t in texts[start:end]]
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            numbers = np.fromiter((ids[w] for f in found for w in f), np.uint64, int(sizes.sum()))
            words, places = np.unique(numbers, return_inverse=True)
            whole = lambda values: lists(values, [len(values)])
            arrays = [
                pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), batch.column(0).slice(start, end - start)),
                *map(whole, (sizes, words.view(np.int64))),
                pa.array([packed(places.astype(np.int32))]),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "sizes", "words", "places"])


def word_pairs(sizes: np.ndarray, words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is to be counted for some coded texts, and where each of their words finds it.

    First come the numbers of all different pairs of a word and the one before it, then those of the
    words themselves, which alone have ``ALONE`` set, and last ``START``, which comes before the first
    word of a text. The second result has three rows: the place of a word's pair, of the word itself
    and of the word before it.
    """
    n, places = len(words), places.astype(np.int64)
    before = np.empty_like(places)
    before[1:] = places[:-1]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = n
    both, pair = np.unique(before * n + places, return_inverse=True)
    alone = np.append(words.view(np.uint64), np.uint64(START))
    first, second = np.divmod(both, max(n, 1))
    numbers = pair_numbers(np.append(alone[first], np.full(n + 1, ANY, np.uint64)), np.append(alone[second], alone)) & ~ALONE
    numbers[len(both) : -1] |= ALONE
    return numbers, np.stack([pair, len(both) + places, len(both) + before])


def part_pairs(part: pa.Table | pa.RecordBatch, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``word_pairs`` of one part, the order that brings them together by slot, and how many each slot gets."""
    numbers, at = word_pairs(flat(part, "sizes"), flat(part, "words"), unpacked(part.column("places")[0], np.int32))
    slot = (numbers % np.uint64(slots)).astype(np.min_scalar_type(slots))
    return numbers, at, np.argsort(slot, kind="stable"), np.bincount(slot, minlength=slots)


def _counted(slots: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part and slot, how often the part has each word pair and each word, and each word before another one.

    Both counts are taken over all texts and over those of the target.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1) for i in range(len(batch))):
                numbers, at, order, held = part_pairs(part, slots)
                sizes = flat(part, "sizes")
                close = np.repeat(np.isin(np.arange(len(sizes)), flat(part, "near")), sizes)
                seen = [a.ravel() for a in (at[:2], at[:2, close], at[2], at[2, close])]
                counts = np.stack([np.bincount(a, minlength=len(numbers))[order] for a in seen])
                shares = [packed(c) for c in np.split(counts, np.cumsum(held)[:-1], axis=1)]
                columns = [np.arange(slots, dtype=np.int32), np.full(slots, part.column("part")[0].as_py()), lists(numbers.view(np.int64)[order], held), shares]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["slot", "part", "numbers", "counts"])

    return count


def joined_counts(rows: pa.Table) -> np.ndarray:
    """The four counts of all ``rows``, one after the other."""
    return np.concatenate([unpacked(c, np.int64).reshape(4, -1) for c in rows.column("counts")], axis=1)


def _added_up(rows: pa.Table) -> pa.Table:
    """The counts of one slot over all parts, given back to each part in the order in which it has sent its pairs.

    One of the rows also says how many different words the slot has.
    """
    different, at = np.unique(flat(rows, "numbers"), return_inverse=True)
    sums = np.stack([np.bincount(at, c, len(different)).astype(np.int64)[at] for c in joined_counts(rows)])
    held = rows.column("numbers").combine_chunks().value_lengths().to_numpy()
    n_words = np.zeros(len(rows), np.int64)
    n_words[0] = np.count_nonzero(different.view(np.uint64) & ALONE)
    shares = [packed(c) for c in np.split(sums, np.cumsum(held)[:-1], axis=1)]
    return pa.table([rows.column("slot"), rows.column("part"), pa.array(n_words), pa.array(shares)], ["slot", "part", "n_words", "counts"])


def _losses(slots: int, size: int, totals: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Words and losses of each text of a part, from the part and its counts over the whole corpus."""

    def score(part: pa.Table, counts: pa.Table) -> pa.Table:
        numbers, (pair, word, before), order, _ = part_pairs(part, slots)
        sizes = flat(part, "sizes")
        text = np.repeat(np.arange(len(sizes)), sizes)

        def loss(seen: np.ndarray, followed: np.ndarray, total: int) -> pa.Array:
            alone = (seen[word] + UNSEEN) / (total + UNSEEN * max(size, 1))
            bits = -np.log((seen[pair] + WEIGHT * alone) / (followed[before] + WEIGHT)) / np.log(2)
            return pa.array(np.bincount(text, np.floor(bits / UNIT + 0.5), len(sizes)).astype(np.int64))

        whole = np.empty((4, len(numbers)))
        whole[:, order] = joined_counts(counts.sort_by("slot"))
        far, near = map(loss, whole[:2], whole[2:], totals)
        ids = part.column("doc_id").combine_chunks().flatten()
        return pa.table([ids, pa.array(sizes.astype(np.int64)), near, far], ["doc_id", "n_words", "near", "far"])

    return score


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` for every document of ``docs``.

    The background model is counted over all of ``docs``, the target model over those whose
    ``doc_id`` is in ``target``. A model's probability of a word is its share after the word before
    it, drawn towards its share of all words. Both models have one vocabulary, the words of all texts.
    Losses are bits per word, and ``score`` is target minus background: the lower, the more the text
    is like the target. A text without words has null losses and score; repeated rows count as often
    as they occur; with an empty target its loss is uniform.

    Every word and word pair is counted by itself. Texts are coded in parts of a few megabytes. A part
    sends each of its pairs once, to one of the slots, whose number grows with the corpus, and gets
    back the counts over all parts. So a frequent pair is no more work for its slot than a rare one
    in each part, and only counts travel back.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    coded = text_rows(docs).mapInArrow(_coded, f"doc_id array<{id_type}>, sizes array<int>, words array<bigint>, places binary")
    parts = materialise(coded.withColumn("part", F.monotonically_increasing_id()), "coded", **SMALL_GROUPS)
    texts = parts.select("part", F.posexplode(F.arrays_zip("doc_id", "sizes")).alias("at", "text")).select("part", "at", "text.*")
    of_target = texts.join(target.select("doc_id"), "doc_id", "left_semi").groupBy("part").agg(F.collect_list("at").alias("near"), F.sum("sizes").alias("n_near"))
    close = materialise(of_target, "target")
    far, near = texts.agg(F.sum("sizes")).first()[0], close.agg(F.sum("n_near")).first()[0]
    release_shuffles(docs.sparkSession)
    slots = max(FEWEST_SLOTS, (far or 0) // SLOT_WORDS)
    # Four bytes for each text of the target go to every executor, so that no text has to be moved.
    marked = parts.join(F.broadcast(close), "part", "left").withColumn("near", F.coalesce("near", F.array().cast("array<int>")))
    counted = marked.select("part", "sizes", "words", "places", "near").mapInArrow(_counted(slots), "slot int, part bigint, numbers array<bigint>, counts binary")
    added = counted.groupBy("slot").applyInArrow(_added_up, "slot int, part bigint, n_words bigint, counts binary")
    counts = materialise(added, "counts", **SMALL_GROUPS)
    size = counts.agg(F.sum("n_words")).first()[0] or 0
    release_shuffles(docs.sparkSession)
    score = _losses(slots, size, (far or 0, near or 0))
    sums = parts.groupBy("part").cogroup(counts.drop("n_words").groupBy("part")).applyInArrow(score, f"doc_id {id_type}, n_words bigint, near bigint, far bigint")
    target_loss, background_loss = (F.when(F.col("n_words") > 0, F.col(c) * UNIT / F.col("n_words")) for c in ("near", "far"))
    return sums.select(
        "doc_id", "n_words", target_loss.alias("target_loss"), background_loss.alias("background_loss"), (target_loss - background_loss).alias("score")
    )
