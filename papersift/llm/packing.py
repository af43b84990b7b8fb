"""Best-fit packing of tokenised documents into sequences of a fixed length, in local and merged rounds."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.llm.storage import materialise, text_rows
from papersift.llm.vocabularies import ByteVocabulary

TEXTS_AT_ONCE = 500
FIELDS = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every length, and the fill of every bin, by best-fit decreasing.

    Each length, longest first, goes to the fullest bin that still has room. Bins are kept by the
    room they have left, and one bit per room says whether there is such a bin, so a length costs
    the same however many bins are open.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    room_bits, fills = 0, []
    for i, need in zip(order.tolist(), lengths[order].tolist()):
        fitting = room_bits >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                room_bits &= ~(1 << room)
        else:
            b, room = len(fills), size
            fills.append(0)
        bins[i], offsets[i] = b, fills[b]
        fills[b] += need
        if room > need:
            open_bins[room - need].append(b)
            room_bits |= 1 << (room - need)
    return bins, offsets, np.array(fills, np.int64)


def _packed(table: pa.Table, size: int, enough: int, first_id: int) -> pa.Table:
    """``table`` with the sequence and offset of each piece; null where the bin is filled below ``enough``."""
    bins, offsets, fills = best_fit(table.column("length").to_numpy(), size)
    waits = fills[bins] < enough if len(bins) else np.zeros(0, bool)
    out = table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
    return out.append_column("sequence_id", pa.array(first_id + bins, mask=waits)).append_column(
        "offset", pa.array(offsets, mask=waits)
    )


def _cut(doc_ids: pa.Array, all_ids: list[list[int]], size: int) -> pa.Table:
    """One row per piece. Only documents longer than ``size`` are cut; their first piece takes the remainder."""
    rows: list[tuple[int, int, int, int, int]] = []
    for i, ids in enumerate(all_ids):
        data = np.array(ids, "<u4")
        first = len(data) % size or size
        starts = [0, *range(first, len(data), size)] if len(data) > size else [0]
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(data)])):
            rows.append((i, k, a, b - a, zlib.crc32(data[a:b].tobytes())))
    i, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows)) if rows else [np.empty(0, np.int64)] * 5
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return pa.table([doc_ids.take(pa.array(i)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))], names)


def _merge(size: int, enough: int, level: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        return _packed(table, size, enough, level << 56 | key[0].as_py() << 32)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    nearly_full: float = 0.998,
    group_pieces: int = 65536,
    rounds: int = 2,
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of a document lies.

    A document is its token ids plus ``end_id``. Every task first packs the pieces it has encoded
    by best fit and emits the bins that are nearly full. The contents of the others go up a tree:
    they meet in groups of about ``group_pieces`` pieces, are packed again, and so on for
    ``rounds`` merges, the last of which emits every bin. Texts never cross a shuffle and no group
    grows with the input. A null text is empty and still gives one piece, its ``end_id``; repeated
    rows are packed each for itself.
    """
    vocabulary = ByteVocabulary.load(tokenizer)
    enough = int(size * nearly_full)
    rows = text_rows(docs, id_col, text_col)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {FIELDS}"

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, first_id, held = vocabulary.encoder(), TaskContext.get().partitionId() << 32, []
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, len(whole), TEXTS_AT_ONCE)):
            held.append(_cut(batch.column(0), [[*encode(t.as_py() or b""), end_id] for t in batch.column(1)], size))
            if sum(map(len, held)) >= group_pieces:
                packed = _packed(pa.concat_tables(held), size, enough, first_id)
                first_id, held = first_id + sum(map(len, held)), []
                yield from packed.to_batches()
        if held:
            yield from _packed(pa.concat_tables(held), size, enough, first_id).to_batches()

    done = materialise(rows.mapInArrow(local, schema), "packed")
    packed = done.where("sequence_id IS NOT NULL")
    for level in range(1, rounds + 1):
        waiting = done.where("sequence_id IS NULL").drop("sequence_id", "offset")
        groups = max(1, -(-waiting.count() // group_pieces))
        fill = enough if level < rounds else 0
        group = F.pmod(F.xxhash64(F.lit(level), "doc_id", "piece"), F.lit(groups))
        done = materialise(waiting.withColumn("_group", group).groupBy("_group").applyInArrow(_merge(size, fill, level), schema), "packed")
        packed = packed.unionByName(done.where("sequence_id IS NOT NULL"))
    return packed
