"""Removal of every byte that lies in a long string found more than once in the corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papersift.llm.storage import Scratch, carried_columns, materialise, text_rows
from papersift.llm.suffix_order import suffix_order

GRAM = 32
BYTES_AT_ONCE = 1_000_000
TEXTS_AT_ONCE = 1000
CROWD = 500
ODD = 0x9E3779B97F4A7C15
U = np.uint64
CELLS = "cell long, doc long, at int, most int, split int, body binary"
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from each position on, by doubling."""
    h, factor, width = (data.astype(U) + U(1)) * U(0xD6E8FEB86659FD93), ODD, 1
    while width < GRAM:
        h = h[:-width] * U(factor) + h[width:]
        factor, width = factor * factor & 0xFFFFFFFFFFFFFFFF, 2 * width
    h ^= h >> U(32)
    h *= U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(29))


def sliding_least(h: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on."""
    least, done = h, 1
    while 2 * done <= width:
        least, done = np.minimum(least[:-done], least[done:]), 2 * done
    return np.minimum(least[: len(least) - (width - done)], least[width - done :]) if done < width else least


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """What ties equal ``length``-byte windows together: (text, anchor, context, at, first, last).

    The anchor of a window is its 32-byte gram with the least hash, the first on a tie, so equal
    windows have equal anchors in equal places. Windows from ``first`` to ``last`` share the anchor
    at ``at``; ``context`` hashes all bytes they cover, and where the anchor lies in them.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    grams = gram_hashes(data)
    least = sliding_least(grams, length - GRAM + 1)
    ends = np.cumsum(sizes)
    inside = np.zeros(len(data) + 1, np.int32)
    whole = sizes >= length
    np.add.at(inside, (ends - sizes)[whole], 1)
    np.add.at(inside, (ends - length + 1)[whole], -1)
    inside = np.cumsum(inside)[: len(least)] > 0
    cut = np.flatnonzero((least[1:] != least[:-1]) | (inside[1:] != inside[:-1])) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut - 1, [len(least) - 1]])
    first, last = first[inside[first]], last[inside[last]]
    # A document's end may meet the next one's start without a change of hash.
    text = np.searchsorted(ends, first, "right")
    found = []
    while len(first):
        at, seeking = first.copy(), np.arange(len(first))
        while len(seeking := seeking[grams[at[seeking]] != least[first[seeking]]]):
            at[seeking] += 1
        upto = np.minimum(last, at)  # later windows of the run begin behind this anchor and have the next one
        found.append((text, first, upto, at))
        more = upto < last
        text, first, last = text[more], upto[more] + 1, last[more]
    text, first, last, at = (np.concatenate(c) for c in zip(*found)) if found else [np.empty(0, np.int64)] * 4
    context = (at - first).astype(U) * U(ODD) + (last - first).astype(U)
    stop = last + length - GRAM
    for step in range(0, 2 * length, GRAM):
        context = (context ^ (context >> U(31))) * U(ODD) + grams[np.minimum(first + step, stop)]
    start = (ends - sizes)[text]
    return text, grams[at].view(np.int64), context.view(np.int64), at - start, first - start, last - start


def shares(length: int) -> list[tuple[int, int]]:
    """Ranges of how many bytes a window has before its anchor, small at both ends.

    Windows of one range share at least the fewest bytes before and the fewest behind the anchor,
    so these bytes can be part of a key. A passage in many different surroundings can still bring
    all of them under one key; ``uncrowded`` then narrows the range.
    """
    top = length - GRAM
    low = [(2**k - 1, min(2 ** (k + 1) - 2, top // 2)) for k in range(top.bit_length()) if 2**k - 1 <= top // 2]
    low[-2:] = [(low[-2][0], low[-1][1])] if len(low) > 1 and low[-1][1] - low[-1][0] < low[-2][1] - low[-2][0] else low[-2:]
    high = [(top - b, top - a) for a, b in reversed(low)]
    return [*low, *((max(a, top // 2 + 1), b) for a, b in high if b > top // 2)]


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            keys, sizes = batch.column(0).to_numpy(), np.cumsum([len(t) for t in texts])
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BYTES_AT_ONCE, "right")))
                text, anchor, context, *places = anchors(texts[at:to], length)
                arrays = [pa.array(anchor), pa.array(context), pa.array(keys[at:to][text])]
                arrays += [pa.array(p.astype(np.int32)) for p in places]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "context", "doc", "at", "first", "last"])
                at = to

    return run


def _neighbours(length: int):
    """For each window run in doubt, its bytes around the anchor: one row per range of ``shares``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        ranges, top = shares(length), length - GRAM
        names = ["cell", "doc", "at", "most", "split", "body"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                for r in runs:
                    at, behind = r["at"], r["at"] + GRAM
                    for k, (a, b) in enumerate(ranges):
                        few, most = max(a, at - r["last"]), min(b, at - r["first"])
                        if few > most:
                            continue
                        key = xxhash.xxh64_intdigest(text[at - a : behind + top - b], k) ^ (r["anchor"] & 0xFFFFFFFFFFFFFFFF)
                        body = text[at - most : at - a] + text[behind + top - b : behind + top - few]
                        rows.append((key - (1 << 64) if key >> 63 else key, doc, at, most, (most - a) | (b - a) << 16, body))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return run


def _narrower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of ``_neighbours`` again, once per quarter of its range that it has windows in.

    What the windows of a quarter have in common moves from the body into the key.
    """
    import xxhash

    for batch in batches:
        rows = []
        for cell, doc, at, most, split, body in zip(*(c.to_pylist() for c in batch.columns)):
            high, top = split & 0xFFFF, split >> 16
            left, right = body[:high], body[high:]
            low, step = top - len(right), top // 4 + 1
            for a in range(0, top + 1, step):
                b = min(a + step - 1, top)
                few, many = max(a, low), min(b, high)
                if few > many:
                    continue
                common = a.to_bytes(4, "little") + left[high - a :] + right[: top - b]
                key = xxhash.xxh64_intdigest(common, cell & 0xFFFFFFFFFFFFFFFF)
                inner = left[high - many : high - a] + right[top - b : top - few]
                rows.append((key - (1 << 64) if key >> 63 else key, doc, at, most - high + many, (many - a) | (b - a) << 16, inner))
        columns = zip(*rows) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, batch.schema)], batch.schema.names)


def uncrowded(around: DataFrame) -> DataFrame:
    """``around`` with no more than ``CROWD`` different bodies in any cell.

    Crowded cells are dealt anew by narrower ranges. At a single place the key is the whole window
    and the body is empty, so that all rows of a cell are equal.
    """
    done, rows = [], around
    while True:
        many = rows.where("split > 65535").groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD)
        many = materialise(many.select("cell"), "large_cells")
        if many.isEmpty():
            break
        bodies = rows.join(many, "cell").select("cell", "split", "body").distinct()
        crowded = bodies.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD)
        crowded = materialise(crowded.select("cell"), "crowded_cells")
        if crowded.isEmpty():
            break
        done.append(rows.join(crowded, "cell", "left_anti"))
        rows = materialise(rows.join(crowded, "cell").select(around.columns).mapInArrow(_narrower, CELLS), "narrower", True)
    return reduce(DataFrame.unionByName, [*done, rows])


def repeated_windows(bodies: list[tuple[int, bytes, int]]) -> list[list[tuple[int, int]]]:
    """For each (split, body, times) of one cell, the ranges of its windows that occur elsewhere too.

    All that the bodies' windows have in common stands between their two parts as one symbol. The
    suffixes of all bodies together are sorted; windows that are equal then begin neighbouring
    suffixes. A body that occurs several times repeats in all its windows.
    """
    text: list[int] = []
    owner: dict[int, tuple[int, int]] = {}
    width = (bodies[0][0] >> 16) + 1
    for b, (split, body, _) in enumerate(bodies):
        left = split & 0xFFFF
        for w in range(len(body) + 2 - width):
            owner[len(text) + w] = (b, w)
        text += [*(c + 2 for c in body[:left]), 1, *(c + 2 for c in body[left:]), 0]
    again: dict[int, set[int]] = defaultdict(set)
    for b, (_, body, times) in enumerate(bodies):
        if times > 1:
            again[b].update(range(len(body) + 2 - width))
    if len(bodies) > 1:
        starts = [s for s in suffix_order(text) if s in owner]
        for s, t in zip(starts, starts[1:]):
            if text[s : s + width] == text[t : t + width]:
                for b, w in (owner[s], owner[t]):
                    again[b].add(w)
    out = []
    for b in range(len(bodies)):
        runs = groupby(enumerate(sorted(again[b])), key=lambda p: p[1] - p[0])
        out.append([(r[0][1], r[-1][1]) for r in (list(g) for _, g in runs)])
    return out


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by cell; a cell may go on in the next batch."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found: list[tuple] = []

    def packed() -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 5
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["cell", "split", "body", "low", "high"])

    for cell, members in groupby(rows, key=lambda r: r[0]):
        bodies = [m[1:] for m in members]
        if len(bodies) > 1 or bodies[0][2] > 1:
            for (split, body, _), runs in zip(bodies, repeated_windows(bodies)):
                found += [(cell, split, body, low, high) for low, high in runs]
        if len(found) >= 10_000:
            yield packed()
            found.clear()
    yield packed()


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc, start, end``: byte ranges of ``docs(doc, text)`` covered by repeated ``length``-byte strings.

    ``doc`` may repeat only for equal texts. Ranges can overlap.
    """
    tables = Scratch()
    runs = tables.write(docs.mapInArrow(_anchors(length), "anchor long, context long, doc long, at int, first int, last int"), "anchors")
    one = F.first(F.struct("doc", "at", "first", "last"))
    contexts = tables.write(runs.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("times"), one.alias("run")), "contexts")
    copied = contexts.where("times > 1").select("anchor", "context")
    whole = materialise(runs.join(copied, ["anchor", "context"]).select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("end")), "copied", True)
    tables.delete("anchors")
    # Equal anchors in different surroundings: some of their windows may still be equal.
    shared = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    doubtful = contexts.join(shared, "anchor").select("run.doc", F.struct("anchor", "run.at", "run.first", "run.last").alias("run"))
    asked = doubtful.groupBy("doc").agg(F.collect_list("run").alias("runs"))
    texts = docs.join(asked, "doc").select("doc", "text", "runs")
    surroundings = materialise(texts.mapInArrow(_neighbours(length), CELLS), "surroundings", True)
    tables.delete("contexts")
    around = uncrowded(surroundings)
    bodies = around.groupBy("cell", "split", "body").agg(F.count(F.lit(1)).alias("times"))
    sorted_cells = bodies.select("cell", "split", "body", "times").repartition("cell").sortWithinPartitions("cell")
    judged = materialise(sorted_cells.mapInArrow(_judge, "cell long, split int, body binary, low int, high int"), "judged", True)
    start = F.col("at") - F.col("most")
    partly = around.join(judged, ["cell", "split", "body"]).select(
        "doc", (start + F.col("low")).alias("start"), (start + F.col("high") + length).alias("end")
    )
    return whole.unionByName(partly)


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, len(whole), TEXTS_AT_ONCE)):
        kept, removed = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            text, runs = text or b"", merged(spans)
            edges = [0, *(x for run in runs for x in run), len(text)]
            rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            # Rows that are carried along become documents again, without the rest of split characters.
            kept.append(rest.decode("utf-8", "ignore").encode() if "row" in batch.schema.names and runs else rest)
            removed.append([{"start": a, "end": b} for a, b in runs])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        keep = [c for c in batch.schema.names if c not in ("text", "spans")]
        arrays = [*map(batch.column, keep), pa.array([len(t.as_py() or b"") for t in batch.column("text")], pa.int64())]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array(kept, pa.binary()), pa.array(removed, kind)], [*keep, "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """``doc_id, n_bytes, kept, removed``: every whole text without its repeated bytes.

    A byte goes if any ``length``-byte string covering it also starts anywhere else, in the same
    document or another; all copies go, and strings are judged on the input. ``kept`` holds the
    remaining bytes (a cut can fall within a character) and ``removed`` the ranges taken out. A null
    text is empty; repeated rows are copies of each other, so texts of ``length`` bytes and more
    lose everything. With ``carry`` the other columns of ``docs`` come along in a struct ``row``, and
    ``kept`` lacks the rest of characters that a cut has split.

    Windows are found equal in two steps. Those whose whole surroundings are copied are settled by
    counting hashes. For the rest, whose anchor recurs in other surroundings, the bytes around it
    are fetched and sorted as suffixes, in cells of bounded size that hold only windows with much in
    common.
    """
    others = carried_columns(docs, text_col) if carry else []
    rows = text_rows(docs, id_col, text_col, F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc"), *others)
    spans = repeated_spans(rows.select("doc", "text"), length)
    by_doc = materialise(spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans", True)
    schema = T.StructType(
        [f for f in rows.schema.fields if f.name in ("doc_id", "row")]
        + [T.StructField("n_bytes", T.LongType()), T.StructField("kept", T.BinaryType()), T.StructField("removed", SPANS)]
    )
    return rows.join(by_doc, "doc", "left").drop("doc").mapInArrow(_cut, schema)
