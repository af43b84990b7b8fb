"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by bit-sliced comparison."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.llm.components import connected_components
from papersift.llm.storage import materialise, text_rows

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
LANES = 64
PAIRS_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of ``text``: a bit is set when more than half of the shingle hashes have it set."""
    import xxhash

    words = WORD.findall((text or b"").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], SEED) for i, j in zip(starts[:n].tolist(), last.tolist())])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 15):
        ones += np.unpackbits(table[i : i + (1 << 15)], axis=1).sum(0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every whole text as a signed 64-bit number; 0 without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def _masks(radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` bits agree on at least one.

    The 64 bits are cut into radius + 2 blocks. At most ``radius`` of them can differ, so two agree.
    """
    cuts = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union of the sets that ``a`` and ``b`` belong to; ``label`` points at each set's least member."""
    while len(a):
        ra, rb = label[a], label[b]
        apart = ra != rb
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while not np.array_equal(up := label[label], label):
            label[:] = up


def within_radius(rows: np.ndarray, words: np.ndarray, bits: np.ndarray, planes: np.ndarray, radius: int):
    """Lanes of ``words`` within ``radius`` bits of ``rows``: (row, word, lanes) for pairs with any.

    ``planes[b, w]`` holds bit b of the 64 fingerprints of word w side by side, so one XOR compares
    a fingerprint with 64 others. Differing bits are summed by carry-save adders into three counter
    planes and one overflow plane; a pair is dropped as soon as all its lanes exceed the radius.
    """
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    one, two, four, over = (np.zeros(len(rows), np.uint64) for _ in range(4))
    for b in range(0, 64, 2):
        x, y = (planes[k][words] ^ (-((bits[rows] >> np.uint64(k)) & np.uint64(1)).astype(np.int64)).view(np.uint64) for k in (b, b + 1))
        part = one ^ x
        carry = (one & x) | (part & y)
        one = part ^ y
        over |= four & two & carry
        four ^= two & carry
        two ^= carry
        if b % 8 == 6:
            above, same = over.copy(), full
            for plane, bit in ((four, radius >> 2 & 1), (two, radius >> 1 & 1), (one, radius & 1)):
                if not bit:
                    above |= same & plane
                same = same & (plane if bit else ~plane)
            live = above != full
            if live.mean() < 0.7 or b == 62:
                rows, words, one, two, four, over, above = (v[live] for v in (rows, words, one, two, four, over, above))
            if not len(rows):
                break
    return rows, words, ~above if len(rows) else over


def link_cells(cell: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join all fingerprints of one cell within ``radius`` bits of each other.

    ``cell`` is sorted. Each connected set gets one link fewer than it has members, not all pairs.
    """
    n = len(bits)
    first = np.searchsorted(cell, cell)
    padded = np.zeros(-(-n // LANES) * LANES, np.uint64)
    padded[:n] = bits
    planes = np.stack([np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), bitorder="little").view(np.uint64) for b in range(64)])
    label = np.arange(n)
    rows = np.flatnonzero(first < label)
    wide = rows // LANES - first[rows] // LANES + 1
    done = np.concatenate([[0], np.cumsum(wide)])
    at = 0
    while at < len(rows):
        to = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, "right")) - 1)
        r, w = rows[at:to], wide[at:to]
        row = np.repeat(r, w)
        word = np.repeat(first[r] // LANES, w) + np.arange(len(row)) - np.repeat(done[at:to] - done[at], w)
        row, word, lanes = within_radius(row, word, bits, planes, radius)
        for i in range(0, len(row), 1 << 15):
            k, lane = np.nonzero(np.unpackbits(lanes[i : i + (1 << 15), None].view(np.uint8), axis=1, bitorder="little"))
            a, b = row[i + k], word[i + k] * LANES + lane
            real = (b < a) & (b >= first[a])
            _join(label, a[real], b[real])
        at = to
    linked = np.flatnonzero(label != np.arange(n))
    return bits[linked], bits[label[linked]]


def _link(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(cell: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            a, b = link_cells(cell, bits, radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
            if sum(len(c) for c, _ in held) >= ROWS_AT_ONCE:
                cell, bits = map(np.concatenate, zip(*held))
                whole = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
                if whole:
                    yield links(cell[:whole], bits[:whole])
                held = [(cell[whole:], bits[whole:])]
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    return run


def near_links(distinct: DataFrame, radius: int, cell_rows: int = 2048) -> DataFrame:
    """Links ``a, b`` that join all pairs of ``distinct.bits`` within ``radius`` bits (at most 7).

    Fingerprints that agree on one of the block masks meet in a bucket. A bucket of more than
    ``cell_rows`` is dealt into parts, and each two parts meet in a cell of their own, so one dense
    neighbourhood is compared by many tasks, each of bounded size, and no link is lost.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must be between 0 and 7")
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(signed(m)))) for i, m in enumerate(_masks(radius))))
    members = distinct.select("bits", F.explode(keys).alias("bucket"))
    large = members.groupBy("bucket").count().where(F.col("count") > cell_rows)
    parts = F.ceil(F.col("count") / cell_rows).cast("int")
    own = F.pmod(F.xxhash64(F.lit("part"), "bits"), parts).cast("int")
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda t: t != own)
    cells = F.transform(others, lambda t: F.xxhash64("bucket", F.least(t, own), F.greatest(t, own)))
    dealt = members.join(large, "bucket", "left").select(
        "bits", F.explode(F.when(F.col("count").isNull(), F.array("bucket")).otherwise(cells)).alias("cell")
    )
    sorted_cells = dealt.select("cell", "bits").repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(_link(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is
    the smallest id reachable over links, the document's own included. Equal fingerprints are
    compared once, whatever their number. A null or empty text has fingerprint zero and links like
    any other; repeated rows are kept; rows with a null id stay, with the component of the others.
    """
    prints = materialise(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = materialise(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    rooted = materialise(rooted, "roots")
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = materialise(rooted.join(smallest, "root").select("bits", "component_id"), "components")
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
