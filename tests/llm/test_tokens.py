"""BPE round trips, token counts per section, packing and shards."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from papersift.llm.packing import pack_documents
from papersift.llm.sharding import assign_shards, jump_hash
from papersift.llm.streaming_bpe import round_trip, transducer
from papersift.llm.token_counts import attribute, section_tokens
from papersift.llm.vocabularies import read_bytes
from tests.llm.conftest import ODD_ROWS

TEXTS = [t or "" for _, t, _ in ODD_ROWS]


def by_text(rows, key):
    return sorted(map(key, rows), key=repr)


def test_round_trip_equals_the_library(odd_docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    ids = [library.encode(t, add_special_tokens=False).ids for t in TEXTS]
    want = [(i, library.decode(i, skip_special_tokens=False)) for i in ids]
    assert by_text(round_trip(odd_docs, path).collect(), lambda r: (r.ids, r.decoded)) == by_text(want, lambda p: p)
    assert round_trip(no_docs, path).collect() == []


def test_stream_and_part_by_part_decoding(vocabularies):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        rules = transducer(read_bytes(os.path.join(vocabularies, name)))
        word = "abracadabrainternationalisation" * 80
        symbols = [*word[:-1], word[-1] + rules.word_end]
        ids = list(rules.stream(iter(symbols)))
        assert ids == [rules.vocab[t] for t in rules.merge(symbols.copy())]
        decoder = rules.decoder()
        parts = "".join(decoder.feed(ids[i : i + 3]) for i in range(0, len(ids), 3)) + decoder.feed([], final=True)
        assert parts == rules.decoder().feed(ids, final=True)


def test_tokens_across_sections_go_where_most_bytes_lie():
    assert attribute(np.array([2, 6, 8]), np.array([0, 4])).tolist() == [2, 1]  # bytes 2-6 are split evenly: the earlier one
    assert attribute(np.array([2, 7, 8]), np.array([0, 4])).tolist() == [1, 2]
    assert attribute(np.array([9]), np.array([0, 2, 7])).tolist() == [0, 1, 0]


def test_section_counts_add_up(odd_docs, no_docs, vocabularies):
    library = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    rows = section_tokens(odd_docs, os.path.join(vocabularies, "byte_bpe_50k.tiktoken")).collect()
    tokens, size = defaultdict(int), defaultdict(int)
    for r in rows:
        tokens[r.doc_id] += r.n_tokens
        size[r.doc_id] += r.length
    want = defaultdict(int)
    for i, t, _ in ODD_ROWS:
        want[i] += len(library.encode(t or "", add_special_tokens=False).ids)
    assert tokens == want
    assert size[5] == 2 * len(TEXTS[4].encode())
    assert section_tokens(no_docs, os.path.join(vocabularies, "byte_bpe_50k.tiktoken")).collect() == []


def test_packing_is_gapless_and_loses_no_token(odd_docs, no_docs, vocabularies):
    library = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    path, size = os.path.join(vocabularies, "byte_bpe_50k.tiktoken"), 2048
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    tokens = check_packing(docs, pack_documents(docs, path, size, group_pieces=4).collect(), library, size)[1]
    sequences, _ = check_packing(docs, pack_documents(docs, path, size).collect(), library, size)
    assert sequences == -(-tokens // size)  # no fewer would do
    assert pack_documents(odd_docs, path).where("doc_id = 5").count() % 2 == 0  # repeated rows are packed each for itself
    assert pack_documents(no_docs, path).collect() == []


def check_packing(docs, rows, library, size):
    """Number of sequences and of tokens, after comparing every piece with the library's ids."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in [(r.doc_id, r.text) for r in docs.collect()]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids) and all(r.length == size for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences), sum(r.length for r in rows)


def test_growing_moves_keys_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    for n in (1, 2, 7, 16):
        old, new = jump_hash(keys, n), jump_hash(keys, n + 1)
        moved = old != new
        assert (new[moved] == n).all()
        assert abs(moved.mean() - 1 / (n + 1)) < 0.02
        assert np.bincount(old, minlength=n).min() > 0.8 * len(keys) / n


def test_shard_slots_are_gapless(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = [(len(t.encode()) + 1, zlib.crc32(t.encode())) for t in TEXTS]
    assert sorted((r["size"], r.text_crc32) for r in rows) == sorted(want)
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert assign_shards(no_docs, 3).collect() == []
