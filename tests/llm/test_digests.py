"""Digests over a whole table against the tokenizers library and a count of all 200-byte strings."""

import hashlib
import os
from collections import Counter
from zlib import crc32

import pytest

from papersift.llm import jobs


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r["doc_id"]: r["text"] or "" for r in jobs.documents(spark, root).collect()}


def test_token_digests(spark, root, texts, vocabularies):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(vocabularies, "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    want = {}
    for doc, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want[doc] = (len(ids), sha(" ".join(map(str, ids)).encode()), sha(library.decode(ids, skip_special_tokens=False).encode()))
    assert {r["doc_id"]: tuple(r)[1:] for r in jobs.bpe_digests(spark, root).collect()} == want


def test_removed_bytes(spark, root, texts):
    data = {doc: text.encode() for doc, text in texts.items()}
    starts = lambda d: range(len(d) - 199)
    seen = Counter(hash(d[i : i + 200]) for d in data.values() for i in starts(d))
    want = {}
    for doc, d in data.items():
        gone = bytearray(len(d))
        for i in starts(d):
            if seen[hash(d[i : i + 200])] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        want[doc] = (len(d), sum(gone), spans, sha(bytes(c for c, g in zip(d, gone) if not g)))
    assert {r["doc_id"]: tuple(r)[1:] for r in jobs.unrepeated_texts(spark, root).collect()} == want
    assert any(n for _, n, _, _ in want.values())


def test_toxicity_is_marked_on_held_out_rows(spark, root, texts):
    rows = jobs.toxicity_scores(spark, root).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)
