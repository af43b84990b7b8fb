"""Suffix order and removal of repeated strings against plain versions."""

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from papersift.llm import suffix_dedup
from papersift.llm.suffix_dedup import remove_repeats
from papersift.llm.suffix_order import suffix_order


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_order_is_sorted(text):
    assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plain_removal(texts, length):
    windows = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if windows[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept.append(bytes(b for b, g in zip(t, gone) if not g))
    return kept


def check(spark, texts, length):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = remove_repeats(docs, length).orderBy("doc_id").collect()
    data = [(t or "").encode() for t in texts]
    assert [bytes(r.kept) for r in rows] == plain_removal(data, length)
    for r, t in zip(rows, data):
        assert r.n_bytes == len(t)
        assert sum(s.end - s.start for s in r.removed) == len(t) - len(r.kept)


def test_passages_runs_and_overlaps(spark):
    draw = random.Random(11)
    noise = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    passage, edge = noise(400), noise(199)
    texts = [noise(300) + passage + noise(50), passage[50:350] + noise(90), passage[:230], noise(20) + passage[180:], edge + "x" + noise(40), edge]
    texts += ["a" * 500, "b" * 201, "b" * 199, "ab" * 150 + noise(10), None, "", noise(250), passage + passage]
    check(spark, texts, 200)


def test_many_short_overlapping_repeats(spark):
    draw = random.Random(2)
    parts = ["".join(draw.choices("abc", k=draw.randint(5, 60))) for _ in range(12)]
    check(spark, ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(60)], 40)


def test_a_passage_in_many_surroundings_is_spread(spark, monkeypatch):
    judge = suffix_dedup._judge

    def judge_small_cells(batches):
        batches = list(batches)
        sizes = Counter(cell for batch in batches for cell in batch.column(0).to_pylist())
        assert max(sizes.values(), default=0) <= 500
        yield from judge(batches)

    monkeypatch.setattr(suffix_dedup, "_judge", judge_small_cells)
    draw = random.Random(3)
    noise = lambda n: "".join(draw.choices("abcdefgh", k=n))
    passage = noise(350)
    check(spark, [noise(150) + passage[draw.randrange(3) :] + noise(150) for _ in range(700)], 200)


def test_odd_rows(odd_docs, no_docs):
    rows = remove_repeats(odd_docs, carry=True).collect()
    assert len(rows) == odd_docs.count()
    assert all(not r.kept for r in rows if r.row.doc_id == 5)  # the repeated row is a copy
    assert remove_repeats(no_docs).collect() == []
