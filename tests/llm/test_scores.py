"""Document scores: quality rules, toxicity, likeness to a target corpus; and vector search."""

import os
import random
from collections import Counter

import numpy as np

from papersift.llm.exact_topk import top_k
from papersift.llm.lm_scoring import cross_entropy_difference
from papersift.llm.quality import quality
from papersift.llm.toxicity import score_documents, train
from tests.llm.conftest import ODD_ROWS

WORDS = "the quick river bends under old stone bridges while people walk home from market with bread and fresh fish".split()


def sentences(draw, n):
    return ". ".join(" ".join(draw.choices(WORDS, k=12)) for _ in range(n))


def plain_counts(text):
    words = (text or "").split()
    lines = [line for line in (text or "").split("\n") if line.split()]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark, odd_docs, no_docs, vocabularies):
    draw, path = random.Random(4), os.path.join(vocabularies, "piece_bpe_32k.model")
    good = [(100 + i, sentences(draw, draw.randint(3, 30)), "en") for i in range(80)]
    scrambled = [(200, " ".join("".join(draw.choices("bcdfghjkqxz0123456789", k=9)) for _ in range(200)), "en")]
    repeated = [(201, "\n".join(["again and again the very same line of text comes"] * 9), "en")]
    plain_odd = [r for r in ODD_ROWS if " " not in (r[1] or "")]  # str.split would cut at that space
    docs = spark.createDataFrame(good + scrambled + repeated + plain_odd, "doc_id long, text string, lang string")
    rows = quality(docs, path).collect()
    counts = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert sorted(map(counts, rows)) == sorted(plain_counts(t) for _, t, _ in good + scrambled + repeated + plain_odd)
    kept = {r.doc_id: r.kept for r in rows}
    assert all(kept[i] for i, _, _ in good)
    assert not kept[200] and not kept[201] and not kept[2]
    assert {r.doc_id: r.base_failed for r in rows}[201] and not {r.doc_id: r.base_failed for r in rows}[200]
    assert quality(odd_docs, path).count() == len(ODD_ROWS)
    assert quality(no_docs, path).collect() == []


def test_quality_keeps_long_texts_and_drops_monotonous_ones(spark, vocabularies):
    draw = random.Random(5)
    texts = [sentences(draw, draw.randint(3, 30)) for _ in range(80)]
    texts += [sentences(draw, 4000), ". ".join(" ".join(draw.choices(WORDS[:4], k=12)) for _ in range(30))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in quality(docs, os.path.join(vocabularies, "piece_bpe_32k.model")).collect()}
    assert all(rows[i].kept for i in range(81))
    assert not rows[81].base_failed and not rows[81].kept


def test_toxicity_learns_sentences_from_document_labels(spark, odd_docs):
    draw = random.Random(6)
    rows, toxic = [], {}
    for i in range(600):  # "grobnik" is a made-up insult
        toxic[i] = draw.random() < 0.3
        parts = sentences(draw, 8).split(". ")
        if toxic[i]:
            parts[draw.randrange(8)] += " you " + draw.choice(["grobnik", "grobniks"])
        rows.append((i, ". ".join(parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in toxic.items() if i < 400] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = train(docs, labels)
    scored = {r.doc_id: r for r in score_documents(docs, model).where("doc_id >= 400").collect()}
    assert np.mean([(r.score >= 0.3) == toxic[i] for i, r in scored.items()]) > 0.97
    text = dict(rows)
    found = [text[i][s.start : s.end] for i, r in scored.items() if toxic[i] for s in r.sentences]
    assert np.mean(["grobnik" in s for s in found]) > 0.97
    odd = score_documents(odd_docs, model).collect()
    assert len(odd) == len(ODD_ROWS) and all(0 <= r.score <= 1 for r in odd)
    untrained = train(docs, labels.limit(0))
    assert {r.score for r in score_documents(odd_docs, untrained).collect()} == {0.0}


def test_texts_like_the_target_score_lower(spark, odd_docs, no_docs):
    draw = random.Random(8)
    half = len(WORDS) // 2
    rows = [(i, " ".join(draw.choices(WORDS[:half] if i % 2 else WORDS[half:], k=50))) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None), (901, " ")], "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(None,)], "doc_id long")
    scores = {r.doc_id: r for r in cross_entropy_difference(docs, target).collect()}
    held_out = [i for i in range(100, 200)]
    assert max(scores[i].score for i in held_out if i % 2) < min(scores[i].score for i in held_out if i % 2 == 0)
    assert scores[900].score is None and scores[901].n_words == 0
    assert cross_entropy_difference(odd_docs, target.limit(0)).count() == len(ODD_ROWS)
    assert cross_entropy_difference(no_docs, target).collect() == []


def test_losses_equal_plain_counts(spark):
    draw = random.Random(12)
    texts = {i: " ".join(f"w{int(draw.paretovariate(0.5)) % 5000}" for _ in range(draw.randint(1, 60))) for i in range(120)}
    rows = [*texts.items(), (0, texts[0]), (0, texts[0])]
    near = [t for i, t in rows if i < 40]

    def model(some):
        pairs = Counter(p for t in some for p in zip([None, *t.split()], t.split()))
        words, before = Counter(), Counter()
        for (b, w), n in pairs.items():
            words[w] += n
            before[b] += n
        size = len({w for t in texts.values() for w in t.split()})
        alone = lambda w: (words[w] + 0.1) / (sum(words.values()) + 0.1 * size)
        return lambda t: -np.mean([np.log2((pairs[b, w] + 5 * alone(w)) / (before[b] + 5)) for b, w in zip([None, *t.split()], t.split())])

    close, whole = model(near), model([t for _, t in rows])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = cross_entropy_difference(docs, docs.where("doc_id < 40").select("doc_id")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_words == len(texts[r.doc_id].split())
        assert np.allclose([r.target_loss, r.background_loss], [close(texts[r.doc_id]), whole(texts[r.doc_id])], atol=1e-5)


def test_word_pairs_take_little_disk(spark, tmp_path):
    draw = random.Random(13)
    texts = [" ".join(f"w{draw.randrange(3000)}" for _ in range(400)) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        assert cross_entropy_difference(docs, docs.where("doc_id < 300").select("doc_id")).count() == len(texts)
    finally:
        spark.sparkContext._jsc.sc().setCheckpointDir(before)
    written = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert 0 < written < 2 * sum(map(len, texts))


def test_top_k_equals_brute_force(spark):
    make = np.random.default_rng(9)
    vectors = make.normal(size=(400, 6)).astype(np.float32)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1001, [float("nan")] * 6), (1002, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = top_k(table, table.where("vec_id % 20 = 0"), k=10, pivots=8, block=64).collect()
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    want = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:10]
        want += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    assert top_k(table.limit(0), table).collect() == []
    few = table.where("vec_id < 4")
    assert top_k(few, few, k=10).count() == 12


def test_top_k_counts_repeated_ids_once(spark):
    make = np.random.default_rng(10)
    vectors = make.normal(size=(200, 6)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += rows[:100] * 12 + [(i, (v * 1.5).tolist()) for i, v in enumerate(vectors[:50])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = spark.createDataFrame(rows[150:160], table.schema)
    whole = [(i, np.floor(np.array(v) * 1024).astype(np.int64)) for i, v in rows]
    want = []
    for q, asked in whole[150:160]:
        best = {}
        for i, v in whole:
            if i != q:
                best[i] = max(best.get(i, -(10**12)), int(v @ asked))
        want += [(q, k + 1, i, s) for k, (i, s) in enumerate(sorted(best.items(), key=lambda p: (-p[1], p[0]))[:10])]
    assert sorted(map(tuple, top_k(table, queries, k=10, pivots=8, block=64).collect())) == want
