"""Spelling variants: against comparison of all pairs, with odd rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from papersift.llm.spelling import deal_words, near_pairs, near_words, spelling_variants


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def invented(draw, letters, n, least=4, most=9):
    return sorted({"".join(draw.choices(letters, k=draw.randint(least, most))) for _ in range(n)})


@pytest.mark.parametrize("letters", ["a", "ab", "abcé", "abcdefghijklmnopqrstuvwxyzßÿ"])
def test_pairs_equal_comparison_of_all(letters):
    draw = random.Random(letters)
    for n in (1, 2, 40, 200):
        words = invented(draw, letters, n)
        length = np.array(list(map(len, words)))
        asked, half = np.repeat(np.arange(len(words)), 2), length // 2
        a, b = (np.stack(v, 1).ravel() for v in ((0 * half, half), (half, length)))
        found = sorted(zip(*(v.tolist() for v in near_pairs(words, asked, a, b))))
        assert found == [(i, j) for i, w in enumerate(words) for j, v in enumerate(words) if len(v) >= len(w) and w != v and near(w, v)]


def test_crowded_cells_are_split_without_loss(spark, monkeypatch):
    words = invented(random.Random(7), "abc", 900, 7, 9)
    table = spark.createDataFrame([(w, 2 + i % 50) for i, w in enumerate(words)], "word string, n long").repartition(3)
    counts = dict(table.collect())
    plain = {w: [(-counts[v], v) for v in words if v != w and near(v, w)] for w in words}
    expected = {w: (len(found), *min(found)) for w, found in plain.items() if found}
    dealt = deal_words(table, cell_words=4)
    assert dealt.where("b - a > 1").groupBy("cell").count().where("count > 4").isEmpty() and not dealt.where("b - a = 1").isEmpty()
    monkeypatch.setattr("papersift.llm.spelling.deal_words", lambda words: deal_words(words, cell_words=4))
    rows = near_words(table, task_rows=700).collect()
    assert {r.word: (r.n_near, -r.form_n, r.form) for r in rows} == expected


def test_forms_and_roots(spark, odd_docs, no_docs):
    # Made-up misspellings, each rarer than the last.
    words = ["straight"] * 2000 + ["straigt"] * 150 + ["sstraigt"] * 10 + ["Straighx"] * 2 + ["unrelated"] * 3 + ["onlyonce", "short", "short"]
    random.Random(8).shuffle(words)
    docs = spark.createDataFrame([(i, " ".join(words[i::40]) + ".") for i in range(40)], "doc_id long, text string")
    rows = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert rows == {
        "straight": (None, "straight", 2000, 2, None),
        "straigt": ("straight", "straight", 150, 2, 2000),
        "sstraigt": ("straigt", "straight", 10, 1, 150),
        "straighx": ("straight", "straight", 2, 1, 2000),
        "unrelated": (None, "unrelated", 3, 0, None),
    }
    odd = {r.word: r.n for r in spelling_variants(odd_docs).collect()}
    counted = Counter(w for _, text, _ in odd_docs.select("doc_id", "text", "lang").collect() for w in re.findall("[A-Za-zÀ-ÿ]{7,}", text or ""))
    assert odd == {w: n for w, n in counted.items() if n > 1}
    assert spelling_variants(no_docs).collect() == []
