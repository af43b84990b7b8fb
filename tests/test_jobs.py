"""Jobs over whole tables against plain Python over the results of simpler jobs."""

import re
from collections import Counter
from urllib.parse import unquote

import pytest

from papersift.jobs import cleaning, corpus, screening


@pytest.fixture(scope="module")
def pages(spark, sf001):
    return {r["file_id"]: r["page_count"] for r in corpus.pdf_page_count(spark, sf001).collect()}


def test_page_range_keeps_3_to_499(spark, sf001, pages):
    got = dict(corpus.filter_page_range(spark, sf001).collect())
    assert got == {f: n for f, n in pages.items() if 2 < n < 500} and 0 < len(got) < len(pages)


def test_page_quantiles(spark, sf001, pages):
    counts = sorted(n for n in pages.values() if n > 0)
    for q, value in corpus.page_count_quantiles(spark, sf001).collect():
        # The smallest value that at least a share q of all values does not exceed.
        assert value == next(v for i, v in enumerate(counts, 1) if i >= q * len(counts))


def test_approximate_paths_are_close(spark, sf001):
    exact = len({unquote(re.sub("^file:", "", r["path"])) for r in corpus.crawl_listing(spark, sf001).collect()})
    assert abs(corpus.approx_distinct_paths(spark, sf001).first()["estimate"] - exact) <= 0.02 * exact


def test_relevant_rows(spark, sf001):
    rows = screening.screened_rows(spark, sf001).collect()
    got = screening.filter_relevant(spark, sf001).collect()
    assert sorted(r["pdf_path"] for r in got) == sorted(r["pdf_path"] for r in rows if r["is_relevant"])


def test_subset_words_add_up(spark, sf001, pages):
    copied = {r["source_path"] for r in corpus.collate_corpus(spark, sf001).collect() if r["dest_name"] is not None}
    ids = {r["path"]: r["file_id"] for r in corpus.crawl_listing(spark, sf001).collect()}
    texts = {r["file_id"]: r["text"] or "" for r in corpus.pdf_extract_text(spark, sf001).collect()}
    got = corpus.subset_token_estimate(spark, sf001, size=20).collect()
    assert sum(r["files"] for r in got) == len(copied) and max(r["files"] for r in got) == 20
    assert sum(r["readable_files"] for r in got) == sum(pages[ids[p]] > 0 for p in copied)
    assert sum(r["words"] for r in got) == sum(len(texts[ids[p]].split()) for p in copied)


def test_written_texts_read_back(spark, sf001):
    docs = cleaning.cleaned_mmd(spark, sf001).collect()
    back = cleaning.write_text_documents(spark, sf001).collect()
    assert len({r["name"] for r in back}) == len(back) and all(r["name"].endswith(".txt") for r in back)
    assert Counter(r["text"] for r in back) == Counter(r["text"] for r in docs)
