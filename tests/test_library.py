"""The file library: later crawls, stopped runs, and files as written."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from papersift.jobs import corpus
from papersift.sources.tables import crawl_listing, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_a_later_crawl_only_adds(spark, root):
    rows = {r.file_id: r for r in corpus.add_crawl(spark, root, size=9).collect()}
    listing = crawl_listing(spark, root)
    early = {r.file_id for r in listing.filter(F.col("modification_time") < F.lit(corpus.SECOND_CRAWL).cast("timestamp")).collect()}
    valid = {r.source_path for r in corpus.collate_corpus(spark, root).where("copied").collect()}
    assert set(rows) == {r.file_id for r in listing.collect() if r.path in valid}
    assert {i for i, r in rows.items() if not r.added} == early & set(rows)
    start = 1
    for added in (False, True):
        part = sorted((r for r in rows.values() if r.added == added), key=lambda r: r.dest_name.encode())
        assert [r.subset_id for r in part] == [start + i // 9 for i in range(len(part))]
        start += -(-len(part) // 9)
    assert len({r.dest_name for r in rows.values()}) == len(rows)
