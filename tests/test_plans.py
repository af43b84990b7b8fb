"""Plan properties: one decode pass per job, and results independent of the partition count."""

import os

import pytest

from papersift.jobs import corpus, screening


@pytest.mark.parametrize(
    "job", [screening.screened_rows, screening.stage_counts, screening.site_yield]
)
def test_one_decode_pass(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "job", [screening.screen_corpus, screening.site_yield, corpus.assign_unique_names, corpus.split_into_subsets]
)
def test_same_result_on_any_partition_count(spark, data_root, job):
    root = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, job(spark, root).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]
