"""The reply streams: a restart from the checkpoint counts no reply twice."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from papersift.operators.language import classify_language, latest_calls
from papersift.operators.ocr import job_status
from papersift.streaming.replies import track_job_status, track_verdicts
from tests.compare import spark_rows


def _split_log(src, folder):
    """Write the log as two files, with some rows of the first repeated in the second."""
    table = pq.read_table(src)
    half = table.num_rows // 2
    os.makedirs(folder)
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    return table.slice(0, half), pa.concat_tables([table.slice(half), table.slice(0, min(20, half))])


@pytest.mark.parametrize("stream", ["jobs", "verdicts"])
def test_restart_counts_each_reply_once(spark, data_root, tmp_dir, stream):
    name = "ocr_replies" if stream == "jobs" else "verdict_replies"
    src = os.path.join(data_root, "sf0.01", f"{name}.parquet")
    folder = os.path.join(tmp_dir, "incoming")
    first, rest = _split_log(src, folder)
    track = track_job_status if stream == "jobs" else track_verdicts
    state, ckpt = os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ckpt")
    track(spark, folder, state, ckpt)
    pq.write_table(rest, os.path.join(folder, "part-1.parquet"))
    got = track(spark, folder, state, ckpt)
    # A third run with no new files changes nothing.
    again = track(spark, folder, state, ckpt)
    whole = spark.read.parquet(src)
    if stream == "jobs":
        want = job_status(whole)
    else:
        last = latest_calls(whole).select("file_id", F.col("calls").alias("calls"), "last_received_at")
        want = classify_language(whole).join(last, "file_id").select(
            "file_id", "is_relevant", "error", "calls", "last_received_at"
        )
    key = got.columns[0]
    assert got.columns == want.columns
    assert sorted(spark_rows(got), key=str) == sorted(spark_rows(want.select(*got.columns)), key=str)
    assert sorted(spark_rows(again), key=str) == sorted(spark_rows(got), key=str)
    assert got.select(key).distinct().count() == got.count()
