"""Reply logs read as streams: OCR job states and file verdicts kept current as replies arrive.

Each stream drops repeated deliveries by ``reply_id`` (state kept per id, no watermark, because
late replies must still count), aggregates per key in update mode, and merges each micro-batch's
updated keys into a versioned Parquet table below the checkpoint root: version ``b`` is version
``b-1`` without the updated keys, plus the updated rows. A retried batch rewrites the same
version from the same predecessor, and the query checkpoint records which input files were
consumed, so a restart counts no reply twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.functions.verdict import parse_verdict
from papersift.operators.language import CLASSIFY_LANGUAGE_SQL
from papersift.operators.ocr import FINAL_STATES, JOB_STATUS_SQL, job_key, status_of
from papersift.session import scratch_path
from papersift.sources.tables import OCR_REPLIES, VERDICT_REPLIES, table_path


def _versions(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            out.append(int(name[1:]))
    return sorted(out)


def _merge_into(folder: str, key: list[str], finish: Callable[[DataFrame], DataFrame]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = finish(batch)
        older = [v for v in _versions(spark, folder) if v < batch_id]
        if older:
            previous = spark.read.parquet(f"{folder}/v{older[-1]}")
            updated = previous.join(updated.select(*key), key, "left_anti").unionByName(updated)
        updated.write.mode("overwrite").parquet(f"{folder}/v{batch_id}")

    return merge


def latest_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest complete version of a merged state table (empty with ``schema`` if none)."""
    versions = _versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/v{versions[-1]}")


def read_stream(spark: SparkSession, source: str) -> DataFrame:
    """``source`` as a file stream; a table stored as one Parquet file streams from its folder.

    File streams list a folder, so a single-file table is read from its parent folder with a
    name filter that admits only that file.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _run(stream: DataFrame, folder: str, key: list[str], finish, checkpoint: str) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(_merge_into(folder, key, finish))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


JOB_STATUS_SCHEMA = (
    "job_id string, file_id bigint, submitted_at timestamp, polls bigint, last_status string, "
    "finished boolean, downloaded boolean, last_at timestamp"
)


def track_job_status(spark: SparkSession, source: str, state: str, checkpoint: str) -> DataFrame:
    """Run the OCR job-state stream over Parquet reply files at ``source`` and return the state."""
    replies = read_stream(spark, source).dropDuplicates(["reply_id"])
    r = replies.select(
        "reply_id", "file_id", "kind", "received_at", job_key(replies).alias("job"),
        status_of(replies).alias("status"),
    ).filter(F.col("job").isNotNull())
    is_status = F.col("kind") == "status"
    per_job = r.groupBy("job").agg(
        F.max_by("file_id", F.col("kind") == "submit").alias("file_id"),
        F.min(F.when(F.col("kind") == "submit", F.col("received_at"))).alias("submitted_at"),
        F.count(F.when(is_status, F.lit(1))).alias("polls"),
        F.max_by("status", F.when(is_status, F.struct("received_at", "reply_id"))).alias("last_status"),
        F.max(F.col("status").isin(*FINAL_STATES)).alias("finished"),
        F.max(F.col("kind") == "download").alias("downloaded"),
        F.max("received_at").alias("last_at"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("job").alias("job_id"), "file_id", "submitted_at", F.col("polls").cast("bigint"), "last_status",
            F.coalesce("finished", F.lit(False)).alias("finished"), "downloaded", "last_at",
        )

    _run(per_job, state, ["job_id"], finish, checkpoint)
    return latest_table(spark, state, JOB_STATUS_SCHEMA)


VERDICT_SCHEMA = "file_id bigint, is_relevant boolean, error string, calls bigint, last_received_at timestamp"


def track_verdicts(spark: SparkSession, source: str, state: str, checkpoint: str) -> DataFrame:
    """Run the verdict stream over Parquet model-call files at ``source`` and return the state."""
    calls = read_stream(spark, source).dropDuplicates(["reply_id"])
    per_file = calls.groupBy("file_id").agg(
        F.max_by(F.struct("reply", "error"), F.struct("attempt", "received_at", "reply_id")).alias("last"),
        F.count(F.lit(1)).alias("calls"),
        F.max("received_at").alias("last_received_at"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        failed = F.col("last.reply").isNull()
        return batch.select(
            "file_id",
            F.when(failed, F.lit(False)).otherwise(parse_verdict(F.col("last.reply"))).alias("is_relevant"),
            F.when(failed, F.col("last.error")).alias("error"),
            F.col("calls").cast("bigint"),
            "last_received_at",
        )

    _run(per_file, state, ["file_id"], finish, checkpoint)
    return latest_table(spark, state, VERDICT_SCHEMA)


# Reference SQL (DuckDB) of the two streams' final state: the same as a batch over the whole log.
OCR_JOB_STATUS_SQL = JOB_STATUS_SQL

VERDICT_STREAM_SQL = (
    "WITH verdicts AS (" + CLASSIFY_LANGUAGE_SQL + """),
    calls AS (SELECT DISTINCT ON (reply_id) * FROM verdict_replies ORDER BY reply_id)
    SELECT v.file_id, v.is_relevant, v.error, count(*) AS calls, max(c.received_at) AS last_received_at
    FROM verdicts v JOIN calls c USING (file_id)
    GROUP BY v.file_id, v.is_relevant, v.error
"""
)


def ocr_job_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every OCR job's current state, computed by streaming the whole reply log once."""
    base = scratch_path(spark, "ocr-job-status")
    return track_job_status(spark, table_path(root, OCR_REPLIES), f"{base}/state", f"{base}/checkpoint")


def verdict_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every file's current verdict, computed by streaming the whole model-call log once."""
    base = scratch_path(spark, "verdicts")
    return track_verdicts(spark, table_path(root, VERDICT_REPLIES), f"{base}/state", f"{base}/checkpoint")
