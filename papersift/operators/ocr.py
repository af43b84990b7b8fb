"""Operators over the OCR service's reply log.

The log has one row per reply received; a reply delivered twice is logged twice with the same
``reply_id`` and identical content. Latest-row picks use ``max_by`` over a ``(received_at,
reply_id)`` ordering, which copies cannot change, so most operators need no de-duplication
shuffle at all; counts use distinct reply ids. Every per-file or per-job operator is one
aggregation with map-side partial aggregation, which keeps a job polled for the whole period
(a hot key) from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papersift.session import cut_lineage

# Options the extraction stage sends with every request: Markdown output, extra spaces removed.
CURRENT_OPTIONS = '{"conversion_formats": {"md": true}, "rm_spaces": true}'
# Job states that end polling.
FINAL_STATES = ("completed", "error")
# Stop polling a job after this many seconds without a final state.
DEFAULT_DEADLINE_SECONDS = 600


def job_key(replies: DataFrame) -> Column:
    """The job a reply is about: ``pdf_id`` of a submit body, else the logged ``job_id``."""
    return F.when(F.col("kind") == "submit", F.get_json_object("body", "$.pdf_id")).otherwise(F.col("job_id"))


def status_of(replies: DataFrame) -> Column:
    return F.when(F.col("kind") == "status", F.get_json_object("body", "$.status"))


def _latest(value: Column, cond: Column) -> Column:
    return F.max_by(value, F.when(cond, F.struct("received_at", "reply_id")))


def file_outcomes(replies: DataFrame, options: str = CURRENT_OPTIONS, key: str = "file_id") -> DataFrame:
    """One row per file with any reply, with everything the outcome rules need.

    Columns: ``file_id, has_submit, last_job`` (job of the latest submit, NULL without
    ``pdf_id``), ``failed_jobs`` (jobs with a status ``error``), ``markdown`` and ``md_job`` (body
    and job of the latest download), ``finished`` (a download exists for a job submitted with
    ``options``). The sets hold job ids of one file, so they are as small as its reruns.
    """
    is_submit = F.col("kind") == "submit"
    is_download = F.col("kind") == "download"
    job = job_key(replies)
    r = replies.select(
        F.col(key).alias("file_id"), "kind", "received_at", "reply_id", "body", "options", job.alias("job"),
        status_of(replies).alias("status"),
    )
    agg = r.groupBy("file_id").agg(
        F.bool_or(is_submit).alias("has_submit"),
        _latest(F.col("job"), is_submit).alias("last_job"),
        F.collect_set(F.when(F.col("status") == "error", F.col("job"))).alias("failed_jobs"),
        _latest(F.struct(F.col("body").alias("markdown"), F.col("job").alias("md_job")), is_download).alias("dl"),
        F.collect_set(F.when(is_submit & (F.col("options") == options), F.col("job"))).alias("current_jobs"),
        F.collect_set(F.when(is_download, F.col("job"))).alias("downloaded_jobs"),
    )
    return agg.select(
        F.col("file_id").alias(key),
        "has_submit",
        "last_job",
        "failed_jobs",
        F.col("dl.markdown").alias("markdown"),
        F.col("dl.md_job").alias("md_job"),
        F.arrays_overlap("current_jobs", "downloaded_jobs").alias("finished"),
    )


def _failure_reason(outcomes: DataFrame) -> Column:
    return (
        F.when(F.col("last_job").isNull(), F.lit("no_job_id"))
        .when(F.array_contains("failed_jobs", F.col("last_job")), F.lit("job_error"))
        .otherwise(F.lit("unfinished"))
    )


def ocr_to_markdown(replies: DataFrame, key: str = "file_id") -> DataFrame:
    """``file_id, job_id, markdown, error`` for each file with a submit.

    The latest download of the file gives its Markdown. Without one the latest submit decides:
    no ``pdf_id`` is ``no_job_id``, a status ``error`` for its job is ``job_error``, else
    ``unfinished``.
    """
    out = file_outcomes(replies, key=key).filter("has_submit")
    has_md = F.col("markdown").isNotNull()
    return out.select(
        key,
        F.when(has_md, F.col("md_job")).otherwise(F.col("last_job")).alias("job_id"),
        F.col("markdown"),
        F.when(has_md, F.lit(None).cast("string")).otherwise(_failure_reason(out)).alias("error"),
    )


def converted_files(replies: DataFrame) -> DataFrame:
    """``file_id, converted``: whether ``ocr_to_markdown`` gives the file Markdown.

    That is exactly a file with a submit and a download reply (bodies are never NULL), so only
    ``file_id`` and ``kind`` are read: audits need not scan the Markdown bodies.
    """
    kind = F.col("kind")
    return replies.groupBy("file_id").agg(
        (F.bool_or(kind == "submit") & F.bool_or(kind == "download")).alias("converted")
    )


def resume_ocr_queue(relevant: DataFrame, replies: DataFrame, options: str = CURRENT_OPTIONS) -> DataFrame:
    """Relevant files that still need a request: ``file_id, pdf_path, reason``.

    A file is finished when a download exists for a job submitted with the current ``options``;
    the others are ``never_sent`` or judged on their latest submit as in ``ocr_to_markdown``.
    """
    out = file_outcomes(replies, options)
    joined = relevant.select("file_id", "pdf_path").join(out, "file_id", "left")
    pending = joined.filter(~F.coalesce(F.col("finished"), F.lit(False)))
    reason = F.when(~F.coalesce(F.col("has_submit"), F.lit(False)), F.lit("never_sent")).otherwise(
        _failure_reason(pending)
    )
    return pending.select("file_id", "pdf_path", reason.alias("reason"))


def job_replies(replies: DataFrame) -> DataFrame:
    """Replies with their job and status, each distinct reply once (``job, status`` added)."""
    return (
        replies.select(
            "reply_id", "file_id", "kind", "received_at", job_key(replies).alias("job"),
            status_of(replies).alias("status"),
        )
        .filter(F.col("job").isNotNull())
    )


def ocr_job_latency(replies: DataFrame) -> DataFrame:
    """``job_id, file_id, seconds, polls`` for each job with a submit and a ``completed`` status.

    The body-free job projection is checkpointed, so the log (with its Markdown bodies) is read
    once although the plan uses the projection twice.
    """
    r = cut_lineage(job_replies(replies))
    per_job = r.groupBy("job").agg(
        F.min(F.when(F.col("kind") == "submit", F.col("received_at"))).alias("submit_at"),
        F.min(F.when(F.col("status") == "completed", F.col("received_at"))).alias("done_at"),
        F.max_by("file_id", F.col("kind") == "submit").alias("file_id"),
    ).filter(F.col("submit_at").isNotNull() & F.col("done_at").isNotNull())
    # Polls up to completion: distinct status replies no later than it. The per-job table has one
    # row per finished job; AQE broadcasts it when small and splits a hot job otherwise.
    polls = (
        r.filter(F.col("kind") == "status")
        .select("job", "reply_id", "received_at")
        .join(per_job.select("job", "done_at"), "job")
        .filter(F.col("received_at") <= F.col("done_at"))
        .groupBy("job")
        .agg(F.count_distinct("reply_id").alias("polls"))
    )
    seconds = (F.unix_micros(F.col("done_at")) - F.unix_micros(F.col("submit_at"))) / F.lit(1_000_000.0)
    return per_job.join(polls, "job", "left").select(
        F.col("job").alias("job_id"),
        "file_id",
        seconds.alias("seconds"),
        F.coalesce(F.col("polls"), F.lit(0)).cast("bigint").alias("polls"),
    )


def stuck_ocr_jobs(replies: DataFrame, deadline_seconds: int = DEFAULT_DEADLINE_SECONDS) -> DataFrame:
    """Jobs with no final status whose replies span more than the deadline.

    ``job_id, file_id, polls, first_at, last_at``.
    """
    r = job_replies(replies)
    per_job = r.groupBy("job").agg(
        F.coalesce(F.bool_or(F.col("status").isin(*FINAL_STATES)), F.lit(False)).alias("final"),
        F.count_distinct(F.when(F.col("kind") == "status", F.col("reply_id"))).alias("polls"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.max_by("file_id", F.col("kind") == "submit").alias("file_id"),
    )
    span = F.unix_micros(F.col("last_at")) - F.unix_micros(F.col("first_at"))
    return per_job.filter(~F.col("final") & (span > F.lit(deadline_seconds * 1_000_000))).select(
        F.col("job").alias("job_id"), "file_id", "polls", "first_at", "last_at"
    )


def job_status(replies: DataFrame) -> DataFrame:
    """Current state of every job: ``job_id, file_id, submitted_at, polls, last_status, finished, downloaded, last_at``."""
    r = job_replies(replies)
    per_job = r.groupBy("job").agg(
        F.max_by("file_id", F.col("kind") == "submit").alias("file_id"),
        F.min(F.when(F.col("kind") == "submit", F.col("received_at"))).alias("submitted_at"),
        F.count_distinct(F.when(F.col("kind") == "status", F.col("reply_id"))).alias("polls"),
        _latest(F.col("status"), F.col("kind") == "status").alias("last_status"),
        F.coalesce(F.bool_or(F.col("status").isin(*FINAL_STATES)), F.lit(False)).alias("finished"),
        F.bool_or(F.col("kind") == "download").alias("downloaded"),
        F.max("received_at").alias("last_at"),
    )
    return per_job.select(F.col("job").alias("job_id"), "file_id", "submitted_at", "polls", "last_status",
                          "finished", "downloaded", "last_at")


# Reference SQL (DuckDB, tables as views under their names) for the operators above. Each states
# the same rules over the raw reply log; a reply's job is the submit body's pdf_id or the logged
# job_id, and copies of a reply (equal reply_id) are removed first.
_JOB_REPLIES_SQL = """
    replies AS (SELECT DISTINCT ON (reply_id) * FROM ocr_replies ORDER BY reply_id),
    jobbed AS (
        SELECT *,
            CASE WHEN kind = 'submit'
                 THEN CASE WHEN json_valid(body) THEN json_extract_string(body, '$.pdf_id') END
                 ELSE job_id END AS job,
            CASE WHEN kind = 'status' AND json_valid(body) THEN json_extract_string(body, '$.status') END AS status
        FROM replies
    )"""

OCR_TO_MARKDOWN_SQL = (
    "WITH" + _JOB_REPLIES_SQL + """,
    per_file AS (
        SELECT file_id,
            bool_or(kind = 'submit') AS has_submit,
            arg_max(body, (received_at, reply_id)) FILTER (WHERE kind = 'download') AS markdown,
            arg_max(job, (received_at, reply_id)) FILTER (WHERE kind = 'download') AS md_job,
            arg_max(job, (received_at, reply_id)) FILTER (WHERE kind = 'submit') AS last_job
        FROM jobbed GROUP BY file_id
    ),
    failed AS (SELECT DISTINCT file_id, job FROM jobbed WHERE status = 'error')
    SELECT p.file_id,
        CASE WHEN p.markdown IS NOT NULL THEN p.md_job ELSE p.last_job END AS job_id,
        p.markdown,
        CASE WHEN p.markdown IS NOT NULL THEN NULL
             WHEN p.last_job IS NULL THEN 'no_job_id'
             WHEN EXISTS (SELECT 1 FROM failed f WHERE f.file_id = p.file_id AND f.job = p.last_job) THEN 'job_error'
             ELSE 'unfinished' END AS error
    FROM per_file p WHERE p.has_submit
"""
)

OCR_JOB_LATENCY_SQL = (
    "WITH" + _JOB_REPLIES_SQL + """,
    per_job AS (
        SELECT job,
            min(received_at) FILTER (WHERE kind = 'submit') AS submit_at,
            min(received_at) FILTER (WHERE status = 'completed') AS done_at,
            arg_max(file_id, kind = 'submit') AS file_id
        FROM jobbed WHERE job IS NOT NULL GROUP BY job
    )
    SELECT p.job AS job_id, p.file_id,
        (epoch_us(p.done_at) - epoch_us(p.submit_at)) / 1000000.0 AS seconds,
        (SELECT count(*) FROM jobbed j WHERE j.job = p.job AND j.kind = 'status' AND j.received_at <= p.done_at) AS polls
    FROM per_job p WHERE p.submit_at IS NOT NULL AND p.done_at IS NOT NULL
"""
)

STUCK_OCR_JOBS_SQL = (
    "WITH" + _JOB_REPLIES_SQL + """
    SELECT job AS job_id, arg_max(file_id, kind = 'submit') AS file_id,
        count(*) FILTER (WHERE kind = 'status') AS polls,
        min(received_at) AS first_at, max(received_at) AS last_at
    FROM jobbed WHERE job IS NOT NULL GROUP BY job
    HAVING NOT coalesce(bool_or(status IN ('completed', 'error')), false)
       AND epoch_us(max(received_at)) - epoch_us(min(received_at)) > """
    + str(DEFAULT_DEADLINE_SECONDS)
    + """ * 1000000
"""
)

JOB_STATUS_SQL = (
    "WITH" + _JOB_REPLIES_SQL + """
    SELECT job AS job_id, arg_max(file_id, kind = 'submit') AS file_id,
        min(received_at) FILTER (WHERE kind = 'submit') AS submitted_at,
        count(*) FILTER (WHERE kind = 'status') AS polls,
        arg_max(status, (received_at, reply_id)) FILTER (WHERE kind = 'status') AS last_status,
        coalesce(bool_or(status IN ('completed', 'error')), false) AS finished,
        bool_or(kind = 'download') AS downloaded,
        max(received_at) AS last_at
    FROM jobbed WHERE job IS NOT NULL GROUP BY job
"""
)
