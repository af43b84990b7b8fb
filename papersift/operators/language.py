"""Language verdicts: the model-call log, an offline stopword screen and a learned screen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papersift.functions.prompt import PROMPT_CHARS
from papersift.functions.verdict import VERDICT_OF_REPLY_SQL, parse_verdict

TARGET_LANGUAGE = "id"


def _call_order() -> Column:
    return F.struct("attempt", "received_at", "reply_id")


def latest_calls(calls: DataFrame) -> DataFrame:
    """Per file: its latest call (greatest attempt, then received_at, then reply_id) and call count."""
    return calls.groupBy("file_id").agg(
        F.max_by(F.struct("reply_id", "reply", "error", "received_at"), _call_order()).alias("last"),
        F.count_distinct("reply_id").alias("calls"),
        F.max("received_at").alias("last_received_at"),
    )


def classify_language(calls: DataFrame) -> DataFrame:
    """``file_id, is_relevant, error`` from each file's latest model call.

    A reply gives ``parse_verdict`` of it; a failed call (NULL reply) gives false and keeps the
    call's error so the file can be retried rather than taken as the wrong language.
    """
    last = latest_calls(calls)
    failed = F.col("last.reply").isNull()
    return last.select(
        "file_id",
        F.when(failed, F.lit(False)).otherwise(parse_verdict(F.col("last.reply"))).alias("is_relevant"),
        F.when(failed, F.col("last.error")).alias("error"),
    )


def verdict_retry_queue(calls: DataFrame) -> DataFrame:
    """``file_id, attempts, last_error`` for files whose latest call failed."""
    last = latest_calls(calls)
    return last.filter(F.col("last.reply").isNull()).select(
        "file_id", F.col("calls").alias("attempts"), F.col("last.error").alias("last_error")
    )


def verdict_label_agreement(verdicts: DataFrame, reviews: DataFrame) -> DataFrame:
    """``model_verdict, label, n``: reviews grouped by the model's verdict and the reviewer's label."""
    return (
        reviews.select("file_id", F.col("suitable").alias("label"))
        .join(verdicts.select("file_id", F.col("is_relevant").alias("model_verdict")), "file_id")
        .groupBy("model_verdict", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def letter_tokens(text: Column, n: int | None = PROMPT_CHARS) -> Column:
    """Lower-cased maximal runs of Unicode letters in the first ``n`` characters (None: in all)."""
    head = F.lower(F.coalesce(text if n is None else F.substring(text, 1, n), F.lit("")))
    return F.filter(F.split(head, r"[^\p{L}]+"), lambda t: t != "")


def stopword_shares(docs: DataFrame, stopwords: DataFrame, key: str = "file_id", text: str = "text",
                    n: int | None = PROMPT_CHARS) -> DataFrame:
    """Per document: ``tokens`` and one ``share_<lang>`` column per language of ``stopwords``.

    ``stopwords`` has ``word, lang``, a small fixed list; a word may belong to several languages.
    Words are counted within each row, so only counts are shuffled, to add up rows with one key.
    """
    words: dict[str, list[str]] = {}
    for row in stopwords.distinct().orderBy("lang", "word").collect():
        words.setdefault(row["lang"], []).append(row["word"])
    hits = lambda own: F.size(F.filter("_words", lambda word: word.isin(own)))
    per_row = docs.select(key, letter_tokens(F.col(text), n).alias("_words")).select(
        key,
        F.size("_words").alias("_n"),
        *[hits(own).alias(f"_n_{lang}") for lang, own in words.items()],
    )
    counts = per_row.groupBy(key).agg(
        F.sum("_n").alias("tokens"), *[F.sum(f"_n_{lang}").alias(f"_n_{lang}") for lang in words]
    )
    shares = [
        F.when(F.col("tokens") > 0, F.col(f"_n_{lang}") / F.col("tokens")).otherwise(F.lit(0.0)).alias(f"share_{lang}")
        for lang in words
    ]
    return counts.select(key, "tokens", *shares)


def stopword_language_screen(docs: DataFrame, stopwords: DataFrame, target: str = TARGET_LANGUAGE,
                             key: str = "file_id", text: str = "text", n: int = PROMPT_CHARS) -> DataFrame:
    """``<key>, share_target, verdict``: the target language's stopword share must lead and be above 0."""
    shares = stopword_shares(docs, stopwords, key, text, n)
    others = [c for c in shares.columns if c.startswith("share_") and c != f"share_{target}"]
    tgt = F.col(f"share_{target}")
    leads = F.lit(True)
    for c in others:
        leads = leads & (tgt > F.col(c))
    return shares.select(key, tgt.alias("share_target"), (leads & (tgt > 0)).alias("verdict"))


# Reference SQL (DuckDB) of the log operators above: copies of a call are removed, then each
# file's latest call (greatest attempt, received_at, reply_id) decides.
_LATEST_CALLS_SQL = """
    calls AS (SELECT DISTINCT ON (reply_id) * FROM verdict_replies ORDER BY reply_id),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY attempt DESC, received_at DESC, reply_id DESC) AS pos,
            count(*) OVER (PARTITION BY file_id) AS calls_made
        FROM calls
    ),
    latest AS (SELECT * FROM ranked WHERE pos = 1)"""

CLASSIFY_LANGUAGE_SQL = (
    "WITH" + _LATEST_CALLS_SQL + """
    SELECT file_id,
        CASE WHEN reply IS NULL THEN false ELSE """ + VERDICT_OF_REPLY_SQL + """ END AS is_relevant,
        CASE WHEN reply IS NULL THEN error END AS error
    FROM latest
"""
)

VERDICT_RETRY_QUEUE_SQL = (
    "WITH" + _LATEST_CALLS_SQL + """
    SELECT file_id, calls_made AS attempts, error AS last_error FROM latest WHERE reply IS NULL
"""
)

VERDICT_LABEL_AGREEMENT_SQL = (
    "WITH verdicts AS (" + CLASSIFY_LANGUAGE_SQL + """)
    SELECT v.is_relevant AS model_verdict, r.suitable AS label, count(*) AS n
    FROM review_labels r JOIN verdicts v USING (file_id)
    GROUP BY ALL
"""
)
