"""Text documents: reading Markdown files as whole strings and writing one file per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.functions.mmd import normalize_newlines


def read_text_documents(markup: DataFrame) -> DataFrame:
    """``path, text`` with every CRLF and lone CR turned into LF; nothing else changes."""
    return markup.select("path", normalize_newlines(F.col("body")).alias("text"))


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path, text``: each file below ``folder`` as one UTF-8 string, line ends normalised."""
    raw = spark.read.option("wholetext", "true").text(folder)
    return raw.select(
        F.col("_metadata.file_path").alias("path"), normalize_newlines(F.col("value")).alias("text")
    )
