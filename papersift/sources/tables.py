"""Readers for the raw tables of a corpus folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CRAWL_FILES = "crawl_files"
OCR_REPLIES = "ocr_replies"
VERDICT_REPLIES = "verdict_replies"
MARKUP_FILES = "markup_files"
REVIEW_LABELS = "review_labels"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path`` as it is now, or an empty one if nothing was written there yet."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def crawl_listing(spark: SparkSession, root: str) -> DataFrame:
    """The scraped file listing without the file bytes."""
    return read_table(spark, root, CRAWL_FILES).select("file_id", "path", "modification_time", "length")
