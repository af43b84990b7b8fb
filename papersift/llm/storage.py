"""Helpers shared by the text operators: intermediate tables and reading text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.session import scratch_path, ship_package


def materialise(df: DataFrame, purpose: str, release: bool = False, **options: int) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can reach: a lost executor costs no
    repeated encoding, and a result that depends on task order is fixed once it is written. With
    ``release`` the JVM is asked to collect garbage, upon which Spark deletes the shuffle files of
    finished steps; otherwise they stay on disk for as long as the driver has memory to spare.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.options(**options).parquet(path)
    if release:
        spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    Right after a write Spark may still hold on to it; after one more action its files do go.
    """
    spark.sparkContext._jvm.System.gc()


class Scratch:
    """Large tables of one job, each of which can go as soon as all that is made from it is written."""

    def __init__(self):
        self.paths: dict[str, tuple[SparkSession, str]] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """As ``materialise`` with ``release``; the table can be deleted by its name."""
        spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
        df.write.parquet(path)
        self.paths[name] = spark, path
        spark.sparkContext._jvm.System.gc()
        return spark.read.schema(df.schema).parquet(path)

    def delete(self, name: str) -> None:
        spark, path = self.paths.pop(name)
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """``doc_id, text`` (UTF-8 bytes) plus ``more``; every other column of ``docs`` is left unread."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"), *more)


def carried_columns(docs: DataFrame, text_col: str = "text") -> list[Column]:
    """All columns of ``docs`` but the text, as one struct ``row``, so that none clashes with a result's."""
    return [F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row")]
