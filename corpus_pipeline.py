"""From raw documents to packed training sequences: filter, de-duplicate, cut repeats, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.llm import jobs, packing, quality, simhash, suffix_dedup, toxicity
from papersift.llm.storage import materialise
from papersift.llm.vocabularies import tokenizer_file
from papersift.sources.tables import read_table


def _documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows that carry them."""
    return rows.select("row.*", F.col("text").cast("string").alias("text")).select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those with a null or empty text do not."""
    return _documents(quality.quality(docs, tokenizer_file("piece_bpe_32k.model"), carry=True).where("kept"), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; null and empty texts are, and stay."""
    model = jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return _documents(toxicity.score_documents(docs, model, carry=True).where(F.col("score") < jobs.TOXIC_FROM), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, and of repeated rows the first.

    ``docs`` is a written table: a row's file and place in it tell it from rows that are equal to it,
    so groups are settled on ids alone. Texts without words are near-duplicates of each other.
    """
    place = F.struct("doc_id", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    groups = simhash.near_duplicates(docs.select(place.alias("place"), "text"), id_col="place", shingle=4, radius=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id.file").alias("file"), F.col("doc_id.at").alias("at"))
    placed = docs.select(F.struct("*").alias("row"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    return placed.join(first, ["file", "at"], "left_semi").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long repeated strings; a character that a cut has split goes as well.

    All rows stay, with a null text as an empty one.
    """
    cut = suffix_dedup.remove_repeats(docs, carry=True).select("row.*", F.col("kept").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*(F.col(f"`{c}`") for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every remaining document in a training sequence; an empty text has one piece."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each is written before the next one reads it."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
