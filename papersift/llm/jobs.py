"""Jobs over a folder of raw tables: each applies one text operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.llm import exact_topk, language_id, lm_scoring, packing, periodic_runs, quality, sharding, simhash, spelling, streaming_bpe, suffix_dedup, token_counts, toxicity
from papersift.llm.vocabularies import tokenizer_file
from papersift.sources.tables import read_table

TOXIC_FROM = 0.3


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, root), shingle=4, radius=4)


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document looks like those labelled good than like the whole corpus."""
    good = read_table(spark, root, "labels").where("quality = 1")
    return lm_scoring.cross_entropy_difference(documents(spark, root), good)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, line and token measures of every document, and whether it is good enough to keep."""
    return quality.quality(documents(spark, root), tokenizer_file("piece_bpe_32k.model"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SentenceModel:
    return toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, with the sentences that make it so."""
    docs = documents(spark, root)
    scores = toxicity.score_documents(docs, toxicity_model(docs, read_table(spark, root, "labels")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences"
    )


def bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = streaming_bpe.round_trip(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return exact_topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return token_counts.section_tokens(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur again anywhere."""
    return suffix_dedup.remove_repeats(documents(spark, root)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """One of 16 shards and a slot in it for every document; the id and the shard count decide."""
    placed = sharding.assign_shards(documents(spark, root), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of those whose language is known."""
    docs = documents(spark, root)
    # A row without an id can't be dealt to either side, and counts as held out.
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    found = language_id.identify_languages(docs, language_id.train(docs, ~apart))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each document, its most repetitive one, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    # Of two runs with the same number of periods, the first one stays; whole numbers keep the comparison exact.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("top", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"top.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The usual form of every word that all texts have at least twice, and how many words are one character away."""
    return spelling.spelling_variants(docs, min_chars=7, min_count=2, ratio=10)
