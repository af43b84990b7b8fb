"""Screening: count pages, keep 3 to 499, extract text and attach the language verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.functions.paths import clean_path, is_listable_name, is_pdf_name, is_pdf_name_any_case, last_segment
from papersift.operators.assemble import with_local_path
from papersift.operators.pdf import COUNT, HAS_TEXT, TEXT, PageReader, decode_pdfs, has_text_flag, pages_to_text
from papersift.session import cut_lineage
from papersift.sources.files import list_tree, read_back

# Page range of documents worth screening, both ends inclusive.
MIN_PAGES = 3
MAX_PAGES = 499

SCREENED_COLUMNS = ["pdf_path", "page_count", "is_relevant", "ocr_text", "error"]


def screening_candidates(files: DataFrame) -> DataFrame:
    """Files a PDF file source lists in a screening run: ``.pdf`` names, not hidden, not empty."""
    named = with_local_path(files)
    return named.filter(
        is_pdf_name(F.col("file_name")) & is_listable_name(F.col("file_name")) & (F.col("length") > 0)
    ).drop("clean", "file_name", "folder")


def decoded_candidates(files: DataFrame, lo: int = MIN_PAGES, hi: int = MAX_PAGES, reader: PageReader | None = None) -> DataFrame:
    """Every candidate with ``page_count``, ``ocr_text`` and ``error``; text is read only in range."""
    cands = screening_candidates(files).select("file_id", "path", "content")
    decoded = decode_pdfs(cands, TEXT, page_range=(lo, hi), reader=reader)
    return decoded.select(
        "file_id",
        F.col("path").alias("pdf_path"),
        "page_count",
        pages_to_text(F.col("page_texts"), F.col("error")).alias("ocr_text"),
        "error",
    )


def screened_listing(files: DataFrame, verdicts: DataFrame, lo: int = MIN_PAGES, hi: int = MAX_PAGES) -> DataFrame:
    """``file_id, pdf_path, page_count, is_relevant`` of the rows of ``screen_files``; no text is read."""
    counted = decode_pdfs(screening_candidates(files).select("file_id", F.col("path").alias("pdf_path"), "content"), COUNT)
    in_range = counted.filter(F.col("page_count").between(lo, hi))
    return in_range.join(verdicts.select("file_id", "is_relevant"), "file_id", "left").select(
        "file_id", "pdf_path", "page_count", "is_relevant"
    )


def screen_files(
    files: DataFrame, verdicts: DataFrame, lo: int = MIN_PAGES, hi: int = MAX_PAGES, reader: PageReader | None = None
) -> DataFrame:
    """Screened rows with their ``file_id``: in-range candidates, verdict attached, rejects kept.

    ``verdicts`` has ``file_id, is_relevant`` (one row per judged file). The join is planned by
    AQE: a broadcast when the verdict table is small at run time, a shuffle join otherwise.
    """
    decoded = decoded_candidates(files, lo, hi, reader).filter(F.col("page_count").between(lo, hi))
    judged = verdicts.select("file_id", "is_relevant")
    return decoded.join(judged, "file_id", "left").select("file_id", *SCREENED_COLUMNS)


def screen_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``rel_path, length, page_count, has_text`` of every PDF-named file at any depth below ``folder``.

    The paths are dealt out evenly before any file is opened, so one very full subfolder is read by
    many tasks. Unreadable files stay, with 0 pages and no text.
    """
    listed = list_tree(spark, folder)
    names = listed.filter(is_pdf_name_any_case(last_segment(F.col("dest_name")))).select("dest_name")
    spread = names.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "dest_name")
    contents = read_back(spread, folder).withColumn("length", F.octet_length("content").cast("bigint"))
    decoded = decode_pdfs(contents, HAS_TEXT)
    return decoded.select(
        F.col("dest_name").alias("rel_path"), "length", "page_count", has_text_flag(F.col("page_texts")).alias("has_text")
    )


# A document of more pages than this is worth a point of its score.
SHORT_PAGES = 5


def score_files(files: DataFrame, verdicts: DataFrame, lo: int = MIN_PAGES, hi: int = MAX_PAGES) -> DataFrame:
    """A score of 0 to 4 per screened file, to choose what to convert first.

    One point each for embedded text, more than five pages, a true language verdict, and being the
    first file of its name by path. The first of each name is joined back by ``file_id``, so a name
    that very many files share is combined before the shuffle and never meets in one task.
    """
    cands = screening_candidates(files).select("file_id", F.col("path").alias("pdf_path"), "content")
    decoded = decode_pdfs(cands, HAS_TEXT).filter(F.col("page_count").between(lo, hi))
    rows = cut_lineage(decoded.select("file_id", "pdf_path", "page_count", has_text_flag(F.col("page_texts")).alias("has_text")))
    first = rows.groupBy(last_segment(clean_path(F.col("pdf_path"))).alias("name")).agg(
        F.min(F.struct("pdf_path", "file_id")).alias("first")
    )
    joined = rows.join(first.select("first.file_id", F.lit(1).alias("name_point")), "file_id", "left").join(
        verdicts.select("file_id", "is_relevant"), "file_id", "left"
    )
    points = joined.select(
        "file_id",
        F.col("has_text").cast("int").alias("text_point"),
        (F.col("page_count") > SHORT_PAGES).cast("int").alias("pages_point"),
        F.coalesce("is_relevant", F.lit(False)).cast("int").alias("language_point"),
        F.coalesce("name_point", F.lit(0)).alias("name_point"),
    )
    return points.withColumn("score", F.expr("text_point + pages_point + language_point + name_point"))
