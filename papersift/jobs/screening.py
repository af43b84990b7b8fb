"""Jobs over the screened table: screening itself, its audits and its CSV hand-over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.functions.paths import clean_path, is_pdf_name_any_case, last_segment, path_segment
from papersift.functions.prompt import DEFAULT_LANGUAGE, PROMPT_CHARS, language_prompt, prompt_chars
from papersift.operators import pdf
from papersift.operators.language import classify_language
from papersift.operators.ocr import converted_files
from papersift.plans.extract import filter_relevant as keep_relevant
from papersift.plans.screen import MAX_PAGES, MIN_PAGES, SCREENED_COLUMNS, decoded_candidates, score_files, screen_files, screened_listing
from papersift.session import scratch_path, written
from papersift.sources import csv as csv_io
from papersift.sources.tables import CRAWL_FILES, OCR_REPLIES, VERDICT_REPLIES, read_table

CSV_COLUMNS = ["pdf_path", "page_count", "is_relevant", "ocr_text"]


def verdicts(spark: SparkSession, root: str) -> DataFrame:
    return classify_language(read_table(spark, root, VERDICT_REPLIES))


def screened_files(spark: SparkSession, root: str) -> DataFrame:
    """Screened rows with ``file_id`` kept for joins with the reply logs."""
    return screen_files(read_table(spark, root, CRAWL_FILES), verdicts(spark, root))


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """Screened rows with ``file_id`` but without their text, which is then never read."""
    return screened_listing(read_table(spark, root, CRAWL_FILES), verdicts(spark, root))


def _screened_at(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Screened rows of the given paths; no other file is decoded."""
    files = read_table(spark, root, CRAWL_FILES).filter(F.col("path").isin(paths))
    return screen_files(files, verdicts(spark, root)).select(*SCREENED_COLUMNS)


def _first_screened(spark: SparkSession, root: str, n: int) -> DataFrame:
    first = listed_files(spark, root).orderBy("pdf_path").limit(n).select("pdf_path").collect()
    return _screened_at(spark, root, [r["pdf_path"] for r in first])


def screened_rows(spark: SparkSession, root: str) -> DataFrame:
    """In-range candidates with text, verdict and error; rejects included."""
    return screened_files(spark, root).select(*SCREENED_COLUMNS)


def screen_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the screened table, rejects included, to a fresh folder and return it read back."""
    return written(screened_rows(spark, root), "screened")


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Points of each screened file for text, length, language and a first name, and their sum."""
    return score_files(read_table(spark, root, CRAWL_FILES), verdicts(spark, root))


def relevance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Screened rows per non-NULL verdict, largest first."""
    s = listed_files(spark, root).filter(F.col("is_relevant").isNotNull())
    return s.groupBy("is_relevant").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"))


def count_distinct_paths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``pdf_path`` values, a missing path counting as one more value."""
    s = listed_files(spark, root)
    return s.agg(
        (F.count_distinct("pdf_path") + F.max(F.col("pdf_path").isNull().cast("int"))).cast("bigint").alias("n")
    ).select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def distinct_paths(spark: SparkSession, root: str) -> DataFrame:
    """The distinct ``pdf_path`` values."""
    return listed_files(spark, root).select("pdf_path").distinct()


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each screened column with its SQL type and non-NULL count, in one aggregation."""
    s = screened_rows(spark, root)
    counts = s.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn{i}") for i, c in enumerate(s.columns)])
    entries = ", ".join(
        f"{i + 1}, '{name}', '{dtype}', _nn{i}" for i, (name, dtype) in enumerate(s.dtypes)
    )
    stacked = counts.selectExpr(f"stack({len(s.columns)}, {entries}) as (position, column_name, data_type, non_null)", "_rows")
    return stacked.select(
        F.col("position").cast("int"), "column_name", "data_type", F.col("non_null").cast("bigint"),
        F.col("_rows").cast("bigint").alias("rows"),
    )


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` screened rows with the smallest paths (a top-k: ``n`` rows per task)."""
    return _first_screened(spark, root, n).select(*CSV_COLUMNS).orderBy("pdf_path").limit(n)


def preview_text(spark: SparkSession, root: str, position: int = 1, n: int = 6000) -> DataFrame:
    """First ``n`` characters of ``ocr_text`` of the row at ``position`` (0-based, path order)."""
    s = _first_screened(spark, root, position + 1)
    row = s.orderBy("pdf_path").offset(position).limit(1)
    return row.select("pdf_path", F.substring("ocr_text", 1, n).alias("head"))


def filter_relevant(spark: SparkSession, root: str) -> DataFrame:
    """Screened rows with a true verdict."""
    return keep_relevant(screened_rows(spark, root)).select(*CSV_COLUMNS)


def lookup_document(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Exactly one row for ``path``: whether it was screened and its text.

    Without ``path`` the job looks up the first screened path containing a literal ``%`` (or the
    first path), the kind of name that trips decoding.
    """
    if path is None:
        pick = listed_files(spark, root).agg(
            F.min(F.when(F.col("pdf_path").contains("%"), F.col("pdf_path"))).alias("p"), F.min("pdf_path").alias("q")
        ).first()
        path = (pick["p"] or pick["q"] or "") if pick else ""
    hit = _screened_at(spark, root, [path])
    return hit.agg(
        F.lit(path).alias("pdf_path"),
        (F.count(F.lit(1)) > 0).alias("found"),
        F.max("ocr_text").alias("ocr_text"),
    )


DEFAULT_REBASE_FOLDER = "/corpus/screened"


def rebase_paths(spark: SparkSession, root: str, folder: str = DEFAULT_REBASE_FOLDER) -> DataFrame:
    """Each distinct screened path mapped to its file name inside ``folder``."""
    paths = listed_files(spark, root).select("pdf_path").distinct()
    return paths.select(
        "pdf_path", F.concat(F.lit(folder.rstrip("/") + "/"), last_segment(F.col("pdf_path"))).alias("new_path")
    )


def build_language_prompt(
    spark: SparkSession, root: str, language: str = DEFAULT_LANGUAGE, n: int = PROMPT_CHARS
) -> DataFrame:
    """The screening prompt of each screened row and the characters of text it carries."""
    s = screened_rows(spark, root)
    return s.select(
        "pdf_path", language_prompt(F.col("ocr_text"), language, n).alias("prompt"),
        prompt_chars(F.col("ocr_text"), n).alias("prompt_chars"),
    )


def dedup_names_before_ocr(spark: SparkSession, root: str) -> DataFrame:
    """One relevant file per decoded file name (smallest path), with the number sharing it."""
    rel = keep_relevant(listed_files(spark, root))
    named = rel.select("pdf_path", last_segment(clean_path(F.col("pdf_path"))).alias("file_name"))
    return named.groupBy("file_name").agg(F.min("pdf_path").alias("pdf_path"), F.count(F.lit(1)).alias("copies"))


def write_corpus_csv(spark: SparkSession, root: str, single_file: bool = False) -> DataFrame:
    """Write the screened table as CSV to a fresh folder and return it read back."""
    folder = scratch_path(spark, "screened-csv")
    csv_io.write_corpus_csv(screened_rows(spark, root), folder, CSV_COLUMNS, single_file=single_file)
    return csv_io.read_corpus_csv(spark, folder)


def read_corpus_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read back a screened CSV whose booleans were written ``True``/``False``."""
    folder = scratch_path(spark, "screened-csv")
    s = screened_rows(spark, root).withColumn(
        "is_relevant", F.when(F.col("is_relevant"), "True").when(~F.col("is_relevant"), "False")
    )
    csv_io.write_corpus_csv(s, folder, CSV_COLUMNS)
    return csv_io.read_corpus_csv(spark, folder)


STAGES = ["listed", "in_page_range", "text_extracted", "judged", "relevant", "converted", "cleaned", "written"]


def stage_counts(spark: SparkSession, root: str, lo: int = MIN_PAGES, hi: int = MAX_PAGES) -> DataFrame:
    """Row counts after each stage, from one pass: decode once, join both reply logs once."""
    files = read_table(spark, root, CRAWL_FILES)
    cands = decoded_candidates(files, lo, hi)
    v = verdicts(spark, root).select("file_id", "is_relevant")
    o = converted_files(read_table(spark, root, OCR_REPLIES))
    j = cands.join(v, "file_id", "left").join(o, "file_id", "left")
    in_range = F.col("page_count").between(lo, hi)
    converted = F.coalesce(F.col("converted"), F.lit(False))
    relevant = in_range & F.coalesce(F.col("is_relevant"), F.lit(False))
    # Cleaning maps non-NULL Markdown to non-NULL text, so "cleaned" counts the same rows.
    counts = j.agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(in_range).alias("in_page_range"),
        F.count_if(in_range & F.col("ocr_text").isNotNull()).alias("text_extracted"),
        F.count_if(in_range & F.col("is_relevant").isNotNull()).alias("judged"),
        F.count_if(relevant).alias("relevant"),
        F.count_if(relevant & converted).alias("converted"),
        F.count_if(relevant & converted).alias("cleaned"),
        F.count_if(relevant).alias("written"),
    )
    entries = ", ".join(f"{i + 1}, '{s}', {s}" for i, s in enumerate(STAGES))
    return counts.selectExpr(f"stack({len(STAGES)}, {entries}) as (step, stage, n)").select(
        F.col("step").cast("int"), "stage", F.col("n").cast("bigint")
    )


def site_yield(spark: SparkSession, root: str, lo: int = MIN_PAGES, hi: int = MAX_PAGES) -> DataFrame:
    """Per scraped site: files, PDF-named, with text, in page range, relevant and converted.

    The site is the folder after ``/<top>/<area>/<batch>/``. Counts are combined map-side before the
    shuffle by site, so a site holding a tenth of all files is not one task's work.
    """
    files = read_table(spark, root, CRAWL_FILES)
    decoded = pdf.decode_pdfs(files.select("file_id", "path", "content"), pdf.HAS_TEXT)
    flags = decoded.select(
        "file_id",
        path_segment(clean_path(F.col("path")), 4).alias("site"),
        is_pdf_name_any_case(last_segment(clean_path(F.col("path")))).alias("pdf_named"),
        pdf.has_text_flag(F.col("page_texts")).alias("with_text"),
        F.col("page_count").between(lo, hi).alias("in_range"),
    )
    v = verdicts(spark, root).select("file_id", "is_relevant")
    o = converted_files(read_table(spark, root, OCR_REPLIES))
    j = flags.join(v, "file_id", "left").join(o, "file_id", "left")
    return j.groupBy("site").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("pdf_named").alias("pdf_named"),
        F.count_if("with_text").alias("with_text"),
        F.count_if("in_range").alias("in_range"),
        F.count_if(F.coalesce(F.col("is_relevant"), F.lit(False))).alias("relevant"),
        F.count_if(F.coalesce(F.col("converted"), F.lit(False))).alias("converted"),
    )
