"""Jobs that clean OCR Markdown and LaTeX-flavoured Markdown, rule by rule or whole files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.functions import markdown as md
from papersift.functions import mmd
from papersift.operators.assemble import assign_unique_names
from papersift.functions.paths import file_stem, last_segment, clean_path
from papersift.session import cut_lineage, scratch_path, written
from papersift.sources.files import export_files, read_back
from papersift.sources.tables import MARKUP_FILES, OCR_REPLIES, read_table
from papersift.sources.text import read_text_documents as normalised_documents


# Reference SQL (DuckDB) of three single rules; the other rules use regex features that DuckDB's
# engine lacks (look-around, possessive groups) and are checked by hand-derived cases instead.
_DOWNLOADS_SQL = "SELECT DISTINCT ON (reply_id) reply_id, body AS text FROM ocr_replies WHERE kind = 'download'"
_MMD_SQL = (
    "SELECT markup_id, regexp_replace(regexp_replace(body, '\\r\\n', chr(10), 'g'), '\\r', chr(10), 'g') AS text "
    "FROM markup_files WHERE suffix(lower(path), '.mmd')"
)
_WS_SQL = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Zs}]"

MMD_STRIP_ASTERISKS_SQL = "SELECT markup_id, replace(text, '*', '') AS text FROM (" + _MMD_SQL + ")"

MD_DROP_FIGURE_CAPTIONS_SQL = (
    "SELECT reply_id, regexp_replace(text, 'Gambar \\p{Nd}+\\.[^\\n]*', '', 'g') AS text FROM (" + _DOWNLOADS_SQL + ")"
)

COLLAPSE_WHITESPACE_SQL = (
    "SELECT reply_id, regexp_replace(regexp_replace(text, '" + _WS_SQL + "+', ' ', 'g'), '^ | $', '', 'g') AS text "
    "FROM (" + _DOWNLOADS_SQL + ")"
)


def downloads(spark: SparkSession, root: str) -> DataFrame:
    """``reply_id, text``: each distinct OCR download reply's Markdown as received."""
    r = read_table(spark, root, OCR_REPLIES).filter(F.col("kind") == "download")
    return r.select("reply_id", F.col("body").alias("text")).dropDuplicates(["reply_id"])


def mmd_documents(spark: SparkSession, root: str) -> DataFrame:
    """``markup_id, path, text`` of ``.mmd`` files (any case), line ends normalised."""
    m = read_table(spark, root, MARKUP_FILES).filter(F.lower(F.col("path")).endswith(".mmd"))
    return m.select("markup_id", "path", mmd.normalize_newlines(F.col("body")).alias("text"))


def _markdown_rule(rule: Callable[[Column], Column]):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return downloads(spark, root).select("reply_id", rule(F.col("text")).alias("text"))

    job.__doc__ = f"``reply_id, text`` of each OCR download after {rule.__name__} alone."
    job.__name__ = rule.__name__
    return job


def _mmd_rule(rule: Callable[[Column], Column]):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return mmd_documents(spark, root).select("markup_id", rule(F.col("text")).alias("text"))

    job.__doc__ = f"``markup_id, text`` of each ``.mmd`` file after {rule.__name__} alone."
    job.__name__ = rule.__name__
    return job


md_strip_front_matter = _markdown_rule(md.md_strip_front_matter)
md_unwrap_title = _markdown_rule(md.md_unwrap_title)
md_unwrap_h4 = _markdown_rule(md.md_unwrap_h4)
md_unwrap_h2 = _markdown_rule(md.md_unwrap_h2)
md_drop_bold = _markdown_rule(md.md_drop_bold)
md_drop_math = _markdown_rule(md.md_drop_math)
md_drop_brackets = _markdown_rule(md.md_drop_brackets)
md_drop_parentheses = _markdown_rule(md.md_drop_parentheses)
md_drop_figure_captions = _markdown_rule(md.md_drop_figure_captions)
md_drop_tables = _markdown_rule(md.md_drop_tables)
md_drop_keywords = _markdown_rule(md.md_drop_keywords)
collapse_whitespace = _markdown_rule(md.collapse_whitespace)

mmd_unwrap_title = _mmd_rule(mmd.mmd_unwrap_title)
mmd_drop_author = _mmd_rule(mmd.mmd_drop_author)
mmd_label_abstract = _mmd_rule(mmd.mmd_label_abstract)
mmd_drop_keywords = _mmd_rule(mmd.mmd_drop_keywords)
mmd_drop_kata_kunci = _mmd_rule(mmd.mmd_drop_kata_kunci)
mmd_drop_footnotes = _mmd_rule(mmd.mmd_drop_footnotes)
mmd_drop_commands = _mmd_rule(mmd.mmd_drop_commands)
mmd_strip_asterisks = _mmd_rule(mmd.mmd_strip_asterisks)
mmd_strip_hashes = _mmd_rule(mmd.mmd_strip_hashes)
mmd_drop_code_blocks = _mmd_rule(mmd.mmd_drop_code_blocks)
join_nonblank_lines = _mmd_rule(mmd.join_nonblank_lines)
remove_braced_text = _mmd_rule(mmd.remove_braced_text)


def read_text_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every Markdown or ``.mmd`` file as one string with LF line ends."""
    return normalised_documents(read_table(spark, root, MARKUP_FILES))


def cleaned_markdown(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, MARKUP_FILES).filter(F.col("path").endswith(".md"))
    return m.select("path", md.clean_markdown_text(mmd.normalize_newlines(F.col("body"))).alias("text"))


def cleaned_mmd(spark: SparkSession, root: str, strip_braces: bool = True) -> DataFrame:
    return mmd_documents(spark, root).select("path", mmd.clean_mmd_text(F.col("text"), strip_braces).alias("text"))


def save_text_files(docs: DataFrame, folder: str) -> DataFrame:
    """Write each ``path, text`` row to ``folder/<stem>.txt`` (clashing stems get ``_k``); return each ``dest_name``.

    ``docs`` is read twice, for the names and for the texts.
    """
    named = docs.select("path", F.concat(file_stem(last_segment(clean_path(F.col("path")))), F.lit(".txt")).alias("file_name"))
    rows = docs.join(assign_unique_names(named), "path").select(
        "dest_name", F.encode(F.col("text"), "UTF-8").alias("content"), F.lit(None).cast("timestamp").alias("modification_time")
    )
    return cut_lineage(export_files(rows, folder).select("dest_name"))


def clean_markdown_files(spark: SparkSession, root: str) -> DataFrame:
    """Clean each ``.md`` file to continuous text and save one text file per input."""
    docs = written(cleaned_markdown(spark, root), "clean-md-texts")
    save_text_files(docs, scratch_path(spark, "clean-md"))
    return docs


def clean_mmd_files(spark: SparkSession, root: str, strip_braces: bool = True) -> DataFrame:
    """Clean each ``.mmd`` file (braced groups stripped by default) and save one text file each."""
    docs = written(cleaned_mmd(spark, root, strip_braces), "clean-mmd-texts")
    save_text_files(docs, scratch_path(spark, "clean-mmd"))
    return docs


def write_text_documents(spark: SparkSession, root: str) -> DataFrame:
    """Save cleaned ``.mmd`` text as ``<stem>.txt`` files and return them read back."""
    folder = scratch_path(spark, "text-documents")
    back = read_back(save_text_files(written(cleaned_mmd(spark, root), "clean-mmd-texts"), folder), folder)
    return back.select(F.col("dest_name").alias("name"), F.decode(F.col("content"), "UTF-8").alias("text"))
