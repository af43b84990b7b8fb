"""Downloads that failed: error pages saved under a PDF name, and empty or broken files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papersift.functions.paths import is_listable_name, is_pdf_name_any_case
from papersift.operators.assemble import with_local_path
from papersift.operators.pdf import COUNT, PageReader, decode_pdfs

# How an HTML page begins, and how far into a file the PDF mark may stand.
WEB_PAGE = r"(?i)\A[\t-\r ]*+<(?:!DOCTYPE html|html)"
PDF_MARK, MARK_WITHIN = "%PDF-", 1024
# Folders of a local path before the site: /<top>/<area>/<batch>.
SITE_SEGMENT = 4


def site_address(clean: Column, segment: int = SITE_SEGMENT) -> Column:
    """Host and path on the site of a downloaded file, without a leading slash."""
    parts = F.split(clean, "/")
    return F.array_join(F.slice(parts, segment + 1, F.greatest(F.size(parts), F.lit(1))), "/")


def content_kind(content: Column) -> Column:
    """``empty``, ``web_page``, ``damaged`` (it has the mark of a PDF) or ``other``, for a file that cannot be read."""
    start = F.decode(F.substring(content, 1, MARK_WITHIN), "ISO-8859-1")
    # The whole file is only looked at where it does not begin like a PDF.
    page = ~start.startswith(PDF_MARK) & F.decode(content, "ISO-8859-1").rlike(WEB_PAGE)
    return (
        F.when(F.coalesce(F.octet_length(content), F.lit(0)) == 0, "empty")
        .when(page, "web_page")
        .when(start.contains(PDF_MARK), "damaged")
        .otherwise("other")
    )


def recrawl_list(files: DataFrame, reader: PageReader | None = None) -> DataFrame:
    """``address, downloads, reason`` of every address none of whose downloads is a readable PDF.

    ``files`` are ``crawl_files`` rows; those without a PDF name and hidden ones are left out. The
    latest download gives the reason: one of ``content_kind``, or ``unsupported`` for a PDF whose
    form the reader does not know, which fetching again would not help. Only an address, a time and
    a short word per file are shuffled, combined before it.
    """
    named = with_local_path(files).filter(is_pdf_name_any_case(F.col("file_name")) & is_listable_name(F.col("file_name")))
    rows = named.select(
        "file_id", "modification_time", site_address(F.col("clean")).alias("address"), content_kind(F.col("content")).alias("kind"), "content"
    )
    read = decode_pdfs(rows, COUNT, reader=reader)
    unsupported = (F.col("kind") == "damaged") & F.col("error").contains("unsupported")
    by_address = read.groupBy("address").agg(
        F.count(F.lit(1)).alias("downloads"),
        F.max(F.struct("modification_time", "file_id", F.when(unsupported, "unsupported").otherwise(F.col("kind")).alias("reason"))).alias("latest"),
        F.bool_or(F.col("error").isNull()).alias("readable"),
    )
    return by_address.filter(~F.col("readable")).select("address", "downloads", F.col("latest.reason").alias("reason"))
