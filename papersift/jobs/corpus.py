"""Jobs over the scraped file tree: listing, validation, naming, splitting, sampling, export.

Each job takes a session and the folder holding the raw tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from papersift.functions.paths import (
    clean_path,
    file_extension,
    file_stem,
    is_pdf_name,
    is_pdf_name_any_case,
    last_segment,
)
from papersift.operators import assemble
from papersift.operators import pdf, recrawl
from papersift.operators.assemble import with_local_path
from papersift.plans import library
from papersift.plans.collate import MANIFEST_COLUMNS, collate_manifest, collation_counts, text_flags
from papersift.plans.screen import MAX_PAGES, MIN_PAGES
from papersift.session import cut_lineage, scratch_path
from papersift.sources.tables import CRAWL_FILES, crawl_listing, read_table


# Reference SQL (DuckDB) of the listing jobs below; DuckDB's url_decode keeps '+' and a '%'
# without two hex digits, which is the decoding clean_path states.
CLEAN_PATH_SQL = """
    SELECT path, url_decode(regexp_replace(path, '^file:', '')) AS clean FROM crawl_files
"""

FILE_NAME_PARTS_SQL = """
    WITH named AS (
        SELECT path, regexp_extract(url_decode(regexp_replace(path, '^file:', '')), '(?s)([^/]*)$', 1) AS file_name
        FROM crawl_files
    ),
    parts AS (SELECT *, regexp_extract(file_name, '(?s)^.+(\\.[^.]*)$', 1) AS ext FROM named)
    SELECT path, file_name, left(file_name, length(file_name) - length(ext)) AS stem, ext,
        suffix(file_name, '.pdf') AS is_pdf, suffix(lower(file_name), '.pdf') AS is_pdf_any_case
    FROM parts
"""

DUPLICATE_CONTENT_FILES_SQL = """
    WITH groups AS (
        SELECT content, min(file_id) AS first_id, count(*) AS copies
        FROM crawl_files WHERE length > 0 GROUP BY content HAVING count(*) >= 2
    )
    SELECT f.file_id, g.first_id, g.copies FROM crawl_files f JOIN groups g USING (content) WHERE f.length > 0
"""


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CRAWL_FILES)


def clean_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Listed path and its local form (``file:`` dropped, percent-decoded, ``+`` kept)."""
    return crawl_listing(spark, root).select("path", clean_path(F.col("path")).alias("clean"))


def file_name_parts(spark: SparkSession, root: str) -> DataFrame:
    """Name, stem, last extension and PDF flags of every listed file."""
    named = with_local_path(crawl_listing(spark, root))
    name = F.col("file_name")
    return named.select(
        "path",
        "file_name",
        file_stem(name).alias("stem"),
        file_extension(name).alias("ext"),
        is_pdf_name(name).alias("is_pdf"),
        is_pdf_name_any_case(name).alias("is_pdf_any_case"),
    )


def scan_pdf_tree(spark: SparkSession, root: str, tree_root: str | None = None) -> DataFrame:
    """PDFs at any depth below the tree root (default: the folder all listed paths share)."""
    listing = crawl_listing(spark, root)
    return assemble.scan_pdf_tree(listing, tree_root if tree_root is not None else assemble.common_root(listing))


def scan_pdfs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """PDFs directly in one folder (default: the folder holding the most of them)."""
    listing = crawl_listing(spark, root)
    folder = folder if folder is not None else assemble.busiest_folder(listing)
    if folder is None:
        return spark.createDataFrame([], "path string")
    return assemble.scan_pdfs(listing, folder)


def limit_candidates(spark: SparkSession, root: str, max_files: int | None = 25) -> DataFrame:
    """The first ``max_files`` tree candidates by path, before validation."""
    return assemble.limit_candidates(scan_pdf_tree(spark, root), max_files)


def _tree_with_content(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root)
    return assemble.scan_pdf_tree(files, assemble.common_root(files.select("path")), "file_id", "content")


def filter_valid_pdfs(spark: SparkSession, root: str, rejected: Observation | None = None) -> DataFrame:
    """Tree candidates that are readable PDFs with a non-blank page: ``path, file_name, page_count``.

    Once the result has been computed, ``rejected.get["rejected"]`` is the number of other candidates.
    """
    decoded = pdf.decode_pdfs(_tree_with_content(spark, root).drop("folder"), pdf.HAS_TEXT)
    flagged = decoded.withColumn("has_text", pdf.has_text_flag(F.col("page_texts")))
    if rejected is not None:
        flagged = flagged.observe(rejected, F.count_if(~F.col("has_text")).alias("rejected"))
    return flagged.filter("has_text").select("path", "file_name", "page_count")


def assign_unique_names(spark: SparkSession, root: str) -> DataFrame:
    """Unique flat-folder names for the valid tree PDFs: ``path, dest_name``."""
    valid = cut_lineage(filter_valid_pdfs(spark, root).select("path", "file_name"))
    return assemble.assign_unique_names(valid)


def sample_exact(spark: SparkSession, root: str, n: int = assemble.SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """Exactly ``n`` ``.pdf`` files drawn reproducibly by ``seed``: ``path, file_name``."""
    named = with_local_path(crawl_listing(spark, root)).filter(is_pdf_name(F.col("file_name")))
    return assemble.sample_exact(named.select("path", "file_name"), n, seed)


def pdf_page_count(spark: SparkSession, root: str) -> DataFrame:
    """Pages of every listed file, 0 with a reader message when unreadable."""
    return pdf.pdf_page_count(_files(spark, root))


def pdf_extract_text(spark: SparkSession, root: str) -> DataFrame:
    """Embedded text of every listed file, NULL with a message when the file or a page fails."""
    return pdf.pdf_extract_text(_files(spark, root))


def pdf_has_text(spark: SparkSession, root: str) -> DataFrame:
    """Whether each listed file is a readable PDF with a non-blank page before any failing one."""
    return pdf.pdf_has_text(_files(spark, root))


def filter_page_range(spark: SparkSession, root: str, lo: int = MIN_PAGES, hi: int = MAX_PAGES) -> DataFrame:
    """Files with ``lo <= page_count <= hi``: ``file_id, page_count``."""
    counts = pdf.pdf_page_count(_files(spark, root))
    return counts.filter(F.col("page_count").between(lo, hi)).select("file_id", "page_count")


def duplicate_content_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose bytes equal another file's: ``file_id, first_id, copies``.

    Identity is (SHA-256, length) computed where the bytes are scanned, so only short keys are
    shuffled, never the content. The keys are checkpointed so the bytes are read once: the
    grouping and the join back both read the small key table. The groups are combined map-side,
    and a digest shared by a third of all files meets one group row in a join that AQE splits.
    """
    files = _files(spark, root).filter(F.col("length") > 0)
    keyed = cut_lineage(files.select("file_id", F.sha2(F.col("content"), 256).alias("digest"), "length"))
    groups = keyed.groupBy("digest", "length").agg(
        F.min("file_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") >= 2)
    return keyed.join(groups, ["digest", "length"]).select("file_id", "first_id", "copies")


def approx_distinct_paths(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct decoded paths (0.4% relative standard deviation)."""
    listing = crawl_listing(spark, root)
    return listing.agg(F.approx_count_distinct(clean_path(F.col("path")), rsd=0.004).cast("double").alias("estimate"))


QUANTILES = (0.5, 0.9, 0.99)


def page_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate page-count quantiles of readable PDFs (rank error at most N / 10,000)."""
    counts = pdf.pdf_page_count(_files(spark, root)).filter(F.col("page_count") > 0)
    qs = counts.agg(F.percentile_approx("page_count", list(QUANTILES), 10_000).alias("v"))
    return qs.select(
        F.posexplode(F.col("v")).alias("i", "page_count")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("page_count").cast("int").alias("page_count"),
    )


def collate_corpus(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Copy the valid PDFs into a fresh flat folder: ``source_path, file_name, has_text, dest_name, copied``."""
    return library.add_crawl(_files(spark, root), scratch_path(spark, "collated"), max_files).select(*MANIFEST_COLUMNS)


def collation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files found and copied by one collation run."""
    return collation_counts(text_flags(_files(spark, root)))


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """Copy each collated file into a fresh folder: ``dest_name, length, modification_time``."""
    folder = scratch_path(spark, "collated")
    library.add_crawl(_files(spark, root), folder)
    return library.copies(spark, folder)


def _split(spark: SparkSession, root: str, size: int) -> tuple[DataFrame, DataFrame]:
    """The collated files with their subset, copied into a folder per subset, and the table of copies."""
    folder = scratch_path(spark, "subsets")
    entries = library.add_crawl(_files(spark, root), folder, subset_size=size).filter("copied")
    name = F.concat(F.lit("subset_"), F.col("subset_id").cast("string")).alias("subset_name")
    return entries.select("dest_name", "subset_id", name), library.copies(spark, folder)


def split_into_subsets(spark: SparkSession, root: str, size: int = assemble.SUBSET_SIZE) -> DataFrame:
    """Copy the collated files into folders ``subset_<k>``, ``size`` in each by name: ``dest_name, subset_id, subset_name``."""
    return _split(spark, root, size)[0]


def export_subsets(spark: SparkSession, root: str, size: int = assemble.SUBSET_SIZE) -> DataFrame:
    """As ``split_into_subsets``, with the ``length`` of every copied file as written."""
    subsets, written = _split(spark, root, size)
    return subsets.join(written.select("dest_name", "length"), "dest_name")


#: Files changed before this moment make up the first of two crawls.
SECOND_CRAWL = "2022-01-01 00:00:00+00:00"


def add_crawl(spark: SparkSession, root: str, since: str = SECOND_CRAWL, size: int = assemble.SUBSET_SIZE) -> DataFrame:
    """Collate and split the files from before ``since``, then add all others as a later crawl.

    Names and subsets of the first crawl stay, and only new files are copied. Returns ``file_id,
    dest_name, subset_id, added`` of every copied file; ``added`` marks those of the second crawl.
    """
    files, folder = _files(spark, root), scratch_path(spark, "crawls")
    library.add_crawl(files.filter(F.col("modification_time") < F.lit(since).cast("timestamp")), folder, subset_size=size)
    entries = library.add_crawl(files, folder, subset_size=size).filter("copied")
    named = files.select("file_id", F.col("path").alias("source_path")).join(entries, "source_path")
    return named.select("file_id", "dest_name", "subset_id", (F.col("crawl") > 1).alias("added"))


def subset_summary(spark: SparkSession, root: str, size: int = assemble.SUBSET_SIZE) -> DataFrame:
    """File total, subset count and ordered subset names of a split, which follow from the number of valid files."""
    total = text_flags(_files(spark, root)).agg(F.count_if("has_text").alias("total_files"))
    subsets = F.ceil(F.col("total_files") / size).cast("int")
    names = F.transform(F.sequence(F.lit(1), F.greatest(subsets, F.lit(1))), lambda k: F.concat(F.lit("subset_"), k.cast("string")))
    return total.select("total_files", subsets.alias("subsets"), F.slice(names, F.lit(1), subsets).alias("names"))


def subset_token_estimate(spark: SparkSession, root: str, size: int = assemble.SUBSET_SIZE) -> DataFrame:
    """Files, readable files and words of embedded text per subset."""
    from papersift.functions.patterns import NON_WS

    files = _files(spark, root)
    manifest = collate_manifest(files)
    subsets = assemble.split_into_subsets(manifest.filter("copied"), size)
    sources = subsets.join(manifest.select("dest_name", F.col("source_path").alias("path")), "dest_name")
    decoded = pdf.decode_pdfs(files.select("path", "content"), pdf.TEXT)
    text = pdf.pages_to_text(F.col("page_texts"), F.col("error"))
    words = F.coalesce(F.size(F.regexp_extract_all(text, F.lit(NON_WS + "+"), 0)), F.lit(0))
    counted = decoded.select("path", "page_count", words.alias("words"))
    return sources.join(counted, "path").groupBy("subset_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("page_count") > 0).alias("readable_files"),
        F.sum("words").cast("bigint").alias("words"),
    )


def recrawl_list(spark: SparkSession, root: str) -> DataFrame:
    """Addresses of articles whose every download failed, with the reason of the latest, for the crawler to fetch again."""
    return recrawl.recrawl_list(read_table(spark, root, CRAWL_FILES))
