"""Corpus assembly: find candidate PDFs, cap, name them uniquely, split and sample.

All operators take and return DataFrames of file rows without the file bytes, so they stay cheap
however large the files are; bytes are joined back only where a file is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.functions.paths import (
    clean_path,
    file_extension,
    file_stem,
    is_listable_name,
    is_pdf_name,
    is_pdf_name_any_case,
    last_segment,
    parent_folder,
)
from papersift.operators.ranking import global_index, running_sums

# Files per subset of one screening run.
SUBSET_SIZE = 10_000
# Files drawn for a trial run.
SAMPLE_SIZE = 25


def with_local_path(listing: DataFrame) -> DataFrame:
    """Add ``clean`` (decoded local path), ``file_name`` and ``folder`` to a file listing."""
    clean = clean_path(F.col("path"))
    return (
        listing.withColumn("clean", clean)
        .withColumn("file_name", last_segment(F.col("clean")))
        .withColumn("folder", parent_folder(F.col("clean")))
    )


def common_root(listing: DataFrame) -> str:
    """The deepest folder that holds every decoded path of the listing (one tiny aggregate)."""
    row = with_local_path(listing).agg(F.min("clean").alias("lo"), F.max("clean").alias("hi")).first()
    if row is None or row["lo"] is None:
        return ""
    lo, hi = row["lo"], row["hi"]
    i = 0
    while i < min(len(lo), len(hi)) and lo[i] == hi[i]:
        i += 1
    return lo[:i].rsplit("/", 1)[0]


def scan_pdf_tree(listing: DataFrame, root: str, *more: str) -> DataFrame:
    """PDF files at any depth below ``root``, extension in any case: ``path, file_name, folder`` and columns ``more``.

    Hidden names and empty files are kept, as a walk of the scraped tree sees them.
    """
    root = root.rstrip("/")
    files = with_local_path(listing)
    return files.filter(
        F.col("clean").startswith(root + "/") & is_pdf_name_any_case(F.col("file_name"))
    ).select("path", "file_name", "folder", *more)


def scan_pdfs(listing: DataFrame, folder: str) -> DataFrame:
    """PDF files directly in ``folder`` as a file source lists them: ``path``.

    Case-sensitive ``.pdf`` names only, no names starting with ``.`` or ``_``, no empty files.
    """
    folder = folder.rstrip("/")
    files = with_local_path(listing)
    return files.filter(
        (F.col("folder") == folder)
        & is_pdf_name(F.col("file_name"))
        & is_listable_name(F.col("file_name"))
        & (F.col("length") > 0)
    ).select("path")


def busiest_folder(listing: DataFrame) -> str | None:
    """The folder holding the most listable ``.pdf`` files directly (ties: smallest name)."""
    files = with_local_path(listing).filter(
        is_pdf_name(F.col("file_name")) & is_listable_name(F.col("file_name")) & (F.col("length") > 0)
    )
    row = files.groupBy("folder").count().orderBy(F.desc("count"), "folder").first()
    return None if row is None else row["folder"]


def limit_candidates(candidates: DataFrame, max_files: int | None) -> DataFrame:
    """The first ``max_files`` candidates by path (byte order), before any validation; 0 or None: all."""
    if not max_files:
        return candidates
    return candidates.orderBy("path").limit(int(max_files))


def assign_unique_names(
    files: DataFrame, taken: DataFrame | None = None, name_col: str = "file_name"
) -> DataFrame:
    """Flatten a tree into one folder: ``path, dest_name`` with unique names.

    For each name the holder with the smallest path keeps it unless ``taken`` (a one-column
    DataFrame of names already in the target) has it. Every other file, in path order, takes
    ``<stem>_<k><ext>`` for the smallest ``k >= 1`` not equal to an input name, a taken name or a
    name assigned before.

    Files of one name are counted in path order by ``running_sums``, which spreads a name that very
    many files share. The m-th file without a name gets the m-th free suffix: m plus the number of
    suffixes in use below it, which a second count over files and used suffixes together gives.
    """
    rows = files.select(F.col(name_col).alias("name"), F.lit(1).alias("file"), F.lit(0).alias("taken"), "path")
    if taken is not None:
        names = taken.select(F.col(taken.columns[0]).alias("name")).distinct()
        rows = rows.unionByName(names.select("name", F.lit(0).alias("file"), F.lit(1).alias("taken"), F.lit("").alias("path")))
    counted = running_sums(rows, "name", ["file", "path"], ["file", "taken"])
    place = F.col("before_file") + F.col("before_taken")
    kept = counted.filter((F.col("file") == 1) & (place == 0)).select("path", F.col("name").alias("dest_name"))
    waiting = counted.filter((F.col("file") == 1) & (place > 0)).select("name", place.alias("at"), F.lit(0).alias("used"), "path")

    # Each name in use appears once as the first of its rows; some of them read <stem>_<k><ext>.
    stem, ext = file_stem(F.col("name")), file_extension(F.col("name"))
    suffix = F.regexp_extract(stem, r"(?s)_([1-9][0-9]*)\z", 1).try_cast("long")
    used = counted.filter(place == 0).select(
        F.concat(F.regexp_extract(stem, r"(?s)\A(.*)_[1-9][0-9]*\z", 1), ext).alias("name"), suffix.alias("k"), F.lit(1).alias("used")
    ).filter(F.col("k").isNotNull())
    # At k the free suffixes passed so far are k minus the used ones up to it.
    gaps = running_sums(used, "name", ["k"], ["used"]).select(
        "name", (F.col("k") - F.col("before_used") - 1).alias("at"), "used", F.lit(None).cast("string").alias("path")
    )
    placed = running_sums(waiting.unionByName(gaps), "name", ["at", "used"], ["used"]).filter("used = 0")
    renamed = placed.select(
        "path", F.concat(stem, F.lit("_"), (F.col("at") + F.col("before_used")).cast("string"), ext).alias("dest_name")
    )
    return kept.unionByName(renamed)


def split_into_subsets(files: DataFrame, size: int = SUBSET_SIZE, name_col: str = "dest_name", first: int = 1) -> DataFrame:
    """``dest_name, subset_id, subset_name``: file i in name order goes to subset ``i div size + first``."""
    if size <= 0:
        raise ValueError("subset size must be positive")
    indexed = global_index(files.select(name_col), [name_col])
    subset_id = (F.floor(F.col("row_index") / F.lit(size)) + first).cast("int")
    return indexed.select(
        F.col(name_col).alias("dest_name"),
        subset_id.alias("subset_id"),
        F.concat(F.lit("subset_"), subset_id.cast("string")).alias("subset_name"),
    )


def sample_exact(files: DataFrame, n: int = SAMPLE_SIZE, seed: int = 0, key: str = "path") -> DataFrame:
    """Exactly ``n`` distinct rows drawn without replacement, the same for a seed on any partitioning.

    Rows are ordered by a keyed hash of ``seed`` and the row key, a pseudo-random permutation that
    does not depend on where rows lie; the first ``n`` are kept (a top-k, ``n`` rows per task).
    Raises ``ValueError`` when fewer than ``n`` rows exist.
    """
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key)), 256)
    drawn = files.withColumn("_draw", order).orderBy("_draw", key).limit(int(n)).drop("_draw")
    # The check runs the same top-k once: each task sends at most n rows, whatever the input size.
    got = drawn.count()
    if got < n:
        raise ValueError(f"sample_exact: {got} rows to draw from, fewer than {n}")
    return drawn
