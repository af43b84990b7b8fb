"""The decode pass: one Arrow-batched Python step that opens each PDF once.

``decode_pdfs`` turns ``content`` into ``page_count``, ``page_texts`` (NULL for a page that failed)
and ``error``; page counting, text extraction and the has-text test are column expressions over
that result, so a file is parsed once however many of them a job needs. The bytes never leave the
task that scanned them: the pass keeps the task's partitioning and drops ``content`` on output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papersift.functions.patterns import NON_WS
from papersift.session import bound_batches, ship_package

DECODED_FIELDS = [
    T.StructField("page_count", T.IntegerType(), False),
    T.StructField("page_texts", T.ArrayType(T.StringType(), True), True),
    T.StructField("error", T.StringType(), True),
]

COUNT, HAS_TEXT, TEXT = "count", "has_text", "text"

#: Characters of page texts after which a worker hands its rows to Spark.
CHARS_AT_ONCE = 2 * 1024 * 1024


#: Opens a PDF and returns its pages, each of which gives its text by ``extract_text()``.
PageReader = Callable[[bytes], Sequence[Any]]


def _page_reader(reader: PageReader):
    """``reader`` called as the built-in one is: pages, their texts and an error."""

    def read(data: bytes, stop_at_text: bool = False, want_text: bool = True, page_range=None):
        try:
            pages = reader(data)
            count = len(pages)
        except Exception as exc:  # an unreadable file is a row with an error, not a failed job
            return 0, None, f"{type(exc).__name__}: {exc}"
        if not want_text or (page_range is not None and not page_range[0] <= count <= page_range[1]):
            return count, None, None
        texts, error = [], None
        for page in pages:
            try:
                texts.append(page.extract_text() or "")
            except Exception as exc:
                texts.append(None)
                error = error or f"{type(exc).__name__}: {exc}"
            if stop_at_text and (texts[-1] is None or texts[-1].strip()):
                break
        return count, texts, error

    return read


def _decoder(mode: str, content_col: str, keep: Sequence[str], page_range, reader: PageReader | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from papersift.operators.pdf_reader import read_pdf

        read = _page_reader(reader) if reader else read_pdf
        for batch in batches:
            kept = batch.select(list(keep))
            counts, texts, errors, chars, at = [], [], [], 0, 0
            for i, value in enumerate(batch.column(content_col)):
                data = value.as_py()
                if data is None:
                    n, pages, err = 0, None, "no content"
                elif mode == COUNT:
                    n, pages, err = read(data, want_text=False)
                elif page_range is not None:
                    n, pages, err = read(data, page_range=page_range)
                else:
                    n, pages, err = read(data, stop_at_text=(mode == HAS_TEXT))
                counts.append(n)
                texts.append(pages)
                errors.append(err)
                chars += sum(len(t) for t in pages or () if t)
                if chars < CHARS_AT_ONCE and i + 1 < len(batch):
                    continue
                arrays = kept.slice(at, len(counts)).columns + [
                    pa.array(counts, pa.int32()),
                    pa.array(texts, pa.list_(pa.string())),
                    pa.array(errors, pa.string()),
                ]
                names = list(keep) + ["page_count", "page_texts", "error"]
                yield pa.RecordBatch.from_arrays(arrays, names=names)
                counts, texts, errors, chars, at = [], [], [], 0, i + 1

    return run


def decode_pdfs(
    files: DataFrame,
    mode: str = TEXT,
    content_col: str = "content",
    page_range: tuple[int, int] | None = None,
    reader: PageReader | None = None,
) -> DataFrame:
    """Decode ``content`` of every row; other columns pass through unchanged.

    ``mode`` is ``count`` (page tree only, no content streams), ``has_text`` (stop after the first
    page with text) or ``text`` (every page). With ``page_range`` the text of files whose page
    count lies outside the inclusive range is not read, which spares the costly part for rejects.
    ``reader`` puts another PDF library in the place of the built-in reader, for instance
    ``lambda data: pypdf.PdfReader(io.BytesIO(data)).pages``.
    """
    ship_package(files.sparkSession)
    bound_batches(files.sparkSession)
    keep = [f.name for f in files.schema.fields if f.name != content_col]
    schema = T.StructType([f for f in files.schema.fields if f.name != content_col] + DECODED_FIELDS)
    return files.mapInArrow(_decoder(mode, content_col, keep, page_range, reader), schema)


def pages_to_text(page_texts: Column, error: Column) -> Column:
    """Each page's text followed by a newline, the last included; NULL when any page failed."""
    joined = F.array_join(F.transform(page_texts, lambda p: F.concat(p, F.lit("\n"))), "")
    return F.when(error.isNull(), joined)


def has_text_flag(page_texts: Column) -> Column:
    """True when a page with a non-whitespace character comes before any failed page."""
    first = F.try_element_at(
        F.filter(page_texts, lambda p: p.isNull() | p.rlike(NON_WS)), F.lit(1)
    )
    return F.coalesce(first.isNotNull(), F.lit(False))


def pdf_page_count(files: DataFrame, reader: PageReader | None = None) -> DataFrame:
    """``file_id, page_count, error``: pages of each file, 0 with a message when unreadable."""
    return decode_pdfs(files.select("file_id", "content"), COUNT, reader=reader).select("file_id", "page_count", "error")


def pdf_extract_text(files: DataFrame, reader: PageReader | None = None) -> DataFrame:
    """``file_id, text, error``: joined page texts, NULL with a message if the file or a page fails."""
    decoded = decode_pdfs(files.select("file_id", "content"), TEXT, reader=reader)
    return decoded.select(
        "file_id", pages_to_text(F.col("page_texts"), F.col("error")).alias("text"), "error"
    )


def pdf_has_text(files: DataFrame, reader: PageReader | None = None) -> DataFrame:
    """``file_id, has_text``: a readable PDF with a non-blank page before any failing one."""
    decoded = decode_pdfs(files.select("file_id", "content"), HAS_TEXT, reader=reader)
    return decoded.select("file_id", has_text_flag(F.col("page_texts")).alias("has_text"))
