"""Path functions over listed file paths, all native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_path(path: Column) -> Column:
    """Listed path to local path: drop a leading ``file:`` and decode each ``%XX`` once.

    ``url_decode`` would turn ``+`` into a space and fail on a ``%`` without two hex digits, so
    both are escaped first; decoded bytes are read as UTF-8.
    """
    bare = F.regexp_replace(path, r"\Afile:", "")
    escaped = F.regexp_replace(F.regexp_replace(bare, r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    return F.url_decode(escaped)


def last_segment(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Text before the last ``/`` (empty when there is none)."""
    return F.regexp_extract(path, r"(?s)\A(.*)/[^/]*\z", 1)


def file_extension(name: Column) -> Column:
    """From the last ``.`` to the end, unless that ``.`` is the first character or there is none."""
    return F.regexp_extract(name, r"(?s)\A.+(\.[^.]*)\z", 1)


def file_stem(name: Column) -> Column:
    """The name without ``file_extension``."""
    return F.left(name, F.length(name) - F.length(file_extension(name)))


def is_pdf_name(name: Column) -> Column:
    """The name ends in ``.pdf`` exactly (case-sensitive)."""
    return name.endswith(".pdf")


def is_pdf_name_any_case(name: Column) -> Column:
    """The lower-cased name ends in ``.pdf``."""
    return F.lower(name).endswith(".pdf")


def is_listable_name(name: Column) -> Column:
    """Names a file source lists: not starting with ``.`` or ``_``."""
    return ~(name.startswith(".") | name.startswith("_"))


def path_segment(path: Column, index: int) -> Column:
    """The ``index``-th ``/``-segment, counting the empty text before a leading ``/`` as segment 0."""
    return F.try_element_at(F.split(path, "/"), F.lit(index + 1))
