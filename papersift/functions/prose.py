"""Running prose of an OCR conversion, line by line, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papersift.functions.patterns import NON_WS

# Whitespace within a line. Possessive repeats keep the JVM from recursing or going back over long texts.
_GAP = r"[\t\x0b-\r\x{1c}-\x{1f}\x{85}\p{Zs}]*+"
_FILLED = r"(?dm)^" + _GAP + NON_WS
_FENCE = r"\$\$" + _GAP + "$"
# The second filled line below a heading that opens the text, unless it ends like a sentence or opens a formula.
AUTHORS = (
    r"(?dm)\A((?:" + _GAP + r"\n)*+" + _GAP + r"#[^\n]*+\n(?:" + _GAP + r"\n)*+)" + _GAP + "(?!" + _FENCE + r")[^\n]*"
    + NON_WS.replace("[^", r"[^.?!") + _GAP + "$"
)
FORMULA_BLOCK = r"(?dm)^" + _GAP + _FENCE + r"\n(?:(?!" + _GAP + _FENCE + r")[^\n]*+\n)*+" + _GAP + _FENCE
# Headings, table rows, images, captions of figures and tables, and lines without a letter.
OTHER_LINE = r"(?dm)^" + _GAP + "(?=" + NON_WS + r")(?:#|\||!\[|(?:Gambar|Tabel) \p{Nd}+\.|[^\p{L}\n]++$)[^\n]*+"


def filled_lines(text: Column) -> Column:
    """The number of lines that hold more than whitespace; lines end at LF."""
    return F.regexp_count(text, F.lit(_FILLED))


def without_formula_blocks(text: Column) -> Column:
    """``text`` with every line from a ``$$`` line through the next one emptied; an unpaired one opens nothing."""
    emptied = F.transform(F.regexp_extract_all(text, F.lit(FORMULA_BLOCK), 0), lambda b: F.regexp_replace(b, r"[^\n]+", ""))
    gaps = F.split(text, FORMULA_BLOCK, -1)
    return F.array_join(F.zip_with(gaps, emptied, lambda gap, b: F.concat(gap, F.coalesce(b, F.lit("")))), "")


def prose_lines(text: Column) -> Column:
    """``text`` with every line emptied that is not running prose; the line ends stay.

    That is headings, the author line below an opening heading, formula blocks, table rows, images,
    captions, and lines without a letter such as page numbers.
    """
    return F.regexp_replace(without_formula_blocks(F.regexp_replace(text, AUTHORS, "$1")), OTHER_LINE, "")
