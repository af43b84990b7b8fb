"""Rules that turn OCR Markdown into continuous text.

Each rule is a ``Column -> Column`` function built from one native ``regexp_replace`` that replaces
every match, so the whole chain runs inside whole-stage codegen with no Python worker. The order in
``clean_markdown_text`` matters and is part of the behaviour, as are the quirks each rule documents:
bold spans go with their text, ``$$y$$`` leaves ``y``, nested parentheses leave a tail.

In every rule a "line" ends at LF only; CR is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papersift.functions.patterns import WS

# Front matter: '---' at the very start through the next '---', across lines.
FRONT_MATTER = r"(?s)\A---.*?---"
# One '#' at the very start and the whitespace after it, if a LF still follows.
TITLE_MARK = r"\A#" + WS + r"*([^\n]*\n)"
# '####' or '##' at a line start plus following whitespace, if a LF still follows.
H4_MARK = r"(?dm)^####" + WS + r"*(?=[^\n]*\n)"
H2_MARK = r"(?dm)^##" + WS + r"*(?=[^\n]*\n)"
BOLD_SPAN = r"\*\*[^\n]*?\*\*"
INLINE_MATH = r"\$[^$\n]*\$"
BRACKET_SPAN = r"\[[^\]\n]*\]"
PAREN_SPAN = r"\([^)\n]*\)"
# A pipe row, an optional separator row and every further pipe row below it. The last repeat is
# possessive: a greedy repeated group recurses in the JVM and overflows the stack on long tables.
PIPE_TABLE = r"\|[^\n]*\|(?:\n\|[-:| ]+\|)?(?:\n\|[^\n]*\|)*+"
# 'Keywords:' through the fewest characters before a blank line; the blank line is put back.
KEYWORDS_BLOCK = r"(?s)Keywords:.*?(\n\n)"
WS_RUN = WS + "+"
EDGE_SPACE = r"\A[ ]|[ ]\z"

# The Indonesian word for "Figure", which opens a caption in the journals' OCR output.
FIGURE_LABEL = "Gambar"


def _quote(literal: str) -> str:
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def md_strip_front_matter(c: Column) -> Column:
    """Delete a front-matter block that opens with ``---`` at the very start."""
    return F.regexp_replace(c, FRONT_MATTER, "")


def md_unwrap_title(c: Column) -> Column:
    """Remove one ``#`` at the very start, so a leading ``## A`` becomes ``# A``."""
    return F.regexp_replace(c, TITLE_MARK, "$1")


def md_unwrap_h4(c: Column) -> Column:
    """Remove ``####`` heading marks at any line start that a newline follows."""
    return F.regexp_replace(c, H4_MARK, "")


def md_unwrap_h2(c: Column) -> Column:
    """Remove ``##`` heading marks at any line start that a newline follows; ``### A`` becomes ``# A``."""
    return F.regexp_replace(c, H2_MARK, "")


def md_drop_bold(c: Column) -> Column:
    """Delete bold spans together with their text, within one line."""
    return F.regexp_replace(c, BOLD_SPAN, "")


def md_drop_math(c: Column) -> Column:
    """Delete inline ``$...$`` math within one line."""
    return F.regexp_replace(c, INLINE_MATH, "")


def md_drop_brackets(c: Column) -> Column:
    """Delete ``[...]`` spans within one line: citations and link text."""
    return F.regexp_replace(c, BRACKET_SPAN, "")


def md_drop_parentheses(c: Column) -> Column:
    """Delete from ``(`` to the first ``)`` within one line."""
    return F.regexp_replace(c, PAREN_SPAN, "")


def md_drop_figure_captions(c: Column, label: str = FIGURE_LABEL) -> Column:
    """Delete from ``<label> <digits>.`` to the end of the line, even mid-sentence."""
    return F.regexp_replace(c, _quote(label) + r" \p{Nd}+\.[^\n]*", "")


def md_drop_tables(c: Column) -> Column:
    """Delete pipe tables: first to last pipe of a row, plus the separator and pipe rows below."""
    return F.regexp_replace(c, PIPE_TABLE, "")


def md_drop_keywords(c: Column) -> Column:
    """Delete a ``Keywords:`` list up to the next blank line; kept when none follows."""
    return F.regexp_replace(c, KEYWORDS_BLOCK, "$1")


def collapse_whitespace(c: Column) -> Column:
    """Turn every whitespace run into one space and trim both ends."""
    return F.regexp_replace(F.regexp_replace(c, WS_RUN, " "), EDGE_SPACE, "")


MARKDOWN_RULES = (
    md_strip_front_matter,
    md_unwrap_title,
    md_unwrap_h4,
    md_unwrap_h2,
    md_drop_bold,
    md_drop_math,
    md_drop_brackets,
    md_drop_parentheses,
    md_drop_figure_captions,
    md_drop_tables,
    md_drop_keywords,
    collapse_whitespace,
)


def clean_markdown_text(c: Column) -> Column:
    """All Markdown rules in order: OCR Markdown in, one line of continuous text out."""
    for rule in MARKDOWN_RULES:
        c = rule(c)
    return c
