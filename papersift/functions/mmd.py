"""Rules that turn LaTeX-flavoured Markdown (``.mmd``) into continuous text.

Like the Markdown rules, each is one native ``regexp_replace``. They expect LF line ends
(``normalize_newlines`` first). ``remove_braced_text`` is an optional last pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papersift.functions.patterns import WS

TITLE_COMMAND = r"(?iu)\\title\{([^}]*)\}"
AUTHOR_COMMAND = r"\\author\{[^}]*\}"
ABSTRACT_ENV = r"(?s)\\begin\{abstract\}(.*?)\\end\{abstract\}"
FOOTNOTE_COMMAND = r"\\footnotetext\{[^}]*\}"
# A command name with its directly adjacent one-line brace groups (possessive, see PIPE_TABLE).
ANY_COMMAND = r"\\[a-zA-Z]+(?:\{[^}\n]*\})*+"
ASTERISKS = r"\*+"
HASH_RUN = "#+" + WS
CODE_FENCE = r"(?s)`{3}.*?`{3}"
EDGE_WS = r"\A" + WS + "+|" + WS + r"+\z"
LINE_BREAK = WS + r"*\n" + WS + "*"
INNER_BRACES = r"\{[^{}]*\}"

# Label that replaces the abstract markers ("ABSTRAK" is Indonesian for abstract).
ABSTRACT_LABEL = "ABSTRAK: "
# Section labels of keyword lists: English, and Indonesian "Kata kunci".
KEYWORDS_LABEL = "Keywords:"
KATA_KUNCI_LABEL = "Kata kunci:"


def _keyword_block(label: str) -> str:
    quoted = r"\Q" + label + r"\E"
    return "(?ius)" + quoted + WS + r"*.*?(\n\n|\z)"


def normalize_newlines(c: Column) -> Column:
    """Turn every CRLF and every lone CR into LF, as a text-mode file read does."""
    return F.regexp_replace(c, r"\r\n?", "\n")


def mmd_unwrap_title(c: Column) -> Column:
    """Replace ``\\title{x}`` by ``x``, in any letter case and across lines."""
    return F.regexp_replace(c, TITLE_COMMAND, "$1")


def mmd_drop_author(c: Column) -> Column:
    """Delete ``\\author{`` through the first closing brace."""
    return F.regexp_replace(c, AUTHOR_COMMAND, "")


def mmd_label_abstract(c: Column) -> Column:
    """Keep the abstract body but replace its begin and end markers by ``ABSTRAK: ``."""
    return F.regexp_replace(c, ABSTRACT_ENV, ABSTRACT_LABEL + "$1")


def mmd_drop_keywords(c: Column) -> Column:
    """Delete a ``Keywords:`` list, any case, to a blank line or the end; an empty list swallows the next paragraph."""
    return F.regexp_replace(c, _keyword_block(KEYWORDS_LABEL), "$1")


def mmd_drop_kata_kunci(c: Column) -> Column:
    """Delete a ``Kata kunci:`` list, any case, to a blank line or the end."""
    return F.regexp_replace(c, _keyword_block(KATA_KUNCI_LABEL), "$1")


def mmd_drop_footnotes(c: Column) -> Column:
    """Delete ``\\footnotetext{`` through the first closing brace, across lines."""
    return F.regexp_replace(c, FOOTNOTE_COMMAND, "")


def mmd_drop_commands(c: Column) -> Column:
    """Delete any backslash command with its adjacent one-line brace arguments."""
    return F.regexp_replace(c, ANY_COMMAND, "")


def mmd_strip_asterisks(c: Column) -> Column:
    """Delete every asterisk and keep the text around it."""
    return F.regexp_replace(c, ASTERISKS, "")


def mmd_strip_hashes(c: Column) -> Column:
    """Delete each run of ``#`` with one following whitespace character, anywhere."""
    return F.regexp_replace(c, HASH_RUN, "")


def mmd_drop_code_blocks(c: Column) -> Column:
    """Delete fenced code blocks between triple backticks, across lines."""
    return F.regexp_replace(c, CODE_FENCE, "")


def join_nonblank_lines(c: Column) -> Column:
    """Trim the lines, drop empty ones and join them with single spaces."""
    return F.regexp_replace(F.regexp_replace(c, EDGE_WS, ""), LINE_BREAK, " ")


def remove_braced_text(c: Column) -> Column:
    """Delete innermost braced groups in one pass, without trimming afterwards."""
    return F.regexp_replace(c, INNER_BRACES, "")


MMD_RULES = (
    mmd_unwrap_title,
    mmd_drop_author,
    mmd_label_abstract,
    mmd_drop_keywords,
    mmd_drop_kata_kunci,
    mmd_drop_footnotes,
    mmd_drop_commands,
    mmd_strip_asterisks,
    mmd_strip_hashes,
    mmd_drop_code_blocks,
    join_nonblank_lines,
)


def clean_mmd_text(c: Column, strip_braces: bool = False) -> Column:
    """All ``.mmd`` rules in order, then optionally one pass of ``remove_braced_text``."""
    for rule in MMD_RULES:
        c = rule(c)
    return remove_braced_text(c) if strip_braces else c
