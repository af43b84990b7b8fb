"""Hand-derived outputs of the cleaning chains, including the rules' deliberate oddities.

The inputs are made up for the test (Indonesian-looking journal fragments).
"""

import pytest
from pyspark.sql import functions as F

from papersift.functions import markdown as md
from papersift.functions import mmd

GOLDEN = [
    ("md", "# Judul\n\n## Bab\nIsi teks.\n", "Judul Bab Isi teks."),
    ("md", "---\nk: v\n---\n# Judul\nIsi", "# Judul Isi"),
    ("md", "## Bab\nIsi", "# Bab Isi"),
    ("md", "x\n### Tiga\n#### Empat\n## Akhir", "x # Tiga Empat ## Akhir"),
    ("md", "a **tebal** b $x$ c $$y$$ d", "a b c y d"),
    ("md", "a [1] b (c (d) e) ![g](u) f", "a b e) ! f"),
    ("md", "lihat Gambar 2. Grafik\nTabel 1. Data", "lihat Tabel 1. Data"),
    ("md", "a\n| h | i |\n|---|---|\n| 1 | 2 |\nb", "a b"),
    ("md", "a\nKeywords: x, y\n\nb Keywords: z", "a b Keywords: z"),
    ("md", "a\u00a0\u001c b (x\ry) c", "a b c"),
    ("md", "a (x\ny) b", "a (x y) b"),
    ("md", "", ""),
    ("mmd", "\\TITLE{Judul\nPanjang}\n\\author{A}\nIsi", "Judul Panjang Isi"),
    ("mmd", "\\begin{abstract}\nRingkas.\n\\end{abstract}", "ABSTRAK: Ringkas."),
    ("mmd", "a\nkeywords: x\n\nb\nKATA KUNCI: y", "a b"),
    ("mmd", "Keywords:\n\nHilang\n\nTetap", "Tetap"),
    ("mmd", "\\section*{Bab}\n\\subsection{Sub}\nIsi\\footnotetext{n\nm}", "{Bab} Isi"),
    ("mmd", "**tebal** C# dan  dua\n```\nkode\n```\nz", "tebal Cdan  dua z"),
    ("mmd", "\\author{A \\textbf{B} C}\nIsi", "C} Isi"),
    ("braces", "a{b{c}d}e", "a{bd}e"),
    ("braces", "a{x\ny}b", "ab"),
    ("braces", "{Bab} Isi", " Isi"),
]

SINGLE_RULES = [
    (md.md_drop_bold, "a **tebal** b", "a  b"),
    (md.md_drop_bold, "a ****b", "a b"),
    (md.md_drop_brackets, "![g](u)", "!(u)"),
    (md.md_drop_math, "$5 and $6 x", "6 x"),
    (md.md_drop_parentheses, "(c (d) e)", " e)"),
    (md.md_drop_figure_captions, "lihat Gambar 2. Grafik\nTabel 1. Data", "lihat \nTabel 1. Data"),
    (md.md_drop_figure_captions, "Gambar \u0663. x\ny", "\ny"),
    (md.md_drop_tables, "a\n| h | i |\n|---|---|\n| 1 | 2 |\nb", "a\n\nb"),
    (md.md_drop_keywords, "a\nKeywords: x, y\n\nb Keywords: z", "a\n\n\nb Keywords: z"),
    (md.md_strip_front_matter, "---\nk: v\n---\n# Judul\nIsi", "\n# Judul\nIsi"),
    (md.md_unwrap_title, "## Bab\nIsi", "# Bab\nIsi"),
    (md.md_unwrap_title, "# A", "# A"),
    (md.md_unwrap_h4, "##### A\n", "# A\n"),
    (md.md_unwrap_h2, "### Tiga\n", "# Tiga\n"),
    (md.md_unwrap_h2, "x\n## Akhir", "x\n## Akhir"),
    (md.collapse_whitespace, " a \t\r\n b\u00a0", "a b"),
    (md.collapse_whitespace, "a\u200bb\ufeff", "a\u200bb\ufeff"),
    (mmd.mmd_drop_keywords, "Keywords:\n\nHilang\n\nTetap", "\n\nTetap"),
    (mmd.mmd_drop_kata_kunci, "b\nKATA KUNCI: y", "b\n"),
    (mmd.mmd_label_abstract, "\\begin{abstract}\nRingkas.\n\\end{abstract}", "ABSTRAK: \nRingkas.\n"),
    (mmd.mmd_strip_hashes, "C# dan ## Bab #5", "Cdan Bab #5"),
    (mmd.mmd_drop_commands, "\\\\ \\( \\section*{Bab}", "\\\\ \\( *{Bab}"),
    (mmd.mmd_unwrap_title, "\\TITLE{Judul\nPanjang}", "Judul\nPanjang"),
    (mmd.join_nonblank_lines, "tebal Cdan  dua\n\nz", "tebal Cdan  dua z"),
    (mmd.normalize_newlines, "a\r\nb\rc\n", "a\nb\nc\n"),
]


def _apply(spark, fn, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(fn(F.col("t")).alias("out")).first()["out"]


@pytest.mark.parametrize("chain,text,expected", GOLDEN)
def test_golden_chains(spark, chain, text, expected):
    fn = {
        "md": md.clean_markdown_text,
        "mmd": mmd.clean_mmd_text,
        "braces": mmd.remove_braced_text,
    }[chain]
    assert _apply(spark, fn, text) == expected


@pytest.mark.parametrize("fn,text,expected", SINGLE_RULES)
def test_single_rules(spark, fn, text, expected):
    assert _apply(spark, fn, text) == expected


def test_null_stays_null(spark):
    assert _apply(spark, md.clean_markdown_text, None) is None
    assert _apply(spark, mmd.clean_mmd_text, None) is None


def test_cleaners_stay_native(spark):
    df = spark.createDataFrame([("x",)], "t string")
    plan = df.select(md.clean_markdown_text(F.col("t")), mmd.clean_mmd_text(F.col("t"), True))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text
