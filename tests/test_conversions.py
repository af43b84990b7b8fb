"""Conversion audits, English paragraphs and file scores against plain Python over small made-up rows."""

import re

from papersift.functions.markdown import clean_markdown_text
from papersift.jobs import screening
from papersift.sources.tables import read_table

MARKDOWN = [
    "The aim of this study\nis on fish.\n\nIkan di laut dan di kali.\n",
    "\n \t\nyang the\n \nof THE sea yang\n\n\n",
    "",
    "   ",
    "no words of either list here",
    "the\n" * 3000 + "\n" + "dan\n" * 3000,
    "satu\r\n\r\nthe of\r\ndua",
]


def test_scores_give_each_file_name_one_point(spark, sf001):
    scores = {r["file_id"]: r for r in screening.quality_score(spark, sf001).collect()}
    rows = screening.listed_files(spark, sf001).collect()
    assert set(scores) == {r["file_id"] for r in rows}
    from urllib.parse import unquote

    name = lambda r: unquote(r["pdf_path"]).rsplit("/", 1)[-1]
    first = {}
    for r in sorted(rows, key=lambda r: (r["pdf_path"].encode(), r["file_id"])):
        first.setdefault(name(r), r["file_id"])
    for r in rows:
        s = scores[r["file_id"]]
        assert s["name_point"] == (first[name(r)] == r["file_id"])
        assert (s["pages_point"], s["language_point"]) == (r["page_count"] > 5, r["is_relevant"] is True)
        assert s["score"] == s["text_point"] + s["pages_point"] + s["language_point"] + s["name_point"]
