"""Screening, extraction and their audits against a brute-force version of the same rules.

The brute-force side decodes every file in plain Python, resolves the reply logs with the
reference SQL in DuckDB and applies the stage rules row by row; the Spark side runs the jobs.
"""

import os
import unicodedata
from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq
import pytest

from papersift.jobs import screening
from papersift.operators import language as language_ops
from papersift.operators import ocr
from papersift.operators.pdf_reader import read_pdf
from tests.compare import duck


def _is_ws(c):
    return c in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85" or unicodedata.category(c) == "Zs"


def _clean(path):
    bare = path[5:] if path.startswith("file:") else path
    out, i = bytearray(), 0
    while i < len(bare):
        if bare[i] == "%" and len(bare) - i >= 3 and all(c in "0123456789abcdefABCDEF" for c in bare[i + 1:i + 3]):
            out += unquote_to_bytes(bare[i:i + 3])
            i += 3
        else:
            out += bare[i].encode()
            i += 1
    return out.decode("utf-8", "replace")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, data_root):
    root = os.path.join(data_root, request.param)
    con = duck(root)
    verdicts = {r[0]: r[1] for r in con.sql(language_ops.CLASSIFY_LANGUAGE_SQL).fetchall()}
    outcomes = {r[0]: (r[2], r[3]) for r in con.sql(ocr.OCR_TO_MARKDOWN_SQL).fetchall()}
    files = pq.read_table(os.path.join(root, "crawl_files.parquet")).to_pylist()
    rows = []
    for f in files:
        n, pages, err = read_pdf(f["content"]) if f["content"] else (0, None, "empty")
        text = None if err is not None or pages is None else "".join(p + "\n" for p in pages)
        has_text = False
        if err is None and pages is not None:
            for p in pages:
                if p is None:
                    break
                if any(not _is_ws(c) for c in p):
                    has_text = True
                    break
        name = _clean(f["path"]).rsplit("/", 1)[-1]
        rows.append(dict(f, pages=n if err is None else 0, text=text, has_text=has_text, name=name,
                         site=_clean(f["path"]).split("/")[4] if len(_clean(f["path"]).split("/")) > 4 else None))
    return root, rows, verdicts, outcomes


def _candidate(r):
    return r["name"].endswith(".pdf") and r["name"][:1] not in (".", "_") and r["length"] > 0


def test_screen_corpus(spark, world):
    root, rows, verdicts, _ = world
    want = sorted(
        (r["path"], r["pages"], verdicts.get(r["file_id"]), r["text"])
        for r in rows if _candidate(r) and 3 <= r["pages"] <= 499
    )
    got = sorted(tuple(x) for x in screening.screen_corpus(spark, root).select(
        "pdf_path", "page_count", "is_relevant", "ocr_text").collect())
    assert got == want


def test_stage_counts(spark, world):
    root, rows, verdicts, outcomes = world
    cands = [r for r in rows if _candidate(r)]
    in_range = [r for r in cands if 3 <= r["pages"] <= 499]
    relevant = [r for r in in_range if verdicts.get(r["file_id"]) is True]
    converted = [r for r in relevant if outcomes.get(r["file_id"], (None,))[0] is not None]
    want = [len(cands), len(in_range), sum(r["text"] is not None for r in in_range),
            sum(verdicts.get(r["file_id"]) is not None for r in in_range), len(relevant), len(converted),
            len(converted), len(relevant)]
    got = screening.stage_counts(spark, root).orderBy("step").collect()
    assert [r.stage for r in got] == screening.STAGES
    assert [r.n for r in got] == want


def test_site_yield(spark, world):
    root, rows, verdicts, outcomes = world
    want = {}
    for r in rows:
        s = want.setdefault(r["site"], [0] * 6)
        s[0] += 1
        s[1] += r["name"].lower().endswith(".pdf")
        s[2] += r["has_text"]
        s[3] += 3 <= r["pages"] <= 499
        s[4] += verdicts.get(r["file_id"]) is True
        s[5] += outcomes.get(r["file_id"], (None,))[0] is not None
    got = {r.site: list(r)[1:] for r in screening.site_yield(spark, root).collect()}
    assert got == want
