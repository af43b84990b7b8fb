"""Tree scans, validation, the collation manifest and subset summaries against plain Python."""

import os
import unicodedata
from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq
import pytest

from papersift.jobs import corpus
from papersift.operators.assemble import common_root
from papersift.operators.pdf_reader import read_pdf
from papersift.sources.tables import crawl_listing


def _clean(path):
    bare = path[5:] if path.startswith("file:") else path
    out, i = bytearray(), 0
    while i < len(bare):
        if bare[i] == "%" and all(c in "0123456789abcdefABCDEF" for c in bare[i + 1:i + 3]) and len(bare) - i >= 3:
            out += unquote_to_bytes(bare[i:i + 3])
            i += 3
        else:
            out += bare[i].encode()
            i += 1
    return out.decode("utf-8", "replace")


def _has_text(content):
    if not content:
        return False
    n, pages, err = read_pdf(content)
    if err is not None or pages is None:
        return False
    for p in pages:
        if p is None:
            return False
        if any(not (c in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85" or unicodedata.category(c) == "Zs") for c in p):
            return True
    return False


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tree(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    rows = pq.read_table(os.path.join(root, "crawl_files.parquet")).to_pylist()
    top = common_root(crawl_listing(spark, root))
    for r in rows:
        r["clean"] = _clean(r["path"])
        r["name"] = r["clean"].rsplit("/", 1)[-1]
        r["folder"] = r["clean"].rsplit("/", 1)[0] if "/" in r["clean"] else ""
    return root, top, rows


def _in_tree(r, top):
    return r["clean"].startswith(top + "/") and r["name"].lower().endswith(".pdf")


def test_scan_pdf_tree(spark, tree):
    root, top, rows = tree
    want = sorted((r["path"], r["name"], r["folder"]) for r in rows if _in_tree(r, top))
    got = sorted(tuple(x) for x in corpus.scan_pdf_tree(spark, root).collect())
    assert got == want and got


def test_scan_pdfs_one_folder(spark, tree):
    root, _, rows = tree
    folder = max({r["folder"] for r in rows}, key=lambda f: sum(r["folder"] == f for r in rows))
    want = sorted(
        r["path"] for r in rows
        if r["folder"] == folder and r["name"].endswith(".pdf") and r["name"][:1] not in "._" and r["length"] > 0
    )
    assert sorted(r.path for r in corpus.scan_pdfs(spark, root, folder).collect()) == want


def test_limit_candidates(spark, tree):
    root, top, rows = tree
    paths = sorted((r["path"] for r in rows if _in_tree(r, top)), key=str.encode)
    assert [r.path for r in corpus.limit_candidates(spark, root, 5).collect()] == sorted(paths[:5])
    assert corpus.limit_candidates(spark, root, None).count() == len(paths)


def test_valid_pdfs_and_manifest(spark, tree):
    root, top, rows = tree
    cands = [r for r in rows if _in_tree(r, top)]
    valid = {r["path"] for r in cands if _has_text(r["content"])}
    got = corpus.filter_valid_pdfs(spark, root).collect()
    assert {r.path for r in got} == valid
    manifest = corpus.collate_corpus(spark, root).collect()
    names = [r["name"] for r in rows if r["name"].lower().endswith(".pdf")]
    assert sorted(r.file_name for r in manifest) == sorted(names)
    assert all(r.copied == r.has_text and (r.dest_name is not None) == r.has_text for r in manifest)
    dests = [r.dest_name for r in manifest if r.copied]
    assert len(dests) == len(set(dests))
    summary = corpus.collation_summary(spark, root).first()
    assert (summary.files_found, summary.files_copied) == (len(manifest), len(dests))
    assert summary.files_rejected == summary.files_found - summary.files_copied


def test_subset_summary(spark, tree):
    root, _, _ = tree
    copied = corpus.collation_summary(spark, root).first().files_copied
    s = corpus.subset_summary(spark, root, size=7).first()
    k = -(-copied // 7)
    assert (s.total_files, s.subsets, list(s.names)) == (copied, k, [f"subset_{i}" for i in range(1, k + 1)])


def test_export_subsets(spark, tree):
    root, _, _ = tree
    got = corpus.export_subsets(spark, root, size=7).collect()
    split = {r.dest_name: r.subset_id for r in corpus.split_into_subsets(spark, root, size=7).collect()}
    assert {r.dest_name: r.subset_id for r in got} == split
    assert all(r.length >= 0 for r in got)
