"""The decode pass on PDFs built here, and its invariants on the corpus tables.

The PDFs below are made up for the test; the writer emits the plain subset the reader supports.
"""

import gc
import os
import tracemalloc
import weakref
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from papersift.operators import pdf
from papersift.operators.pdf_reader import Document, page_text
from papersift.sources.tables import read_table


def make_pdf(pages, compress=False, break_page=None):
    """A PDF whose page i shows the strings ``pages[i]`` (a list), one text operator each."""
    objs = []
    kids = []
    n = len(pages)
    first_page = 3
    for i, strings in enumerate(pages):
        body = b"BT /F1 12 Tf 72 720 Td " + b" ".join(
            b"(" + s.encode("latin-1").replace(b"(", b"\\(").replace(b")", b"\\)") + b") Tj 0 -14 Td" for s in strings
        ) + b" ET"
        if i == break_page:
            stream = b"<< /Length 12 /Filter /FlateDecode >>\nstream\nnot-deflated\nendstream"
        elif compress:
            data = zlib.compress(body)
            stream = b"<< /Length %d /Filter /FlateDecode >>\nstream\n" % len(data) + data + b"\nendstream"
        else:
            stream = b"<< /Length %d >>\nstream\n" % len(body) + body + b"\nendstream"
        page_id, content_id = first_page + 2 * i, first_page + 2 * i + 1
        kids.append(page_id)
        objs.append((page_id, b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % content_id))
        objs.append((content_id, stream))
    objs.insert(0, (2, b"<< /Type /Pages /Count %d /Kids [%s] >>" % (n, b" ".join(b"%d 0 R" % k for k in kids))))
    objs.insert(0, (1, b"<< /Type /Catalog /Pages 2 0 R >>"))
    out = bytearray(b"%PDF-1.4\n")
    offsets = {}
    for num, body in objs:
        offsets[num] = len(out)
        out += b"%d 0 obj\n" % num + body + b"\nendobj\n"
    xref = len(out)
    size = max(offsets) + 1
    out += b"xref\n0 %d\n0000000000 65535 f \n" % size
    for num in range(1, size):
        out += b"%010d 00000 n \n" % offsets[num]
    out += b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (size, xref)
    return bytes(out)


FILES = [
    (1, make_pdf([["Halo dunia", "baris dua"], ["halaman (dua)"]])),
    (2, make_pdf([[], ["  "], []])),
    (3, make_pdf([["teks"], ["lagi"]], compress=True)),
    (4, make_pdf([["awal"], ["rusak"]], break_page=1)),
    (5, make_pdf([["a"], ["b"]], break_page=0)),
    (6, b"<html>404 Not Found</html>"),
    (7, b""),
    (8, b"%PDF-1.4\n\x00\x01garbage"),
    (9, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame(FILES, "file_id long, content binary")
    counts = {r.file_id: (r.page_count, r.error) for r in pdf.pdf_page_count(df).collect()}
    texts = {r.file_id: (r.text, r.error) for r in pdf.pdf_extract_text(df).collect()}
    flags = {r.file_id: r.has_text for r in pdf.pdf_has_text(df).collect()}
    return counts, texts, flags


def test_page_counts(decoded):
    counts, _, _ = decoded
    assert {k: v[0] for k, v in counts.items()} == {1: 2, 2: 3, 3: 2, 4: 2, 5: 2, 6: 0, 7: 0, 8: 0, 9: 0}
    assert all(counts[k][1] is not None for k in (6, 7, 8, 9))
    assert all(counts[k][1] is None for k in (1, 2, 3, 4, 5))


def test_text_joins_pages_with_trailing_newlines(decoded):
    _, texts, _ = decoded
    assert texts[1] == ("Halo dunia\nbaris dua\nhalaman (dua)\n", None)
    assert texts[2] == ("\n  \n\n", None)
    assert texts[3] == ("teks\nlagi\n", None)
    for k in (4, 5, 6, 7, 8, 9):
        assert texts[k][0] is None and texts[k][1]


def test_has_text_stops_at_first_text_page(decoded):
    _, _, flags = decoded
    assert flags == {1: True, 2: False, 3: True, 4: True, 5: False, 6: False, 7: False, 8: False, 9: False}


def test_corpus_invariants(spark, data_root):
    files = read_table(spark, os.path.join(data_root, "odd"), "crawl_files")
    counts = pdf.pdf_page_count(files)
    texts = pdf.pdf_extract_text(files)
    flags = pdf.pdf_has_text(files)
    j = counts.join(texts.withColumnRenamed("error", "text_error"), "file_id").join(flags, "file_id")
    assert j.count() == files.count()
    assert j.filter(F.col("has_text") & (F.col("page_count") == 0)).count() == 0
    assert j.filter(F.col("text").isNull() != F.col("text_error").isNotNull()).count() == 0
    assert j.filter((F.col("page_count") == 0) & F.col("text").isNotNull()).count() == 0
    assert j.filter("has_text").count() > 0 and j.filter("not has_text").count() > 0


def test_decode_is_one_pass_per_file(spark):
    df = spark.createDataFrame(FILES[:2], "file_id long, content binary")
    decoded = pdf.decode_pdfs(df, pdf.TEXT)
    plan = decoded.select(
        pdf.pages_to_text(F.col("page_texts"), F.col("error")), pdf.has_text_flag(F.col("page_texts")), "page_count"
    )._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PythonMapInArrow") + plan.count("MapInArrow") >= 1
    assert plan.count("MapInArrow") == 1


def test_another_pdf_library_can_take_over(spark):
    def reader(data):  # stands in for a PDF library; the "files" are made up
        class Page:
            def __init__(self, text):
                self.text = text

            def extract_text(self):
                if self.text == "broken":
                    raise ValueError("bad page")
                return self.text

        if not data.startswith(b"pages:"):
            raise ValueError("not mine")
        return [Page(t) for t in data[6:].decode().split("|")]

    rows = [(1, b"pages:a|b"), (2, b"pages: |broken"), (3, b"else"), (4, b"pages: | "), (5, None)]
    files = spark.createDataFrame(rows, "file_id long, content binary")
    assert {r.file_id: r.page_count for r in pdf.pdf_page_count(files, reader).collect()} == {1: 2, 2: 2, 3: 0, 4: 2, 5: 0}
    texts = {r.file_id: (r.text, r.error) for r in pdf.pdf_extract_text(files, reader).collect()}
    assert texts[1] == ("a\nb\n", None) and texts[2] == (None, "ValueError: bad page") and texts[3] == (None, "ValueError: not mine")
    assert {r.file_id for r in pdf.pdf_has_text(files, reader).collect() if r.has_text} == {1}


def test_compressed_objects_are_reported(spark):
    # Only the outline of a file whose catalog lies in an object stream; made up for the test.
    data = b"%PDF-1.5\n1 0 obj\n<< /Type /ObjStm /N 1 /First 4 /Length 0 >>\nstream\n\nendstream\nendobj\ntrailer\n<< /Size 2 >>\nstartxref\n0\n%%EOF\n"
    row = pdf.pdf_page_count(spark.createDataFrame([(1, data)], "file_id long, content binary")).first()
    assert row.page_count == 0 and "unsupported" in row.error


def test_decoding_holds_one_file_at_a_time():
    size, n = 1_000_000, 12
    # Filler bytes, made up for the test; only their number matters.
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([bytes([i]) * size for i in range(n)])], ["file_id", "content"])
    tracemalloc.start()
    rows = list(pdf._decoder(pdf.HAS_TEXT, "content", ["file_id"], None, lambda data: [])(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [i for part in rows for i in part.column("file_id").to_pylist()] == list(range(n))
    assert peak < 4 * size


def test_a_file_leaves_memory_as_soon_as_it_is_read():
    gc.disable()  # what stays now would stay until Python looks for cycles
    try:
        doc = Document(make_pdf([["teks"]], compress=True))
        assert page_text(doc, doc.pages()[0]) == "teks"
        left = weakref.ref(doc)
        del doc
        assert left() is None
    finally:
        gc.enable()


def test_long_texts_are_handed_over_in_parts(monkeypatch):
    monkeypatch.setattr(pdf, "CHARS_AT_ONCE", 10)
    texts = [["empat"], ["lima", "enam"], [], ["tujuh delapan"], ["a"]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array([make_pdf([t]) for t in texts])], ["file_id", "content"])
    parts = list(pdf._decoder(pdf.TEXT, "content", ["file_id"], None, None)(iter([batch])))
    assert [p.column("file_id").to_pylist() for p in parts] == [[0, 1], [2, 3], [4]]
    assert [t for p in parts for t in p.column("page_texts").to_pylist()] == [["\n".join(t)] for t in texts]
