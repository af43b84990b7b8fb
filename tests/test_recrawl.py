"""Failed downloads by address, over made-up file contents."""

from datetime import datetime, timedelta

from papersift.operators.recrawl import recrawl_list
from papersift.sources.tables import CRAWL_FILES, read_table

AT = datetime(2024, 1, 1)
SCHEMA = "file_id long, path string, modification_time timestamp, length long, content binary"


def test_reason_of_the_latest_download(spark, sf001):
    good = bytes(read_table(spark, sf001, CRAWL_FILES).where("path LIKE '%.pdf' AND length > 5000").orderBy("file_id").first()["content"])
    contents = [
        ("b1/s/a.pdf", b""),
        ("b1/s/b.pdf", b"%PDF-1.4 cut"), ("b2/s/b.pdf", b"\r\n <!doctype HTML><p>busy"),
        ("b1/s/c.pdf", b" " * 5000 + b"<HTML>"),
        ("b1/s/d.PDF", b"x" * 1019 + b"%PDF-"), ("b1/s/e.pdf", b"x" * 1020 + b"%PDF-"),
        ("b1/s/f.pdf", good), ("b2/s/f.pdf", b""),
        ("b1/s/g.txt", b""), ("b1/s/.h.pdf", b""), ("b1/s/i%20j.pdf", b"no"),
        ("b1/s/k.pdf", b"%PDF-1.5\n1 0 obj\n<< /Type /ObjStm /N 1 /First 4 /Length 4 >>\nstream\n2 0 \nendstream\nendobj\n%%EOF"),
    ]
    rows = [(i, f"file:/data/scrape/{p}", AT + timedelta(days=i), len(c), c) for i, (p, c) in enumerate(contents)]
    got = {r["address"]: (r["downloads"], r["reason"]) for r in recrawl_list(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "s/a.pdf": (1, "empty"), "s/b.pdf": (2, "web_page"), "s/c.pdf": (1, "web_page"), "s/d.PDF": (1, "damaged"),
        "s/e.pdf": (1, "other"), "s/i j.pdf": (1, "other"), "s/k.pdf": (1, "unsupported"),
    }


def test_no_files(spark):
    assert recrawl_list(spark.createDataFrame([], SCHEMA)).collect() == []
