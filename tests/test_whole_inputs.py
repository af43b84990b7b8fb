"""Whole texts and whole files count, replies are judged whole, and jobs decode only what they return."""

import pytest
from pyspark.sql import functions as F

from papersift.functions.markdown import md_unwrap_h2
from papersift.functions.verdict import parse_verdict
from papersift.jobs import screening
from papersift.operators.language import stopword_shares
from papersift.operators.ocr import stuck_ocr_jobs
from papersift.operators.pdf_reader import read_pdf


def test_shares_cover_the_whole_text(spark):
    stopwords = spark.createDataFrame([("the", "en"), ("yang", "id"), ("a", "en"), ("a", "id")], "word string, lang string")
    docs = spark.createDataFrame([(1, "zzz " * 5000 + "the yang a yang"), (2, None), (3, "The"), (3, "yang")], "file_id long, text string")
    rows = {r.file_id: r for r in stopword_shares(docs, stopwords, n=None).collect()}
    assert (rows[1].tokens, rows[1].share_en, rows[1].share_id) == (5004, 2 / 5004, 3 / 5004)
    assert (rows[2].tokens, rows[2].share_en) == (0, 0.0)
    assert (rows[3].tokens, rows[3].share_en) == (2, 0.5)


@pytest.mark.parametrize(
    "reply, verdict",
    [
        ("true because it is Indonesian", True),
        ('{"answer": false} but maybe true', True),
        ('{"answer": true}', True),
        (' {"answer": false} ', False),
        ("true", False),
        ("true], [1", True),
        ("", False),
        (None, False),
    ],
)
def test_a_reply_is_json_only_as_a_whole(spark, reply, verdict):
    df = spark.createDataFrame([(reply,)], "reply string")
    assert df.select(parse_verdict(F.col("reply"))).first()[0] is verdict


def test_heading_below_an_empty_heading(spark):
    df = spark.createDataFrame([("##\n## Next\nbody\n",)], "text string")
    assert df.select(md_unwrap_h2(F.col("text"))).first()[0] == "Next\nbody\n"


def test_job_without_a_status_reply_is_stuck(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/ocr_replies.parquet").schema
    stuck = stuck_ocr_jobs(spark.read.parquet(f"{sf001}/ocr_replies.parquet").where("kind = 'submit'"), deadline_seconds=-1)
    submitted = spark.read.schema(schema).parquet(f"{sf001}/ocr_replies.parquet").where("kind = 'submit'")
    assert stuck.count() > 0
    assert stuck.agg(F.sum("polls")).first()[0] == 0
    assert stuck.count() <= submitted.count()


def test_trailer_far_from_the_end_of_the_file():
    objects = [b"<< /Type /Catalog /Pages 2 0 R >>", b"<< /Type /Pages /Kids [3 0 R] /Count 1 >>", b"<< /Type /Page /Parent 2 0 R >>"]
    data, offsets = b"%PDF-1.4\n", []
    for i, body in enumerate(objects, 1):
        offsets.append(len(data))
        data += b"%d 0 obj\n%s\nendobj\n" % (i, body)
    table = b"".join(b"%010d 00000 n \n" % o for o in offsets)
    data += b"xref\n0 4\n0000000000 65535 f \n%strailer\n<< /Size 4 /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (table, len(data))
    assert read_pdf(data + b"\0" * 10_000, want_text=False)[0] == 1


def test_listing_and_previews_agree_with_the_screened_table(spark, sf001):
    whole = screening.screen_corpus(spark, sf001).orderBy("pdf_path").collect()
    listed = screening.listed_files(spark, sf001).orderBy("pdf_path").collect()
    assert [(r.pdf_path, r.page_count, r.is_relevant) for r in listed] == [(r.pdf_path, r.page_count, r.is_relevant) for r in whole]
    assert [r.ocr_text for r in screening.preview_rows(spark, sf001, 4).collect()] == [r.ocr_text for r in whole[:4]]
    assert screening.preview_text(spark, sf001, 2, 100).first().pdf_path == whole[2].pdf_path
    found = screening.lookup_document(spark, sf001, whole[1].pdf_path).first()
    assert found.found and found.ocr_text == whole[1].ocr_text
