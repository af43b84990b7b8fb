import os

import pytest
from pyspark.sql import functions as F

LONG = "".join(f"Line {i} of a very long text, word{i * 7919 % 997}.\n" for i in range(4000))
# Nulls, empty and blank texts, a repeated row, a repeated id and a null id; all made up.
ODD_ROWS = [
    (1, "A plain text of a few words. And one more sentence!", "en"),
    (2, None, "en"),
    (3, "", None),
    (4, " \n ", "en"),
    (5, LONG, "de"),
    (5, LONG, "de"),
    (6, "naïve café 😀 #*$ <|endoftext|>   x", None),
    (7, "x" * 3000, "en"),
    (7, "another text under the same id", "en"),
    (None, "no id here", "en"),
]
CLASHING = ["doc", "id", "row", "bits", "cell", "anchor", "size", "shard", "slot", "score", "kept", "sequence_id", "_row", "_task"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string, lang string")
    return docs.select("*", *(F.lit(1).alias(c) for c in CLASHING))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
