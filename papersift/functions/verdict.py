"""Reading language-model replies: the boolean verdict and the tagged output block."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papersift.functions.patterns import WS

TAGGED_OUTPUT = r"(?s)<output>(.*?)</output>"
EDGE_WS = r"\A" + WS + "+|" + WS + r"+\z"


def parse_verdict(reply: Column) -> Column:
    """Boolean verdict of a raw reply, with the fallbacks used for broken JSON.

    Valid JSON: an object's ``answer`` when it is a boolean, NULL when it is any other value, and
    false for an object without ``answer`` or a non-object. Invalid JSON: true exactly when the
    lower-cased reply contains ``true``. A NULL reply is false.

    The parser stops after the first JSON value. A reply with more text behind it is told from a
    whole one by wrapping it: both a list and an object around it must still parse.
    """
    whole = (
        F.try_parse_json(F.concat(F.lit("["), reply, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), reply, F.lit("}"))).isNotNull()
    )
    doc = F.when(whole, F.try_parse_json(reply))
    answer = F.try_variant_get(doc, "$.answer", "variant")
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    return (
        F.when(reply.isNull(), F.lit(False))
        .when(doc.isNull(), F.lower(reply).contains("true"))
        .when(~is_object | answer.isNull(), F.lit(False))
        .when(F.schema_of_variant(answer) == "BOOLEAN", answer.cast("boolean"))
        .otherwise(F.lit(None).cast("boolean"))
    )


def extract_tagged_output(reply: Column) -> Column:
    """Trimmed body of the first ``<output>...</output>`` element, else the reply unchanged."""
    inner = F.regexp_replace(F.regexp_extract(reply, TAGGED_OUTPUT, 1), EDGE_WS, "")
    return F.when(reply.rlike(TAGGED_OUTPUT), inner).otherwise(reply)


# Reference SQL (DuckDB) of parse_verdict over a column named reply.
VERDICT_OF_REPLY_SQL = """CASE
        WHEN reply IS NULL THEN false
        WHEN NOT json_valid(reply) THEN contains(lower(reply), 'true')
        WHEN json_type(reply) <> 'OBJECT' THEN false
        WHEN json_type(reply, '$.answer') IS NULL THEN false
        WHEN json_type(reply, '$.answer') = 'BOOLEAN' THEN json_extract(reply, '$.answer')::BOOLEAN
        ELSE NULL END"""

# Whitespace as the cleaning rules define it, in DuckDB's regular-expression syntax.
_WS_SQL = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Zs}]"

PARSE_VERDICT_SQL = (
    "SELECT DISTINCT reply_id, " + VERDICT_OF_REPLY_SQL + " AS verdict FROM verdict_replies"
)

EXTRACT_TAGGED_OUTPUT_SQL = (
    r"""SELECT DISTINCT reply_id,
        CASE WHEN regexp_matches(reply, '(?s)<output>.*?</output>')
             THEN regexp_replace(regexp_extract(reply, '(?s)<output>(.*?)</output>', 1),
                                 '^""" + _WS_SQL + "+|" + _WS_SQL + r"""+$', '', 'g')
             ELSE reply END AS output
    FROM verdict_replies"""
)
