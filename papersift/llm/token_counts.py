"""Token counts per section from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from papersift.llm.storage import text_rows
from papersift.llm.vocabularies import ByteVocabulary


def attribute(ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens per section, for tokens ending at ``ends`` and sections starting at ``starts`` (both bytes).

    Tokens and sections are intervals that each cover the whole text. A token within one section
    counts there. One that crosses boundaries counts where most of its bytes lie, the earlier
    section winning a tie.
    """
    begins = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    for i in np.flatnonzero(first != last):
        cuts = np.concatenate([[begins[i]], starts[first[i] + 1 : last[i] + 1], [ends[i]]])
        first[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(first, minlength=len(starts))


def section_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, section, start, length, n_tokens``: one row per line of every whole text.

    Sections are lines with their line end; ``start`` and ``length`` are UTF-8 bytes. A document is
    encoded once, so its rows add up to its token count, which counts of separately encoded lines
    would not. A null or empty text has one empty section; repeated rows give repeated sections.
    """
    vocabulary = ByteVocabulary.load(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, encoding = vocabulary.encoder(), vocabulary.encoding()
        sizes = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        names = ["doc_id", "section", "start", "length", "n_tokens"]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for i, value in enumerate(part.column(1)):
                    text = value.as_py() or b""
                    lines = np.fromiter((len(line) + 1 for line in text.split(b"\n")), np.int64)
                    lines[-1] -= 1
                    lines = lines[: -1 if len(lines) > 1 and not lines[-1] else None]
                    starts = np.cumsum(lines) - lines
                    tokens = attribute(np.cumsum(sizes[encode(text)]), starts) if text else np.zeros(1, np.int64)
                    rows.append(np.stack([np.full(len(lines), i), np.arange(len(lines)), starts, lines, tokens]))
                i, *columns = np.concatenate(rows, axis=1) if rows else np.empty((5, 0), np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(i)), *map(pa.array, columns)], names)

    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, section long, start long, length long, n_tokens long")
