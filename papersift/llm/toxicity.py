"""Toxicity by multiple-instance learning: sentence scores trained from document labels alone."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, expm1, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papersift.llm.storage import carried_columns, materialise, text_rows
from papersift.session import ship_package

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(4, 9)
CACHED_WORDS = 300_000


def features(word: str) -> list[str]:
    """The word itself and its beginnings, which carry over to inflected and compound forms."""
    return [word, *(f"{word[:n]}-" for n in PREFIXES if n < len(word))]


class WordWeights(dict):
    """Summed feature weight per word, worked out when a word is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = weight = sum(self.weights.get(f, 0.0) for f in features(word))
        return weight


class SentenceModel:
    """Weights of word features; a document is toxic if at least one of its sentences is.

    A sentence's probability is the logistic function of its words' weights, and the document's is
    their noisy-or: one minus the chance that every sentence is harmless.
    """

    def __init__(self, bias: float, weights: dict[str, float]):
        self.bias, self.weights = bias, weights
        self.words = WordWeights(weights)

    def __reduce__(self):
        return SentenceModel, (self.bias, self.weights)

    def score(self, text: str, threshold: float = 0.3) -> tuple[float, list[dict]]:
        """The document's probability, and each sentence at or above ``threshold`` as start, end, score.

        Sentences without a weighted word carry no evidence and leave the score as it is.
        """
        lower = text.lower()
        telling = {w: x for w in set(WORD.findall(lower)) if (x := self.words[w])}
        if not telling:
            return 0.0, []
        safe, found = 0.0, []
        for m in SENTENCE.finditer(lower):
            if own := telling.keys() & WORD.findall(m[0]):
                z = self.bias + sum(telling[w] for w in own)
                safe -= max(z, 0.0) + log1p(exp(-abs(z)))
                p = 1 / (1 + exp(-max(z, -700.0)))
                if p >= threshold:
                    found.append({"start": m.start(), "end": m.end(), "score": p})
        return -expm1(safe), found


def fit(row: np.ndarray, feature: np.ndarray, doc: np.ndarray, labels: np.ndarray, features: int, steps: int = 300) -> tuple[float, np.ndarray]:
    """Bias and weights that make the documents' labels most likely, by gradient ascent.

    Sentence ``row[i]`` holds ``feature[i]``, and sentence s belongs to document ``doc[s]``.
    """
    w, b = np.zeros(features), -3.0
    first, second = np.zeros(features + 1), np.zeros(features + 1)
    for t in range(1, steps + 1):
        z = b + np.bincount(row, w[feature], len(doc))
        p = 1 / (1 + np.exp(-z))
        log_safe = np.bincount(doc, -np.logaddexp(0, z), len(labels))
        pull = np.where(labels > 0, np.exp(log_safe) / np.maximum(-np.expm1(log_safe), 1e-9), -1.0)
        at_sentence = pull[doc] * p
        slope = np.append(np.bincount(feature, at_sentence[row], features) - 0.3 * w, at_sentence.sum()) / len(labels)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        w, b = w + move[:-1], b + move[-1]
    return float(b), w


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and in how many toxic ones, each feature occurs."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            seen, hits = Counter(), Counter()
            for text, toxic in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                own = {f for w in set(WORD.findall(text.lower())) for f in features(w)}
                seen.update(own)
                if toxic:
                    hits.update(own)
            arrays = [pa.array(list(seen)), pa.array(list(seen.values()), pa.int64()), pa.array([hits[f] for f in seen], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["feature", "seen", "hits"])


def _sentences(index: dict[str, int]):
    """The chosen features of every sentence that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = {w: ids for w in set(WORD.findall(text.lower())) if (ids := {index[f] for f in features(w) if f in index})}
                found = [words.keys() & WORD.findall(s) for s in SENTENCE.findall(text.lower())] if words else []
                rows.append((toxic, [sorted(set().union(*map(words.get, own))) for own in found if own]))
            columns = zip(*rows) if rows else [[], []]
            kinds = [pa.int32(), pa.list_(pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["toxic", "sentences"])

    return run


def train(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 8_000, kept_features: int = 4_000, evidence: float = 4.0
) -> SentenceModel:
    """Fit on at most ``sample_docs`` labelled documents, taken by a hash of their id.

    ``labels`` has ``doc_id, toxic``; rows with a null in either are left out. Only features whose
    link with the label is at least ``evidence`` standard deviations get a weight, and at most the
    ``kept_features`` strongest. Texts stay in the tasks; the driver gets the chosen features of
    their sentences. With one label value only, or no label, nothing is learned and all scores are 0.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    toxic = (F.col("toxic") > 0).cast("int").alias("toxic")
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    sample = materialise(texts.join(F.broadcast(chosen), "doc_id").select("text", toxic).repartition(8), "labelled")
    n, positive = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < positive < n:
        return SentenceModel(0.0, {})
    counted = sample.mapInArrow(_feature_counts, "feature string, seen long, hits long").groupBy("feature")
    expected = F.col("seen") * (positive / n)
    strength = F.abs(F.col("hits") - expected) / F.sqrt(expected * (1 - positive / n) + 1)
    telling = (
        counted.agg(F.sum("seen").alias("seen"), F.sum("hits").alias("hits"))
        .where((F.col("seen") >= 3) & (strength >= evidence))
        .orderBy(strength.desc(), "feature")
        .limit(kept_features)
    )
    names = telling.select("feature").toArrow().column(0).to_pylist()
    if not names:
        return SentenceModel(0.0, {})
    found = sample.mapInArrow(_sentences({f: i for i, f in enumerate(names)}), "toxic int, sentences array<array<int>>").toArrow()
    per_doc = found.column("sentences").combine_chunks()
    per_sentence = per_doc.flatten()
    doc = np.repeat(np.arange(len(per_doc)), per_doc.value_lengths().to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(per_sentence)), per_sentence.value_lengths().to_numpy(zero_copy_only=False))
    bias, weights = fit(row, per_sentence.flatten().to_numpy(), doc, found.column("toxic").to_numpy(), len(names))
    return SentenceModel(bias, dict(zip(names, weights.tolist())))


def score_documents(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """``doc_id, score, sentences``: each whole text's probability and its offending sentences.

    ``sentences`` gives start and end (characters of the lower-cased text) and score of every sentence at or above 0.3. A null
    or empty text scores 0; repeated rows are scored each for itself. With ``carry`` each text comes
    along as bytes, and the other columns of ``docs`` in a struct ``row``.
    """
    carried = ["row", "text"] if carry else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scores, found = zip(*(model.score((t.as_py() or b"").decode("utf-8", "replace")) for t in batch.column(1))) if len(batch) else ((), ())
            arrays = [batch.column(0), pa.array(scores, pa.float64()), pa.array(found, kind), *map(batch.column, carried)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "score", "sentences", *carried])

    rows = text_rows(docs, id_col, text_col, *(carried_columns(docs, text_col) if carry else []))
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))
    schema = [rows.schema["doc_id"], T.StructField("score", T.DoubleType()), T.StructField("sentences", spans), *(rows.schema[c] for c in carried)]
    return rows.mapInArrow(run, T.StructType(schema))
