"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its lower-cased words and the beginnings of its longer words, which
tie inflected and compounded forms together. Beside a weight, each term has a short factor
vector; the products of two terms' factors score their meeting in one document, such as an
insult with a group it is aimed at, which weights alone cannot express.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.tables import runs_of_text

HASH_BITS = 22
PREFIXES = (4, 5, 6)
FACTORS = 4
SAMPLE_ROWS = 20_000
TEXTS_AT_ONCE = 1_000_000  # bytes; the terms of so much text take some 50 MB while they are found
STEPS = 300
TRIMMED = " .,;:!?\"'()[]{}<>«»„“”‚‘’*#$%&|-_\t\r\n"


def _word_terms(word: str) -> list[int]:
    """Hashed terms of one word: the word and its beginnings."""
    if not word:
        return []
    forms = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) >> (32 - HASH_BITS) for f in forms]


def document_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of row and hashed term; only those in the sorted ``known``, if given."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    row = pc.list_parent_indices(split).to_numpy()
    words = pc.list_flatten(split).dictionary_encode()
    terms = [_word_terms(w) for w in pc.utf8_trim(words.dictionary, characters=TRIMMED).to_pylist()]
    lengths = np.array([len(t) for t in terms], np.int64)
    flat = np.array([t for one in terms for t in one], np.int64)
    owner = np.repeat(np.arange(len(terms)), lengths)
    if known is not None:
        kept = np.isin(flat, known)
        flat, owner = flat[kept], owner[kept]
        lengths = np.bincount(owner, minlength=len(terms))
    begins = np.cumsum(lengths) - lengths
    word = words.indices.to_numpy()
    row, word = row[lengths[word] > 0], word[lengths[word] > 0]
    per_word = lengths[word]
    places = np.arange(per_word.sum()) + np.repeat(begins[word] - np.cumsum(per_word) + per_word, per_word)
    pairs = np.unique(np.repeat(row, per_word) << HASH_BITS | flat[places])
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over term pairs of the products of their factors``."""

    terms: np.ndarray  # sorted hashed terms; a term outside them adds nothing
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        at = np.searchsorted(self.terms, term)
        return 1 / (1 + np.exp(-_margins(self.bias, self.weights, self.factors, row, at, rows)[0]))


def _margins(bias, weights, factors, row, at, rows):
    sums = np.stack([np.bincount(row, f[at], rows) for f in factors.T], axis=1)
    squares = np.bincount(row, (factors**2).sum(axis=1)[at], rows)
    return bias + np.bincount(row, weights[at], rows) + ((sums**2).sum(axis=1) - squares) / 2, sums


def _telling_terms(term: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Terms whose documents have another share of positive labels than chance would explain.

    ``term`` has each document's distinct terms, ``toxic`` the label of the document.
    """
    docs = np.bincount(term, minlength=1 << HASH_BITS)
    positive = np.bincount(term[toxic], minlength=1 << HASH_BITS)
    seen = np.flatnonzero(docs)
    docs, positive = docs[seen].astype(float), positive[seen].astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(positive * np.log(positive / docs / share)) + np.nan_to_num((docs - positive) * np.log((1 - positive / docs) / (1 - share)))
    return seen[gain > np.log(max(len(seen), 2))]


def fit(documents: pa.ListArray, labels: np.ndarray, seed: int = 0) -> FactorizationMachine:
    """Fits by full-batch Adam on the logistic loss, given each document's distinct terms.

    Without labels, or without telling terms, the model scores every text by the share of
    positive labels alone (a half, if there are no labels).
    """
    rows = len(labels)
    labels = labels.astype(float)
    share = (labels.sum() + 0.5) / (rows + 1)
    term, lengths = pc.list_flatten(documents).to_numpy(), pc.list_value_length(documents).to_numpy()
    terms = _telling_terms(term, np.repeat(labels > 0, lengths), share)
    is_telling = np.zeros(1 << HASH_BITS, bool)
    is_telling[terms] = True
    kept = np.flatnonzero(is_telling[term])
    row, at = np.searchsorted(np.cumsum(lengths), kept, side="right"), np.searchsorted(terms, term[kept])
    rng = np.random.default_rng(seed)
    values = [np.array([np.log(share / (1 - share))]), np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), FACTORS))]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, STEPS + 1 if len(terms) else 1):
        bias, weights, factors = values
        margin, sums = _margins(bias[0], weights, factors, row, at, rows)
        off = (1 / (1 + np.exp(-margin)) - labels) / rows
        pull = np.bincount(at, off[row], len(terms))
        toward = np.stack([np.bincount(at, off[row] * sums[row, k], len(terms)) for k in range(FACTORS)], axis=1)
        slopes = [np.array([off.sum()]), pull + 1e-5 * weights, toward - factors * pull[:, None] + 1e-4 * factors]
        for value, slope, (first, second) in zip(values, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            value -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return FactorizationMachine(terms, float(values[0][0]), values[1], values[2])


def is_held_out(doc_id):
    """Whether a row's label must not be learnt from: a fifth of the ids, and rows without one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fits on up to ``sample_rows`` labelled documents that are not held out.

    The sample is the labelled ids of lowest hash, so it is the same in every run. An id with
    several labels counts as toxic if one of them says so; null labels are left out. Of several
    rows with one id, the least text is learnt from. Texts become terms on the executors; only
    the sample's terms reach the driver.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # at most sample_rows pairs of numbers, whatever the size of the tables
    sampled = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in runs_of_text(batch.column("text"), TEXTS_AT_ONCE):
                part = batch.slice(first, last - first)
                row, term = document_terms(part.column("text"))
                ends = np.searchsorted(row, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(term, pa.int32()))], ["toxic", "terms"])

    found = sampled.select("toxic", "text").mapInArrow(of_batches, "toxic int, terms array<int>").toArrow()
    terms = pa.chunked_array(found.column("terms").chunks, pa.list_(pa.int32())).combine_chunks()
    return fit(terms, found.column("toxic").to_numpy())


def text_scores(texts: pa.Array, model: FactorizationMachine) -> np.ndarray:
    """The score of each text, worked out for a run of texts at a time."""
    found = [np.zeros(0)]
    for first, last in runs_of_text(texts, TEXTS_AT_ONCE):
        found.append(model.scores(*document_terms(texts.slice(first, last - first), model.terms), last - first))
    return np.concatenate(found)


def _with_scores(docs: DataFrame, model: FactorizationMachine, column: str) -> DataFrame:
    """``docs`` and a score of each whole text; null and empty texts get that of no terms."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(text_scores(pa.array(texts, pa.string(), from_pandas=True), model))

    return docs.withColumn(column, score("text"))


def toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; score from 0 to 1."""
    model = train(docs, labels, sample_rows)
    doc_id = F.col("doc_id").cast("long")
    scored = _with_scores(docs.select(doc_id, "text"), model, "score")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` without those scored 0.5 or more; columns stay as they are."""
    return _with_scores(docs, train(docs, labels, sample_rows), "__toxicity").where("__toxicity < 0.5").drop("__toxicity")
