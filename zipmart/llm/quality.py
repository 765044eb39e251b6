"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a few statistics of its whole text, transformed so that
they are roughly normal.  Both quality classes get a mean and a covariance,
shrunk towards a common and a spherical one.  The score compares the two
normal log-densities at a document's statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.llm.storage import Scratch
from zipmart.llm.wordhash import SPACED_WORD, hash_words, text_chunks

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_BLANK = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
_PROSE_MARK = np.isin(_CODES, [ord(c) for c in ".,;:'\"?-()"])
_SYMBOL = ~(_LETTER | _DIGIT | _BLANK | _PROSE_MARK)
_CLASSES = [_UPPER, _DIGIT, _SYMBOL, _PROSE_MARK, _BLANK, _CODES == 10]

STATISTICS = (
    "words", "word_length", "upper", "digits", "symbols", "marks", "blanks", "line_length",
    "distinct_words", "repeated_triples", "commonest_word", "short_words", "doubled_words",
)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Transformed statistics of each text of a chunk, one row of ``STATISTICS`` a text."""
    words, bounds = hash_words(data, offsets, SPACED_WORD)
    n_bytes, n_words = np.diff(offsets).astype(float), np.diff(bounds).astype(float)
    shares = []
    for wanted in _CLASSES:
        sums = np.concatenate([[0], np.cumsum(wanted[data])])
        shares.append(sums[offsets[1:]] - sums[offsets[:-1]])
    upper, digits, symbols, marks, blanks, breaks = shares
    visible = np.maximum(n_bytes - blanks, 1)
    distinct, repeated, commonest, short = np.zeros((4, len(n_words)))
    doubled = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
    doubled = (doubled[bounds[1:]] - doubled[np.minimum(bounds[:-1] + 1, len(words))]).clip(0) / np.maximum(n_words, 1)
    inside = ~_BLANK[data]
    for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if b - a < 3:
            distinct[k] = 1
            continue
        own = words[a:b]
        _, counts = np.unique(own, return_counts=True)
        triples = own[:-2] * np.uint64(0x9FB21C651E98DF25) + own[1:-1] * np.uint64(0xA0761D6478BD642F) + own[2:]
        distinct[k] = np.log(len(counts)) / np.log(b - a)
        repeated[k] = 1 - len(np.unique(triples)) / len(triples)
        commonest[k] = counts.max() / (b - a)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    lengths = edges[1::2] - edges[::2]
    short_sums = np.concatenate([[0], np.cumsum(lengths <= 3)])
    at = np.searchsorted(edges[::2], offsets)
    short = (short_sums[at[1:]] - short_sums[at[:-1]]) / np.maximum(n_words, 1)

    def share(part: np.ndarray) -> np.ndarray:
        """Square root of a share of the visible bytes; a few bytes say little, so short texts stay near 0."""
        return np.sqrt(part / (visible + 20))

    return np.stack(
        [
            np.log1p(n_words), np.log1p(visible / np.maximum(n_words, 1)), share(upper), share(digits), share(symbols), share(marks), blanks / np.maximum(n_bytes, 1), np.log1p(n_bytes / (breaks + 1)),
            distinct, np.sqrt(repeated), np.sqrt(commonest), short, np.sqrt(doubled),
        ],
        axis=1,
    )


def _document_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            values = text_statistics(data, offsets)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(values)), lists], ["doc_id", "statistics"])


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document; null and empty texts have those of no words."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_document_statistics, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and log weight."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        densities = [
            w - 0.5 * (((statistics - m) @ f.T) ** 2).sum(axis=1) for m, f, w in zip(self.means, self.factors, self.weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each partition's row count, sums and products per class."""
    size = len(STATISTICS) + 1
    sums = np.zeros((2, size, size))
    for batch in batches:
        values = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
        values = np.column_stack([np.ones(len(values)), values])
        labels = batch.column(0).to_numpy()
        for label in (0, 1):
            own = values[labels == label]
            sums[label] += own.T @ own
    yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], ["sums"])


def fit_quality(statistics: DataFrame, labels: DataFrame, own_share: float = 0.7, spherical: float = 0.02) -> QualityModel:
    """Fit both classes on all labelled documents (``doc_id``, ``quality`` 0 or 1).

    A class covariance is ``own_share`` its own and the rest that of both
    classes; then ``spherical`` of it is replaced by equal, independent
    variances (on standardised statistics).  Labels that are null or neither 0
    nor 1 are ignored.  A class without rows gets the common mean and covariance,
    so without any labels every score is 0.5.
    """
    rows = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    size = len(STATISTICS) + 1
    parts = statistics.join(rows, "doc_id").select("quality", "statistics").mapInArrow(_moments, "sums array<double>")
    sums = parts.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(2 * size * size)
    for place, value in sums.collect():  # as many rows as the model has moments
        total[place] = value
    total = total.reshape(2, size, size)

    def moments(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(sums[0, 0], 1)
        mean = sums[0, 1:] / n
        return mean, sums[1:, 1:] / n - np.outer(mean, mean)

    common_mean, common = moments(total.sum(axis=0))
    scale = np.sqrt(np.diag(common).clip(1e-9))
    counts = total[:, 0, 0]
    own = [moments(t) if t[0, 0] else (common_mean, common) for t in total]
    within = sum(n * c for n, (_, c) in zip(counts, own, strict=True)) / max(counts.sum(), 1)
    factors, weights = [], []
    for n, (_, covariance) in zip(counts, own, strict=True):
        mixed = (own_share * covariance + (1 - own_share) * within) / np.outer(scale, scale)
        ball = max(np.trace(mixed) / len(mixed), 1e-6) * np.eye(len(mixed))
        root = np.linalg.cholesky((1 - spherical) * mixed + spherical * ball)
        factors.append(np.linalg.inv(root) / scale)
        weights.append(np.log((n + 1) / (counts.sum() + 2)) - np.log(np.diag(root)).sum())
    return QualityModel(np.array([m for m, _ in own]), np.array(factors), np.array(weights))


def score_quality(documents: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, learnt from ``labels``.

    Only the text is used to score.  Repeated rows get equal scores.
    """
    statistics = scratch.store(document_statistics(documents), "statistics", keep=True)
    model = fit_quality(statistics, labels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], ["doc_id", "score"])

    return statistics.mapInArrow(scored, "doc_id long, score double")


def keep_good(documents: DataFrame, labels: DataFrame, scratch: Scratch, least: float = 0.7) -> DataFrame:
    """The documents with a score of at least ``least``, all columns unchanged.

    The statistics are computed again while filtering, so no text is shuffled.
    """
    statistics = scratch.store(document_statistics(documents), "statistics")
    model = fit_quality(statistics, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(text)):
                good = model.score(text_statistics(data, offsets)) >= least
                yield batch.slice(row, len(good)).filter(pa.array(good))

    text = [c.lower() for c in documents.columns].index("text")
    return documents.mapInArrow(run, documents.schema)
