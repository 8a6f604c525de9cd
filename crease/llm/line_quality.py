"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  Its own features and those of the lines before and
after it speak for one label, and a coupling between neighbours keeps labels together.  The
forward-backward pass gives each line's marginal probability of being good, and a
document's score is their mean weighted by line length.

Training takes documents marked good or bad as a whole; their lines inherit the mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.sources.tables import read_table

#: At most this many labelled documents are used for fitting, picked by a hash of their id.
TRAINING_DOCUMENTS = 3_000
#: Documents with a score from here on count as good.
CUTOFF = 0.7

_UPPER, _LOWER, _DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))
_PLAIN = _UPPER + _LOWER + _DIGITS + b" \t\r,.'-" + bytes(range(128, 256))
_FEATURES = 8


def line_features(lines: list[bytes]) -> np.ndarray:
    """A row of features for each line: length, share of capitals, digits and symbols, length
    and variety of words, and how the line ends."""
    found = np.zeros((len(lines), _FEATURES))
    for i, line in enumerate(lines):
        n = len(line)
        if not n:
            continue
        words = line.split()
        upper = n - len(line.translate(None, _UPPER))
        lower = n - len(line.translate(None, _LOWER))
        found[i] = (
            np.log1p(n) / 5,
            upper / (upper + lower + 1),
            (n - len(line.translate(None, _DIGITS))) / n,
            min(1.0, len(line.translate(None, _PLAIN)) / (len(words) + 1)),
            min(3.0, n / (len(words) + 1) / 8),
            1 - len(set(words)) / (len(words) + 1),
            (1 - len(set(words)) / (len(words) + 1)) * np.log1p(len(words)) / 5,
            line.rstrip()[-1:] in (b".", b"?", b"!", b":"),
        )
    return found


def document_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features (with those of both neighbours and a constant) and lengths of the lines."""
    lines = (text or "").encode().split(b"\n")
    own = line_features(lines)
    none = np.zeros((1, _FEATURES))
    around = np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none]), np.ones((len(own), 1))])
    return around, np.array([len(x) + 1 for x in lines], float)


def _passed_on(odds: np.ndarray, coupling: float) -> np.ndarray:
    """What a neighbour with these log odds says of a line."""
    return np.logaddexp(odds + coupling, 0) - np.logaddexp(odds, coupling)


def forward_backward(scores: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that each line of each row hears from before and from after it."""
    before, after = np.zeros_like(scores), np.zeros_like(scores)
    for t in range(1, scores.shape[1]):
        before[:, t] = _passed_on(scores[:, t - 1] + before[:, t - 1], coupling)
        after[:, -t - 1] = _passed_on(scores[:, -t] + after[:, -t], coupling)
    return before, after


def _padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The arrays as rows of one matrix, filled up at the end, and which entries are real."""
    lengths = np.array([len(p) for p in parts])
    real = np.arange(lengths.max()) < lengths[:, None]
    out = np.zeros(real.shape)
    out[real] = np.concatenate(parts)
    return out, real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class LineField:
    """A fitted field: feature weights and the coupling of neighbouring lines."""

    weights: np.ndarray
    coupling: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the length-weighted mean probability of a good line."""
        lines = [document_lines(t) for t in texts]
        out = np.zeros(len(texts))
        size = np.array([int(len(x)).bit_length() for _, x in lines])
        for s in np.unique(size):  # texts with about as many lines go together
            at = np.flatnonzero(size == s)
            scores, real = _padded([lines[i][0] @ self.weights for i in at])
            weight, _ = _padded([lines[i][1] for i in at])
            before, after = forward_backward(scores, self.coupling)
            # Filling has even odds and passes nothing on, so it doesn't count.
            out[at] = (_sigmoid(scores + before + after) * weight * real).sum(axis=1) / weight.sum(axis=1)
        return out


def fit(documents: list[tuple[np.ndarray, int]], steps: int = 250) -> LineField:
    """Maximum likelihood with a small penalty, by Adam over all ``documents`` (features of the
    lines, label).  Without documents every score is even."""
    width = 3 * _FEATURES + 1
    if not documents:
        return LineField(np.zeros(width), 0.0)
    lengths = np.array([len(x) for x, _ in documents])
    x = np.concatenate([x for x, _ in documents])
    y = np.repeat([float(label) for _, label in documents], lengths)
    share = np.repeat(1 / lengths, lengths)  # each document counts alike
    _, real = _padded([np.zeros(n) for n in lengths])
    inner = real[:, 1:]
    theta, m, v = (np.zeros(width + 1) for _ in range(3))
    scores = np.zeros(real.shape)
    for step in range(1, steps + 1):
        scores[real] = x @ theta[:-1]
        before, after = forward_backward(scores, theta[-1])
        line = x.T @ ((y - _sigmoid(scores + before + after)[real]) * share)
        a, b = (scores + before)[:, :-1], (scores + after)[:, 1:]
        equal = _sigmoid(theta[-1] + np.logaddexp(a + b, 0) - np.logaddexp(a, b))
        pairs = ((1 - equal) * inner).sum(axis=1) / lengths
        slope = np.append(line, pairs.sum()) / len(lengths) - 1e-4 * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:-1], float(theta[-1]))


def held_out(id_column: str = "doc_id") -> Column:
    """Documents whose labels are kept for measuring, never for fitting."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_line_field(docs: DataFrame, labels: DataFrame) -> LineField:
    """A field fitted to ``docs`` (doc_id, text) by ``labels`` (doc_id, quality 0 or 1).

    At most ``TRAINING_DOCUMENTS`` labelled documents that are not held out are used, and no
    more rows than that where ids repeat.
    Labels other than 0 and 1, null ones included, are passed over.
    """
    picked = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(TRAINING_DOCUMENTS)
    )

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_lines(t)[0].astype(np.float32).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(found, pa.binary())], names=["doc_id", "quality", "lines"])

    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("doc_id").cast("string"), "quality", "text")
    found = sample.mapInArrow(lines, "doc_id string, quality int, lines binary")
    rows = found.orderBy(F.xxhash64(*found.columns), *found.columns).limit(TRAINING_DOCUMENTS).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], bytes(r["lines"])))
    return fit([(np.frombuffer(r["lines"], np.float32).reshape(-1, 3 * _FEATURES + 1).astype(float), r["quality"]) for r in rows])


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` (any columns, among them text) with ``score``, from 0 to 1, higher for better
    text.  A null text scores like an empty one; an existing column ``score`` is replaced."""
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType(), False)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(field.score(batch["text"].to_pylist()), pa.float64()))

    return docs.mapInArrow(score, schema)


def good_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` (any columns, among them text) without those that score below ``CUTOFF``."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(field.score(batch["text"].to_pylist()) >= CUTOFF, pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a field fitted to the stored labels."""
    docs = read_table(spark, data_dir, "documents")
    field = fit_line_field(docs, read_table(spark, data_dir, "labels"))
    scored = score_documents(docs.select("doc_id", "text"), field)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted")
    )
