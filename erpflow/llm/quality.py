"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Besides a weight per feature, every feature has a short vector; the dot
product of two vectors is the weight of their pair.  All pairs together cost
linear time, because the sum over pairs equals half the difference between the
squared sum and the sum of squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import slices, split_words, texts
from erpflow.sources.tables import read_table

BUCKETS = 2048
STATISTICS = 12


def features(docs: list[str], metadata: np.ndarray) -> np.ndarray:
    """One row per text: hashed word frequencies, structure statistics, logarithms of the metadata."""
    out = np.zeros((len(docs), BUCKETS + STATISTICS + metadata.shape[1]), np.float32)
    for row, text in zip(out, docs):
        words = split_words(text)
        hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        n = max(len(words), 1)
        row[:BUCKETS] = np.sqrt(np.bincount(hashes % BUCKETS, minlength=BUCKETS) / n)
        letters = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
        size = max(letters.sum(), 1)
        marks = letters[33:48].sum() + letters[58:65].sum() + letters[91:97].sum() + letters[123:127].sum()
        row[BUCKETS:BUCKETS + STATISTICS] = (
            np.log1p(len(words)), np.log1p(size), size / n / 10, len(np.unique(hashes)) / n,
            np.count_nonzero(hashes[1:] == hashes[:-1]) / n, letters[65:91].sum() / size, letters[48:58].sum() / size,
            marks / size, letters[128:].sum() / size, letters[10] / n, letters[32] / size, letters[[44, 46]].sum() / n)
    out[:, BUCKETS + STATISTICS:] = np.log1p(np.maximum(metadata, 0))
    return out


@dataclass
class FactorisationMachine:
    """Logistic model with pairwise interactions of rank ``factors.shape[1]``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.factors
        return self.bias + x @ self.weights + 0.5 * ((sums ** 2).sum(1) - (x ** 2) @ (self.factors ** 2).sum(1))

    def score(self, raw: np.ndarray) -> np.ndarray:
        x = raw.copy()
        x[:, BUCKETS:] = np.clip((x[:, BUCKETS:] - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def fit(raw: np.ndarray, labels: np.ndarray, rank: int = 8, steps: int = 1400, rate: float = 0.01, decay: float = 1e-4,
        seed: int = 7) -> FactorisationMachine:
    """Minimise the log loss with Adam.  Without any labels every score is one half."""
    rng = np.random.default_rng(seed)
    width = raw.shape[1]
    structure = raw[:, BUCKETS:]
    mean = structure.mean(0) if len(raw) else np.zeros(width - BUCKETS, np.float32)
    scale = structure.std(0) + 1e-3 if len(raw) else np.ones(width - BUCKETS, np.float32)
    x = raw.copy()
    x[:, BUCKETS:] = np.clip((structure - mean) / scale, -8, 8)
    share = (labels.sum() + 1) / (len(labels) + 2)
    values = [np.array(np.log(share / (1 - share)), np.float32), np.zeros(width, np.float32), rng.normal(0, 0.01, (width, rank)).astype(np.float32)]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    while len(x) and step < steps:
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            part, target = x[order[at:at + 256]], labels[order[at:at + 256]]
            model = FactorisationMachine(float(values[0]), values[1], values[2], mean, scale)
            error = ((1 / (1 + np.exp(-np.clip(model.logits(part), -30, 30))) - target) / len(part)).astype(np.float32)
            slopes = [error.sum(), part.T @ error + decay * values[1],
                      part.T @ (error[:, None] * (part @ values[2])) - values[2] * ((part ** 2).T @ error)[:, None] + decay * values[2]]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                values[k] = values[k] - rate * max(0.0, 1 - step / steps) * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(values[0]), values[1], values[2] if len(x) else np.zeros_like(values[2]), mean, scale)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents, picked by a hash of their ids: ``docs`` with a column ``label``."""
    picked = (labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "label").limit(limit))
    return docs.join(F.broadcast(picked), "doc_id")  # its size is bounded by ``limit``


def metadata_of(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    columns = [np.nan_to_num(batch.column(n).to_numpy(zero_copy_only=False).astype(float)) for n in names]
    return np.stack(columns, 1) if columns else np.zeros((batch.num_rows, 0))


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), limit: int = 12_000) -> FactorisationMachine:
    """Fit on at most ``limit`` labelled documents (``labels``: doc_id, label 0 or 1).

    Rows without an id or a label are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = features(texts(batch), metadata_of(batch, metadata)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column("label")], ["x", "label"])

    sample = labelled_sample(docs.select("doc_id", "text", *metadata), labels, limit)
    rows = sample.mapInArrow(run, "x binary, label double").toArrow()
    width = BUCKETS + STATISTICS + len(metadata)
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, width).astype(np.float32)
    y = rows["label"].to_numpy().astype(np.float32)
    order = np.lexsort((y, x[:, BUCKETS], x[:, BUCKETS + 1], x[:, 0]))  # rows arrive in any order
    return fit(x[order], y[order])


def score(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text.

    A missing text counts as empty, missing metadata as 0; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(features(texts(batch), metadata_of(batch, metadata)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text", *metadata).mapInArrow(run, "doc_id long, score double")


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id, F.lit(""))) % folds


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from training."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train(docs, labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label")), ["n_chars"])
    return score(docs, model, ["n_chars"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
