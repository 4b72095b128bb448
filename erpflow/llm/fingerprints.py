"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Because the threshold is the same for all texts, the fingerprint of a union is
the union of the fingerprints, and the share of a short text that a long one
contains can be estimated however unequal their lengths are.

Shingles are runs of ``SHINGLE`` characters.  The smallest hash is always kept,
so only the empty text has an empty fingerprint.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import LOWEST, MIX_A, mixed, slices, texts
from erpflow.sources.tables import read_table

SHINGLE = 12
FRACTION = 8  # one hash of so many is kept


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    inverse = np.array([pow(int(MIX_A), -1, 1 << 64)], np.uint64)
    out = []
    for base in (np.array([MIX_A]), inverse):
        steps = np.repeat(base, n)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def sketch(text: str) -> np.ndarray:
    """The kept hashes (unsigned 32-bit, ascending) of a text's shingles; of a shorter text, of the whole."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if not len(letters):
        return np.empty(0, np.uint32)
    size = min(SHINGLE, len(letters))
    up, down = powers(1 << max(12, int(len(letters)).bit_length()))
    sums = np.cumsum(letters * up[:len(letters)])
    sums[size:] -= sums[:-size].copy()
    hashes = (mixed(sums[size - 1:] * down[:len(letters) - size + 1]) >> np.uint64(32)).astype(np.uint32)
    kept = hashes[hashes < (1 << 32) // FRACTION]
    return np.unique(kept if len(kept) else hashes.min(keepdims=True))


def to_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def shared(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; 1 for two empty texts."""
    common = shared(a, b)
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def sampled(hashes: np.ndarray) -> np.ndarray:
    """The hashes below the threshold, without the one that stands for a text that has none there."""
    return hashes[hashes < (1 << 32) // FRACTION]


def containment(a: np.ndarray, b: np.ndarray) -> float | None:
    """Estimated share of ``a`` that ``b`` contains; 1 if ``a`` is empty, None if it is too short to say."""
    if not len(a):
        return 1.0
    known = sampled(a)
    return shared(known, b) / len(known) if len(known) else None


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of both texts together."""
    both = np.union1d(a, b)
    known = sampled(both)
    return known if len(known) else both[:1]


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every text; a missing text counts as empty, other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([to_text(sketch(t)) for t in texts(batch)], pa.string())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Rows in ranges of descending ids, each range ending with a copy (``guest``) of the row that comes after it.

    The range below the last is the first: the order is a ring.  Ranges are cut
    at quantiles of the ids, so one pass moves every text once and no task
    holds more than its share.  Rows without an id come last; rows with equal
    ids follow the order of their texts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("at"), "text")
    edges = np.unique(keyed.approxQuantile("at", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []).astype(np.int64)
    place = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(edges, ids.to_numpy(), "right").astype(np.int32)), "int")
    heads = sorted((r.part, r.head) for r in keyed.select("at", place("at").alias("part")).groupBy("part").agg(F.max("at").alias("head")).collect())
    # The first row of each range also closes the range above it; one row per range.
    closes = {head: heads[(k + 1) % len(heads)][0] for k, (_, head) in enumerate(heads)}
    close = F.pandas_udf(lambda ids: ids.map(closes).astype("Int32"), "int")
    own = keyed.withColumns({"part": place("at"), "closes": close("at")})
    both = F.array_compact(F.array(F.struct("part", F.lit(False).alias("guest")),
                                   F.when(F.col("closes").isNotNull(), F.struct(F.col("closes").alias("part"), F.lit(True).alias("guest")))))
    return (own.select("at", "text", F.inline(both)).repartition(parts, "part")
            .sortWithinPartitions("part", "guest", F.desc("at"), "text"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version whose last third comes from the start of the next text."""
    columns = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row before, until its successor is known
        for batch in slices(batches, budget=2_000_000):
            out = []
            for at, part, guest, text in zip(batch.column("at").to_pylist(), batch.column("part").to_pylist(), batch.column("guest").to_pylist(), texts(batch)):
                marks = sketch(text)
                if held is not None and held[1] == part:
                    other, _, whole, own = held
                    size = len(whole)
                    edited = whole[:size - size // 3] + text[:size // 3]
                    changed = sketch(edited)
                    out.append((None if other == LOWEST else other, size, edited, to_text(own), to_text(changed), likeness(own, changed), likeness(own, marks)))
                held = None if guest else (at, part, text, marks)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))], columns)

    return with_next(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edited text from another one."""
    return compare_edited(read_table(spark, root, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
