"""Helpers shared by the corpus operators: words, batch slicing and stored intermediates."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.session import job_folder

# White space as Unicode defines it (Python's own class has four more characters).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# Knuth-style odd multipliers for mixing 64-bit hashes.
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint dir and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


LOWEST = -(1 << 63)
ROW = ["row_id", "variant"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the order of documents: the id (missing ones first), then a digest of the text for repeated ids.

    The digest has 64 bits of the text's MD5, so billions of rows may share an
    id, or have none, before two different texts are taken for one.
    """
    digest = F.conv(F.substring(F.md5("text"), 1, 16), 16, -10).cast("long")
    return docs.withColumns({"row_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)), "variant": F.coalesce(digest, F.lit(-1))})


def possibly_in(ids: DataFrame, column: str, bits: int = 1 << 24) -> Callable[[Column], Column]:
    """A test that is true for every value of ``ids[column]`` and false for most others.

    It thins out a large side before a join.  The bitmap behind it has a fixed
    size; with very many ids it lets more rows through, but never loses one.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(bits))
    words = ids.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("set")).toArrow()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["set"].to_numpy()
    found = F.pandas_udf(lambda at: pd.Series((bitmap[at.to_numpy() // 64].view(np.uint64) >> (at.to_numpy() % 64).astype(np.uint64)) & np.uint64(1) == 1), "boolean")
    return lambda value: found(F.pmod(F.xxhash64(value), F.lit(bits)))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", budget: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``budget`` bytes of ``column`` (one row at least).

    Per-word arrays are several times larger than their text, so this bounds
    a Python worker's memory whatever the lengths of the documents are.
    """
    for batch in batches:
        sizes = np.nan_to_num(np.asarray(batch.column(column).cast(pa.large_binary()).fill_null(b"").to_pandas().map(len), float))
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // budget)) + 1 if len(sizes) else []
        edges = [0, *cuts, batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a missing text is an empty one."""
    return [t or "" for t in batch.column(column).to_pylist()]


def split_words(text: str) -> list[bytes]:
    """Words as UTF-8: runs without a blank, tab, line feed, vertical tab, form feed or carriage return."""
    return text.encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes that agree between all Python workers of a session.

    Spark fixes PYTHONHASHSEED for its workers; elsewhere the hashes would
    differ between processes, so that is an error.
    """
    if os.environ.get("PYTHONHASHSEED", "random") == "random":
        raise RuntimeError("PYTHONHASHSEED must be fixed for hashes shared between processes")
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser without collisions)."""
    h = (h ^ (h >> np.uint64(30))) * MIX_B
    h = (h ^ (h >> np.uint64(27))) * MIX_A
    return h ^ (h >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words (polynomial in the word hashes)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    h = np.zeros(count, np.uint64)
    for j in range(n):
        h *= MIX_A
        h += hashes[j:j + count]
    return mixed(h)
