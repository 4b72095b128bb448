"""Remove long passages that occurred earlier, anywhere in the corpus, by a compacted de Bruijn graph.

Every run of ``WINDOW`` words is an edge of a de Bruijn graph (from its first
words to its last).  Edges are kept together along a document for as long as
they share a minimizer, the smallest hash among the short word runs inside
them; equal edges have equal minimizers, so all occurrences of an edge meet in
one task.  There the edge that starts earliest, by document id and position,
stays, and each stretch of later edges is compacted into one piece with its
coordinates.  A join by document puts the pieces of a repeated path together
again and cuts the words that they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import MIX_B, ROW, gram_hashes, mixed, slices, split_words, texts, with_row_key, word_hashes
from erpflow.sources.tables import read_table

WINDOW = 20
SEED = 6  # words in the runs that minimizers come from
TAG = 6  # bytes that tell edges with the same minimizer apart
STRETCH = "minimizer long, row_id long, variant long, start int, edges int, tags binary"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def first_of(values: np.ndarray) -> np.ndarray:
    """For every value, the index of its first occurrence."""
    _, index, inverse = np.unique(values, return_index=True, return_inverse=True)
    return index[inverse]


def stretches(docs: DataFrame) -> DataFrame:
    """Cut every document's edges into stretches with one minimizer.

    A stretch that an earlier row of the same slice has too is known to be a
    copy: it travels without its tags, under a key of its own, so a passage with
    very many copies doesn't gather in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, budget=2_000_000):
            batch = batch.take(pa.array(np.lexsort([batch.column(c).to_numpy() for c in reversed(ROW)])))
            parts = []
            for k, text in enumerate(texts(batch)):
                words = split_words(text)
                if len(words) >= WINDOW:
                    hashes = word_hashes(words)
                    least = sliding_minimum(gram_hashes(hashes, SEED), WINDOW - SEED + 1)
                    cuts = np.flatnonzero(np.diff(least)) + 1
                    starts = np.concatenate([[0], cuts])
                    parts.append((np.full(len(starts), k), starts, np.diff(starts, append=len(least)), least[starts], gram_hashes(hashes, WINDOW)))
            if not parts:
                continue
            rows, starts, edges, keys, hashes = map(np.concatenate, zip(*parts))
            begins = np.cumsum(edges) - edges
            whole = mixed(np.add.reduceat(hashes * (np.arange(len(hashes), dtype=np.uint64) - np.repeat(begins, edges).astype(np.uint64) + MIX_B), begins) ^ keys)
            at = np.stack([batch.column(c).to_numpy()[rows] for c in ROW] + [starts])
            # An equal row has the same stretch at the same place; that is no later copy.
            first = (at == at[:, first_of(whole)]).all(0)
            keys = np.where(first, keys, mixed(whole + np.arange(len(keys), dtype=np.uint64)))
            sizes = np.where(first, edges, 0) * TAG
            data = np.ascontiguousarray(hashes[np.repeat(first, edges)].view(np.uint8).reshape(-1, 8)[:, :TAG])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            tags = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(at[0]), pa.array(at[1]), pa.array(starts.astype(np.int32)),
                                              pa.array(edges.astype(np.int32)), tags], ["minimizer", *ROW, "start", "edges", "tags"])

    return with_row_key(docs.select("doc_id", "text")).select(*ROW, "text").mapInArrow(run, STRETCH)


def later_pieces(cut: DataFrame) -> DataFrame:
    """Stretches of edges that also start earlier: row_id, variant, start, edges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, np.empty(0, np.uint64)  # the minimizer that may go on, its edges so far and where they start
        places = np.empty((3, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            key, row, variant, start, edges = (batch.column(c).to_numpy() for c in ("minimizer", *ROW, "start", "edges"))
            tags = batch.column("tags")
            sizes = pc.binary_length(tags).to_numpy(zero_copy_only=False) // TAG
            open_ = np.flatnonzero(sizes)
            known = np.flatnonzero(sizes == 0)
            out = [(row[known], variant[known], start[known].astype(np.int64), edges[known].astype(np.int64))]
            if len(open_):
                raw = np.frombuffer(b"".join(tags.to_pylist()), np.uint8).reshape(-1, TAG)
                wide = np.zeros((len(raw), 8), np.uint8)
                wide[:, :TAG] = raw
                owner = np.repeat(open_, sizes[open_])
                within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[open_]) - sizes[open_], sizes[open_])
                edge = mixed(wide.view(np.uint64)[:, 0] + key[owner].view(np.uint64) * MIX_B)
                at = np.stack([row[owner], variant[owner], start[owner] + within])
                # Rows come in the order of their places, so an edge's first occurrence is the one that stays.
                edge_all, at_all = np.concatenate([seen, edge]), np.concatenate([places, at], 1)
                origin = first_of(edge_all)[len(seen):]
                later = (at_all[:, origin] != at).any(0)
                opens = np.flatnonzero(later & ~(np.concatenate([[False], later[:-1]]) & (np.diff(owner, prepend=-1) == 0)))
                closes = np.flatnonzero(later & ~(np.concatenate([later[1:], [False]]) & (np.diff(owner, append=-1) == 0)))
                out.append((at[0][opens], at[1][opens], at[2][opens], closes - opens + 1))
                final = key[open_[-1]]
                going = key[owner] == final
                if final != last:
                    seen, places = np.empty(0, np.uint64), np.empty((3, 0), np.int64)
                fresh = going & (origin == np.arange(len(edge)) + len(edge_all) - len(edge))
                last, seen, places = final, np.concatenate([seen, edge[fresh]]), np.concatenate([places, at[:, fresh]], 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], [*ROW, "start", "edges"])

    together = cut.repartition("minimizer").sortWithinPartitions("minimizer", *ROW, "start")
    return together.mapInArrow(run, "row_id long, variant long, start long, edges long")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages that also start earlier: doc_id, n_words, n_removed, kept.

    A word goes if a window of ``WINDOW`` words around it also starts earlier, in
    a document with a smaller id or earlier in the same one; windows are judged
    on the input.  ``kept`` has the remaining words, joined by one blank.  A
    missing text has no words; a document without an id comes before all others.
    Rows with equal ids and texts have the same place, so neither is later.
    Columns other than doc_id and text are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, pieces in zip(texts(batch), batch.column("pieces")):
                words = split_words(text)
                gone = np.zeros(len(words) + 1, np.int64)
                if pieces.is_valid:
                    spans = pieces.values
                    starts = spans.field("start").to_numpy()
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + spans.field("edges").to_numpy() + WINDOW - 1, -1)
                    stay = np.cumsum(gone[:-1]) == 0
                    words = [w for w, s in zip(words, stay.tolist()) if s]
                counts.append(len(gone) - 1)
                removed.append(len(gone) - 1 - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    pieces = later_pieces(stretches(docs)).groupBy(*ROW).agg(F.collect_list(F.struct("start", "edges")).alias("pieces"))
    return (with_row_key(docs.select(F.col("doc_id").cast("long"), "text")).join(pieces, ROW, "left").select("doc_id", "text", "pieces")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string"))


def run_passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and the digest of what is left of every document without repeated passages."""
    return drop_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
