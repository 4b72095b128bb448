"""Exact similarity join of documents by the Jaccard distance of their word shingles.

The distance is a metric, which decides what never has to be compared:

1. Single shingles are the first pivots.  Rare ones are nearest to the documents
   that hold them, and two similar documents must share one among their rarest
   fifth; so a document joins the regions of those pivots only.  Documents whose
   rarest fifth is theirs alone are similar to nothing and leave here.
2. Regions that touch form a group.  Within a group, documents are the pivots: each
   document goes to its nearest one, and by the triangle inequality also to every
   pivot that a partner of it could be nearest to.  Regions are split again in the
   same way until splitting stops to help, and are then joined exactly.
3. In a large region, a document meets only those that share one of its rarest
   shingles there, and sketches of a few bits per shingle, which never overstate
   a distance, rule out most of these before the sets are compared.

Documents with equal shingle sets are one node throughout, and documents known to
be connected are not compared again, so large groups of copies stay cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.llm.common import ROW, gram_hashes, possibly_in, slices, split_words, stored, texts, with_row_key, word_hashes
from erpflow.llm.graph import components
from erpflow.sources.tables import read_table

WORDS = 5
PERCENT = 80  # similarity that links two documents
FAR = 1 - PERCENT / 100
COUNTED = int(0.3 * 2 ** 64)  # shingles with smaller hashes are counted over the corpus
BLOCK = 3_000_000  # shingles that one task compares at once


def shingles(text: str) -> np.ndarray:
    """Ascending hashes of the distinct runs of ``WORDS`` words; of a shorter text, of the whole; none without words."""
    words = split_words(text)
    hashes = word_hashes([w.lower() for w in words])
    return np.unique(gram_hashes(hashes, min(WORDS, len(hashes)))) if len(words) else np.empty(0, np.uint64)


def set_id(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Row key, doc_id, n_shingles, set_id, and the shingles that may serve as pivots (once per set and slice)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, ids, pivots, seen = [], [], [], set()
            for text in texts(batch):
                grams = shingles(text)
                sizes.append(len(grams))
                ids.append(set_id(grams) if len(grams) else None)
                # All counted shingles, but no fewer than a similar document must share one of.
                n = max(int(np.searchsorted(grams, np.uint64(COUNTED))), len(grams) // 5 + 1)
                pivots.append(None if ids[-1] is None or ids[-1] in seen else grams[:n].view(np.int64))
                seen.add(ids[-1])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, (*ROW, "doc_id")), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(pivots, pa.list_(pa.int64()))],
                [*ROW, "doc_id", "n_shingles", "set_id", "pivots"])

    return with_row_key(docs.select(F.col("doc_id").cast("long"), "text")).select(*ROW, "doc_id", "text").mapInArrow(
        run, "row_id long, variant long, doc_id long, n_shingles long, set_id long, pivots array<long>")


def touching_regions(sets: DataFrame) -> DataFrame:
    """Edges between sets that share a pivot among the rarest fifth of their shingles."""
    held = sets.where("pivots IS NOT NULL").select("set_id", "n_shingles", F.size("pivots").alias("n_pivots"), F.explode("pivots").alias("pivot"))
    counts = held.groupBy("pivot").agg(F.count("*").alias("n")).where("n > 1")
    common = held.join(counts, "pivot").distinct()
    # In ascending order of frequency; a set's own shingles come first and fill their places unseen.
    ranked = common.groupBy("set_id", "n_shingles", "n_pivots").agg(
        F.sort_array(F.collect_list(F.struct("n", "pivot"))).alias("shared"))
    places = F.floor(F.col("n_shingles") / 5) + 1 - (F.col("n_pivots") - F.size("shared"))
    near = ranked.where(places > 0).select("set_id", F.explode(F.slice("shared", F.lit(1), places.cast("int"))).alias("p")).select("set_id", "p.pivot")
    near = stored(near, "jaccard-regions")
    hubs = near.groupBy("pivot").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub <> last")
    return near.join(hubs, "pivot").select(F.col("hub").alias("a"), F.col("set_id").alias("b"))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all spans in a row: ``lengths`` numbers from each of ``starts``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Region:
    """Documents of one group as rows of shared-shingle codes, with the links found so far."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        # Codes ascend with their frequency in the group, and each row starts with its rarest.
        self.codes = np.sort(np.repeat(np.arange(len(sets)), self.sizes) * len(rank) + rank[codes]) % len(rank)
        self.mark = np.zeros(len(rank), bool)
        self.root = np.arange(len(sets))
        self.members = {k: [k] for k in range(len(sets))}

    def measure(self, pivot: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances from ``pivot`` to ``rows``, and which of them are linked to it."""
        own = self.codes[self.starts[pivot]:self.starts[pivot] + self.sizes[pivot]]
        sizes = self.sizes[rows]
        self.mark[own] = True
        common = np.add.reduceat(self.mark[self.codes[spans(self.starts[rows], sizes)]].astype(np.int64), np.cumsum(sizes) - sizes)
        self.mark[own] = False
        union = sizes + self.sizes[pivot] - common
        return 1 - common / union, 100 * common >= PERCENT * union

    def link(self, pivot: int, rows: np.ndarray) -> None:
        roots = {*self.root[rows].tolist(), int(self.root[pivot])}
        largest = max(roots, key=lambda r: len(self.members[r]))
        for root in roots:
            if root != largest:
                moved = self.members.pop(root)
                self.root[moved] = largest
                self.members[largest] += moved

    def sketches(self, rows: np.ndarray, words: int) -> np.ndarray:
        """A column of ``words`` 64-bit words per row: each code flips one bit.

        Two columns differ in no more bits than the sets differ in shingles.
        """
        table = np.zeros((words, len(rows)), np.uint64)
        for some in np.array_split(np.arange(len(rows)), self.sizes[rows].sum() // BLOCK + 1):
            sizes = self.sizes[rows[some]]
            bit = self.codes[spans(self.starts[rows[some]], sizes)] % (64 * words)
            np.bitwise_xor.at(table, (bit // 64, np.repeat(some, sizes)), np.uint64(1) << (bit % 64).astype(np.uint64))
        return table

    def connect_few(self, rows: np.ndarray) -> None:
        """Compare all that is not connected yet: from each document to those still apart from it."""
        left = rows
        while len(left) > 1:
            front, left = [left[0]], left[1:]
            while front and len(left):
                at = front.pop()
                near = (100 * np.minimum(self.sizes[left], self.sizes[at]) >= PERCENT * np.maximum(self.sizes[left], self.sizes[at]))
                if near.any():
                    _, linked = self.measure(at, left[near])
                    found = left[near][linked]
                    self.link(at, found)
                    front.extend(found.tolist())
                    left = left[~np.isin(left, found)]

    def connect(self, rows: np.ndarray) -> None:
        """Compare each document with the smaller ones that share one of its rarest shingles and aren't connected to it yet."""
        rows = rows[np.argsort(self.sizes[rows], kind="stable")]
        sizes = self.sizes[rows]
        # The rarest shingle that two similar documents share is among so many of the smaller one's, and of the larger one's.
        known = sizes * (100 - PERCENT) // (100 + PERCENT) + 1
        asked = sizes * (100 - PERCENT) // 100 + 1
        holders = np.sort(self.codes[spans(self.starts[rows], known)] * len(rows) + np.repeat(np.arange(len(rows)), known))
        least = np.searchsorted(sizes, -(-PERCENT * sizes // 100))
        width = first = 0
        for at, row in enumerate(rows):
            if sizes[at] >= 32 * width:  # sketches have 2 to 4 bits per shingle
                width = 1 << max(int(sizes[at]).bit_length() - 5, 0)
                first = least[at]
                sketch = self.sketches(rows[first:np.searchsorted(sizes, 32 * width)], width)
            codes = self.codes[self.starts[row]:self.starts[row] + asked[at]] * len(rows)
            starts = np.searchsorted(holders, codes + least[at])
            lengths = np.searchsorted(holders, codes + at) - starts
            if lengths.sum() < at - least[at]:
                near = holders[spans(starts, lengths)] % len(rows)
                differ = sketch[:, near - first]
            else:
                near = np.arange(least[at], at)
                differ = sketch[:, least[at] - first:at - first]
            differ = np.bitwise_count(differ ^ sketch[:, at - first, None]).sum(0, dtype=np.int64)
            possible = (100 + PERCENT) * differ <= (100 - PERCENT) * (sizes[near] + sizes[at])
            near, once = np.unique(near[possible], return_index=True)  # several shingles may lead to one document
            left, some = rows[near[np.argsort(differ[possible][once], kind="stable")]], 8
            while len(left := left[self.root[left] != self.root[row]]):
                _, linked = self.measure(row, left[:some])
                if linked.any():
                    self.link(row, left[:some][linked])
                left, some = left[some:], 2 * some

    def join(self, few: int = 48, pivots: int = 12) -> np.ndarray:
        """Find the connected documents: a component number for each row."""
        waiting = [np.arange(len(self.sizes))]
        while waiting:
            rows = waiting.pop()
            if len(rows) < 2 or (self.root[rows] == self.root[rows[0]]).all():
                continue
            if len(rows) <= few:
                self.connect_few(rows)
                continue
            chosen = rows[np.linspace(0, len(rows) - 1, pivots).astype(int)]
            distances = np.empty((len(chosen), len(rows)))
            for k, pivot in enumerate(chosen):
                distances[k], linked = self.measure(pivot, rows)
                self.link(pivot, rows[linked])
            nearest = distances.min(0)
            # A partner of a document is at most FAR away, so its distances differ by no more than that.
            regions = [rows[(d < 1) & (d <= nearest + 2 * FAR + 1e-9)] for d in distances]
            regions.append(rows[nearest >= 1 - FAR - 1e-9])
            if sum(map(len, regions)) > 2 * len(rows) or 2 * max(map(len, regions)) > len(rows):
                self.connect(rows)  # pivots don't tell them apart
            else:
                waiting.extend(r for r in regions if len(r) > 1)
        return self.root


def member_texts(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """part, set_id and text of every member (``groups``: row_id, variant, set_id, part)."""
    wanted = with_row_key(docs.select("doc_id", "text")).where(possibly_in(groups, "row_id")(F.col("row_id")))
    return groups.join(wanted, ROW).select("part", "set_id", "text")


def links_within(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Edges that connect the similar sets of each group (``groups``: row_id, variant, set_id, part)."""
    def run(table: pa.Table) -> pa.Table:
        ids, sets = [], {}
        for wanted, text in zip(table["set_id"].to_pylist(), table["text"].to_pylist()):
            if wanted not in sets:
                grams = shingles(text or "")
                if set_id(grams) == wanted:  # not another row with the same id and checksum
                    sets[wanted] = grams
        ids = sorted(sets)
        roots = Region([sets[i] for i in ids]).join() if ids else []
        pairs = [(i, ids[r]) for i, r in zip(ids, roots) if ids[r] != i]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    return member_texts(groups, docs).groupBy("part").applyInArrow(run, "a long, b long")


def in_blocks(members: DataFrame) -> DataFrame:
    """Row key, set_id and part of every member, with a large group cut into blocks of which every two meet as one part.

    Two blocks that meet are also compared within, so no block needs a part of its own.
    """
    blocks = members.groupBy("part").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    dealt = members.join(blocks, "part").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks")).select(
        "row.row_id", "row.variant", "set_id", "part", "blocks", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return dealt.where("blocks = 1 OR own <> other").select(
        *ROW, "set_id", F.struct("part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("part"))


def linked_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shingle set of every row, and the component and smallest document id of every set."""
    sets = stored(shingle_sets(docs), "jaccard-sets")
    groups = components(touching_regions(sets)).withColumnsRenamed({"node": "set_id", "component": "part"})
    # The row that a set's text is read from has an id if any has, as rows without one may be many.
    firsts = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW)).alias("row"))
    members = stored(groups.join(firsts, "set_id"), "jaccard-groups")
    linked = components(links_within(in_blocks(members), docs)).withColumnsRenamed({"node": "set_id"})
    return sets, firsts.join(linked, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest document id that links reach) of every document.

    ``docs`` has doc_id and text; other columns are ignored.  Documents without
    words, or without a text, have no shingles and are linked with nothing.
    Repeated rows are copies of each other.  A row without an id counts for its
    group, and names it only if no member has an id.
    """
    sets, named = linked_sets(docs)
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = named.join(names, "component").select("set_id", "component_id")
    return sets.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the one with the smallest id.

    Rows without words are similar to nothing and stay.  All columns pass through.
    """
    sets, named = linked_sets(docs)
    rows = sets.select(*ROW, "set_id").join(named.select("set_id", "component"), "set_id", "left")
    first = rows.where("set_id IS NOT NULL").groupBy("component").agg(F.min(F.struct(*ROW)).alias("k")).select("k.*", F.lit(True).alias("stays"))
    wordless = rows.where("set_id IS NULL").select(*ROW, F.lit(False).alias("stays")).distinct()
    packed = with_row_key(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), "doc_id", "text")).drop("doc_id", "text")
    kept = packed.join(first.unionByName(wordless), ROW)
    place = F.row_number().over(Window.partitionBy(*ROW).orderBy("stays"))  # equal rows count as copies
    return kept.withColumn("place", place).where("place = 1 OR NOT stays").select("d.*")


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return similar_documents(read_table(spark, root, "documents"))
