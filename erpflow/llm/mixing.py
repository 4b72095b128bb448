"""Mix sources to target weights with an evenly spread, repeatable schedule.

The mix is a row of equal slots.  Slot number i belongs to the source whose
share of the cumulative weights holds the point i * golden ratio modulo 1;
these points are spread so evenly that any stretch of the mix has nearly the
right shares.  Each source's documents are shuffled once by a hash and cut into
blocks of the same number of words, and the n-th slot of a source takes its
n-th block, starting over when the source is used up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import ROW, stored, with_row_key
from erpflow.operators.scan import running_total
from erpflow.sources.tables import read_table

GOLDEN = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share out the total size by weight; no source gets over ``most`` times its size, the rest share the excess."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_ and left > 0:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        if not full:
            for i in open_:
                out[i] = left * weights[i] / weight
            break
        for i in full:
            out[i] = float(most * sizes[i])
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def slot_sources(spark: SparkSession, slots: int, goals: Sequence[float]) -> DataFrame:
    """slot and source_no of every slot, from golden-ratio points in the cumulative targets."""
    steps = np.cumsum(goals) / sum(goals)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            points = (ids * GOLDEN) % 1.0
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.minimum(np.searchsorted(steps, points, "right"), len(steps) - 1).astype(np.int32))],
                                             ["slot", "source_no"])

    return spark.range(slots).mapInArrow(run, "slot long, source_no int")


def schedule(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), block: int = 1024, most: int = 3, seed: int = 0) -> DataFrame:
    """Which words of which document fill which slot of the mix.

    ``docs`` has doc_id, text and source; other columns are ignored.  Sources
    follow the order of their names, a missing one last, and take ``weights`` in
    turn; there must be few enough of them for a broadcast.  The mix has as many words as ``docs``; a source's target is at most
    ``most`` times its size.

    Returns one row per document and slot that it fills: its key (row_id, variant), doc_id, source, size,
    source_size, target, begin (where the document lies in its source's shuffled
    row of words), slot, words (taken by this slot).  Documents that no slot takes have one row
    with slot NULL and words 0, so have empty and missing texts.  Equal inputs
    give equal schedules.
    """
    spark = docs.sparkSession
    rows = with_row_key(docs.select(F.col("doc_id").cast("long"), "text", "source")).select(
        *ROW, "doc_id", "source", word_count("text").alias("size"), F.xxhash64(F.lit(seed), *ROW).alias("shuffled"))
    per_source = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source))
    goals = targets([r["size"] for r in per_source], [weights[i % len(weights)] for i in range(len(per_source))], most)
    table = spark.createDataFrame([(i, r.source, r["size"], g) for i, (r, g) in enumerate(zip(per_source, goals))],
                                  "source_no int, source string, source_size long, target double")
    rows = rows.join(F.broadcast(table), rows["source"].eqNullSafe(table["source"])).drop(table["source"])

    # Where each document begins in its source's shuffled row of words; hash ranges split a large source.
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(c) for c in ("shuffled", *ROW)]
    laid = running_total(rows, ["source_no"], order, {"upto": F.col("size")},
                         split=F.floor(F.col("shuffled") / F.lit(2.0 ** 64 / ranges)), null_safe=False)
    laid = stored(laid.withColumn("begin", F.col("upto") - F.col("size")), "mixing-rows")

    total = sum(goals)
    slots = math.ceil(total / block)
    if not slots:
        return laid.select(*ROW, "doc_id", "source", "size", "source_size", "target", "begin", F.lit(None).cast("long").alias("slot"), F.lit(0).cast("long").alias("words"))
    # The n-th slot of a source: slots are counted in chunks, so a large source has no single counter.
    assigned = running_total(slot_sources(spark, slots, goals), ["source_no"], [F.col("slot")], {"nth": F.lit(1)},
                             split=F.floor(F.col("slot") / max(1, slots // ranges)), null_safe=False)
    assigned = stored(assigned.select("source_no", "slot", "nth"), "mixing-slots")
    # The points miss a target by a few slots at most; closing slots make it exact.
    counts = table.join(assigned.groupBy("source_no").agg(F.count("*").alias("n")), "source_no", "left")
    need, n = F.ceil(F.round("target") / block), F.coalesce("n", F.lit(0))
    closing = counts.where(need > n).select("source_no", F.explode(F.sequence(n + 1, need)).alias("nth"), n.alias("n")).select(
        "source_no", (slots + (F.col("nth") - F.col("n")) * len(goals) + F.col("source_no")).alias("slot"), "nth")
    assigned = assigned.unionByName(closing)
    turns = assigned.join(F.broadcast(table), "source_no").select(
        "source_no", "slot", ((F.col("nth") - 1) * block).alias("from"),
        F.least(F.col("nth") * block, F.round("target").cast("long")).alias("to"), "source_size").where("from < to")
    # A block may run over the end of its source: then its second part begins the source anew.
    parts = turns.select("source_no", "slot", F.explode(F.expr(
        "transform(sequence(from div source_size, (to - 1) div source_size), p -> "
        "struct(greatest(from - p * source_size, 0L) AS lo, least(to - p * source_size, source_size) AS hi))")).alias("r")).select("source_no", "slot", "r.*")
    cells = parts.select("*", F.explode(F.expr(f"sequence(lo div {block}, (hi - 1) div {block})")).alias("cell"))
    pieces = laid.where("size > 0").select("*", F.explode(F.expr(f"sequence(begin div {block}, (upto - 1) div {block})")).alias("cell"))
    low = F.greatest("begin", "lo", F.col("cell") * block)
    high = F.least("upto", "hi", (F.col("cell") + 1) * block)
    filled = pieces.join(cells, ["source_no", "cell"], "left").withColumn("words", high - low)
    taken = F.col("slot").isNotNull() & (F.col("words") > 0)
    columns = [*ROW, "doc_id", "source", "size", "source_size", "target", "begin"]
    return (filled.select(*columns, F.when(taken, F.col("slot")).alias("slot"), F.when(taken, F.col("words")).otherwise(0).cast("long").alias("words"))
            .unionByName(laid.where("size = 0").select(*columns, F.lit(None).cast("long").alias("slot"), F.lit(0).cast("long").alias("words"))))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix has them: each row as often as its text is taken, rounded to whole texts.

    All columns pass through.  Rows that the mix takes less than half of go.
    """
    taken = schedule(docs, **options).groupBy(*ROW).agg(F.try_divide(F.sum("words"), F.max("size") * F.count_distinct("begin")).alias("share"))
    packed = with_row_key(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), "doc_id", "text")).drop("doc_id", "text")
    return (packed.join(taken.where("share >= 0.5").select(*ROW, F.round("share").cast("int").alias("copies")), ROW)
            .select("d", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("d.*"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its size, its source's size and target, and the words that the mix takes from it."""
    # Documents without words take no room, so equal ones begin at the same place; a number tells them apart.
    mix = schedule(read_table(spark, root, "documents")).withColumn("wordless", F.when(F.col("size") == 0, F.monotonically_increasing_id()))
    return (mix.groupBy("source", "begin", "doc_id", "wordless", "size", "source_size", "target").agg(F.sum("words").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))
