"""Delete runs of lines that already occurred earlier in the corpus, with DataFrame operations only.

This is a suffix sort by prefix doubling over sequences of line ids.  Lines get
a name by their content; the name of the 2h lines from a place on comes from
the names of its first h and its next h lines.  Places with equal names share a
common prefix of at least that many lines: they are an interval of the suffix
array.  Only places whose name repeats take part in the next round, so the
rounds shrink quickly and end when no longer run repeats.

In every interval the earliest place stays.  The prefixes of all later places,
joined where they touch or overlap, are the maximal repeated runs to delete.
A long line, such as a paragraph, is a run by itself; short and blank lines,
which recur by chance, only count together with a neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.llm.common import ROW, stored, with_row_key
from erpflow.sources.tables import read_table

LONG_WORDS = 20
LONG_CHARS = 120  # about as long, for scripts that set no blanks between words


def lines_of(text: str) -> Column:
    return F.split(text, "\n", -1)


def is_long(line: str) -> Column:
    """Whether a line has ``LONG_WORDS`` words or, without the blanks around it, ``LONG_CHARS`` characters."""
    return F.col(line).rlike(rf"^\s*+(?:\S++\s++){{{LONG_WORDS - 1}}}\S") | (F.length(F.trim(line)) >= LONG_CHARS)


def intervals(names: DataFrame) -> DataFrame:
    """Places whose name occurs more than once, with the earliest place of that name."""
    place = F.struct(*ROW, "line")
    groups = names.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return names.join(groups, "name").select(*names.columns, (place > F.col("first")).alias("later"))


def repeated_runs(docs: DataFrame, shortest: int = 2) -> DataFrame:
    """Maximal runs that occur earlier: row_id, variant, first_line, end_line.

    A run has at least ``shortest`` lines (a power of two), or is a long line.
    """
    names = with_row_key(docs.select("doc_id", "text").where("text IS NOT NULL")).select(*ROW, F.posexplode(lines_of("text")).alias("line", "content"))
    level = stored(intervals(names.select(*ROW, "line", F.xxhash64("content").alias("name"), is_long("content").alias("long"))), "line-names")
    size, found = 1, [level.where("later AND long").select(*ROW, "line", (F.col("line") + 1).alias("end"))]
    while not level.isEmpty():
        if size >= shortest:
            found.append(level.where("later").select(*ROW, "line", (F.col("line") + size).alias("end")))
        following = F.first("name").over(Window.partitionBy(*ROW).orderBy("line").rangeBetween(size, size))
        doubled = level.select(*ROW, "line", "name", following.alias("next")).where("next IS NOT NULL")
        level = stored(intervals(doubled.select(*ROW, "line", F.xxhash64("name", "next").alias("name"))), "line-names")
        size *= 2
    prefixes = found[0]
    for more in found[1:]:
        prefixes = prefixes.unionByName(more)
    prefixes = prefixes.groupBy(*ROW, "line").agg(F.max("end").alias("end"))
    order = Window.partitionBy(*ROW).orderBy("line")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = prefixes.withColumn("opens", F.coalesce(F.col("line") > reach, F.lit(True)).cast("int"))
    return (opened.withColumn("run", F.sum("opens").over(order)).groupBy(*ROW, "run")
            .agg(F.min("line").alias("first_line"), F.max("end").alias("end_line")).drop("run"))


def drop_repeated_runs(docs: DataFrame, shortest: int = 2) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``, plus n_lines and n_removed.

    A run is a long line or at least ``shortest`` lines of any length.
    Documents are ordered by id, one without an id first; runs are judged on the
    input, and may repeat within one document.  A document that only repeats
    earlier ones keeps its row, with an empty text.  Missing texts stay missing,
    with no lines.  Rows with equal ids and texts have the same place, so
    neither is later than the other.  Other columns pass through, whatever their
    names, except that n_lines and n_removed are replaced.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")]).alias("d"), "doc_id", "text")
    runs = repeated_runs(docs, shortest).groupBy(*ROW).agg(F.collect_list(F.struct("first_line", "end_line")).alias("runs"))
    marked = with_row_key(packed).join(runs, ROW, "left")
    kept = F.when(F.col("runs").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda _, i: ~F.exists("runs", lambda r: (i >= r["first_line"]) & (i < r["end_line"]))))
    removed = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["end_line"] - r["first_line"]), F.lit(0))
    return (marked.withColumn("lines", lines_of("text"))
            .select("d", F.array_join(kept, "\n").alias("cut"), F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"), removed.alias("n_removed"))
            .select("d.*", "cut", "n_lines", "n_removed").withColumn("text", F.col("cut")).drop("cut"))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its lines, how many repeat earlier runs, and the digest of the text that is left."""
    return drop_repeated_runs(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.col("n_removed").cast("long").alias("n_removed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
