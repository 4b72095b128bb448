"""Fill-in-the-middle texts: a middle part moves to the end, behind markers, so that a model learns to fill gaps.

Cuts fall between words.  To find the n-th word's end without scanning every
text in full, texts are cut into chunks where a rolling hash of their bytes
says so; equal passages then give equal chunks wherever they stand.  Each task
remembers what it has counted per chunk, looked up by the chunk's content, and
running sums over a text's chunks lead to the one that holds a cut.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import slices, texts
from erpflow.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LETTER_START = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a code point
BYTE_HASH = np.random.default_rng(5).integers(1, 1 << 32, 256, dtype=np.uint32)


class Counts(NamedTuple):
    """What combining chunks needs to know of one."""

    chars: int
    word_ends: int  # words that end before the chunk's last byte
    opens_blank: bool
    closes_blank: bool


def word_ends(chunk: np.ndarray) -> np.ndarray:
    """Offsets behind the words that a blank ends within the chunk."""
    blank = BLANK[chunk]
    return np.flatnonzero(~blank[:-1] & blank[1:]) + 1


class ChunkCounts(dict[bytes, Counts]):
    """Counts per chunk content; emptied when the contents exceed ``limit`` bytes."""

    limit = 48_000_000

    def __init__(self) -> None:
        super().__init__()
        self.held = 0

    def __missing__(self, content: bytes) -> Counts:
        chunk = np.frombuffer(content, np.uint8)
        counts = Counts(int(np.count_nonzero(LETTER_START[chunk])), len(word_ends(chunk)), bool(BLANK[chunk[0]]), bool(BLANK[chunk[-1]]))
        if len(content) <= 65_536:
            if self.held > self.limit:
                self.clear()
                self.held = 0
            self[content] = counts
            self.held += len(content) + 200
        return counts


def chunk_ends(data: np.ndarray, mean: int = 1024) -> list[int]:
    """Ends of the chunks: behind every 16 bytes whose hash is 0 modulo ``mean`` (a power of two), and at the end."""
    h = BYTE_HASH[data]
    for shift in (1, 2, 4, 8):
        if len(h) > shift:
            h = h[:-shift] * np.uint32(pow(0x01000193, shift, 1 << 32)) + h[shift:]
    hits = np.flatnonzero((h >> np.uint32(16)) % np.uint32(mean) == 0) + 16 if len(data) > 16 else np.empty(0, int)
    return [*hits[hits < len(data)].tolist(), len(data)]


class Units:
    """The units of one text (a word with the blanks before it, or blanks at the end), counted by chunks."""

    def __init__(self, text: bytes, known: ChunkCounts):
        self.text, self.starts = text, [0]
        self.parts: list[Counts] = []
        if text:
            for end in chunk_ends(np.frombuffer(text, np.uint8)):
                self.parts.append(known[text[self.starts[-1]:end]])
                self.starts.append(end)
        self.ends, self.chars = [0], [0]  # up to each chunk's end
        for k, part in enumerate(self.parts):
            closed = not part.closes_blank and (k + 1 == len(self.parts) or self.parts[k + 1].opens_blank)
            self.ends.append(self.ends[-1] + part.word_ends + closed)
            self.chars.append(self.chars[-1] + part.chars)
        self.count = self.ends[-1] + (self.parts[-1].closes_blank if self.parts else 0)

    def place(self, units: int) -> tuple[int, int]:
        """Bytes and code points in the first ``units`` units."""
        if units > self.ends[-1]:
            return len(self.text), self.chars[-1]
        k = bisect_left(self.ends, units) - 1  # the chunk in which that unit ends
        if k < 0:
            return 0, 0
        inside = units - self.ends[k]
        if inside > self.parts[k].word_ends:
            return self.starts[k + 1], self.chars[k + 1]
        chunk = np.frombuffer(self.text, np.uint8, self.starts[k + 1] - self.starts[k], self.starts[k])
        offset = int(word_ends(chunk)[inside - 1])
        return self.starts[k] + offset, self.chars[k] + int(np.count_nonzero(LETTER_START[chunk[:offset]]))


def rearranged(text: str, key: str, known: ChunkCounts, share: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle, and the output for one text."""
    units = Units(text.encode("utf-8", "surrogatepass"), known)
    digest = hashlib.sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or h3 % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units.count, "plain", None, None, text
    first, second = sorted((h1 % (units.count + 1), h2 % (units.count + 1)))
    (a, prefix_chars), (b, both_chars) = units.place(first), units.place(second)
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (units.text[:a], units.text[a:b], units.text[b:]))
    if h4 % 100 < suffix_first:
        return units.count, "spm", prefix_chars, both_chars - prefix_chars, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.count, "psm", prefix_chars, both_chars - prefix_chars, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``share`` percent of the texts, ``suffix_first`` percent of those with the suffix in front.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  One row
    per input row: doc_id, n (units), form (plain, psm or spm), prefix_chars
    and middle_chars (NULL if plain), output.  A hash of seed and id decides,
    so rows with one id are treated alike and a missing id counts as an empty
    one.  Empty or missing texts, and texts that hold a marker, stay plain.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ChunkCounts()
        for batch in slices(batches):
            keys = [f"{seed}:{'' if i is None else i}" for i in batch.column("doc_id").to_pylist()]
            out = [rearranged(t, k, known, share, suffix_first) for t, k in zip(texts(batch), keys)]
            n, form, prefix, middle, output = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text of an output: its parts in their first order, without the markers."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    ordered = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.coalesce(ordered, output)


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's rearranged text and of the text restored from it."""
    return fill_in_middle(read_table(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
