"""Token ids in length-delimited binary record files, with an index for shuffled reads.

A file is a sequence of frames: the payload's length (unsigned 64-bit), a
masked CRC-32C of that length, the payload, a masked CRC-32C of the payload;
all little-endian.  This is the framing that TFRecord readers expect.  The
payload is one document's ids as unsigned 16-bit integers, or 32-bit if the
vocabulary has more than 65,536 entries.

Every file holds one range of document ids in ascending order.  The index is a
separate table (file, byte offset, payload length, number of ids, ids before
the document), so readers can fetch any document, in any order.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.llm.common import SPACE, slices, stored, texts
from erpflow.session import job_folder
from erpflow.sources.tables import read_table

CASTAGNOLI = 0x82F63B78  # the reversed polynomial of CRC-32C
MASK_DELTA = 0xA282EAD8  # added to a rotated checksum by the record format
HEAD = "<QI"  # length and its checksum
HEAD_SIZE = struct.calcsize(HEAD)
CHUNK = 128  # 16-bit words that are folded side by side
WORD = re.compile(f"[^{SPACE}]+")
INDEX = "doc_id long, shard int, file string, offset long, length long, n_tokens long, start_in_shard long, width int"


@lru_cache(maxsize=1)
def crc_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two-byte step table, the jump over a chunk of zeros (low and high half), the words that set the start state."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(CASTAGNOLI), one >> 1)
    x = np.arange(65536, dtype=np.uint32)
    low = one[x & 255]
    two = one[(low ^ (x >> 8)) & 255] ^ (low >> 8)
    jumps = []
    for state in (x, x << 16):
        for _ in range(CHUNK):
            state = two[state & 0xFFFF] ^ (state >> 16)
        jumps.append(state)
    start, top = 0xFFFFFFFF, {int(v) >> 24: i for i, v in enumerate(one)}
    for _ in range(4):
        i = top[start >> 24]
        start = ((start ^ int(one[i])) << 8 | i) & 0xFFFFFFFF
    return two, jumps[0], jumps[1], np.array([start & 0xFFFF, start >> 16], np.uint16)


def masked_checksums(payloads: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of many payloads of even length, computed side by side."""
    if not payloads:
        return np.empty(0, np.uint32)
    two, jump_low, jump_high, start = crc_tables()
    words = np.array([len(p) // 2 + 2 for p in payloads])
    chunks = -(-words // CHUNK)
    ends = np.cumsum(chunks) * CHUNK
    flat = np.zeros(ends[-1], np.uint16)
    for payload, end, n in zip(payloads, ends.tolist(), words.tolist()):
        flat[end - n:end - n + 2] = start
        flat[end - n + 2:end] = np.frombuffer(payload, "<u2")
    grid = np.ascontiguousarray(flat.reshape(-1, CHUNK).T)
    state = np.zeros(grid.shape[1], np.uint32)
    for row in grid:
        state = two[(state ^ row) & 0xFFFF] ^ (state >> 16)
    first = np.cumsum(chunks) - chunks
    crc = np.zeros(len(payloads), np.uint32)
    for k in range(chunks.max()):
        open_ = np.flatnonzero(chunks > k)
        crc[open_] = jump_low[crc[open_] & 0xFFFF] ^ jump_high[crc[open_] >> 16] ^ state[first[open_] + k]
    crc = ~crc
    return (crc >> 15 | crc << 17) + np.uint32(MASK_DELTA)


class WordIds(dict):
    """Ids of each word of a tokenizer that never joins words; emptied when full."""

    limit = 1_000_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Most words are plain letters, which normalising and splitting leave as they are.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 65536 else "<u4"

    def words(self, text: str) -> list[str]:
        """The text's words; their case is folded where the tokenizer would fold it the same way.

        Special tokens are only found in their own case, so a text with the like of one stays as it is.
        """
        folded = text.lower()
        if not any(c in text for c in "Σİ") and not any(t in folded for t in self.special):
            text = folded
        # Python's split() also cuts at these four, which are no white space in Unicode.
        return WORD.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def encode(self, docs: list[str], end_id: int) -> list[bytes]:
        words = [self.words(t) for t in docs]
        if len(self) > self.limit:
            self.clear()
        new = {w for ws in words for w in ws if w not in self}
        # A full stop or comma after letters is a unit of its own.
        ended = {w for w in new if w[-1] in ".," and w[:-1].isalpha()}
        bare = {w for w in new - ended | {w[:-1] for w in ended} | {".", ","} if w not in self}
        plain = {w for w in bare if w.isalpha() and w == w.lower() and is_normalized("NFC", w)}
        for tokenizer, some in ((self.plain, list(plain)), (self.tokenizer, list(bare - plain))):
            for word, coded in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self[word] = np.array(coded.ids, self.dtype).tobytes()
        for word in ended:
            self[word] = self[word[:-1]] + self[word[-1]]
        end = np.array([end_id], self.dtype).tobytes()
        return [b"".join([*map(self.__getitem__, ws), end]) for ws in words]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One encoder per worker process."""
    return WordIds(path)


def write_records(docs: DataFrame, vocabulary: str, folder: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` and write the record files; returns the index.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A missing
    text counts as empty: its record holds the end id alone.  Documents without
    an id come first, repeated ids in the order of their texts.  ``vocabulary``
    must split at white space, as its library does.  A retried task writes a new
    file; the index names only the files of tasks that ended well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, store, shard = word_ids(vocabulary), None, TaskContext.get().partitionId()
        width = np.dtype(ids.dtype).itemsize
        offset = start = 0
        try:
            for batch in slices(batches):
                if store is None:
                    system, root = fs.FileSystem.from_uri(folder)
                    system.create_dir(root)
                    name = f"{shard:06d}-{uuid.uuid4().hex[:12]}.records"
                    store = system.open_output_stream(f"{root}/{name}")
                payloads = ids.encode(texts(batch), end_id)
                lengths = np.array([len(p) for p in payloads])
                heads = masked_checksums([n.to_bytes(8, "little") for n in lengths.tolist()])
                tails = masked_checksums(payloads)
                store.write(b"".join(part for p, head, tail in zip(payloads, heads.tolist(), tails.tolist())
                                     for part in (struct.pack(HEAD, len(p), head), p, tail.to_bytes(4, "little"))))
                frames, tokens = lengths + HEAD_SIZE + 4, lengths // width
                rows = len(payloads)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([shard] * rows, pa.int32()), pa.array([name] * rows),
                     pa.array(offset + np.cumsum(frames) - frames), pa.array(lengths), pa.array(tokens),
                     pa.array(start + np.cumsum(tokens) - tokens), pa.array([width] * rows, pa.int32())],
                    ["doc_id", "shard", "file", "offset", "length", "n_tokens", "start_in_shard", "width"])
                offset, start = offset + int(frames.sum()), start + int(tokens.sum())
        finally:
            if store is not None:
                store.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = stored(ordered.mapInArrow(run, INDEX), "record-index")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))  # one row per file
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    return index.join(shards, "shard").select(
        "doc_id", (F.col("ids_before") + F.col("start_in_shard")).alias("start"), "n_tokens", "file", "offset", "length", "width")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the indexed records: doc_id, start, n_tokens, ids (unsigned 32-bit, little-endian).

    The index may be filtered, sampled or shuffled first.  A record whose
    length or checksum disagrees raises an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                frames = []
                for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                    if file != name:
                        name, source = file, system.open_input_file(f"{root}/{file}")
                    frames.append(source.read_at(length + HEAD_SIZE + 4, offset))
                payloads = [f[HEAD_SIZE:-4] for f in frames]
                lengths = [f[:8] for f in frames]
                stated = np.array([[struct.unpack_from(HEAD, f)[1], int.from_bytes(f[-4:], "little")] for f in frames], np.uint32).reshape(-1, 2)
                if (lengths != [len(p).to_bytes(8, "little") for p in payloads] or (masked_checksums(lengths) != stated[:, 0]).any()
                        or (masked_checksums(payloads) != stated[:, 1]).any()):
                    raise ValueError(f"damaged record in {name}")
                widths = batch.column("width").to_pylist()
                ids = [np.frombuffer(p, f"<u{w}").astype("<u4").tobytes() for p, w in zip(payloads, widths)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    return index.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def run_token_records(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's place, length and checksum, read back from the record files written for it."""
    folder = job_folder(spark, "token-records")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_records(read_table(spark, root, "documents"), vocabulary, folder, end_id=2)
    return read_records(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
