"""Byte-level BPE by backtracking: exact merges in linear time, without running the merges.

A token sequence is the BPE encoding of its text exactly when every two
neighbours are *compatible*: encoding the two together gives the same two
tokens.  So the encoder takes the longest vocabulary entry at each position
(found by one Aho-Corasick pass), keeps it if it is compatible with its
predecessor, else tries the next shorter one, and steps back when none fits.
A position that failed once is never entered again, which keeps it linear.

Decoding gathers the bytes of all tokens from one table by offset and length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import SPACE, slices, texts
from erpflow.sources.tables import read_table

# Units that never share a token: a word with the blank before it, or white space.
UNIT = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The published split pattern of this vocabulary family.
PRETOKEN = regex.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?\\p{{L}}+| ?\\p{{N}}+| ?[^{SPACE}\\p{{L}}\\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        if spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level vocabularies are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        content = {i: bytes(alphabet[c] for c in t) for t, i in vocab.items()}
        content |= {i: t.encode() for t, i in self.special.items()}

        self.rank: dict[tuple[int, int], int] = {}
        # How a token's edge grows while BPE builds it: (edge token, rank of the merge that ends it).
        self.left_edge = {i: [(i, NEVER)] for t, i in vocab.items() if len(t) == 1}
        self.right_edge = dict(self.left_edge)
        self.compatible: dict[tuple[int, int], bool] = {}
        reachable = set(self.left_edge)
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = (vocab[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = vocab["".join(merge if not isinstance(merge, str) else merge.split(" "))]
            if self.first_merge(a, b) is None and {a, b} <= reachable:
                reachable.add(whole)
            self.rank[a, b] = rank
            self.left_edge.setdefault(whole, [*self.left_edge[a][:-1], (a, rank), (whole, NEVER)])
            self.right_edge.setdefault(whole, [*self.right_edge[b][:-1], (b, rank), (whole, NEVER)])

        self.matcher = ahocorasick.Automaton()
        for i in reachable:
            self.matcher.add_word(content[i].decode("latin-1"), i)
        self.matcher.make_automaton()
        self.whole = {content[i]: i for i in reachable}
        self.sizes = [len(content.get(i, b"")) for i in range(max(content) + 1)]
        # The longest shorter entry that a token starts with: what to try next in its place.
        self.shorter = [next((self.whole[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.whole), None)
                        for t in (content.get(i, b"") for i in range(len(self.sizes)))]
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.bytes = np.frombuffer(b"".join(content.get(i, b"") for i in range(len(self.sizes))), np.uint8)
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.sizes))]
        self.units = UnitIds(self)
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def first_merge(self, a: int, b: int) -> int | None:
        """Rank of the first merge across the border of tokens ``a`` and ``b``; None if there is none."""
        right, left, i, j = self.right_edge[a], self.left_edge[b], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = right[i], left[j]
            rank = self.rank.get((x, y), NEVER)
            if rank < x_ends and rank <= y_ends and rank != NEVER:
                return rank
            if x_ends == y_ends == NEVER:
                return None
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def fits(self, a: int, b: int) -> bool:
        known = self.compatible.get((a, b))
        if known is None:
            if len(self.compatible) > 2_000_000:
                self.compatible.clear()
            known = self.compatible[a, b] = self.first_merge(a, b) is None
        return known

    def encode_pretoken(self, piece: bytes) -> list[int]:
        if (one := self.whole.get(piece)) is not None:
            return [one]
        sizes, shorter, known = self.sizes, self.shorter, self.compatible.get
        # Matches come by their end, so the last one kept for a start is its longest.
        longest = {end - sizes[token]: token for end, token in self.matcher.iter(piece.decode("latin-1"))}
        path: list[int] = []
        at, last, dead = -1, len(piece) - 1, set()
        token, previous = longest[-1], None
        while True:
            if (previous is None or known((previous, token)) or self.fits(previous, token)) and at + sizes[token] not in dead:
                path.append(token)
                at += sizes[token]
                if at == last:
                    return path
                previous, token = token, longest[at]
                continue
            token = shorter[token]
            while token is None:
                dead.add(at)
                back = path.pop()
                at -= sizes[back]
                token, previous = shorter[back], path[-1] if path else None

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if not self.split_special:
            return b"".join(map(self.units.__getitem__, UNIT.findall(text)))
        return b"".join(
            self.special[part].to_bytes(4, "little") if k % 2 else b"".join(map(self.units.__getitem__, UNIT.findall(part)))
            for k, part in enumerate(self.split_special.split(text)))

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        starts = self.offsets[tokens]
        sizes = self.offsets[tokens + 1] - starts
        ends = np.cumsum(sizes)
        where = np.repeat(starts - (ends - sizes), sizes)
        where += np.arange(len(where))
        return self.bytes[where].tobytes().decode("utf-8", "replace")


class UnitIds(dict):
    """Ids of the units met so far, as bytes; emptied when it holds ``limit`` units."""

    limit = 600_000

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, unit: str) -> bytes:
        parts = [unit] if unit.removeprefix(" ").isalpha() else PRETOKEN.findall(unit)
        packed = b"".join([self.bpe.packed[i] for p in parts for i in self.bpe.encode_pretoken(p.encode())])
        if len(unit) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[unit] = packed
        return packed


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """One encoder per worker process and file."""
    return ByteBpe(path)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text, and the text decoded from them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: doc_id, ids (binary, little-endian unsigned 32-bit),
    decoded.  A missing text counts as empty: no ids, an empty decoded text.
    Repeated rows are encoded each.  ``vocabulary`` is a file every worker can open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in slices(batches):
            ids = [bpe.encode(t) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def run_bpe_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, for every document."""
    coded = encode_and_decode(read_table(spark, root, "documents"), vocabulary or default_vocabulary())
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)
