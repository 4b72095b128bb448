"""Rows that share an id and even a checksum of their texts stay apart."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from erpflow.llm import jaccard_join, line_dedup, mixing, substring_dedup

TAIL = " ".join(f"shared{k}" for k in range(30))


@pytest.fixture(scope="module")
def twins() -> tuple[str, str]:
    """Two different words with one CRC-32; texts that go on alike then share theirs too."""
    seen: dict[int, str] = {}
    for k in range(1_000_000):
        word = hashlib.md5(str(k).encode()).hexdigest()[:12]
        other = seen.setdefault(zlib.crc32(word.encode()), word)
        if other != word:
            return other, word
    raise AssertionError("no pair found")


def test_passages_of_twins(spark, twins):
    texts = [f"{w} {TAIL}" for w in twins]
    assert zlib.crc32(texts[0].encode()) == zlib.crc32(texts[1].encode())
    found = substring_dedup.drop_repeated_passages(spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in found) == [0, 30]
    assert {r.kept.split()[0] for r in found} == set(twins)


def test_lines_of_twins(spark, twins):
    texts = [f"{w}\none\ntwo\n{w} only here" for w in twins]
    found = line_dedup.drop_repeated_runs(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in found) == [0, 2]
    assert all(any(r.text.startswith(w) and r.text.endswith(f"{w} only here") for w in twins) for r in found)


def test_similar_and_mixed_twins(spark, twins):
    rows = [(1, f"{w} and few more", "s") for w in twins]
    assert len({zlib.crc32(r[1].encode()) for r in rows}) == 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert jaccard_join.keep_one_of_each(docs).count() == 2
    assert {r.text for r in mixing.mixed_documents(docs).collect()} == {r[1] for r in rows}
