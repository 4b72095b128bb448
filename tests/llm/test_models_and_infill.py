"""Text likelihood, whitened embeddings and fill-in-the-middle texts against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from erpflow.llm import infill, markov, whitening

# Made-up columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, n long, row string, word string, classes string, learn string"


def phrase(rng: random.Random, letters: str, n: int) -> str:
    return " ".join(rng.choice(letters) + rng.choice("aeiou") + rng.choice(letters) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    texts = [phrase(rng, "bdg" if k % 2 else "mst", rng.randrange(5, 60)) for k in range(120)]
    texts += [None, "", "  ", "one", " One\ttwo\n", "ONE one", "é ß　x", "w" * 300, "W" * 300 + " end", phrase(rng, "bdgmst", 9_000), "<P> in the text", "tail \n"]
    return [*enumerate(texts), (7, "used id, other text"), (7, "used id, other text"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "r", "w", "c", "l") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# text likelihood


def invented_states(k: int, classes: int) -> tuple[markov.States, np.ndarray]:
    rng = np.random.default_rng(1)
    shares = rng.dirichlet(np.ones(classes))
    emit = rng.dirichlet(np.ones(classes), k)
    return markov.States(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), emit.T / shares[:, None]), shares


def paths(sequence: np.ndarray, states: markov.States, first: np.ndarray):
    """Every path of states with its weight."""
    for path in itertools.product(range(len(first)), repeat=len(sequence)):
        weight = first[path[0]] * math.prod(states.move[a, b] for a, b in zip(path, path[1:]))
        yield path, weight * math.prod(states.factor[c, s] for c, s in zip(sequence, path))


SEQUENCES = [np.array(s, np.uint16) for s in ([1], [0, 2, 1], [2, 2, 0, 3, 1], [3, 1], [0, 1, 2, 3, 3, 1])]


def test_likelihood_is_the_sum_over_all_paths():
    states, _ = invented_states(3, 4)
    expected = [math.log10(sum(w for _, w in paths(s, states, states.start))) for s in SEQUENCES]
    assert np.allclose(markov.log_factors(SEQUENCES, states), expected, atol=1e-12)


def test_expected_counts_are_averages_over_all_paths():
    states, _ = invented_states(3, 4)
    first = np.stack([states.start if k % 2 else states.share for k in range(len(SEQUENCES))])
    per_class, moves, starts = np.zeros((4, 3)), np.zeros((3, 3)), np.zeros((len(SEQUENCES), 3))
    for k, s in enumerate(SEQUENCES):
        every = list(paths(s, states, first[k]))
        total = sum(w for _, w in every)
        for path, weight in every:
            starts[k, path[0]] += weight / total
            for c, state in zip(s, path):
                per_class[c, state] += weight / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += weight / total
    for found, expected in zip(markov.expected_counts(SEQUENCES, states, first.astype(np.float32)), (per_class, moves, starts)):
        assert np.allclose(found, expected, atol=1e-4)


def test_states_give_each_class_list_a_total_of_one():
    _, shares = invented_states(3, 4)
    states = markov.states_from(np.array([[5., 0, 0], [2, 2, 2], [0, 0, 0], [1, 9, 0]]), np.eye(3), np.ones(3), shares)
    assert np.allclose(shares @ states.factor, 1) and (states.factor > 0).all() and np.allclose(states.move.sum(1), 1)


def test_scores_count_tokens_exactly_and_gain_on_held_out_texts(docs, rows):
    learn = F.coalesce("doc_id", F.lit(0)) % 3 != 1
    found = markov.score_texts(docs, learn, common_words=40, states=3).collect()
    low = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + ["END"]
    seen = Counter(w for i, t in rows if (i or 0) % 3 != 1 for w in low(t))
    total, distinct = sum(seen.values()), len(seen)
    base = lambda t: sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in low(t))
    key = lambda r: (str(r[0]), *r[1:4], round(r[4], 6))
    expected = [(i, len(low(t)), sum(seen[w] > 0 for w in low(t)), total, base(t)) for i, t in rows]
    assert sorted(map(key, found)) == sorted(map(key, expected))
    held_out = [r for r in found if (r.doc_id or 0) % 3 == 1 and r.doc_id < 120]
    assert sum(r.score for r in held_out) > sum(r.base_score + 0.1 * r.n_tokens for r in held_out)


def test_likelihood_without_texts_or_training_texts(docs, empty):
    assert markov.score_texts(empty, F.lit(True)).collect() == []
    untrained = markov.score_texts(docs.limit(5), F.lit(False)).collect()
    assert len(untrained) == 5 and all(abs(r.score) < 1e-9 and r.n_known == r.train_tokens == 0 for r in untrained)


# whitened embeddings


def test_whitening_equals_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    points = [[float(v) for v in p] for p in rng.normal(0, 1, (60, 5)) * [3, 2, 1, 0.5, 0]]
    points += [points[0]] * 40  # one vector makes up a large part of the rows
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    table = spark.createDataFrame([(k, p, 1) for k, p in enumerate([*points, *odd])], "vec_id long, embedding array<double>, weight int").repartition(4)
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    x = np.floor(64 * np.array(points)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == n * 4  # the fifth dimension never changes
    for k in range(n):
        for c in range(4):
            r = found[k, c + 1]
            assert abs(r.whitened) == pytest.approx(abs(centred[k] @ vectors[:, -1 - c]) / math.sqrt(values[-1 - c]), abs=1e-9)
            assert r.explained == pytest.approx(values[-1 - c] / values.sum()) and r.n == n and r.identity_error < 1e-9
            assert r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[k], sums))


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)).collect() == []


def test_deviation_beyond_64_bits_is_an_error():
    with pytest.raises((OverflowError, ValueError)):
        whitening.exact_deviation(np.array([[2_000_000]]), 10 ** 10, np.array([10 ** 16]))


# fill in the middle


UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_units_are_found_by_chunks_as_by_a_scan(rows):
    known = infill.ChunkCounts()
    for text in [*(t or "" for _, t in rows), "a" * 5000, " " * 5000, "ab " * 5000, "é\n" * 3000]:
        expected = UNIT.findall(text)
        units = infill.Units(text.encode(), known)
        assert units.count == len(expected)
        for k in {0, 1, len(expected) // 3, len(expected) // 2, len(expected) - 1, len(expected)} & set(range(len(expected) + 1)):
            head = "".join(expected[:k])
            assert units.place(k) == (len(head.encode()), len(head))


def test_passages_at_other_places_share_their_chunks():
    rng = random.Random(4)
    passage, known = phrase(rng, "bcdfgh", 5_000), infill.ChunkCounts()
    infill.Units(passage.encode(), known)
    before = len(known)
    infill.Units(f"moved by some words {passage}".encode(), known)
    assert before > 10 and len(known) <= before + 2


def test_rearranged_texts_follow_the_rule_and_come_back(docs, rows):
    found = infill.fill_in_middle(docs).withColumn("again", infill.restored("output", "form")).collect()
    expected = []
    for i, text in rows:
        text = text or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or "<P>" in text or h[2] % 100 >= 50:
            expected.append((i, len(units), "plain", None, None, text, text))
        elif h[3] % 100 < 80:
            expected.append((i, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text))
        else:
            expected.append((i, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_texts_to_rearrange(empty):
    assert infill.fill_in_middle(empty).collect() == []
