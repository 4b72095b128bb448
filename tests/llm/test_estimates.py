"""Fingerprints against hashing every shingle, and phrases with marks inside, on texts made up here."""

from __future__ import annotations

import random

import numpy as np

from erpflow.llm import fingerprints
from erpflow.llm.toxicity import Lexicon


def letters(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("abcdef é") for _ in range(n))


def test_a_sketch_is_the_low_hashes_of_all_shingles():
    rng = random.Random(1)
    for n in (12, 13, 40, 700):
        text = letters(rng, n) * 2
        # A text of one shingle keeps its only hash, whatever it is.
        hashes = {int(fingerprints.sketch(text[k:k + 12])[0]) for k in range(len(text) - 11)}
        low = {h for h in hashes if h < (1 << 32) // fingerprints.FRACTION}
        assert set(fingerprints.sketch(text).tolist()) == (low or {min(hashes)})


def test_short_texts_are_contained_or_unknown_but_never_absent():
    rng, known = random.Random(2), 0
    for _ in range(300):
        text = letters(rng, 400)
        share = fingerprints.containment(fingerprints.sketch(text[100:114]), fingerprints.sketch(text))
        assert share in (1.0, None)
        known += share is not None
    assert known > 50


def test_a_merged_fingerprint_is_that_of_both_texts():
    rng = random.Random(3)
    for n in (14, 20, 300):
        a, b = letters(rng, n), letters(rng, 400)
        expected = np.union1d(fingerprints.sampled(fingerprints.sketch(a)), fingerprints.sampled(fingerprints.sketch(b)))
        assert fingerprints.merge(fingerprints.sketch(a), fingerprints.sketch(b)).tolist() == expected.tolist()


def test_marks_and_blanks_within_an_excepted_phrase_do_not_count():
    # "grumblefluff" is an insult invented for this test.
    lexicon = Lexicon({"grumbief": 2.0}, {"grumbiefiuff pie": 2.0})
    found = lexicon.densities(["grumblefluff pie", "grumblefluff, pie", "Grumblefluff  \n pie!", "you grumblefluff", "pie"])
    assert (found[[0, 1, 2, 4]] == 0).all() and found[3] == 100.0
