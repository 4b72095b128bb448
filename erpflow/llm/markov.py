"""Log-likelihood of texts under a hidden Markov model, beside a unigram baseline.

The model draws a latent state per word.  A state decides how likely each
*class* of words is; within a class, words keep their share of the corpus.  The
commonest words are a class each, all others share one.  So a word's
probability is its unigram probability times a factor per state and class, and
a text's log-probability is its exact unigram score plus what the scaled
forward recursion gains over the class factors.

Word counts and the expected counts of Baum-Welch cover all training texts:
each task sums its own share, Spark adds the shares up.  Only the commonest
words and the state tables, both of fixed size, travel to the tasks.  Rarer
words get their counts from a join.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import slices, stored, texts
from erpflow.llm.quality import fold
from erpflow.sources.tables import read_table

END = b""  # the token that closes every text; no word is empty
OTHER, CLOSING = 0, 1  # the classes of all rarer words and of the end


def tokens(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case; very long ones as a digest behind a blank, which no word holds."""
    return [w if len(w) <= 64 else b" " + hashlib.sha256(w).digest() for w in text.encode("utf-8", "surrogatepass").lower().split()]


@dataclass(frozen=True)
class Vocabulary:
    """Counts over the training texts: totals, and the commonest words with theirs."""

    total: int
    distinct: int
    common: list[bytes]
    counts: np.ndarray

    @property
    def denominator(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)

    @property
    def shares(self) -> np.ndarray:
        """Unigram probability of each common word; the first entry is that of all other words together."""
        known = (self.counts + 0.5) / self.denominator
        return np.concatenate([[max(1 - known.sum(), 0.5 / self.denominator)], known])


@dataclass(frozen=True)
class States:
    """Start, window-start and transition probabilities, and per class the factor that each state puts on its words."""

    start: np.ndarray
    share: np.ndarray
    move: np.ndarray
    factor: np.ndarray


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (and the end) occurs in all texts: word (binary), n.  Tasks add up their own words first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in texts(batch):
                seen.update(tokens(text))
            seen[END] += batch.num_rows
            if len(seen) > 400_000:
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
                seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary_of(counts: DataFrame, size: int) -> Vocabulary:
    """Totals, the end and the ``size`` commonest words of ``word_counts``."""
    total, distinct, ends = counts.agg(F.sum("n"), F.count("n"), F.sum(F.when(F.length("word") == 0, F.col("n")))).first()
    # Only words in the size range that holds the commonest ones are sorted, however many partitions there are.
    ranges = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least = next((r["power"] for r, reached in zip(ranges, np.cumsum([r["count"] for r in ranges])) if reached > size), 0)
    top = (counts.where((F.length("word") > 0) & (F.col("n") >= 2 ** least)).orderBy(F.desc("n"), "word").limit(size).toArrow())
    return Vocabulary(total or 0, distinct, [END, *top["word"].to_pylist()], np.array([ends or 0, *top["n"].to_pylist()], float))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as classes (binary, unsigned 16-bit) and the list of its rarer words; other columns than ``text`` stay."""
    names = [f.name for f in docs.schema if f.name != "text"]
    kept = docs.select(*names, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of = {word: k + 1 for k, word in enumerate(vocabulary.common)}.get
        for batch in slices(batches):
            classes, rare = [], []
            for text in texts(batch):
                words = tokens(text)
                found = [class_of(w, OTHER) for w in words]
                rare.append([w for w, c in zip(words, found) if not c])
                classes.append(np.array([*found, CLOSING], np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(classes, pa.binary()), pa.array(rare, pa.list_(pa.binary()))],
                                             [*names, "classes", "rare"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(run, f"{schema}, classes binary, rare array<binary>")


class Packed:
    """Sequences laid out by position: all first classes, all second ones, and so on, the longest sequence first.

    One numpy call then advances every sequence by a step.
    """

    def __init__(self, sequences: list[np.ndarray]):
        sizes = np.array([len(s) for s in sequences])
        self.order = np.argsort(-sizes, kind="stable")
        sizes = sizes[self.order]
        self.active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
        self.at = np.concatenate([[0], np.cumsum(self.active)])
        which = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.classes = np.empty(len(which), np.uint16)
        self.classes[self.at[step] + which] = np.concatenate([sequences[k] for k in self.order])

    def spans(self) -> Iterator[tuple[int, int]]:
        return zip(self.at[:-1].tolist(), self.active.tolist())


def log_factors(sequences: list[np.ndarray], states: States) -> np.ndarray:
    """log10 of each sequence's likelihood over its unigram probability, by the scaled forward recursion."""
    packed, now = Packed(sequences), None
    scales = np.empty(len(packed.classes))
    for at, n in packed.spans():
        now = (states.start if now is None else now[:n] @ states.move) * states.factor[packed.classes[at:at + n]]
        scales[at:at + n] = scale = now.sum(1)
        now /= scale[:, None]
    which = np.arange(len(scales)) - np.repeat(packed.at[:-1], packed.active)
    out = np.empty(len(sequences))
    out[packed.order] = np.bincount(which, np.log10(scales), len(sequences))
    return out


def expected_counts(sequences: list[np.ndarray], states: States, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts: state per class, state after state, state at the start of texts.

    ``first`` has, per sequence, the state distribution that it starts from:
    that of a text's start, or the overall one for a later window of a text.
    """
    packed = Packed(sequences)
    move, factor = states.move.astype(np.float32), states.factor.astype(np.float32)
    emitted = factor[packed.classes]
    spans = list(packed.spans())
    forward, before = np.empty_like(emitted), None
    for at, n in spans:
        part = (first[packed.order] if before is None else before[:n] @ move) * emitted[at:at + n]
        scale = part.sum(1, keepdims=True)
        forward[at:at + n] = before = part / scale
        emitted[at:at + n] /= scale
    moves, after = np.zeros(move.shape), None
    for k in range(len(spans) - 1, -1, -1):
        at, n = spans[k]
        backward = np.ones((n, len(move)), np.float32)
        if after is not None:
            moves += forward[at:at + len(after)].T @ after
            backward[:len(after)] = after @ move.T
        after = emitted[at:at + n] * backward
        forward[at:at + n] *= backward
    per_class = np.stack([np.bincount(packed.classes, weights, len(factor)) for weights in forward.T], 1)
    starts = np.empty((len(sequences), len(move)))
    starts[packed.order] = forward[:len(sequences)]
    return per_class, moves * move, starts


def in_groups(batches: Iterator[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    """Batches of about ``budget`` bytes of classes: small ones joined, large ones cut."""
    held, size = [], 0
    for batch in slices(batches, "classes", budget):
        held.append(batch)
        size += batch.column("classes").nbytes
        if size >= budget:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def improved(states: States, sequences: DataFrame, shares: np.ndarray, window: int = 128) -> States:
    """One Baum-Welch round over all ``sequences``, which are read in windows of ``window`` words."""
    k, classes = len(states.start), len(shares)
    names = [f"s{i}" for i in range(k)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((classes + k + 1, k))  # classes, then transitions, then starts
        for batch in in_groups(batches, 1_000_000):
            parts, opens = [], []
            for row in batch.column("classes").to_pylist():
                whole = np.frombuffer(row, np.uint16)
                parts += [whole[at:at + window] for at in range(0, len(whole), window)]
                opens += [True, *[False] * ((len(whole) - 1) // window)]
            opening = np.array(opens)
            per_class, moves, starts = expected_counts(parts, states, np.where(opening[:, None], states.start, states.share).astype(np.float32))
            sums[:classes] += per_class
            sums[classes:-1] += moves
            sums[-1] += starts[opening].sum(0)
        filled = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *map(pa.array, sums[filled].T.copy())], ["at", *names])

    found = (sequences.select("classes").mapInArrow(run, f"at int, {', '.join(f'{n} double' for n in names)}")
             .groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    sums = np.zeros((classes + k + 1, k))
    sums[found["at"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], 1)
    return states_from(sums[:classes], sums[classes:-1], sums[-1], shares)


def states_from(per_class: np.ndarray, moves: np.ndarray, starts: np.ndarray, shares: np.ndarray) -> States:
    """Probabilities from expected counts.

    Every word gets half an occurrence more, dealt to the states by their size,
    so a word seen once or twice doesn't rule out the states it was not seen in.
    """
    def parts(x: np.ndarray) -> np.ndarray:
        return (x + 0.5 / len(starts)) / (x + 0.5 / len(starts)).sum(-1, keepdims=True)

    sizes = parts(per_class.sum(0))
    words = per_class + 0.5 * sizes
    return States(parts(starts), sizes, parts(moves), words / words.sum(0) / shares[:, None])


def first_guess(shares: np.ndarray, k: int, seed: int = 11) -> States:
    """States that tend to stay, with slightly different words each."""
    even = np.full(k, 1 / k)
    noise = np.exp(np.random.default_rng(seed).normal(0, 0.5, (len(shares), k)))
    return States(even, even, 0.9 * np.eye(k) + 0.1 / k, noise / (shares @ noise))


def train(sequences: DataFrame, vocabulary: Vocabulary, states: int = 12, start_sample: int = 2_000, start_rounds: int = 12, rounds: int = 2) -> States:
    """Fit the states: ``rounds`` Baum-Welch rounds over all sequences.

    They begin from a model fitted in ``start_rounds`` rounds on ``start_sample``
    texts, chosen by a hash of their row numbers, which only sets the starting point.
    """
    shares = vocabulary.shares
    if not vocabulary.total:  # nothing to learn: every state leaves the unigram score as it is
        return States(np.ones(1), np.ones(1), np.ones((1, 1)), np.ones((len(shares), 1)))
    picked = sequences.select("row").orderBy(F.xxhash64("row"), "row").limit(start_sample)
    sample = stored(sequences.join(F.broadcast(picked), "row").select("classes"), "state-sample")  # ``start_sample`` numbers at most
    model = first_guess(shares, states)
    for _ in range(start_rounds):
        model = improved(model, sample, shares)
    for _ in range(rounds):
        model = improved(model, sequences, shares)
    return model


def score(sequences: DataFrame, counts: DataFrame, vocabulary: Vocabulary, states: States) -> DataFrame:
    """Scores per row of ``encode``'s output, which carries ``row`` and ``doc_id``: n_tokens, n_known, base_score, score."""
    logs, known = np.log10(vocabulary.shares), np.concatenate([[0], vocabulary.counts > 0]).astype(np.int64)
    logs[OTHER] = 0  # added below, word by word

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches, 2_000_000):
            parts = [np.frombuffer(row, np.uint16) for row in batch.column("classes").to_pylist()]
            base = [float(logs[p].sum()) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array([len(p) for p in parts], pa.int64()),
                 pa.array([int(known[p].sum()) for p in parts], pa.int64()), pa.array(base), pa.array(log_factors(parts, states))],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "gain"])

    common = sequences.select("row", "doc_id", "classes").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, base_score double, gain double")
    rare = (sequences.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .select("row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"),
                    F.when(F.col("n") > 0, 1).otherwise(0).cast("long").alias("n_known"),
                    F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(vocabulary.denominator)).alias("base_score"), F.lit(0.0).alias("gain")))
    return (common.unionByName(rare).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.sum("base_score").alias("base_score"), F.sum("gain").alias("gain"))
            .select("doc_id", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score",
                    (F.col("base_score") + F.col("gain")).alias("score")))


def score_texts(docs: DataFrame, learn: Column, common_words: int = 32_000, states: int = 12) -> DataFrame:
    """Score all texts with a model learned from those where ``learn`` is true.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  One row
    per input row, repeated ones too: doc_id, n_tokens (words and the end),
    n_known (tokens seen in training), train_tokens, base_score and score
    (log10 probabilities under the unigrams and under the model).  A missing
    text counts as empty, so it has the end only.  Without training texts both
    scores are 0.  ``common_words`` (below 65,534) bounds what tasks hold.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    counts = stored(word_counts(rows.where("learn")), "word-counts")
    vocabulary = vocabulary_of(counts, common_words)
    sequences = stored(encode(rows, vocabulary).withColumn("row", F.monotonically_increasing_id()), "word-classes")
    return score(sequences, counts, vocabulary, train(sequences.where("learn"), vocabulary, states))


def run_text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document; a fifth of the ids is held out from training."""
    held_out = fold("doc_id", 5) == 1
    return score_texts(read_table(spark, root, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
