"""Toxicity by a weighted lexicon, matched with Aho-Corasick in disguise-proof spelling.

Texts are folded first: lower case, look-alike letters of other scripts to
Latin, digits to the letters they stand for, everything else to a blank.  A
lexicon entry is the beginning of a word and has a weight; an exception is a
phrase that contains an entry but is harmless, and takes the weight back.  The
sum is divided by the text's length in words and mapped to a probability.

The lexicon is learned from labelled documents: word beginnings that occur in
toxic texts in many different contexts (so copies of one text count once), and
hardly ever in others.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import slices, stored, texts
from erpflow.llm.quality import fold, labelled_sample
from erpflow.sources.tables import read_table

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("авеіјкмнорсѕтухԁԛԝһοαβεικνρτυχ", "abeijkmhopcstyxdqwhoabeikvptux"))
# Digits and signs that stand for letters; i, l and 1 are one letter, as they replace each other.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "|": "i", "l": "i"}

REJECTED = 0.3  # texts that score this much count as toxic


@lru_cache(maxsize=1)
def folding() -> dict[int, str]:
    table = {c: " " for c in range(128) if not chr(c).isalnum()} | {c: " " for c in range(0x2000, 0x2070)}
    table |= {0xFF01 + i: chr(0x21 + i).lower() for i in range(94)}  # full-width forms
    return table | {ord(a): b.replace("l", "i") for a, b in (LOOK_ALIKES | STAND_INS).items()}


def folded(text: str) -> str:
    return text.lower().translate(folding())


@dataclass
class Lexicon:
    """Weights of folded word beginnings, and of phrases that take weight back; the curve from density to score."""

    weights: Mapping[str, float]
    exceptions: Mapping[str, float]
    slope: float = 1.0
    shift: float = 0.0

    def densities(self, docs: list[str]) -> np.ndarray:
        """Weight found per hundred words."""
        patterns = {f" {w}": v for w, v in self.weights.items()} | {f" {p} ": -v for p, v in self.exceptions.items()}
        if not patterns:
            return np.zeros(len(docs))
        finder = ahocorasick.Automaton()
        for pattern, weight in patterns.items():
            finder.add_word(pattern, weight)
        finder.make_automaton()
        out = []
        for text in docs:
            words = folded(text).split()  # marks and repeated blanks within a phrase don't count
            found = sum(weight for _, weight in finder.iter(f" {' '.join(words)} "))
            out.append(100 * found / len(words) if found > 0 else 0.0)
        return np.array(out)

    def scores(self, densities: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.zeros(len(densities))
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(densities + 0.01) + self.shift, -30, 30)))


def contexts(sample: DataFrame) -> DataFrame:
    """Per folded word: in how many different contexts (the word before it) it occurs in toxic and in other texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen = set()
            for text, label in zip(texts(batch), batch.column("label").to_pylist()):
                words = folded(text).split()
                seen.update(zip(["", *words], words, [label > 0] * len(words)))
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*seen)], ["before", "word", "toxic"])

    pairs = sample.mapInArrow(run, "before string, word string, toxic boolean").distinct()
    return pairs.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))


def learn(docs: DataFrame, labels: DataFrame, limit: int = 12_000, terms: int = 20_000, shortest: int = 3,
          phrases: Sequence[str] = ()) -> Lexicon:
    """Learn from at most ``limit`` labelled documents (``labels``: doc_id, label 0 or 1).

    ``terms`` bounds the candidates looked at, ``phrases`` are further harmless
    phrases.  Rows without an id or a label are left out; with no toxic label
    the lexicon is empty and every score 0.
    """
    sample = stored(labelled_sample(docs.select("doc_id", "text"), labels, limit).select("text", "label"), "toxicity-sample")
    words = stored(contexts(sample), "toxicity-contexts")
    total = words.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
    if not total[0] or not total[1]:
        return Lexicon({}, {})
    share = total[0] / (total[0] + total[1])
    # So often in toxic texts only would not happen by chance to any of the words.
    least = max(3, int(np.ceil(np.log(100 * total[2]) / -np.log(share))))
    stems = (words.where("toxic > 0 or other > 0")
             .select("toxic", "other", F.explode(F.expr(f"transform(sequence({shortest}, greatest({shortest}, least(length(word), 16))), n -> left(word, n))")).alias("stem"))
             .where(F.length("stem") >= shortest).groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where((F.col("toxic") >= least) & (F.col("other") <= 0.02 * F.col("toxic")))
             .orderBy(F.desc("toxic"), "stem").limit(terms).collect())
    found = {r.stem: (r.toxic, r.other) for r in stems}
    longer: dict[str, list[str]] = {}
    for stem in found:
        longer.setdefault(stem[:-1], []).append(stem)
    weights: dict[str, float] = {}
    for stem in sorted(found, key=len):
        if any(stem[:n] in weights for n in range(shortest, len(stem))):
            continue
        # Take the longest beginning that still covers nearly all of these occurrences: it says most.
        while (best := max(longer.get(stem, []), key=lambda s: found[s][0], default=None)) and found[best][0] >= 0.9 * found[stem][0]:
            stem = best
        toxic, other = found[stem]
        weights[stem] = float(np.log((toxic + 0.5) / (total[0] + 1)) - np.log((other + 0.5) / (total[1] + 1)))
    harmless = {}
    if weights:
        begins = F.array(*[F.lit(s) for s in weights])
        rows = (words.where((F.col("other") > F.col("toxic")) & F.exists(begins, lambda s: F.startswith(F.col("word"), s)))
                .orderBy(F.desc("other"), "word").limit(terms).collect())
        for phrase in [*(r.word for r in rows), *(" ".join(folded(p).split()) for p in phrases)]:
            harmless[phrase] = sum(w for s, w in weights.items() if f" {s}" in f" {phrase}")
    lexicon = Lexicon(weights, harmless)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(lexicon.densities(texts(batch))), batch.column("label")], ["density", "label"])

    rows = sample.mapInArrow(measure, "density double, label double").toArrow()
    x, y = np.log(rows["density"].to_numpy() + 0.01), rows["label"].to_numpy()
    curve = np.array([1.0, 0.0])
    design = np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (p - y) + 0.1 * curve
        curve = curve - np.linalg.solve((design * (p * (1 - p) + 1e-6)[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return Lexicon(weights, harmless, *map(float, curve))


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; a missing text counts as empty, other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = lexicon.scores(lexicon.densities(texts(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = REJECTED) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns pass through."""
    names = [f"c{i}" for i in range(len(docs.columns))]  # columns may differ in case only
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, names[at]):
            yield batch.filter(pa.array(lexicon.scores(lexicon.densities(texts(batch, names[at]))) < threshold))

    plain = docs.toDF(*names)
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    lexicon = learn(docs, labels.where(fold("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label")))
    return score(docs, lexicon).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= REJECTED).cast("int").alias("predicted"))
