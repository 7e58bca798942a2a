"""Quality scores from a logistic regression over hashed word n-grams.

A text's features are its words, pairs of words, and one to three neighbouring word
forms.  A form keeps a word's punctuation and shows letters only as small, capital or
beyond ASCII, so shouting, symbols stuck to words and tables are told from prose by words
never seen before.  Weights are learned with the follow-the-regularised-leader rule,
which leaves most of them zero, and a text's score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab.llm.text import as_bytes, slices, table, whole_text, written

# Labelled rows that a model learns from at most, chosen by a hash of their ids, and how often it sees them.
MAX_EXAMPLES = 10_000
PASSES = 3

# Hashed features; number 0 is present in every text.
FEATURE_BITS = 20

# Learning rate, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, ABSOLUTE, SQUARED = 0.3, 1.0, 0.05, 0.01

THRESHOLD = 0.7

# Distinct words whose hashes a task remembers.
WORDS_KEPT = 300_000

RUNS = ((re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"0"))
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)
AGAIN = xxhash.xxh3_64_intdigest(b"the word before once more")


class _Words(dict):
    """The hashes of words and their forms, computed when first asked for."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        form = word
        for run, sign in RUNS:
            form = run.sub(sign, form)
        found = self[word] = xxhash.xxh3_64_intdigest(word.lower()), xxhash.xxh3_64_intdigest(form, 1)
        return found


def features(text: bytes, words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's features; values grow with the logarithm of the count and have length 1."""
    both = np.array([words[word] for word in text.split()], dtype=np.uint64).reshape(-1, 2)
    plain, forms = both[:, 0], both[:, 1].copy()
    forms[1:][plain[1:] == plain[:-1]] = AGAIN
    grams = [plain, plain[1:] * STEPS[0] + plain[:-1]]
    grams += [forms * STEPS[1], forms[1:] * STEPS[2] + forms[:-1], forms[2:] * STEPS[3] + forms[1:-1] * STEPS[4] + forms[:-2]]
    hashed = np.concatenate(grams) * STEPS[0] >> np.uint64(64 - FEATURE_BITS)
    numbers, counts = np.unique(hashed[hashed > 0].astype(np.int32), return_counts=True)
    values = 1 + np.log(counts)
    values /= max(np.linalg.norm(values), 1.0)
    return np.append(numbers, np.int32(0)), np.append(values, 0.2)


class Learner:
    """Follow-the-regularised-leader updates, one rate per feature."""

    def __init__(self):
        self.sums = np.zeros(1 << FEATURE_BITS)
        self.squares = np.zeros(1 << FEATURE_BITS)

    def weights(self, numbers: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[numbers]
        rate = (BETA + np.sqrt(self.squares[numbers])) / ALPHA + SQUARED
        return np.where(np.abs(sums) > ABSOLUTE, (np.sign(sums) * ABSOLUTE - sums) / rate, 0.0)

    def learn(self, numbers: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(numbers)
        slope = (probability(weights @ values) - label) * values
        squares = self.squares[numbers]
        self.sums[numbers] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / ALPHA * weights
        self.squares[numbers] = squares + slope**2


def probability(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def held_out(id_col: str) -> F.Column:
    """Whether a row is kept for testing: the CRC-32 of its id as text is 2 modulo 4."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Feature weights learned from at most ``max_examples`` rows of ``labels`` (doc_id, quality).

    Rows kept for testing and null labels are left out; of more labels, those with the
    smallest id hashes are taken.  Where several texts share an id, the first in
    code-point order stands for it.  One task sees the examples in the order of their hashes, so
    reruns give the same weights.  Without labels all weights are zero.
    """
    usable = labels.where(F.col("quality").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    chosen = usable.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(max_examples)
    # At most max_examples rows of three numbers.
    texts = docs.select("doc_id", whole_text("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id", "place", "label").agg(F.min("text").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in slices(batches):
            found = [features(text, words) for text in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["place"], batch["label"], pa.array([n for n, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float64()))],
                ["place", "label", "numbers", "values"],
            )

    examples = written(texts.mapInArrow(extract, "place long, label int, numbers array<int>, values array<double>"), "quality-examples")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(
            (n.values.to_numpy() for n in batch["numbers"]), (v.values.to_numpy() for v in batch["values"]), batch["label"].to_pylist(), strict=True)]
        learner = Learner()
        for _ in range(PASSES):
            for numbers, values, label in rows:
                learner.learn(numbers, values, label)
        weights = learner.weights()
        some = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(weights[some], pa.float64())], ["number", "weight"])

    found = examples.coalesce(1).sortWithinPartitions("place").mapInArrow(learn, "number int, weight double").toArrow()
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    weights[found["number"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Per row: doc_id, score (the probability of good quality) and predicted (0 or 1).

    Reads whole texts.  Null and empty texts get what the examples' common share gives;
    with all weights zero every score is 0.5.  Repeated rows score alike, other columns are
    ignored, and an empty table gives an empty result.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in slices(batches):
            found = (features(text, words) for text in as_bytes(batch["text"]))
            scores = [probability(weights[numbers] @ values) for numbers, values in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32())],
                ["doc_id", "score", "predicted"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {id_type}, score double, predicted int")


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, with the rows that training left out marked."""
    docs = table(spark, folder, "documents")
    scored = score(docs, train(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
