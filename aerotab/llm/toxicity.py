"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Examples are unit vectors over all their words, in an inverted index: one posting
list per word, cut into blocks with the largest weight in each.  A text's frequent
words are not looked up at first; their block maxima bound what they can add, and
only examples that could still be near are compared in full, so the neighbours are
those that comparing with every example would give.

Words that labels single out (seen in many different contexts of toxic examples and
in few others) weigh more than others, so one insult in a long text finds the examples
that hold it too.  Neighbours vote with weights that grow with their cosine, and the
votes of the examples themselves, each left out in turn, turn votes into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab.llm.licenses import words_of
from aerotab.llm.text import as_bytes, return_free_memory, slices, table, whole_text, written

# Labelled rows that a model learns from at most, chosen by a hash of their ids.
MAX_EXAMPLES = 10_000

# A word counts as a sign of toxicity when chance explains its contexts with less than this probability.
CHANCE = 1e-6
TELLING_WEIGHT = 12.0

# Examples count as neighbours from this cosine on, and at most so many of them vote.
NEAR = 0.25
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.2
BLOCK = 64

# Share of that cosine which the words not looked up at first may add; sets the speed, not the result.
WAITING = 0.9
THRESHOLD = 0.3

# Bytes of the word beginnings that can be signs of toxicity too, so that endings do not hide a stem.
STEM = 5

# Distinct words whose numbers a task remembers.
WORDS_KEPT = 100_000


def stems_of(words: list[bytes]) -> list[bytes]:
    """The beginning of each longer word, with a star."""
    return [word[:STEM] + b"*" for word in words if len(word) > STEM]


def word_hash(word: bytes) -> int:
    """A signed 64-bit hash of a word."""
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


class Vocabulary:
    """Numbers of the words that labelled examples hold, kept as sorted 64-bit hashes, and the telling stems."""

    def __init__(self, hashes: np.ndarray, stems: frozenset[bytes]):
        self.hashes, self.stems, self.known = hashes, stems, {}

    def __getstate__(self) -> tuple:
        return self.hashes, self.stems

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def numbers(self, words: Collection[bytes]) -> np.ndarray:
        """The words' numbers; -1 for those that no example holds."""
        if len(self.known) >= WORDS_KEPT:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        if new:
            values = np.array(list(map(word_hash, new)))
            places = np.searchsorted(self.hashes, values)
            places[self.hashes.take(places, mode="clip") != values if len(self.hashes) else slice(None)] = -1
            self.known.update(zip(new, places.tolist(), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def terms(self, text: bytes) -> Counter:
        """The text's words and telling stems with their counts."""
        words = words_of(text)
        return Counter(words + [stem for stem in stems_of(words) if stem in self.stems])


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several slices, one after the other."""
    ends = lengths.cumsum()
    places = np.repeat(starts - ends + lengths, lengths)
    places += np.arange(len(places))
    return places


# What an index lists from its examples when it is first searched.
LISTED = ("slots", "postings", "first", "most", "blocks", "first_block", "own")


class ExampleIndex:
    """Posting lists with block maxima over the labelled examples."""

    def __init__(self, vocabulary: Vocabulary, worth: np.ndarray, unseen: float, examples: list[tuple]):
        """``worth`` is each word's weight and ``unseen`` that of others; ``examples`` are id, label, word numbers, counts."""
        self.vocabulary, self.worth, self.unseen = vocabulary, worth, unseen
        vectors, weightiest = [], []
        for _, _, terms, counts in examples:
            vector = (1 + np.log(counts)) * worth[terms]
            vector /= max(np.linalg.norm(vector), 1e-9)
            weightiest.append(int(terms[vector.argmax()]) if len(vector) else -1)
            vectors.append(vector.astype(np.float32))
        # Examples with the same weightiest word lie together, which keeps block maxima low elsewhere.
        order = sorted(range(len(examples)), key=lambda n: (weightiest[n], examples[n][0]))
        self.ids = [examples[n][0] for n in order]
        self.labels = np.array([examples[n][1] for n in order], dtype=np.float64)
        self.rate = (self.labels.sum() + 0.5) / (len(order) + 5)
        self.lengths = np.array([len(vectors[n]) for n in order], dtype=np.int64)
        self.starts = self.lengths.cumsum() - self.lengths
        self.terms = np.concatenate([np.empty(0, np.int32), *(examples[n][2] for n in order)], dtype=np.int32, casting="same_kind")
        self.values = np.concatenate([np.empty(0, np.float32), *(vectors[n] for n in order)])
        self.points = [(0.0, 0.0), (1.0, 1.0)]

    def __getstate__(self) -> dict:
        """All but the posting lists, which take twice the room of the examples and little time to list."""
        return {name: value for name, value in self.__dict__.items() if name not in LISTED}

    def list_postings(self) -> None:
        """Lists the examples by word, with the largest weight in each block."""
        # Entries lie in the order of the examples, which a stable sort keeps within each word.
        by_term = np.argsort(self.terms, kind="stable").astype(np.int32)
        self.postings = self.values[by_term]
        self.slots = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.lengths)[by_term]
        terms = self.terms[by_term]
        del by_term
        self.first = np.searchsorted(terms, np.arange(len(self.worth) + 1, dtype=np.int32))
        blocks = self.slots // BLOCK
        starts = np.ones(len(terms), dtype=bool)
        starts[1:] = (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1])
        edges = np.flatnonzero(starts)
        self.most = np.maximum.reduceat(self.postings, edges) if len(edges) else self.postings
        self.blocks = blocks[edges]
        self.first_block = np.searchsorted(edges, self.first)
        # The weights of the text being compared; zero in between.
        self.own = np.zeros(len(self.worth))

    def forget(self) -> None:
        """Drops what searching has listed and remembered; the next search lists it again."""
        for name in LISTED:
            self.__dict__.pop(name, None)
        self.vocabulary.known.clear()

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and weights of a text, scaled to length 1 with the words that no example holds."""
        terms = self.vocabulary.numbers(counts)
        values = 1 + np.log(np.fromiter(counts.values(), dtype=np.float64, count=len(counts)))
        values *= np.where(terms < 0, self.unseen, self.worth[terms] if len(self.worth) else 0.0)
        values /= max(np.linalg.norm(values), 1e-9)
        return terms[terms >= 0], values[terms >= 0]

    def nearest(self, counts: Counter, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, nearest first; ties go to the earlier place."""
        if "own" not in self.__dict__:
            self.list_postings()
        terms, values = self.vector(counts)
        sizes = self.first[terms + 1] - self.first[terms]
        # Examples have length 1, so words add at most the length of their part of the text's vector.  Those that
        # save most postings for their part wait, as long as together they cannot make an example near.
        order = np.argsort(values ** 2 / np.maximum(sizes, 1), kind="stable")
        parts = np.sqrt((values[order] ** 2).cumsum())
        waiting = int(np.searchsorted(parts, NEAR * WAITING))
        bounded, used = order[:waiting], order[waiting:]
        reach = parts[waiting - 1] if waiting else 0.0
        n_blocks = self.first_block[terms[bounded] + 1] - self.first_block[terms[bounded]]
        at = _spans(self.first_block[terms[bounded]], n_blocks)
        bounds = np.bincount(self.blocks[at], self.most[at] * np.repeat(values[bounded], n_blocks), len(self.ids) // BLOCK + 1)
        bounds = np.minimum(bounds, reach)
        at = _spans(self.first[terms[used]], sizes[used])
        partial = np.bincount(self.slots[at], self.postings[at] * np.repeat(values[used], sizes[used]), len(self.ids))
        if leave_out >= 0:
            partial[leave_out] = -len(counts)
        least = NEAR
        if len(partial) > NEIGHBOURS:
            least = max(least, np.partition(partial, -NEIGHBOURS)[-NEIGHBOURS])
        found = np.flatnonzero(partial + np.repeat(bounds, BLOCK)[:len(partial)] >= least - 1e-6)
        at = _spans(self.starts[found], self.lengths[found])
        owners = np.repeat(np.arange(len(found)), self.lengths[found])
        self.own[terms] = values
        cosines = np.bincount(owners, self.values[at] * self.own[self.terms[at]], len(found))
        self.own[terms] = 0.0
        near = np.flatnonzero(cosines >= NEAR)
        best = near[np.lexsort((found[near], -cosines[near]))[:NEIGHBOURS]]
        return found[best], cosines[best]

    def votes(self, counts: Counter, leave_out: int = -1) -> tuple[float, np.ndarray]:
        """The share of toxic votes among the nearest examples, and their places."""
        found, cosines = self.nearest(counts, leave_out)
        weights = cosines ** 4
        return (PRIOR_WEIGHT * self.rate + weights @ self.labels[found]) / (PRIOR_WEIGHT + weights.sum()), found

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Fits the rising steps that turn vote shares into probabilities (pooled where they would fall)."""
        pools: list[list[float]] = []
        for x, y in sorted(zip(votes.tolist(), labels.tolist(), strict=True)):
            pools.append([1.0, x, y])
            while len(pools) > 1 and pools[-2][2] * pools[-1][0] >= pools[-1][2] * pools[-2][0]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
        self.points = [(0.0, 0.0), *((x / n, (y + self.rate) / (n + 1)) for n, x, y in pools), (1.0, 1.0)]

    def score(self, text: bytes) -> tuple[float, list]:
        """Estimated probability that the text is toxic, and the ids of its five nearest examples."""
        share, found = self.votes(self.vocabulary.terms(text))
        x, y = zip(*self.points, strict=True)
        return float(np.interp(share, x, np.maximum.accumulate(y))), [self.ids[n] for n in found[:5]]


@contextmanager
def opened(shared: Broadcast) -> Iterator[ExampleIndex]:
    """A broadcast index for the length of one task.

    Spark keeps workers between tasks, more of them than run at a time, and each
    keeps the broadcasts it has read.  So an idle one holds the examples only.
    """
    index = shared.value
    index.list_postings()
    return_free_memory()
    try:
        yield index
    finally:
        index.forget()
        return_free_memory()


def held_out(id_col: str) -> F.Column:
    """Whether a row is kept for testing: the CRC-32 of its id as text is 2 modulo 4."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def labelled_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Texts to learn from: doc_id, text, toxic.

    Leaves out rows kept for testing and null labels.  Of more than ``max_examples``
    labels, those with the smallest id hashes are taken.  Where several texts share an
    id, the first in code-point order stands for it.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id"))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    # At most max_examples rows of two numbers.
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def telling_words(examples: DataFrame) -> list[bytes]:
    """Words that stand in toxic examples far more often than chance allows.

    Counts contexts (a word with the word before it) instead of texts, so a
    passage that many examples share counts once.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen = set()
            for text, toxic in zip(as_bytes(batch["text"]), batch["toxic"].to_pylist(), strict=True):
                words = words_of(text)
                terms = words + stems_of(words)
                seen.update((term, before, toxic) for term, before in zip(terms, [b"", *terms], strict=False))
            if seen:
                word, before, toxic = zip(*seen, strict=True)
                yield pa.RecordBatch.from_pydict({"word": pa.array(word, pa.binary()), "before": pa.array(before, pa.binary()),
                                                  "toxic": pa.array(toxic, pa.int32())})

    pairs = examples.mapInArrow(contexts, "word binary, before binary, toxic int")
    per_pair = pairs.groupBy("word", "before").agg(F.max("toxic").alias("t"), F.min("toxic").alias("c"))
    per_word = per_pair.groupBy("word").agg(F.sum("t").alias("bad"), F.sum(1 - F.col("c")).alias("good"))
    total = F.broadcast(per_word.agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good")))
    share = F.col("all_bad") / (F.col("all_bad") + F.col("all_good"))
    seen = F.col("bad") + F.col("good")
    rate = F.col("bad") / seen
    # Chernoff bound on the chance of so many toxic contexts among those seen.
    clean = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    surprise = seen * (rate * F.log(rate / share) + clean)
    scored = per_word.where("bad > 1").crossJoin(total).where(rate > 2 * share).withColumn("surprise", surprise)
    rows = scored.where(F.col("surprise") > -math.log(CHANCE)).orderBy("word")
    return [bytes(row["word"]) for row in rows.select("word").collect()]


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many of all documents each word of the vocabulary stands, and how many documents there are."""
    size = len(vocabulary.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=np.int64)
        for batch in slices(batches):
            total[size] += batch.num_rows
            for text in as_bytes(batch["text"]):
                terms = vocabulary.numbers(vocabulary.terms(text))
                total[terms[terms >= 0]] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size + 1, dtype=np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return total[:size], int(total[size])


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """An index of at most ``max_examples`` labelled rows.

    The driver receives the examples' word hashes and counts, never their texts.
    """
    examples = written(labelled_examples(docs, labels, max_examples), "toxicity-examples")
    telling = telling_words(examples)
    words = Vocabulary(np.empty(0, np.int64), frozenset(word for word in telling if word.endswith(b"*")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [words.terms(text) for text in as_bytes(batch["text"])]
            hashes = [list(map(word_hash, counts)) for counts in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array(hashes, pa.list_(pa.int64())),
                 pa.array([list(counts.values()) for counts in found], pa.list_(pa.int32()))],
                ["doc_id", "toxic", "terms", "counts"],
            )

    id_type = examples.schema["doc_id"].dataType.simpleString()
    rows = examples.mapInArrow(count, f"doc_id {id_type}, toxic int, terms array<bigint>, counts array<int>").toArrow()
    terms = [term.values.to_numpy() for term in rows["terms"]]
    vocabulary = Vocabulary(np.unique(np.concatenate([np.empty(0, np.int64), *terms])), words.stems)
    seen, total = document_frequencies(docs, vocabulary)
    worth = np.log((1 + total) / (1 + seen)) + 0.01
    numbers = vocabulary.numbers(telling)
    worth[numbers[numbers >= 0]] *= TELLING_WEIGHT
    counts = [n.values.to_numpy() for n in rows["counts"]]
    told = zip(rows["doc_id"].to_pylist(), rows["toxic"].to_pylist(), (np.searchsorted(vocabulary.hashes, t) for t in terms), counts, strict=True)
    index = ExampleIndex(vocabulary, worth, math.log(1 + total) + 0.01, list(told))

    # Every example's votes without itself.
    places = {id_: n for n, id_ in enumerate(index.ids)}
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with opened(shared) as index:
            for batch in slices(batches):
                ids = batch["doc_id"].to_pylist()
                shares = [index.votes(index.vocabulary.terms(text), places[n])[0] for n, text in zip(ids, as_bytes(batch["text"]), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(shares, pa.float64()), batch["toxic"]], ["share", "toxic"])

    shares = examples.repartition(max(1, len(index.ids) // 1024)).mapInArrow(vote, "share double, toxic int").toArrow()
    index.calibrate(shares["share"].to_numpy(), shares["toxic"].to_numpy())
    return index


def score(docs: DataFrame, index: ExampleIndex, threshold: float = THRESHOLD) -> DataFrame:
    """Per row: doc_id, score (0 to 1), predicted (0 or 1) and evidence (ids of near examples).

    Reads whole texts.  Null and empty texts and texts that are near no example get
    the share of toxic ones among such examples; repeated rows score alike, other
    columns are ignored, and an empty table gives an empty result.
    """
    # Inside the function the index would arrive as bytes that stay beside it.
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with opened(shared) as index:
            for batch in slices(batches):
                scores = [index.score(text) for text in as_bytes(batch["text"])]
                values = [value for value, _ in scores]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(values, pa.float64()), pa.array([int(v >= threshold) for v in values], pa.int32()),
                     pa.array([near for _, near in scores], pa.list_(batch["doc_id"].type))],
                    ["doc_id", "score", "predicted", "evidence"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rate, f"doc_id {id_type}, score double, predicted int, evidence array<{id_type}>"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic, same columns."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with opened(shared) as index:
            for batch in slices(batches):
                keep = [index.score(text)[0] < THRESHOLD for text in as_bytes(batch["text"])]
                yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the rows that training left out marked."""
    docs = table(spark, folder, "documents")
    scored = score(docs, train(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "evidence")
