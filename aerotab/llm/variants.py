"""Groups spelling variants: words that differ by one letter from a much more frequent word.

One edit moves a word's letter counts by at most two in sum: an inserted letter adds
one, a replaced letter takes one and adds another.  So near words are looked for among
near letter counts, in k-d trees with one tree per word length.  The upper part of the
trees deals words out to cells, each small enough for one task; a word is sent to every
cell that an edit can reach.  There the lower part of the tree is built and searched, with
boxes around its nodes that rule out most of it, and the letters of words with near counts
are compared in order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotab.llm.text import as_bytes, slices, written

# A word is a run of these letters, after A-Z became lower-case.
LETTERS = "a-zÀ-ÿ"

MIN_LETTERS = 5
MIN_COUNT = 3

# A form is at least so many times as frequent as its variant.
TIMES = 2

# Words of a cell on average, words per cell that choose where cells meet, and letter counts in a leaf of its tree.
CELL_WORDS = 4000
SAMPLED = 16
LEAF = 24

# Distinct words that a task counts before it passes them on.
WORDS_KEPT = 300_000

# Place of each letter in a vector of letter counts: a to z, then the letters beyond ASCII.
PLACES = np.zeros(256, dtype=np.int64)
PLACES[ord("a"):ord("z") + 1] = np.arange(26)
PLACES[0xC0:] = np.arange(26, 90)
SIZE = 90


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word of at least ``MIN_LETTERS`` letters occurs in all texts: word, length, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(f"[{LETTERS}]+")
        total: Counter = Counter()
        for batch in slices(batches):
            for text in as_bytes(batch[0]):
                total.update(word.findall(text.lower().decode()))
            if len(total) > WORDS_KEPT:
                yield counted(total)
                total.clear()
        yield counted(total)

    def counted(total: Counter) -> pa.RecordBatch:
        long = [word for word in total if len(word) >= MIN_LETTERS]
        return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array([total[w] for w in long], pa.int64())], ["word", "n"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).select("word", F.length("word").alias("length"), "n")


def as_letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), len(words[0]) if words else 0)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row."""
    cells = np.arange(len(letters))[:, None] * SIZE + PLACES[letters]
    return np.bincount(cells.ravel(), minlength=len(letters) * SIZE).reshape(-1, SIZE).astype(np.int8)


def widest_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter, and its largest count on the lower side, that part rows most evenly; None for equal rows."""
    best = None
    for letter in np.argsort(-counts.var(axis=0), kind="stable")[:4]:
        for most in range(counts[:, letter].min(), counts[:, letter].max()):
            uneven = abs(2 * int((counts[:, letter] <= most).sum()) - len(counts))
            if best is None or uneven < best[0]:
                best = uneven, int(letter), int(most)
    return best and best[1:]


def grow_cells(counts: np.ndarray, size: int) -> list[tuple]:
    """The upper part of a tree: nodes (letter, most, lower node, upper node), or () for a cell of at most ``size`` rows."""
    nodes: list[tuple] = [()]
    stack = [(0, counts)]
    while stack:
        node, own = stack.pop()
        split = widest_split(own) if len(own) > size else None
        if split:
            letter, most = split
            nodes[node] = (letter, most, len(nodes), len(nodes) + 1)
            below = own[:, letter] <= most
            stack += [(len(nodes), own[below]), (len(nodes) + 1, own[~below])]
            nodes += [(), ()]
    return nodes


def reached_cells(nodes: list[tuple], counts: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the cells they reach when ``more`` letters may be added and ``fewer`` taken away."""
    rows, cells = [], []
    start = np.arange(len(counts))
    stack = [(0, start, np.full(len(start), more), np.full(len(start), fewer))]
    while stack:
        node, own, add, take = stack.pop()
        if not len(own):
            continue
        if not nodes[node]:
            rows.append(own)
            cells.append(np.full(len(own), node))
            continue
        letter, most, lower, upper = nodes[node]
        over = counts[own, letter].astype(int) - most
        # Moving below the border takes letters away, moving above it adds some.
        left = take - np.maximum(over, 0)
        right = add - np.maximum(1 - over, 0)
        stack.append((lower, own[left >= 0], add[left >= 0], left[left >= 0]))
        stack.append((upper, own[right >= 0], right[right >= 0], take[right >= 0]))
    return np.concatenate([start[:0], *rows]), np.concatenate([start[:0], *cells])


def near_counts(points: np.ndarray, queries: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) in which the point has at most ``more`` letters more and ``fewer`` fewer."""
    # Letters that no point has count as one.
    used = points.any(axis=0)
    queries = np.column_stack([queries[:, used], queries[:, ~used].sum(axis=1, dtype=np.int8)])
    points = np.column_stack([points[:, used], np.zeros(len(points), np.int8)])
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    stack = [(np.arange(len(points)), np.arange(len(queries)))]
    while stack:
        own, asking = stack.pop()
        box = points[own]
        # What the query must gain and lose to enter the box around the points.
        gain = np.maximum(box.min(axis=0) - queries[asking], 0).sum(axis=1)
        loss = np.maximum(queries[asking] - box.max(axis=0), 0).sum(axis=1)
        asking = asking[(gain <= more) & (loss <= fewer)]
        if not len(asking):
            continue
        split = widest_split(box) if len(own) > LEAF else None
        if split:
            below = box[:, split[0]] <= split[1]
            stack += [(own[below], asking), (own[~below], asking)]
            continue
        for start in range(0, len(asking), 2048):
            part = asking[start:start + 2048]
            apart = box[None] - queries[part][:, None]
            near = (np.maximum(apart, 0).sum(axis=2) <= more) & (np.maximum(-apart, 0).sum(axis=2) <= fewer)
            query, point = np.nonzero(near)
            left.append(part[query])
            right.append(own[point])
    return np.concatenate(left), np.concatenate(right)


def word_pairs(asking: np.ndarray, near: np.ndarray, of_word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of asking and near words, in parts; ``of_word`` numbers the letter counts of each near word."""
    order = np.argsort(of_word, kind="stable")
    sizes = np.bincount(of_word)
    first = sizes.cumsum() - sizes
    widths = sizes[near]
    ends = widths.cumsum()
    for start in range(0, int(ends[-1]) if len(ends) else 0, 500_000):
        at = np.arange(start, min(start + 500_000, ends[-1]))
        pair = np.searchsorted(ends, at, side="right")
        yield asking[pair], order[first[near[pair]] + at - ends[pair] + widths[pair]]


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of one length differ in one place."""
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the longer word is the shorter one with a letter more."""
    ahead, behind = short == long[:, :-1], (short == long[:, 1:])[:, ::-1]
    return np.logical_and.accumulate(ahead, axis=1).sum(axis=1) + np.logical_and.accumulate(behind, axis=1).sum(axis=1) >= short.shape[1]


def _search_cell(cell: pa.Table) -> pa.Table:
    """Near words among those of a cell (kind 0) and their visitors of the same (1) and the next smaller length (2)."""
    words, n, kind = cell["word"].to_pylist(), cell["n"].to_numpy(), cell["kind"].to_numpy()
    groups = [np.flatnonzero(kind == k) for k in range(3)]
    letters = [as_letters([words[i] for i in group]) for group in groups]
    points, of_point = np.unique(letter_counts(letters[0]), axis=0, return_inverse=True)
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best, found = np.full(len(words), len(words)), np.zeros(len(words), np.int64)

    def note(words_of: np.ndarray, near: np.ndarray) -> None:
        found[:] += np.bincount(words_of, minlength=len(words))
        np.minimum.at(best, words_of, rank[near])

    for k in range(3):
        if not len(groups[0]) or not len(groups[k]):
            continue
        asking, near = near_counts(points, letter_counts(letters[k]), 1, int(k < 2))
        for a, b in word_pairs(asking, near, of_point.ravel()):
            close = (one_replaced if k < 2 else one_inserted)(letters[k][a], letters[0][b])
            a, b = groups[k][a[close]], groups[0][b[close]]
            note(a, b)
            # Words of the cell itself are met from both sides.
            if k:
                note(b, a)
    some = np.flatnonzero(found)
    nearest = [order[best[i]] for i in some]
    return pa.table({"word": pa.array([words[i] for i in some], pa.string()), "n_near": pa.array(found[some], pa.int64()),
                     "near": pa.array([words[i] for i in nearest], pa.string()), "near_n": pa.array(n[nearest], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """Words (word, length, n) that others are near to: word, n_near, near and near_n, the most frequent near word and its count.

    Near words differ in exactly one inserted, deleted or replaced letter.
    """
    # One word in CELL_WORDS / SAMPLED decides where cells meet; all words are dealt out.
    chosen = words.where(F.pmod(F.xxhash64("word"), F.lit(CELL_WORDS // SAMPLED)) == 0).toArrow()
    by_length: dict[int, list[str]] = {}
    for word, length in zip(chosen["word"].to_pylist(), chosen["length"].to_pylist(), strict=True):
        by_length.setdefault(length, []).append(word)
    trees = {length: grow_cells(letter_counts(as_letters(own)), SAMPLED) for length, own in by_length.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 20_000):
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                counts = letter_counts(as_letters(own["word"].to_pylist()))
                tree, longer = trees.get(length, [()]), trees.get(length + 1, [()])
                home = np.empty(len(counts), np.int64)
                rows, cells = reached_cells(tree, counts, 0, 0)
                home[rows] = cells
                yield sent(own, rows, cells, length, 0)
                rows, cells = reached_cells(tree, counts, 1, 1)
                # Of two words in different cells, one visits the other.
                later = cells > home[rows]
                yield sent(own, rows[later], cells[later], length, 1)
                yield sent(own, *reached_cells(longer, counts, 1, 0), length + 1, 2)

    def sent(own: pa.RecordBatch, rows: np.ndarray, cells: np.ndarray, length: int, kind: int) -> pa.RecordBatch:
        part = own.take(pa.array(rows, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array(cells + (int(length) << 32), pa.int64()), pa.array(np.full(len(rows), kind), pa.int32()), part["word"], part["n"]],
            ["cell", "kind", "word", "n"],
        )

    dealt = words.mapInArrow(deal, "cell long, kind int, word string, n long")
    found = dealt.groupBy("cell").applyInArrow(_search_cell, "word string, n_near long, near string, near_n long")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select(
        "word", "n_near", F.col("first.near").alias("near"), (-F.col("first.order")).alias("near_n")
    )


def spelling_variants(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent word with the form it is a variant of: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters with A-Z in lower case, of at least five letters and
    ``min_count`` occurrences in all texts.  ``n_near`` counts the words one inserted,
    deleted or replaced letter away.  The most frequent of them (ties: the first in code-point
    order) is the word's ``form`` if it is at least twice as frequent; else form and form_n
    are null.  ``root`` follows forms to the last one.

    Null and empty texts hold no words, repeated rows count as often as they stand, other
    columns are ignored, and an empty table gives an empty result.
    """
    words = written(word_counts(docs, text_col).where(F.col("n") >= min_count), "variant-words")
    near = near_words(words)
    is_form = F.col("near_n") >= TIMES * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    ), "variant-forms")

    # Counts double along forms, so chains are short, and each round doubles the way gone.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        moved = roots.where("moved").limit(1).count() > 0
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
