"""Near-duplicate detection with MinHash bands and odd sketches, confirmed on full sets.

Every text becomes its set of word shingles.  Texts with equal sets are folded
into one first.  MinHash samples, cut into bands, put similar sets into common
buckets; the parities of all samples form an odd sketch, and the bits in which
two sketches differ tell how similar the sets are.  Pairs that may reach the
threshold are confirmed on the full sets.

Members of a bucket are compared with one lead, not with each other.  Where a
bucket still holds several components afterwards, an index over the differences of
its sets from one centre finds the other pairs.  So a group of many near copies costs
a comparison per copy, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotab.llm.text import as_bytes, numbered, slices, table, whole_text, written

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80

# A pair at the threshold shares no bucket with probability (1 - 0.8**5)**36, below one in a million.
BANDS, ROWS = 36, 5

# Samples folded into an odd sketch (the bands use the first of them), and its bits.
SAMPLES, SKETCH_BITS = 720, 2048

# Bits in which the odd sketches of a pair at the threshold differ at most.  144 of its
# 720 samples differ on average, which leaves 251 bits different, with a deviation of 17;
# five deviations make a miss as rare as one of the bands.
SKETCH_LIMIT = 335

# Leads that a set is compared with at most before differences are indexed.
NEAREST_LEADS = 3

# Distinct words whose hashes a task remembers.
WORDS_KEPT = 500_000

MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
       0xC4CEB9FE1A85EC53, 0x94D049BB133111EB, 0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MIX[0])
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes, hashes: _WordHashes, size: int) -> np.ndarray:
    """The text's distinct shingles of ``size`` words as sorted 64-bit hashes.

    Words are compared with A-Z in lower case.  A text with fewer words has one
    shingle, all of them; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for n in range(width):
        total += _scrambled(each[n:len(each) - width + 1 + n] + np.uint64(n)) * np.uint64(MIX[n % len(MIX)])
    return np.unique(_scrambled(total))


def minima(items: np.ndarray, factors: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """One MinHash sample per pair of factor and mask."""
    folded = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(folded), 1024):
        part = (folded[None, start:start + 1024] ^ masks[:, None]) * factors[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def sketches(rows: DataFrame, size: int) -> DataFrame:
    """Per row (row, id, text): row, id, n_shingles, set_key (digest of the set), bands (bucket keys), odd (parity bitmap)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        random = np.random.default_rng(1)
        factors = random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
        masks = random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
        places = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
        powers = np.array(MIX[:ROWS], dtype=np.uint64)
        for batch in slices(batches):
            sizes, keys, bands, odd = [], [], [], []
            for text in as_bytes(batch["text"]):
                items = shingles(text, hashes, size)
                sizes.append(len(items))
                if not len(items):
                    keys.append(None)
                    bands.append([])
                    odd.append([])
                    continue
                keys.append(xxhash.xxh3_128_digest(items.tobytes()))
                samples = _scrambled(minima(items, factors, masks).astype(np.uint64) + places)
                bands.append(_scrambled((samples[:BANDS * ROWS].reshape(BANDS, ROWS) * powers).sum(axis=1)).view(np.int64))
                bits = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                odd.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, longs), pa.array(odd, longs)],
                ["row", "id", "n_shingles", "set_key", "bands", "odd"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.select("row", "id", "text").mapInArrow(
        sketch, f"row long, id {id_type}, n_shingles long, set_key binary, bands array<bigint>, odd array<bigint>"
    )


def differing(a: str, b: str) -> Column:
    """Bits in which the odd sketches of two sets differ; the fewer, the more similar the sets."""
    return reduce(Column.__add__, [
        F.bit_count(F.get(F.col(f"{a}.odd"), n).bitwiseXOR(F.get(F.col(f"{b}.odd"), n))) for n in range(SKETCH_BITS // 64)
    ])


def may_link(a: str, b: str) -> Column:
    """Whether sizes and odd sketches leave room for the threshold."""
    small, large = (f(F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")) for f in (F.least, F.greatest))
    return (100 * small >= THRESHOLD_PERCENT * large) & (differing(a, b) <= SKETCH_LIMIT)


def compared(pairs: DataFrame, texts: DataFrame, size: int, items: bool = False) -> DataFrame:
    """``pairs`` (a, b) with ``linked``, whether their full shingle sets reach the threshold.

    With ``items``, also the number of a's shingles (n) and its differences from b
    (shingles that only one of the two has).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, other = _WordHashes(), None, None
        for batch in slices(batches, 128):
            linked, sizes, differences = [], [], []
            for text_a, text_b in zip(as_bytes(batch["text_a"]), as_bytes(batch["text_b"]), strict=True):
                if text_b != last:
                    last, other = text_b, shingles(text_b, hashes, size)
                own = shingles(text_a, hashes, size)
                common = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(100 * common >= THRESHOLD_PERCENT * (len(own) + len(other) - common))
                if items:
                    sizes.append(len(own))
                    differences.append(np.setxor1d(own, other, assume_unique=True).view(np.int64))
            columns = [batch["a"], batch["b"], pa.array(linked, pa.bool_())]
            if items:
                columns += [pa.array(sizes, pa.int64()), pa.array(differences, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "linked", "n", "items"][:len(columns)])

    with_a = pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
    more = ", n long, items array<bigint>" if items else ""
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a long, b long, linked boolean{more}")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches: node, label.

    Each step takes the smallest label among a node's neighbours and then the
    label of that label, so chains shorten fast.  Steps are written out and end
    when no label changes.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "near-links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                     .select("node", F.least("node", "m").alias("label")), "near-labels")
    checksum = None
    while (total := labels.agg(F.sum(F.col("label").cast("decimal(38,0)")), F.count("*")).first()) != checksum:
        checksum = total
        nearby = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        better = labels.join(nearby, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("via"))
        ends = labels.select(F.col("node").alias("via"), "label")
        labels = written(better.join(ends, "via").select("node", F.least("via", "label").alias("label")), "near-labels")
    return labels


def merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` (row, component) after joining the components that ``links`` (a, b) connect."""
    own = members.select(F.col("row").alias("a"), F.col("component").alias("ca"))
    other = members.select(F.col("row").alias("b"), F.col("component").alias("cb"))
    between = links.join(own, "a").join(other, "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    labels = components(between.where("a <> b"))
    joined = members.join(labels, F.col("component") == F.col("node"), "left")
    return written(joined.select("row", F.coalesce("label", "component").alias("component")), "near-members")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Components of near duplicates: id, n_shingles, component_id, kept.

    Two rows are linked when their sets of ``shingle_words``-word shingles have
    a Jaccard similarity of at least 0.8.  ``component_id`` is the smallest id
    that a row reaches over links, and ``kept`` marks the rows with that id.

    Rows without words (null or empty texts) are linked with nothing.  Sharing an
    id links nothing either: rows with one id and different texts are different
    documents.  Rows without an id have the component of their text, which is null
    when no row in it has an id; then the first of its rows is kept.  An empty
    table gives an empty result; other columns are ignored.
    """
    found = _grouped(numbered(docs.select(id_col, text_col)), id_col, text_col, shingle_words)
    kept = F.when(F.col("component_id").isNull(), F.col("first")).otherwise(F.col("id").eqNullSafe(F.col("component_id")))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", kept.alias("kept"))


def _grouped(rows: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Per numbered row: row, id, n_shingles, component_id, first (whether it stands for its component)."""
    rows = rows.select("row", F.col(f"doc.`{id_col}`").alias("id"), whole_text(f"doc.`{text_col}`").alias("text"))
    sketched = written(sketches(rows, shingle_words), "near-sketches")
    # The row with the smallest id stands for each distinct set.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    firsts = written(sketched.where("n_shingles > 0").groupBy("set_key").agg(first).select("set_key", "first.*"), "near-firsts")
    sets = written(sketched.drop("id", "set_key").join(firsts.select("row"), "row"), "near-sets")

    # Buckets with two sets or more.  Each is led by the set that has most company in all
    # its buckets, which is the one that most of a group of near copies are similar to.
    entries = sets.select("row", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = written(entries.join(shared, "band"), "near-buckets")
    company = written(buckets.groupBy("row").agg(F.sum("n").alias("company")), "near-company")
    texts = written(rows.select("row", "text").join(company.select("row"), "row"), "near-texts")

    members = company.select("row", F.col("row").alias("component"))
    leads = buckets.join(company, "row").groupBy("band").agg(F.max(F.struct("company", "row"))["row"].alias("lead"))
    pairs = _lead_pairs(buckets.join(leads, "band"), sets)
    links = written(compared(pairs, texts, shingle_words), "near-compared").where("linked")
    members = merged(members, links)
    met = written(compared(_open_pairs(buckets, members, company), texts, shingle_words, items=True), "near-differences")
    moved = written(_recentred(met, members), "near-recentred")
    outside = written(compared(_outside_pairs(moved, members, sets), texts, shingle_words), "near-compared")
    members = merged(members, reduce(DataFrame.union, [found.select("a", "b", "linked") for found in (met, moved, outside)]).where("linked"))

    # The set with the smallest id leads its component and names it.
    named = firsts.join(members, "row", "left").withColumn("component", F.coalesce("component", "row"))
    named = written(named, "near-named")
    heads = named.groupBy("component").agg(F.min(F.struct("unnamed", "id", "row")).alias("head"))
    of_set = written(named.join(heads, "component").select("set_key", "head"), "near-components")
    alone = F.col("set_key").isNull()
    return sketched.drop("bands", "odd").join(of_set, "set_key", "left").select(
        "row", "id", "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
        (alone | (F.col("row") == F.col("head.row"))).alias("first"),
    )


def _lead_pairs(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Each set with the leads of its buckets that are nearest by their sketches and may reach the threshold."""
    sizes = sets.select("row", "n_shingles", "odd")
    met = buckets.where("row <> lead").select("row", "lead").distinct()
    joined = met.alias("p").join(sizes.alias("a"), F.col("p.row") == F.col("a.row"))
    joined = joined.join(sizes.alias("b"), F.col("p.lead") == F.col("b.row")).where(may_link("a", "b"))
    near = joined.select(F.col("p.row").alias("a"), F.struct(differing("a", "b").alias("bits"), F.col("p.lead").alias("b")).alias("near"))
    # A set has one lead per band at most, so the list is short.
    nearest = near.groupBy("a").agg(F.slice(F.sort_array(F.collect_list("near")), 1, NEAREST_LEADS).alias("near"))
    return nearest.select("a", F.explode("near.b").alias("b"))


def _open_pairs(buckets: DataFrame, members: DataFrame, company: DataFrame) -> DataFrame:
    """The sets (a) of buckets that hold several components, with the centre (b) of the bucket's largest one.

    The centre of a component is its set with most company.  It need not be in the
    bucket, so buckets with the same largest component have the same centre.
    """
    now = buckets.select("band", "row").join(members, "row")
    parts = now.groupBy("band", "component").agg(F.count("*").alias("n"))
    mains = parts.groupBy("band").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"))
    centres = members.join(company, "row").groupBy("component").agg(F.max(F.struct("company", "row"))["row"].alias("b"))
    mains = mains.where("parts > 1").join(centres, F.col("main") == F.col("component")).select("band", "b")
    return now.join(mains, "band").select(F.col("row").alias("a"), "b").distinct()


def _recentred(met: DataFrame, members: DataFrame) -> DataFrame:
    """``met`` with each centre replaced by the set of its component that is nearest to what most sets hold.

    A centre with changes of its own makes them differences of all other sets, which would
    then share them.  What a set x and the new centre differ in is what their differences
    from the old one differ in, so no text is read again.
    """
    own = met.withColumnRenamed("b", "old").join(members.withColumnRenamed("row", "a"), "a")
    own = own.join(members.select(F.col("row").alias("old"), F.col("component").alias("main")), "old")
    sets_of = own.groupBy("old").agg(F.count("*").alias("sets"))
    counts = own.select("old", F.explode("items").alias("item")).groupBy("old", "item").agg(F.count("*").alias("n"))
    usual = counts.join(sets_of, "old").where("2 * n > sets").groupBy("old").agg(F.collect_list("item").alias("usual"))
    inner = own.where("component = main").join(usual, "old", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    apart = F.size("items") + F.size("usual") - 2 * F.size(F.array_intersect("items", "usual"))
    nearest = inner.groupBy("old").agg(F.min_by(F.struct("a", "n", "items"), F.struct(apart.alias("apart"), "a")).alias("new"))
    turned = F.concat(F.array_except("items", "new.items"), F.array_except("new.items", "items"))
    moved = own.join(nearest, "old").select("a", F.col("new.a").alias("b"), "n", F.col("new.n").alias("n_b"), turned.alias("items"))
    # Several centres can move to one.
    moved = moved.dropDuplicates(["a", "b"])
    return moved.withColumn("linked", 9 * F.size("items") <= F.col("n") + F.col("n_b"))


def _outside_pairs(met: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components around one centre that may reach the threshold.

    ``met`` holds the differences D(x) of each set x from the centre c.  Linked sets x
    and y have at most (|x| + |y|) / 9 shingles that only one of them has, and these are
    also what D(x) and D(y) differ in, so D(x) and D(y) share at least
    (|D(x)| + |D(y)| - (|x| + |y|) / 9) / 2.  If x is not linked to c, then |D(x)| is more than
    (|x| + |c|) / 9, and they share more than (9 |D(y)| + |c| - |y|) / 18.  As many differences
    of y can be left out, and the others still hold a shared one.  The rarest are taken.
    """
    apart = met.withColumnRenamed("b", "centre").join(members.withColumnRenamed("row", "a"), "a")
    wanted = F.size("items") - F.floor((9 * F.size("items") + F.col("n_b") - F.col("n")) / 18)
    each = apart.select("centre", "a", "component", "linked", wanted.alias("wanted"), F.explode("items").alias("item"))
    counts = each.groupBy("centre", "item").agg(F.count("*").alias("n"))
    counted = written(each.join(counts, ["centre", "item"]), "near-items")
    place = F.row_number().over(Window.partitionBy("centre", "a").orderBy("n", "item"))
    listed = counted.withColumn("place", place).where("place <= wanted and n > 1").select("centre", "item", F.col("a").alias("b"), F.col("component").alias("other"))
    centre = members.select(F.col("row").alias("centre"), F.col("component").alias("main"))
    asking = counted.where("n > 1 and not linked").join(centre, "centre").where("component <> main")
    pairs = asking.join(listed, ["centre", "item"]).where("component <> other")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sizes = sets.select("row", "n_shingles", "odd")
    joined = pairs.alias("p").join(sizes.alias("a"), F.col("p.a") == F.col("a.row")).join(sizes.alias("b"), F.col("p.b") == F.col("b.row"))
    return joined.where(may_link("a", "b")).select("p.a", "p.b")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component of near duplicates, same columns.

    The row with the smallest id stays; where no row has an id, one of them does.
    Rows without words all stay.
    """
    rows = numbered(docs)
    kept = _grouped(rows, "doc_id", "text", SHINGLE_WORDS).where("first").select("row")
    return rows.join(kept, "row").select("doc.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates of every document, on shingles of four words."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4)
