"""Exact deduplication with an extendible-hash index kept as shared files.

Texts are filed by a 64-bit key.  A directory of key prefixes says which bucket
a key belongs to; a bucket with too many keys is split in two by the next bit of
the prefix, and the directory doubles when a bucket needs more bits than it has.
The index is written as Parquet files, sorted by bucket, that any executor can
read.  Texts with the same key are chained and told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab.llm.text import GAP, numbered, table, whole_text, written

# Keys of a bucket before it splits, and prefix bits at most.  A bucket that is
# overfull with the last bit stays whole; its keys are still dealt to many tasks.
BUCKET_KEYS = 4096
MAX_DEPTH = 14


def grow_directory(cells: dict[int, int], bucket_keys: int, max_depth: int) -> list[int]:
    """Buckets of an extendible-hash directory, one entry per prefix.

    ``cells`` counts the keys by their first ``max_depth`` bits.  Starts with
    one bucket and splits overfull ones, doubling the directory when a bucket
    uses all of its bits.  The result has 2**depth entries; entry p is the
    number of the bucket that holds the keys with prefix p, so buckets are
    ranges of keys in ascending order.
    """
    counts = [cells.get(p, 0) for p in range(1 << max_depth)]
    tree = {max_depth: counts}
    for depth in range(max_depth, 0, -1):
        below = tree[depth]
        tree[depth - 1] = [below[2 * p] + below[2 * p + 1] for p in range(1 << (depth - 1))]
    directory, depth, local = [0], 0, {0: (0, 0)}  # bucket: its depth and prefix
    while overfull := [b for b, (d, p) in local.items() if tree[d][p] > bucket_keys and d < max_depth]:
        for bucket in overfull:
            own_depth, prefix = local[bucket]
            if own_depth == depth:
                directory = [b for b in directory for _ in range(2)]
                depth += 1
            new = len(local)
            local[bucket], local[new] = (own_depth + 1, 2 * prefix), (own_depth + 1, 2 * prefix + 1)
            width = 1 << (depth - own_depth - 1)
            start = (2 * prefix + 1) * width
            directory[start:start + width] = [new] * width
    order = {bucket: n for n, bucket in enumerate(dict.fromkeys(directory))}
    return [order[bucket] for bucket in directory]


def with_bucket(df: DataFrame, directory: list[int]) -> DataFrame:
    """``df`` with the bucket of its ``key``, looked up by the key's first bits."""
    depth = len(directory).bit_length() - 1
    if depth == 0:
        return df.withColumn("bucket", F.lit(0))
    # At most 2**MAX_DEPTH rows of two numbers, so always small enough to send to every task.
    listed = F.posexplode(F.split(F.lit(",".join(map(str, directory))), ","))
    entries = df.sparkSession.range(1).select(listed.alias("prefix", "bucket"))
    entries = entries.select(F.col("prefix").cast("long"), F.col("bucket").cast("int"))
    prefix = F.shiftrightunsigned("key", 64 - depth)
    return df.join(F.broadcast(entries), prefix == F.col("prefix")).drop("prefix")


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_keys: int = BUCKET_KEYS,
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after replacing each run of ASCII
    white space by one space; null counts as empty.  Of equal texts the smallest
    id stays.  Copies are counted before they are shuffled, so a text that makes
    up a third of the table costs no more than any other.

    Rows with a null id belong to their text's group but never stay beside one
    with an id; a group of null ids keeps them all, with a null keep_id.
    Repeated rows with the id that stays are all marked as kept;
    ``drop_duplicates`` returns one of them.  Empty tables give an empty result
    and other columns are ignored.
    """
    plain = F.regexp_replace(whole_text(text_col), GAP, " ")
    texts = docs.select(F.col(id_col).alias("id"), plain.alias("plain"))
    texts = texts.select("id", F.xxhash64("plain").alias("key"), "plain")
    digests = written(texts.select("id", "key", F.sha2("plain", 256).alias("sha256")), "exact-digests")

    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    cells = digests.select("key").distinct().groupBy(prefix.alias("p")).count().collect()
    directory = grow_directory({r["p"]: r["count"] for r in cells}, bucket_keys, MAX_DEPTH)

    # Grouping by the text itself compares bytes, so a key that two texts share makes two entries.
    entries = with_bucket(texts, directory).groupBy("bucket", "key", "plain").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    index = written(
        entries.select("bucket", "key", F.sha2("plain", 256).alias("sha256"), "keep_id", "group_size")
        .sortWithinPartitions("bucket", "key"),
        "exact-index",
    )
    found = digests.alias("d").join(index.alias("i"), ["key", "sha256"])
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, same columns: the one with the smallest doc_id, or any where none has an id."""
    rows = numbered(docs)
    # Tells rows apart that share an id or have none.
    own = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    kept = duplicate_groups(rows.select(own.alias("doc_id"), "doc.text")).where("kept").select("doc_id.row")
    return rows.join(kept, "row").select("doc.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return duplicate_groups(table(spark, folder, "documents"))
