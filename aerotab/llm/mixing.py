"""Mixing sources to target weights without sorting the corpus.

Every row has a stable hash.  The words of each source are summed into hash
buckets; the bucket in which a source's budget runs out is the only one that is
looked at again, with the next bits of the hash, until it holds a single row or
copies of one.  What remains is one threshold per source, and choosing rows is
a comparison with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotab.llm.text import GAP, WORD, numbered, table, whole_text, written

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
LEVEL_BITS = 12
LEVELS = 4


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Target size of each source: columns source, source_size, target.

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, take ``weights`` in turn and share ``share`` times
    the total by weight.  A target stops at ``max_repeats`` times its source's
    size; what is above goes to the other sources by weight.  This level is
    found directly: with sources ordered by size per weight, those before the
    level are capped and the rest share what is left.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    by_ratio = everything.orderBy("ratio", "turn").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("turn") - 1) % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("turn", F.row_number().over(by_name))
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(share))
    )
    left = F.col("budget") - F.coalesce(F.sum("cap").over(by_ratio), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0))
    capped = ranked.withColumn("capped", left / rest >= F.col("ratio"))
    full = F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    shared = F.col("weight") * (F.col("budget") - full) / open_weight
    return capped.select(
        "source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(shared).alias("target")
    )


def _prefix(level: int) -> F.Column:
    """The first ``level`` groups of hash bits, as a number."""
    return F.shiftrightunsigned("hash", 64 - level * LEVEL_BITS)


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each row: id, size, source_size, target, copies, taken, and ``keep_cols``.

    ``size`` is the number of words of the whole text, ``copies`` how often the
    row is taken (0 to ``max_repeats``) and ``taken`` their product.  Each
    source gives its size a whole number of times, and the rows below a hash
    threshold once more, so that its total misses the target by at most half of
    one row.  The hash depends on id and text only, so reruns agree.

    Null and empty texts have size 0 and null sources form a source of their
    own.  Repeated rows share a hash and are taken alike, so a source made of
    copies of one row can miss its target by half their sum.  An empty table
    gives an empty result; other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), whole_text(text_col)).alias("hash"),
        *keep_cols,
    )
    rows = written(rows, "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(totals, weights, share, max_repeats).withColumn("whole", whole.cast("long"))
    plan = plan.withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = written(plan.withColumn("edge", F.lit(0).cast("long")), "mix-targets")

    for level in range(1, LEVELS + 1):
        plan = written(_refine(rows, plan, level), f"mix-level{level}")

    below = _prefix(LEVELS) < F.col("edge")
    copies = F.col("whole") + F.when(below, 1).otherwise(0)
    chosen = rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
    return chosen.select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
        (F.col("size") * copies).alias("taken"), *keep_cols,
    )


def _refine(rows: DataFrame, plan: DataFrame, level: int) -> DataFrame:
    """``plan`` with ``edge`` extended by the next hash bits and ``need`` reduced.

    ``edge`` is the bucket in which the budget runs out, ``need`` what the rows
    before it leave open.  On the last level the bucket itself is taken when
    that comes closer to the target.
    """
    same = F.col("r.source").eqNullSafe(F.col("p.source"))
    inside = same if level == 1 else same & (_prefix(level - 1) == F.col("p.edge"))
    buckets = (
        rows.alias("r").join(plan.alias("p"), inside)
        .groupBy(F.col("r.source").alias("source"), _prefix(level).alias("bucket"))
        .agg(F.sum("size").alias("words"), F.first("need").alias("need"))
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("open", F.col("need") - F.coalesce(F.sum("words").over(before), F.lit(0)))
    fits = F.col("open") >= F.col("words") * (0.5 if level == LEVELS else 1.0)
    # The first bucket that does not fit; none if all do, and then the edge is behind them all.
    found = buckets.groupBy("source").agg(
        F.min(F.when(~fits, F.struct("bucket", "open"))).alias("first"), F.max("bucket").alias("last")
    )
    joined = plan.alias("p").join(found.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source")), "left")
    past = F.coalesce(F.col("f.last") + 1, F.shiftleft(F.col("p.edge"), LEVEL_BITS))
    return joined.select(
        F.col("p.source").alias("source"), "source_size", "target", "whole",
        F.coalesce("first.open", F.lit(0.0)).alias("need"), F.coalesce("first.bucket", past).alias("edge"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them, same columns."""
    rows = numbered(docs)
    taken = mix(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), keep_cols=["row"]).where("copies > 0").select("row", "copies")
    return rows.join(taken, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    return mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
