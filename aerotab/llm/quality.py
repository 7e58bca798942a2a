"""Quality rules for documents: a table of thresholds compiled into one projection.

Measures are built-in column expressions over the whole text.  A rule names a
measure and the range it must lie in; the rules become one boolean expression,
so the whole verdict is a projection without user functions or shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab.llm.text import GAP, WORD, table, whole_text

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it that for was on are as with be by this from at or an "
    "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans par sur au avec "
    "el los las del y que se por con para una su es al lo como"
).split()


class Rule(NamedTuple):
    """A measure and the range, both ends included, in which a good document has it."""

    measure: str
    least: float
    most: float


RULES = (
    Rule("n_words", 10, float("inf")),
    Rule("mean_word_length", 2.0, 14.0),
    Rule("symbol_ratio", 0.0, 0.1),
    Rule("shout_ratio", 0.0, 0.3),
    Rule("duplicate_line_ratio", 0.0, 0.3),
    Rule("stop_word_ratio", 0.04, 1.0),
    Rule("repeat_ratio", 0.0, 0.2),
)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words that lie in a window of five words found twice or more.

    Windows are compared by 64-bit hashes.  Only documents that have a repeated
    window pay for finding its places: the windows are sorted with their
    positions, neighbours with equal hashes kept, and the words they cover counted.
    Each step is its own column, so that lambdas refer to finished arrays.
    """
    df = df.withColumn("_h", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.transform(
        F.slice("_h", F.lit(1), F.greatest(F.size("_h") - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("_h", i + k) for k in range(1, WINDOW)]),
    )
    df = df.withColumn("_windows", windows)
    df = df.withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(F.col("_repeats"), placed))
    twins = F.filter(
        "_placed",
        lambda w, k: (w["h"] == F.get("_placed", k - 1)["h"]) | (w["h"] == F.get("_placed", k + 1)["h"]),
    )
    df = df.withColumn("_starts", F.when(F.col("_repeats"), F.sort_array(F.transform(twins, lambda w: w["i"]))))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(F.when(F.col("_repeats"), covered), F.lit(0).cast("long")))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts and ratios that rules can name.

    Counts are n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words;
    ratios are null when the document has no word.
    """
    text = F.col("_text")
    df = docs.withColumn("_text", whole_text(text_col))
    df = df.withColumn("_words", F.array_remove(F.split("_text", GAP), ""))
    df = _repeated_words(df)
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)))
    length = F.char_length("_text")
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (length - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_n_lines": F.size("_lines"),
        "_shouts": F.regexp_count("_text", F.lit("!!")),
        "_stops": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
    })
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    return df.withColumns({
        "mean_word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "shout_ratio": F.col("_shouts") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.when(F.col("_n_lines") > 0, F.col("_n_lines")),
        "stop_word_ratio": F.col("_stops") / words,
        "repeat_ratio": F.col("n_repeat_words") / words,
    }).drop("_text", "_words", "_h", "_windows", "_repeats", "_placed", "_starts", "_lines", "_n_lines",
            "_shouts", "_stops")


def compile_rules(rules: Sequence[Rule]) -> Column:
    """Names of the measures out of range, as an array; a missing measure counts as out of range."""
    broken = [F.when(~F.coalesce(F.col(r.measure).between(r.least, r.most), F.lit(False)), F.lit(r.measure)) for r in rules]
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with its measures, ``broken_rules``, ``base_failed`` and ``kept``.

    ``base_failed`` holds for fewer than 10 words or more than a fifth of the
    words in repeated windows; ``kept`` needs that not to hold and every rule to
    be met.  Null and empty texts have no words and are not kept.  The measures'
    names replace input columns of the same names; other columns stay.  Repeated
    rows are judged alike and an empty table gives an empty result.
    """
    return (
        measure(docs, text_col)
        .withColumn("broken_rules", compile_rules(rules))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
