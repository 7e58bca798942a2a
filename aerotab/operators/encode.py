"""Feature encoding, assembly and reproducible splits.

Encoders are stock MLlib stages, fitted on a DataFrame and kept in a
``PipelineModel`` so that the same codes are applied at training and at
scoring time.  The train/test split and the cross-validation folds come
from a seeded hash of each row's contents, so the same rows land in the
same split whatever the partitioning, the cluster size or the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hash buckets used to turn a row hash into a uniform fraction.
SPLIT_BUCKETS = 1_000_000


def label_encoder(columns: Sequence[str], suffix: str = "_encoded", handle_invalid: str = "error") -> StringIndexer:
    """One multi-column indexer: 0.0 for the most frequent value, ties by value."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}{suffix}" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def one_hot_stages(columns: Sequence[str], handle_invalid: str = "skip") -> list:
    """Index each column by frequency, then one-hot encode it as ``<name>Vec``.

    The least frequent category is the all-zeros vector (``dropLast``).
    Nulls are not a category: with ``skip`` their rows are left out.
    """
    stages = []
    for c in columns:
        stages.append(
            StringIndexer(inputCol=c, outputCol=f"{c}Index", stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
        )
    stages.append(
        OneHotEncoder(inputCols=[f"{c}Index" for c in columns], outputCols=[f"{c}Vec" for c in columns], dropLast=True)
    )
    return stages


def frequency_labels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null values of each column, most frequent first, ties by value.

    One aggregation for all columns (counts combine on the map side); only
    the distinct categories reach the driver, where a fitted indexer keeps
    them anyway.
    """
    texts = df.select(*[F.col(c).cast(T.StringType()).alias(c) for c in columns])
    counts = (
        texts.unpivot([], list(columns), "column", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    labels: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(counts, key=lambda r: (-r["n"], r["value"])):
        labels[r["column"]].append(r["value"])
    return labels


def fit_encoders(
    df: DataFrame,
    code_columns: Sequence[str],
    one_hot_columns: Sequence[str],
    code_invalid: str = "skip",
    code_suffix: str = "_encoded",
) -> PipelineModel:
    """Fitted category codes and one-hot encoders, from one frequency count.

    Equivalent to fitting frequency-ordered string indexers and a one-hot
    encoder, but the data is read once: the indexers are built from the
    label lists, and the one-hot encoder takes its widths from the indexers'
    metadata.
    """
    labels = frequency_labels(df, list(code_columns) + list(one_hot_columns))
    stages = [
        StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}{code_suffix}", handleInvalid=code_invalid)
        for c in code_columns
    ]
    # A single category one-hot encodes to a zero-width vector (the last
    # category is all zeros); such a column contributes no slot and is not
    # encoded at all.
    encoded = [c for c in one_hot_columns if len(labels[c]) >= 2]
    for c in encoded:
        stages.append(StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}Index", handleInvalid="skip"))
    if encoded:
        indexed = PipelineModel(stages=stages).transform(df.limit(0))
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}Index" for c in encoded],
                outputCols=[f"{c}Vec" for c in encoded],
                dropLast=True,
            ).fit(indexed)
        )
    return PipelineModel(stages=stages)


def encoded_inputs(model: PipelineModel, inputs: Sequence[str]) -> list[str]:
    """``inputs`` without one-hot vectors the fitted ``model`` does not produce."""
    produced = set()
    for stage in model.stages:
        for param in ("outputCol", "outputCols"):
            if stage.hasParam(param) and stage.isDefined(stage.getParam(param)):
                value = stage.getOrDefault(stage.getParam(param))
                produced.update([value] if isinstance(value, str) else value)
    return [c for c in inputs if not c.endswith("Vec") or c in produced]


def assembler(inputs: Sequence[str], output: str = "features", handle_invalid: str = "skip") -> VectorAssembler:
    """Concatenate ``inputs`` into one vector; rows with a null or NaN input are skipped."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid=handle_invalid)


def fit_pipeline(df: DataFrame, stages: list) -> PipelineModel:
    return Pipeline(stages=stages).fit(df)


def row_fraction(columns: Sequence[str], seed: int) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the row's ``columns``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (F.pmod(h, F.lit(SPLIT_BUCKETS)) / F.lit(float(SPLIT_BUCKETS))).cast(T.DoubleType())


def split_label(columns: Sequence[str], seed: int = 42, train_fraction: float = 0.8) -> Column:
    """``'train'`` or ``'test'``: random, unstratified, reproducible under any partitioning."""
    return F.when(row_fraction(columns, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def fold_index(columns: Sequence[str], seed: int, folds: int = 3) -> Column:
    """Cross-validation fold ``0 .. folds - 1`` from a seeded hash of the row."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(folds)).cast(T.IntegerType())


def features_as_array(df: DataFrame, column: str = "features") -> Column:
    return vector_to_array(F.col(column), "float64").alias(column)


def vector_layout(df: DataFrame, column: str = "features") -> list[dict]:
    """Slots of an assembled vector column, from its ML attribute metadata.

    Each entry has ``slot``, ``name``, ``kind`` (numeric, nominal or binary)
    and, for nominal slots, ``values``.
    """
    meta = df.schema[column].metadata.get("ml_attr", {})
    slots = []
    for kind, attrs in meta.get("attrs", {}).items():
        for a in attrs:
            slots.append({"slot": a["idx"], "name": a.get("name"), "kind": kind, "values": a.get("vals")})
    return sorted(slots, key=lambda s: s["slot"])


def largest_category_count(df: DataFrame, column: str = "features") -> int:
    """The most values any nominal slot of a vector column can take (0 without nominal slots)."""
    counts = [len(s["values"]) for s in vector_layout(df, column) if s["kind"] == "nominal" and s["values"]]
    return max(counts, default=0)
