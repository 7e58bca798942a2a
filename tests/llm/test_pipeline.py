"""All stages of the corpus pipeline, on rows made up for the test."""

import os
import random

import pytest

import corpus_pipeline


def test_documents_pass_all_stages(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs tokenizer files")

    def prose(n):
        return " ".join(f"{random.Random(77 * n + k).randrange(900):03d}word" for k in range(60))

    # "zorgel" stands for an insult.
    texts = [prose(n) + (f" zorgel {prose(-n)}" if n % 6 == 0 else "") for n in range(1, 400)]
    clean = [t for t in texts if "zorgel" not in t]
    texts += [clean[0], clean[1] + " end", None, ""]
    rows = [(n, t, "en", "ab"[n % 2], len(t or ""), n) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(n, 1, int("zorgel" in t)) for n, t in enumerate(texts[:-4])], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = corpus_pipeline.written(stage(spark, left, str(tmp_path)), "test-stage")
        assert left.columns == docs.columns, name
        kept = {r.text for r in left.collect()}
        assert not any("zorgel" in (t or "") for t in kept)
        if name == "near dedup":
            # Of an exact and of a near copy one stays, and null and empty texts are one text.
            assert left.count() == len(clean) + 1 and clean[1] in kept
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.count() == left.count() and found.where("not round_trip").count() == 0
