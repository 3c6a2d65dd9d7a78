"""The corpus pipeline as a whole, on made-up documents."""

import os
import random

import pytest

import corpus_pipeline
from elastica.session import work_path


def test_every_stage_takes_effect_whatever_other_columns_there_are(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(6)
    prose = lambda n: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))
    texts = [prose(120) for _ in range(200)]
    toxic = [f"{prose(30)} you worthless vermin {prose(5)}" for _ in range(60)]
    copies = [texts[0].upper(), texts[1] + " end"]
    rows = [(i, t, "en", "ab"[i % 2], len(t), "kept", -1.0) for i, t in enumerate(texts + toxic + copies)] + [(900, None, None, None, None, None, None), (901, "", "en", "a", 0, "", 1.0)]
    folder = work_path(spark, "pipeline-test")
    columns = "doc_id long, text string, lang string, source string, n_chars long, repeats string, score double"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 260)) for i in range(250)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    result = corpus_pipeline.run(spark, folder)
    found = {r.doc_id: r for r in result.collect()}
    assert not found.keys() & set(range(200, 260))  # toxic ones, labelled or not
    assert len(found.keys() & {0, 260}) <= 1 and len(found.keys() & {1, 261}) <= 1
    assert len(found) > 100 and {(r.repeats, r.score) for i, r in found.items() if i < 900} == {("kept", -1.0)}
    assert all(r.n_tokens == len(r.token_ids) > 100 for i, r in found.items() if i < 900)
    letters = lambda text: text.replace("</w>", "").replace(" ", "")
    assert all(letters(found[i].decoded) == letters(texts[i]) for i in found.keys() & set(range(2, 200)))
