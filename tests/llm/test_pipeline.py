"""The corpus pipeline from documents to packed sequences, on small made-up tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")

    def run(texts, labels=(), items=()):
        rows = [(i, x, None, None, None if x is None else len(x)) for i, x in texts]
        for name, data, schema in (
            ("documents", rows, DOCUMENTS), ("labels", list(labels), "doc_id long, quality int, toxic int"),
            ("benchmark", list(items), "item_id long, text string"),
        ):
            spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run


def test_each_stage_takes_out_what_it_should(run):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(3000)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    clean = [(i, text(80)) for i in range(300)]
    toxic = [(1000 + i, text(40) + " vileword nastyword " * 5) for i in range(30)]
    copy = (2000, clean[0][1])
    near = (2001, clean[1][1] + " more")
    leak = text(60)
    leaked = (2002, leak)
    odd = [(2003, None), (2004, ""), (None, text(30)), (2005, text(5))]
    labels = [(i, 1, int(i >= 1000)) for i, _ in clean + toxic]
    pieces = run([*clean, *toxic, copy, near, leaked, *odd], labels, [(1, leak), (2, None)])
    assert {p.doc_id for p in pieces} == {i for i, _ in clean} | {2003, 2004, None, 2005}
    assert all(p.length > 0 and p.offset + p.length <= 2048 for p in pieces)


def test_empty_tables(run):
    assert run([]) == []
