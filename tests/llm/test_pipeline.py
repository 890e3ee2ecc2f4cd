"""The whole corpus pipeline on a small made-up folder: what each stage drops or changes."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from shelfmart.llm import sentencepieces
from shelfmart.llm.jobs import tokenizer_file

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "su") for b in ("n", "r", "t") for c in ("a", "el", "is", "o")]


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=words)


def test_every_stage_takes_effect(spark, scratch):
    leak = prose(500, 30)
    texts = {i: " ".join(prose(i, 120)) for i in range(40)}
    texts |= {
        100: "too short", 101: "spam " * 200, 102: None, 103: "",  # rejected by the quality rules
        104: texts[0], 105: " ".join(prose(0, 119) + ["changed"]),  # an exact and a near copy of document 0
        106: " ".join(prose(106, 80) + leak + prose(107, 80)),  # holds a benchmark item
        108: " ".join(prose(108, 100)) + " password = hunter2hunter2hunter2",  # a made-up credential
    }
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(leak))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*range(40), 108}
    vocabulary = sentencepieces.load(tokenizer_file())
    for i in (0, 39, 108):
        ids = found[i].piece_ids
        expected = texts[i].replace("password = hunter2hunter2hunter2", "[assign]")
        assert sentencepieces.decode(vocabulary, np.array(ids), np.array([0, len(ids)])) == [expected]


def test_stages_but_the_last_keep_the_columns(spark, scratch):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 120)), "en", None, 0) for i in range(3)], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, "nothing of this kind")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
