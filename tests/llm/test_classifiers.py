"""What the quality and toxicity classifiers can tell apart, on held-out made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfmart.llm import byte_network, toxicity


def _accuracy(found, labels, held):
    rows = {r.doc_id: r for r in found.collect()}
    assert all(0 <= r.score <= 1 for r in rows.values())
    return np.mean([rows[i].predicted == labels[i] for i in held])


def test_bad_texts_that_differ_only_in_their_letters(spark):
    pick = random.Random(5)
    word = lambda letters: "".join(pick.choices(letters, k=pick.randrange(3, 9)))
    labels = [i % 2 for i in range(300)]
    # Good texts and gibberish have the same spaces, capitals and lengths, and every letter occurs in both.
    texts = [" ".join(word("etaoinshrdlu" * 3 + "bcfgjkmpqvwxyz" if good else "bcfgjkmpqvwxyz" * 3 + "etaoinshrdlu") for _ in range(80)) for good in labels]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, score string")
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    assert _accuracy(byte_network.classify_quality(docs, marks, F.col("doc_id") % 5 != 0), labels, range(0, 300, 5)) > 0.95


def test_a_very_long_text_is_scored_but_not_learned_from(spark, monkeypatch):
    monkeypatch.setattr(byte_network, "TRAINING_BYTES", 20_000)
    labels = [i % 2 for i in range(100)]
    texts = [("fine words " if good else "#### $$$$ ") * 20 for good in labels]
    texts[1] = "fine words " * 100_000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    assert _accuracy(byte_network.classify_quality(docs, marks, F.lit(True)), labels, range(100)) == 1


def test_toxic_texts_without_words_in_common(spark):
    # Every word is new, so no lexicon can be learned; shouting still tells the classes apart.
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=9))
    labels = [i % 2 for i in range(120)]
    texts = [" ".join(word() for _ in range(30)) for _ in labels]
    texts = [text.upper() + "!!!" if toxic else text + "." for text, toxic in zip(texts, labels)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    assert _accuracy(toxicity.classify_toxicity(docs, marks, F.col("doc_id") % 5 != 0), labels, range(0, 120, 5)) > 0.95
