"""Fill-in-the-middle texts against a plain version, and rebuilt from their output alone."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfmart.llm.infilling import Marks, infilling_texts, restored_text

TEXTS = ["one\ntwo\nthree\n", "one\ntwo", "", None, "\n\n\n", "no line feed", "holds <S> a mark\nand more", "é\r\n 日本\n😀 end", "a\n" * 5_000, "b" * 200_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i + k, text, "clash", 0) for i, text in enumerate(TEXTS) for k in range(6)] + [(None, "x\ny", None, 0), (1, "one\ntwo\nthree\n", "again", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)


def expected(doc_id, text):
    """The same rules, one line at a time."""
    lines = text.split("\n")
    lines = [line + "\n" for line in lines[:-1]] + lines[-1:] * (lines[-1] != "")
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, _, fourth = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if text == "" or "<S>" in text:
        return text, len(lines), "plain", None, None
    low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    a, b, c = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    return (f"<S>{c}<P>{a}<M>{b}", len(lines), "spm", len(a), len(b)) if fourth % 100 < 50 else (f"<P>{a}<S>{c}<M>{b}", len(lines), "psm", len(a), len(b))


def test_texts_equal_a_plain_version(docs):
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    found = sorted(map(tuple, infilling_texts(docs).collect()), key=key)
    assert found == sorted(((r.doc_id, *expected(r.doc_id, r.text or "")) for r in docs.collect()), key=key)
    assert {row[3] for row in found} == {"plain", "psm", "spm"}


def test_texts_can_be_rebuilt(docs):
    words, marks = r"\S*\s+|\S+", Marks("[pre]", "[suf]", "[mid]")
    for options in ({}, {"unit": words, "marks": marks}, {"unit": r"(?s:.)", "seed": 3}):
        out = infilling_texts(docs, **options)
        again = out.select("doc_id", restored_text(F.col("text"), F.col("form"), options.get("marks", Marks())).alias("text"))
        assert again.exceptAll(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).count() == 0
        assert again.count() == docs.count()


def test_shares_of_the_forms(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    found = {r.form: r["count"] for r in infilling_texts(docs, percent=50, suffix_first=25).groupBy("form").count().collect()}
    assert found["plain"] == pytest.approx(2000, abs=150) and found["spm"] == pytest.approx(500, abs=100)
    assert infilling_texts(docs.limit(0)).count() == 0
