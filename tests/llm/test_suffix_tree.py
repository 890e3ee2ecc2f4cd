"""The suffix tree against one kept in plain dictionaries; all texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmart.llm.suffix_tree import DEPTH, LEAST_BITS, SMOOTHING, chances, corpus_scores, grow, numbered
from shelfmart.llm.words import mix, unmix


def key(run: bytes) -> int:
    """A run as the tree has it: the nearest byte of the context first, the predicted byte last."""
    return int.from_bytes(run[-2::-1] + run[-1:])


def tree(counted: dict[bytes, int]):
    runs = np.array([key(run) for run in counted], np.uint64)
    levels = grow(runs, np.array(list(counted.values())), 0, DEPTH, [])
    return lambda run: float(chances(levels, np.array([key(run)], np.uint64))[0])


def test_chances_add_up_to_one():
    counted = {b"abcabca": 50, b"bcabcab": 50, b"cabcabc": 40, b"xxcabca": 3}
    chance = tree(counted)
    for context in (b"abcabc", b"xxcabc", b"zzzzzz", b"zzzzzc"):
        assert sum(chance(context + bytes([byte])) for byte in range(256)) == pytest.approx(1, abs=1e-5)


def test_contexts_stay_beside_a_much_larger_language():
    counted = {b"abcabca": 50, b"bcabcab": 50, b"cabcabc": 40, b"zzzzzzz": 10 ** 8, b"zzzzzza": 10 ** 7, b"zzzzzzb": 10 ** 7, b"zzzzzzc": 10 ** 7}
    chance = tree(counted)
    assert all(chance(run) > 0.9 for run in (b"abcabca", b"bcabcab", b"cabcabc"))


def plain_scores(texts, training):
    """log10 probabilities from counts of every context in plain dictionaries."""
    lines = [b"\t" * DEPTH + b" ".join((text or "").encode().lower().split()) + b"\n" for text in texts]
    counts = defaultdict(Counter)
    for line, learn in zip(lines, training):
        for at in range(DEPTH, len(line)):
            for depth in range(DEPTH + 1):
                if learn:
                    counts[line[at - depth:at]][line[at]] += 1
    kept = {}

    def chance(context, byte, longest):
        value = 1 / 256
        for depth in range(longest + 1):
            suffix = context[len(context) - depth:]
            if suffix in counts and stays(suffix):
                total, weight = sum(counts[suffix].values()), SMOOTHING * len(counts[suffix])
                value = (counts[suffix][byte] + weight * value) / (total + weight)
        return value

    def stays(context):
        if context not in kept:
            seen = counts[context]
            bits = sum(n * math.log2(n / sum(seen.values()) / chance(context, byte, len(context) - 1)) for byte, n in seen.items()) if context else 0
            kept[context] = context == b"" or bits >= LEAST_BITS + len(seen)
        return kept[context]

    return [sum(math.log10(chance(line[at - DEPTH:at], line[at], DEPTH)) for at in range(DEPTH, len(line))) for line in lines]


def test_scores_equal_a_plain_tree(spark):
    pick = random.Random(4)
    words = ["the", "then", "Ähre", "other", "banana", "ban", "xylophone"]
    texts = ["", None, " \n ", "unseen", " the  Then\t"] + [" ".join(pick.choices(words, k=pick.randrange(1, 60))) + pick.choice(["", "\n", "  "]) for _ in range(120)]
    table = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id int, text string, score string").repartition(3)
    found = {r.doc_id: r for r in corpus_scores(table, F.col("doc_id") % 7 != 2).collect()}
    for i, score in enumerate(plain_scores(texts, [i % 7 != 2 for i in range(len(texts))])):
        # Each byte's logarithm is rounded to a 4096th.
        assert found[i].score == pytest.approx(score, abs=1e-3 + 1.3e-4 * len(texts[i] or "")), texts[i]
        assert found[i].held_out == (i % 7 == 2)


def test_texts_are_listed_once(spark):
    table = spark.createDataFrame([(1, "one text"), (2, "another")], "doc_id int, text string")
    plan = corpus_scores(table, F.lit(True))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "data#" in line for line in plan.splitlines()) == 1


def test_hashes_are_numbered_in_order():
    spread = mix(np.arange(5000, dtype=np.uint64) % np.uint64(700))
    assert (unmix(spread) == np.arange(5000) % 700).all()
    # Those of the second kind differ only in their last bits, and come in falling order.
    for hashes in (spread, np.arange(5000, 0, -1).astype(np.uint64) // np.uint64(3), spread[:0]):
        found, number = numbered(hashes)
        expected, inverse = np.unique(hashes, return_inverse=True)
        assert (found == expected).all() and (number == inverse).all()
