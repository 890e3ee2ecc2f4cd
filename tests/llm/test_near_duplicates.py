"""Near-duplicate classes against a comparison of all pairs of made-up texts, many of them close to the limit."""

from __future__ import annotations

import random

from shelfmart.llm.order_minhash import SHINGLE, near_duplicates

VOCABULARY = [a + b for a in "bcdfgklmnprst" for b in ("a", "el", "is", "o", "un", "ari", "ek")]


def shingles(text: str) -> list[tuple[str, ...]]:
    words = text.split()
    found = [tuple(words[i:i + SHINGLE]) for i in range(max(len(words) - SHINGLE + 1, min(len(words), 1)))]
    return list(dict.fromkeys(found))


def similarity(a: list, b: list) -> float:
    """Shingles in the longest common subsequence, over all shingles of both texts."""
    if len(set(a) & set(b)) < 0.4 * (len(a) + len(b)):
        return 0.0
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_classes_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(12)
    texts = []
    for _ in range(90):
        base = pick.choices(VOCABULARY, k=pick.choice([12, 60, 90, 130]))
        texts.append(base)
        for _ in range(pick.randrange(4)):
            copy = list(base)
            for _ in range(pick.randrange(1, 5)):
                copy[pick.randrange(len(copy))] = "changed"
            if pick.random() < 0.3:
                cut = pick.randrange(len(copy))
                copy = copy[cut:] + copy[:cut]
            texts.append(copy)
    texts = [" ".join(text) for text in texts]
    pick.shuffle(texts)
    classes, cut = list(range(len(texts))), [shingles(text) for text in texts]
    near = 0
    for i in range(len(texts)):
        for j in range(i):
            found = similarity(cut[i], cut[j])
            near += 0.8 <= found < 0.88
            if found >= 0.8 and classes[i] != classes[j]:
                least, other = sorted((classes[i], classes[j]))
                classes = [least if c == other else c for c in classes]
    assert near > 10
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near_duplicates(table).collect()} == dict(enumerate(classes))
