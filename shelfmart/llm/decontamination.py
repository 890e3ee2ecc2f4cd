"""Benchmark passages in training documents, found by spaced seeds.

A seed is a hash of the words at the fixed places of a mask; the other places may hold any word. A
copied passage therefore still shares seeds with its original where single words were replaced.
Seeds of documents and benchmark items are joined, and each hit's diagonal is then compared word by
word over the whole item.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.storage import saved

#: Places of the words that count, from a seed's first word.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 4, 5, 8))
SPAN = 1 + max(max(mask) for mask in MASKS)
#: An overlap scores 1 for each equal word and -2 for each replaced one. It counts from this score,
#: or from four fifths of a shorter item's words. A copy of the whole item counts whatever its score
#: if ``WHOLE`` of its words are equal.
MIN_SCORE = 12
WHOLE = 0.8
#: Seeds of the benchmark that are broadcast (about 100 MB). With more, both sides are shuffled.
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), lambda w: w != "")


def _seeds(table: DataFrame, key: str, place: str, masks: Sequence[Sequence[int]] = MASKS) -> DataFrame:
    """A row (key, place, seed) for every mask at every place of every text where it fits."""
    span = 1 + max(max(mask) for mask in masks)
    hashes = ", ".join(f"xxhash64({', '.join([repr(''.join(map(str, mask))), 'w', *(f'get(_words, i + {at})' for at in mask[1:])])})" for mask in masks)
    by_place = table.select(key, _words(F.col("text")).alias("_words")).select(key, F.posexplode(F.expr(
        f"transform(slice(_words, 1, greatest(size(_words) - {span - 1}, 0)), (w, i) -> array({hashes}))")).alias(place, "_seeds"))
    return by_place.select(key, place, F.explode("_seeds").alias("seed"))


def _overlap() -> Column:
    """On the hit's diagonal, the score of the item's best stretch against the document, and how many of all its words are equal."""
    return F.expr("""
        aggregate(transform(item_words, (w, i) -> if(w <=> get(part, i + least(shift, 0)), 1, 0)), struct(0 as run, 0 as best, 0 as equal), (s, same) -> struct(
            greatest(s.run + 3 * same - 2, 0) as run,
            greatest(s.best, s.run + 3 * same - 2) as best,
            s.equal + same as equal))""")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item that share a passage.

    Takes ``docs`` (doc_id, text) and ``benchmark`` (item_id, text) and returns doc_id, item_id,
    ``place`` (the item's first word, counted in the document's words), ``score`` and ``item_size``,
    one row per pair: its best overlap. Null texts are empty. Items too short for a mask match only
    where a document has all their words in a row; an item without words matches nothing. Repeated
    rows count once.
    """
    rows = benchmark.select("item_id", "text").where("item_id is not null").distinct()
    items = saved(rows.select("item_id", "text", F.size(_words(F.col("text"))).alias("item_size")).where("item_size > 0"), "benchmark-items")
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    sizes = [row.item_size for row in items.where(F.col("item_size") < SPAN).select("item_size").distinct().orderBy("item_size").collect()]
    # A short item has one seed: all its words.
    searches = [(items.where(F.col("item_size") >= SPAN), MASKS), *((items.where(F.col("item_size") == size), [range(size)]) for size in sizes)]
    found = []
    for some, masks in searches:
        known = saved(_seeds(some, "item_id", "item_place", masks).distinct(), "benchmark-seeds")
        seeds = _seeds(texts, "doc_id", "place", masks)
        found.append(seeds.join(F.broadcast(known) if known.count() <= BROADCAST_SEEDS else known, "seed"))
    hits = reduce(DataFrame.union, found).select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()

    # Each text is split once. Every hit takes only the words that lie beside its item.
    # Stored, they have a known size, so Spark moves them to the texts while they are few.
    by_text = saved(hits.join(items.select("item_id", "item_size"), "item_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "item_size", "shift")).alias("hits")), "hits")
    # The generator keeps the optimizer from splitting the text again for every hit.
    split = texts.join(by_text, "doc_id").select("doc_id", "hits", F.explode(F.array(_words(F.col("text")))).alias("words"))
    parts = split.select("doc_id", F.explode(F.expr(
        "transform(hits, h -> struct(h.item_id, h.item_size, h.shift, slice(words, greatest(h.shift, 0) + 1, h.item_size + least(h.shift, 0)) as part))")).alias("hit")).select("doc_id", "hit.*")
    compared = parts.join(items.select("item_id", _words(F.col("text")).alias("item_words")), "item_id")
    scored = compared.select("doc_id", "item_id", "shift", "item_size", _overlap().alias("overlap")).select(
        "doc_id", "item_id", "shift", "item_size", F.col("overlap.best").alias("score"), F.col("overlap.equal").alias("equal"))
    enough = (F.col("score") >= F.least(F.lit(float(MIN_SCORE)), 0.8 * F.col("item_size"))) | (F.col("equal") >= WHOLE * F.col("item_size"))
    best = scored.where(enough).groupBy("doc_id", "item_id").agg(F.max(F.struct("score", (-F.col("shift")).alias("back"), "item_size")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("place"), "best.score", "best.item_size")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark; rows without a doc_id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
