"""Toxicity of texts from gradient-boosted trees over a few dense features, with isotonic calibration.

The lexicon is learned: word beginnings that toxic texts have and others don't, so inflected and
compound forms count too. The other features are how near lexicon words are to second-person words,
and the rates of capitals, punctuation, exclamations and obfuscated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.samples import labelled_texts
from shelfmart.llm.storage import saved
from shelfmart.llm.words import BYTE_HASH, LOWER, mix, prefix_hash, slices, span_hash, word_hashes, word_spans

#: Labelled texts of each class that the lexicon is learned from, chosen by a hash of doc_id, and their bytes together.
LEXICON_TEXTS, LEXICON_BYTES = 2500, 8_000_000
#: Lengths in bytes of the word beginnings, texts that must share one, and how rare it must be
#: among other texts (in their share, against its share of toxic ones).
STEMS = (4, 5, 6, 7, 8)
LEAST_TEXTS = 4
MOST_OTHERS = 0.05
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = "you your yours du dich dir dein deine tu te toi ton ta vous votre tú ti usted ustedes vosotros"
NEAR_WORDS = 5
FEATURES = ["hits", "hit_rate", "near_rate", "capital_rate", "mark_rate", "exclaim_rate", "obfuscated_rate"]
PUNCTUATION = np.isin(np.arange(256), list(b"!?.,;:'\"()-"))

_KIND = np.zeros(256, np.int8)
_KIND[65:91], _KIND[97:123], _KIND[48:58] = 1, 2, 3
_KIND[list(b"@$*")] = 3


def _stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the words that are long enough and the hashes of their beginnings."""
    total = prefix_hash(BYTE_HASH[LOWER[data]])
    for size in STEMS:
        words = np.flatnonzero(ends - starts >= size)
        yield words, span_hash(total, starts[words], starts[words] + size)


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Sorted hashes of the word beginnings that mark toxic texts.

    Near copies of one text count once: texts that share their least word hash are one.
    """
    stems, owners, groups, first = [], [], [], 0
    for part in slices(pa.array(texts, pa.large_string())):
        starts, ends, begins = word_spans(part.data, part.offsets)
        text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        least = np.zeros(len(begins) - 1, np.uint64)
        some = np.diff(begins) > 0
        if some.any():
            least[some] = np.minimum.reduceat(word_hashes(part.data, starts, ends), begins[:-1][some])
        groups.append(least)
        for words, hashes in _stems(part.data, starts, ends):
            # A text counts once for each of its stems.
            once = np.unique(hashes + mix(text[words].astype(np.uint64)), return_index=True)[1]
            stems.append(hashes[once])
            owners.append((text[words[once]] + first).astype(np.int32))
        first += len(begins) - 1
    if not stems or len(set(toxic.tolist())) < 2:
        return np.empty(0, np.uint64)
    _, group = np.unique(np.concatenate(groups), return_inverse=True)
    stem, owner = np.concatenate(stems), np.concatenate(owners)
    candidates = np.unique(stem[toxic[owner] == 1])
    known = np.isin(stem, candidates)
    stem, owner = stem[known], owner[known]
    names, number = np.unique(stem, return_inverse=True)

    def support(mask: np.ndarray) -> np.ndarray:
        pairs = np.unique(number[mask[owner]] * np.int64(len(texts)) + group[owner[mask[owner]]])
        return np.bincount(pairs // len(texts), minlength=len(names))

    bad, other = support(toxic == 1), support(toxic == 0)
    rare = other / max((toxic == 0).sum(), 1) <= MOST_OTHERS * bad / max((toxic == 1).sum(), 1)
    return names[(bad >= LEAST_TEXTS) & rare]


def text_features(lexicon: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The features of many texts; all are 0 for a text without words."""
    starts, ends, begins = word_spans(data, offsets)
    hit = np.zeros(len(starts), bool)
    if len(lexicon):
        for words, hashes in _stems(data, starts, ends):
            hit[words] |= lexicon[np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)] == hashes
    marks = SECOND_PERSON.encode()
    known = word_spans(np.frombuffer(marks, np.uint8), np.array([0, len(marks)]))
    person = np.isin(word_hashes(data, starts, ends), word_hashes(np.frombuffer(marks, np.uint8), *known[:2]))
    before = np.append(0, np.cumsum(person))
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[hit]
    at = np.flatnonzero(hit)
    near = before[np.minimum(at + NEAR_WORDS + 1, begins[1:][text])] > before[np.maximum(at - NEAR_WORDS, begins[:-1][text])]
    kind = np.append(_KIND[data], 0)
    count = lambda flags: np.append(0, np.cumsum(flags))
    inner = count((kind[1:-1] == 3) & (kind[:-2] % 3 > 0) & (kind[2:] % 3 > 0)) if len(data) > 1 else np.zeros(2, int)
    inner = np.append(inner, inner[-1])
    odd = count(inner[np.maximum(ends - 2, starts)] > inner[starts])
    capitals, letters, exclaims = count(kind[:-1] == 1), count(kind[:-1] % 3 > 0), count(data == 33)
    per = lambda total, where, size: np.diff(total[where]) / np.maximum(size, 1)
    words, size = np.diff(begins), np.diff(offsets)
    hits = np.diff(count(hit)[begins])
    return {
        "hits": hits.astype(float), "hit_rate": hits / np.maximum(words, 1),
        "near_rate": np.bincount(text[near], minlength=len(words)) / np.maximum(words, 1),
        "capital_rate": per(capitals, offsets, np.diff(letters[offsets])), "exclaim_rate": per(exclaims, offsets, size),
        "mark_rate": per(count(PUNCTUATION[data]), offsets, size),
        "obfuscated_rate": per(odd, begins, words),
    }


def classify_toxicity(docs: DataFrame, labels: DataFrame, training: Column, threshold: float = 0.5) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for toxicity, as ``labels`` (doc_id, toxic) marks it.

    Learns from labelled rows for which ``training`` (over doc_id) holds: the lexicon from at most
    ``LEXICON_TEXTS`` and ``LEXICON_BYTES`` of each class, the trees from four fifths of all rows, and
    the calibration from the rest. Where no word beginning marks toxic texts, the other features
    decide. Returns doc_id, held_out, score and predicted (1 from ``threshold`` on). A null text counts
    as empty, repeated rows are scored alike, and an empty table gives an empty result. Without
    labelled texts of both classes, every score is 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(training).select("doc_id", "toxic")
    rows = docs.select("doc_id", "text")
    learned = labelled_texts(rows, known, "toxic", LEXICON_TEXTS, LEXICON_BYTES)
    lexicon = learn_lexicon(learned["text"].tolist(), learned["toxic"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                size = len(part.offsets) - 1
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(part.first, size),
                                       "held_out": batch.column("held_out").slice(part.first, size),
                                       **text_features(lexicon, part.data, part.offsets)})

    kind = dict(rows.dtypes)["doc_id"]
    features = saved(rows.withColumn("held_out", ~F.coalesce(training, F.lit(False))).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, " + ", ".join(f"{name} double" for name in FEATURES)), "toxicity")
    if learned["toxic"].nunique() < 2:
        return features.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    marked = vectors.join(known, "doc_id").withColumn("label", F.col("toxic").cast("double"))
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7).fit(marked.where(~calibrating).select("features", "label"))
    raw = lambda table: trees.transform(table).withColumn("raw", vector_to_array("probability")[1])
    # Many texts share a raw score: one row for each, with their number as its weight, gives the same curve.
    levels = raw(marked.where(calibrating)).groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(levels)
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction")))
    return curve.transform(raw(vectors).select("doc_id", "held_out", "raw")).select(
        "doc_id", "held_out", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
