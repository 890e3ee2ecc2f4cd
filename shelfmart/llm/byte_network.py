"""Text quality from a small byte-level convolutional network in numpy.

Each of the 256 byte values has a learned embedding, and so has a mark for bytes of a word that repeats the
word before. Filters over three neighbouring bytes are averaged over chunks of ``CHUNK`` bytes that overlap by
half and cover the whole text. Each filter's largest chunk counts, and a logistic unit combines them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.samples import labelled_texts
from shelfmart.llm.words import slices, word_hashes, word_spans

CHUNK = 256
WIDTH, FILTERS, EMBEDDED = 3, 8, 8
REPEATED, VALUES = 256, 257
#: Labelled texts of each class that the network learns from, chosen by a hash of doc_id, and their bytes
#: together. Longer texts that no longer fit are passed over.
TRAINING_TEXTS, TRAINING_BYTES = 1000, 4_000_000
STEPS, BATCH_TEXTS = 200, 64


class Network(NamedTuple):
    #: For each place in a filter and each byte value, what it adds to every filter.
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def byte_values(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts' bytes, with those of repeated words marked."""
    starts, ends, begins = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    again = again[~np.isin(again, begins)]
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[again]] += 1
    change[ends[again]] -= 1
    return np.where(np.cumsum(change[:-1], dtype=np.int8) > 0, REPEATED, data.astype(np.int32))


def _chunks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all half chunks, and how many each text has (one at least, unless it is empty)."""
    counts = -(-np.diff(offsets) // (CHUNK // 2))
    before = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    return offsets[text] + (np.arange(len(text)) - before[text]) * (CHUNK // 2), counts


def _chunk_means(filters: np.ndarray, bias: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every filter's mean over each chunk; also the chunks' starts and sizes, and how many each text has.

    A chunk is a half chunk with the next one of its text; the last one stands alone.
    """
    pairs = (filters[0][:, None] + filters[1][None] + bias).reshape(-1, FILTERS).astype(np.float32)
    after = np.concatenate((values, [0, 0]))
    active = pairs[values * VALUES + after[1:-1]]
    active += filters[2].astype(np.float32)[after[2:]]
    starts, counts = _chunks(offsets)
    halves = np.add.reduceat(np.maximum(active, 0, out=active), starts)
    sizes = np.diff(np.append(starts, len(values)))
    joined = np.ones(len(starts), bool)
    joined[np.cumsum(counts)[counts > 0] - 1] = False
    sizes[joined] += np.append(sizes[1:], 0)[joined]
    halves[joined] += np.append(halves[1:], halves[:1], axis=0)[joined]
    return halves / sizes[:, None], starts, sizes, counts


def _probability(pooled: np.ndarray, weights: np.ndarray, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-(pooled @ weights + offset)))


def scores(network: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of good quality for each text. An empty text's filters all stay at 0."""
    pooled = np.zeros((len(offsets) - 1, FILTERS))
    if len(data):
        means, _, _, counts = _chunk_means(network.filters, network.bias, byte_values(data, offsets), offsets)
        some = counts > 0
        pooled[some] = np.maximum.reduceat(means, (np.cumsum(counts) - counts)[some])
    return _probability(pooled, network.weights, network.offset)


def _gradients(network: Network, texts: list[np.ndarray], target: np.ndarray) -> Network:
    """How the error on a batch of texts changes with each part of the network.

    Only the chunk where a filter is largest matters, so errors are followed back into that one alone.
    """
    offsets = np.append(0, np.cumsum([len(text) for text in texts]))
    values = np.concatenate(texts)
    means, starts, sizes, counts = _chunk_means(network.filters, network.bias, values, offsets)
    begins = np.cumsum(counts) - counts
    pooled = np.maximum.reduceat(means, begins)
    share = np.where(target == 1, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    error = share * (_probability(pooled, network.weights, network.offset) - target)
    owner, after = np.repeat(np.arange(len(texts)), counts), np.concatenate((values, [0, 0]))
    filters, bias = np.zeros_like(network.filters), np.zeros(FILTERS)
    for f in range(FILTERS):
        hit = np.flatnonzero(means[:, f] == pooled[owner, f])
        chosen = hit[np.searchsorted(hit, begins)]
        inside = np.repeat(starts[chosen] - np.cumsum(sizes[chosen]) + sizes[chosen], sizes[chosen]) + np.arange(sizes[chosen].sum())
        around = [after[inside + k] for k in range(WIDTH)]
        slope = np.repeat(error * network.weights[f] / sizes[chosen], sizes[chosen])
        slope[sum(network.filters[k][around[k], f] for k in range(WIDTH)) + network.bias[f] <= 0] = 0
        bias[f] = slope.sum()
        for k in range(WIDTH):
            filters[k, :, f] = np.bincount(around[k], slope, VALUES)
    return Network(filters, bias, pooled.T @ error + 1e-4 * network.weights, error.sum())


def train(texts: list[str], good: np.ndarray) -> Network:
    """Fit by gradient descent (Adam) on batches of both classes. Without texts of both, every score is 0.5."""
    random = np.random.default_rng(7)
    embedding, mix = random.normal(0, 1, (VALUES, EMBEDDED)), random.normal(0, 0.5 / np.sqrt(EMBEDDED), (WIDTH, EMBEDDED, FILTERS))
    parts = [embedding, mix, np.zeros(FILTERS), random.normal(0, 1, FILTERS), np.zeros(())]
    pieces = []
    for part in slices(pa.array(texts, pa.large_string())):
        pieces += np.split(byte_values(part.data, part.offsets), part.offsets[1:-1])
    classes = [[k for k, text in enumerate(pieces) if len(text) and good[k] == value] for value in (0, 1)]
    if not all(classes):
        return Network(np.zeros((WIDTH, VALUES, FILTERS)), np.zeros(FILTERS), np.zeros(FILTERS), 0.0)
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        chosen = np.concatenate([random.choice(own, BATCH_TEXTS // 2) for own in classes])
        slope = _gradients(Network(parts[0] @ parts[1], *parts[2:]), [pieces[k] for k in chosen], good[chosen].astype(float))
        gradients = [sum(slope.filters[k] @ parts[1][k].T for k in range(WIDTH)), parts[0].T @ slope.filters, *slope[1:]]
        rate = 0.03 * min(1.0, 2 * (1 - step / STEPS))
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            parts[i] = parts[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-9)
    return Network(parts[0] @ parts[1], parts[2], parts[3], float(parts[4]))


def classify_quality(docs: DataFrame, labels: DataFrame, training: Column, threshold: float = 0.3) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for quality, as ``labels`` (doc_id, quality) marks it.

    Learns from labelled rows for which ``training`` (over doc_id) holds: of each class at most
    ``TRAINING_TEXTS`` and ``TRAINING_BYTES``. Returns doc_id, held_out, score and predicted (1 from
    ``threshold`` on). A null text counts as empty. Repeated rows are scored alike, and an empty table
    gives an empty result.
    """
    known = labels.where("quality is not null and doc_id is not null").where(training).select("doc_id", "quality")
    rows = docs.select("doc_id", "text")
    learned = labelled_texts(rows, known, "quality", TRAINING_TEXTS, TRAINING_BYTES)
    network = train(learned["text"].tolist(), learned["quality"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), 1_000_000):
                size = len(part.offsets) - 1
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(part.first, size),
                                       "held_out": batch.column("held_out").slice(part.first, size),
                                       "score": scores(network, part.data, part.offsets)})

    return rows.withColumn("held_out", ~F.coalesce(training, F.lit(False))).mapInArrow(
        run, f"doc_id {dict(rows.dtypes)['doc_id']}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
