"""Language-model scores of documents from a probabilistic suffix tree over the corpus.

The model reads lower-cased text as bytes: words with one space between, then an end. Its contexts are the
preceding bytes, up to ``DEPTH``. A longer context stays in the tree only if what follows it diverges enough
from what its shorter suffix predicts. The next byte's distribution is smoothed by that of the suffix. In
scoring, each byte is predicted from the longest context in the tree.

A context is judged by its own counts alone, so the tree grows with the corpus, and a small language keeps its
contexts beside a large one. No machine holds the tree. Texts are stored in packs. Each pack lists its distinct
runs of ``DEPTH`` + 1 bytes, dealt out by the ``NEAR`` bytes just before the last one. So all longer contexts of a
run lie in one branch of the tree, which one task grows, and to which every pack's list then comes for its
probabilities. Only the top of the tree, with contexts of less than ``NEAR`` bytes, is known everywhere.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfmart.llm.packs import compress, decompress, saved_packs, unpack
from shelfmart.llm.storage import saved
from shelfmart.llm.words import LOWER, SPACE, mix, unmix, word_hashes, word_spans

DEPTH, NEAR = 6, 3
#: Bits that a context must save over its suffix: so many, and one more for each different byte seen after it.
LEAST_BITS = 8.0
#: Weight of the suffix's distribution, in bytes seen, for each different byte seen after a context.
SMOOTHING = 2.0
#: White space of these values can't be left in a text once words are cut.
START, END = 9, 10
FOLD = np.where(SPACE, 32, LOWER).astype(np.uint8)
PACK_BYTES, SLICE_BYTES = 12_000_000, 2_000_000
#: Counted runs that wait until they are added up.
WAITING = 4_000_000


class Level(NamedTuple):
    """The contexts of one length in the tree, and the bytes seen after them."""

    depth: int
    contexts: np.ndarray
    #: What is left of the suffix's probability for a byte never seen after the context.
    left: np.ndarray
    keys: np.ndarray
    chances: np.ndarray


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words with one space after each, but for the last of a text."""
    word = ~SPACE[data]
    kept = word.copy()
    kept[1:] |= word[:-1]
    begins = offsets[(offsets > 0) & (offsets < len(data))]
    kept[begins] = word[begins]
    # A space that ends a text goes, with or without more white space after it.
    before = np.append(0, np.cumsum(kept))
    last = np.flatnonzero(kept)[before[offsets[1:]][before[offsets[1:]] > before[offsets[:-1]]] - 1]
    kept[last[~word[last]]] = False
    return FOLD[data[kept]], np.append(0, np.cumsum(kept))[offsets]


def runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte and end of the texts, one number: the nearest preceding byte first, itself last."""
    texts, sizes = len(offsets) - 1, np.diff(offsets)
    begins = offsets[:-1] + (DEPTH + 1) * np.arange(texts) + DEPTH
    line = np.full(len(data) + (DEPTH + 1) * texts + 2, START, np.uint8)
    line[np.arange(len(data)) + np.repeat(begins - offsets[:-1], sizes)] = data
    line[begins + sizes] = END
    predicted = np.ones(len(line) - 2, bool)
    for k in range(1, DEPTH + 1):
        predicted[begins - k] = False
    eight = np.ndarray(len(line) - 7, "<u8", line, strides=(1,))[np.flatnonzero(predicted) - DEPTH]
    return (eight & np.uint64((1 << 8 * DEPTH) - 1)) << np.uint64(8) | eight >> np.uint64(8 * DEPTH) & np.uint64(255)


def shortened(keys: np.ndarray, depth: int) -> np.ndarray:
    """Runs cut to the nearest ``depth`` bytes of their context."""
    return keys >> np.uint64(8 * (DEPTH + 1 - depth)) << np.uint64(8) | keys & np.uint64(255)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Distinct keys in order; sorting is several times as fast here as the hashing of ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and for each hash the number of its distinct one.

    The first bits of each hash are sorted together with its place, which is much faster than
    ``np.argsort``. Only if these bits leave different hashes out of order are the whole ones sorted.
    """
    bits = np.uint64(len(hashes).bit_length())
    places = (np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = hashes[places]
    if (ordered[1:] < ordered[:-1]).any():
        places = np.argsort(hashes)
        ordered = hashes[places]
    first = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
    number = np.empty(len(hashes), np.int32)
    number[places] = np.cumsum(first, dtype=np.int32) - 1
    return ordered[first], number


def added_up(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *found))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def grow(keys: np.ndarray, counts: np.ndarray, shortest: int, longest: int, top: list[Level]) -> list[Level]:
    """The levels ``shortest`` to ``longest`` of the tree, from all counted runs below the levels of ``top``."""
    levels = []
    for depth in range(shortest, longest + 1):
        found, n = added_up([(shortened(keys, depth), counts)])
        if not len(found):
            break
        contexts = found >> np.uint64(8)
        begins = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
        each = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(found)))
        total, kinds = np.add.reduceat(n, begins), np.diff(begins, append=len(found))
        suffix = chances(top + levels, found << np.uint64(8 * (DEPTH - depth)) & ~np.uint64(255) | found & np.uint64(255))
        saves = np.add.reduceat(n * np.log2(n / total[each] / suffix), begins)
        stays = (saves >= LEAST_BITS + kinds) | (depth == 0)
        weight = SMOOTHING * kinds
        levels.append(Level(depth, contexts[begins][stays], (weight / (total + weight))[stays].astype(np.float32),
                            found[stays[each]], ((n + weight[each] * suffix) / (total + weight)[each])[stays[each]].astype(np.float32)))
    return levels


def _found(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is among the known ones, and whether it is there."""
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return place, known[place] == wanted


def chances(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """The probability of each run's last byte after its longest context in the tree."""
    chance = np.full(len(keys), 1 / 256)
    for level in levels:
        if len(level.contexts):
            wanted = shortened(keys, level.depth)
            context, known = _found(level.contexts, wanted >> np.uint64(8))
            run, seen = _found(level.keys, wanted)
            chance = np.where(seen, level.chances[run], np.where(known, level.left[context] * chance, chance))
    return chance


def _dense(values: np.ndarray) -> bytes:
    """Compress numbers of one width, their first bytes first."""
    return compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def _numbers(data: bytes, kind: type, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(decompress(data, size * width), np.uint8).reshape(width, size).T).view(kind).ravel()


def _keys(row: dict) -> np.ndarray:
    return np.cumsum(_numbers(row["keys"], np.uint64, row["size"]), dtype=np.uint64)


def _counts(row: dict) -> np.ndarray:
    return _numbers(row["counts"], np.uint32, row["size"]).astype(np.int64)


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a pack's texts into slices: first text, last text, bytes, and where texts begin."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many of them come before each text."""
    starts, ends, begins = word_spans(data, offsets)
    return word_hashes(data, starts, ends), begins


def _counted(row: dict, data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """A pack's distinct words or runs, with their counts in its training texts."""
    held_out, found = np.array(row["held_out"], bool), []
    for first, last, part, begins in _slices(data, offsets):
        keys, before = _words(part, begins) if words else (runs(part, begins), begins + np.arange(len(begins)))
        apart = np.repeat(held_out[first:last], np.diff(before))
        found.append(np.unique(keys[~apart], return_counts=True))
        unseen = distinct(keys[apart])
        found.append((unseen, np.zeros(len(unseen), np.int64)))
    return added_up(found)


def _deal(keys: np.ndarray, buckets: int, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The order of a pack's keys by bucket, and where each bucket begins."""
    dealt = (mix(keys if words else keys >> np.uint64(8 * (DEPTH + 1 - NEAR))) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(dealt, kind="stable")
    return order, np.searchsorted(dealt[order], np.arange(buckets + 1))


LISTS = "pack long, bucket long, size long, keys binary, counts binary"


def _lists(batches: Iterator[pa.RecordBatch], buckets: int, words: bool) -> Iterator[pa.RecordBatch]:
    """Each pack's counted words or runs, one row for each bucket."""
    for row, data, offsets in unpack(batches):
        keys, counts = _counted(row, data, offsets, words)
        order, cuts = _deal(keys, buckets, words)
        rows = [(row["pack"], b, int(cuts[b + 1] - cuts[b]), _dense(np.diff(keys[order[cuts[b]:cuts[b + 1]]], prepend=np.uint64(0))), _dense(counts[order[cuts[b]:cuts[b + 1]]].astype(np.uint32)))
                for b in np.flatnonzero(np.diff(cuts)).tolist()]
        yield pa.record_batch(list(map(pa.array, zip(*rows))), ["pack", "bucket", "size", "keys", "counts"])


def _top_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the runs with the shortest contexts in a task's lists: 256^NEAR at most."""
    found, waiting = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            keys, counts = _keys(row), _counts(row)
            found.append(added_up([(shortened(keys[counts > 0], NEAR - 1), counts[counts > 0])]))
            waiting += len(found[-1][0])
            if waiting > WAITING:
                found, waiting = [added_up(found)], 0
    keys, counts = added_up(found)
    yield pa.record_batch({"key": keys.view(np.int64), "n": counts})


def _branches(batches: Iterator[pa.RecordBatch], top: list[Level]) -> Iterator[pa.RecordBatch]:
    """Grow one branch after the other from rows that are sorted by bucket."""
    def grown() -> pa.RecordBatch:
        keys, counts = added_up(found)
        return pa.record_batch({"bucket": [bucket], "branch": [pickle.dumps(grow(keys[counts > 0], counts[counts > 0], NEAR, DEPTH, top))]})

    bucket, found, waiting = None, [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != bucket:
                if found:
                    yield grown()
                bucket, found, waiting = row["bucket"], [], 0
            found.append((_keys(row), _counts(row)))
            waiting += row["size"]
            if waiting > WAITING:
                found, waiting = [added_up(found)], 0
    if found:
        yield grown()


def _ask(batches: Iterator[pa.RecordBatch], top: list[Level]) -> Iterator[pa.RecordBatch]:
    """The logarithms of all listed runs' probabilities, in 4096ths down to 10^-16; each branch precedes its lists."""
    levels = top
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["branch"] is not None:
                levels = top + pickle.loads(row["branch"])
            else:
                out.append((row["pack"], row["bucket"], _dense(np.minimum(np.round(-4096 * np.log10(chances(levels, _keys(row)))), 65535).astype(np.uint16))))
        if out:
            yield pa.record_batch(list(map(pa.array, zip(*out))), ["pack", "bucket", "chances"])


def _word_counts(rows: pa.Table) -> pa.Table:
    """For one bucket of words: how often training has each pack's words, and (in one row) how many there are."""
    rows = rows.to_pylist()
    lists = [_keys(row) for row in rows]
    keys, counts = added_up((found, _counts(row)) for found, row in zip(lists, rows))
    return pa.table({"pack": [row["pack"] for row in rows], "bucket": [row["bucket"] for row in rows], "counts": [_dense(counts[np.searchsorted(keys, found)]) for found in lists],
                     "n_distinct": [int((counts > 0).sum())] + [0] * (len(rows) - 1), "n_tokens": [int(counts.sum())] + [0] * (len(rows) - 1)})


def _values(answers: list[dict], name: str, kind: type, keys: np.ndarray, buckets: int, words: bool) -> np.ndarray:
    """What the buckets answered about a pack's distinct keys."""
    order, cuts = _deal(keys, buckets, words)
    out = np.zeros(len(keys), kind)
    for answer in answers or []:
        own = order[cuts[answer["bucket"]]:cuts[answer["bucket"] + 1]]
        out[own] = _numbers(answer[name], kind, len(own))
    return out


def _sums(row: dict, data: np.ndarray, offsets: np.ndarray, buckets: int, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text of a pack: how many words or runs it has, how many of these training has, and the sum of their logarithms."""
    parts = []
    for _, _, part, begins in _slices(data, offsets):
        keys, before = _words(part, begins) if words else (runs(part, begins), begins + np.arange(len(begins)))
        parts.append((*numbered(mix(keys)), before))
    hashes = distinct(np.concatenate([found for found, _, _ in parts]))
    keys = unmix(hashes)
    order = np.argsort(keys)
    logs = np.empty(len(keys))
    if words:
        logs[order] = np.log10(_values(row["words"], "counts", np.int64, keys[order], buckets, words) + 1.0)
    else:
        logs[order] = _values(row["runs"], "chances", np.uint16, keys[order], buckets, words) / -4096
    sums = []
    for found, each, before in parts:
        found = logs[np.searchsorted(hashes, found)][each]
        total, known = np.append(0, np.cumsum(found)), np.append(0, np.cumsum(found > 0))
        sums.append((np.diff(before), np.diff(known[before]), np.diff(total[before])))
    return tuple(map(np.concatenate, zip(*sums)))


def _score(batches: Iterator[pa.RecordBatch], buckets: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Score a pack's texts by what the buckets answered."""
    for row, data, offsets in unpack(batches):
        words, seen, logs = _sums(row, data, offsets, buckets, True)
        _, _, score = _sums(row, data, offsets, buckets, False)
        yield pa.record_batch({"doc_id": pa.array(row["doc_id"], id_type), "held_out": row["held_out"], "n_tokens": words + 1, "seen": seen, "logs": logs, "score": score})


def corpus_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from the rows for which ``training`` holds.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, ``base_score`` (a word-frequency model with add-one smoothing) and ``score`` (the
    suffix tree), both log10 probabilities. Null texts are empty: an end alone. Words are told apart
    by 64-bit hashes. Each row is scored by itself, also where a doc_id is missing or repeated. An
    empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", (~F.coalesce(training, F.lit(False))).alias("held_out"))
    kind, id_type = dict(rows.dtypes)["doc_id"], to_arrow_type(rows.schema["doc_id"].dataType)
    packs = saved_packs(rows, PACK_BYTES, plain_words)
    n_bytes, trained = packs.agg(F.sum("n_bytes"), F.sum(F.size(F.filter("held_out", lambda held: ~held)))).first()
    buckets = max(2 * packs.sparkSession.sparkContext.defaultParallelism, (n_bytes or 0) // PACK_BYTES)

    words = saved(packs.mapInArrow(lambda batches: _lists(batches, buckets, True), LISTS).groupBy("bucket").applyInArrow(
        _word_counts, "pack long, bucket long, counts binary, n_distinct long, n_tokens long"), "words")
    distinct, tokens = words.agg(F.coalesce(F.sum("n_distinct"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    trained = trained or 0
    tokens, distinct = tokens + trained, distinct + (trained > 0)
    spread, end = float(np.log10(tokens + distinct + 1)), float(np.log10(trained + 1))

    lists = saved(packs.mapInArrow(lambda batches: _lists(batches, buckets, False), LISTS), "runs")
    # The runs that reach the driver have NEAR bytes: a few hundred thousand in practice, 256^NEAR at most.
    counted = lists.mapInArrow(_top_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, counts = counted.column("key").to_numpy().view(np.uint64), counted.column("n").to_numpy()
    top = grow(keys >> np.uint64(8) << np.uint64(8 * (DEPTH + 2 - NEAR)) | keys & np.uint64(255), counts, 0, NEAR - 1, [])

    branches = lists.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(lambda batches: _branches(batches, top), "bucket long, branch binary")
    asked = lists.drop("counts").withColumn("branch", F.lit(None).cast("binary")).unionByName(branches, allowMissingColumns=True)
    answers = asked.repartition(buckets, "bucket").sortWithinPartitions("bucket", F.col("branch").isNull()).mapInArrow(
        lambda batches: _ask(batches, top), "pack long, bucket long, chances binary")

    scored = (packs.join(words.groupBy("pack").agg(F.collect_list(F.struct("bucket", "counts")).alias("words")), "pack", "left")
              .join(answers.groupBy("pack").agg(F.collect_list(F.struct("bucket", "chances")).alias("runs")), "pack", "left")
              .mapInArrow(lambda batches: _score(batches, buckets, id_type), f"doc_id {kind}, held_out boolean, n_tokens long, seen long, logs double, score double"))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("seen") + int(trained > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + end - F.col("n_tokens") * spread).alias("base_score"), "score")
