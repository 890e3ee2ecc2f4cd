"""Near-duplicate documents by order-sensitive min-hashing and banded alignment.

Two texts are linked if their five-word shingles, aligned in text order, have a similarity of 0.8
or more. Linked texts, and texts linked through others, form one class.

1. Texts with the same words are one text from here on, so exact copies cost nothing further.
2. Each text gets ``KEYS`` order min-hashes: under one random order of all shingles, its ``MINIMA``
   smallest shingles in the order in which the text has them. Repeated shingles carry the number of
   their occurrence. Texts that agree on one order min-hash share a bucket.
3. A bucket's members are put in a random order, and each is compared with the next few. This covers
   small buckets in full and ties the near copies in large ones to each other. From then on only
   texts of different classes are compared. Where few members lie outside a bucket's largest class,
   these meet all others. The texts of the remaining buckets are dealt again by their rarest
   shingles: similar texts must share one of these, while a common template's shingles come last.
   So every similar pair that shares a bucket is compared, or its texts are in one class already.
4. Each pair is aligned: shingles found in both texts, within a band around the diagonal, form the
   longest chain that keeps the order of both.
5. Connected components of the links give the classes.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.components import connected_components
from shelfmart.llm.storage import saved
from shelfmart.llm.words import mix, prefix_hash, slices, span_hash, word_hashes, word_spans

SHINGLE = 5
SIMILARITY = 0.8
KEYS = 14
MINIMA = 3
#: Members that follow in a bucket's order and are compared at first.
NEIGHBOURS = 3
#: The first comparison deals very large buckets into cells of about this size.
CELL_ROWS = 2000
#: So many members outside the largest class meet all others of their bucket.
OUTSIDE = 10
#: Shingles are counted in 2^18 bins of their hashes: any fixed order of shingles finds every pair, a good one finds few others.
BIN_BITS = 18

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_ORDERS = mix(np.arange(101, 101 + KEYS, dtype=np.uint64)) | np.uint64(1)


def shingles(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles of many texts, each one's number among its equals, and its text.

    ``words`` are word hashes and ``begins`` the texts' first words, with the total at the end. A
    text of fewer than five words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(begins)
    own = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), own)
    start = np.arange(len(text)) - (np.cumsum(own) - own)[text] + begins[text]
    hashes = span_hash(prefix_hash(words), start, np.minimum(start + SHINGLE, begins[text + 1]))
    order = np.argsort(hashes ^ mix(text.astype(np.uint64)), kind="stable")
    same = np.zeros(len(order), bool)
    same[1:] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    occurrence = np.zeros(len(order), np.uint64)
    if same.any():
        run = np.arange(len(order))
        occurrence[order] = run - np.maximum.accumulate(np.where(same, 0, run))
    return hashes, occurrence, text


def labelled_shingles(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles as min-hashing takes them: told apart by occurrence. Also their number, and that of distinct ones, in each text.

    Occurrence n (from 0) counts with weight 2^-n, by bits of its hash, so that a line repeated a
    thousand times doesn't crowd out the rest of a text.
    """
    hashes, occurrence, text = shingles(words, begins)
    hashes = np.where(occurrence > 0, mix(hashes + occurrence), hashes)
    taken = hashes & ((np.uint64(1) << np.minimum(occurrence, np.uint64(60))) - np.uint64(1)) == 0
    number = lambda of: np.bincount(text[of], minlength=len(begins) - 1)
    return hashes[taken], number(taken), number(occurrence == 0)


def order_minhashes(labelled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``KEYS`` order min-hashes for each text, from all texts' labelled shingles and their numbers (1 or more)."""
    begins = np.cumsum(counts) - counts
    keys = np.empty((len(begins), KEYS), np.uint64)
    for k, factor in enumerate(_ORDERS):
        rank = labelled * factor
        values, places = np.empty((len(begins), MINIMA), np.uint64), np.empty((len(begins), MINIMA), np.int64)
        for i in range(MINIMA):
            least = np.minimum.reduceat(rank, begins)
            found = np.flatnonzero(rank == np.repeat(least, counts))
            places[:, i] = found[np.searchsorted(found, begins)]
            values[:, i] = least
            rank[places[:, i]] = _LAST
        values = np.take_along_axis(values, np.argsort(places, axis=1, kind="stable"), axis=1)
        key = np.full(len(begins), k, np.uint64)
        for i in range(MINIMA):
            key = mix(key + values[:, i])
        keys[:, k] = key
    return keys


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            starts, ends, begins = word_spans(part.data, part.offsets)
            words = word_hashes(part.data, starts, ends)
            labelled, counts, distinct = labelled_shingles(words, begins)
            keys = order_minhashes(labelled, counts[counts > 0]) if len(labelled) else np.empty(0, np.uint64)
            same = prefix_hash(words)
            whole = [span_hash(same, begins[:-1], begins[1:]), span_hash(prefix_hash(mix(words)), begins[:-1], begins[1:])]
            lists = np.where(counts > 0, KEYS, 0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(part.first, len(lists)),
                "words_a": whole[0].view(np.int64),
                "words_b": whole[1].view(np.int64),
                "size": distinct.astype(np.int64),
                "keys": pa.ListArray.from_arrays(np.append(0, np.cumsum(lists)).astype(np.int32), keys.ravel().view(np.int64)),
            })


def _word_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            starts, ends, begins = word_spans(part.data, part.offsets)
            words = (word_hashes(part.data, starts, ends) >> np.uint64(32)).astype(np.uint32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(part.first, len(begins) - 1),
                "words": pa.array([words[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary()),
            })


def distinct_shingles(words: np.ndarray) -> np.ndarray:
    """A text's shingles without repeats, in text order."""
    hashes, occurrence, _ = shingles(words, np.array([0, len(words)]))
    return hashes[occurrence == 0]


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles on the longest chain that both texts have in the same order, over all their shingles.

    ``a`` and ``b`` are distinct shingles. Chain links lie in the band of diagonals that texts of
    the wanted similarity can reach: no more shingles may be skipped than are allowed to differ.
    """
    total = len(a) + len(b)
    needed = SIMILARITY / (1 + SIMILARITY) * total - 1e-9
    if min(len(a), len(b)) < needed:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= total - 2 * needed
    line = at_b[near][np.argsort(at_a[near])]
    if len(line) < needed:
        return 0.0
    chain = len(line)
    if (np.diff(line) < 0).any():
        ends: list[int] = []
        for x in line.tolist():
            k = bisect.bisect_left(ends, x)
            ends[k:k + 1] = [x]
        chain = len(ends)
    return chain / (total - chain)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read(raw: pa.Scalar) -> np.ndarray:
        return distinct_shingles(mix(np.frombuffer(raw.as_py(), np.uint32).astype(np.uint64)))

    for batch in batches:
        last, own, scores = None, None, []
        for a, x, y in zip(*(batch.column(c) for c in ("a", "words", "other_words"))):
            if a != last:
                last, own = a, read(x)
            scores.append(aligned_similarity(own, read(y)))
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "similarity": pa.array(scores, pa.float64())})


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch of texts (with ``words``), their distinct shingles and the row of each shingle."""
    for batch in batches:
        raw = batch.column("words").to_pylist()
        words = mix(np.frombuffer(b"".join(raw), np.uint32).astype(np.uint64))
        hashes, occurrence, text = shingles(words, np.append(0, np.cumsum([len(r) // 4 for r in raw], dtype=np.int64)))
        yield batch, hashes[occurrence == 0], text[occurrence == 0]


def _bins(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def _count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BIN_BITS, np.int64)
    for _, hashes, _ in _shingle_batches(batches):
        counts += np.bincount(_bins(hashes), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.record_batch({"bin": used, "n": counts[used]})


def rare_shingles(texts: DataFrame) -> DataFrame:
    """Deal texts (doc_id, class_id, words) by their rarest shingles: doc_id, class_id, size, most and part.

    With all shingles in one order, two texts' first common shingle leaves each of them too few
    others for the similarity unless it stands near the front. ``most`` is the largest size of
    another text that can still reach it, when the row's shingle is the first common one.
    """
    counts = np.zeros(1 << BIN_BITS, np.int64)
    found = texts.mapInArrow(_count_bins, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    counts[found["bin"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, text in _shingle_batches(batches):
            order = np.lexsort((hashes, shared.value[_bins(hashes)], text))
            sizes = np.bincount(text, minlength=batch.num_rows)
            size = sizes[text]
            place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
            most = np.floor((size - place) * (1 + SIMILARITY) / SIMILARITY - size + 1e-6).astype(np.int64)
            near = most >= SIMILARITY * size - 1e-6
            rows = pa.array(text[near])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(rows), "class_id": batch.column("class_id").take(rows),
                "size": size[near], "most": most[near], "part": hashes[order][near].view(np.int64)})

    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(deal, f"doc_id {kind}, class_id {kind}, size long, most long, part long")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows (doc_id, size, bucket) whose bucket has other rows, with a ``cell`` of bounded size."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("doc_id", "bucket"), F.ceil(F.col("n") / CELL_ROWS))
    return buckets.join(sizes, "bucket").select("doc_id", "size", "bucket", F.xxhash64("bucket", part).alias("cell"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def neighbour_pairs(cells: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of near members of a cell, from rows (doc_id, size, cell).

    Texts whose numbers of shingles lie too far apart can't reach the similarity, so they make no pair.
    """
    order = Window.partitionBy("cell").orderBy(F.xxhash64("cell", "doc_id"), "doc_id").rowsBetween(1, NEIGHBOURS)
    following = cells.select("doc_id", "size", F.collect_list(F.struct("doc_id", "size")).over(order).alias("others"))
    other = F.expr(f"""transform(filter(others, o ->
        least(o.size, size) >= {SIMILARITY}D * greatest(o.size, size)), o -> o.doc_id)""")
    return _ordered(following.select("doc_id", F.explode(other).alias("other")))


def class_spread(members: DataFrame) -> DataFrame:
    """Of each part with several classes: its largest class (``main``), its members and those ``outside`` that class."""
    classes = members.groupBy("part", "class_id").agg(F.count("*").alias("n"))
    return classes.groupBy("part").agg(
        F.max(F.struct("n", "class_id")).alias("top"), F.sum("n").alias("members"), F.count("*").alias("classes")).where("classes > 1").select(
        "part", F.col("top.class_id").alias("main"), "members", (F.col("members") - F.col("top.n")).alias("outside"))


def class_pairs(members: DataFrame, spread: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of all members of a part that differ in class and can be similar by size.

    ``members`` has doc_id, class_id, size, most (the largest size of a partner) and part. One text
    of each pair lies outside the largest class, so a large class isn't paired with itself. The smaller
    text of a pair must reach the larger one, so also texts of its own size. Rows that don't are joined
    with rows that do only: a template's texts mostly share late shingles, which reach smaller texts alone.
    """
    reaches = F.col("most") >= F.col("size")
    aside = members.join(spread.select("part", "main"), "part").where("class_id != main").withColumn("any", reaches).drop("main")
    others = members.select("part", *(F.col(c).alias(f"other_{c}") for c in ("class_id", "size", "most")), F.col("doc_id").alias("other"),
                            F.explode(F.when(reaches, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("any"))
    return _ordered(aside.join(others, ["part", "any"]).where("class_id != other_class_id and size <= other_most and other_size <= most"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of every row of ``docs`` (doc_id, text).

    Returns doc_id, ``class_id`` (the class's least doc_id) and ``kept`` (true for one document of
    each class). A null text counts as empty, and all texts without words are one class. doc_id is
    taken as unique: repeated rows share their class. Rows without a doc_id can't be told apart, so
    they get no class and are kept. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    kind = dict(rows.dtypes)["doc_id"]
    sketches = saved(rows.where("doc_id is not null").mapInArrow(
        _sketch, f"doc_id {kind}, words_a long, words_b long, size long, keys array<long>"), "sketches")
    first = sketches.groupBy("words_a", "words_b").agg(F.min("doc_id").alias("text_id"))
    texts = saved(sketches.join(first, ["words_a", "words_b"]).select(
        "doc_id", "text_id", "size", F.when(F.col("doc_id") == F.col("text_id"), F.col("keys")).alias("keys")), "texts")
    cells = saved(shared_buckets(texts.select("doc_id", "size", F.explode("keys").alias("bucket"))), "cells")
    # The texts to compare grow with the corpus, so they are never broadcast.
    words = saved(rows.join(cells.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").mapInArrow(
        _word_arrays, f"doc_id {kind}, words binary"), "words")

    def links(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(words.withColumnRenamed("doc_id", "a"), "a")
                .join(words.select(F.col("doc_id").alias("b"), F.col("words").alias("other_words")), "b"))
        return both.mapInArrow(_align, f"a {kind}, b {kind}, similarity double").where(F.col("similarity") >= SIMILARITY).select("a", "b")

    near = saved(neighbour_pairs(cells), "pairs")
    classes = connected_components(links(near))
    members = saved(cells.join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "size",
        F.floor(F.col("size") / SIMILARITY + 1e-6).alias("most"), F.col("bucket").alias("part")), "members")
    spread = saved(class_spread(members).where(F.col("members") > NEIGHBOURS + 1), "spread")
    few = class_pairs(members, spread.where(F.col("outside") <= OUTSIDE))
    open_texts = members.join(spread.where(F.col("outside") > OUTSIDE).select("part"), "part", "left_semi").select("doc_id", "class_id").distinct()
    dealt = saved(rare_shingles(saved(words.join(open_texts, "doc_id"), "open")), "rare")
    pairs = saved(few.union(class_pairs(dealt, class_spread(dealt))).distinct().join(near, ["a", "b"], "left_anti"), "pairs")
    classes = connected_components(links(pairs).union(classes.select("doc_id", "class_id")))

    classes = classes.withColumnRenamed("doc_id", "text_id")
    found = texts.select("doc_id", "text_id").join(classes, "text_id", "left").select(
        "doc_id", F.coalesce("class_id", "text_id").alias("class_id"))
    unknown = rows.where("doc_id is null").select("doc_id", F.lit(None).cast(kind).alias("class_id"))
    return found.union(unknown).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each class is kept; repeated rows go too."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns).union(docs.where("doc_id is null"))
