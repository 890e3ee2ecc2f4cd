"""Removes text that an earlier document already has, found by sorting suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also occurs in a document with a smaller
doc_id. Suffixes are sorted one bucket at a time. A suffix's bucket follows from its first ``LENGTH``
bytes alone (from the smallest hash of ``GRAM`` bytes in them), so equal strings always meet, and
neighbouring suffixes mostly share a bucket and travel as one piece of text. Only pieces whose smallest
hash occurs in another document travel at all.

Within a bucket, suffixes are sorted by their first eight bytes. Longer ties are resolved by a difference
cover: three of any seven neighbouring positions are in a sample, whose suffixes are ranked beforehand, and
any two suffixes reach the sample together within seven bytes. So no comparison reads further, however long
the tie, and a bucket needs only a small multiple of its text as memory.

Texts travel in packs (compressed blocks of documents).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.packs import compress, decompress, saved_packs, spread, unpack
from shelfmart.llm.words import mix

LENGTH = 50
GRAM = 16
#: Suffixes in one piece at most, so that the verdicts on them fit in 64 bits.
PIECE = 64
PACK_BYTES = 4_000_000
#: Bytes of all texts for which there is one bucket of suffixes, and one of hashes.
BUCKET_BYTES, HASH_BUCKET_BYTES = 2_000_000, 250_000_000
#: Where more pieces than this share a smallest hash, its suffixes are dealt out by all their bytes instead.
WIDESPREAD = 20_000
#: The sample's positions, modulo 7, and the place of each among the three.
COVER = [1, 2, 4]
SLOT = np.array([0, 0, 1, 0, 2, 0, 0])
#: How far two positions, each modulo 7, are from reaching the sample together.
TOGETHER = np.array([[next(d for d in range(7) if (i + d) % 7 in COVER and (j + d) % 7 in COVER) for j in range(7)] for i in range(7)])
LOW, HIGH = np.uint64(0xFFFFFFFF), np.uint64(32)
NO_ID = np.iinfo(np.int64).max


def _eight(data: np.ndarray, order: str = "<") -> np.ndarray:
    """A view of the eight bytes from each position on as one number."""
    return np.ndarray(max(len(data) - 7, 0), f"{order}u8", np.ascontiguousarray(data), strides=(1,))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many stretches, one after the other."""
    group, place = spread(sizes)
    return data[starts[group] + place]


def _binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` as one binary value for each stretch between two neighbouring ``cuts``."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the suffixes of at least ``LENGTH`` bytes into runs with one smallest hash: their starts, counts and hashes."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    step, window = 1 << 20, LENGTH - GRAM + 1
    for first in range(0, len(data) - LENGTH + 1, step):
        eight = _eight(data[first:first + step + LENGTH - 1]).astype(np.uint64)
        smallest = mix(eight[:8 - GRAM] * np.uint64(0x9E3779B97F4A7C15) + (eight[GRAM - 8:] ^ np.uint64(0xD6E8FEB86659FD93)))
        size = 1
        while size < window:
            more = min(size, window - size)
            smallest, size = np.minimum(smallest[:-more], smallest[more:]), size + more
        # Suffixes too short to hold LENGTH bytes of their document belong to no piece.
        whole = np.ones(len(smallest), bool)
        ends = offsets[np.searchsorted(offsets, first, "right"):np.searchsorted(offsets, first + len(smallest) + LENGTH)] - first
        group, place = spread(np.full(len(ends), LENGTH - 1))
        short = ends[group] - 1 - place
        whole[short[(short >= 0) & (short < len(whole))]] = False
        begins = np.flatnonzero(np.append(True, (smallest[1:] != smallest[:-1]) | (whole[1:] != whole[:-1])))
        counts = np.diff(begins, append=len(whole))[whole[begins]]
        begins = begins[whole[begins]]
        group, place = spread(-(-counts // PIECE))
        begins, counts = begins[group] + place * PIECE, np.minimum(counts[group] - place * PIECE, PIECE)
        found.append((begins + first, counts, smallest[begins]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _content_hashes(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each piece's whole text."""
    eight, sizes = _eight(data), counts + LENGTH - 1
    total = mix(sizes.astype(np.uint64))
    for place in range(0, int(sizes.max(initial=0)), 8):
        longer = np.flatnonzero(sizes > place)
        total[longer] = mix(total[longer] * np.uint64(0x9E3779B97F4A7C15) + eight[starts[longer] + np.minimum(place, sizes[longer] - 8)])
    return total


def _list_hashes(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct smallest hashes of each pack and their numbers of pieces, dealt into buckets; half of each hash is kept."""
    for row, data, offsets in unpack(batches):
        hashes, counts = np.unique(pieces(data, offsets)[2], return_counts=True)
        dealt = ((hashes >> HIGH) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(dealt, kind="stable")
        cuts = np.searchsorted(dealt[order], np.arange(buckets + 1))
        yield pa.record_batch({"pack": np.full(buckets, row["pack"]), "bucket": np.arange(buckets), "hashes": _binaries(hashes[order].astype(np.uint32), cuts),
                               "counts": _binaries(np.minimum(counts[order], 0xFFFF).astype(np.uint16), cuts)})


def _shared_hashes(rows: pa.Table) -> pa.Table:
    """Of one bucket, the hashes of each pack that other packs have too, and those that very many pieces have."""
    lists = [np.frombuffer(found, np.uint32) for found in rows.column("hashes").to_pylist()]
    hashes, packs = np.unique(np.concatenate(lists), return_counts=True)
    total = packs.copy()
    for found, counts in zip(lists, rows.column("counts").to_pylist()):
        counts = np.frombuffer(counts, np.uint16)
        total[np.searchsorted(hashes, found[counts > 1])] += counts[counts > 1] - 1
    slots = (np.searchsorted(hashes, found) for found in lists)
    shared, widespread = zip(*((found[packs[slot] > 1].tobytes(), found[total[slot] > WIDESPREAD].tobytes()) for found, slot in zip(lists, slots)))
    return pa.table({"pack": rows.column("pack"), "bucket": rows.column("bucket"), "shared": shared, "widespread": widespread})


def _listed(lists: list[dict] | None, name: str, buckets: int, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` a pack's lists name."""
    known = [np.frombuffer(row[name], np.uint32) | np.uint64(row["bucket"] << 32) for row in lists or []]
    return np.isin(((hashes >> HIGH) % np.uint64(buckets)) << HIGH | hashes & LOW, np.concatenate([np.zeros(0, np.uint64), *known]))


def _send(batches: Iterator[pa.RecordBatch], hash_buckets: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each pack that other documents may have, dealt into suffix buckets.

    Of equal pieces in a pack, only those of the smallest doc_id send their text. The others are
    certain to go.
    """
    for row, data, offsets in unpack(batches):
        ids = np.array([NO_ID if i is None else i for i in row["doc_id"]], np.int64)
        starts, counts, hashes = pieces(data, offsets)
        docs = ids[np.searchsorted(offsets, starts, "right") - 1]
        # Empty documents share an offset with the next one, which the search above finds.
        order = np.lexsort([docs, hashes])
        begins = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)])
        several = docs[order][begins] != docs[order][np.append(begins[1:], len(order)) - 1] if len(order) else begins
        shared = _listed(row["lists"], "shared", hash_buckets, hashes)
        shared[order] |= np.repeat(several, np.diff(begins, append=len(order))).astype(bool)
        starts, counts, hashes, docs = (x[shared] for x in (starts, counts, hashes, docs))
        if not len(starts):
            continue
        widespread = _listed(row["lists"], "widespread", hash_buckets, hashes)
        group, place = spread(np.where(widespread, counts, 1))
        widespread = widespread[group]
        starts, counts, hashes, docs = starts[group] + place, np.where(widespread, 1, counts[group]), hashes[group], docs[group]
        contents = _content_hashes(data, starts, counts)

        order = np.lexsort([docs, contents])
        begins = np.flatnonzero(np.append(True, contents[order][1:] != contents[order][:-1]))
        certain = np.zeros(len(starts), bool)
        certain[order] = docs[order] > np.repeat(docs[order][begins], np.diff(begins, append=len(order)))
        dealt = (mix(np.where(widespread, contents, hashes)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort([certain, dealt])
        starts, counts, docs, dealt, sent = starts[order], counts[order], docs[order], dealt[order], ~certain[order]
        # Packs times buckets grow with the square of the corpus, so a bucket costs only its text's compression here.
        begins = np.flatnonzero(np.append(True, dealt[1:] != dealt[:-1]))
        cuts = np.append(begins, len(dealt))
        sent_cuts = np.append(0, np.cumsum(sent))[cuts]
        whole, places = data.tobytes(), zip(starts[sent].tolist(), (starts + counts + LENGTH - 1)[sent].tolist())
        texts = [b"".join([whole[start:end] for start, end in islice(places, n)]) for n in np.diff(sent_cuts).tolist()]
        yield pa.record_batch({
            "pack": np.full(len(begins), row["pack"]), "bucket": dealt[begins], "places": _binaries(starts.astype(np.uint32), cuts),
            "counts": _binaries(counts.astype(np.uint8), cuts), "docs": _binaries(docs[sent], sent_cuts), "size": list(map(len, texts)), "text": list(map(compress, texts))})


def _sample_ranks(text: np.ndarray) -> np.ndarray:
    """Ranks of the sample's suffixes by at least ``LENGTH`` bytes; ``text`` ends in eight spare bytes."""
    places = np.arange(0, len(text) - 7, 7)[:, None] + COVER
    keys = _eight(text, ">")[np.minimum(places.ravel(), len(text) - 8)].astype(np.uint64)
    depth, shift = 8, 7
    while True:
        order = np.argsort(keys)
        ranks = np.empty(len(keys), np.uint64)
        ranks[order] = np.cumsum(np.append(1, keys[order][1:] != keys[order][:-1]))
        if depth >= LENGTH:
            return ranks.astype(np.int64)
        # A rank and that of the suffix ``shift`` bytes later, which is in the sample too, reach further.
        later = np.zeros(len(ranks), np.uint64)
        later[:len(ranks) - shift // 7 * 3] = ranks[shift // 7 * 3:]
        keys, depth, shift = ranks << HIGH | later, depth + shift, 2 * shift


def sorted_suffixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The given suffixes of ``text`` in the order of their first ``LENGTH`` bytes."""
    text = np.append(text, np.zeros(16, np.uint8))
    keys = _eight(text, ">")[suffixes].astype(np.uint64)
    order = np.argsort(keys)
    found, keys = suffixes[order], keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    sizes = np.diff(begins, append=len(keys))
    if not len(sizes) or sizes.max() == 1:
        return found
    ranks = _sample_ranks(text)
    rank = lambda places: ranks[places // 7 * 3 + SLOT[places % 7]]
    # Each round splits all open ties at once, each into what sorts before, with and after its middle suffix.
    begins, sizes = begins[sizes > 1], sizes[sizes > 1]
    while len(begins):
        tie, place = spread(sizes)
        slots = begins[tie] + place
        mine, middle = found[slots], found[begins + sizes // 2][tie]
        ahead = TOGETHER[mine % 7, middle % 7]
        side = np.sign(rank(mine + ahead) - rank(middle + ahead))
        order = np.argsort(3 * tie + side, kind="stable")
        found[slots], side = mine[order], side[order]
        cuts = np.flatnonzero(np.append(True, (side[1:] != side[:-1]) | (tie[1:] != tie[:-1])))
        sizes = np.diff(cuts, append=len(side))
        still = (sizes > 1) & (side[cuts] != 0)
        begins, sizes = slots[cuts[still]], sizes[still]
    return found


def first_documents(text: np.ndarray, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each suffix, the smallest of the ``docs`` whose suffixes begin with the same ``LENGTH`` bytes."""
    found = sorted_suffixes(text, suffixes)
    eight, new = _eight(text), np.ones(len(found), bool)
    new[1:] = False
    for place in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        new[1:] |= eight[found[1:] + place] != eight[found[:-1] + place]
    doc_at = np.zeros(len(text), np.int64)
    doc_at[suffixes] = docs
    begins = np.flatnonzero(new)
    doc_at[found] = np.repeat(np.minimum.reduceat(doc_at[found], begins), np.diff(begins, append=len(found)))
    return doc_at[suffixes]


def _judge(rows: pa.Table) -> pa.Table:
    """Sort one bucket of suffixes and tell each pack which of its suffixes an earlier document has."""
    places, counts, docs = (np.frombuffer(b"".join(rows.column(c).to_pylist()), kind) for c, kind in (("places", np.uint32), ("counts", np.uint8), ("docs", np.int64)))
    lengths = lambda column: pc.binary_length(rows.column(column)).to_numpy().astype(np.int64)
    row, place = spread(lengths("counts"))
    sent = place < (lengths("docs") // 8)[row]
    text = np.frombuffer(b"".join(map(decompress, rows.column("text").to_pylist(), rows.column("size").to_pylist())), np.uint8)
    sizes = counts[sent].astype(np.int64)
    starts = np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
    # Packs may send equal pieces. Each is sorted once, for the smallest doc_id that has it.
    contents, one, each = np.unique(_content_hashes(text, starts, sizes), return_index=True, return_inverse=True)
    least = np.full(len(one), NO_ID)
    np.minimum.at(least, each, docs)
    text = _gather(text, starts[one], sizes[one] + LENGTH - 1)
    kinds, place = spread(sizes[one])
    firsts = first_documents(text, (np.cumsum(sizes[one] + LENGTH - 1) - sizes[one] - LENGTH + 1)[kinds] + place, least[kinds])
    before = np.cumsum(sizes[one]) - sizes[one]

    verdicts = np.full(len(counts), ~np.uint64(0)) >> (np.uint64(64) - counts.astype(np.uint64))
    if len(sizes):
        piece, place = spread(sizes)
        gone = (firsts[before[each][piece] + place] < docs[piece]).astype(np.uint64) << place.astype(np.uint64)
        verdicts[sent] = np.bitwise_or.reduceat(gone, np.flatnonzero(place == 0))
    found = verdicts > 0
    cuts = np.searchsorted(row[found], np.arange(rows.num_rows + 1))
    return pa.table({"pack": rows.column("pack"), "places": _binaries(places[found], cuts), "verdicts": _binaries(verdicts[found], cuts)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the removed bytes out of each pack's documents."""
    for row, data, offsets in unpack(batches):
        change = np.zeros(len(data) + 1, np.int32)
        places, bits = (np.frombuffer(b"".join(verdict[c] for verdict in row["verdicts"] or []), kind) for c, kind in (("places", np.uint32), ("verdicts", np.uint64)))
        for bit in range(PIECE):
            starts = places[bits >> np.uint64(bit) & np.uint64(1) > 0].astype(np.int64) + bit
            # A suffix is in one piece only, so its place occurs once.
            change[starts] += 1
            change[starts + LENGTH] -= 1
        gone = np.cumsum(change[:-1]) > 0
        begin, end = gone.copy(), gone.copy()
        begin[1:] &= ~gone[:-1]
        end[:-1] &= ~gone[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begin[inner], end[inner - 1] = gone[inner], gone[inner - 1]
        begins, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        doc = np.searchsorted(offsets, begins, "right") - 1
        spans = pa.ListArray.from_arrays(np.searchsorted(begins, offsets).astype(np.int32), pa.StructArray.from_arrays([begins - offsets[doc], ends - offsets[doc]], ["start", "end"]))
        kept = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
        text = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
        yield pa.record_batch({"doc_id": pa.array(row["doc_id"], pa.int64()), "text": text, "n_bytes": np.diff(offsets), "removed": spans})


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (doc_id, an integer, and text) what documents with smaller doc_ids have.

    Every string of ``LENGTH`` UTF-8 bytes that also occurs in a document with a smaller doc_id goes,
    judged on the texts as given. Strings don't reach across documents.

    Returns doc_id, text (the remaining bytes, which may begin or end inside a character), n_bytes of
    the whole text and the ``removed`` runs (start, end) in bytes. Null texts are empty. Rows that share
    a doc_id don't remove each other's text; a missing doc_id counts as the largest. An empty table
    gives an empty result, and other columns are left out.
    """
    kind = dict(docs.dtypes)["doc_id"]
    packs = saved_packs(docs.select(F.col("doc_id").cast("long"), "text"), PACK_BYTES)
    size = packs.agg(F.sum("n_bytes")).first()[0] or 0
    cores = packs.sparkSession.sparkContext.defaultParallelism
    buckets, hash_buckets = (max(4 * cores, size // each) for each in (BUCKET_BYTES, HASH_BUCKET_BYTES))

    hashes = packs.mapInArrow(lambda batches: _list_hashes(batches, hash_buckets), "pack long, bucket long, hashes binary, counts binary")
    lists = hashes.groupBy("bucket").applyInArrow(_shared_hashes, "pack long, bucket long, shared binary, widespread binary").where(
        "length(shared) + length(widespread) > 0").groupBy("pack").agg(F.collect_list(F.struct("bucket", "shared", "widespread")).alias("lists"))
    sent = packs.join(lists, "pack", "left").mapInArrow(
        lambda batches: _send(batches, hash_buckets, buckets), "pack long, bucket long, places binary, counts binary, docs binary, size long, text binary")
    verdicts = sent.groupBy("bucket").applyInArrow(_judge, "pack long, places binary, verdicts binary").where("length(places) > 0").groupBy("pack").agg(
        F.collect_list(F.struct("places", "verdicts")).alias("verdicts"))
    return packs.join(verdicts, "pack", "left").mapInArrow(
        _cut, "doc_id long, text binary, n_bytes long, removed array<struct<start: long, end: long>>").withColumn("doc_id", F.col("doc_id").cast(kind))
