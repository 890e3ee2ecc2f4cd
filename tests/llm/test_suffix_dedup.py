"""Removal of repeated text against a plain dictionary of all strings; all texts are made up."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from shelfmart.llm import suffix_dedup
from shelfmart.llm.packs import pack
from shelfmart.llm.suffix_dedup import LENGTH, first_documents, sorted_suffixes, without_repeats

SCHEMA = "doc_id long, text string, removed string"  # the last clashes with a result's name


def plain(rows):
    """(doc_id, remaining bytes, size, removed runs) of each row, from the first document of every string."""
    order = lambda i: float("inf") if i is None else i
    first = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for start in range(len(data) - LENGTH + 1):
            first[data[start:start + LENGTH]] = min(order(doc_id), first.get(data[start:start + LENGTH], float("inf")))
    out = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - LENGTH + 1):
            if first[data[start:start + LENGTH]] < order(doc_id):
                gone[start + 1:start + LENGTH + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        out.append((doc_id, bytes(b for b, g in zip(data, gone[1:]) if not g), len(data), list(zip(edges[::2], edges[1::2]))))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, bytes(r.text), r.n_bytes, [tuple(s) for s in r.removed]) for r in df.collect()), key=str)


def documents(seed, count):
    pick = random.Random(seed)
    new = lambda n: "".join(pick.choices("abcdé ", k=n))
    passages, rows = [new(n) for n in (49, 50, 51, 70, 300)] + ["-" * 200, "ab" * 60], []
    for i in range(count):
        parts = [pick.choice([new(pick.randrange(80)), pick.choice(passages)]) for _ in range(pick.randrange(8))]
        rows.append((pick.randrange(10 ** 9), "".join(parts), "clash"))
    # Copies, near copies, a repeated doc_id, and documents without one.
    return rows + [(i * 5, passages[4] + new(1) + passages[3], "") for i in range(20)] + [(3, rows[0][1], ""), (3, rows[0][1], ""), (None, rows[0][1], ""), (None, "new " * 40, ""), (None, None, ""), (4, "", "")]


@pytest.mark.parametrize("partitions", [1, 7])
def test_removed_text_equals_the_plain_version(spark, partitions):
    rows = documents(partitions, 150)
    assert found(without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(partitions))) == plain(rows)


def test_widespread_hashes_and_small_packs(monkeypatch):
    # All steps without Spark, on packs so small that many hashes are widespread.
    monkeypatch.setattr(suffix_dedup, "WIDESPREAD", 2)
    rows = documents(5, 120)
    packs = pa.Table.from_batches(pack([pa.record_batch({"doc_id": pa.array([r[0] for r in rows], pa.int64()), "text": [r[1] for r in rows]})], 2_000))
    assert len(packs) > 5
    grouped = lambda table, key: [table.filter(pa.compute.equal(table[key], value)) for value in pa.compute.unique(table[key])]
    listed = lambda table, name: packs.append_column(name, pa.array([[r for r in table.to_pylist() if r["pack"] == pack] for pack in packs["pack"].to_pylist()]))
    hashes = pa.Table.from_batches(suffix_dedup._list_hashes(packs.to_batches(), 3))
    lists = pa.concat_tables(map(suffix_dedup._shared_hashes, grouped(hashes, "bucket")))
    assert any(row["widespread"] for row in lists.to_pylist())
    sent = pa.Table.from_batches(suffix_dedup._send(listed(lists, "lists").to_batches(), 3, 4))
    verdicts = pa.concat_tables(map(suffix_dedup._judge, grouped(sent, "bucket")))
    cut = pa.Table.from_batches(suffix_dedup._cut(listed(verdicts, "verdicts").to_batches()))
    assert sorted(((r["doc_id"], r["text"], r["n_bytes"], [(s["start"], s["end"]) for s in r["removed"]]) for r in cut.to_pylist()), key=str) == plain(rows)


def test_a_hash_with_very_many_pieces_in_few_packs_is_widespread(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "WIDESPREAD", 20)
    lists = pa.table({"pack": [1, 2], "bucket": [0, 0], "hashes": [np.array(h, np.uint32).tobytes() for h in ([5, 7, 8], [5, 9])], "counts": [np.array(n, np.uint16).tobytes() for n in ([15, 3, 40], [6, 1])]})
    found = suffix_dedup._shared_hashes(lists).to_pylist()
    assert [[np.frombuffer(row[c], np.uint32).tolist() for c in ("shared", "widespread")] for row in found] == [[[5], [5, 8]], [[5], [5]]]


def test_many_buckets_cost_a_pack_little():
    text = "made up " * 2_000
    packs = pa.Table.from_batches(pack([pa.record_batch({"doc_id": pa.array([1], pa.int64()), "text": [text]})], 20_000))
    verdict = lambda place: {"places": np.uint32(place).tobytes(), "verdicts": np.uint64(1).tobytes()}
    packs = packs.append_column("verdicts", pa.array([[verdict(place) for place in range(10_000)]]))
    start = time.process_time()
    row, = pa.Table.from_batches(suffix_dedup._cut(packs.to_batches())).to_pylist()
    assert time.process_time() - start < 1
    assert row["removed"] == [{"start": 0, "end": 9_999 + LENGTH}]


def test_suffixes_with_long_ties_are_sorted():
    pick = np.random.default_rng(1)
    text = np.concatenate([pick.integers(97, 99, 3_000), np.full(2_000, 97), np.tile(pick.integers(97, 123, 75), 30)]).astype(np.uint8)
    suffixes = pick.permutation(len(text) - LENGTH + 1)
    strings = [text[s:s + LENGTH].tobytes() for s in sorted_suffixes(text, suffixes)]
    assert strings == sorted(strings)
    docs = pick.integers(0, 1_000, len(suffixes))
    least = {}
    for suffix, doc in zip(suffixes, docs):
        least[text[suffix:suffix + LENGTH].tobytes()] = min(doc, least.get(text[suffix:suffix + LENGTH].tobytes(), 1_000))
    assert first_documents(text, suffixes, docs).tolist() == [least[text[s:s + LENGTH].tobytes()] for s in suffixes]


def test_an_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
