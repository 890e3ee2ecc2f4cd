"""The prefix trie of all conversations: which openings they share, and what storing those once saves.

Every turn becomes a 64-bit id of its role and text, and every conversation a row of ids. Rows are
range-partitioned in their order, so conversations with the same opening lie side by side. A task sorts
its rows as a padded matrix; where a row differs from the one above, new nodes start, and each node is a
run of rows. Only nodes at the border of a task's range can go on in the next one. Those few are summed up
over all tasks afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.storage import saved
from shelfmart.llm.words import mix, prefix_hash

#: Fills a row after its last turn. No turn has this id, and all ids sort after it.
PADDING = np.iinfo(np.int64).min
#: Turns that one task sorts, unless a single conversation has more.
TASK_TURNS = 1_000_000
NODES = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
         "saved_tokens": pa.int64(), "ends_sha256": pa.string()}
#: What border nodes need besides: their own and their parent's key, words in the last turn, and the conversations that end there.
PARTS = NODES | {"key": pa.int64(), "parent_key": pa.int64(), "words": pa.int64(), "ends_from": pa.int64(), "ends": pa.string()}
DDL = {pa.int64(): "long", pa.string(): "string"}


def _schema(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {DDL[kind]}" for name, kind in columns.items())


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: conv_id, the ids of its turns in order, and their numbers of words."""
    text = F.coalesce("text", F.lit(""))
    turn_id = F.greatest(F.xxhash64(F.coalesce("role", F.lit("")), text), F.lit(int(PADDING) + 1))
    said = turns.select("conv_id", F.struct("turn", turn_id.alias("id"), F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("words")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id", F.lit(None).alias("said")))
    # Nulls aren't collected, so a conversation without turns gets empty lists.
    listed = said.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return listed.select("conv_id", F.col("said.id").alias("ids"), F.col("said.words").alias("words"))


def _blocks(longest: int) -> list[tuple[int, int]]:
    """Column ranges (first, end) of growing width, so padding at most about doubles the cells of long rows."""
    cuts = [0, 8]
    while cuts[-1] < longest:
        cuts.append(2 * cuts[-1])
    return list(zip(cuts, cuts[1:]))


def _padded(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray, first: int, end: int) -> np.ndarray:
    """Columns ``first`` to ``end`` of the matrix whose rows are the given stretches of ``ids``."""
    cells = np.arange(first, min(end, int(lengths.max()))) + np.zeros((len(begins), 1), np.int64)
    filled = cells < lengths[:, None]
    return np.where(filled, ids[np.where(filled, cells + begins[:, None], 0)], PADDING)


def _levels(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 0, the sorted rows that reach it, and which of them start a node."""
    rows, changed = np.arange(len(begins)), np.arange(len(begins)) == 0
    yield rows, np.flatnonzero(changed)
    for first, end in _blocks(int(lengths.max())):
        reach = np.flatnonzero(lengths[rows] > first)
        if not len(reach):
            return
        # A row differs from the last one that reaches this block if any row in between changed.
        above = np.diff(np.cumsum(changed)[reach], prepend=0) > 0
        rows = rows[reach]
        cells = _padded(ids, begins[rows], lengths[rows], first, end)
        change = np.ones((len(rows), cells.shape[1] + 1), bool)
        change[:, 0], change[1:, 1:] = above, cells[1:] != cells[:-1]
        np.logical_or.accumulate(change, axis=1, out=change)
        for column in range(1, change.shape[1]):
            deep = np.flatnonzero(lengths[rows] >= first + column)
            yield rows[deep], np.flatnonzero(change[deep, column])
        changed = change[:, -1]


def _sorted_order(conv_ids: np.ndarray, ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows in the order of their ids, and of conv_id where those are equal."""
    order = np.argsort(conv_ids)
    for first, end in reversed(_blocks(int(lengths.max()))):
        deep = lengths[order] > first
        if deep.any():
            rows = order[deep]
            cells = _padded(ids, begins[rows], lengths[rows], first, end)
            order = np.concatenate([order[~deep], rows[np.lexsort(cells.T[::-1])]])
    return order


def shard_nodes(conv_ids: np.ndarray, ids: np.ndarray, words: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """The nodes of one range of conversations, in the columns of ``PARTS``.

    Nodes with a ``key`` hold the range's first or last conversation. They count only what lies
    strictly inside this range, and leave their own share to ``_join_borders``.
    """
    order = _sorted_order(conv_ids, ids, offsets[:-1], np.diff(offsets))
    conv_ids, begins, lengths = conv_ids[order], offsets[:-1][order], np.diff(offsets)[order]
    names, last = list(map(str, conv_ids.tolist())), len(order) - 1
    paths = [mix(prefix_hash(ids[begins[row]:begins[row] + lengths[row]].view(np.uint64))).view(np.int64) for row in (0, last)]
    levels = [(rows, starts, np.minimum.reduceat(conv_ids[rows], starts)) for rows, starts in _levels(ids, begins, lengths)]

    def keys(depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes of a depth are at the border, and their keys."""
        rows, starts, _ = levels[depth]
        border, key = np.zeros(len(starts), bool), np.zeros(len(starts), np.int64)
        for node, row, path in ((0, 0, paths[0]), (-1, last, paths[1])):
            if rows[node] == row:
                border[node], key[node] = True, path[depth]
        return border, key

    # What the nodes below have added so far, kept at the row where each begins.
    tokens, leaves, children = np.zeros((3, len(order)), np.int64)
    tables = []
    for depth in range(len(levels) - 1, -1, -1):
        rows, starts, smallest = levels[depth]
        border, key = keys(depth)
        top, n_convs = rows[starts], np.diff(starts, append=len(rows))
        n_words = words[begins[top] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64)
        n_children = np.add.reduceat(children[rows], starts)
        tokens[top] += np.where(border, 0, (n_convs - 1) * n_words)
        leaves[top] += ~border & (n_children == 0)
        children[rows] = 0
        children[top] = ~border
        ended = np.add.reduceat((lengths[rows] == depth).astype(np.int64), starts)
        ends = [",".join(names[row:row + n]) for row, n in zip(top.tolist(), ended.tolist())]
        rows_above, starts_above, smallest_above = levels[max(depth - 1, 0)]
        parent = np.searchsorted(rows_above[starts_above], top, "right") - 1
        under_border, parent_key = (x[parent] for x in keys(max(depth - 1, 0)))
        tables.append(pa.table({
            "conv_id": smallest, "depth": np.full(len(starts), depth), "parent_conv_id": pa.array(smallest_above[parent], mask=under_border),
            "n_convs": n_convs, "n_children": n_children, "n_leaves": np.add.reduceat(leaves[rows], starts), "saved_tokens": np.add.reduceat(tokens[rows], starts),
            "ends_sha256": pa.array([None if b else hashlib.sha256(e.encode()).hexdigest() for e, b in zip(ends, border)], pa.string()),
            "key": pa.array(key, mask=~border), "parent_key": pa.array(parent_key, mask=~under_border), "words": n_words,
            "ends_from": conv_ids[top], "ends": pa.array([e if b and e else None for e, b in zip(ends, border)], pa.string())}))
        # Border nodes are added to their parents later, with all that lies below them.
        passed_on = rows[np.repeat(border, n_convs)]
        tokens[passed_on] = leaves[passed_on] = 0
    return pa.concat_tables(tables).cast(pa.schema(PARTS))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids, words = (rows.column(c).chunk(0) for c in ("ids", "words"))
        offsets = ids.offsets.to_numpy().astype(np.int64)
        nodes = shard_nodes(rows.column("conv_id").to_numpy(), np.append(ids.values.to_numpy(), PADDING), np.append(words.values.to_numpy(), 0), offsets)
        yield from nodes.to_batches(100_000)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum for each node from its sorted pieces, read one after the other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for depth, key, ends in zip(*(batch.column(c).to_pylist() for c in ("depth", "key", "ends"))):
            if node == (depth, key):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, key), hashlib.sha256()
            digest.update(ends.encode())
        if done:
            yield pa.record_batch(list(map(pa.array, zip(*done))), ["depth", "key", "ends_sha256"])
    if node:
        yield pa.record_batch([[node[0]], [node[1]], [digest.hexdigest()]], ["depth", "key", "ends_sha256"])


def _join_borders(nodes: pa.Table) -> pa.Table:
    """Add up the border nodes' subtrees, from the deepest nodes to the root, and name their parents."""
    nodes = nodes.sort_by([("depth", "ascending"), ("key", "ascending")])
    get = {c: nodes.column(c).fill_null(0).to_numpy().copy() for c in ("depth", "key", "parent_key", "conv_id", "n_convs", "words", "n_children", "n_leaves", "saved_tokens")}
    cuts = np.searchsorted(get["depth"], np.arange(get["depth"][-1] + 2))
    parent = np.zeros(len(nodes), np.int64)
    get["saved_tokens"] += (get["n_convs"] - 1) * get["words"]
    for depth in range(len(cuts) - 2, -1, -1):
        level = slice(cuts[depth], cuts[depth + 1])
        get["n_leaves"][level] += get["n_children"][level] == 0
        if depth:
            parent[level] = above = cuts[depth - 1] + np.searchsorted(get["key"][cuts[depth - 1]:cuts[depth]], get["parent_key"][level])
            np.add.at(get["n_children"], above, 1)
            for total in ("n_leaves", "saved_tokens"):
                np.add.at(get[total], above, get[total][level])
    out = {c: get[c] for c in NODES if c in get} | {"parent_conv_id": pa.array(get["conv_id"][parent], mask=get["depth"] == 0), "ends_sha256": nodes.column("ends_sha256"), "key": get["key"]}
    return pa.table({c: out[c] for c in [*NODES, "key"]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text); one row for each node.

    A node at depth d is a distinct sequence of first d turns; its members are the conversations that
    start with it. ``conversations`` (conv_id) may add some without turns, which belong to the root only.

    Returns conv_id (the smallest member, which with depth names the node), depth, parent_conv_id,
    n_convs (members), n_children, n_leaves (childless nodes in the subtree), saved_tokens (words of
    the subtree's turns that sharing them needn't repeat) and ends_sha256 (checksum of the sorted,
    comma-joined conv_ids of the members that end here).

    Turns count in the order of ``turn``, nulls first; those that share a number, by a hash of their
    contents. A null role or text is empty. Rows without a conv_id are left out, repeated rows are
    turns of their own, and an empty table has no nodes. Turns are told apart by 64-bit hashes. The
    ids and word counts of one conversation must fit in a task.
    """
    spark = turns.sparkSession
    paths = saved(conversation_paths(turns, conversations), "paths")
    size = paths.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_TURNS))
    parts = saved(paths.repartitionByRange(shards, "ids", "conv_id").mapInArrow(_shards, _schema(PARTS)), "nodes")

    borders = parts.where("key is not null")
    ends = borders.where("ends is not null").repartition("depth", "key").sortWithinPartitions("depth", "key", "ends_from").select("depth", "key", "ends").mapInArrow(
        _hash_ends, "depth long, key long, ends_sha256 string")
    sums = borders.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"), F.first("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # Two conversations for each task: their paths are all that this one group holds.
    joined = saved(sums.join(ends, ["depth", "key"], "left").fillna(hashlib.sha256().hexdigest(), "ends_sha256").groupBy().applyInArrow(
        _join_borders, _schema(NODES | {"key": pa.int64()})), "borders")

    inner = parts.where("key is null")
    parents = joined.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    under_borders = inner.where("parent_key is not null").join(parents, ["depth", "parent_key"]).withColumn("parent_conv_id", F.col("_parent"))
    return joined.select(*NODES).union(inner.where("parent_key is null").select(*NODES)).union(under_borders.select(*NODES))
