"""SentencePiece encoding and decoding of whole text columns with a batched numpy Viterbi.

Every distinct word of a batch is segmented once, and words of equal length advance together: from
each place that a path has reached, hashes of the following substrings probe the sorted hashes of
all pieces and their beginnings. The best path into each place keeps a backpointer.

The vocabulary is one of byte-pair merges, so a path may only join two pieces between which no merge
would have happened earlier. One path into each place satisfies that, and it is the segmentation
that merging gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmart.llm.words import mix, slices

SPACE = "▁"
#: A word with the spaces before it, or line feeds; pieces never reach beyond them.
WORD = re.compile(f"\n+|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
#: Distinct words that a worker remembers between batches.
REMEMBERED = 500_000
SLICE_BYTES = 4_000_000
_NONE = -1


class Vocabulary(NamedTuple):
    """Pieces by id, their merges, and the sorted hashes of all their beginnings."""

    data: np.ndarray
    data_ends: np.ndarray
    byte_ids: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    keys: np.ndarray
    key_ids: np.ndarray
    key_starts: np.ndarray
    key_steps: int
    pairs: np.ndarray
    pair_ranks: np.ndarray
    tested: np.ndarray


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of each row's code points, extended one by one from the left."""
    state = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        state = _extend(state, column)
    return state


def _extend(state: np.ndarray, codes: np.ndarray) -> np.ndarray:
    state = ((state + np.uint64(1)) ^ codes) * np.uint64(0x9E3779B97F4A7C15)
    return state ^ (state >> np.uint64(29))


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """Read a model file; each worker process does so once."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = {names[i]: i for i in plain}
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    data = [names[i].replace(SPACE, " ").encode() if ids.get(names[i]) == i else b"" for i in range(size)]
    for b, i in enumerate(byte_ids):
        data[i] = bytes([b])
    rank, left, right = np.zeros(size, np.int64), np.full(size, _NONE), np.full(size, _NONE)
    merged: dict[tuple[int, int], int] = {}
    longer = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: (-model.get_score(i), i))
    for place, i in enumerate(longer, 1):
        rank[i] = place
    for i in longer:
        name = names[i]
        splits = [(ids[name[:k]], ids[name[k:]]) for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids]
        merged.update((pair, int(rank[i])) for pair in splits)
        for a, b in splits:
            if rank[a] < rank[i] and rank[b] < rank[i] and _joined(merged, rank, left, right, a, b, int(rank[i])):
                left[i], right[i] = a, b
                break
    begins = {name[:k]: _NONE for name in ids for k in range(1, len(name))} | ids
    by_length: dict[int, list[str]] = {}
    for name in begins:
        by_length.setdefault(len(name), []).append(name)
    keys = np.concatenate([_hashes(_codes(names_)) for names_ in by_length.values()])
    key_ids = np.array([begins[name] for names_ in by_length.values() for name in names_])
    order = np.argsort(keys)
    pairs = np.array([a * size + b for a, b in merged], np.int64)
    pair_order = np.argsort(pairs)
    keys = keys[order]
    starts = np.searchsorted(keys, np.arange(1 << 22, dtype=np.uint64) << np.uint64(42)).astype(np.int32)
    steps = int(np.bincount(keys >> np.uint64(42)).max())
    return Vocabulary(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), byte_ids, rank, left, right, np.append(keys, ~np.uint64(0)), np.append(key_ids[order], _NONE), starts, steps,
                      pairs[pair_order], np.array(list(merged.values()))[pair_order], np.zeros(1 << 22, np.int64))


def _probe(vocabulary: Vocabulary, state: np.ndarray) -> np.ndarray:
    """Places of the hashes among the sorted keys, from where keys with the same first 22 bits begin."""
    at = vocabulary.key_starts[state >> np.uint64(42)]
    for _ in range(vocabulary.key_steps - 1):
        at = at + (vocabulary.keys[at] < state)
    return at


def _fits(vocabulary: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``_apart``, with a table of the pairs tested before. A slot holds twice the pair's number plus its result."""
    pair = (a + 1) * len(vocabulary.rank) + b + 1
    slot = (mix(pair.astype(np.uint64)) >> np.uint64(42)).view(np.int64)
    held = vocabulary.tested[slot]
    new = np.flatnonzero(held >> 1 != pair)
    if len(new):
        _, first, same = np.unique(pair[new], return_index=True, return_inverse=True)
        held[new] = pair[new] * 2 + _apart(vocabulary, a[new[first]], b[new[first]])[same]
        vocabulary.tested[slot[new]] = held[new]
    return held & 1 == 1


def _joined(merged: dict, rank: np.ndarray, left: np.ndarray, right: np.ndarray, a: int, b: int, limit: int) -> bool:
    """Whether merging leaves ``a`` and ``b`` apart until merge ``limit``: undo their merges, latest first."""
    while True:
        if merged.get((a, b), limit) < limit:
            return False
        if rank[a] == rank[b] == 0:
            return True
        if rank[a] > rank[b]:
            limit, a = int(rank[a]), int(right[a])
        else:
            limit, b = int(rank[b]) + 1, int(left[b])


def _apart(vocabulary: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``_joined`` for many pairs at once, with no limit at first. Id -1 (a text's start or an unknown character) joins nothing."""
    result = np.ones(len(a), bool)
    rows = np.flatnonzero((a >= 0) & (b >= 0))
    a, b, limit = a[rows], b[rows], np.full(len(rows), np.iinfo(np.int64).max)
    while len(rows):
        pair = a * len(vocabulary.rank) + b
        at = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        merges = (vocabulary.pairs[at] == pair) & (vocabulary.pair_ranks[at] < limit)
        result[rows[merges]] = False
        ra, rb = vocabulary.rank[a], vocabulary.rank[b]
        first = ra > rb
        limit = np.where(first, ra, rb + 1)
        a, b = np.where(first, vocabulary.right[a], a), np.where(first, b, vocabulary.left[b])
        on = ~merges & ((ra > 0) | (rb > 0)) & (a >= 0) & (b >= 0)
        rows, a, b, limit = rows[on], a[on], b[on], limit[on]
    return result


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def segment(vocabulary: Vocabulary, words: list[str]) -> list[np.ndarray]:
    """Piece ids of words that all have the same length."""
    codes = np.ascontiguousarray(_codes(words).T, np.uint64)  # by place, then by word
    length, count = codes.shape
    last = np.full((length + 1, count), _NONE)
    back = np.full((length + 1, count), _NONE)
    back[0] = 0
    for start in range(length):
        rows = np.flatnonzero(back[start] >= 0)
        state = np.zeros(len(rows), np.uint64)
        for end in range(start + 1, length + 1):
            state = _extend(state, codes[end - 1][rows])
            at = _probe(vocabulary, state)
            known = vocabulary.keys[at] == state
            if end == start + 1:  # an unknown character is spelled in bytes
                lost = rows[~known]
                back[end][lost], last[end][lost] = start, _NONE
            rows, state, piece = rows[known], state[known], vocabulary.key_ids[at[known]]
            if not len(rows):
                break
            whole = np.flatnonzero(piece >= 0)
            fits = whole[_fits(vocabulary, last[start][rows[whole]], piece[whole])]
            back[end][rows[fits]], last[end][rows[fits]] = start, piece[fits]
    pieces, place, row = [], np.full(count, length), np.arange(count)
    while len(row):
        pieces.append((row, last[place, row], place))
        place = back[place, row]
        row, place = row[place > 0], place[place > 0]
    rows, ids, ends = (np.concatenate(x) for x in zip(*pieces))
    order = np.lexsort((ends, rows))
    rows, ids, ends = rows[order], ids[order], ends[order]
    cuts = np.searchsorted(rows, np.arange(count + 1)).tolist()
    found = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
    for i in np.unique(rows[ids < 0]).tolist():
        spelled = [vocabulary.byte_ids[list(words[i][end - 1].encode("utf-8", "surrogatepass"))] if piece < 0 else [piece]
                   for piece, end in zip(found[i].tolist(), ends[cuts[i]:cuts[i + 1]].tolist())]
        found[i] = np.concatenate(spelled)
    return found


def _gather(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` between ``ends`` that ``chosen`` names, in a row, and where each ends in it."""
    sizes = ends[chosen + 1] - ends[chosen]
    after = np.cumsum(sizes)
    return values[np.repeat(ends[chosen] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)], np.append(0, after)


class Encoder:
    """Encodes texts, remembering the words that it has segmented."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.pieces, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: set[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        pieces, sizes = [self.pieces], []
        for group in by_length.values():
            found = segment(self.vocabulary, group)
            self.numbers.update(zip(group, range(len(self.numbers), len(self.numbers) + len(group))))
            pieces += found
            sizes += map(len, found)
        self.pieces = np.concatenate(pieces, dtype=np.int32, casting="same_kind")
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (with the total at the end). An empty text has none."""
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.numbers) > REMEMBERED:
            self._forget()
        new = set().union(*split) - self.numbers.keys()
        if new:
            self._learn(new)
        counts = np.cumsum([0, *map(len, split)])
        number = self.numbers
        chosen = np.fromiter((number[word] for words in split for word in words), np.int64, counts[-1])
        ids, ends = _gather(self.pieces, self.ends, chosen)
        return ids, ends[counts]


def decode(vocabulary: Vocabulary, ids: np.ndarray, begins: np.ndarray) -> list[str]:
    """The texts of ``ids``, without the space that encoding puts before each."""
    data, ends = _gather(vocabulary.data, vocabulary.data_ends, ids)
    raw, cuts = data.tobytes(), ends[begins].tolist()
    return [raw[a + 1:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode it again.

    Returns doc_id, ``n_pieces``, ``piece_ids`` and ``round_trip`` (whether decoding gives the text
    back). ``model_file`` is a byte-pair SentencePiece model with byte fallback, readable by every
    executor. Null texts count as empty and have no pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(load(model_file))
        for batch in batches:
            for part in slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(part.first, len(part.offsets) - 1)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids, begins = encoder.encode(texts)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_pieces": pa.array(np.diff(begins), pa.int64()),
                    "piece_ids": pa.ListArray.from_arrays(begins.astype(np.int32), ids),
                    "round_trip": pa.array([a == b for a, b in zip(decode(encoder.vocabulary, ids, begins), texts)], pa.bool_()),
                })

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_pieces long, piece_ids array<int>, round_trip boolean")
