"""Secrets in texts: known patterns, and strings that look random.

Long strings that no pattern names are tested for randomness. Each test asks how likely ordinary
writing of the same length and alphabet would look as random as the string does. The tests are
combined, and the false-discovery rate is held within each document, where longer strings, about
which the tests know more, may use more of the allowance.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the group whose length counts with the least length.
PATTERNS = (
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = {"assign": 0, "access": 1, "hex": 2, "random": 3}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Encodings from the narrowest, with the number of their characters.
ENCODINGS = (("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16), ("base32", re.compile(r"[A-Z2-7]+=*"), 32),
             ("letters", re.compile(r"[a-z]+|[A-Z]+"), 26), ("base36", re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 36), ("base64", re.compile(r".+"), 64))
#: Ordinary writing: chance that two of its letters are equal, and that the kind of character
#: (capital, small letter, digit, sign) changes from one to the next.
TEXT_COINCIDENCE = 0.066
TEXT_CHANGES = 0.1
FALSE_DISCOVERIES = 0.001


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness_p(string: str) -> float:
    """How likely ordinary writing looks as random as ``string``: small for random strings."""
    body = string.rstrip("=")
    n = len(body)
    size = next(size for _, pattern, size in ENCODINGS if pattern.fullmatch(string))
    counts = Counter(body)
    chi = size / n * sum(c * c for c in counts.values()) - n
    shift = n * (size * TEXT_COINCIDENCE - 1)
    uniform = _upper_tail((size - 1 + shift - chi) / math.sqrt(2 * (size - 1 + 2 * max(shift, 0))))
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in body]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    runs = _upper_tail((changes - 0.5 - TEXT_CHANGES * (n - 1)) / math.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES)))
    values = [ord(c) for c in body]
    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / spread if spread else 1.0
    if abs(serial) * math.sqrt(n) > 4:  # neighbours depend on each other: an ordered or repeating string
        return 1.0
    fisher = -math.log(max(uniform, 1e-300)) - math.log(max(runs, 1e-300))
    return math.exp(-fisher) * (1 + fisher)


def random_spans(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of random-looking strings that don't overlap those ``taken``."""
    taken = sorted(taken)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    tested = []
    for match in CANDIDATE.finditer(text):
        a, b = match.span()
        # Of the spans that start before this one ends, none may reach into it.
        if reach[bisect_left(starts, b)] <= a:
            tested.append((randomness_p(match[0]), a, b))
    mean = sum(b - a for _, a, b in tested) / max(len(tested), 1)
    ranked = sorted((p * mean / (b - a), a, b) for p, a, b in tested)
    last = max((k for k, (p, _, _) in enumerate(ranked, 1) if p <= FALSE_DISCOVERIES * k / len(ranked)), default=0)
    return [(a, b) for _, a, b in ranked[:last]]


def find_spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Pattern spans, and all spans, as (start, end, kind) in code points, by start and kind."""
    order = lambda span: (span[0], KINDS[span[2]])
    known = [(*m.span(), kind) for kind, pattern, group, least in PATTERNS for m in pattern.finditer(text) if len(m[group]) >= least]
    more = [(a, b, "random") for a, b in random_spans(text, [span[:2] for span in known])]
    return sorted(known, key=order), sorted(known + more, key=order)


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every text of ``docs`` (doc_id, text); a null text counts as empty.

    Returns doc_id, the numbers of pattern matches n_assign, n_access and n_hex, ``base_sha256`` (a
    digest of their spans) and ``spans`` (all spans as kind:start:end, by start).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py() or "") for text in batch.column("text")]
            number = lambda kind: pa.array([sum(s[2] == kind for s in known) for known, _ in found], pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_assign": number("assign"), "n_access": number("access"), "n_hex": number("hex"),
                "base_sha256": pa.array([hashlib.sha256(_joined(known).encode()).hexdigest() for known, _ in found], pa.string()),
                "spans": pa.array([_joined(spans) for _, spans in found], pa.string()),
            })

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str) -> str:
    """``text`` with each secret replaced by its kind in brackets; overlapping spans become one."""
    parts, end = [], 0
    for a, b, kind in find_spans(text)[1]:
        if b <= end:
            continue
        if a >= end:
            parts += [text[end:a], f"[{kind}]"]
        end = b
    return "".join(parts) + text[end:]


def redacted_documents(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``text`` replaced. Null texts stay null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn("text", clean("text"))
