"""Fill-in-the-middle training texts: documents cut into three parts, with the middle moved to the end.

A text is a row of units (lines, unless told otherwise). Two cuts fall between units, drawn from a
hash of doc_id, so a rerun or a lost task gives the same output. A model that reads prefix and suffix
first learns to write what lies between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its line feed, or the last line without one. Together the units of a text are the text.
LINE = r"[^\n]*\n|[^\n]+"
BATCH_CHARS = 4_000_000


class Marks(NamedTuple):
    """The tokens that begin each part. A text that holds one of them stays plain."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers from 0 to 2^32 - 1, fixed by the seed and the document (a null id is empty)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4)]


def rearrange(text: str, numbers: list[int], units: regex.Pattern, marks: Marks, percent: int, suffix_first: int) -> tuple[str, int, str, int | None, int | None]:
    """A text's new form: (output, units, form, prefix length, middle length), lengths in characters."""
    ends = units.fullmatch(text).ends(1)
    first, second, third, fourth = numbers
    n = len(ends)
    if not text or any(mark in text for mark in marks) or third % 100 >= percent:
        return text, n, "plain", None, None
    low, high = (0 if cut == 0 else ends[cut - 1] for cut in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if fourth % 100 < suffix_first:
        return f"{marks.suffix}{suffix}{marks.prefix}{prefix}{marks.middle}{middle}", n, "spm", low, high - low
    return f"{marks.prefix}{prefix}{marks.suffix}{suffix}{marks.middle}{middle}", n, "psm", low, high - low


def infilling_texts(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, unit: str = LINE, marks: Marks = Marks()) -> DataFrame:
    """Rearrange ``percent`` % of the texts of ``docs`` (doc_id, text); the others stay plain.

    Of those rearranged, ``suffix_first`` % begin with the suffix (form ``spm``), the others with the
    prefix (``psm``). One match of ``(unit)*`` over the whole text keeps the end of every repetition,
    which gives the number of units and both cuts. ``unit`` must match every text completely when
    repeated.

    Returns doc_id, text (the new one), n (units), form, prefix_chars and middle_chars (null in plain
    texts). Null and empty texts become plain empty ones. Repeated rows each give the same output;
    an empty table gives none. Other columns of ``docs`` are left out.
    """
    kind = dict(docs.dtypes)["doc_id"]
    columns = {"text": pa.string(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = regex.compile(f"({unit})*+")
        for batch in batches:
            ids, done, size, rows = batch.column("doc_id"), 0, 0, []
            for place, doc_id in enumerate(ids.to_pylist(), 1):
                rows.append(rearrange(batch.column("text")[place - 1].as_py() or "", draws(doc_id, seed), units, marks, percent, suffix_first))
                size += len(rows[-1][0])
                # Very long texts leave in batches of their own.
                if size > BATCH_CHARS or place == len(ids):
                    yield pa.record_batch([ids.slice(done, len(rows)), *map(pa.array, zip(*rows), columns.values())], ["doc_id", *columns])
                    done, size, rows = place, 0, []

    return docs.select("doc_id", "text").mapInArrow(texts, f"doc_id {kind}, text string, n long, form string, prefix_chars long, middle_chars long")


def restored_text(text: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The document's own text again, from its rearranged text and form alone."""
    part = lambda begin, end: F.split_part(F.split_part(text, F.lit(begin), F.lit(2)), F.lit(end), F.lit(1))
    middle = F.split_part(text, F.lit(marks.middle), F.lit(2))
    return (F.when(form == "psm", F.concat(part(marks.prefix, marks.suffix), middle, part(marks.suffix, marks.middle)))
            .when(form == "spm", F.concat(part(marks.prefix, marks.middle), middle, part(marks.suffix, marks.prefix)))
            .otherwise(text))
