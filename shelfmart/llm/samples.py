"""Bounded samples of labelled texts for classifiers that learn on one machine."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(rows: DataFrame, known: DataFrame, label: str, texts: int, size: int) -> pd.DataFrame:
    """For both values of ``label`` (0 and 1), at most so many ``texts`` and so many bytes together (``size``).

    Takes ``rows`` (doc_id, text) and ``known`` (doc_id and the label), and chooses by a hash of doc_id.
    Texts of more than a quarter of ``size`` are passed over.
    """
    sized = rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).where(F.col("size") <= size // 4).join(known, "doc_id")
    order = [F.xxhash64("doc_id"), "doc_id"]
    some = [sized.where(F.col(label) == value).orderBy(*order).limit(texts) for value in (0, 1)]
    # At most twice ``texts`` rows are left for this window.
    total = F.sum("size").over(Window.partitionBy(label).orderBy(*order))
    sample = some[0].union(some[1]).withColumn("total", total).where(F.col("total") <= size).select("doc_id", label)
    return rows.join(F.broadcast(sample), "doc_id").orderBy("doc_id").toPandas().fillna({"text": ""})
