"""Contiguous shards of near-equal size, cut from prefix sums over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.storage import saved


def byte_balanced_shards(docs: DataFrame, shards: int = 8, blocks: int | None = None) -> DataFrame:
    """Put all ``docs`` (doc_id, text) into shards 0 to ``shards`` - 1 of near-equal bytes.

    In doc_id order, each document goes to the shard in whose equal share of all bytes its middle
    lies, so a shard's size is off by at most one document. A document's size is its text's UTF-8
    bytes plus 1 (a null text has none). Rows without a doc_id come first; rows that tie follow the
    order in which the table is read. An empty table gives an empty result.

    Only (doc_id, size, checksum) rows are shuffled. Range partitioning makes ``blocks`` of the
    order; the totals of the earlier blocks plus a running sum within the block give each row's
    global offset, so no task ever sees all rows.

    Returns doc_id, size, text_crc32, law (``bytes``), shard, slot (place within the shard, from 0)
    and grown_shard (null: cuts move when shards are added).
    """
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("read_order"))
    ordered = saved(rows.repartitionByRange(blocks, "doc_id", "read_order").withColumn("block", F.spark_partition_id()), "blocks")

    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("block").agg(F.sum("size").alias("block_size"), F.count("*").alias("block_rows"))
    begins = totals.select("block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("block_rows").over(earlier), F.lit(0)).alias("rows_before"),
                           F.sum("block_size").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("block").orderBy("doc_id", "read_order")
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = ordered.join(F.broadcast(begins), "block").select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"))
    placed = saved(placed, "placed")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
