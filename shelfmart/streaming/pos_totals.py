"""Weekly POS totals kept up to date as feed files arrive.

Each micro-batch is summed per (source, retailer, week, store, GTIN, type) and
the partial sums are appended with the batch id. The current totals are the
sums of all partials. This keeps no streaming state at all, so it scales with
the batch rather than with the history; late rows simply land in a later
batch and add to their week. A batch replayed after a failure may be appended
twice with identical rows, so readers keep one copy: the result is exactly once,
and a restart resumes from the last committed batch. From time to time all
partials so far are merged, so reading doesn't slow down with the number of batches.
The partials of a single batch or merge are the totals and are read as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfmart.schemas import POS_MONEY
from shelfmart.streaming.common import BATCH_SCHEMA, MERGE_EVERY, append_batch, create_output, merged_rows, read_pos_feed, tag_batch

TOTAL_KEYS = ("src_nm", "retlr_nm", "fisc_yr_wk", "sold_to_nbr", "gtin", "gtin_type_cd")

PARTIALS_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in TOTAL_KEYS]
    + [T.StructField("sale_val", POS_MONEY), T.StructField("sale_qty", T.LongType()),
       T.StructField("sale_vol_lb_val", POS_MONEY), T.StructField("row_count", T.LongType())]
    + BATCH_SCHEMA.fields)


def _totals(rows: DataFrame, row_count: Column) -> DataFrame:
    # Sums of sums would widen the decimals further.
    return rows.groupBy(*TOTAL_KEYS).agg(
        F.sum("sale_val").cast(POS_MONEY).alias("sale_val"),
        F.sum("sale_qty").alias("sale_qty"),
        F.sum("sale_vol_lb_val").cast(POS_MONEY).alias("sale_vol_lb_val"),
        row_count.alias("row_count"))


def batch_partials(batch: DataFrame, batch_id: int) -> DataFrame:
    """Partial weekly sums of one micro-batch, tagged with its id.

    Few rows share all keys, so they are shuffled before they are summed.
    """
    return tag_batch(_totals(batch.repartition(*TOTAL_KEYS), F.count(F.lit(1))), batch_id)


def merge_partials(partials: DataFrame) -> DataFrame:
    """The sums of several partial sums."""
    return _totals(partials, F.sum("row_count"))


def start_pos_weekly_totals(feed: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the stream that appends per-batch partial totals to ``output``."""
    create_output(feed.sparkSession, output, PARTIALS_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch_partials(batch, batch_id), batch_id, output, TOTAL_KEYS, merge_partials, merge_every)

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def pos_weekly_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current totals from the partials in ``output``."""
    return merged_rows(spark, output, PARTIALS_SCHEMA, TOTAL_KEYS, merge_partials)


def run_pos_weekly_totals(spark: SparkSession, folder: str, pattern: str, output: str, checkpoint: str,
                          files_per_batch: int | None = None, recursive: bool = False) -> DataFrame:
    """Process every feed file available now, then return the current totals."""
    return catch_up_pos_weekly_totals(read_pos_feed(spark, folder, pattern, files_per_batch, recursive), output, checkpoint)


def catch_up_pos_weekly_totals(feed: DataFrame, output: str, checkpoint: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Process what ``feed`` has and this checkpoint hasn't seen, then return the current totals."""
    start_pos_weekly_totals(feed, output, checkpoint, merge_every=merge_every).awaitTermination()
    return pos_weekly_totals(feed.sparkSession, output)
