"""The periods in which each store reports to each feed, kept up to date as rows arrive.

A batch's sale dates are joined into periods and appended. The current periods are those of all batches,
joined again where they touch, so a late row extends, joins or adds periods whenever it arrives. No state
expires, as it would with session windows, which drop what is later than their watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfmart.streaming.common import BATCH_SCHEMA, MERGE_EVERY, append_batch, create_output, merged_rows

STORE_KEYS = ("src_nm", "sold_to_nbr")
#: Days between two sale dates of one period at most; a store silent for longer isn't active.
LONGEST_BREAK = 14

PERIODS_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in STORE_KEYS]
    + [T.StructField("first_dt", T.DateType()), T.StructField("last_dt", T.DateType()), T.StructField("row_count", T.LongType())]
    + BATCH_SCHEMA.fields)


def join_periods(periods: DataFrame) -> DataFrame:
    """Join each store's periods that overlap or lie at most ``LONGEST_BREAK`` days apart.

    A store has one period for each of its sale dates at most, so its history is short.
    """
    store = Window.partitionBy(*STORE_KEYS).orderBy("first_dt", "last_dt")
    reached = F.max("last_dt").over(store.rowsBetween(Window.unboundedPreceding, -1))
    starts = periods.withColumn("starts", F.coalesce(F.date_diff("first_dt", reached) > LONGEST_BREAK, F.lit(True)))
    numbered = starts.withColumn("period", F.count_if("starts").over(store.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*STORE_KEYS, "period").agg(
        F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"), F.sum("row_count").alias("row_count")).drop("period")


def batch_periods(batch: DataFrame) -> DataFrame:
    """The periods of one micro-batch; rows without a store count towards their feed's latest date."""
    days = batch.groupBy(F.lower("src_nm").alias("src_nm"), "sold_to_nbr", F.col("fisc_dt").alias("first_dt")).agg(F.count("*").alias("row_count"))
    return join_periods(days.select(*STORE_KEYS, "first_dt", F.col("first_dt").alias("last_dt"), "row_count"))


def start_store_activity(feed: DataFrame, output: str, checkpoint: str, available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the stream that appends each batch's periods to ``output``."""
    create_output(feed.sparkSession, output, PERIODS_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch_periods(batch), batch_id, output, STORE_KEYS, join_periods, merge_every)

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def store_activity(spark: SparkSession, output: str) -> DataFrame:
    """Every store's periods so far, and whether the last one reaches its feed's latest dates."""
    periods = merged_rows(spark, output, PERIODS_SCHEMA, STORE_KEYS, join_periods)
    latest = periods.groupBy("src_nm").agg(F.max("last_dt").alias("latest"))
    return periods.where("sold_to_nbr is not null").join(latest, "src_nm").select(
        *STORE_KEYS, "first_dt", "last_dt", "row_count", (F.date_diff("latest", "last_dt") <= LONGEST_BREAK).alias("active"))


def catch_up_store_activity(feed: DataFrame, output: str, checkpoint: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Process what ``feed`` has and this checkpoint hasn't seen, then return the current periods."""
    start_store_activity(feed, output, checkpoint, merge_every=merge_every).awaitTermination()
    return store_activity(feed.sparkSession, output)
