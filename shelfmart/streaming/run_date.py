"""The reporting date tracked as POS feed files arrive.

A streaming aggregation keeps the latest sale date of each main feed; its
state is one row, whatever the volume. Every micro-batch appends a snapshot of
that row tagged with the batch id, and readers take the newest snapshot. Late
rows with old dates never lower a maximum, and a restart resumes from the last
committed batch with the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfmart.rules import DEFAULT_RULES, Rules
from shelfmart.streaming.common import create_output, read_pos_feed


def snapshot_schema(rules: Rules = DEFAULT_RULES) -> T.StructType:
    return T.StructType([T.StructField(f"{f}_max", T.DateType()) for f in rules.main_feeds]
                        + [T.StructField("batch_id", T.LongType())])


def feed_maxima_stream(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Streaming latest sale date per main feed (``<feed>_max``)."""
    return feed.agg(*[
        F.max(F.when(F.col("src_nm").contains(f), F.col("fisc_dt"))).alias(f"{f}_max")
        for f in rules.main_feeds])


def start_run_date(feed: DataFrame, output: str, checkpoint: str, rules: Rules = DEFAULT_RULES,
                   available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends a snapshot of the feed maxima per batch."""
    create_output(feed.sparkSession, output, snapshot_schema(rules))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    writer = (feed_maxima_stream(feed, rules).writeStream.outputMode("complete")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_run_date(spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row from the newest snapshot: each feed's latest date and the reporting date."""
    names = [f"{f}_max" for f in rules.main_feeds]
    latest = spark.read.schema(snapshot_schema(rules)).parquet(output).agg(
        F.max_by(F.struct(*names), F.col("batch_id")).alias("s"))
    cols = [F.col(f"s.{n}") for n in names]
    run_date = F.least(*cols) if len(cols) > 1 else cols[0]
    return latest.select(*[F.col(f"s.{n}").alias(n) for n in names], run_date.alias("run_date"))


def run_run_date(spark: SparkSession, folder: str, pattern: str, output: str, checkpoint: str,
                 rules: Rules = DEFAULT_RULES, files_per_batch: int | None = None,
                 recursive: bool = False) -> DataFrame:
    """Process every feed file available now, then return the current reporting date."""
    return catch_up_run_date(read_pos_feed(spark, folder, pattern, files_per_batch, recursive), output, checkpoint, rules)


def catch_up_run_date(feed: DataFrame, output: str, checkpoint: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Process what ``feed`` has and this checkpoint hasn't seen, then return the current reporting date."""
    start_run_date(feed, output, checkpoint, rules).awaitTermination()
    return current_run_date(feed.sparkSession, output, rules)
