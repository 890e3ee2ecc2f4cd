"""Shared pieces of the streaming jobs: the POS feed source and run folders."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.schemas import POS_SALES_FEED

#: Batches after which partial results are merged, so readers need only the latest merge and what follows it.
MERGE_EVERY = 20
Merge = Callable[[DataFrame], DataFrame]
#: What marks the partial rows of a batch.
BATCH_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("merged", T.BooleanType()), T.StructField("attempt", T.StringType())])


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; streaming jobs keep their state there")
    return root.rstrip("/")


def job_run_folder(spark: SparkSession, job: str, source: str, run: str = "current") -> str:
    """The folder of a job's named run over ``source``: the same on every call, so a stopped run goes on."""
    return f"{checkpoint_root(spark)}/shelfmart/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}/{run}"


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a table with their change times and lengths; no content is read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return listing.select("path", "modificationTime", "length")


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(hadoop_path)


def resumable_run(spark: SparkSession, job: str, source: str, run: str = "current") -> str:
    """The folder in which a job's run over the table ``source`` goes on.

    A stream reads each file once, so a run can only go on while the files it has read are as they
    were. If one has changed or gone, the table was replaced, and a new run starts beside the old one.
    """
    files, number = table_files(spark, source), 0
    folder = lambda: f"{job_run_folder(spark, job, source, run)}/{number}"
    while _exists(spark, f"{folder()}/files") and spark.read.schema(files.schema).parquet(f"{folder()}/files").join(files, files.columns, "left_anti").take(1):
        number += 1
    files.write.mode("append").parquet(f"{folder()}/files")
    return folder()


def tag_batch(rows: DataFrame, batch_id: int, merged: bool = False) -> DataFrame:
    """Partial rows marked with their batch, or with the last one of those they merge, and with this attempt to write them."""
    return rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "merged": F.lit(merged), "attempt": F.lit(uuid.uuid4().hex)})


def append_batch(rows: DataFrame, batch_id: int, output: str, keys: Sequence[str], merge: Merge, merge_every: int = MERGE_EVERY) -> None:
    """Append one micro-batch's partial rows to ``output``, and from time to time all batches so far as one."""
    rows = tag_batch(rows, batch_id)
    rows.write.mode("append").parquet(output)
    if (batch_id + 1) % merge_every == 0:
        tag_batch(merged_rows(rows.sparkSession, output, rows.schema, keys, merge), batch_id, merged=True).write.mode("append").parquet(output)


def merged_rows(spark: SparkSession, output: str, schema: T.StructType, keys: Sequence[str], merge: Merge) -> DataFrame:
    """The current state: the latest merged batch and those after it, merged.

    A batch replayed after a failure is there twice, with the same rows, of which one copy counts. If
    all rows were written at once, they are the state, and are neither shuffled nor merged again.
    """
    rows = spark.read.schema(schema).parquet(output)
    latest = rows.where("merged").agg(F.max("batch_id")).first()[0]
    if latest is not None:
        rows = rows.where(F.when(F.col("merged"), F.col("batch_id") == latest).otherwise(F.col("batch_id") > latest) & (F.col("batch_id") >= latest))
    attempts = rows.select("attempt").distinct().take(2)
    # Rows without an attempt come from outputs that didn't note it.
    if len(attempts) == 1 and attempts[0].attempt:
        return rows.drop(*BATCH_SCHEMA.names)
    # Partitioning on the keys once serves both this and the merge.
    return merge(rows.drop("attempt").repartition(*keys).dropDuplicates().drop("batch_id", "merged"))


def read_pos_table(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of one POS table as a stream: a single file, a folder of part files or a partitioned folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if system.getFileStatus(hadoop_path).isFile():
        # A stream takes folders or patterns; this pattern matches the one file.
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(POS_SALES_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_pos_feed(spark: SparkSession, folder: str, pattern: str = "*",
                  files_per_batch: int | None = None, recursive: bool = False) -> DataFrame:
    """The POS feed as a stream of the Parquet files in ``folder`` matching ``pattern``.

    Files are taken in arrival order; ``files_per_batch`` bounds the size of a
    micro-batch; ``recursive`` also reads files in sub-folders (one per
    landing, say). The declared feed schema is used, never an inferred one.
    """
    reader = spark.readStream.schema(POS_SALES_FEED).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(folder)


def create_output(spark: SparkSession, path: str, schema) -> None:
    """Make sure the append-only output at ``path`` exists, so it reads as empty before any batch."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
