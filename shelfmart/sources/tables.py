"""Typed scans of the mart's five inputs.

A source is either a catalog table name or a Parquet path that Spark can open. The
stored schema of every file is checked against the declared one before reading, so a
missing column or a changed type fails fast instead of reading as nulls; the read
itself uses the declared schema and returns only the columns the mart uses, which
lets Spark prune every other column at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart import schemas

MERGE_FAILED = "CANNOT_MERGE_SCHEMAS"
#: Values beyond any real one, for columns that a file lacks.
ABSENT_VALUES = {T.StringType: "\uffffabsent", T.IntegerType: -2 ** 31, T.LongType: -2 ** 63, T.DateType: "9999-12-31", T.TimestampType: "9999-12-31 00:00:00"}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def _is_path(src: str) -> bool:
    return "/" in src or src.endswith(".parquet") or "://" in src


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its declared type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _read_files(spark: SparkSession, folder: str, files: list[str]) -> DataFrame:
    """Some files of one table, with one schema merged from all their footers."""
    return spark.read.options(mergeSchema=True, basePath=folder).parquet(*files)


def _raise_for_types(spark: SparkSession, folder: str, files: list[str], declared: T.StructType, name: str) -> None:
    """Name a file that stores another type than the others, halving the files that may be it."""
    for half in (files[:len(files) // 2], files[len(files) // 2:]):
        try:
            check_schema(_read_files(spark, folder, half).schema, declared, f"{name}, {half[0]}" if len(half) == 1 else name)
        except Py4JJavaError as fault:
            if MERGE_FAILED not in str(fault):
                raise
            _raise_for_types(spark, folder, half, declared, name)


def _absent(kind: T.DataType) -> str:
    """SQL of a value that stands for a column that a file lacks, and that no real column holds."""
    if isinstance(kind, T.DecimalType):
        return f"CAST('-{10 ** kind.precision - 1}E-{kind.scale}' AS {kind.simpleString()})"
    return f"CAST('{ABSENT_VALUES[type(kind)]}' AS {kind.simpleString()})"


def check_columns(spark: SparkSession, src: str, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch if any Parquet file of ``src`` lacks a declared column.

    Spark fills a column that a file lacks with the default in the declared schema. The value
    searched for lies outside the range that a file's footer gives for a column it has, so files are
    ruled out by their footers alone, in tasks. Timestamps are searched apart, as one of their
    formats has no ranges.
    """
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": _absent(f.dataType)}) for f in declared])
    rows = spark.read.schema(marked).parquet(src)
    for timestamps in (False, True):
        lacks = {f.name: F.col(f.name) == F.expr(_absent(f.dataType)) for f in declared if isinstance(f.dataType, T.TimestampType) == timestamps}
        if lacks:
            found = rows.where(reduce(Column.__or__, lacks.values())).select("_metadata.file_path", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in lacks.items()]).first()
            if found:
                raise SchemaMismatch(f"{name}, {found.file_path}: " + "; ".join(f"missing column {column}" for column in lacks if found[column]))


def scan_table(spark: SparkSession, src: str, declared: T.StructType, name: str) -> DataFrame:
    """Read ``src`` (table name or Parquet path) with a declared schema."""
    if _is_path(src):
        try:
            stored = spark.read.option("mergeSchema", True).parquet(src)
        except Py4JJavaError as fault:
            if MERGE_FAILED in str(fault):
                _raise_for_types(spark, src, [unquote(file) for file in spark.read.parquet(src).inputFiles()], declared, name)
            raise
        check_schema(stored.schema, declared, name)
        if len(stored.inputFiles()) > 1:
            check_columns(spark, src, declared, name)
        return spark.read.schema(declared).parquet(src)
    table = spark.table(src)
    check_schema(table.schema, declared, name)
    return table.select(*declared.fieldNames())


def scan_sales_tracker(spark: SparkSession, src: str) -> DataFrame:
    """Long-format finance fact: one row per account, period, category, material and measure."""
    return scan_table(spark, src, schemas.SALES_TRACKER, "sales_tracker")


def scan_pos_sales(spark: SparkSession, src: str) -> DataFrame:
    """Point-of-sale fact: sales per store, product and day or week."""
    return scan_table(spark, src, schemas.POS_SALES, "pos_sales")


def scan_pos_feed(spark: SparkSession, src: str) -> DataFrame:
    """The POS fact with each row's load time ``upld_ts``, for checks of how rows arrive."""
    return scan_table(spark, src, schemas.POS_SALES_FEED, "pos_sales")


def scan_sales_tracker_feed(spark: SparkSession, src: str) -> DataFrame:
    """The finance fact with each row's load time ``upld_ts``."""
    return scan_table(spark, src, schemas.SALES_TRACKER_FEED, "sales_tracker")


def scan_customers(spark: SparkSession, src: str) -> DataFrame:
    """Store master with the account each store rolls up to."""
    return scan_table(spark, src, schemas.CUSTOMERS, "customers")


def scan_products(spark: SparkSession, src: str) -> DataFrame:
    """Product master."""
    return scan_table(spark, src, schemas.PRODUCTS, "products")


def scan_fiscal_calendar(spark: SparkSession, src: str) -> DataFrame:
    """Fiscal week calendar."""
    return scan_table(spark, src, schemas.FISCAL_CALENDAR, "fiscal_calendar")


@dataclass(frozen=True)
class Inputs:
    """The five inputs of one mart build, as lazily scanned DataFrames."""

    sales_tracker: DataFrame
    pos_sales: DataFrame
    customers: DataFrame
    products: DataFrame
    fiscal_calendar: DataFrame


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Scan the five inputs stored as ``<folder>/<table>.parquet``."""
    return Inputs(
        sales_tracker=scan_sales_tracker(spark, table_path(folder, "sales_tracker")),
        pos_sales=scan_pos_sales(spark, table_path(folder, "pos_sales")),
        customers=scan_customers(spark, table_path(folder, "customers")),
        products=scan_products(spark, table_path(folder, "products")),
        fiscal_calendar=scan_fiscal_calendar(spark, table_path(folder, "fiscal_calendar")),
    )
