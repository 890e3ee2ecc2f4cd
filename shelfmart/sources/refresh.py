"""Publishing the mart: a full refresh that keeps the old version on failure.

Parquet tables cannot delete rows in place, and an overwrite that fails half
way leaves no data. So every refresh writes a complete new version into its own
folder under the table's root and only then points the catalog table at it. A
failed write never touches the published table; the error is raised to the
caller. Old versions stay on storage for rollback; pruning them is left to the
storage retention policy.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def new_version_path(root: str) -> str:
    """A fresh, never-used folder for the next version of a table."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def default_table_root(spark: SparkSession, table: str) -> str:
    """Root folder for the versions of ``table`` under the session warehouse, which must be shared storage on a cluster."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{table.replace('.', '/')}_versions"


def full_refresh(df: DataFrame, table: str, root: str | None = None) -> str:
    """Replace every row of catalog table ``table`` with ``df``.

    Returns the folder of the new version. The new rows are written first; only
    a successful write switches the table's location, so readers see either the
    previous version or the new one, never a partial result. Any failure is
    raised and leaves the previous version published. A rerun after a stop
    simply writes another complete version. Other sessions caching the table
    should run ``REFRESH TABLE``.
    """
    spark = df.sparkSession
    root = root or default_table_root(spark, table)
    path = new_version_path(root)
    df.write.mode("errorifexists").parquet(path)
    name = _quote(table)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return path
