"""Column-shaping steps of the mart: unit conversion, defaults, audit stamps and output order."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.schemas import WEEKLY_SUMMARY_COLUMNS

AUDIT_COLUMNS = ("dprct_ts", "upld_ts", "cre_ts", "updt_ts")


def convert_units(df: DataFrame, columns: Mapping[str, str], factor: float) -> DataFrame:
    """Add each target column as its source column times ``factor`` (null stays null).

    ``columns`` maps source to target, e.g. kilos to pounds after summing.
    """
    return df.withColumns({target: F.col(source) * F.lit(factor) for source, target in columns.items()})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in each column by its default, keeping the column's type."""
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})


def stamp_audit(df: DataFrame, at: datetime.datetime | None = None,
                columns: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """Set every audit column to one load time: ``at``, else the query's current timestamp.

    Spark fixes ``current_timestamp()`` once per query, so all rows of a run agree.
    """
    load_time = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumns({c: load_time for c in columns})


def project_output(df: DataFrame, columns: Sequence[str] = WEEKLY_SUMMARY_COLUMNS) -> DataFrame:
    """The published column order."""
    return df.select(*columns)
