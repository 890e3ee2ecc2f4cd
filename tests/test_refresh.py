"""Publishing: a refresh replaces the table as a whole and a failed one leaves it untouched."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shelfmart.plans import refresh_weekly_summary
from shelfmart.sources import Inputs
from tests.builders import golden_inputs, tracker_row

AT1 = datetime.datetime(2024, 6, 1, 0, 0)
AT2 = datetime.datetime(2024, 6, 8, 0, 0)


def _rows(spark, table, drop_audit=True):
    df = spark.table(table)
    if drop_audit:
        df = df.drop("dprct_ts", "upld_ts", "cre_ts", "updt_ts")
    return sorted(map(lambda r: tuple(r), df.collect()), key=repr)


def test_second_refresh_changes_only_timestamps(spark, scratch):
    inputs = golden_inputs(spark)
    refresh_weekly_summary(inputs, "ws_twice", root=f"{scratch}/ws", at=AT1)
    first = _rows(spark, "ws_twice")
    refresh_weekly_summary(inputs, "ws_twice", root=f"{scratch}/ws", at=AT2)
    assert _rows(spark, "ws_twice") == first and len(first) == 11
    stamps = spark.table("ws_twice").select("dprct_ts", "upld_ts", "cre_ts", "updt_ts").distinct().collect()
    assert [tuple(r) for r in stamps] == [(AT2, AT2, AT2, AT2)]


# Made-up values that are no numbers: in the reported period, in an earlier year, in a forecast row, and a Java literal.
@pytest.mark.parametrize("year, flag, value", [(2024, "YTD", "n/a"), (2022, "YTD", "n/a"), (2024, "YTG", "n/a"), (2024, "YTD", "12d")])
def test_failed_refresh_keeps_previous_version(spark, scratch, year, flag, value):
    good = golden_inputs(spark)
    refresh_weekly_summary(good, "ws_fail", root=f"{scratch}/ws", at=AT1)
    before = _rows(spark, "ws_fail", drop_audit=False)
    bad_row = spark.createDataFrame(
        [tracker_row("100", year, 2, 5, "CEREAL", "K1", "USD", flag, "NET SALES", value, 1)],
        good.sales_tracker.schema)
    bad = Inputs(**{**good.__dict__, "sales_tracker": good.sales_tracker.unionByName(bad_row)})
    with pytest.raises(ValueError, match="not numbers"):
        refresh_weekly_summary(bad, "ws_fail", root=f"{scratch}/ws", at=AT2)
    assert _rows(spark, "ws_fail", drop_audit=False) == before
    assert spark.table("ws_fail").where(F.col("upld_ts") == F.lit(AT2)).count() == 0
