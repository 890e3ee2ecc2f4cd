"""Data checks on small made-up rows, with expected rows worked out by hand."""

from __future__ import annotations

import datetime

from shelfmart import jobs
from shelfmart.operators import exclude_inactive, latest_period, trailing_window
from shelfmart.plans import checks
from tests.builders import make_inputs, pos_row, tracker_row

DAY = datetime.date(2024, 5, 18)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_duplicate_dimension_keys(spark):
    store = ("S1", "One", "100", "Acme", "T1", "Grocery")
    inputs = make_inputs(spark, customers=[store, store, ("S1", "Uno", *store[2:]), ("S2", *store[1:])],
                         products=[("G1", "Cereal", "K1", "Cereal"), ("G1", "Cereal", "K1", "wip"), ("G2", "Bars", "K1", "Bars"), ("G2", "Bar", "K1", "Bars")])
    found = checks.duplicate_dimension_keys(inputs.customers, inputs.products)
    assert _rows(found, "dim_table", "key_value", "rows", "distinct_rows") == [("customers", "S1", 3, 2), ("products", "G2", 2, 2)]


def test_latest_period_keeps_the_closed_quarter(spark):
    row = lambda year, quarter, flag, unit: tracker_row("100", year, quarter, 1, "CEREAL", unit, "USD", flag, "KILOS", 1, 1)
    tracker = make_inputs(spark, tracker=[row(2024, 2, "YTD", "K1"), row(2024, 1, "YTD", "K1"), row(2023, 2, "YTD", "K1"),
                                          row(2024, 2, "YTG", "K1"), row(2024, 2, "YTD", "OTHER")]).sales_tracker
    found = latest_period(tracker, 2024002)
    assert _rows(found, "fisc_yr", "fisc_qtr", "ytd_ytg_cd", "dp_bu_cd") == [(2024, 2, "YTD", "K1")]
    assert latest_period(tracker, None).count() == 0


def test_latest_period_filters_reach_the_scan(spark, scratch, capsys):
    make_inputs(spark).sales_tracker.write.parquet(f"{scratch}/tracker")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    latest_period(spark.read.parquet(f"{scratch}/tracker"), 2024002).explain()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "EqualTo(fisc_yr,2024)" in pushed and "EqualTo(fisc_qtr,2)" in pushed


def test_trailing_window_includes_both_ends(spark):
    days = [DAY - datetime.timedelta(days=n) for n in (0, 7, 8)]
    pos = make_inputs(spark, pos=[pos_row("e2open", day, "2024020", "A", "S1", "G1", "UPC", 1, 1, 1) for day in days]).pos_sales
    assert _rows(trailing_window(pos, DAY, (7, 0)), "fisc_dt") == [(days[1],), (days[0],)]


def test_exclude_inactive_in_any_case(spark):
    names = [("Acme", "Acme"), ("Acme - INACTIVE", "Acme"), ("Acme", "inactive acme")]
    stores = spark.createDataFrame(names, "sold_to_nm string, plan_to_nm string")
    assert _rows(exclude_inactive(stores), "sold_to_nm", "plan_to_nm") == [("Acme", "Acme")]


def test_every_registered_check_runs_on_an_empty_mart(spark, scratch):
    for name, table in vars(make_inputs(spark)).items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.account_name_conflicts, jobs.unmatched_finance_accounts, jobs.window_key_counts, jobs.lost_pos_sales):
        assert job(spark, scratch).columns
