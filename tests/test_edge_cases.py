"""Edge cases of the mart's rules, each on a few made-up rows."""

from __future__ import annotations

import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from shelfmart import functions as fn
from shelfmart import operators as ops
from shelfmart.plans import checks, compute_anchors, finance_base, pos_year_over_year, weekly_summary
from shelfmart.rules import DEFAULT_CATEGORY_RULES, DEFAULT_RULES
from tests.builders import calendar_rows, golden_inputs, make_inputs, pos_row, tracker_row

D = datetime.date


def test_run_date_with_one_feed_missing(spark):
    pos = make_inputs(spark, pos=[
        pos_row("nielsen_rms", "2024-05-18", "2024020", "A", "S1", "G1", "UPC", 1, 1, 1),
        pos_row("NIELSEN_RMS", "2024-06-01", "2024022", "A", "S1", "G1", "UPC", 1, 1, 1),
        pos_row("edi_852", "2024-07-01", "2024027", "A", "S1", "G1", "UPC", 1, 1, 1),
    ]).pos_sales
    assert ops.common_data_date(pos).first().run_date == D(2024, 5, 18)
    assert sorted(r.fisc_dt for r in ops.feed_latest_dates(pos).collect()
                  if r.fisc_dt is not None) == [D(2024, 5, 18)]
    assert len(ops.feed_latest_dates(pos).collect()) == 2


def test_no_main_feed_gives_no_pos_rows(spark):
    inputs = golden_inputs(spark)
    inputs = inputs.__class__(**{**inputs.__dict__,
                                 "pos_sales": inputs.pos_sales.where(~F.col("src_nm").isin("nielsen", "e2open"))})
    anchors = compute_anchors(inputs)
    assert anchors.run_date is None
    rows = weekly_summary(inputs, anchors=anchors).collect()
    assert {r.sectn_nm for r in rows} == {"SALES_PERFORMANCE"}
    assert ops.trailing_window(inputs.pos_sales, None).count() == 0


def test_null_gtin_never_matches_last_year(spark):
    pos = make_inputs(spark, pos=[
        pos_row("nielsen", "2024-05-18", "2024020", "A", "S1", None, "UPC", 5, 1, 1),
        pos_row("nielsen", "2023-05-20", "2023020", "A", "S1", None, "UPC", 3, 1, 1),
    ]).pos_sales
    rows = pos_year_over_year(pos, D(2024, 5, 18)).collect()
    got = sorted((r.fisc_yr, r.avail) for r in rows)
    # The 2023 row is in both windows: current-only as 2023, prior-only shifted to 2024.
    assert got == [("2023", "CUR"), ("2024", "CUR"), ("2024", "LY")]


def test_avail_flags_all_occur_and_null_week_counts_as_last_year(spark):
    pos = make_inputs(spark, pos=[
        pos_row("nielsen", "2024-05-18", "2024020", "A", "S1", "G1", "UPC", 5, 1, 1),
        pos_row("nielsen", "2023-05-20", "2023020", "A", "S1", "G1", "UPC", 3, 1, 1),
        pos_row("nielsen", "2023-03-04", "2023009", "A", "S1", "G1", "UPC", 2, 1, 1),
        pos_row("nielsen", "2024-05-11", None, "A", "S1", "G1", "UPC", 1, 1, 1),
    ]).pos_sales
    rows = pos_year_over_year(pos, D(2024, 5, 18)).collect()
    flags = {(r.fisc_yr, r.fisc_wk, r.avail) for r in rows}
    assert ("2024", "020", "BOTH") in flags and ("2024", "009", "LY") in flags and ("2023", "020", "CUR") in flags
    # A current row with a null week label reads as missing on the current side.
    assert (None, None, "LY") in flags


def test_week_53_shifted_into_short_year_has_no_week_end(spark):
    calendar = calendar_rows(2019, [52, 53, 52], D(2019, 1, 5))
    inputs = make_inputs(
        spark,
        customers=[("S1", "Store 1", "0000000100", "Acct", "T1", "Grocery")],
        products=[("G1", "Cereal", "K1", "Cereal")],
        calendar=calendar,
        pos=[pos_row("nielsen", "2020-12-26", "2020053", "A", "S1", "G1", "UPC", 4, 1, 1),
             pos_row("nielsen", "2021-12-25", "2021052", "A", "S1", "G1", "UPC", 1, 1, 1)])
    yoy = pos_year_over_year(inputs.pos_sales, D(2021, 12, 25))
    missing = checks.missing_week_end(yoy, inputs.fiscal_calendar).collect()
    assert [(r.fisc_yr, r.fisc_wk, r.rows) for r in missing] == [("2021", "053", 1)]
    mart = weekly_summary(inputs).where(F.col("fisc_wk_end_dt").isNull()).collect()
    assert len(mart) == 1 and mart[0].hash_key is None and float(mart[0].yr_ago_sale_val) == 4.0


def test_pad_key_truncates_long_ids(spark):
    df = spark.createDataFrame([("12345678901",), ("104001",), (" 12",), (None,)], "v string")
    assert [r.p for r in df.select(fn.pad_key("v").alias("p")).collect()] == [
        "1234567890", "0000104001", "0000000 12", None]


def test_non_numeric_value_under_reported_measure_fails(spark):
    tracker = make_inputs(spark, tracker=[
        tracker_row("1", 2024, 1, 1, "CEREAL", "K1", "USD", "YTD", "NET SALES", "n/a", 1)]).sales_tracker
    with pytest.raises(Exception):
        ops.pivot_measures(tracker).collect()
    bad = checks.invalid_finance_values(tracker).collect()
    assert [(r.actl_meas_val, r.bad_column) for r in bad] == [("n/a", "actl_meas_val")]


def test_non_numeric_value_under_other_measure_adds_zero(spark):
    tracker = make_inputs(spark, tracker=[
        tracker_row("1", 2024, 1, 1, "CEREAL", "K1", "USD", "YTD", "COGS", "1,250.00", ""),
        tracker_row("1", 2024, 1, 1, "CEREAL", "K1", "USD", "YTD", "NET SALES", " 1.5E3 ", "-3.50"),
    ]).sales_tracker
    rows = {r.meas_nm: r for r in ops.pivot_measures(tracker).collect()}
    assert rows["COGS"].actl_nsv == 0.0 and rows["COGS"].actl_gsv == 0.0
    assert rows["NET SALES"].actl_nsv == 1500.0 and rows["NET SALES"].yr_ago_actl_nsv == -3.5
    assert checks.invalid_finance_values(tracker).count() == 0


def test_numeric_text_rule(spark):
    values = ["12", "-3.50", "1.5E3", " 7 ", "NaN", "-infinity", ".5", "", "n/a", "1,200", "1e", "--1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.ok for r in df.select("v", fn.is_numeric_text("v").alias("ok")).collect()}
    assert [v for v in values if got[v]] == ["12", "-3.50", "1.5E3", " 7 ", "NaN", "-infinity", ".5"]


def test_two_live_product_records_double_pos_rows(spark):
    inputs = make_inputs(spark, products=[("G1", "A", "K1", "X"), ("G1", "B", "K1", "Y"), ("G1", "C", "K1", "wip")],
                         pos=[pos_row("nielsen", "2024-05-18", "2024020", "A", "S1", "G1", "UPC", 1, 1, 1),
                              pos_row("nielsen", "2024-05-18", "2024020", "A", "S1", "G9", "UPC", 1, 1, 1)])
    rows = ops.attach_product(inputs.pos_sales, inputs.products).collect()
    assert sorted((r.gtin, r.catg_nm) for r in rows) == [("G1", "A"), ("G1", "B"), ("G9", None)]


def test_no_closed_rows_gives_no_finance_rows(spark):
    inputs = golden_inputs(spark)
    inputs = inputs.__class__(**{**inputs.__dict__,
                                 "sales_tracker": inputs.sales_tracker.where(F.col("ytd_ytg_cd") != "YTD")})
    anchors = compute_anchors(inputs)
    assert anchors.latest_yr is None and anchors.period_end is None
    rows = weekly_summary(inputs, anchors=anchors).collect()
    assert {r.sectn_nm for r in rows} == {"SALES_VALUE"}


def test_category_rules_cover_85_disjoint_pairs(spark):
    pairs = {}
    for units, categories, label in DEFAULT_CATEGORY_RULES:
        for u, c in itertools.product(units, categories):
            assert (c, u) not in pairs
            pairs[(c, u)] = label
    assert len(pairs) == 85
    cats = sorted({c for c, _ in pairs} | {"UNMAPPED", "cold cereal"})
    units = ["K1", "KASHI", "N&I", "INSURGENT BRANDS", "k1", "OTHER", None]
    rows = [(c, u) for c in cats for u in units] + [(None, "K1")]
    df = spark.createDataFrame(rows, "catg_nm string, dp_bu_cd string")
    got = {(r.catg_nm, r.dp_bu_cd): r.c for r in
           df.select("catg_nm", "dp_bu_cd", fn.classify_category("catg_nm", "dp_bu_cd").alias("c")).collect()}
    for key, label in got.items():
        assert label == pairs.get(key), key


def test_canonical_name(spark):
    df = spark.createDataFrame([("C&S East",), ("c&s West",), ("Épicerie",), ("A  b",), (None,)], "n string")
    got = [r.c for r in df.select(fn.canonical_name("n").alias("c")).collect()]
    assert got == ["C&S", "C&S WEST", "ÉPICERIE", "A  B", None]


def test_eligibility_trims_only_spaces(spark):
    customers = make_inputs(spark, customers=[
        ("S1", "a", "1", "A", "\t", "Grocery"), ("S2", "b", "1", "A", "  ", "Grocery"),
        ("S3", "c", "1", "A", "T3", "Specialty "), ("S4", "d", "1", "A", "T4", "specialty"),
        ("S5", "e", "1", "A", None, "Grocery"), ("S6", "f", "1", "A", "T6", None),
    ]).customers
    assert sorted(r.sold_to_nbr for r in ops.eligible_customers(customers).collect()) == ["S1", "S3"]


def test_gtin_type_match_preserves_totals(spark):
    inputs = golden_inputs(spark)
    run_date = D(2024, 5, 18)
    strict = pos_year_over_year(inputs.pos_sales, run_date, match_gtin_type=True)
    cur = ops.weekly_sales(inputs.pos_sales, run_date).agg(F.sum("sale_val")).first()[0]
    prior = ops.weekly_sales_prior(inputs.pos_sales, run_date).agg(F.sum("yr_ago_sale_val")).first()[0]
    totals = strict.agg(F.sum("sale_val"), F.sum("yr_ago_sale_val")).first()
    assert (totals[0], totals[1]) == (cur, prior)
    loose = pos_year_over_year(inputs.pos_sales, run_date).agg(F.sum("yr_ago_sale_val")).first()[0]
    assert loose > prior


def test_null_safe_hash_laws(spark):
    inputs = golden_inputs(spark)
    rows = weekly_summary(inputs, DEFAULT_RULES.with_options(null_safe_hash=True)).collect()
    parts = ("src_nm", "sectn_nm", "fisc_wk_end_dt", "tmfrm_cd", "plan_to_nbr", "plan_to_nm", "catg_nm",
             "dp_bu_cd", "comrcl_catg_cd")
    by_parts = {}
    for r in rows:
        assert r.hash_key is not None and len(r.hash_key) == 32
        by_parts.setdefault(tuple(r[p] for p in parts), set()).add(r.hash_key)
    assert all(len(h) == 1 for h in by_parts.values())
    assert len({next(iter(h)) for h in by_parts.values()}) == len(by_parts)
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, "x"), ("~", "x")], "p string, q string")
    hashes = [r.h for r in df.select(fn.null_safe_row_hash("p", "q").alias("h")).collect()]
    assert len(set(hashes)) == 4


def test_keep_account_level_retailers(spark):
    inputs = golden_inputs(spark)
    rows = weekly_summary(inputs, DEFAULT_RULES.with_options(keep_account_level_retailers=True)).collect()
    dg = [r for r in rows if r.sectn_nm == "SALES_VALUE" and r.plan_to_nm == "DOLLAR GENERAL"]
    assert len(dg) == 1 and dg[0].sold_to_nm is None and dg[0].plan_to_nbr == "0000000300"
    assert len([r for r in rows if r.sectn_nm == "SALES_VALUE"]) == 7


def test_account_with_two_spellings_doubles_finance_rows(spark):
    inputs = golden_inputs(spark)
    base = finance_base(inputs.sales_tracker, inputs.customers).where(F.col("plan_to_nbr") == "0000000200")
    assert [r.plan_to_nm for r in base.collect()] == ["C&S", "C&S"]
    conflicts = checks.account_name_conflicts(inputs.customers).collect()
    assert [(r.plan_to_nbr, r.raw_names, r.canonical_names) for r in conflicts] == [("0000000200", 2, 1)]
