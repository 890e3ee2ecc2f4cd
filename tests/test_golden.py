"""The worked example: every mart rule on a handful of made-up rows, with expected output."""

from __future__ import annotations

import datetime
import hashlib

import pytest

from shelfmart.plans import compute_anchors, weekly_summary
from tests.builders import golden_inputs

AT = datetime.datetime(2024, 6, 1, 12, 0, 0)
D = datetime.date


def md5(*parts) -> str:
    return hashlib.md5("".join(str(p) for p in parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def mart(spark):
    return weekly_summary(golden_inputs(spark), at=AT).collect()


def test_anchors(spark):
    a = compute_anchors(golden_inputs(spark))
    assert a.run_date == D(2024, 5, 18)
    assert (a.latest_yr, a.latest_qtr_key, a.latest_pd_key) == (2024, 2024002, 2024005)
    assert a.period_end == D(2024, 5, 25)


def test_sales_performance_rows(mart):
    rows = sorted((r for r in mart if r.sectn_nm == "SALES_PERFORMANCE"),
                  key=lambda r: (r.plan_to_nbr, r.tmfrm_cd))
    got = [(r.tmfrm_cd, r.plan_to_nbr, r.plan_to_nm, r.catg_nm, r.dp_bu_cd, r.comrcl_catg_cd,
            r.actl_nsv, r.yr_ago_actl_nsv, r.actl_gsv, r.yr_ago_actl_gsv, r.actl_net_kg_val,
            r.yr_ago_actl_net_kg_val, r.actl_trade_val, r.yr_ago_trade_val, r.hash_key) for r in rows]
    assert got == [
        ("QTD", "0000000100", "ACME", "CEREAL", "K1", "CEREAL", 100.0, 90.0, 0.0, 0.0, 10.0, 20.0, 0.0, 0.0,
         "afd02fe556da0fbb95fce9bbae7b81a4"),
        ("YTD", "0000000100", "ACME", "CEREAL", "K1", "CEREAL", 150.0, 130.0, 0.0, 0.0, 10.0, 20.0, 0.0, 0.0,
         "07206b6f872bbafa0d1a1831f67e8746"),
        ("QTD", "0000000200", "C&S", "BEVERAGES", "KASHI", "NA", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 14.0, 6.0, None),
        ("YTD", "0000000200", "C&S", "BEVERAGES", "KASHI", "NA", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 14.0, 6.0, None),
        ("YTD", "0000000300", "DOLLAR GENERAL", "COOKIES", "K1", "COOKIES & OTHER", 0.0, 0.0, None, 5.0,
         0.0, 0.0, 0.0, 0.0, "791984135ee5cf81b8fa9f8137326b2b"),
    ]
    for r in rows:
        assert (r.fisc_wk_end_dt, r.latst_data_avail_dt) == (D(2024, 5, 25), D(2024, 5, 25))
        assert (r.sold_to_nbr, r.sold_to_nm) == ("NA", "NA")
        assert r.actl_net_lb_val == pytest.approx(r.actl_net_kg_val * 2.20462)
        assert r.yr_ago_actl_net_lb_val == pytest.approx(r.yr_ago_actl_net_kg_val * 2.20462)
    assert rows[0].hash_key == md5("fin", "SALES_PERFORMANCE", "2024-05-25", "QTD", "0000000100", "ACME",
                                   "CEREAL", "K1", "CEREAL")


def test_sales_value_rows(mart):
    rows = [r for r in mart if r.sectn_nm == "SALES_VALUE"]
    got = sorted((r.src_nm, r.fisc_wk_end_dt, r.catg_nm, r.dp_bu_cd, r.comrcl_catg_cd,
                  float(r.sale_val), float(r.yr_ago_sale_val), r.sale_qty, r.yr_ago_sale_qty,
                  float(r.sale_vol_lb_val), float(r.yr_ago_sale_vol_lb_val), r.hash_key) for r in rows)
    def h(week_end):
        return md5("nielsen", "SALES_VALUE", week_end, "NA", "0000000100", "Acme", "CEREAL", "K1", "CEREAL")
    assert got == sorted([
        ("nielsen", D(2024, 5, 18), "CEREAL", "K1", "CEREAL", 15.0, 8.0, 2, 2, 3.0, 4.0, h("2024-05-18")),
        ("nielsen", D(2024, 5, 18), "CEREAL", "K1", "CEREAL", 20.0, 8.0, 1, 2, 10.0, 4.0, h("2024-05-18")),
        ("nielsen", D(2024, 3, 2), "CEREAL", "K1", "CEREAL", 0.0, 7.0, 0, 1, 0.0, 2.0, h("2024-03-02")),
        ("nielsen", D(2023, 5, 20), "CEREAL", "K1", "CEREAL", 8.0, 0.0, 2, 0, 4.0, 0.0, h("2023-05-20")),
        ("nielsen", D(2023, 3, 4), "CEREAL", "K1", "CEREAL", 0.0, 4.0, 0, 1, 0.0, 1.0, h("2023-03-04")),
        ("e2open", D(2024, 5, 18), "NA", "NA", "NA", 6.0, 0.0, 3, 0, 1.0, 0.0, None),
    ], key=lambda t: tuple((x is None, str(x)) for x in t))
    assert h("2024-05-18") == "9c48cfa4b5824a71daf78ec43aa82aa8"
    for r in rows:
        assert (r.sold_to_nbr, r.sold_to_nm, r.plan_to_nbr, r.plan_to_nm) == ("S1", "Acme 1", "0000000100", "Acme")
        assert (r.tmfrm_cd, r.latst_data_avail_dt, r.actl_nsv) == ("NA", D(2024, 5, 18), 0.0)


def test_audit_columns_hold_the_load_time(mart):
    assert len(mart) == 11
    assert {(r.dprct_ts, r.upld_ts, r.cre_ts, r.updt_ts) for r in mart} == {(AT, AT, AT, AT)}
