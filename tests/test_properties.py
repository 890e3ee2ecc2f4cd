"""Properties of the mart that hold for any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmart import jobs
from tests.conftest import data_root

GROUP = ("plan_to_nm", "plan_to_nbr", "catg_nm", "dp_bu_cd", "comrcl_catg_cd", "src_nm")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("name", ["pos_year_over_year", "finance_timeframes", "lost_pos_sales"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = f"{data_root()}/odd"
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(job(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(few) == len(many)
    for a, b in zip(few, many):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and x == pytest.approx(y, rel=1e-9)), (a, b)


def test_every_quarter_group_has_a_year_row(spark):
    tf = jobs.finance_timeframes(spark, f"{data_root()}/odd")
    qtd = tf.where(F.col("tmfrm_cd") == "QTD").select(*GROUP)
    ytd = tf.where(F.col("tmfrm_cd") == "YTD").select(*GROUP)
    assert qtd.count() > 0
    assert qtd.exceptAll(ytd).count() == 0
