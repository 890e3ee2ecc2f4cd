"""Plan and schema checks: built-in operators only, pushed-down filters, strict input schemas."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from shelfmart import jobs
from shelfmart.plans import compute_anchors, weekly_summary
from shelfmart.sources import SchemaMismatch, read_inputs, scan_pos_feed, scan_pos_sales
from tests.builders import golden_inputs
from tests.conftest import data_root


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def mart_plan(spark):
    inputs = read_inputs(spark, f"{data_root()}/sf0.001")
    return plan_text(weekly_summary(inputs, anchors=compute_anchors(inputs)))


def test_no_python_and_no_cartesian(mart_plan):
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in mart_plan


def test_filters_reach_the_scans(mart_plan):
    pos_scans = [block for block in mart_plan.split("\n\n") if "pos_sales.parquet" in block]
    assert pos_scans and all("GreaterThanOrEqual(fisc_dt" in b and "LessThanOrEqual(fisc_dt" in b
                             for b in pos_scans)
    tracker_scans = [block for block in mart_plan.split("\n\n") if "sales_tracker.parquet" in block]
    assert tracker_scans and all("EqualTo(fisc_yr," in b and "EqualTo(ytd_ytg_cd,YTD)" in b for b in tracker_scans)


def test_year_over_year_is_one_shuffled_join(mart_plan):
    joins = re.findall(r"^\(\d+\) (SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", mart_plan, re.M)
    assert joins.count("SortMergeJoin") == 1
    assert joins.count("BroadcastHashJoin") >= 4


def test_every_query_plan_avoids_python(spark):
    folder = f"{data_root()}/sf0.001"
    for name in ("pos_year_over_year", "lost_pos_sales", "window_key_counts", "duplicate_dimension_keys",
                 "mixed_currency_groups", "gtin_type_fanout"):
        text = plan_text(getattr(jobs, name)(spark, folder))
        assert "PythonUDF" not in text and "CartesianProduct" not in text, name


def test_scan_rejects_missing_or_retyped_columns(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    pos = spark.read.parquet(f"{folder}/pos_sales.parquet")
    pos.drop("gtin").write.parquet(f"{scratch}/missing.parquet")
    pos.withColumn("sale_qty", pos["sale_qty"].cast("string")).write.parquet(f"{scratch}/retyped.parquet")
    with pytest.raises(SchemaMismatch, match="missing column gtin"):
        scan_pos_sales(spark, f"{scratch}/missing.parquet")
    with pytest.raises(SchemaMismatch, match="sale_qty"):
        scan_pos_sales(spark, f"{scratch}/retyped.parquet")
    assert scan_pos_sales(spark, f"{folder}/pos_sales.parquet").columns == [
        "src_nm", "fisc_dt", "fisc_yr_wk", "retlr_nm", "sold_to_nbr", "gtin", "gtin_type_cd", "sale_val",
        "sale_qty", "sale_vol_lb_val"]


def final_plan(df) -> str:
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


def test_year_over_year_scans_and_shuffles_pos_once(spark):
    df = jobs.pos_year_over_year(spark, f"{data_root()}/sf0.001")
    text = final_plan(df)
    assert text.count("ReusedExchange") == 1
    assert len(re.findall(r"\+- Exchange", text)) == 1
    assert "SortMergeJoin FullOuter" in text


def test_finance_totals_scan_the_tracker_once(spark):
    df = jobs.finance_timeframes(spark, f"{data_root()}/sf0.001")
    assert plan_text(df).count("sales_tracker.parquet]") == 1


@pytest.mark.parametrize("change, fault", [
    (lambda rows: rows.drop("gtin"), "missing column gtin"),
    (lambda rows: rows.withColumn("sale_qty", F.col("sale_qty").cast("string")), "column sale_qty is string"),
])
def test_one_faulty_file_among_many_fails_the_scan(spark, scratch, change, fault):
    good = golden_inputs(spark).pos_sales
    path = f"{scratch}/pos sales.parquet"
    good.repartition(3).write.parquet(path)
    assert scan_pos_sales(spark, path).count() == good.count()
    change(good.coalesce(1)).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match=fault):
        scan_pos_sales(spark, path)


def test_partition_columns_need_not_be_in_the_files(spark, scratch):
    good = golden_inputs(spark).pos_sales
    good.write.partitionBy("src_nm").parquet(f"{scratch}/pos.parquet")
    assert scan_pos_sales(spark, f"{scratch}/pos.parquet").count() == good.count()


def test_tables_of_many_files_scan_under_any_path_that_spark_opens(spark, scratch):
    good = golden_inputs(spark).pos_sales
    mount = "spark.hadoop.fs.viewfs.mounttable.shelf.link./tables"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount.removeprefix("spark.hadoop."), f"file://{scratch}")
    path = "viewfs://shelf/tables/pos.parquet"
    good.repartition(3).write.parquet(path)
    assert scan_pos_sales(spark, path).count() == good.count()
    for k, (change, fault) in enumerate([(good.drop("fisc_dt", "sale_val"), "missing column fisc_dt; missing column sale_val"),
                                         (good.withColumn("sale_qty", F.col("sale_qty").cast("int")), "column sale_qty is int")]):
        faulty = f"viewfs://shelf/tables/faulty{k}.parquet"
        good.repartition(3).write.parquet(faulty)
        change.coalesce(1).write.mode("append").parquet(faulty)
        with pytest.raises(SchemaMismatch, match=fault):
            scan_pos_sales(spark, faulty)


def test_a_file_without_load_times_fails_the_feed_scan(spark, scratch):
    good = golden_inputs(spark).pos_sales.withColumn("upld_ts", F.timestamp_seconds(F.lit(0)))
    good.repartition(3).write.parquet(f"{scratch}/pos.parquet")
    assert scan_pos_feed(spark, f"{scratch}/pos.parquet").count() == good.count()
    good.drop("upld_ts").coalesce(1).write.mode("append").parquet(f"{scratch}/pos.parquet")
    with pytest.raises(SchemaMismatch, match="missing column upld_ts"):
        scan_pos_feed(spark, f"{scratch}/pos.parquet")


@pytest.mark.parametrize("job", [jobs.weekly_sales, jobs.duplicate_pos_rows, jobs.feed_overlap])
def test_rows_with_mostly_unique_keys_are_shuffled_before_they_are_summed(spark, job):
    tree = plan_text(job(spark, f"{data_root()}/sf0.001")).split("\n\n")[0]
    assert "Aggregate" in tree and "Aggregate" not in tree.rsplit("Exchange", 1)[1]


def test_sales_gaps_shuffle_sales_by_store_alone(spark):
    text = plan_text(jobs.sales_gaps(spark, f"{data_root()}/sf0.001"))
    assert "hashpartitioning(sold_to_nbr" in text and not re.search(r"hashpartitioning\(sold_to_nbr#\d+, gtin", text)


def test_sales_rollup_counts_without_a_copy_of_each_sale_per_level(spark):
    # Spark marks copies made for distinct counts with a column named gid.
    assert not re.search(r"\bgid#", plan_text(jobs.sales_rollup(spark, f"{data_root()}/sf0.001")))
