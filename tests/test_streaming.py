"""Streaming jobs: totals equal one batch over all rows, whatever the batches and restarts."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from shelfmart import jobs, schemas
from shelfmart.streaming import (
    catch_up_pos_weekly_totals,
    current_run_date,
    pos_weekly_totals,
    read_pos_feed,
    run_pos_weekly_totals,
    run_run_date,
)
from shelfmart.streaming.pos_totals import TOTAL_KEYS, batch_partials
from tests.builders import pos_row

T0 = datetime.datetime(2024, 6, 1)


def _feed(spark, rows, loaded):
    return spark.createDataFrame([(*r, loaded) for r in rows], schemas.POS_SALES_FEED)


def _land(spark, folder, name, rows, loaded):
    _feed(spark, rows, loaded).coalesce(1).write.parquet(f"{folder}/{name}")
    # Give each landing a distinct modification time so arrival order is stable.
    for root, _, files in os.walk(f"{folder}/{name}"):
        for f in files:
            stamp = loaded.timestamp()
            os.utime(os.path.join(root, f), (stamp, stamp))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def _batch_totals(df):
    return _sorted(df.groupBy(*TOTAL_KEYS).agg(
        F.sum("sale_val"), F.sum("sale_qty"), F.sum("sale_vol_lb_val"), F.count(F.lit(1))).collect())


# Made-up feed rows: repeats, nulls, a late row for an old week and an upper-case source.
BATCHES = [
    [pos_row("e2open_pos", "2024-05-26", "2024022", "A", "S1", "G1", "UPC", 1.5, 1, 0.5),
     pos_row("e2open_pos", "2024-05-26", "2024022", "A", "S1", "G1", "UPC", 1.5, 1, 0.5),
     pos_row("nielsen_rms", "2024-05-25", "2024021", None, "S2", "G2", None, None, 2, None)],
    [pos_row("nielsen_rms", "2024-06-01", "2024022", "B", "S2", "G2", "CASE", 4, -1, 1),
     pos_row("NIELSEN_RMS", "2024-06-08", "2024023", "B", "S2", "G2", "CASE", 9, 1, 1)],
    [pos_row("e2open_pos", "2024-03-02", "2024010", "A", "S1", "G1", "UPC", 2, 1, 1)],
]


def test_totals_match_one_batch_and_survive_restart(spark, scratch):
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/totals", f"{scratch}/ckpt"
    for i, rows in enumerate(BATCHES[:2]):
        _land(spark, feed, f"pos_sales_{i}", rows, T0 + datetime.timedelta(hours=i))
    got = run_pos_weekly_totals(spark, feed, "*.parquet", out, ckpt, files_per_batch=1, recursive=True)
    expected_rows = [r for b in BATCHES[:2] for r in b]
    assert _sorted(got.collect()) == _batch_totals(_feed(spark, expected_rows, T0))
    # A later landing with a late row; the restarted stream adds only the new file.
    _land(spark, feed, "pos_sales_2", BATCHES[2], T0 + datetime.timedelta(hours=5))
    got = run_pos_weekly_totals(spark, feed, "*.parquet", out, ckpt, files_per_batch=1, recursive=True)
    all_rows = [r for b in BATCHES for r in b]
    assert _sorted(got.collect()) == _batch_totals(_feed(spark, all_rows, T0))
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 3


def test_replayed_batch_is_counted_once(spark, scratch):
    out = f"{scratch}/totals"
    rows = _feed(spark, BATCHES[0], T0)
    for _ in range(2):
        batch_partials(rows, 0).write.mode("append").parquet(out)
    assert _sorted(pos_weekly_totals(spark, out).collect()) == _batch_totals(rows)


def test_totals_written_at_once_are_not_shuffled_again(spark, scratch):
    out, rows = f"{scratch}/totals", _feed(spark, BATCHES[0], T0)
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    batch_partials(rows, 0).write.mode("append").parquet(out)
    assert shuffles(pos_weekly_totals(spark, out)) == 0
    assert _sorted(pos_weekly_totals(spark, out).collect()) == _batch_totals(rows)
    # A second batch with the same keys has to be added.
    batch_partials(rows, 1).write.mode("append").parquet(out)
    assert shuffles(pos_weekly_totals(spark, out)) == 1
    assert _sorted(pos_weekly_totals(spark, out).collect()) == _batch_totals(rows.union(rows))


def test_run_date_stream(spark, scratch):
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/snaps", f"{scratch}/ckpt"
    for i, rows in enumerate(BATCHES):
        _land(spark, feed, f"pos_sales_{i}", rows, T0 + datetime.timedelta(hours=i))
    row = run_run_date(spark, feed, "*.parquet", out, ckpt, files_per_batch=1, recursive=True).first()
    assert (row.e2open_max, row.nielsen_max, row.run_date) == (
        datetime.date(2024, 5, 26), datetime.date(2024, 6, 1), datetime.date(2024, 5, 26))
    # Restarting with nothing new keeps the same answer.
    again = run_run_date(spark, feed, "*.parquet", out, ckpt, files_per_batch=1, recursive=True).first()
    assert tuple(again) == tuple(row)
    assert tuple(current_run_date(spark, out).first()) == tuple(row)


def test_jobs_read_any_layout_and_go_on(spark, scratch):
    rows = _feed(spark, [r for b in BATCHES for r in b], T0)
    expected = _batch_totals(rows)
    rows.repartition(3).write.parquet(f"{scratch}/parts/pos_sales.parquet")
    rows.write.partitionBy("src_nm").parquet(f"{scratch}/partitioned/pos_sales.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    os.mkdir(f"{scratch}/single")
    part = next(f for f in os.listdir(f"{scratch}/one") if f.endswith(".parquet"))
    for name in ("pos_sales.parquet", "pos_sales_old.parquet"):  # the second is a neighbour to be ignored
        os.link(f"{scratch}/one/{part}", f"{scratch}/single/{name}")
    for layout in ("parts", "partitioned", "single"):
        assert _sorted(jobs.pos_weekly_totals_stream(spark, f"{scratch}/{layout}").collect()) == expected, layout
        assert jobs.run_date_stream(spark, f"{scratch}/{layout}").first().run_date == datetime.date(2024, 5, 26)
    rows.limit(2).write.mode("append").parquet(f"{scratch}/parts/pos_sales.parquet")
    again = jobs.pos_weekly_totals_stream(spark, f"{scratch}/parts")
    assert again.groupBy().sum("row_count").first()[0] == rows.count() + 2


def _table(spark, folder, rows, name="pos_sales.parquet"):
    _feed(spark, rows, T0).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_a_replaced_table_starts_a_new_run(spark, scratch):
    rows = [r for b in BATCHES for r in b]
    _table(spark, f"{scratch}/folder", rows)
    assert jobs.pos_weekly_totals_stream(spark, f"{scratch}/folder").groupBy().sum("row_count").first()[0] == 6
    _table(spark, f"{scratch}/folder", rows[:2])
    assert _sorted(jobs.pos_weekly_totals_stream(spark, f"{scratch}/folder").collect()) == _batch_totals(_feed(spark, rows[:2], T0))
    # A single file that is replaced under its name.
    os.mkdir(f"{scratch}/file")
    for k, some in enumerate((rows, rows[:3])):
        _table(spark, scratch, some, f"new{k}")
        part = next(f for f in os.listdir(f"{scratch}/new{k}") if f.endswith(".parquet"))
        os.replace(f"{scratch}/new{k}/{part}", f"{scratch}/file/pos_sales.parquet")
        for _ in range(2):
            found = jobs.pos_weekly_totals_stream(spark, f"{scratch}/file")
            assert _sorted(found.collect()) == _batch_totals(_feed(spark, some, T0))
            assert dict(found.dtypes)["sale_val"] == dict(found.dtypes)["sale_vol_lb_val"] == "decimal(28,2)"


def test_old_batches_are_merged(spark, scratch):
    for i in range(5):
        _land(spark, f"{scratch}/feed", f"pos_sales_{i}", BATCHES[i % 3], T0 + datetime.timedelta(hours=i))
    feed = read_pos_feed(spark, f"{scratch}/feed", "*.parquet", files_per_batch=1, recursive=True)
    found = catch_up_pos_weekly_totals(feed, f"{scratch}/totals", f"{scratch}/ckpt", merge_every=2)
    assert _sorted(found.collect()) == _batch_totals(_feed(spark, [r for i in range(5) for r in BATCHES[i % 3]], T0))
    merged = spark.read.parquet(f"{scratch}/totals").where("merged")
    assert {r.batch_id for r in merged.select("batch_id").distinct().collect()} == {1, 3}


# Made-up sale dates, in the order in which they arrive: a late one joins two periods, and one comes before them.
ARRIVALS = [[("a", "S1", 1), ("A", "S1", 10), ("a", "S2", 1), ("a", None, 60)], [("a", "S1", 40), ("b", "S1", 40), ("a", "S2", 46)], [("a", "S1", 26), ("a", "S1", 26), ("a", "S2", -30), ("a", "S2", 16)]]


def test_store_activity_equals_one_batch(spark, scratch):
    start = datetime.date(2024, 3, 1)
    day = lambda n: start + datetime.timedelta(days=n)
    for i, rows in enumerate(ARRIVALS):
        _land(spark, f"{scratch}/pos_sales.parquet", f"load_date={i}", [pos_row(src, day(n), "2024010", "R", store, "G1", "UPC", 1, 1, 1) for src, store, n in rows], T0 + datetime.timedelta(hours=i))
    expected = {("a", "S1", day(1), day(10), 2, False), ("a", "S1", day(26), day(40), 3, False), ("a", "S2", day(-30), day(-30), 1, False),
                ("a", "S2", day(1), day(1), 1, False), ("a", "S2", day(16), day(16), 1, False), ("a", "S2", day(46), day(46), 1, True), ("b", "S1", day(40), day(40), 1, True)}
    for run, files in (("one", None), ("three", 1)):
        assert {tuple(r) for r in jobs.store_activity_stream(spark, scratch, files_per_batch=files, run=run).collect()} == expected
    # After a stop, only what is new is read: it joins two periods of the same store.
    _land(spark, f"{scratch}/pos_sales.parquet", "load_date=3", [pos_row("a", day(15), "2024010", "R", "S1", "G1", "UPC", 1, 1, 1)], T0 + datetime.timedelta(hours=9))
    found = {tuple(r) for r in jobs.store_activity_stream(spark, scratch, run="three").collect()}
    assert found == {row for row in expected if row[:2] != ("a", "S1")} | {("a", "S1", day(1), day(40), 6, False)}
