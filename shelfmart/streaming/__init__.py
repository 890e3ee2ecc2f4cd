"""Structured Streaming jobs over the POS feed."""

from shelfmart.streaming.common import checkpoint_root, job_run_folder, read_pos_feed, read_pos_table, resumable_run
from shelfmart.streaming.pos_totals import (
    batch_partials,
    catch_up_pos_weekly_totals,
    pos_weekly_totals,
    run_pos_weekly_totals,
    start_pos_weekly_totals,
)
from shelfmart.streaming.run_date import (
    catch_up_run_date,
    current_run_date,
    feed_maxima_stream,
    run_run_date,
    start_run_date,
)
from shelfmart.streaming.store_activity import catch_up_store_activity, start_store_activity, store_activity

__all__ = [
    "batch_partials", "catch_up_pos_weekly_totals", "catch_up_run_date", "catch_up_store_activity", "checkpoint_root", "current_run_date",
    "feed_maxima_stream", "job_run_folder", "pos_weekly_totals", "read_pos_feed", "read_pos_table", "resumable_run", "run_pos_weekly_totals", "run_run_date",
    "start_pos_weekly_totals", "start_run_date", "start_store_activity", "store_activity",
]
