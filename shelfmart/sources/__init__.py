"""Sources and sinks: typed scans of the five inputs and the mart's full refresh."""

from shelfmart.sources.refresh import default_table_root, full_refresh
from shelfmart.sources.tables import (
    Inputs,
    SchemaMismatch,
    check_schema,
    read_inputs,
    scan_customers,
    scan_fiscal_calendar,
    scan_pos_feed,
    scan_pos_sales,
    scan_products,
    scan_sales_tracker,
    scan_sales_tracker_feed,
    scan_table,
    table_path,
)

__all__ = [
    "Inputs", "SchemaMismatch", "check_schema", "default_table_root", "full_refresh",
    "read_inputs", "scan_customers", "scan_fiscal_calendar", "scan_pos_feed", "scan_pos_sales",
    "scan_products", "scan_sales_tracker", "scan_sales_tracker_feed", "scan_table", "table_path",
]
