"""Column functions: built-in Spark expressions that stay inside whole-stage codegen."""

from shelfmart.functions.category import classify_category
from shelfmart.functions.hashing import HASH_PARTS, null_safe_row_hash, row_hash
from shelfmart.functions.keys import (
    fiscal_key,
    fiscal_week_text,
    fiscal_year_text,
    pad_key,
    presence_flag,
    split_fiscal_week,
    year_of_fiscal_key,
)
from shelfmart.functions.names import canonical_name, not_flagged, not_flagged_or_null
from shelfmart.functions.numbers import NUMERIC_TEXT, is_numeric_text, read_number

__all__ = [
    "HASH_PARTS", "NUMERIC_TEXT", "canonical_name", "classify_category", "fiscal_key",
    "fiscal_week_text", "fiscal_year_text", "is_numeric_text", "not_flagged",
    "not_flagged_or_null", "null_safe_row_hash", "pad_key", "presence_flag", "read_number", "row_hash", "split_fiscal_week",
    "year_of_fiscal_key",
]
