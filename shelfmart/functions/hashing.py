"""Row hashes of the published mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions._cols import ColumnOrName, col

# Parts of the mart's row hash, in order.
HASH_PARTS = ("src_nm", "sectn_nm", "fisc_wk_end_dt", "tmfrm_cd", "plan_to_nbr", "plan_to_nm",
              "catg_nm", "dp_bu_cd", "comrcl_catg_cd")


def row_hash(*parts: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the parts concatenated without separator.

    Dates print as ``YYYY-MM-DD``. Like SQL concatenation, any null part makes
    the hash null; it is not a key and repeats across rows.
    """
    return F.md5(F.concat(*[col(p).cast("string") for p in parts]))


def null_safe_row_hash(*parts: ColumnOrName) -> Column:
    """MD5 of the parts in an unambiguous encoding; never null.

    Each part is written as ``<length>:<text>`` and a null as ``~``, joined by
    ``|``. Because every part carries its length, different part lists always
    give different strings, so rows differing in any part hash differently.
    """
    encoded = []
    for p in parts:
        text = col(p).cast("string")
        encoded.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    return F.md5(F.concat_ws("|", *encoded))
