"""Surrogate keys: MD5 hex of the key values joined by '-'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL key part, so NULL and '' hash differently and the
# keys stay equal to those of warehouse models built with the same convention.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-'.

    Dates render as YYYY-MM-DD and integers as digits (Spark's string cast);
    a NULL part is written as ``NULL_KEY_TEXT`` because ``concat_ws`` would
    otherwise skip it and make ('a', NULL) collide with ('a').
    """
    parts = [F.coalesce(_as_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def md5_key(col: Column | str) -> Column:
    """Plain MD5 hex of one value (NULL stays NULL)."""
    return F.md5(_as_col(col).cast("string"))
