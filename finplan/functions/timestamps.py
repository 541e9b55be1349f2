"""Load-time literals.

Load times are ``timestamp_ntz`` (wall-clock, no zone).  A Python datetime
passed to ``F.lit`` becomes a zoned timestamp read in the Python process's
zone and is then cast in the session's zone, which shifts it when the two
differ; going through ISO text keeps the value exact under any zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal equal to the naive datetime ``value``."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
