"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts values
that fall within a daylight saving transition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the start of the hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(24, 6)")).cast("bigint")
